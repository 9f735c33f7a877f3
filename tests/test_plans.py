"""Tests for the physical plan properties that the design relies on."""

import re

import pytest

from tallyhouse.operators import joins
from tallyhouse.plans.enrich import with_product
from tallyhouse.queries import analytics, enrichment, marts, quality
from tallyhouse.queries.index import discover_queries
from tallyhouse.sources.archive import Archive
from tests.support import to_multiset, create_df, get_query_plan, settings

LAZY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.endswith(("enrichment", "marts", "audits"))
}
SALES_QUERIES = [
    name
    for name, query in LAZY_QUERIES.items()
    if not query.__module__.endswith("audits")
]


@pytest.fixture
def nothing_broadcast(spark, as_if_huge):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        yield


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_oversized_broadcast(
    spark, small_shop, nothing_broadcast, name
):
    assert not re.search(
        "Python|Cartesian|Broadcast",
        get_query_plan(LAZY_QUERIES[name](spark, small_shop)),
    )


def test_small_dimension_joins_do_not_shuffle_fact_tables(spark, small_shop):
    for query in (enrichment.orders_enriched, enrichment.order_items_enriched):
        assert "Exchange hashpartitioning" not in get_query_plan(
            query(spark, small_shop)
        )


def test_large_product_dimension_is_denormalized_before_fact_join(
    spark, small_shop, nothing_broadcast
):
    join_keys = re.findall(
        r"SortMergeJoin \[(\w+)",
        get_query_plan(enrichment.order_items_enriched(spark, small_shop)),
    )
    assert join_keys == ["product_id", "supplier_id", "category_id"]


def test_monthly_mart_prunes_unused_columns(spark, small_shop, nothing_broadcast):
    plan = get_query_plan(marts.sales_overview(spark, small_shop))
    assert sorted(
        re.findall(
            r"FileScan parquet \[(.*?)\]",
            re.sub(r"#\d+L?|,_tmp_metadata_row_index", "", plan),
        )
    ) == [
        "order_id,order_date",
        "order_id,product_id,quantity",
        "product_id,price",
    ]
    assert "distinct" not in plan and "Window" not in plan


def test_rule_predicates_are_pushed_down_to_scans(spark, small_shop, nothing_broadcast):
    plan = get_query_plan(quality.drop_invalid_items(spark, small_shop))
    assert (
        "_lane" in plan
        and "GreaterThan(quantity,0)" in plan
        and "GreaterThan(price,0.00)" in plan
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, small_shop):
    assert "TakeOrderedAndProject" in get_query_plan(
        marts.dash_top_customers(spark, small_shop)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(analytics.top_products_per_country(spark, small_shop)),
    )


@pytest.mark.parametrize(
    "name", [*SALES_QUERIES, "sales_cube", "country_trade_flows", "drop_invalid_items"]
)
def test_hot_key_detection_does_not_recompute_joins(
    spark, small_shop, as_if_huge, monkeypatch, name
):
    def fake_heavy_hitters(df, *args, **kwargs):
        assert "Join" not in get_query_plan(df)
        return df.limit(0)

    monkeypatch.setattr(joins, "heavy_hitters", fake_heavy_hitters)
    discover_queries()[name](spark, small_shop)


def test_column_order_is_independent_of_product_dimension_size(
    spark, small_shop, request
):
    tables = [
        Archive(spark, small_shop)[name]
        for name in ("order_details", "products", "categories", "suppliers")
    ]
    small_plan_columns = with_product(*tables).columns
    request.getfixturevalue("as_if_huge")
    assert with_product(*tables).columns == small_plan_columns


def test_key_range_filter_is_pushed_down_and_skips_gaps_between_keys(
    spark, small_shop, nothing_broadcast
):
    headers = Archive(spark, small_shop)["order_headers"]
    key_bounds = headers.selectExpr("min(order_id)", "max(order_id)").first()
    filtered_df = headers.where(
        joins.build_key_range_filter(
            create_df(spark, list(zip([*key_bounds, None])), "order_id long"),
            "order_id",
        )
    )
    assert to_multiset(filtered_df) == to_multiset(
        headers.where(f"order_id IN {tuple(key_bounds)} OR order_id IS NULL")
    )
    assert f"GreaterThanOrEqual(order_id,{key_bounds[1]})" in get_query_plan(
        filtered_df
    )
