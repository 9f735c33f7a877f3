"""Tests that marts and loads shuffle narrow rows in bounded partitions with unchanged results. All names are fictional."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse import sizing
from tallyhouse.operators import codebook
from tallyhouse.operators.changes import classify_changes, update_matched_rows
from tallyhouse.operators.key_filter import count_keys
from tallyhouse.operators.merge import merge_into
from tallyhouse.plans import marts, sales
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import RAW
from tests.support import to_multiset, create_df, get_query_plan, settings


@pytest.fixture(scope="module")
def orders(spark):
    """Orders with some conflicting duplicates, and some customers that differ only in which column is null."""
    return materialize(
        spark.range(0, 330, 1, 2).selectExpr(
            "nullif(id % 300, 7) AS order_id",
            "date_add(DATE '2024-01-01', int(id % 90)) AS order_date",
            "elt(int(id % 3) + 1, 'Elm', NULL, '') AS customer_name",
            "elt(int(id % 4) + 1, 'Elm', NULL, '', 'elm') AS customer_city",
            "if(id % 7 = 0, NULL, 'Elm') AS customer_country",
            "nullif(concat('Clerk ', id % 11), 'Clerk 0') AS employee_name",
            "nullif(concat('Van ', id % 5), 'Van 0') AS shipper_name",
        )
    )


@pytest.fixture(scope="module")
def items(spark):
    """Four line items per order, some orphaned. Products repeat within an order, and some have two prices."""
    return materialize(
        spark.range(0, 1280, 1, 2).selectExpr(
            "nullif(id div 4, 9) AS order_id",
            "if(id div 4 = 9, 99, nullif(id div 3 % 20, 0)) AS product_id",
            "concat('Tea ', product_id) AS product_name",
            "'Teas' AS category_name",
            "'box' AS unit",
            "CAST(if(id div 3 % 20 < 5, 1 + id % 2, 3) AS decimal(18, 2)) AS price",
            "int(nullif(id % 6, 0)) AS quantity",
            "price * quantity AS line_revenue",
        )
    )


@pytest.fixture(scope="module")
def plain_marts(items, orders):
    """The baseline schema and rows of each mart, computed with the small-table plans."""
    return collect_marts(items, orders)


@pytest.fixture
def tiny_tasks(as_if_large, monkeypatch):
    monkeypatch.setattr(sizing, "_SMALL_TASK_BYTES", 512)


def is_partitioned_by_size(df, key, plan):
    """Check whether the plan repartitions by `key` into the number of partitions estimated for `df`."""
    return re.search(
        rf"hashpartitioning\({key}#.*, {sizing.estimate_in_memory_partitions(df)}\), REPARTITION_BY_NUM",
        plan,
    )


def collect_marts(items, orders):
    with marts.all_marts(items, orders) as mart_dfs:
        return {
            name: (mart.dtypes, to_multiset(mart)) for name, mart in mart_dfs.items()
        }


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_large_order_table_is_aggregated_without_name_columns(
    items, orders, plain_marts, as_if_large
):
    with marts.all_marts(items, orders) as mart_dfs:
        grouping_keys = re.findall(
            r"Aggregate\(keys?=\[(.*?)\]",
            get_query_plan(mart_dfs["customer_geography"]),
        )
    assert grouping_keys and not any(
        re.search("(_name|_city|_country)#", keys) for keys in grouping_keys
    )
    assert collect_marts(items, orders) == plain_marts


def test_codebook_handles_hash_collisions(orders, monkeypatch):
    monkeypatch.setattr(codebook, "digest", lambda columns: F.xxhash64(*columns) % 2)
    encoder = codebook.Codebook(orders, marts.CUSTOMER_KEYS)
    assert to_multiset(
        encoder.decode(orders.groupBy(encoder.code).count())
    ) == to_multiset(orders.groupBy(*marts.CUSTOMER_KEYS).count())


def test_unclustered_lines_are_repartitioned_before_aggregation(
    items, orders, plain_marts, as_if_large, monkeypatch
):
    def count_order_repartitions(lines):
        with marts.all_marts(lines, orders, products_per_header=False) as mart_dfs:
            return len(
                re.findall(
                    r"hashpartitioning\(order_id.*REPARTITION_BY_NUM",
                    get_query_plan(mart_dfs["sales_overview"]),
                )
            )

    monkeypatch.setattr(sales, "_GLIMPSED_LINES", 64)
    unclustered_df = materialize(
        items.repartition(1).sortWithinPartitions(F.hash(*items.columns))
    )
    assert (
        count_order_repartitions(items),
        count_order_repartitions(unclustered_df),
    ) == (0, 2)
    assert collect_marts(unclustered_df, orders) == plain_marts


@pytest.mark.parametrize(
    "kind, keys",
    [
        (
            "long",
            [
                None,
                0,
                0,
                63,
                64,
                -1,
                -64,
                -65,
                4096,
                2**63 - 1,
                -(2**63),
                -(2**63),
                *range(128, 200),
            ],
        ),
        ("int", [31, 32, 63, 63, -1, 2**31 - 1]),
        ("string", ["1", "01", "1", "", None]),
        ("long", [None]),
        ("long", []),
    ],
)
def test_keys_are_counted_exactly(spark, kind, keys):
    non_null_keys = [key for key in keys if key is not None]
    assert count_keys(
        create_df(spark, [(key,) for key in keys], f"id {kind}"), "id"
    ) == (len(set(non_null_keys)), len(non_null_keys))


def test_initial_load_counts_keys_without_shuffling_every_key(spark, warehouse):
    bytes_before = get_shuffle_write_bytes(spark)
    result = merge_into(warehouse.table(RAW, "numbers"), spark.range(200_000), "id")
    assert (
        result.delivery["new_ids"]
        == 200_000
        > get_shuffle_write_bytes(spark) - bytes_before
    )


def test_product_mart_matches_plain_group_by(items, as_if_large):
    expected_df = items.groupBy(*marts.PRODUCT_KEYS).agg(
        F.sum("quantity"), F.sum("line_revenue"), sales.total_orders()
    )
    assert to_multiset(marts.product_performance(items)) == to_multiset(expected_df)


def test_lines_of_unchanged_products_are_shuffled_without_attribute_hash(spark):
    attribute_exprs = [
        f"'Tea' AS {name}" for name in ("product_name", "category_name", "unit")
    ]
    measure_exprs = [f"1 AS {name}" for name in ("price", "quantity", "line_revenue")]
    lines = spark.range(0, 400_000, 1, 1).selectExpr(
        "id % 8000 AS product_id", "id div 8000 AS order_id"
    )
    lines = materialize(lines.selectExpr("*", *attribute_exprs, *measure_exprs))
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        assert to_multiset(marts.product_performance(lines).select("total_orders")) == {
            (50,): 8000
        }
    assert get_shuffle_write_bytes(spark) - bytes_before < 10 * 400_000


def test_orders_per_product_are_counted_without_count_distinct(items, tiny_tasks):
    totals = sales.aggregate_product_totals(items)
    assert is_partitioned_by_size(
        items, "product_id", get_query_plan(totals)
    ) and "count(distinct" not in get_query_plan(totals)
    assert to_multiset(totals) == to_multiset(
        items.groupBy("product_id").agg(
            F.count("*"), F.sum("quantity"), sales.total_orders()
        )
    )


def test_sequential_ids_are_delta_encoded(spark, warehouse):
    table = warehouse.table(RAW, "numbers")
    table.replace(spark.range(3_000_000_000, 3_000_200_000, 1, 1))
    assert sizing.estimate_input_bytes(table.read()) < 20_000
    assert to_multiset(table.read().where("id = 3000123456")) == {(3_000_123_456,): 1}


@pytest.mark.parametrize(
    "kind", ["decimal(18,2)", "decimal(38,12)", "int", "string", "timestamp", "boolean"]
)
def test_filtered_read_skips_rows_within_parquet_page(spark, warehouse, kind):
    table = warehouse.table(RAW, "numbers")
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "rpad(100000 + id, 200, 'x') AS name", f"CAST(id AS {kind}) AS v"
    )
    table.replace(df)
    predicate = F.col("name").startswith("11234")
    assert to_multiset(table.read().where(predicate)) == to_multiset(
        df.where(predicate)
    )


def test_classify_changes_derives_partition_count_from_delivery_size(spark, tiny_tasks):
    stored_df = materialize(spark.range(900).selectExpr("id", "id AS amount"))
    incoming_df = materialize(
        spark.range(1000).selectExpr("nullif(id, 0) AS id", "nullif(id, 5) AS amount")
    )
    classified_df = classify_changes(stored_df, incoming_df, "id")
    assert is_partitioned_by_size(
        incoming_df, "id", get_query_plan(classified_df)
    ) and "ENSURE_REQUIREMENTS" not in get_query_plan(classified_df)
    assert to_multiset(classified_df.select("change_kind")) == {
        ("inserted",): 101,
        ("updated",): 1,
        ("unchanged",): 898,
    }


def test_update_matched_rows_derives_partition_count_from_delivery_size(
    spark, tiny_tasks
):
    stored_df = materialize(
        spark.range(900).selectExpr("nullif(id % 800, 0) AS id", "'old' AS state")
    )
    incoming_df = materialize(spark.range(50, 1000).selectExpr("id", "'new' AS state"))
    updated_df = update_matched_rows(stored_df, incoming_df, "id")
    assert is_partitioned_by_size(incoming_df, "id", get_query_plan(updated_df))
    assert to_multiset(updated_df.select("state")) == {("old",): 100, ("new",): 800}
