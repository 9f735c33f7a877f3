"""Tests that compare each built-in query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from operator import itemgetter

import pytest

from tallyhouse.queries.index import discover_queries
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_reference_sql,
    write_archive,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Together, these queries cover every branch that depends on table size.
SIZE_DEPENDENT_QUERIES = [
    "sales_lines",
    "sales_cube",
    "mart_layer_build",
    "upsert_order_details",
    "merge_with_deletes",
    "merge_enriched_items",
    "incremental_sales_overview",
    "classify_order_changes",
    "customer_history",
    "product_revenue_concentration",
    "customer_value_scores",
    "customer_namesake_audit",
    "frequent_product_sets",
]
# These queries must return rows even when the input tables are empty.
REPORTS_ON_EMPTY_TABLES = [
    "dash_sales_kpis",
    "expect_items",
    "table_audit",
    "primary_key_audit",
    "orphan_reference_audit",
    "enriched_layer_build",
    "mart_layer_build",
]


class TestEveryQuery:
    """Run queries concurrently, since planning dominates runtime on small inputs. Each test waits for its own result."""

    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, small_shop, odd_shop):
        archive_dirs = {"small_shop": small_shop, "odd_shop": odd_shop}
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.cls is request.cls
        ]
        pool = ThreadPoolExecutor(max_workers=4)
        yield {
            (name, shop): pool.submit(
                assert_matches_sql, spark, QUERIES[name], archive_dirs[shop]
            )
            for name, shop in map(itemgetter("name", "shop"), cases)
        }
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("shop", ["small_shop", "odd_shop"])
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, comparisons, name, shop):
        comparisons[name, shop].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_reference_sql_with_huge_table_plans(spark, odd_shop, as_if_huge, name):
    assert_matches_sql(spark, QUERIES[name], odd_shop)


@pytest.mark.parametrize("name", REPORTS_ON_EMPTY_TABLES)
def test_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    assert_matches_sql(spark, QUERIES[name], write_archive(tmp_path))


def test_sales_overview_is_sorted_by_month_asc_nulls_first(spark, odd_shop):
    months = [
        row.year_month for row in QUERIES["sales_overview"](spark, odd_shop).collect()
    ]
    assert months == [None, *sorted(months[1:])]


@pytest.mark.parametrize(
    "name",
    [
        "product_performance",
        "customer_geography",
        "employee_performance",
        "shipper_performance",
    ],
)
def test_other_marts_are_sorted_by_revenue_desc_nulls_last(spark, odd_shop, name):
    revenues = [row.total_revenue for row in QUERIES[name](spark, odd_shop).collect()]
    assert revenues == sorted(
        revenues, key=lambda revenue: (revenue is None, -(revenue or 0))
    )


def test_reports_landing_gaps_for_stopped_late_and_missing_feeds(spark, tmp_path):
    def make_feed_rows(*hours):
        return [(hour, 1, datetime(2025, 1, 1, hour, 30)) for hour in hours]

    feeds = {
        "customer_feed": make_feed_rows(0),
        "order_feed": make_feed_rows(*range(24)),
        "detail_feed": make_feed_rows(20, 23),
    }
    archive_dir = write_archive(tmp_path, **feeds)
    day = date(2025, 1, 1)
    assert to_multiset(QUERIES["feed_landing_gaps"](spark, archive_dir)) == to_multiset(
        [
            ("customer_feed", day, 1, 23),
            ("product_feed", day, 0, 24),
            ("detail_feed", day, 0, 20),
            ("detail_feed", day, 21, 2),
        ]
    )
