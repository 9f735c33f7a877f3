"""Tests for approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.analytics.estimates import QUANTILES, find_frequent_products
from tallyhouse.queries import analytics, streams
from tallyhouse.queries.base_sql import LINES, enrich_orders
from tests.support import run_sql


@pytest.fixture(params=["odd_shop", "large_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_rolled_up_sketches_estimate_distinct_orders(spark, shop):
    _, exact_rows = run_sql(
        f"""SELECT grouping(year_month) = 0, grouping(category_name) = 0, year_month, category_name, count(*),
            count(DISTINCT order_id)
        FROM {LINES} GROUP BY CUBE (year_month, category_name)""",
        shop,
    )
    estimates = {
        row[:5]: row.approx_orders
        for row in analytics.approx_orders_rollup(spark, shop).collect()
    }
    assert estimates == {row[:5]: about(row[5]) for row in exact_rows}


def test_order_value_quantiles_are_observed_values_within_rank_tolerance(spark, shop):
    _, monthly_rows = run_sql(
        f"""SELECT year_month, list(amount ORDER BY amount) FROM (
            SELECT year_month, order_id, sum(line_revenue)::DOUBLE AS amount FROM {LINES}
            WHERE order_id IS NOT NULL AND line_revenue IS NOT NULL GROUP BY ALL) GROUP BY ALL""",
        shop,
    )
    values_by_month = dict(monthly_rows)
    rows = analytics.approx_order_value_quantiles(spark, shop).collect()
    assert {row.year_month: row.order_count for row in rows} == {
        month: len(values_by_month[month]) for month in values_by_month
    }
    for row in rows:
        for column, quantile in QUANTILES.items():
            min_rank = bisect_left(values_by_month[row.year_month], row[column]) + 1
            max_rank = bisect_right(values_by_month[row.year_month], row[column])
            tolerance = 0.01 * row.order_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * row.order_count
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_frequent_products_and_exclude_infrequent_ones(
    spark, shop
):
    _, exact_rows = run_sql(
        "SELECT product_id, count(*) FROM order_details WHERE product_id NOTNULL GROUP BY ALL",
        shop,
    )
    line_counts = dict(exact_rows)
    total_lines = sum(line_counts.values())
    rows = analytics.approx_heavy_products(spark, shop).collect()
    assert {
        product_id
        for product_id in line_counts
        if line_counts[product_id] >= 0.005 * total_lines
    } <= {row.product_id for row in rows}
    for row in rows:
        assert line_counts[row.product_id] >= 0.004 * total_lines
        assert (row.approx_lines, row.total_lines) == (
            pytest.approx(line_counts[row.product_id], abs=0.001 * total_lines),
            total_lines,
        )


def test_finds_heavy_hitter_when_cardinality_far_exceeds_sketch_capacity(spark):
    details_df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 ELSE id END AS product_id"
    )
    assert [tuple(row) for row in find_frequent_products(details_df).collect()] == [
        (-1, pytest.approx(5000, abs=500), 1_000_000)
    ]


def test_streaming_sketches_estimate_distinct_orders_and_customers(spark, shop):
    _, exact_rows = run_sql(
        f"""SELECT customer_country, count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM {enrich_orders("order_feed")} GROUP BY ALL""",
        shop,
    )
    estimates = {
        row[:2]: row[2:]
        for row in streams.stream_approx_orders_by_country(spark, shop).collect()
    }
    assert estimates == {row[:2]: (about(row[2]), about(row[3])) for row in exact_rows}
