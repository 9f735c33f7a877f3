"""Approximate aggregates from bounded-size sketches, where exact results would need state per order or product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sketches import distinct_sketch, heavy_hitters
from tallyhouse.plans.sales import order_month, aggregate_order_sales

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1000


def order_sketches(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build an HLL sketch of distinct orders per month and category, with the exact line item count."""
    return (
        aggregate_order_sales(items, orders, [order_month()], ["category_name"])
        .groupBy("year_month", "category_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            distinct_sketch("order_id").alias("orders"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge ``order_sketches`` output to estimate distinct orders by month and category, by either, and overall."""
    cube = sketches.cube("year_month", "category_name").agg(
        (F.grouping("year_month") == 0).alias("by_month"),
        (F.grouping("category_name") == 0).alias("by_category"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
    )
    return cube.select(
        "by_month",
        "by_category",
        "year_month",
        "category_name",
        "line_count",
        "approx_orders",
    )


def estimate_order_value_quantiles(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate monthly p50, p90 and p99 order values. Each is an observed value with at most 0.1% rank error."""
    sales = aggregate_order_sales(
        items.dropna(subset=["order_id", "line_revenue"]), orders, [order_month()]
    )
    quantiles = F.percentile_approx(
        F.col("line_revenue").cast("double"),
        list(QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    return sales.groupBy("year_month").agg(
        F.count("*").alias("order_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)]
    )


def find_frequent_products(
    details: DataFrame, upper_support: float = 0.005, lower_support: float = 0.004
) -> DataFrame:
    """Find all products in at least ``upper_support`` of line items with a product, and none below ``lower_support``."""
    error_bound = (upper_support - lower_support) / 2
    frequent_products = heavy_hitters(
        details, F.col("product_id"), lower_support + error_bound, error=error_bound
    )
    return frequent_products.toDF("product_id", "approx_lines", "total_lines")
