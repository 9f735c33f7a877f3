"""Streaming metrics on incoming data.

Each micro-batch is aggregated as a static DataFrame and merged into a stored table. Unlike a streaming aggregation,
this needs no watermark to bound its state, so late rows are never dropped, and its lookup joins can salt hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import year_month
from tallyhouse.operators.sketches import distinct_sketch
from tallyhouse.plans.enrich import with_customer, with_product
from tallyhouse.sources.partitioning import by_value
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import MARTS, Warehouse
from tallyhouse.streaming.runner import merge_partial_aggregates, for_each_batch


def track_hourly_intake(
    warehouse: Warehouse,
    detail_feed: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Update and return line counts, revenue and item totals by arrival hour and category."""
    table = warehouse.table(
        MARTS, "hourly_intake", by_value(year_month(F.col("landed_date")))
    )
    time_columns = {
        "landed_date": F.col("landed_at").cast("date"),
        "landed_hour": F.hour("landed_at"),
    }
    keys = [*time_columns, "category_name"]
    measures = {
        "line_count": F.count("*"),
        "total_revenue": F.sum("line_revenue"),
        "total_items": F.sum("quantity"),
    }

    def process_batch(batch_df: DataFrame, stamp: str) -> None:
        lines = with_product(batch_df, products, categories).withColumns(time_columns)
        hourly_totals = lines.groupBy(*keys).agg(
            *[measure.alias(name) for name, measure in measures.items()]
        )
        merge_partial_aggregates(table, materialize(hourly_totals), keys, stamp)

    for_each_batch(detail_feed, table, process_batch)
    return table.read()


def track_orders_by_country(
    warehouse: Warehouse, order_feed: DataFrame, customers: DataFrame
) -> DataFrame:
    """Update and return approximate distinct counts of orders and customers per country."""
    table = warehouse.table(MARTS, "country_order_sketches")
    sketch_columns = {"orders": "order_id", "customers": "customer_id"}

    def process_batch(batch_df: DataFrame, stamp: str) -> None:
        sketches = [
            distinct_sketch(column).alias(name)
            for name, column in sketch_columns.items()
        ]
        orders_by_country = with_customer(batch_df, customers).groupBy(
            "customer_country"
        )
        partial_aggregates = orders_by_country.agg(
            F.count("*").alias("row_count"), *sketches
        )
        merge_partial_aggregates(table, partial_aggregates, ["customer_country"], stamp)

    for_each_batch(order_feed.select("order_id", "customer_id"), table, process_batch)
    estimates = [
        F.hll_sketch_estimate(name).alias(f"approx_{name}") for name in sketch_columns
    ]
    return table.read().select("customer_country", "row_count", *estimates)
