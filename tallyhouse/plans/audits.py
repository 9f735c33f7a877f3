"""Audit queries that reconcile the marts with their source data and report excluded records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.money import line_revenue
from tallyhouse.functions.text import concat_matching_names
from tallyhouse.model import ARRIVAL_ORDER
from tallyhouse.operators.changes import (
    get_latest_per_key,
    deduplicate_feed,
    upsert,
    upsert_unique,
)
from tallyhouse.operators.joins import lookup, union_by_name, union_with_labels
from tallyhouse.operators.profiling import has_conflicting_values
from tallyhouse.plans.enrich import with_product
from tallyhouse.plans.sales import order_totals, scale_by_header_count
from tallyhouse.sources.scratch import materialize


def find_orders_without_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Return the cleaned orders that have no line items and are therefore excluded from every mart."""
    headers = (
        orders.where(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.count("*").alias("header_rows"), F.min("order_date").alias("order_date"))
    )
    return headers.join(details.select("order_id").distinct(), "order_id", "left_anti")


def find_customer_name_collisions(
    customers: DataFrame, orders: DataFrame, details: DataFrame
) -> DataFrame:
    """Return the customer mart groups that combine multiple customers with the same name, city and country."""
    group_keys = ("customer_name", "city", "country")
    keyed_customers = customers.withColumn("identity", F.struct(*group_keys))
    duplicates = keyed_customers.groupBy("identity").count().where("count > 1")
    collisions = materialize(
        lookup(keyed_customers, duplicates, "identity", "left_semi").select(
            "customer_id", *group_keys
        )
    )
    customer_orders = lookup(
        orders.select("order_id", "customer_id"), collisions, "customer_id", "inner"
    )
    per_order = customer_orders.groupBy("order_id", "customer_id", *group_keys).count()
    orders_with_lines = per_order.join(
        details.select("order_id").distinct(), "order_id"
    )
    groups = orders_with_lines.groupBy(*group_keys).agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.min("customer_id").alias("lowest_customer_id"),
        F.max("customer_id").alias("highest_customer_id"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return groups.where("customer_count > 1")


def reconcile_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare line revenue with mart revenue, grouped by the outcome of joining each line to the cleaned orders."""
    headers = orders.groupBy("order_id").agg(
        F.count("*").alias("header_rows"), F.count("order_date").alias("dated")
    )
    join_outcome = (
        F.when(F.isnull("order_id"), "no_order_id")
        .when(F.isnull("header_rows"), "unknown_order")
        .when(F.col("header_rows") > 1, "repeated_order")
        .when(F.col("dated") == 0, "undated_order")
        .otherwise("clean")
    )
    return (
        order_totals(items)
        .join(headers, "order_id", "left")
        .groupBy(join_outcome.alias("bucket"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(F.col("line_count") - F.col("valued_lines")).alias("unvalued_lines"),
            F.sum("line_revenue").alias("line_revenue"),
            F.sum(scale_by_header_count("line_revenue")).alias("mart_revenue"),
        )
    )


def find_conflicting_headers(
    orders: DataFrame, details: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders with conflicting header rows, the columns that differ and the revenue the marts overcount.

    An export does not indicate which version is correct, so these conflicts must be resolved in the source system.
    """
    conflict_cols = concat_matching_names(
        {
            name: has_conflicting_values(name)
            for name in orders.columns
            if name != "order_id"
        }
    )
    conflicts = materialize(
        orders.where(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("header_rows"),
            conflict_cols.alias("conflicting_columns"),
        )
        .where(F.isnotnull("conflicting_columns"))
    )
    totals = order_totals(
        with_product(
            materialize(lookup(details, conflicts, "order_id", "left_semi")), products
        )
    )
    return conflicts.join(totals, "order_id", "left").select(
        *conflicts.columns,
        F.zeroifnull("line_count").alias("line_count"),
        (scale_by_header_count("line_revenue") - F.col("line_revenue")).alias(
            "surplus_revenue"
        ),
    )


def compute_price_restatement(
    details: DataFrame, products: DataFrame, product_feed: DataFrame
) -> DataFrame:
    """Compute how much each incoming price change restates past revenue, as the batch job uses current prices."""
    latest_prices = get_latest_per_key(
        product_feed.select("product_id", "price", *ARRIVAL_ORDER),
        "product_id",
        ARRIVAL_ORDER,
    )
    price_changes = (
        latest_prices.select("product_id", F.col("price").alias("new_price"))
        .join(
            products.select("product_id", F.col("price").alias("old_price")),
            "product_id",
            "left",
        )
        .where(~F.col("old_price").eqNullSafe(F.col("new_price")))
    )
    sales = details.groupBy("product_id").agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("quantity")
    )
    old_revenue = line_revenue("old_price")
    new_revenue = line_revenue("new_price")
    return price_changes.join(sales, "product_id").select(
        "product_id",
        "old_price",
        "new_price",
        "line_count",
        old_revenue.alias("old_revenue"),
        new_revenue.alias("new_revenue"),
        (F.zeroifnull(new_revenue) - F.zeroifnull(old_revenue)).alias("revenue_change"),
    )


def compute_batch_stream_drift(
    details: DataFrame,
    detail_feed: DataFrame,
    products: DataFrame,
    product_feed: DataFrame,
) -> DataFrame:
    """Compare per-product results of the batch (upsert) and streaming (append) jobs for the same deliveries.

    The streaming job joins each incoming line to every version of its product. This audit avoids that fan-out:
    the row count is lines times versions, and the revenue is units times the sum of the versions' prices.
    """
    incoming_lines = materialize(
        deduplicate_feed(
            detail_feed.drop("landed_at"), "order_detail_id", ARRIVAL_ORDER
        )
    )
    current_products = upsert_unique(
        products,
        get_latest_per_key(product_feed, "product_id", ARRIVAL_ORDER),
        "product_id",
    )
    product_versions = union_by_name([products, product_feed]).where(
        F.isnotnull("product_id")
    )

    def aggregate_lines(df: DataFrame, prefix: str) -> DataFrame:
        # Pre-aggregate before the union so each scan task holds two values per product instead of every metric.
        aggregates = F.count("*").alias(f"{prefix}_lines"), F.sum("quantity").alias(
            f"{prefix}_units"
        )
        return df.groupBy("product_id").agg(*aggregates)

    def select_prices(df: DataFrame, prefix: str) -> DataFrame:
        return df.select("product_id", F.col("price").alias(f"{prefix}_price"))

    metrics = union_by_name(
        [
            aggregate_lines(
                upsert(details, incoming_lines, "order_detail_id"), "batch"
            ),
            aggregate_lines(details, "export"),
            aggregate_lines(detail_feed, "feed"),
            select_prices(current_products, "batch"),
            select_prices(products, "export"),
            select_prices(product_versions, "feed").withColumn("versions", F.lit(1)),
        ]
    )
    totals = metrics.groupBy("product_id").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:]]
    )
    batch_revenue = line_revenue("batch_price", "batch_units")
    stream_revenue = line_revenue("export_price", "export_units") + line_revenue(
        "feed_price", "feed_units"
    )
    return totals.where("export_lines + feed_lines > 0").select(
        "product_id",
        "batch_lines",
        (
            F.col("export_lines")
            + F.col("feed_lines") * F.greatest("versions", F.lit(1))
        ).alias("stream_lines"),
        batch_revenue.alias("batch_revenue"),
        stream_revenue.alias("stream_revenue"),
        (stream_revenue - batch_revenue).alias("revenue_gap"),
    )


def compute_order_arrival_lag(orders: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Count new orders by delivery and days from order date to first arrival, to size the refresh lookback window."""
    lag_days = F.datediff(
        F.col("landed_at").cast("date"), parse_iso_date(F.col("order_date"))
    )
    first_arrivals = (
        order_feed.where(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.min(F.struct(*ARRIVAL_ORDER, lag_days.alias("lag_days"))).alias("first"))
    )
    new_orders = first_arrivals.join(
        orders.select("order_id").distinct(), "order_id", "left_anti"
    )
    return new_orders.groupBy("first.delivery_no", "first.lag_days").agg(
        F.count("*").alias("new_orders")
    )


def find_ingestion_gaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ranges of consecutive clock hours in which each feed received no data.

    The period checked spans the first to last arrival across all feeds, so feeds that started late, stopped early or
    never received data are also reported.
    """
    epoch_hour = (
        F.unix_date(F.col("landed_at").cast("date")) * 24 + F.hour("landed_at")
    ).alias("hour")
    active_hours = union_with_labels(
        {name: feed.select(epoch_hour) for name, feed in feeds.items()}, "feed"
    ).distinct()
    sentinel_hours = active_hours.agg(
        F.explode(F.array(F.min("hour") - 1, F.max("hour") + 1)).alias("hour")
    )
    hours = active_hours.unionByName(
        sentinel_hours.withColumn("feed", F.explode(F.lit(list(feeds))))
    )
    # Each window partition has only one row per hour.
    gap_hours = (
        F.lead("hour").over(Window.partitionBy("feed").orderBy("hour"))
        - F.col("hour")
        - 1
    ).alias("silent_hours")
    gaps = hours.select("feed", (F.col("hour") + 1).alias("start"), gap_hours).where(
        "silent_hours > 0"
    )
    return gaps.select(
        "feed",
        F.date_from_unix_date(F.floor(F.col("start") / 24).cast("int")).alias(
            "start_date"
        ),
        F.pmod("start", 24).alias("start_hour"),
        "silent_hours",
    )
