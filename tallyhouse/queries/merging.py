"""Queries that merge feed deliveries into raw tables, enriched tables and marts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date, year_month
from tallyhouse.model import (
    ARRIVAL_ORDER,
    CUSTOMERS,
    DETAILS,
    SOURCES_WITH_FEEDS,
    ORDERS,
    PRODUCTS,
    Source,
)
from tallyhouse.operators.history import classify_feed, compute_upsert_metrics, versions
from tallyhouse.operators.joins import union_by_name, union_with_labels
from tallyhouse.operators.merge import DuplicateKeyError, merge_into, merge_recomputed
from tallyhouse.plans import marts
from tallyhouse.plans.enrich import build_priced_lines, with_customer
from tallyhouse.plans.incremental import EnrichedItems, EnrichedOrders, MonthlySales
from tallyhouse.plans.layers import get_merged_mart_table, get_raw_table
from tallyhouse.plans.sales import aggregate_order_sales
from tallyhouse.queries.base import (
    get_current_master_data,
    delivered_rows,
    read_ordered_feed,
    query,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.partitioning import by_value
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import ENRICHED, RAW, Warehouse

logger = logging.getLogger(__name__)


@query
def upsert_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the line items, upsert their feed by primary key, and read the table back."""
    archive = Archive(spark, data_dir)
    table = get_raw_table(Warehouse.temporary(spark), DETAILS)
    table.replace(archive["order_details"])
    merge_into(table, read_ordered_feed(archive, DETAILS), DETAILS.key, ARRIVAL_ORDER)
    return table.read()


@query
def merge_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the line item feed in two batches, treating a quantity of 0 as a delete, and read the table back."""
    archive = Archive(spark, data_dir)
    table = get_raw_table(Warehouse.temporary(spark), DETAILS)
    table.replace(archive["order_details"])
    for batch in archive.waves([DETAILS]):
        delivery = batch[DETAILS.name].drop("landed_at")
        merge_into(
            table, delivery, DETAILS.key, ARRIVAL_ORDER, cancels=F.col("quantity") == 0
        )
    return table.read()


@query
def upsert_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into a table partitioned by month, and report which partitions were rewritten."""
    archive = Archive(spark, data_dir)
    month = year_month(parse_iso_date(F.col("order_date")))
    table = Warehouse.temporary(spark).table(RAW, ORDERS.name, by_value(month))
    old_folders = table.replace(archive["order_headers"]).folders
    before_df = table.read()
    merge_into(table, read_ordered_feed(archive, ORDERS), ORDERS.key, ARRIVAL_ORDER)
    rewritten_partitions = {
        label for _, label in old_folders.items() ^ table.snapshot().folders.items()
    }

    snapshots_df = union_with_labels(
        {"before": before_df, "after": table.read()}, "moment"
    )
    return snapshots_df.groupBy(month.alias("year_month")).agg(
        F.count_if(F.col("moment") == "before").alias("rows_before"),
        F.count_if(F.col("moment") == "after").alias("rows_after"),
        table.partition_label.isin(*rewritten_partitions).alias("rewritten"),
    )


@query
def classify_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order feed row as inserted, updated or unchanged, and list the changed columns."""
    archive = Archive(spark, data_dir)
    changes = classify_feed(
        archive["order_headers"],
        read_ordered_feed(archive, ORDERS),
        ORDERS.key,
        ARRIVAL_ORDER,
    )
    return changes.select("row_seq", "order_id", "change_kind", "changed_columns")


@query
def load_metrics_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the superseded, new, updated and unchanged rows for each table and delivery."""
    archive = Archive(spark, data_dir)

    def compute_metrics(source: Source) -> tuple[str, DataFrame]:
        return source.name, compute_upsert_metrics(
            archive[source.name], archive[source.feed], source.key, ARRIVAL_ORDER
        )

    return union_with_labels(
        dict(map_concurrently(spark, compute_metrics, SOURCES_WITH_FEEDS))
    )


@query
def merge_duplicate_key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the product deliveries without ordering columns, and report which are rejected for duplicate keys."""
    archive = Archive(spark, data_dir)
    feed = archive["product_feed"]
    table = get_raw_table(Warehouse.temporary(spark), PRODUCTS)
    table.replace(archive["products"])

    def build_report(
        delivery_no: int, status: str, duplicate_key_count: int = 0
    ) -> DataFrame:
        return table.read().agg(
            F.lit(delivery_no).alias("delivery_no"),
            F.lit(status).alias("status"),
            F.lit(duplicate_key_count).cast("long").alias("repeated_ids"),
            F.count("*").alias("total_rows"),
            F.sum("price").alias("price_sum"),
        )

    def try_merge(delivery_no: int) -> DataFrame:
        delivery = feed.where(F.col("delivery_no") == delivery_no).select(
            *PRODUCTS.columns
        )
        try:
            return build_report(
                delivery_no, merge_into(table, delivery, PRODUCTS.key).status
            )
        except DuplicateKeyError as error:
            logger.warning("Delivery %s was refused. %s", delivery_no, error)
            return build_report(delivery_no, "refused", error.count)

    reports = [
        try_merge(delivery_no)
        for (delivery_no,) in sorted(feed.select("delivery_no").distinct().collect())
    ]
    return union_by_name(reports) if reports else build_report(0, "none").limit(0)


@query
def merge_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched orders, then update them incrementally from the order and customer feeds."""
    archive = Archive(spark, data_dir)
    enriched = EnrichedOrders(Warehouse.temporary(spark))
    enriched.rebuild(archive)
    current_tables = archive.exports() | {
        "customers": materialize(get_current_master_data(archive, CUSTOMERS))
    }
    enriched.update(
        materialize(delivered_rows(archive, ORDERS)),
        archive["customer_feed"],
        current_tables,
    )
    return enriched.read()


@query
def merge_enriched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched line items, then update them incrementally from the line item and product feeds."""
    archive = Archive(spark, data_dir)
    enriched = EnrichedItems(Warehouse.temporary(spark))
    enriched.rebuild(archive)
    current_tables = archive.exports() | {
        "products": materialize(get_current_master_data(archive, PRODUCTS))
    }
    deliveries = {
        DETAILS.name: materialize(delivered_rows(archive, DETAILS)),
        PRODUCTS.name: archive["product_feed"],
    }
    enriched.merge(deliveries, current_tables)
    return enriched.read()


@query
def merge_customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer feed, merge the recomputed mart into the stored one, and return each group's change type."""
    archive = Archive(spark, data_dir)
    sales = materialize(
        aggregate_order_sales(
            build_priced_lines(archive), archive["order_headers"], ["customer_id"]
        )
    )
    table = get_merged_mart_table(Warehouse.temporary(spark), "customer_geography")
    table.replace(marts.customer_geography(with_customer(sales, archive["customers"])))
    recomputed = marts.customer_geography(
        with_customer(sales, get_current_master_data(archive, CUSTOMERS))
    )
    return merge_recomputed(table, recomputed, marts.CUSTOMER_KEYS)


@query
def incremental_sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly mart, then refresh it by recomputing only the months affected by the feeds."""
    archive = Archive(spark, data_dir)
    monthly_sales = MonthlySales(Warehouse.temporary(spark))
    monthly_sales.rebuild(archive)
    orders, lines = map_concurrently(
        spark, materialize, [delivered_rows(archive, src) for src in (ORDERS, DETAILS)]
    )
    monthly_sales.update(archive, orders, lines)
    return monthly_sales.mart.read().drop("year", "month")


@query
def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer history (SCD Type 2), with the start and end delivery of each version."""
    archive = Archive(spark, data_dir)
    history = versions(
        archive["customers"], archive["customer_feed"], CUSTOMERS.key, ARRIVAL_ORDER
    )
    table = Warehouse.temporary(spark).table(ENRICHED, "customer_history")
    table.replace(history.withColumnRenamed("contract_name", "contact_name"))
    return table.read()


@query
def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's full price history, which the upserted catalogue does not retain."""
    archive = Archive(spark, data_dir)
    prices = archive["products"].select("product_id", "price")
    return versions(prices, archive["product_feed"], PRODUCTS.key, ARRIVAL_ORDER)
