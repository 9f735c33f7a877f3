"""Queries that report on the seven data quality rules and enforce them by dropping or quarantining invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import (
    CUSTOMERS,
    DETAILS,
    ENRICHED_ITEMS,
    ENRICHED_ORDERS,
    ITEM_RULES,
    ORDER_RULES,
    ORDERS,
    RULES,
)
from tallyhouse.operators.quality import (
    FAILED_RULES_COLUMN,
    count_rule_results,
    filter_valid,
)
from tallyhouse.plans import marts
from tallyhouse.plans.cleaning import clean
from tallyhouse.plans.enrich import (
    build_customer_orders,
    build_priced_lines,
    with_customer,
)
from tallyhouse.plans.sales import order_month, aggregate_order_sales
from tallyhouse.plans.validation import Quarantine, write_valid_rows
from tallyhouse.queries.base import get_current_master_data, query
from tallyhouse.session import map_concurrently
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.warehouse import ENRICHED, MARTS, Warehouse


@query
def expect_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that pass and fail each of the three order rules."""
    return count_rule_results(
        build_customer_orders(Archive(spark, data_dir)), ORDER_RULES
    )


@query
def expect_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line items that pass and fail each of the four item rules."""
    return count_rule_results(build_priced_lines(Archive(spark, data_dir)), ITEM_RULES)


@query
def drop_invalid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items that pass all four item rules."""
    valid_df = filter_valid(build_priced_lines(Archive(spark, data_dir)), ITEM_RULES)
    return valid_df.select(*DETAILS.columns, "product_name", "price", "line_revenue")


@query
def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid orders separately, and return the quarantined rows with their failed rules."""
    quarantined_df = _build_order_quarantine(Archive(spark, data_dir)).held.read()
    return quarantined_df.select(
        "order_id", "customer_id", "customer_name", "raw_date", FAILED_RULES_COLUMN
    )


@query
def quarantine_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid line items separately, and return the quarantined rows with their failed rules."""
    quarantine = Quarantine(Warehouse.temporary(spark), ENRICHED_ITEMS, ITEM_RULES)
    quarantine.store(build_priced_lines(Archive(spark, data_dir), in_small_tasks=True))
    return quarantine.held.read().select(*DETAILS.columns, "price", FAILED_RULES_COLUMN)


@query
def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate quarantined orders after applying the customer feed, and release those that now pass."""
    archive = Archive(spark, data_dir)
    customers = get_current_master_data(archive, CUSTOMERS)
    revalidated_df = _build_order_quarantine(archive).replay(
        lambda quarantined_df: with_customer(
            quarantined_df.select(*ORDERS.columns, "raw_date"), customers
        )
    )
    return revalidated_df.select(
        "order_id", "customer_id", "customer_name", "released", FAILED_RULES_COLUMN
    )


@query
def validated_sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart from only the orders and line items that pass all seven rules."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    enriched = {
        ENRICHED_ITEMS: build_priced_lines(archive),
        ENRICHED_ORDERS: build_customer_orders(archive),
    }
    map_concurrently(
        spark,
        lambda name: write_valid_rows(warehouse, name, enriched[name], RULES[name]),
        enriched,
    )
    items, orders = (warehouse.table(ENRICHED, name).read() for name in enriched)
    mart = warehouse.table(MARTS, "sales_overview")
    mart.replace(
        marts.sales_overview(aggregate_order_sales(items, orders, [order_month()]))
    )
    return mart.read().drop("year", "month")


def _build_order_quarantine(archive: Archive) -> Quarantine:
    orders = clean(
        ORDERS.name,
        archive["order_headers"].withColumn("raw_date", F.col("order_date")),
    )
    quarantine = Quarantine(
        Warehouse.temporary(archive.spark), ENRICHED_ORDERS, ORDER_RULES
    )
    quarantine.store(with_customer(orders, archive["customers"]))
    return quarantine
