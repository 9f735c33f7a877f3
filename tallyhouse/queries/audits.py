"""Audits of the raw tables, and reconciliations of the marts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import SOURCES_WITH_FEEDS, FOREIGN_KEYS, SOURCES
from tallyhouse.operators.joins import union_with_labels
from tallyhouse.operators.profiling import (
    ForeignKey,
    audit_foreign_keys,
    audit_primary_key,
    describe_columns,
)
from tallyhouse.plans import audits
from tallyhouse.plans.enrich import build_dated_orders, build_priced_lines
from tallyhouse.queries.base import query
from tallyhouse.session import map_concurrently
from tallyhouse.sources.archive import Archive


@query
def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count, columns, data types and null counts of every export, using the files' own schemas."""
    archive = Archive(spark, data_dir)
    names = [source.name for source in SOURCES]
    profiles = map_concurrently(
        spark,
        lambda name: describe_columns(spark.read.parquet(archive.path(name))),
        names,
    )
    return union_with_labels(dict(zip(names, profiles)))


@query
def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting primary keys in every export."""
    archive = Archive(spark, data_dir)
    return union_with_labels(
        {
            source.name: audit_primary_key(archive[source.name], source.key)
            for source in SOURCES
        }
    )


@query
def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned references for each foreign key."""
    foreign_keys = [
        ForeignKey(source.name, column, target.name, target.key)
        for source, column, target in FOREIGN_KEYS
    ]
    return audit_foreign_keys(Archive(spark, data_dir), foreign_keys)


@query
def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are excluded from all marts because they have no line items."""
    archive = Archive(spark, data_dir)
    return audits.find_orders_without_lines(
        build_dated_orders(archive), archive["order_details"]
    )


@query
def customer_namesake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer mart rows that merge multiple customers with the same name, city and country."""
    archive = Archive(spark, data_dir)
    return audits.find_customer_name_collisions(
        archive["customers"], archive["order_headers"], archive["order_details"]
    )


@query
def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line revenue with dated mart revenue by cause: orphaned lines, undated orders and duplicate headers."""
    archive = Archive(spark, data_dir)
    return audits.reconcile_revenue(
        build_priced_lines(archive), build_dated_orders(archive)
    )


@query
def conflicting_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting duplicate headers, and the revenue that the marts overcount for each."""
    archive = Archive(spark, data_dir)
    return audits.find_conflicting_headers(
        archive["order_headers"], archive["order_details"], archive["products"]
    )


@query
def price_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much price changes in the product feed restate each product's historical revenue."""
    archive = Archive(spark, data_dir)
    return audits.compute_price_restatement(
        archive["order_details"], archive["products"], archive["product_feed"]
    )


@query
def batch_stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch and streaming jobs' results per product for the same deliveries."""
    archive = Archive(spark, data_dir)
    return audits.compute_batch_stream_drift(
        archive["order_details"],
        archive["detail_feed"],
        archive["products"],
        archive["product_feed"],
    )


@query
def order_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new orders by delivery and by the lag in days between order date and arrival."""
    archive = Archive(spark, data_dir)
    return audits.compute_order_arrival_lag(
        archive["order_headers"], archive["order_feed"]
    )


@query
def feed_landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps: consecutive hours in which no file arrived for a feed."""
    archive = Archive(spark, data_dir)
    return audits.find_ingestion_gaps(
        {source.feed: archive[source.feed] for source in SOURCES_WITH_FEEDS}
    )
