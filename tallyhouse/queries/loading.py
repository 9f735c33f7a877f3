"""Queries that ingest landed CSV files and run the batch job, layer by layer and end to end."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import (
    CUSTOMERS,
    ENRICHED_ITEMS,
    ENRICHED_ORDERS,
    SOURCES_WITH_FEEDS,
    PRODUCTS,
    SOURCES,
    Source,
)
from tallyhouse.operators.joins import union_with_labels
from tallyhouse.operators.key_filter import KeyFilter
from tallyhouse.operators.merge import MergeRejectedError
from tallyhouse.operators.profiling import count_values
from tallyhouse.plans import layers, marts
from tallyhouse.plans.batch import MERGED_LAYERS, run_batch
from tallyhouse.plans.runs import read_run_reports, with_layer_totals
from tallyhouse.queries.base import delivered_rows, get_latest_records, query
from tallyhouse.session import map_concurrently
from tallyhouse.sources.archive import Archive, LandingArea
from tallyhouse.sources.csv import read_csv, read_csv_as_text
from tallyhouse.sources.inference import profile_stored_columns, profile_text_columns
from tallyhouse.sources.warehouse import ENRICHED, MARTS, RAW, Warehouse

logger = logging.getLogger(__name__)


@query
def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exports as CSV, read them without a schema, and report each column's inferred type."""
    exports = Archive(spark, data_dir).exports()
    landing = LandingArea(spark)
    landing.land(exports)
    profiles = map_concurrently(
        spark,
        lambda name: profile_text_columns(
            read_csv_as_text(spark, landing.folder(name))
        ),
        exports,
    )
    report = union_with_labels(dict(zip(exports, profiles)))
    return report.select(
        "table_name", "column_name", "column_no", "inferred_kind", "row_count"
    )


@query
def csv_to_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customers as CSV and convert the files to a raw Parquet table, preserving all values."""
    landing = LandingArea(spark)
    landing.land(Archive(spark, data_dir).exports([CUSTOMERS]))
    table = layers.get_raw_table(Warehouse.temporary(spark), CUSTOMERS)
    table.replace(read_csv(spark, landing.folder(CUSTOMERS.name), CUSTOMERS.schema))
    return table.read()


@query
def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the products table, overwrite it with the latest feed rows, and read it back through the catalog."""
    archive = Archive(spark, data_dir)
    table = layers.get_raw_table(Warehouse.temporary(spark), PRODUCTS)
    table.replace(archive["products"])
    table.replace(get_latest_records(archive, PRODUCTS))
    return spark.table(table.qualified_name)


@query
def raw_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports, load the feeds, replay the same feeds, and report on each of the three runs."""
    archive = Archive(spark, data_dir)
    landing = LandingArea(spark)
    warehouse = Warehouse.temporary(spark)
    deliveries = {
        source.name: delivered_rows(archive, source) for source in SOURCES_WITH_FEEDS
    }
    for batch in (archive.exports(), deliveries, {}):
        landing.land(batch)
        run_batch(landing.root, warehouse, downstream=())
    reports = with_layer_totals(read_run_reports(warehouse))
    return reports.select("run_no", "table_name", "status", "new_rows", "total_rows")


@query
def enriched_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched layer from stored raw tables, and return row, non-null and distinct counts per column."""
    warehouse = Warehouse.temporary(spark)
    layers.replace_tables(warehouse, RAW, Archive(spark, data_dir).exports())
    layers.build_enriched_layer(warehouse)
    enriched_tables = layers.read_layer(
        warehouse, ENRICHED, [ENRICHED_ORDERS, ENRICHED_ITEMS]
    )
    return union_with_labels(
        {name: count_values(df) for name, df in enriched_tables.items()}
    )


@query
def mart_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five marts from stored enriched tables, and return control totals for the written marts."""
    warehouse = Warehouse.temporary(spark)
    layers.write_enriched_tables(warehouse, Archive(spark, data_dir))
    layers.build_mart_layer(warehouse)
    return marts.compute_control_totals(layers.read_marts(warehouse))


@query
def batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job on the exports and then on the feeds, and return the rows of all five marts."""
    return marts.union_marts(
        layers.read_marts(_build_refreshed_warehouse(Archive(spark, data_dir)))
    )


@query
def batch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both ``batch_refresh`` runs by table and layer; overwritten tables show only net new and total rows."""
    reports = with_layer_totals(
        read_run_reports(_build_refreshed_warehouse(Archive(spark, data_dir)))
    )
    count_columns = ["new_rows", "updated_rows", "unchanged_rows", "total_rows"]
    return reports.select("run_no", "layer", "table_name", "status", *count_columns)


@query
def batch_merge_every_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports and two feed batches into all layers; return mart rows with the run that last changed them."""
    archive = Archive(spark, data_dir)
    landing = LandingArea(spark)
    warehouse = Warehouse.temporary(spark)
    for batch in (archive.exports(), *archive.waves()):
        landing.land(batch)
        run_batch(landing.root, warehouse, downstream=MERGED_LAYERS)
    mart_tables = {
        name: warehouse.table(MARTS, name).read(with_hidden=True)
        for name in marts.MART_SPECS
    }
    return marts.union_marts(
        mart_tables, F.col(layers.CHANGED_IN_RUN_COLUMN).alias("changed_in_run")
    )


@query
def reload_full_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full exports twice unchanged, then once with the feeds applied, and report change counts per run."""
    archive = Archive(spark, data_dir)
    landing = LandingArea(spark)
    warehouse = Warehouse.temporary(spark)

    def build_updated_export(source: Source) -> DataFrame:
        feed_keys = KeyFilter(
            archive[source.feed].select(source.key).distinct(), source.key
        )
        return feed_keys.lookup(archive[source.name], "left_anti").union(
            delivered_rows(archive, source)
        )

    for batch in (
        archive.exports(),
        {},
        {source.name: build_updated_export(source) for source in SOURCES_WITH_FEEDS},
    ):
        landing.land(batch)
        run_batch(landing.root, warehouse, downstream=())
    id_counts = [
        "new_ids",
        "updated_rows AS updated_ids",
        "unchanged_rows AS unchanged_ids",
    ]
    return read_run_reports(warehouse).selectExpr(
        "run_no", "table_name", "incoming_rows", *id_counts, "total_rows"
    )


@query
def load_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports and feeds given only table names and keys, and profile the stored column types and values."""
    archive = Archive(spark, data_dir)
    landing = LandingArea(spark)
    warehouse = Warehouse.temporary(spark)
    untyped_sources = [Source.undeclared(source.name, source.key) for source in SOURCES]
    landing.land(archive.exports(), emptyValue="")
    run_batch(landing.root, warehouse, untyped_sources, downstream=())

    deliveries = {
        source.name: delivered_rows(archive, source) for source in SOURCES_WITH_FEEDS
    }
    landing.land(deliveries, emptyValue="")
    try:
        run_batch(
            landing.root,
            warehouse,
            [src for src in untyped_sources if src.name in deliveries],
            downstream=(),
        )
    except MergeRejectedError as error:
        logger.warning("The other tables were loaded. %s", error)
    raw_tables = layers.read_layer(warehouse, RAW, [source.name for source in SOURCES])
    return union_with_labels(
        {name: profile_stored_columns(df) for name, df in raw_tables.items()}
    )


def _build_refreshed_warehouse(archive: Archive) -> Warehouse:
    landing = LandingArea(archive.spark)
    warehouse = Warehouse.temporary(archive.spark)
    for batch in (archive.exports(), archive.feeds()):
        landing.land(batch)
        run_batch(landing.root, warehouse)
    return warehouse
