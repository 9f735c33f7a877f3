"""Streaming queries run against the archive. Feeds land in batches, and each job stops and resumes between them."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    CUSTOMERS,
    DETAILS,
    ENRICHED_ITEMS,
    ENRICHED_ORDERS,
    SOURCES_WITH_FEEDS,
    ORDERS,
    PRODUCTS,
    STREAM_QUARANTINES,
    Source,
)
from tallyhouse.operators.joins import union_with_labels
from tallyhouse.operators.quality import FAILED_RULES_COLUMN
from tallyhouse.plans import marts
from tallyhouse.plans.cleaning import cast_to_declared, clean
from tallyhouse.plans.enrich import (
    ORDER_FOREIGN_KEYS,
    enrich_items,
    enrich_orders,
    with_customer,
    with_product,
)
from tallyhouse.plans.layers import read_marts
from tallyhouse.plans.runs import PipelineRun, read_run_reports
from tallyhouse.plans.sales import order_month, aggregate_order_sales
from tallyhouse.queries.base import query
from tallyhouse.session import map_concurrently
from tallyhouse.sources.archive import Archive, LandingArea
from tallyhouse.sources.warehouse import (
    ENRICHED,
    MARTS,
    OPERATIONS,
    RAW,
    AppendOnlyTable,
    Warehouse,
)
from tallyhouse.streaming.enrich import (
    validate_and_append,
    join_products_as_of_delivery,
    track_rule_counts,
)
from tallyhouse.streaming.ingest import (
    append_deduplicated,
    ingest_raw_layer,
    ingest_with_inferred_types,
    stream_csv,
)
from tallyhouse.streaming.job import read_raw, run_streaming
from tallyhouse.streaming.keyed import OrderTotals, seed_table, upsert_stream
from tallyhouse.streaming.matching import OrderLineMatches
from tallyhouse.streaming.monitors import track_hourly_intake, track_orders_by_country
from tallyhouse.streaming.runner import append_stream


@query
def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming job on the exports and then on the feeds, and return the union of the five marts."""
    warehouse = Warehouse.temporary(spark)
    for landing_root in _land_exports_then_feeds(Archive(spark, data_dir)):
        run_streaming(landing_root, warehouse)
    return marts.union_marts(read_marts(warehouse))


@query
def stream_refresh_latest_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job on the exports and feeds, joining only the latest record for each customer and product."""
    archive = Archive(spark, data_dir)
    landing = LandingArea(spark)
    warehouse = Warehouse.temporary(spark)
    for tables in (archive.exports(), archive.feeds()):
        landing.land_in_order(tables)
        run_streaming(landing.root, warehouse, latest_master_data=True)
    return marts.union_marts(read_marts(warehouse))


@query
def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports and fact feeds with quarantine enabled, and return each row with its target table."""
    warehouse = Warehouse.temporary(spark)
    for landing_root in _land_exports_then_feeds(
        Archive(spark, data_dir), (ORDERS, DETAILS)
    ):
        run_streaming(landing_root, warehouse, quarantine=True)
    table_names = [*STREAM_QUARANTINES, *STREAM_QUARANTINES.values()]
    combined_df = union_with_labels(
        {
            name: spark.table(f"{warehouse.prefix}{ENRICHED}.{name}")
            for name in table_names
        }
    )
    return combined_df.select(
        "table_name", "order_id", "order_detail_id", "line_revenue", FAILED_RULES_COLUMN
    )


@query
def stream_rebuild_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and customers in three runs, rebuilding the enriched orders before the last run."""
    archive = Archive(spark, data_dir)
    landing = LandingArea(spark)
    warehouse = Warehouse.temporary(spark)
    sources = (ORDERS, CUSTOMERS)

    def enrich(rebuild: bool = False) -> None:
        orders, customers = (
            read_raw(warehouse, source, latest_only=True) for source in sources
        )
        enriched_df = with_customer(clean(ORDERS.name, orders), customers).drop(
            *ORDER_FOREIGN_KEYS
        )
        validate_and_append(warehouse, ENRICHED_ORDERS, enriched_df, rebuild=rebuild)

    def run_pipeline(tables: dict[str, DataFrame]) -> None:
        landing.land_in_order(tables)
        ingest_raw_layer(landing.root, warehouse, sources)
        enrich()

    first_batch, second_batch = archive.waves(sources)
    run_pipeline(archive.exports(sources))
    run_pipeline(first_batch)
    enrich(rebuild=True)
    run_pipeline(second_batch)
    return (
        warehouse.append_only(ENRICHED, ENRICHED_ORDERS)
        .read()
        .drop(FAILED_RULES_COLUMN)
    )


@query
def stream_raw_layer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports, then the feeds, then rerun with no new files, and report row counts by run and raw table."""
    warehouse = Warehouse.temporary(spark)
    for landing_root in _land_exports_then_feeds(Archive(spark, data_dir)):
        PipelineRun(warehouse).record(ingest_raw_layer(landing_root, warehouse))
    PipelineRun(warehouse).record(ingest_raw_layer(landing_root, warehouse))
    return read_run_reports(warehouse).select(
        "run_no", "table_name", "new_rows", "total_rows"
    )


@query
def stream_restart_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the line item feed from CSV, restarting the stream after the first file, and return the raw table."""
    feed = Archive(spark, data_dir)["detail_feed"].drop("landed_at")
    landing = LandingArea(spark)
    table = Warehouse.temporary(spark).append_only(RAW, DETAILS.name)
    landing.land_deliveries(DETAILS.name, feed, feed.columns)
    input_dir = landing.folder(DETAILS.name)
    rate_limited_stream = stream_csv(
        spark, input_dir, feed.schema, multi_line=False, files_per_batch=1
    )
    append_stream(rate_limited_stream, table, stop_after_batches=1)
    append_stream(stream_csv(spark, input_dir, feed.schema, multi_line=False), table)
    return table.read()


@query
def stream_schema_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the product files once, and keep it pinned when files with extra columns land."""
    archive = Archive(spark, data_dir)
    landing = LandingArea(spark)
    input_dir = landing.folder(PRODUCTS.name)
    table = Warehouse.temporary(spark).append_only(RAW, PRODUCTS.name)
    landing.land(archive.exports([PRODUCTS]))
    ingest_with_inferred_types(input_dir, table)
    landing.land_deliveries(
        PRODUCTS.name, archive["product_feed"], PRODUCTS.columns + ARRIVAL_SCHEMA.names
    )
    ingest_with_inferred_types(input_dir, table)
    return cast_to_declared(table.read(), PRODUCTS.schema)


@query
def stream_new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an append-only raw table incrementally over three runs, tagging each row with the run that read it."""
    warehouse = Warehouse.temporary(spark)
    raw = warehouse.append_only(RAW, ORDERS.name)
    sink = warehouse.append_only(ENRICHED, "orders_by_run")

    def process_new_rows(run_no: int) -> None:
        stream_df = raw.read_stream().select(
            "row_seq", "delivery_no", "order_id", "order_date"
        )
        append_stream(stream_df.withColumn("run_no", F.lit(run_no)), sink)

    for run_no, (orders,) in enumerate(
        Archive(spark, data_dir).replay("order_feed"), start=1
    ):
        append_stream(orders, raw)
        process_new_rows(run_no)
    process_new_rows(3)
    return sink.read()


@query
def stream_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming orders and flag whether each passes the three order rules."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for (orders,) in archive.replay("order_feed"):
        validate_and_append(warehouse, ENRICHED_ORDERS, enrich_orders(orders, archive))
    return _read_with_validation_status(
        warehouse.append_only(ENRICHED, ENRICHED_ORDERS)
    )


@query
def stream_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming line items and flag whether each passes the four item rules."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for (lines,) in archive.replay("detail_feed"):
        validate_and_append(warehouse, ENRICHED_ITEMS, enrich_items(lines, archive))
    return _read_with_validation_status(warehouse.append_only(ENRICHED, ENRICHED_ITEMS))


@query
def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the monthly mart from the accumulated enriched tables after each streaming run."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    items, orders = (
        warehouse.append_only(ENRICHED, name)
        for name in (ENRICHED_ITEMS, ENRICHED_ORDERS)
    )
    mart = warehouse.table(MARTS, "sales_overview")
    for lines, headers in archive.replay("detail_feed", "order_feed"):
        streams = {
            items: with_product(lines, archive["products"]),
            orders: clean(ORDERS.name, headers),
        }
        map_concurrently(
            spark, lambda pair: append_stream(pair[1], pair[0]), streams.items()
        )
        mart.replace(
            marts.sales_overview(
                aggregate_order_sales(items.read(), orders.read(), [order_month()])
            )
        )
    return mart.read().drop("year", "month")


@query
def stream_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running pass and fail counts per delivery for all seven rules."""
    archive = Archive(spark, data_dir)
    metrics_table = Warehouse.temporary(spark).table(
        OPERATIONS, "rule_counts_by_delivery"
    )
    for orders, lines in archive.replay("order_feed", "detail_feed"):
        streams = {
            ENRICHED_ORDERS: with_customer(
                clean(ORDERS.name, orders), archive["customers"]
            ),
            ENRICHED_ITEMS: with_product(lines, archive["products"]),
        }
        track_rule_counts(streams, metrics_table, by=["delivery_no"])
    return metrics_table.read()


@query
def stream_price_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price streaming line items using the product record as of their delivery. Prices are never restated."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    product_history = warehouse.append_only(RAW, "product_feed")
    items = warehouse.append_only(ENRICHED, ENRICHED_ITEMS)
    for products, lines in archive.replay(
        "product_feed", "detail_feed", one_by_one=True
    ):
        append_stream(products, product_history)
        append_stream(
            join_products_as_of_delivery(
                lines,
                archive["products"],
                product_history.read(),
                archive["detail_feed"],
            ),
            items,
        )
    return items.read().drop("landed_at", "order_detail_id", "order_id")


@query
def stream_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streaming customer feed into a keyed customer table."""
    archive = Archive(spark, data_dir)
    table = Warehouse.temporary(spark).keyed_table(RAW, CUSTOMERS.name, CUSTOMERS.key)
    seed_table(table, archive["customers"])
    for (customers,) in archive.replay("customer_feed"):
        upsert_stream(customers, table, CUSTOMERS.key)
    return table.read().drop(*ARRIVAL_ORDER)


@query
def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streaming line items, dropping exact duplicates regardless of how late they arrive."""
    table = Warehouse.temporary(spark).append_only(RAW, DETAILS.name)
    for (lines,) in Archive(spark, data_dir).replay("detail_feed"):
        append_deduplicated(lines.select(*DETAILS.columns), table)
    return table.read()


@query
def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line item counts and revenue by arrival hour and category."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for (lines,) in archive.replay("detail_feed"):
        hourly_totals = track_hourly_intake(
            warehouse, lines, archive["products"], archive["categories"]
        )
    return hourly_totals


@query
def stream_order_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join line items to order headers that land within 48 hours of them, keeping unmatched line items."""
    matches = OrderLineMatches(Warehouse.temporary(spark))
    for lines, orders in Archive(spark, data_dir).replay("detail_feed", "order_feed"):
        matches.follow(lines, orders)
    return matches.read()


@query
def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running total per order, accounting for duplicate and corrected line items."""
    archive = Archive(spark, data_dir)
    totals = OrderTotals(Warehouse.temporary(spark))
    for (lines,) in archive.replay("detail_feed"):
        totals.follow(lines, archive["products"])
    return totals.read()


@query
def stream_approx_orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain approximate distinct counts of orders and customers per country."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for (orders,) in archive.replay("order_feed"):
        approx_counts = track_orders_by_country(warehouse, orders, archive["customers"])
    return approx_counts


def _land_exports_then_feeds(
    archive: Archive, feed_sources: Sequence[Source] = SOURCES_WITH_FEEDS
) -> Iterator[str]:
    landing = LandingArea(archive.spark)
    landing.land(archive.exports())
    yield landing.root
    map_concurrently(
        archive.spark,
        lambda source: landing.land_deliveries(
            source.name, archive[source.feed], source.columns
        ),
        feed_sources,
    )
    yield landing.root


def _read_with_validation_status(table: AppendOnlyTable) -> DataFrame:
    df = table.read()
    data_columns = [
        name
        for name in df.columns
        if name not in (*ARRIVAL_SCHEMA.names, FAILED_RULES_COLUMN)
    ]
    return df.select(
        "row_seq", *data_columns, F.isnull(FAILED_RULES_COLUMN).alias("passes_rules")
    )
