"""The streaming job: new CSV files to append-only raw tables, validated enriched tables and recomputed marts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    DETAILS,
    ENRICHED_ITEMS,
    ENRICHED_ORDERS,
    ORDERS,
    SOURCES,
    Source,
)
from tallyhouse.operators.changes import get_latest_per_key
from tallyhouse.operators.quality import FAILED_RULES_COLUMN
from tallyhouse.plans.cleaning import cast_to_declared
from tallyhouse.plans.enrich import enrich_items, enrich_orders
from tallyhouse.plans.layers import replace_tables
from tallyhouse.plans.marts import all_marts
from tallyhouse.plans.runs import PipelineRun, write_layer
from tallyhouse.session import map_concurrently
from tallyhouse.sources.scratch import ScratchScope, materialize
from tallyhouse.sources.warehouse import ENRICHED, MARTS, RAW, Warehouse
from tallyhouse.streaming.enrich import validate_and_append, get_validated_table
from tallyhouse.streaming.ingest import ORIGIN_COLUMN, ingest_raw_layer


def run_streaming(
    landing: str,
    warehouse: Warehouse,
    latest_master_data: bool = False,
    valid_only: bool = False,
    quarantine: bool = False,
    rebuild: bool = False,
) -> DataFrame:
    """Update all fifteen tables from the files under ``landing``, and return the run report.

    All raw tables are ingested first, so new facts join to the master data that landed with them. Every stream has its
    own checkpoint, so the job can be stopped at any point and restarted.

    Raw tables aren't deduplicated, so a customer or product sent twice matches twice. With ``latest_master_data``,
    only its latest row is joined. The enriched tables keep every row; ``valid_only`` excludes invalid rows from the
    marts. With ``quarantine``, which must be the same in every run, those rows go to two quarantine tables instead.
    ``rebuild`` re-enriches all raw facts, so that late-arriving master data is applied to existing rows.
    """
    run = PipelineRun(warehouse)
    table_runs = ingest_raw_layer(landing, warehouse)

    with ScratchScope(warehouse.spark):
        raw_dfs = map_concurrently(
            warehouse.spark,
            partial(read_raw, warehouse, latest_only=latest_master_data),
            SOURCES,
        )
        raw_by_name = dict(zip((source.name for source in SOURCES), raw_dfs))
        streams = {
            ENRICHED_ITEMS: enrich_items(raw_by_name[DETAILS.name], raw_by_name),
            ENRICHED_ORDERS: enrich_orders(raw_by_name[ORDERS.name], raw_by_name),
        }
        table_runs += write_layer(
            warehouse,
            ENRICHED,
            streams,
            lambda name: validate_and_append(
                warehouse, name, streams[name], quarantine, rebuild
            ),
        )

        mart_filter = (
            F.isnull(FAILED_RULES_COLUMN) if valid_only or quarantine else F.lit(True)
        )
        items, orders = (
            get_validated_table(warehouse, name, quarantine).read().where(mart_filter)
            for name in streams
        )
        with all_marts(items, orders, products_per_header=False) as marts:
            table_runs += replace_tables(warehouse, MARTS, marts)
    return run.record(table_runs)


def read_raw(
    warehouse: Warehouse, source: Source, latest_only: bool = False
) -> DataFrame:
    """Read a raw table cast to its declared types: facts as a stream, master data as a static DataFrame."""
    table = warehouse.append_only(RAW, source.name)
    df = cast_to_declared(
        table.read_stream() if source.is_fact else table.read(), source.schema
    )
    if source.is_fact or not latest_only:
        return df.drop(*ARRIVAL_SCHEMA.names)
    # Order by the arrival columns if present, then by source file. Column values break ties deterministically.
    arrival_columns = [
        F.col(name).try_cast("long") for name in ARRIVAL_ORDER if name in df.columns
    ]
    return materialize(
        get_latest_per_key(
            df, source.key, [*arrival_columns, ORIGIN_COLUMN, *source.columns]
        )
    )
