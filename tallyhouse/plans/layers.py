"""Pipeline steps that load the raw, enriched and mart layers. Tables within a layer are written concurrently."""

import dataclasses
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.model import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    ENRICHED_ITEMS,
    ENRICHED_ORDERS,
    RULES,
    SOURCES,
    Source,
)
from tallyhouse.operators.changes import INSERTED, UNCHANGED, UPDATED
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.merge import (
    SchemaMismatchError,
    WriteResult,
    merge_into,
    merge_recomputed,
)
from tallyhouse.plans import marts
from tallyhouse.plans.enrich import RawTables, enrich_items, enrich_orders
from tallyhouse.plans.incremental import EnrichedItems, EnrichedOrders
from tallyhouse.plans.runs import PipelineRun, TableRun, write_layer
from tallyhouse.plans.validation import OnFailure, Quarantine, write_valid_rows
from tallyhouse.sources.inference import (
    infer_widened_types,
    find_lossy_casts,
    parse_text_columns,
)
from tallyhouse.sources.landing import find_landed_files, read_landed
from tallyhouse.sources.partitioning import Partitioning, by_hash
from tallyhouse.sources.warehouse import (
    ENRICHED,
    HIDDEN_COLUMN_PREFIX,
    MARTS,
    RAW,
    Snapshot,
    Table,
    Warehouse,
)

CHANGED_IN_RUN_COLUMN = f"{HIDDEN_COLUMN_PREFIX}changed_in_run"

# Marts whose size scales with the number of customers or products.
_LARGE_MARTS = ("customer_geography", "product_performance")


def get_raw_table(warehouse: Warehouse, source: Source) -> Table:
    """Return a source's raw table. Fact tables are range-partitioned by key so upserts don't rewrite old ranges."""
    return (
        warehouse.keyed_table(RAW, source.name, source.key)
        if source.is_fact
        else warehouse.table(RAW, source.name)
    )


def get_rejected_lines_table(warehouse: Warehouse, source: Source) -> Table:
    """Return the table of a source's malformed input lines, each with its ``fault`` and the run that rejected it."""
    return warehouse.table(
        RAW, f"{source.name}_rejected", Partitioning(F.col("run_no"))
    )


def get_merged_mart_table(warehouse: Warehouse, name: str) -> Table:
    """Return a mart table with the partitioning used for merges. Large marts are hash-bucketed by key."""
    keys = marts.MART_SPECS[name].keys
    return warehouse.table(MARTS, name, by_hash(keys) if name in _LARGE_MARTS else None)


def load_raw_layer(
    landing_dir: str,
    warehouse: Warehouse,
    run_no: int,
    sources: Sequence[Source] = SOURCES,
    reject_bad_lines: bool = False,
) -> list[TableRun]:
    """Create or upsert each raw table from its landed files. Arrival columns, if present, determine the latest row.

    Types of undeclared columns are inferred on the first load, and later files must conform to them. A malformed line
    fails its table's load unless ``reject_bad_lines`` is set, in which case it is quarantined and overwrites no row.

    Tables that have already loaded the same files in the same run are skipped, so a failed run is safe to retry.
    """
    sources_by_name = {source.name: source for source in sources}

    def load_table(name: str) -> WriteResult:
        source = sources_by_name[name]
        table = get_raw_table(warehouse, sources_by_name[name])
        files = find_landed_files(warehouse.spark, landing_dir, source)
        landed = read_landed(warehouse.spark, files.path, source, reject_bad_lines)
        order_by = (
            ARRIVAL_ORDER if set(ARRIVAL_ORDER) <= set(landed.rows.columns) else ()
        )
        incoming_df = landed.rows.drop(
            *[name for name in ARRIVAL_SCHEMA.names if name not in order_by]
        )
        stamp = f"run {run_no} of {files.fingerprint()}"
        result = merge_into(
            table,
            _with_inferred_types(incoming_df, source, table),
            source.key,
            order_by,
            stamp,
        )
        if landed.rejected is None:
            return result
        rejected_df = landed.rejected.withColumn("run_no", F.lit(run_no))
        snapshot = get_rejected_lines_table(warehouse, source).replace_partitions(
            rejected_df, [str(run_no)]
        )
        return dataclasses.replace(
            result,
            delivery={**result.delivery, "rejected_lines": snapshot.written_rows},
        )

    return write_layer(warehouse, RAW, sources_by_name, load_table)


def read_layer(
    warehouse: Warehouse, layer: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    return {name: warehouse.table(layer, name).read() for name in names}


def replace_tables(
    warehouse: Warehouse, layer: str, tables: Mapping[str, DataFrame]
) -> list[TableRun]:
    """Create or replace each named table of a layer."""
    return _replace_each(
        warehouse,
        layer,
        tables,
        lambda name: warehouse.table(layer, name).replace(tables[name]),
    )


def write_enriched_tables(
    warehouse: Warehouse, raw: RawTables, on_failure: OnFailure = OnFailure.KEEP
) -> list[TableRun]:
    """Rebuild and overwrite both enriched tables from the given raw tables."""
    enriched = {
        ENRICHED_ORDERS: enrich_orders(raw["order_headers"], raw),
        ENRICHED_ITEMS: enrich_items(raw["order_details"], raw),
    }

    def write_table(name: str) -> Snapshot:
        if on_failure is OnFailure.DROP:
            return write_valid_rows(warehouse, name, enriched[name], RULES[name])
        if on_failure is OnFailure.QUARANTINE:
            return Quarantine(warehouse, name, RULES[name]).store(enriched[name])
        return warehouse.table(ENRICHED, name).replace(enriched[name])

    return _replace_each(warehouse, ENRICHED, enriched, write_table)


def build_enriched_layer(
    warehouse: Warehouse, on_failure: OnFailure = OnFailure.KEEP
) -> list[TableRun]:
    """Rebuild the enriched tables from the stored raw tables."""
    return write_enriched_tables(
        warehouse,
        read_layer(warehouse, RAW, [source.name for source in SOURCES]),
        on_failure,
    )


def merge_enriched_layer(warehouse: Warehouse) -> list[TableRun]:
    """Like ``build_enriched_layer``, but re-enrich only rows whose fact or dimension data changed."""
    raw_tables = {source.name: get_raw_table(warehouse, source) for source in SOURCES}
    tables = {
        enriched.name: enriched
        for enriched in (EnrichedOrders(warehouse), EnrichedItems(warehouse))
    }
    return write_layer(
        warehouse, ENRICHED, tables, lambda name: tables[name].catch_up(raw_tables)
    )


def build_mart_layer(warehouse: Warehouse) -> list[TableRun]:
    """Recompute and overwrite the marts from the stored enriched tables."""
    with marts.all_marts(*_read_enriched_items_and_orders(warehouse)) as recomputed:
        return replace_tables(warehouse, MARTS, recomputed)


def merge_mart_layer(warehouse: Warehouse) -> list[TableRun]:
    """Like ``build_mart_layer``, but report how many groups changed and rewrite only the buckets that contain them.

    The hidden ``CHANGED_IN_RUN_COLUMN`` records the last run that inserted a group or changed its revenue, order count
    or quantity.
    """
    run_no = F.lit(PipelineRun(warehouse).number)
    with marts.all_marts(*_read_enriched_items_and_orders(warehouse)) as recomputed:

        def merge_mart(name: str) -> WriteResult:
            table = get_merged_mart_table(warehouse, name)
            spec = marts.MART_SPECS[name]
            if not table.exists():
                row_count = table.replace(
                    recomputed[name].withColumn(CHANGED_IN_RUN_COLUMN, run_no)
                ).written_rows
                return WriteResult("created", row_count, row_count)
            if CHANGED_IN_RUN_COLUMN not in table.snapshot().schema.names:
                table.replace(
                    table.read().withColumn(CHANGED_IN_RUN_COLUMN, run_no - 1)
                )
            compare_cols = [*spec.keys, "total_revenue", "total_orders", spec.quantity]
            existing_df = table.read(with_hidden=True).select(
                *compare_cols, CHANGED_IN_RUN_COLUMN
            )
            joined_df = null_safe_join(
                recomputed[name], existing_df, compare_cols, "left"
            )
            versioned_df = joined_df.withColumn(
                CHANGED_IN_RUN_COLUMN, F.coalesce(CHANGED_IN_RUN_COLUMN, run_no)
            )
            counts_by_kind = dict(
                merge_recomputed(table, versioned_df, spec.keys)
                .groupBy("change_kind")
                .count()
                .collect()
            )
            counts = [
                counts_by_kind.get(kind, 0) for kind in (INSERTED, UPDATED, UNCHANGED)
            ]
            return WriteResult("merged", sum(counts), *counts)

        return write_layer(warehouse, MARTS, recomputed, merge_mart)


def build_product_revenue(warehouse: Warehouse) -> list[TableRun]:
    """Rebuild the product revenue mart, the only mart that depends solely on raw products and line items."""
    raw = read_layer(warehouse, RAW, ["order_details", "products"])
    revenue = marts.product_revenue(raw["order_details"], raw["products"]).select(
        "product_id",
        "line_count",
        "total_quantity_sold",
        "total_revenue",
        "total_orders",
    )
    return replace_tables(warehouse, MARTS, {"product_revenue": revenue})


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    return read_layer(warehouse, MARTS, list(marts.MART_SPECS))


def _read_enriched_items_and_orders(warehouse: Warehouse) -> Iterable[DataFrame]:
    return read_layer(warehouse, ENRICHED, [ENRICHED_ITEMS, ENRICHED_ORDERS]).values()


def _replace_each(
    warehouse: Warehouse,
    layer: str,
    names: Iterable[str],
    write_table: Callable[[str], Snapshot],
) -> list[TableRun]:
    """Overwrite each named table using ``write_table``. Row counts come from the write metrics."""

    def replace_table(name: str) -> WriteResult:
        old_count = warehouse.table(layer, name).row_count()
        return WriteResult.of_replacement(old_count, write_table(name).written_rows)

    return write_layer(warehouse, layer, names, replace_table)


def _with_inferred_types(
    incoming_df: DataFrame, source: Source, table: Table
) -> DataFrame:
    """Cast undeclared columns to their types in the existing table, or to inferred types if the table is new."""
    undeclared_cols = [
        name for name in incoming_df.columns if name not in source.feed_schema.names
    ]
    if not undeclared_cols:
        return incoming_df
    if table.exists():
        types = {
            column.name: column.dataType
            for column in table.snapshot().schema
            if column.name in undeclared_cols
        }
        if lossy_casts := find_lossy_casts(incoming_df, types):
            raise SchemaMismatchError(
                f"The delivery holds values that don't fit {table.qualified_name}: {lossy_casts}"
            )
    else:
        types = infer_widened_types(incoming_df.select(*undeclared_cols))
    return parse_text_columns(
        incoming_df, StructType([StructField(*column) for column in types.items()])
    )
