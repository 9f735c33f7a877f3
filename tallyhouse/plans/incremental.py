"""Incrementally maintained downstream tables whose contents match those of a full rebuild."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import (
    CATEGORIES,
    CUSTOMERS,
    DETAILS,
    EMPLOYEES,
    ENRICHED_ITEMS,
    ENRICHED_ORDERS,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
    Source,
)
from tallyhouse.operators.changes import upsert
from tallyhouse.operators.joins import (
    HotKeys,
    lookup,
    build_key_range_filter,
    union_by_name,
)
from tallyhouse.operators.key_filter import KeyFilter
from tallyhouse.operators.merge import WriteResult
from tallyhouse.plans import marts
from tallyhouse.plans.cleaning import clean
from tallyhouse.plans.enrich import (
    ORDER_FOREIGN_KEYS,
    RawTables,
    build_dated_orders,
    join_order_dimensions,
    enrich_items,
    build_priced_lines,
    with_product,
)
from tallyhouse.plans.sales import order_month, aggregate_order_sales
from tallyhouse.session import map_concurrently
from tallyhouse.sources.partitioning import by_value
from tallyhouse.sources.scratch import ScratchScope, materialize, materialize_with_count
from tallyhouse.sources.warehouse import (
    ENRICHED,
    HIDDEN_COLUMN_PREFIX,
    MARTS,
    Table,
    Warehouse,
)

_RAW_VERSIONS_KEY = "raw_versions"


@dataclass(frozen=True)
class EnrichedFacts(ABC):
    """An enriched fact table that is range-partitioned by the fact key and retains each row's foreign keys."""

    warehouse: Warehouse

    name: ClassVar[str]
    facts: ClassVar[Source]
    master_data: ClassVar[tuple[Source, ...]]

    @property
    def table(self) -> Table:
        return self.warehouse.keyed_table(ENRICHED, self.name, self.facts.key)

    def read(self) -> DataFrame:
        return self.table.read()

    def rebuild(self, raw: RawTables, notes: Mapping | None = None) -> WriteResult:
        old_count = self.table.row_count()
        facts = raw[self.facts.name]
        new_count = self.table.replace(
            self._enrich(clean(self.facts.name, facts), raw), None, notes, facts
        ).written_rows
        return WriteResult.of_replacement(old_count, new_count)

    def merge(
        self,
        incoming: RawTables,
        raw: RawTables,
        stamp: str | None = None,
        notes: Mapping | None = None,
    ) -> WriteResult:
        """Re-enrich the facts affected by incoming fact or dimension rows, and overwrite their partitions.

        ``incoming`` maps table names to cleaned rows, with at most one row per fact key. ``raw`` holds the dimensions
        with the delivery already applied. Repeating the last ``stamp`` is a no-op, so a retry does not duplicate facts
        with null keys.
        """
        updated_count = enriched_count = 0
        if not self.table.has_applied(stamp):
            with ScratchScope(self.warehouse.spark):
                updated_count, enriched_count = self._merge(
                    incoming, raw, stamp, notes or {}
                )
        total = self.table.row_count()
        return WriteResult(
            "merged",
            total,
            enriched_count - updated_count,
            updated_count,
            total - enriched_count,
        )

    def catch_up(self, raw_tables: Mapping[str, Table]) -> WriteResult:
        """Merge all upserts made to the raw tables since the last call, even if they span multiple runs.

        Changes are derived from the rewritten directories. Falls back to a full rebuild if those no longer exist or
        rows were deleted.
        """
        tables = {
            source.name: raw_tables[source.name]
            for source in (self.facts, *self.master_data)
        }
        notes = {
            _RAW_VERSIONS_KEY: {
                name: table.snapshot().version for name, table in tables.items()
            }
        }
        raw = {name: table.read() for name, table in tables.items()}
        applied_versions = (
            self.table.snapshot().notes.get(_RAW_VERSIONS_KEY)
            if self.table.is_stored_as_declared()
            else None
        )
        if not applied_versions:
            return self.rebuild(raw, notes)

        def read_changes(source: Source) -> DataFrame | None:
            rewritten = tables[source.name].rewritten_since(
                applied_versions[source.name]
            )
            return rewritten and _derive_upserts(source, *rewritten)

        with ScratchScope(self.warehouse.spark):
            try:
                changes = map_concurrently(
                    self.warehouse.spark, read_changes, (self.facts, *self.master_data)
                )
            except (FileNotFoundError, _NonUpsertChangeError):
                return self.rebuild(raw, notes)
            return self.merge(
                {name: df for name, df in zip(tables, changes) if df}, raw, notes=notes
            )

    def _merge(
        self, incoming: RawTables, raw: RawTables, stamp: str | None, notes: Mapping
    ) -> tuple[int, int]:
        """Apply the merge and return the counts of stale rows replaced and of newly enriched rows."""
        table, key = self.table, self.facts.key
        facts = incoming.get(self.facts.name) or clean(
            self.facts.name, raw[self.facts.name]
        ).limit(0)
        stale_keys = self._outdated_references(incoming, raw)
        scan_partitions = None if stale_keys else table.partitions_of(facts)
        stale_keys = {
            column: KeyFilter(materialize(ids.toDF(column).distinct()), column)
            for column, ids in {key: facts.select(key), **stale_keys}.items()
        }
        hot_keys = HotKeys(table.read(scan_partitions, with_hidden=True))

        def flag_stale_rows(partitions: set[str] | None) -> DataFrame:
            df = table.read(partitions, with_hidden=True)
            for column, key_filter in stale_keys.items():
                df = key_filter.flag(df, f"new_{column}", hot_keys)
            return df.withColumn(
                "_stale",
                F.coalesce(*[f"new_{column}" for column in stale_keys], F.lit(False)),
            )

        target_cols = table.snapshot().schema.names
        fact_cols = [
            F.col(name if name in target_cols else HIDDEN_COLUMN_PREFIX + name).alias(
                name
            )
            for name in facts.columns
        ]
        stale_df, stale_count = materialize_with_count(
            flag_stale_rows(scan_partitions).where("_stale").select(*fact_cols)
        )
        upserted_df, upserted_count = materialize_with_count(
            upsert(stale_df, facts, key)
        )
        if partitions := table.partitions_of(upserted_df):
            merged_df = union_by_name(
                [
                    flag_stale_rows(partitions).where("NOT _stale"),
                    self._enrich(upserted_df, raw),
                ]
            )
            table.replace_partitions(
                merged_df.select(*target_cols), partitions, stamp, notes
            )
        else:
            table.confirm(stamp, notes)
        return stale_count, upserted_count

    @abstractmethod
    def _enrich(self, cleaned_df: DataFrame, raw: RawTables) -> DataFrame:
        """Return the enriched rows to write. All fact columns must be retained, as hidden columns if necessary."""

    @abstractmethod
    def _outdated_references(
        self, incoming: RawTables, raw: RawTables
    ) -> dict[str, DataFrame]:
        """Map each stored foreign key column to the ids whose dimension attributes the delivery may have changed."""


class EnrichedOrders(EnrichedFacts):
    name, facts, master_data = ENRICHED_ORDERS, ORDERS, (CUSTOMERS, EMPLOYEES, SHIPPERS)

    def update(
        self,
        incoming_orders: DataFrame,
        incoming_customers: DataFrame,
        raw: RawTables,
        stamp: str | None = None,
    ) -> WriteResult:
        """Apply incoming raw orders and customers using ``merge``."""
        incoming = {
            ORDERS.name: clean(ORDERS.name, incoming_orders),
            CUSTOMERS.name: incoming_customers,
        }
        return self.merge(incoming, raw, stamp)

    def _enrich(self, cleaned_df: DataFrame, raw: RawTables) -> DataFrame:
        return join_order_dimensions(cleaned_df, raw).withColumnsRenamed(
            {key: HIDDEN_COLUMN_PREFIX + key for key in ORDER_FOREIGN_KEYS}
        )

    def _outdated_references(
        self, incoming: RawTables, raw: RawTables
    ) -> dict[str, DataFrame]:
        sources = [source for source in self.master_data if source.name in incoming]
        return {
            HIDDEN_COLUMN_PREFIX + source.key: incoming[source.name].select(source.key)
            for source in sources
        }


class EnrichedItems(EnrichedFacts):
    name, facts, master_data = (
        ENRICHED_ITEMS,
        DETAILS,
        (PRODUCTS, CATEGORIES, SUPPLIERS),
    )

    def _enrich(self, cleaned_df: DataFrame, raw: RawTables) -> DataFrame:
        return enrich_items(cleaned_df, raw)

    def _outdated_references(
        self, incoming: RawTables, raw: RawTables
    ) -> dict[str, DataFrame]:
        product_dim = clean(PRODUCTS.name, raw[PRODUCTS.name])
        affected_products = [
            lookup(
                product_dim,
                incoming[source.name].select(source.key).distinct(),
                source.key,
                "left_semi",
            )
            for source in self.master_data
            if source.name in incoming
        ]
        return (
            {PRODUCTS.key: union_by_name(affected_products).select(PRODUCTS.key)}
            if affected_products
            else {}
        )


class _NonUpsertChangeError(Exception):
    """Raised when a raw table change is not an upsert: rows were deleted, or several were added for one key."""


def _derive_upserts(
    source: Source, before: DataFrame, after: DataFrame
) -> DataFrame | None:
    """Return the cleaned upserts that turn ``before`` into ``after``, or None if they match on the columns in use."""
    before, after = (
        clean(source.name, df).drop("birth_date") for df in (before, after)
    )
    versions = union_by_name(
        [before.withColumn("_old", F.lit(1)), after.withColumn("_new", F.lit(1))]
    )
    row_counts = versions.groupBy(*after.columns).agg(
        F.count("_old").alias("_old"), F.count("_new").alias("_new")
    )
    diff, count = materialize_with_count(
        row_counts.where("_old != _new").withColumn("_gain", F.expr("_new - _old"))
    )
    key_stats = diff.groupBy(F.col(source.key).alias("id")).agg(
        F.sum("_gain").alias("gain"),
        F.sum("_old").alias("old"),
        F.count_if(F.col("_gain") > 0).alias("arrived"),
    )
    is_upsert = "arrived = 1 AND (gain = 0 OR (gain = 1 AND old = 0))"
    non_upsert_keys = key_stats.where(f"id IS NOT NULL AND NOT ({is_upsert})").select(
        "id"
    )
    if (
        count
        and not non_upsert_keys.union(
            diff.where(f"{source.key} IS NULL AND _gain < 0").select(source.key)
        ).isEmpty()
    ):
        raise _NonUpsertChangeError(source.name)
    copy_indices = F.sequence(
        F.lit(1), F.when(F.isnull(source.key), F.col("_gain")).otherwise(1)
    )
    return (
        diff.where("_gain > 0")
        .withColumn("_copy", F.explode(copy_indices))
        .select(*after.columns)
        if count
        else None
    )


@dataclass(frozen=True)
class MonthlySales:
    """The monthly sales mart, maintained incrementally from a per-order sales table partitioned by month.

    A delivery changes a few orders in that table. Only the months containing their old or new rows are read and
    re-aggregated. Prices are assumed to be fixed, so use ``rebuild`` when products change, or when a delivery affects
    a large share of all orders.
    """

    warehouse: Warehouse

    @property
    def mart(self) -> Table:
        return self.warehouse.table(MARTS, "sales_overview")

    @property
    def per_order(self) -> Table:
        return self.warehouse.table(
            ENRICHED, "order_sales_by_month", by_value(F.col("year_month"))
        )

    def rebuild(self, raw: RawTables) -> None:
        self.per_order.replace(
            aggregate_order_sales(
                build_priced_lines(raw), build_dated_orders(raw), [order_month()]
            )
        )
        self.mart.replace(marts.sales_overview(self.per_order.read()), self._stamp())

    def update(
        self, raw: RawTables, incoming_orders: DataFrame, incoming_lines: DataFrame
    ) -> set[str]:
        """Apply a delivery with at most one row per id. ``raw`` must hold the tables as they were before it.

        Returns the months that were recomputed. A failed call is safe to retry.
        """
        with ScratchScope(self.warehouse.spark):
            return self._update(raw, incoming_orders, incoming_lines)

    def _update(
        self, raw: RawTables, incoming_orders: DataFrame, incoming_lines: DataFrame
    ) -> set[str]:
        mart_is_current = self.mart.has_applied(self._stamp())
        affected_orders = _AffectedOrders(
            raw["order_details"], incoming_orders, incoming_lines
        )
        incoming = {DETAILS.name: incoming_lines, ORDERS.name: incoming_orders}

        def upsert_affected_rows(source: Source) -> DataFrame:
            existing_df = materialize(affected_orders.rows_in(raw[source.name]))
            return materialize(upsert(existing_df, incoming[source.name], source.key))

        lines, orders = map_concurrently(
            self.warehouse.spark, upsert_affected_rows, (DETAILS, ORDERS)
        )
        items = with_product(lines, raw["products"])
        new_sales = materialize(
            aggregate_order_sales(items, clean(ORDERS.name, orders), [order_month()])
        )

        old_sales = affected_orders.rows_in(self.per_order.read())
        months = self.per_order.partitions_of(old_sales.unionByName(new_sales))
        unaffected_sales = affected_orders.other_rows_in(self.per_order.read(months))
        self.per_order.replace_partitions(
            unaffected_sales.unionByName(new_sales), months
        )

        if mart_is_current:
            unaffected_months = self.mart.read().where(
                ~self.per_order.partition_label.isin(*months)
            )
            mart = unaffected_months.unionByName(
                marts.sales_overview(self.per_order.read(months))
            )
        else:
            # A previous call failed between the two writes. Its affected months are unknown, so recompute all months.
            mart = marts.sales_overview(self.per_order.read())
        self.mart.replace(mart, self._stamp())
        return months

    def _stamp(self) -> str:
        return f"order sales version {self.per_order.snapshot().version}"


class _AffectedOrders:
    """The orders that gain or lose a line or header in a delivery. Lines with a null order id count as one order.

    Scans are filtered to the relevant key ranges. Ids increase over time, so files of older orders are skipped.
    """

    def __init__(
        self,
        existing_lines: DataFrame,
        incoming_orders: DataFrame,
        incoming_lines: DataFrame,
    ):
        candidate_lines = existing_lines.where(
            build_key_range_filter(
                incoming_lines.dropna(subset=DETAILS.key), DETAILS.key
            )
        )
        replaced_lines = lookup(
            candidate_lines, incoming_lines, DETAILS.key, "left_semi"
        )
        headers = incoming_orders.where(F.isnotnull("order_id"))
        order_ids = [
            df.select("order_id") for df in (headers, incoming_lines, replaced_lines)
        ]
        self._ids = materialize(
            union_by_name(order_ids).distinct().withColumn("_touched", F.lit(True))
        )
        self._nearby = build_key_range_filter(self._ids, "order_id")

    def rows_in(self, df: DataFrame) -> DataFrame:
        return (
            self._marked(df.where(self._nearby)).where("_touched").select(*df.columns)
        )

    def other_rows_in(self, df: DataFrame) -> DataFrame:
        return self._marked(df).where("NOT _touched").select(*df.columns)

    def _marked(self, df: DataFrame) -> DataFrame:
        is_affected = F.coalesce(
            "_touched", F.isnull("order_id") & self._nearby, F.lit(False)
        )
        return lookup(df, self._ids, "order_id").withColumn("_touched", is_affected)
