"""Streaming upserts into keyed tables.

Rows are stored with their arrival order, so an older row never overwrites a newer one, whichever file is read first.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import ARRIVAL_ORDER, ARRIVAL_SCHEMA
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.enrich import with_product
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import ENRICHED, MARTS, Table, Warehouse
from tallyhouse.streaming.runner import merge_partial_aggregates, for_each_batch

_IDENTITY_COLUMN = "_identity"


def seed_table(table: Table, export_df: DataFrame) -> None:
    """Initialize a keyed table from an export with unique keys. Its rows are ordered before all streamed rows."""
    table.replace(
        export_df.withColumns(
            {
                name: F.lit(None).cast(ARRIVAL_SCHEMA[name].dataType)
                for name in ARRIVAL_ORDER
            }
        )
    )


def upsert_stream(feed: DataFrame, table: Table, key: str) -> None:
    """Upsert the latest row for each key. Each row with a null key is stored once, as a separate record."""
    columns = [name for name in feed.columns if name not in ARRIVAL_SCHEMA.names]
    for_each_batch(
        feed.select(*columns, *ARRIVAL_ORDER),
        table,
        lambda batch_df, stamp: _ChangeSet(table, batch_df, key).store(stamp),
    )


@dataclass(frozen=True)
class OrderTotals:
    """Incrementally maintained order totals, stored alongside the current version of every line item.

    Each batch adds the new line versions and retracts the superseded ones at their original values. Its cost
    therefore doesn't depend on how many lines an order already has.
    """

    warehouse: Warehouse

    @property
    def lines(self) -> Table:
        return self.warehouse.keyed_table(ENRICHED, "live_lines", "order_detail_id")

    @property
    def sums(self) -> Table:
        return self.warehouse.keyed_table(MARTS, "order_totals", "order_id")

    def follow(self, detail_feed: DataFrame, products: DataFrame) -> None:
        for_each_batch(
            detail_feed,
            self.lines,
            lambda batch_df, stamp: self.apply(batch_df, products, stamp),
        )

    def apply(self, batch_df: DataFrame, products: DataFrame, stamp: str) -> None:
        """Apply one micro-batch. Totals are committed first, because their deltas depend on the previous lines."""
        priced_lines = with_product(batch_df, products).select(
            "order_detail_id", "order_id", "quantity", "line_revenue", *ARRIVAL_ORDER
        )
        changes = _ChangeSet(self.lines, priced_lines, "order_detail_id")
        if not self.sums.has_applied(stamp):
            deltas = _select_signed_amounts(changes.live, 1).unionByName(
                _select_signed_amounts(changes.withdrawn, -1)
            )
            merge_partial_aggregates(self.sums, deltas, ["order_id"], stamp)
        changes.store(stamp)

    def read(self) -> DataFrame:
        """Return totals for orders that currently have lines. A total is null if all of its inputs are null."""
        return (
            self.sums.read()
            .where("line_count > 0")
            .select(
                "order_id",
                "line_count",
                F.when(F.col("valued_lines") > 0, F.col("total_revenue")).alias(
                    "total_revenue"
                ),
                F.when(F.col("counted_lines") > 0, F.col("total_items")).alias(
                    "total_items"
                ),
            )
        )


class _ChangeSet:
    """A batch's upsert into a keyed table: ``withdrawn`` holds the before images and ``live`` the after images."""

    def __init__(self, table: Table, batch_df: DataFrame, key: str):
        # Identify null-key rows by row_seq, so that they are neither merged together nor skewed into one task.
        merge_key = F.struct(
            F.col(key), F.when(F.isnull(key), F.col("row_seq")).alias("row_seq")
        )
        self._table = table
        self._partitions = table.partitions_of(batch_df)
        source_df = batch_df.withColumn(_IDENTITY_COLUMN, merge_key)
        target_df = table.read_or_empty(batch_df, self._partitions).withColumn(
            _IDENTITY_COLUMN, merge_key
        )
        matched_df = target_df.join(
            source_df.select(_IDENTITY_COLUMN).distinct(), _IDENTITY_COLUMN, "left_semi"
        )

        row_struct = F.struct(*batch_df.columns)
        merged_df = materialize(
            union_by_name([source_df, matched_df.withColumn("stored_row", row_struct)])
            .groupBy(_IDENTITY_COLUMN)
            .agg(
                F.max_by(row_struct, F.struct(*ARRIVAL_ORDER)).alias("live"),
                F.max("stored_row").alias("withdrawn"),
            )
        )
        self.live = merged_df.select("live.*")
        self.withdrawn = merged_df.where(F.isnotnull("withdrawn")).select("withdrawn.*")
        self._untouched = target_df.join(merged_df, _IDENTITY_COLUMN, "left_anti").drop(
            _IDENTITY_COLUMN
        )

    def store(self, stamp: str) -> None:
        self._table.replace_partitions(
            self._untouched.unionByName(self.live), self._partitions, stamp
        )


def _select_signed_amounts(lines: DataFrame, sign: int) -> DataFrame:
    amounts = {
        "line_count": F.lit(1),
        "valued_lines": F.isnotnull("line_revenue").cast("int"),
        "counted_lines": F.isnotnull("quantity").cast("int"),
        "total_revenue": F.col("line_revenue"),
        "total_items": F.col("quantity").cast("long"),
    }
    return lines.where(F.isnotnull("order_id")).select(
        "order_id", *[(amount * sign).alias(name) for name, amount in amounts.items()]
    )
