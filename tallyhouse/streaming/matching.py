"""Interval join of line items to their order headers, based on arrival time.

A stream-stream join must either drop late rows or keep unbounded state. Instead, landed rows are stored partitioned
by period, and each batch reads only its own and adjacent periods. Rows are matched however late they arrive.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import Salt, union_by_name
from tallyhouse.sources.partitioning import by_value
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import ENRICHED, Table, Warehouse
from tallyhouse.streaming.runner import for_each_batch


@dataclass(frozen=True)
class OrderLineMatches:
    """Matches each line item to every header of its order that landed within ``window_days * 24`` hours of it."""

    warehouse: Warehouse
    window_days: int = 2

    @property
    def landed(self) -> Table:
        return self.warehouse.table(
            ENRICHED, "landed_lines_and_headers", by_value(self._period)
        )

    @property
    def pairs(self) -> Table:
        return self.warehouse.keyed_table(ENRICHED, "order_line_pairs", "order_id")

    def follow(self, detail_feed: DataFrame, order_feed: DataFrame) -> None:
        common_columns = ("row_seq", "landed_at", "order_id")
        lines = detail_feed.select(
            *common_columns, "quantity", F.lit(True).alias("is_line")
        )
        headers = order_feed.select(
            *common_columns, "customer_id", F.lit(False).alias("is_line")
        )
        for_each_batch(
            union_by_name([lines, headers.where(F.isnotnull("order_id"))]),
            self.landed,
            self._apply,
        )

    def read(self) -> DataFrame:
        """Return all matched pairs so far, plus unmatched lines with null header columns."""
        pairs = self.pairs.read()
        lines = (
            self.landed.read()
            .where("is_line")
            .selectExpr("row_seq AS line_row_seq", "order_id", "quantity")
        )
        return union_by_name(
            [
                pairs,
                lines.join(
                    pairs.select("line_row_seq").distinct(), "line_row_seq", "left_anti"
                ),
            ]
        )

    @property
    def _period(self) -> Column:
        return F.floor(F.unix_date(F.col("landed_at").cast("date")) / self.window_days)

    def _apply(self, batch_df: DataFrame, stamp: str) -> None:
        """Write the pairs that this batch completes, then append the batch to the landed table."""
        batch_df = materialize(batch_df)
        if not self.pairs.has_applied(stamp):
            periods = {
                str(int(period) + offset)
                for period in self.landed.partitions_of(batch_df)
                for offset in (-1, 0, 1)
            }
            candidates = union_by_name(
                [
                    self.landed.read_or_empty(batch_df, periods),
                    batch_df.withColumn("is_new", F.lit(True)),
                ]
            )
            self.pairs.append(self._new_pairs(candidates), stamp)
        self.landed.append(batch_df, stamp)

    def _new_pairs(self, candidates: DataFrame) -> DataFrame:
        lines = candidates.where("is_line").withColumn("period", self._period)
        headers = candidates.where("NOT is_line").withColumn(
            "period", F.explode(F.sequence(self._period - 1, self._period + 1))
        )
        salt = Salt.for_rows(lines.where(F.isnotnull("order_id")), "order_id")
        return (
            salt.spread(lines, by="row_seq")
            .alias("line")
            .join(
                salt.copy_to_lanes(headers).alias("header"), [*salt.join_keys, "period"]
            )
            .where("line.is_new OR header.is_new")
            .where(
                f"abs(line.landed_at - header.landed_at) <= INTERVAL {self.window_days * 24} HOURS"
            )
            .select(
                F.col("line.row_seq").alias("line_row_seq"),
                F.col("header.row_seq").alias("header_row_seq"),
                "order_id",
                "line.quantity",
                "header.customer_id",
            )
        )
