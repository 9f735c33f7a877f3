"""Ranking, running totals and lag/lead without shuffling a whole table or a whole key to one task.

A window function processes each window partition in a single task. ``Slices`` instead range-partitions the rows into
slices of similar size, evaluates the window within each slice, and carries a one-row summary across slice boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

POSITION_COLUMN = "sort_position"
_SLICE_COLUMN = "_slice"
_OFFSET_COLUMN = "_carry"


def get_top_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task keeps only its local top ``n``, avoiding a full sort."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(POSITION_COLUMN), "*"
    )


def get_top_n_per_group(
    df: DataFrame, group_col: str, n: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so each task contributes at most ``n`` rows to a skewed group.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(POSITION_COLUMN, position).where(F.col(POSITION_COLUMN) <= n)


@dataclass(frozen=True)
class Slices:
    """Rows range-partitioned by ``key`` and then ``order``. A key may span multiple slices.

    The ``order`` columns sort ascending and must uniquely identify the rows within a key. All operations are per key.
    """

    sliced: DataFrame
    key: Column
    order: tuple[Column, ...]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], key: str | None = None
    ) -> "Slices":
        # Range boundaries come from sampling, so materialize the result: every later use must see the same slices.
        partitioned_df = df.repartitionByRange(*([key] if key else []), *order_by)
        sliced = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        return cls(
            sliced, F.col(key) if key else F.lit(True), tuple(map(F.col, order_by))
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "Slices":
        """Filter the rows. Subsequent operations see only those that match."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def with_columns(
        self,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
        running_total: Mapping[str, Column] | None = None,
    ) -> "Slices":
        """Add per-key lag (``previous``), lead (``following``) and cumulative sum (``running_total``) columns."""
        specs = {
            name: self._neighbour(name, value, -1)
            for name, value in (previous or {}).items()
        }
        specs |= {
            name: self._neighbour(name, value, 1)
            for name, value in (following or {}).items()
        }
        specs |= {
            name: self._running_total(name, value)
            for name, value in (running_total or {}).items()
        }
        joined = self.sliced
        for carry_df, _ in specs.values():
            # Safe to broadcast: one row per slice, and there are no more slices than shuffle partitions.
            joined = joined.join(F.broadcast(carry_df), _SLICE_COLUMN, "left")
        new_cols = [column.alias(name) for name, (_, column) in specs.items()]
        return replace(self, sliced=joined.select(*self.sliced.columns, *new_cols))

    @property
    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COLUMN, self.key).orderBy(*self.order)

    def _neighbour(
        self, name: str, value: Column, offset: int
    ) -> tuple[DataFrame, Column]:
        boundary_agg = F.min_by if offset > 0 else F.max_by
        boundary = boundary_agg(
            F.struct(self.key.alias("key"), value.alias("value")),
            F.struct(self.key, *self.order),
        )
        boundaries = self.sliced.groupBy(_SLICE_COLUMN).agg(boundary.alias("edge"))
        carry_df = boundaries.select(
            _SLICE_COLUMN,
            F.lead("edge", offset)
            .over(Window.orderBy(_SLICE_COLUMN))
            .alias(_OFFSET_COLUMN + name),
        )
        local_neighbour = F.lead(F.struct(value.alias("value")), offset).over(
            self._inside_slice
        )
        return carry_df, F.when(
            local_neighbour.isNotNull(), local_neighbour["value"]
        ).otherwise(self._carried(name))

    def _running_total(self, name: str, value: Column) -> tuple[DataFrame, Column]:
        value = F.coalesce(value, F.lit(0))
        totals = self.sliced.groupBy(_SLICE_COLUMN, self.key.alias("key")).agg(
            F.sum(value).alias("total")
        )
        last_keys = (
            totals.groupBy(_SLICE_COLUMN)
            .agg(F.max(F.struct("key", "total")).alias("last"))
            .select(_SLICE_COLUMN, "last.*")
        )
        cumulative_sum = F.sum("total").over(
            Window.partitionBy("key").orderBy(_SLICE_COLUMN)
        )
        boundaries = last_keys.select(
            _SLICE_COLUMN, F.struct("key", cumulative_sum.alias("value")).alias("edge")
        )
        carry_df = boundaries.select(
            _SLICE_COLUMN,
            F.lag("edge")
            .over(Window.orderBy(_SLICE_COLUMN))
            .alias(_OFFSET_COLUMN + name),
        )
        local_sum = F.sum(value).over(
            self._inside_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return carry_df, local_sum + F.coalesce(self._carried(name), F.lit(0))

    def _carried(self, name: str) -> Column:
        carry = F.col(_OFFSET_COLUMN + name)
        return F.when(carry["key"].eqNullSafe(self.key), carry["value"])
