"""Joins that handle data skew by salting hot keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.operators.sketches import heavy_hitters
from tallyhouse.sizing import fits_broadcast, is_small, estimate_in_memory_partitions

_LANE = "_lane"
_SMALLEST_HOT_SHARE = 0.0002
_LARGEST_COLD_SHARE = 0.05
# Salt buckets are hashed to partitions, so some collide. Using many small buckets evens out the load.
_LANES_PER_LOAD = 8
_STRETCHES = 32


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    keys_from: "DataFrame | HotKeys | None" = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key. ``how`` is left, inner, left_semi or left_anti.

    No broadcast hint is used: Spark broadcasts the table if it is within the threshold. Otherwise, one pass over the
    key column detects hot keys, including null, and the join is salted. That pass scans ``df``. If ``df`` is itself
    a join result, pass the stored table its keys come from as ``keys_from``.
    ``tasks`` is the partition count for a shuffle join; by default Spark derives it from the compressed size.

    A streaming DataFrame can't be scanned up front. As long as the query is stateless, adaptive query execution (AQE)
    splits its hot keys in each micro-batch.
    """
    if df.isStreaming or is_small(df) or fits_broadcast(table):
        return df.join(table, key, how)
    salt = (
        keys_from[key]
        if isinstance(keys_from, HotKeys)
        else Salt.for_rows(keys_from or df, key)
    )
    return salt.join(salt.spread(df), table, how, tasks)


def deduplicate_rows(
    df: DataFrame, key: str, by: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Drop exact duplicates from mostly unique data, using small partitions. A hot ``key`` is salted on column ``by``.

    A plain ``distinct`` would first hash-aggregate each input partition, which saves little when duplicates are rare.
    """
    if is_small(df):
        return df.distinct()
    salt = Salt.for_rows(keys_from or df, key)
    return (
        salt.spread(df, by)
        .repartition(estimate_in_memory_partitions(df), *salt.join_keys)
        .distinct()
        .drop(_LANE)
    )


def gather(
    df: DataFrame, key: str, tasks: int, keys_from: DataFrame | None = None
) -> DataFrame:
    """Repartition into ``tasks`` partitions so that a later grouping that includes ``key`` needs no shuffle.

    Hot keys stay spread across partitions, so if there are any, the grouping shuffles its partial aggregates as usual.
    """
    salt = Salt.for_rows(keys_from or df, key)
    return salt.spread(df).repartition(tasks, *salt.join_keys).drop(_LANE)


def build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a data-skipping predicate of a few ranges that cover the integer keys in ``keys_df``, including null."""
    min_key, max_key, has_null = keys_df.agg(
        F.min(key), F.max(key), F.bool_or(F.isnull(key))
    ).first()
    null_filter = F.isnull(key) & F.lit(bool(has_null))
    if min_key is None:
        return null_filter
    bucket = F.floor(F.col(key) / ((max_key - min_key) // _STRETCHES + 1))
    bounds = (
        keys_df.where(F.isnotnull(key))
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_,
        (F.col(key).between(lower, upper) for _, lower, upper in bounds),
        null_filter,
    )


class HotKeys(dict):
    """A cache of the ``Salt`` for each column of a table, computed on first use and shared across lookups."""

    def __init__(self, df: DataFrame):
        self._rows = df

    def __missing__(self, key: str) -> "Salt":
        return self.setdefault(key, Salt.for_rows(self._rows, key))


@dataclass(frozen=True)
class Salt:
    """Salts each hot key into ``lanes`` buckets and replicates the other side's matching rows to every bucket.

    If there are no hot keys, the join is unchanged.
    """

    key: str
    key_type: DataType
    hot_hashes: tuple[int, ...] = ()
    lanes: int = 1

    @classmethod
    def for_rows(
        cls, df: DataFrame, key: str, num_partitions: int | None = None
    ) -> "Salt":
        """Detect keys that exceed one shuffle partition's share of the rows. That threshold bounds their number."""
        key_type = df.schema[key].dataType
        if is_small(df):
            return cls(key, key_type)
        num_partitions = num_partitions or int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        threshold = min(
            max(1 / num_partitions, _SMALLEST_HOT_SHARE), _LARGEST_COLD_SHARE
        )
        hot_keys = heavy_hitters(
            df, F.xxhash64(key), threshold, error=threshold / 2
        ).collect()
        skew_factor = max(
            (row.estimate / row.total / threshold for row in hot_keys), default=0
        )
        return cls(
            key,
            key_type,
            tuple(row.item for row in hot_keys),
            math.ceil(skew_factor * _LANES_PER_LOAD),
        )

    @property
    def is_hot(self) -> Column:
        # Cast first, because equal values of different types hash differently.
        return F.xxhash64(F.col(self.key).try_cast(self.key_type)).isin(
            *self.hot_hashes
        )

    @property
    def join_keys(self) -> list[str]:
        return [self.key, _LANE] if self.hot_hashes else [self.key]

    def spread(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Add the salt column, derived from the unique column ``by`` or else from the row's position in the input.

        Without ``by``, exact duplicates may land in different buckets.
        """
        if not self.hot_hashes:
            return df

        def add_salt(salt_source: Column) -> DataFrame:
            return df.withColumn(
                _LANE, F.when(self.is_hot, F.pmod(salt_source, self.lanes)).otherwise(0)
            )

        if by:
            return add_salt(F.hash(by))
        try:
            # Prefer the Parquet row index: it allows predicate pushdown, which a partition ID blocks.
            return add_salt(F.hash(df.metadataColumn("_metadata")["row_index"]))
        except AnalysisException:
            return add_salt(F.spark_partition_id())

    def arrange(self, df: DataFrame) -> DataFrame:
        """Salt, repartition and sort for ``join``. Cache the result to reuse it across joins without reshuffling."""
        # AQE doesn't coalesce the partitions of a cached plan, so give small inputs few partitions up front.
        tasks = (
            [df.sparkSession.sparkContext.defaultParallelism] if is_small(df) else []
        )
        return (
            self.spread(df)
            .repartition(*tasks, *self.join_keys)
            .sortWithinPartitions(*self.join_keys)
        )

    def copy_to_lanes(self, table: DataFrame) -> DataFrame:
        """Replicate hot-key rows to every salt bucket, for a join with the result of ``spread`` on ``join_keys``."""
        if not self.hot_hashes:
            return table
        max_salt = F.when(self.is_hot, self.lanes - 1).otherwise(0)
        return table.withColumn(_LANE, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        salted_df: DataFrame,
        table: DataFrame,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        """Join the result of ``spread`` to a table."""
        sides = salted_df, self.copy_to_lanes(table)
        left, right = (
            side.repartition(tasks, *self.join_keys) if tasks else side
            for side in sides
        )
        return left.join(right, self.join_keys, how).drop(_LANE)

    def left_join_to(
        self, left: DataFrame, right: DataFrame, *window_cols: Column
    ) -> DataFrame:
        """Run a left join whose right side is skewed, which AQE cannot split.

        Hot keys always have a match, so they can use a salted inner join. ``window_cols`` are window expressions over
        the key to add to ``right``. They are null for hot keys, whose rows would not fit in a single task.
        """
        if not self.hot_hashes:
            return left.join(right.select("*", *window_cols), self.key, "left")
        cold_df = left.where(~self.is_hot).join(
            right.where(~self.is_hot).select("*", *window_cols), self.key, "left"
        )
        return union_by_name(
            [
                cold_df,
                self.join(
                    self.spread(right.where(self.is_hot)), left.where(self.is_hot)
                ),
            ]
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two aggregates on their grouping keys using null-safe equality."""
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    joined = left.join(
        right, [F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys], how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, f"_right_{key}") for key in keys}
        )
    return joined.drop(*[f"_right_{key}" for key in keys])


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    reports: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union reports, adding a leading column with the name of each row's source report."""
    return union_by_name(
        [
            report.select(F.lit(name).alias(label_col), "*")
            for name, report in reports.items()
        ]
    )
