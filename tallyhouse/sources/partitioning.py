"""Table partitioning strategies that let an update rewrite only the affected partitions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sizing import estimate_input_bytes, estimate_size_in_partitions

NULL_PARTITION = "none"

# Defaults until a range width is fitted. They cover nine trillion consecutive IDs before two ranges share a partition.
KEY_RANGE_BITS = 31
MAX_KEY_RANGES = 4096

# Target 12 to 24 ranges per table, using fewer or more if the ranges would be too small or too large.
_USUAL_RANGES, _MOST_FITTED_RANGES = 12, 256
_LEAST_RANGE_ROWS = 1_000
_MOST_RANGE_ROWS = 50_000_000
_OUTLIER_FRACTION = 0.001
_GROWTH_FACTOR = 4

_WRITERS_PER_KEY_RANGE = 32
_STRIPE_BITS = 14
_SMALL_TASK_COUNT = 8
# A write whose input exceeds this many bytes per row counted at fit time may create many new ranges.
_CONSERVATIVE_ROW_BYTES = 128


@dataclass(frozen=True)
class Partitioning:
    """A partition spec in which the ``value`` expression assigns each row to a partition.

    Rows are shuffled by ``gather_by`` before writing to avoid small files. If a single column determines the
    partition, ``key`` names it, which enables partition pruning on lookups.
    ``scheme`` is stored with the table so later writes don't look for rows in the wrong partitions.
    Writes with at most ``ungathered_bytes`` of input are known to touch few partitions.
    """

    value: Column
    gather_by: Column | None = None
    key: str | None = None
    scheme: str = "by value"
    ungathered_bytes: int = 0

    @property
    def label(self) -> Column:
        return F.coalesce(self.value.cast("string"), F.lit(NULL_PARTITION))

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by ``gather_by``. Keyed writes with few tasks or few ranges skip the shuffle."""
        if self.gather_by is None:
            return df
        if self.key and (
            estimate_size_in_partitions(df) <= _SMALL_TASK_COUNT
            or estimate_input_bytes(df) <= self.ungathered_bytes
        ):
            return df
        # Unlike repartition, rebalance splits skewed partitions across tasks.
        return (
            df.withColumn("_gather", self.gather_by)
            .hint("rebalance", "_gather")
            .drop("_gather")
        )


@dataclass(frozen=True)
class FittedKeyRanges:
    """``by_key_range`` partitioning whose range width is fitted to the key distribution on each full write.

    ``rows`` and ``ranges`` are the table's row and range counts as of that write.
    """

    key: str
    bits: int = KEY_RANGE_BITS
    rows: int = 0
    ranges: int = 0

    @property
    def partitioning(self) -> Partitioning:
        """The partition spec. While the range count is low, each task can write to all ranges without a shuffle."""
        has_few_ranges = (
            self.rows <= _USUAL_RANGES * _MOST_RANGE_ROWS
            and self.ranges <= _GROWTH_FACTOR * _USUAL_RANGES
        )
        shuffle_threshold_bytes = (
            self.rows * _CONSERVATIVE_ROW_BYTES if has_few_ranges else 0
        )
        return replace(
            by_key_range(self.key, self.bits), ungathered_bytes=shuffle_threshold_bytes
        )

    def fit_to(self, df: DataFrame) -> "FittedKeyRanges":
        """Fit the range width to the keys in ``df``, ignoring outliers at either end so they don't inflate it."""
        key = F.col(self.key).try_cast("long")
        row_count, bounds = df.agg(
            F.count("*"),
            F.percentile_approx(key, [_OUTLIER_FRACTION, 1 - _OUTLIER_FRACTION], 2_000),
        ).first()
        base_ranges = min(_USUAL_RANGES, row_count // _LEAST_RANGE_ROWS)
        target_ranges = min(
            max(base_ranges, row_count // _MOST_RANGE_ROWS), _MOST_FITTED_RANGES
        )
        width = (
            (bounds[1] - bounds[0] + 1) / target_ranges
            if target_ranges and bounds
            else 2**62
        )
        return FittedKeyRanges(
            self.key, min(max(math.floor(math.log2(width)), 0), 62), row_count
        )

    def is_outgrown(self, range_count: int, written_rows: int) -> bool:
        """Return whether the table has grown enough to amortize a full rewrite with a new range width."""
        exceeds_range_limit = range_count > _GROWTH_FACTOR * max(
            self.ranges, _USUAL_RANGES
        )
        return exceeds_range_limit or written_rows > _GROWTH_FACTOR * max(
            self.rows, _LEAST_RANGE_ROWS
        )


def by_value(value: Column) -> Partitioning:
    """Partition by the value of a date expression, such as the month."""
    return Partitioning(value, gather_by=value)


def by_key_range(key: str, bits: int = KEY_RANGE_BITS) -> Partitioning:
    """Partition by ranges of ``2 ** bits`` consecutive IDs, so a batch of recent rows touches few partitions.

    Ranges wrap around, which bounds the partition count even for sparse IDs.
    """
    numeric_key = F.col(key).try_cast("long")
    key_range = F.pmod(F.shiftright(numeric_key, bits), MAX_KEY_RANGES)
    # Salt by stripes of consecutive IDs to keep an order's lines together for compression and partial aggregation.
    salt = F.pmod(F.shiftright(numeric_key, _STRIPE_BITS), _WRITERS_PER_KEY_RANGE)
    return Partitioning(
        key_range,
        key_range * _WRITERS_PER_KEY_RANGE + salt,
        key,
        f"by {bits}-bit ranges of {key}",
    )


def by_hash(columns: Sequence[str], num_buckets: int = 16) -> Partitioning:
    """Hash-partition groups with no natural order, so updating a few groups rewrites only a few buckets."""
    bucket = F.pmod(F.xxhash64(*columns), num_buckets)
    return Partitioning(
        bucket,
        gather_by=bucket,
        scheme=f"in {num_buckets} buckets of {', '.join(columns)}",
    )


def by_write(label: int | str) -> Partitioning:
    """Assign all rows of a write to the partition ``label``, without a shuffle."""
    return Partitioning(F.lit(label))
