"""Approximate distinct counts and frequent items, computed in one pass with bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values: at most 16 KB, with a standard error of 0.8%."""
    return F.hll_sketch_agg(column, _REGISTER_BITS)


def heavy_hitters(
    df: DataFrame, value: Column, min_fraction: float, error: float
) -> DataFrame:
    """Find the values estimated to occur in at least ``min_fraction`` of the rows where ``value`` isn't null.

    Returns ``item``, its row count ``estimate``, which is off by at most ``error * total``, and the exact ``total``.
    Each task keeps a fixed-size frequent-items sketch (Misra and Gries, 1982). The sketches are merged in two
    stages, so that no single task receives them all.
    """
    num_counters = math.ceil(4 / error)
    max_items = math.ceil(1 / (min_fraction - error))
    sketches = (
        df.select(value.alias("item"))
        .where(F.col("item").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would fail with no sketch to combine.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_items})"
        ).alias("found"),
        F.sum("total").alias("total"),
    )
    candidates = merged.select(F.inline("found").alias("item", "estimate"), "total")
    return candidates.where(F.col("estimate") >= min_fraction * F.col("total"))
