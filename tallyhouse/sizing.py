"""Size estimates for choosing between plans. They use plan statistics and session config, and trigger no Spark jobs."""

import math

from pyspark.sql import DataFrame

_SMALL_LOAD = 0.25
# A narrow row takes roughly 30x more space in a hash table or sort buffer than on disk.
_SMALL_TASKS_PER_LOAD = 16
_SMALL_TASK_BYTES = 4 << 20


def fits_broadcast(df: DataFrame, limit_bytes: int = 0) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold`` or a higher ``limit`` of bytes.

    Nothing fits in a session that has turned broadcasts off.
    """
    threshold = (
        df._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and _get_plan_size_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= max(threshold, limit_bytes)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` in bytes."""
    return sum(map(_get_plan_size_bytes, _get_leaf_plans(df)))


def estimate_size_in_partitions(df: DataFrame) -> float:
    """The size of all that the rows are read from, in units of ``spark.sql.adaptive.advisoryPartitionSizeInBytes``."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    partition_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)
    return estimate_input_bytes(df) / partition_bytes


def estimate_in_memory_partitions(df: DataFrame) -> int:
    """Estimate how many partitions are needed for each to fit in memory. The count scales with input file size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base_partitions = min(
        math.ceil(estimate_size_in_partitions(df) * _SMALL_TASKS_PER_LOAD),
        shuffle_partitions,
    )
    # Count only file sources, since size estimates for other inputs may be far too high.
    file_bytes = sum(
        _get_plan_size_bytes(leaf)
        for leaf in _get_leaf_plans(df)
        if leaf.nodeName() == "LogicalRelation"
    )
    return max(
        base_partitions,
        math.ceil(file_bytes / _SMALL_TASK_BYTES),
        spark.sparkContext.defaultParallelism,
    )


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` fits comfortably in a single task, so key skew is not a concern."""
    return estimate_size_in_partitions(df) <= _SMALL_LOAD


def _get_leaf_plans(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _get_plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
