"""Upserts and change detection as pure DataFrame operations.

Primary keys are matched with ``=``, so a null key never matches. Values are compared with exact, null-safe equality.
``hot_keys`` holds the target's skewed keys, so callers that join it more than once can reuse them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.joins import HotKeys, null_safe_join, lookup, union_by_name
from tallyhouse.operators.key_filter import KeyFilter
from tallyhouse.sizing import is_small, estimate_in_memory_partitions

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"


def get_latest_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the latest row of each group by ``order_by``, along with any ``extra_aggs``.

    Unlike a window function, this reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def get_latest_per_key(
    feed: DataFrame, key: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the latest row for each non-null key."""
    return get_latest_per_group(
        feed.where(F.col(key).isNotNull()), [key], order_by
    ).select(*feed.columns)


def deduplicate_feed(feed: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate a feed for an upsert, keeping the latest row per key and all rows with a null key."""
    return get_latest_per_key(feed, key, order_by).unionByName(
        feed.where(F.col(key).isNull())
    )


def update_matched_rows(
    target: DataFrame, incoming: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Update target rows with the values of the matching incoming row, leaving unmatched rows unchanged."""
    return _apply_updates(
        target, _build_update_lookup(target, incoming, key), key, hot_keys
    )


def upsert(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Update target rows that match an incoming key, and insert the other incoming rows. Nothing is deleted.

    ``incoming`` must have at most one row per key. Duplicate keys in ``target`` are preserved.
    """
    hot_keys = HotKeys(target)
    updates = _build_update_lookup(target, incoming, key)
    matched_keys = updates.lookup(target.select(key), "left_semi", hot_keys).distinct()
    inserts = lookup(incoming, matched_keys, key, "left_anti").select(*target.columns)
    return _apply_updates(target, updates, key, hot_keys).unionByName(inserts)


def upsert_unique(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert with a single join. Keys in ``target`` must be unique."""
    return target.join(incoming, key, "left_anti").unionByName(
        incoming.select(*target.columns)
    )


def change_kind(has_previous: Column, is_changed: Column) -> Column:
    return (
        F.when(~has_previous, INSERTED).when(is_changed, UPDATED).otherwise(UNCHANGED)
    )


def classify_changes(
    target: DataFrame, incoming: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``change_kind`` and ``changed_columns`` to ``incoming``, which must have at most one row per key.

    A row is unchanged only if it equals every target row with the same key.
    """
    incoming_aliases = {
        name: f"_incoming_{name}" for name in target.columns if name != key
    }
    # Both joins read this same DataFrame, so Spark shuffles it only once.
    keyed = incoming.where(F.isnotnull(key)).withColumnsRenamed(incoming_aliases)
    key_filter = KeyFilter(keyed, key, _estimate_task_count(incoming))
    matched = key_filter.lookup(target, "inner", hot_keys)
    if num_partitions := key_filter.tasks_for(target):
        keyed = keyed.repartition(num_partitions, key)
    changed_cols = concat_matching_names(
        {
            name: F.bool_or(~F.col(name).eqNullSafe(F.col(alias)))
            for name, alias in incoming_aliases.items()
        }
    )
    diffs = matched.groupBy(key).agg(
        F.lit(True).alias("_stored"), changed_cols.alias("changed_columns")
    )
    joined = keyed.join(diffs, key, "left").withColumnsRenamed(
        {alias: name for name, alias in incoming_aliases.items()}
    )
    kind = change_kind(
        F.col("_stored").isNotNull(), F.col("changed_columns").isNotNull()
    )
    return (
        union_by_name([joined, incoming.where(F.isnull(key))])
        .withColumn("change_kind", kind)
        .drop("_stored")
    )


def diff_groups(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group in either aggregate, with its ``change_kind`` and new measures (null if deleted)."""
    measures = F.struct(*[name for name in new.columns if name not in keys])
    before = old.select(*keys, measures.alias("_old"))
    after = new.select(*keys, measures.alias("_new"))
    joined = null_safe_join(before, after, keys, "full")
    kind = F.when(F.col("_new").isNull(), DELETED).otherwise(
        change_kind(F.col("_old").isNotNull(), F.col("_old") != F.col("_new"))
    )
    return joined.select(*keys, kind.alias("change_kind"), "_new.*")


def apply_diff(old: DataFrame, diff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the inserts, updates and deletes from ``diff_groups`` to the old aggregate."""
    changes = diff.where(F.col("change_kind") != UNCHANGED)
    upserts = changes.where(F.col("change_kind") != DELETED).select(*old.columns)
    return null_safe_join(old, changes.select(*keys), keys, "left_anti").unionByName(
        upserts
    )


def _estimate_task_count(incoming: DataFrame) -> int | None:
    """Estimate a task count that bounds partition size, since each task sorts its partition several times."""
    return None if is_small(incoming) else estimate_in_memory_partitions(incoming)


def _build_update_lookup(target: DataFrame, incoming: DataFrame, key: str) -> KeyFilter:
    value_cols = [name for name in target.columns if name != key]
    return KeyFilter(
        incoming.select(key, F.struct(*value_cols).alias("_incoming")),
        key,
        _estimate_task_count(incoming),
    )


def _apply_updates(
    target: DataFrame, updates: KeyFilter, key: str, hot_keys: HotKeys | None
) -> DataFrame:
    value_cols = [name for name in target.columns if name != key]
    joined = updates.lookup(target, "left", hot_keys)
    return joined.select(
        key, F.coalesce("_incoming", F.struct(*value_cols)).alias("_row")
    ).select(*[name if name == key else f"_row.{name}" for name in target.columns])
