"""Merges into stored tables that rewrite as few partitions as possible."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.changes import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    apply_diff,
    classify_changes,
    diff_groups,
    update_matched_rows,
    deduplicate_feed,
)
from tallyhouse.operators.joins import HotKeys, lookup
from tallyhouse.operators.key_filter import KeyFilter, count_keys
from tallyhouse.sizing import fits_broadcast
from tallyhouse.sources.scratch import ScratchScope, materialize, materialize_with_count
from tallyhouse.sources.warehouse import Table


class MergeRejectedError(ValueError):
    """The batch was rejected and the table is unchanged."""


class SchemaMismatchError(MergeRejectedError):
    """The batch's columns or types don't match the table schema."""


class DuplicateKeyError(MergeRejectedError):
    """The batch has duplicate keys and no ordering columns to determine the latest row."""

    def __init__(self, table: str, key: str, count: int):
        super().__init__(
            f"The delivery for {table} has no row order and repeats {count} values of {key}"
        )
        self.count = count


@dataclass(frozen=True)
class WriteResult:
    """The status and row counts of a table write. The status is created, merged, replaced or appended.

    A count is None if it wasn't measured. A replaced table isn't compared with its previous contents, so ``new_rows``
    is the net change in row count and may be negative. ``delivery`` holds additional metrics for the input batch.
    """

    status: str
    total_rows: int
    new_rows: int
    updated_rows: int | None = 0
    unchanged_rows: int | None = 0
    delivery: Mapping[str, int] = field(default_factory=dict, compare=False)

    @classmethod
    def of_replacement(cls, rows_before: int | None, rows_after: int) -> "WriteResult":
        """Build the result of a full overwrite. ``rows_before`` is None if the table didn't exist."""
        if rows_before is None:
            return cls("created", rows_after, rows_after)
        return cls(
            "replaced",
            rows_after,
            rows_after - rows_before,
            updated_rows=None,
            unchanged_rows=None,
        )


def merge_into(
    table: Table,
    batch_df: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
    stamp: str | None = None,
    cancels: Column | None = None,
) -> WriteResult:
    """Upsert a batch into the table by primary key, creating the table if it doesn't exist.

    ``order_by`` names extra batch columns that determine the latest row per key; they are not stored. Without them,
    a duplicate key is allowed only if its rows exactly match the stored rows, and then counts as one unchanged row.
    Rows with a null key are inserted by every merge, so jobs that may be retried should pass ``stamp`` as an
    idempotency token: if it matches the table's last write, the merge is a no-op and returns that write's result.

    A batch row that matches ``cancels`` deletes all stored rows for its key. A later row reinserts the key once.

    Raises ``MergeRejectedError`` before anything is written if the batch fails validation.
    """
    if cancels is not None and not order_by:
        raise ValueError("Cancellations need a row order")
    with ScratchScope(table.spark):
        if table.has_applied(stamp):
            table.register()
        elif table.exists():
            _validate_schema(table, batch_df.drop(*order_by).schema)
            _upsert(
                table, _stage_batch(table, batch_df, key, order_by, cancels), key, stamp
            )
        else:
            table.replace(
                (
                    _stage_batch(table, batch_df, key, order_by, cancels).rows
                    if order_by
                    else batch_df
                ),
                stamp,
            )
    snapshot = table.snapshot()
    if snapshot.notes:
        return WriteResult("merged", total_rows=table.row_count(), **snapshot.notes)
    batch_metrics = {
        "incoming_rows": snapshot.written_rows,
        "new_ids": count_keys(table.read(), key)[0],
    }
    return WriteResult(
        "created", snapshot.written_rows, snapshot.written_rows, delivery=batch_metrics
    )


def merge_recomputed(
    table: Table, recomputed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sync a stored aggregate with a recomputed one and return the per-group diff.

    Only partitions with an inserted, updated or deleted group are rewritten.
    """
    diff = materialize(diff_groups(table.read_or_empty(recomputed), recomputed, keys))
    changes = diff.where(F.col("change_kind") != UNCHANGED)
    if table.exists() and changes.isEmpty():
        table.register()
    else:
        partitions = table.partitions_of(changes)
        table.replace_partitions(
            apply_diff(table.read_or_empty(recomputed, partitions), changes, keys),
            partitions,
        )
    return diff


def _validate_schema(table: Table, batch_schema: StructType) -> None:
    table_types = {
        column.name: column.dataType.simpleString()
        for column in table.snapshot().schema
    }
    batch_types = {
        column.name: column.dataType.simpleString() for column in batch_schema
    }
    mismatches = [
        f"{name} is {table_types.get(name, 'absent')} in the table and {batch_types.get(name, 'absent')} in the delivery"
        for name in table_types | batch_types
        if table_types.get(name) != batch_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"The delivery doesn't fit {table.qualified_name}: {'; '.join(mismatches)}"
        )


@dataclass(frozen=True)
class _StagedBatch:
    """A batch split into ``rows`` to upsert, at most one per key, and ``cancelled`` keys to delete first.

    ``resent_keys`` and ``resent_rows`` count the duplicate keys and their rows that were excluded because they
    exactly match the stored rows.
    """

    rows: DataFrame
    cancelled: DataFrame | None = None
    resent_keys: int = 0
    resent_rows: int = 0


def _stage_batch(
    table: Table,
    batch_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    cancels: Column | None,
) -> _StagedBatch:
    """Deduplicate the batch and materialize it, so that only one job parses its source files."""
    if cancels is not None:
        batch_df = materialize(batch_df)
        delete_keys = batch_df.where(cancels & F.isnotnull(key)).select(key).distinct()
        active_df = deduplicate_feed(batch_df, key, order_by).where(
            ~cancels.eqNullSafe(True)
        )
        return _StagedBatch(
            materialize(active_df.drop(*order_by)), materialize(delete_keys)
        )
    if order_by:
        return _StagedBatch(
            materialize(deduplicate_feed(batch_df, key, order_by).drop(*order_by))
        )

    source_df = materialize(batch_df)
    distinct_count, non_null_count = count_keys(source_df, key)
    if distinct_count == non_null_count:
        return _StagedBatch(source_df)
    duplicate_keys, duplicate_count = materialize_with_count(
        source_df.where(F.isnotnull(key)).groupBy(key).count().where("count > 1")
    )
    source_matches, target_matches = (
        lookup(df, duplicate_keys, key, "left_semi").withColumn("_copies", F.lit(sign))
        for df, sign in (
            (source_df, 1),
            (_read_candidate_partitions(table, duplicate_keys, key), -1),
        )
    )
    count_diff = (
        source_matches.unionByName(target_matches)
        .groupBy(*source_df.columns)
        .agg(F.sum("_copies").alias("_copies"))
    )
    if (
        conflict_count := count_diff.where("_copies != 0")
        .select(key)
        .distinct()
        .count()
    ):
        raise DuplicateKeyError(table.qualified_name, key, conflict_count)
    unique_df = lookup(source_df, duplicate_keys, key, "left_anti")
    if not fits_broadcast(duplicate_keys):
        unique_df = materialize(unique_df)
    return _StagedBatch(
        unique_df,
        resent_keys=duplicate_count,
        resent_rows=duplicate_keys.agg(F.sum("count")).first()[0],
    )


def _is_partition_determined_by_key(table: Table, key: str) -> bool:
    partitioning = table.partitioning
    return partitioning is None or partitioning.key == key


def _read_candidate_partitions(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Read the partitions that could contain the keys in ``df``."""
    return table.read(
        table.partitions_of(df) if _is_partition_determined_by_key(table, key) else None
    )


def _upsert(table: Table, staged: _StagedBatch, key: str, stamp: str | None) -> None:
    """Rewrite the partitions that contain updated or deleted rows. Inserts into other partitions are appended."""
    target_df = _read_candidate_partitions(table, staged.rows, key)
    hot_keys = HotKeys(target_df)
    delete_filter = staged.cancelled and KeyFilter(staged.cancelled, key)

    def apply_deletes(df: DataFrame) -> DataFrame:
        return (
            delete_filter.lookup(df, "left_anti", hot_keys).select(*df.columns)
            if partitions_with_deletes
            else df
        )

    partitions_with_deletes = delete_filter and table.partitions_of(
        delete_filter.lookup(
            _read_candidate_partitions(table, staged.cancelled, key), "left_semi"
        )
    )
    kind = F.col("change_kind")
    observation = Observation()
    classified_df = classify_changes(
        apply_deletes(target_df), staged.rows, key, hot_keys
    ).observe(
        observation,
        *[
            F.count_if(kind == change_type).alias(change_type)
            for change_type in (INSERTED, UPDATED, UNCHANGED)
        ],
        F.count_if((kind == INSERTED) & F.isnotnull(key)).alias("new_ids"),
    )
    changes = materialize(classified_df.where(kind != UNCHANGED))
    inserted, updated, unchanged, new_ids = (
        observation.get[name] for name in (INSERTED, UPDATED, UNCHANGED, "new_ids")
    )
    metrics = {
        "new_rows": inserted,
        "updated_rows": updated,
        "unchanged_rows": unchanged + staged.resent_keys,
        "delivery": {
            "incoming_rows": inserted + updated + unchanged + staged.resent_rows,
            "new_ids": new_ids,
        },
    }
    if not (inserted or updated or partitions_with_deletes):
        table.confirm(stamp, metrics)
        return

    updates, inserts = (
        changes.where(kind == change_type).select(*target_df.columns)
        for change_type in (UPDATED, INSERTED)
    )
    affected_df = (
        updates
        if _is_partition_determined_by_key(table, key)
        else lookup(target_df, updates, key, "left_semi", hot_keys)
    )
    stale_partitions = table.partitions_of(affected_df) | (
        partitions_with_deletes or set()
    )
    merged_df = update_matched_rows(
        apply_deletes(table.read(stale_partitions)), updates, key, hot_keys
    ).unionByName(inserts)
    table.replace_partitions(merged_df, stale_partitions, stamp, metrics)
