"""Run streaming queries over all available data, applying each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.merge import WriteResult
from tallyhouse.sources.scratch import ScratchScope
from tallyhouse.sources.warehouse import AppendOnlyTable, Table

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.02


def append_stream(
    stream_df: DataFrame, table: AppendOnlyTable, stop_after_batches: int | None = None
) -> None:
    """Append the stream's new rows to the table.

    ``stop_after_batches`` stops the query once that many batches are committed, e.g. to fit a maintenance window.
    The next call resumes from the checkpoint.
    """
    query = table.writer(stream_df).trigger(availableNow=True).start()
    try:
        if stop_after_batches is None:
            query.awaitTermination()
        else:
            while len(
                query.recentProgress
            ) < stop_after_batches and not query.awaitTermination(_POLL_SECONDS):
                pass
    finally:
        query.stop()
    table.register()


def append_with_metrics(
    table: AppendOnlyTable, append_fn: Callable[[], None]
) -> WriteResult:
    """Call ``append_fn`` and return the total and new row counts. Counting reads only the file footers."""
    rows_before = table.read().count() if table.exists() else 0
    append_fn()
    total_rows = table.read().count()
    return WriteResult("appended", total_rows, new_rows=total_rows - rows_before)


def rebuild_from_stream(stream_df: DataFrame, table: AppendOnlyTable) -> WriteResult:
    """Atomically replace the table with a full replay of the stream. Later appends resume where the replay ended."""
    rows_before = table.read().count()
    with table.rebuilding() as staging_table:
        append_stream(stream_df, staging_table)
    return WriteResult.of_replacement(rows_before, table.read().count())


def for_each_batch(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, str], object],
    generation: str = "",
) -> None:
    """Call ``process_batch(batch_df, txn_id)`` for each new micro-batch, checkpointing alongside ``table``.

    ``process_batch`` must finish by writing ``table`` with ``txn_id`` as its commit stamp. Spark replays the last
    batch if it stopped before checkpointing it, and the stamp prevents that batch from being applied twice. A rebuilt
    source has a new ``generation``, which is processed from the beginning.
    """

    def process_once(batch_df: DataFrame, txn_id: str) -> None:
        if not table.has_applied(txn_id):
            with ScratchScope(table.spark):
                process_batch(batch_df, txn_id)

    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: process_once(df, f"batch {batch_id}{generation}")
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=table.checkpoint + generation
    )
    query.awaitTermination()
    if not has_processed_generation(table, generation):
        # No data has arrived yet. Create the table from an empty batch so that readers need no special case.
        process_once(
            table.spark.createDataFrame([], stream_df.schema),
            f"no batch yet{generation}",
        )


def has_processed_generation(table: Table, generation: str) -> bool:
    """Return whether the table has committed a batch from this generation of its source."""
    return table.exists() and (table.snapshot().stamp or "").endswith(generation)


def merge_partial_aggregates(
    table: Table, partial_df: DataFrame, keys: Sequence[str], txn_id: str
) -> None:
    """Merge a batch's partial aggregates into the table by summing numeric measures and unioning HLL sketches.

    Only the partitions affected by the batch are read and rewritten.
    """
    measures = [
        (F.hll_union_agg if data_type == "binary" else F.sum)(name).alias(name)
        for name, data_type in partial_df.dtypes
        if name not in keys
    ]
    partitions = table.partitions_of(partial_df)
    merged_df = (
        table.read_or_empty(partial_df, partitions)
        .unionByName(partial_df)
        .groupBy(*keys)
        .agg(*measures)
    )
    table.replace_partitions(merged_df, partitions, txn_id)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless the session already configures one."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
