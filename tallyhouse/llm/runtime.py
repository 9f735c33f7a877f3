"""Runtime helpers for running Python on executors and managing the disk usage of intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.operators.joins import lookup
from tallyhouse.sizing import fits_broadcast
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import ScratchScope, new_scratch_path

_MAX_SLICE_BYTES = 1 << 20
_ARROW_BATCH_BYTES = 2 << 20
_BROADCAST_THRESHOLD_BYTES = 16 << 20
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_contexts = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors so that Python workers can import it even if it isn't installed.

    Also sets a small Arrow batch size unless the session already configures one. Several copies of each batch are
    held outside the JVM heap, and a batch of ten thousand texts is large.
    """
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, str(_ARROW_BATCH_BYTES))
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        package_dir = Path(__file__).resolve().parents[1]
        zip_buffer = io.BytesIO()
        # If the library was imported from an archive, it has already been submitted to Spark.
        if package_dir.is_dir():
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module_path in package_dir.rglob("*.py"):
                    archive.writestr(
                        module_path.relative_to(package_dir.parent).as_posix(),
                        module_path.read_bytes(),
                    )
            staging_dir = Folder(spark, new_scratch_path(spark, "library"))
            staging_dir.add_bytes(f"{package_dir.name}.zip", zip_buffer.getvalue())
            spark.sparkContext.addPyFile(
                f"{staging_dir.absolute_path()}/{package_dir.name}.zip"
            )
        _prepared_contexts.add(spark.sparkContext)


def split_batch(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Recursively halve a batch into slices of at most 1 MB or a single row, to limit Python objects in memory."""
    if batch.nbytes <= _MAX_SLICE_BYTES or len(batch) == 1:
        yield batch
    else:
        yield from split_batch(batch.slice(0, len(batch) // 2))
        yield from split_batch(batch.slice(len(batch) // 2))


def map_values(
    func: Callable[[pa.Array], Sequence], column: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF. It receives array slices and must return one result per value."""
    prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in split_batch(batch):
                yield pa.array(func(values), arrow_type)

    return F.arrow_udf(apply, result_type)(column)


def lookup_corpus_results(
    corpus: DataFrame, results: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join materialized results to a corpus, broadcasting up to 16 MB because shuffling the corpus is expensive."""
    if fits_broadcast(results, _BROADCAST_THRESHOLD_BYTES):
        return corpus.join(F.broadcast(results), join_key, how)
    return lookup(corpus, results, join_key, how)


@contextmanager
def intermediate_steps(spark: SparkSession) -> Iterator[ScratchScope]:
    """Open a ``ScratchScope`` that cleans up shuffle files after each materialized step so they don't accumulate."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchScope(spark) as scope:
            yield scope
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
