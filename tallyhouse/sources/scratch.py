"""Store intermediate results so they survive executor loss."""

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_current_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-process session without that setting falls back to the machine's temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage like a checkpoint and gives the optimizer accurate size statistics. The files are deleted
    when the enclosing ``ScratchScope`` exits, or kept indefinitely if there is none.
    """
    return _stage_to_parquet(rows, _current_scope.get())


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


class ScratchScope:
    """A nestable context manager that deletes the files materialized within it on exit, including on failure."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folders: list[str] = []

    def __enter__(self) -> "ScratchScope":
        self._outer = _current_scope.get()
        _current_scope.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _current_scope.set(self._outer)
        for folder in map(
            getattr(self._spark._jvm, "org.apache.hadoop.fs.Path"), self.folders
        ):
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                folder, True
            )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the outer scope so it remains available after this scope exits."""
        return _stage_to_parquet(rows, self._outer)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few control records. Unlike ``createDataFrame``, this starts no Python workers."""
    records_json = F.lit(json.dumps(list(records), default=str))
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(records_json, f"array<struct<{schema}>>"))
    )


def _stage_to_parquet(rows: DataFrame, scope: ScratchScope | None) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "stage")
    if scope:
        scope.folders.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
