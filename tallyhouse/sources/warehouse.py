"""Named Parquet tables under one storage root.

Each write goes to a new folder and is committed atomically by a small pointer file that references that folder. Readers
therefore see either the old or the new snapshot, and a failed job needs no rollback. A single writer per table is
assumed. This module never deletes files; ``Table.unused_folders`` lists the candidates for cleanup.
"""

import copy
import json
import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.sources import catalog
from tallyhouse.sources.files import Folder
from tallyhouse.sources.partitioning import FittedKeyRanges, Partitioning, by_key_range
from tallyhouse.sources.scratch import new_scratch_path

RAW = "bronze"
ENRICHED = "silver"
MARTS = "gold"
OPERATIONS = "ops"

# By default, the file stream source skips files that are much older than the newest one it has seen.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}
# Split a backfill into several micro-batches, so that a failure doesn't restart it from the beginning.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(256 << 30)}

# Columns with this prefix are internal to the writer and hidden from readers and the catalog.
HIDDEN_COLUMN_PREFIX = "__"

MAX_FOLDERS_PER_PARTITION = 32

# A task writes to this many partitions concurrently before it falls back to sorting its rows. Each open file buffers a
# row group in memory, so partitioned tables use small row groups.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}
# Parquet v2 delta-encodes ids and dates. Spark's reader can't skip delta-encoded values of a decimal that is
# too wide for a long, so tables with such a column don't use these options.
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}
_MAX_LONG_DIGITS = 18

_UNPARTITIONED = "whole"
_PARTITION_LABEL_COLUMN = "partition_label"
_VERSIONS_DIR = "versions"
_SCHEMA_FILE = "schema.json"
_GENERATIONS_DIR = "generations"
_SUBTABLES_METADATA_KEY = "parts"

Layout = Partitioning | FittedKeyRanges | None


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one version of a table.

    ``folders`` maps each data folder to its partition. ``stamp`` is an idempotency token for the input that produced
    this version, so that a restarted job can skip that input. ``notes`` holds writer-defined metadata. ``fit`` holds
    the table's serialized ``FittedKeyRanges``, if any.
    """

    version: int
    schema: StructType
    scheme: str
    folders: dict[str, str]
    written_rows: int
    stamp: str | None
    notes: Mapping
    fit: Mapping | None = None


class _BaseTable:
    def __init__(self, warehouse: "Warehouse", layer: str, name: str):
        self.spark = warehouse.spark
        self.name = name
        self.namespace = warehouse.prefix + layer
        self.qualified_name = f"{self.namespace}.{name}"
        self._layer_path = f"{warehouse.root}/{layer}"
        self.path = f"{self._layer_path}/{name}"
        self._folder = Folder(self.spark, self.path)

    def _file_options(self, is_partitioned: bool) -> dict[str, str]:
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )
        return {"compression": codec} | (
            _SMALL_ROW_GROUP_OPTIONS if is_partitioned else {}
        )

    def _refuse_if_present(self, entry: str) -> None:
        if entry in self._folder.names():
            raise ValueError(
                f"{self.path} holds another kind of table; the two jobs need separate storage roots"
            )


class Table(_BaseTable):
    """A versioned table that supports full and per-partition overwrites. Reads don't require ``partitioning``."""

    def __init__(
        self, warehouse: "Warehouse", layer: str, name: str, partitioning: Layout = None
    ):
        super().__init__(warehouse, layer, name)
        self.checkpoint = f"{self.path}/checkpoint"
        self._layout = partitioning
        self._pointers = Folder(self.spark, f"{self.path}/{_VERSIONS_DIR}")

    @property
    def partitioning(self) -> Partitioning | None:
        if not isinstance(self._layout, FittedKeyRanges):
            return self._layout
        return self._fitted(self.snapshot()).partitioning

    def snapshot(self, version: int | None = None) -> Snapshot | None:
        """Return the snapshot for ``version`` (default: latest), or None if the table has never been written."""
        name = self._pointers.last_name(f"{version:010d}.json" if version else "*.json")
        if name is None:
            return None
        pointer = json.loads(self._pointers.read_text(name))
        return Snapshot(**pointer | {"schema": StructType.fromJson(pointer["schema"])})

    def exists(self) -> bool:
        return self._pointers.last_name("*.json") is not None

    def has_applied(self, stamp: str | None) -> bool:
        """Return whether the latest commit has this idempotency token."""
        snapshot = self.snapshot()
        return stamp is not None and snapshot is not None and snapshot.stamp == stamp

    def read(
        self, partitions: Collection[str] | None = None, with_hidden: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes don't affect the result."""
        snapshot = self.snapshot()
        if snapshot is None:
            raise FileNotFoundError(
                f"{self.qualified_name} has not been written to {self.path}"
            )
        folders = [
            folder
            for folder, label in snapshot.folders.items()
            if partitions is None or label in partitions
        ]
        return self._read_folders(
            snapshot.schema if with_hidden else _drop_hidden_fields(snapshot.schema),
            folders,
        )

    def row_count(self) -> int | None:
        """Return the row count, or None if the table doesn't exist. Runs no Spark job after a full overwrite."""
        if (snapshot := self.snapshot()) is None:
            return None
        is_full_write = all(
            folder.startswith(f"{snapshot.version:010d}") for folder in snapshot.folders
        )
        return snapshot.written_rows if is_full_write else self.read().count()

    def read_or_empty(
        self, template_df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read with hidden columns, or return an empty copy of ``template_df`` if the table doesn't exist."""
        return (
            self.read(partitions, with_hidden=True)
            if self.exists()
            else template_df.limit(0)
        )

    def rewritten_since(self, version: int) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows of the folders removed since ``version``, and the rows of the folders added since.

        Returns None if no folders changed. Raises ``FileNotFoundError`` if that version's data has been deleted or its
        schema differs.
        """
        previous = self.snapshot(version)
        current = self.snapshot()
        removed = previous.folders.keys() - current.folders
        added = current.folders.keys() - previous.folders
        same_schema = previous.schema.simpleString() == current.schema.simpleString()
        if not (
            same_schema
            and all(
                Folder(self.spark, self._data_path(folder)).exists()
                for folder in removed
            )
        ):
            raise FileNotFoundError(
                f"Version {version} of {self.qualified_name} is gone or has other columns"
            )
        if not (removed or added):
            return None
        return self._read_folders(current.schema, removed), self._read_folders(
            current.schema, added
        )

    def is_stored_as_declared(self) -> bool:
        """Return whether the table exists with the declared partition scheme, as partition overwrites require."""
        return self.exists() and self.snapshot().scheme == _get_partition_scheme(
            self.partitioning
        )

    @property
    def partition_label(self) -> Column:
        """The expression for a row's partition label. It is constant for an unpartitioned table."""
        return self.partitioning.label if self._layout else F.lit(_UNPARTITIONED)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition labels of the rows in ``df``."""
        if self._layout is None:
            return {_UNPARTITIONED}
        return {row[0] for row in df.select(self.partition_label).distinct().collect()}

    def replace(
        self,
        df: DataFrame,
        stamp: str | None = None,
        notes: Mapping | None = None,
        keys_from: DataFrame | None = None,
    ) -> Snapshot:
        """Create or fully overwrite the table. Key ranges are fitted to ``keys_from``, which defaults to ``df``."""
        key_ranges = (
            self._layout.fit_to(keys_from or df)
            if isinstance(self._layout, FittedKeyRanges)
            else None
        )
        return self._store(df, {}, stamp, notes or {}, key_ranges)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        stamp: str | None = None,
        notes: Mapping | None = None,
    ) -> Snapshot:
        """Atomically truncate the given partitions and append ``df``. Files in other partitions are left untouched.

        A partition that receives rows and has reached its folder limit is compacted into one folder. A table that has
        outgrown its key ranges is fully rewritten.
        """
        current = self.snapshot()
        if current is None:
            return self.replace(df, stamp, notes)
        if current.scheme != (scheme := _get_partition_scheme(self.partitioning)):
            raise ValueError(
                f"{self.qualified_name} is stored {current.scheme}, not {scheme}"
            )
        if df.schema.simpleString() != current.schema.simpleString():
            raise ValueError(
                f"{self.qualified_name} holds {current.schema.simpleString()}, unlike the new rows"
            )

        max_folders = MAX_FOLDERS_PER_PARTITION if self._layout else 1
        folder_counts = Counter(
            label for label in current.folders.values() if label not in partitions
        )
        key_ranges = self._fitted(current)
        if key_ranges and key_ranges.is_outgrown(
            len(set(current.folders.values())), current.written_rows
        ):
            return self.replace(
                df.union(self.read(folder_counts, with_hidden=True)), stamp, notes
            )
        to_compact = {
            label for label, count in folder_counts.items() if count >= max_folders
        }
        if to_compact:
            to_compact &= self.partitions_of(df)
            df = df.union(self.read(to_compact, with_hidden=True))
        to_rewrite = {*partitions, *to_compact}
        retained = {
            folder: label
            for folder, label in current.folders.items()
            if label not in to_rewrite
        }
        return self._store(df, retained, stamp, notes or {}, key_ranges)

    def append(self, df: DataFrame, stamp: str | None = None) -> Snapshot:
        """Append rows. An unpartitioned table is fully rewritten."""
        return self.replace_partitions(df, (), stamp)

    def confirm(self, stamp: str | None, notes: Mapping) -> Snapshot:
        """Mark an input as applied with a metadata-only commit."""
        current = self.snapshot()
        return self._commit(
            replace(
                current,
                version=current.version + 1,
                written_rows=0,
                stamp=stamp,
                notes=notes,
            )
        )

    def register(self) -> None:
        """Register the current version in the session catalog. Every write does this automatically."""
        self._register(self.snapshot())

    def unused_folders(self) -> list[str]:
        """List folders from failed writes and old versions, which can be deleted once no job reads or writes them."""
        snapshot = self.snapshot()
        in_use = snapshot.folders if snapshot else {}
        unused = []
        for write_dir in Folder(self.spark, f"{self.path}/data").names():
            if any(folder.startswith(f"{write_dir}/") for folder in in_use):
                unused += [
                    folder
                    for folder in self._partition_folders(write_dir)
                    if folder not in in_use
                ]
            elif write_dir not in in_use:
                unused.append(write_dir)
        return [self._data_path(folder) for folder in unused]

    def _fitted(self, snapshot: Snapshot | None) -> FittedKeyRanges | None:
        if not isinstance(self._layout, FittedKeyRanges):
            return None
        return (
            FittedKeyRanges(**snapshot.fit)
            if snapshot and snapshot.fit
            else self._layout
        )

    def _read_folders(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._data_path, folders))

    def _store(
        self,
        df: DataFrame,
        retained: dict[str, str],
        stamp: str | None,
        notes: Mapping,
        key_ranges: FittedKeyRanges | None,
    ) -> Snapshot:
        current = self.snapshot()
        if current is None:
            self._refuse_if_present(_SCHEMA_FILE)
        version = current.version + 1 if current else 1
        write_dir = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        partitioning = key_ranges.partitioning if key_ranges else self._layout
        output_df = (
            partitioning.gather(df).withColumn(
                _PARTITION_LABEL_COLUMN, partitioning.label
            )
            if partitioning
            else df
        )
        written_rows = self._write_files(output_df, self._data_path(write_dir))
        folders = retained | (
            self._partition_folders(write_dir)
            if partitioning
            else {write_dir: _UNPARTITIONED}
        )
        range_metadata = key_ranges and vars(key_ranges) | {
            "ranges": key_ranges.ranges or len(folders)
        }
        scheme = _get_partition_scheme(partitioning)
        return self._commit(
            Snapshot(
                version,
                df.schema,
                scheme,
                folders,
                written_rows,
                stamp,
                notes,
                range_metadata,
            )
        )

    def _write_files(self, df: DataFrame, path: str) -> int:
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        writer.options(
            **self._file_options(is_partitioned=bool(self._layout)),
            **_get_encoding_options(df.schema),
        )
        writer.parquet(
            path, partitionBy=_PARTITION_LABEL_COLUMN if self._layout else None
        )
        return observation.get["rows"]

    def _commit(self, snapshot: Snapshot) -> Snapshot:
        pointer = vars(snapshot) | {"schema": snapshot.schema.jsonValue()}
        self._pointers.add_text(f"{snapshot.version:010d}.json", json.dumps(pointer))
        self._register(snapshot)
        return snapshot

    def _register(self, snapshot: Snapshot) -> None:
        folders = [self._data_path(folder) for folder in snapshot.folders]
        catalog.create_namespace(self.spark, self.namespace, self._layer_path)
        schema = _drop_hidden_fields(snapshot.schema)
        if snapshot.scheme == _UNPARTITIONED:
            catalog.register_external_table(
                self.spark, self.namespace, self.name, schema, folders[0]
            )
        else:
            catalog.register_snapshot_view(
                self.spark,
                self.namespace,
                self.name,
                schema,
                self.path,
                folders,
                snapshot.version,
            )

    def _partition_folders(self, write_dir: str) -> dict[str, str]:
        names = Folder(self.spark, self._data_path(write_dir)).names()
        return {
            f"{write_dir}/{name}": unquote(
                name.removeprefix(f"{_PARTITION_LABEL_COLUMN}=")
            )
            for name in names
        }

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"


class AppendOnlyTable(_BaseTable):
    """A table that one stream appends to. Spark's file sink writes batches exactly once and hides uncommitted ones.

    A rebuild writes a new ``generation`` of data and checkpoint, and the table switches to it once it has caught up.
    """

    def __init__(self, warehouse: "Warehouse", layer: str, name: str):
        super().__init__(warehouse, layer, name)
        self._generations = Folder(self.spark, f"{self.path}/{_GENERATIONS_DIR}")
        self._draft: str | None = None

    @property
    def generation(self) -> str:
        """The path suffix of the current generation, which is empty until the first rebuild."""
        pointer = self._generations.last_name("[0-9]*")
        return self._draft or (self._generations.read_text(pointer) if pointer else "")

    def exists(self) -> bool:
        return _SCHEMA_FILE + self.generation in self._folder.names()

    def schema(self) -> StructType:
        return StructType.fromJson(
            json.loads(self._folder.read_text(_SCHEMA_FILE + self.generation))
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the stream to this table, with its checkpoint stored next to the data."""
        if not self.exists():
            self._refuse_if_present(_VERSIONS_DIR)
            self._folder.add_text(_SCHEMA_FILE + self.generation, stream.schema.json())
        subtables = _get_subtables_by_column(stream.schema)
        writer = (
            stream.writeStream.format("parquet")
            .partitionBy(*subtables)
            .options(**self._file_options(bool(subtables)))
        )
        return writer.options(
            path=self._data,
            checkpointLocation=f"{self.path}/checkpoint{self.generation}",
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema()).parquet(self._data)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. Each run sees only the rows appended since the previous run."""
        return (
            self.spark.readStream.schema(self.schema())
            .options(**ALL_FILES_OPTIONS, **BATCH_LIMIT_OPTIONS)
            .parquet(self._data)
        )

    @contextmanager
    def rebuilding(self) -> Iterator["AppendOnlyTable"]:
        """Yield an empty staging table, hidden from readers, that replaces this table if the block succeeds."""
        staging_table = copy.copy(self)
        staging_table._draft = f"-{uuid.uuid4().hex[:12]}"
        yield staging_table
        self._generations.add_text(
            f"{len(self._generations.names()) + 1:010d}", staging_table.generation
        )
        self.register()

    def register(self) -> None:
        """Register the table and its subtables in the session catalog, or refresh them to pick up appended data."""
        if self._draft:
            return
        schema = self.schema()
        catalog.create_namespace(self.spark, self.namespace, self._layer_path)
        catalog.register_external_table(
            self.spark, self.namespace, self.name, schema, self._data
        )
        for column, subtables in _get_subtables_by_column(schema).items():
            for subtable in subtables:
                catalog.register_subtable(
                    self.spark, self.namespace, self.name, column, subtable
                )

    def unused_folders(self) -> list[str]:
        """List other generations' data and checkpoints, which can be deleted once no job reads or writes them."""
        in_use = [f"{kind}{self.generation}" for kind in ("data", "checkpoint")]
        folders = [
            name
            for name in self._folder.names()
            if name.startswith(("data", "checkpoint"))
        ]
        return [f"{self.path}/{name}" for name in folders if name not in in_use]

    @property
    def _data(self) -> str:
        return f"{self.path}/data{self.generation}"


def route_to_subtables(
    stream: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a ``table_name`` column that routes each row to the first matching subtable of an ``AppendOnlyTable``.

    Each subtable has its own folder and catalog entry. A single commit covers them all, so a row never appears in two.
    """
    subtable = F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return stream.select(
        "*",
        subtable.alias(
            "table_name", metadata={_SUBTABLES_METADATA_KEY: list(conditions)}
        ),
    )


class Warehouse:
    """The tables under ``root``, in one catalog namespace per layer.

    ``prefix`` is prepended to the namespace names, so that several warehouses can share a catalog.
    Keyed tables fit their ranges to their keys, unless ``key_range_bits`` sets a fixed range width for all of them.

    Enables concurrent output writers, unless the session already configures them, so that tasks write to several
    partitions without sorting.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        key_range_bits: int | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root).absolute_path()
        self.prefix = prefix
        self.key_range_bits = key_range_bits
        if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space, with unique namespaces."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            prefix=f"tmp_{uuid.uuid4().hex[:12]}_",
        )

    def table(self, layer: str, name: str, partitioning: Layout = None) -> Table:
        return Table(self, layer, name, partitioning)

    def keyed_table(self, layer: str, name: str, key: str) -> Table:
        """Return a table that is range-partitioned on an integer key."""
        bits = self.key_range_bits
        return self.table(
            layer,
            name,
            FittedKeyRanges(key) if bits is None else by_key_range(key, bits),
        )

    def append_only(self, layer: str, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(self, layer, name)

    def tables(self) -> list[Table | AppendOnlyTable]:
        """Return all existing tables, opened for reading."""
        return [
            table
            for layer in (RAW, ENRICHED, MARTS, OPERATIONS)
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
            for table in (self.table(layer, name), self.append_only(layer, name))
            if table.exists()
        ]

    def register(self) -> None:
        """Register every table in the catalog, for sessions without a persistent metastore."""
        for table in self.tables():
            table.register()


def _get_encoding_options(schema: StructType) -> dict[str, str]:
    max_precision = max(
        map(int, re.findall(r"decimal\((\d+)", schema.json())), default=0
    )
    return _DELTA_ENCODING_OPTIONS if max_precision <= _MAX_LONG_DIGITS else {}


def _get_partition_scheme(partitioning: Partitioning | None) -> str:
    return partitioning.scheme if partitioning else _UNPARTITIONED


def _drop_hidden_fields(schema: StructType) -> StructType:
    return StructType(
        [field for field in schema if not field.name.startswith(HIDDEN_COLUMN_PREFIX)]
    )


def _get_subtables_by_column(schema: StructType) -> dict[str, list[str]]:
    return {
        field.name: field.metadata[_SUBTABLES_METADATA_KEY]
        for field in schema
        if _SUBTABLES_METADATA_KEY in field.metadata
    }
