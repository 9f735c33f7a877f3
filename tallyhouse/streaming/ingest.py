"""Streaming ingestion from landing folders into append-only raw tables."""

import json
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.model import SOURCES, Source
from tallyhouse.operators.merge import WriteResult
from tallyhouse.plans.runs import TableRun, write_layer
from tallyhouse.sources.csv import (
    may_contain_line_breaks,
    read_header,
    get_read_options,
    build_string_schema,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inference import infer_schema, parse_text_columns
from tallyhouse.sources.landing import (
    validate_headers,
    find_landed_files,
    build_landed_schema,
)
from tallyhouse.sources.warehouse import (
    BATCH_LIMIT_OPTIONS,
    ALL_FILES_OPTIONS,
    RAW,
    AppendOnlyTable,
    Warehouse,
)
from tallyhouse.streaming.runner import (
    append_stream,
    append_with_metrics,
    state_on_disk,
)

ORIGIN_COLUMN = "landed_in"
_SCHEMA_FILE = "schema.json"


def get_or_pin_schema(
    spark: SparkSession, folder: str, infer_types: bool = False
) -> StructType:
    """Return the folder's schema, pinning it on first use: the header's columns, with inferred or string types.

    It is stored in the ``_schema`` subfolder, which Spark's readers ignore because of the leading underscore.
    """
    schema_dir = Folder(spark, f"{folder}/_schema")
    if _SCHEMA_FILE not in schema_dir.names():
        schema = (
            infer_schema(spark, folder)
            if infer_types
            else build_string_schema(read_header(spark, folder))
        )
        schema_dir.add_text(_SCHEMA_FILE, schema.json())
    return StructType.fromJson(json.loads(schema_dir.read_text(_SCHEMA_FILE)))


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    multi_line: bool = True,
    ignore_extra_columns: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream CSV files with headers from the folder and its subfolders, reading each file once.

    A header mismatch fails the stream, so that values aren't stored in the wrong columns. With
    ``ignore_extra_columns``, the schema is applied to each file's leading columns by position instead.
    """
    options = (
        get_read_options(multi_line, check_header=not ignore_extra_columns)
        | ALL_FILES_OPTIONS
    )
    options |= (
        {"maxFilesPerTrigger": str(files_per_batch)}
        if files_per_batch
        else BATCH_LIMIT_OPTIONS
    )
    return spark.readStream.options(**options).csv(
        folder, schema=schema, recursiveFileLookup=True
    )


def append_new_files(
    folder: str,
    header_columns: list[str],
    table: AppendOnlyTable,
    multi_line: bool = True,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append a folder's new files as strings. Headers must start with ``header_columns``; extra columns are ignored.

    Spark can only validate a header in full. If it rejects one, the leading columns are validated here, and the
    stream resumes with the columns mapped by position.
    """
    schema = build_string_schema(header_columns)
    try:
        append_stream(
            transform(stream_csv(table.spark, folder, schema, multi_line)), table
        )
    except StreamingQueryException:
        if not validate_headers(table.spark, folder, header_columns):
            raise
        append_stream(
            transform(
                stream_csv(table.spark, folder, schema, ignore_extra_columns=True)
            ),
            table,
        )


def ingest_with_inferred_types(folder: str, table: AppendOnlyTable) -> DataFrame:
    """Append a folder's new files unmodified, and return the table cast to the types inferred on the first run.

    A later value that doesn't match its inferred type is still stored. It fails only when it is cast on read.
    """
    schema = get_or_pin_schema(table.spark, folder, infer_types=True)
    append_new_files(folder, schema.names, table)
    return parse_text_columns(table.read(), schema)


def ingest_raw_layer(
    landing: str, warehouse: Warehouse, sources: Sequence[Source] = SOURCES
) -> list[TableRun]:
    """Append the new files in each ``<landing>/<table>`` folder to its raw table, as unmodified strings.

    Master data also records each row's source file metadata, which is used to order its versions.
    """
    sources_by_name = {source.name: source for source in sources}

    def ingest_table(name: str) -> WriteResult:
        table = warehouse.append_only(RAW, name)
        return append_with_metrics(
            table, lambda: _ingest_source(landing, sources_by_name[name], table)
        )

    return write_layer(warehouse, RAW, sources_by_name, ingest_table)


def append_deduplicated(stream: DataFrame, table: AppendOnlyTable) -> None:
    """Deduplicate the stream on all columns and append it to the table.

    Duplicates can arrive arbitrarily late, so there is no watermark. State grows with the table and is kept on disk.
    """
    with state_on_disk(table.spark):
        append_stream(stream.dropDuplicates(), table)


def _ingest_source(landing: str, source: Source, table: AppendOnlyTable) -> None:
    folder = find_landed_files(table.spark, landing, source).path
    header_columns = get_or_pin_schema(table.spark, folder).names
    landed_schema = build_landed_schema(header_columns, source)

    def select_raw_columns(df: DataFrame) -> DataFrame:
        if source.is_fact:
            return df.toDF(*landed_schema.names)
        file_metadata = F.struct(
            "_metadata.file_modification_time", "_metadata.file_path"
        )
        return df.select("*", file_metadata).toDF(*landed_schema.names, ORIGIN_COLUMN)

    append_new_files(
        folder,
        header_columns,
        table,
        may_contain_line_breaks(landed_schema),
        select_raw_columns,
    )
