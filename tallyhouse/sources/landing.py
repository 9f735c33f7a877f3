"""Locate and read a source table's CSV files in the landing zone."""

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.model import Source
from tallyhouse.sources.csv import read_csv, read_csv_with_faults, read_header
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize

_MAX_OPEN_FILES = 16


class MissingColumnsError(ValueError):
    """Raised when landed files are missing a required column."""


class HeaderMismatchError(ValueError):
    """Raised when a landed file's column names or order differ from those of the other files."""


def find_landed_files(spark: SparkSession, landing_dir: str, source: Source) -> Folder:
    """Find ``<landing_dir>/<table>`` or ``<landing_dir>/<table>.csv``, trying the table's name and its aliases."""
    paths = [
        f"{landing_dir}/{name}{suffix}"
        for name in (source.name, *source.aliases)
        for suffix in ("", ".csv")
    ]
    for path in paths:
        candidate = Folder(spark, path)
        if candidate.exists():
            return candidate
    raise FileNotFoundError(
        f"Nothing has landed for {source.name}; looked for {', '.join(paths)}"
    )


def column_name(heading: str) -> str:
    """Normalize a header name to snake_case, so ``OrderDetailID`` and ``order_detail_id`` map to the same column."""
    return re.sub(r"\W+|(?<=[a-z0-9])(?=[A-Z])", "_", heading.strip()).lower()


def build_landed_schema(header: list[str], source: Source) -> StructType:
    """Build a schema from a file's header and the source's declared types. Undeclared columns default to string."""
    names = [column_name(heading) for heading in header]
    missing = [name for name in source.columns or [source.key] if name not in names]
    if missing:
        raise MissingColumnsError(
            f"The files of {source.name} lack {missing}; their header is {header}"
        )
    declared_types = {field.name: field.dataType for field in source.feed_schema}
    return StructType(
        [StructField(name, declared_types.get(name, StringType())) for name in names]
    )


@dataclass(frozen=True)
class LandedData:
    """Valid ``rows`` from landed files and, if rejection is enabled, ``rejected`` records (``fault``, ``raw_line``)."""

    rows: DataFrame
    rejected: DataFrame | None = None


def read_landed(
    spark: SparkSession, path: str, source: Source, reject_bad_lines: bool = False
) -> LandedData:
    """Read landed CSV files with their declared types, placing declared columns first regardless of header order.

    A wrong field count or invalid value fails the read. With ``reject_bad_lines``, such records go to ``rejected``.
    """
    header = read_header(spark, path)
    schema = build_landed_schema(header, source)
    file_schema = StructType(
        [StructField(heading, field.dataType) for heading, field in zip(header, schema)]
    )
    columns = dict.fromkeys([*source.columns, *schema.names])
    if not reject_bad_lines:
        return LandedData(
            read_csv(spark, path, file_schema).toDF(*schema.names).select(*columns)
        )
    if validate_headers(spark, path, header):
        raise HeaderMismatchError(
            f"Some files of {source.name} have further columns after {header}"
        )
    parsed_df = materialize(
        read_csv_with_faults(spark, path, file_schema).toDF(
            *schema.names, "_fault", "_raw_line"
        )
    )
    rejected_df = parsed_df.where("_fault IS NOT NULL").selectExpr(
        "_fault AS fault", "_raw_line AS raw_line"
    )
    return LandedData(parsed_df.where("_fault IS NULL").select(*columns), rejected_df)


def validate_headers(spark: SparkSession, path: str, expected: list[str]) -> bool:
    """Raise unless every file's header starts with the expected columns. Return whether any has extra columns.

    Use this for permissive reads, since Spark only validates headers in strict ones. Reads only each file's first line.
    """

    def validate_file_header(file_uri: str) -> bool:
        folder, _, name = unquote(file_uri).rpartition("/")
        actual = (
            next(csv.reader([Folder(spark, folder).first_line(name)]), None) or expected
        )
        if list(map(column_name, actual[: len(expected)])) != list(
            map(column_name, expected)
        ):
            raise HeaderMismatchError(
                f"The header of {file_uri} is {actual}, which doesn't start with {expected}"
            )
        return len(actual) > len(expected)

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return any(
            list(
                pool.map(
                    validate_file_header,
                    spark.read.text(path, recursiveFileLookup=True).inputFiles(),
                )
            )
        )
