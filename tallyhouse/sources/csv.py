"""Read and write CSV files with headers, using a dialect that round-trips values losslessly.

Nulls are empty fields and empty strings are quoted. Quotes are escaped by doubling, so backslashes are literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.sizing import is_small

_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# By default Spark reads quoted empty strings as null. With a sentinel no file contains, only unquoted ones are null.
_NULL_MARKER = "\x00\uffff\x00"
_QUOTED_FIELD_PATTERN = r'"[^"]*"'
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def get_read_options(
    multi_line: bool = True, check_header: bool = True
) -> dict[str, str]:
    """Return CSV reader options for batch and streaming reads.

    With ``check_header``, the read fails if a file's header or field count differs from the schema. Otherwise,
    columns are matched by position.
    """
    return _DIALECT | {
        "nullValue": _NULL_MARKER,
        "multiLine": str(multi_line),
        # The parser mishandles doubled quotes when it skips pruned columns.
        "columnPruning": "false",
        "enforceSchema": str(not check_header),
        "mode": "FAILFAST" if check_header else "PERMISSIVE",
    }


def may_contain_line_breaks(schema: StructType) -> bool:
    """Return whether the schema has string columns. Without them, values can't span lines and files are splittable."""
    return any(isinstance(field.dataType, StringType) for field in schema)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured for this dialect. Call ``.csv(folder)`` on it to write."""
    return df.write.options(**_DIALECT, timestampNTZFormat=_TIMESTAMP_FORMAT)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a file, or of the first file in a directory."""
    return (
        spark.read.options(**get_read_options())
        .csv(path, recursiveFileLookup=True)
        .columns
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or a value that is invalid for its type.

    Large files are split across tasks unless they contain quoted line breaks.
    """

    def read(multi_line: bool) -> DataFrame:
        return spark.read.options(**get_read_options(multi_line)).csv(
            path, schema=schema, recursiveFileLookup=True
        )

    if not may_contain_line_breaks(schema):
        return read(multi_line=False)
    if is_small(multiline_df := read(multi_line=True)):
        return multiline_df
    is_multiline_file = F.col("_metadata.file_path").isin(
        _find_multiline_files(spark, path)
    )
    return (
        read(multi_line=False)
        .where(~is_multiline_file)
        .union(multiline_df.where(is_multiline_file))
    )


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns, taking column names from the header."""
    return read_csv(spark, path, build_string_schema(read_header(spark, path)))


def read_csv_leniently(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all non-empty data lines, including malformed ones.

    A value that is invalid for its type becomes null, and the line's other fields are preserved. The row is flagged
    as ``malformed``, with the original text in ``raw_line``. Each line is parsed fully and independently, so an
    unbalanced quote can't corrupt later lines and the flag doesn't depend on downstream column pruning.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    is_header = F.replace("value", F.lit('"')) == ",".join(schema.names)
    options = _DIALECT | {
        "nullValue": _NULL_MARKER,
        "columnNameOfCorruptRecord": "raw_line",
    }
    record = F.from_csv("value", f"{schema.toDDL()}, raw_line string", options)
    df = (
        lines_df.where(~is_header & (F.col("value") != ""))
        .select(record.alias("record"))
        .select("record.*")
    )
    return df.select(
        *map(header_column, schema.names),
        F.isnotnull("raw_line").alias("malformed"),
        "raw_line",
    )


def read_csv_with_faults(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read all records, setting ``raw_line`` and ``fault`` (too_few_fields, too_many_fields, bad_value) if malformed.

    Each line is one record, unless the schema has string columns and the files contain quoted line breaks.
    Callers must use all columns of the result.
    """
    if may_contain_line_breaks(schema) and _find_multiline_files(spark, path):
        options = get_read_options() | {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "raw_line",
        }
        df = spark.read.options(**options).csv(
            path, f"{schema.toDDL()}, raw_line string", recursiveFileLookup=True
        )
    else:
        df = read_csv_leniently(spark, path, schema)
    field_count = F.size(
        F.split(F.regexp_replace("raw_line", _QUOTED_FIELD_PATTERN, ""), ",")
    )
    fault = F.when(field_count < len(schema), "too_few_fields").when(
        field_count > len(schema), "too_many_fields"
    )
    fault = F.when(F.isnotnull("raw_line"), fault.otherwise("bad_value"))
    return df.select(
        *map(header_column, schema.names), fault.alias("fault"), "raw_line"
    )


def build_string_schema(names: Sequence[str]) -> StructType:
    """Build a schema with a string column for each name."""
    return StructType([StructField(name, StringType()) for name in names])


def header_column(name: str) -> Column:
    """Return a quoted column reference, since header names may contain dots, spaces or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Find files with multiline values by scanning in parallel for lines with an odd number of quotes."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    unbalanced_lines_df = spark.read.text(path, recursiveFileLookup=True).where(
        quote_count % 2 == 1
    )
    return [
        row[0]
        for row in unbalanced_lines_df.select("_metadata.file_path")
        .distinct()
        .collect()
    ]
