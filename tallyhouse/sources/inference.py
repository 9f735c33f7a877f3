"""Schema inference for CSV files.

All values are profiled in a single aggregation. Spark's built-in inference is too aggressive for a raw layer: it
parses "12d" as a number and "17:05" as a time on today's date, and infers 32-bit IDs that later files may overflow.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.sources.csv import header_column, read_csv_as_text

# Bit flags for value formats. A column's ``shapes`` mask is the bitwise OR of its values' flags.
_WHOLE, _PADDED, _DECIMAL, _SCIENTIFIC, _DATE, _LOCAL_TIME, _ZONED_TIME, _OTHER = (
    1 << bit for bit in range(8)
)
_KIND_MASKS = {
    "integer": _WHOLE | _PADDED,
    "fraction": _WHOLE | _PADDED | _DECIMAL | _SCIENTIFIC,
    "temporal": _DATE | _LOCAL_TIME | _ZONED_TIME,
}

_INTEGER_PATTERN = r"^[+-]?(0|[1-9]\d*)\z"
_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)
_TIME_ZONE_PATTERN = r"^.{16}[:.\d]*[Z+-]"
_MAX_LONG_DIGITS = 18
_MAX_DECIMAL_PRECISION = 38
_WIDENED_SCALE = 12


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile an all-string DataFrame, returning one row per column with ``inferred_kind`` and type statistics.

    The kind is 'integer', 'fraction' or 'temporal' if all non-empty values match that kind. It falls back to
    'text' if any value doesn't match or the column has no values.
    """
    # Append an all-null row, excluded from the count, so an empty DataFrame still yields a profile per column.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).select(
        *[F.lit(None)] * len(df.columns)
    )
    long_df = df.union(null_row_df).select(
        F.posexplode(F.array(*map(header_column, df.columns))).alias("pos", "value")
    )
    integer_length = F.length(F.substring_index("value", ".", 1))
    profiles_df = long_df.groupBy("pos").agg(
        (F.count("*") - 1).alias("row_count"),
        F.bit_or(_classify_format(F.col("value"))).alias("shapes"),
        F.max(integer_length).alias("whole_digits"),
        F.greatest(F.max(F.length("value") - integer_length - 1), F.lit(0)).alias(
            "scale"
        ),
    )
    kind_exprs = [
        F.when(F.col("shapes").bitwiseOR(mask) == mask, kind)
        for kind, mask in _KIND_MASKS.items()
    ]
    return profiles_df.select(
        F.get(F.lit(df.columns), "pos").alias("column_name"),
        (F.col("pos") + 1).alias("column_no"),
        F.coalesce(*kind_exprs, F.lit("text")).alias("inferred_kind"),
        *profiles_df.columns[1:],
    )


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema of a CSV file or directory, with types wide enough to store its values losslessly."""
    profiles = profile_text_columns(read_csv_as_text(spark, path)).collect()
    profiles.sort(key=lambda profile: profile.column_no)
    return StructType(
        [
            StructField(profile.column_name, _choose_storage_type(profile))
            for profile in profiles
        ]
    )


def infer_widened_types(df: DataFrame) -> dict[str, DataType]:
    """Infer a type for each column of an all-string DataFrame, widened to accommodate values in later files."""
    return {
        profile.column_name: _choose_widened_type(profile)
        for profile in profile_text_columns(df).collect()
    }


def get_type_kind(data_type: DataType) -> str:
    """Classify a data type as 'integer', 'fraction', 'temporal' or 'text'."""
    if isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    ):
        return "integer"
    if isinstance(data_type, FractionalType):
        return "fraction"
    return (
        "temporal"
        if isinstance(data_type, (DateType, TimestampType, TimestampNTZType))
        else "text"
    )


def profile_stored_columns(df: DataFrame) -> DataFrame:
    """Return one row per typed column with its ``stored_kind``, total and non-null counts, and sum if numeric."""

    def profile_column(field: StructField) -> Column:
        column = header_column(field.name)
        kind = get_type_kind(field.dataType)
        widened = (
            column.cast("decimal(28,0)")
            if isinstance(field.dataType, IntegralType)
            else column
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(kind).alias("stored_kind"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled_rows"),
            (F.try_sum(widened) if kind in ("integer", "fraction") else F.lit(None))
            .cast("double")
            .alias("value_sum"),
        )

    return df.agg(F.array(*map(profile_column, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def find_lossy_casts(
    df: DataFrame, target_types: Mapping[str, DataType]
) -> dict[str, str]:
    """Map each string column that can't be cast losslessly to its target type to an example offending value."""
    agg_exprs = [
        F.min(
            F.when(_is_lossy_cast(header_column(name), data_type), header_column(name))
        ).alias(name)
        for name, data_type in target_types.items()
        if data_type != StringType()
    ]
    return (
        {
            name: value
            for name, value in df.agg(*agg_exprs).first().asDict().items()
            if value
        }
        if agg_exprs
        else {}
    )


def parse_text_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``, failing on any invalid or lossy cast.

    Empty strings become null in non-string columns.
    """
    return df.withColumns(
        {
            field.name: _cast_or_fail(header_column(field.name), field.dataType)
            for field in schema
        }
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with an inferred schema."""
    return parse_text_columns(read_csv_as_text(spark, path), infer_schema(spark, path))


def _cast_or_fail(text: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return text
    cast_error = F.raise_error(
        F.concat(text, F.lit(f" doesn't fit the type {data_type.simpleString()}"))
    )
    return F.when(_is_lossy_cast(text, data_type), cast_error).otherwise(
        _try_cast(text, data_type)
    )


def _try_cast(text: Column, data_type: DataType) -> Column:
    return (
        _add_missing_seconds(text) if data_type == TimestampType() else text
    ).try_cast(data_type)


def _is_lossy_cast(text: Column, data_type: DataType) -> Column:
    cast_value = _try_cast(text, data_type)
    allowed_formats = (
        _DATE | _LOCAL_TIME
        if data_type == TimestampNTZType()
        else _KIND_MASKS[get_type_kind(data_type)]
    )
    is_lossy = cast_value.isNull() | (
        _classify_format(text).bitwiseAND(allowed_formats) == 0
    )
    if isinstance(data_type, DecimalType):
        is_lossy |= text.rlike(rf"\.\d{{{data_type.scale}}}0*[1-9]")
    elif data_type == DateType():
        is_lossy |= cast_value.cast("string") != text
    return (text != "") & is_lossy


def _classify_format(value: Column) -> Column:
    def flag_if_valid(text: Column, format_flag: int) -> Column:
        return F.when(text.try_cast("timestamp_ntz").isNull(), _OTHER).otherwise(
            format_flag
        )

    temporal_format = (
        F.when(F.length(value) == len("yyyy-MM-dd"), flag_if_valid(value, _DATE))
        .when(
            value.rlike(_TIME_ZONE_PATTERN),
            flag_if_valid(_add_missing_seconds(value), _ZONED_TIME),
        )
        .otherwise(flag_if_valid(value, _LOCAL_TIME))
    )
    numeric_format = (
        F.when(value.rlike("[eE]"), _SCIENTIFIC)
        .when(value.contains("."), _DECIMAL)
        .otherwise(_PADDED)
    )
    return (
        F.when(value.isNull() | (value == ""), None)
        .when(value.rlike(_INTEGER_PATTERN), _WHOLE)
        .when(value.rlike(_ISO_DATETIME_PATTERN), temporal_format)
        .when(value.rlike(_NUMBER_PATTERN), numeric_format)
        .otherwise(_OTHER)
    )


def _add_missing_seconds(timestamp_text: Column) -> Column:
    """Insert omitted seconds before a time zone. ISO 8601 makes them optional, but Spark needs them to parse it."""
    return F.regexp_replace(timestamp_text, r"^(.{16})([Z+-])", "$1:00$2")


def _choose_storage_type(profile: Row) -> DataType:
    # Leading zeros indicate an identifier, such as a postal code, and a numeric cast would drop them.
    if profile.inferred_kind == "text" or profile.shapes & _PADDED:
        return StringType()
    if profile.inferred_kind == "temporal":
        if profile.shapes & _ZONED_TIME:
            return TimestampType()
        return TimestampNTZType() if profile.shapes & _LOCAL_TIME else DateType()
    if profile.shapes & _SCIENTIFIC:
        return DoubleType()
    if profile.inferred_kind == "integer" and profile.whole_digits <= _MAX_LONG_DIGITS:
        return LongType()
    if profile.whole_digits + profile.scale <= _MAX_DECIMAL_PRECISION:
        return DecimalType(_MAX_DECIMAL_PRECISION, profile.scale)
    return StringType()


def _choose_widened_type(profile: Row) -> DataType:
    if profile.inferred_kind == "text" or profile.whole_digits > _MAX_DECIMAL_PRECISION:
        return StringType()
    if profile.inferred_kind == "temporal":
        return TimestampType() if profile.shapes & _ZONED_TIME else TimestampNTZType()
    if profile.inferred_kind == "integer":
        return (
            LongType()
            if profile.whole_digits <= _MAX_LONG_DIGITS
            else DecimalType(_MAX_DECIMAL_PRECISION, 0)
        )
    scale = max(profile.scale, _WIDENED_SCALE)
    fits_decimal = (
        not profile.shapes & _SCIENTIFIC
        and profile.whole_digits + scale <= _MAX_DECIMAL_PRECISION
    )
    return DecimalType(_MAX_DECIMAL_PRECISION, scale) if fits_decimal else DoubleType()
