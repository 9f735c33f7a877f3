"""Cleaning transformations applied to each raw table before it is joined."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import calendar_columns, parse_iso_date, parse_us_date
from tallyhouse.functions.text import full_name


@dataclass(frozen=True)
class CleaningSpec:
    """Columns to drop, rename and parse as dates, and full-name columns to derive from first and last names."""

    drop: tuple[str, ...] = ()
    rename: Mapping[str, str] = field(default_factory=dict)
    dates: tuple[str, ...] = ()
    full_names: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        derived_cols = {name: parse_iso_date(F.col(name)) for name in self.dates}
        derived_cols |= {
            name: full_name(*parts) for name, parts in self.full_names.items()
        }
        return (
            df.drop(*self.drop)
            .withColumnsRenamed(dict(self.rename))
            .withColumns(derived_cols)
        )


CLEANING_SPECS = {
    "categories": CleaningSpec(rename={"description_text": "description"}),
    "customers": CleaningSpec(rename={"contract_name": "contact_name"}),
    "employees": CleaningSpec(
        drop=("photo", "notes"),
        dates=("birth_date",),
        full_names={"full_name": ("first_name", "last_name")},
    ),
    "order_headers": CleaningSpec(dates=("order_date",)),
    "products": CleaningSpec(rename={"suppliers_id": "supplier_id"}),
    "suppliers": CleaningSpec(rename={"suppliers_name": "supplier_name"}),
}


def clean(table_name: str, df: DataFrame) -> DataFrame:
    """Apply the named raw table's cleaning spec, if any. Columns not in the spec pass through unchanged."""
    return CLEANING_SPECS[table_name].apply(df) if table_name in CLEANING_SPECS else df


def cast_to_declared(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their declared types. Values that fail to cast become null, for validation rules to catch."""
    return df.withColumns(
        {column.name: F.col(column.name).try_cast(column.dataType) for column in schema}
    )


def parse_order_dates(orders: DataFrame) -> DataFrame:
    """Parse each distinct ``order_date`` string and classify it as ISO, month/day/year fallback, missing or invalid."""
    raw_date = F.col("raw_date")
    iso_date = parse_iso_date(raw_date)
    fallback_date = parse_us_date(raw_date)
    parsed_as = (
        F.when(iso_date.isNotNull(), "iso")
        .when(fallback_date.isNotNull(), "fallback")
        .when(raw_date.isNull(), "missing")
        .otherwise("invalid")
    )
    return (
        orders.groupBy(F.col("order_date").alias("raw_date"))
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {"parsed_as": parsed_as, "order_date": F.coalesce(iso_date, fallback_date)}
        )
        .select("*", *calendar_columns(F.col("order_date")))
    )
