"""Date expressions for untrusted input. None of them raise on invalid values or depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_date(value: Column) -> Column:
    """Parse the first ten characters as yyyy-MM-dd, ignoring the rest. Return null if invalid."""
    prefix = F.substring(value.cast("string"), 1, 10)
    # A plain cast would also accept "2023", "2023-4-9" and padded strings.
    return F.when(prefix.rlike(r"^\d{4}-\d\d-\d\d"), prefix.try_cast("date"))


def parse_us_date(text: Column) -> Column:
    """Parse the entire string as month/day/year, such as 4/9/2023. Return null if invalid."""
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$1-$2").try_cast("date"),
    )


def year_month(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(date_col.cast("string"), 1, 7)


def to_month_index(date_col: Column) -> Column:
    """Convert a date to an index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def calendar_columns(date_col: Column) -> list[Column]:
    """Derive the ``year``, ``month`` and ``year_month`` columns from a date."""
    return [
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        year_month(date_col).alias("year_month"),
    ]
