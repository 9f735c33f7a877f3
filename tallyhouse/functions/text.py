"""Text expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first_name_col: str, last_name_col: str) -> Column:
    """Join the first and last name with a space, skipping nulls. Return an empty string if both are null."""
    return F.concat_ws(" ", first_name_col, last_name_col)


def normalize_for_matching(column: str) -> Column:
    """Normalize text for duplicate matching: trim, lowercase, and convert empty strings to null."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order, or null if there are none."""
    names = F.concat_ws(
        ",", *[F.when(condition, F.lit(name)) for name, condition in conditions.items()]
    )
    return F.nullif(names, F.lit(""))
