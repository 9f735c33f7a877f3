"""Monetary expressions. Amounts stay decimal from the raw tables to the marts, so sums don't depend on row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def line_revenue(price_col: str = "price", quantity_col: str = "quantity") -> Column:
    """Return price times quantity, exact to the cent, or null if either is null."""
    return F.col(price_col) * F.col(quantity_col)


def average_in_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to the nearest cent, half away from zero, or null if the count is 0.

    Decimal division already rounds to six places, so double rounding could turn 0.0049999 into 0.005 and then 0.01.
    Truncating to three places first keeps values from crossing the half-cent boundary.
    """
    count = F.nullif(count, F.lit(0))
    thousandths = (total * 1000 - total * 1000 % count) / count
    return F.round(thousandths / 1000, 2)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Intended as the final step before a chart or notebook."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
