"""Dictionary encoding that replaces wide descriptive columns with compact codes to reduce shuffle size."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize


def digest(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Null flags are included because ``xxhash64`` skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


class Codebook:
    """Encodes each distinct combination of ``columns`` as a single ``code`` column, aliased to ``name``.

    The code is a hash that is checked for collisions, falling back to a struct of the original values if any occur.
    It is null when all values are null, so those rows group with the unmatched rows of an outer join.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self.name = f"_{columns[0]}_code"
        self._entries = materialize(df.select(*columns).distinct())
        is_unique = (
            self._entries.groupBy(digest(columns)).count().where("count > 1").isEmpty()
        )
        has_value = reduce(or_, map(F.isnotnull, columns))
        self.code = F.when(
            has_value, digest(columns) if is_unique else F.struct(*columns)
        ).alias(self.name)

    def decode(self, aggregated: DataFrame) -> DataFrame:
        """Prepend the original columns to rows that were grouped by the code, and drop the code column."""
        return (
            self._entries.select("*", self.code)
            .join(aggregated, self.name, "right")
            .drop(self.name)
        )
