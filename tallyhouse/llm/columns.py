"""Column expressions shared by several operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), func)[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal with a single JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def hash_128(*cols: Column | str) -> Column:
    """Return a 16-byte hash of the columns, wide enough to make collisions negligible at any row count."""
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(seed), *cols)), 16, "0")
                for seed in range(2)
            )
        )
    )
