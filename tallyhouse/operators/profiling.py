"""Exact profiling of tables, columns and keys. Empty tables are still reported, with counts of 0."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.scratch import create_literal_df


class ForeignKey(NamedTuple):
    """A column of one table that references the key of another."""

    table: str
    column: str
    target_table: str
    target_key: str


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, row count and null count, in one pass without shuffling rows."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_rows"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def count_values(df: DataFrame) -> DataFrame:
    """Count each column's rows, non-null values and distinct values, with one shuffle for all columns."""
    unpivoted_df = df.select(
        F.posexplode(F.array(*[F.col(name).cast("string") for name in df.columns]))
    )
    value_counts = unpivoted_df.groupBy("pos", "col").count()
    all_positions = create_literal_df(
        df.sparkSession, [{"pos": pos} for pos in range(len(df.columns))], "pos int"
    )
    counts = (
        union_by_name([value_counts, all_positions])
        .groupBy("pos")
        .agg(
            _sum_or_zero(F.col("count")).alias("row_count"),
            _sum_or_zero(F.when(F.isnotnull("col"), F.col("count"))).alias(
                "filled_rows"
            ),
            F.count("col").alias("distinct_values"),
        )
    )
    return counts.select(
        F.get(F.lit(df.columns), "pos").alias("column_name"), *counts.columns[1:]
    )


def has_conflicting_values(column: str) -> Column:
    """Build an aggregate that is true if a group has multiple distinct values in the column, counting null as a value.

    Uses min, max and count because they can be aggregated before the shuffle, unlike a distinct count.
    """
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )


def audit_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Count null keys, distinct keys, duplicate keys, and duplicate keys with conflicting values."""
    conflict_checks = [
        has_conflicting_values(name) for name in df.columns if name != key
    ]
    key_stats = df.groupBy(key).agg(
        F.count("*").alias("copies"),
        F.array_contains(F.array(F.lit(False), *conflict_checks), True).alias(
            "conflict"
        ),
    )
    has_key = F.isnotnull(key)
    return key_stats.agg(
        _sum_or_zero(F.col("copies")).alias("row_count"),
        _sum_or_zero(F.when(~has_key, F.col("copies"))).alias("null_key_rows"),
        F.count(key).alias("distinct_keys"),
        F.count_if(has_key & (F.col("copies") > 1)).alias("repeated_keys"),
        F.count_if(has_key & F.col("conflict")).alias("conflicting_keys"),
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """For each foreign key, count null rows and orphan rows, whose value is missing from the target table.

    Uses one aggregation over references and target keys instead of a join per foreign key, so duplicates on either
    side cause no fan-out.
    """
    key_dfs = []
    for index, fk in enumerate(foreign_keys):
        fk_index = F.lit(index).alias("link_no")
        key_dfs += [
            tables[fk.table].select(
                fk_index, F.col(fk.column).alias("value"), F.lit(True).alias("is_use")
            ),
            tables[fk.target_table].select(
                fk_index,
                F.col(fk.target_key).alias("value"),
                F.lit(False).alias("is_use"),
            ),
        ]
    value_counts = (
        union_by_name(key_dfs)
        .groupBy("link_no", "value")
        .agg(
            F.count_if("is_use").alias("uses"),
            (F.bool_and("is_use") & F.isnotnull("value")).alias("orphan"),
        )
    )
    all_fks = create_literal_df(
        value_counts.sparkSession,
        [{"link_no": index} for index in range(len(foreign_keys))],
        "link_no int",
    )
    counts = (
        union_by_name([value_counts, all_fks])
        .groupBy("link_no")
        .agg(
            _sum_or_zero(F.col("uses")).alias("row_count"),
            _sum_or_zero(F.when(F.isnull("value"), F.col("uses"))).alias("null_rows"),
            _sum_or_zero(F.when(F.col("orphan"), F.col("uses"))).alias("orphan_rows"),
            F.count_if("orphan").alias("orphan_ids"),
        )
    )
    return counts.select(
        F.get(F.lit([fk.table for fk in foreign_keys]), "link_no").alias("table_name"),
        F.get(F.lit([fk.column for fk in foreign_keys]), "link_no").alias(
            "column_name"
        ),
        *counts.columns[1:],
    )


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
