"""Catalog registration that lets SQL users and dashboards query warehouse tables by name.

All entries are views or external tables, so altering or dropping one never modifies the data files.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(location)}"
    )


def register_external_table(
    spark: SparkSession, namespace: str, table: str, schema: StructType, location: str
) -> None:
    """Create or update an external table over the Parquet files at ``location``."""
    qualified_name = _quote_identifier(namespace, table)
    table_type = _get_table_type(spark, qualified_name)
    if (
        table_type == "TABLE"
        and spark.table(qualified_name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION {_quote_literal(location)}"
        )
        return
    if table_type:
        spark.sql(f"DROP {table_type} {qualified_name}")
    spark.sql(
        f"CREATE TABLE {qualified_name} ({_format_columns_ddl(schema)}) USING parquet LOCATION {_quote_literal(location)}"
    )


def register_snapshot_view(
    spark: SparkSession,
    namespace: str,
    table: str,
    schema: StructType,
    root: str,
    paths: Sequence[str],
    version: int,
) -> None:
    """Atomically publish a snapshot spanning multiple directories as a view.

    The catalog updates partition locations one at a time, which would expose a mix of versions to readers. To avoid
    this, the view alternates between two backing tables, switching only once the inactive one is fully populated.
    """
    view_name = _quote_identifier(namespace, table)
    backing_table = _quote_identifier(namespace, f"{table}__{version % 2}")
    if table_type := _get_table_type(spark, backing_table):
        spark.sql(f"DROP {table_type} {backing_table}")
    spark.sql(
        f"CREATE TABLE {backing_table} ({_format_columns_ddl(schema)}, folder_no int) USING parquet "
        f"PARTITIONED BY (folder_no) LOCATION {_quote_literal(root)}"
    )
    if paths:
        partition_specs = (
            f"PARTITION (folder_no = {i}) LOCATION {_quote_literal(path)}"
            for i, path in enumerate(paths)
        )
        spark.sql(f"ALTER TABLE {backing_table} ADD {' '.join(partition_specs)}")
    if _get_table_type(spark, view_name) == "TABLE":
        spark.sql(f"DROP TABLE {view_name}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {backing_table}"
    )


def register_subtable(
    spark: SparkSession, namespace: str, table: str, column: str, view_name: str
) -> None:
    """Create or replace a view over the rows of ``table`` where ``column`` equals ``view_name``."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(namespace, view_name)} AS SELECT * EXCEPT ({_quote_identifier(column)}) "
        f"FROM {_quote_identifier(namespace, table)} WHERE {_quote_identifier(column)} = {_quote_literal(view_name)}"
    )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """TABLE, VIEW or None. A managed table is refused, since dropping it would delete someone else's files."""
    if not spark.catalog.tableExists(name):
        return None
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table of the catalog; give the warehouse a prefix of its own"
        )
    return "VIEW" if table_type == "VIEW" else "TABLE"


def _format_columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`{}`".format(part.replace("`", "``")) for part in parts)


def _quote_literal(value: str) -> str:
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
