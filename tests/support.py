"""Helpers to build small inputs and compare results."""

import importlib
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.archive import SCHEMAS
from tallyhouse.sources.warehouse import Table


class Crash(Exception):
    """A made-up failure of a job."""


def create_arrow_table(records, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )


def create_df(spark, records, schema):
    """Create a DataFrame from tuples and a schema given as a StructType or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def write_archive(folder, **tables):
    """Write the given rows to a Parquet archive and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_file(path, text):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())
    return str(path)


def to_multiset(rows):
    """Convert a DataFrame or an iterable of tuples to a Counter for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def run_sql(sql, folder):
    """Run SQL against an archive in DuckDB and return the column names and rows."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    result = connection.sql(sql)
    return result.columns, result.fetchall()


def get_reference_sql(query):
    """Return a query's reference SQL from its companion ``_sql`` module, or None if not defined there."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def assert_matches_sql(spark, query, folder):
    result_df = query(spark, folder)
    columns, expected = run_sql(get_reference_sql(query), folder)
    assert result_df.columns == columns
    actual = result_df.collect()
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(map(_same_value, row, expected_row)), f"{row} is not {expected_row}"


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def crashing_before_commit(monkeypatch, table_name):
    """Make writes to the given table fail after writing data files but before committing the snapshot."""
    original_commit = Table._commit

    def commit_or_crash(table, snapshot):
        if table.name == table_name:
            raise Crash(table_name)
        return original_commit(table, snapshot)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_commit", commit_or_crash)
        yield


def _sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _same_value(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected
