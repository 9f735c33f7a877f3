"""Shared decorator and helpers for the predefined queries."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.model import ARRIVAL_ORDER, Source
from tallyhouse.operators.changes import (
    get_latest_per_key,
    deduplicate_feed,
    upsert_unique,
)
from tallyhouse.sources.archive import Archive

Query = Callable[[SparkSession, str], DataFrame]


def query(build: Query) -> Query:
    """Mark a function as a predefined query and cast the decimal columns of its result to double."""

    @functools.wraps(build)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return cast_decimals_to_double(build(spark, data_dir))

    wrapper.is_query = True
    return wrapper


def read_ordered_feed(archive: Archive, source: Source) -> DataFrame:
    """Read a source's feed, selecting the export columns followed by the arrival order columns."""
    return archive[source.feed].select(*source.columns, *ARRIVAL_ORDER)


def delivered_rows(archive: Archive, source: Source) -> DataFrame:
    """Deduplicate the whole feed into one delivery, keeping the latest row per key and all null-key rows."""
    return deduplicate_feed(
        read_ordered_feed(archive, source), source.key, ARRIVAL_ORDER
    ).select(*source.columns)


def get_latest_records(archive: Archive, source: Source) -> DataFrame:
    """Return the latest feed row for each non-null key."""
    return get_latest_per_key(
        read_ordered_feed(archive, source), source.key, ARRIVAL_ORDER
    ).select(*source.columns)


def get_current_master_data(archive: Archive, source: Source) -> DataFrame:
    """Return a master data export with its latest feed rows upserted."""
    return upsert_unique(
        archive[source.name], get_latest_records(archive, source), source.key
    )
