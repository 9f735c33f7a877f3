"""The Parquet archive of all source exports and feeds, with helpers to replay them for backfills or test runs."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    SOURCES_WITH_FEEDS,
    SOURCES,
    Source,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import map_concurrently
from tallyhouse.sizing import is_small
from tallyhouse.sources.csv import csv_writer
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.warehouse import ALL_FILES_OPTIONS

LAST_DELIVERY_OF_FIRST_WAVE = 3

# Gzip is not splittable, so each file is read by a single task. Cap the number of rows per file.
_COMPRESSED_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000000"}

SCHEMAS = {source.name: source.schema for source in SOURCES} | {
    source.feed: source.feed_schema for source in SOURCES_WITH_FEEDS
}


class Archive(Mapping[str, DataFrame]):
    """A directory with one ``<name>.parquet`` per export and feed, read by name with the declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def exports(self, sources: Iterable[Source] = SOURCES) -> dict[str, DataFrame]:
        return {source.name: self[source.name] for source in sources}

    def feeds(
        self, sources: Iterable[Source] = SOURCES_WITH_FEEDS
    ) -> dict[str, DataFrame]:
        """Return the feeds, keyed by the name of the corresponding export."""
        return {source.name: self[source.feed] for source in sources}

    def waves(
        self, sources: Iterable[Source] = SOURCES_WITH_FEEDS
    ) -> list[dict[str, DataFrame]]:
        """Split ``feeds`` into two batches: deliveries through ``LAST_DELIVERY_OF_FIRST_WAVE``, and the rest."""
        return [
            {
                name: feed.where(batch_filter)
                for name, feed in self.feeds(sources).items()
            }
            for batch_filter in _build_wave_filters()
        ]

    def replay(
        self, *feeds: str, one_by_one: bool = False
    ) -> Iterator[list[DataFrame]]:
        """Land the feeds in two batches, or one batch per delivery, and yield streaming DataFrames after each batch."""
        root = new_scratch_path(self.spark, "replay")
        batch_filters = _build_wave_filters()
        if one_by_one:
            deliveries = (
                union_by_name([self[feed].select("delivery_no") for feed in feeds])
                .distinct()
                .collect()
            )
            batch_filters = [
                F.col("delivery_no") == delivery_no
                for (delivery_no,) in sorted(deliveries)
            ] or batch_filters

        def land_batch(batch_filter: Column, feed: str) -> DataFrame:
            feed_dir = f"{root}/{feed}"
            _with_delivery_column(self[feed].where(batch_filter)).write.parquet(
                feed_dir, mode="append", partitionBy="delivery"
            )
            reader = self.spark.readStream.schema(SCHEMAS[feed]).options(
                **ALL_FILES_OPTIONS
            )
            return reader.parquet(feed_dir, recursiveFileLookup=True)

        for batch_filter in batch_filters:
            yield map_concurrently(self.spark, partial(land_batch, batch_filter), feeds)


class LandingArea:
    """A new landing directory in scratch space, with one subdirectory per table holding CSV files with headers."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = new_scratch_path(spark, "landing")

    def folder(self, table_name: str) -> str:
        return f"{self.root}/{table_name}"

    def land(self, tables: Mapping[str, DataFrame], **csv_options: str) -> None:
        """Write each table as CSV, overwriting its existing files. ``csv_options`` overrides the writer's options."""

        def land_table(table_name: str) -> None:
            _landing_writer(tables[table_name]).options(**csv_options).csv(
                self.folder(table_name), "overwrite"
            )

        map_concurrently(self.spark, land_table, tables)

    def land_in_order(self, tables: Mapping[str, DataFrame]) -> None:
        """Append exports or feeds as CSV with the arrival order columns, which are null for exports."""

        def land_table(table_name: str) -> None:
            df = tables[table_name]
            arrival_columns = [
                name if name in df.columns else F.lit(None).cast("long").alias(name)
                for name in ARRIVAL_ORDER
            ]
            data_columns = df.drop(*ARRIVAL_SCHEMA.names).columns
            _landing_writer(df.select(*data_columns, *arrival_columns)).csv(
                self.folder(table_name), "append"
            )

        map_concurrently(self.spark, land_table, tables)

    def land_deliveries(
        self, table_name: str, feed: DataFrame, columns: list[str]
    ) -> None:
        """Append the given columns of a feed to the table's landing directory, partitioned by delivery."""
        df = _with_delivery_column(feed).select(*columns, "delivery")
        _landing_writer(df).partitionBy("delivery").csv(
            self.folder(table_name), "append"
        )


def _landing_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that compresses all but small tables, as plain CSV is several times larger than Parquet."""
    return (
        csv_writer(df)
        if is_small(df)
        else csv_writer(df).options(**_COMPRESSED_WRITE_OPTIONS)
    )


def _with_delivery_column(feed: DataFrame) -> DataFrame:
    return feed.withColumn("delivery", F.col("delivery_no"))


def _build_wave_filters() -> list[Column]:
    in_first_batch = F.col("delivery_no") <= LAST_DELIVERY_OF_FIRST_WAVE
    return [in_first_batch, ~in_first_batch]
