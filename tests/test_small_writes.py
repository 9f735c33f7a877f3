"""With default settings, a small update rewrites only a small fraction of a table."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.model import ARRIVAL_ORDER, DETAILS
from tallyhouse.operators.merge import merge_into, merge_recomputed
from tallyhouse.plans.incremental import EnrichedItems, EnrichedOrders
from tallyhouse.plans.layers import get_merged_mart_table, get_raw_table
from tallyhouse.plans.marts import CUSTOMER_KEYS
from tallyhouse.queries import marts
from tallyhouse.queries.base import read_ordered_feed
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.warehouse import RAW
from tallyhouse.streaming.keyed import OrderTotals, seed_table, upsert_stream


@pytest.fixture
def archive(spark, large_shop):
    return Archive(spark, large_shop)


def get_written_row_fraction(table):
    return table.snapshot().written_rows / table.read().count()


def create_modified_row(df, **overrides):
    first_row_df = df.dropna().orderBy(*df.columns).limit(1)
    return first_row_df.withColumns(
        {
            name: F.lit(value).cast(df.schema[name].dataType)
            for name, value in overrides.items()
        }
    )


def test_raw_order_details_merge_rewrites_few_rows(warehouse, archive):
    table = get_raw_table(warehouse, DETAILS)
    table.replace(archive["order_details"])
    merge_into(
        table, create_modified_row(archive["order_details"], quantity=-77), DETAILS.key
    )
    assert 0 < get_written_row_fraction(table) < 0.1

    files_before = set(table.read().inputFiles())
    merge_into(table, read_ordered_feed(archive, DETAILS), DETAILS.key, ARRIVAL_ORDER)
    assert (
        get_written_row_fraction(table)
        < 0.5
        <= len(files_before & set(table.read().inputFiles())) / len(files_before)
    )


def test_enriched_order_and_item_updates_rewrite_few_rows(warehouse, archive):
    orders = EnrichedOrders(warehouse)
    items = EnrichedItems(warehouse)
    orders.rebuild(archive)
    orders.update(
        create_modified_row(archive["order_headers"], shipper_id=-1),
        archive["customers"].limit(0),
        archive,
    )
    items.rebuild(archive)
    items.merge(
        {DETAILS.name: create_modified_row(archive["order_details"], quantity=-77)},
        archive,
    )
    assert (
        0 < get_written_row_fraction(orders.table) < 0.1
        and 0 < get_written_row_fraction(items.table) < 0.1
    )


def test_streaming_customer_upsert_rewrites_few_rows(
    spark, warehouse, archive, tmp_path
):
    table = warehouse.keyed_table(RAW, "customers", "customer_id")
    seed_table(table, archive["customers"])
    create_modified_row(archive["customer_feed"]).write.parquet(f"{tmp_path}/feed")
    stream = spark.readStream.schema(archive["customer_feed"].schema).parquet(
        f"{tmp_path}/feed"
    )
    upsert_stream(stream, table, "customer_id")
    assert 0 < get_written_row_fraction(table) < 0.1


def test_streaming_order_totals_update_rewrites_few_rows(warehouse, archive):
    totals = OrderTotals(warehouse)
    totals.apply(archive["detail_feed"], archive["products"], "all")
    totals.apply(
        create_modified_row(archive["detail_feed"], quantity=77, delivery_no=99),
        archive["products"],
        "one more",
    )
    assert (
        0 < get_written_row_fraction(totals.lines) < 0.1
        and 0 < get_written_row_fraction(totals.sums) < 0.1
    )


def test_customer_mart_merge_rewrites_few_rows(spark, warehouse, large_shop):
    table = get_merged_mart_table(warehouse, "customer_geography")
    table.replace(marts.customer_geography(spark, large_shop))
    merge_recomputed(
        table,
        table.read().union(create_modified_row(table.read(), customer_name="Newcomer")),
        CUSTOMER_KEYS,
    )
    assert 0 < get_written_row_fraction(table) < 0.1


def test_key_ranges_ignore_outliers_and_are_recomputed_as_table_grows(spark, warehouse):
    table = warehouse.keyed_table(RAW, "numbers", "id")
    table.replace(spark.range(10))
    table.append(spark.range(10, 50_000).union(spark.range(-(2**60), 2**61, 2**60)))
    for row_id in (50_000, 50_001):
        table.append(spark.range(row_id, row_id + 1))
    assert table.read().count() == 50_005 and table.snapshot().written_rows == 1
    assert table.read(table.partitions_of(spark.range(7, 8))).count() < 5_000
