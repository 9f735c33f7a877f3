"""Tests for streaming jobs under restarts, crashes, and incremental or out-of-order file arrival."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from tallyhouse import run_streaming
from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.model import (
    ARRIVAL_ORDER,
    DETAILS,
    ENRICHED_ITEMS,
    ENRICHED_ORDERS,
    SHIPPERS,
)
from tallyhouse.plans.enrich import with_product
from tallyhouse.plans.layers import read_marts
from tallyhouse.plans.validation import get_rule_counts_table
from tallyhouse.queries import streams_sql
from tallyhouse.sources.archive import SCHEMAS, Archive
from tallyhouse.sources.landing import HeaderMismatchError
from tallyhouse.sources.partitioning import by_key_range
from tallyhouse.sources.warehouse import ENRICHED, RAW
from tallyhouse.streaming.enrich import join_products_as_of_delivery, track_rule_counts
from tallyhouse.streaming.ingest import (
    append_deduplicated,
    ingest_raw_layer,
    ingest_with_inferred_types,
    get_or_pin_schema,
    stream_csv,
)
from tallyhouse.streaming.keyed import OrderTotals, seed_table, upsert_stream
from tallyhouse.streaming.matching import OrderLineMatches
from tallyhouse.streaming.monitors import track_hourly_intake
from tallyhouse.streaming.runner import append_stream, for_each_batch
from tests.corner_shop import FILES, land_files
from tests.support import (
    Crash,
    to_multiset,
    crashing_before_commit,
    run_sql,
    write_file,
)


@pytest.fixture
def shuffled(spark, odd_shop, tmp_path):
    """Return a factory that streams a feed with its rows split randomly across three micro-batches."""

    def create_stream(feed_name):
        arrow_table = pq.read_table(f"{odd_shop}/{feed_name}.parquet")
        indices = random.Random(4).sample(range(len(arrow_table)), len(arrow_table))
        (tmp_path / feed_name).mkdir()
        for i in range(3):
            pq.write_table(
                arrow_table.take(indices[i::3]), tmp_path / feed_name / f"{i}.parquet"
            )
        return (
            spark.readStream.schema(SCHEMAS[feed_name])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / feed_name))
        )

    return create_stream


@pytest.fixture
def archive(spark, odd_shop):
    return Archive(spark, odd_shop)


def assert_matches_sql(df, sql, archive):
    assert to_multiset(cast_decimals_to_double(df)) == to_multiset(
        run_sql(sql, archive.folder)[1]
    )


def get_appended_row_counts(report_df):
    return dict(
        report_df.where("status = 'appended' AND new_rows > 0")
        .select("table_name", "new_rows")
        .collect()
    )


def write_incremental_file(landing_dir, table_name, csv_rows):
    write_file(
        f"{landing_dir}/{table_name}/later.csv",
        FILES[table_name].splitlines(keepends=True)[0] + csv_rows,
    )


def test_job_enriches_each_row_once_with_master_data_at_processing_time(
    spark, warehouse, tmp_path
):
    landing_dir = land_files(tmp_path, "{table}/first.csv")
    run_streaming(landing_dir, warehouse)
    write_incremental_file(landing_dir, "customers", "2,Latecomer,,,\n")
    write_incremental_file(landing_dir, "products", "1,Sencha,1,1,tin,12.00\n")
    write_incremental_file(landing_dir, "order_details", "5,3,1,1\n6,3,1,many\n")
    report_df = run_streaming(landing_dir, warehouse)
    assert report_df.count() == 15
    assert get_appended_row_counts(report_df) == {
        "customers": 1,
        "products": 1,
        "order_details": 2,
        ENRICHED_ITEMS: 4,
    }

    # The late-arriving customer is not backfilled into its existing order. Existing order lines keep their price,
    # and new ones join to both product rows.
    orders_df = spark.table(f"{warehouse.prefix}silver.{ENRICHED_ORDERS}")
    assert orders_df.where("order_id = 2").first().customer_name is None
    products_df = read_marts(warehouse)["product_performance"]
    assert to_multiset(products_df.select("price", "total_revenue")) == to_multiset(
        [(10, 80), (12, 12)]
    )
    # A value that cannot be cast stays in the raw table and fails its validation rule downstream.
    assert (
        spark.table(f"{warehouse.prefix}bronze.order_details")
        .where("quantity = 'many'")
        .count()
        == 1
    )
    rule_counts = to_multiset(get_rule_counts_table(warehouse, ENRICHED_ITEMS).read())
    assert (ENRICHED_ITEMS, "positive_quantity", 6, 2) in rule_counts

    assert get_appended_row_counts(run_streaming(landing_dir, warehouse)) == {}
    assert to_multiset(read_marts(warehouse)["product_performance"]) == to_multiset(
        products_df
    )
    assert (
        to_multiset(get_rule_counts_table(warehouse, ENRICHED_ITEMS).read())
        == rule_counts
    )


def test_job_supports_latest_master_data_and_valid_only_options(warehouse, tmp_path):
    landing_dir = land_files(tmp_path, "{table}/first.csv")
    write_incremental_file(landing_dir, "products", "1,Sencha,1,1,tin,2.00\n")
    write_incremental_file(landing_dir, "order_details", "5,1,1,-100\n")
    run_streaming(landing_dir, warehouse, latest_master_data=True, valid_only=True)
    assert to_multiset(
        read_marts(warehouse)["product_performance"].select("price", "total_revenue")
    ) == to_multiset([(2, 14)])
    assert warehouse.append_only(ENRICHED, ENRICHED_ITEMS).read().count() == 5


def test_pinned_schema_handles_larger_ids_and_extra_columns(spark, warehouse, tmp_path):
    table = warehouse.append_only(RAW, "pinned")
    write_file(tmp_path / "first.csv", "id,name\n1,a\n")
    ingest_with_inferred_types(str(tmp_path), table)
    write_file(tmp_path / "second.csv", "id,name,colour\n3000000001,007,red\n")
    assert to_multiset(ingest_with_inferred_types(str(tmp_path), table)) == to_multiset(
        [(1, "a"), (3000000001, "007")]
    )


def test_text_inferred_as_numeric_is_stored_verbatim_and_fails_only_on_typed_read(
    warehouse, tmp_path
):
    table = warehouse.append_only(RAW, "pinned")
    write_file(tmp_path / "first.csv", 'id,unit\n1,1.5\n2,12\n3,""\n')
    ingest_with_inferred_types(str(tmp_path), table)
    write_file(tmp_path / "second.csv", "id,unit\n4,0.125\n5,6 tins\n")
    typed_df = ingest_with_inferred_types(str(tmp_path), table)
    assert to_multiset(table.read().select("unit")) == to_multiset(
        zip(["1.5", "12", "", "0.125", "6 tins"])
    )
    with pytest.raises(SparkRuntimeException, match="0.125"):
        typed_df.collect()


def test_raw_ingestion_continues_after_extra_columns_but_rejects_swapped_columns(
    warehouse, tmp_path
):
    landing_dir = land_files(tmp_path, "{table}/first.csv")
    ingest_raw_layer(landing_dir, warehouse, [SHIPPERS])
    write_file(
        f"{landing_dir}/shippers/wider one.csv",
        'shipper_id,shipper_name,row_seq,note\n2,Slow,1,"a ""b""\nc"\n',
    )
    write_incremental_file(landing_dir, "shippers", "3,Sure\n")
    ingest_raw_layer(landing_dir, warehouse, [SHIPPERS])
    write_file(
        f"{landing_dir}/shippers/swapped.csv",
        "shipper_name,shipper_id,row_seq\nWrong,4,2\n",
    )
    with pytest.raises(HeaderMismatchError, match="swapped.csv"):
        ingest_raw_layer(landing_dir, warehouse, [SHIPPERS])
    shippers_df = (
        warehouse.append_only(RAW, "shippers").read().select(*SHIPPERS.columns)
    )
    assert to_multiset(shippers_df) == to_multiset(
        [("1", "Swift"), ("2", "Slow"), ("3", "Sure")]
    )


def test_quarantine_retains_invalid_rows_after_crash_until_rebuild(
    spark, warehouse, tmp_path, monkeypatch
):
    def get_order_ids(table_name):
        return sorted(
            row.order_id
            for row in spark.table(f"{warehouse.prefix}silver.{table_name}").collect()
        )

    landing_dir = land_files(tmp_path, "{table}/first.csv")
    with crashing_before_commit(
        monkeypatch, f"{ENRICHED_ORDERS}_rule_counts"
    ), pytest.raises(StreamingQueryException):
        run_streaming(landing_dir, warehouse, quarantine=True)
    write_incremental_file(landing_dir, "customers", "2,Latecomer,,,\n")
    write_incremental_file(landing_dir, "order_details", "5,3,1,-100\n")
    run_streaming(landing_dir, warehouse, quarantine=True)
    assert [get_order_ids(ENRICHED_ORDERS), get_order_ids("orders_quarantine")] == [
        [1, 3],
        [2],
    ]
    assert [get_order_ids(ENRICHED_ITEMS), get_order_ids("order_items_quarantine")] == [
        [1, 1, 2, 99],
        [3],
    ]
    assert read_marts(warehouse)["product_performance"].first().total_revenue == 70

    run_streaming(landing_dir, warehouse, quarantine=True, rebuild=True)
    assert [get_order_ids(ENRICHED_ORDERS), get_order_ids("orders_quarantine")] == [
        [1, 2, 3],
        [],
    ]
    assert (ENRICHED_ORDERS, "valid_customer", 3, 0) in to_multiset(
        get_rule_counts_table(warehouse, ENRICHED_ORDERS).read()
    )


def test_incomplete_rebuild_is_not_visible_to_readers(
    spark, warehouse, shuffled, archive
):
    table = warehouse.append_only(RAW, "products")
    stream = shuffled("product_feed")
    append_stream(stream, table)
    with pytest.raises(Crash), table.rebuilding() as staging_table:
        append_stream(stream.where("product_id % 2 = 0"), staging_table)
        raise Crash("rebuild")
    assert (
        to_multiset(table.read())
        == to_multiset(spark.table(table.qualified_name))
        == to_multiset(archive["product_feed"])
    )
    assert table.unused_folders() == [
        f"{table.path}/{prefix}{staging_table.generation}"
        for prefix in ("checkpoint", "data")
    ]


def test_file_with_swapped_columns_fails_stream(spark, warehouse, tmp_path):
    write_file(tmp_path / "first.csv", "id,name\n1,a\n")
    stream = stream_csv(spark, str(tmp_path), get_or_pin_schema(spark, str(tmp_path)))
    write_file(tmp_path / "second.csv", "name,id\nb,2\n")
    table = warehouse.append_only(RAW, "strict")
    with pytest.raises(StreamingQueryException, match="second.csv"):
        append_stream(stream, table)
    assert table.read().isEmpty()


def test_interrupted_stream_resumes_and_hides_uncommitted_files(
    spark, warehouse, tmp_path
):
    for i in range(30):
        write_file(tmp_path / f"{i}.csv", f"id\n{i}\n")
    schema = get_or_pin_schema(spark, str(tmp_path))
    table = warehouse.append_only(RAW, "numbers")
    append_stream(
        stream_csv(spark, str(tmp_path), schema, files_per_batch=1),
        table,
        stop_after_batches=2,
    )
    assert 2 <= table.read().count() < 30

    write_file(
        Path(table.read().inputFiles()[0].removeprefix("file:")).with_name(
            "part-unfinished.parquet"
        ),
        "half",
    )
    append_stream(stream_csv(spark, str(tmp_path), schema), table)
    assert (
        to_multiset(table.read())
        == to_multiset(spark.table(table.qualified_name))
        == to_multiset((str(i),) for i in range(30))
    )


def test_replayed_batch_is_applied_exactly_once(warehouse, shuffled, archive):
    table = warehouse.table(RAW, "rows", by_key_range("product_id"))
    stream = shuffled("product_feed")

    def append_then_fail(batch_df, idempotency_key):
        table.append(batch_df, idempotency_key)
        raise Crash(idempotency_key)

    with pytest.raises(StreamingQueryException):
        for_each_batch(stream, table, append_then_fail)
    for_each_batch(stream, table, table.append)
    assert to_multiset(table.read()) == to_multiset(archive["product_feed"])


def test_upsert_keeps_latest_record_when_rows_arrive_out_of_order(
    warehouse, shuffled, archive
):
    table = warehouse.table(RAW, "customers", by_key_range("customer_id", bits=5))
    seed_table(table, archive["customers"])
    upsert_stream(shuffled("customer_feed"), table, "customer_id")
    assert_matches_sql(
        table.read().drop(*ARRIVAL_ORDER), streams_sql.STREAM_UPSERT_CUSTOMERS, archive
    )


def test_order_totals_recover_from_crash_between_writes(
    warehouse, shuffled, archive, monkeypatch
):
    totals = OrderTotals(warehouse)
    lines_stream = shuffled("detail_feed")
    with crashing_before_commit(monkeypatch, totals.lines.name), pytest.raises(
        StreamingQueryException
    ):
        totals.follow(lines_stream, archive["products"])
    totals.follow(lines_stream, archive["products"])
    assert_matches_sql(totals.read(), streams_sql.STREAM_ORDER_TOTALS, archive)


def test_order_line_matches_recover_from_crash_and_handle_late_data(
    warehouse, shuffled, archive, monkeypatch
):
    matches = OrderLineMatches(warehouse)
    streams = (shuffled("detail_feed"), shuffled("order_feed"))
    with crashing_before_commit(monkeypatch, matches.landed.name), pytest.raises(
        StreamingQueryException
    ):
        matches.follow(*streams)
    matches.follow(*streams)
    assert_matches_sql(matches.read(), streams_sql.STREAM_ORDER_LINE_MATCH, archive)


def test_hourly_intake_is_independent_of_batch_boundaries(
    warehouse, shuffled, archive, as_if_huge
):
    intake_df = track_hourly_intake(
        warehouse, shuffled("detail_feed"), archive["products"], archive["categories"]
    )
    assert_matches_sql(intake_df, streams_sql.STREAM_HOURLY_INTAKE, archive)


def test_deduplicates_across_batches(spark, warehouse, shuffled, archive):
    table = warehouse.append_only(ENRICHED, "distinct_lines")
    append_deduplicated(shuffled("detail_feed").select(*DETAILS.columns), table)
    assert_matches_sql(table.read(), streams_sql.STREAM_DROP_RESENT_ROWS, archive)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_rule_counts_recover_from_crash_and_are_independent_of_batch_boundaries(
    warehouse, shuffled, archive, monkeypatch
):
    counts_table = get_rule_counts_table(warehouse, ENRICHED_ITEMS)
    streams = {
        ENRICHED_ITEMS: with_product(shuffled("detail_feed"), archive["products"])
    }
    with crashing_before_commit(monkeypatch, counts_table.name), pytest.raises(
        StreamingQueryException
    ):
        track_rule_counts(streams, counts_table, by=["delivery_no"])
    track_rule_counts(streams, counts_table, by=["delivery_no"])
    expected_sql = f"FROM ({streams_sql.STREAM_RULE_METRICS}) WHERE table_name = '{ENRICHED_ITEMS}'"
    assert_matches_sql(counts_table.read(), expected_sql, archive)


def test_as_of_join_uses_price_at_delivery_despite_later_price_changes(
    warehouse, shuffled, archive
):
    table = warehouse.append_only(ENRICHED, ENRICHED_ITEMS)
    append_stream(
        join_products_as_of_delivery(
            shuffled("detail_feed"), archive["products"], archive["product_feed"]
        ),
        table,
    )
    priced_df = table.read().drop("landed_at", "order_detail_id", "order_id")
    assert_matches_sql(priced_df, streams_sql.STREAM_PRICE_ON_ARRIVAL, archive)


def test_raw_ingestion_accepts_directory_alias_alternate_headers_and_backdated_file(
    warehouse, tmp_path
):
    header = "Quantity,OrderDetailID,OrderID,ProductID,Gift Note\n"
    write_file(tmp_path / "ordersdetails" / "first.csv", header + '2,1,5,9,"a\nb"\n')
    ingest_raw_layer(str(tmp_path), warehouse, [DETAILS])
    os.utime(
        write_file(tmp_path / "ordersdetails" / "restored.csv", header + "3,2,5,9,\n"),
        (10**9, 10**9),
    )
    ingest_raw_layer(str(tmp_path), warehouse, [DETAILS])
    details_df = (
        warehouse.append_only(RAW, DETAILS.name)
        .read()
        .select("order_detail_id", "quantity", "gift_note")
    )
    assert to_multiset(details_df) == to_multiset(
        [("1", "2", "a\nb"), ("2", "3", None)]
    )
