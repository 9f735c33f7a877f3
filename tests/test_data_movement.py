"""Tests that jobs on large tables avoid unnecessary shuffles, sorts and write I/O."""

import re
import threading

import pytest

from tallyhouse import sizing
from tallyhouse.operators.changes import classify_changes
from tallyhouse.queries import analytics, audits, marts, merging, quality
from tallyhouse.sources.archive import LandingArea
from tallyhouse.sources.csv import read_csv
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import RAW, Table, route_to_subtables
from tallyhouse.streaming.runner import append_stream
from tests.support import assert_matches_sql, to_multiset, get_query_plan


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each table write, in write order."""
    plans = []
    original_write = Table._write_files
    lock = threading.Lock()

    def capture_plan_and_write(table, df, path):
        with lock:
            plans.append(get_query_plan(df))
        return original_write(table, df, path)

    monkeypatch.setattr(Table, "_write_files", capture_plan_and_write)
    return plans


@pytest.fixture
def tiny_tasks(as_if_large, monkeypatch):
    monkeypatch.setattr(sizing, "_SMALL_TASK_BYTES", 2048)


def get_shuffle_partition_counts(key, plan):
    """Return the partition counts the plan explicitly requests when repartitioning by ``key``."""
    return {
        int(count)
        for count in re.findall(
            rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM", plan
        )
    }


def test_enriched_items_merge_does_not_shuffle_target_rows(
    spark, small_shop, as_if_large, written_plans
):
    assert_matches_sql(spark, merging.merge_enriched_items, small_shop)
    assert not any(
        "hashpartitioning(_gather" in plan or "hashpartitioning(order_d" in plan
        for plan in written_plans
    )


def test_customer_geography_mart_shuffles_orders_once(spark, small_shop, as_if_large):
    plan = get_query_plan(marts.customer_geography(spark, small_shop))
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 2


def test_tables_use_zstd_compression(spark, warehouse):
    table = warehouse.table(RAW, "numbers")
    table.replace(spark.range(100))
    assert {path.split(".")[-2] for path in table.read().inputFiles()} == {"zstd"}


def test_sales_cube_scales_shuffle_partitions_with_input_size(
    spark, small_shop, tiny_tasks
):
    assert (
        min(
            get_shuffle_partition_counts(
                "order_id", get_query_plan(analytics.sales_cube(spark, small_shop))
            )
        )
        > 8
    )
    assert_matches_sql(spark, analytics.sales_cube, small_shop)


def test_classify_changes_shuffles_incoming_rows_once(spark, as_if_large):
    existing_df = materialize(spark.range(900).selectExpr("id", "id AS amount"))
    incoming_df = materialize(
        spark.range(1000).selectExpr("nullif(id, 0) AS id", "nullif(id, 5) AS amount")
    )
    classified_df = classify_changes(existing_df, incoming_df, "id")
    change_counts = to_multiset([(row.change_kind,) for row in classified_df.collect()])
    assert change_counts == {("inserted",): 101, ("updated",): 1, ("unchanged",): 898}
    assert "ReusedExchange" in get_query_plan(classified_df)


def test_large_table_round_trips_through_gzipped_landing_files(spark, as_if_large):
    df = spark.range(2000).selectExpr(
        "id", "elt(int(id % 4) + 1, 'a,\"b\"', '', NULL, 'two\\nlines') AS note"
    )
    landing = LandingArea(spark)
    landing.land({"notes": df})
    landed_df = read_csv(spark, landing.folder("notes"), df.schema)
    assert all(
        path.endswith(".csv.gz") for path in landed_df.inputFiles()
    ) and to_multiset(landed_df) == to_multiset(df)


def test_stream_routed_to_subtables_uses_zstd_compression(spark, warehouse, tmp_path):
    spark.range(100).write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema("id long").parquet(f"{tmp_path}/in")
    table = warehouse.append_only(RAW, "numbers")
    append_stream(
        route_to_subtables(
            stream_df, {"low": stream_df.id < 30, "high": stream_df.id >= 30}
        ),
        table,
    )
    assert to_multiset(table.read().select("table_name")) == {
        ("low",): 30,
        ("high",): 70,
    }
    assert {path.split(".")[-2] for path in table.read().inputFiles()} == {"zstd"}


def test_merge_deletes_cancelled_lines_without_anti_join(
    spark, small_shop, as_if_large, written_plans
):
    assert_matches_sql(spark, merging.merge_with_deletes, small_shop)
    assert not any("LeftAnti" in plan for plan in written_plans)


def test_drift_audit_sorts_only_lines_present_in_feed(spark, small_shop, as_if_large):
    assert "getbit" in get_query_plan(audits.batch_stream_drift(spark, small_shop))
    assert_matches_sql(spark, audits.batch_stream_drift, small_shop)


def test_quarantine_items_scales_shuffle_partitions_with_input_size(
    spark, small_shop, tiny_tasks, written_plans
):
    assert_matches_sql(spark, quality.quarantine_items, small_shop)
    assert min(get_shuffle_partition_counts("product_id", "".join(written_plans))) > 8


def test_supplier_mart_scales_shuffle_partitions_with_input_size(
    spark, small_shop, tiny_tasks
):
    assert (
        min(
            get_shuffle_partition_counts(
                "order_id",
                get_query_plan(marts.supplier_performance(spark, small_shop)),
            )
        )
        > 8
    )
    assert_matches_sql(spark, marts.supplier_performance, small_shop)


def test_trade_flows_scales_shuffle_partitions_with_input_size(
    spark, small_shop, tiny_tasks
):
    assert (
        min(
            get_shuffle_partition_counts(
                "order_id",
                get_query_plan(analytics.country_trade_flows(spark, small_shop)),
            )
        )
        > 8
    )
    assert_matches_sql(spark, analytics.country_trade_flows, small_shop)


def test_warehouse_session_writes_partitions_without_sort(spark, warehouse, tmp_path):
    table_name = f"{warehouse.prefix}numbers"
    spark.sql(
        f"CREATE TABLE {table_name} (id long, part long) USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}'"
    )
    plan = spark.sql(
        f"EXPLAIN INSERT INTO {table_name} SELECT id, id % 5 FROM range(100)"
    ).first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan
