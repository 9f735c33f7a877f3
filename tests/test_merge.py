"""Tests for DataFrame upserts, table merges and version history."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse import Warehouse
from tallyhouse.operators.changes import deduplicate_feed, upsert
from tallyhouse.operators.history import compute_upsert_metrics, versions
from tallyhouse.operators.merge import (
    DuplicateKeyError,
    SchemaMismatchError,
    WriteResult,
    merge_into,
    merge_recomputed,
)
from tallyhouse.sources.partitioning import by_key_range
from tallyhouse.sources.warehouse import MARTS, RAW
from tests.support import to_multiset, create_df

ROW_SCHEMA = "id long, text string"
FEED_ROW_SCHEMA = f"{ROW_SCHEMA}, delivery_no int, row_seq long"
ORDER = ("delivery_no", "row_seq")

rows_strategy = st.lists(
    st.tuples(st.sampled_from([None, -1, 0, 1, 9]), st.sampled_from([None, "", "a"])),
    min_size=2,
    max_size=8,
)
PROPERTY_TEST_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def reference_upsert(stored, delivery):
    """Upsert one delivery in plain Python and return the resulting rows and the (new, updated, unchanged) counts."""
    latest_by_key = {key: text for key, text in delivery if key is not None}
    counts = Counter()
    for key, text in [
        *latest_by_key.items(),
        *(row for row in delivery if row[0] is None),
    ]:
        stored_texts = {
            stored_text
            for stored_key, stored_text in stored
            if key is not None and stored_key == key
        }
        counts[
            (
                "new"
                if not stored_texts
                else "unchanged" if stored_texts == {text} else "updated"
            )
        ] += 1
        stored = (
            [(key, text) if row[0] == key else row for row in stored]
            if stored_texts
            else [*stored, (key, text)]
        )
    return stored, (counts["new"], counts["updated"], counts["unchanged"])


def create_change_feed(spark, deliveries):
    rows = [
        (*row, delivery_no, row_seq)
        for delivery_no, rows in enumerate(deliveries)
        for row_seq, row in enumerate(rows)
    ]
    return create_df(spark, rows, FEED_ROW_SCHEMA)


@PROPERTY_TEST_SETTINGS
@given(stored=rows_strategy, deliveries=st.lists(rows_strategy, min_size=2, max_size=3))
def test_bulk_upsert_matches_sequential_upserts(spark, stored, deliveries):
    base_df = create_df(spark, stored, ROW_SCHEMA)
    feed_df = create_change_feed(spark, deliveries)
    expected_metrics = []
    for delivery_no, delivery in enumerate(deliveries):
        stored, counts = reference_upsert(stored, delivery)
        expected_metrics.append(
            (
                delivery_no,
                len(delivery),
                len(delivery) - sum(counts),
                *counts,
                len(stored),
            )
        )
    assert to_multiset(
        upsert(base_df, deduplicate_feed(feed_df, "id", ORDER), "id")
    ) == to_multiset(stored)
    assert to_multiset(
        compute_upsert_metrics(base_df, feed_df, "id", ORDER)
    ) == to_multiset(expected_metrics)


@PROPERTY_TEST_SETTINGS
@given(stored=rows_strategy, delivery=rows_strategy, partitioned=st.booleans())
def test_merge_into_matches_reference_upsert(spark, stored, delivery, partitioned):
    table = Warehouse.temporary(spark).table(
        RAW, "rows", by_key_range("id", bits=1) if partitioned else None
    )
    merge_into(table, create_df(spark, stored, ROW_SCHEMA), "id")
    result = merge_into(table, create_change_feed(spark, [delivery]), "id", ORDER)
    expected, counts = reference_upsert(stored, delivery)
    assert to_multiset(table.read()) == to_multiset(expected)
    assert result == WriteResult("merged", len(expected), *counts)


@pytest.fixture
def table(spark, warehouse):
    target_table = warehouse.table(RAW, "rows", by_key_range("id", bits=6))
    result = merge_into(
        target_table, spark.range(150).selectExpr("id", "'old' AS text"), "id"
    )
    assert result == WriteResult("created", 150, 150)
    return target_table


def test_merging_full_export_writes_only_new_rows(spark, table):
    result = merge_into(table, spark.range(158).selectExpr("id", "'old' AS text"), "id")
    assert result == WriteResult(
        "merged", total_rows=158, new_rows=8, unchanged_rows=150
    )
    assert table.snapshot().written_rows == 8


def test_unchanged_delivery_writes_no_files(table):
    files_before = set(table.read().inputFiles())
    merge_into(table, table.read(), "id")
    assert set(table.read().inputFiles()) == files_before


def test_update_rewrites_only_affected_partition(spark, table):
    files_before = set(table.read(["0", "1"]).inputFiles())
    merge_into(table, create_df(spark, [(149, None)], ROW_SCHEMA), "id")
    assert table.snapshot().written_rows == 150 - 128
    assert set(table.read(["0", "1"]).inputFiles()) == files_before
    assert to_multiset(table.read().where("text IS NULL")) == to_multiset([(149, None)])


def test_null_key_rows_are_reinserted_unless_stamp_is_reused(spark, table):
    null_key_df = create_df(spark, [(None, "x")], ROW_SCHEMA)
    results = [
        merge_into(table, null_key_df, "id", stamp=stamp)
        for stamp in ("monday", "monday", "tuesday", None, None)
    ]
    assert [(result.new_rows, result.total_rows) for result in results] == [
        (1, n) for n in (151, 151, 152, 153, 154)
    ]


def test_rejects_duplicate_keys_without_ordering_columns(spark, table):
    snapshot_before = table.snapshot()
    with pytest.raises(DuplicateKeyError) as exc_info:
        merge_into(
            table,
            create_df(
                spark,
                [(1, "x"), (1, "x"), (900, "y"), (None, "z"), (None, "z")],
                ROW_SCHEMA,
            ),
            "id",
        )
    assert exc_info.value.count == 1
    assert table.snapshot() == snapshot_before


@pytest.mark.parametrize(
    ("columns", "reason"),
    [
        (["id"], "text is string in the table and absent"),
        (["id", "text", "1 AS extra"], "extra is absent in the table"),
        (["string(id) AS id", "text"], "id is bigint in the table and string"),
    ],
)
def test_rejects_schema_mismatch_with_reason(table, columns, reason):
    snapshot_before = table.snapshot()
    with pytest.raises(SchemaMismatchError, match=reason):
        merge_into(table, table.read().selectExpr(*columns), "id")
    assert table.snapshot() == snapshot_before


def test_recomputed_aggregate_is_merged_by_group_key(spark, warehouse):
    schema = "name string, total long"
    mart = warehouse.table(MARTS, "totals")
    mart.replace(
        create_df(
            spark, [(None, None), ("gone", 1), ("changed", 2), ("same", 3)], schema
        )
    )
    recomputed_df = create_df(
        spark, [(None, None), ("changed", None), ("same", 3), ("", 4)], schema
    )

    change_kinds = {
        row.name: row.change_kind
        for row in merge_recomputed(mart, recomputed_df, ["name"]).collect()
    }
    assert change_kinds == {
        None: "unchanged",
        "gone": "deleted",
        "changed": "updated",
        "same": "unchanged",
        "": "inserted",
    }
    assert to_multiset(mart.read()) == to_multiset(recomputed_df)
    merged_snapshot = mart.snapshot()
    merge_recomputed(mart, recomputed_df, ["name"])
    assert mart.snapshot() == merged_snapshot


def test_reverted_value_creates_version_but_unchanged_value_does_not(spark):
    feed_df = create_change_feed(
        spark, [[(1, "a"), (1, None)], [(1, None), (1, "a"), (None, "ignored")]]
    )
    assert to_multiset(
        versions(create_df(spark, [(1, "a")], ROW_SCHEMA), feed_df, "id", ORDER)
    ) == to_multiset(
        [
            (1, 1, "a", None, 0, False),
            (1, 2, None, 0, 1, False),
            (1, 3, "a", 1, None, True),
        ]
    )


def test_accepts_duplicate_keys_only_if_identical_to_stored_rows(spark, warehouse):
    rows = [(1, "a"), (1, "a"), (1, None), (2, "b")]
    table = warehouse.keyed_table(RAW, "rows", "id")
    merge_into(table, create_df(spark, rows, ROW_SCHEMA), "id")
    result = merge_into(
        table, create_df(spark, [*reversed(rows[:3]), (2, "c")], ROW_SCHEMA), "id"
    )
    assert (result, result.delivery["incoming_rows"]) == (
        WriteResult("merged", 4, 0, 1, 1),
        4,
    )
    with pytest.raises(DuplicateKeyError):
        merge_into(
            table, create_df(spark, [(1, "a"), (1, None), (1, None)], ROW_SCHEMA), "id"
        )


@PROPERTY_TEST_SETTINGS
@given(stored=rows_strategy, deliveries=st.lists(rows_strategy, min_size=1, max_size=2))
def test_merge_with_deletes_matches_row_by_row_reference(spark, stored, deliveries):
    table = Warehouse.temporary(spark).table(RAW, "rows", by_key_range("id", bits=1))
    table.replace(create_df(spark, stored, ROW_SCHEMA))
    for delivery in deliveries:
        merge_into(
            table,
            create_change_feed(spark, [delivery]),
            "id",
            ORDER,
            cancels=F.col("text") == "",
        )
        for key, text in delivery:
            rows_after_delete = [row for row in stored if key is None or row[0] != key]
            stored = (
                rows_after_delete
                if text == ""
                else reference_upsert(stored, [(key, text)])[0]
            )
    assert to_multiset(table.read()) == to_multiset(stored)
