"""Tests for data quality rules, validated writes and quarantine tables."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.quality import (
    Rule,
    count_rule_results,
    flag_failures,
    filter_valid,
)
from tallyhouse.plans.validation import (
    Quarantine,
    get_rule_counts_table,
    write_valid_rows,
)
from tallyhouse.sources.warehouse import ENRICHED
from tests.support import Crash, to_multiset, crashing_before_commit, create_df

RULES = (Rule("positive", "amount > 0"), Rule("named", "name IS NOT NULL"))
EXPECTED_RULE_COUNTS = [("positive", 3, 2), ("named", 2, 3)]


@pytest.fixture
def rows(spark):
    records = [(1, "", 5), (2, None, 5), (3, None, 1), (4, "x", None), (5, None, 0)]
    return create_df(spark, records, "id long, name string, amount int")


def make_name_correction(*ids):
    return lambda df: df.withColumn(
        "name", F.when(F.col("id").isin(*ids), "late").otherwise(F.col("name"))
    )


def collect_passed_and_held_ids(quarantine):
    return [
        sorted(row.id for row in table.read().collect())
        for table in (quarantine.passed, quarantine.held)
    ]


def test_null_fails_rule_when_counting_filtering_and_flagging(rows):
    assert to_multiset(count_rule_results(rows, RULES)) == to_multiset(
        EXPECTED_RULE_COUNTS
    )
    assert to_multiset(filter_valid(rows, RULES)) == to_multiset([(1, "", 5)])
    failed_rules_by_id = {
        row.id: row.failed_rules for row in flag_failures(rows, RULES).collect()
    }
    assert failed_rules_by_id == {
        1: None,
        2: "named",
        3: "named",
        4: "positive",
        5: "named,positive",
    }


def test_write_valid_rows_records_rule_counts_for_all_rows(warehouse, rows):
    write_valid_rows(warehouse, "checked", rows, RULES)
    assert to_multiset(warehouse.table(ENRICHED, "checked").read()) == to_multiset(
        [(1, "", 5)]
    )
    assert to_multiset(
        get_rule_counts_table(warehouse, "checked").read()
    ) == to_multiset(("checked", *counts) for counts in EXPECTED_RULE_COUNTS)


def test_replays_release_each_row_once(warehouse, rows):
    quarantine = Quarantine(warehouse, "checked", RULES)
    quarantine.store(rows)
    assert collect_passed_and_held_ids(quarantine) == [[1], [2, 3, 4, 5]]
    quarantine.replay(make_name_correction(2, 5))
    assert collect_passed_and_held_ids(quarantine) == [[1, 2], [3, 4, 5]]
    assert quarantine.replay(make_name_correction(2, 5)).where("released").isEmpty()
    quarantine.replay(make_name_correction(3))
    assert collect_passed_and_held_ids(quarantine) == [[1, 2, 3], [4, 5]]


def test_replay_updates_failed_rules_when_no_rows_are_released(warehouse, rows):
    quarantine = Quarantine(warehouse, "checked", RULES)
    quarantine.store(rows)
    quarantine.replay(make_name_correction(5))
    assert quarantine.held.read().where("id = 5").first().failed_rules == "positive"


def test_replay_can_be_retried_after_failure_between_writes(
    warehouse, rows, monkeypatch
):
    quarantine = Quarantine(warehouse, "checked", RULES)
    quarantine.store(rows)
    with crashing_before_commit(monkeypatch, quarantine.held.name), pytest.raises(
        Crash
    ):
        quarantine.replay(make_name_correction(2))
    quarantine.replay(make_name_correction(2, 3))
    assert collect_passed_and_held_ids(quarantine) == [[1, 2, 3], [4, 5]]
