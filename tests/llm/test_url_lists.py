"""Tests for effective-dated URL blocklists and allowlists. All hosts and lists are synthetic."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.url_lists import classify_captures, build_validity_intervals
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, create_df, get_query_plan

SECONDS_PER_DAY = 86_400


def days_to_timestamps(df, *columns):
    return df.withColumns(
        {
            column: F.timestamp_seconds(F.col(column) * SECONDS_PER_DAY)
            for column in columns
        }
    )


def create_entries_df(spark, rows):
    schema = "list_name string, pattern string, action string, effective_at long, expires_at long"
    return days_to_timestamps(
        create_df(spark, rows, schema), "effective_at", "expires_at"
    )


def create_captures_df(spark, rows):
    return days_to_timestamps(
        create_df(spark, rows, "page_id long, url string, fetched_at long"),
        "fetched_at",
    )


def reference_url_status(history, host, path, day):
    active_rules = []
    for list_name, pattern in {entry[:2] for entry in history}:
        domain, _, prefix = pattern.partition("/")
        past_entries = [
            entry
            for entry in history
            if entry[:2] == (list_name, pattern) and entry[3] <= day
        ]
        if (
            past_entries
            and f".{host}".endswith(f".{domain}")
            and (not prefix or f"{path}/".startswith(f"{prefix}/"))
        ):
            _, _, action, _, expiry = max(past_entries, key=lambda entry: entry[3])
            if action != "remove" and (expiry is None or day < expiry):
                active_rules.append((len(domain), len(prefix), action))
    return (
        {"block": "blocked", "allow": "allowed"}[max(active_rules)[2]]
        if active_rules
        else "unlisted"
    )


def test_validity_ends_at_next_entry_or_expiry_and_invalid_entries_are_ignored(spark):
    history = [
        ("ads", "HTTP://A.Test./x/", "block", 1, None),
        ("ads", "a.test/x", "remove", 3, None),
        ("ads", "a.test/x", "block", 5, 6),
        ("ads", "a.test/x", "allow", 8, None),
        ("ads", "a.test/x", "block", 8, None),
        *[(None, "a.test/x", "allow", 2, None)] * 2,
        ("ads", "b.test", "block", 4, 4),
        ("ads", None, "block", 1, None),
        ("ads", "c.test", None, 1, None),
        ("ads", "c.test", "frown", 1, None),
        ("ads", "c.test", "block", None, None),
    ]
    day_columns = [
        F.unix_seconds(column) / SECONDS_PER_DAY
        for column in ("valid_from", "valid_to")
    ]
    assert to_multiset(
        build_validity_intervals(create_entries_df(spark, history)).select(
            "list_name", "pattern", "action", *day_columns
        )
    ) == to_multiset(
        [
            ("ads", "a.test/x", "block", 1, 3),
            ("ads", "a.test/x", "block", 5, 6),
            ("ads", "a.test/x", "block", 8, None),
            (None, "a.test/x", "allow", 2, None),
        ]
    )


@pytest.mark.parametrize("period", [1, 30])
def test_classification_matches_reference_for_skewed_host_with_long_history(
    spark, as_if_huge, period
):
    rng = random.Random(period)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test", "b.test"]
    paths = ["", "p", "p/q", "pq", "p/q/r"]
    patterns = ["a.test"] * 4 + ["www.a.test", "a.test/p", "a.test/p/q", "b.test/p"]
    history = [
        (
            *map(rng.choice, ("xy", patterns, ["block", "allow", "remove"])),
            day,
            rng.choice([None, day + 9]),
        )
        for day in rng.sample(range(-50, 200), 120)
    ]
    captures = [
        (rng.choice(hosts[:1] * 2 + hosts), rng.choice(paths), rng.randrange(-60, 220))
        for _ in range(900)
    ]
    rows = [
        (page_id, f"https://{host}/{path}", day)
        for page_id, (host, path, day) in enumerate(captures)
    ]
    classified_df = classify_captures(
        create_captures_df(spark, rows),
        create_entries_df(spark, history),
        timedelta(days=period),
    )
    assert to_multiset(classified_df.select("page_id", "verdict")) == to_multiset(
        enumerate(reference_url_status(history, *capture) for capture in captures)
    )
    assert not re.search(
        "Python|Arrow|Cartesian|Broadcast", get_query_plan(classified_df)
    )


def test_classifies_every_edge_case_capture(spark):
    cases = [
        ((1, "HTTPS://user:word@WWW.A.TEST.:8443?q#f", 5), "blocked"),
        *[((2, "a.test", 5), "blocked")] * 2,
        ((None, "http://a.test/" + "deep/" * 50_000, 5), "blocked"),
        ((3, "http://" + "sub." * 50_000 + "a.test/", 5), "blocked"),
        ((4, "http://a.test@b.test/a.test", 5), "unlisted"),
        ((5, "http://[::1]:80/", 5), "unlisted"),
        ((6, "http://a.test", None), "invalid"),
        *[((7, url, 5), "invalid") for url in (None, "", "http://", "not a url")],
    ]
    captures_df = with_conflicting_columns(
        create_captures_df(spark, [row for row, _ in cases])
    )
    classified_df = classify_captures(
        captures_df,
        with_conflicting_columns(
            create_entries_df(spark, [("ads", "a.test", "block", 5, None)])
        ),
    )
    expected = [(*row[:2], verdict, verdict == "unlisted") for row, verdict in cases]
    assert to_multiset(
        classified_df.select("page_id", "url", "verdict", "kept")
    ) == to_multiset(expected)


def test_empty_list_blocks_nothing_and_empty_captures_return_no_rows(spark):
    empty_entries_df = create_entries_df(spark, []).drop("expires_at")
    assert (
        classify_captures(
            create_captures_df(spark, [(1, "http://a.test", 1)]), empty_entries_df
        )
        .first()
        .verdict
        == "unlisted"
    )
    assert (
        classify_captures(
            create_captures_df(spark, []),
            create_entries_df(spark, [("ads", "a.test", "block", 5, None)]),
        ).collect()
        == []
    )
