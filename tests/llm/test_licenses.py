"""Tests for license detection on synthetic notices and against a reference without keyword prefilters or sweeps."""

import re
import string

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.licenses import RULES, find_licenses, parse_rules, scan_licenses
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, get_query_plan

NOTICES = {
    "# SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
    'Licensed under the Apache License,\n * Version 2.0 (the "License");': "apache-2.0",
    "under the GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "Released under the MIT License.": "mit",
    "This file is NOT licensed under the MIT License.": "disclaimed",
    "Copyright (c) 2021 Somebody. All Rights Reserved.": "copyright,reserved",
    "Tous droits réservés.": "reserved",
    "Er kam mit einem Apache-Hubschrauber, general public.": "",
}


def split_words(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_detections(text, rules=RULES):
    normalized = f" {' '.join(split_words(text))} "
    matches = []
    for order, rule in enumerate(rules):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized):
            matches.append(
                (
                    order,
                    rule,
                    normalized.count(" ", 0, match.start()),
                    normalized.count(" ", 0, match.end()),
                )
            )

    def is_suppressed(order, rule, start, end):
        return any(
            (other.priority > rule.priority and other_start < end and start < other_end)
            or (
                other.priority == rule.priority
                and end <= other_end
                and (other_start, -other_end, other_order) < (start, -end, order)
            )
            for other_order, other, other_start, other_end in matches
        )

    return [
        (rule.label, rule.priority, *span, is_suppressed(order, rule, *span))
        for order, rule, *span in matches
    ]


@pytest.fixture(scope="module")
def rule_examples():
    """Generate example texts that match each rule's pattern."""
    examples_by_rule = {rule: [] for rule in RULES}
    alphabet = string.ascii_lowercase + string.digits + " àáéêíóöúüż©’"
    for rule, examples in examples_by_rule.items():

        @settings(
            max_examples=6,
            derandomize=True,
            deadline=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern, fullmatch=True, alphabet=alphabet))
        def collect_examples(text):
            examples.append(text)

        collect_examples()
    return examples_by_rule


def test_over_200_unique_rules_and_keyword_prefilters_have_no_false_negatives(
    rule_examples,
):
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200
    for rule, examples in rule_examples.items():
        assert all(
            set(rule.keywords) & set(example.split()) for example in examples
        ), rule


def test_detection_and_suppression_match_reference_for_all_rules(spark, rule_examples):
    all_examples = [
        example for examples in rule_examples.values() for example in examples
    ]
    texts = [" ".join(all_examples[start::40]) for start in range(40)]
    expected = [
        (doc_id, *detection)
        for doc_id, text in enumerate(texts)
        for detection in reference_detections(text)
    ]
    assert to_multiset(find_licenses(documents(spark, texts))) == to_multiset(expected)


def test_prefers_most_specific_match_and_keeps_base_labels(spark):
    result = scan_licenses(documents(spark, list(NOTICES))).orderBy("doc_id").collect()
    assert [row.labels for row in result] == list(NOTICES.values())


def test_priority_resolves_overlaps_and_rule_order_breaks_ties(spark):
    rules = parse_rules(
        "low 1 b a b c\nhigh 2 c c d\ninner 1 x x\nouter 1 x x y\ntwin 1 y x y"
    )
    assert scan_licenses(documents(spark, ["a b c d x y"]), rules).first()[-2:] == (
        "high,outer",
        1.0,
    )


def test_word_counts_and_base_match_positions_for_edge_case_rows(spark):
    long_text = generate_text(0, 100_000) + " CC\0BY" * 30_000
    rows = [
        (1, None),
        (2, "..."),
        (3, "cc by"),
        (3, "cc by"),
        (None, "a_b ALL rights—reserved; cc/by"),
        (5, long_text),
    ]
    rows += [(6, "ÇC by general publİc license all-rights-reserved")]
    assert to_multiset(
        scan_licenses(with_conflicting_columns(documents(spark, rows))).drop("labels")
    ) == to_multiset(
        [
            (1, 0, 0, None, None, "", 0.0),
            (2, 0, 0, None, None, "", 0.0),
            (3, 2, 1, 0, 0, "cc-by", 0.4),
            (None, 6, 1, 4, 4, "cc-by", 0.4),
            (5, 160_000, 30_000, 100_000, 159_998, "cc-by", 0.4),
            (6, 8, 1, 5, 5, "reserved", 0.4),
        ]
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_without_python_udfs_or_joins(
    spark, small_shop
):
    result = queries.document_licenses(spark, small_shop)
    assert not re.search("Python|Arrow|Join", get_query_plan(result))
    for row in result.join(
        queries.read_documents(spark, small_shop), "doc_id"
    ).collect():
        base_matches = reference_detections(row.text, RULES[:3])
        labels = {
            label
            for label, *_, suppressed in base_matches + reference_detections(row.text)
            if not suppressed
        }
        assert (row.n_words, row.n_base, row.labels) == (
            len(split_words(row.text)),
            len(base_matches),
            ",".join(sorted(labels)),
        )
