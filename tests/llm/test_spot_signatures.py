"""Tests for spot signatures against a pure-Python reference implementation."""

import re
import zlib
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.spot_signatures import (
    ANTECEDENTS,
    STOP_WORDS,
    SpotSigs,
    fingerprint,
    pruned_jaccard,
)
from tests.llm.support import (
    reference_clusters,
    documents,
    replace_words,
    jaccard,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, get_query_plan


def spots(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    chains = set()
    skip_words = {*ANTECEDENTS, *STOP_WORDS}
    for pos, word in enumerate(words):
        if word in ANTECEDENTS:
            chains.add(
                (
                    word,
                    *[
                        token
                        for token in words[pos + 1 : pos + 99]
                        if token not in skip_words
                    ][1:4:2],
                )
            )
    bounds = [
        -1,
        *(pos for pos, word in enumerate(words) if word in ANTECEDENTS),
        len(words),
    ]
    for gap in (
        range(left + 1, right) for left, right in pairwise(bounds) if right - left > 49
    ):
        sampled_positions = [
            gap[0],
            *(pos for pos in gap if zlib.crc32(words[pos].encode()) % 8 == 0),
        ]
        chains |= {tuple(words[pos : pos + 5 : 2]) for pos in sampled_positions}
    return (
        chains
        or {tuple(words[pos : pos + 5 : 2]) for pos in range(len(words))}
        or {text or ""}
    )


def reference_signature_clusters(texts):
    return reference_clusters(
        {doc_id: spots(text) for doc_id, text in texts},
        lambda a, b: jaccard(a, b) >= 0.8,
    )


def generate_anchored_text(seed, num_sentences):
    return " ".join(
        f"The {generate_text(f'{seed} {n}', 2)} of {generate_text(f'{n} {seed} x', 3)}."
        for n in range(num_sentences)
    )


def test_chain_takes_every_second_content_word_after_antecedent(spark):
    text = "At a rally to kick off the weeklong campaign, for THE South Carolina primary race"
    chains = [
        ("a", "kick", "weeklong"),
        ("the", "campaign", "carolina"),
        ("the", "carolina", "race"),
    ]
    expected = F.sort_array(
        F.array(*[F.xxhash64(*map(F.lit, chain)) for chain in chains])
    )
    assert (
        documents(spark, [text])
        .select(SpotSigs().signatures("text") == expected)
        .first()[0]
    )


def test_fingerprint_is_always_defined_and_ignores_navigation_menus(spark):
    article = generate_anchored_text(0, 9)
    texts = [
        None,
        "",
        "?!",
        "no anchors here",
        "no anchors there",
        article,
        f"Home | News | Contact\n{article}",
    ]
    df = documents(spark, texts).select(fingerprint(SpotSigs().signatures("text")))
    fingerprints = [value for (value,) in df.collect()]
    assert all(fingerprints) and [
        fingerprints.index(value) for value in fingerprints
    ] == [0, 0, 2, 3, 4, 5, 5]


def test_single_shared_antecedent_does_not_cluster_unrelated_non_english_texts(spark):
    texts = [
        f"The Daily Paper Online Edition {generate_text(seed, 300)}" for seed in (0, 1)
    ]
    clusters_df = SpotSigs().classes(
        documents(spark, [*texts, replace_words(texts[0], 0, 1)])
    )
    assert to_multiset(clusters_df.select("doc_id", "class_id")) == to_multiset(
        [(0, 0), (1, 1), (2, 0)]
    )


@pytest.mark.parametrize(
    ("threshold", "expected"), [(0.2, [0.3, 0.6, 0.8]), (0.8, [0.0, 0.6, 0.8])]
)
def test_jaccard_prunes_only_on_set_size_mismatch(spark, threshold, expected):
    pairs = [
        ([1, 2, 3], list(range(10))),
        ([1, 2, 3, 4], [2, 3, 4, 5]),
        ([1, 2, 3, 4], [1, 2, 3, 4, 5]),
    ]
    df = create_df(spark, pairs, "a array<long>, b array<long>").select(
        pruned_jaccard(F.col("a"), F.col("b"), threshold)
    )
    assert [similarity for (similarity,) in df.collect()] == expected


def test_matching_is_exact_across_length_partitions_with_skew_and_edge_cases(
    spark, as_if_huge
):
    base_text = generate_anchored_text(1, 30)
    long_text = generate_anchored_text(2, 15_000)
    texts = [
        *(replace_words(base_text, seed, seed % 9) for seed in range(40)),
        *[base_text] * 30,
        None,
        "",
        long_text,
        replace_words(long_text, 0, 999),
    ]
    texts += [generate_anchored_text(3, length) for length in range(1, 40, 2)]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (0, texts[0]), (None, base_text)])
    )
    assert to_multiset(SpotSigs().classes(docs_df, block_size=8)) == to_multiset(
        reference_signature_clusters(enumerate(texts))
    )


def test_sample_corpus_matches_brute_force_without_python_udfs(spark, small_shop):
    docs_df = queries.read_documents(spark, small_shop).select("doc_id", "text")
    assert to_multiset(
        queries.spot_signature_duplicates(spark, small_shop)
    ) == to_multiset(reference_signature_clusters(docs_df.collect()))
    assert not re.search(
        "Python|Arrow", get_query_plan(docs_df.select(SpotSigs().signatures("text")))
    )


def test_empty_input_returns_no_rows(spark):
    assert SpotSigs().classes(documents(spark, [])).collect() == []
