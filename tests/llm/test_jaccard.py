"""Tests for the shingle-based Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.crowds import Crowds
from tallyhouse.llm.jaccard import NUM_HASHES, JaccardVerifier, JaccardJoin
from tests.llm.support import (
    reference_clusters,
    documents,
    replace_words,
    jaccard,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def reference_jaccard_clusters(texts):
    return reference_clusters(
        {doc_id: shingles(text) for doc_id, text in texts},
        lambda a, b: jaccard(a, b) >= 0.8,
    )


@pytest.fixture(scope="module")
def crowded_texts():
    """Return equal numbers of near-threshold variants of one text, exact duplicates, and texts sharing a passage."""
    base_text = generate_text(0, 150)
    variants = [replace_words(base_text, seed, seed % 4) for seed in range(60)]
    return [
        *variants,
        *[variants[5]] * 60,
        *(
            f"{generate_text(1, 80)} {generate_text(seed, seed % 40)}"
            for seed in range(2, 62)
        ),
    ]


def test_clusters_and_link_counts_are_exact_with_tiled_buckets(
    spark, as_if_huge, crowded_texts
):
    result = JaccardJoin(block_size=12).classes(documents(spark, crowded_texts))
    assert to_multiset(result) == to_multiset(
        reference_jaccard_clusters(enumerate(crowded_texts))
    )


def test_pairs_have_exact_similarity_and_duplicates_link_to_first_occurrence(
    spark, crowded_texts
):
    shingle_sets = list(map(shingles, crowded_texts))
    first_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    expected = [
        (first_id, doc_id, 1.0)
        for doc_id, first_id in enumerate(first_ids)
        if first_id != doc_id
    ]
    expected += [
        (a, b, jaccard(shingle_sets[a], shingle_sets[b]))
        for a, b in combinations(sorted(set(first_ids)), 2)
    ]
    assert to_multiset(
        JaccardJoin().pairs(documents(spark, crowded_texts))
    ) == to_multiset(pair for pair in expected if pair[2] >= 0.8)


def test_sample_corpus_matches_brute_force(spark, small_shop):
    texts = queries.read_documents(spark, small_shop).select("doc_id", "text").collect()
    assert to_multiset(queries.shingle_duplicates(spark, small_shop)) == to_multiset(
        reference_jaccard_clusters(texts)
    )


def test_handles_edge_case_rows_long_texts_and_threshold_boundary(spark):
    long_text = generate_text(3, 120_000)
    words = generate_text(4, 14).split()
    texts = [None, "", " \n", "two words", "TWO\twords", "two others"]
    texts += [
        long_text,
        replace_words(long_text, 0, 900),
        long_text[: len(long_text) // 2],
    ]
    texts += [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    docs = documents(
        spark, [*texts, (3, "two words"), (6, long_text), (None, "two words")]
    )
    assert to_multiset(
        JaccardJoin().classes(with_conflicting_columns(docs))
    ) == to_multiset(reference_jaccard_clusters(enumerate(texts)))


def test_deduplicate_preserves_all_columns_and_null_id_rows(spark):
    text = generate_text(5, 200)
    docs = with_conflicting_columns(
        documents(
            spark,
            [(7, text), (2, replace_words(text, 0, 1)), (None, text), (9, "other")],
        )
    )
    docs = docs.select(*reversed(docs.columns))
    assert to_multiset(JaccardJoin().deduplicate(docs)) == to_multiset(
        docs.where("NOT doc_id <=> 7")
    )


def make_tile(texts):
    """Build a tile with descending IDs so that ID order differs from row order."""
    return pa.table(
        {"id": range(len(texts), 0, -1), "copies": [1] * len(texts), "text": texts}
    )


def test_link_lists_lower_id_first_regardless_of_row_order():
    verifier = JaccardVerifier(
        make_tile([generate_text(0, 200), replace_words(generate_text(0, 200), 0, 1)]),
        width=5,
        threshold=0.8,
    )
    (link,) = verifier.list_links(np.array([0]), np.array([1])).to_pylist()
    assert (link["doc_id"], link["other_id"]) == (1, 2)


def test_connect_and_count_links_find_same_roots(crowded_texts):
    verifier = JaccardVerifier(make_tile(crowded_texts), 5, 0.8)
    pairs = np.triu_indices(len(crowded_texts), 1)
    assert verifier.connect(*pairs).drop("links") == verifier.count_links(*pairs).drop(
        "links"
    )


def test_connects_dense_cluster_with_few_comparisons_per_member():
    cluster = [replace_words(generate_text(0, 300), seed, 1) for seed in range(400)]
    verifier = JaccardVerifier(make_tile(cluster), width=5, threshold=0.8)
    verifier.similarities = Mock(wraps=verifier.similarities)
    assert verifier.connect(*np.triu_indices(len(cluster), 1))["root"].to_pylist() == [
        1
    ] * len(cluster)
    assert sum(
        len(call.args[0]) for call in verifier.similarities.call_args_list
    ) < 5 * len(cluster)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(documents(spark, [])).collect() == []


def test_posterior_matches_numerically_integrated_likelihood():
    grid = np.linspace(0, 1, 200_001)
    likelihood = grid**20 * (1 - grid) ** 12
    assert JaccardJoin().posterior(20, 32) == pytest.approx(
        likelihood[grid >= 0.8].sum() / likelihood.sum(), rel=1e-3
    )
    assert 0.6 < JaccardJoin().least_matches[NUM_HASHES] / NUM_HASHES < 0.7


def test_prunes_unlikely_pairs_before_fetching_texts(spark):
    join = JaccardJoin()
    texts = [
        f"{generate_text(1, 120)} {generate_text(seed, 80)}" for seed in range(2, 32)
    ]
    originals = join._sketch(
        documents(spark, [*texts, replace_words(texts[0], 0, 1)])
    ).originals
    candidates = join._candidates(originals, Crowds.unsettled(join._buckets(originals)))
    assert sorted(row.id for row in candidates.collect()) == [0, 30]
