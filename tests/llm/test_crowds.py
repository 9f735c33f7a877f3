"""Tests that dense near-duplicate clusters match brute-force results without pairwise comparison."""

import numpy as np
import pytest

from tallyhouse.llm import buckets
from tallyhouse.llm.cap_filters import find_near_duplicate_vectors
from tallyhouse.llm.jaccard import JaccardJoin
from tests.llm.support import (
    reference_clusters,
    documents,
    replace_words,
    generate_text,
)
from tests.llm.test_jaccard import reference_jaccard_clusters
from tests.support import to_multiset, create_df


@pytest.fixture
def tile_rows(spark, monkeypatch):
    """Return an accumulator that counts the rows in all comparison tiles."""
    row_count = spark.sparkContext.accumulator(0)
    original_own_pairs = buckets._own_pairs

    def own_pairs_spy(tile):
        row_count.add(len(tile))
        return original_own_pairs(tile)

    monkeypatch.setattr(buckets, "_own_pairs", own_pairs_spy)
    return row_count


def scattered(spark, noise_scales):
    """Return a DataFrame of vectors around a common center, one per noise scale, and their brute-force clusters."""
    rng = np.random.default_rng(0)
    points = rng.standard_normal(64) + np.array(noise_scales)[
        :, None
    ] * rng.standard_normal((len(noise_scales), 64))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(vec_id, point.tolist(), 1) for vec_id, point in enumerate(points)]
    expected = reference_clusters(
        dict(enumerate(unit_vectors)), lambda a, b: a @ b >= 0.98
    )
    return (
        create_df(spark, rows, "vec_id long, embedding array<double>, label int"),
        expected,
    )


def test_dense_text_cluster_skips_pairwise_comparison(spark, tile_rows):
    cluster = [
        replace_words(generate_text(0, 400), seed % 80, 1) for seed in range(100)
    ]
    result = JaccardJoin(block_size=12).classes(documents(spark, cluster))
    assert to_multiset(result) == to_multiset(
        (doc_id, 99, 0, doc_id == 0) for doc_id in range(100)
    )
    # Two texts edited at the same position may share a separate small bucket.
    assert tile_rows.value < len(cluster)


def test_text_clusters_with_outliers_and_shared_passage_match_brute_force(
    spark, as_if_huge
):
    passage = generate_text(9, 200)
    base_texts = [
        f"{passage} {generate_text(1, 60)}",
        f"{passage} {generate_text(1, 45)} {generate_text(2, 15)}",
        generate_text(3, 260),
    ]
    texts = [f"{passage} {generate_text(seed, 90)}" for seed in range(10, 25)]
    texts += [
        replace_words(base_text, seed % 27, 1 + seed % 27 % 5)
        for base_text in base_texts
        for seed in range(30)
    ]
    docs = documents(spark, texts)
    join = JaccardJoin(block_size=12)
    expected = reference_jaccard_clusters(enumerate(texts))
    assert to_multiset(join.classes(docs)) == to_multiset(expected)
    assert to_multiset(join.deduplicate(docs).select("doc_id")) == to_multiset(
        (doc_id,) for doc_id, _, _, is_kept in expected if is_kept
    )


def test_dense_vector_cluster_skips_pairwise_comparison(spark, tile_rows):
    vectors_df, expected = scattered(spark, [1e-5] * 100)
    assert to_multiset(
        find_near_duplicate_vectors(vectors_df, block_size=12)
    ) == to_multiset(expected)
    assert tile_rows.value == 0


def test_vector_cluster_with_outliers_matches_brute_force(spark, as_if_huge, tile_rows):
    vectors_df, expected = scattered(spark, [0.02, 0.02, 0.12, 0.02, 0.3] * 12)
    assert to_multiset(
        find_near_duplicate_vectors(vectors_df, recall=0.999_999, block_size=24)
    ) == to_multiset(expected)
    assert tile_rows.value > 0
