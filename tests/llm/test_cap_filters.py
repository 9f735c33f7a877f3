"""Tests for near-duplicate vector detection against a brute-force all-pairs comparison."""

import itertools
import math

import numpy as np

from tallyhouse.llm.cap_filters import (
    ProductCode,
    codes_needed,
    find_near_duplicate_vectors,
)
from tests.llm.support import reference_clusters, with_conflicting_columns
from tests.support import to_multiset, create_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vector(vector, cosine, rng):
    orthogonal = rng.normal(size=len(vector))
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal -= unit_vector * (unit_vector @ orthogonal)
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def is_linked(first, second):
    (a, label_a), (b, label_b) = first, second
    return (
        label_a == label_b
        and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
    )


def test_list_decoding_matches_exhaustive_search():
    code = ProductCode(12, words=9, seed=3)
    unit_vectors = np.random.default_rng(0).normal(size=(300, 12))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    directions = np.zeros((code.size, 12))
    for index, words in enumerate(itertools.product(range(9), repeat=3)):
        for block, word in enumerate(words):
            directions[index, code.coordinates[block]] = code.parts[block][:, word]
    expected = set(zip(*np.nonzero(unit_vectors @ directions.T >= code.height)))
    assert len(expected) > 150 and set(zip(*code.list_decode(unit_vectors))) == expected


def test_dense_cluster_duplicates_and_chain_match_brute_force(spark, as_if_huge):
    rng = np.random.default_rng(1)
    center = rng.normal(size=64)
    chain = [rng.normal(size=64)]
    for _ in range(12):
        chain.append(rotate_vector(chain[-1], 0.985, rng))
    cluster = [
        rotate_vector(center, 0.99, rng) * rng.uniform(0.1, 9) for _ in range(70)
    ]
    vectors = [*cluster, *[cluster[0]] * 40, *chain, *rng.normal(size=(60, 64))]
    items = {
        int(vec_id): (vector.tolist(), 1)
        for vec_id, vector in zip(rng.permutation(999), vectors)
    }
    items[-5] = (cluster[1].tolist(), 2)
    df = create_df(
        spark, [(vec_id, *item) for vec_id, item in items.items()], VECTOR_SCHEMA
    )
    result = find_near_duplicate_vectors(
        with_conflicting_columns(df), recall=0.999999, block_size=24
    )
    assert to_multiset(result) == to_multiset(reference_clusters(items, is_linked))


def test_links_only_pairs_above_threshold_across_dimensions(spark):
    rng, rows = np.random.default_rng(2), []
    for pair, (dimensions, cosine, _) in enumerate(
        itertools.product((2, 64, 200), (0.9801, 0.9799), range(200))
    ):
        first = rng.normal(size=dimensions)
        rows += [
            (2 * pair, first.tolist(), pair),
            (2 * pair + 1, rotate_vector(first, cosine, rng).tolist(), pair),
        ]
    duplicates = (
        find_near_duplicate_vectors(create_df(spark, rows, VECTOR_SCHEMA))
        .where("NOT kept")
        .collect()
    )
    counts_by_case = np.bincount([row.vec_id // 400 for row in duplicates], minlength=6)
    assert min(counts_by_case[::2]) >= 198 and not counts_by_case[1::2].any()


def test_invalid_vectors_have_no_links_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id, _, _ in rows if vec_id is not None
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    result = find_near_duplicate_vectors(create_df(spark, rows, VECTOR_SCHEMA))
    assert to_multiset(result) == to_multiset(
        [*singletons, (30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    )


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA))
    assert (result.columns, result.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )


def test_lower_threshold_or_higher_recall_requires_more_codes():
    assert (
        codes_needed(0.95, 0.999, 256)
        > codes_needed(0.98, 0.999, 256)
        > codes_needed(0.98, 0.9, 256)
    )
