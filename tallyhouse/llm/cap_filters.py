"""Near-duplicate embedding detection using spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that matches the vectors in a small cap around it. The directions are codewords of random
product codes: every combination of one short subcodeword per block of coordinates. A few hundred subcodewords yield
millions of directions, and list decoding finds a vector's matching filters without scanning the rest. Vectors that
share a filter are then compared exactly. In large buckets, a single pivot comparison resolves the closest vectors.
"""

import math
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.buckets import BLOCK_SIZE, compare_in_tiles, find_bucket_collisions
from tallyhouse.llm.classes import FOREST_SCHEMA, Copies, build_spanning_forest
from tallyhouse.llm.columns import hash_128
from tallyhouse.llm.crowds import Crowds, filter_near_pivots
from tallyhouse.llm.runtime import intermediate_steps, map_values
from tallyhouse.sources.scratch import materialize

_NUM_BLOCKS = 3
# Shorter vectors are padded: in low dimensions, this many caps would each be narrower than the target angle.
_MIN_DIMENSIONS = 66
_NUM_TRIAL_PAIRS = 8192
_EPSILON = 1e-12


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    words_per_block: int = 256,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``, ``label``) rows with equal labels and cosine similarity >= ``threshold``.

    Returns one row per id with ``n_links``, ``component_id`` (the minimum id in its connected component) and ``kept``
    (true for that minimum id). There are no false positives. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. Increasing ``words_per_block`` reduces random
    collisions, which pays off above roughly ten million vectors per label.

    Rows are never linked if the label is null or the vector is null, empty, zero, or has a null or non-finite value.
    Vectors of different lengths are not linked. Duplicate ids count once, rows with a null id are dropped, and extra
    columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )
    items = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, hash_128("label", "embedding")).alias("digest"),
        F.xxhash64("label", F.size("embedding")).alias("space"),
        "embedding",
    )
    decode = partial(
        _find_matching_filters,
        codes=codes_needed(threshold, recall, words_per_block),
        words=words_per_block,
    )
    with intermediate_steps(vectors.sparkSession) as steps:
        copies = Copies.of(items)
        originals = materialize(
            copies.originals.withColumn(
                "filters", map_values(decode, "embedding", "array<long>")
            )
        )
        filter_matches = originals.select(
            "id", "space", F.explode("filters").alias("filter")
        )
        buckets = find_bucket_collisions(
            filter_matches.select("id", F.xxhash64("space", "filter").alias("key"))
        )
        originals = originals.drop("filters")
        clusters = Crowds.settle(
            buckets.drop("anchor"),
            partial(_filter_within_half_angle, originals, threshold),
            block_size,
        )
        members = clusters.members.join(originals, "id")
        forest = compare_in_tiles(
            members,
            partial(_verify_candidate_pairs, threshold),
            FOREST_SCHEMA,
            block_size,
            clusters.main_cores,
        )
        components = copies.classes(forest.union(clusters.forest))
        return steps.keep(
            components.withColumnsRenamed({"id": "vec_id", "class_id": "component_id"})
        )


class ProductCode:
    """A code of ``words ** 3`` random unit directions, with caps sized so that a vector falls in one on average."""

    def __init__(self, dimensions: int, words: int, seed: int):
        rng = np.random.default_rng([dimensions, seed])
        self.coordinates = rng.permutation(dimensions).reshape(_NUM_BLOCKS, -1)
        subcodes = rng.standard_normal(
            (_NUM_BLOCKS, dimensions // _NUM_BLOCKS, words), np.float32
        )
        self.parts = subcodes / (
            np.linalg.norm(subcodes, axis=1, keepdims=True) * math.sqrt(_NUM_BLOCKS)
        )
        self.size = words**_NUM_BLOCKS
        self.height = _compute_cap_threshold(dimensions, 1 / self.size)

    def list_decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and direction indices of every dot product that meets the cap threshold.

        Directions are built block by block. A prefix is extended only if the best subcodewords of the remaining blocks
        would reach the threshold, so the cost scales with the output size.
        """
        blocks = [unit_vectors[:, coordinates] for coordinates in self.coordinates]
        # With one row per subcodeword, the maximum is vectorized across all vectors rather than taken one at a time.
        max_scores = [
            (subcode.T @ block.T).max(axis=0)
            for block, subcode in zip(blocks, self.parts)
        ]
        slack = sum(max_scores) - self.height
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        directions = np.zeros(len(rows), np.int64)
        for block, subcode, max_score in zip(blocks, self.parts, max_scores):
            scores = block[rows] @ subcode
            min_score = max_score[rows] - slack
            prefix_idx, word_idx = np.divmod(
                np.flatnonzero(scores >= min_score[:, None]), subcode.shape[1]
            )
            rows = rows[prefix_idx]
            slack = scores[prefix_idx, word_idx] - min_score[prefix_idx]
            directions = directions[prefix_idx] * subcode.shape[1] + word_idx
        return rows, directions


@lru_cache
def codes_needed(threshold: float, recall: float, words: int) -> int:
    """Estimate how many independent codes achieve ``recall`` by testing one on random pairs at the threshold."""
    base, orthogonal = np.random.default_rng(0).standard_normal(
        (2, _NUM_TRIAL_PAIRS, _MIN_DIMENSIONS), np.float32
    )
    base = _normalize_rows(base)
    orthogonal = _normalize_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    code = ProductCode(_MIN_DIMENSIONS, words, seed=0)
    decoded = map(
        code.list_decode,
        (base, threshold * base + math.sqrt(1 - threshold**2) * orthogonal),
    )
    collisions = np.intersect1d(
        *(rows * code.size + directions for rows, directions in decoded)
    )
    num_found = len(np.unique(collisions // code.size))
    if num_found < 30:
        raise ValueError(
            f"The caps are too small for a cosine of {threshold}; take fewer words per block"
        )
    return math.ceil(
        math.log(1 - recall)
        / math.log(1 - (num_found - 2 * math.sqrt(num_found)) / _NUM_TRIAL_PAIRS)
    )


@lru_cache
def _compute_cap_threshold(dimensions: int, share: float) -> float:
    """Return the dot product with a fixed direction that a fraction ``share`` of all unit vectors exceeds."""
    heights = np.linspace(1, -1, 100_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(heights[np.searchsorted(cumulative_area, share * cumulative_area[-1])])


@lru_cache(maxsize=2)
def _build_filter_bank(
    dimensions: int, codes: int, words: int
) -> tuple[np.ndarray, list[ProductCode]]:
    """Return a random rotation and the product codes. The rotation spreads a vector's weight evenly across blocks."""
    rotation, _ = np.linalg.qr(
        np.random.default_rng(dimensions).standard_normal((dimensions, dimensions))
    )
    return rotation, [
        ProductCode(dimensions, words, seed) for seed in range(1, codes + 1)
    ]


def _find_matching_filters(vectors: pa.Array, codes: int, words: int) -> pa.Array:
    lengths = pc.list_value_length(vectors).to_numpy()
    vector_indices, filters = [], []
    for length in np.unique(lengths):
        batch_indices = np.flatnonzero(lengths == length)
        rotation, bank = _build_filter_bank(
            max(_MIN_DIMENSIONS, math.ceil(length / _NUM_BLOCKS) * _NUM_BLOCKS),
            codes,
            words,
        )
        unit_vectors = (
            _normalize_rows(_to_matrix(vectors.take(batch_indices))) @ rotation[:length]
        ).astype(np.float32)
        for code_idx, code in enumerate(bank):
            rows, directions = code.list_decode(unit_vectors)
            vector_indices.append(batch_indices[rows])
            filters.append(code_idx * code.size + directions)
    vector_indices = np.concatenate(vector_indices)
    order = np.argsort(vector_indices)
    offsets = np.searchsorted(vector_indices[order], np.arange(len(vectors) + 1))
    return pa.ListArray.from_arrays(offsets, np.concatenate(filters)[order])


def _filter_within_half_angle(
    originals: DataFrame, threshold: float, pivots: DataFrame
) -> DataFrame:
    min_cosine = math.cos(math.acos(threshold) / 2) + _EPSILON

    def is_close(vectors: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        unit_vectors = _normalize_rows(
            _to_matrix(vectors["embedding"].combine_chunks())
        )
        space = vectors["space"].to_numpy()
        return (
            (unit_vectors[left] * unit_vectors[right]).sum(axis=1) >= min_cosine
        ) & (space[left] == space[right])

    return filter_near_pivots(
        originals.join(pivots, "id"), ["embedding", "space"], is_close
    )


def _verify_candidate_pairs(
    threshold: float, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    unit_vectors = _normalize_rows(_to_matrix(tile["embedding"].combine_chunks()))
    space = tile["space"].to_numpy()
    is_linked = ((unit_vectors @ unit_vectors.T)[left, right] >= threshold) & (
        space[left] == space[right]
    )
    return build_spanning_forest(tile, left[is_linked], right[is_linked])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
