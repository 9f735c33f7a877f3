"""Self-join documents on the Jaccard similarity of their word shingles, with BayesLSH pruning.

MinHash banding generates candidate pairs. Each pair's signatures are compared in rounds, and the pair is pruned as soon
as it is almost certainly below the threshold (Satuluri and Parthasarathy, 2012). Texts are fetched and their shingles
compared exactly only for the remaining pairs.

Candidate pairs are never shuffled. Pruning only reports which documents must be co-located, and is rerun once they are.
Members of a large bucket first go through the same steps against one pivot, which resolves most pairs in a dense cluster.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhouse.llm.buckets import (
    BLOCK_SIZE,
    compare_in_tiles,
    generate_block_pairs,
    find_bucket_collisions,
    assign_home_partitions,
)
from tallyhouse.llm.classes import (
    FOREST_SCHEMA,
    Copies,
    find_component_roots,
    build_spanning_forest,
)
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.crowds import Crowds, filter_near_pivots
from tallyhouse.llm.runtime import intermediate_steps, lookup_corpus_results, map_values
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

NUM_HASHES = 160

_HASHES_PER_ROUND = 32
_HASH_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(NUM_HASHES)], np.uint32
)[:, None]
_HASH_MIX_CONSTANT = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024
_SHINGLES_PER_PARTITION = 250_000
_EPSILON = 1e-12

_SKETCH_SCHEMA = "struct<digest: binary, shingles: long, minhashes: binary>"
_ROUTING_SCHEMA = "home long, other_home long, ids array<long>"
_PAIR_SCHEMA = "doc_id long, other_id long, similarity double"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    There are no false positives. A pair is pruned when its probability of meeting the threshold is below ``tolerance``.
    The false negative rate is about ten times ``tolerance`` at the threshold, and far lower for more similar pairs.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``width`` words is a single shingle, so
    null, empty and blank texts are exact duplicates. A duplicate id counts once, using one of its texts.
    Rows with a null id are never linked or listed. Extra columns are ignored.
    """

    threshold: float = 0.8
    width: int = 5
    tolerance: float = 1e-6
    block_size: int = BLOCK_SIZE

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1 and self.width > 0):
            raise ValueError(
                "threshold must be above 0 and at most 1, tolerance between 0 and 1, and width positive"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return per ``doc_id``: ``n_links``, ``class_id`` (its component's minimum id) and ``kept`` (true for that id)."""
        with intermediate_steps(docs.sparkSession) as steps:
            copies = self._sketch(docs)
            core_similarity = (1 + self.threshold) / 2 + _EPSILON
            forest = self._forest(
                docs,
                copies,
                JaccardVerifier.count_links,
                core_similarity=core_similarity,
            )
            return steps.keep(copies.classes(forest).withColumnRenamed("id", "doc_id"))

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return one row per linked pair with ``doc_id``, a higher ``other_id`` and their ``similarity``.

        Documents with identical shingles are paired only with their group's minimum id, which represents them elsewhere.
        """
        with intermediate_steps(docs.sparkSession) as steps:
            copies = self._sketch(docs)
            canonical_ids = copies.groups.where("copies > 1").select(
                "digest", F.col("id").alias("first_id")
            )
            exact_duplicates = lookup(
                copies.items, canonical_ids, "digest", "inner"
            ).where("id > first_id")
            originals = materialize(copies.originals)
            candidates = self._candidates(
                originals, Crowds.unsettled(self._buckets(originals))
            )
            links = self._links(
                docs, candidates, JaccardVerifier.list_links, _PAIR_SCHEMA
            )
            return steps.keep(
                links.union(exact_duplicates.select("first_id", "id", F.lit(1.0)))
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the rows with each class's minimum id, plus rows with a null id, preserving all columns.

        Produces the same grouping as ``classes``. Links are not counted, so dense clusters need far fewer exact
        comparisons: all documents linked to a pivot are in its class, whether or not they are linked to each other.
        """
        with intermediate_steps(docs.sparkSession) as steps:
            copies = self._sketch(docs)
            forest = self._forest(
                docs, copies, JaccardVerifier.connect, core_similarity=self.threshold
            )
            duplicate_ids = steps.keep(
                copies.classes(forest)
                .where("NOT kept")
                .select(F.col("id").alias("doc_id"))
            )
        return lookup_corpus_results(docs, duplicate_ids, "doc_id", "left_anti").to(
            docs.schema
        )

    @cached_property
    def band_size(self) -> int:
        """The largest band size whose false negative rate is within the combined tolerance of all pruning rounds."""
        max_miss_rate = self.tolerance * NUM_HASHES / _HASHES_PER_ROUND
        sizes = range(1, NUM_HASHES + 1)
        return max(
            (
                size
                for size in sizes
                if (1 - self.threshold**size) ** (NUM_HASHES // size) <= max_miss_rate
            ),
            default=1,
        )

    def posterior(self, matches: int, num_compared: int) -> float:
        """Return the probability that a pair meets the threshold under a uniform prior (a beta distribution's upper tail)."""
        trials, p = num_compared + 1, self.threshold
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(matches + 1)
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum number of matches needed to pass pruning, keyed by the number of hashes compared so far."""
        return {
            num_compared: next(
                (
                    m
                    for m in range(num_compared)
                    if self.posterior(m, num_compared) >= self.tolerance
                ),
                num_compared,
            )
            for num_compared in range(
                _HASHES_PER_ROUND, NUM_HASHES + 1, _HASHES_PER_ROUND
            )
        }

    def _sketch(self, docs: DataFrame) -> Copies:
        def compute_sketches(texts: pa.Array) -> list[tuple]:
            shingle_sets = (
                hash_shingles(text, self.width) for text in texts.to_pylist()
            )
            return [
                (
                    xxh3_128_digest(shingles.tobytes()),
                    len(shingles),
                    _compute_minhashes(shingles),
                )
                for shingles in shingle_sets
            ]

        sketches = _select_versioned_texts(docs).select(
            "id",
            "version",
            map_values(compute_sketches, "text", _SKETCH_SCHEMA).alias("sketch"),
        )
        return Copies.of(sketches.select("id", "version", "sketch.*"))

    def _forest(
        self,
        docs: DataFrame,
        copies: Copies,
        verify_pairs: Callable[..., pa.Table],
        core_similarity: float,
    ) -> DataFrame:
        originals = materialize(copies.originals)
        core_filter = partial(self._close_to_pivots, docs, originals, core_similarity)
        clusters = Crowds.settle(self._buckets(originals), core_filter, self.block_size)
        return self._links(
            docs, self._candidates(originals, clusters), verify_pairs, FOREST_SCHEMA
        ).union(clusters.forest)

    def _buckets(self, originals: DataFrame) -> DataFrame:
        band_bytes = 2 * self.band_size
        starts = range(1, 2 * NUM_HASHES - band_bytes + 2, band_bytes)
        keys = F.array(
            *[
                F.xxhash64(F.lit(start), F.substring("minhashes", start, band_bytes))
                for start in starts
            ]
        )
        return find_bucket_collisions(
            originals.select("id", F.explode(keys).alias("key"))
        )

    def _close_to_pivots(
        self,
        docs: DataFrame,
        originals: DataFrame,
        min_similarity: float,
        pivots: DataFrame,
    ) -> DataFrame:
        def passes_pruning(
            sketches: pa.Table, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            return np.isin(left, self._prune(sketches, left, right)[0])

        def is_close(
            texts: pa.Table, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            return (
                JaccardVerifier(texts, self.width, self.threshold).similarities(
                    left, right
                )
                >= min_similarity
            )

        candidates = filter_near_pivots(
            originals.join(pivots, "id"), ["shingles", "minhashes"], passes_pruning
        )
        return filter_near_pivots(_join_texts(candidates, docs), ["text"], is_close)

    def _candidates(self, originals: DataFrame, clusters: Crowds) -> DataFrame:
        """Return each item in an unpruned pair, with its ``home`` partition and its neighbors' as ``other_homes``."""
        members = materialize(
            lookup_corpus_results(originals, clusters.members, "id", "inner")
        )
        load = F.greatest(
            F.lit(1 / self.block_size), F.col("shingles") / _SHINGLES_PER_PARTITION
        )
        partitioned = assign_home_partitions(members, load).select(
            "id", "buckets", "core", "home", "shingles", "minhashes"
        )
        tile_routes = compare_in_tiles(
            partitioned,
            self._plan_visits,
            _ROUTING_SCHEMA,
            self.block_size,
            clusters.main_cores,
        )
        ids = F.array_distinct(F.flatten(F.collect_list("ids")))
        distinct_routes = tile_routes.groupBy("home", "other_home").agg(
            F.explode(ids).alias("id")
        )
        routes = distinct_routes.groupBy("id", "home").agg(
            F.collect_list("other_home").alias("other_homes")
        )
        return routes.join(members.select(*originals.columns, "core"), "id")

    def _links(
        self,
        docs: DataFrame,
        candidates: DataFrame,
        verify_pairs: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        def verify_tile(tile: pa.Table) -> pa.Table:
            left, right = self._prune(tile, *generate_block_pairs(tile, "home"))
            return verify_pairs(
                JaccardVerifier(tile, self.width, self.threshold), left, right
            )

        replicated = (
            _join_texts(candidates, docs)
            .withColumn("other", F.explode("other_homes"))
            .drop("other_homes")
        )
        tiles = replicated.withColumns(
            {"low": F.least("home", "other"), "high": F.greatest("home", "other")}
        )
        return tiles.groupBy("low", "high").applyInArrow(verify_tile, schema)

    def _prune(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = tile["shingles"].to_numpy()
        signatures = np.frombuffer(
            b"".join(tile["minhashes"].to_pylist()), "<u2"
        ).reshape(-1, NUM_HASHES)
        size_mask = (
            np.minimum(sizes[left], sizes[right])
            / np.maximum(sizes[left], sizes[right])
            >= self.threshold
        )
        left = left[size_mask]
        right = right[size_mask]
        matches = 0
        for num_compared, min_matches in self.least_matches.items():
            hashes = np.ascontiguousarray(
                signatures[:, num_compared - _HASHES_PER_ROUND : num_compared]
            )
            matches = matches + (
                hashes.take(left, axis=0) == hashes.take(right, axis=0)
            ).sum(axis=1, dtype=np.uint8)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def _plan_visits(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> pa.Table:
        left, right = self._prune(tile, left, right)
        partitions, partition_idx = np.unique(
            tile["home"].to_numpy(), return_inverse=True
        )
        route_mask = np.zeros((len(tile), len(partitions)), bool)
        route_mask[left, partition_idx[right]] = route_mask[
            right, partition_idx[left]
        ] = True
        rows, target_idx = np.nonzero(route_mask)
        routes = partition_idx[rows] * len(partitions) + target_idx
        order = np.argsort(routes)
        routes, offsets = np.unique(routes[order], return_index=True)
        ids = pa.ListArray.from_arrays(
            np.append(offsets, len(rows)), tile["id"].to_numpy()[rows[order]]
        )
        return pa.table(
            {
                "home": partitions[routes // len(partitions)],
                "other_home": partitions[routes % len(partitions)],
                "ids": ids,
            }
        )


class JaccardVerifier:
    """Verifies candidate pairs, given as row indices into a tile of (``id``, ``copies``, ``text``) rows."""

    def __init__(self, tile: pa.Table, width: int, threshold: float):
        shingle_sets = [hash_shingles(text.as_py(), width) for text in tile["text"]]
        vocabulary, shingle_indices = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._tile, self._threshold = tile, threshold
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._sets = np.split(shingle_indices, np.cumsum(self._sizes)[:-1])
        self._marked = np.zeros(len(vocabulary), bool)

    def list_links(self, left: np.ndarray, right: np.ndarray) -> pa.Table:
        """Return each pair that meets the threshold with its similarity, lower id first."""
        similarity = self.similarities(left, right)
        pair_ids = np.sort(self._tile["id"].to_numpy()[[left, right]], axis=0)
        pairs = pa.table(
            {"doc_id": pair_ids[0], "other_id": pair_ids[1], "similarity": similarity}
        )
        return pairs.filter(similarity >= self._threshold)

    def count_links(self, left: np.ndarray, right: np.ndarray) -> pa.Table:
        """Build a spanning forest with link counts from all pairs that meet the threshold."""
        is_linked = self.similarities(left, right) >= self._threshold
        return build_spanning_forest(self._tile, left[is_linked], right[is_linked])

    def connect(self, left: np.ndarray, right: np.ndarray) -> pa.Table:
        """Build a forest with the same roots as ``count_links``, skipping pairs that are already connected.

        Pairs are compared in random order and in growing batches, so a dense cluster needs only a few per member.
        """
        ids = self._tile["id"].to_numpy()
        pending = np.random.default_rng(0).permutation(len(left))
        linked, batch_size = pending[:0], len(ids)
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            linked = np.append(
                linked,
                batch[self.similarities(left[batch], right[batch]) >= self._threshold],
            )
            roots = find_component_roots(ids, left[linked], right[linked])
            pending = pending[roots[left[pending]] != roots[right[pending]]]
        return build_spanning_forest(self._tile, left[linked], right[linked])

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact Jaccard similarities, building a bitmap once per left set and probing it with the right sets."""
        sizes = self._sizes
        overlap = np.zeros(len(left), np.int64)
        order = np.argsort(left)
        left_rows, offsets = np.unique(left[order], return_index=True)
        for left_row, pairs in zip(left_rows, np.split(order, offsets[1:])):
            right_rows = right[pairs]
            self._marked[self._sets[left_row]] = True
            hits = self._marked[
                np.concatenate(
                    [self._sets[right_row] for right_row in right_rows.tolist()]
                )
            ]
            overlap[pairs] = np.add.reduceat(
                hits, np.cumsum(sizes[right_rows]) - sizes[right_rows], dtype=np.int64
            )
            self._marked[self._sets[left_row]] = False
        return overlap / (sizes[left] + sizes[right] - overlap)


def hash_shingles(text: str, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles."""
    words = text.lower().encode().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.zeros(max(len(words) - width + 1, 1), np.uint64)
    for offset in range(min(width, len(words))):
        shingles = (
            shingles + hashes[offset : offset + len(shingles)]
        ) * _HASH_MIX_CONSTANT
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _select_versioned_texts(docs: DataFrame) -> DataFrame:
    text = null_to_empty("text")
    return docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
    )


def _join_texts(items: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each item to the ``text`` its sketch was computed from."""
    requested = materialize(items.withColumnRenamed("version", "wanted"))
    return (
        lookup_corpus_results(_select_versioned_texts(docs), requested, "id", "inner")
        .where("version = wanted")
        .dropDuplicates(["id"])
    )


def _compute_minhashes(shingles: np.ndarray) -> bytes:
    """Return the low 16 bits of each MinHash value. Collisions can only add candidates for exact verification."""
    hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = range(0, len(hashes32), _SHINGLE_BATCH_SIZE)
    batch_minima = [
        (_HASH_MULTIPLIERS * hashes32[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1)
        for start in starts
    ]
    return np.minimum.reduce(batch_minima).astype("<u2").tobytes()
