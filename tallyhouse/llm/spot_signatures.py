"""SpotSigs document fingerprinting (Theobald, Siddharth and Paepcke, 2008), using only DataFrame functions.

A signature consists of an anchor (or antecedent), one of the most frequent words in prose, and a chain of the content
words that follow it. Menus and ads have few anchors, so the signature set represents a page's main text. Sets are
partitioned by length so that matches can only occur in the same or adjacent partitions; other pairs are pruned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.buckets import find_bucket_collisions, assign_home_partitions
from tallyhouse.llm.classes import Copies
from tallyhouse.llm.columns import bind_once, null_to_empty, hash_128
from tallyhouse.llm.runtime import intermediate_steps
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

# Articles and forms of "to be" in English, German, French and Spanish.
ANTECEDENTS = tuple("""
    a an the is are was were be
    der die das den dem ein eine ist sind
    le la les un une des est sont
    el los las una es son
    """.split())
# Other function words in those languages, skipped when building chains.
STOP_WORDS = tuple("""
    and or but of to in on at by for from with as that this it not
    und oder von zu mit auf für im nicht sich als auch
    et ou de du en dans pour par sur au que qui pas
    y o del con por para se no lo al su
    """.split())

_MAX_ANTECEDENT_GAP = 48
_FALLBACK_ANTECEDENT_SPACING = 8
_SIGNATURES_PER_PARTITION = 100_000


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures from an anchor and ``chain_length`` following content words, taking every ``distance``-th one.

    Words are lowercased runs of letters and digits. In a long span without anchors, such as a table or another
    language, fallback anchors are sampled by hash. In a short text without anchors, every word acts as one. A text
    without words is hashed as a single signature, so no set is empty. Null text is treated as empty.
    """

    chain_length: int = 2
    distance: int = 2
    anchors: Sequence[str] = ANTECEDENTS
    stop_words: Sequence[str] = STOP_WORDS

    def signatures(self, text: Column | str) -> Column:
        """Return the sorted, distinct 64-bit hashes of a text's signatures."""
        words = F.regexp_extract_all(
            F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        return F.sort_array(
            F.array_distinct(
                _default_if_empty(
                    bind_once(words, self._chains),
                    F.array(F.xxhash64(null_to_empty(text))),
                )
            )
        )

    def classes(
        self, docs: DataFrame, threshold: float = 0.8, block_size: int = 64
    ) -> DataFrame:
        """Cluster documents by linking all pairs whose signature sets have exact Jaccard similarity >= ``threshold``.

        Returns one row per ``doc_id`` with ``n_links``, ``class_id`` (the lowest id in its connected component), and
        ``kept`` (true for that id). Duplicate ids count once, null ids are dropped, and extra columns are ignored.
        """
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        signature_sets = docs.select(
            F.col("doc_id").cast("long").alias("id"),
            self.signatures("text").alias("spots"),
        )
        with intermediate_steps(docs.sparkSession) as scope:
            copies = Copies.of(
                signature_sets.select("id", hash_128("spots").alias("digest"), "spots")
            )
            distinct_sets = materialize(copies.originals)
            candidates = materialize(
                find_bucket_collisions(
                    materialize(_build_prefix_index(distinct_sets, threshold))
                ).join(distinct_sets, "id")
            )
            row_weight = F.greatest(
                F.lit(1 / block_size), F.size("spots") / _SIGNATURES_PER_PARTITION
            )
            forest = _compare_partition_pairs(
                materialize(assign_home_partitions(candidates, row_weight)), threshold
            )
            return scope.keep(copies.classes(forest).withColumnRenamed("id", "doc_id"))

    def _chains(self, words: Column) -> Column:
        function_words = sorted({*self.anchors, *self.stop_words})
        offsets = [i * self.distance for i in range(1, self.chain_length + 1)]

        def is_anchor(pos: Column) -> Column:
            return words[pos].isin(*self.anchors)

        def build_anchor_chains(positions: Column, content_words: Column) -> Column:
            def hash_chain(pos: Column, num_function_words_before: Column) -> Column:
                chain_words = [
                    F.get(content_words, pos - num_function_words_before + offset - 1)
                    for offset in offsets
                ]
                return F.when(is_anchor(pos), F.xxhash64(words[pos], *chain_words))

            return F.array_compact(F.transform(positions, hash_chain))

        def hash_fallback_chain(pos: Column) -> Column:
            return F.xxhash64(
                words[pos], *[F.get(words, pos + offset) for offset in offsets]
            )

        def build_gap_chains(prev_anchor: Column, next_anchor: Column) -> Column:
            def is_fallback_anchor(pos: Column) -> Column:
                return (pos == prev_anchor + 1) | (
                    F.crc32(words[pos]) % _FALLBACK_ANTECEDENT_SPACING == 0
                )

            chains = F.transform(
                F.filter(
                    F.sequence(prev_anchor + 1, next_anchor - 1), is_fallback_anchor
                ),
                hash_fallback_chain,
            )
            return F.when(next_anchor - prev_anchor - 1 > _MAX_ANTECEDENT_GAP, chains)

        def build_fallback_chains(anchor_positions: Column) -> Column:
            gap_chains = F.zip_with(
                F.array_prepend(anchor_positions, -1),
                F.array_append(anchor_positions, F.size(words)),
                build_gap_chains,
            )
            return F.flatten(F.array_compact(gap_chains))

        def build_all_chains(positions: Column) -> Column:
            content_words = F.filter(words, lambda word: ~word.isin(function_words))
            fallback_chains = bind_once(
                F.filter(positions, is_anchor), build_fallback_chains
            )
            return F.concat(
                bind_once(
                    content_words,
                    lambda bound_words: build_anchor_chains(positions, bound_words),
                ),
                fallback_chains,
            )

        function_word_positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(word.isin(function_words), pos))
        )
        return _default_if_empty(
            bind_once(function_word_positions, build_all_chains),
            F.transform(words, lambda _, pos: hash_fallback_chain(pos)),
        )


def fingerprint(signatures: Column | str) -> Column:
    """Format a signature set as a string, with 16 hex digits per signature."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")), ""
    )


def length_partition(length: Column, threshold: float) -> Column:
    """Return the partition for a set length. Widths grow by a factor of ``1 / threshold``, with a rounding margin."""
    return F.floor(F.log(length) / -math.log(threshold * 0.999))


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their lengths alone rule out reaching the threshold."""
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    within_one_partition = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        <= 1
    )
    similarity = bind_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return F.when(
        within_one_partition & (min_size / max_size >= threshold), similarity
    ).otherwise(0.0)


def _default_if_empty(values: Column, fallback: Column) -> Column:
    return bind_once(
        values, lambda array: F.when(F.size(array) > 0, array).otherwise(fallback)
    )


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index by length partition, over enough of each set's rarest signatures that a match shares one."""
    postings = signature_sets.select(
        "id", F.size("spots").alias("length"), F.explode("spots").alias("spot")
    )
    shared_postings = lookup(
        postings,
        materialize(postings.groupBy("spot").count().where("count > 1")),
        "spot",
        "inner",
    )
    by_frequency = shared_postings.groupBy("id", "length").agg(
        F.sort_array(F.collect_list(F.struct("count", "spot"))).alias("all")
    )
    max_misses = F.size("all") - F.ceil(F.col("length") * threshold - 1e-9).cast("int")
    prefixes = by_frequency.where(max_misses >= 0).select(
        "id", "length", F.explode(F.slice("all.spot", 1, max_misses + 1))
    )
    partition = length_partition(F.col("length"), threshold)
    return prefixes.select(
        "id",
        F.explode(
            F.array(*[F.xxhash64("col", partition + offset) for offset in (0, 1)])
        ).alias("key"),
    )


def _compare_partition_pairs(candidates: DataFrame, threshold: float) -> DataFrame:
    """Compare the sets of each pair of home partitions that share an index key, within a single row per pair.

    Both endpoints of a link use the left endpoint's lowest matching id as their root, so that the links of a large
    cluster aggregate to few rows.
    """
    partition_keys = materialize(
        candidates.select("home", F.explode("buckets.key").alias("key")).distinct()
    )
    collisions = (
        partition_keys.toDF("low", "key")
        .join(partition_keys.toDF("high", "key"), "key")
        .where("low <= high")
    )
    partitions = materialize(
        candidates.groupBy("home").agg(
            F.sort_array(F.collect_list(F.struct("id", "copies", "spots")))
        )
    )
    partition_pairs = collisions.select("low", "high").distinct()
    partition_pairs = partition_pairs.join(partitions.toDF("low", "lefts"), "low").join(
        partitions.toDF("high", "rights"), "high"
    )

    def find_links(left: Column) -> Column:
        def is_match(right: Column) -> Column:
            is_canonical_pair = (F.col("low") < F.col("high")) | (
                left["id"] < right["id"]
            )
            return is_canonical_pair & (
                pruned_jaccard(left["spots"], right["spots"], threshold) >= threshold
            )

        def expand_endpoints(matches: Column) -> Column:
            def build_endpoint(node: Column, neighbor: Column) -> Column:
                return F.struct(
                    node["id"].alias("id"),
                    neighbor["copies"].alias("links"),
                    matches[0]["id"].alias("root"),
                )

            return F.flatten(
                F.transform(
                    matches,
                    lambda right: F.array(
                        build_endpoint(left, right), build_endpoint(right, left)
                    ),
                )
            )

        return bind_once(F.filter("rights", is_match), expand_endpoints)

    return partition_pairs.repartition("low", "high").select(
        F.inline(F.flatten(F.transform("lefts", find_links)))
    )
