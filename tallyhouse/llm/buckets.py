"""Pairwise comparison of items within buckets, without one row per pair or one task per bucket.

A large bucket is split into blocks, and each pair of blocks forms a tile: a bounded unit of work that any task can run.
A pair that collides in several buckets is assigned to the one with the lowest key, so it is compared exactly once.
Pairs within the same cluster core (see ``crowds``) are skipped, as are tiles with both blocks in a bucket's main core.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import lookup_corpus_results, prepare_workers
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

BLOCK_SIZE = 512

_TILE = ("key", "low", "high")
_KEYS_AT_ONCE = 2048


def find_bucket_collisions(bucket_keys: DataFrame) -> DataFrame:
    """Find items that share a bucket with another item, given distinct rows of ``id`` and bucket ``key``.

    Returns ``id``, its ``buckets`` (key and size, sorted by key) and ``anchor``, the lowest id in any of them. Buckets
    with identical members are deduplicated to the lowest key, since the others add no candidate pairs.
    """
    buckets = bucket_keys.groupBy("key").agg(
        F.count("*").alias("size"),
        F.min("id").alias("anchor"),
        F.bit_xor(F.xxhash64("id")).alias("members"),
    )
    distinct_buckets = (
        buckets.where("size > 1")
        .groupBy("size", "anchor", "members")
        .agg(F.min("key").alias("key"))
    )
    memberships = lookup_corpus_results(
        bucket_keys, materialize(distinct_buckets.drop("members")), "key", "inner"
    )
    return materialize(
        memberships.groupBy("id").agg(
            F.sort_array(F.collect_list(F.struct("key", "size"))).alias("buckets"),
            F.min("anchor").alias("anchor"),
        )
    )


def assign_home_partitions(members: DataFrame, load: Column) -> DataFrame:
    """Add a ``home`` partition key that co-locates likely matches, with a total ``load`` of about one per partition.

    Large payloads are then shuffled once per pair of partitions instead of once per bucket or candidate.
    """
    salt_counts = members.groupBy("anchor").agg(
        F.ceil(F.sum(load.cast("decimal(18,9)"))).cast("long").alias("lanes")
    )
    partition_key = F.xxhash64("anchor", F.pmod(F.xxhash64("id"), "lanes"))
    return (
        lookup(members, salt_counts, "anchor", "inner")
        .withColumn("home", partition_key)
        .drop("anchor", "lanes")
    )


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    block_size: int,
    main_cores: DataFrame | None,
) -> DataFrame:
    """Call ``compare`` with each tile's rows and the left and right row indices of the pairs assigned to it.

    ``members`` and ``main_cores`` come from ``Crowds``. ``members`` also carries any extra columns ``compare`` needs.
    """
    prepare_workers(members.sparkSession)
    passthrough_cols = [name for name in members.columns if name != "buckets"]
    exploded = members.select("*", F.posexplode("buckets").alias("place", "bucket"))
    exploded = exploded.select(
        *passthrough_cols,
        "bucket.*",
        F.slice("buckets.key", 1, "place").alias("earlier_keys"),
    )
    in_core, core_size = F.lit(False), F.lit(0)
    if main_cores is not None:
        exploded = lookup_corpus_results(exploded, main_cores, "key")
        in_core = F.col("core") == F.col("main_core")
        core_size = F.coalesce("settled", F.lit(0))
    non_core_blocks = F.ceil((F.col("size") - core_size) / block_size)
    core_blocks = F.ceil(core_size / block_size)
    id_hash = F.xxhash64("id")
    num_tiles = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    replicated = exploded.where(num_tiles > 0).select(
        *passthrough_cols,
        "key",
        "earlier_keys",
        F.when(in_core, non_core_blocks + F.pmod(id_hash, core_blocks))
        .otherwise(F.pmod(id_hash, non_core_blocks))
        .alias("block"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    # Tiles are small but compute-heavy, so adaptive query execution must not coalesce their partitions by size.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_tile = tiles.repartition(num_partitions, *_TILE).groupBy(*_TILE)
    return by_tile.applyInArrow(lambda tile: compare(tile, *_own_pairs(tile)), schema)


def generate_block_pairs(tile: pa.Table, block: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all pairs across the tile's ``low`` and ``high`` blocks, excluding same-core pairs."""
    left, right, mask = _build_pair_mask(tile, block)
    rows, columns = np.nonzero(mask)
    return left[rows], right[columns]


def _build_pair_mask(
    tile: pa.Table, block: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    block_ids, low, high, core_ids = (
        tile[name].to_numpy() for name in (block, "low", "high", "core")
    )
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    return (
        left,
        right,
        ((left[:, None] < right) | (low[0] != high[0]))
        & (core_ids[left, None] != core_ids[right]),
    )


def _own_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the same pairs as ``generate_block_pairs``, excluding those that share a bucket with a lower key."""
    left, right, mask = _build_pair_mask(tile, "block")
    earlier_keys = tile["earlier_keys"].combine_chunks()
    row_indices = pc.list_parent_indices(earlier_keys).to_numpy()
    keys, key_indices = np.unique(
        earlier_keys.flatten().to_numpy(), return_inverse=True
    )
    for batch_start in range(0, len(keys), _KEYS_AT_ONCE):
        in_batch = (key_indices >= batch_start) & (
            key_indices < batch_start + _KEYS_AT_ONCE
        )
        incidence = np.zeros(
            (len(tile), min(len(keys) - batch_start, _KEYS_AT_ONCE)), np.float32
        )
        incidence[row_indices[in_batch], key_indices[in_batch] - batch_start] = 1
        mask &= incidence[left] @ incidence[right].T == 0
    rows, columns = np.nonzero(mask)
    return left[rows], right[columns]
