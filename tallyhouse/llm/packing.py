"""Multi-length training sequence packing, based on hierarchical balance packing (Yao et al., 2025).

Each document is assigned to the smallest context size (tier) that fits it. Tiers are packed longest first, and unused
space in a tier's windows is filled from shorter tiers. Sequences of the same tier and similar attention cost are then
grouped into training steps to balance load across devices.

Documents are first hash-partitioned into pools of a few megabytes, which are packed independently. This bounds task
memory, mixes the sources, and makes the output independent of the input partitioning.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.runtime import split_batch, prepare_workers
from tallyhouse.llm.tokens import ID_BYTES, serialize_ids, load_encoder

_ROW_OVERHEAD_BYTES = 64
_POOL_BITS = 32
_LENGTH_KEY = attrgetter("length")

_CHUNK_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_PLACEMENT_COLUMNS = ("length", "sequence_id", "offset", "tier", "step_id", "rank")
_PIECE_SCHEMA = ", ".join(
    [_CHUNK_SCHEMA, *(f"{name} long" for name in _PLACEMENT_COLUMNS)]
)


class Piece(NamedTuple):
    """A span of ``length`` tokens from the item at index ``item``, starting at offset ``skipped``."""

    length: int
    item: int
    skipped: int = 0


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into the ascending context sizes ``tiers`` for training on ``ranks`` devices.

    Each device's token budget per step is the largest context size. A pool holds about ``pool_bytes`` of text, and
    only its last sequence may need padding.
    """

    tiers: Sequence[int] = (512, 1024, 2048)
    ranks: int = 8
    pool_bytes: int = 4 << 20

    def __post_init__(self):
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or min(self.tiers[0], self.ranks) < 1
        ):
            raise ValueError(
                "tiers must be positive and ascend, and there must be a rank"
            )

    def pack(self, docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
        """Tokenize each document, append ``end_id``, and return one row per packed piece.

        Each token belongs to exactly one piece. A piece has a ``doc_id``, a ``start`` offset within the document's
        ``doc_tokens`` tokens, a ``length`` and ``ids`` (little-endian unsigned 32-bit integers). It is placed at
        ``offset`` in ``sequence_id``, a window of size ``tier`` that device ``rank`` trains on in ``step_id``.

        A null or empty text produces only the end id. Rows with null or duplicate ids are packed normally, and extra
        columns are ignored.
        """
        prepare_workers(docs.sparkSession)
        texts = docs.select(
            F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
        )
        total_bytes = (
            texts.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0]
            or 1
        )
        chunks = texts.mapInArrow(
            partial(self._cut, tokenizer_path, end_id), _CHUNK_SCHEMA
        )
        num_pools = math.ceil(total_bytes / self.pool_bytes)
        pooled_chunks = chunks.withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "start", "ids"), num_pools).cast("int")
        )
        # Assign pools round-robin to avoid skew. Hash partitioning would give some tasks several times the average load.
        num_partitions = min(
            num_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        by_pool = pooled_chunks.repartitionById(num_partitions, "pool").groupBy("pool")
        return by_pool.applyInArrow(
            lambda pool_chunks: self._pack_pool(pool_chunks), _PIECE_SCHEMA
        )

    def fill_windows(self, lengths: Sequence[int]) -> dict[int, list[list[Piece]]]:
        """Pack items into windows by tier. Items must fit the largest tier and are split only when none fits a gap."""
        windows_by_tier = {tier: [] for tier in self.tiers}
        pending = sorted(Piece(length, item) for item, length in enumerate(lengths))
        while pending:
            tier_index = bisect_left(self.tiers, pending[-1].length)
            split_index = (
                bisect_right(pending, self.tiers[tier_index - 1], key=_LENGTH_KEY)
                if tier_index
                else 0
            )
            tier, pending, tier_pieces = (
                self.tiers[tier_index],
                pending[:split_index],
                pending[split_index:],
            )
            windows = deque()
            while tier_pieces:
                windows.append(_pop_longest_fitting(tier_pieces, tier))
            while windows:
                window = windows.popleft()
                while (gap := tier - sum(map(_LENGTH_KEY, window))) and (
                    pending or windows
                ):
                    # Once the shorter tiers are exhausted, unpack this tier's last window to fill the others.
                    pending = pending or sorted(windows.pop())
                    window += _pop_longest_fitting(pending, gap) or [
                        _split_shortest(pending, gap)
                    ]
                windows_by_tier[tier].append(window)
        return windows_by_tier

    def balance_steps(
        self, windows_by_tier: dict[int, list[list[Piece]]]
    ) -> Iterator[tuple[list[Piece], int, int, int]]:
        """Yield ``(window, tier, step, rank)``, assigning ranks in snake order by descending attention cost."""
        step = 0
        for tier, windows in windows_by_tier.items():
            by_cost = sorted(
                windows, key=lambda window: -sum(piece.length**2 for piece in window)
            )
            windows_per_step = self.ranks * (self.tiers[-1] // tier)
            for start in range(0, len(by_cost), windows_per_step):
                for index, window in enumerate(
                    by_cost[start : start + windows_per_step]
                ):
                    round_index, rank = divmod(index, self.ranks)
                    yield window, tier, step, (
                        self.ranks - 1 - rank if round_index % 2 else rank
                    )
                step += 1

    def _cut(
        self, tokenizer_path: str, end_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Tokenize the texts and split them into chunks that fit the largest tier."""
        encoder = load_encoder(tokenizer_path)
        end_bytes = serialize_ids([end_id])
        max_length = self.tiers[-1]
        for sub_batch in (
            sub_batch
            for batch in batches
            if len(batch)
            for sub_batch in split_batch(batch)
        ):
            chunks = [
                (
                    row_index,
                    start,
                    len(ids) // ID_BYTES,
                    ids[start * ID_BYTES : (start + max_length) * ID_BYTES],
                )
                for row_index, ids in enumerate(
                    encoder.encode(text) + end_bytes
                    for text in sub_batch["text"].to_pylist()
                )
                for start in range(0, len(ids) // ID_BYTES, max_length)
            ]
            row_indices, *columns = map(pa.array, zip(*chunks))
            yield pa.record_batch(
                [sub_batch["doc_id"].take(row_indices), *columns],
                ["doc_id", "start", "doc_tokens", "ids"],
            )

    def _pack_pool(self, chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
        )
        ids = chunks["ids"].to_pylist()
        base_id = chunks["pool"][0].as_py() << _POOL_BITS
        windows_by_tier = self.fill_windows([len(chunk) // ID_BYTES for chunk in ids])
        placements, piece_tokens = [], []
        for sequence_index, (window, tier, step, rank) in enumerate(
            self.balance_steps(windows_by_tier)
        ):
            offset = 0
            for length, item, chunk_offset in window:
                placements.append(
                    (
                        item,
                        chunk_offset,
                        length,
                        base_id + sequence_index,
                        offset,
                        tier,
                        base_id + step,
                        rank,
                    )
                )
                piece_tokens.append(
                    ids[item][
                        chunk_offset * ID_BYTES : (chunk_offset + length) * ID_BYTES
                    ]
                )
                offset += length
        items, chunk_offset, *placement_columns = np.array(placements, np.int64).T
        source = chunks.select(["doc_id", "start", "doc_tokens"]).take(items)
        columns = [
            source["doc_id"],
            source["start"].to_numpy() + chunk_offset,
            source["doc_tokens"],
            piece_tokens,
            *placement_columns,
        ]
        return pa.table(columns, [*source.column_names, "ids", *_PLACEMENT_COLUMNS])


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to its tier and the ``offsets`` where attention must reset."""
    group_columns = ["step_id", "rank", "sequence_id", "tier"]
    sequences = pieces.groupBy(*group_columns).agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.unhex(
        F.repeat(F.lit(serialize_ids([pad_id]).hex()), F.col("tier").cast("int"))
    )
    padded_ids = F.substring(
        F.concat(ids, padding), 1, (F.col("tier") * ID_BYTES).cast("int")
    )
    return sequences.select(
        *group_columns, padded_ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _pop_longest_fitting(sorted_pieces: list[Piece], capacity: int) -> list[Piece]:
    """Greedily pop the longest piece that fits the remaining capacity, until none fits."""
    selected = []
    while num_fitting := bisect_right(sorted_pieces, capacity, key=_LENGTH_KEY):
        selected.append(sorted_pieces.pop(num_fitting - 1))
        capacity -= selected[-1].length
    return selected


def _split_shortest(sorted_pieces: list[Piece], length: int) -> Piece:
    shortest = sorted_pieces.pop(0)
    insort(
        sorted_pieces,
        Piece(shortest.length - length, shortest.item, shortest.skipped + length),
    )
    return shortest._replace(length=length)
