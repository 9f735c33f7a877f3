"""SentencePiece encoding and decoding, with a streaming Viterbi search for segmentation.

The search reads one character at a time and tracks the best path to each boundary where a partially matched piece
could start. The number of such boundaries is limited by the maximum piece length. Once all those paths converge on one
boundary, later input cannot change the pieces before it, so they are emitted and dropped from the buffer.

In a unigram model, the best path has the highest total score. In a BPE model, scores are merge ranks and their sum is
meaningless. Instead, the correct path is the only one in which every adjacent pair of pieces is unchanged when
re-encoded by merge rank in isolation. In both cases the ids match those the model was trained with.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.memo import MemoCache, BoundedWordCache
from tallyhouse.llm.runtime import map_values

SPACE = "▁"

_UNKNOWN_PENALTY = 10
_RUN_CACHE_SIZE = 400_000
_STEP_CACHE_SIZE = 1_000_000
_ID_DTYPE = np.dtype("<i4")


def encode(text: Column | str, model_path: str) -> Column:
    """Encode text with a unigram or BPE model readable by the executors. Null or empty text produces no ids."""
    return map_values(
        lambda texts: load_model(model_path).encode(texts),
        null_to_empty(text),
        "array<int>",
    )


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode ids to text. Control ids are skipped, null and unknown ids become ``⁇``, and a null list is empty."""
    return map_values(
        lambda id_lists: load_model(model_path).decode(id_lists), ids, "string"
    )


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, token count ``n_ids``, and whether the round trip is ``lossless``.

    Null text is treated as empty. The round trip is lossy if the model's normalization changes the text, or if the
    text contains the whitespace marker. Rows with null or duplicate ids are encoded normally, and extra columns are
    ignored.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        model = load_model(model_path)
        ids = model.encode(texts)
        lossless = pc.equal(pa.array(model.decode(ids), texts.type), texts)
        return pa.StructArray.from_arrays(
            [ids, pc.list_value_length(ids), lossless], ["ids", "n_ids", "lossless"]
        )

    result = map_values(
        encode_and_verify,
        null_to_empty("text"),
        "struct<ids: array<int>, n_ids: int, lossless: boolean>",
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


class SentencePieceModel:
    """A vocabulary and its segmentation search. ``sentencepiece`` is only used to load the model and normalize text."""

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._ids = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        }
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:length] for piece in self._ids for length in range(1, len(piece) + 1)
        }
        self._byte_ids = {
            int(model.id_to_piece(i)[1:-1], 16): i
            for i in range(len(model))
            if model.is_byte(i)
        }
        self.longest = max(map(len, self._ids))

        self._by_merges = not _is_unigram(model)
        self._runs = _build_pretokenizer_pattern(self._ids)
        self._run_ids = BoundedWordCache(
            lambda pretoken: b"".join(
                map(self._piece_ids.__getitem__, self.segment(pretoken))
            )
        )
        self._forget_steps()

        surfaces = {
            i: piece.replace(SPACE, " ").encode() for piece, i in self._ids.items()
        }
        surfaces |= {i: bytes([byte]) for byte, i in self._byte_ids.items()} | {
            model.unk_id(): " ⁇ ".encode()
        }
        self._surfaces = pa.array([surfaces.get(i, b"") for i in range(len(model))])
        self._added_prefix = b" " if model.normalize("a").startswith(SPACE) else b""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        self._run_ids.trim(_RUN_CACHE_SIZE)
        if self._remembered_steps > _STEP_CACHE_SIZE:
            self._forget_steps()
        pretokenized = (
            self._runs.findall(self._model.normalize(text))
            for text in texts.to_pylist()
        )
        id_lists = [
            np.frombuffer(
                b"".join(map(self._run_ids.__getitem__, pretokens)), _ID_DTYPE
            )
            for pretokens in pretokenized
        ]
        if not self._byte_ids:
            id_lists = [
                ids[(ids != self._model.unk_id()) | (np.diff(ids, prepend=-1) != 0)]
                for ids in id_lists
            ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, id_lists)]), np.concatenate(id_lists)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
            )
        )
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
        return [
            text.removeprefix(self._added_prefix).decode(errors="replace")
            for text in texts.to_pylist()
        ]

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of normalized text soon after they are final. Each unknown character is its own piece."""
        # For each boundary since the last flush, track the last piece and total score of the best path to it.
        last_pieces, path_scores = [""], [0.0]
        transitions = self._states[""][0]
        is_bpe = self._by_merges
        flush_threshold = self.longest
        for character in characters:
            transitions, candidates, prefix_length = transitions[character]
            if is_bpe:
                for piece, start, may_follow in candidates:
                    # Exactly one candidate is valid, so the shortest needs no check.
                    if start == -1 or may_follow[last_pieces[start]]:
                        break
            else:
                best_score, _, piece = max(
                    (path_scores[start] + score, -start, piece)
                    for piece, start, score in candidates
                )
                path_scores.append(best_score)
            last_pieces.append(piece)
            if len(last_pieces) > flush_threshold:
                convergence_point = _find_convergence_point(last_pieces, prefix_length)
                yield from _backtrack_path(last_pieces, convergence_point)
                del last_pieces[:convergence_point], path_scores[:convergence_point]
                flush_threshold = max(self.longest, len(last_pieces) * 5 // 4)
        yield from _backtrack_path(last_pieces, len(last_pieces) - 1)

    def _forget_steps(self) -> None:
        self._remembered_steps = 0
        self._states = MemoCache(self._state)
        self._piece_ids = MemoCache(self._ids_of_piece)
        self._may_follow = MemoCache(
            lambda piece: MemoCache(partial(self._stays_apart, piece))
        )

    def _state(self, prefix: str) -> tuple[MemoCache, list[tuple], int]:
        """Build the search state for ``prefix``, the longest suffix of the input that is a prefix of some piece.

        Returns the transitions by next character, the candidate pieces ending here (longest first), and the maximum
        lookback in characters. Each candidate has a start offset relative to the end, and either a score (unigram) or
        a lookup of the pieces it may follow (BPE).
        """
        pieces = [
            prefix[pos:]
            for pos in range(len(prefix))
            if prefix[pos:] in self._ids or pos == len(prefix) - 1
        ]
        if self._by_merges:
            candidates = [
                (piece, -len(piece), self._may_follow[piece]) for piece in pieces
            ]
        else:
            candidates = [
                (piece, -len(piece), self._scores.get(piece, self._unknown_score))
                for piece in pieces
            ]
        return MemoCache(partial(self._advance, prefix)), candidates, len(prefix)

    def _advance(
        self, prefix: str, character: str
    ) -> tuple[MemoCache, list[tuple], int]:
        self._remembered_steps += 1
        prefix += character
        while len(prefix) > 1 and prefix not in self._prefixes:
            prefix = prefix[1:]
        return self._states[prefix]

    def _stays_apart(self, piece: str, previous_piece: str) -> bool:
        self._remembered_steps += 1
        return self._merge_by_rank(previous_piece + piece)[-1] == piece

    def _merge_by_rank(self, text: str) -> list[str]:
        symbols, get_score = list(text), self._scores.get
        ranks = [
            get_score(left + right, -math.inf) for left, right in zip(text, text[1:])
        ]
        while ranks and (best_rank := max(ranks)) > -math.inf:
            pos = ranks.index(best_rank)
            symbols[pos] += symbols.pop(pos + 1)
            del ranks[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(ranks))):
                ranks[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols

    def _ids_of_piece(self, piece: str) -> bytes:
        byte_fallback_ids = (
            self._byte_ids.get(byte, self._model.unk_id()) for byte in piece.encode()
        )
        return np.fromiter(
            [self._ids[piece]] if piece in self._ids else byte_fallback_ids, _ID_DTYPE
        ).tobytes()


@lru_cache(maxsize=1)
def load_model(path: str) -> SentencePieceModel:
    """Load the model, sharing it and its caches across all tasks of a Python worker."""
    return SentencePieceModel(path)


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


def _build_pretokenizer_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex that splits text where no piece can span, so paths converge and ids can be cached per pretoken.

    Splits occur before a word's leading spaces, and around runs of characters that share a piece with the period,
    directly or transitively.
    """
    char_sets = [set(piece.lstrip(SPACE)) for piece in pieces]
    if any(SPACE in chars for chars in char_sets):
        return re.compile(".+", re.DOTALL)
    punctuation, expanded = set(), {"."}
    while expanded != punctuation:
        punctuation, expanded = expanded, expanded.union(
            *(chars for chars in char_sets if not chars.isdisjoint(expanded))
        )
    punctuation = re.escape("".join(sorted(punctuation)))
    return re.compile(
        f"{SPACE}+(?:[^{SPACE}{punctuation}]+|[{punctuation}]+)?|[^{SPACE}{punctuation}]+|[{punctuation}]+"
    )


def _find_convergence_point(last_pieces: list[str], prefix_length: int) -> int:
    """Return the last boundary shared by the best paths to all boundaries where a partial match could start."""
    boundary = len(last_pieces) - 1
    active_boundaries = set(range(boundary - prefix_length, boundary + 1))
    while len(active_boundaries) > 1:
        if boundary in active_boundaries:
            active_boundaries.remove(boundary)
            active_boundaries.add(boundary - len(last_pieces[boundary]))
        boundary -= 1
    return active_boundaries.pop()


def _backtrack_path(last_pieces: list[str], boundary: int) -> Iterator[str]:
    pieces = []
    while boundary:
        pieces.append(piece := last_pieces[boundary])
        boundary -= len(piece)
    return reversed(pieces)
