"""Tests for sequence packing that compare unpacked sequences with the tokenizer's token IDs."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import SequencePacker, Piece, assemble_sequences
from tallyhouse.llm.tokens import TokenEncoder, resolve_tokenizer_path
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset

FRAGMENTS = [
    *" \n\t\x1c\xa0\0eJÉİßǅ,😀\N{COMBINING CARON}",
    "It's",
    "ΟΔΟΣ",
    "Word ",
    "12",
    "... ",
    "<|endoftext|>",
]
hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)


@pytest.fixture(
    scope="module", params=[queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def encoders(request):
    return TokenEncoder(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def group_rows(rows, key_col, offset_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        assert row[offset_col] == sum(
            previous.length for previous in groups[row[key_col]]
        )
        groups[row[key_col]].append(row)
    return groups


@hypothesis_settings
@given(
    text=st.lists(
        st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=3)), max_size=25
    ).map("".join)
)
def test_word_cache_does_not_change_token_ids(encoders, text):
    encoder, tokenizer = encoders
    assert encoder.encode(text) == as_bytes(encode_token_ids(tokenizer, text))


@hypothesis_settings
@given(
    lengths=st.lists(st.integers(1, 32), max_size=60),
    tiers=st.sampled_from([(32,), (8, 16, 32), (3, 32)]),
)
def test_packs_each_token_once_and_at_most_one_window_needs_padding(lengths, tiers):
    windows = [
        (tier, window)
        for tier, tier_windows in SequencePacker(tiers).fill_windows(lengths).items()
        for window in tier_windows
    ]
    packed = [
        (item, start + n)
        for _, window in windows
        for length, item, start in window
        for n in range(length)
    ]
    assert sorted(packed) == [
        (item, n) for item, length in enumerate(lengths) for n in range(length)
    ]
    padding = [tier - sum(piece.length for piece in window) for tier, window in windows]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1


def test_fills_long_windows_from_shorter_tiers_without_unnecessary_splits():
    assert SequencePacker((4, 8, 16)).fill_windows([11, 5, 7, 1, 2, 2, 16]) == {
        16: [[Piece(16, 6)], [Piece(11, 0), Piece(5, 1)]],
        8: [[Piece(7, 2), Piece(1, 3)]],
        4: [[Piece(2, 5), Piece(2, 4)]],
    }


def test_packs_sample_corpus_losslessly_with_low_padding_and_balanced_steps(
    spark, medium_shop, tokenizer_path
):
    pieces = queries.packed_sequences(spark, medium_shop).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for doc_id, text in (
        queries.read_documents(spark, medium_shop).select("doc_id", "text").collect()
    ):
        ids, doc_pieces = [*encode_token_ids(tokenizer, text), 1], pieces_by_doc.pop(
            doc_id
        )
        assert (
            {piece.doc_tokens for piece in doc_pieces}
            == {len(ids)}
            == {sum(piece.length for piece in doc_pieces)}
        )
        assert all(
            piece.ids_crc32 == zlib.crc32(as_bytes(ids[piece.start :][: piece.length]))
            for piece in doc_pieces
        )
    assert not pieces_by_doc

    sequences = group_rows(pieces, "sequence_id", "offset").values()
    assert (
        sum(
            sum(piece.length for piece in sequence) != sequence[0].tier
            for sequence in sequences
        )
        <= 1
    )
    assert {piece.tier for piece in pieces} == {512, 1024, 2048}
    step_costs = defaultdict(Counter)
    for piece in pieces:
        step_costs[piece.step_id, piece.tier][piece["rank"]] += piece.length**2
    assert len(step_costs) == len({piece.step_id for piece in pieces})
    assert sum(costs.total() for costs in step_costs.values()) > 0.9 * sum(
        max(costs.values()) * len(costs) for costs in step_costs.values()
    )


def test_packs_edge_case_rows_identically_regardless_of_partitioning(
    spark, tokenizer_path
):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (5, generate_text(0, 60_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    packer = SequencePacker((64, 256), pool_bytes=50_000)
    pieces = packer.pack(docs, tokenizer_path, end_id=1).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    packed = [
        (row.doc_id, *token)
        for row in pieces
        for token in enumerate(np.frombuffer(row.ids, "<u4"), row.start)
    ]
    expected = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*encode_token_ids(tokenizer, text), 1])
    ]
    assert to_multiset(packed) == to_multiset(expected)
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 5}) > 4
    assert to_multiset(
        packer.pack(docs.repartition(3), tokenizer_path, end_id=1)
    ) == to_multiset(pieces)
    assert packer.pack(documents(spark, []), tokenizer_path, end_id=1).collect() == []


def test_assembled_sequences_are_padded_to_tier_length(spark, tokenizer_path):
    a, b, c = encode_token_ids(Tokenizer.from_file(tokenizer_path), "a b c")
    pieces = SequencePacker((8,)).pack(
        documents(spark, ["a b", "c"]), tokenizer_path, end_id=1
    )
    (sequence,) = assemble_sequences(pieces, pad_id=7).collect()
    assert (sequence.ids, sequence.offsets) == (
        as_bytes([a, b, 1, c, 1, 7, 7, 7]),
        [0, 3],
    )
