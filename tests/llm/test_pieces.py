"""Tests for streaming SentencePiece segmentation against the ``sentencepiece`` library's encoder."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.pieces import SentencePieceModel, decode, encode, encode_documents
from tallyhouse.llm.tokens import resolve_tokenizer_path
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "the",
    "ing",
    "é",
    "...",
    "-",
    "=",
    "12",
    "梦",
    "😀",
    "\0",
    "<s>",
    "a",
    "Straße",
]
texts = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=4)), max_size=40
).map("".join)
hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def bpe_path():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def bpe(bpe_path):
    return SentencePieceModel(bpe_path), SentencePieceProcessor(model_file=bpe_path)


@pytest.fixture(scope="module")
def unigram(bpe_path, tmp_path_factory):
    """Load the BPE pieces and scores as a unigram model by appending a protobuf field that overrides the model type."""
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(Path(bpe_path).read_bytes() + b"\x12\x02\x18\x01")
    return SentencePieceModel(str(path)), SentencePieceProcessor(model_file=str(path))


@hypothesis_settings
@given(text=texts)
def test_bpe_matches_reference_ids_and_round_trips(bpe, text):
    model, reference = bpe
    ids = model.encode(pa.array([text]))
    assert ids.to_pylist() == [reference.encode(text)]
    assert model.decode(ids) == [text.replace("▁", " ")]


@hypothesis_settings
@given(text=texts)
def test_unigram_segmentation_scores_at_least_as_high_as_reference(unigram, text):
    model, reference = unigram
    ids = model.encode(pa.array([text]))
    assert sum(map(reference.get_score, ids[0].as_py())) >= sum(
        map(reference.get_score, reference.encode(text))
    )
    assert model.decode(ids) == [text.replace("▁", " ")]


def test_bpe_and_unigram_segment_differently(bpe, unigram):
    words = pa.array(["internationalization", "understanding"])
    ids = unigram[0].encode(words).to_pylist()
    assert (
        ids == unigram[1].encode(words.to_pylist()) != bpe[1].encode(words.to_pylist())
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_emits_pieces_incrementally_for_text_without_whitespace(request, kind):
    model, _ = request.getfixturevalue(kind)
    text = generate_text(0, 4000).replace(" ", "")
    consumed = []
    emitted = ""
    for piece in model.segment(
        consumed.append(character) or character for character in text
    ):
        emitted += piece
        assert len(consumed) - len(emitted) < len(text) / 200
    assert emitted == text


def test_encodes_edge_case_rows_independently(spark, bpe_path, bpe):
    long_text = generate_text(1, 150_000) + "x" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, " a  b "),
        (3, " a  b "),
        (None, "c"),
        (5, long_text),
        (6, "a▁b"),
    ]
    result = encode_documents(
        with_conflicting_columns(documents(spark, rows)), bpe_path
    ).collect()
    expected = [(doc_id, bpe[1].encode(text or "")) for doc_id, text in rows]
    assert [tuple(row) for row in result] == [
        (doc_id, ids, len(ids), doc_id != 6) for doc_id, ids in expected
    ]
    assert encode_documents(documents(spark, []), bpe_path).collect() == []


def test_decode_handles_control_unknown_and_null_ids(spark, bpe_path, bpe):
    rows = [([1, *bpe[1].encode("a b"), 2],), ([0],), ([99_999, None],), ([],), (None,)]
    decoded = create_df(spark, rows, "ids array<long>").select(decode("ids", bpe_path))
    assert [text for (text,) in decoded.collect()] == ["a b", "⁇ ", "⁇  ⁇ ", "", ""]


def test_sample_corpus_matches_reference_ids_and_round_trips(
    spark, small_shop, bpe_path, bpe
):
    docs = queries.read_documents(spark, small_shop).select("doc_id", "text")
    expected = {doc_id: bpe[1].encode(text) for doc_id, text in docs.collect()}
    encoded = queries.sentencepiece_ids(spark, small_shop).where("lossless")
    assert dict(encoded.select("doc_id", "ids").collect()) == expected
    assert to_multiset(
        docs.select("doc_id", decode(encode("text", bpe_path), bpe_path))
    ) == to_multiset(docs)
