"""Predefined queries over a directory of ``documents``, ``labels``, ``embeddings`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.cap_filters import find_near_duplicate_vectors
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_templates import TemplateTree
from tallyhouse.llm.packing import SequencePacker
from tallyhouse.llm.pieces import encode_documents
from tallyhouse.llm.spot_signatures import SpotSigs
from tallyhouse.llm.tokens import resolve_tokenizer_path
from tallyhouse.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from tallyhouse.llm.warc import extract_pages, read_archives, write_archives
from tallyhouse.sizing import is_small
from tallyhouse.sources.scratch import new_scratch_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1

_NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a file too small for Spark to split because text processing is expensive."""
    docs = read_table(spark, data_dir, "documents")
    return (
        docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
        if is_small(docs)
        else docs
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% split held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0


def fit_training_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Fit a lexicon on ``docs`` using the labels in ``data_dir``, excluding the held-out split."""
    return fit_lexicon(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack the documents' token ids into windows of 512, 1024 and 2048 tokens, with a checksum for each piece."""
    pieces = SequencePacker().pack(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE), EOD_TOKEN_ID
    )
    placement_columns = ["sequence_id", "offset", "tier", "step_id", "rank"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *placement_columns,
        "ids",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and duplicate cluster, at Jaccard similarity >= 0.8 over five-word shingles."""
    return JaccardJoin().classes(read_documents(spark, data_dir))


def spot_signature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and duplicate cluster, at Jaccard similarity >= 0.8 over spot signatures."""
    return SpotSigs().classes(read_documents(spark, data_dir))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, removing lines whose template occurs in at least five distinct texts."""
    return TemplateTree().drop_recurring_lines(read_documents(spark, data_dir))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses and rights reservations mentioned in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return the extracted pages without payloads."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return extract_pages(read_archives(spark, archive_dir)).drop("payload")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in the training sequences."""
    return pack_training_documents(read_documents(spark, data_dir)).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    scores = score_toxicity(docs, fit_training_lexicon(docs, data_dir))
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_words",
        "n_hits",
    )
