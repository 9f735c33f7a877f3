"""Training corpus pipeline: toxicity filtering, line deduplication, near-duplicate removal and sequence packing.

Each stage takes the session, the previous stage's output, and the data directory. Its result is materialized in the
cluster's shared storage, so losing an executor recomputes at most part of one stage.

All stages process texts of any length without truncation, and return empty output for empty input. The first three
pass every column through, regardless of name or nulls. A row with a null id is filtered and packed like any other, but
is never treated as a duplicate. Identical rows are kept or dropped together, and each is packed. Ties are broken by
lowest id.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.line_templates import TemplateTree
from tallyhouse.llm.queries import (
    read_documents,
    fit_training_lexicon,
    pack_training_documents,
)
from tallyhouse.llm.runtime import intermediate_steps
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, fit_training_lexicon(docs, sf_dir))


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each recurring line template only in its first document. No rows are dropped; null texts stay null."""
    return TemplateTree().drop_recurring_lines(docs, keep_first=True, count_as=None)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact or near duplicates. Texts without words form one cluster."""
    return JaccardJoin().deduplicate(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence segments with their token ids. A null or empty text yields only the end token."""
    return pack_training_documents(docs)


PIPELINE_STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    with intermediate_steps(spark) as steps:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return steps.keep(final_stage(spark, docs, sf_dir))
