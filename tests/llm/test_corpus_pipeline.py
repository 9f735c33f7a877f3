"""End-to-end pipeline tests on a corpus that exercises every stage. The toxic terms and labels are synthetic."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import replace_words, generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "\nSubscribe to our newsletter"


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts
    ]
    with_conflicting_columns(create_df(spark, rows, CORPUS_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = [
        (
            n,
            generate_text(n, 80, vocabulary=300)
            + " snarf blorp" * 2 * (n % 6 == 0)
            + FOOTER,
        )
        for n in range(90)
    ]
    original = generate_text(7, 80, vocabulary=300)
    texts += [
        (100, original + FOOTER),
        (101, replace_words(original, 0, 1)),
        (102, None),
        (103, ""),
        (None, "no id"),
    ]
    texts += [(104, generate_text(104, 70_000))] * 2
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        texts,
        [(n, int(n % 6 == 0)) for n in range(90)],
    )


def test_each_stage_transforms_corpus_and_receives_same_schema(spark, corpus, tmp_path):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, corpus).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs[name] = docs.collect()

    non_toxic_ids = [
        *(n for n in range(90) if n % 6),
        100,
        101,
        102,
        103,
        104,
        104,
        None,
    ]
    ids = {
        name: to_multiset((row.doc_id,) for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert ids["toxicity"] == ids["line_dedup"] == to_multiset(zip(non_toxic_ids))
    assert [
        row.doc_id for row in stage_outputs["line_dedup"] if FOOTER in (row.text or "")
    ] == [1]
    assert ids["near_duplicates"] == to_multiset(
        (doc_id,) for doc_id in non_toxic_ids if doc_id not in (100, 101, 103)
    )
    assert set(ids["packing"]) == set(ids["near_duplicates"])

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("*/stage-*"))
    assert to_multiset(corpus_pipeline.run(spark, corpus)) == to_multiset(
        stage_outputs["packing"]
    )
    assert len(set(checkpoint_dir.glob("*/stage-*")) - dirs_before) == 1


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
