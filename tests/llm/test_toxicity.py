"""Tests for toxicity scoring. All toxic terms, obfuscations and labels are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.folding import normalize_words
from tallyhouse.llm.toxicity import (
    Lexicon,
    TermMatcher,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df

LEXICON = Lexicon(
    {"idiot": 5.0, "trash": 3.0, "loser*": 4.0, "shut up": 2.0, "ass": 1.0}
)
LABEL_SCHEMA = "doc_id long, toxic int"


def count_matched_terms(text):
    terms = list(LEXICON.weights)
    return {
        terms[term_index]: count
        for term_index, count in TermMatcher(terms, LEXICON.exceptions).match(text)[1]
    }


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ＩＤＩＯＴ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200biot",
        "ïdíöt",
        "@idiot",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_words(f"You {disguise}, 455 times.") == ["you", "idiot", "times"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("idiot idiot, tr@$h", {"idiot": 2, "trash": 1}),
        ("idiotic class assets", {}),
        ("1osers, SHUT\n  up", {"loser*": 1, "shut up": 1}),
        ("An idiot-proof trash can, and trash bags.", {}),
        ("trash trash can trash cannot", {"trash": 2}),
    ],
)
def test_terms_match_whole_words_and_skip_exceptions(text, expected):
    assert count_matched_terms(text) == expected


def test_scores_are_length_normalized_and_edge_cases_are_scored_per_row(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "idiot trash")] * 2,
        (None, f"{generate_text(0, 98)} idiot trash"),
    ]
    rows += [(5, generate_text(1, 200_000) + " idiot" * 4_000)]
    logits = [-4, -4, *[-4 + 800 / 102] * 2, 0, -4 + 2_000_000 / 204_100]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored_rows = score_toxicity(docs_df, LEXICON).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in logits]
    )
    assert [row.predicted for row in scored_rows] == [0, 0, 1, 1, 1, 1]
    assert to_multiset(drop_toxic(docs_df, LEXICON)) == to_multiset(
        docs_df.where("doc_id < 3")
    )


def test_fitted_lexicon_detects_obfuscated_terms_in_unseen_texts(spark):
    texts = [
        generate_text(seed, 60, vocabulary=300) + " snarf blorp snarf" * (seed % 8 == 0)
        for seed in range(200)
    ]
    labels = [
        *((seed, int(seed % 8 == 0)) for seed in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    train_df = with_conflicting_columns(
        documents(spark, [*texts, (3, None), (8, texts[8])])
    )
    lexicon = fit_lexicon(
        train_df, create_df(spark, labels, LABEL_SCHEMA), max_examples=150
    )
    unseen_df = documents(
        spark,
        [
            generate_text(900, 60, vocabulary=300) + suffix
            for suffix in ("", " 5N4RF, bl0rp snаrf")
        ],
    )
    assert [row.predicted for row in score_toxicity(unseen_df, lexicon).collect()] == [
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (["a b", "b c"], []), (["a b", "b c"], [(0, 1), (1, 1)])],
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, texts, labels):
    lexicon = fit_lexicon(
        documents(spark, texts), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert [
        row.predicted
        for row in score_toxicity(documents(spark, texts), lexicon).collect()
    ] == [0] * len(texts)


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, large_shop
):
    scored_df = queries.toxicity_scores(spark, large_shop).where("held_out")
    confusion_matrix = to_multiset(
        scored_df.join(
            queries.read_table(spark, large_shop, "labels"), "doc_id"
        ).select("toxic", "predicted")
    )
    # About 1 in 15 texts labelled toxic is junk with no abusive terms left, which limits recall.
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_shop, tmp_path):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = queries.read_table(spark, small_shop, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_documents(spark, small_shop).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        queries.toxicity_scores(spark, small_shop)
    )
