"""Tests for template-based boilerplate line removal. The names, addresses and log lines are synthetic."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.line_templates import TemplateTree
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset

NAMES = "Ana Bo Cy Dee Eli Fay".split()


def reference_cleaned_texts(texts):
    """Return each text with its recurring lines removed, using a pure Python reference implementation."""
    token_keys = {}
    for text in set(texts):
        for line_no, tokens in enumerate(map(str.split, text.split("\n"))):
            masked = [
                "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
            ]
            leaf = (len(tokens), *masked[:2])
            has_word = any(character.isalpha() for character in "".join(masked))
            token_keys[text, line_no] = [
                (leaf, *entry) for entry in enumerate(masked if has_word else tokens)
            ]
    counts = Counter(key for keys in token_keys.values() for key in keys)
    templates = {}
    texts_by_template = defaultdict(set)
    for (text, line_no), keys in token_keys.items():
        sorted_counts = sorted((counts[key] for key in keys), reverse=True)
        if (
            keys
            and (support := sorted_counts[math.ceil(len(keys) * Fraction(7, 10)) - 1])
            >= 5
        ):
            templates[text, line_no] = tuple(
                key[2] if 2 * counts[key] > support else "<*>" for key in keys
            )
            texts_by_template[templates[text, line_no]].add(text)
    return [
        "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if len(texts_by_template[templates.get((text, i))]) < 5
        )
        for text in texts
    ]


def make_templated_posts():
    return [
        f"Posted by {name} on 2024-0{n + 1}-01 in the {generate_text(n, 1)} forum\n{generate_text(n, 30)}\n\nPage {n} of 9\n{n} {n} {n}"
        for n, name in enumerate(NAMES)
    ]


def test_numbers_and_variable_tokens_become_wildcards(spark):
    assert to_multiset(
        TemplateTree().templates(documents(spark, make_templated_posts()))
    ) == to_multiset(
        [("Posted by <*> on <*> in the <*> forum", 6), ("Page <*> of <*>", 6)]
    )


def test_drops_recurring_lines_with_and_without_keep_first(spark):
    docs = documents(spark, make_templated_posts())
    cleaned_rows = [(n, f"{generate_text(n, 30)}\n\n{n} {n} {n}", 2) for n in range(6)]
    assert to_multiset(TemplateTree().drop_recurring_lines(docs)) == to_multiset(
        cleaned_rows
    )
    unchanged_row = (0, make_templated_posts()[0], 0)
    assert to_multiset(
        TemplateTree().drop_recurring_lines(docs, keep_first=True)
    ) == to_multiset([unchanged_row, *cleaned_rows[1:]])


def test_preserves_duplicate_documents_in_document_repeats_and_shared_prefixes(spark):
    texts = [
        *["one text, many copies"] * 9,
        "a chorus\n" * 9,
        *(f"It was {generate_text(seed, 6)}" for seed in range(9)),
    ]
    texts += [f"in only four texts\n{name}" for name in NAMES[:4]]
    result = TemplateTree().drop_recurring_lines(documents(spark, texts), count_as=None)
    assert to_multiset(result) == to_multiset(enumerate(texts))


def test_preserves_edge_case_rows_and_all_columns(spark, as_if_huge):
    long_text = (
        "\n".join(generate_text(seed, 9) for seed in range(9000))
        + "\n"
        + generate_text(0, 50_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "Share this"),
        (3, "Share this"),
        (3, "Share  this\nb"),
        (None, "c\nShare this\r"),
    ]
    rows += [
        (5, f"{long_text}\nShare this"),
        *[(doc_id, "Share this\nd") for doc_id in range(6, 60)],
    ]
    cleaned_texts = [None, "", "", "", "b", "c", long_text, *["d"] * 54]

    def add_columns(docs):
        return with_conflicting_columns(
            docs.withColumn("n_chars", F.length("text").cast("long"))
        )

    result = TemplateTree().drop_recurring_lines(
        add_columns(documents(spark, rows)), count_as=None
    )
    expected = add_columns(
        documents(
            spark, [(doc_id, text) for (doc_id, _), text in zip(rows, cleaned_texts)]
        )
    )
    assert result.dtypes == expected.dtypes and to_multiset(result) == to_multiset(
        expected
    )


def test_distinguishes_texts_with_xxhash64_collision(spark):
    colliding_texts = ["Share this\nand read more", "Keep this\nhqszknFcNDmqFy"]
    assert (
        documents(spark, colliding_texts).select(F.xxhash64("text")).distinct().count()
        == 1
    )
    docs = documents(
        spark, [*colliding_texts, *(f"Share this\n{name}" for name in NAMES)]
    )
    result = TemplateTree().drop_recurring_lines(docs, count_as=None)
    assert to_multiset(result) == to_multiset(
        enumerate(["and read more", colliding_texts[1], *NAMES])
    )


def test_sample_corpus_matches_reference(spark, medium_shop):
    ids, texts = zip(
        *queries.read_documents(spark, medium_shop).select("doc_id", "text").collect()
    )
    result = queries.documents_without_boilerplate(spark, medium_shop)
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        zip(ids, reference_cleaned_texts(texts))
    )
    assert 0.9 < result.agg(F.sum("n_chars")).first()[0] / sum(map(len, texts)) < 1


def test_empty_input_returns_no_rows(spark):
    assert TemplateTree().drop_recurring_lines(documents(spark, [])).collect() == []
