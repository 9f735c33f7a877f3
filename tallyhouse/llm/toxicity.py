"""Toxicity scoring with a weighted lexicon, either hand-written or learned from labelled documents.

Text is normalised to plain words, and a single Aho-Corasick pass finds all terms and exception phrases. The weights of
terms outside exception phrases are summed, normalised by text length, and converted to a probability.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import nested_literal, null_to_empty
from tallyhouse.llm.folding import normalize_words
from tallyhouse.llm.runtime import (
    split_batch,
    intermediate_steps,
    map_values,
    prepare_workers,
)
from tallyhouse.sources.scratch import materialize

STEM_WILDCARD = "*"
TOXICITY_THRESHOLD = 0.5

# Harmless English phrases that contain an abusive term.
ALLOWED_PHRASES = (
    "class clown",
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage collect*",
    "idiot proof",
    "keep it simple stupid",
    "kill switch",
    "kill the process",
    "killer whale*",
    "moby dick",
    "pond scum",
    "pussy willow",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

# Added to every word count, so that a single term can't dominate the score of a short text.
_SMOOTHING_WORDS = 100
_STEM_LENGTHS = range(4, 9)
_MIN_LIFT = 4
_WORDS_PER_FLUSH = 200_000
_FIT_ITERATIONS = 400
_LASSO, _RIDGE = 0.02, 0.005

_MATCHES_SCHEMA = "struct<n_words: long, hits: array<struct<term: int, times: long>>>"


@dataclass(frozen=True)
class Lexicon:
    """Toxicity ``weights`` for words and phrases. A term ending in ``*`` is a stem, and matches words by prefix.

    The log-odds that a text is toxic are ``bias`` plus its total term weight per hundred words.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = ALLOWED_PHRASES


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5), ``n_words`` and ``n_hits`` per row.

    The score depends only on the text. Null or empty text is scored on the bias alone. Rows with null or duplicate ids
    are scored like any other, and extra columns are ignored.
    """
    matched = docs.select(
        "doc_id", _match_terms(lexicon.weights, lexicon.exceptions).alias("matches")
    )
    score = _score_matches(F.col("matches"), lexicon)
    return matched.select(
        "doc_id",
        score.alias("score"),
        (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "matches.n_words",
        F.aggregate(
            "matches.hits.times", F.lit(0).cast("long"), lambda acc, count: acc + count
        ).alias("n_hits"),
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(
        _score_matches(_match_terms(lexicon.weights, lexicon.exceptions), lexicon)
        < threshold
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = ALLOWED_PHRASES,
    max_examples: int = 100_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Fit a lexicon to ``labels`` (``doc_id`` and a 0/1 ``toxic`` flag), sampling at most ``max_examples`` by hash.

    The ``max_terms`` words and stems most strongly associated with toxic text are selected, and their weights are
    fitted jointly by logistic regression. Null labels and ids are ignored, and an id with conflicting labels is toxic.
    The lexicon is empty unless both classes are present. Text with no matching terms is never classified as toxic.
    """
    doc_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    with intermediate_steps(docs.sparkSession):
        sampled_labels = materialize(
            doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        examples = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        terms = _select_discriminative_terms(examples, max_terms)
        if not terms:
            return Lexicon({}, exceptions=exceptions)
        matched = examples.select(
            "doc_id",
            F.struct("toxic", _match_terms(terms, exceptions).alias("found")).alias(
                "row"
            ),
        )
        training_df = (
            matched.groupBy("doc_id")
            .agg(F.max("row").alias("row"))
            .select("doc_id", "row.toxic", "row.found.*")
        )
        weights, bias = _fit_weights(
            training_df.toArrow().sort_by("doc_id"), len(terms)
        )
    return Lexicon(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
        bias,
        exceptions,
    )


class TermMatcher:
    """Matches terms and exception phrases on word boundaries using an Aho-Corasick automaton."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        entries = [*enumerate(terms), *((None, phrase) for phrase in exceptions)]
        # "1" normalises to "i" but may mean "l", so also index each entry with "i" for "l". Exact spellings win.
        for letter in ("i", "l"):
            for term_index, phrase in entries:
                if normalized := " ".join(normalize_words(phrase)).replace("l", letter):
                    pattern = (
                        f" {normalized}"
                        if phrase.endswith(STEM_WILDCARD)
                        else f" {normalized} "
                    )
                    self._automaton.add_word(
                        pattern, (term_index, len(pattern), len(normalized))
                    )
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        """Return the word count and (term index, count) pairs, excluding matches inside exception phrases."""
        words = normalize_words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        spans = sorted(
            (end - pattern_length, term is not None, length, term)
            for end, (term, pattern_length, length) in matches
        )
        hits, exception_end = Counter(), -1
        for start, is_term, length, term in spans:
            if not is_term:
                exception_end = max(exception_end, start + length)
            elif start + length > exception_end:
                hits[term] += 1
        return len(words), sorted(hits.items())


@lru_cache(maxsize=2)
def _get_matcher(terms: tuple[str, ...], exceptions: tuple[str, ...]) -> TermMatcher:
    return TermMatcher(terms, exceptions)


def _match_terms(
    terms: Sequence[str] | Mapping[str, float], exceptions: Sequence[str]
) -> Column:
    matcher_args = tuple(terms), tuple(exceptions)
    return map_values(
        lambda texts: list(map(_get_matcher(*matcher_args).match, texts.to_pylist())),
        null_to_empty("text"),
        _MATCHES_SCHEMA,
    )


def _score_matches(matches: Column, lexicon: Lexicon) -> Column:
    weights = nested_literal(list(lexicon.weights.values()), "array<double>")
    total_weight = F.aggregate(
        matches["hits"],
        F.lit(0.0),
        lambda acc, hit: acc + weights[hit["term"]] * hit["times"],
    )
    return 1 / (
        1 + F.exp(-lexicon.bias - _per_hundred_words(total_weight, matches["n_words"]))
    )


def _per_hundred_words(value, n_words):
    return value * 100 / (n_words + _SMOOTHING_WORDS)


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the top words and stems, ranked by the log-likelihood ratio of their toxic and clean document counts."""
    prepare_workers(examples.sparkSession)
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    texts = examples.select("toxic", null_to_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(
        _count_words, "word string, toxic long, clean long"
    )
    word_counts = materialize(partial_counts.groupBy("word").agg(*sums))
    total_toxic, total_clean = word_counts.agg(*sums).first()
    if not (total_toxic and total_clean):
        return []

    word = F.col("word")
    stems = [
        F.when(
            F.length(word) >= length,
            F.concat(word.substr(1, length), F.lit(STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    ]
    terms = word_counts.withColumn("term", F.explode(F.array("word", *stems))).where(
        "term IS NOT NULL"
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_fraction = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        F.when(count > 0, count * F.log(count / (toxic + clean) / expected)).otherwise(
            0
        )
        for count, expected in ((toxic, toxic_fraction), (clean, 1 - toxic_fraction))
    )
    is_discriminative = (toxic > 1) & (
        toxic / total_toxic >= _MIN_LIFT * clean / total_clean
    )
    candidates = terms.groupBy("term").agg(*sums).where(is_discriminative)
    return [
        row.term
        for row in candidates.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial toxic and clean document frequencies per word, flushing periodically to bound memory use."""
    counts = {True: Counter(), False: Counter()}

    def flush() -> Iterator[pa.RecordBatch]:
        for is_toxic, word_counts in counts.items():
            doc_counts = np.fromiter(word_counts.values(), np.int64)
            columns = [
                pa.array(list(word_counts), pa.string()),
                doc_counts * is_toxic,
                doc_counts * (not is_toxic),
            ]
            yield pa.record_batch(columns, ["word", "toxic", "clean"])
            word_counts.clear()

    for batch in batches:
        for chunk in split_batch(batch):
            for is_toxic, text in zip(
                chunk["toxic"].to_pylist(), chunk["text"].to_pylist()
            ):
                counts[is_toxic].update(set(normalize_words(text)))
            if sum(map(len, counts.values())) > _WORDS_PER_FLUSH:
                yield from flush()
    yield from flush()


def _fit_weights(examples: pa.Table, terms: int) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a negative bias by accelerated projected gradient descent with an elastic net."""
    labels = examples["toxic"].to_numpy().astype(float)
    hits = examples["hits"].combine_chunks()
    row_indices = pc.list_parent_indices(hits).to_numpy()
    term_indices, counts = (
        hits.flatten().field(name).to_numpy() for name in ("term", "times")
    )
    values = _per_hundred_words(counts, examples["n_words"].to_numpy()[row_indices])

    def compute_gradient(residuals: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(term_indices, values * residuals[row_indices], terms),
            residuals.sum(),
        )

    # Row sums of an upper bound on the Hessian give each weight a step size that cannot overshoot.
    step_sizes = 1 / (
        compute_gradient(np.bincount(row_indices, values, len(labels)) + 1) / 4 + _RIDGE
    )
    params = lookahead = np.append(np.zeros(terms), -1.0)
    for iteration in range(_FIT_ITERATIONS):
        logits = lookahead[-1] + np.bincount(
            row_indices, values * lookahead[term_indices], len(labels)
        )
        gradient = compute_gradient((1 + np.tanh(logits / 2)) / 2 - labels) + np.append(
            _LASSO + _RIDGE * lookahead[:-1], 0
        )
        updated = lookahead - step_sizes * gradient
        updated = np.append(updated[:-1].clip(min=0), min(updated[-1], -math.log(2)))
        params, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - params
        )
    return params[:-1], float(params[-1])
