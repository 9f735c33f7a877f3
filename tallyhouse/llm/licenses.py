"""Detect license notices with ordered signature rules, using only built-in DataFrame functions.

Text is normalized to single-space-separated words with ASCII letters lowercased, so rules need not handle punctuation,
line breaks or comment markers. A rule's regular expression only runs on texts that contain one of its keywords.
When detections overlap, the higher priority wins; at equal priority, the one that contains the other wins.
"""

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import nested_literal, null_to_empty

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_RULES_SCHEMA = (
    "array<struct<label: string, priority: int, pattern: string, base: boolean>>"
)
_DOCUMENT_COLUMNS = ("doc_id", "version", "n_words")


@dataclass(frozen=True)
class Rule:
    """A whole-word regular expression whose matches must each contain one of the ``keywords``.

    The label of a ``base`` rule is reported even if another rule suppresses the detection.
    """

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str
    base: bool = False


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse one rule per line: a label, a priority, comma-separated keywords and a pattern."""
    lines = (
        line.split(maxsplit=3)
        for line in text.splitlines()
        if line.strip() and not line.startswith("#")
    )
    return tuple(
        Rule(label, int(priority), tuple(keywords.split(",")), pattern)
        for label, priority, keywords, pattern in lines
    )


RULES = (
    Rule("cc-by", 2, ("cc",), "cc by", base=True),
    Rule("gpl", 2, ("general",), "general public license", base=True),
    Rule("reserved", 2, ("reserved",), "all rights reserved", base=True),
    *parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
    ),
)


def find_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per detection: ``doc_id``, ``label``, ``priority`` and the span [``first_word``, ``end_word``).

    A detection is ``suppressed`` if it overlaps one of higher priority or is contained in one of equal priority. For
    identical spans and priorities, the earlier rule wins. Nulls and duplicates are handled as in ``scan_licenses``.
    """
    detections = _match_rules(docs, rules).where("first_word IS NOT NULL")
    return detections.select(
        "doc_id", "label", "priority", "first_word", "end_word", "suppressed"
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per document with ``n_words``, sorted comma-separated ``labels`` and a ``score``.

    The score is the highest matched priority divided by the highest rule priority, or 0 if nothing matches. ``n_base``,
    ``first_word``, ``last_word`` and ``base_labels`` cover only base rule matches, located by their starting word.

    Null text is treated as empty and has no labels. Rows with the same id and text count once, ids may be null, and
    extra columns are ignored.
    """

    def collect_labels(condition: Column) -> Column:
        matched_label = F.when(
            condition & F.col("first_word").isNotNull(), F.col("label")
        )
        return F.array_join(F.sort_array(F.collect_set(matched_label)), ",")

    base_start = F.when(F.col("base"), F.col("first_word"))
    max_priority = F.max(
        F.when(F.col("first_word").isNotNull(), F.col("priority")).otherwise(0)
    )
    by_document = _match_rules(docs, rules).groupBy(*_DOCUMENT_COLUMNS)
    return by_document.agg(
        F.count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        collect_labels(F.col("base")).alias("base_labels"),
        collect_labels(F.col("base") | ~F.col("suppressed")).alias("labels"),
        (max_priority / max(rule.priority for rule in rules)).alias("score"),
    ).drop("version")


def _match_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return all detections, plus rows with a null ``first_word`` that keep unmatched documents in the result."""
    if not rules or min(rule.priority for rule in rules) < 1:
        raise ValueError("There must be a rule, and priorities start at 1")
    keyword_index = defaultdict(list)
    for rule_idx, rule in enumerate(rules):
        for keyword in rule.keywords:
            keyword_index[keyword].append(rule_idx)
    rules_by_keyword = nested_literal(keyword_index, "map<string, array<int>>")
    rule = nested_literal([asdict(rule) for rule in rules], _RULES_SCHEMA)[
        F.col("rule_no")
    ]

    texts = docs.select(
        "doc_id",
        F.xxhash64(null_to_empty("text")).alias("version"),
        _normalize_separators("text").alias("words"),
    )
    keywords = F.array_distinct(
        F.filter(F.split("words", " "), lambda word: word.isin(*keyword_index))
    )
    candidate_rules = F.array_distinct(
        F.flatten(F.transform(keywords, lambda keyword: rules_by_keyword[keyword]))
    )
    with_word_counts = texts.withColumn("n_words", _count_spaces(F.col("words")) - 1)
    candidates = with_word_counts.withColumn(
        "rule_no", F.explode_outer(candidate_rules)
    )

    pattern = F.concat(F.lit(" (?:"), rule["pattern"], F.lit(")(?= )"))
    lengths = F.transform(F.regexp_extract_all("words", pattern, 0), _count_spaces)
    gaps = F.transform(F.split("words", pattern), _count_spaces)
    with_lengths = candidates.select(
        *_DOCUMENT_COLUMNS, "rule_no", gaps.alias("gap"), lengths.alias("length")
    )
    matches = with_lengths.select(
        *_DOCUMENT_COLUMNS, "rule_no", F.posexplode_outer(F.arrays_zip("gap", "length"))
    )
    matches = matches.select(*_DOCUMENT_COLUMNS, "rule_no", "pos", "col.*").distinct()

    cumulative_window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS, "rule_no")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = matches.repartition(*_DOCUMENT_COLUMNS).withColumn(
        "end_word", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
    )
    spans = spans.withColumn("first_word", F.col("end_word") - F.col("length"))
    detections = spans.withColumns(
        {name: rule[name] for name in ("label", "priority", "base")}
    )
    return detections.withColumn(
        "suppressed", _is_suppressed({rule.priority for rule in rules})
    )


def _is_suppressed(priorities: set[int]) -> Column:
    """Flag suppressed detections with one window pass per direction over each document, avoiding pairwise comparison."""
    start = F.col("first_word")
    end = F.col("end_word")
    priority = F.col("priority")
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, start.isNull()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = window.orderBy(start, end.desc(), "rule_no")
    following = window.orderBy(start.desc(), end, F.desc("rule_no"))
    suppressed = F.lit(False)
    for level in sorted(priorities):
        is_contained = F.max(F.when(priority == level, end)).over(preceding) >= end
        overlaps_preceding = (
            F.max(F.when(priority > level, end)).over(preceding) > start
        )
        overlaps_following = (
            F.min(F.when(priority > level, start)).over(following) < end
        )
        suppressed |= (priority == level) & (
            is_contained | overlaps_preceding | overlaps_following
        )
    return F.coalesce(suppressed, F.lit(False))


def _normalize_separators(text: str) -> Column:
    """Lowercase ASCII letters and collapse separators to single spaces, with one leading and one trailing space."""
    padded = F.concat(F.lit(" "), null_to_empty(text), F.lit(" "))
    normalized = F.translate(
        padded,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.regexp_replace(normalized, "  +", " ")


def _count_spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))).cast(
        "long"
    )
