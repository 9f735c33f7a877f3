"""Boilerplate line removal using a fixed-depth log template tree, based on Drain (He et al., 2017).

The tree routes each line to a leaf by token count and then by leading tokens. Within a leaf, the positions at which
similar lines differ are replaced with wildcards to form the line's template. Lines whose template recurs across
documents are dropped.

A log parser finds those positions by merging lines sequentially, which is order-dependent and requires a whole leaf
on one machine. This implementation uses voting instead: a token is constant if its frequency at its position in the
leaf is comparable to that of the line's other tokens. Votes are plain counts, so a leaf of any size is distributed
across all tasks.

Texts and lines are keyed by 128-bit hashes, because 64-bit hashes would collide at a few billion values. Leaves and
votes use 64-bit hashes, since a collision there only inflates a count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind_once, hash_128
from tallyhouse.llm.runtime import intermediate_steps, lookup_corpus_results
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

WILDCARD = "<*>"

# Tokens treated as variables without voting: numbers, dates, ids, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"


@dataclass(frozen=True)
class TemplateTree:
    """Finds line templates that occur in at least ``min_texts`` distinct texts.

    The tree branches on the first ``leading_tokens`` tokens, and ``similarity`` is the minimum fraction of a line's
    tokens that voting leaves unchanged. A line with no plain word, such as a row of numbers, only matches itself.

    Lines are split on line feeds, and blank lines are always kept. Exact duplicate texts count once and get the same
    result regardless of id; removing them is left to document-level deduplication. Ids may be null or duplicated.
    """

    min_texts: int = 5
    leading_tokens: int = 2
    similarity: float = 0.7

    def __post_init__(self):
        if not (
            self.min_texts > 1 and self.leading_tokens >= 0 and 0 < self.similarity <= 1
        ):
            raise ValueError(
                "min_texts must be 2 or more, leading_tokens 0 or more, and similarity in (0, 1]"
            )

    def templates(self, docs: DataFrame) -> DataFrame:
        """Return each recurring ``template`` with the number of distinct ``texts`` that contain it."""
        with intermediate_steps(docs.sparkSession) as scope:
            return scope.keep(
                self._recurring(self._parse(docs)).select("template", "texts")
            )

    def drop_recurring_lines(
        self,
        docs: DataFrame,
        keep_first: bool = False,
        count_as: str | None = "dropped_lines",
    ) -> DataFrame:
        """Remove recurring lines from each row's ``text`` and store the number removed in the ``count_as`` column.

        ``keep_first`` retains each template in the text with the lowest id, so that a frequently copied passage isn't
        lost entirely. A null text stays null, and a text with all lines removed becomes empty. Other columns pass
        through, except that ``n_chars`` is updated for changed texts and an existing ``count_as`` column is replaced.
        """
        with intermediate_steps(docs.sparkSession) as scope:
            lines = self._parse(docs)
            boilerplate = lookup(lines, self._recurring(lines), "template", "inner")
            boilerplate = (
                boilerplate.where("text_key != first_text")
                if keep_first
                else boilerplate
            )
            lines_to_drop = scope.keep(
                boilerplate.groupBy("text_key").agg(
                    F.collect_list("line_no").alias("line_nos")
                )
            )

        def join_remaining_lines(lines: Column) -> Column:
            remaining_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), "line_nos"
            )
            return F.array_join(
                F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        keyed_docs = docs.select(
            F.struct("*").alias("row"), hash_128("text").alias("text_key")
        )
        joined = lookup_corpus_results(keyed_docs, lines_to_drop, "text_key")
        joined = joined.withColumn(
            "text",
            F.when(
                F.col("line_nos").isNotNull(),
                bind_once(F.split("row.text", "\n"), join_remaining_lines),
            ),
        )
        row = F.col("row").withField("text", F.coalesce("text", "row.text"))
        if "n_chars" in docs.columns:
            row = row.withField("n_chars", F.coalesce(F.length("text"), "row.n_chars"))
        if count_as:
            row = row.withField(
                count_as, F.coalesce(F.array_size("line_nos"), F.lit(0))
            )
        return joined.select(row.alias("row")).select("row.*")

    def _parse(self, docs: DataFrame) -> DataFrame:
        """Return the ``template`` of each candidate line, keyed by ``text_key``, ``doc_id`` and ``line_no``."""
        lines = materialize(self._lines_of_crowded_leaves(docs))
        variant_counts = lines.groupBy("variant", "tokens").count()
        variants = materialize(
            variant_counts.withColumn("leaf", self._leaf(F.col("tokens")))
        )
        cells = variants.select("variant", "count", "leaf", F.posexplode("tokens"))
        cells = cells.select(
            "variant", "count", "pos", F.xxhash64("leaf", "pos", "col").alias("cell")
        )
        # Prune rare tokens: a constant token needs more than half of a recurring template's minimum support.
        votes = (
            cells.groupBy("cell")
            .agg(F.sum("count").alias("votes"))
            .where(F.col("votes") * 2 > self.min_texts)
        )
        frequent_cells = lookup(
            cells.drop("count"), materialize(votes), "cell", "inner"
        )
        variant_votes = frequent_cells.groupBy("variant").agg(
            F.collect_list(F.struct("votes", "pos")).alias("ballot")
        )

        min_constant_tokens = F.ceil(
            F.size("tokens") * F.lit(self.similarity).cast("decimal(7,6)")
        ).cast("int")
        support = F.try_element_at(
            F.sort_array("ballot.votes", asc=False), min_constant_tokens
        )
        with_support = variants.join(variant_votes, "variant").withColumn(
            "support", support
        )
        templates = with_support.where(F.col("support") >= self.min_texts).select(
            "variant", _build_template().alias("template")
        )
        return materialize(
            lookup(lines.drop("tokens"), templates, "variant", "inner").drop("variant")
        )

    def _lines_of_crowded_leaves(self, docs: DataFrame) -> DataFrame:
        """Group lines by leaf hash and fetch tokens only for leaves with at least ``min_texts`` lines."""
        texts = docs.select(
            "doc_id",
            hash_128("text").alias("text_key"),
            hash_128("doc_id", "text").alias("row_key"),
            "text",
        )
        leaves = F.transform(
            F.split("text", "\n"), lambda line: bind_once(_tokenize(line), self._leaf)
        )
        text_leaves = texts.select(
            "text_key",
            F.struct(F.isnull("doc_id"), "doc_id", "row_key", leaves.alias("leaves")),
        )
        deduplicated = (
            text_leaves.toDF("text_key", "first")
            .groupBy("text_key")
            .agg(F.min("first").alias("first"))
        )
        line_leaves = materialize(
            deduplicated.select(
                "first.row_key", F.posexplode("first.leaves").alias("line_no", "leaf")
            )
        )
        line_leaves = line_leaves.where("leaf IS NOT NULL")
        frequent_leaves = materialize(
            line_leaves.groupBy("leaf")
            .count()
            .where(F.col("count") >= self.min_texts)
            .select("leaf")
        )
        by_row = lookup(line_leaves, frequent_leaves, "leaf", "left_semi").groupBy(
            "row_key"
        )
        candidate_line_nos = materialize(
            by_row.agg(F.collect_list("line_no").alias("line_nos"))
        )
        candidate_texts = lookup_corpus_results(
            texts, candidate_line_nos, "row_key", "inner"
        )

        def select_candidates(lines: Column) -> Column:
            return F.transform(
                "line_nos",
                lambda line_no: F.struct(
                    line_no.alias("line_no"), lines[line_no].alias("line")
                ),
            )

        def normalize_tokens(tokens: Column) -> Column:
            has_word = F.exists(
                tokens,
                lambda token: token.rlike(r"\p{L}")
                & ~token.rlike(_VARIABLE_TOKEN_PATTERN),
            )
            return F.when(has_word, _mask_variables(tokens)).otherwise(tokens)

        lines = candidate_texts.select(
            "row_key",
            "text_key",
            "doc_id",
            F.inline(bind_once(F.split("text", "\n"), select_candidates)),
        ).distinct()
        lines = lines.select(
            "text_key",
            "doc_id",
            "line_no",
            bind_once(_tokenize(F.col("line")), normalize_tokens).alias("tokens"),
        )
        return lines.withColumn("variant", hash_128("tokens"))

    def _leaf(self, tokens: Column) -> Column:
        return F.when(
            F.size(tokens) > 0,
            F.xxhash64(
                F.size(tokens), _mask_variables(F.slice(tokens, 1, self.leading_tokens))
            ),
        )

    def _recurring(self, lines: DataFrame) -> DataFrame:
        by_template = (
            lines.select("template", "text_key", "doc_id")
            .distinct()
            .groupBy("template")
        )
        first_text_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key"))[
            "text_key"
        ]
        template_counts = by_template.agg(
            F.count("*").alias("texts"), first_text_key.alias("first_text")
        )
        return template_counts.where(F.col("texts") >= self.min_texts)


def _tokenize(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def _mask_variables(tokens: Column) -> Column:
    return F.transform(
        tokens,
        lambda token: F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )


def _build_template() -> Column:
    """Join ``tokens`` into a template, masking those whose votes in ``ballot`` are at most half of ``support``."""
    constant_positions = F.filter(
        "ballot", lambda cell: cell["votes"] * 2 > F.col("support")
    )["pos"]
    variable_positions = F.array_except(
        F.sequence(F.lit(0), F.size("tokens") - 1), constant_positions
    )
    fields = F.concat(
        F.transform(
            constant_positions,
            lambda pos: F.struct(pos.alias("pos"), F.col("tokens")[pos].alias("token")),
        ),
        F.transform(
            variable_positions,
            lambda pos: F.struct(pos.alias("pos"), F.lit(WILDCARD).alias("token")),
        ),
    )
    return F.array_join(F.sort_array(fields)["token"], " ")
