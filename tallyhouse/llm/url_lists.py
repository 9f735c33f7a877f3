"""Classify captured URLs against block and allow lists as of fetch time, using only DataFrame functions.

A list is a history of timestamped entries. Each entry is valid from its effective time until it expires or is
superseded by the list's next entry for the same pattern. A pattern is a domain, which also matches its subdomains,
with an optional path, which also matches its subpaths.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind_once
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import Slices
from tallyhouse.sources.scratch import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# Matches an optional scheme and user info, the host, an optional port, and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]+)(?::\d*)?(?=[/?#]|\s*$)([^?#]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Compute the validity interval of each list entry.

    Expects ``list_name``, ``pattern``, ``action``, ``effective_at`` and optionally ``expires_at``. Returns the first
    three plus ``valid_from`` and ``valid_to``, which is exclusive, and null for an open-ended interval.

    The action is block, allow or remove, in that order of precedence for entries with the same list, pattern and
    timestamp. Entries with any other action, no timestamp or no host are ignored. A null list name is its own list.
    """
    rank = F.array_position(
        F.array(*map(F.lit, (BLOCK, ALLOW, REMOVE))), F.lower("action")
    )
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    valid_entries = entries.select(
        "list_name",
        F.when(
            F.size(_extract_host_labels("pattern")) > 0,
            _build_pattern(
                _extract_host_labels("pattern"), _extract_path_segments("pattern")
            ),
        ).alias("pattern"),
        F.col("effective_at").try_cast("timestamp").alias("valid_from"),
        rank.alias("rank"),
        F.lower("action").alias("action"),
        expiry.try_cast("timestamp").alias("expires_at"),
    ).where("pattern IS NOT NULL AND valid_from IS NOT NULL AND rank > 0")
    grouped = valid_entries.groupBy(
        F.struct("list_name", "pattern").alias("entry"), "valid_from"
    )
    history = grouped.agg(
        F.min(F.struct("rank", "action", "expires_at")).alias("state")
    )
    ordered = Slices.of(history, ["valid_from"], "entry").with_columns(
        following={"replaced_at": F.col("valid_from")}
    )
    valid_to = F.least("replaced_at", "state.expires_at").alias("valid_to")
    intervals = ordered.rows.select("entry.*", "state.action", "valid_from", valid_to)
    return intervals.where(F.col("action") != REMOVE).where(
        "valid_to IS NULL OR valid_to > valid_from"
    )


def classify_captures(
    captures: DataFrame, entries: DataFrame, bucket_size: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``fetched_at`` with a ``verdict``, a ``kept`` flag and the matched rule.

    Among the entries valid at fetch time, the longest host takes precedence, then the longest path, then block over
    allow. The output includes that entry's ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``.
    The verdict is blocked, allowed or unlisted. A capture without a host or a timestamp is invalid, and is not kept.
    Matching ignores the scheme, port, query string and host case.

    Ids may be null, duplicate rows are preserved, and extra columns are ignored. ``bucket_size`` only tunes the range
    join: a capture is compared only with the intervals that overlap its time bucket.
    """
    intervals = materialize(build_validity_intervals(entries))
    path_depth = F.size(F.split("pattern", "/")) - 1
    label_count = F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))
    max_labels, max_depth = intervals.agg(F.max(label_count), F.max(path_depth)).first()

    def to_bucket(timestamp: Column | str) -> Column:
        return F.floor(F.unix_seconds(timestamp) / bucket_size.total_seconds())

    capture_cols = ["page_id", "url", "fetched_at"]
    fetched_at = F.col("fetched_at").try_cast("timestamp")
    patterns = F.when(
        fetched_at.isNotNull(),
        _build_candidate_patterns("url", max_labels or 1, max_depth or 0),
    )
    probes = materialize(
        captures.select(*capture_cols).groupBy(*capture_cols).count()
    ).select("*", fetched_at.alias("moment"), F.explode_outer(patterns).alias("probe"))

    # Explode each interval into one row per time bucket, limited to the time range in which its pattern was captured.
    capture_ranges = probes.groupBy(F.col("probe").alias("pattern")).agg(
        F.min("moment"), F.max("moment")
    )
    clipped = lookup(
        intervals,
        capture_ranges.toDF("pattern", "earliest", "latest"),
        "pattern",
        "inner",
    )
    first_bucket = to_bucket(F.greatest("valid_from", "earliest"))
    last_bucket = to_bucket(F.least("valid_to", "latest"))
    precedence = [-label_count, -path_depth, F.col("action") != BLOCK]
    rule = F.struct(
        *precedence, "list_name", "pattern", "action", "valid_from", "valid_to"
    )
    bucketed_rules = clipped.where(first_bucket <= last_bucket).withColumn(
        "period", F.explode(F.sequence(first_bucket, last_bucket))
    )
    bucketed_rules = materialize(
        bucketed_rules.select(
            F.concat_ws(" ", "period", "pattern").alias("slot"), rule.alias("rule")
        )
    )

    joined = lookup(
        probes.withColumn("slot", F.concat_ws(" ", to_bucket("moment"), "probe")),
        bucketed_rules,
        "slot",
    )
    is_active = F.expr(
        "rule.valid_from <= moment AND (rule.valid_to IS NULL OR moment < rule.valid_to)"
    )
    best_matches = joined.groupBy(*capture_cols, "count").agg(
        F.min(F.when(is_active, F.col("rule"))).alias("rule"),
        F.count("probe").alias("probes"),
    )
    verdict = (
        F.when(F.col("probes") == 0, "invalid")
        .when(F.col("rule.action") == BLOCK, "blocked")
        .when(F.col("rule.action") == ALLOW, "allowed")
        .otherwise("unlisted")
    )
    rule_cols = [
        f"rule.{name}" for name in ("list_name", "pattern", "valid_from", "valid_to")
    ]
    with_duplicates = best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    )
    is_kept = verdict.isin("allowed", "unlisted")
    return with_duplicates.select(
        *capture_cols, verdict.alias("verdict"), is_kept.alias("kept"), *rule_cols
    )


def _extract_host_labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _extract_path_segments(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url_col, _URL_PATTERN, 2)), "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _build_candidate_patterns(url_col: str, max_labels: int, max_depth: int) -> Column:
    """Combine every host suffix of up to ``max_labels`` labels with every path prefix of up to ``max_depth`` segments."""

    def expand_host(labels: Column) -> Column:
        def combine_with_paths(segments: Column) -> Column:
            def build_domain_patterns(_: Column, index: Column) -> Column:
                domain = F.slice(labels, -index - 1, index + 1)
                depths = F.sequence(
                    F.lit(0), F.least(F.size(segments), F.lit(max_depth))
                )
                return F.transform(
                    depths,
                    lambda depth: _build_pattern(domain, F.slice(segments, 1, depth)),
                )

            return F.flatten(
                F.transform(F.slice(labels, 1, max_labels), build_domain_patterns)
            )

        return bind_once(_extract_path_segments(url_col), combine_with_paths)

    return bind_once(_extract_host_labels(url_col), expand_host)
