"""Streaming enrichment. Each row is enriched once, using the master data available when it landed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import line_revenue
from tallyhouse.model import ARRIVAL_ORDER, RULES, STREAM_QUARANTINES
from tallyhouse.operators.changes import get_latest_per_group
from tallyhouse.operators.joins import Salt, union_by_name, union_with_labels
from tallyhouse.operators.merge import WriteResult
from tallyhouse.operators.quality import FAILED_RULES_COLUMN, Rule, flag_failures
from tallyhouse.plans.validation import get_rule_counts_table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import (
    ENRICHED,
    AppendOnlyTable,
    Table,
    Warehouse,
    route_to_subtables,
)
from tallyhouse.streaming.runner import (
    merge_partial_aggregates,
    append_stream,
    append_with_metrics,
    for_each_batch,
    has_processed_generation,
    rebuild_from_stream,
)


def get_validated_table(
    warehouse: Warehouse, name: str, quarantine: bool = False
) -> AppendOnlyTable:
    """Return the table with all rows of an enriched stream. With ``quarantine``, valid rows form subtable ``name``."""
    return warehouse.append_only(ENRICHED, f"{name}_checked" if quarantine else name)


def validate_and_append(
    warehouse: Warehouse,
    name: str,
    enriched_df: DataFrame,
    quarantine: bool = False,
    rebuild: bool = False,
) -> WriteResult:
    """Flag each row's failed rules, append the enriched stream to its table, and update the table's rule counts.

    With ``rebuild``, the stream is reprocessed from the beginning and replaces the table. The counts are computed from
    the stored table rather than the input, so they stay consistent with it after any restart.
    """
    if get_validated_table(warehouse, name, not quarantine).exists():
        raise ValueError(
            f"{name} is stored {'without' if quarantine else 'with'} a quarantine, and must stay so"
        )
    table, flagged_df = get_validated_table(warehouse, name, quarantine), flag_failures(
        enriched_df, RULES[name]
    )
    if quarantine:
        flagged_df = route_to_subtables(
            flagged_df,
            {
                name: F.isnull(FAILED_RULES_COLUMN),
                STREAM_QUARANTINES[name]: F.lit(True),
            },
        )
    if rebuild and table.exists():
        result = rebuild_from_stream(flagged_df, table)
    else:
        result = append_with_metrics(table, lambda: append_stream(flagged_df, table))
    track_rule_counts(
        {name: table.read_stream()},
        get_rule_counts_table(warehouse, name),
        generation=table.generation,
    )
    return result


def track_rule_counts(
    streams: Mapping[str, DataFrame],
    counts_table: Table,
    by: Sequence[str] = (),
    generation: str = "",
) -> None:
    """Maintain pass and fail counts by enriched table, rule and ``by`` columns. A new ``generation`` resets them."""

    def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        rule_results = [
            F.struct(F.lit(rule.name).alias("rule_name"), rule.fails.alias("fails"))
            for rule in rules
        ]
        return df.select(F.inline(F.array(*rule_results)), *by)

    keys = ["table_name", "rule_name", *by]
    aggregations = {
        "passed_rows": F.count_if(~F.col("fails")),
        "failed_rows": F.count_if("fails"),
    }

    def process_batch(batch_df: DataFrame, stamp: str) -> None:
        counts_df = batch_df.groupBy(*keys).agg(
            *[aggregations[name].alias(name) for name in aggregations]
        )
        if has_processed_generation(counts_table, generation):
            merge_partial_aggregates(counts_table, counts_df, keys, stamp)
        else:
            counts_table.replace(counts_df, stamp)

    results_df = union_with_labels(
        {name: evaluate_rules(df, RULES[name]) for name, df in streams.items()}
    )
    for_each_batch(results_df, counts_table, process_batch, generation)


def join_products_as_of_delivery(
    lines: DataFrame,
    products: DataFrame,
    product_feed: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join each line item to the product version that was current as of its delivery.

    A product has at most one version per delivery, and validity intervals don't overlap. Each line therefore has at
    most one match, which later deliveries don't change. A stream can't be checked for skew in advance, so hot product
    keys are salted only if stored lines are passed as ``keys_from``.
    """
    columns = ("product_id", "product_name", "price")
    updates = product_feed.where(F.isnotnull("product_id")).select(
        *columns, *ARRIVAL_ORDER
    )
    history = union_by_name(
        [
            products.select(*columns),
            get_latest_per_group(updates, ["product_id", "delivery_no"], ARRIVAL_ORDER),
        ]
    )
    versions = history.select(
        "product_id",
        F.col("delivery_no").alias("since"),
        F.lead("delivery_no")
        .over(Window.partitionBy("product_id").orderBy("delivery_no"))
        .alias("until"),
        "product_name",
        "price",
    )
    salt = Salt.for_rows(keys_from or products.limit(0), "product_id")
    key_conditions = [
        F.col(f"line.{key}") == F.col(f"version.{key}") for key in salt.join_keys
    ]
    is_current = F.expr(
        "(since IS NULL OR since <= delivery_no) AND (until IS NULL OR delivery_no < until)"
    )
    salted_lines = salt.spread(lines, by="row_seq")
    salted_versions = salt.copy_to_lanes(materialize(versions))
    priced_lines = salted_lines.alias("line").join(
        salted_versions.alias("version"), [*key_conditions, is_current], "left"
    )
    line_columns = [f"line.{name}" for name in lines.columns]
    return priced_lines.select(
        *line_columns, "product_name", "price", line_revenue().alias("line_revenue")
    )
