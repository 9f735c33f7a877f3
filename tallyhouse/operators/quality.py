"""Declarative data quality rules. Invalid rows can be counted, dropped or quarantined, and never fail a run."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import concat_matching_names

FAILED_RULES_COLUMN = "failed_rules"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition. A row passes only if the condition is true, so null fails."""

    name: str
    condition: str

    @property
    def fails(self) -> Column:
        return ~F.expr(self.condition).eqNullSafe(True)


def flag_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules``: the comma-separated names of the rules a row fails, in alphabetical order; null if none."""
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    return df.withColumn(
        FAILED_RULES_COLUMN,
        concat_matching_names({rule.name: rule.fails for rule in sorted_rules}),
    )


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule. Conditions are applied directly to allow predicate pushdown."""
    return df.where(
        reduce(and_, (F.expr(rule.condition) for rule in rules), F.lit(True))
    )


def split_valid_invalid(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flagged rows into valid and invalid DataFrames. Only the invalid one keeps ``failed_rules``."""
    is_valid = F.col(FAILED_RULES_COLUMN).isNull()
    return flagged_df.where(is_valid).drop(FAILED_RULES_COLUMN), flagged_df.where(
        ~is_valid
    )


def rule_counts_expr(rules: Sequence[Rule]) -> Column:
    """Build an aggregate for ``agg`` or ``observe``: an array of ``rule_name``, ``passed_rows`` and ``failed_rows``."""
    return F.array(
        *[
            F.struct(
                F.lit(rule.name).alias("rule_name"),
                F.count_if(~rule.fails).alias("passed_rows"),
                F.count_if(rule.fails).alias("failed_rows"),
            )
            for rule in rules
        ]
    )


def count_rule_results(
    df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that pass and fail each rule in one pass, optionally grouped by ``group_cols``."""
    return (
        df.groupBy(*group_cols)
        .agg(rule_counts_expr(rules).alias("tally"))
        .select(*group_cols, F.inline("tally"))
    )
