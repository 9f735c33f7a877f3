"""Data quality enforcement for enriched tables: invalid rows are dropped or quarantined for replay."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_with_labels
from tallyhouse.operators.quality import (
    FAILED_RULES_COLUMN,
    Rule,
    flag_failures,
    filter_valid,
    rule_counts_expr,
    split_valid_invalid,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources.partitioning import by_write
from tallyhouse.sources.scratch import create_literal_df, materialize
from tallyhouse.sources.warehouse import (
    ENRICHED,
    OPERATIONS,
    Snapshot,
    Table,
    Warehouse,
)


class OnFailure(Enum):
    """How to handle a row that fails a rule."""

    KEEP = "keep"
    DROP = "drop"
    QUARANTINE = "quarantine"


def get_rule_counts_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table that stores an enriched table's pass and fail counts per rule."""
    return warehouse.table(OPERATIONS, f"{name}_rule_counts")


def write_valid_rows(
    warehouse: Warehouse, name: str, df: DataFrame, rules: Sequence[Rule]
) -> Snapshot:
    """Write the rows that pass all rules, and record the per-rule counts observed during that write."""
    observation = Observation()
    observed = df.observe(
        observation, F.to_json(rule_counts_expr(rules)).alias("tally")
    )
    snapshot = warehouse.table(ENRICHED, name).replace(filter_valid(observed, rules))
    rule_counts = create_literal_df(
        warehouse.spark,
        json.loads(observation.get["tally"]),
        "rule_name string, passed_rows bigint, failed_rows bigint",
    )
    get_rule_counts_table(warehouse, name).replace(
        union_with_labels({name: rule_counts})
    )
    return snapshot


@dataclass(frozen=True)
class Quarantine:
    """The enriched table ``name`` and its quarantine table. Every row is written to one of the two."""

    warehouse: Warehouse
    name: str
    rules: Sequence[Rule]

    @property
    def held(self) -> Table:
        """The quarantine table, which stores invalid rows and the rules they failed."""
        return self.warehouse.table(ENRICHED, f"{self.name}_quarantine")

    @property
    def passed(self) -> Table:
        return self._passed_table("admitted")

    def store(self, df: DataFrame) -> Snapshot:
        """Overwrite both tables and return the new snapshot of the table of valid rows.

        Each write recomputes ``df``, which is cheaper than caching all of its columns.
        """
        _, invalid_rows = split_valid_invalid(flag_failures(df, self.rules))
        writes = {self.passed: filter_valid(df, self.rules), self.held: invalid_rows}
        snapshot, _ = map_concurrently(
            self.warehouse.spark, lambda table: table.replace(writes[table]), writes
        )
        return snapshot

    def replay(self, refresh_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Revalidate quarantined rows after ``refresh_fn`` updates their lookups, and release those that now pass.

        Returns every previously quarantined row, with a ``released`` flag and the rules it now fails. Released rows
        are written to a partition named after the quarantine version they came from. If the job fails before the
        quarantine is rewritten, the next replay overwrites that partition, so no row is released twice.
        """
        quarantined = self.held.read().drop(FAILED_RULES_COLUMN)
        revalidated = materialize(
            flag_failures(
                refresh_fn(quarantined).select(*quarantined.columns), self.rules
            )
        )
        valid_rows, invalid_rows = split_valid_invalid(revalidated)
        partition = f"released_{self.held.snapshot().version}"
        if (
            partition in self.passed.snapshot().folders.values()
            or not valid_rows.isEmpty()
        ):
            self._passed_table(partition).replace_partitions(valid_rows, [partition])
        self.held.replace(invalid_rows)
        return revalidated.withColumn("released", F.isnull(FAILED_RULES_COLUMN))

    def _passed_table(self, partition: str) -> Table:
        return self.warehouse.table(ENRICHED, self.name, by_write(partition))
