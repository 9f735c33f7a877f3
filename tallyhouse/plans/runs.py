"""Pipeline run reports: the write result and duration for each table in each run."""

import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.merge import WriteResult
from tallyhouse.session import map_concurrently
from tallyhouse.sources.partitioning import Partitioning
from tallyhouse.sources.scratch import create_literal_df
from tallyhouse.sources.warehouse import OPERATIONS, Table, Warehouse

_COUNT_COLUMNS = (
    "new_rows",
    "updated_rows",
    "unchanged_rows",
    "total_rows",
    "incoming_rows",
    "rejected_lines",
)
_REPORT_SCHEMA = (
    "run_no int, layer string, table_name string, status string, new_rows bigint, updated_rows bigint, "
    "unchanged_rows bigint, total_rows bigint, incoming_rows bigint, new_ids bigint, rejected_lines bigint, "
    "duration_s double, run_duration_s double"
)


@dataclass(frozen=True)
class TableRun:
    layer: str
    table_name: str
    result: WriteResult
    duration_s: float


def write_layer(
    warehouse: Warehouse,
    layer: str,
    table_names: Iterable[str],
    write_fn: Callable[[str], WriteResult],
) -> list[TableRun]:
    """Call ``write_fn`` for all tables concurrently and time each write."""

    def timed_write(name: str) -> TableRun:
        start_time = time.monotonic()
        return TableRun(layer, name, write_fn(name), _seconds_since(start_time))

    return map_concurrently(warehouse.spark, timed_write, table_names)


class PipelineRun:
    """An in-progress run. The run number only advances once a run is recorded, so a retry reuses the same number."""

    def __init__(self, warehouse: Warehouse):
        self._reports = _get_report_table(warehouse)
        self._started = time.monotonic()
        latest_snapshot = self._reports.snapshot()
        self.number = latest_snapshot.version + 1 if latest_snapshot else 1

    def record(self, table_runs: Sequence[TableRun]) -> DataFrame:
        """Append this run's report to the report table and return it."""
        run_fields = {
            "run_no": self.number,
            "run_duration_s": _seconds_since(self._started),
        }
        records = [
            run_fields | asdict(run) | asdict(run.result) | dict(run.result.delivery)
            for run in table_runs
        ]
        report = create_literal_df(self._reports.spark, records, _REPORT_SCHEMA)
        self._reports.append(report.withColumn("completed_at", F.current_timestamp()))
        return self._reports.read([str(self.number)])


def read_run_reports(warehouse: Warehouse) -> DataFrame:
    """Read the reports of all completed runs."""
    return _get_report_table(warehouse).read()


def with_layer_totals(reports: DataFrame) -> DataFrame:
    """Add a totals row with ``table_name`` 'all' for each layer of each run."""
    layer_totals = reports.groupBy(
        "run_no", "layer", "run_duration_s", "completed_at"
    ).agg(
        F.lit("all").alias("table_name"),
        *[F.sum(column).alias(column) for column in _COUNT_COLUMNS],
        F.max("duration_s").alias("duration_s"),
    )
    return reports.unionByName(layer_totals, allowMissingColumns=True)


def _get_report_table(warehouse: Warehouse) -> Table:
    return warehouse.table(OPERATIONS, "run_report", Partitioning(F.col("run_no")))


def _seconds_since(start_time: float) -> float:
    return round(time.monotonic() - start_time, 3)
