"""Command-line interface to run jobs, print dashboard metrics and run predefined queries."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from tallyhouse.plans.batch import run_batch
from tallyhouse.plans.dashboard import build_visuals
from tallyhouse.plans.layers import (
    build_enriched_layer,
    build_mart_layer,
    merge_enriched_layer,
    merge_mart_layer,
    read_marts,
)
from tallyhouse.plans.validation import OnFailure
from tallyhouse.queries.index import discover_queries
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import run_streaming

_SHOW_MAX_ROWS = 50
_SHOW_TRUNCATE_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _cmd_batch(arguments: argparse.Namespace) -> None:
    """Upsert the landed files into the raw tables, and rebuild or merge the enriched tables and marts."""
    rebuild_enriched = partial(
        build_enriched_layer, on_failure=OnFailure(arguments.on_failure)
    )
    layers = [
        merge_enriched_layer if arguments.merge_enriched else rebuild_enriched,
        merge_mart_layer if arguments.merge_marts else build_mart_layer,
    ]
    report = run_batch(
        arguments.landing,
        _build_warehouse(arguments),
        downstream=layers,
        reject_bad_lines=arguments.reject_bad_lines,
    )
    report.show(_SHOW_MAX_ROWS, _SHOW_TRUNCATE_WIDTH)


def _cmd_stream(arguments: argparse.Namespace) -> None:
    """Append newly landed files to the raw and enriched tables, and rebuild the marts."""
    options = {
        name: vars(arguments)[name]
        for name in ("latest_master_data", "valid_only", "quarantine", "rebuild")
    }
    run_streaming(arguments.landing, _build_warehouse(arguments), **options).show(
        _SHOW_MAX_ROWS, _SHOW_TRUNCATE_WIDTH
    )


def _cmd_dashboard(arguments: argparse.Namespace) -> None:
    """Print the dashboard metrics from the stored marts."""
    for title, visual in build_visuals(read_marts(_build_warehouse(arguments))).items():
        print(title)
        visual.show(_SHOW_MAX_ROWS, _SHOW_TRUNCATE_WIDTH)


def _cmd_list_unused(arguments: argparse.Namespace) -> None:
    """List the data directories no longer referenced by any table."""
    for table in _build_warehouse(arguments).tables():
        for folder in table.unused_folders():
            print(folder)


def _cmd_query(arguments: argparse.Namespace) -> None:
    """Run a predefined query on an archive of exports and feeds."""
    result = discover_queries()[arguments.name](build_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(_SHOW_MAX_ROWS, _SHOW_TRUNCATE_WIDTH)


def _cmd_list_queries(arguments: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


def _build_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(), arguments.root, arguments.prefix, arguments.key_range_bits
    )


def _build_parser() -> argparse.ArgumentParser:
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing", required=True, help="folder with the CSV files of each table"
    )
    storage = argparse.ArgumentParser(add_help=False)
    storage.add_argument(
        "--root", required=True, help="folder under which the tables are stored"
    )
    storage.add_argument(
        "--prefix",
        default="",
        help="text to put before the names of the catalog namespaces",
    )
    storage.add_argument(
        "--key-range-bits",
        type=int,
        help="fix a partition of facts at 2 to this power of ids",
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    batch = add_command("batch", _cmd_batch, landing, storage)
    failure_modes = [mode.value for mode in OnFailure]
    enrich_group = batch.add_mutually_exclusive_group()
    enrich_group.add_argument(
        "--on-failure", choices=failure_modes, default="keep", help=OnFailure.__doc__
    )
    enrich_group.add_argument(
        "--merge-enriched", action="store_true", help="enrich again only what changed"
    )
    batch.add_argument(
        "--merge-marts",
        action="store_true",
        help="count changed groups and write only their buckets",
    )
    batch.add_argument(
        "--reject-bad-lines",
        action="store_true",
        help="set unreadable lines aside and load the rest",
    )

    stream = add_command("stream", _cmd_stream, landing, storage)
    stream.add_argument(
        "--latest-master-data",
        action="store_true",
        help="match only the last row of each id",
    )
    stream.add_argument(
        "--valid-only",
        action="store_true",
        help="keep rows that break a rule out of the marts",
    )
    stream.add_argument(
        "--quarantine",
        action="store_true",
        help="keep rows that break a rule in tables of their own",
    )
    stream.add_argument(
        "--rebuild",
        action="store_true",
        help="enrich all raw facts anew with today's master data",
    )

    query = add_command("query", _cmd_query)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="a name from the list command",
    )
    query.add_argument(
        "--data",
        required=True,
        help="folder with one <table>.parquet per export and feed",
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are printed",
    )

    add_command("list", _cmd_list_queries)
    add_command("dashboard", _cmd_dashboard, storage)
    add_command("unused", _cmd_list_unused, storage)
    return parser
