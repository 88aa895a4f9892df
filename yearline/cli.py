"""Run the warehouse jobs and the named queries from the command line."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from yearline.catalog import named_queries, summary
from yearline.plans.silver import FeedField
from yearline.plans.warehouse import Warehouse
from yearline.schemas import STRING, build_schema
from yearline.session import local_session, create_local_df
from yearline.sources.feed import Feed, read_pages
from yearline.sources.layouts import BY_DECADE, BY_SERIES, BY_YEAR

LAYOUTS = {"series": BY_SERIES, "year": BY_YEAR, "decade": BY_DECADE}

# The jobs that take no options of their own. Each rebuilds the marts afterwards.
_MAINTENANCE_COMMANDS = {
    Warehouse.replay: "merge all of bronze into silver again",
    Warehouse.reclean: "trim and deduplicate silver's rows and merge them back",
    Warehouse.compact: "leave one row per key in silver",
    Warehouse.release: "merge the quarantined rows whose country can be recovered",
}


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    settings = {"spark.ui.enabled": str(options.ui).lower()}
    if options.local:
        return local_session(os.cpu_count(), settings)
    return SparkSession.builder.appName("yearline").config(map=settings).getOrCreate()


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    layout = LAYOUTS[options.layout]
    if layout is BY_SERIES:
        layout = BY_SERIES.at_least(options.buckets)
    return Warehouse(
        _get_spark_session(options),
        options.root,
        layout,
        dict(options.table),
        options.landing,
    )


def _fetch(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    codes = [(code,) for code in options.indicators]
    indicators = create_local_df(
        warehouse.spark, codes, build_schema(indicator_code=STRING)
    )
    feed = Feed(options.url, connections=options.connections)
    report = warehouse.ingest(read_pages(indicators, feed))
    print(f"Bronze holds {report.row_count} rows, among them:")
    report.sample.show()
    print("Fetches that are not as announced:")
    report.totals.filter("outcome != 'whole'").show(truncate=False)
    if not report.failed_fetches.isEmpty():
        report.failed_fetches.show(truncate=False)
        raise SystemExit("These fetches failed and were left out")


def _run(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    warehouse.run(incremental=options.incremental, strict=options.strict)
    if options.strict:
        print("Fetches refused so far:")
        warehouse.refusals.read().show(truncate=False)


def _adopt(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    reader = warehouse.spark.read
    warehouse.adopt(
        (reader.parquet if "/" in options.source else reader.table)(options.source)
    )
    warehouse.publish(force=True)


def _archive(options: argparse.Namespace) -> None:
    _open_warehouse(options).archive(options.cutoff)


def _backfill(options: argparse.Namespace) -> None:
    _open_warehouse(options).backfill(*(FeedField(*field) for field in options.field))


def _query(options: argparse.Namespace) -> None:
    result = named_queries()[options.name](
        _get_spark_session(options), options.data_dir
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    for name, query in named_queries().items():
        print(f"{name:30} {summary(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="yearline", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on this machine alone"
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page during the run"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(name: str, purpose: str, action) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(action=action)
        return subparser

    def job(name: str, purpose: str, action) -> argparse.ArgumentParser:
        subparser = command(name, purpose, action)
        subparser.add_argument("root", help="the folder of the warehouse")
        subparser.add_argument(
            "--layout",
            choices=LAYOUTS,
            default="series",
            help="how silver is partitioned",
        )
        subparser.add_argument(
            "--buckets",
            type=int,
            default=1,
            help="the buckets that a new silver starts with",
        )
        subparser.add_argument(
            "--landing", help="the landing folder, if it lies elsewhere"
        )
        subparser.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("LAYER.NAME", "SCHEMA.TABLE"),
            help="use a table of the catalog in the place of one of the warehouse's own",
        )
        return subparser

    fetch = job("fetch", "fetch indicators from the feed into bronze", _fetch)
    fetch.add_argument(
        "url", help="a template that may use {indicator}, {page} and {per_page}"
    )
    fetch.add_argument("indicators", nargs="+", metavar="indicator")
    fetch.add_argument("--connections", type=int, default=Feed.connections)

    run = job("run", "take what is waiting through all layers", _run)
    run.add_argument(
        "--incremental", action="store_true", help="rebuild marts only in part"
    )
    run.add_argument(
        "--strict", action="store_true", help="refuse fetches with unreadable numbers"
    )

    for method, purpose in _MAINTENANCE_COMMANDS.items():
        job(
            method.__name__,
            purpose,
            lambda given, method=method: method(_open_warehouse(given)),
        )

    adopt = job("adopt", "start silver from a copy of an existing table", _adopt)
    adopt.add_argument(
        "source", help="a table of the catalog, or the path of Parquet files"
    )

    archive = job("archive", "move superseded raw rows out of bronze", _archive)
    archive.add_argument(
        "cutoff", type=datetime.fromisoformat, help="a load time in UTC"
    )

    backfill = job(
        "backfill", "add columns to silver and fill them from bronze", _backfill
    )
    backfill.add_argument(
        "--field",
        nargs=3,
        action="append",
        required=True,
        metavar=("NAME", "FROM", "TYPE"),
    )

    query = command("query", "run a named query over exported tables", _query)
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument(
        "data_dir", help="a folder that holds each table as <name>.parquet"
    )
    query.add_argument(
        "--output", help="a new folder for the result, which is otherwise shown"
    )

    command("list", "list the named queries", _list)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(arguments)
    options.action(options)
