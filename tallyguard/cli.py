"""Run the daily job, the classifier or SQL on a lakehouse, or any query on an extract."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyguard.medallion import run_medallion
from tallyguard.ml.examples import with_latest_label
from tallyguard.ml.jobs import store_scores, train_on_gold
from tallyguard.queries.catalog import discover_queries
from tallyguard.runtime.session import create_session
from tallyguard.sources.extract import Extract
from tallyguard.sources.feeds import SOURCES, get_feed
from tallyguard.sources.lakehouse import Lakehouse
from tallyguard.streaming.ingest import CATCH_UP_FILES, ingest_sources


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand. The process exits with an error on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    lakehouse_parser = argparse.ArgumentParser(add_help=False)
    lakehouse_parser.add_argument(
        "root", help="the lakehouse; files arrive in ROOT/landing/SOURCE"
    )
    lakehouse_parser.add_argument(
        "--backlog", help="an extract whose raw tables are the start of bronze"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder for all rows, instead of showing a few"
    )

    parser = argparse.ArgumentParser(prog="tallyguard", description=__doc__)
    add_command = parser.add_subparsers(required=True, metavar="command").add_parser
    source_names = [source.name for source in SOURCES]

    run_parser = add_command(
        "run",
        parents=[lakehouse_parser],
        help="ingest new files, rebuild silver and gold",
    )
    run_parser.add_argument(
        "--sources", nargs="+", choices=source_names, default=source_names
    )
    run_parser.add_argument("--files-per-batch", type=int, default=CATCH_UP_FILES)
    run_parser.set_defaults(command=_cmd_run)

    ingest_parser = add_command(
        "ingest", parents=[lakehouse_parser], help="only load new files into bronze"
    )
    ingest_parser.add_argument(
        "feeds", nargs="+", help="landing folders; new ones get inferred columns"
    )
    ingest_parser.add_argument("--files-per-batch", type=int, default=1)
    ingest_parser.set_defaults(command=_cmd_ingest)

    train_parser = add_command(
        "train", parents=[lakehouse_parser], help="fit the classifier and score gold"
    )
    train_parser.add_argument("labels", help="a Parquet table of verdicts")
    train_parser.add_argument(
        "--fraction", type=float, default=1.0, help="the share of gold to fit on"
    )
    train_parser.set_defaults(command=_cmd_train)

    sql_parser = add_command(
        "sql",
        parents=[lakehouse_parser, output_parser],
        help="run SQL on the stored tables",
    )
    sql_parser.add_argument("statement", help="SHOW VIEWS lists the tables")
    sql_parser.set_defaults(command=_cmd_sql)

    query_parser = add_command(
        "query", parents=[output_parser], help="run one query on an extract"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("extract", help="the folder of input tables")
    query_parser.set_defaults(command=_cmd_query)

    add_command("list", help="name and describe the queries").set_defaults(
        command=_cmd_list
    )
    return parser


def _cmd_run(options: argparse.Namespace) -> None:
    sources = [source for source in SOURCES if source.name in options.sources]
    run_medallion(_create_lakehouse(options), sources, options.files_per_batch)


def _cmd_ingest(options: argparse.Namespace) -> None:
    feeds = [get_feed(name) for name in options.feeds]
    print(
        f"{ingest_sources(_create_lakehouse(options), feeds, options.files_per_batch)} rows added"
    )


def _cmd_train(options: argparse.Namespace) -> None:
    lake = _create_lakehouse(options)
    labels_df = lake.spark.read.parquet(options.labels)
    train_on_gold(lake, labels_df, options.fraction)
    store_scores(lake, with_latest_label(lake.gold().read(), labels_df))


def _cmd_sql(options: argparse.Namespace) -> None:
    lake = _create_lakehouse(options)
    lake.create_views()
    _write_or_show(lake.spark.sql(options.statement), options)


def _cmd_query(options: argparse.Namespace) -> None:
    _write_or_show(
        discover_queries()[options.name](create_session(), options.extract), options
    )


def _cmd_list(_: argparse.Namespace) -> None:
    queries = discover_queries().items()
    print(
        "\n".join(
            f"{name:34}{inspect.getdoc(query).splitlines()[0]}"
            for name, query in queries
        )
    )


def _create_lakehouse(options: argparse.Namespace) -> Lakehouse:
    spark = create_session()
    backlog = Extract(spark, options.backlog) if options.backlog else None
    return Lakehouse(spark, options.root, backlog)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)
