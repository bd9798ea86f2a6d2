"""The command line: ``python -m orderlake <command> ...``."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.facts import bind_all_versions, bind_single_version
from orderlake.plans import maintenance
from orderlake.plans.audits import run_audits
from orderlake.plans.gold import MART_NAMES, run_gold
from orderlake.plans.repairs import backfill_fact_keys, repair_facts
from orderlake.plans.runs import extend_warehouse, refresh_warehouse
from orderlake.plans.warehouse import Warehouse
from orderlake.queries import cleansing, dimensions, facts, marts, models, quality
from orderlake.session import build_session
from orderlake.sources.table import Table

_LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of ``orderlake.queries`` that turn a data folder into a DataFrame, by name."""
    signature = {"spark": "SparkSession", "data_dir": "str", "return": "DataFrame"}
    return {
        name: function
        for module in (cleansing, dimensions, facts, marts, models, quality)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__ == signature
        and not name.startswith("_")
    }


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild every table from exports that hold all orders."""
    bind = bind_single_version if args.single_version else bind_all_versions
    folders = (args.drop, args.archive, args.warehouse)
    refresh_warehouse(
        spark, *folders, run_date=args.run_date, bind=bind, **_get_run_options(args)
    )


def extend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add exports that hold new orders to the tables, as one more load."""
    folders = (args.drop, args.archive, args.warehouse)
    extend_warehouse(spark, *folders, **_get_run_options(args))


def _get_run_options(args: argparse.Namespace) -> dict:
    return {
        "any_layout": args.any_layout,
        "marts": args.marts,
        "log_files": args.log_files,
    }


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write gold marts and model scores from the star; all of them unless some are named."""
    run_gold(Warehouse(spark, args.warehouse), args.marts or MART_NAMES)


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the quality reports on bronze and the star."""
    run_audits(Warehouse(spark, args.warehouse))


def maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge small files in bronze and the star, and print the folders that are safe to remove."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.compact_tables([warehouse.bronze, *warehouse.growing_tables])
    for table in (
        warehouse.bronze,
        *warehouse.star.values(),
        *warehouse.marts().values(),
    ):
        if table.store.exists(table.replaced_path):
            print(table.replaced_path)


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove repeated facts, move misplaced ones and, given their names, fill null keys."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.names:
        backfill_fact_keys(warehouse, spark.read.parquet(args.names))
    repair_facts(warehouse.fact_sales)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a table to a new folder, in any format that Spark writes."""
    table = Table(spark, args.table)
    writer = table.read().write.option("header", True)
    writer.save(args.output, args.format, partitionBy=table.partition_column())


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet inputs."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderlake", description="A layered order warehouse."
    )
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    parser.add_argument(
        "--log-file", help="append the run's messages here, not to the console"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(folder, help=f"the {folder} folder")
        return options

    refreshing = command(refresh, "drop", "archive", "warehouse")
    refreshing.add_argument(
        "--single-version",
        action="store_true",
        help="one fact per line, even on change days",
    )
    refreshing.add_argument(
        "--run-date",
        type=datetime.date.fromisoformat,
        help="the partition of files without an order date column; default: today",
    )
    extending = command(extend, "drop", "archive", "warehouse")
    for options in (refreshing, extending):
        options.add_argument(
            "--any-layout",
            action="store_true",
            help="also load files with other columns, by name",
        )
        options.add_argument(
            "--log-files",
            action="store_true",
            help="record every file in the table file_log",
        )
    for options in (refreshing, extending, command(publish, "warehouse")):
        options.add_argument(
            "--marts",
            nargs="+",
            default=(),
            choices=MART_NAMES,
            metavar="MART",
            help="%(choices)s",
        )
    command(audit, "warehouse")
    command(maintain, "warehouse")
    command(repair, "warehouse").add_argument(
        "--names", help="Parquet rows of order_no, customer_name and product_name"
    )
    command(export, "table", "output").add_argument(
        "--format",
        default="parquet",
        help="any that Spark can write; default: %(default)s",
    )
    querying = command(query)
    queries = discover_queries()
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in queries.items()
    )
    querying.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    querying.add_argument("data_dir", help="the folder that holds the inputs")
    querying.add_argument(
        "--output", help="a new folder for the result; else some rows are shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failing stage raises its error, and so ends the process with it."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format=_LOG_FORMAT, filename=args.log_file)
    logging.getLogger("orderlake").setLevel(logging.INFO)
    args.run(build_session(args.master), args)
