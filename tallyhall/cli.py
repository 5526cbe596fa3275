"""Command-line interface: `tallyhall run <job>`, `query <name>`, `read <name>` and `sql`.

Each command's options are generated from the signature of the function it calls.
"""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhall.plans.activity import queries as activity
from tallyhall.plans.activity import stores
from tallyhall.plans.cafe import chain
from tallyhall.plans.cafe import queries as cafe
from tallyhall.plans.car import queries as car
from tallyhall.plans.car import shop
from tallyhall.plans.delivery import preferences, routines
from tallyhall.plans.delivery import queries as delivery
from tallyhall.plans.payroll import payouts, runs
from tallyhall.plans.payroll import queries as payroll
from tallyhall.plans.quality import queries as quality
from tallyhall.session import build_session
from tallyhall.sources.scratch import scratch_path
from tallyhall.sources.warehouse import Warehouse, compact_tables
from tallyhall.streaming import jobs
from tallyhall.streaming import queries as streams

JOBS = {
    "load-car-shop": shop.load_shop,
    "load-cafe-chain": chain.load_chain,
    "payroll-month-end": runs.month_end,
    "payroll-replay": runs.replay_journal,
    "payroll-payout": payouts.pay_out,
    "apply-delivery-requests": routines.apply_requests,
    "refresh-age-report": preferences.refresh_report,
    "store-user-logs": stores.store_logs,
    "stream": jobs.run_stream,
    "compact-tables": compact_tables,
}

READERS = {
    "order-ledger": routines.order_ledger,
    "visitor-actions": stores.visitor_actions,
    "quarter-actions": stores.quarter_actions,
}

QUERIES = {
    name: function
    for module in (car, cafe, payroll, delivery, activity, quality, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def sql(
    spark: SparkSession, statement: str, input_dir: str = "", warehouse_dir: str = ""
) -> DataFrame:
    """Show or store the result of a Spark SQL query.

    The query can reference the input tables and any tables published to the warehouse directory.
    """
    warehouse = Warehouse(
        spark, warehouse_dir or scratch_path(spark, "empty"), input_dir
    )
    warehouse.snapshot().create_views()
    return spark.sql(statement)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    function = args["function"]
    spark = build_session()
    result = function(
        spark, **{p.name: args[p.name] for p in _get_job_parameters(function)}
    )
    if isinstance(result, Warehouse):
        print(f"Published in {result.location}:", *result.snapshot().names, sep="\n  ")
    elif args["save_to"]:
        result.filter(args["where"]).write.parquet(args["save_to"])
    else:
        result.filter(args["where"]).show(args["rows"], truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and query."""
    parser = argparse.ArgumentParser("tallyhall")
    subparsers = parser.add_subparsers(required=True)
    for group_name, help_text, functions in (
        ("run", "Run a job that keeps its tables in an output folder.", JOBS),
        ("query", "Show or store the result of a named query.", QUERIES),
        ("read", "Look something up in a job's output folder.", READERS),
    ):
        group_parser = subparsers.add_parser(group_name, help=help_text)
        group_subparsers = group_parser.add_subparsers(required=True, metavar="NAME")
        for name, function in functions.items():
            _add_command(group_subparsers, name, function)
    _add_command(subparsers, "sql", sql)
    return parser


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(function, eval_str=True).parameters.values())[1:]


def _add_command(subparsers: argparse.Action, name: str, function: Callable) -> None:
    docstring = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    parser.set_defaults(function=function)
    for parameter in _get_job_parameters(function):
        item_types = typing.get_args(parameter.annotation)
        arg_type = item_types[0] if item_types else parameter.annotation
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            *["--warehouse-dir"] * (name in QUERIES and parameter.name == "input_dir"),
            type=date.fromisoformat if arg_type is date else arg_type,
            nargs="+" if item_types else None,
            required=is_required,
            default=parameter.default,
            help=(
                "default: %(default)s"
                if parameter.default and not is_required
                else None
            ),
        )
    if typing.get_type_hints(function)["return"] is DataFrame:
        parser.add_argument(
            "--where", default="true", help="a SQL condition on the result"
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        parser.add_argument(
            "--save-to", help="write all rows to this new Parquet folder instead"
        )
