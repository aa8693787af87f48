"""Command-line interface. Each report and job is a subcommand, with its keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.catalog import QUERIES
from wardlens.session import build_session
from wardlens.sources.outputs import PublishedTables, Run
from wardlens.sources.tables import Source, Tables
from wardlens.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig

_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {"type": str},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
}


def _keyword_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    keyword_only = [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
    return [parameter for parameter in keyword_only if parameter.name != "pace"]


def _accepts_parameter(query: Callable[..., DataFrame], parameter_name: str) -> bool:
    return parameter_name in inspect.signature(query).parameters


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Hospital analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, *, is_streaming: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.add_argument("source", help="folder of the Parquet extracts")
        command.add_argument(
            "--output", metavar="FOLDER", help="where to store the result"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        if is_streaming:
            command.add_argument(
                "--files-per-batch",
                type=int,
                default=CATCH_UP_TRIGGER.files_per_batch,
                metavar="FILES",
            )
            command.add_argument(
                "--poll-every",
                metavar="INTERVAL",
                help="keep running, for example every '1 minute'",
            )
        else:
            command.add_argument(
                "--published",
                action="store_true",
                help="the source is the output folder of a job",
            )
        command.set_defaults(published=False)
        return command

    add_command(
        "sql", "Run a Spark SQL statement over the 13 declared tables."
    ).add_argument("statement")
    for name, query in QUERIES.items():
        command = add_command(
            name, inspect.getdoc(query), is_streaming=_accepts_parameter(query, "pace")
        )
        for parameter in _keyword_parameters(query):
            option = f"--{parameter.name.replace('_', '-')}"
            argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            command.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **argparse_kwargs,
            )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a parsed command and return its result. With an output directory, return the written result."""
    source: Source = (
        PublishedTables(spark, args.source) if args.published else args.source
    )
    tables = Tables(spark, source, strict=True)
    if args.command == "sql":
        options = {"statement": args.statement}
        tables.register_views()
        result_df = spark.sql(args.statement)
    else:
        query = QUERIES[args.command]
        options = {
            parameter.name: getattr(args, parameter.name)
            for parameter in _keyword_parameters(query)
        }
        if _accepts_parameter(query, "pace"):
            options["pace"] = TriggerConfig(args.files_per_batch, args.poll_every)
        if _accepts_parameter(query, "output_dir"):
            return query(spark, source, args.output, **options)
        result_df = query(spark, tables, **options)

    if args.output is None:
        return result_df
    with Run(args.command, tables, args.output, **options) as run:
        return run.store(args.command, result_df)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    execute(spark, args).show(args.show, truncate=60)
