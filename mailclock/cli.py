"""Run the library's queries and jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mailclock.jobs.modelling import run_modelling
from mailclock.jobs.preparation import prepare_exports
from mailclock.plans.catalog import discover_queries
from mailclock.session import build_session


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query_kwargs = {"output_dir": args.output_dir} if args.output_dir else {}
    return discover_queries()[args.query](spark, args.data_dir, **query_kwargs)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--conf", action="append", type=_parse_setting, default=[], metavar="KEY=VALUE"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    common.add_argument(
        "--save", help="write the result as Parquet to this new folder instead"
    )

    parser = argparse.ArgumentParser("mailclock", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run a query on a folder of tables"
    )
    run_parser.add_argument("query", choices=discover_queries(), metavar="query")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output-dir", help="where a query that stores tables keeps them"
    )
    run_parser.set_defaults(action=_run_query)

    for name, job in {"prepare": prepare_exports, "model": run_modelling}.items():
        job_parser = subparsers.add_parser(
            name, parents=[common], help=job.__doc__.splitlines()[0]
        )
        job_parser.add_argument("input_dir")
        job_parser.add_argument("output_dir")
        job_parser.set_defaults(
            action=lambda spark, args, job=job: job(
                spark, args.input_dir, args.output_dir
            )
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32} {query.__doc__.splitlines()[0]}")
        return
    if args.command == "run" and args.output_dir:
        if (
            "output_dir"
            not in inspect.signature(discover_queries()[args.query]).parameters
        ):
            parser.error(
                f"{args.query} stores no tables; use --save to keep its result"
            )

    result = args.action(build_session(args.master, dict(args.conf)), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows)
