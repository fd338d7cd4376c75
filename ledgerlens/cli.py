"""The command line: run the batch jobs on CSV exports, score new ones, or run a query."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerlens.plans.end_to_end import JOBS, Lake
from ledgerlens.queries.catalog import all_queries
from ledgerlens.session import build_session


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__)
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", parents=[spark_parser], help="run the batch jobs on CSV exports"
    )
    run.add_argument("source", help="a CSV export, or a folder of them")
    run.add_argument(
        "output", help="the folder for layers, reports, the risk mart and the model"
    )
    run.add_argument(
        "--jobs", nargs="+", choices=JOBS, default=JOBS, help="default: all"
    )
    run.add_argument(
        "--resume", action="store_true", help="skip the jobs that have finished"
    )
    run.set_defaults(command=_run_command)

    score = commands.add_parser(
        "score", parents=[spark_parser], help="score new CSV exports"
    )
    score.add_argument("source", help="a CSV export, or a folder of them")
    score.add_argument("lake", help="the output folder of an earlier run")
    score.add_argument(
        "output", help="the Parquet folder to replace with the scored rows"
    )
    score.set_defaults(command=_score_command)

    query = commands.add_parser(
        "query", parents=[spark_parser], help="run one ready-made query"
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="the folder of the input tables")
    query.add_argument(
        "--output", help="a new folder for the result as Parquet; default: show it"
    )
    query.set_defaults(command=_query_command)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_command
    )
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(settings=dict(options.conf))


def _run_command(options: argparse.Namespace) -> None:
    jobs_run = Lake(_create_session(options), options.output).run(
        options.source, options.jobs, options.resume
    )
    print(
        f"built in {options.output}: {', '.join(jobs_run) or 'nothing, all jobs were finished'}"
    )


def _score_command(options: argparse.Namespace) -> None:
    scored = Lake(_create_session(options), options.lake).score(
        options.source, options.output
    )
    print(f"scored {scored.count()} new transactions into {options.output}")


def _query_command(options: argparse.Namespace) -> None:
    result = all_queries()[options.name](_create_session(options), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _list_command(_options: argparse.Namespace) -> None:
    lines = (f"{name:30} {query.__doc__}\n" for name, query in all_queries().items())
    sys.stdout.write("".join(lines))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerlens").setLevel(logging.INFO)
    options.command(options)
