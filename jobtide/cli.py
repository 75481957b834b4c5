"""Command-line interface with one subcommand per job in ``jobtide.plans``, plus ``sql``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics.display import outline, format_with_units
from jobtide.analytics.marts import publish_marts
from jobtide.plans import (
    crawl,
    end_to_end,
    exports,
    load,
    market,
    marts,
    model,
    quality,
    skills,
    streams,
)
from jobtide.quality.constraints import ConstraintError
from jobtide.session import build_session
from jobtide.sources.store import ResumeError, Store

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        end_to_end,
        crawl,
        exports,
        load,
        marts,
        market,
        skills,
        quality,
        model,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


class _ReadQuestions(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(
            namespace,
            self.dest,
            {path.stem: path.read_text("utf-8") for path in values},
        )


# argparse settings for each optional job parameter.
_OPTIONS = {
    "load_time": {
        "type": datetime.fromisoformat,
        "help": "created_at of new rows (default: now)",
    },
    "csv_dir": {"help": "folder of CSV exports to analyse"},
    "stored_dir": {
        "help": "folder of the stored tables to start from (default: the input)"
    },
    "cut_offs": {
        "type": datetime.fromisoformat,
        "nargs": "*",
        "help": "times between deliveries",
    },
    "unpack": {
        "action": argparse.BooleanOptionalAction,
        "help": "restore archived files first",
    },
    "database": {"help": "also save the views in this database of the catalog"},
    "model_dir": {"help": "output folder of employment_model_train"},
    "every": {
        "help": "keep running and look for new files at this interval, e.g. '1 minute'"
    },
    "extra_questions": {
        "type": Path,
        "nargs": "+",
        "action": _ReadQuestions,
        "help": "SQL files",
    },
    "strip_fragment": {
        "action": "store_true",
        "help": "treat comment links as their page",
    },
    "whole_word": {
        "action": "store_true",
        "help": "ignore keywords inside longer words",
    },
    "limit": {"type": int, "help": "how many leaders to list"},
    "steps": {"type": int, "help": "how many skills to choose"},
    "min_pct": {"type": int, "help": "least share of all postings, in percent"},
    "query": {"required": True, "help": "Spark SQL text"},
}


def sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run an ad hoc SQL query against the stored tables and marts."""
    publish_marts(spark, data_dir)
    return spark.sql(query)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "jobtide", description="Job-posting analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {**JOBS, "sql": sql}.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%").replace("``", "")
        command = subparsers.add_parser(
            name, help=summary, description=docstring.replace("``", "")
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        command.add_argument(
            "--output", help="folder to publish to; without it nothing is kept"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        command.add_argument(
            "--units", action="store_true", help="print shares and counts as text"
        )
        command.add_argument(
            "--outline", action="store_true", help="print row count and columns"
        )
        for option in _OPTIONS:
            if option in inspect.signature(job).parameters:
                flag = "--" + option.replace("_", "-")
                command.add_argument(
                    flag, default=argparse.SUPPRESS, **_OPTIONS[option]
                )
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job, output = args.job, args.output
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.input, output_dir=output, **options)
    else:
        result = job(spark, args.input, **options)
        if output:
            result = (
                Store(spark, output).publish({job.__name__: result}).read(job.__name__)
            )

    if args.outline:
        print(outline(result))
    if args.show:
        (format_with_units(result) if args.units else result).show(
            args.show, truncate=40
        )
    if output:
        store = Store(spark, output)
        for name in store.names:
            print(f"{name}: {', '.join(store.paths(name))}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then print a preview of its result and its output paths."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("jobtide").setLevel(logging.INFO)
    try:
        _run(build_session(args.master), args)
    except (
        FileNotFoundError,
        AnalysisException,
        ConstraintError,
        ResumeError,
    ) as error:
        sys.exit(f"jobtide: {str(error).strip()}")
