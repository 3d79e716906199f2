"""The command line: run the study, load or check a folder of CSV files, or run any job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cohortkit import plans, streaming
from cohortkit.plans.saved_models import score_with_saved
from cohortkit.plans.study import run_published_study, run_study
from cohortkit.plans.uploads import Load, audit_folder, load_folder
from cohortkit.runtime import scratch_space
from cohortkit.session import build_session
from cohortkit.sources.store import StoredTable, store
from cohortkit.streaming.intake import ingest_folder


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover batch and streaming jobs (public functions taking ``(spark, data_dir)``), keyed by name."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
        if not module.name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _parameter_names(function)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if (
        args.command == "run"
        and args.folder
        and "folder" not in _parameter_names(jobs()[args.job])
    ):
        parser.error(
            f"{args.job} keeps nothing in a folder; use --output to store its result"
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cohortkit").setLevel(logging.INFO)
    _run_command(build_session(args.master), args).show(args.rows, truncate=60)


def _parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "study":
            return run_study(spark, args.csv_folder, args.output_folder).orderBy(
                "section", "item"
            )
        case "restudy":
            return run_published_study(spark, args.published_folder).orderBy(
                "report", "item"
            )
        case "score":
            scored_df = score_with_saved(
                args.model_folder, spark.read.parquet(args.parquet_path)
            )
            return store(scored_df, args.output_folder)
        case "load":
            return load_folder(spark, args.csv_folder, args.output_folder).patients
        case "ingest":
            return Load(
                ingest_folder(spark, args.csv_folder, args.folder).catch_up()
            ).patients
        case "audit":
            return audit_folder(spark, args.csv_folder)
        case "show":
            return StoredTable(spark, args.table_folder).read()
        case _:
            job = partial(
                jobs()[args.job],
                spark,
                args.data_dir,
                *([args.folder] if args.folder else []),
            )
            if not args.output:
                return job()
            with scratch_space(spark):
                return store(job(), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortkit", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    parser.add_argument(
        "--rows", type=int, default=60, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command(
        "study",
        "run the whole study on a folder of CSV files",
        "csv_folder",
        "output_folder",
    )
    add_command(
        "restudy",
        "run the reports and models on a published analysis table",
        "published_folder",
    )
    add_command(
        "score",
        "score raw rows with a saved model",
        "model_folder",
        "parquet_path",
        "output_folder",
    )
    add_command(
        "load",
        "load CSV files into a typed table and a quarantine",
        "csv_folder",
        "output_folder",
    )
    add_command(
        "ingest",
        "add the CSV files that are new since the last run",
        "csv_folder",
        "folder",
    )
    add_command("audit", "count the good and bad lines of each CSV file", "csv_folder")
    add_command("show", "print a stored result", "table_folder")
    add_command("jobs", "list the jobs that can be run")
    run_parser = add_command("run", "run one job on the registry's Parquet tables")
    run_parser.add_argument("job", choices=sorted(jobs()), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--folder",
        help="where the job keeps its tables, models and progress between runs",
    )
    run_parser.add_argument("--output", help="store the result in this folder")
    return parser
