"""Load crawled property listings into a history table and analyse them."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dwellmart.digest.preferences import DEFAULT_PREFERENCES
from dwellmart.history.adhoc import run_sql
from dwellmart.history.compaction import MIN_AGE_DAYS, compact_history
from dwellmart.history.export import export_as_text
from dwellmart.jobs import all_jobs
from dwellmart.plans.daily import DailyPipeline
from dwellmart.plans.load import load_records
from dwellmart.plans.settings import open_target
from dwellmart.plans.standalone import load_from_environment
from dwellmart.session import build_session
from dwellmart.sources.inputs import read_path
from dwellmart.sources.schemas import LISTING_HISTORY
from dwellmart.sources.tables import BATCH, MissingTableError
from dwellmart.sources.targets import FolderTarget
from dwellmart.streaming.pages import load_landed_runs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show its result, or write it to the new directory given by `--output`."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in all_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("dwellmart").setLevel(logging.INFO)
    try:
        result = options.action(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (ValueError, MissingTableError, FileExistsError, AnalysisException) as exc:
        raise SystemExit(f"dwellmart: {exc}") from exc
    if result is not None and options.output:
        result.write.save(options.output, format=options.format, header=True)
    elif result is not None:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master; leave out under spark-submit")
    common.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    common.add_argument(
        "--format", default="parquet", choices=("parquet", "orc", "json", "csv")
    )
    parser = argparse.ArgumentParser(prog="dwellmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    subparsers.add_parser("list", help="List the jobs that `run` knows.")
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="further arguments of the job, as JSON",
    )
    create_parser = add_command("create-history", _create_history)
    create_parser.add_argument("path")
    create_parser.add_argument("--copy-of", help="Parquet data to start with")
    add_command("load", _load_pages)
    daily_parser = add_command("daily", _run_daily)
    daily_parser.add_argument(
        "settings_file", type=Path, help="a JSON object with the DWELLMART_* settings"
    )
    daily_parser.add_argument(
        "--preferences", default=DEFAULT_PREFERENCES, help="default: %(default)s"
    )
    daily_parser.add_argument(
        "--unattended",
        action="store_true",
        help="give a failed run up and go on with the next",
    )
    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("path")
    compact_parser.add_argument(
        "--age-days", type=int, default=MIN_AGE_DAYS, help="default: %(default)s"
    )
    add_command("export", _export).add_argument("path")
    catch_up_parser = add_command("catch-up", _catch_up)
    catch_up_parser.add_argument("records", help="Parquet data of scraped records")
    catch_up_parser.add_argument("work_dir")
    load_landed_parser = add_command("load-landed", _load_landed)
    load_landed_parser.add_argument("landing_dir")
    load_landed_parser.add_argument("work_dir")
    sql_parser = add_command("sql", _run_sql_query)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="values of the :name markers, as JSON",
    )
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job on the tables in a data directory."""
    return all_jobs()[options.job](spark, options.data_dir, **options.parameters)


def _create_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a history table directory for loads to append to."""
    initial_rows = (
        spark.read.parquet(options.copy_of)
        if options.copy_of
        else spark.createDataFrame([], LISTING_HISTORY)
    )
    FolderTarget(spark, options.path).create(initial_rows.drop(BATCH))


def _load_pages(spark: SparkSession, _: argparse.Namespace) -> DataFrame:
    """Load stored pages using settings from the environment, without truncating titles."""
    return load_from_environment(spark)


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the pending runs and write a digest for each."""
    pipeline = DailyPipeline.from_json(
        spark, options.settings_file.read_text(encoding="utf-8"), options.preferences
    )
    return pipeline.run_unattended() if options.unattended else pipeline.run()


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact small files for older load dates in a history table directory."""
    return compact_history(FolderTarget(spark, options.path), options.age_days).orderBy(
        "process_dt"
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the history table configured in the environment as comma-separated text."""
    export_as_text(open_target(spark, os.environ).read(), options.path)


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load scraped records into the history table configured in the environment."""
    records = read_path(spark, options.records, "scraped_listings")
    return load_records(records, open_target(spark, os.environ), options.work_dir)


def _load_landed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load newly landed runs into the history table configured in the environment."""
    load_landed_runs(
        spark, options.landing_dir, open_target(spark, os.environ), options.work_dir
    )


def _run_sql_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Query the history table configured in the environment, exposed as the listing_history view."""
    return run_sql(
        open_target(spark, os.environ).read(), options.statement, options.parameters
    )
