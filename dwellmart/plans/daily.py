"""Daily pipeline: backfill late-arriving pages, load pending runs, query the latest batch, write the digest.

All steps work from persisted state and are idempotent, so retries and reruns never duplicate a row or an email.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit, when

from dwellmart.crawl.extraction import SUCCESS_CONDITION
from dwellmart.digest.latest import DIGEST_COLUMNS
from dwellmart.digest.message import (
    with_mail_headers,
    fill_empty_digests,
    link_pages,
    summarize,
    with_body,
)
from dwellmart.digest.preferences import (
    DEFAULT_PREFERENCES,
    meets_minimums,
    minimums_from_json,
)
from dwellmart.plans.journal import RunJournal
from dwellmart.plans.load import LoadOptions, load_pages
from dwellmart.plans.settings import LoadSettings, prepare_history_copy_settings
from dwellmart.sources.tables import KeyedTable
from dwellmart.sources.targets import HistoryTarget
from dwellmart.sources.workspace import (
    checkpoint,
    scratch_scope,
    create_small_dataframe,
)

# Pipeline tables in the work directory, stored alongside the load and journal tables.
DIGESTS = "run_digests"
DIGEST_PAGES = "run_digest_pages"
PAGES_SEEN = "pages_seen"
RETRIES = 3
RETRY_DELAY_S = 60.0


class DailyPipeline:
    """The daily pipeline's steps and tables. Only lists of runs, a few per day, are collected to the driver."""

    def __init__(
        self,
        settings: LoadSettings,
        minimums: Mapping[str, int],
        retries: int,
        retry_delay_s: float,
    ):
        self.settings, self.minimums = settings, minimums
        self.spark = settings.search_pages.sparkSession
        work_dir = settings.work_dir
        self.journal = RunJournal(
            self.spark, work_dir, settings.recipient, retries, retry_delay_s
        )
        self.digests = KeyedTable(self.spark, f"{work_dir}/{DIGESTS}", ["run_ts"])
        self.digest_pages = KeyedTable(
            self.spark, f"{work_dir}/{DIGEST_PAGES}", ["run_ts", "page_no"]
        )
        self.pages_seen = KeyedTable(self.spark, f"{work_dir}/{PAGES_SEEN}", ["run_ts"])
        self.all_runs = settings.search_pages.select("run_ts").distinct()

    @classmethod
    def from_json(
        cls,
        spark: SparkSession,
        settings_json: str,
        preferences_json: str = DEFAULT_PREFERENCES,
        retries: int = RETRIES,
        retry_delay_s: float = RETRY_DELAY_S,
    ) -> DailyPipeline:
        """Create a pipeline from JSON strings of its settings and the recipient's preferences."""
        settings = LoadSettings.from_json(spark, settings_json)
        return cls(
            settings, minimums_from_json(preferences_json), retries, retry_delay_s
        )

    def run(self) -> DataFrame:
        """Process all runs without a digest together, and return the digests of all runs in the input.

        A step that exhausts its retries raises its error, and the next call retries the affected runs.
        """
        self.catch_up()
        if pending_runs := self._runs_missing_from(self.digests):
            self._process(pending_runs)
        return self._of_all_runs(
            self.digests.read()
            if self.digests.exists()
            else self.digest(*self.latest([]))
        )

    def run_unattended(self) -> DataFrame:
        """Process runs without an email one at a time, and return the outcomes of all runs in the input.

        A step that exhausts its retries fails only its own run, which gets a failure notification and is not rerun.
        """
        self.journal.tolerate(self.catch_up)
        for run in self._runs_missing_from(self.journal.outbox):
            self.journal.tolerate(partial(self._process, [run]))
        counts_df = (
            self.settings.target.read_with_origin()
            .groupBy(col("appended_by").alias("run_ts"))
            .count()
        )
        outcomes_df = self._of_all_runs(self.journal.outcomes()).join(
            counts_df, "run_ts", "left"
        )
        return outcomes_df.withColumnRenamed("count", "n_appended").fillna(
            {"n_appended": 0}
        )

    def catch_up(self) -> DataFrame:
        """Reload completed runs that have late-arriving pages, and return the appended rows.

        Existing rows and digests are left unchanged.
        """
        late_runs = []
        if self.digests.exists() and self.pages_seen.exists():
            changed_df = self._page_counts().join(
                self.pages_seen.read(), ["run_ts", "n_pages"], "left_anti"
            )
            late_runs = _collect_runs(
                changed_df.join(self.digests.read(), "run_ts", "left_semi")
            )
        if not late_runs:
            return self.settings.target.read().limit(0)
        return self.journal.attempt(
            "catch_up", late_runs, partial(self.load, late_runs, reloading=True)
        )

    def load(self, runs: Sequence[datetime], reloading: bool = False) -> DataFrame:
        """Run the `load` step: append the runs' new listings and record each run's page count."""
        settings = self.settings
        run_filter = _is_in_runs(runs)
        page_dfs = settings.search_pages.filter(
            run_filter
        ), settings.listing_pages.filter(run_filter)
        options = LoadOptions(site=settings.site, reloading=reloading)
        appended_df = load_pages(*page_dfs, settings.target, settings.work_dir, options)
        self.pages_seen.upsert(self._page_counts().filter(run_filter))
        return appended_df

    def latest(self, runs: Sequence[datetime]) -> tuple[DataFrame, DataFrame]:
        """Run the `latest` step; see `get_latest_batch_per_run`."""
        return get_latest_batch_per_run(self.spark, runs, self.settings.target)

    def digest(self, runs: DataFrame, batches_df: DataFrame) -> DataFrame:
        """Run the `digest` step: write each run's link pages, its email and finally the digest that marks it done."""
        pages_df = self.digest_pages.upsert(
            link_pages(batches_df.filter(meets_minimums(self.minimums)), ["run_ts"])
        )
        summaries_df = fill_empty_digests(
            runs.join(summarize(batches_df, pages_df, ["run_ts"]), "run_ts", "left")
        )
        messages_df = checkpoint(
            with_mail_headers(
                with_body(summaries_df, self.minimums), self.settings.recipient
            )
        )
        self.journal.post(messages_df)
        return self.digests.upsert(messages_df)

    def _process(self, runs: Sequence[datetime]) -> None:
        with scratch_scope():
            self.journal.attempt("load", runs, partial(self.load, runs))
            latest_dfs = self.journal.attempt(
                "latest", runs, partial(self.latest, runs)
            )
            self.journal.attempt("digest", runs, partial(self.digest, *latest_dfs))

    def _page_counts(self) -> DataFrame:
        pages_df = self.settings.search_pages.unionByName(
            self.settings.listing_pages, allowMissingColumns=True
        )
        return pages_df.groupBy("run_ts").agg(
            count_if(expr(SUCCESS_CONDITION)).alias("n_pages")
        )

    def _runs_missing_from(self, table: KeyedTable) -> list[datetime]:
        return _collect_runs(
            self.all_runs.join(table.read(), "run_ts", "left_anti")
            if table.exists()
            else self.all_runs
        )

    def _of_all_runs(self, df: DataFrame) -> DataFrame:
        return df.join(self.all_runs, "run_ts", "left_semi")


def run_daily_chain(
    spark: SparkSession,
    settings_json: str,
    preferences_json: str = DEFAULT_PREFERENCES,
    retries: int = RETRIES,
    retry_delay_s: float = RETRY_DELAY_S,
) -> DataFrame:
    """Create a pipeline from JSON settings and recipient preferences, and run it; see `DailyPipeline.run`."""
    return DailyPipeline.from_json(
        spark, settings_json, preferences_json, retries, retry_delay_s
    ).run()


def get_latest_batch_per_run(
    spark: SparkSession, runs: Sequence[datetime], target: HistoryTarget
) -> tuple[DataFrame, DataFrame]:
    """Get the latest batch as of the end of each of the loaded `runs`.

    Returns one row per run with `n_appended` and the latest `process_dt`, and the batch rows for each run.
    Reads only the dates from the first run onwards, plus the last date before it.
    """
    history_df = target.read_with_origin()
    start_date = min(runs, default=datetime.max).date()
    recent_df = history_df.filter(col("process_dt") >= start_date)
    grouped_by_run = recent_df.groupBy(
        when(_is_in_runs(runs, "appended_by"), col("appended_by"))
    )
    run_stats = {
        run: (n, day)
        for run, n, day in grouped_by_run.agg(count("*"), F.max("process_dt")).collect()
    }
    latest_date: date | None = (
        run_stats[None][1] if None in run_stats else target.last_day_before(start_date)
    )
    rows = []
    for run in sorted(runs):
        n_appended, day = run_stats.get(run, (0, None))
        latest_date = max(filter(None, (latest_date, day)), default=None)
        rows.append((run, n_appended, latest_date))
    outcomes_df = create_small_dataframe(
        spark, rows, "run_ts timestamp_ntz, n_appended bigint, process_dt date"
    )
    batches_df = (
        history_df.filter(col("process_dt").isin([day for *_, day in rows if day]))
        .join(broadcast(outcomes_df), "process_dt")
        .filter(
            expr("appended_by IS NULL OR appended_by <= run_ts")
            | ~_is_in_runs(runs, "appended_by")
        )
        .select("run_ts", *DIGEST_COLUMNS)
        .distinct()
    )
    return outcomes_df, checkpoint(batches_df)


def daily_load_and_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on the pages in `data_dir` and a copy of its history; return one digest per run."""
    settings = json.dumps(
        prepare_history_copy_settings(spark, data_dir, "daily_load_and_digest")
    )
    digests_df = run_daily_chain(spark, settings, retry_delay_s=1.0)
    return digests_df.select(
        "run_ts", "n_appended", "process_dt", "n_new", "n_match", "links"
    )


def _collect_runs(df: DataFrame) -> list[datetime]:
    return sorted(row.run_ts for row in df.select("run_ts").collect())


def _is_in_runs(runs: Sequence[datetime], column: str = "run_ts") -> Column:
    """Build a predicate on literal run timestamps, so that Spark can prune the files of other runs."""
    return col(column).isin([lit(str(run)).cast("timestamp_ntz") for run in runs])
