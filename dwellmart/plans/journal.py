"""Track run outcomes with a log of every step attempt and an outbox holding one email per run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from html import escape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.types import StructType

from dwellmart.digest.message import FAILURE_SUBJECT
from dwellmart.plans.steps import Result, with_retries
from dwellmart.sources.tables import BatchTable, KeyedTable, conform_to_schema
from dwellmart.sources.workspace import create_small_dataframe

log = logging.getLogger(__name__)

STEP_LOG = "step_log"
OUTBOX = "outbox"
ATTEMPT_SCHEMA = "run_ts timestamp_ntz, step string, try_no int, ended_at timestamp, error string, gave_up boolean"
OUTBOX_SCHEMA = "run_ts timestamp_ntz, n_new bigint, n_match bigint, recipient string, subject string, body string"
FAILURE_EMAIL_TEMPLATE = "<html><body><p>The run of {run} failed in the step <b>{step}</b>: {error}</p></body></html>"


class RunJournal:
    """Runs pipeline steps with retries and records the attempts in a work directory."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        recipient: str | None,
        retries: int,
        retry_delay_s: float,
    ):
        self.spark = spark
        self.recipient = recipient
        self.retries = retries
        self.retry_delay_s = retry_delay_s
        self.tries = BatchTable(spark, f"{work_dir}/{STEP_LOG}")
        self.outbox = KeyedTable(spark, f"{work_dir}/{OUTBOX}", ["run_ts"])
        self._recorded_failure: Exception | None = None

    def attempt(
        self, step: str, runs: Sequence[datetime], action: Callable[[], Result]
    ) -> Result:
        """Run a step with retries, logging each attempt. If all fail, runs without an email get a notification."""
        attempts: list[tuple[datetime, str | None]] = []

        def run_and_record() -> Result:
            try:
                result = action()
            except Exception as error:
                attempts.append((datetime.now(UTC), describe_error(error)))
                raise
            attempts.append((datetime.now(UTC), None))
            return result

        try:
            result = with_retries(
                f"the step {step}", run_and_record, self.retries, self.retry_delay_s
            )
        except Exception as error:
            self._log(step, runs, attempts)
            self._notify(step, runs, describe_error(error))
            self._recorded_failure = error
            raise
        self._log(step, runs, attempts)
        return result

    def tolerate(self, action: Callable[[], object]) -> None:
        """Run `action`, suppressing only a step failure that `attempt` has already recorded."""
        try:
            action()
        except Exception as error:
            if error is not self._recorded_failure:
                raise
            log.error(
                "gave up after %s; see %s",
                describe_error(error),
                self.tries.folder.path,
            )

    def post(self, emails_df: DataFrame) -> None:
        """Upsert emails into the outbox, replacing any earlier email for the same run."""
        self.outbox.upsert(
            conform_to_schema(emails_df, StructType.fromDDL(OUTBOX_SCHEMA))
        )

    def outcomes(self) -> DataFrame:
        """Return each run's email, its failed attempt count and, for failure notifications, the failed step."""
        attempts_df = (
            self.tries.read()
            if self.tries.exists()
            else create_small_dataframe(self.spark, [], ATTEMPT_SCHEMA)
        )
        emails_df = (
            self.outbox.read()
            if self.outbox.exists()
            else create_small_dataframe(self.spark, [], OUTBOX_SCHEMA)
        )
        run_stats_df = attempts_df.groupBy("run_ts").agg(
            expr("max_by(step, ended_at) FILTER (WHERE gave_up) AS failed_step"),
            count("error").cast("int").alias("n_failures"),
        )
        failed_step = when(col("subject") == FAILURE_SUBJECT, col("failed_step"))
        return run_stats_df.join(emails_df, "run_ts").withColumn(
            "failed_step", failed_step
        )

    def _log(
        self,
        step: str,
        runs: Sequence[datetime],
        attempts: Sequence[tuple[datetime, str | None]],
    ) -> None:
        rows = [
            (
                run,
                step,
                attempt_no,
                ended_at,
                error,
                error is not None and attempt_no == len(attempts),
            )
            for run in runs
            for attempt_no, (ended_at, error) in enumerate(attempts, start=1)
        ]
        self.tries.append(
            create_small_dataframe(self.spark, rows, ATTEMPT_SCHEMA).coalesce(1)
        )

    def _notify(self, step: str, runs: Sequence[datetime], error: str) -> None:
        bodies = {
            run: FAILURE_EMAIL_TEMPLATE.format(run=run, step=step, error=escape(error))
            for run in runs
        }
        rows = [
            (run, None, None, self.recipient, FAILURE_SUBJECT, body)
            for run, body in bodies.items()
        ]
        emails_df = create_small_dataframe(self.spark, rows, OUTBOX_SCHEMA)
        self.post(
            emails_df.join(self.outbox.read(), "run_ts", "left_anti")
            if self.outbox.exists()
            else emails_df
        )


def describe_error(error: Exception) -> str:
    """Return the exception type and Spark error condition. The message is omitted, as it may contain credentials."""
    condition = error.getCondition() if hasattr(error, "getCondition") else None
    return (
        f"{type(error).__name__} [{condition}]" if condition else type(error).__name__
    )
