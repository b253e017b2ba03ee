"""Concurrency and retry helpers for job steps."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so one action's straggler tasks overlap with the other actions.

    Results are returned in submission order. If a step fails, its error is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def with_retries(
    name: str, step: Callable[[], Result], retries: int, delay_s: float
) -> Result:
    """Run `step`, retrying up to `retries` times on failure. An error on the final attempt propagates."""
    for attempt in range(1, retries + 1):
        try:
            return step()
        except Exception as error:
            # Log only the exception type, because connection error messages may contain credentials.
            log.warning(
                "%s failed with %s; retry %d of %d",
                name,
                type(error).__name__,
                attempt,
                retries,
            )
            time.sleep(delay_s)
    return step()
