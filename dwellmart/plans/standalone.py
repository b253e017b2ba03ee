"""Standalone page load for containers: configured from the environment, without truncating titles or addresses."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dwellmart.plans.load import LoadOptions, load_pages
from dwellmart.plans.settings import LoadSettings, prepare_history_copy_settings
from dwellmart.records.rules import DESCRIPTION_LIMITS


def load_from_environment(
    spark: SparkSession, environment: Mapping[str, str] = os.environ
) -> DataFrame:
    """Run the page load configured by the `DWELLMART_*` variables and return the appended rows.

    A missing setting or target fails before anything is written, and a failed write is not retried.
    """
    settings = LoadSettings.from_mapping(spark, environment)
    options = LoadOptions(site=settings.site, text_limits=DESCRIPTION_LIMITS)
    return load_pages(
        settings.search_pages,
        settings.listing_pages,
        settings.target,
        settings.work_dir,
        options,
    )


def standalone_listing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standalone load on the pages in `data_dir` and a copy of its history table."""
    return load_from_environment(
        spark, prepare_history_copy_settings(spark, data_dir, "standalone_listing_load")
    )
