"""Source and target settings for a load, given as environment variables or a JSON object with the same keys."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dwellmart.functions.urls import DEFAULT_SITE
from dwellmart.plans.load import copy_history
from dwellmart.sources.inputs import read_path, table_path
from dwellmart.sources.targets import (
    CatalogTarget,
    FolderTarget,
    HistoryTarget,
    WarehouseTarget,
)
from dwellmart.sources.workspace import new_work_dir

SEARCH_PAGES = "DWELLMART_SEARCH_PAGES"
LISTING_PAGES = "DWELLMART_LISTING_PAGES"
WORK_DIR = "DWELLMART_WORK_DIR"
SITE = "DWELLMART_SITE"
TARGET_PATH = "DWELLMART_TARGET_PATH"
TARGET_TABLE = "DWELLMART_TARGET_TABLE"
JDBC_URL = "DWELLMART_JDBC_URL"
JDBC_USER = "DWELLMART_JDBC_USER"
JDBC_PASSWORD = "DWELLMART_JDBC_PASSWORD"
JDBC_OPTIONS = "DWELLMART_JDBC_OPTIONS"
RECIPIENT = "DWELLMART_RECIPIENT"


class SettingsError(ValueError):
    """Raised for missing, malformed or conflicting settings. The message includes their names, never their values."""


@dataclass(frozen=True)
class LoadSettings:
    """The configured sources, target and work directory of a load."""

    search_pages: DataFrame
    listing_pages: DataFrame
    target: HistoryTarget
    work_dir: str
    site: str
    recipient: str | None

    @classmethod
    def from_mapping(
        cls, spark: SparkSession, settings: Mapping[str, str]
    ) -> LoadSettings:
        """Validate the settings and open the sources and target, without writing anything."""
        search_path, listing_path, work_dir = _require_settings(
            settings, SEARCH_PAGES, LISTING_PAGES, WORK_DIR
        )
        return cls(
            target=open_target(spark, settings),
            search_pages=read_path(spark, search_path, "search_pages"),
            listing_pages=read_path(spark, listing_path, "listing_pages"),
            work_dir=work_dir.rstrip("/"),
            site=settings.get(SITE) or DEFAULT_SITE,
            recipient=settings.get(RECIPIENT) or None,
        )

    @classmethod
    def from_json(cls, spark: SparkSession, settings_json: str) -> LoadSettings:
        """Like `from_mapping`, but parse the settings from a JSON string."""
        settings = json.loads(settings_json)
        if not isinstance(settings, dict):
            raise SettingsError("the settings must be a JSON object")
        return cls.from_mapping(spark, settings)


def open_target(spark: SparkSession, settings: Mapping[str, str]) -> HistoryTarget:
    """Open the configured history target: a folder, a catalog table or, given a JDBC URL, a warehouse table."""
    if bool(settings.get(TARGET_PATH)) == bool(settings.get(TARGET_TABLE)):
        raise SettingsError(f"set exactly one of {TARGET_PATH} and {TARGET_TABLE}")
    if settings.get(TARGET_PATH):
        return FolderTarget(spark, settings[TARGET_PATH])
    if settings.get(JDBC_URL):
        connection_args = _require_settings(
            settings, TARGET_TABLE, JDBC_URL, JDBC_USER, JDBC_PASSWORD
        )
        return WarehouseTarget(
            spark,
            *connection_args,
            options=_parse_jdbc_options(settings.get(JDBC_OPTIONS) or {}),
        )
    return CatalogTarget(spark, settings[TARGET_TABLE])


def prepare_history_copy_settings(
    spark: SparkSession, data_dir: str, job_name: str
) -> dict[str, str]:
    """Copy the history in `data_dir` to a new work directory; return settings that load the pages into the copy."""
    work_dir = new_work_dir(spark, job_name)
    return {
        SEARCH_PAGES: table_path(data_dir, "search_pages"),
        LISTING_PAGES: table_path(data_dir, "listing_pages"),
        TARGET_PATH: copy_history(spark, data_dir, work_dir).table.folder.path,
        WORK_DIR: work_dir,
    }


def _parse_jdbc_options(raw_options: str | Mapping) -> dict[str, str]:
    """Parse extra JDBC options, such as `partitionColumn` and its bounds, from a mapping or JSON string."""
    options = json.loads(raw_options) if isinstance(raw_options, str) else raw_options
    if not isinstance(options, Mapping):
        raise SettingsError(f"{JDBC_OPTIONS} must be a JSON object")
    return {name: str(value) for name, value in options.items()}


def _require_settings(settings: Mapping[str, str], *names: str) -> list[str]:
    missing = [name for name in names if not settings.get(name)]
    if missing:
        raise SettingsError(f"missing settings: {', '.join(missing)}")
    return [settings[name] for name in names]
