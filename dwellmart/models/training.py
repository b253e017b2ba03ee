"""Time-based train/test split shared by the supervised models: train on older listings, test on recent ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, lit

from dwellmart.history.views import get_earliest_rows, get_latest_load_day
from dwellmart.sources.workspace import Folder

log = logging.getLogger(__name__)

RECENT_DAYS = 30
PRIOR_FILE = "prior.txt"


def get_listings_with_recency(history: DataFrame, *columns: str) -> DataFrame:
    """Return each listing's earliest row, flagged `is_recent` if loaded under 30 days before the latest load date."""
    days_old = datediff(lit(get_latest_load_day(history)), "process_dt")
    return get_earliest_rows(history, "process_dt", *columns).withColumn(
        "is_recent", days_old < RECENT_DAYS
    )


def assign_split_role(
    listings: DataFrame, is_labelled: str, is_unlabelled: str, unlabelled_role: str
) -> DataFrame:
    """Keep the listings that match either SQL predicate and add `role`: `train`, `test` or `unlabelled_role`."""
    role = f"""CASE WHEN {is_labelled} THEN if(is_recent, 'test', 'train')
                    WHEN {is_unlabelled} THEN '{unlabelled_role}' END"""
    return (
        listings.withColumn("role", expr(role))
        .filter("role IS NOT NULL")
        .drop("is_recent")
    )


def predict_with_prior(
    df: DataFrame, column: str, prior: float, model_dir: str
) -> DataFrame:
    """Save `prior` as a constant model and predict with it, as a fallback when there is no training data."""
    log.warning("there are no training rows, so %s is the constant %s", column, prior)
    model_folder = Folder(df.sparkSession, model_dir)
    model_folder.write_note(PRIOR_FILE, repr(prior))
    return df.withColumn(column, lit(float(model_folder.read_note(PRIOR_FILE))))


def with_null_prediction(df: DataFrame, column: str, data_type: str) -> DataFrame:
    """Add a null prediction column, as a fallback when there are no known labels to predict."""
    log.warning("there are no training rows, so %s stays null", column)
    return df.withColumn(column, lit(None).cast(data_type))
