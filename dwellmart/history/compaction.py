"""Compact the small files of old load days without changing any rows."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
)

from dwellmart.sources.targets import FolderTarget
from dwellmart.sources.workspace import create_small_dataframe

MIN_AGE_DAYS = 30
TARGET_FILE_BYTES = 128 << 20


def compact_history(
    target: FolderTarget,
    min_age_days: int = MIN_AGE_DAYS,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact each old day's files towards the target size `file_bytes`, until at most one is under half that size.

    A day is old if it is at least `min_age_days` before the latest day. Files are replaced atomically, and days
    that are already compacted are not rewritten. Returns `is_old`, `files_before` and `files_after` per
    `process_dt`. Only one row per day is collected to the driver.
    """
    initial_stats = file_stats = _collect_file_stats_by_day(target, file_bytes)
    old_days = {
        day
        for day in file_stats
        if day <= max(file_stats) - timedelta(days=min_age_days)
    }
    # Compacted rows compress better, so a large day may end up with small files again. Each pass reduces the file count.
    while to_compact := {
        day: file_stats[day] for day in sorted(old_days) if file_stats[day].n_small > 1
    }:
        file_counts = {
            day: max(1, min(stats.n_bytes // file_bytes, stats.n_files - 1))
            for day, stats in to_compact.items()
        }
        target.table.rewrite(_repartition_for_write(target.read(), file_counts))
        file_stats = _collect_file_stats_by_day(target, file_bytes)
    rows = [
        (day, day in old_days, initial_stats[day].n_files, file_stats[day].n_files)
        for day in file_stats
    ]
    return create_small_dataframe(
        target.table.spark,
        rows,
        "process_dt date, is_old boolean, files_before long, files_after long",
    )


def _collect_file_stats_by_day(
    target: FolderTarget, file_bytes: int
) -> dict[date, Row]:
    file_stats = (
        target.files()
        .groupBy("process_dt")
        .agg(
            count("*").alias("n_files"),
            count_if(col("length") < file_bytes / 2).alias("n_small"),
            F.sum("length").alias("n_bytes"),
        )
    )
    return {row.process_dt: row for row in file_stats.collect()}


def _repartition_for_write(
    history: DataFrame, file_counts: dict[date, int]
) -> DataFrame:
    """Repartition the given days' rows into one partition per output file. Round-robin also spreads duplicate rows."""
    *partition_offsets, num_partitions = accumulate(file_counts.values(), initial=0)
    plan_rows = list(zip(file_counts, file_counts.values(), partition_offsets))
    partition_plan = create_small_dataframe(
        history.sparkSession, plan_rows, "process_dt date, _n int, _first int"
    )
    indexed_rows = history.filter(col("process_dt").isin(list(file_counts))).withColumn(
        "_row", monotonically_increasing_id()
    )
    rows_with_plan = indexed_rows.join(broadcast(partition_plan), "process_dt")
    return rows_with_plan.repartitionById(
        num_partitions, expr("int(_first + _row % _n)")
    ).select(*history.columns)
