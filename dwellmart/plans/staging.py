"""Write scraped records to other tables, matched by column name or split into numbered upload slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, min_by

from dwellmart.operators.joins import lookup_join
from dwellmart.operators.positions import with_global_position
from dwellmart.operators.profile import profile_columns
from dwellmart.operators.ranking import top_per_key
from dwellmart.records.parsing import typed_listing_records
from dwellmart.records.rules import CRAWL_ORDER
from dwellmart.sources.inputs import read_with_inferred_schema, read_table
from dwellmart.sources.tables import BatchTable
from dwellmart.sources.workspace import new_work_dir, materialize_for_broadcast

SLICE_SIZE = 20


def append_in_target_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed records to an empty table with the history schema and profile the result.

    The batch's columns are sorted alphabetically and matched to the target by name.
    """
    target = BatchTable(spark, new_work_dir(spark, "typed_records"))
    target.append(
        read_with_inferred_schema(spark, data_dir, "listing_history").limit(0)
    )
    batch = typed_listing_records(spark, data_dir)
    target.append(batch.select(*sorted(batch.columns)))
    return profile_columns(target.read()).drop("max_length")


def assign_slices(
    records: DataFrame, slice_size: int = SLICE_SIZE, staged: DataFrame | None = None
) -> DataFrame:
    """Deduplicate records and add `row_no` (1-based, in crawl order within each run) and `slice_no`.

    Records already in `staged` are excluded, and each run's numbering continues after its staged records.
    """
    sort_columns = ["run_ts", *CRAWL_ORDER]
    keys = records.select(*sort_columns).distinct()
    numbered = with_global_position(
        keys if staged is None else keys.join(staged, "record_id", "left_anti"),
        sort_columns,
    )
    run_starts = numbered.groupBy("run_ts").agg(F.min("position").alias("run_start"))
    if staged is not None:
        with_staged_counts = run_starts.join(
            staged.groupBy("run_ts").count(), "run_ts", "left"
        )
        run_starts = with_staged_counts.selectExpr(
            "run_ts", "run_start - coalesce(count, 0) AS run_start"
        )
    row_numbers = lookup_join(
        numbered, materialize_for_broadcast(run_starts), ["run_ts"]
    ).selectExpr("record_id", "position - run_start + 1 AS row_no")
    # This shuffles the records unchanged, whereas `dropDuplicates` would shuffle an extra flag per column.
    deduplicated = top_per_key(records, ["record_id"], ["record_id"], 1).drop("place")
    # Deduplication leaves the wide rows partitioned and sorted by ID, so a sort-merge join does not reshuffle them.
    with_row_numbers = deduplicated.join(row_numbers.hint("merge"), "record_id")
    return with_row_numbers.withColumn(
        "slice_no", expr(f"(row_no - 1) DIV {slice_size} + 1")
    )


def build_slice_log(staged: DataFrame, slice_size: int = SLICE_SIZE) -> DataFrame:
    """Return one row per run and slice. Each run ends with a partial slice, empty if its rows divide evenly."""
    nonempty_slices = staged.groupBy("run_ts", "slice_no").agg(
        count("*").alias("n_rows"),
        min_by("record_id", "row_no").alias("first_record_id"),
        max_by("record_id", "row_no").alias("last_record_id"),
    )
    runs = materialize_for_broadcast(staged.groupBy("run_ts").count()).selectExpr(
        "run_ts",
        f"count DIV {slice_size} + 1 AS n_slices",
        f"count % {slice_size} AS n_rows",
    )
    empty_slices = runs.filter("n_rows = 0").withColumnRenamed("n_slices", "slice_no")
    slices = nonempty_slices.unionByName(empty_slices, allowMissingColumns=True)
    return lookup_join(slices, runs.drop("n_rows"), ["run_ts"]).select(
        "run_ts", "slice_no", "n_slices", "n_rows", "first_record_id", "last_record_id"
    )


def stage_in_slices(
    records: DataFrame, path: str, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Append new records to the staging table at `path`, creating it if needed; return the input runs' slice log."""
    table = BatchTable(records.sparkSession, path)
    if not table.exists():
        return build_slice_log(
            table.append(assign_slices(records, slice_size)), slice_size
        )
    staged = lookup_join(
        table.read(),
        materialize_for_broadcast(records.select("run_ts").distinct()),
        ["run_ts"],
        "left_semi",
    )
    return build_slice_log(
        staged.unionByName(table.append(assign_slices(records, slice_size, staged))),
        slice_size,
    )


def sliced_append(
    spark: SparkSession, data_dir: str, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Append the scraped records to a staging table with their upload slice numbers and return the slice log."""
    records = read_table(spark, data_dir, "scraped_listings")
    return stage_in_slices(records, new_work_dir(spark, "staged_records"), slice_size)
