"""Export the history as CSV for a warehouse that stores run timestamps as strings.

Fields are quoted where needed, following RFC 4180. Null is an empty field and an empty string is a pair of quotes.
Each export is committed atomically as a new numbered directory; the highest number supersedes all others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index
from pyspark.sql.types import StructType

from dwellmart.sources.inputs import read_with_inferred_schema
from dwellmart.sources.tables import BATCH, BatchTable, MissingTableError
from dwellmart.sources.workspace import new_work_dir

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def with_string_timestamps(history: DataFrame) -> DataFrame:
    """Convert the run date and timestamp to strings such as `2024-03-05` and `2024-03-05 17:05:09 UTC`.

    Uses casts because, unlike formatting, they do not depend on the session time zone.
    """
    truncated_ts = substring_index(col("process_dttm").cast("string"), ".", 1)
    return history.withColumns(
        {
            "process_dt": col("process_dt").cast("string"),
            "process_dttm": concat(truncated_ts, lit(" UTC")),
        }
    )


def export_as_text(history: DataFrame, path: str) -> DataFrame:
    """Write all rows as a new CSV export under `path` and read them back from its files."""
    export_df = with_string_timestamps(history)
    export_table = BatchTable(history.sparkSession, path)
    staging_dir = export_table.folder.scratch().child("rows")
    export_df.write.options(**CSV_OPTIONS).csv(staging_dir.path)
    export_table.commit([staging_dir])
    return read_text_export(history.sparkSession, path, export_df.schema)


def read_text_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest CSV export under `path`, failing on any record that does not match the schema."""
    export_table = BatchTable(spark, path)
    if not export_table.exists():
        raise MissingTableError(f"there is no export at {export_table.folder.path}")
    # Spark reads an empty field as `nullValue`, then nulls every value equal to it, so it must not occur in the data.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(
        export_table.folder.child(f"{BATCH}={export_table.batches()[-1]}").path
    )


def history_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history as CSV with string run timestamps and return the exported rows."""
    return export_as_text(
        read_with_inferred_schema(spark, data_dir, "listing_history"),
        new_work_dir(spark, "history_export"),
    )
