"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from dwellmart.sources.workspace import create_small_dataframe

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "document Document_ fields fingerprint component_id leader lang_pred score n_lines n_dropped keep_bitmap lines "
    "repeated_spans kept_bytes content copies start lone benchmark_matches epochs epoch block origin n_tokens weight "
    "count shard ids license directory odd.name"
).split()


def prose(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéñ"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from the given rows."""
    return create_small_dataframe(spark, list(rows), schema).repartition(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add unhashable, unorderable map columns whose names collide with the operators' own columns."""
    return df.withColumns(
        dict.fromkeys(CLASHING_NAMES, create_map(lit("mine"), lit(1)))
    )


def supplied(sample_dir: str, table: str = "documents") -> list[dict]:
    """Read a table from the sample dataset as a list of dicts."""
    return pq.read_table(Path(sample_dir, f"{table}.parquet")).to_pylist()
