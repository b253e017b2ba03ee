"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input schema and row values, and return an empty result for an empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellmart.llm.decontamination import drop_contaminated
from dwellmart.llm.language import filter_by_language, train_language_model
from dwellmart.llm.mixing import mix_sources
from dwellmart.llm.packing import pack_documents
from dwellmart.llm.simhash import drop_near_duplicates
from dwellmart.llm.tokens import load_tokenizer
from dwellmart.operators.sizing import repartition_if_small
from dwellmart.sources.inputs import read_with_inferred_schema
from dwellmart.sources.workspace import scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and drop null, letterless or low-confidence texts."""
    docs = repartition_if_small(docs)
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Rows with no source are treated as a separate source."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, into packed sequences. A null or empty text yields one EOS token."""
    return pack_documents(docs, load_tokenizer())


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet for the next."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir))
    return docs
