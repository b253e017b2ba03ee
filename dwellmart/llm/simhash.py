"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Each text gets a 64-bit fingerprint, such that similar texts have a small Hamming distance. Fingerprints are
deduplicated first, so a large group of duplicates is a single leaf in the trie used to find close pairs. Only keys
and fingerprints are shuffled.
"""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lower, lpad

from dwellmart.llm.batches import map_texts
from dwellmart.llm.corpus import (
    document_key,
    document_sort_key,
    read_corpus,
    unused_column_name,
    text_or_empty,
)
from dwellmart.llm.trie_join import find_close_pairs
from dwellmart.operators.components import connected_components
from dwellmart.operators.joins import lookup_join
from dwellmart.sources.workspace import scratch_scope, materialize

SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 14


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's shingles.

    The text is lowercased (A-Z only) and split on ASCII whitespace. Text with fewer than `shingle_words` words
    forms a single shingle; text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (the lowest id in its connected component).

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows count as one document; `component_id` is null
    only if every id in the group is null. Other columns are ignored.
    """
    groups = _cluster_documents(documents, shingle_words, max_distance)
    return groups.selectExpr(
        "document.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the lowest-id row, unchanged, from each group found by `find_near_duplicate_groups`.

    Duplicate rows are reduced to one. A text hash breaks ties between different texts with the lowest id.
    """
    join_key = unused_column_name(documents, "document")
    with scratch_scope() as keep:
        groups = _cluster_documents(documents, shingle_words, max_distance).filter(
            "document != leader OR copies > 1"
        )
        duplicate_keys = keep(
            groups.selectExpr(
                f"document AS {join_key}", "document = leader AS is_leader"
            )
        )
    keyed_documents = documents.withColumn(join_key, document_key())
    duplicated_leaders = duplicate_keys.filter("is_leader")
    deduplicated = keyed_documents.join(duplicate_keys, join_key, "left_anti")
    if not duplicated_leaders.isEmpty():
        deduplicated = deduplicated.union(
            keyed_documents.join(
                duplicated_leaders, join_key, "left_semi"
            ).dropDuplicates([join_key])
        )
    return deduplicated.drop(join_key)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each `document` with its `copies`, `fingerprint` and `leader` (the first in its cluster by sort key)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")
    text_bytes = text_or_empty().cast("binary")
    fingerprint = map_texts(
        text_bytes,
        lambda texts: [simhash(text, shingle_words) for text in texts],
        "bigint",
    )
    fingerprints = documents.select(document_key(), fingerprint.alias("fingerprint"))
    fingerprints = materialize(
        fingerprints.groupBy("document", "fingerprint").agg(count("*").alias("copies"))
    )
    with scratch_scope() as keep:
        min_sort_key = F.min(document_sort_key()).alias("rank")
        fingerprint_groups = materialize(
            fingerprints.groupBy("fingerprint").agg(min_sort_key, count("*").alias("n"))
        )
        components = connected_components(
            find_close_pairs(fingerprint_groups, max_distance)
        ).toDF("fingerprint", "component")
        duplicates = fingerprint_groups.join(components, "fingerprint", "left").filter(
            "n > 1 OR component IS NOT NULL"
        )
        duplicates = materialize(
            duplicates.withColumn("component", coalesce("component", "fingerprint"))
        )
        leaders = duplicates.groupBy("component").agg(
            F.min("rank")["document"].alias("leader")
        )
        leader_lookup = keep(
            lookup_join(
                duplicates.select("fingerprint", "component"), leaders, ["component"]
            ).drop("component")
        )
    return lookup_join(fingerprints, leader_lookup, ["fingerprint"], "left").withColumn(
        "leader", coalesce("leader", "document")
    )
