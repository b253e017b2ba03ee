"""Best-fit-decreasing packing of tokenized documents into training sequences (Ding et al., 2024).

A document is split only if it exceeds the sequence length, and no tokens are dropped. The pieces are hash-partitioned
into shards of bounded size. Within a shard, pieces are placed longest first into the fullest sequence that fits them;
a segment tree over the remaining capacities finds that sequence in logarithmic time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellmart.llm.batches import (
    expand_ranges,
    slice_by_size,
    lengths_to_offsets,
    iter_texts,
)
from dwellmart.llm.corpus import document_key, read_corpus, text_or_empty
from dwellmart.llm.tokens import WordEncoder, load_tokenizer, unsigned_type
from dwellmart.sources.workspace import Folder, new_work_dir

SEQUENCE_LENGTH = 2048
MANIFEST = "_manifest.json"
# Average bytes of text per shard. Larger shards would save less than 0.1% in padding.
SHARD_BYTES = 4 << 20
# Maximum number of copies of a single row that one task writes.
COPIES_PER_SLICE = 1_000
_PIECE_COLUMNS = (
    "doc_id bigint, first_copy bigint, last_copy bigint, piece int, ids binary"
)
_SEQUENCE_COLUMNS = (
    "shard bigint, sequence_no int, n_tokens int, token_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<bigint>, copy_nos array<bigint>, piece_nos array<int>"
)


class PackedMatrices(NamedTuple):
    """Training inputs: token and position id matrices with one row per sequence, plus each row's segment boundaries."""

    token_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]


class CapacityTree:
    """A range-maximum segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, sequence_length: int):
        self._leaves = 1 << sequence_length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_idx: int, capacity: int) -> None:
        """Insert a sequence that has room for `capacity` more tokens."""
        self._sequences[capacity].append(sequence_idx)
        self._refresh(capacity)

    def take_best_fit(self, length: int) -> tuple[int, int] | None:
        """Pop the sequence with the smallest capacity >= `length`. Return (index, capacity), or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        capacity = node - self._leaves
        sequence_idx = self._sequences[capacity].pop()
        self._refresh(capacity)
        return sequence_idx, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: Sequence[int], sequence_length: int
) -> list[list[int]]:
    """Bin-pack the pieces and return each sequence's indices into `lengths`. Ties in length keep input order."""
    sequences = []
    tree = CapacityTree(sequence_length)
    for piece_idx in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        sequence_idx, capacity = tree.take_best_fit(lengths[piece_idx]) or (
            len(sequences),
            sequence_length,
        )
        if sequence_idx == len(sequences):
            sequences.append([])
        sequences[sequence_idx].append(piece_idx)
        tree.add(sequence_idx, capacity - lengths[piece_idx])
    return sequences


def pack_documents(
    documents: DataFrame,
    tokenizer: tiktoken.Encoding,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per training sequence, keyed by `shard` and `sequence_no`, independent of input partitioning.

    `token_ids` and `position_ids` each hold `sequence_length` integers, encoded as `tokens.unsigned_type`.
    Positions restart at zero in every segment, and `cu_seqlens` holds the cumulative segment lengths from 0 to
    `n_tokens`; the rest is padded with end-of-text (EOT) tokens at position zero. `doc_ids`, `copy_nos` and
    `piece_nos` map each segment back to its input row and piece.

    Every row is packed, including duplicates, and ends with an EOT token; null or empty text yields only that
    token. Null ids are preserved. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs room for a token")
    texts = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    sizes = texts.groupBy(document_key()).agg(
        F.sum(octet_length("text") + 1).alias("size"), count("*").alias("n")
    )
    n_bytes, max_copies = sizes.agg(F.sum("size"), F.max("n")).fillna(0).first()
    n_shards = n_bytes // shard_bytes + 1
    pieces = _tokenise_into_pieces(
        _assign_copy_ranges(texts, max_copies), tokenizer, sequence_length
    )
    piece_copies = pieces.select(
        "doc_id",
        explode(sequence("first_copy", "last_copy")).alias("copy"),
        "piece",
        "ids",
    )
    piece_copies = piece_copies.withColumn(
        "shard", pmod(xxhash64("doc_id", "copy", "piece", "ids"), lit(n_shards))
    )
    eot_bytes = np.array(
        tokenizer.eot_token, unsigned_type(tokenizer.n_vocab)
    ).tobytes()
    shards = piece_copies.groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _pack_shard(shard, sequence_length, eot_bytes), _SEQUENCE_COLUMNS
    )


def write_packed(
    documents: DataFrame,
    tokenizer: tiktoken.Encoding,
    path: str,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write the output of `pack_documents` to a new Parquet directory and read it back.

    A manifest describing the binary encoding is written last, so it also serves as a success marker.
    """
    spark = documents.sparkSession
    sequences = pack_documents(documents, tokenizer, sequence_length)
    sequences.write.option("compression", "zstd").option(
        "parquet.enable.dictionary", "false"
    ).parquet(path)
    manifest = {
        "vocabulary": tokenizer.name,
        "end_mark": tokenizer.eot_token,
        "sequence_length": sequence_length,
        "token_type": unsigned_type(tokenizer.n_vocab).str,
        "position_type": unsigned_type(sequence_length).str,
    }
    Folder(spark, path).write_note(MANIFEST, json.dumps(manifest))
    return spark.read.schema(sequences.schema).parquet(path)


def as_matrices(
    sequences: pa.Table, sequence_length: int = SEQUENCE_LENGTH
) -> PackedMatrices:
    """Convert packed sequences, such as an output file read with PyArrow, to NumPy matrices."""

    def decode_matrix(column: str) -> np.ndarray:
        rows = sequences[column].to_pylist()
        itemsize = len(rows[0]) // sequence_length if rows else 2
        return np.frombuffer(b"".join(rows), f"<u{itemsize}").reshape(
            len(rows), sequence_length
        )

    return PackedMatrices(
        decode_matrix("token_ids"),
        decode_matrix("position_ids"),
        sequences["cu_seqlens"].to_pylist(),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write all documents as packed training sequences of 2,048 token ids and return the written data."""
    documents = read_corpus(spark, data_dir)
    return write_packed(
        documents,
        load_tokenizer(tokenizer_path),
        new_work_dir(spark, "packed_sequences"),
    )


def _assign_copy_ranges(texts: DataFrame, max_copies: int) -> DataFrame:
    """Add copy number ranges, `first_copy` to `last_copy`, used as a salt to spread duplicate rows across shards.

    If there are no duplicates, the aggregation is skipped and the texts are tokenized without a shuffle.
    """
    copy_counts = (
        texts.groupBy("doc_id", "text").count()
        if max_copies > 1
        else texts.selectExpr("*", "1L AS count")
    )
    slices = copy_counts.withColumn(
        "first_copy", expr(f"explode(sequence(0L, count - 1, {COPIES_PER_SLICE}))")
    )
    slices = slices.withColumn(
        "last_copy", expr(f"least(first_copy + {COPIES_PER_SLICE}, count) - 1")
    )
    return (
        slices.repartition("doc_id", "text", "first_copy")
        if max_copies > COPIES_PER_SLICE
        else slices
    )


def _tokenise_into_pieces(
    texts: DataFrame, tokenizer: tiktoken.Encoding, sequence_length: int
) -> DataFrame:
    broadcast_tokenizer = texts.sparkSession.sparkContext.broadcast(tokenizer)
    token_dtype = unsigned_type(tokenizer.n_vocab)
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_COLUMNS))

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = WordEncoder(broadcast_tokenizer.value)
        for batch in batches:
            keys = zip(
                *batch.select(["doc_id", "first_copy", "last_copy"])
                .to_pydict()
                .values()
            )
            for key, text in zip(keys, iter_texts(batch["text"])):
                token_ids = encoder.encode(text).astype(token_dtype)
                for piece_no, start in enumerate(
                    range(0, len(token_ids), sequence_length)
                ):
                    yield *key, piece_no, token_ids[
                        start : start + sequence_length
                    ].tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in slice_by_size(
            iter_pieces(batches), lambda row: len(row[-1]), SHARD_BYTES // 4
        ):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return texts.mapInArrow(tokenize_partition, _PIECE_COLUMNS)


def _pack_shard(pieces: pa.Table, sequence_length: int, eot_bytes: bytes) -> pa.Table:
    pieces = pieces.sort_by(
        [(column, "ascending") for column in ("doc_id", "copy", "piece", "ids")]
    )
    piece_bytes = pieces["ids"].to_pylist()
    lengths = np.array([len(piece) // len(eot_bytes) for piece in piece_bytes])
    sequences = best_fit_decreasing(lengths.tolist(), sequence_length)
    boundaries = [
        lengths_to_offsets(lengths[piece_indices]) for piece_indices in sequences
    ]

    def concat_and_pad(piece_indices: list[int], n_tokens: int) -> bytes:
        return b"".join(piece_bytes[idx] for idx in piece_indices) + eot_bytes * (
            sequence_length - n_tokens
        )

    def gather_segment_values(column: str) -> pa.Array:
        offsets = lengths_to_offsets(
            [len(piece_indices) for piece_indices in sequences]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pieces[column].take(np.concatenate(sequences)).combine_chunks()
        )

    n_tokens = np.array([offsets[-1] for offsets in boundaries], np.int32)
    positions = np.zeros(
        (len(sequences), sequence_length), unsigned_type(sequence_length)
    )
    for row, piece_indices, unpadded_length in zip(positions, sequences, n_tokens):
        row[:unpadded_length] = expand_ranges(
            np.zeros(len(piece_indices), int), lengths[piece_indices]
        )
    return pa.table(
        {
            "shard": pa.repeat(pieces["shard"][0], len(sequences)),
            "sequence_no": np.arange(len(sequences), dtype=np.int32),
            "n_tokens": n_tokens,
            "token_ids": list(map(concat_and_pad, sequences, n_tokens.tolist())),
            "position_ids": [row.tobytes() for row in positions],
            "cu_seqlens": pa.array(
                [offsets.tolist() for offsets in boundaries], pa.list_(pa.int32())
            ),
            "doc_ids": gather_segment_values("doc_id"),
            "copy_nos": gather_segment_values("copy"),
            "piece_nos": gather_segment_values("piece"),
        }
    )
