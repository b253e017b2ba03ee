"""Document fingerprints from content-defined chunks (normalised chunking as in Xia et al., FastCDC, 2016).

A chunk boundary is placed where the rolling gear hash of the last 16 bytes falls below a threshold. Boundaries
depend on content, so an edit changes only nearby chunks, however far it shifts the remaining text. The fingerprint
is the set of chunk digests; each encodes its chunk's length so that shared chunks can be weighted by size in bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)

from dwellmart.llm.batches import map_texts
from dwellmart.llm.corpus import text_or_empty

GEAR_BITS = 16
GEAR = np.array(
    [xxhash.xxh64_intdigest(bytes([byte])) >> (64 - GEAR_BITS) for byte in range(256)],
    np.uint16,
)
# A digest stores the hash in its upper 48 bits and the chunk length in its lower 16 bits.
LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker, with sizes in bytes.

    A boundary is 2 ** `normalisation` times less likely below `normal_size` and that much more likely above it.
    """

    min_size: int = 16
    normal_size: int = 64
    max_size: int = 256
    normalisation: int = 1

    def __post_init__(self):
        if (
            not GEAR_BITS
            <= self.min_size
            <= self.normal_size
            <= self.max_size
            <= LENGTH_MASK
        ):
            raise ValueError(
                f"chunk sizes must rise from at least {GEAR_BITS} to at most {LENGTH_MASK}"
            )

    def chunks(self, data: bytes) -> list[bytes]:
        """Split `data` into chunks that concatenate back to the input. Only the last may be smaller than `min_size`."""
        hashes = _gear_hashes(data)
        threshold = (1 << GEAR_BITS) // self.normal_size
        strict_boundaries = (hashes < threshold >> self.normalisation).tobytes()
        loose_boundaries = (hashes < threshold << self.normalisation).tobytes()
        chunks, start = [], 0
        while start < len(data):
            end = (
                strict_boundaries.find(
                    1, start + self.min_size - 1, start + self.normal_size - 1
                )
                + 1
                or loose_boundaries.find(
                    1, start + self.normal_size - 1, start + self.max_size
                )
                + 1
                or start + self.max_size
            )
            chunks.append(data[start:end])
            start = end
        return chunks

    def digests(self, data: bytes) -> np.ndarray:
        """Return the sorted, distinct chunk digests."""
        digests = [
            xxhash.xxh3_64_intdigest(chunk) & ~LENGTH_MASK | len(chunk)
            for chunk in set(self.chunks(data))
        ]
        return np.sort(np.array(digests, np.uint64).view(np.int64))


def with_fingerprint(
    documents: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    chunker: Chunker = Chunker(),
) -> DataFrame:
    """Add a sorted array of the full text's chunk digests to every row, including duplicates and rows with null IDs.

    Identical texts have identical fingerprints; null or empty text has an empty fingerprint. An existing `output`
    column is overwritten. No shuffle is required.
    """
    data = text_or_empty(text).cast("binary")
    return documents.withColumn(
        output,
        map_texts(data, lambda texts: map(chunker.digests, texts), "array<bigint>"),
    )


def containment(query: Column, reference: Column) -> Column:
    """Return the byte-weighted fraction of distinct chunks in fingerprint `query` that also occur in `reference`.

    An empty `query` scores 1 against an empty `reference` and 0 against any other.
    """
    ratio = try_divide(
        _total_chunk_bytes(array_intersect(query, reference)), _total_chunk_bytes(query)
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per chunk."""
    return lower(
        array_join(
            transform(fingerprint, lambda digest: lpad(F.hex(digest), 16, "0")), ""
        )
    )


def _total_chunk_bytes(digests: Column) -> Column:
    return aggregate(
        digests,
        lit(0).cast("bigint"),
        lambda total, digest: total + digest.bitwiseAND(LENGTH_MASK),
    )


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling hash `hash = 2 * hash + GEAR[byte]` at every byte, doubling the window size on each pass."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for window_size in (1, 2, 4, 8):
        hashes[window_size:] += hashes[:-window_size] << window_size
    return hashes
