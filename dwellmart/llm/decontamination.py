"""Detect benchmark items in training documents to keep evaluation data out of the training set.

A passage is a document span with as many words as the item. Its similarity is the fraction of the item's shingles
it contains, weighted by inverse document frequency (IDF) in the benchmark. A shingle-sized window slides over each
document, and its SimHash is looked up in an index of all item shingles. The hit weights give an upper bound on a
passage's similarity, so verifying the words only where that bound meets the threshold causes no false negatives.
Documents are scanned without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from dwellmart.llm.batches import expand_ranges, map_texts, lengths_to_offsets
from dwellmart.llm.corpus import (
    join_decisions,
    document_key,
    read_corpus,
    unused_column_name,
    text_or_empty,
)
from dwellmart.llm.hamming import HammingIndex
from dwellmart.operators.joins import lookup_join
from dwellmart.sources.inputs import read_with_inferred_schema
from dwellmart.sources.workspace import scratch_scope, materialize

# Limits how much of the benchmark is collected and broadcast at once. Each block requires one scan of the corpus.
BLOCK_WORDS = 500_000
_WINDOWS_AT_ONCE = 1 << 13
# Code point ranges of scripts written without spaces, where each character counts as a word.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x1950, 0x1B80),  # Tai scripts, Buginese, Balinese
    (0x3000, 0x3130),  # Kana, Bopomofo
    (0x31A0, 0xA4D0),  # Han, Yi
    (0xA980, 0xAAE0),  # Javanese, Cham, Tai Viet
    (0xF900, 0xFB00),  # Compatibility Han
    (0xFF66, 0xFFA0),  # Half-width Kana
    (0x20000, 0x40000),  # Rare Han
)
_WORD = re.compile(
    rf"[^\W_{''.join(f'{chr(first)}-{chr(end - 1)}' for first, end in _UNSPACED_SCRIPT_RANGES)}]+|[^\W_]"
)
# Odd hash multipliers, indexed by character position within a word.
_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=64, dtype=np.uint64
) | np.uint64(1)


@dataclass(frozen=True)
class MatchRules:
    """Criteria for matching a document passage to a benchmark item. Case and punctuation are always ignored.

    Items of any length are matched; an item shorter than a shingle must appear in full. Increase `min_item_words`
    to skip items that are common phrases. In scripts without spaces, each character counts as a word.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    min_item_words: int = 1


class BenchmarkIndex:
    """A block of benchmark items, with one SimHash index per shingle size."""

    def __init__(self, items: Sequence[Row], rules: MatchRules):
        self.rules = rules
        self.items = [
            (item.item_id, item.words, np.array(item.weights)) for item in items
        ]
        self.n_shingles = np.array([len(item.weights) for item in items], np.int64)
        by_size = defaultdict(dict)
        for item_idx, (_, words, weights) in enumerate(self.items):
            size = min(rules.shingle_words, len(words))
            _, hashes = _hash_words(" ".join(words))
            fingerprints = _window_simhashes(_cumulative_bit_counts(hashes, size), size)
            norm_weights = by_size[size]
            for fingerprint, weight in zip(
                fingerprints.tolist(), (weights / weights.sum()).tolist()
            ):
                norm_weights[fingerprint, item_idx] = max(
                    weight, norm_weights.get((fingerprint, item_idx), 0.0)
                )
        self.by_size = {}
        for size, norm_weights in by_size.items():
            fingerprints, item_idxs = zip(*norm_weights)
            # Only identical shingles contribute to similarity, so an exact fingerprint match is enough.
            index = HammingIndex(np.array(fingerprints, np.uint64), radius=0)
            self.by_size[size] = (
                index,
                np.array(item_idxs),
                np.array(list(norm_weights.values())),
            )

    def matches(self, texts: list[str]) -> list[list[tuple]]:
        """Return each text's matches as (item ID, best similarity, earliest start word with that similarity)."""
        casefolded = [f"{text.casefold()} " for text in texts]
        spans, hashes = _hash_words(joined := "".join(casefolded))
        offsets = spans[:, 0].searchsorted(
            lengths_to_offsets([len(text) for text in casefolded])
        )
        best_by_text = [{} for _ in texts]
        for text_idx, item_idx, start, max_score in self._candidates(hashes, offsets):
            current_best = best_by_text[text_idx].get(item_idx, (0.0, 0))
            if current_best < (max_score, -start):
                _, item_words, weights = self.items[item_idx]
                window = spans[offsets[text_idx] + start : offsets[text_idx + 1]][
                    : len(item_words)
                ]
                words = _WORD.findall(joined, window[0, 0], window[-1, 1])
                similarity = _similarity(
                    item_words, weights, words, self.rules.shingle_words
                )
                best_by_text[text_idx][item_idx] = max(
                    current_best, (similarity, -start)
                )
        threshold = self.rules.min_similarity
        return [
            [
                (self.items[item_idx][0], score, -neg_start)
                for item_idx, (score, neg_start) in best.items()
                if score >= threshold
            ]
            for best in best_by_text
        ]

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, start word, similarity upper bound) for passages that may meet the threshold.

        A sliding passage's similarity only increases when an item shingle enters it, so only those positions are tried.
        """
        overlap = int(self.n_shingles.max(initial=1))
        step = max(_WINDOWS_AT_ONCE, overlap)
        for batch_start, size in product(range(0, len(hashes), step), self.by_size):
            scan_start = max(batch_start - overlap, 0)
            item_idxs, positions, weights = self._hits(
                hashes[scan_start : batch_start + step + size - 1], size
            )
            positions += scan_start
            text_idxs = offsets.searchsorted(positions, "right") - 1
            starts = np.maximum(
                positions - self.n_shingles[item_idxs] + 1, offsets[text_idxs]
            )
            item_bases = item_idxs * len(hashes)
            totals = np.concatenate([[0], np.cumsum(weights)])
            # The epsilon allows for floating-point error in the cumulative sum.
            max_scores = np.minimum(
                totals[1:]
                - totals[(item_bases + positions).searchsorted(item_bases + starts)]
                + 1e-6,
                1.0,
            )
            selected = np.flatnonzero(
                (max_scores >= self.rules.min_similarity) & (positions >= batch_start)
            )
            selected = selected[np.argsort(-max_scores[selected], kind="stable")]
            yield from zip(
                *(
                    arr[selected].tolist()
                    for arr in (
                        text_idxs,
                        item_idxs,
                        starts - offsets[text_idxs],
                        max_scores,
                    )
                )
            )

    def _hits(
        self, hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, position and normalized weight of each SimHash hit, sorted by item and position."""
        index, item_idxs, weights = self.by_size[size]
        hits = index.search(
            _window_simhashes(_cumulative_bit_counts(hashes, size), size)
        )
        pairs = [
            entries.astype(np.int64) * len(hashes) + positions
            for positions, entries in hits
        ]
        entries, positions = np.divmod(
            np.unique(np.concatenate([np.empty(0, np.int64), *pairs])), len(hashes)
        )
        order = np.lexsort((positions, item_idxs[entries]))
        return item_idxs[entries[order]], positions[order], weights[entries[order]]


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    output: str = "benchmark_matches",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add an array of the benchmark matches (`item_id`, `similarity`, `start_word`) in each row's full text.

    `benchmark` must have `item_id` and `text` columns. Every passage that meets the similarity threshold is found,
    even in a document shorter than the item. Documents and items with null or empty text never match. Duplicate
    items count once, items without an ID are reported with a null ID, and ties resolve to the earliest position.
    An existing `output` column is overwritten.
    """
    id_type = benchmark.select("item_id").dtypes[0][1]
    result_type = (
        f"array<struct<item_id: {id_type}, similarity: double, start_word: int>>"
    )
    with scratch_scope() as retain:
        items = retain(_compute_item_weights(benchmark, rules))
    n_blocks = (items.agg(F.sum(F.size("words"))).first()[0] or 0) // block_words + 1

    def match_block(block: int) -> Column:
        index = BenchmarkIndex(
            items.filter(pmod("item", lit(n_blocks)) == block).collect(), rules
        )
        return _find_matches(documents.sparkSession, index, result_type)

    if n_blocks == 1:
        return documents.withColumn(output, sort_array(match_block(0)))
    # Each scan holds one index in memory and materializes only its matches, which are joined back once at the end.
    matches = [
        materialize(documents.select(document_key(), explode(match_block(block))))
        for block in range(n_blocks)
    ]
    by_document = (
        reduce(DataFrame.union, matches)
        .groupBy("document")
        .agg(collect_set("col").alias(output))
    )
    matched_df = join_decisions(documents, document_key(), materialize(by_document))
    return matched_df.withColumn(
        output, sort_array(coalesce(output, array().cast(result_type)))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows in which `with_benchmark_matches` finds an item. Rows with null or empty text are kept."""
    name = unused_column_name(documents, "benchmark_matches")
    return (
        with_benchmark_matches(documents, benchmark, rules, name)
        .filter(F.size(name) == 0)
        .drop(name)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and matched benchmark item, with the similarity and start position."""
    matched_df = with_benchmark_matches(
        read_corpus(spark, data_dir),
        read_with_inferred_schema(spark, data_dir, "benchmark"),
    )
    return matched_df.select("doc_id", inline("benchmark_matches"))


def _compute_item_weights(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Return each item's `words` and per-shingle IDF `weights`, which downweight phrases shared by many items."""
    words = map_texts(
        text_or_empty(), lambda texts: map(_split_words, texts), "array<string>"
    )
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") >= max(rules.min_item_words, 1)
    )
    items = materialize(
        items.distinct().withColumn("item", xxhash64("item_id", "words"))
    )
    size = least(lit(rules.shingle_words), F.size("words"))
    shingles = transform(
        sequence(lit(1), F.size("words") - size + 1),
        lambda pos: F.slice("words", pos, size),
    )
    exploded = items.select("item", posexplode(shingles).alias("place", "shingle"))
    idf = exploded.groupBy("shingle").agg(
        log1p(items.count() / count_distinct("item")).alias("weight")
    )
    ordered_weights = sort_array(collect_list(struct("place", "weight")))["weight"]
    weights = (
        lookup_join(exploded, idf, ["shingle"])
        .groupBy("item")
        .agg(ordered_weights.alias("weights"))
    )
    return items.join(weights, "item")


def _find_matches(
    spark: SparkSession, index: BenchmarkIndex, result_type: str
) -> Column:
    # Serialize with cloudpickle: a plain broadcast would pickle the index's classes by reference, not by value.
    broadcast_index = spark.sparkContext.broadcast(cloudpickle.dumps(index))
    index_cache = []

    def match_texts(texts: list[str]) -> list[list[tuple]]:
        if not index_cache:
            index_cache.append(cloudpickle.loads(broadcast_index.value))
        return index_cache[0].matches(texts)

    return map_texts(text_or_empty(), match_texts, result_type)


def _split_words(text: str) -> list[str]:
    return _WORD.findall(text.casefold())


def _iter_shingles(words: list[str], size: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(size)))


def _similarity(
    item_words: list[str], weights: np.ndarray, window: list[str], shingle_words: int
) -> float:
    """Return the weighted fraction of the item's shingles contained in the window, treating both as multisets."""
    size = min(shingle_words, len(item_words))
    remaining_counts = Counter(_iter_shingles(window, size))
    missing_weight = 0.0
    for shingle, weight in zip(_iter_shingles(item_words, size), weights.tolist()):
        remaining_counts[shingle] -= 1
        missing_weight += weight if remaining_counts[shingle] < 0 else 0
    return round(1 - missing_weight / float(weights.sum()), 12)


def _hash_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the (start, end) span and hash of each word without allocating per-word strings."""
    codepoints = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    in_word = np.strings.isalnum(codepoints.view("U1"))
    joinable = in_word.copy()
    high_idxs = np.flatnonzero(codepoints >= _UNSPACED_SCRIPT_RANGES[0][0])
    joinable[high_idxs] &= (
        np.ravel(_UNSPACED_SCRIPT_RANGES).searchsorted(codepoints[high_idxs], "right")
        % 2
        == 0
    )
    is_boundary = np.ones(len(codepoints) + 1, bool)
    is_boundary[1:-1] = ~(joinable[1:] & joinable[:-1])
    spans = np.column_stack(
        [
            np.flatnonzero(in_word & is_boundary[:-1]),
            np.flatnonzero(in_word & is_boundary[1:]) + 1,
        ]
    )
    lengths = spans[:, 1] - spans[:, 0]
    positions = expand_ranges(np.zeros_like(lengths), lengths) & (len(_MULTIPLIERS) - 1)
    hashes = np.add.reduceat(
        codepoints.compress(in_word) * _MULTIPLIERS.take(positions),
        lengths_to_offsets(lengths)[:-1],
    )
    for multiplier in _MULTIPLIERS[:2]:
        hashes = (hashes ^ hashes >> 32) * multiplier
    return spans, hashes ^ hashes >> 32


def _cumulative_bit_counts(hashes: np.ndarray, max_window_size: int) -> np.ndarray:
    """Return prefix sums of each hash bit, packed into lanes just wide enough for one window's count.

    Lanes overflow into each other, but the overflow cancels when subtracting two prefix sums one window apart.
    """
    lane_dtype = np.min_scalar_type(max_window_size)
    bits = np.zeros((len(hashes) + 1, 64), lane_dtype)
    bits[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    return np.cumsum(bits.view(np.uint64), axis=0).view(lane_dtype)


def _window_simhashes(prefix_sums: np.ndarray, size: int) -> np.ndarray:
    """Return the SimHash of each window of `size` words: the bits set in more than half of its word hashes."""
    packed = prefix_sums.view(np.uint64)
    counts = (packed[size:] - packed[:-size]).view(prefix_sums.dtype)
    return np.packbits(counts > size // 2).view(np.uint64)
