"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts per partition, then aggregates the partial counts. The model is a
matrix of log-probabilities with one row per language, so its size is independent of the corpus size. The matrix is
broadcast, and each batch of texts is scored with one sparse matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct

from dwellmart.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    map_texts,
    lengths_to_offsets,
    iter_texts,
)
from dwellmart.llm.corpus import read_corpus, text_or_empty, with_struct_fields
from dwellmart.llm.spans import evaluate_once

UNDETERMINED = "und"
# Caps the collected and broadcast model at 64 MB, or 256 languages with the default number of buckets.
MAX_MODEL_CELLS = 1 << 24
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_PREDICTION_TYPE = "struct<lang_pred: string, score: double, is_familiar: boolean>"
_NO_PREDICTION = (UNDETERMINED, 0.0, False)


@dataclass(frozen=True)
class Ngrams:
    """Character n-gram features of length 1 to `max_order`, hashed into 2 ** `bucket_bits` buckets.

    Letters are lower-cased, and anything before, between or after words is collapsed to a single separator.
    """

    max_order: int = 4
    bucket_bits: int = 16

    def buckets(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of the sparse text-by-bucket matrix as (bucket indices, per-text start offsets).

        N-grams that cross the end of their text go to a sentinel bucket, one past the last valid index.
        """
        code_points, offsets = _encode_letters(texts)
        padded = np.append(code_points, np.zeros(self.max_order, np.uint32))
        for start in range(0, len(code_points), SLICE_BYTES):
            size = min(SLICE_BYTES, len(code_points) - start)
            hashes = np.ones(size, np.uint32)
            crosses_boundary = np.zeros(size, bool)
            for shift in range(self.max_order):
                hashes = (
                    hashes ^ hashes >> 15 ^ padded[start + shift :][:size]
                ) * _GOLDEN_RATIO
                buckets = (hashes >> (32 - self.bucket_bits)).astype(np.intp)
                buckets[crosses_boundary] = 1 << self.bucket_bits
                yield buckets, np.clip(offsets - start, 0, size)
                last_starts = offsets[1:] - start - shift - 1
                crosses_boundary[
                    last_starts[(last_starts >= 0) & (last_starts < size)]
                ] = True


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, their log-priors, and a row of n-gram log-probabilities for each."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: Ngrams


def train_language_model(
    labelled_df: DataFrame, ngrams: Ngrams = Ngrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on rows with a non-null `lang` and at least one letter in `text`. Rows are not deduplicated.

    If no rows qualify, the returned model has no languages.
    """
    examples = labelled_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    n_buckets = 1 << ngrams.bucket_bits
    max_languages = MAX_MODEL_CELLS // n_buckets
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages do not fit a model with {n_buckets} buckets"
        )
    languages = tuple(doc_counts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _count_ngrams(batches, languages, ngrams)

    cells = (
        examples.mapInArrow(count, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((len(languages), n_buckets), smoothing, np.float32)
    counts.flat[cells["cell"].to_numpy()] += cells["n"].to_numpy()
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(
        languages,
        np.log(priors),
        np.log(counts / counts.sum(axis=1, keepdims=True)),
        ngrams,
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, based only on each row's full text.

    The score is relative to the model's languages, so it can be high for text in an unseen language. `is_familiar`
    is true if the text is also more likely under the predicted language than under a uniform n-gram distribution.

    Null text, text without letters, and any text scored by an empty model get `und`, 0 and false. Ties are broken
    alphabetically. Existing columns with these names are replaced. No shuffle is required.
    """
    return with_struct_fields(
        documents, _predict_language(documents.sparkSession, model)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Filter to rows predicted as one of `languages` (default: all in the model) with at least `min_score`.

    Null text, text without letters and out-of-distribution text (such as an unseen script) are dropped. An empty
    model cannot classify, so it drops only the first two. Retained rows are unchanged.
    """
    if not model.languages:
        return documents.filter(text_or_empty().rlike(r"\p{L}"))
    allowlist = list(model.languages if languages is None else languages)

    def passes_filter(prediction: Column) -> Column:
        return (
            prediction["lang_pred"].isin(allowlist)
            & (prediction["score"] >= min_score)
            & prediction["is_familiar"]
        )

    return documents.filter(
        evaluate_once(_predict_language(documents.sparkSession, model), passes_filter)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A third of them are marked `held_out` and excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    documents = read_corpus(spark, data_dir).withColumn(
        "held_out", coalesce(held_out, lit(False))
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(*map(lit, _NO_PREDICTION)).cast(_PREDICTION_TYPE)
    languages = model.languages
    log_priors = model.log_priors
    ngrams = model.ngrams
    uniform_log_probs = np.full_like(
        model.log_probabilities[0], -ngrams.bucket_bits * np.log(2)
    )
    log_probs = np.vstack([model.log_probabilities, uniform_log_probs])
    broadcast_matrix = spark.sparkContext.broadcast(np.pad(log_probs, ((0, 0), (0, 1))))

    def predict(texts: list[str]) -> list[tuple[str, float, bool]]:
        likelihoods, baselines = np.hsplit(
            _log_likelihoods(texts, broadcast_matrix.value, ngrams), [len(languages)]
        )
        # Each letter is counted once per n-gram order, so rescale to avoid overstating the evidence.
        joint = log_priors + likelihoods / ngrams.max_order
        scores = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(axis=1)
        return [
            (
                (languages[best], score, bool(likelihood[best] > baseline))
                if baseline
                else _NO_PREDICTION
            )
            for best, score, likelihood, (baseline,) in zip(
                joint.argmax(axis=1), scores, likelihoods, baselines
            )
        ]

    return map_texts(text_or_empty(), predict, _PREDICTION_TYPE)


def _log_likelihoods(
    texts: list[str], log_probs: np.ndarray, ngrams: Ngrams
) -> np.ndarray:
    """Multiply the texts' sparse n-gram count matrix by the transposed log-probability matrix."""
    totals = np.zeros((len(texts), len(log_probs)))
    for buckets, offsets in ngrams.buckets(texts):
        non_empty = np.flatnonzero(np.diff(offsets))
        for lang_index, row in enumerate(log_probs):
            totals[non_empty, lang_index] += np.add.reduceat(
                row.take(buckets), offsets[non_empty], dtype=np.float64
            )
    return totals


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: Sequence[str], ngrams: Ngrams
) -> pa.RecordBatch:
    """Count one partition's n-grams and return the non-zero cells of the flattened language-by-bucket matrix."""
    n_buckets = 1 << ngrams.bucket_bits
    counts = np.zeros((len(languages), n_buckets), np.int64)
    for batch in batches:
        for row, language in zip(counts, languages):
            for texts in slice_by_size(
                iter_texts(batch["text"].filter(pc.equal(batch["lang"], language))), len
            ):
                for buckets, _ in ngrams.buckets(texts):
                    row += np.bincount(buckets, minlength=n_buckets)[:n_buckets]
    cells = np.flatnonzero(counts)
    return pa.record_batch({"cell": cells, "n": counts.flat[cells]})


def _encode_letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated letter code points, with a single zero delimiting words, and each text's offset."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    offsets = lengths_to_offsets([len(text) for text in padded])
    mask = is_letter | np.roll(is_letter, 1)
    mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
    return (code_points * is_letter)[mask], lengths_to_offsets(
        np.add.reduceat(mask, offsets[:-1], dtype=np.int64)
    )
