"""Source mixing by temperature sampling, using only DataFrame operations.

A source's weight is its token share raised to an exponent: 1 keeps the natural distribution and 0 makes it uniform.
The exponent is found by bisection, stopping at the target entropy or where a small source would exceed the epoch
limit. Each source then fills its share of the token budget with blocks of its documents, read in a new pseudo-random
permutation every epoch. Only keys and counts are shuffled, and no step collects a whole source into one partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from dwellmart.llm.corpus import (
    join_decisions,
    document_key,
    read_corpus,
    unused_column_name,
    text_or_empty,
)
from dwellmart.operators.joins import lookup_join
from dwellmart.sources.workspace import scratch_scope, materialize

# Each Spark job evaluates every midpoint reachable in this many bisection steps.
BISECTION_STEPS_PER_JOB = 7
BISECTION_JOBS = 3
# An epoch's running total is computed over 2 ** SHELF_BITS range buckets of its permutation, summed independently.
SHELF_BITS = 10


@dataclass(frozen=True)
class MixTarget:
    """Configuration for the target mixture.

    `entropy` is the entropy of the weights as a fraction of its maximum. `max_epochs` caps the passes over a source.
    The budget is `budget_tokens` if set, otherwise `budget_share` of the corpus. The epoch limit takes precedence
    over both the entropy and the budget.
    """

    entropy: float = 0.98
    max_epochs: float = 2.0
    budget_share: float = 1.0
    budget_tokens: int | None = None
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self):
        budget = self.budget_share if self.budget_tokens is None else self.budget_tokens
        if (
            not 0 <= self.entropy <= 1
            or min(self.max_epochs, budget, self.block_tokens) <= 0
        ):
            raise ValueError(
                "entropy lies between 0 and 1; epochs, budget and block size are positive"
            )

    def budget(self, corpus_tokens: int) -> float:
        """Return the number of tokens to sample from a corpus of the given size."""
        return float(
            min(
                self.budget_tokens or self.budget_share * corpus_tokens,
                self.max_epochs * corpus_tokens,
            )
        )


def estimate_token_count() -> Column:
    """Estimate a document's token count as its word count plus one end-of-text token."""
    return regexp_count(text_or_empty(), lit(r"\S+")) + 1


def with_temperature_weights(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add `exponent`, `weight` and `budget` columns. Expects one row per source, with positive `source_tokens`."""
    budget = target.budget(sources.agg(F.sum("source_tokens")).first()[0] or 0)
    exponent = _bisect_exponent(sources, target, budget)
    raw_weight = F.pow("source_tokens", lit(exponent))
    weight = raw_weight / (sources.agg(F.sum(raw_weight)).first()[0] or 1.0)
    return sources.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": floor(F.round(weight * budget, 3)),
        }
    )


def build_mixture_schedule(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row each time a `document` is sampled, with its `source`, `n_tokens`, `epoch` and `block`.

    Sorting by `progress`, the fraction of the source's budget used so far, interleaves the sources by weight.
    Every source meets its budget to within half a document. `token_count` defaults to `estimate_token_count`, with
    a minimum of one token per document, even for null or empty text. Null is treated as a regular source. Duplicate
    rows are sampled together as one document, with tokens summed over its `copies`. Other columns are ignored.
    """
    n_tokens = greatest(
        (estimate_token_count() if token_count is None else token_count).cast("bigint"),
        lit(1),
    )
    # Wrap the source in a struct to get a null-safe join key.
    token_counts = documents.select(
        _sampling_key(), struct("source").alias("origin"), n_tokens.alias("n_tokens")
    )
    agg_exprs = [F.sum("n_tokens").alias("n_tokens"), count("*").alias("copies")]
    with scratch_scope() as keep:
        document_sizes = materialize(
            token_counts.groupBy("document", "origin").agg(*agg_exprs)
        )
        sources = materialize(
            document_sizes.groupBy("origin").agg(
                F.sum("n_tokens").alias("source_tokens")
            )
        )
        sources = with_temperature_weights(sources, target)
        members = keep(_assign_blocks(document_sizes, sources, target))
        blocks = keep(_permute_blocks(members, sources, target.seed))
    midpoint = col("block_start") + col("offset") + col("n_tokens") / 2
    sampled = members.join(blocks, ["origin", "block"]).filter(
        midpoint <= col("budget")
    )
    progress = (midpoint / col("budget")).alias("progress")
    return sampled.select(
        "document",
        "origin.source",
        "n_tokens",
        "copies",
        "epoch",
        "block",
        progress,
        "weight",
        "exponent",
    )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return each row, unchanged, once per epoch in which `build_mixture_schedule` samples it (zero or more times)."""
    epochs_col = unused_column_name(documents, "epochs")
    with scratch_scope() as keep:
        schedule = build_mixture_schedule(documents, target, token_count)
        sampled_epochs = keep(
            schedule.groupBy("document").agg(collect_list("epoch").alias(epochs_col))
        )
    return (
        join_decisions(documents, _sampling_key(), sampled_epochs, "inner")
        .withColumn(epochs_col, explode(epochs_col))
        .drop(epochs_col)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling schedule of a source-balanced training mixture, with source weights and the exponent."""
    schedule = build_mixture_schedule(read_corpus(spark, data_dir))
    return schedule.select(
        "document.doc_id", *schedule.drop("document", "copies").columns
    )


def _sampling_key() -> Column:
    return document_key(col("source"))


def _bisect_exponent(sources: DataFrame, target: MixTarget, budget: float) -> float:
    """Find the largest exponent in [0, 1] that reaches the target entropy, subject to the epoch limit.

    Lowering the exponent raises both the entropy and the epoch count of the smallest source, so one search finds
    whichever bound is hit first.
    """
    low, high, steps = 0.0, 1.0, 1 << BISECTION_STEPS_PER_JOB
    for _ in range(BISECTION_JOBS):
        exponents = [low + (high - low) * step / steps for step in range(steps + 1)]
        candidates = _evaluate_exponents(sources, exponents, budget).select(
            "exponent",
            (F.round("entropy", 12) >= target.entropy).alias("is_even"),
            (F.round("epochs", 12) > target.max_epochs).alias("repeats_too_often"),
        )
        bound = (
            candidates.filter("is_even OR repeats_too_often")
            .orderBy(desc("exponent"))
            .first()
        )
        if bound is None or bound.exponent == high:
            return high
        low, high = bound.exponent, bound.exponent + (high - low) / steps
    return high if bound.repeats_too_often else low


def _evaluate_exponents(
    sources: DataFrame, exponents: list[float], budget: float
) -> DataFrame:
    """For each `exponent`, compute the normalized `entropy` of the weights and the maximum `epochs` of any source."""
    candidates = sources.withColumn("exponent", explode(lit(exponents)))
    raw_weight = F.pow("source_tokens", "exponent")
    entropy = log(F.sum(raw_weight)) - F.sum(raw_weight * log(raw_weight)) / F.sum(
        raw_weight
    )
    return candidates.groupBy("exponent").agg(
        coalesce(try_divide(entropy, log(count("*"))), lit(1.0)).alias("entropy"),
        (F.max(raw_weight / col("source_tokens")) / F.sum(raw_weight) * budget).alias(
            "epochs"
        ),
    )


def _assign_blocks(
    document_sizes: DataFrame, sources: DataFrame, target: MixTarget
) -> DataFrame:
    """Hash each source's documents into blocks and add each document's token `offset` within its block."""
    block_counts = sources.select(
        "origin", ceil(col("source_tokens") / target.block_tokens).alias("n_blocks")
    )
    doc_hash = xxhash64(lit(target.seed), "document")
    members = (
        lookup_join(document_sizes, block_counts, ["origin"])
        .withColumn("block", pmod(doc_hash, "n_blocks"))
        .drop("n_blocks")
    )
    return members.withColumn(
        "offset", _token_offset(["origin", "block"], [doc_hash, "document"])
    )


def _permute_blocks(members: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Permute the blocks per epoch and keep those whose cumulative token offset, `block_start`, is within budget."""
    blocks = materialize(
        members.groupBy("origin", "block").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    epoch_blocks = (
        lookup_join(blocks, sources, ["origin"])
        .withColumn(
            "epoch", expr("explode(sequence(0, int((budget - 1) div source_tokens)))")
        )
        .withColumn("turn", xxhash64(lit(seed), "origin", "epoch", "block"))
        .withColumn("shelf", shiftright("turn", 64 - SHELF_BITS))
    )
    bucket_keys = ["origin", "epoch", "shelf"]
    buckets = epoch_blocks.groupBy(*bucket_keys).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    buckets = buckets.select(
        *bucket_keys, _token_offset(["origin", "epoch"], ["shelf"]).alias("shelf_start")
    )
    block_start = expr("epoch * source_tokens + shelf_start") + _token_offset(
        bucket_keys, ["turn", "block"]
    )
    within_budget = (
        epoch_blocks.join(buckets, bucket_keys)
        .withColumn("block_start", block_start)
        .filter("budget > greatest(block_start, 0)")
    )
    return within_budget.select(
        "origin", "block", "epoch", "block_start", "budget", "weight", "exponent"
    )


def _token_offset(partition_cols: list[str], sort_cols: list[Column | str]) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
