"""Free-text search over the stored listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    arrays_overlap,
    concat_ws,
    lit,
    size,
)

from dwellmart.functions.words import with_words, words_of
from dwellmart.history.views import ROW_KEY, get_earliest_rows
from dwellmart.sources.inputs import read_table
from dwellmart.sources.schemas import STRING_ARRAY


def description_search(
    spark: SparkSession,
    data_dir: str,
    wanted: Sequence[str] = ("balcon", "luminoso"),
    unwanted: Sequence[str] = ("humedad",),
) -> DataFrame:
    """Return the listings whose titles and description contain all `wanted` words and no `unwanted` words.

    Matching ignores case, accents and punctuation. Text is searched in the scan stage, so only the match
    results are shuffled to find each listing's earliest row.
    """
    wanted_words, unwanted_words = (
        lit(words_of(terms)).cast(STRING_ARRAY) for terms in (wanted, unwanted)
    )
    text = concat_ws(
        " ", "title_desc_short", "description_title", "description_content"
    )
    documents = read_table(spark, data_dir, "listing_history").select(
        "listing_id", *ROW_KEY, "listing_url", text.alias("text")
    )
    match_results = (
        with_words(documents, "text")
        .withColumn(
            "hits", F.filter("words", lambda word: array_contains(wanted_words, word))
        )
        .withColumns(
            {
                "n_hits": size("hits").cast("bigint"),
                "n_lacking": size(array_except(wanted_words, "hits")),
                "is_excluded": arrays_overlap("words", unwanted_words),
            }
        )
    )
    return (
        get_earliest_rows(
            match_results, "listing_url", "n_hits", "n_lacking", "is_excluded"
        )
        .filter("n_lacking = 0 AND NOT is_excluded")
        .select("listing_id", "listing_url", "n_hits")
    )
