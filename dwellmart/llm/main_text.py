"""Main text extraction for web pages, using a decision tree over flat text blocks.

Spark ML trains the tree on blocks from a small labelled table. The tree is then compiled to a column expression
that filters each page's array of blocks, so pages are parsed once, map-side, and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    char_length,
    col,
    inline,
    lit,
    split,
    when,
    xxhash64,
)

from dwellmart.functions.markup import TagCache
from dwellmart.llm.batches import map_texts
from dwellmart.llm.corpus import read_corpus, text_or_empty
from dwellmart.llm.html_blocks import FEATURES, extract_blocks
from dwellmart.llm.labelled_pages import labelled_pages
from dwellmart.sources.workspace import scratch_scope, materialize

BLOCK_SEPARATOR = "\n\n"
_BLOCKS_TYPE = (
    f"array<struct<text: string, {', '.join(f'{name}: double' for name in FEATURES)}>>"
)
_TREE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Split(NamedTuple):
    """An internal decision tree node. Each child is another node or a boolean leaf (True for main text)."""

    feature: str
    threshold: float
    at_most: Split | bool
    above: Split | bool


def train_block_tree(
    training_pages: DataFrame, max_pages: int = 1000, max_depth: int = 8
) -> Split | bool:
    """Train the tree on a hash-based sample of at most `max_pages` distinct (`html`, `main_text`) rows.

    A block is a positive example if it matches a paragraph of the main text. If there are no training blocks,
    the returned tree keeps all text.
    """
    pages = training_pages.select(
        "html", text_or_empty("main_text").alias("main_text")
    ).distinct()
    pages = pages.orderBy(xxhash64("html", "main_text")).limit(max_pages)
    examples = pages.select("main_text", inline(_extract_html_blocks())).select(
        array_to_vector(array(*FEATURES)).alias("features"),
        array_contains(split("main_text", BLOCK_SEPARATOR), col("text"))
        .cast("double")
        .alias("label"),
    )
    with scratch_scope():
        examples = materialize(examples)
        if examples.isEmpty():
            return True
        model = DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=128, minInstancesPerNode=8, seed=0
        ).fit(examples)
    return _parse_tree(_TREE_LINE.finditer(model.toDebugString))


def with_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add a `text` column with all `html` blocks classified as main text, in order and separated by blank lines.

    The text is empty for null or empty HTML and for pages without main text. Malformed markup is parsed on a
    best-effort basis. Duplicate rows are preserved, and an existing `text` column is overwritten.
    """
    main_blocks = F.filter(
        _extract_html_blocks(), lambda block: _is_main_text(tree, block)
    )
    return pages.withColumn("text", array_join(main_blocks["text"], BLOCK_SEPARATOR))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each stored web page, removing menus, ads, comments and other boilerplate."""
    pages = with_main_text(
        read_corpus(spark, data_dir, "pages"), train_block_tree(labelled_pages(spark))
    )
    return pages.select(
        "page_id", "url", "text", char_length("text").cast("bigint").alias("n_chars")
    )


def _extract_html_blocks() -> Column:
    def parse_pages(pages: list[str]) -> list[list[tuple]]:
        cache = TagCache()
        return [extract_blocks(html, cache) for html in pages]

    return map_texts(text_or_empty("html"), parse_pages, _BLOCKS_TYPE)


def _is_main_text(tree: Split | bool, block: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    goes_left = block[tree.feature] <= tree.threshold
    return when(goes_left, _is_main_text(tree.at_most, block)).otherwise(
        _is_main_text(tree.above, block)
    )


def _parse_tree(matches: Iterator[re.Match]) -> Split | bool:
    """Parse the tree from its pre-order debug string, the only form in which Spark ML exposes nodes to Python."""
    feature, threshold, prediction = next(matches).groups()
    if prediction:
        return float(prediction) == 1
    return Split(
        FEATURES[int(feature)],
        float(threshold),
        _parse_tree(matches),
        _parse_tree(matches),
    )
