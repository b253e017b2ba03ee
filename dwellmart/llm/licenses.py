"""Licence detection for every file in a set of directory trees.

Passages are matched to licence templates by cosine similarity of sparse TF-IDF vectors, using corpus-wide document
frequencies. A file that declares no licence inherits from the nearest ancestor directory with a licence file.
Full texts are only scanned; the joins shuffle just term counts, paths and candidate passages.
"""

from __future__ import annotations

import math
import re
import tomllib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from dwellmart.llm.batches import map_texts, iter_texts
from dwellmart.llm.corpus import text_or_empty
from dwellmart.llm.spans import evaluate_once
from dwellmart.operators.joins import lookup_join
from dwellmart.sources.workspace import (
    scratch_scope,
    create_small_dataframe,
    materialize,
)

DEFAULT_TEMPLATES = Path(__file__).parent / "data" / "license_templates.toml"
# Assigned to a licence file that matches no template. It still overrides licences from ancestor directories.
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_NAME = r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*(\.[0-9]+)*)?(\.(lesser|lib|md|rst|txt))?$"
# Bounds the vocabulary collected to the driver and the data sent to each task.
MAX_TEMPLATE_CHARS = 16_000_000
# Bounds task memory: partial counts are flushed to Spark once they reach this many distinct terms.
TERMS_AT_ONCE = 1 << 19

_TERM = re.compile(r"[0-9]+(?:\.[0-9]+)*|\w+")
_COPYRIGHT = re.compile(
    r"(?:©|copyright[ \t]*(?:©|\(c\)|[0-9])).*?(?=\. |all rights|$)", re.MULTILINE
)
_COMMENT = re.compile(r"(?:^[ \t]*+(?:[#*;%]|//|/\*|--).*+\n?)++", re.MULTILINE)
_WORDLESS_LINE = re.compile(r"\n[^\w\n]*+\n")
_SENTENCE_GAP = re.compile(r"""(?:(?<=[.!?])|(?<=[.!?]["')\]”]))(?=\s)|(?<=[。！？])""")
_CANDIDATES_TYPE = """array<struct<
    passage: string, is_block: boolean, license: string, template_norm: double, product: double, known_squares: double,
    other_terms: array<struct<term: string, tf: double>>
>>"""


class Template(NamedTuple):
    """One text variant of a licence."""

    license: str
    text: str


class TemplateMatcher:
    """Matches passages against an inverted index of the templates' normalised TF-IDF vectors."""

    def __init__(
        self,
        templates: Sequence[Template],
        doc_freqs: Mapping[str, int],
        n_files: int,
        min_score: float,
    ):
        self._min_score = min_score
        self._idf = {
            term: 1 + math.log((1 + n_files) / (1 + doc_freqs.get(term, 0)))
            for term in _build_vocabulary(templates)
        }
        self._postings = defaultdict(list)
        self._telling_terms = set()
        self._templates = []
        self._outlines = []
        for template_id, template in enumerate(sorted(templates)):
            if len(sentences := _split_sentences(_normalise_text(template.text))) > 1:
                self._outlines.append(
                    (
                        len(sentences),
                        set(_extract_terms(sentences[0])),
                        set(_extract_terms(sentences[-1])),
                    )
                )
            vector, _ = self._weights(_extract_terms(template.text))
            norm = math.hypot(*vector.values())
            self._templates.append((template.license, norm))
            cumulative_squares = 0.0
            for term, weight in sorted(
                vector.items(), key=lambda entry: -doc_freqs.get(entry[0], 0)
            ):
                self._postings[term].append((template_id, weight / norm))
                # Prefix filtering: a text sharing only a template's most frequent terms cannot reach `min_score`.
                cumulative_squares += (weight / norm) ** 2
                if cumulative_squares >= min_score**2 - 1e-9:
                    self._telling_terms.add(term)

    def candidates(self, text: str) -> list[tuple]:
        """Return passages that could reach `min_score`, each with its best template and cosine similarity components.

        Out-of-vocabulary (OOV) terms only increase a passage's norm. IDF is at least 1, so weighting them by TF
        alone gives an upper bound on the similarity.
        """
        candidates = []
        for passage, terms, is_block in self._passages(_normalise_text(text)):
            (tfidf, oov_tf), products = self._weights(terms), Counter()
            for term, weight in tfidf.items():
                for template_id, template_weight in self._postings[term]:
                    products[template_id] += weight * template_weight
            best = min(
                products,
                key=lambda template_id: (-round(products[template_id], 9), template_id),
            )
            if (
                products[best] / math.hypot(*tfidf.values(), *oov_tf.values())
                >= self._min_score - 1e-9
            ):
                squares = sum(weight**2 for weight in tfidf.values())
                candidates.append(
                    (
                        passage,
                        is_block,
                        *self._templates[best],
                        products[best],
                        squares,
                        list(oov_tf.items()),
                    )
                )
        return sorted(candidates)

    def _passages(self, text: str) -> Iterator[tuple[str, list[str], bool]]:
        """Yield (passage, terms, is_block) for each passage that could match a template.

        Blocks are the full text and its comments, paragraphs and lines. Other passages are sentence spans in a block.
        """
        if self._telling_terms.isdisjoint(_TERM.findall(text)):
            return
        blocks = self._telling(
            {
                text,
                *_COMMENT.findall(text),
                *_WORDLESS_LINE.split(text),
                *text.split("\n"),
            }
        )
        spans = self._telling(
            {span for block in blocks for span in self._runs(block)} - blocks.keys()
        )
        for passage, terms in (blocks | spans).items():
            yield passage, terms, passage in blocks

    def _telling(self, passages: set[str]) -> dict[str, list[str]]:
        tokenised = ((passage, _TERM.findall(passage)) for passage in passages)
        return {
            passage: terms
            for passage, terms in tokenised
            if not self._telling_terms.isdisjoint(terms)
        }

    def _runs(self, block: str) -> Iterator[str]:
        """Yield each sentence, then each sliding window of sentences that could match a template.

        A window must have the template's sentence count, and its first and last sentences must contain at least
        half the terms of the template's first and last sentences respectively.
        """
        sentences = _split_sentences(block)
        yield from map(str.strip, sentences)
        terms = [set(_TERM.findall(sentence)) for sentence in sentences]
        for window_size, opening, closing in self._outlines:
            for start, (first, last) in enumerate(zip(terms, terms[window_size - 1 :])):
                if 2 * len(opening & first) >= len(opening) and 2 * len(
                    closing & last
                ) >= len(closing):
                    yield "".join(sentences[start : start + window_size]).strip()

    def _weights(self, terms: list[str]) -> tuple[dict[str, float], dict[str, float]]:
        """Return TF-IDF weights for terms in the template vocabulary and TF weights for all other terms."""
        tf = {term: 1 + math.log(n) for term, n in Counter(terms).items()}
        tfidf = {
            term: weight * self._idf[term]
            for term, weight in tf.items()
            if term in self._idf
        }
        return tfidf, {term: weight for term, weight in tf.items() if term not in tfidf}


def load_templates(path: str | Path = DEFAULT_TEMPLATES) -> list[Template]:
    """Load each licence's text variants from a TOML file, adding its SPDX identifier line as an extra template."""
    variants = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    return [
        Template(name, text)
        for name in variants
        for text in [*variants[name], f"SPDX-License-Identifier: {name}"]
    ]


def scan_licenses(
    files: DataFrame, templates: Sequence[Template], min_score: float = 0.8
) -> DataFrame:
    """Return the `license`, cosine similarity `score` and licence source for each file (`doc_id`, `path`, `text`).

    `origin` is `license_file`, `header` (a notice anywhere in the file's own text), `inherited`, or `none` if no
    licence applies. `stated_in` is the path of the declaring file. `licenses_found` lists all licences in the file's
    own text. If a directory has several licence files, the highest score is used, with ties broken by path.

    Null or empty text declares no licence, and a file without a path cannot inherit one. Rows are deduplicated,
    null ids are preserved, and other columns are ignored.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    with scratch_scope() as retain:
        declared_df = retain(
            _resolve_declared_licenses(
                _find_matching_passages(files, templates, min_score)
            ).distinct()
        )
        inherited_df = retain(_find_nearest_license_files(declared_df))
    declares_license = col("license").isNotNull()
    declaration = when(declares_license, _license_declaration()).otherwise(
        col("inherited")
    )
    origin = when(col("is_license_file"), "license_file").when(
        declares_license, "header"
    )
    return lookup_join(declared_df, inherited_df, ["directory"], "left").select(
        "doc_id",
        "path",
        *[declaration[name].alias(name) for name in ("license", "score", "stated_in")],
        origin.when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        "licenses_found",
    )


def _document_frequencies(files: DataFrame) -> DataFrame:
    """Count the files containing each `term` in the corpus, as `frequency`."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        schema = pa.schema({"term": pa.string(), "frequency": pa.int64()})
        for batch in batches:
            for text in iter_texts(batch.column(0)):
                counts.update(set(_extract_terms(text)))
                if len(counts) >= TERMS_AT_ONCE:
                    yield pa.record_batch(
                        [list(counts), list(counts.values())], schema=schema
                    )
                    counts.clear()
        yield pa.record_batch([list(counts), list(counts.values())], schema=schema)

    counts_df = files.select(text_or_empty().alias("text")).mapInArrow(
        count_terms, "term string, frequency bigint"
    )
    return counts_df.groupBy("term").agg(F.sum("frequency").alias("frequency"))


def _find_matching_passages(
    files: DataFrame, templates: Sequence[Template], min_score: float
) -> DataFrame:
    """Return each file's `doc_id`, `path` and `matches`, the passages scoring at least `min_score`.

    Matches are sorted by score times template norm, descending.
    """
    doc_freqs = materialize(_document_frequencies(files))
    n_files = files.count()
    vocabulary = create_small_dataframe(
        files.sparkSession,
        [(term,) for term in _build_vocabulary(templates)],
        "term string",
    )
    vocabulary_freqs = dict(doc_freqs.join(broadcast(vocabulary), "term").collect())
    matcher = TemplateMatcher(templates, vocabulary_freqs, n_files, min_score)
    candidates = map_texts(
        text_or_empty(), lambda texts: map(matcher.candidates, texts), _CANDIDATES_TYPE
    )
    file_key = struct(
        "doc_id",
        col("path").cast("string").alias("path"),
        xxhash64(text_or_empty()).alias("variant"),
    )
    scanned = materialize(
        files.select(file_key.alias("file"), candidates.alias("candidates")).distinct()
    )
    passages = scanned.select("file", inline("candidates")).withColumn(
        "wording", sha2("passage", 256)
    )
    passages = lookup_join(
        passages,
        materialize(_sum_out_of_vocabulary_squares(passages, doc_freqs, n_files)),
        ["wording"],
        "left",
    )
    score = expr("round(product / sqrt(known_squares + coalesce(other_squares, 0)), 9)")
    rank = -score * col("template_norm")
    match = struct(
        rank.alias("rank"), "license", score.alias("score"), "passage", "is_block"
    )
    matches = passages.filter(score >= min_score).select("file", match.alias("match"))
    by_file = (
        scanned.select("file")
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("file")
    )
    return by_file.agg(sort_array(collect_list("match")).alias("matches")).select(
        "file.*", "matches"
    )


def _sum_out_of_vocabulary_squares(
    passages: DataFrame, doc_freqs: DataFrame, n_files: int
) -> DataFrame:
    """Sum the squared TF-IDF weights of out-of-vocabulary terms per passage hash (`wording`), as `other_squares`."""
    oov_terms = materialize(
        passages.select("wording", inline("other_terms")).distinct()
    )
    weight = col("tf") * (1 + log((1 + n_files) / (1 + col("frequency"))))
    # Sum as decimals so the result does not depend on row order.
    sum_of_squares = F.sum((weight * weight).cast("decimal(28, 15)")).cast("double")
    return (
        lookup_join(oov_terms, doc_freqs, ["term"])
        .groupBy("wording")
        .agg(sum_of_squares.alias("other_squares"))
    )


def _resolve_declared_licenses(files: DataFrame) -> DataFrame:
    """Resolve each file's declared licence from its `matches` and derive its directory."""
    best_match = get("matches", 0)

    def contains_best_match(match: Column) -> Column:
        same_license = match["license"] == best_match["license"]
        return (
            match["is_block"]
            & same_license
            & match["passage"].contains(best_match["passage"])
        )

    # Part of one licence may resemble another, so only passages outside the selected notice add further licences.
    def drop_nested_matches(notice: Column) -> Column:
        return F.filter(
            "matches",
            lambda match, index: (index == 0) | ~notice.contains(match["passage"]),
        )

    notices = evaluate_once(
        coalesce(get(F.filter("matches", contains_best_match), 0), best_match)[
            "passage"
        ],
        drop_nested_matches,
    )
    matched_df = files.select(
        "doc_id",
        "path",
        *[best_match[name].alias(name) for name in ("license", "score")],
        sort_array(array_distinct(notices["license"])).alias("licenses_found"),
    )
    parts = F.filter(split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    is_license_file = coalesce(
        try_element_at(parts, lit(-1)).rlike(LICENSE_FILE_NAME), lit(False)
    )
    return matched_df.withColumns(
        {
            "directory": array_join(
                F.slice(parts, 1, greatest(size(parts) - 1, lit(0))), "/"
            ),
            "is_license_file": is_license_file,
            "license": coalesce("license", when(is_license_file, UNRECOGNISED)),
        }
    )


def _find_nearest_license_files(declared_df: DataFrame) -> DataFrame:
    """Return the declaration of the nearest licence file in each `directory` or its ancestors, as `inherited`.

    Directories with no such file are omitted.
    """
    sort_key = struct(-coalesce("score", lit(0.0)), "path", "license")
    licensed_dirs = declared_df.filter("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    licensed_dirs = materialize(
        licensed_dirs.agg(min_by(_license_declaration(), sort_key).alias("inherited"))
    )

    def build_prefixes(parts: Column) -> Column:
        return transform(
            sequence(lit(0), size(parts)),
            lambda n: array_join(F.slice(parts, 1, n), "/"),
        )

    directories = (
        declared_df.filter("license IS NULL AND directory IS NOT NULL")
        .select("directory")
        .distinct()
    )
    ancestors = directories.withColumn(
        "ancestor", explode(evaluate_once(split("directory", "/"), build_prefixes))
    )
    matched_df = lookup_join(ancestors, licensed_dirs, ["ancestor"])
    return matched_df.groupBy("directory").agg(
        max_by("inherited", length("ancestor")).alias("inherited")
    )


def _license_declaration() -> Column:
    return struct("license", "score", col("path").alias("stated_in"))


def _build_vocabulary(templates: Sequence[Template]) -> set[str]:
    return {term for template in templates for term in _extract_terms(template.text)}


def _split_sentences(text: str) -> list[str]:
    return _SENTENCE_GAP.split(text.strip())


def _extract_terms(text: str) -> list[str]:
    return _TERM.findall(_normalise_text(text))


def _normalise_text(text: str) -> str:
    """Lower-case, standardise the spelling of "license" and strip copyright notices (names and years are noise)."""
    lowered = text.lower().replace("licenc", "licens")
    return (
        _COPYRIGHT.sub(" ", lowered)
        if "copyright" in lowered or "©" in lowered
        else lowered
    )
