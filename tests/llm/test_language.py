"""Test language identification for held-out accuracy and parity with naive Bayes on unhashed n-grams."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dwellmart.llm.language import (
    Ngrams,
    document_languages,
    filter_by_language,
    train_language_model,
    with_language,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    prose,
    supplied,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# Two synthetic languages with overlapping alphabets.
EXAMPLES = [
    (prose(1, 60, "abcd"), "aa"),
    (prose(2, 40, "abcd"), "aa"),
    (prose(3, 60, "cdéф"), "bb"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "cc"), ("123 !", "cc"), ("abc", None)]
    return train_language_model(
        with_clashing_columns(
            make_documents(spark, EXAMPLES + invalid_examples, LABELLED_SCHEMA)
        )
    )


def reference_ngrams(text: str, max_order: int) -> list[str]:
    text = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [
        text[start : start + order]
        for order in range(1, max_order + 1)
        for start in range(len(text) - order + 1)
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in supplied(sample_dir)}
    predictions = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, prose(n, 9), "leak" if zlib.crc32(str(n).encode()) % 3 == 1 else "seen")
        for n in range(30)
    ]
    make_documents(spark, rows, f"doc_id bigint, {LABELLED_SCHEMA}").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"seen"}


def test_scores_match_naive_bayes_without_feature_hashing(spark):
    ngrams = Ngrams(max_order=2, bucket_bits=20)
    texts = ["cd dc", "C-d, a!", "Фc d", "ccc ddd cd"]
    model = train_language_model(
        make_documents(spark, EXAMPLES, LABELLED_SCHEMA), ngrams
    )
    counts = {"aa": Counter(), "bb": Counter()}
    for text, language in EXAMPLES:
        counts[language].update(reference_ngrams(text, 2))

    def compute_joint_score(text: str, language: str, prior: float) -> float:
        total = counts[language].total() + 0.1 * 2**20
        return (
            prior
            * math.prod(
                (counts[language][ngram] + 0.1) / total
                for ngram in reference_ngrams(text, 2)
            )
            ** 0.5
        )

    for row in with_language(make_numbered_documents(spark, texts), model).collect():
        joint_scores = {
            "aa": compute_joint_score(row.text, "aa", 2 / 3),
            "bb": compute_joint_score(row.text, "bb", 1 / 3),
        }
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        assert row.score == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), abs=1e-4
        )


def test_ngram_counts_are_independent_of_batching_and_slicing():
    def count_ngrams(texts: list[str]) -> np.ndarray:
        return sum(
            np.bincount(buckets, minlength=65537)[:65536]
            for buckets, _ in Ngrams().buckets(texts)
        )

    texts = ["a", "", prose(1, 21_830), "?!", "b c", prose(2, 50_000), "d"]
    assert (count_ngrams(texts) == sum(count_ngrams([text]) for text in texts)).all()
    assert count_ngrams(texts).sum() == sum(
        len(reference_ngrams(text, 4)) for text in texts if text not in ("", "?!")
    )


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = prose(4, 30_000, "abcd") + " " + prose(5, 200_000, "cdéф")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... 🙂"),
        (None, "abba"),
        (4, "éфé"),
        (4, "éфé"),
        (5, mixed_language_text),
    ]
    documents_df = with_clashing_columns(make_documents(spark, rows))
    actual = collect_sorted_rows(
        with_language(documents_df, model), "doc_id", "lang_pred", "score"
    )
    assert model.languages == ("aa", "bb")
    assert [row[1] for row in actual] == ["aa", "und", "und", "und", "bb", "bb", "bb"]
    assert [row[2] for row in actual[1:4]] == [0, 0, 0]
    filtered_df = filter_by_language(documents_df, model, ["bb"])
    assert filtered_df.schema == documents_df.schema and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(4,), (4,), (5,)]


def test_tied_prediction_picks_first_language_and_is_filtered_out(spark):
    model = train_language_model(
        make_documents(spark, [("abc", "y"), ("abc", "x")], LABELLED_SCHEMA)
    )
    assert collect_sorted_rows(
        with_language(make_numbered_documents(spark, ["cab"]), model),
        "lang_pred",
        "score",
    ) == [("x", 0.5)]
    assert filter_by_language(make_numbered_documents(spark, ["cab"]), model).isEmpty()


def test_unseen_script_is_filtered_out_despite_high_score(spark):
    examples = [(prose(1, 3000, "abcd"), "aa"), (prose(2, 1000, "cdéф"), "bb")]
    model = train_language_model(make_documents(spark, examples, LABELLED_SCHEMA))
    documents_df = make_numbered_documents(
        spark, [prose(3, 80, "αβγδεζηθ"), prose(4, 80, "abcd") + " αβγ δεζ", "dab"]
    )
    unseen_row, *other_rows = (
        with_language(documents_df, model).orderBy("doc_id").collect()
    )
    assert (
        unseen_row.score > 0.99
        and not unseen_row.is_familiar
        and all(row.is_familiar for row in other_rows)
    )
    assert collect_sorted_rows(filter_by_language(documents_df, model), "doc_id") == [
        (1,),
        (2,),
    ]


def test_handles_empty_input(spark, model):
    assert with_language(make_numbered_documents(spark, []), model).collect() == []
    empty_model = train_language_model(make_documents(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        with_language(make_numbered_documents(spark, ["abc"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert collect_sorted_rows(
        filter_by_language(make_numbered_documents(spark, ["abc", None]), empty_model)
    ) == [(0, "abc")]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="do not fit"):
        train_language_model(
            make_documents(spark, EXAMPLES, LABELLED_SCHEMA), Ngrams(bucket_bits=24)
        )
