"""Test licence matching against dense cosine similarity, and directory inheritance. All files are synthetic."""

from __future__ import annotations

import math
import re
import textwrap
from random import Random

import numpy as np
import pytest

from dwellmart.llm import licenses
from dwellmart.llm.licenses import Template, load_templates, scan_licenses
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    prose,
    with_clashing_columns,
)

FILES_SCHEMA = "doc_id bigint, path string, text string"
TEMPLATES = load_templates()
CODE = "def main():\n    return 42\n"


def wording(license_id: str) -> str:
    return " ".join(
        max((text for name, text in TEMPLATES if name == license_id), key=len).split()
    )


def collect_scan_results(
    spark, files: dict[str, str], *columns: str, **options
) -> dict[str, tuple]:
    files_df = make_documents(
        spark, [(n, *file) for n, file in enumerate(files.items())], FILES_SCHEMA
    )
    result_df = scan_licenses(files_df, **{"templates": TEMPLATES, **options})
    return {
        path: tuple(values)
        for path, *values in collect_sorted_rows(result_df, "path", *columns)
    }


def test_each_template_matches_its_own_license(spark):
    files = {
        f"{n}/{name}": f"{prose(n, 30)}\n\n{text}\n\n{CODE}"
        for n, (name, text) in enumerate(TEMPLATES)
    }
    assert collect_scan_results(spark, files, "license", "score") == {
        path: (path.split("/")[1], 1.0) for path in files
    }


def test_detects_realistic_license_headers(spark):
    def format_as_comment(text: str) -> str:
        return textwrap.indent(textwrap.fill(text, 70), "# ")

    files = {
        "bsd.py": f"# Copyright (c) 2020 Someone\n# All rights reserved.\n{format_as_comment(wording('BSD-3-Clause'))}\n{CODE}",
        "gpl.py": f"{format_as_comment(wording('GPL-2.0').replace('This program', 'Frobnicator'))}\n{prose(1, 300)}",
        "last.txt": f"{prose(2, 100_000)}\nCopyright 2021 Example Org. Released under the MIT licence.",
        "two.txt": f"Licensed under CC BY-NC 4.0.\n{prose(3, 50)}\nAll rights reserved.",
        "talk.txt": "Her driving license was released by the police under the bridge near MIT on Monday evening.",
    }
    assert collect_scan_results(
        spark, files, "license", "origin", "licenses_found"
    ) == {
        "bsd.py": ("BSD-3-Clause", "header", ["BSD-3-Clause"]),
        "gpl.py": ("GPL-2.0", "header", ["GPL-2.0"]),
        "last.txt": ("MIT", "header", ["MIT"]),
        "two.txt": (
            "CC-BY-NC-4.0",
            "header",
            ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"],
        ),
        "talk.txt": (None, "none", []),
    }


def test_detects_notice_inline_with_other_sentences(spark):
    files = {}
    for n, (name, text) in enumerate(TEMPLATES):
        line = f"{prose(n, 150)}. {' '.join(text.split()).rstrip('.')}. {prose(1000 + n, 150)}."
        files |= {f"{n}/{name}": line, f"wrapped-{n}/{name}": textwrap.fill(line, 60)}
    assert collect_scan_results(spark, files, "score", "licenses_found") == {
        path: (1.0, [path.split("/")[1]]) for path in files
    }


def test_scores_match_dense_tfidf_cosine_similarity(spark):
    rng = Random(1)
    vocabulary = "a b c d e f g h".split()
    templates = [Template("one", "a a b c d"), Template("two", "d e f g h h h")]
    files = {
        str(n): " ".join(rng.choices([*vocabulary, "x"], range(1, 10), k=6))
        for n in range(200)
    }
    doc_frequencies = [
        sum(term in text for text in files.values()) for term in [*vocabulary, "x"]
    ]
    idf = np.array(
        [1 + math.log(201 / (1 + frequency)) for frequency in doc_frequencies]
    )

    def vectorise(text: str) -> np.ndarray:
        weights = idf * [
            1 + math.log(n) if (n := len(re.findall(term, text))) else 0
            for term in [*vocabulary, "x"]
        ]
        return weights / np.linalg.norm(weights)

    for path, actual in collect_scan_results(
        spark, files, "score", "license", templates=templates, min_score=0.6
    ).items():
        score, name = max(
            (vectorise(files[path]) @ vectorise(text), name) for name, text in templates
        )
        assert actual == (
            (pytest.approx(score), name) if score >= 0.6 else (None, None)
        )


def test_reworded_notice_match_is_stable_across_corpus_sizes(spark, as_if_large):
    notice = "is licensed under the GNU General Public License, version 3."
    texts = [
        f"This project {notice}",
        *[f"This work {notice}"] * 2,
        *["This project is work."] * 97,
    ]
    for n_copies in (1, 100):
        files = {str(n): text for n, text in enumerate(texts * n_copies)}
        assert collect_scan_results(spark, files, "license", "score")["0"] == (
            "GPL-3.0",
            pytest.approx(0.993, abs=0.002),
        )


def test_terms_are_counted_once_per_file_across_batches(spark, monkeypatch):
    monkeypatch.setattr(licenses, "TERMS_AT_ONCE", 2)
    files_df = make_numbered_documents(spark, ["a a b", "b c d", None, "b"] * 5)
    assert collect_sorted_rows(licenses._document_frequencies(files_df)) == [
        ("a", 5),
        ("b", 15),
        ("c", 5),
        ("d", 5),
    ]


def test_inherits_from_nearest_license_file(spark, as_if_large):
    files = {
        "app/LICENSE.md": f"Copyright 2020 Example Org\n\n{wording('MIT')}",
        "app/vendor/COPYING": wording("GPL-3.0"),
        "app/vendor/deep/er/lib.c": CODE,
        "app/vendor/own.c": f"// SPDX-License-Identifier: ISC\n{CODE}",
        "app/vendored/x.c": CODE,
        "/app//./license.py": CODE,
        "app/secret/LICENSE": "Ask us first.",
        "app\\secret\\y.c": CODE,
        "apple/z.c": CODE,
        **{f"app/many/{n}.c": CODE for n in range(100)},
    }
    inherited_from_app = ("MIT", "inherited", "app/LICENSE.md")
    assert collect_scan_results(spark, files, "license", "origin", "stated_in") == {
        **dict.fromkeys(files, inherited_from_app),
        "app/LICENSE.md": ("MIT", "license_file", "app/LICENSE.md"),
        "app/vendor/COPYING": ("GPL-3.0", "license_file", "app/vendor/COPYING"),
        "app/vendor/deep/er/lib.c": ("GPL-3.0", "inherited", "app/vendor/COPYING"),
        "app/vendor/own.c": ("ISC", "header", "app/vendor/own.c"),
        "app/secret/LICENSE": ("NOASSERTION", "license_file", "app/secret/LICENSE"),
        "app\\secret\\y.c": ("NOASSERTION", "inherited", "app/secret/LICENSE"),
        "apple/z.c": (None, "none", None),
    }


def test_handles_edge_case_rows_and_tied_license_files(spark):
    rows = [
        (1, "LICENSE-MIT", wording("MIT")),
        (2, "LICENSE-APACHE", wording("Apache-2.0")),
        (3, "a/b", None),
    ]
    rows += [
        (4, "", ""),
        (5, None, CODE),
        (6, None, wording("ISC")),
        (None, "c", CODE),
        (7, "d", CODE),
        (7, "d", CODE),
    ]
    result_df = scan_licenses(
        with_clashing_columns(make_documents(spark, rows, FILES_SCHEMA)), TEMPLATES
    )
    apache = "Apache-2.0"
    assert collect_sorted_rows(result_df, "doc_id", "license") == [
        (None, apache),
        (1, "MIT"),
        (2, apache),
        (3, apache),
        (4, apache),
        (5, None),
        (6, "ISC"),
        (7, apache),
    ]


def test_handles_empty_input(spark):
    assert collect_scan_results(spark, {}) == {}
    assert collect_scan_results(
        spark, {"a": wording("MIT")}, "origin", templates=[]
    ) == {"a": ("none",)}
