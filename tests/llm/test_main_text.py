"""Test main-text extraction on hand-written (synthetic), held-out and sample pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dwellmart.functions.markup import TagCache
from dwellmart.llm.html_blocks import extract_blocks
from dwellmart.llm.labelled_pages import labelled_pages
from dwellmart.llm.main_text import page_main_texts, train_block_tree, with_main_text
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import make_documents, prose, supplied, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, html string"
FIRST = prose(1, 60)
SECOND = prose(2, 35)
OTHER = prose(3, 45)
ARTICLE = f"<h1>The headline</h1><p>{FIRST}<p>Yes.<p>See <a href='/x'>the map</a> for more.</p><p>{SECOND}</p>"
MAIN_TEXT = f"The headline\n\n{FIRST}\n\nYes.\n\nSee the map for more.\n\n{SECOND}"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/n'>World news</a><li><a href='/s'>Sport</a></ul>"
COMMENTS = f"<h3>3 comments</h3>{f'<div><b>Reader</b><p>{OTHER}</p></div>' * 3}"
LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><nav>{MENU}</nav></header><div role=dialog>{OTHER}</div><main><article>
        {ARTICLE}<aside>{OTHER}</aside><footer>Filed under things</footer></article>
        <section id=comments><article>{COMMENTS}</article></section></main>
        <form><p>{OTHER}</form><footer>Bye</footer>""",
    "named": f"""<div class="page has-sidebar"><div id=topNav>{MENU}</div><div class=cookie-bar>{OTHER}</div>
        <div class=post-body>{ARTICLE}<div class=ad-slot>{OTHER}</div></div><div id=sidebar><p>{OTHER}</div></div>""",
    "anonymous": f"""<div class=x1>{MENU}</div><div class=x2>{OTHER}</div><div class=x3><div class=x4>{ARTICLE}</div>
        <div class=x5>{COMMENTS}</div></div><div class=x6><h4>About us</h4><p>{OTHER}</p>{MENU}</div><div>Bye</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{OTHER}<tr><td colspan=3>Made by hand</table>",
    "in a form": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div><footer>{OTHER}</footer></form>",
    "in the body": f"<body><nav>{MENU}</nav>{ARTICLE}<footer>{OTHER}</footer>",
    "bare": ARTICLE,
    "site name after a link": f"<a href=#m>Skip to content</a><header><h1>The Site</h1></header><div>{ARTICLE}</div>",
    "site name in a main-header": f"<div class=main-header><h1>The Site</h1><p>All the news</div><div>{ARTICLE}</div>",
    "marked furniture only": f"""<body>{MENU}{ARTICLE}<aside><p>{OTHER}<p>{OTHER}</aside>
        <div class=comments>{COMMENTS}</div><footer><p>{OTHER}<p>All is ours here</footer>""",
    "nested wrappers": f"<form><div class=sidebar-layout><nav>{MENU}</nav><div>{ARTICLE}</div></div></form><p>Bye",
    "listed comments": f"""<div>{MENU}</div><div><div>{ARTICLE}</div>
        <div><h3>20 comments</h3><ol>{f'<li><a href=u>Reader</a><p>{OTHER}</li>' * 20}</ol></div></div>""",
    "comments as articles": f"<nav>{MENU}</nav><article>{ARTICLE}{f'<article><p>{OTHER}</article>' * 5}</article>",
    "inline advert": f"<nav>{MENU}</nav><article>{ARTICLE}<ins class=advert>{OTHER}</ins></article>",
    "teasers": f"""<nav>{MENU}</nav><main><article>{ARTICLE}</article>
        <div>{f'<article><h3><a href=x>More news</a></h3><p>{OTHER}</article>' * 3}</div></main>""",
}
# Articles with no `h1`, or with content that resembles boilerplate. Each contains `Title`, FIRST and SECOND.
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
UNUSUAL_ARTICLES = {
    "in parts": f"<article><div><h2>Title</h2><p>{FIRST}</div><div><p>{SECOND}{MENU}</div></article>",
    "beside longer text": f"<article><h2>Title</h2>{BODY}</article><div>{f'<p>{OTHER}' * 12}</div>",
    "with topics as classes": f"<article class='post tag-social category-search'><h2>Title</h2>{BODY}</article>",
    "in a wrapper": f"<div class=sidebar-layout><main><h2>Title</h2>{BODY}</main><div id=sidebar>{OTHER}</div></div>",
    "with a linked headline": f"<article><h1><a href=x>Title</a></h1>{BODY}</article>",
    "with a header": f"<div class=x1><header><h1>Title</h1></header>{BODY}</div>",
    "with a long link": f"<article><h1>Title</h1><p><a href=x>{FIRST[:240]}</a>{FIRST[240:]}<p>{SECOND}</article>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(labelled_pages(spark))


def extract_block_texts(markup: str) -> list[str]:
    return [block.text for block in extract_blocks(markup, TagCache())]


def test_blocks_contain_only_decoded_visible_text():
    assert (
        extract_block_texts(
            """loose<title>a <!-- b</title><style>p{}</style><script>x="</p>"</script><P>Fish &amp;amp;\n <b>chi</b>ps&#33;
        <!-- note --><br>next&nbsp; line<br> <br>new block<div hidden>no</div><p style="display: none">no</p>
        <noscript>no</noscript><select><option>no</select><li>1 &lt; 2 <a href="x>y">cut of"""
        )
        == ["loose", "Fish &amp; chips! next line", "new block", "1 < 2 cut of"]
    )


def test_block_features_include_adjacent_blocks():
    _, block, _ = extract_blocks(
        "<p><a href=x>ab cd</a><p>one two <a href=y>six</a><p>end", TagCache()
    )
    assert block[1:7] == (3, 1 / 3, 2, 1, 1, 0)


@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
                "a",
                " ",
                "<",
                "&#",
                "<![",
            ]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(fragments: list[str]):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_block_texts("".join(fragments))
    )


def test_extracts_article_from_every_layout(spark, tree):
    result_df = with_main_text(
        make_documents(spark, LAYOUTS.items(), "layout string, html string"), tree
    )
    assert dict(collect_sorted_rows(result_df, "layout", "text")) == dict.fromkeys(
        LAYOUTS, MAIN_TEXT
    )


def test_extracts_full_text_of_unusual_articles(spark, tree):
    pages = [
        (name, f"<nav>{MENU}</nav>{markup}<footer>Bye</footer>")
        for name, markup in UNUSUAL_ARTICLES.items()
    ]
    result_df = with_main_text(
        make_documents(spark, pages, "layout string, html string"), tree
    )
    assert dict(collect_sorted_rows(result_df, "layout", "text")) == dict.fromkeys(
        UNUSUAL_ARTICLES, f"Title\n\n{FIRST}\n\n{SECOND}"
    )


def test_handles_short_or_missing_articles(spark, tree):
    pages = [
        f"<div>{MENU}</div><div>{OTHER}</div><article><h1>Hi</h1><p>Yes.</article><div>Bye</div>",
        f"<nav>{MENU}</nav><div>A short notice for you</div><article><p>{FIRST}</article><div>Bye for now</div>",
        f"<header><h1>The Site</h1></header>{MENU}<div class=cookie>{OTHER}</div><footer><p>{OTHER}<p>Bye</footer>",
    ]
    result_df = with_main_text(
        make_documents(spark, enumerate(pages), PAGES_SCHEMA), tree
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (0, "Hi\n\nYes."),
        (1, FIRST),
        (2, ""),
    ]


def test_block_jaccard_similarity_on_held_out_pages(spark, tree):
    pages = with_main_text(labelled_pages(spark, 200, seed=99), tree).collect()
    block_sets = [
        (set(page.text.split("\n\n")), set(page.main_text.split("\n\n")))
        for page in pages
    ]
    assert sum(len(actual & expected) for actual, expected in block_sets) > 0.93 * sum(
        len(a | b) for a, b in block_sets
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in supplied(sample_dir, "pages"):
        paragraphs = (
            page["html"]
            .partition("<article>")[2]
            .partition("</article>")[0]
            .split("<p>")
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", paragraph)).split())
            for paragraph in paragraphs
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_main_texts(spark, sample_dir)) == sorted(expected)


def test_training_labels_determine_extracted_blocks(spark):
    pages = [
        (f"<p>{prose(n, 30)}<p><a href=x>link {n}</a>", f"link {n}") for n in range(20)
    ] + [(None, None)]
    labelled_df = make_documents(spark, pages, "html string, main_text string")
    actual = with_main_text(labelled_df, train_block_tree(labelled_df)).collect()
    assert all(page.text == (page.main_text or "") for page in actual)


def test_handles_edge_case_rows(spark, tree):
    long_page = f"<nav>{MENU}</nav><article>{f'<p>{FIRST}' * 5000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (None, ARTICLE),
        (4, "plain"),
        (4, "plain"),
        (5, long_page),
    ]
    rows.append((6, "<div>" * 20_000 + "deep"))
    actual = collect_sorted_rows(
        with_main_text(
            with_clashing_columns(make_documents(spark, rows, PAGES_SCHEMA)), tree
        ),
        "page_id",
        "text",
    )
    assert [text for _, text in actual] == [
        MAIN_TEXT,
        "",
        "",
        "",
        "plain",
        "plain",
        "\n\n".join([FIRST] * 5000),
        "deep",
    ]


def test_handles_empty_input_and_avoids_shuffle(spark, tree):
    assert with_main_text(make_documents(spark, [], PAGES_SCHEMA), tree).collect() == []
    assert train_block_tree(labelled_pages(spark, 0)) is True
    result_df = with_main_text(
        spark.range(3).selectExpr("string(id) AS html", "id AS text"), tree
    )
    assert result_df.dtypes == [
        ("html", "string"),
        ("text", "string"),
    ] and "Exchange" not in get_physical_plan(result_df)
