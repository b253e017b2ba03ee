"""Tests for HTML parsing and extraction. The pages are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import time
from html import escape
from typing import NamedTuple

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dwellmart.crawl.extraction import listing_page_features, listing_page_fields
from dwellmart.crawl.links import extract_card_links
from dwellmart.functions.markup import Page, TagCache
from tests.builders import make_listing_page, make_dataframe, make_result_page
from tests.comparison import collect_sorted_rows

MARKUP_PIECES = (
    "<|>|</|<p|<li|<ul|</p>|</ul>|<a| class=x|=|\"|'|<!--|-->|<script>|&#|&|9| ".split(
        "|"
    )
)


def texts_of_class_x(html: str) -> list[str]:
    page = Page(html, TagCache())
    return [page.text(element) for element in page.with_class("x")]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ('<p class="x">Foo <b>bar</b> baz</p>', ["Foobarbaz"]),
        (
            "<P CLASS=x>a</P><p class='y\tx z'>b</p><p class = \"x x\">c</p>",
            ["a", "b", "c"],
        ),
        (
            '<p class="xx">a</p><p class="X">b</p><p data-class="x">c</p><p title="class=x">d</p>',
            [],
        ),
        ('<p title="a > b" class="x">a</p>', ["a"]),
        ('<p class="y" class="x">a</p><p class="y\xa0x">b</p>', []),
        (
            '<p class="x">&nbsp;A&ntilde;o &amp;lt; &#233;&#xE9;&nbsp;</p>',
            ["Año &lt; éé"],
        ),
        ('<p class="x">1 < 2 y 3 > 2</p>', ["1 < 2 y 3 > 2"]),
        ('<p class="x">a <!-- <p class="x">b</p> --> c</p>', ["ac"]),
        ('<div class="x">a<SCRIPT>"</div>"</SCRIPT><style>p{}</style>b</div>', ["ab"]),
        ('<div class="x">a<div>b</div>c</div>d', ["abc"]),
        ('<div class="x">a<br>b<img src="/a/b.jpg">c<hr/></div>d', ["abc"]),
        ('<img class="x">a', [""]),
        ('<p class="x">a<p>b', ["a"]),
        ('<p class="x">a<b>b<div>c</div>', ["ab"]),
        ('<div><p class="x">a</div>b', ["a"]),
        ('<div class="x">a</span></li>b</div>c', ["ab"]),
        ('<b><p class="x">a</b>b</p>c', ["ab"]),
        ('<ul><li class="x">a<ul><li>b<li>c</ul>d<li>e</ul>', ["abcd"]),
        ('<ul><li class="x"><p>a<li><p>b</ul>', ["a"]),
        ('<ul><li><section class="x"><li>a</li><li>b</li></section></li></ul>', ["ab"]),
        ('<textarea><p class="x">a</p></textarea><p class="x">b</p>', ["b"]),
        (
            '<title>a <!-- b</title><TEXTAREA class="x" title=">"><b>c&amp;</b></textarea >d',
            ["<b>c&</b>"],
        ),
        ('<h1 class="x">a</h2>b<h2 class="x">c<h3>d', ["a", "c"]),
        ('<table><tr><td class="x">a<td class="x">b<tr><td>c</table>', ["a", "b"]),
        ('<dl><dt class="x">a<dd class="x">b<dt>c</dl>', ["a", "b"]),
        ('<div class="x">cut <b>off<a href="/ca', ["cutoff"]),
        ('<div class="x">a<!-- never closed</div>b', ["a"]),
        (
            '<p class="x">&#' + "9" * 5000 + ";&#" + "0" * 5000 + "65;</p>",
            ["\N{REPLACEMENT CHARACTER}A"],
        ),
    ],
    ids=lambda value: str(value)[:50],
)
def test_extracts_element_text(html: str, expected: list[str]):
    assert texts_of_class_x(html) == expected


class Fragment(NamedTuple):
    """A generated HTML fragment, its text content, and the expected text of each element with class `x`."""

    html: str
    text: str
    marked: list[str]


def text_node(text: str, separator: str) -> Fragment:
    return Fragment(escape(text) + separator, text.strip(), [])


def element(
    tag: str, attributes: tuple[str, bool], children: list[Fragment]
) -> Fragment:
    attributes_html, has_class_x = attributes
    inner_html = "".join(child.html for child in children)
    text = "".join(child.text for child in children)
    class_x_texts = [text] * has_class_x + [
        child_text for child in children for child_text in child.marked
    ]
    return Fragment(
        f"<{tag}{attributes_html}>{inner_html}</{tag.lower()} >", text, class_x_texts
    )


TAGS = ["div", "SPAN", "b"]
NON_TEXT_MARKUP = [
    "<br>",
    "<!-- <b class=x> -->",
    "<script>'</div><b class=x>'</script>",
    "<img alt='>'/>",
]
ATTRIBUTE_CASES = [
    ("", False),
    (" class=x", True),
    ("\nid='<' CLASS = 'y x'", True),
    (' class="xy" a="class=x"', False),
]
HTML_FRAGMENTS = st.recursive(
    st.builds(
        text_node, st.text("añ🏠<>&'\" \n\xa0"), st.sampled_from(NON_TEXT_MARKUP)
    ),
    lambda children: st.builds(
        element,
        st.sampled_from(TAGS),
        st.sampled_from(ATTRIBUTE_CASES),
        st.lists(children),
    ),
    max_leaves=20,
)


@given(HTML_FRAGMENTS)
def test_text_round_trips_through_generated_html(fragment: Fragment):
    assert texts_of_class_x(fragment.html) == fragment.marked


@given(st.lists(st.sampled_from(MARKUP_PIECES)))
def test_arbitrary_markup_does_not_raise(tokens: list[str]):
    assert all(isinstance(text, str) for text in texts_of_class_x("".join(tokens)))


@pytest.mark.parametrize(
    "piece",
    ["<b></i>", "<div><li>", "<a b='", "<!--", "<script>", "<", "<li><ul><b></li>"],
)
def test_pathological_markup_parses_in_linear_time(piece: str):
    start_time = time.process_time()
    texts_of_class_x(piece * 30_000)
    assert time.process_time() - start_time < 10


def test_extracts_listing_page_fields_and_features(spark, make_data):
    html = """<h1 class="titlebar__title"></h1><p class="titlebar__price">$ 1</p><p class="titlebar__price">$ 2</p>
        <div class="location-container"><div><p>Esquina</div></div><div class="location-container"><p>a<p>b</div>
        <ul class="property-features"><li>Estado: <b>Bueno</b><li><li>a<ol><li>b</ol></ul>
        <ul><li>ajeno</ul><div class="property-features"><ul><li>b</ul></div>"""
    pages = [
        make_listing_page(1, 1, html=html),
        make_listing_page(2, 2, html=None),
        make_listing_page(3, 3, status=404),
    ]
    data_dir = make_data(listing_pages=pages * 2)
    assert collect_sorted_rows(listing_page_fields(spark, data_dir)) == [
        (1, None, "", None, "$ 1", None, "Esquina", None),
        (2, *[None] * 7),
    ]
    expected_features = ["Estado:Bueno", "", "ab", "b", "b"]
    assert collect_sorted_rows(listing_page_features(spark, data_dir)) == [
        (1, *item) for item in enumerate(expected_features)
    ]


def test_extracts_first_card_link_per_item_from_first_successful_fetch(spark):
    html = """<li class="listing__item"><a href="/no"></a><A CLASS='big card' HREF=/a?b=1&amp;c=2&copy=3></A>
        <li class="listing__item"><a class="card"></a><a class="card" href="/second"></a>
        <li class="listing__item"><div class="card" href="/div"></div>
        <li class="listing__item"><a class="card" href></a></li><a class="card" href="/outside"></a>"""
    pages = [
        make_result_page(1, ["failed"], status=500),
        make_result_page(2, [], html=html),
        make_result_page(3, ["retried"]),
        make_result_page(4, ["beyond"], page_no=3),
    ]
    links_df = extract_card_links(
        make_dataframe(spark, "search_pages", pages), site="site", max_pages=2
    )
    assert collect_sorted_rows(links_df, "pos", "listing_url") == [
        (0, "site/a?b=1&c=2&copy=3"),
        (1, "site"),
    ]
