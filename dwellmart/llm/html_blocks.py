"""Extract text blocks and their shallow features from an HTML page (based on Kohlschütter et al., 2010).

This module does not classify blocks. Markup hints and the distance from the content root are emitted as features,
alongside the word counts and link densities of each block and its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from dwellmart.functions.markup import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Page,
    Tag,
    TagCache,
)

# Elements whose content is not rendered as page text.
HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object select svg template textarea title video".split()
)
# Tags, ARIA roles and class or id keywords that identify boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
HEADER_WORDS = frozenset("head header".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Classes with these prefixes describe an element's topic or layout rather than its role.
MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# How strongly the markup identifies an element as main content.
UNMARKED, NAMED_CONTENT, ARTICLE = range(3)

_LINE_BREAKING_TAGS = BLOCK_TAGS | BOILERPLATE_TAGS | {"caption", "legend"}
_NAMED_TAGS = (_LINE_BREAKING_TAGS | {"ins"}) - {"body", "html"}
_PROSE_TAGS = LIST_TAGS | HEADING_TAGS | {"blockquote", "dl", "figure", "p", "pre"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+(?![0-9]+[a-z])|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Score boost for prose near the headline: a word count multiplier and a bonus of about one paragraph.
_HEADLINE_FACTOR, _HEADLINE_WORDS = 3, 40
_MENU_LINK_DENSITY = 0.8


class Block(NamedTuple):
    """A block's text and its features.

    `marking` is how strongly the markup identifies the block as content, or -1 if other text has a stronger hint.
    `distance` is the number of levels from the content root (the `article`, or else the element with the most prose)
    up to an element containing the block, or -1 if the page has no such structure. `is_headline` flags an `h1`
    followed by prose in the content root, as opposed to a site title. `in_furniture` flags blocks inside boilerplate.
    """

    text: str
    n_words: float
    link_density: float
    previous_words: float
    previous_link_density: float
    next_words: float
    next_link_density: float
    is_headline: float
    in_furniture: float
    marking: float
    distance: float


FEATURES = Block._fields[1:]


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    start: int
    end: float
    parent: _Element | None = None
    unseen: bool = False
    in_link: bool = False
    in_headline: bool = False
    marking: int = UNMARKED
    article: _Element | None = None
    furniture: _Element | None = None
    may_wrap_page: bool = False
    holds_headline: bool = False
    holds_main: bool = False
    n_blocks: int = 0


@dataclass(slots=True)
class _BlockBuilder:
    """Accumulates a block's text and counts. The block belongs to the element containing its first word."""

    element: _Element
    nodes: list[str] = field(default_factory=list)
    n_words: int = 0
    n_chars: int = 0
    n_link_chars: int = 0

    @property
    def link_density(self) -> float:
        return self.n_link_chars / self.n_chars

    @property
    def plain_words(self) -> float:
        return self.n_words * (1 - self.link_density)

    @property
    def is_menu(self) -> bool:
        return self.link_density > _MENU_LINK_DENSITY and not self.element.in_headline

    @property
    def is_prose(self) -> bool:
        return not (self.element.furniture or self.element.in_headline or self.is_menu)


def extract_blocks(html: str, cache: TagCache) -> list[Block]:
    """Return decoded, whitespace-normalised blocks in document order. Two consecutive `br` tags also end a block."""
    elements, builders = _flatten(Page(f"<html>{html}", cache))
    _unmark_wrappers(elements, builders)
    candidates = [builder for builder in builders if not builder.element.furniture]
    max_marking = max(
        (builder.element.marking for builder in candidates if builder.plain_words),
        default=UNMARKED,
    )
    distances = _distances_from_content_root(elements, candidates)
    stats = [
        (0, 0.0),
        *((builder.n_words, builder.link_density) for builder in builders),
        (0, 0.0),
    ]
    is_prose = [
        builder.is_prose and distances.get(builder.element, 0) == 0
        for builder in builders
    ] + [False]
    blocks = []
    for builder, prev, curr, next_, next_is_prose in zip(
        builders, stats, stats[1:], stats[2:], is_prose[1:]
    ):
        element = builder.element
        marking = element.marking if element.marking >= max_marking else -1
        is_headline = element.in_headline and next_is_prose
        context = (
            is_headline,
            element.furniture is not None,
            marking,
            distances.get(element, -1),
        )
        blocks.append(
            Block(
                " ".join("".join(builder.nodes).split()),
                *map(float, (*curr, *prev, *next_, *context)),
            )
        )
    return blocks


def _flatten(page: Page) -> tuple[list[_Element], list[_BlockBuilder]]:
    """Return all elements in pre-order and the text blocks delimited by line-breaking tags."""
    current = _Element("", 0, float("inf"))
    elements = [current]
    builders = []
    in_block = False
    after_break = False
    for position, (markup, tag, end, node) in enumerate(page.walk()):
        previous_boilerplate = current.furniture
        while current.end <= position:
            current = current.parent
        if tag.starts and end > position:
            current = _open_element(page, position, markup, tag, end, current)
            elements.append(current)
        name = tag.starts or tag.ends
        if (
            name in _LINE_BREAKING_TAGS
            or current.furniture is not previous_boilerplate
            or (name == "br" and after_break)
        ):
            in_block = False
        words = [] if current.unseen else node.split()
        after_break = (after_break or name == "br") and not words
        if words and not in_block:
            builders.append(_BlockBuilder(current))
            current.n_blocks += 1
            in_block = True
        if in_block and not current.unseen:
            builder = builders[-1]
            n_chars = sum(map(len, words))
            builder.nodes.append(f" {node}" if name == "br" else node)
            builder.n_words += len(words)
            builder.n_chars += n_chars
            builder.n_link_chars += n_chars * current.in_link
    for element in reversed(elements[1:]):
        element.parent.n_blocks += element.n_blocks
        element.parent.holds_headline |= element.holds_headline
        element.parent.holds_main |= element.holds_main
    return elements, builders


def _open_element(
    page: Page, position: int, markup: str, tag: Tag, end: int, parent: _Element
) -> _Element:
    name = tag.starts
    words = {tag.starts}
    is_hidden = parent.unseen or tag.starts in HIDDEN_TAGS
    if len(markup) > len(name) + 2:
        is_hidden |= (
            "hidden" in markup and page.attribute(position, "hidden") is not None
        )
        is_hidden |= bool(_HIDDEN_STYLE.search(markup))
        if name in _NAMED_TAGS:
            attribute_values = [
                css_class
                for css_class in tag.classes
                if not css_class.startswith(MODIFIER_PREFIXES)
            ]
            attribute_values += [
                page.attribute(position, "id") or "",
                page.attribute(position, "role") or "",
            ]
            words.update(map(str.lower, _NAME_WORD.findall(" ".join(attribute_values))))
    content_words = words & CONTENT_WORDS
    marking = max(
        parent.marking,
        ARTICLE if name == "article" else NAMED_CONTENT if content_words else UNMARKED,
    )
    in_link = parent.in_link or (name == "a" and "href" in markup.lower())
    element = _Element(
        name,
        position,
        end,
        parent,
        is_hidden,
        in_link,
        parent.in_headline or name == "h1",
        marking,
    )
    element.article = element if name == "article" else parent.article
    # A `post-header` belongs to the article, whereas a `main-header` is the site header.
    is_content_header = name == "head" or parent.marking or content_words - {"main"}
    is_boilerplate = name in BOILERPLATE_TAGS or (
        bool(words & HEADER_WORDS) and not is_content_header
    )
    # By HTML convention, a nested `article` is a user comment.
    is_comment = name == "article" and parent.article is not None
    element.may_wrap_page = not is_boilerplate and (
        name == "form" or is_comment or bool(words & BOILERPLATE_WORDS)
    )
    element.furniture = (
        element if is_boilerplate or element.may_wrap_page else parent.furniture
    )
    element.holds_headline = name == "h1" and (
        not element.furniture or element.furniture.may_wrap_page
    )
    element.holds_main = name == "main"
    return element


def _unmark_wrappers(elements: list[_Element], builders: list[_BlockBuilder]) -> None:
    """Clear the boilerplate flag on page wrappers, such as a form or a `sidebar-layout`.

    An element is a wrapper if it contains the headline or `main`, and most of the prose.
    """
    word_counts = Counter()
    for builder in builders:
        if not builder.element.in_headline:
            word_counts[builder.element.furniture] += builder.plain_words
    candidates = [
        elem
        for elem in elements
        if elem.may_wrap_page and (elem.holds_headline or elem.holds_main)
    ]
    for candidate in reversed(candidates):
        if candidate.parent.furniture:
            word_counts[candidate.parent.furniture] += word_counts[candidate]
    wrappers = {
        candidate
        for candidate in candidates
        if word_counts[candidate] > word_counts[None]
    }
    for element in elements[1:]:
        if element in wrappers or element.furniture is not element:
            element.furniture = element.parent.furniture


def _distances_from_content_root(
    elements: list[_Element], builders: list[_BlockBuilder]
) -> dict[_Element, int]:
    """Map each element to its distance from the content root. Empty if menus and prose share the page's top level."""
    node = _find_content_root(elements, builders)
    if (
        node.n_blocks == elements[0].n_blocks
        and not node.marking
        and any(builder.is_menu for builder in builders)
    ):
        return {}
    distances, level = {}, 0
    while node:
        distances[node] = level
        level += bool(node.parent) and node.parent.n_blocks > node.n_blocks
        node = node.parent
    for element in elements[1:]:
        distances.setdefault(element, distances[element.parent])
    return distances


def _find_content_root(
    elements: list[_Element], builders: list[_BlockBuilder]
) -> _Element:
    """Return the main `article`, falling back to the densest element.

    The main article has the headline or the densest prose, or is the only one. Others are treated as teasers.
    """
    article_words = Counter()
    for builder in builders:
        if builder.element.article and builder.plain_words:
            article_words[builder.element.article] += builder.plain_words
    densest = _find_densest_element(elements, builders)
    if densest.holds_headline and densest.n_blocks < elements[0].n_blocks:
        candidates = [
            elem
            for elem in article_words
            if elem.holds_headline and densest.start <= elem.start < densest.end
        ]
    else:
        candidates = [
            elem
            for elem in article_words
            if elem.holds_headline or len(article_words) == 1
        ]
    return max(candidates, key=article_words.get, default=densest.article or densest)


def _find_densest_element(
    elements: list[_Element], builders: list[_BlockBuilder]
) -> _Element:
    """Return the element with the most non-link words in its own paragraphs, lists and subsections."""
    root = elements[0]
    containers = {None: root}
    for element in elements:
        is_container = (
            element.n_blocks > 1
            and element.tag in BLOCK_TAGS
            and element.tag not in _PROSE_TAGS
        )
        containers[element] = element if is_container else containers[element.parent]
    word_counts, owners = Counter(), {}
    headline_containers = {
        containers[builder.element]
        for builder in builders
        if builder.element.in_headline
    }
    for builder in builders:
        container = containers[builder.element]
        parent = containers[container.parent]
        opens_subsection = container.tag == "section" or (
            builder.element.tag in HEADING_TAGS and parent.holds_headline
        )
        can_merge = parent.n_blocks < root.n_blocks or (
            container.tag == "section" and parent in headline_containers
        )
        is_subsection = opens_subsection and can_merge and not container.holds_headline
        owner = owners.setdefault(
            container, owners.get(parent, parent) if is_subsection else container
        )
        word_counts[owner] += builder.plain_words

    def score_element(element: _Element) -> float:
        self_and_parent = (element, containers[element.parent])
        with_headline = [
            elem
            for elem in self_and_parent
            if elem.holds_headline and elem.n_blocks < root.n_blocks
        ]
        return word_counts[element] * _HEADLINE_FACTOR ** bool(
            with_headline
        ) + _HEADLINE_WORDS * (element in with_headline)

    densest = max(+word_counts, key=score_element, default=root)
    # The headline is often in a sibling of the element containing the article body.
    parent = densest
    for _ in range(2):
        parent = (
            parent
            if parent.holds_headline and parent.tag != "header"
            else containers[parent.parent]
        )
    return (
        parent if parent.holds_headline and parent.n_blocks < root.n_blocks else densest
    )
