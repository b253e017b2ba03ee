"""Minimal HTML parser for finding elements and their text in a stored page.

Spark has no built-in HTML parsing, and where an element ends depends on its open ancestors, which a regular
expression cannot track. This module handles only the parsing; `crawl.extraction` runs it inside Spark tasks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape
from html.entities import html5
from typing import NamedTuple

from dwellmart.functions.text import WHITE_SPACE

# Element categories from the HTML standard that determine where an unclosed element ends.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("menu ol ul".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
        "footer form header hgroup hr html li main nav p pre section summary table tbody td tfoot th thead tr".split()
    )
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, BLOCK_TAGS),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, BLOCK_TAGS - {"address", "div", "p"}),
    "option": ({"option"}, BLOCK_TAGS),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, BLOCK_TAGS)),
}

_MARKUP = re.compile(
    r"""(<(?: /[a-z0-9]++>
            | !--.*?(?:-->|\Z)
            | (?i: script(?=[\s/>]).*?(?:</script\b[^>]*>|\Z) | style(?=[\s/>]).*?(?:</style\b[^>]*>|\Z) )
            | (?i: title(?=[\s/>]).*?(?=</title[\s/>]|\Z) | textarea(?=[\s/>]).*?(?=</textarea[\s/>]|\Z) )
            | /?[a-zA-Z] [^>=]*+ (?: =\s*+ (?:"[^"]*+"|'[^']*+')?+ [^>=]*+ )*+ (?:>|\Z)
            | [!?/][^>]*+(?:>|\Z) ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
# These elements contain only text, so `_MARKUP` captures their content together with the start tag.
_TEXT_ONLY_START = re.compile(
    r"""<(?:title|textarea)(?=[\s/>])(?:"[^"]*+"|'[^']*+'|[^>])*+>""", re.ASCII | re.I
)
_TAG_NAME = re.compile(
    r"<(?!(?:script|style)[\s/>])/?([a-z][^\s/>]*)", re.ASCII | re.IGNORECASE
)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
# In attributes, decode only complete entity names not followed by `=`, so that `?a=1&copy=2` is preserved.
_ATTRIBUTE_ENTITY = re.compile(r"&#\w+;?|&(\w++(?:;|(?!=)))", re.ASCII)
_LONG_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_CLASS_TOKEN = re.compile(r"\S+", re.ASCII)


class Tag(NamedTuple):
    """A parsed start or end tag. For comments, scripts and styles, both `starts` and `ends` are None."""

    starts: str | None = None
    ends: str | None = None
    classes: frozenset[str] = frozenset()


class TagCache(dict[str, Tag]):
    """Cache of parsed tags keyed by raw markup. Shared across pages because a site's pages repeat the same tags."""

    def __missing__(self, markup: str) -> Tag:
        name_match = _TAG_NAME.match(markup)
        if not name_match:
            return Tag()
        if markup.startswith("</"):
            self[markup] = Tag(ends=name_match[1].lower())
        else:
            classes = _CLASS_TOKEN.findall(_get_attribute(markup, "class") or "")
            self[markup] = Tag(starts=name_match[1].lower(), classes=frozenset(classes))
        return self[markup]


class Page:
    """A parsed HTML document. Each element is identified by the position of its start tag."""

    def __init__(self, html: str, cache: TagCache):
        tokens = _MARKUP.split(html)
        self._markup = tokens[1::2]
        self._text_after = tokens[2::2]
        for position, start_tag in enumerate(map(_TEXT_ONLY_START.match, self._markup)):
            if start_tag:
                self._markup[position], self._text_after[position] = (
                    start_tag[0],
                    start_tag.string[start_tag.end() :],
                )
        self._tags = list(map(cache.__getitem__, self._markup))
        self._by_class: dict[str, list[int]] = defaultdict(list)
        self._end = [len(self._tags)] * len(self._tags)
        self._open: list[tuple[str, int]] = []
        self._open_count: dict[str, int] = defaultdict(int)
        self._match_tags()

    def with_class(self, class_name: str) -> list[int]:
        """Return the elements that have this exact class token, in document order."""
        return self._by_class.get(class_name, [])

    def below(self, element: int, tag: str) -> list[int]:
        """Return the element's descendants with this tag, in document order."""
        return [
            position
            for position in range(element + 1, self._end[element])
            if self._tags[position].starts == tag
        ]

    def text(self, element: int) -> str:
        """Decode and trim each of the element's text nodes, then concatenate them without a separator."""
        nodes = self._text_after[element : self._end[element]]
        return "".join(
            [
                (_decode(node) if "&" in node else node).strip(WHITE_SPACE)
                for node in nodes
                if node
            ]
        )

    def attribute(self, element: int, name: str) -> str | None:
        """Return the attribute's decoded value, an empty string if it has no value, or None if it is absent."""
        return _get_attribute(self._markup[element], name)

    def walk(self) -> Iterator[tuple[str, Tag, int, str]]:
        """Iterate over (raw markup, parsed tag, element end position, decoded following text) in document order."""
        texts = (_decode(node) if "&" in node else node for node in self._text_after)
        return zip(self._markup, self._tags, self._end, texts)

    def _match_tags(self) -> None:
        """Find each element's end position. The loop runs for every tag of every page, so common cases are inlined."""
        end_positions = self._end
        open_elements = self._open
        open_count = self._open_count
        for position, (start_tag, end_tag, classes) in enumerate(self._tags):
            if start_tag:
                if open_count["p"] and start_tag in BLOCK_TAGS:
                    self._close(("p",), (), position)
                if start_tag in IMPLICIT_CLOSE_RULES:
                    self._close(*IMPLICIT_CLOSE_RULES[start_tag], position)
                if start_tag in VOID_TAGS:
                    end_positions[position] = position
                else:
                    open_elements.append((start_tag, position))
                    open_count[start_tag] += 1
                for class_name in classes:
                    self._by_class[class_name].append(position)
            elif open_elements and open_elements[-1][0] == end_tag:
                end_positions[open_elements.pop()[1]] = position
                open_count[end_tag] -= 1
            elif end_tag:
                self._end_unclosed(end_tag, position)

    def _end_unclosed(self, tag: str, position: int) -> None:
        """Handle an end tag that does not match the innermost open element."""
        if tag in HEADING_TAGS:
            self._close(HEADING_TAGS, (), position)
        elif tag == "li":
            self._close((tag,), LIST_TAGS, position)
        else:
            self._close((tag,), () if tag in BLOCK_TAGS else BLOCK_TAGS, position)

    def _close(
        self, tags: Collection[str], boundary_tags: Collection[str], position: int
    ) -> None:
        """Close the innermost open element in `tags` and its descendants, unless a boundary tag is reached first."""
        if not any(map(self._open_count.get, tags)):
            return
        for depth in reversed(range(len(self._open))):
            if self._open[depth][0] in tags:
                for tag, element in self._open[depth:]:
                    self._end[element] = position
                    self._open_count[tag] -= 1
                del self._open[depth:]
                return
            if self._open[depth][0] in boundary_tags:
                return


def _get_attribute(start_tag: str, name: str) -> str | None:
    for key, *value_groups in _ATTRIBUTE.findall(start_tag):
        if key.lower() == name:
            return _ATTRIBUTE_ENTITY.sub(_decode_in_attribute, "".join(value_groups))
    return None


def _decode_in_attribute(entity: re.Match) -> str:
    return html5.get(entity[1], entity[0]) if entity[1] else _decode(entity[0])


def _decode(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Eight digits already exceed the Unicode range, and thousands of digits would make `unescape` fail.
    """
    return unescape(_LONG_DECIMAL_ENTITY.sub(r"&#\1", text))
