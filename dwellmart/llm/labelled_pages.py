"""Synthetic pages labelled with their main text, used as the block classifier's default training set.

Pages combine common components in five markup styles: semantic tags, descriptive class names, opaque class names,
containers around boilerplate only, and no containers. The text is placeholder content, since only word counts
matter.
"""

from __future__ import annotations

from itertools import count
from random import Random

from pyspark.sql import DataFrame, SparkSession

from dwellmart.sources.workspace import create_small_dataframe

STYLES = ("semantic", "named", "anonymous", "loose", "flat")
# Maps each page component to its semantic tag (if any) and typical CSS class.
PARTS = {
    "advert": (None, "ad"),
    "article": ("article", "post"),
    "comments": (None, "comments"),
    "footer": ("footer", "footer"),
    "form": ("form", "newsletter"),
    "header": ("header", "header"),
    "main": ("main", "content"),
    "menu": ("nav", "menu"),
    "notice": (None, "cookie-notice"),
    "sidebar": ("aside", "sidebar"),
}
HEADLINE_WEIGHTS = {
    "<h1>{}</h1>": 6,
    "<h1><a href='/self'>{}</a></h1>": 1,
    "<h2>{}</h2>": 1,
    "<header><h1>{}</h1></header>": 2,
}
PASSAGE_WEIGHTS = {
    "prose": 8,
    "short": 3,
    "linked": 2,
    "list": 1,
    "section": 2,
    "advert": 1,
    "links": 1,
}


def labelled_pages(spark: SparkSession, n_pages: int = 400, seed: int = 0) -> DataFrame:
    """Return synthetic pages with `html` and `main_text` columns. Deterministic for a given seed."""
    return create_small_dataframe(
        spark, make_pages(n_pages, seed), "html string, main_text string"
    )


def make_pages(n_pages: int, seed: int) -> list[tuple[str, str]]:
    """Generate the (html, main_text) rows for `labelled_pages`."""
    rng = Random(seed)
    return [
        _PageWriter(rng, STYLES[index % len(STYLES)]).page() for index in range(n_pages)
    ]


class _PageWriter:
    """Generates the HTML for one page and records its main text."""

    def __init__(self, rng: Random, style: str):
        self.random, self.style = rng, style
        self.main_text: list[str] = []
        self._numbers = count()
        # Probability of including each of the menu, header and footer. Flat pages always have them, because
        # nothing else distinguishes a flat page from a standalone article.
        self.usually = 1 if style == "flat" else 0.7

    def page(self) -> tuple[str, str]:
        top = self.maybe(self.part("notice", self.paragraph(8, 35))) + self.maybe(
            self.links(1, 2), 0.3
        )
        site_name = self.random.choice(
            ["", self.paragraph(1, 5), f"<h1>{self.words(1, 8)}</h1>"]
        )
        tagline = self.maybe(self.paragraph(3, 9), 0.3)
        top += self.part(
            "header",
            site_name
            + tagline
            + self.maybe(self.part("menu", self.links(3, 8)), self.usually),
        )
        main_column = (
            self.advert() + self.article() + self.advert() + self.maybe(self.comments())
        )
        if self.random.random() < 0.4:
            main_column = self.part("main", main_column)
        sidebar = self.part(
            "sidebar",
            self.paragraph(1, 3) + self.maybe(self.paragraph(8, 40)) + self.links(2, 6),
        )
        form = self.part(
            "form",
            f"{self.paragraph(3, 14)}<input name='mail'><button>{self.words(1, 2)}</button>",
        )
        about = "" if self.style == "flat" else self.maybe(self.paragraph(20, 70), 0.3)
        footer = self.part(
            "footer", self.maybe(self.links(2, 5)) + about + self.paragraph(3, 18)
        )
        columns = "".join(self.random.sample([main_column, self.maybe(sidebar)], 2))
        body = (
            self.maybe(top, self.usually)
            + columns
            + self.maybe(self.maybe(form) + footer, self.usually)
        )
        html = f"<html><head><title>{self.words(2, 9)}</title></head><body>{body}</body></html>"
        return html, "\n\n".join(self.main_text)

    def article(self) -> str:
        headline = self.random.choices(
            list(HEADLINE_WEIGHTS), HEADLINE_WEIGHTS.values()
        )[0]
        headline = (
            "<h1>{}</h1>" if self.style in ("loose", "flat") else headline
        ).format(self.content(1, 12))
        body = "".join(
            self.passage() for _ in range(self.random.choice([1, 2, 4, 7, 12]))
        )
        body += self.maybe(self.links(2, 4), 0.3)
        return self.part(
            "article",
            headline + (f"<div>{body}</div>" if self.random.random() < 0.3 else body),
        )

    def passage(self) -> str:
        kind = self.random.choices(list(PASSAGE_WEIGHTS), PASSAGE_WEIGHTS.values())[0]
        if kind == "linked":
            max_words = self.random.choice([4, 20])
            before = self.words(2, max_words)
            link = self.words(1, 12)
            after = self.words(1, max_words // 2)
            self.main_text.append(f"{before} {link} {after}")
            return f"<p>{before} <a href='/more'>{link}</a> {after}</p>"
        if kind == "list":
            return f"<ul>{''.join(f'<li>{self.content(1, 14)}</li>' for _ in range(3))}</ul>"
        if kind == "section":
            tag = "div" if self.style == "semantic" else "section"
            return f"<{tag}><h2>{self.content(1, 7)}</h2><p>{self.content(15, 160)}</p></{tag}>"
        paragraph = (
            f"<p>{self.content(1, 9) if kind == 'short' else self.content(10, 120)}</p>"
        )
        if kind == "advert" and self.style in ("semantic", "named", "loose"):
            return f"{paragraph}<div class='ad'>{self.words(3, 25)}</div>"
        return self.links(1, 3) + paragraph if kind == "links" else paragraph

    def comments(self) -> str:
        comments = (
            f"<div><p><a href='/reader'>{self.words(1, 2)}</a></p>{self.paragraph(3, 60)}</div>"
            for _ in range(self.random.randint(1, 4))
        )
        return (
            ""
            if self.style == "flat"
            else self.part(
                "comments", f"<h3>{self.words(1, 3)}</h3>{''.join(comments)}"
            )
        )

    def advert(self) -> str:
        return (
            ""
            if self.style == "flat"
            else self.maybe(self.part("advert", self.words(3, 25)))
        )

    def part(self, kind: str, inner: str) -> str:
        """Wrap a component in the page's markup style. Some get opaque class names, as even on well-marked-up sites."""
        tag, name = PARTS[kind]
        if self.style == "flat" or (
            self.style == "loose" and kind in ("article", "main")
        ):
            return inner
        if self.style == "loose":
            return f"<{tag or 'div'} class='{name}'>{inner}</{tag or 'div'}>"
        if self.style == "anonymous" or self.random.random() < 0.15:
            return f"<div class='c{next(self._numbers)}'>{inner}</div>"
        return (
            f"<{tag}>{inner}</{tag}>"
            if tag and self.style == "semantic"
            else f"<div class='{name}'>{inner}</div>"
        )

    def links(self, min_links: int, max_links: int) -> str:
        items = (
            f"<li><a href='/to'>{self.words(1, 7)}</a></li>"
            for _ in range(self.random.randint(min_links, max_links))
        )
        if self.random.random() < 0.3:
            return f"<p>{' | '.join(item.removeprefix('<li>').removesuffix('</li>') for item in items)}</p>"
        return f"<ul>{''.join(items)}</ul>"

    def paragraph(self, min_words: int, max_words: int) -> str:
        return f"<p>{self.words(min_words, max_words)}</p>"

    def content(self, min_words: int, max_words: int) -> str:
        self.main_text.append(self.words(min_words, max_words))
        return self.main_text[-1]

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"word{next(self._numbers)}"] * self.random.randint(min_words, max_words)
        )

    def maybe(self, html: str, probability: float = 0.5) -> str:
        return html if self.random.random() < probability else ""
