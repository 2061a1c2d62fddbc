"""A small labelled dataset of synthetic pages, for training a block classifier when no labelled crawl is available.

The pages combine common site sections using the markup styles found on real sites: semantic tags, class names, plain
containers, or no container around the article at all. The classifier never sees the wording, so the text is random
filler that varies only in length and link density.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.runtime import create_local_dataframe

# Maps each page section to its semantic tag and class name.
_SECTION_MARKUP = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "sidebar": ("aside", "sidebar"),
    "signup": ("form", "newsletter"),
    "comments": ("aside", "comments"),
    "footer": ("footer", "footer"),
    "article": ("article", "post"),
}


def generate_example_pages(
    spark: SparkSession, num_pages: int = 750, seed: int = 1
) -> DataFrame:
    """Generate ``num_pages`` synthetic pages, each with its ``html`` and expected main ``text``."""
    rng = random.Random(seed)
    styles = ("tags", "classes", "plain", "flat", "flat")
    pages = [
        _PageGenerator(rng, styles[i % len(styles)]).page() for i in range(num_pages)
    ]
    return create_local_dataframe(spark, pages, "html string, text string")


class _PageGenerator:
    """Generates one HTML page and records its main content blocks."""

    def __init__(self, rng: random.Random, style: str) -> None:
        self.draw = rng
        self.style = style
        self.is_marked = style in ("tags", "classes")
        self.main: list[str] = []

    def page(self) -> dict[str, str]:
        sections = self.flat_layout() if self.style == "flat" else self.nested_layout()
        return {
            "html": f"<html><body>{''.join(sections)}</body></html>",
            "text": "\n\n".join(self.main),
        }

    def flat_layout(self) -> list[str]:
        bottom = self.draw.choice(
            [[*self.some(self.menu, self.advert), self.footer()], []]
        )
        return [
            *self.some(self.menu, self.notice),
            self.content("h1", 1, 14),
            self.body(),
            *bottom,
        ]

    def nested_layout(self) -> list[str]:
        top = [
            *self.some(self.header, self.menu),
            *self.some(self.notice, self.advert, self.sidebar),
        ]
        asides = "".join(
            self.some(
                self.advert,
                self.comments,
                self.sidebar,
                self.signup,
                self.menu,
                self.teaser,
            )
        )
        headline = (
            self.content(self.draw.choice(["h1"] * 5 + ["h2"]), 1, 14)
            if self.draw.random() < 0.95
            else ""
        )
        body = self.body()
        comments = self.draw.choice([self.comments(), ""])
        layouts = [self.part("article", headline + body) + asides] * 3
        if "<h1>" in headline:
            layouts.append(
                f"<div>{headline}{self.part('article', body)}{comments}</div>{asides}"
            )
        if self.style != "plain":
            layouts.append(
                self.part(
                    "article",
                    headline + body + self.part("comments", self.remarks(), 0),
                )
                + asides
            )
        return [*top, self.draw.choice(layouts), *self.some(self.footer)]

    def body(self) -> str:
        tag = self.draw.choice(["p"] * 7 + ["div"])
        weights = {
            lambda: self.content(
                tag, 15, 150, self.draw.choice([0, 0, 0, 0.1, 0.3, 0.8])
            ): 10,
            lambda: self.content(tag, 1, 14, self.draw.choice([0, 0, 0, 0.6])): 4,
            lambda: self.content("h2", 1, 9) + self.content(tag, 5, 90): 2,
            lambda: f"<ul>{''.join(self.content('li', 1, 16) for _ in range(3))}</ul>": 1,
            lambda: f"<table><tr>{''.join(self.content('td', 1, 4) for _ in range(3))}</tr></table>": 0.5,
            lambda: self.content("blockquote", 4, 50): 1,
            lambda: self.content("div", 10, 60): 0.3,
            lambda: f"<p>{self.words(1, 2)} {self.link(6, 12)}</p>": 0.5,
            self.menu: 0.7,
            self.advert if self.is_marked else self.menu: 0.7,
        }

        def sample_blocks() -> str:
            return "".join(
                fn()
                for fn in self.draw.choices(
                    list(weights), weights.values(), k=self.draw.randint(1, 8)
                )
            )

        return (
            sample_blocks()
            if self.draw.random() < 0.75
            else "".join(f"<section>{sample_blocks()}</section>" for _ in range(3))
        )

    def content(
        self, tag: str, min_words: int, max_words: int, link_ratio: float = 0
    ) -> str:
        words = self.words(min_words, max_words).split()
        self.main.append(" ".join(words))
        num_linked = int(len(words) * link_ratio)
        return f"<{tag}><a href='/'>{' '.join(words[:num_linked])}</a> {' '.join(words[num_linked:])}</{tag}>"

    def header(self) -> str:
        tag = self.draw.choice(["div", "div", "h1"])
        site_name = self.draw.choice([self.link, self.words])(1, 3)
        return self.part(
            "header", f"<{tag}>{site_name}</{tag}><p>{self.words(0, 9)}</p>"
        )

    def menu(self) -> str:
        return self.part("menu", self.links(1, 3))

    def notice(self) -> str:
        return self.part("notice", f"<p>{self.words(8, 45)} {self.link(0, 3)}</p>")

    def advert(self) -> str:
        return self.part("advert", f"{self.words(2, 25)} {self.link(0, 5)}", 0)

    def sidebar(self) -> str:
        return self.part(
            "sidebar",
            f"<h3>{self.words(1, 3)}</h3><p>{self.words(0, 80)}</p>{self.links(2, 10)}",
        )

    def signup(self) -> str:
        return self.part(
            "signup",
            f"<p>{self.words(4, 25)}</p><label>{self.words(1, 3)}</label><input>",
        )

    def teaser(self) -> str:
        return f"<div>{self.part('article', f'<h3>{self.link(3, 8)}</h3><p>{self.words(5, 25)}</p>')}</div>"

    def comments(self) -> str:
        return self.part("comments", self.remarks())

    def remarks(self) -> str:
        count = self.draw.randint(1, 4)
        return "".join(
            f"<div><div>{self.link(1, 2)}</div><p>{self.words(3, 150)}</p></div>"
            for _ in range(count)
        )

    def footer(self) -> str:
        tag, prefix = self.draw.choice([("p", "© "), ("div", "© "), ("div", "")])
        line = f"<{tag}>{prefix}{self.words(3, 25)}</{tag}>"
        return self.part("footer", self.draw.choice([self.links(1, 2), ""]) + line)

    def part(self, section: str, inner_html: str, unmarked_rate: float = 0.2) -> str:
        """Wrap a section in the page's markup style. Even well-structured pages leave some boilerplate unmarked."""
        tag, css_class = _SECTION_MARKUP[section]
        if not self.is_marked or (
            section != "article" and self.draw.random() < unmarked_rate
        ):
            return f"<div>{inner_html}</div>"
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if self.style == "tags"
            else f'<div class="{css_class}">{inner_html}</div>'
        )

    def some(self, *builders: Callable[[], str]) -> list[str]:
        return [
            build()
            for build in self.draw.sample(builders, self.draw.randint(0, len(builders)))
        ]

    def links(self, min_words: int, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self.link(min_words, max_words)}</li>' for _ in range(self.draw.randint(2, 5)))}</ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f"<a href='/'>{self.words(min_words, max_words)}</a>"

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{self.draw.getrandbits(24):x}"
            for _ in range(self.draw.randint(min_words, max_words))
        )
