"""Synthetic page layouts for training, so the labeller generalises beyond one site's template."""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random
from string import ascii_lowercase

from meterbook.llm.html_blocks import Block, extract_blocks

# Sentinel prefixed to each content block and removed after labelling. No word contains it.
_CONTENT_MARKER = "\U0010fffd"


class SyntheticPageGenerator:
    """Generates random articles, menus, notices, sidebars and comments from the given words.

    Pages vary in whether all, some or none of their sections use semantic tags and class names.
    """

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._words = [
            escape(word) for word in words if _CONTENT_MARKER not in word
        ] or ["text"]
        self._rng = rng
        self._plainness = 0.0

    def page(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks and their content labels."""
        rng = self._rng
        boilerplate_prob, self._plainness = rng.choice(
            [0, 0.4, 0.7, 0.7, 1]
        ), rng.choice([0, 0.4, 0.7, 1])

        def sample_sections(*builders) -> str:
            return "".join(
                build() for build in builders if rng.random() < boilerplate_prob
            )

        trailing_builders = rng.sample(
            [self._comments, self._sidebar, self._teasers], 2
        )
        main_html = (
            sample_sections(rng.choice([self._notice, self._menu, str]))
            + self._article()
            + sample_sections(*trailing_builders)
        )
        if rng.random() < 0.6:
            tag, css_class = rng.choice([("main", ""), ("div", "content"), ("div", "")])
            main_html = self._box(tag, css_class, main_html)
        top_html = sample_sections(
            self._notice, self._header, self._menu, rng.choice([self._sidebar, str])
        )
        footer_builder = rng.choices([self._footer, self._copyright], [3, 1])[0]
        html = (
            top_html
            + main_html
            + sample_sections(rng.choice([self._comments, str]), footer_builder)
        )
        labels = [
            block.text.startswith(_CONTENT_MARKER) for block in extract_blocks(html)
        ]
        return extract_blocks(html.replace(_CONTENT_MARKER, "")), labels

    def _article(self) -> str:
        rng = self._rng
        wrapper = rng.choice(["section", "div"])
        templates = [
            "<p>{}</p>",
            "<div>{}</div>",
            "{}<br>",
            f"<{wrapper}><p>{{}}</p></{wrapper}>",
        ]
        template = rng.choices(templates, [6, 1, 1, 1])[0]

        def build_paragraph() -> str:
            credit = f" © {self._text(4)}" * (rng.random() < 0.02)
            return template.format(_CONTENT_MARKER + self._sentences(200) + credit)

        def build_items(tag: str, item_tag: str, max_words: int) -> str:
            items = (
                self._leaf(item_tag, max_words, _CONTENT_MARKER)
                for _ in range(rng.randint(2, 5))
            )
            return f"<{tag}>{''.join(items)}</{tag}>"

        weighted_builders = [
            (30, build_paragraph),
            (2, lambda: self._leaf(rng.choice(["h2", "h3", "h4"]), 8, _CONTENT_MARKER)),
            (
                2,
                lambda: self._leaf(
                    rng.choice(["blockquote", "pre", "figcaption"]), 80, _CONTENT_MARKER
                ),
            ),
            (1, lambda: build_items(rng.choice(["ul", "ol"]), "li", 25)),
            (1, lambda: f"<table>{build_items('tr', 'td', 6)}</table>"),
            (
                1,
                lambda: self._box("section", "", build_paragraph() + build_paragraph()),
            ),
            (
                2,
                lambda: f"<div class={rng.choice(['ad', 'share'])}>{self._text(60)}</div>",
            ),
            (0.5, lambda: f"<aside>{self._leaf('p', 60)}</aside>"),
        ]
        weights, builders = zip(*weighted_builders)
        parts = [
            build()
            for build in rng.choices(builders, weights, k=int(30 ** rng.random()) - 1)
        ]
        title = self._leaf(rng.choices(["h1", "h2"], [6, 1])[0], 12, _CONTENT_MARKER)
        body = "".join(
            [build_paragraph(), *parts, self._comments() * (rng.random() < 0.1)]
        )
        if rng.random() < 0.1:
            tag = rng.choice(["article", "main"])
            header = self._box(*rng.choice([("header", ""), ("div", "header")]), title)
            return f"<{tag}>{header}{rng.choice([body, self._box('div', '', body)])}</{tag}>"
        inner_html = title * (rng.random() < 0.8) + body
        if rng.random() < 0.15:
            return inner_html
        containers = [
            ("article", ""),
            ("article", ""),
            ("div", "post"),
            ("main", ""),
            ("td", ""),
        ]
        return self._box(*rng.choice(containers), inner_html)

    def _menu(self) -> str:
        rng = self._rng
        template = rng.choice(["<li>{}", "<li>{}", "{} | ", "{}<br>"])
        max_words = rng.choice([2, 8])
        links = "".join(
            template.format(f"<a>{self._text(max_words)}</a>")
            for _ in range(rng.randint(1, 7))
        )
        inner_html = f"<ul>{links}</ul>" if "<li>" in template else links
        return self._box(
            *rng.choice([("nav", ""), ("div", "menu"), ("td", "")]), inner_html
        )

    def _notice(self) -> str:
        rng = self._rng
        tag, css_class = rng.choice(
            [("div", "cookie"), ("div", "ad"), ("form", ""), ("div", "")]
        )
        return self._box(
            tag, css_class, rng.choice(["{}", "<p>{}</p>"]).format(self._sentences(20))
        )

    def _header(self) -> str:
        return self._box(
            "header", "", self._leaf(self._rng.choice(["h1", "div", "p"]), 8)
        )

    def _footer(self) -> str:
        rng = self._rng
        line = rng.choice(["{}", "<p>{}</p>"]).format(
            rng.choice(["© ", ""]) + self._sentences(20)
        )
        inner_html = rng.choice([self._menu, str])() + line
        return self._box(
            *rng.choice([("footer", ""), ("div", "footer"), ("td", "")]), inner_html
        )

    def _copyright(self) -> str:
        return self._leaf(self._rng.choice(["div", "p"]), 12, "© ")

    def _sidebar(self) -> str:
        inner_html = self._leaf("h3", 4) + self._rng.choice(
            [self._menu(), self._leaf("p", 50)]
        )
        return self._box(
            *self._rng.choice([("aside", ""), ("div", "sidebar")]), inner_html
        )

    def _teasers(self) -> str:
        teasers = (
            self._box(
                "article", "", f"<h3><a>{self._text(9)}</a></h3>{self._leaf('p', 30)}"
            )
            for _ in range(self._rng.randint(1, 4))
        )
        inner_html = self._leaf("h2", 3) + "".join(teasers)
        return self._box("div", self._rng.choice(["related", ""]), inner_html)

    def _comments(self) -> str:
        rng = self._rng
        tag = rng.choice(["div", "article", "li"])
        template = rng.choice(["<div>{}</div>", "{}", ""]) + "<p>{body}</p>"
        posts = (
            self._box(tag, "", template.format(self._text(3), body=self._sentences(70)))
            for _ in range(rng.randint(1, 5))
        )
        heading = self._leaf("h3", 3) * (rng.random() < 0.6)
        return self._box("section", "comments", heading + "".join(posts))

    def _box(self, tag: str, css_class: str, inner_html: str) -> str:
        rng = self._rng
        if rng.random() < self._plainness and tag not in ("td", "li"):
            tag, css_class = "div", ""
        random_class = "".join(
            rng.choices(ascii_lowercase + "---", k=rng.choice([0, 8]))
        )
        html = f'<{tag} class="{css_class} {random_class}">{inner_html}</{tag}>'
        return f"<table><tr>{html}</tr></table>" if tag == "td" else html

    def _leaf(self, tag: str, max_words: int, prefix: str = "") -> str:
        return f"<{tag}>{prefix}{self._text(max_words)}</{tag}>"

    def _sentences(self, max_words: int) -> str:
        link = f" <a>{self._text(4)}</a> {self._text(15)}" * (self._rng.random() < 0.2)
        return self._text(max_words) + link + "." * (self._rng.random() < 0.85)

    def _text(self, max_words: int) -> str:
        num_words = round(max_words ** (self._rng.random() ** 0.5))
        return " ".join(self._rng.choices(self._words, k=num_words))
