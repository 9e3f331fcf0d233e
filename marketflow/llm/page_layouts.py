"""Synthetic training pages for the block labeller, built from known paragraphs and random layouts.

Training only on pages that mark up their main content would overfit the labeller to that markup.
These pages use the same prose in articles, comments and adverts, with semantic tags, descriptive
class names or neither, so the labeller must also learn from block order, length and links.
"""

import random
from collections.abc import Sequence
from dataclasses import replace
from html import escape

from marketflow.llm.html_blocks import BOILERPLATE_KEYWORDS_BY_KIND, Block, blocks_of

# Sentinel that marks main content blocks. It is removed after parsing.
_MAIN_CONTENT_MARKER = "\N{OBJECT REPLACEMENT CHARACTER}"

_CONTENT_NAMES = "content main post entry article story text body prose page".split()
_NEUTRAL_NAMES = (
    "wrapper wrap container row col inner box block item site top left right".split()
)
_BOILERPLATE_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

# Typical text for each kind of boilerplate.
_BOILERPLATE_TEXTS = {
    "menu": ("Home", "About us", "Contact", "News", "Next page", "Skip to content"),
    "header": ("Welcome to our site", "Sign in", "The daily news"),
    "footer": (
        "© 2020 Example. All rights reserved.",
        "Privacy policy",
        "Terms of use",
    ),
    "sidebar": ("Related articles", "Most read", "You may also like", "Read more"),
    "notice": (
        "We use cookies to improve your experience. By continuing you accept them.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save on our best offers!"),
    "form": ("Subscribe to our newsletter", "Your email address", "Search this site"),
    "share": ("Share this article", "Follow us", "Print"),
    "comments": ("Comments", "Leave a reply", "3 comments", "What readers say"),
}


def generate_synthetic_page(
    paragraphs: Sequence[str], rng: random.Random
) -> list[tuple[Block, bool]]:
    """Generate a page from the paragraphs and return its ``(block, is_main_content)`` pairs."""
    blocks = blocks_of(_LayoutGenerator(paragraphs, rng).page())
    return [
        (
            replace(b, text=b.text.replace(_MAIN_CONTENT_MARKER, "")),
            _MAIN_CONTENT_MARKER in b.text,
        )
        for b in blocks
    ]


class _LayoutGenerator:
    def __init__(self, paragraphs: Sequence[str], rng: random.Random):
        self.paragraphs, self.chance = paragraphs, rng
        self.style = rng.choices(("tags", "classes", "bare"), (3, 4, 3))[0]
        self.in_cells = self.style != "tags" and self._maybe(0.25)

    def page(self) -> str:
        before = self._furniture(0.5, "notice", "header", "menu", "advert")
        before += self._furniture(0.15, "sidebar", "form")
        after = self._furniture(0.35, "share", "advert", "comments", "form", "sidebar")
        if self._maybe(0.04):
            return self.chance.choice((self._article(), before + after))
        content = self._content("article", self._article())
        if self._maybe(0.5) and not self.in_cells:
            content = self._content("main", content + after)
            after = self._furniture(0.3, "sidebar")
        footer = self._furniture(0.8, "footer") + self._furniture(0.2, "notice")
        body = before + content + after + footer
        return f"<table><tr>{body}</table>" if self.in_cells else self._neutral(body)

    def _article(self) -> str:
        tag = self.chance.choices(("p", "div"), (6, 1))[0]
        parts = [
            self._article_part(tag) for _ in range(int(30 ** self.chance.random()))
        ]
        if self.style != "bare":
            for kind in ("advert", "sidebar", "form", "notice", "share", "menu"):
                parts.insert(
                    self.chance.randint(0, len(parts)), self._furniture(0.12, kind)
                )
            parts.append(self._furniture(0.15, "footer", "comments"))
        title = ""
        if self._maybe(0.85):
            title = f"<h1>{_MAIN_CONTENT_MARKER}{self._prose(self.chance.randint(1, 12))}</h1>"
        if self.style == "tags" and self._maybe(0.15):
            title = f"<header>{title}<p>{self._prose(5)}</p></header>"
        return title + self._neutral("".join(parts))

    def _article_part(self, tag: str) -> str:
        def element(name: str, max_words: int = 80) -> str:
            return f"<{name}>{_MAIN_CONTENT_MARKER}{self._prose(max_words)}</{name}>"

        if self._maybe(0.75):
            return element(tag, self.chance.choice((80, 80, 80, 30, 10, 3, 1)))
        list_tag = self.chance.choice(("ul", "ol"))
        rare_variants = (
            element(self.chance.choice(("h2", "h3", "h4")), 6) + element(tag),
            f"<{list_tag}>{element('li', 20)}{element('li', 8)}{element('li', 40)}</{list_tag}>",
            f"<blockquote>{element('p')}</blockquote>",
            element(self.chance.choice(("pre", "blockquote"))),
            f"<table><tr>{element('th', 3)}{element('td', 5)}<tr>{element('td', 2)}{element('td', 30)}</table>",
            f"<p>{_MAIN_CONTENT_MARKER}{self._prose(30)} <a>{self._prose(4)}</a> {self._prose(30)}</p>",
            f"<p>{element(self.chance.choice(('b', 'i', 'em', 'strong', 'span')))}</p>",
            f"<section>{element('h2', 6)}{element(tag)}{element(tag)}</section>",
        )
        return self.chance.choice(rare_variants)

    def _furniture(self, probability: float, *kinds: str) -> str:
        sampled_kinds = (kind for kind in kinds if self._maybe(probability))
        return "".join(self._named(kind, self._filling(kind)) for kind in sampled_kinds)

    def _filling(self, kind: str) -> str:
        def sample_text(max_words: int) -> str:
            use_preset = self._maybe(0.4)
            return (
                self.chance.choice(_BOILERPLATE_TEXTS[kind])
                if use_preset
                else self._prose(max_words)
            )

        def render_links(max_words: int) -> str:
            items = [
                f"<a>{sample_text(max_words)}</a>"
                for _ in range(self.chance.randint(2, 6))
            ]
            return (
                f"<ul><li>{'<li>'.join(items)}</ul>"
                if self._maybe(0.6)
                else " | ".join(items)
            )

        heading_tag = self.chance.choice(("h2", "h3", "h4"))
        heading = (
            f"<{heading_tag}>{sample_text(3)}</{heading_tag}>"
            if self._maybe(0.6)
            else ""
        )
        # Without semantic tags or class names, only length distinguishes a note from main content.
        note = sample_text(
            15 if self.style == "bare" else self.chance.choice((8, 20, 80))
        )
        note = f"<p>{note}</p>" if self._maybe(0.5) else note
        if kind == "comments":
            return heading + "".join(
                self._comment() for _ in range(self.chance.randint(1, 6))
            )
        options = {
            "menu": (render_links(2),),
            "share": (render_links(2), note),
            "header": (
                f"<h1>{sample_text(3)}</h1>" + note,
                note + render_links(2),
                note,
                sample_text(2),
            ),
            "footer": (note, render_links(3) + note, f"© {self._prose(12)}"),
            "sidebar": (
                heading + render_links(9),
                heading + note,
                heading + note + render_links(6),
            ),
            "form": (
                f"<form>{heading}<label>{sample_text(8)}</label><input></form>",
                note,
            ),
        }
        return self.chance.choice(
            options.get(kind, (note, note, f"<a>{sample_text(12)}</a>"))
        )

    def _comment(self) -> str:
        has_author = self.style == "bare" or self._maybe(0.5)
        author = f"<div><b>{self._prose(2)}</b> says:</div>" if has_author else ""
        text = f"{author}<p>{self._prose(self.chance.choice((10, 40, 80)))}</p>"
        if self._maybe(0.5) and not self.in_cells:
            return self._named("comments", text)
        return self.chance.choice(
            (f"<div>{text}</div>", f"<article>{text}</article>", text)
        )

    def _named(self, kind: str, inner: str) -> str:
        if self.style == "tags" and kind in _BOILERPLATE_TAGS and self._maybe(0.8):
            return f"<{_BOILERPLATE_TAGS[kind]}>{self._neutral(inner)}</{_BOILERPLATE_TAGS[kind]}>"
        if inner.startswith("<ul>") and inner.endswith("</ul>") and self._maybe(0.2):
            return inner
        return self._box(
            BOILERPLATE_KEYWORDS_BY_KIND[kind].split(), self._neutral(inner)
        )

    def _content(self, tag: str, inner: str) -> str:
        if self.style == "tags":
            tag = tag if self._maybe(0.8) else "main"
            return f"<{tag}>{inner}</{tag}>"
        return self._box(_CONTENT_NAMES, inner)

    def _neutral(self, inner: str) -> str:
        should_wrap = self._maybe(0.25) and not self.in_cells
        return self._box(_NEUTRAL_NAMES, inner) if should_wrap else inner

    def _box(self, class_names: Sequence[str], inner: str) -> str:
        class_name = self.chance.choice(class_names)
        if self._maybe(0.25):
            class_name += "-" + self.chance.choice(_CONTENT_NAMES + _NEUTRAL_NAMES)
        attribute = "" if self.style == "bare" else f' class="{class_name}"'
        tag = (
            "td"
            if self.in_cells
            else self.chance.choices(("div", "section"), (6, 1))[0]
        )
        new_row = "<tr>" if self.in_cells and self._maybe(0.5) else ""
        return f"{new_row}<{tag}{attribute}>{inner}</{tag}>"

    def _prose(self, max_words: int) -> str:
        words = self.chance.choice(self.paragraphs).split(" ", max_words)
        return escape(" ".join(words[:max_words]))

    def _maybe(self, probability: float) -> bool:
        return self.chance.random() < probability
