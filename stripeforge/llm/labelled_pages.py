"""Pages with known main text, to train the extraction model on.

The pages are put together from common site layouts. Their words are invented; what they teach is
which elements and names go with the article and which with the page around it. Text of the
article is inside ``CONTENT`` parts, everything else is not.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

ARTICLE = ("article", "main", "div content", "div article", "div post", "div entry", "div story", "div main", "div text",
           "div body", "section article", "div page content", "td content", "section main", "div post content",
           "div article body", "div entry content")
INSIDE = ("section", "div", "section chapter", "div paragraph", "blockquote", "div text", "figure", "table", "pre", "div section")
AROUND = {
    "menu": ("nav", "div menu", "ul menu", "div nav", "div navbar", "div breadcrumb", "ul breadcrumbs", "div navigation",
             "div toc", "div pagination", "div tags", "div links"),
    "header": ("header", "div header", "div masthead", "div topbar", "div site header", "div top", "div logo", "div banner"),
    "footer": ("footer", "div footer", "div site footer", "div copyright", "div bottom", "div legal", "div disclaimer"),
    "sidebar": ("aside", "div sidebar", "div widget", "div related", "div side", "section related", "div recommended",
                "div trending", "div popular", "div author bio"),
    "notice": ("div cookie", "div cookies notice", "div consent", "div notice", "div alert", "div popup", "div modal",
               "div gdpr", "div overlay", "div paywall", "div message"),
    "advert": ("div ad", "div ads", "div advert", "div advertisement", "div sponsored", "div promo", "aside ad", "div sponsor",
               "div promotion", "section ads"),
    "form": ("form", "div newsletter", "div subscribe", "div login", "div signup", "form search", "div search", "div contact form"),
    "comments": ("div comments", "section comments", "ul comments", "div comment", "div replies", "div discussion",
                 "div disqus", "section comment list", "div responses", "div reader comments"),
    "share": ("div share", "div social", "ul share", "div sharing", "div follow"),
}


def labelled_pages(count: int = 400, seed: int = 1) -> Iterator[tuple[str, set[int]]]:
    """HTML of each page, and the numbers (from 0, in page order) of its text blocks that are main text."""
    rng = random.Random(seed)
    for _ in range(count):
        page = _Page(rng)
        yield page.html(), page.kept


class _Page:
    def __init__(self, rng: random.Random):
        self.rng, self.blocks, self.kept = rng, 0, set()

    def words(self, most: int = 60) -> str:
        count = max(1, int(most ** self.rng.random()))
        return " ".join("".join(self.rng.choices("aeionrstlmdk", k=self.rng.randrange(1, 9))) for _ in range(count)) + \
            self.rng.choice(["", ".", ".", "?"])

    def block(self, tag: str, main: bool, text: str | None = None) -> str:
        if main:
            self.kept.add(self.blocks)
        self.blocks += 1
        return f"<{tag}>{text or self.words()}</{tag}>"

    def element(self, name: str, inner: str) -> str:
        tag, *names = name.split()
        glue = self.rng.choice([" ", "-", "_"])
        attribute = self.rng.choice(["class", "class", "id"])
        return f"<{tag} {attribute}=\"{glue.join(names)}\">{inner}</{tag}>" if names else f"<{tag}>{inner}</{tag}>"

    def around(self, kind: str) -> str:
        link = lambda: f'<a href="/">{self.words(4)}</a>'
        if kind in ("menu", "share") or self.rng.random() < 0.3:
            tag = self.rng.choice(["li", "li", "div", "p"])
            items = [self.block(tag, False, link()) for _ in range(self.rng.randrange(1, 7))]
            inner = f"<ul>{''.join(items)}</ul>" if tag == "li" else "".join(items)
        else:
            tags = ["p", "div", "h3", "h2", "li", {"form": "label", "header": "h1"}.get(kind, "p")]
            inner = "".join(self.block(self.rng.choice(tags), False, self.words(40) if self.rng.random() < 0.8 else link())
                            for _ in range(self.rng.randrange(1, 5)))
            if self.rng.random() < 0.4:
                self.blocks += 1
                inner = self.words(30) + inner
        return self.element(self.rng.choice(AROUND[kind]), inner)

    def article(self) -> str:
        parts = [self.block("h1", True)] if self.rng.random() < 0.8 else []
        for _ in range(self.rng.randrange(1, 12)):
            roll = self.rng.random()
            if roll < 0.08:
                parts.append(self.around(self.rng.choice(["advert", "share", "sidebar", "form", "comments", "notice"])))
            elif roll < 0.2:
                inner = "".join(self.block(self.rng.choice(["p", "h3", "p"]), True) for _ in range(self.rng.randrange(1, 4)))
                parts.append(self.element(self.rng.choice(INSIDE), inner))
            elif roll < 0.26:
                items = "".join(self.block("li", True) for _ in range(self.rng.randrange(1, 5)))
                parts.append(f"<ul>{items}</ul>")
            else:
                text = self.words()
                text += f' <a href="/">{self.words(5)}</a> {self.words(9)}' if self.rng.random() < 0.15 else ""
                parts.append(self.block(self.rng.choice(["p"] * 8 + ["h2", "h3", "blockquote", "div"]), True, text))
        return self.element(self.rng.choice(ARTICLE), "".join(parts))

    def html(self) -> str:
        some = lambda kinds: "".join(self.around(k) for k in kinds if self.rng.random() < 0.55)
        inner = some(["notice", "header", "menu", "advert"]) + self.article() + \
            some(["share", "comments", "sidebar", "form", "advert"])
        if self.rng.random() < 0.5:
            inner = self.element(self.rng.choice(["div", "div wrapper", "div container", "div page", "div row"]), inner)
        return f"<html><body>{inner}{some(['footer', 'menu'])}</body></html>"
