"""Made-up web pages with known main text, to train the extraction model on.

Every page has a main part and the usual surroundings: menus, headers, footers,
sidebars, notices, adverts, forms and reader comments. Tags and attribute names vary as
they do between sites. Elements carry ``data-main``, which only training reads.
"""

from __future__ import annotations

import random

MAIN = ["article", "main", "div class=post-content", "div id=content", "div class=entry-body",
        "div class=article-text", "section class=story", "div id=main-text", "div"]
WRAPPERS = ["", "div class=wrapper", "div id=page", "div class=container", "main", "section"]
#: Surroundings by what they hold: links, one short text, or several paragraphs.
LINKS = ["nav", "ul class=menu", "div id=navigation", "header", "div class=breadcrumb", "aside",
         "div class=sidebar", "div class=related", "div class=share", "div class=tags", "menu",
         "div class=pagination", "div class=widget", "div class=toolbar", "div id=header"]
SHORT = ["footer", "div id=footer", "div class=copyright", "div class=ad", "div class=advert",
         "div class=banner", "div class=sponsored", "div class=promo", "div class=cookie-notice",
         "div class=consent", "div class=alert", "div role=banner", "div class=notice", "aside",
         "form", "div class=newsletter", "div class=search", "form id=login", "div class=subscribe",
         "div class=popup", "dialog", "header", "div class=advertisement", "div class=disclaimer",
         "div role=complementary", "div class=ads"]
LONG = ["div class=comments", "section id=comments", "div id=disqus", "ol class=comment-list",
        "div class=responses", "div class=sidebar", "aside", "div class=replies", "div class=reviews"]


def _text(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choices("aeinorstlhdu", k=rng.randint(2, 9))) for _ in range(words)]
    return " ".join(w + rng.choice(["", "", "", "", ",", "."]) for w in made) + "."


def _element(start: str, inner: str, main: int) -> str:
    tag, _, attribute = start.partition(" ")
    if attribute:
        name, value = attribute.split("=")
        attribute = f' {name}="{value}"'
    return f'<{tag}{attribute} data-main="{main}">{inner}</{tag}>'


def _surrounding(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.4:
        items = [f'<a href="/x">{_text(rng, rng.randint(1, 3))}</a>' for _ in range(rng.randint(2, 9))]
        start = rng.choice(LINKS)
        if start.startswith("ul") or rng.random() < 0.6:
            items = [_element("li", i, 0) for i in items]
            inner = "".join(items) if start[:2] in ("ul", "me") else _element("ul", "".join(items), 0)
        else:
            inner = " ".join(items)
        return _element(start, inner, 0)
    if kind < 0.8:
        text = _text(rng, rng.randint(1, 40))
        if rng.random() < 0.4:
            text = _element(rng.choice(["p", "div", "h3"]), text, 0)
        return _element(rng.choice(SHORT), text, 0)
    parts = [_element(rng.choice(["p", "p", "div", "h3"]), _text(rng, rng.randint(2, 80)), 0)
             for _ in range(rng.randint(1, 8))]
    start = rng.choice(LONG)
    if start.startswith("ol"):
        parts = [_element("li", p, 0) for p in parts]
    return _element(start, "".join(parts), 0)


def made_up_page(rng: random.Random) -> str:
    """One page; the same generator state gives the same page."""
    parts = []
    if rng.random() < 0.8:
        parts.append(_element(rng.choice(["h1", "h1", "h2"]), _text(rng, rng.randint(1, 12)), 1))
    for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 25])):
        kind = rng.random()
        words = rng.choice([1, 1, 2, 5, 20, 60, 150])
        if kind < 0.85:
            parts.append(_element("p", _text(rng, words), 1))
        elif kind < 0.9:
            parts.append(_element(rng.choice(["h2", "h3", "blockquote", "pre", "figcaption"]),
                                  _text(rng, min(words, 12)), 1))
        elif kind < 0.95:
            items = [_element("li", _text(rng, rng.randint(1, 15)), 1) for _ in range(rng.randint(1, 6))]
            parts.append(_element(rng.choice(["ul", "ol"]), "".join(items), 1))
        elif kind < 0.97:
            cells = [_element("td", _text(rng, rng.randint(1, 4)), 1) for _ in range(4)]
            parts.append(_element("table", _element("tr", "".join(cells), 1), 1))
        else:
            parts.append(_surrounding(rng))
    page = _element(rng.choice(MAIN), "".join(parts), 1)
    around = [_surrounding(rng) for _ in range(rng.randint(1, 7))]
    cut = rng.randint(0, len(around))
    page = "".join(around[:cut]) + page + "".join(around[cut:])
    wrapper = rng.choice(WRAPPERS)
    return f"<html><body data-main=\"1\">{_element(wrapper, page, 1) if wrapper else page}</body></html>"
