"""A small HTML reader: the block elements of a page and the text in each of them."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: Elements that start a block of their own; all others run on within a block.
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog div dl
dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header html label legend li main menu
nav ol option p pre section select summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is not text of the page.
HIDDEN = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math",
          "object"}
#: Hidden elements that a slash before the end of their start tag closes.
SELF_CLOSING = {"svg", "math"}
#: Start tags that end an open element of the same row, up to the given container.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
            "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
            "th": ({"td", "th"}, {"tr", "table"})}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>",
    re.DOTALL)


@dataclass
class Page:
    """Elements in page order, parents before children, and text blocks with their element."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    link_chars: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """Read a page; unclosed and stray tags are taken as a browser would take them."""
    page, opened, pieces = Page(), [0], []
    in_link, at, end = False, 0, len(html)
    # Behind the last ">" there are no tags, only text and perhaps an open comment.
    last = html.rfind(">") + 1
    comment = html.find("<!--", last)

    def finish_block() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            page.blocks.append((opened[-1], text))
        pieces.clear()

    while at < end:
        found = _MARKUP.search(html, at, last) if at < last else None
        text = html[at:found.start() if found else comment if comment >= at else end]
        if text:
            text = unescape(text)
            pieces.append(text)
            if in_link:
                page.link_chars[opened[-1]] += len(text)
        if not found:
            break
        at = found.end()
        if found[0].startswith("<!--") and not found[0].endswith("-->"):
            break
        name = (found[2] or "").lower()
        if not name:
            continue
        if name in HIDDEN:
            if not found[1] and not (name in SELF_CLOSING and found[3].endswith("/")):
                close = re.compile(rf"</{name}[^>]*>", re.IGNORECASE).search(html, at)
                at = close.end() if close else end
        elif name == "a":
            in_link = not found[1]
        elif name == "br":
            pieces.append(" ")
        elif name == "hr":
            finish_block()
            if page.tags[opened[-1]] == "p":
                opened.pop()
        elif name in BLOCKS:
            finish_block()
            if found[1]:
                for depth in range(len(opened) - 1, 0, -1):
                    if page.tags[opened[depth]] == name:
                        del opened[depth:]
                        break
                continue
            if name == "html":
                continue
            if page.tags[opened[-1]] == "p":
                opened.pop()
            same, container = SIBLINGS.get(name, ((), ()))
            for depth in range(len(opened) - 1, 0, -1) if same else ():
                if page.tags[opened[depth]] in container:
                    break
                if page.tags[opened[depth]] in same:
                    del opened[depth:]
                    break
            page.tags.append(name)
            page.attributes.append(found[3])
            page.parents.append(opened[-1])
            page.link_chars.append(0)
            opened.append(len(page.tags) - 1)
    finish_block()
    return page
