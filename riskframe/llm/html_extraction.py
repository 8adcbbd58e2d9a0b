"""Main text of web pages: boosted trees over DOM elements, decoded as a hierarchy.

Each block element gets features of its subtree (text, density, links), its place
(depth, siblings) and the names around it (tag, attribute tokens, those of its
ancestors). Gradient-boosted trees turn them into the log-odds that the element holds
main text. The page is then decoded as a whole: the likeliest choice in which nothing is
kept under an element that is dropped.

The trees are trained on made-up layouts, whose main text is known. Training takes a few
seconds, is the same each time, and does not depend on the pages to extract.

Edge cases: null and empty pages, and pages without main text, give an empty text;
truncated pages end where they end; repeated rows give equal results.
"""

from __future__ import annotations

import random
import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.dom import BLOCKS, Page, parse
from riskframe.llm.layouts import LINKS, LONG, MAIN, SHORT, WRAPPERS, made_up_page

TRAINING_PAGES = 500
TREES, DEPTH, RATE = 120, 4, 0.3
BINS = 16

_WORDS = re.compile(r"[a-z]+")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)


def name_tokens(attributes: str) -> set[str]:
    """Words in the class, id and role of an element."""
    return {w for value in _NAMES.findall(attributes) for w in _WORDS.findall(value.lower())}


#: Names with a feature of their own: block tags, and the attribute tokens of the layouts.
NAMES = {name: i for i, name in enumerate(
    sorted(f"<{t}>" for t in BLOCKS)
    + sorted({w for s in (*MAIN, *WRAPPERS, *LINKS, *SHORT, *LONG)
              for w in name_tokens(s.partition(" ")[2])}))}
_NAME_BYTES = (len(NAMES) + 7) // 8


def features(page: Page) -> np.ndarray:
    """One row of small integers for each element of a page."""
    n = len(page.tags)
    own, above = [0] * n, [0] * n
    depth, place, siblings = [0] * n, [0] * n, [0] * n
    text, links, elements, marks = [0] * n, list(page.link_chars), [1] * n, [0] * n
    for element, block in page.blocks:
        text[element] += len(block)
        marks[element] += block.count(",") + block.count(".")
    for i in range(n):
        parent = page.parents[i]
        bits = 1 << NAMES[f"<{page.tags[i]}>"]
        if page.attributes[i]:
            for token in name_tokens(page.attributes[i]):
                if token in NAMES:
                    bits |= 1 << NAMES[token]
        own[i] = bits
        if parent >= 0:
            above[i] = above[parent] | own[parent]
            depth[i] = depth[parent] + 1
            place[i] = siblings[parent]
            siblings[parent] += 1
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        for values in (text, links, elements, marks):
            values[parent] += values[i]
    parents = np.maximum(np.array(page.parents), 0)
    text, links, elements, marks, siblings = map(np.array, (text, links, elements, marks, siblings))
    logs = [np.log2(1 + x) for x in (text, elements, text / elements, siblings, siblings[parents],
                                     np.array(place), np.array(depth) ** 2)]
    shares = [x * (BINS - 1) for x in (
        np.minimum(1, links / np.maximum(text, 1)), text / max(1, text[0]),
        text / np.maximum(text[parents], 1), np.minimum(1, 10 * marks / np.maximum(text, 1)))]
    numbers = np.minimum(BINS - 1, np.array([*logs, *shares])).astype(np.uint8).T
    names = [np.unpackbits(np.frombuffer(b"".join(b.to_bytes(_NAME_BYTES, "little") for b in bits),
                                         np.uint8).reshape(n, -1), axis=1, bitorder="little")
             for bits in (own, above)]
    return np.hstack([*names, numbers])


class BoostedTrees:
    """Trees of equal depth over small integers, grown by Newton steps on the logistic loss."""

    def __init__(self) -> None:
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for column, limit, leaf in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, column[node]] > limit[node])
            total += leaf[node - len(column)]
        return total

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        # Every possible question "is the value above this limit" is a column of its own.
        asked = [(c, limit) for c in range(x.shape[1]) for limit in range(x[:, c].min(), x[:, c].max())]
        columns, limits = np.array(asked).T
        answers = (x[:, columns] > limits).astype(np.float32)
        odds, inner = np.zeros(len(x)), 2 ** DEPTH - 1
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-odds))
            push = np.array([y - p, p * (1 - p)], np.float32)
            column, limit = np.zeros(inner, np.int64), np.zeros(inner, np.int64)
            node = np.zeros(len(x), np.int64)
            for level in range(DEPTH):
                first, count = 2 ** level - 1, 2 ** level
                members = (node - first == np.arange(count)[:, None]).astype(np.float32)
                total = members @ push.T
                yes = np.stack([(members * v) @ answers for v in push], axis=2)
                no = total[:, None, :] - yes
                gain = (yes[..., 0] ** 2 / (yes[..., 1] + 1) + no[..., 0] ** 2 / (no[..., 1] + 1))
                best = gain.argmax(1)
                column[first:first + count], limit[first:first + count] = columns[best], limits[best]
                node = 2 * node + 1 + (answers[np.arange(len(x)), best[node - first]] > 0)
            leaf = node - inner
            values = RATE * np.bincount(leaf, push[0], inner + 1) / (np.bincount(leaf, push[1], inner + 1) + 1)
            self.trees.append((column, limit, values))
            odds += values[leaf]
        return self


@cache
def trained_model(pages: int = TRAINING_PAGES) -> BoostedTrees:
    rng = random.Random(3)
    parsed = [parse(made_up_page(rng)) for _ in range(pages)]
    x = np.vstack([features(p) for p in parsed])
    y = np.concatenate([[1.0, *(float('data-main="1"' in a) for a in p.attributes[1:])] for p in parsed])
    return BoostedTrees().fit(x, y)


def decode(parents: list[int], odds: np.ndarray) -> list[bool]:
    """The likeliest set of kept elements in which every kept one has a kept parent."""
    keep, drop = (-np.logaddexp(0, -odds)).tolist(), (-np.logaddexp(0, odds)).tolist()
    for i in range(len(parents) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = [keep[0] >= drop[0]]
    for i in range(1, len(parents)):
        kept.append(kept[parents[i]] and keep[i] >= drop[i])
    return kept


def main_texts(model: BoostedTrees, pages: list[str]) -> list[str]:
    """Main text of each page; the trees run once over the elements of all pages."""
    parsed = [parse(p) for p in pages]
    if not parsed:
        return []
    odds = model.odds(np.vstack([features(p) for p in parsed]))
    texts, first = [], 0
    for page in parsed:
        kept = decode(page.parents, odds[first:first + len(page.tags)])
        first += len(page.tags)
        texts.append("\n".join(text for element, text in page.blocks if kept[element]))
    return texts


#: Pages whose elements are scored together.
TOGETHER = 100


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The rows of ``pages`` as a struct ``row``, and the main text of each as ``text``."""
    shared = pages.sparkSession.sparkContext.broadcast(trained_model())

    def extract(html: pd.Series) -> pd.Series:
        html = [h or "" for h in html]
        return pd.Series([text for i in range(0, len(html), TOGETHER)
                          for text in main_texts(shared.value, html[i:i + TOGETHER])], dtype=object)

    text = F.pandas_udf(extract, "string").asNondeterministic()(F.col(html_col))
    return pages.select(F.struct("*").alias("row"), text.alias("text"))
