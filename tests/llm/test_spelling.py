"""Spelling variants against all pairs of words, on made-up rows."""

import random
import re
from collections import Counter

import pytest

from riskframe.llm import spelling

SCHEMA = "text string, word string, n string"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(texts):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: k for w, k in n.items() if k > 1 and len(w) >= 7}
    near = {w: sorted((-n[v], v) for v in n if one_apart(w, v)) for w in n}
    form = {w: found[0][1] for w, found in near.items() if found and -found[0][0] >= 10 * n[w]}
    result = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        result.add((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return result


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    # Few letters, so that many words are close and hold runs of equal letters.
    words = ["".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(250)]
    words += ["ccccccc", "cccccccc", "ccccccccc", "Ünlocked", "ünlocked", "x" * 5000, "x" * 4999 + "y"]
    made = [" ".join(rng.choices(words, [1 / (i + 1) ** 2 for i in range(len(words))], k=200)) for _ in range(60)]
    made.append("mmmmmmm " * 300 + "mmmmmmn " * 25 + "mmmmmpn " * 2)  # a form of a form
    return made + ["; ".join(words)] * 2 + [None, "", "1234567 日本語日本語日本語", made[0]]


@pytest.mark.parametrize("part_words", [50_000, 20])
def test_equals_all_pairs(spark, texts, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    docs = spark.createDataFrame([(t, "clash", "clash") for t in texts], SCHEMA)
    found = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert found == expected(texts)
    assert any(root not in (word, form) for word, form, root, *_ in found)


def test_no_words_give_no_rows(spark):
    for rows in ([], [(None, None, None), ("short words only", None, None)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA)).isEmpty()
