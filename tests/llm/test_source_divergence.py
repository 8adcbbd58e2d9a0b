"""The audit of sources against a plain count, on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import divergence
from riskframe.llm.terms import SLICE_BYTES

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, slot string, n string"


def expected(rows, least, top):
    """The same result from whole dictionaries of counts."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    result = set()
    for lang, held in documents.items():
        kept = [t for t, n in held.items() if n >= least]
        sources = {s: c for (where, s), c in counts.items() if where == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            over = [(q[t] - p[s][t], t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over)[:top])):
                result |= {(lang, s, part, item.decode(), -f, i + 1) for i, (f, item) in enumerate(found)}
    return result


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    names = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    names += [n.upper() for n in names[:20]]
    made = []
    for i in range(400):
        lang, source = rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "é", None, "z"])
        words = rng.choices(names[len(source or "") * 10:], k=rng.randint(0, 60))
        made.append((i, rng.choice([" ", ", ", "-7"]).join(words), lang, source, "x", "y"))
    made += [(1, None, "en", "only nulls", None, None), (2, "", "xx", "a", None, None),
             (3, "rare words", "xx", "b", None, None), made[0], made[0]]
    # A text that is cut into slices.
    return made + [(9, f"{names[0]} {names[1]} " * (SLICE_BYTES // 3), "en", "a", None, None)]


@pytest.mark.parametrize("terms_at_once", [1_000_000, 64])
def test_equals_a_plain_count(spark, rows, monkeypatch, terms_at_once):
    monkeypatch.setattr(divergence, "SHARD_TERMS", 32)
    monkeypatch.setattr(divergence, "ROUND_TERMS", terms_at_once)
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), min_documents=5, top_terms=7)
    assert {tuple(r) for r in found.collect()} == expected(rows, 5, 7)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_perfect_hashes_leave_no_gap_and_refuse_unknown_terms():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    _, slots = divergence.perfect_seeds(hashes)
    assert sorted(slots) == list(range(5000))
    empty = divergence.PerfectTable(1, np.zeros(2, int), np.zeros(0, int), pa.array([], pa.string()),
                                    pa.array([], pa.string()))
    assert list(empty.find(pa.array(["en"]), pa.array(["word"]))) == [-1]
