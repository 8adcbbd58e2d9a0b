"""Jobs over whole text tables against plain brute force, nulls and repeated rows included."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from riskframe.llm import decontamination, jobs


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    rows = jobs.read(spark, odd_dir, "documents").select("doc_id", "text").collect()
    return [(r["doc_id"], r["text"] or "") for r in rows]


def plain(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def digest(data):
    return hashlib.sha256(data).hexdigest()


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def overlap(text, windows):
    words, hit, items = plain(text), set(), set()
    for length in {len(w) for w in windows}:
        for at in range(len(words) - length + 1):
            found = windows.get(tuple(words[at:at + length]))
            if found:
                hit.update(range(at, at + length))
                items |= found
    return len(words), len(hit), sorted(items)


def benchmark_windows(rows):
    windows = defaultdict(set)
    for item, text in rows:
        words = plain(text)
        length = min(10, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            windows[tuple(words[at:at + length])].add(str(item))
    return windows


def test_benchmark_overlap(spark, odd_dir, documents):
    windows = benchmark_windows(jobs.read(spark, odd_dir, "benchmark").select("item_id", "text").collect())
    expected = []
    for doc_id, text in documents:
        n_words, n_hit, items = overlap(text, windows)
        expected.append((doc_id, n_words, n_hit, len(items), digest(",".join(items).encode()), n_hit > 0))
    assert rows_of(jobs.benchmark_overlap(spark, odd_dir), "doc_id", "n_words", "n_hit", "n_items",
                   "items_sha256", "contaminated") == sorted(expected)


def test_benchmark_items_of_one_repeated_word(spark):
    # Made-up texts: comparing every start with every other would take 4e8 steps here.
    items = [(1, "la " * 20_000), (2, "la " * 15), (3, "la la"), (4, "la " * 9 + "lo")]
    texts = [(1, "la " * 20_000), (2, "la " * 9 + "lo"), (3, "la"), (4, "x la la x")]
    found = decontamination.find_benchmark(spark.createDataFrame(texts, "doc_id long, text string"),
                                           spark.createDataFrame(items, "item_id long, text string"))
    windows = benchmark_windows(items)
    assert rows_of(found, "doc_id", "n_words", "n_hit", "items") == [(i, *overlap(t, windows)) for i, t in texts]


def test_repeated_passages(spark, odd_dir, documents):
    seen, expected = set(), []
    for doc_id, text in sorted(documents):
        data = text.encode()
        cut = bytearray(len(data))
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            if piece in seen:
                cut[at:at + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(b for b, gone in zip(data, cut) if not gone)
        expected.append((doc_id, len(data), sum(cut), len(re.findall(b"\1+", cut)), digest(kept)))
    assert rows_of(jobs.repeated_passages(spark, odd_dir), "doc_id", "n_bytes", "n_removed", "n_spans",
                   "kept_sha256") == expected


def test_repetition_measures(spark, odd_dir, documents):
    expected = []
    for doc_id, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), repeated,
                         len(words) < 10 or 100 * repeated > 20 * len(words)))
    verdicts = jobs.repetition_verdicts(spark, odd_dir).persist()
    assert rows_of(verdicts, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                   "base_failed") == sorted(expected)
    assert verdicts.where("base_failed and kept").isEmpty()


def test_license_phrases(spark, odd_dir, documents):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
               "mit license": "mit"}
    expected, labels = [], {}
    for doc_id, text in documents:
        words, starts, named = plain(text), [], set()
        for phrase, label in phrases.items():
            wanted = phrase.encode().split()
            found = [i for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
            starts += found
            named |= {label} if found else set()
        labels[doc_id] = named
        expected.append((doc_id, len(words), len(starts), min(starts, default=-1), max(starts, default=-1),
                         ",".join(sorted(named))))
    scan = jobs.license_mentions(spark, odd_dir).persist()
    assert rows_of(scan.na.fill(-1, ["first_word", "last_word"]), "doc_id", "n_words", "n_base", "first_word",
                   "last_word", "base_labels") == sorted(expected)
    assert all(labels[r["doc_id"]] <= set(r["labels"].split(",")) for r in scan.collect())


def test_mix_comes_near_its_targets(spark, odd_dir, documents):
    mix = jobs.source_mix(spark, odd_dir).toPandas()
    source = {r["doc_id"]: r["source"] or "" for r in jobs.read(spark, odd_dir, "documents").collect()}
    assert sorted(mix.doc_id) == sorted(i for i, _ in documents)
    assert (mix.taken <= 2 * mix["size"]).all()
    for _, rows in mix.groupby(mix.doc_id.map(source)):
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= max(0.05 * rows.target.iloc[0], rows["size"].max())


def test_pipeline_keeps_each_document_once(spark, odd_dir, documents):
    mix = corpus_pipeline.run(spark, odd_dir).collect()
    ids = [r["doc_id"] for r in mix]
    assert 0 < len(ids) == len(set(ids)) and set(ids) < {i for i, _ in documents}
    windows = benchmark_windows(jobs.read(spark, odd_dir, "benchmark").select("item_id", "text").collect())
    assert not any(overlap(r["text"], windows)[1] for r in mix)
