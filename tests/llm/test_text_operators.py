"""Text operators against brute force, on small made-up rows."""

import hashlib
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm import (chat_format, decontamination, html_extraction, licenses, mixing,
                           near_dedup, quality_model, repetition, suffix_dedup, toxicity)
from riskframe.llm.dom import parse
from riskframe.llm.components import connected_components, merge_classes
from riskframe.llm.labelled import labelled_sample

SCHEMA = "doc_id long, text string, source string, n_chars long, size string, row string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: copies, near copies, shared passages, long, empty and null texts."""
    rng = random.Random(1)
    base, shared = prose(rng, 120), prose(rng, 40)
    texts = [base, base, None, "", "...", "one two", "ab " * 300, prose(rng, 9000)]
    for i in range(12):
        words = base.split()
        words[10 * i] = "edited"
        texts.append(" ".join(words))
    texts += [prose(rng, 50) + " " + shared + " " + prose(rng, 50) for _ in range(6)]
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}", len(t or ""), "x", "y")
            for i, t in enumerate(texts)]
    rows += [rows[0], (None, base, "s0", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(2)
    passages = [prose(rng, 30) for _ in range(4)] + ["ha " * 70]
    texts = {i: " ".join(rng.choice(passages)[rng.randint(0, 40):] for _ in range(4)) for i in range(25)}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(docs).select("row.doc_id", "cut.*").collect()}
    seen = set()
    for i, text in texts.items():
        raw, gone = text.encode(), set()
        for at in range(len(raw) - 99):
            window = raw[at:at + 100]
            if window in seen:
                gone.update(range(at, at + 100))
            seen.add(window)
        kept = bytes(b for j, b in enumerate(raw) if j not in gone)
        assert found[i]["n_removed"] == len(gone)
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_an_anchor_on_several_shards_gives_the_same_result(spark, monkeypatch):
    rng = random.Random(3)
    passage = prose(rng, 40)
    docs = spark.createDataFrame([(i, f"{prose(rng, 8)} {passage} {prose(rng, 8)}") for i in range(40)],
                                 "doc_id long, text string")
    whole = suffix_dedup.remove_repeats(docs).select("row.doc_id", "cut.*").orderBy("doc_id").collect()
    monkeypatch.setattr(suffix_dedup, "SHARD_SEGMENTS", 8)
    assert whole == suffix_dedup.remove_repeats(docs).select("row.doc_id", "cut.*").orderBy("doc_id").collect()


def test_near_copies_share_a_class_and_others_do_not(corpus):
    found = near_dedup.near_duplicates(corpus.where("doc_id is not null")).collect()
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert {classes[i] for i in (0, 1, *range(8, 20))} == {0}
    assert all(classes[i] == i for i in (2, 3, 4, 5, 6, 7, *range(20, 26)))
    kept = near_dedup.keep_first(corpus)
    assert kept.columns == corpus.columns
    assert kept.count() == 13


def test_a_band_of_different_texts_is_compared_to_the_end(spark, monkeypatch):
    rng = random.Random(8)
    texts = [prose(rng, 60) for _ in range(60)]
    texts += [f"{texts[i]} edited" for i in (20, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketches = near_dedup._sketches
    # All texts share one band.
    monkeypatch.setattr(near_dedup, "_sketches", lambda *given: sketches(*given).withColumn(
        "bands", F.array(F.lit(1).cast("long"))))
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert classes == {**{i: i for i in range(60)}, 60: 20, 61: 40}


def test_large_bands_are_split_and_near_copies_stay_together(spark, monkeypatch):
    rng = random.Random(10)
    form = prose(rng, 200).split()
    # Letters made from one form, six tenths alike, and one edited copy of each of ten.
    texts = [" ".join(form[:150] + prose(rng, 50).split()) for _ in range(150)]
    texts += [f"{t} edited" for t in texts[:10]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_dedup, "PART", 16)
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert classes == {i: i - 150 if i >= 150 else i for i in range(160)}


def test_large_bands_lose_no_pair_that_agrees(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART", 8)
    monkeypatch.setattr(near_dedup, "MEETING", 24)
    samples, rng = near_dedup.SAMPLES, np.random.default_rng(4)
    drawn = rng.integers(0, 1 << 30, (90, 2 * samples))
    # Each of 30 texts shares six tenths of its draws with another one.
    drawn[60:, samples * 4 // 10:samples] = drawn[:30, samples * 4 // 10:samples]
    rows = spark.createDataFrame([(5, i, i) for i in range(90)], "band long, node long, root long")
    sketches = spark.createDataFrame([(i, d.tolist(), [-i, 5]) for i, d in enumerate(drawn)],
                                     "node long, draws array<int>, bands array<long>")

    def pairs(found):
        parts = {}
        for r in found.collect():
            parts.setdefault(r["part"], []).append(r["node"])
        assert max(map(len, parts.values()), default=0) <= 8
        return {(a, b) for nodes in parts.values() for a in nodes for b in nodes}

    alike = {(i, i + 60) for i in range(30)}
    assert not pairs(near_dedup._small_parts(rows, sketches)) >= alike
    assert pairs(near_dedup._agreeing_parts(rows, sketches)) >= alike


def test_a_band_of_a_thousand_texts_is_dealt_out_once(spark):
    drawn = np.random.default_rng(6).integers(0, 1 << 30, (1000, 2 * near_dedup.SAMPLES))
    # Forms that agree on six tenths of their draws, each a class of its own.
    drawn[:, :near_dedup.SAMPLES * 6 // 10] = 1
    rows = spark.createDataFrame([(5, i, i) for i in range(1000)], "band long, node long, root long")
    sketches = spark.createDataFrame([(i, d.tolist(), [-i, 5]) for i, d in enumerate(drawn)],
                                     "node long, draws array<int>, bands array<long>")
    found = [parts(rows, sketches) for parts in (near_dedup._small_parts, near_dedup._agreeing_parts)]
    assert sum(parts.count() for parts in found if parts is not None) == 1000


@pytest.mark.parametrize("classes", [40, 3])
def test_texts_with_equal_draws_are_compared_across_all_classes(spark, monkeypatch, classes):
    monkeypatch.setattr(near_dedup, "PART", 8)
    monkeypatch.setattr(near_dedup, "SAMPLES", 4)
    roots = {i: i % classes if i % 4 else 0 for i in range(80)}
    rows = spark.createDataFrame([(5, i, r) for i, r in roots.items()], "band long, node long, root long")
    sketches = rows.select("node", F.array_repeat(F.lit(1), 2 * near_dedup.SAMPLES).alias("draws"))
    parts = {}
    for r in near_dedup._small_parts(rows, sketches).collect():
        parts.setdefault(r["part"], []).append(r["node"])
    together = {(a, b) for nodes in parts.values() for a in nodes for b in nodes}
    assert together >= {(a, b) for a in roots for b in roots if roots[a] != roots[b]}
    assert max(map(len, parts.values())) < 40


def test_the_matrix_of_similarities_equals_single_comparisons(monkeypatch):
    rng = random.Random(12)
    base = prose(rng, 80).split()
    texts = [" ".join(base[:k] + prose(rng, 80 - k).split() + base[:8] * (k % 3)) for k in range(0, 80, 5)]
    texts += ["one", "ha " * 50, "ha " * 70]
    rarity = np.random.default_rng(3).uniform(1, 5, 1 << near_dedup.WORD_BITS)
    monkeypatch.setattr(near_dedup, "COLUMNS", 50)
    matrix = near_dedup.all_similarities(pa.array(texts), rarity)
    for i, text in enumerate(texts):
        single = near_dedup.similarities(pa.array([text] * len(texts)), pa.array(texts), rarity)
        assert np.allclose(np.delete(matrix[i], i), np.delete(single, i), atol=1e-5)


def test_rare_words_do_not_part_plain_near_copies(spark):
    rng = random.Random(9)
    common = prose(rng, 400).split()
    texts = []
    for _ in range(6):
        shared = rng.sample(common, 360)
        texts += [" ".join(shared + prose(rng, 35).split()) for _ in range(2)]
    # Other texts with the same words make those common.
    texts += [" ".join(rng.sample(common, 400)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert classes == {i: i - i % 2 if i < 12 else i for i in range(len(texts))}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 51)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(21)}, 50: 50, 51: 50}


def test_links_join_classes_and_new_nodes(spark):
    classes = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3), (7, 7), (8, 7)], "node long, root long")
    links = spark.createDataFrame([(4, 2), (9, 8), (5, 6), (9, 10), (3, 1)], "a long, b long")
    merged = sorted(tuple(r) for r in merge_classes(classes, links).collect())
    assert merged == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5), (7, 7), (8, 7), (9, 7), (10, 7)]


def test_benchmark_windows_and_blocks(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, n)) for i, n in enumerate([30, 12, 10, 3, 0])] + [(9, None)]
    texts = [f"{prose(rng, 20)} {items[0][1][20:]} {items[3][1]}", items[1][1].replace("é", "É"), items[1][1].upper().replace("É", "é"), None, prose(rng, 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    one = decontamination.find_benchmark(docs, bench).orderBy("doc_id").collect()
    many = decontamination.find_benchmark(docs, bench, block_words=12).orderBy("doc_id").collect()
    assert one == many
    assert one[0]["items"] == ["0", "3"] and one[4]["n_hit"] == 0 and one[3]["n_words"] == 0
    # Only A-Z change case.
    assert one[1]["items"] == [] and one[2]["items"] == ["1"]
    assert [r["doc_id"] for r in decontamination.without_benchmark(docs, bench).collect()] == [1, 3, 4]


def test_repetition_counts():
    text = "a b c d e f a b c d e\nsame line\nsame line\n\n # x"
    n_words, _, symbols, dup_lines, repeated, failed, kept, *_ = repetition.measure(text)
    words = re.findall(r"\S+", text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    assert (n_words, symbols, dup_lines) == (len(words), 1, 1)
    assert max(runs.values()) == 2 and repeated == 10 and failed and not kept


def test_chats_round_trip_with_marks_in_texts(spark):
    # Made-up turns that contain the template's own marks and escapes.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", r"<\|x <\\| <"),
             (2, 0, "assistant", None), (3, 0, None, "\\|"), (3, 1, "tool use\n", "")]
    chats = chat_format.format_chats(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"))
    read = {r[0]: r for r in chats.select("conv_id", chat_format.read_turns(F.col("formatted")),
                                          chat_format.loss_text(F.col("segments")), "bad_turn").collect()}
    for conv in (1, 2, 3):
        assert [tuple(t) for t in read[conv][1]] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert read[1][2] == r"<\|x <\\| <" and read[1][3] is None and read[2][3] == 0


def test_license_phrases_and_similar_lines(spark):
    texts = ["x Apache License, mit license", None,
             "Redistribution and use in source and binary form, with or without modification, are "
             "permitted provided that these following conditions are met", "license apache"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.orderBy("doc_id").collect()
    assert rows[0][1:7] == (5, 2, 1, 3, "apache,mit", "apache,mit")
    assert rows[2]["labels"] == "bsd" and rows[2]["base_labels"] == "" and 0.8 <= rows[2]["score"] < 1
    assert rows[1]["n_words"] == 0 and rows[3]["labels"] == ""


@pytest.mark.parametrize("width, mark", [(72, ""), (40, " * "), (9, "# ")])
def test_wrapped_license_notices(spark, width, mark):
    # Made-up files: a notice wrapped in a comment, between other words.
    rng = random.Random(7)
    texts = ["\n".join(mark + line for line in textwrap.wrap(f"{prose(rng, 45)} {notice} {prose(rng, 45)}", width,
                                                              break_long_words=False))
             for _, notice in licenses.TEMPLATES]
    # All words of a notice, but far apart.
    texts.append("\n".join(f"{word} {prose(rng, 9)}" for word in licenses.TEMPLATES[0][1].split()))
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == [label for label, _ in licenses.TEMPLATES] + [""]
    assert all(r["score"] == 1 for r in rows[:-1]) and rows[-1]["score"] == 0


def test_flow_prefers_first_uses():
    patterns = [(("a",), 100), (("a", "b"), 100), (("b",), 10)]
    given = mixing.route(patterns, {"a": 150, "b": 60})
    assert sum(given) == 210 and given[0] == 100 and given[1] == 100


def test_mix_comes_near_its_targets(corpus):
    mixed = mixing.mix_documents(corpus, lambda sources: {s: 1.0 for s in sources})
    assert {"uses", "taken"} <= set(mixed.columns)
    assert mixed.agg(F.max("uses")).first()[0] <= 2


def test_toxic_words_are_learnt_through_the_documents():
    rng = random.Random(5)
    # "grobel" is a made-up insult.
    texts = [". ".join(prose(rng, 8) + (" grobels" if toxic and i == 2 else "") for i in range(6))
             for toxic in [0, 1] * 60]
    model = toxicity.fit(texts[:80], ([0, 1] * 60)[:80])
    scores = [toxicity.noisy_or(model.sentence_scores(t.split(". "))) for t in texts[80:]]
    assert all((s >= 0.5) == bool(i % 2) for i, s in enumerate(scores))
    # Length alone makes no text toxic, and a long text with an insult stays toxic.
    clean = [prose(rng, 8) for _ in range(20_000)]
    assert toxicity.noisy_or(model.sentence_scores(clean)) < 0.1
    assert toxicity.noisy_or(model.sentence_scores([*clean, "you grobels"])) >= 0.5
    # Nor do words with faint weights, however often they occur.
    faint = toxicity.ToxicityModel({b"grobels": 9.0, b"and": 0.4}, -5.0)
    assert toxicity.noisy_or(faint.sentence_scores(["this and that"] * 5000)) < 0.5
    assert toxicity.noisy_or(faint.sentence_scores(["this and that", "grobels"])) > 0.9


def test_long_labelled_texts_are_in_the_sample(spark):
    rows = [(i, "word " * (20_000 if i % 4 == 0 else 10), i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts, labels = labelled_sample(table, table, "toxic", 100, total_chars=10_000_000)
    assert len(texts) == 40 and sum(len(t) > 40_000 for t in texts) == 10 and sum(labels) == 20
    texts, labels = labelled_sample(table, table, "toxic", 100, total_chars=250_000)
    # A class ends with the text that reaches the bound; the other class stays whole.
    assert 250_000 <= sum(len(t) for t, label in zip(texts, labels) if not label) < 350_050
    assert sum(labels) == 20


def test_quality_network_tells_marks_from_prose():
    rng = random.Random(6)
    texts = [prose(rng, 60) if good else prose(rng, 60).replace(" ", "%%% ") for good in [0, 1] * 60]
    model = quality_model.fit(texts[:90], ([0, 1] * 60)[:90])
    assert all((float(model.scores(model.pooled(t))) >= 0.5) == bool(i % 2) for i, t in enumerate(texts[90:]))
    assert 0 <= float(model.scores(model.pooled(""))) <= 1


def test_main_text_without_surroundings():
    # A made-up page with parts that are not its article.
    page = """<body><div class="menu"><ul><li><a href=/>Home</a><li><a href=/>News</a></ul></div>
      <div id="content"><h1>Title &amp; more</h1><p>First  paragraph, with a<br>break.<p>Second one.
      <div class="advert">Buy now</div></div><div class="comments"><p>I disagree.</p></div>
      <footer>Imprint</footer><script>var x = "<p>no</p>"</script>"""
    texts = html_extraction.main_texts(html_extraction.trained_model(), [page, "", "<p"])
    assert texts[0] == "Title & more\nFirst paragraph, with a break.\nSecond one."
    assert texts[1] == ""


def test_empty_tables(spark, corpus):
    empty = corpus.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert near_dedup.keep_first(empty).count() == 0
    assert suffix_dedup.without_repeats(empty).count() == 0
    assert decontamination.without_benchmark(corpus, bench).count() == corpus.count()
    assert repetition.keep_good(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0


def blocks(html):
    return [text for _, text in parse(html).blocks]


def test_markup_that_is_odd_but_legal():
    assert blocks("one<hr>two<p>three<hr>four") == ["one", "two", "three", "four"]
    assert blocks("a<script src=https://x.org/lib/>code</script>b<svg/>c") == ["abc"]
    assert blocks("<p>shown<!-- hidden <b>too</b>") == blocks("<p>shown<!-- hidden") == ["shown"]


def test_open_tags_at_the_end_of_a_page_take_linear_time():
    assert blocks("<p>text</p>" + "<a" * 200_000) == ["text", "<a" * 200_000]
