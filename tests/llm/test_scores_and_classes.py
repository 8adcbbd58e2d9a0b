"""Text jobs over whole tables: pages, conversations, near-duplicates and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.llm import jobs
from riskframe.llm.labelled import crc_remainder


def article(page):
    """Text of a page's only article, if it has no marked parts that may be left out."""
    inner = re.findall(r"<article>(.*?)</article>", page or "", re.S)
    if len(inner) != 1 or re.search(r"class=|<(aside|form|nav|footer|header|script|style|!)", inner[0]):
        return None
    broken = re.sub(r"</?(p|h\d|br|hr|li|ul|ol|div|table|tr|td|pre|blockquote)\b[^>]*>", "\0", inner[0])
    blocks = re.sub(r"<[^>]*>", "", broken).split("\0")
    return "\n".join(filter(None, (" ".join(html.unescape(b).split()) for b in blocks)))


def test_page_texts(spark, odd_dir):
    pages = {r["page_id"]: r["html"] for r in jobs.read(spark, odd_dir, "pages").collect()}
    found = {r["page_id"]: r for r in jobs.page_texts(spark, odd_dir).collect()}
    assert found.keys() == pages.keys()
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())
    assert all(found[i]["text"] == "" for i, page in pages.items() if not page)
    known = {i: article(page) for i, page in pages.items() if article(page)}
    assert len(known) > 50
    assert {i: found[i]["text"] for i in known} == known


def test_conversations_read_back(spark, odd_dir):
    turns = jobs.read(spark, odd_dir, "conversations")
    chats = defaultdict(list)
    for r in turns.collect():
        chats[r["conv_id"]].append((r["turn"], r["role"] or "", r["text"] or ""))
    expected = {}
    for chat, said in chats.items():
        said.sort(key=lambda t: (t[0] is not None, t))
        loss = "".join(text for _, role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in said)
        expected[chat] = (len(said), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                          hashlib.sha256(loss.encode()).hexdigest())
    found = jobs.chat_digests(turns).collect()
    assert {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in found} == expected
    assert len(found) == len(expected)


def test_near_duplicates_lose_no_plain_link(spark, odd_dir):
    shingles = {}
    for r in jobs.read(spark, odd_dir, "documents").collect():
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r["text"] or "").encode().lower())
        shingles[r["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    where = defaultdict(set)
    for doc, own in shingles.items():
        for shingle in own:
            where[shingle].add(doc)
    found = {r["doc_id"]: r["class_id"] for r in jobs.near_duplicate_classes(spark, odd_dir).collect()}
    assert found.keys() == shingles.keys()
    links = 0
    for doc, own in shingles.items():
        for other in {o for s in own for o in where[s] if o > doc}:
            shared = len(own & shingles[other])
            if shared >= 0.8 * (len(own) + len(shingles[other]) - shared):
                links += 1
                assert found[doc] == found[other], (doc, other)
    assert links > 20


@pytest.mark.parametrize("job, label, parts, held", [
    (jobs.toxicity_scores, "toxic", 5, 0), (jobs.quality_scores, "quality", 3, 1)], ids=["toxicity", "quality"])
def test_scores_learn_nothing_from_held_out_labels(spark, sf001, tmp_path, job, label, parts, held):
    (tmp_path / "documents.parquet").symlink_to(f"{sf001}/documents.parquet")
    labels = jobs.read(spark, sf001, "labels")
    turned = F.when(crc_remainder("doc_id", parts) == held, 1 - F.col(label)).otherwise(F.col(label))
    labels.withColumn(label, turned.cast(labels.schema[label].dataType)).write.parquet(f"{tmp_path}/labels.parquet")
    scores, again = ({r["doc_id"]: r for r in job(spark, folder).collect()} for folder in (sf001, str(tmp_path)))
    assert {i: r["score"] for i, r in scores.items()} == {i: r["score"] for i, r in again.items()}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scores.values())
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % parts == held) for i, r in scores.items())
    right = [scores[r["doc_id"]]["predicted"] == r[label] for r in labels.collect()
             if r[label] is not None and r["doc_id"] in scores and scores[r["doc_id"]]["held_out"]]
    assert len(right) > 20 and sum(right) >= 0.9 * len(right)
