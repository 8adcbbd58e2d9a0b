"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is the weighted set of its runs of five words. A shingle weighs its count
times the mean inverse document frequency of its words. Improved consistent weighted
sampling draws ``SAMPLES`` shingles per document such that two documents agree on a draw
with the probability of their weighted Jaccard similarity. As many draws that ignore the
weights agree with the probability of the plain one, since either similarity makes a
pair. Draws are joined to bands, and documents that share a band are candidates, verified on
their whole shingle sets.

Large groups never turn into pairs. Texts that are equal count once. In every band the
document with the most company over all its bands leads, as an original does among its
edited copies, and the others are compared with it alone. A band that is left with several
classes is split by one further draw after the other until its parts have at most ``PART``
members, and each part is compared as a whole. That joins most classes with little work. Splits
can part a similar pair, so afterwards all members of a large band that still differ in class meet:
first their draws, then the texts of those that agree on enough draws to be similar. Texts that agree
on all draws can't be split: there, too, all members of different classes are compared, part by part.
A part gives out the links that join its classes, one fewer than it has members at most.

Edge cases: null and empty texts, and others without words, are classes of their own;
texts of fewer than five words are one shingle; documents with equal identifiers and
different texts are told apart by their text; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components, merge_classes
from riskframe.llm.rolling import CODES, cut, mix, running_sums, span_hashes
from riskframe.plans.common import persist_result

SIMILARITY = 0.8
SHINGLE = 5
BANDS, ROWS = 10, 3
SAMPLES = BANDS * ROWS
#: Share of equal draws below which a candidate is not looked at: over four standard
#: deviations under ``SIMILARITY``.
LEAST_AGREEMENT = 0.5
#: Members of a band that are compared as a whole. The parts of a larger band hold each member about
#: once for every ``PART`` / 2 others, so small parts would multiply the rows.
PART = 2048
#: Members of a large band whose draws are compared by one task at a time.
MEETING = 4096
#: Columns of the matrix of shingles that a part is compared in.
COLUMNS = 4096
#: Document frequencies are kept for this many classes of words, whatever the vocabulary.
WORD_BITS = 18

_ANY_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWERED = CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]

_RANDOM = np.random.default_rng(5)
_SEEDS = _RANDOM.integers(1, 1 << 63, SAMPLES, dtype=np.uint64)


def _gamma_quantiles(size: int) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution, whose tail is exp(-x) (1 + x)."""
    x = np.linspace(0, 40, 400_000)
    return np.interp((np.arange(size) + 0.5) / size, 1 - np.exp(-x) * (1 + x), x)


_SLOPES = _gamma_quantiles(1 << 12)
_LOG_COSTS = np.log(_gamma_quantiles(1 << 16))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of all words of a slice, in lower case."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTERS[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return (np.searchsorted(bounds, starts, "right") - 1,
            span_hashes(running_sums(_LOWERED[data]), starts, ends))


def _word_class(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def word_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word class, counted over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << WORD_BITS, np.int64)
        documents = 0
        for batch in batches:
            documents += batch.num_rows
            for _, _, [(data, bounds)] in cut([batch.column("text")]):
                document, hashes = words(data, bounds)
                seen = np.unique((document << WORD_BITS) | _word_class(hashes))
                total += np.bincount(seen & ((1 << WORD_BITS) - 1), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)),
                                          pa.array(np.append(total[used], documents))], ["word", "n"])

    counts = (texts.select("text").mapInArrow(count, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
    word, n = counts["word"].to_numpy(), counts["n"].to_numpy()
    frequency = np.zeros(1 << WORD_BITS)
    frequency[word[word >= 0]] = n[word >= 0]
    return np.log1p((1 + n[word < 0].sum()) / (1 + frequency))


def counted_shingles(data: np.ndarray, bounds: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, shingle, rarity, times) of a slice, sorted by document, each shingle once."""
    document, hashes = words(data, bounds)
    n = len(document)
    padded_document = np.append(document, np.full(SHINGLE, -1))
    padded_hash = np.append(hashes, np.zeros(SHINGLE, np.uint64))
    padded_weight = np.append(rarity[_word_class(hashes)], np.zeros(SHINGLE))
    joined, weight, size = np.zeros(n, np.uint64), np.zeros(n), np.zeros(n, np.int64)
    for i in range(SHINGLE):
        same = padded_document[i:i + n] == document
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + np.where(same, padded_hash[i:i + n], 0)
        weight += np.where(same, padded_weight[i:i + n], 0)
        size += same
    opens = np.append(True, document[1:] != document[:-1])[:n]
    whole = (size == SHINGLE) | opens
    document, joined, weight = document[whole], mix(joined[whole]), (weight / np.maximum(size, 1))[whole]
    key = (document.astype(np.uint64) << np.uint64(40)) | (joined >> np.uint64(24))
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    times = np.diff(np.append(first, len(key)))
    order = order[first]
    return document[order], joined[order], weight[order], times


def shingles(data: np.ndarray, bounds: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, shingle, weight) of a slice, sorted by document, each shingle once."""
    document, shingle, weight, times = counted_shingles(data, bounds, rarity)
    return document, shingle, weight * times


def draws(document: np.ndarray, shingle: np.ndarray, weight: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray]:
    """Documents with words, and their ``SAMPLES`` weighted and then plain draws as 64-bit values.

    The smallest value over a document's shingles follows from the drawn shingle and its
    rounded weight alone, so equal values mean equal draws.
    """
    first = np.flatnonzero(np.append(True, document[1:] != document[:-1])[:len(document)])
    drawn = np.zeros((len(first), 2 * SAMPLES), np.int64)
    log_weight = np.log(weight)
    for k in range(SAMPLES if len(first) else 0):
        bits = mix(shingle ^ _SEEDS[k])
        drawn[:, SAMPLES + k] = np.minimum.reduceat(bits, first).view(np.int64)
        slope = _SLOPES[(bits & np.uint64(0xFFF)).astype(np.int64)]
        log_cost = _LOG_COSTS[((bits >> np.uint64(12)) & np.uint64(0xFFFF)).astype(np.int64)]
        shift = (bits >> np.uint64(28)).astype(np.float64) * 2.0 ** -36
        step = np.floor(log_weight / slope + shift)
        drawn[:, k] = np.minimum.reduceat(log_cost - slope * (step - shift + 1), first).view(np.int64)
    return document[first], drawn


def _sketches(texts: DataFrame, rarity) -> DataFrame:
    """(node, bands, draws) of every text with words."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, [(data, bounds)] in cut([batch.column("text")]):
                document, drawn = draws(*shingles(data, bounds, rarity.value))
                mixed = mix(drawn.view(np.uint64))
                bands = np.zeros((len(drawn), 2 * BANDS), np.uint64)
                for r in range(ROWS):
                    bands = mix(bands ^ mixed[:, r::ROWS]) + _SEEDS[:2 * BANDS]
                short = (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)

                def lists(values: np.ndarray) -> pa.Array:
                    return pa.ListArray.from_arrays(
                        np.arange(0, values.size + 1, values.shape[1], dtype=np.int32),
                        pa.array(values.ravel()))

                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(pa.array(document + start)),
                     lists(bands.view(np.int64)), lists(short)], ["node", "bands", "draws"])

    return texts.select("node", "text").mapInArrow(
        sketch, "node binary, bands array<long>, draws array<int>")


def similarities(left: pa.Array, right: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Exact similarity of each pair of texts: the larger of the weighted and the plain Jaccard
    similarity. Words that an edit brings in are rarer than those of a much copied text, so
    the weights alone would part copies that share four fifths of their shingles."""
    result = np.zeros(len(left))
    for start, end, sides in cut([left, right]):
        pairs, keys, weights, total = end - start, [], [], np.zeros((2, end - start))
        for data, bounds in sides:
            document, shingle, weight = shingles(data, bounds, rarity)
            keys.append((document.astype(np.uint64) << np.uint64(40)) | (shingle >> np.uint64(24)))
            weights.append(weight)
            total += [np.bincount(document, weight, pairs), np.bincount(document, minlength=pairs)]
        both, a, b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
        pair = (both >> np.uint64(40)).astype(np.int64)
        shared = np.array([np.bincount(pair, np.minimum(weights[0][a], weights[1][b]), pairs),
                           np.bincount(pair, minlength=pairs)])
        result[start:end] = (shared / np.maximum(total - shared, 1e-12)).max(0)
    return result


def _similar(pairs: DataFrame, texts: DataFrame, sketches: DataFrame, rarity) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""
    # Written first, so that Spark knows its size: a short list goes to the sketches, not they to it.
    pairs = persist_result(texts.sparkSession, pairs, "pairs")
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("node").alias(side), F.col("draws").alias(f"_{side}")), side)

    def agree(start: int) -> Column:
        """Whether enough of the ``SAMPLES`` draws from ``start`` on are equal."""
        equal = F.zip_with(F.slice("_a", start, SAMPLES), F.slice("_b", start, SAMPLES),
                           lambda x, y: (x == y).cast("int"))
        return F.aggregate(equal, F.lit(0), lambda total, x: total + x) >= LEAST_AGREEMENT * SAMPLES

    # Likewise for the texts.
    pairs = persist_result(texts.sparkSession, pairs.where(agree(1) | agree(SAMPLES + 1))
                           .select("a", "b"), "agreeing")
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"_{side}")), side)

    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(similarities(pa.array(left, pa.large_string()),
                                      pa.array(right, pa.large_string()), rarity.value))

    similarity = F.pandas_udf(compare, "double").asNondeterministic()("_a", "_b")
    similar = pairs.select("a", "b", similarity.alias("similarity")).where(
        F.col("similarity") >= SIMILARITY)
    return persist_result(texts.sparkSession, similar, "similar")


def all_similarities(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """The matrix of exact similarities of a few texts, as ``similarities`` gives them."""
    parts = []
    for start, _, [(data, bounds)] in cut([texts]):
        document, shingle, weight, times = counted_shingles(data, bounds, rarity)
        # The second and later places of a shingle are members of their own.
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        parts.append((np.repeat(document + start, times), mix(np.repeat(shingle, times) + place.astype(np.uint64)),
                      np.repeat(weight, times), place == 0))
    document, member, weight, once = map(np.concatenate, zip(*parts))
    n = len(texts)
    total = np.array([np.bincount(document, weight, n), np.bincount(document, once, n)])
    _, column, uses = np.unique(member, return_inverse=True, return_counts=True)
    common = uses[column] > 1
    order = np.flatnonzero(common)[np.argsort(column[common], kind="stable")]
    column = np.append(0, np.cumsum(np.diff(column[order]) > 0)) if len(order) else column[order]
    shared = np.zeros((2, n, n))
    for first in range(0, int(column[-1]) + 1 if len(order) else 0, COLUMNS):
        at = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        held = np.zeros((2, n, COLUMNS), np.float32)
        rows = document[order[at]], column[at] - first
        held[0][rows], held[1][rows] = np.sqrt(weight[order[at]]), once[order[at]]
        shared += held @ held.transpose(0, 2, 1)
    for own, both in zip(total, shared):
        union = own[:, None] + own
        union -= both
        both /= np.maximum(union, 1e-12, out=union)
    return np.maximum(*shared, out=shared[0])


def joining_links(similar: np.ndarray, classes: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of a symmetric matrix that join all classes it connects, and no more than needed."""
    links, classes = [], classes.copy()
    for a, b in zip(*np.nonzero(np.triu(similar & (classes[:, None] != classes)))):
        if classes[a] != classes[b]:
            links.append((a, b))
            classes[classes == classes[b]] = classes[a]
    return links


def _crossed(parts: DataFrame, size: int) -> DataFrame:
    """(part, node, root): parts of about ``size`` that bring together any two members of different classes.

    The members of each of ``parts`` are dealt into pieces of half that size, large classes into
    pieces of their own, and every two pieces that differ in class make a part. A large class is thus
    compared with the other ones, not with itself.
    """
    half = size // 2
    classes = parts.groupBy("part", "root").agg(F.count(F.lit(1)).alias("size"))
    large = F.when(F.col("size") > half, F.col("root"))
    slot = F.when(F.col("size") > half, F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / half))).otherwise(
        F.pmod(F.xxhash64("root"), F.ceil(F.col("n") / half)))
    dealt = persist_result(parts.sparkSession, parts.join(classes, ["part", "root"]).select(
        "part", "node", "root", large.alias("large"), F.xxhash64(large, slot).alias("piece")), "pieces")
    pieces = dealt.select("part", "piece", "large").distinct()
    pairs = pieces.join(pieces.select("part", F.col("piece").alias("other"), F.col("large").alias("_large")), "part").where(
        (F.col("piece") <= F.col("other")) & F.coalesce(F.col("large") != F.col("_large"), F.lit(True)))
    sides = pairs.select("part", F.xxhash64("part", "piece", "other").alias("crossed"),
                         F.explode(F.array_distinct(F.array("piece", "other"))).alias("piece"))
    return dealt.join(sides, ["part", "piece"]).select(F.col("crossed").alias("part"), "node", "root")


def _small_parts(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """(part, node, root): the bands of ``rows`` (band, node, root) that hold several classes, split by
    draws until parts have at most ``PART`` members. Parts of one class are left out."""
    def divided(parts: DataFrame) -> DataFrame:
        sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"),
                                          F.max("root").alias("high")).where("low < high")
        return persist_result(rows.sparkSession, parts.join(sizes.select("part", "n"), "part"), "parts")

    # Each band begins with another draw, so that bands are split independently.
    parts = divided(rows.select(F.col("band").alias("part"), "node", "root",
                                F.pmod("band", F.lit(2 * SAMPLES)).cast("int").alias("draw"), F.lit(0).alias("used")))
    done = None
    while True:
        small = parts.where(F.col("n") <= PART).select("part", "node", "root")
        alike = parts.where((F.col("n") > PART) & (F.col("used") >= 2 * SAMPLES))
        if not alike.isEmpty():
            small = small.unionByName(_crossed(alike, PART))
        done = small if done is None else done.unionByName(small)
        large = parts.where((F.col("n") > PART) & (F.col("used") < 2 * SAMPLES))
        if large.isEmpty():
            return done
        # As many draws as would do if each halved the part.
        more = F.ceil(F.log2(F.col("n") / PART)).cast("int")
        drawn = F.transform(F.sequence(F.lit(0), more - 1),
                            lambda i: F.get("draws", F.pmod(F.col("draw") + i, F.lit(2 * SAMPLES))))
        parts = divided(large.join(sketches.select("node", "draws"), "node").select(
            F.xxhash64("part", drawn).alias("part"), "node", "root", (F.col("draw") + more).alias("draw"),
            (F.col("used") + more).alias("used")))


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each part, from batches sorted by part."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
        if held is None or not held.num_rows:
            continue
        part = held["part"].to_numpy()
        starts = np.append(0, np.flatnonzero(part[1:] != part[:-1]) + 1)
        # The last part may go on in the next batch.
        ends = np.append(starts[1:], len(part)) if batch is None else starts[1:]
        for start, end in zip(starts, ends):
            yield held.slice(start, end - start).combine_chunks()
        held = held.slice(ends[-1] if len(ends) else 0)


def agreeing_groups(drawn: np.ndarray, banded: np.ndarray, classes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Groups of at most ``size`` members that bring together all pairs of different classes that
    agree on enough draws to be similar. Pairs that also share an earlier band meet there."""
    half = size // 2
    columns = np.ascontiguousarray(drawn.T)
    bands = np.ascontiguousarray(banded.T)
    earlier = bands[:np.argmax((bands == bands[:, :1]).all(1))]
    for start in range(0, len(classes), half):
        own = slice(start, start + half)
        meets = np.zeros((len(classes[own]), len(classes) - start), bool)
        for first in (0, SAMPLES):
            equal = np.zeros(meets.shape, np.uint8)
            for column in columns[first:first + SAMPLES]:
                equal += column[own, None] == column[start:]
            meets |= equal >= LEAST_AGREEMENT * SAMPLES
        meets &= classes[own, None] != classes[start:]
        for band in earlier:
            meets &= band[own, None] != band[start:]
        others = np.flatnonzero(meets.any(0))
        for at in range(0, len(others), half):
            some = others[at:at + half]
            yield np.union1d(np.flatnonzero(meets[:, some].any(1)), some) + start


def _agreeing_parts(rows: DataFrame, sketches: DataFrame) -> DataFrame | None:
    """(part, node, root): small parts that bring together all pairs of different classes that share a
    band of more than ``PART`` members in ``rows`` (band, node, root) and agree on enough draws; None
    without such bands."""
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"),
                                     F.max("root").alias("high")).where((F.col("n") > PART) & (F.col("low") < F.col("high")))
    large = persist_result(rows.sparkSession, rows.join(sizes.select("band", "n"), "band").select(
        F.col("band").alias("part"), "node", "root", "n"), "large-bands")
    if large.isEmpty():
        return None

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_parts(batches):
            drawn, banded = (part[c].combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1)
                             for c in ("draws", "bands"))
            for i, members in enumerate(agreeing_groups(drawn, banded, part["class"].to_numpy(), PART)):
                group = part.select(["part", "node", "root"]).take(pa.array(members))
                yield from group.append_column("group", pa.array(np.full(len(members), i))).combine_chunks().to_batches()

    met = (_crossed(large, MEETING).join(sketches.select("node", "draws", "bands"), "node")
           .select("part", "node", "root", F.xxhash64("root").alias("class"), "draws", "bands")
           .repartition("part").sortWithinPartitions("part"))
    root = rows.schema["root"].dataType.simpleString()
    node = rows.schema["node"].dataType.simpleString()
    return met.mapInArrow(meet, f"part long, node {node}, root {root}, group long").select(
        F.xxhash64("part", "group").alias("part"), "node", "root")


def _links_within(parts: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """Links (a, b) that join the classes of each part."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_parts(batches):
            similar = all_similarities(part["text"].combine_chunks(), rarity.value) >= SIMILARITY
            a, b = np.array(joining_links(similar, part["root"].to_numpy()), np.int64).reshape(-1, 2).T
            if len(a):
                node = part["node"].combine_chunks()
                yield pa.RecordBatch.from_arrays([node.take(pa.array(a)), node.take(pa.array(b))], ["a", "b"])

    members = parts.select("part", "node", F.xxhash64("root").alias("root")).join(texts.select("node", "text"), "node")
    return members.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "a binary, b binary")


def _with_roots(nodes: DataFrame, classes: DataFrame | None) -> DataFrame:
    """``nodes`` with the root of each node's class; a node without a class is its own."""
    if classes is None:
        return nodes.withColumn("root", F.col("node"))
    return nodes.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _links(texts: DataFrame) -> DataFrame | None:
    """(node, root) of all texts that are similar to another one."""
    spark = texts.sparkSession
    rarity = spark.sparkContext.broadcast(word_rarity(texts))
    sketches = persist_result(spark, _sketches(texts, rarity).dropDuplicates(["node"]), "sketches")
    banded = sketches.select("node", F.explode("bands").alias("band"))
    company = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    banded = banded.join(company, "band")
    pull = banded.groupBy("node").agg(F.sum("n").alias("pull"))
    bands = persist_result(spark, banded.select("band", "node").join(pull, "node"), "bands")
    candidates = persist_result(spark, texts.select("node", "text").join(pull.select("node"), "node", "left_semi")
                                .dropDuplicates(["node"]), "candidates")

    leaders = bands.groupBy("band").agg(F.max(F.struct("pull", "node")).alias("first")).select(
        "band", F.col("first.node").alias("leader"))
    pairs = (bands.join(leaders, "band").where("node <> leader")
             .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())
    similar = _similar(pairs, candidates, sketches, rarity).select("a", "b")
    classes = None if similar.isEmpty() else persist_result(spark, connected_components(similar), "classes")

    for narrowed in (_small_parts, _agreeing_parts):
        parts = narrowed(_with_roots(bands.select("band", "node"), classes), sketches)
        links = None if parts is None else persist_result(spark, _links_within(parts, candidates, rarity), "links")
        if links is None or links.isEmpty():
            continue
        classes = merge_classes(classes, links) if classes is not None else (
            persist_result(spark, connected_components(links), "classes"))
    return classes


def _row_key(id_col: str, text_col: str) -> Column:
    """Equal for rows with equal identifier and text, which no result tells apart."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("null")), F.lit(":"),
                                  F.coalesce(F.col(text_col), F.lit("")))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, row_key, class_id, class_size, first), one row per document.

    ``class_id`` is the smallest identifier of the document's class, and ``first`` says
    whether the document is the one that stands for its class.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), _row_key(id_col, text_col).alias("row_key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("node", F.unhex(F.md5("text")))
    classes = _links(rows)
    members = rows.select("doc_id", "row_key", "node", F.rlike("text", F.lit(_ANY_WORD)).alias("worded"))
    members = _with_roots(members, classes)
    # Documents without words are alone, whatever marks they hold.
    members = members.withColumn("root", F.when(F.col("worded"), F.col("root")).otherwise(F.col("row_key")))
    sizes = members.groupBy("root").agg(F.min(F.struct("doc_id", "row_key")).alias("head"),
                                        F.count(F.lit(1)).alias("class_size"))
    return members.join(sizes, "root").select(
        "doc_id", "row_key", F.col("head.doc_id").alias("class_id"), "class_size",
        (F.col("row_key") == F.col("head.row_key")).alias("first"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, with its columns unchanged."""
    stays = near_duplicates(docs, id_col, text_col).where("first").select("row_key").distinct()
    rows = docs.select(F.struct("*").alias("_row"), _row_key(id_col, text_col).alias("row_key"))
    return rows.join(stays, "row_key", "left_semi").dropDuplicates(["row_key"]).select("_row.*")
