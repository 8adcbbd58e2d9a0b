"""Remove every passage of 100 bytes or more that already occurred earlier.

A byte goes if it lies in some 100-byte window that also starts earlier, in a smaller
document or further up in the same one. Comparing all windows directly would multiply
the corpus by a hundred, so windows are grouped first:

1. Every window has an anchor, the smallest hash among its 24-byte pieces. Neighbouring
   windows share their anchor and form one segment, about one for 39 bytes of text. Equal
   windows have equal anchors, so only segments with the same anchor need comparing.
2. Anchors are counted over the whole corpus. Segments whose anchor is unique are done.
3. Segments with equal content are settled by their order alone.
4. Where one anchor has segments of different content, as at the edge of a copied passage,
   the contents go into shards. Each shard sorts all suffixes by Larsson-Sadakane
   refinement and finds the common prefixes with Kasai's bound. Prefixes of 100 bytes are
   equal windows; all but the earliest go.
5. An anchor with very many contents is spread over several shards, whose leading windows
   are then merged in sorted order.

Edge cases: a null text is empty; texts under 100 bytes stay whole; repeated rows with
one identifier are one document to this operator, so neither removes the other; removed
spans in the kept text shrink to whole characters, the byte figures do not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.rolling import CODES, cut, running_sums, span_hashes
from riskframe.plans.common import persist_result

WINDOW = 100
PIECE = 24
REACH = WINDOW - PIECE + 1
#: Segments of one anchor that share a shard, and segments sorted together at least.
SHARD_SEGMENTS = 6_000
#: Bits of an anchor that choose its slot in the filter of repeated anchors. The filter has a
#: fixed size; where it is too full to rule anything out, later steps only see more segments.
SLOT_BITS = 25
_POSITION = np.uint64((1 << 28) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, start, windows, anchor, content hash) of all segments of a slice."""
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none, none, none, none, none
    sums = running_sums(CODES[data])
    at = np.arange(len(data) - PIECE + 1)
    pieces = span_hashes(sums, at, at + PIECE)
    # The position in the low bits makes the leftmost of equal pieces the smallest.
    lowest = _sliding_min((pieces & ~_POSITION) | (at.astype(np.uint64) & _POSITION), REACH)
    anchor = (lowest & _POSITION).astype(np.int64)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:len(anchor)]
    inside = np.arange(len(anchor)) + WINDOW <= ends
    fresh = np.ones(len(anchor), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(fresh & inside)
    stops = np.flatnonzero(np.append(fresh | ~inside, True))
    windows = stops[np.searchsorted(stops, starts, "right")] - starts
    # Smallest hashes crowd at the low end; another round of mixing spreads them again.
    keys = span_hashes(sums, anchor[starts], anchor[starts] + PIECE) * np.uint64(0x9E3779B97F4A7C15)
    content = span_hashes(sums, starts, starts + windows + WINDOW - 1)
    document = np.searchsorted(bounds, starts, "right") - 1
    return document, starts - bounds[document], windows, (keys ^ (keys >> np.uint64(29))).view(
        np.int64), content.view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, [(data, bounds)] in cut([batch.column("text")]):
            *_, keys, content = segments(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array((content >> 32).astype(np.int32))], ["anchor", "content"])


def _bits(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys.view(np.uint64) >> np.uint64(64 - SLOT_BITS)
    return (words[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


def _repeated_slots(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two bit sets over anchor slots: repeated at all, and repeated with different content."""
    anchors = (rows.select("text").mapInArrow(_anchors, "anchor long, content int")
               .groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"),
                                      F.max("content").alias("high")).where("n > 1"))
    slot = F.shiftrightunsigned("anchor", 64 - SLOT_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    found = (anchors.groupBy(F.shiftright(slot, 6).cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("repeated"),
                  F.bit_or(F.when(F.col("low") != F.col("high"), bit).otherwise(0)).alias("mixed"))
             .toArrow())
    result = []
    for name in ("repeated", "mixed"):
        words = np.zeros(1 << (SLOT_BITS - 6), np.int64)
        words[found["word"].to_numpy()] = found[name].to_numpy()
        result.append(words.view(np.uint64))
    return tuple(result)


def _repeated_segments(rows: DataFrame) -> DataFrame:
    """Segments whose anchor occurs again, with their bytes where contents differ."""
    filters = rows.sparkSession.sparkContext.broadcast(_repeated_slots(rows))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, mixed = filters.value
        for batch in batches:
            for first, _, [(data, bounds)] in cut([batch.column("text")]):
                document, starts, windows, keys, content = segments(data, bounds)
                kept = _bits(repeated, keys)
                document, starts, windows, keys, content = (
                    x[kept] for x in (document, starts, windows, keys, content))
                row = pa.array(document + first)
                whole, raw = _bits(mixed, keys), data.tobytes()
                at = starts + bounds[document]
                pieces = [raw[a:b] if w else None for a, b, w in
                          zip(at.tolist(), (at + windows + WINDOW - 1).tolist(), whole.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), batch.column("text_id").take(row),
                     pa.array(starts), pa.array(windows.astype(np.int32)), pa.array(keys),
                     pa.array(content), pa.array(pieces, pa.binary())],
                    ["doc_id", "text_id", "start", "windows", "anchor", "content", "bytes"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, text_id long, start long, windows int, "
                                 "anchor long, content long, bytes binary")


def suffix_array(codes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Order of all suffixes, each up to the 0 that ends its text; equal ones by position.

    As Larsson and Sadakane do, each step doubles the sorted depth and touches only
    suffixes that still share their rank with others. ``left`` is each suffix's length.
    """
    have, n = 7, len(codes)
    padded = np.concatenate([codes, np.zeros(have, codes.dtype)]).astype(np.uint64)
    key, ended = np.zeros(n, np.uint64), np.zeros(n, bool)
    for i in range(have):
        part = np.where(ended, 0, padded[i:i + n])
        ended |= part == 0
        key = (key << np.uint64(9)) | part.astype(np.uint64)
    order = np.argsort(key)
    fresh = np.append(True, key[order][1:] != key[order][:-1])
    rank, depth = np.zeros(n, np.int64), int(left.max(initial=0)) + 1
    while True:
        group = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        rank[order] = group + 1
        slots = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        if have >= depth or not len(slots):
            members = order[slots]
            order[slots] = members[np.argsort((group[slots] << 32) | members)]
            return order
        members = order[slots]
        own = group[slots]
        following = np.where(left[members] < have, 0, rank[np.minimum(members + have, n - 1)])
        again = np.argsort((own << 32) | following)
        order[slots] = members[again]
        own, following = own[again], following[again]
        fresh[slots[1:]] |= (own[1:] == own[:-1]) & (following[1:] != following[:-1])
        have *= 2


def common_prefixes(codes: np.ndarray, order: np.ndarray, firsts: np.ndarray, counts: np.ndarray,
                    most: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in ``order``.

    Kasai's bound, that the length falls by one at most from a suffix to the next, is
    carried along all segments at the same time. Only the first ``counts`` suffixes of each
    segment are measured, up to ``most``.
    """
    before = np.full(len(codes), -1)
    before[order[1:]] = order[:-1]
    shared, carried = np.zeros(len(codes), np.int64), np.zeros(len(firsts), np.int64)
    for step in range(int(counts.max(initial=0))):
        live = np.flatnonzero(counts > step)
        here = firsts[live] + step
        other, length = before[here], np.maximum(carried[live] - 1, 0)
        open_rows = np.flatnonzero(other >= 0)
        length[other < 0] = 0
        while len(open_rows):
            a = codes[here[open_rows] + length[open_rows]]
            same = (a == codes[other[open_rows] + length[open_rows]]) & (a > 0)
            open_rows = open_rows[same]
            length[open_rows] += 1
            open_rows = open_rows[length[open_rows] < most]
        carried[live], shared[here] = length, length
    return shared


def equal_windows(contents: list[bytes], windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """(segment, offset, class) of all windows of a shard; equal windows share a class."""
    lengths = np.array([len(c) for c in contents])
    firsts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    codes = np.zeros(int((lengths + 1).sum()), np.uint16)
    filled = np.ones(len(codes), bool)
    filled[firsts + lengths] = False
    codes[filled] = np.frombuffer(b"".join(contents), np.uint8).astype(np.uint16) + 1
    left = np.repeat(firsts + lengths, lengths + 1) - np.arange(len(codes))
    order = suffix_array(codes, left)
    shared = common_prefixes(codes, order, firsts, windows, WINDOW)
    classes = np.zeros(len(codes), np.int64)
    classes[order] = np.cumsum(shared[order] < WINDOW)
    segment = np.repeat(np.arange(len(contents)), windows)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    return segment, offset, classes[firsts[segment] + offset]


def _settle(shard: pa.Table) -> pa.RecordBatch:
    """Windows of a shard that repeat an earlier one, and the leaders of anchors on several
    shards with their bytes. The rows of each anchor come in document order."""
    contents = shard["bytes"].to_pylist()
    segment, offset, classes = equal_windows(contents, shard["windows"].to_numpy())
    # Segments of one anchor and shard are in order, so the first window of a class is the
    # earliest there. Shards of one anchor may meet here and stay apart until the merge.
    anchor, salt = shard["anchor"].to_numpy(), shard["shard"].to_numpy()
    group = np.cumsum(np.append(False, (anchor[1:] != anchor[:-1]) | (salt[1:] != salt[:-1])))
    classes = classes * len(contents) + group[segment]
    leads = np.zeros(len(classes), bool)
    leads[np.unique(classes, return_index=True)[1]] = True
    unsettled = leads & (shard["shards"].to_numpy()[segment] > 1)
    # Neighbouring windows that repeat are one run; a leader is a row of its own.
    follows = np.zeros(len(leads), bool)
    follows[1:] = ~leads[1:] & ~leads[:-1] & (segment[1:] == segment[:-1])
    out = np.flatnonzero((~leads & ~follows) | unsettled)
    stops = np.flatnonzero(np.append(~follows, True))
    length = stops[np.searchsorted(stops, out, "right")] - out
    row = pa.array(segment[out])
    window = [contents[s][o:o + WINDOW] if u else None for s, o, u in
              zip(segment[out].tolist(), offset[out].tolist(), unsettled[out].tolist())]
    return pa.RecordBatch.from_arrays(
        [shard["doc_id"].take(row).combine_chunks(), shard["text_id"].take(row).combine_chunks(),
         pc.add(shard["start"].take(row), pa.array(offset[out])).combine_chunks(),
         pa.array(length.astype(np.int32)), pa.array(window, pa.binary())],
        ["doc_id", "text_id", "start", "windows", "window"])


def _settle_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather whole (anchor, shard) groups into shards of bounded size."""
    held: list[pa.RecordBatch] = []
    step = SHARD_SEGMENTS // 4
    for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
        held.append(batch)
        if sum(b.num_rows for b in held) >= SHARD_SEGMENTS:
            table = pa.Table.from_batches(held)
            anchor, salt = table["anchor"].to_numpy(), table["shard"].to_numpy()
            edges = np.flatnonzero((anchor[1:] != anchor[:-1]) | (salt[1:] != salt[:-1])) + 1
            if len(edges):
                yield _settle(table.slice(0, int(edges[-1])))
                held = table.slice(int(edges[-1])).to_batches()
    if sum(b.num_rows for b in held):
        yield _settle(pa.Table.from_batches(held))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, spans): runs of repeated windows, each as start * 128 + count.

    ``docs`` has doc_id, text_id and text without nulls.
    """
    spark = docs.sparkSession
    found = persist_result(spark, _repeated_segments(docs), "repeated-segments")
    place = F.struct("doc_id", "text_id", "start")
    contents = (found.groupBy("anchor", "content")
                .agg(F.min(F.struct(place.alias("place"), "windows", "bytes")).alias("first"),
                     F.count(F.lit(1)).alias("n"))
                .select("anchor", "content", "n", "first.*"))
    contents = persist_result(spark, contents, "segment-contents")
    later = (found.drop("bytes").join(contents.where("n > 1").select("anchor", "content", "place"),
                                      ["anchor", "content"])
             .where(place > F.col("place")).select("doc_id", "text_id", "start", "windows"))

    mixed = contents.where("bytes is not null")
    counts = mixed.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1")
    kind = docs.schema["doc_id"].dataType.simpleString()
    settled = (mixed.join(counts, "anchor")
               .withColumn("shards", F.ceil(F.col("contents") / SHARD_SEGMENTS).cast("int"))
               .select("place.*", "windows", "anchor", "bytes", "shards",
                       F.pmod(F.xxhash64("content"), "shards").cast("int").alias("shard"))
               .repartition("anchor", "shard")
               .sortWithinPartitions("anchor", "shard", "doc_id", "text_id", "start")
               .mapInArrow(_settle_all, f"doc_id {kind}, text_id long, start long, "
                                       "windows int, window binary"))
    settled = persist_result(spark, settled, "settled-windows")
    # At most one leader per shard and window meets here.
    merged = (settled.where("window is not null")
              .withColumn("_n", F.row_number().over(Window.partitionBy("window").orderBy(
                  "doc_id", "text_id", "start"))).where("_n > 1"))
    runs = settled.where("window is null").unionByName(merged.drop("_n")).drop("window")
    return (later.unionByName(runs).groupBy("doc_id", "text_id")
            .agg(F.collect_list(F.col("start") * 128 + F.col("windows")).alias("spans")))


CUT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"


def cut_spans(text: str, spans: np.ndarray | None) -> tuple:
    """Remove the bytes under the given runs of windows; the fields of ``CUT``."""
    raw = text.encode("utf-8", "surrogatepass")
    if spans is None or not len(spans):
        return len(raw), 0, 0, hashlib.sha256(raw).hexdigest(), text
    spans = np.asarray(spans)
    starts, ends = spans >> 7, (spans >> 7) + (spans & 127) + WINDOW - 1
    edges = np.bincount(starts, minlength=len(raw) + 1) - np.bincount(ends, minlength=len(raw) + 1)
    gone = np.cumsum(edges)[:-1] > 0
    data = np.frombuffer(raw, np.uint8)
    kept = data[~gone].tobytes()
    # A character stays whole if any of its bytes stays.
    heads = np.flatnonzero(data & 0xC0 != 0x80)
    whole = np.repeat(np.minimum.reduceat(gone, heads), np.diff(np.append(heads, len(data))))
    return (len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
            hashlib.sha256(kept).hexdigest(),
            data[~whole].tobytes().decode("utf-8", "surrogatepass"))


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = [cut_spans(t, s) for t, s in zip(texts, spans)]
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as a struct ``row``, with a struct ``cut`` of the fields of ``CUT``."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("text_id", F.xxhash64("text"))
    spans = repeated_windows(rows.select("doc_id", "text_id", "text")).select(
        F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), "spans")
    joined = rows.join(spans, rows["doc_id"].eqNullSafe(F.col("_doc"))
                       & (rows["text_id"] == F.col("_text")), "left")
    return joined.select("row", F.pandas_udf(_cut, CUT).asNondeterministic()("text", "spans").alias("cut"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length_col: str = "n_chars") -> DataFrame:
    """All rows of ``docs``, without repeated passages in the text; a length column follows it."""
    cut = remove_repeats(docs, id_col, text_col)
    row = F.col("row").withField(text_col, F.col("cut.kept_text"))
    if length_col in docs.columns:
        kind = docs.schema[length_col].dataType
        row = row.withField(length_col, F.length("cut.kept_text").cast(kind))
    return cut.select(row.alias("row")).select("row.*")
