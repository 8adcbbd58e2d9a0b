"""How far the sources of a language differ in their use of terms.

The audit counts in two passes. The first finds the terms that occur in enough documents of
a language. For those, minimal perfect hashes are built: tables that send each kept term to a
slot of its own, without gaps. They are built in shards of about ``SHARD_TERMS`` terms, as a
task each, and broadcast. The second pass looks every term of every document up, confirms it
with the term stored in its slot, and adds to a dense array of slots for each language and
source. A broadcast holds at most about ``ROUND_TERMS`` terms; a larger vocabulary takes
further passes over the documents, one for each such part.

Shares are whole numbers of billionths, smoothed by ``PRIOR`` occurrences of every term, so
results do not depend on the order of additions.

Edge cases: a null text, language or source counts as empty; a source without terms has the
smoothed share of an absent term everywhere; a language without frequent terms has a
difference of 0 between its sources; repeated rows count as often as they occur; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.rolling import mix
from riskframe.llm.terms import (any_letter, combine_hashes, letter_runs, per_batch, run_strings,
                                 string_hashes, text_slices)
from riskframe.plans.common import persist_result

MIN_DOCUMENTS = 30
PRIOR = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
SHARD_TERMS = 4096
ROUND_TERMS = 1_000_000
#: Slots that a task counts in before it gives its counts out.
HELD_SLOTS = 16_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _encoded_terms(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array]]:
    """(first row, row of each term, its code, terms by code) for the slices of a batch."""
    for first, data, bounds in text_slices(batch.column("text")):
        inside = any_letter(data)
        text, starts, ends = letter_runs(data, bounds, inside)
        coded = run_strings(data, inside, starts, ends).dictionary_encode()
        yield len(bounds) - 1, first + text, coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _document_counts(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """(lang, term, n): documents that hold a term."""
    lang = batch.column("lang").dictionary_encode()
    lang_of, langs = lang.indices.to_numpy().astype(np.int64), lang.dictionary

    def table(rows: np.ndarray, terms: pa.Array) -> pa.Table:
        return pa.table({"lang": langs.take(pa.array(lang_of[rows])), "term": terms,
                         "n": np.ones(len(terms), np.int64)})

    long_text, parts = -1, []
    for texts, rows, codes, terms in _encoded_terms(batch):
        row = rows[0] if texts == 1 and len(rows) else -1
        if parts and row != long_text:
            whole = pa.chunked_array(parts).unique()
            yield table(np.full(len(whole), long_text), whole)
            parts = []
        if row >= 0:  # perhaps one of several slices of a text
            long_text = row
            parts.append(terms)
            continue
        pairs = np.sort(rows * len(terms) + codes)
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]]
        both = lang_of[pairs // max(len(terms), 1)] * len(terms) + pairs % max(len(terms), 1)
        both, n = np.unique(both, return_counts=True)
        yield pa.table({"lang": langs.take(pa.array(both // max(len(terms), 1))),
                        "term": terms.take(pa.array(both % max(len(terms), 1))), "n": n})
    if parts:
        whole = pa.chunked_array(parts).unique()
        yield table(np.full(len(whole), long_text), whole)


def perfect_seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(seeds, slots) of a minimal perfect hash: ``n`` keys get the slots 0 to n - 1.

    Keys are thrown into ``n`` buckets. From the fullest bucket down, a seed is sought that
    sends all keys of a bucket to free slots. A key that is alone in its bucket gets a slot
    that is left over, written as ``-slot - 1`` in place of a seed.
    """
    n = len(hashes)
    if len(np.unique(hashes)) < n:
        raise ValueError("two terms have the same 64-bit hash")
    bucket = (hashes % np.uint64(n)).astype(np.int64)
    size = np.bincount(bucket, minlength=n)
    members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(size)[:-1])
    seeds, slots, free = np.zeros(n, np.int32), np.zeros(n, np.int64), np.ones(n, bool)
    for b in np.argsort(-size, kind="stable")[:np.count_nonzero(size > 1)]:
        keys, fits, tried = members[b], np.zeros(1, bool), np.arange(1, 65, dtype=np.uint64)
        while not fits.any():
            places = seeded_slots(hashes[keys], tried[:, None], np.uint64(n))
            ordered = np.sort(places, axis=1)
            fits = free[places].all(1) & (ordered[:, 1:] != ordered[:, :-1]).all(1)
            chosen = np.argmax(fits)
            seeds[b], slots[keys] = tried[chosen], places[chosen]
            tried += np.uint64(len(tried))
        free[slots[keys]] = False
    single = np.flatnonzero(size == 1)
    left = np.flatnonzero(free)[:len(single)]
    seeds[single] = -left - 1
    slots[np.array([members[b][0] for b in single], np.int64)] = left
    return seeds, slots


def seeded_slots(hashes: np.ndarray, seeds: np.ndarray, sizes: np.ndarray | np.uint64) -> np.ndarray:
    return (mix(hashes ^ (seeds * _STEP)) % sizes).astype(np.int64)


@dataclass
class PerfectTable:
    """Perfect hashes of several shards; slots count on from shard to shard."""

    shards: int
    starts: np.ndarray
    seeds: np.ndarray
    langs: pa.Array
    terms: pa.Array

    def find(self, langs: pa.Array, terms: pa.Array) -> np.ndarray:
        """The slot of each term of a language, -1 where it is not stored."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        hashes = combine_hashes(string_hashes(langs), string_hashes(terms))
        shard = shard_of(hashes, self.shards)
        start, size = self.starts[shard], self.starts[shard + 1] - self.starts[shard]
        there = size > 0
        size = np.maximum(size, 1).astype(np.uint64)
        seed = self.seeds[np.where(there, start + (hashes % size).astype(np.int64), 0)].astype(np.int64)
        slot = np.where(seed < 0, -seed - 1, seeded_slots(hashes, seed.astype(np.uint64), size))
        slot = np.where(there, start + slot, 0)
        at = pa.array(slot)
        same = pc.and_(pc.equal(self.terms.take(at), terms), pc.equal(self.langs.take(at), langs))
        return np.where(same.to_numpy(zero_copy_only=False) & there, slot, -1)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def _hashed_shards(kept: DataFrame, shards: int) -> DataFrame:
    """(shard, seeds, langs, terms) with terms in order of their slots."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = combine_hashes(string_hashes(batch.column("lang")), string_hashes(batch.column("term")))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shard_of(hashes, shards)), pa.array(hashes.view(np.int64))],
                ["lang", "term", "shard", "hash"])

    def build(rows: pa.Table) -> pa.Table:
        seeds, slots = perfect_seeds(rows["hash"].to_numpy().view(np.uint64))
        rows = rows.take(pa.array(np.argsort(slots)))
        return pa.table({"shard": rows["shard"][:1], "seeds": pa.array([seeds]),
                         "langs": pa.array([rows["lang"].to_pylist()]),
                         "terms": pa.array([rows["term"].to_pylist()])})

    return (kept.mapInArrow(place, "lang string, term string, shard long, hash long")
            .groupBy("shard").applyInArrow(
                build, "shard long, seeds array<int>, langs array<string>, terms array<string>"))


def _joined(lists: pa.ChunkedArray, kind: pa.DataType) -> pa.Array:
    parts = [c.flatten() for c in lists.chunks]
    return pa.concat_arrays(parts).cast(kind) if parts else pa.array([], kind)


def _slot_counts(rows: DataFrame, table: PerfectTable, first_slot: int) -> DataFrame:
    """(lang, source, slot, n) of the terms stored in ``table``."""
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = shared.value, {}

        def give_out() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in held.items():
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(used)), pa.repeat(source, len(used)),
                     pa.array(used + first_slot), pa.array(counts[used])], ["lang", "source", "slot", "n"])
            held.clear()

        for batch in batches:
            keys = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            places = {name: i for i, name in enumerate(dict.fromkeys(keys))}
            names, group_of = list(places), np.array([places[key] for key in keys], np.int64)
            langs = pa.array([lang for lang, _ in names], pa.string())
            for _, row, codes, terms in _encoded_terms(batch):
                both, n = np.unique(group_of[row] * len(terms) + codes, return_counts=True)
                group, code = both // max(len(terms), 1), both % max(len(terms), 1)
                slot = table.find(langs.take(pa.array(group)), terms.take(pa.array(code)))
                group, slot, n = group[slot >= 0], slot[slot >= 0], n[slot >= 0]
                ends = np.searchsorted(group, np.arange(len(names) + 1))
                for name, start, end in zip(names, ends, ends[1:]):
                    if start == end:
                        continue
                    if name not in held:
                        if (len(held) + 1) * len(table.terms) > HELD_SLOTS:
                            yield from give_out()
                        held[name] = np.zeros(len(table.terms), np.int64)
                    held[name][slot[start:end]] += n[start:end]
        yield from give_out()

    return (rows.mapInArrow(count, "lang string, source string, slot long, n long")
            .groupBy("lang", "source", "slot").agg(F.sum("n").alias("n")))


def recount(rows: DataFrame, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Occurrences of the ``kept`` terms (lang, term) in ``rows`` (lang, source, text).

    Returns (slot, shard, lang, term) and (lang, source, slot, n), without zeros.
    """
    spark = rows.sparkSession
    total = kept.count()
    shards = max(1, -(-total // SHARD_TERMS))
    hashed = persist_result(spark, _hashed_shards(kept, shards), "perfect-hashes")
    slots, counts, first_slot = [], [], 0
    per_round = max(1, ROUND_TERMS // SHARD_TERMS)
    for first in range(0, shards, per_round):
        part = hashed.where(F.col("shard").between(first, first + per_round - 1)).orderBy("shard").toArrow()
        sizes = np.zeros(shards, np.int64)
        sizes[part["shard"].to_numpy()] = pc.list_value_length(part["seeds"]).to_numpy()
        table = PerfectTable(shards, np.append(0, np.cumsum(sizes)), _joined(part["seeds"], pa.int32()).to_numpy(),
                             _joined(part["langs"], pa.string()), _joined(part["terms"], pa.string()))
        counts.append(persist_result(spark, _slot_counts(rows, table, first_slot), "slot-counts"))
        starts = spark.createDataFrame([(s, int(table.starts[s]) + first_slot) for s in part["shard"].to_pylist()],
                                       "shard long, start long")
        slots.append(hashed.join(F.broadcast(starts), "shard").select(
            "shard", "start", F.posexplode(F.arrays_zip("langs", "terms")).alias("at", "key"))
            .select((F.col("start") + F.col("at")).alias("slot"), "shard",
                    F.col("key.langs").alias("lang"), F.col("key.terms").alias("term")))
        first_slot += len(table.terms)
    union = slots[0], counts[0]
    for more in zip(slots[1:], counts[1:]):
        union = union[0].unionByName(more[0]), union[1].unionByName(more[1])
    return persist_result(spark, union[0], "slots"), union[1]


def _share(n: Column | int, total: Column, terms: Column) -> Column:
    """Smoothed share in billionths, rounded down, plus one. Decimals keep large counts exact."""
    upper = (F.lit(n) if isinstance(n, int) else n).cast("decimal(28,0)")
    upper = ((upper + PRIOR) * F.lit(SCALE).cast("decimal(10,0)")).cast("decimal(38,0)")
    lower = F.greatest(total + terms * PRIOR, F.lit(1)).cast("decimal(38,0)")
    return F.call_function("div", upper, lower) + 1


def _differences(shares: DataFrame) -> DataFrame:
    """(lang, a, b, f): sums of the differences between each two sources over all terms.

    ``shares`` has for each language and shard one row per source with its share of an absent
    term (slot null, ``terms`` in the shard) and one per source and term that occurs there.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        absent = rows[rows["slot"].isna()].sort_values("source")
        found = rows[rows["slot"].notna()]
        slots, at = np.unique(found["slot"].to_numpy(np.int64), return_inverse=True)
        base = absent["p"].to_numpy(np.int64)
        matrix = np.repeat(base[:, None], len(slots), 1)
        matrix[np.searchsorted(absent["source"].to_numpy(), found["source"].to_numpy()), at] = found["p"]
        rest = int(absent["terms"].iloc[0]) - len(slots)
        names, parts = absent["source"].to_numpy(), []
        for i in range(len(names) - 1):
            f = np.abs(matrix[i + 1:] - matrix[i]).sum(1) + rest * np.abs(base[i + 1:] - base[i])
            parts.append(pd.DataFrame({"a": names[i], "b": names[i + 1:], "f": f}))
        found = pd.concat(parts) if parts else pd.DataFrame({"a": [], "b": [], "f": []})
        return found.assign(lang=rows["lang"].iloc[0])[["lang", "a", "b", "f"]]

    return (shares.groupBy("lang", "shard").applyInPandas(compare, "lang string, a string, b string, f long")
            .groupBy("lang", "a", "b").agg(F.sum("f").alias("f")))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
                      ) -> DataFrame:
    """(lang, source, part, item, value, rank), two parts per source of a language.

    ``pair`` compares it with every other source of the language: the sum of the differences
    of their term shares. ``term`` lists the terms that it uses more than the language as a
    whole, with the difference of the shares, up to ``top_terms``.
    """
    spark = docs.sparkSession

    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    rows = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    kept = (rows.select("lang", "text").mapInArrow(per_batch(_document_counts, ["lang", "term"]),
                                                   "lang string, term string, n long")
            .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents))
    kept = persist_result(spark, kept.select("lang", "term"), "frequent-terms")
    slots, counts = recount(rows, kept)

    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(terms, "lang", "left").na.fill(0, ["total", "terms"]))
    groups = persist_result(spark, groups, "groups")

    in_lang = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = (counts.groupBy("slot").agg(F.sum("n").alias("n")).join(slots, "slot").join(in_lang, "lang")
             .select("slot", "shard", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("q")))
    shares = persist_result(spark, counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "slot", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"))
        .join(usual, "slot"), "shares")

    # Every language has a shard without terms, so that all its pairs are there.
    parts = (slots.groupBy("lang", "shard").agg(F.count(F.lit(1)).alias("terms"))
             .unionByName(groups.select("lang", F.lit(-1).cast("long").alias("shard"),
                                        F.lit(0).cast("long").alias("terms")).distinct()))
    absent = groups.select("lang", "source", _share(0, F.col("total"), F.col("terms")).alias("p")).join(parts, "lang")
    pairs = _differences(absent.withColumn("slot", F.lit(None).cast("long")).unionByName(
        shares.select("lang", "source", "slot", "shard", "p"), allowMissingColumns=True))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                   F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    pairs = pairs.select("lang", F.explode(both).alias("pair"), F.col("f").alias("value")).select(
        "lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
    over = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"),
                                        F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order))

    return ranked(pairs).unionByName(ranked(over).where(F.col("rank") <= top_terms))
