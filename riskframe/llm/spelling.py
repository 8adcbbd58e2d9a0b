"""Spelling variants: all words of a corpus that differ by one character, exactly.

Words are entered in two tries, one from the front and one from the back, whose nodes are
numbered. A word that is cut at a place, or that has the character there taken out, becomes a
pair of whole numbers: the node of what stands before and the node of what stands after. Two
words differ by one replaced character if they share a pair with that character taken out. They
differ by one inserted character if a pair of the longer one, with the character taken out, is
a pair of the shorter one, cut. So neighbours meet in a join on two numbers, and at most one
word for each letter, and one more, meets in a pair.

The tries are numbered in parts of the sorted words. Nodes that parts share lie on the way to
the last word of a part. Those ways are numbered first, for all parts.

The form of a word is its most frequent neighbour, if that is ``DOMINANCE`` times as frequent.
Forms can have forms of their own; the last one is the root.

Edge cases: a null text has no words; repeated rows count as often as they occur; of equally
frequent neighbours the first in code-point order is the form; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.terms import latin_letter, letter_runs, per_batch, run_strings, text_slices
from riskframe.plans.common import persist_result

MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE = 10
#: Words of one part of a trie.
PART_WORDS = 50_000

#: What a pair stands for, as bits: two words are neighbours if theirs have a bit in common.
#: A character can be taken out of a run of equal ones in several ways; only one of them counts
#: as an insertion.
REPLACED, INSERTED = 1, 2


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                text_col: str = "text") -> DataFrame:
    """(word, n): runs of Latin letters with A-Z in lower case and their occurrences."""
    def count(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for _, data, bounds in text_slices(batch.column("text")):
            inside = latin_letter(data)
            _, starts, ends = letter_runs(data, bounds, inside)
            words = run_strings(data, inside, starts, ends)
            found = words.filter(pc.greater_equal(pc.utf8_length(words), min_length)).value_counts()
            yield pa.table({"word": found.field("values"), "n": found.field("counts")})

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (texts.mapInArrow(per_batch(count, ["word"]), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def shared_lengths(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Letters at the front that each key has in common with the key before it."""
    shared = np.zeros(len(starts), np.int64)
    at = np.arange(1, len(starts))
    depth = 0
    while len(at):
        at = at[(sizes[at] > depth) & (sizes[at - 1] > depth)]
        at = at[letters[starts[at] + depth] == letters[starts[at - 1] + depth]]
        depth += 1
        shared[at] = depth
    return shared


def _letters(keys: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(k) for k in keys], np.int64)
    return (np.frombuffer("".join(keys).encode("latin-1"), np.uint8),
            np.append(0, np.cumsum(sizes))[:-1], sizes)


def border_paths(lasts: list[tuple[int, str]]) -> dict[int, tuple[str, np.ndarray]]:
    """The last key of each part with the numbers of its nodes, from (part, last key) in order.

    Number ``depth`` of a part is the node of its last key at that depth, unless the node lies
    on an earlier one's way already.
    """
    shared = shared_lengths(*_letters([key for _, key in lasts]))
    paths, path = {}, np.zeros(0, np.int64)
    for (part, key), common in zip(lasts, shared):
        path = np.append(path[:common + 1], (part << 40) + np.arange(len(path[:common + 1]), len(key) + 1))
        paths[part] = key, path
    return paths


def node_numbers(keys: list[str], part: int, paths: dict[int, tuple[str, np.ndarray]],
                 before: int | None) -> np.ndarray:
    """Numbers of the nodes from the root to each of a part's sorted keys, one after another."""
    last, last_path = paths[part]
    known = [paths[before][0]] if before is not None else []
    letters, starts, sizes = _letters(known + keys)
    shared = shared_lengths(letters, starts, sizes)
    places = np.append(0, np.cumsum(sizes + 1))[:-1]
    numbers = np.zeros(int((sizes + 1).sum()), np.int64)
    numbers[places] = last_path[0]
    at, used = np.arange(len(sizes)), (part << 40) + len(last)
    for depth in range(1, int(sizes.max()) + 1):
        at = at[sizes[at] >= depth]
        node = used + np.cumsum(shared[at] < depth)
        used = node[-1]
        first_node, last_node = node[0], node[-1]
        if known and at[0] == 0:
            node[node == first_node] = paths[before][1][depth]
        if at[-1] == len(sizes) - 1:
            node[node == last_node] = last_path[depth]
        numbers[places[at] + depth] = node
    return numbers[places[len(known)]:]


def _parts(words: DataFrame, key: str, parts: int) -> DataFrame:
    """The words, written in ranges of ``key``; ``id`` grows with it."""
    return persist_result(words.sparkSession, words.repartitionByRange(parts, key).sortWithinPartitions(key)
                          .withColumn("part", F.spark_partition_id())
                          .withColumn("id", F.monotonically_increasing_id()), "trie-parts")


def _ways(ranged: DataFrame, key: str) -> tuple[dict[int, tuple[str, np.ndarray]], dict[int, int | None]]:
    """The ways to the last key of every part, and the part before each. One row per part is read."""
    lasts = sorted(map(tuple, ranged.groupBy("part").agg(F.max(key)).collect()))
    parts = [part for part, _ in lasts]
    return border_paths(lasts), dict(zip(parts, [None, *parts]))


def _with_suffix_nodes(words: DataFrame, parts: int) -> DataFrame:
    """``words`` (word, n) with ``suffixes``: the node of each suffix by its length."""
    ranged = _parts(words.withColumn("key", F.reverse("word")), "key", parts)
    paths, before = _ways(ranged, "key")

    def number(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        part = rows["part"][0].as_py()
        nodes = node_numbers(rows["key"].to_pylist(), part, paths, before[part])
        ends = np.append(0, np.cumsum(pc.utf8_length(rows["key"]).to_numpy() + 1)).astype(np.int32)
        return pa.table({"word": rows["word"], "n": rows["n"],
                         "suffixes": pa.ListArray.from_arrays(pa.array(ends), pa.array(nodes))})

    return ranged.groupBy("part").applyInArrow(number, "word string, n long, suffixes array<long>")


def _pairs(ranged: DataFrame) -> DataFrame:
    """(prefix, suffix, id, n, bits): all pairs of nodes of every word."""
    paths, before = _ways(ranged, "word")

    def pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("word")
        part, words = rows["part"][0].as_py(), rows["word"].to_pylist()
        prefixes = node_numbers(words, part, paths, before[part])
        suffixes = rows["suffixes"].combine_chunks().flatten().to_numpy()
        letters, starts, sizes = _letters(words)
        word = np.repeat(np.arange(len(words)), sizes + 1)
        place = np.arange(len(word)) - np.repeat(starts + np.arange(len(words)), sizes + 1)
        # The suffixes of a word in its letters' order, from the whole word to nothing.
        suffixes = suffixes[np.arange(len(word)) + sizes[word] - 2 * place]
        out = np.flatnonzero(place < sizes[word])
        opens = (place[out] == 0) | (letters != np.append(0, letters[:-1]))
        both = np.append(np.arange(len(word)), out)
        ids, n = rows["id"].to_numpy(), rows["n"].to_numpy()
        return pa.table({
            "prefix": prefixes[both], "suffix": np.append(suffixes, suffixes[out + 1]),
            "id": ids[word[both]], "n": n[word[both]],
            "bits": np.append(np.full(len(word), INSERTED), np.where(opens, REPLACED | INSERTED, REPLACED))
            .astype(np.int8)})

    return ranged.groupBy("part").applyInArrow(pair, "prefix long, suffix long, id long, n long, bits byte")


def _neighbours(pairs: DataFrame) -> DataFrame:
    """(id, n_near, best): how many neighbours a word has, and the most frequent one."""
    pair = Window.partitionBy("prefix", "suffix")
    met = (pairs.withColumn("members", F.count(F.lit(1)).over(pair)).where("members > 1")
           .groupBy("prefix", "suffix").agg(F.collect_list(F.struct("id", "n", "bits")).alias("members")))
    near = F.transform("members", lambda x: F.struct(
        x["id"].alias("id"),
        F.transform(F.filter("members", lambda y: (x["id"] != y["id"]) & (x["bits"].bitwiseAND(y["bits"]) != 0)),
                    lambda y: F.struct((-y["n"]).alias("less"), y["id"].alias("id"))).alias("near")))
    return (met.select(F.explode(near).alias("word")).select("word.id", "word.near").where(F.size("near") > 0)
            .groupBy("id").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root) for ``forms`` (id, form). Ways double with each step, and a form is always more
    frequent than its word, so the number of steps is small."""
    ways = persist_result(forms.sparkSession, forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        onward = ways.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if ways.join(onward, "root", "left_semi").isEmpty():
            return ways
        ways = persist_result(forms.sparkSession, ways.join(onward, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n), one row per word of the corpus."""
    spark = docs.sparkSession
    words = persist_result(spark, word_counts(docs, min_length, min_count, text_col), "words")
    parts = max(1, -(-words.count() // PART_WORDS))
    ranged = _parts(_with_suffix_nodes(words, parts), "word", parts)
    near = persist_result(spark, ranged.select("id", "word", "n").join(_neighbours(_pairs(ranged)), "id", "left")
                          .withColumn("form", F.when(-F.col("best.less") >= dominance * F.col("n"),
                                                     F.col("best.id"))), "neighbours")
    forms = near.where("form is not null").select("id", "form")
    names = near.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    ends = near.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    named = (forms.join(names, "form").join(_roots(forms), "id").join(ends, "root")
             .select("id", "form_word", "form_n", "root_word"))
    return near.join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
