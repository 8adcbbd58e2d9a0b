"""Benchmark decontamination: find every benchmark passage inside the documents.

Windows of ``WINDOW`` consecutive words of each benchmark item are searched in all
documents with the Wu-Manber method, on words instead of characters. A shift table
over word pairs says how far the search may jump, so most words of a clean document
are never looked at. Where the shift is zero, the pair at the window's end selects a
bucket of windows, and the words are then compared with them directly. A bucket holds
each window once, with its items, so repeated words cost no more than others.

The benchmark is read in blocks of bounded size, each broadcast as one search table.
A benchmark that fits one block needs no shuffle; more blocks take one pass each, and
their findings are merged by document.

Edge cases: a null text has no words; an item with fewer than ``WINDOW`` words is one
window, one without words is ignored; items without an identifier mark words but are
not listed; repeated rows get equal results; an empty table on either side is fine.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import id_and_text, per_text, plain_words
from riskframe.plans.common import persist_result

WINDOW = 10
#: Words of benchmark text in one search table; some 100 bytes each in a Python worker.
BLOCK_WORDS = 500_000

FOUND = "n_words long, starts array<int>, ends array<int>, items array<string>"


class WindowSearch:
    """Search table of the windows of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list]] = defaultdict(dict)

    def add(self, item: str | None, words: list[bytes]) -> None:
        last = self.length - 1
        for end in range(self.block - 1, len(words)):
            pair = tuple(words[end - self.block + 1:end + 1])
            self.shift[pair] = min(self.shift.get(pair, self.jump), max(0, last - end))
            if end >= last:
                items = self.buckets[pair].setdefault(tuple(words[end - last:end + 1]), [])
                if not items or items[-1] != item:
                    items.append(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, list[str | None]]]:
        """(start, items) of every occurrence of a window."""
        length, block, jump, shift = self.length, self.block, self.jump, self.shift
        end, n = length - 1, len(words)
        while end < n:
            pair = (words[end - 1], words[end]) if block == 2 else (words[end],)
            step = shift.get(pair, jump)
            if step:
                end += step
                continue
            start = end - length + 1
            items = self.buckets[pair].get(tuple(words[start:end + 1]))
            if items:
                yield start, items
            end += 1


def search_tables(benchmark: DataFrame, block_words: int = BLOCK_WORDS
                  ) -> Iterator[list[WindowSearch]]:
    """Search tables for consecutive blocks of benchmark items, read as a stream."""
    tables: dict[int, WindowSearch] = {}
    held = 0
    for item, text in benchmark.toLocalIterator():
        words = plain_words(text or "")
        if not words:
            continue
        if held and held + len(words) > block_words:
            yield list(tables.values())
            tables, held = {}, 0
        length = min(WINDOW, len(words))
        tables.setdefault(length, WindowSearch(length)).add(item, words)
        held += len(words)
    yield list(tables.values())


def _finder(spark, tables: list[WindowSearch]):
    shared = spark.sparkContext.broadcast(tables)

    def find(text: str) -> tuple:
        words = plain_words(text)
        spans: list[list[int]] = []
        items = set()
        for table in shared.value:
            for start, found in table.search(words):
                if spans and spans[-1][0] <= start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], start + table.length)
                else:
                    spans.append([start, start + table.length])
                items.update(found)
        return (len(words), [s for s, _ in spans], [e for _, e in spans],
                sorted(i for i in items if i is not None))

    return per_text(find, FOUND)


def _covered(starts: Column, ends: Column) -> Column:
    """Number of distinct words inside the spans, which may overlap and be unordered."""
    spans = F.array_sort(F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("s"), e.alias("e"))))
    step = F.aggregate(
        spans, F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda acc, x: F.struct(
            F.greatest(acc["upto"], x["e"]).alias("upto"),
            (acc["n"] + F.greatest(F.lit(0), x["e"] - F.greatest(acc["upto"], x["s"])))
            .cast("long").alias("n")))
    return step["n"]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS,
                   id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, items): words inside benchmark windows and the items found."""
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col)
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col))
    passes = [rows.select("doc_id", F.xxhash64("text").alias("_text"),
                          _finder(spark, tables)("text").alias("_f")).select("doc_id", "_text", "_f.*")
              for tables in search_tables(items, block_words)]
    if len(passes) == 1:
        found = passes[0]
    else:
        found = persist_result(spark, passes[0], "benchmark-pass")
        for later in passes[1:]:
            found = found.unionByName(persist_result(spark, later, "benchmark-pass"))
        # Repeated rows of a document meet here once per pass and are counted back afterwards.
        found = (found.groupBy("doc_id", "_text", "n_words")
                 .agg(F.flatten(F.collect_list("starts")).alias("starts"),
                      F.flatten(F.collect_list("ends")).alias("ends"),
                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("items"))))
                      .alias("items"),
                      (F.count(F.lit(1)) / len(passes)).cast("int").alias("_rows"))
                 .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rows")))))
    return found.select("doc_id", "n_words", _covered(F.col("starts"), F.col("ends")).alias("n_hit"),
                        "items")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS,
                      id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their columns unchanged."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text"))
    for tables in search_tables(items, block_words):
        found = _finder(docs.sparkSession, tables)("text")
        docs = (docs.select(F.struct("*").alias("_row"), F.size(found["starts"]).alias("_n"))
                .where("_n = 0").select("_row.*"))
    return docs
