"""Quality rules: how much of a text lies inside repeated word runs and repeated lines.

Each text is cut into words once. Rolling hashes of several run lengths are taken
over the word codes in numpy; a run whose hash occurs twice marks its words, and the
characters of the marked words give the covered share. Everything about a document
is measured in one pass, so the operator needs no shuffle.

Edge cases: a null or empty text has no words and fails the base rules; rows are
judged one by one, so repeated rows get equal results; an empty table gives an empty
result.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import SPACED_WORD, per_text

#: Largest share of word characters inside repeated runs, by run length in words.
RUN_LIMITS = {5: 0.25, 8: 0.25, 10: 0.25}
#: Largest share of word characters on lines that repeat an earlier line.
LINE_LIMIT = 0.30
#: Most symbols per word; beyond it a text is markup, tables or noise.
SYMBOL_LIMIT = 0.3
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
BASE_RUN = 5

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, line_share double, "
          + ", ".join(f"run{n}_share double" for n in RUN_LIMITS))

_WORD = re.compile(SPACED_WORD)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def repeated_runs(codes: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each run length, which words lie in a run that occurs at least twice."""
    covered, rolling = {}, codes
    for n in range(1, max(lengths) + 1):
        if n > 1:
            if len(codes) < n:
                break
            rolling = rolling[:-1] * _BASE + codes[n - 1:]
        if n in lengths:
            ordered = np.sort(rolling)
            twice = ordered[1:][ordered[1:] == ordered[:-1]]
            if len(twice):
                starts = np.isin(rolling, twice)
                edges = np.zeros(len(codes) + 1, np.int32)
                edges[:len(starts)] += starts
                edges[n:n + len(starts)] -= starts
                covered[n] = np.cumsum(edges[:-1]) > 0
    nothing = np.zeros(len(codes), bool)
    return {n: covered.get(n, nothing) for n in lengths}


def measure(text: str) -> tuple:
    """The fields of ``SCHEMA`` for one text."""
    words = _WORD.findall(text)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    chars = int(sizes.sum())
    runs = repeated_runs(codes, sorted({BASE_RUN, *RUN_LIMITS}))
    seen: set[str] = set()
    dup_lines = dup_chars = 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_chars += sum(map(len, _WORD.findall(line)))
        elif _WORD.search(line):
            seen.add(line)
    symbols = sum(text.count(s) for s in SYMBOLS)
    repeated = int(runs[BASE_RUN].sum())
    failed = len(words) < MIN_WORDS or 100 * repeated > 20 * len(words)
    shares = {n: float(sizes[runs[n]].sum()) / max(chars, 1) for n in RUN_LIMITS}
    line_share = dup_chars / max(chars, 1)
    kept = (not failed and line_share <= LINE_LIMIT
            and symbols <= SYMBOL_LIMIT * len(words)
            and all(shares[n] <= limit for n, limit in RUN_LIMITS.items()))
    return (len(words), chars, symbols, dup_lines, repeated, failed, kept, line_share,
            *shares.values())


def repetition(text: Column | str) -> Column:
    """A struct of repetition measures and the verdict ``kept`` for a text column."""
    return per_text(measure, SCHEMA)(text)


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                      ) -> DataFrame:
    """One row per document: its identifier and the fields of ``SCHEMA``."""
    return (docs.select(F.col(id_col).alias("doc_id"), repetition(text_col).alias("_m"))
            .select("doc_id", "_m.*"))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    judged = docs.select(F.struct("*").alias("_row"), repetition(text_col)["kept"].alias("_kept"))
    return judged.where("_kept").select("_row.*")
