"""A bounded, repeatable sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import id_and_text


def crc_remainder(id_col: Column | str, parts: int) -> Column:
    """CRC-32 of the identifier as text, modulo ``parts``: a split that never changes."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int,
                    total_chars: int, id_col: str = "doc_id", text_col: str = "text"
                    ) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``rows_per_class`` documents of either class.

    The rows with the smallest identifier hashes are taken, so the sample repeats. A class gets
    no more rows once it has ``total_chars`` characters, so long texts are in the sample
    as often as others. An identifier with several labels counts as 1 if any is 1; one with
    several texts stands for the smallest.
    """
    known = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("_label"))
             .where("doc_id is not null and _label is not null")
             .groupBy("doc_id").agg(F.max("_label").cast("int").alias("_label")))
    texts = id_and_text(docs, id_col, text_col)
    picked = None
    for value in (0, 1):
        part = (known.where(F.col("_label") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class))
        picked = part if picked is None else picked.unionByName(part)
    sample = (texts.join(F.broadcast(picked), "doc_id")
              .groupBy("doc_id", "_label").agg(F.min("text").alias("text")))
    place = F.xxhash64("doc_id")
    sizes = sample.select("_label", place, F.length("text")).collect()
    held, last = Counter(), {}
    for label, at, chars in sorted(map(tuple, sizes)):
        if held[label] < total_chars:
            last[label] = at
        held[label] += chars
    within = F.lit(False)
    for label, at in last.items():
        within = within | ((F.col("_label") == label) & (place <= at))
    rows = sorted(sample.where(within).collect(), key=lambda r: r["doc_id"])
    return [r["text"] for r in rows], [r["_label"] for r in rows]
