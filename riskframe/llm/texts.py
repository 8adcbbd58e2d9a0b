"""Helpers for operators that work on whole texts."""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Runs of characters other than ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Runs of ASCII letters and digits and of any character outside ASCII, after lower-casing A-Z.
PLAIN_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str) -> list[bytes]:
    """Lower-cased words of ``text`` as UTF-8; only A-Z change case."""
    return PLAIN_WORD.findall(text.encode("utf-8", "surrogatepass").lower())


def per_text(fn: Callable[[str], tuple], schema: str) -> Callable[[Column | str], Column]:
    """A struct column of ``fn(text)`` for each text; a null text counts as empty.

    The other columns of a row never pass through Python. The function is marked as
    non-deterministic so that a filter on one of its fields does not run it twice.
    """
    names = StructType.fromDDL(schema).fieldNames()

    def run(texts: pd.Series) -> pd.DataFrame:
        columns = zip(*[fn(t or "") for t in texts]) if len(texts) else [[] for _ in names]
        return pd.DataFrame(dict(zip(names, map(list, columns))))

    return F.pandas_udf(run, schema).asNondeterministic()


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the identifier and the text (null: empty), whatever else the table holds."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
