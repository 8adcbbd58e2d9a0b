"""Column and table profiling as single-pass aggregations.

Per-column statistics are computed on the unpivoted table with one ``groupBy``
on the column name, so the job count does not grow with the number of columns.
Counts that need exact distinct values reduce to ``(column, value)`` pairs
first; only one row per column reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from riskframe.operators.ranks import exact_quantiles
from riskframe.operators.reshape import melt
from riskframe.sources.tables import is_numeric, is_string, q


def numeric_and_string(df: DataFrame, columns: list[str]) -> tuple[list[str], list[str], list[str]]:
    num = [c for c in columns if is_numeric(df.schema[c].dataType)]
    txt = [c for c in columns if is_string(df.schema[c].dataType)]
    other = [c for c in columns if c not in num and c not in txt]
    return num, txt, other


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, num, txt): numeric columns in ``num``, everything else as text.

    Numbers keep their numeric identity, so 0.0 and -0.0 are one value and
    ordering is numeric, while strings compare exactly.
    """
    num, txt, other = numeric_and_string(df, columns)
    parts = []
    if num:
        parts.append(melt(df, [], num, "double").select(
            "column_name", F.col("value").alias("num"), F.lit(None).cast("string").alias("txt")))
    if txt or other:
        parts.append(melt(df, [], txt + other, "string").select(
            "column_name", F.lit(None).cast("double").alias("num"), F.col("value").alias("txt")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    if not columns:
        return {}
    row = df.agg(*[F.count_if(q(c).isNull()).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}


def distinct_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Exact distinct non-null values per column (numbers by value, strings exactly).

    The columns are unpivoted and de-duplicated as (column, value) pairs in one
    shuffle, instead of one distinct aggregate per column.
    """
    if not columns:
        return {}
    rows = distinct_count_frame(df, columns).collect()
    return {r["column_name"]: int(r["n_distinct"]) for r in rows}


def distinct_count_frame(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, n_distinct) as a DataFrame, one aggregation over the unpivoted values."""
    # whole numbers as text: as doubles, neighbours above 2^53 would be one value
    long = long_values(df.select(*[
        q(c).cast("string").alias(c) if isinstance(df.schema[c].dataType, IntegralType) else q(c)
        for c in columns]), columns)
    norm = F.when(F.col("num") == 0, F.lit(0.0)).otherwise(F.col("num"))
    pairs = long.where(F.col("num").isNotNull() | F.col("txt").isNotNull()).select(
        "column_name", norm.alias("num"), "txt").distinct()
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))


def column_modes(df: DataFrame, columns: list[str]):
    """Most frequent non-null value per column, the smallest on ties.

    One ``groupBy(column, value)`` and one ``min(struct(-count, value))`` per
    column: both aggregate partially on the map side, with no window.
    """
    if not columns:
        return {}
    num, txt, _ = numeric_and_string(df, columns)
    out = {c: None for c in columns}
    if num:
        long = melt(df, [], num, "double").where(F.col("value").isNotNull())
        long = long.withColumn("value", F.when(F.col("value") == 0, F.lit(0.0))
                               .otherwise(F.col("value")))
        counts = long.groupBy("column_name", "value").count()
        for r in counts.groupBy("column_name").agg(
                F.min(F.struct((-F.col("count")).alias("n"), F.col("value").alias("v")))
                .alias("m")).collect():
            out[r["column_name"]] = r["m"]["v"]
    if txt:
        long = melt(df, [], txt, "string").where(F.col("value").isNotNull())
        counts = long.groupBy("column_name", "value").count()
        for r in counts.groupBy("column_name").agg(
                F.min(F.struct((-F.col("count")).alias("n"), F.col("value").alias("v")))
                .alias("m")).collect():
            out[r["column_name"]] = r["m"]["v"]
    return out


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, mean, std, min, max, n) of numeric columns in one aggregation."""
    long = melt(df, [], columns, "double")
    return long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))


def quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, n, q25, median, q75) with exact linear interpolation."""
    long = melt(df, [], columns, "double")
    return exact_quantiles(long, ["column_name"], "value",
                           {"q25": 0.25, "median": 0.5, "q75": 0.75})
