"""Roll one-to-many credit histories up to one row per applicant.

Each history table is aggregated once, in a single ``groupBy(key).agg(...)``
holding every mean, level share and count, then left-joined to the applicants.
Aggregating before joining keeps the join one-to-one, and partial aggregation
on the map side means a key that owns a large share of the rows (a placeholder
account) costs one partial row per input partition, not one hot task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.sources.tables import KEY, is_numeric, is_string, q

# Contract keys of the history tables; never averaged as features.
ID_COLUMNS = ("SK_ID_CURR", "SK_ID_PREV", "SK_ID_BUREAU")


def numeric_feature_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if is_numeric(f.dataType) and f.name not in ID_COLUMNS]


def string_feature_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType)]


def fit_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Distinct non-null levels of each string column, sorted in binary order."""
    return fit_levels_many({"": (df, columns)})[""]


def fit_levels_many(tables: dict[str, tuple[DataFrame, list[str]]]
                    ) -> dict[str, dict[str, list[str]]]:
    """Levels of the string columns of several tables, from one distributed pass.

    They name the columns of a wide table, so the driver needs them all; long results join the
    levels as data instead (``level_shares``).
    """
    parts = []
    for name, (df, cols) in tables.items():
        if cols:
            parts.append(df.select(*[q(c) for c in cols])
                         .unpivot([], [q(c) for c in cols], "column_name", "level")
                         .where(F.col("level").isNotNull())
                         .select(F.lit(name).alias("table_name"), "column_name", "level"))
    out: dict[str, dict[str, list[str]]] = {n: {c: [] for c in cols}
                                             for n, (_, cols) in tables.items()}
    if not parts:
        return out
    for row in reduce(DataFrame.unionByName, parts).distinct().collect():
        out[row["table_name"]][row["column_name"]].append(row["level"])
    return {n: {c: sorted(v, key=lambda t: t.encode("utf-8")) for c, v in cols.items()}
            for n, cols in out.items()}


def level_shares(child: DataFrame, columns: list[str], prefix: str, key: str = KEY) -> DataFrame:
    """(key, feature, share) for every key and every level of the string columns, zeros included.

    Rows are counted per key and level first; the levels themselves stay distributed, so a column
    may have any number of them.
    """
    rows = child.where(q(key).isNotNull())
    long = (rows.select(q(key), *[q(c) for c in columns])
            .unpivot([q(key)], [q(c) for c in columns], "column_name", "level"))
    counts = long.groupBy(q(key), "column_name", "level").agg(F.count(F.lit(1)).alias("_n"))
    levels = (child.select(*[q(c) for c in columns])
              .unpivot([], [q(c) for c in columns], "column_name", "level")
              .where(F.col("level").isNotNull()).distinct())
    totals = counts.groupBy(q(key), "column_name").agg(F.sum("_n").alias("_total"))
    grid = totals.join(levels, "column_name")
    found = grid.join(counts, [key, "column_name", "level"], "left")
    return found.select(q(key), F.concat(F.lit(prefix), "column_name", F.lit("_"), "level")
                        .alias("feature"),
                        (F.coalesce("_n", F.lit(0)) / F.col("_total")).alias("share"))


def mean_aggs(columns: list[str], prefix: str) -> list[Column]:
    return [F.avg(q(c)).alias(prefix + c) for c in columns]


def share_aggs(levels: dict[str, list[str]], prefix: str) -> list[Column]:
    """Share of the applicant's rows at each level; NULL rows count in the denominator."""
    out = []
    for col, values in levels.items():
        for level in values:
            out.append(F.avg(F.when(q(col) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)))
                       .alias(f"{prefix}{col}_{level}"))
    return out


def bureau_extra_aggs() -> list[Column]:
    """Loan count, distinct loan types and the two ratio-of-sums features of bureau."""
    credit = F.sum(F.coalesce(q("AMT_CREDIT_SUM"), F.lit(0.0)))
    debt = F.sum(F.coalesce(q("AMT_CREDIT_SUM_DEBT"), F.lit(0.0)))
    overdue = F.sum(F.coalesce(q("AMT_CREDIT_SUM_OVERDUE"), F.lit(0.0)))
    return [
        F.count(q("SK_ID_BUREAU")).alias("BUREAU_LOAN_COUNT"),
        F.count_distinct(q("CREDIT_TYPE")).alias("BUREAU_LOAN_TYPES"),
        F.coalesce(F.try_divide(debt, F.nullif(credit, F.lit(0.0))), F.lit(0.0))
        .alias("DEBT_CREDIT_RATIO"),
        F.coalesce(F.try_divide(overdue, F.nullif(debt, F.lit(0.0))), F.lit(0.0))
        .alias("OVERDUE_DEBT_RATIO"),
    ]


def rollup(child: DataFrame, prefix: str, levels: dict[str, list[str]] | None = None,
           extra: list[Column] | None = None, key: str = KEY,
           means: bool = True) -> DataFrame:
    """One row per key: prefixed means of numeric columns, level shares, extras."""
    aggs: list[Column] = []
    if means:
        aggs += mean_aggs(numeric_feature_columns(child), prefix)
    if levels:
        aggs += share_aggs(levels, prefix)
    aggs += extra or []
    if not aggs:
        raise ValueError("nothing to aggregate")
    return child.where(q(key).isNotNull()).groupBy(q(key)).agg(*aggs)


def attach(parent: DataFrame, features: DataFrame, key: str = KEY, fill: float | None = 0.0
           ) -> DataFrame:
    """Left join rolled-up features; fill only the new columns (no history -> fill)."""
    new_cols = [c for c in features.columns if c != key]
    joined = parent.join(features, on=key, how="left")
    if fill is None:
        return joined
    return joined.select(*[q(c) for c in parent.columns],
                         *[F.coalesce(q(c), F.lit(fill).cast(features.schema[c].dataType))
                           .alias(c) for c in new_cols])
