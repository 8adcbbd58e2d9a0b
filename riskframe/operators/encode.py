"""Encoders and scalers fitted on training rows and applied unchanged elsewhere.

Fitting is a small aggregation that brings column-sized state (levels, means,
medians) to the driver; applying is a single lazy ``select`` of built-in
expressions, so it runs inside whole-stage codegen on any number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.history import fit_levels
from riskframe.sources.tables import q

# Fixed level lists of the ordinal encoding; the code is the zero-based position.
ORDINAL_LEVELS = {
    "NAME_CONTRACT_TYPE": ["Cash loans", "Revolving loans"],
    "CODE_GENDER": ["M", "F", "XNA"],
    "FLAG_OWN_CAR": ["N", "Y"],
    "FLAG_OWN_REALTY": ["N", "Y"],
    "NAME_INCOME_TYPE": ["Unemployed", "Student", "Pensioner", "Working", "Commercial associate",
                         "State servant", "Businessman", "Maternity leave"],
    "NAME_EDUCATION_TYPE": ["Lower secondary", "Secondary / secondary special",
                            "Incomplete higher", "Higher education", "Academic degree"],
    "NAME_FAMILY_STATUS": ["Widow", "Separated", "Single / not married", "Married",
                           "Civil marriage", "Unknown"],
}


def fit_one_hot(train: DataFrame, columns: list[str], drop_first: bool = True
                ) -> dict[str, list[str]]:
    """Levels per column in binary order, first dropped."""
    levels = fit_levels(train, columns)
    return {c: (v[1:] if drop_first else v) for c, v in levels.items()}


def one_hot_columns(levels: dict[str, list[str]]) -> list[Column]:
    """Named 0/1 indicators; NULL or an unseen level gives 0 everywhere."""
    out = []
    for col, values in levels.items():
        for level in values:
            out.append(F.when(q(col) == F.lit(level), F.lit(1)).otherwise(F.lit(0))
                       .alias(f"{col}_{level}"))
    return out


def ordinal_column(col: str, levels: list[str]) -> Column:
    """Zero-based position in ``levels``; NULL stays NULL; anything else fails the job."""
    arr = F.array(*[F.lit(v) for v in levels])
    pos = F.array_position(arr, q(col))
    return (F.when(q(col).isNull(), F.lit(None).cast("int"))
            .when(pos > 0, (pos - 1).cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"ordinal_encoding: unknown level in {col}: "),
                                              q(col)))).cast("int")).alias(col)


def fit_standardizer(train: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std per column over non-null values; std 0 becomes 1."""
    aggs = []
    for c in columns:
        aggs += [F.avg(q(c)).alias(f"m_{c}"), F.stddev_pop(q(c)).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    out = {}
    for c in columns:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        out[c] = (m, 1.0 if s is None or s == 0 else s)
    return out


def standardize_columns(stats: dict[str, tuple[float, float]]) -> list[Column]:
    return [((q(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in stats.items()]
