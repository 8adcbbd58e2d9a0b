"""Choosing rows by key, and small expressions, on tables built here."""

import pytest
from pyspark.sql import functions as F

from riskframe.functions import exprs as X


def test_expressions(spark):
    days, years = X.age_at(F.to_date(F.lit("2000-12-31")), "2026-01-01")
    assert tuple(spark.range(1).select(days, years).first()) == (9132, 26)
    values = spark.createDataFrame([(1.5,), (float("inf"),), (float("-inf"),), (None,)], "v double")
    assert [r[0] for r in values.select(X.replace_inf(F.col("v"))).collect()] == [1.5, 0.0, 0.0, None]
