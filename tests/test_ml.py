"""Property checks of the fitted operators, on small tables built here."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.ml.scorer import LinearScoreModel, standin_scorer


def test_scorer_round_trip(spark):
    df = spark.createDataFrame([(1, 0.1), (2, 0.9), (3, None)], "SK_ID_CURR long, EXT_SOURCE_2 double")
    path = os.path.join(tempfile.mkdtemp(prefix="riskframe-model-"), "m")
    standin_scorer().save(path)
    before = standin_scorer().transform(df).select("prediction").collect()
    after = LinearScoreModel.load(path).transform(df).select("prediction").collect()
    assert before == after
    assert [r["prediction"] for r in before] == [1, 0, None]
    assert df.where(F.col("EXT_SOURCE_2").isNull()).count() == 1
