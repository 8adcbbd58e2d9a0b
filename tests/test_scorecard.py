"""Stored bins, the stability index and scorecard points."""

import math

import numpy as np
import pytest

from riskframe.plans.scorecard import (MISSING, UNKNOWN, Bins, population_stability_index, scorecard_points,
                                       stability_index)
from riskframe.plans.selection import feature_bins


def test_values_find_their_bins_again():
    ranges = Bins(np.array([1.0, 5.0]), np.zeros(0), np.zeros(0, int), {})
    assert list(ranges.find(np.array([-9, 1, 1.1, 5, 99, np.nan]))) == [0, 0, 1, 1, 2, MISSING]
    single = Bins(None, np.array([0.0, 1.0]), np.array([0, 1]), {})
    assert list(single.find(np.array([1, 0, 0.5, 7, np.nan]))) == [1, 0, UNKNOWN, UNKNOWN, MISSING]


def test_index_by_hand(spark):
    counts = "VAR_NAME string, BIN int, n_train long, n_test long"
    found = stability_index(spark.createDataFrame(
        [("a", 0, 50, 20), ("a", 1, 50, 80), ("same", 0, 10, 10), ("new", 0, 10, 5), ("new", -2, 0, 5)], counts))
    psi = {r["VAR_NAME"]: r["psi"] for r in found.collect()}
    assert psi == pytest.approx({
        "a": -0.3 * math.log(0.4) + 0.3 * math.log(1.6), "same": 0,
        "new": -0.5 * math.log(0.5) + 0.4999 * math.log(0.5 / 0.0001)})
    alone = stability_index(spark.createDataFrame([("a", 0, 5, 0)], counts)).first()
    assert alone["test_share"] is None and alone["psi"] is None


def test_training_counts_equal_the_stored_bins(spark, sf001):
    found = population_stability_index(spark, sf001).toPandas()
    assert (found["psi"] >= 0).all() and not found.duplicated(["VAR_NAME", "BIN"]).any()
    assert found.groupby("VAR_NAME")[["n_train", "n_test"]].sum().nunique().tolist() == [1, 1]
    stored = feature_bins(spark, sf001)[2].select("VAR_NAME", "BIN", "COUNT").toPandas()
    both = found[found["n_train"] > 0].merge(stored, "outer", on=["VAR_NAME", "BIN"])
    assert (both["n_train"] == both["COUNT"]).all()


def test_points_follow_the_odds(spark, sf001):
    found = scorecard_points(spark, sf001).toPandas()
    odds = (1 - found["probability"]) / found["probability"]
    assert found["points"].to_numpy() == pytest.approx((600 + 20 * np.log2(odds / 50)).to_numpy())
    assert not found["SK_ID_CURR"].duplicated().any()
    # The intercept is not penalised, so mean probability and default rate agree.
    label = spark.read.parquet(f"{sf001}/application_train.parquet").selectExpr("avg(TARGET)").first()[0]
    assert found.loc[found["is_train"], "probability"].mean() == pytest.approx(label, abs=1e-4)
