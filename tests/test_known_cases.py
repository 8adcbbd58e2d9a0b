"""Hand-computed cases: small tables built here, answers worked out from the formulas."""

import math

import pytest
from pyspark.sql import functions as F

from riskframe.functions import exprs as X
from riskframe.operators import stats as S
from riskframe.operators.encode import fit_one_hot, fit_standardizer, one_hot_columns
from riskframe.operators.encode import standardize_columns
from riskframe.operators.history import attach, bureau_extra_aggs, rollup
from riskframe.operators.profile import column_modes
from riskframe.operators.ranks import exact_quantiles
from riskframe.plans.statistics import business_scores, metrics_from_counts


def test_bureau_rollup_case(spark):
    rows = [(1, 10, "Active", "card", 100.0, 50.0, 5.0), (1, 11, "Closed", "loan", 300.0, None, 0.0),
            (1, 12, None, "loan", None, 50.0, None), (2, 20, "Closed", "loan", 0.0, 20.0, 0.0),
            (3, 30, "Active", "card", 0.0, 0.0, 0.0)]
    bureau = spark.createDataFrame(rows, "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, "
                                         "CREDIT_TYPE string, AMT_CREDIT_SUM double, "
                                         "AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_OVERDUE double")
    summary = rollup(bureau, "BUREAU_", levels={"CREDIT_ACTIVE": ["Active", "Closed"]},
                     extra=[F.avg("AMT_CREDIT_SUM").alias("mean_credit"), *bureau_extra_aggs()],
                     means=False)
    apps = spark.createDataFrame([(1,), (2,), (3,), (4,)], "SK_ID_CURR long")
    got = {r["SK_ID_CURR"]: r for r in attach(apps, summary).collect()}
    assert got[1]["BUREAU_LOAN_COUNT"] == 3 and got[1]["BUREAU_LOAN_TYPES"] == 2
    assert got[1]["mean_credit"] == 200 and got[1]["BUREAU_CREDIT_ACTIVE_Active"] == pytest.approx(1 / 3)
    assert got[1]["DEBT_CREDIT_RATIO"] == pytest.approx(0.25)
    assert got[1]["OVERDUE_DEBT_RATIO"] == pytest.approx(0.05)
    assert got[2]["BUREAU_CREDIT_ACTIVE_Closed"] == 1 and got[2]["DEBT_CREDIT_RATIO"] == 0
    assert got[3]["OVERDUE_DEBT_RATIO"] == 0
    assert all(got[4][c] == 0 for c in ("BUREAU_LOAN_COUNT", "mean_credit", "DEBT_CREDIT_RATIO"))


def test_cramers_v_with_yates(spark):
    rows = ([("a", "x")] * 20 + [("a", "y")] * 10 + [("b", "x")] * 10 + [("b", "y")] * 20)
    df = spark.createDataFrame(rows, "p string, q string")
    r = S.cramers_v(S.pair_counts(df, [("p", "q")])).first()
    assert r["chi2"] == pytest.approx(5.4)
    assert r["cramers_v"] == pytest.approx(0.2726)


def test_metrics_and_payoffs(spark):
    cells = [(0, 0)] * 5 + [(0, 1)] * 2 + [(1, 0)] + [(1, 1)] * 2
    df = spark.createDataFrame(cells, "TARGET int, prediction int")
    m = metrics_from_counts(df).first()
    assert (m["accuracy"], m["precision"]) == pytest.approx((0.7, 0.5))
    assert (m["recall"], m["f1"]) == pytest.approx((2 / 3, 4 / 7))
    scores = {r["preset"]: r["score"] for r in business_scores(df).collect()}
    assert scores == pytest.approx({"training": 0.8, "serving": 0.475})


def test_median_mode_onehot_scaling(spark):
    med = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    q = exact_quantiles(med.withColumn("g", F.lit(0)), ["g"], "v", {"m": 0.5}).first()
    assert q["m"] == 2.5
    modes = column_modes(spark.createDataFrame([(2,), (2,), (1,), (1,), (3,), (None,)], "v long"),
                         ["v"])
    assert modes["v"] == 1
    cat = spark.createDataFrame([("b",), (None,), ("a",), ("C",)], "c string")
    levels = fit_one_hot(cat, ["c"])
    assert levels == {"c": ["a", "b"]}
    vals = cat.select(*one_hot_columns(levels)).collect()
    assert [tuple(r) for r in vals] == [(0, 1), (0, 0), (1, 0), (0, 0)]
    sc = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    out = [r["v"] for r in sc.select(*standardize_columns(fit_standardizer(sc, ["v"]))).collect()]
    assert out == pytest.approx([-0.848528, -0.565685, -0.282843, 1.697056], abs=1e-6)


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 4.0), (3.0, None), (4.0, 5.0)], "a double, b double")
    r = {(x["col_a"], x["col_b"]): x for x in S.pearson_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")]["r"] == pytest.approx(0.891042, abs=1e-6)
    assert r[("a", "b")]["n_pairs"] == 3
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    rc = {(x["col_a"], x["col_b"]): x for x in S.pearson_matrix(const, ["a", "b"]).collect()}
    assert rc[("a", "b")]["r"] is None


def test_reason_code_skips_nulls(spark):
    df = spark.createDataFrame([(1, None, 0.0, 0.0)], "FLAG_DOCUMENT_3 int, EXT_SOURCE_1 double, "
                                                      "EXT_SOURCE_2 double, EXT_SOURCE_3 double")
    assert df.select(X.reason_code().alias("r")).first()["r"] == "EXT_SOURCE_2"


def test_request_paths(spark):
    # made-up request paths for the test, including malformed ones
    paths = ["/predict/123", "/predict/", "/predict/-1", "/predict/1.5", "/predict/12 ",
             "/Predict/12", "/predict/١٢", "/predict/12/", "/predict/12\n", "/predict/0042"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [(r["path_valid"], r["requested_id"]) for r in df.select(
        X.valid_request_path().alias("path_valid"), X.request_id_value().alias("requested_id")
    ).collect()]
    assert got[0] == (True, 123) and got[-1] == (True, 42)
    assert all(not v for v, _ in got[1:-1])
    assert not math.isnan(1.0)
