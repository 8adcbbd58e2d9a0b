"""Approximate quantiles and medians stay within the promised rank error."""

import os

import numpy as np
import pandas as pd

from riskframe.plans.applicants import approximate_median_imputation
from riskframe.plans.history import approximate_history_quartiles
from tests.conftest import data_root


def _within(values: np.ndarray, v: float, p: float, tol: float = 0.01) -> bool:
    n = len(values)
    return np.sum(values < v) <= (p + tol) * n and np.sum(values <= v) >= (p - tol) * n


def test_history_quartiles_rank_error(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = approximate_history_quartiles(spark, folder).toPandas()
    inst = pd.read_parquet(os.path.join(folder, "installments_payments.parquet"))
    for _, r in got[got.table_name == "installments_payments"].iterrows():
        vals = inst[r.column_name].astype(float).dropna().to_numpy()
        assert r.n == len(vals)
        for p, v in ((0.25, r["q25"]), (0.5, r["median"]), (0.75, r["q75"])):
            assert _within(vals, v, p)


def test_approximate_medians_rank_error(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = approximate_median_imputation(spark, folder).toPandas().set_index("column_name")
    train = pd.read_parquet(os.path.join(folder, "application_train.parquet"))
    for c, r in got.iterrows():
        assert _within(train[c].astype(float).dropna().to_numpy(), r.fill_value, 0.5)
