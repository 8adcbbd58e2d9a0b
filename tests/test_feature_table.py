"""The wide feature table agrees with the per-table rollups it is built from."""

import os

import numpy as np

from riskframe.plans import history as H
from tests.conftest import data_root


def test_feature_table_matches_rollups(spark):
    folder = os.path.join(data_root(), "odd")
    feats = H.applicant_feature_table(spark, folder).toPandas()
    n_apps = feats.SK_ID_CURR.nunique()
    assert len(feats) == n_apps * feats.feature.nunique()
    means = feats.merge(H.history_numeric_means(spark, folder).toPandas(), on=["SK_ID_CURR", "feature"])
    assert len(means) > 0 and np.allclose(means.value, means["mean"].fillna(0.0))
    shares = feats.merge(H.history_category_shares(spark, folder).toPandas(),
                         on=["SK_ID_CURR", "feature"])
    assert len(shares) > 0 and np.allclose(shares.value, shares.share)
    bureau = H.bureau_credit_summary(spark, folder).toPandas().set_index("SK_ID_CURR")
    ratio = feats[feats.feature == "DEBT_CREDIT_RATIO"].set_index("SK_ID_CURR").value
    assert np.allclose(ratio.sort_index(), bureau.DEBT_CREDIT_RATIO.sort_index())
    emp = feats[feats.feature == "DAYS_EMPLOYED"].value
    assert not (emp == 365243).any()
