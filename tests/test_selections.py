"""Selected applicants and columns: the exact sample, shared columns, and the most informative features."""

import numpy as np
import pandas as pd

from riskframe.plans import applicants, profiling, selection
from riskframe.plans.history import applicant_features
from riskframe.sources.tables import KEY, LABEL, load

#: Yes/no columns become one number each and keep their names.
FLAGS = ("FLAG_OWN_CAR", "FLAG_OWN_REALTY", "EMERGENCYSTATE_MODE")


def test_exact_sample_holds_real_applicants(spark, sf01, sf001):
    sample = applicants.exact_applicant_sample(spark, sf01).collect()
    labels = {r[KEY]: r[LABEL] for r in load(spark, sf01, "application_train").select(KEY, LABEL).collect()}
    assert len({r[KEY] for r in sample}) == 1000
    assert all(labels[r[KEY]] == r[LABEL] for r in sample)
    few = load(spark, sf001, "application_train").count()
    assert applicants.exact_applicant_sample(spark, sf001).count() == min(1000, few)


def test_columns_of_both_tables_are_kept(spark, sf001):
    columns = []
    for name in ("application_train", "application_test"):
        table = pd.read_parquet(f"{sf001}/{name}.parquet")
        texts = [c for c in table if table[c].dtype.kind not in "ifu" and c not in FLAGS]
        coded = {f"{c}_{level}" for c in texts for level in sorted(table[c].dropna().unique())[1:]}
        columns.append(coded | set(table) - set(texts))
    train, test = columns
    expected = {(c, c in train, c in test, c in train & test or c == LABEL) for c in train | test}
    assert {tuple(r) for r in profiling.train_test_column_alignment(spark, sf001).collect()} == expected


def test_most_informative_features(spark, sf001):
    ranked = selection.top_k_mi_features(spark, sf001, k=200).toPandas().sort_values("rank")
    assert list(ranked["rank"]) == list(range(1, 201)) and ranked.mi.is_monotonic_decreasing
    features, names = applicant_features(spark, sf001)
    assert all(names[p] == n for p, n in zip(ranked.position, ranked.VAR_NAME))
    rows = features.toDF(KEY, "is_train", LABEL, *map(str, range(len(names)))).where("is_train").toPandas()
    checked = 0
    for position, score in zip(ranked.position, ranked.mi):
        values = rows[str(position)].astype(float)
        if set(values.unique()) == {0, 1}:
            joint = pd.crosstab(values, rows[LABEL], normalize=True).to_numpy()
            apart = np.outer(joint.sum(1), joint.sum(0))
            some = joint > 0
            assert abs(score - (joint[some] * np.log(joint[some] / apart[some])).sum()) < 1e-9
            checked += 1
    assert checked > 5
