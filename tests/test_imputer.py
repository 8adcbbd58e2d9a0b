"""Imputation by regression on the other columns."""

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.ml.imputer import RidgeImputer, RidgeImputerModel

COLUMNS = ["a", "b", "c", "whole"]


@pytest.fixture(scope="module")
def table():
    """Made-up rows: b follows from a, c from whole, with a fifth of a, b and c missing."""
    rng = np.random.default_rng(5)
    a, whole = rng.normal(1000, 200, 3000), rng.normal(size=3000)
    truth = pd.DataFrame({"a": a, "b": 3 - 0.01 * a + rng.normal(0, 0.1, 3000), "c": 1e6 * whole + rng.normal(0, 1e4, 3000),
                          "whole": whole})
    holed = truth.copy()
    for c in "abc":
        holed.loc[rng.random(3000) < 0.2, c] = np.nan
    return truth, holed.assign(id=range(3000), note="x")


def test_gaps_follow_the_other_columns_and_values_stay(spark, table):
    truth, holed = table
    rows = spark.createDataFrame(holed).repartition(5)
    model = RidgeImputer(COLUMNS).fit(rows.where("id < 2500"))
    path = tempfile.mkdtemp(prefix="riskframe-imputer-") + "/model"
    model.save(path)
    model = RidgeImputerModel.load(path)
    filled = model.transform(rows)
    assert filled.columns == rows.columns
    found = filled.orderBy("id").toPandas()
    for c in COLUMNS:
        seen = holed[c].notna()
        assert (found[c][seen] == holed[c][seen]).all()
    only_b = holed["b"].isna() & holed["a"].notna()
    assert np.corrcoef(found["b"][only_b], truth["b"][only_b])[0, 1] > 0.99
    assert np.corrcoef(found["c"][holed["c"].isna()], truth["c"][holed["c"].isna()])[0, 1] > 0.99
    # One row alone gives the same values, also where a column had no gap while fitting.
    alone = model.transform(rows.where("id = 2700")).first()
    assert [alone[c] for c in COLUMNS] == pytest.approx(list(found.loc[2700, COLUMNS]))
    later = model.transform(rows.where("c is not null and id < 50").withColumn("whole", F.lit(None).cast("double")))
    assert all(abs(r["whole"] - r["c"] / 1e6) < 0.1 for r in later.collect())


def test_columns_are_regressed_on_their_own_block_only(spark, table):
    rows = spark.createDataFrame(table[1])
    with pytest.raises(ValueError):
        RidgeImputer(COLUMNS, [["a", "b"], ["b", "c"]])
    filled = RidgeImputer(COLUMNS, [["a", "c"], ["b", "whole"]]).fit(rows).transform(rows.where("b is null")).toPandas()
    assert abs(np.corrcoef(filled["b"], table[0]["b"][filled["id"]])[0, 1]) < 0.2
