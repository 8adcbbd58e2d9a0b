"""Refusal cut-offs against SQL and a case worked out by hand."""

import pytest

from riskframe.plans import cutoffs
from tests.oracle import assert_same, duckdb_frame


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_matches_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(cutoffs.refusal_cutoff_search(spark, folder),
                duckdb_frame(folder, cutoffs.REFUSAL_CUTOFF_SEARCH_SQL), rel=1e-6)


def test_by_hand(spark):
    rows = spark.createDataFrame([(0, 0.1), (0, 0.2), (1, 0.2), (1, 0.9)], "TARGET int, probability double")
    found = cutoffs.cutoff_scores(rows).where("preset = 'training'").orderBy("cutoff").collect()
    assert [tuple(r)[1:] for r in found] == [
        (0.0, 4, 1.0, None, 0.75, False), (0.1, 3, 0.75, 0.0, 0.875, True),
        (0.2, 1, 0.25, pytest.approx(1 / 3), 0.75, False), (0.9, 0, 0.0, 0.5, 0.5, False)]
    assert cutoffs.cutoff_scores(rows.limit(0)).isEmpty()
