"""CSV exports: encodings, an index column, reordered columns and broken lines."""

import pytest
from riskframe.sources.tables import load, read_csv


def test_missing_columns_are_named(spark, tmp_path):
    export = tmp_path / "balance.csv"
    export.write_text("SK_ID_BUREAU,STATUS\n1,C\n")
    with pytest.raises(ValueError, match="MONTHS_BALANCE"):
        read_csv(spark, str(export), "bureau_balance")
