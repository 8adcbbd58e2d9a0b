"""Wide-to-long reshaping used by every per-column report.

A report over hundreds of columns is one scan: the columns are unpivoted into
``(column_name, value)`` rows and aggregated with a single ``groupBy``, instead
of one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.sources.tables import q


def melt(df: DataFrame, ids: list[str], columns: list[str], value_type: str = "double",
         name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (ids..., name_col, value_col), values cast to one type."""
    if not columns:
        raise ValueError("melt needs at least one column")
    cast = df.select(*[q(i) for i in ids],
                     *[q(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot([q(i) for i in ids], [q(c) for c in columns], name_col, value_col)


def name_at(names: list[str], position: str, prefix: str = "f") -> Column:
    """The name behind a positional column name such as f12."""
    index = F.substring(F.col(position), len(prefix) + 1, 10).cast("int")
    return F.array(*[F.lit(n) for n in names])[index]
