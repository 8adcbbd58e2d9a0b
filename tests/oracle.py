"""Compare a Spark result with an independent DuckDB query over the same files."""

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, datetime.date):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-7, check_names: bool = True):
    got = spark_df.toPandas()
    if check_names:
        assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    assert len(got) == len(expected), f"rows {len(got)} != {len(expected)}"
    g = sorted(_rows(got, cols), key=_key)
    e = sorted(_rows(expected.set_axis(cols, axis=1), cols), key=_key)
    for rg, re_ in zip(g, e):
        assert all(_close(a, b, rel) for a, b in zip(rg, re_)), (rg, re_)
