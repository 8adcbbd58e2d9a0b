"""Statistics behind the exploration charts, computed on the full data.

- Pairwise-complete Pearson correlation from per-partition moment matrices.
- Contingency tables and bias-corrected Cramér's V for every column pair.
- Equal-width bins with edges compared exactly as ``min + i·w``.
- Gaussian kernel densities on a fixed grid.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.tables import q

# --- correlation -------------------------------------------------------------------------

_MOMENT_SCHEMA = ("col_a string, col_b string, n long, sx double, sy double, sxx double, "
                  "syy double, sxy double, minx double, maxx double, miny double, maxy double")


def _partition_moments(columns: list[str], shift: np.ndarray, block: int = 512):
    p = len(columns)

    def run(batches):
        n = np.zeros((p, p))
        sx = np.zeros((p, p))
        sxx = np.zeros((p, p))
        sxy = np.zeros((p, p))
        mn = np.full((p, p), np.inf)
        mx = np.full((p, p), -np.inf)
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seen = True
            x = pdf[columns].to_numpy(dtype=float) - shift
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype(float)
            n += mf.T @ mf
            sx += x0.T @ mf
            sxx += (x0 * x0).T @ mf
            sxy += x0.T @ x0
            for start in range(0, len(x), block):
                xb, mb = x[start:start + block], m[start:start + block]
                # value of column a where both a and b are present, per row block
                both = mb[:, :, None] & mb[:, None, :]
                xa = np.broadcast_to(np.where(mb, xb, np.nan)[:, :, None], both.shape)
                lo = np.where(both, xa, np.inf).min(axis=0)
                hi = np.where(both, xa, -np.inf).max(axis=0)
                mn = np.minimum(mn, lo)
                mx = np.maximum(mx, hi)
        if not seen:
            return
        a_idx, b_idx = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        a_idx, b_idx = a_idx.ravel(), b_idx.ravel()
        keep = n[a_idx, b_idx] > 0
        a_idx, b_idx = a_idx[keep], b_idx[keep]
        yield pd.DataFrame({
            "col_a": np.array(columns, dtype=object)[a_idx],
            "col_b": np.array(columns, dtype=object)[b_idx],
            "n": n[a_idx, b_idx].astype(np.int64),
            "sx": sx[a_idx, b_idx], "sy": sx[b_idx, a_idx],
            "sxx": sxx[a_idx, b_idx], "syy": sxx[b_idx, a_idx],
            "sxy": sxy[a_idx, b_idx],
            "minx": mn[a_idx, b_idx], "maxx": mx[a_idx, b_idx],
            "miny": mn[b_idx, a_idx], "maxy": mx[b_idx, a_idx],
        })

    return run


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(col_a, col_b, r, n_pairs) over pairwise-complete rows, both orders and the diagonal.

    Each partition reduces its rows to p x p moment matrices with NumPy (rows
    are shifted by the column means first, for accuracy); Spark sums them per
    pair. A pair whose values are constant on its shared rows gets NULL.
    """
    spark = df.sparkSession
    vals = df.select(*[q(c).cast("double").alias(c) for c in columns])
    means = vals.agg(*[F.avg(q(c)).alias(c) for c in columns]).first()
    shift = np.array([0.0 if means[c] is None else means[c] for c in columns])
    moments = vals.mapInPandas(_partition_moments(columns, shift), _MOMENT_SCHEMA)
    agg = moments.groupBy("col_a", "col_b").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in ("sx", "sy", "sxx", "syy", "sxy")],
        F.min("minx").alias("minx"), F.max("maxx").alias("maxx"),
        F.min("miny").alias("miny"), F.max("maxy").alias("maxy"))
    cov = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")
    constant = (F.col("minx") == F.col("maxx")) | (F.col("miny") == F.col("maxy"))
    r = F.when((F.col("n") < 2) | constant | (vx <= 0) | (vy <= 0), F.lit(None).cast("double")
               ).otherwise(F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0)))
    names = spark.createDataFrame([(a, b) for a in columns for b in columns],
                                  "col_a string, col_b string")
    return names.join(agg.select("col_a", "col_b", r.alias("r"), "n"), ["col_a", "col_b"], "left"
                      ).select("col_a", "col_b", "r",
                               F.coalesce("n", F.lit(0)).cast("long").alias("n_pairs"))


# --- contingency and Cramér's V ------------------------------------------------------------

def pair_counts(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(col_a, col_b, level_a, level_b, n) for each pair, rows with both values non-null.

    Each row emits one entry per pair; partial aggregation on the map side
    reduces them to distinct level combinations before the shuffle.
    """
    entries = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 q(a).cast("string").alias("level_a"),
                                 q(b).cast("string").alias("level_b")) for a, b in pairs])
    exploded = df.select(F.explode(entries).alias("e")).select("e.*")
    return (exploded.where(F.col("level_a").isNotNull() & F.col("level_b").isNotNull())
            .groupBy("col_a", "col_b", "level_a", "level_b").agg(F.count(F.lit(1)).alias("n")))


def cramers_v(counts: DataFrame) -> DataFrame:
    """χ² (Yates-corrected for 2x2) and bias-corrected Cramér's V per (col_a, col_b).

    Empty cells count: the full r x k grid is built by joining the row and
    column margins on the pair (an equi-join whose size is the grid's).
    """
    pair = ["col_a", "col_b"]
    rows = counts.groupBy(*pair, "level_a").agg(F.sum("n").alias("ra"))
    cols = counts.groupBy(*pair, "level_b").agg(F.sum("n").alias("cb"))
    sizes = counts.groupBy(*pair).agg(F.sum("n").alias("total"),
                                      F.count_distinct("level_a").alias("r"),
                                      F.count_distinct("level_b").alias("k"))
    grid = rows.join(cols, pair).join(counts, [*pair, "level_a", "level_b"], "left").join(sizes, pair)
    e = F.col("ra") * F.col("cb") / F.col("total")
    o = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    diff = F.abs(o - e)
    yates = F.when((F.col("r") == 2) & (F.col("k") == 2), F.least(F.lit(0.5), diff)).otherwise(0.0)
    cells = grid.withColumn("_c", F.pow(diff - yates, 2) / e)
    chi = cells.groupBy(*pair, "total", "r", "k").agg(F.sum("_c").alias("chi2"))
    n, r, k = F.col("total").cast("double"), F.col("r").cast("double"), F.col("k").cast("double")
    phi2 = F.greatest(F.lit(0.0), F.col("chi2") / n - F.try_divide((k - 1) * (r - 1), n - 1))
    rc = r - F.try_divide(F.pow(r - 1, 2), n - 1)
    kc = k - F.try_divide(F.pow(k - 1, 2), n - 1)
    den = F.least(kc - 1, rc - 1)
    v = F.when((F.col("r") < 2) | (F.col("k") < 2) | (n < 2) | F.coalesce(den <= 0, F.lit(True)),
               F.lit(None)
               ).otherwise(F.round(F.sqrt(phi2 / den), 4))
    return chi.select(*pair, "chi2", v.cast("double").alias("cramers_v"))


# --- binning helpers -------------------------------------------------------------------------

def equal_width_edges(lo: F.Column, hi: F.Column, bins: int) -> tuple[F.Column, F.Column, F.Column]:
    """(start, width, degenerate) of equal-width bins over [lo, hi]; lo = hi widens by 0.5."""
    same = lo == hi
    start = F.when(same, lo - 0.5).otherwise(lo)
    width = F.when(same, F.lit(1.0) / bins).otherwise((hi - lo) / bins)
    return start, width, same


def equal_width_bin(x: F.Column, start: F.Column, width: F.Column, bins: int) -> F.Column:
    """Bin of x: the number of inner edges start + i·w (i = 1..bins−1) that are <= x."""
    return reduce(lambda a, b: a + b, [F.when(x >= start + F.lit(i) * width, 1).otherwise(0)
                                       for i in range(1, bins)]).cast("int")


def kde_grid(values: DataFrame, group_cols: list[str], value_col: str, points: int = 50
             ) -> DataFrame:
    """Gaussian density per group on an even grid over the overall [min, max].

    Bandwidth s·n^(−1/5) per group (n >= 2, s > 0). Each value contributes to
    every grid point, so the work is rows x points, all in one aggregation.
    """
    stats = values.groupBy(*group_cols).agg(
        F.count(q(value_col)).alias("_n"), F.stddev_samp(q(value_col)).alias("_s"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    rng = values.agg(F.min(q(value_col)).alias("lo"), F.max(q(value_col)).alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    if lo is None:
        lo = hi = 0.0
    grid = F.array(*[F.struct(F.lit(i).alias("grid_index"),
                              F.lit(lo + i * (hi - lo) / (points - 1)).alias("x"))
                     for i in range(points)])
    # group statistics are bounded by the number of groups, so broadcast them
    joined = values.join(F.broadcast(stats), group_cols).select(
        "*", F.explode(grid).alias("_g")).select("*", "_g.grid_index", "_g.x")
    z = (F.col("x") - q(value_col)) / F.col("_h")
    dens = joined.groupBy(*group_cols, "grid_index", "x", "_n", "_h").agg(
        F.sum(F.exp(-0.5 * z * z)).alias("_k"))
    return dens.select(*group_cols, F.col("grid_index").cast("int"), "x",
                       (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(np.sqrt(2 * np.pi))))
                       .alias("density"))
