"""Exploration statistics and classification metrics over the training applicants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.ml.scorer import standin_scorer
from riskframe.operators import stats as S
from riskframe.operators.ranks import exact_quantiles
from riskframe.sources.tables import KEY, LABEL, is_numeric, is_string, load, q, schema_of

# The sixteen categorical application columns of the association matrix.
CATEGORICAL_COLUMNS = [
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_TYPE_SUITE",
    "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
    "WEEKDAY_APPR_PROCESS_START", "OCCUPATION_TYPE", "ORGANIZATION_TYPE", "FONDKAPREMONT_MODE",
    "HOUSETYPE_MODE", "WALLSMATERIAL_MODE", "EMERGENCYSTATE_MODE",
]

_TRAIN_STRINGS = [f.name for f in schema_of("application_train").fields if is_string(f.dataType)]


def _nn(c: str) -> str:
    """DuckDB expression of a column with NaN as NULL."""
    return f'(CASE WHEN isnan("{c}"::DOUBLE) THEN NULL ELSE "{c}" END)'


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way level counts for every pair of training string columns (col_a < col_b)."""
    train = load(spark, data_dir, "application_train")
    cols = sorted(c for c in train.columns if is_string(train.schema[c].dataType))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    return S.pair_counts(train, pairs).select(
        "col_a", "col_b", "level_a", "level_b", F.col("n").cast("long"))


CONTINGENCY_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {a} AS level_a, {b} AS level_b, "
    f"count(*)::BIGINT AS n FROM application_train WHERE {a} IS NOT NULL AND {b} IS NOT NULL "
    f"GROUP BY {a}, {b}"
    for i, a in enumerate(sorted(_TRAIN_STRINGS)) for b in sorted(_TRAIN_STRINGS)[i + 1:])


def cramers_v_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """χ² and bias-corrected Cramér's V for every ordered pair of the 16 categorical columns."""
    train = load(spark, data_dir, "application_train")
    cols = CATEGORICAL_COLUMNS
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    half = S.cramers_v(S.pair_counts(train, pairs))
    mirror = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "chi2", "cramers_v")
    found = half.unionByName(mirror)
    names = spark.createDataFrame([(a, b) for a in cols for b in cols], "col_a string, col_b string")
    return names.join(found, ["col_a", "col_b"], "left").select("col_a", "col_b", "chi2",
                                                                "cramers_v")


def _cramers_sql() -> str:
    parts = []
    for a in CATEGORICAL_COLUMNS:
        for b in CATEGORICAL_COLUMNS:
            parts.append(f"""
SELECT '{a}' AS col_a, '{b}' AS col_b, {a}::VARCHAR AS la, {b}::VARCHAR AS lb FROM application_train
WHERE {a} IS NOT NULL AND {b} IS NOT NULL""")
    obs = "\nUNION ALL\n".join(parts)
    return f"""
WITH o AS (SELECT col_a, col_b, la, lb, count(*) AS n FROM ({obs}) GROUP BY ALL),
ra AS (SELECT col_a, col_b, la, sum(n) AS ra FROM o GROUP BY ALL),
cb AS (SELECT col_a, col_b, lb, sum(n) AS cb FROM o GROUP BY ALL),
sz AS (SELECT col_a, col_b, sum(n) AS total, count(DISTINCT la) AS r, count(DISTINCT lb) AS k
       FROM o GROUP BY ALL),
g AS (SELECT ra.col_a, ra.col_b, ra.ra, cb.cb, coalesce(o.n, 0)::DOUBLE AS obs, sz.total, sz.r,
             sz.k, ra.ra * cb.cb / sz.total AS e
      FROM ra JOIN cb USING (col_a, col_b) JOIN sz USING (col_a, col_b)
      LEFT JOIN o ON o.col_a = ra.col_a AND o.col_b = ra.col_b AND o.la = ra.la AND o.lb = cb.lb),
c AS (SELECT col_a, col_b, total::DOUBLE AS n, r::DOUBLE AS r, k::DOUBLE AS k,
             sum(pow(abs(obs - e) - CASE WHEN r = 2 AND k = 2 THEN least(0.5, abs(obs - e))
                 ELSE 0 END, 2) / e) AS chi2
      FROM g GROUP BY col_a, col_b, total, r, k),
v AS (SELECT *, greatest(0, chi2 / n - (k - 1) * (r - 1) / (n - 1)) AS phi2,
             least(k - pow(k - 1, 2) / (n - 1) - 1, r - pow(r - 1, 2) / (n - 1) - 1) AS den
      FROM c)
SELECT col_a, col_b, chi2,
  CASE WHEN r < 2 OR k < 2 OR n < 2 OR den <= 0 THEN NULL ELSE round(sqrt(phi2 / den), 4) END
    AS cramers_v
FROM v
"""


CRAMERS_V_MATRIX_SQL = _cramers_sql()


def pearson_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r between every pair of numeric training columns, TARGET included."""
    train = load(spark, data_dir, "application_train")
    cols = [c for c in train.columns if is_numeric(train.schema[c].dataType) and c != KEY]
    return S.pearson_matrix(train, cols)


def _pearson_sql() -> str:
    cols = [f.name for f in schema_of("application_train").fields
            if is_numeric(f.dataType) and f.name != KEY]
    long = "\nUNION ALL\n".join(f"SELECT SK_ID_CURR AS rid, '{c}' AS col, {_nn(c)}::DOUBLE AS v "
                                f"FROM application_train" for c in cols)
    names = ", ".join(f"('{c}')" for c in cols)
    return f"""
WITH l AS ({long}),
p AS (SELECT x.col AS col_a, y.col AS col_b, x.v AS a, y.v AS b FROM l x JOIN l y USING (rid)
      WHERE x.v IS NOT NULL AND y.v IS NOT NULL),
s AS (SELECT col_a, col_b, count(*) AS n, corr(a, b) AS r, min(a) = max(a) OR min(b) = max(b) AS k
      FROM p GROUP BY ALL),
names AS (SELECT a.c AS col_a, b.c AS col_b FROM (VALUES {names}) a(c), (VALUES {names}) b(c))
SELECT names.col_a, names.col_b,
  CASE WHEN s.n < 2 OR s.k OR isnan(s.r) THEN NULL ELSE s.r END AS r,
  coalesce(s.n, 0)::BIGINT AS n_pairs
FROM names LEFT JOIN s USING (col_a, col_b)
"""


PEARSON_CORRELATION_MATRIX_SQL = _pearson_sql()

HISTOGRAM_COLUMNS = ["AMT_ANNUITY", "AMT_GOODS_PRICE", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def equal_width_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bin counts per column, empty bins included; last bin closed on the right."""
    train = load(spark, data_dir, "application_train")
    parts = []
    for c in HISTOGRAM_COLUMNS:
        vals = train.select(q(c).cast("double").alias("x")).where(F.col("x").isNotNull())
        rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
        if rng["lo"] is None:
            continue
        lo, hi = rng["lo"], rng["hi"]
        start, width = (lo - 0.5, 1.0 / bins) if lo == hi else (lo, (hi - lo) / bins)
        counts = vals.select(S.equal_width_bin(F.col("x"), F.lit(start), F.lit(width), bins)
                             .alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
        grid = spark.createDataFrame([(i,) for i in range(bins)], "bin int")
        parts.append(grid.join(counts, "bin", "left").select(
            F.lit(c).alias("column_name"), F.col("bin").cast("int"),
            (F.lit(start) + F.col("bin") * F.lit(width)).alias("lower"),
            (F.lit(start) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    return reduce(DataFrame.unionByName, parts)


def _bin_sql(x: str, bins: int) -> str:
    return " + ".join(f"(CASE WHEN {x} >= st + {i} * w THEN 1 ELSE 0 END)" for i in range(1, bins))


def _histogram_sql() -> str:
    parts = []
    for c in HISTOGRAM_COLUMNS:
        parts.append(f"""
SELECT '{c}' AS column_name, b.bin::INTEGER AS bin, st + b.bin * w AS lower,
  st + (b.bin + 1) * w AS upper,
  (SELECT count(*) FROM application_train WHERE {_nn(c)} IS NOT NULL
     AND ({_bin_sql(_nn(c), 10)}) = b.bin)::BIGINT AS n
FROM (SELECT CASE WHEN min({_nn(c)}) = max({_nn(c)}) THEN min({_nn(c)}) - 0.5
                  ELSE min({_nn(c)}) END AS st,
             CASE WHEN min({_nn(c)}) = max({_nn(c)}) THEN 1.0 / 10
                  ELSE (max({_nn(c)}) - min({_nn(c)})) / 10 END AS w
      FROM application_train) r, range(10) b(bin)
WHERE st IS NOT NULL""")
    return "\nUNION ALL\n".join(parts)


EQUAL_WIDTH_HISTOGRAM_SQL = _histogram_sql()


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers and outlier counts per group (NULL group is its own)."""
    vals = df.select(F.col(group).isNull().alias("_gnull"),
                     F.coalesce(q(group).cast("string"), F.lit("")).alias("_g"),
                     q(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    qs = exact_quantiles(vals, ["_gnull", "_g"], "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    qs = qs.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    # one row per group: bounded by the number of groups, broadcast to the values
    joined = vals.join(F.broadcast(qs.select("_gnull", "_g", "_lo", "_hi")), ["_gnull", "_g"])
    whisk = joined.groupBy("_gnull", "_g").agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"))
    out = qs.join(whisk, ["_gnull", "_g"])
    counted = vals.join(F.broadcast(out.select("_gnull", "_g", "whisker_low", "whisker_high")),
                        ["_gnull", "_g"]).groupBy("_gnull", "_g").agg(
        F.count_if((F.col("_v") < F.col("whisker_low")) | (F.col("_v") > F.col("whisker_high")))
        .alias("n_outliers"))
    return out.join(counted, ["_gnull", "_g"]).select(
        F.when(F.col("_gnull"), F.lit(None)).otherwise(F.col("_g")).alias("group_value"),
        F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("n_outliers").cast("long"))


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income box-plot statistics per occupation over the training applicants."""
    return box_stats(load(spark, data_dir, "application_train"), "AMT_INCOME_TOTAL",
                     "OCCUPATION_TYPE")


def _q_sql(p: float) -> str:
    return (f"vs[floor((n - 1) * {p})::BIGINT + 1] + ((n - 1) * {p} - floor((n - 1) * {p})) * "
            f"(vs[ceil((n - 1) * {p})::BIGINT + 1] - vs[floor((n - 1) * {p})::BIGINT + 1])")


BOX_PLOT_STATS_SQL = f"""
WITH v AS (SELECT OCCUPATION_TYPE AS g, {_nn('AMT_INCOME_TOTAL')} AS x FROM application_train),
s AS (SELECT g, count(x) AS n, list_sort(list(x) FILTER (WHERE x IS NOT NULL)) AS vs FROM v
      WHERE x IS NOT NULL GROUP BY g),
q AS (SELECT g, n, {_q_sql(0.25)} AS q1, {_q_sql(0.5)} AS median, {_q_sql(0.75)} AS q3 FROM s),
w AS (SELECT q.g, q.n, q1, median, q3,
        (SELECT min(x) FROM v WHERE v.g IS NOT DISTINCT FROM q.g AND x >= q1 - 1.5 * (q3 - q1))
          AS whisker_low,
        (SELECT max(x) FROM v WHERE v.g IS NOT DISTINCT FROM q.g AND x <= q3 + 1.5 * (q3 - q1))
          AS whisker_high
      FROM q)
SELECT g AS group_value, n::BIGINT AS n, q1, median, q3, whisker_low, whisker_high,
  (SELECT count(*) FROM v WHERE v.g IS NOT DISTINCT FROM w.g AND x IS NOT NULL
     AND (x < whisker_low OR x > whisker_high))::BIGINT AS n_outliers
FROM w
"""


def kernel_density_by_label(spark: SparkSession, data_dir: str, points: int = 50) -> DataFrame:
    """Gaussian density of income per car-ownership flag and label on a 50-point grid."""
    train = load(spark, data_dir, "application_train")
    vals = train.select(F.col("FLAG_OWN_CAR").alias("group_value"), q(LABEL),
                        q("AMT_INCOME_TOTAL").cast("double").alias("v")).where(
        F.col("v").isNotNull() & F.col("group_value").isNotNull())
    out = S.kde_grid(vals, ["group_value", LABEL], "v", points)
    return out.select("group_value", F.col(LABEL).cast("int"), "grid_index", "x", "density")


KERNEL_DENSITY_BY_LABEL_SQL = f"""
WITH v AS (SELECT FLAG_OWN_CAR AS g, TARGET AS t, {_nn('AMT_INCOME_TOTAL')} AS x
           FROM application_train WHERE FLAG_OWN_CAR IS NOT NULL AND AMT_INCOME_TOTAL IS NOT NULL
             AND NOT isnan(AMT_INCOME_TOTAL)),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
grid AS (SELECT i AS grid_index, lo + i * (hi - lo) / 49 AS gx FROM r, range(50) t(i)),
s AS (SELECT g, t, count(*) AS n, stddev_samp(x) * pow(count(*)::DOUBLE, -0.2) AS h FROM v
      GROUP BY g, t HAVING count(*) >= 2 AND stddev_samp(x) > 0)
SELECT s.g AS group_value, s.t::INTEGER AS TARGET, grid.grid_index::INTEGER AS grid_index,
  grid.gx AS x,
  sum(exp(-0.5 * pow((grid.gx - v.x) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM s JOIN v ON v.g = s.g AND v.t = s.t, grid
GROUP BY s.g, s.t, grid.grid_index, grid.gx, s.n, s.h
"""

DENSITY_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY"]


def pairwise_binned_density(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """2-D equal-width bin counts per pair of amounts and label, non-empty cells only."""
    train = load(spark, data_dir, "application_train")
    rng = train.agg(*[x for c in DENSITY_COLUMNS for x in
                      (F.min(q(c)).alias(f"lo_{c}"), F.max(q(c)).alias(f"hi_{c}"))]).first()
    binned_cols = []
    for c in DENSITY_COLUMNS:
        lo, hi = rng[f"lo_{c}"], rng[f"hi_{c}"]
        if lo is None:
            binned_cols.append(F.lit(None).cast("int").alias(f"b_{c}"))
            continue
        start, width = (lo - 0.5, 1.0 / bins) if lo == hi else (lo, (hi - lo) / bins)
        binned_cols.append(F.when(q(c).isNotNull(), S.equal_width_bin(
            q(c).cast("double"), F.lit(start), F.lit(width), bins)).alias(f"b_{c}"))
    binned = train.select(q(LABEL), *binned_cols)
    cols = sorted(DENSITY_COLUMNS)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    entries = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.col(f"b_{a}").alias("bin_a"), F.col(f"b_{b}").alias("bin_b"))
                        for a, b in pairs])
    ex = binned.select(q(LABEL), F.explode(entries).alias("e")).select(LABEL, "e.*")
    return (ex.where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
            .groupBy("col_a", "col_b", LABEL, "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))
            .select("col_a", "col_b", F.col(LABEL).cast("int"), F.col("bin_a").cast("int"),
                    F.col("bin_b").cast("int"), F.col("n").cast("long")))


def _pair_density_sql() -> str:
    cols = sorted(DENSITY_COLUMNS)
    rng = ", ".join(
        f"CASE WHEN min({_nn(c)}) = max({_nn(c)}) THEN min({_nn(c)}) - 0.5 ELSE min({_nn(c)}) END "
        f"AS st_{c}, CASE WHEN min({_nn(c)}) = max({_nn(c)}) THEN 1.0 / 20 "
        f"ELSE (max({_nn(c)}) - min({_nn(c)})) / 20 END AS w_{c}" for c in cols)
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            ba = " + ".join(f"(CASE WHEN {_nn(a)} >= st_{a} + {k} * w_{a} THEN 1 ELSE 0 END)"
                            for k in range(1, 20))
            bb = " + ".join(f"(CASE WHEN {_nn(b)} >= st_{b} + {k} * w_{b} THEN 1 ELSE 0 END)"
                            for k in range(1, 20))
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, TARGET, ({ba})::INTEGER AS bin_a, "
                         f"({bb})::INTEGER AS bin_b FROM application_train, r "
                         f"WHERE {_nn(a)} IS NOT NULL AND {_nn(b)} IS NOT NULL")
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH r AS (SELECT {rng} FROM application_train) SELECT col_a, col_b, TARGET, bin_a, "
            f"bin_b, count(*)::BIGINT AS n FROM ({body}) GROUP BY ALL")


PAIRWISE_BINNED_DENSITY_SQL = _pair_density_sql()


# --- metrics of predictions against the training labels --------------------------------------

# Payoff per (truth, prediction) cell of the two lender payoff tables.
PAYOFFS = {
    "training": {(0, 0): 1.0, (0, 1): 0.5, (1, 0): 0.0, (1, 1): 1.0},
    "serving": {(0, 0): 0.5, (0, 1): 0.0, (1, 0): 0.25, (1, 1): 1.0},
}


def scored_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train = load(spark, data_dir, "application_train")
    return standin_scorer().transform(train).where(F.col("prediction").isNotNull())


def confusion_counts(scored: DataFrame, label: str = LABEL, pred: str = "prediction") -> DataFrame:
    """Always four rows (TARGET, prediction, n, cell); absent cells count 0."""
    spark = scored.sparkSession
    cells = spark.createDataFrame([(0, 0, "TN"), (0, 1, "FP"), (1, 0, "FN"), (1, 1, "TP")],
                                  f"{label} int, {pred} int, cell string")
    counts = scored.groupBy(q(label).cast("int").alias(label), q(pred).cast("int").alias(pred)
                            ).agg(F.count(F.lit(1)).alias("n"))
    return cells.join(counts, [label, pred], "left").select(
        label, pred, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "cell")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of true default against the stand-in prediction."""
    return confusion_counts(scored_training_rows(spark, data_dir))


_SCORED_SQL = """(SELECT TARGET, CASE WHEN 1.0 / (1.0 + exp(0.9 + 4.0 * EXT_SOURCE_2)) > 0.15
    THEN 1 ELSE 0 END AS p FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
    AND NOT isnan(EXT_SOURCE_2))"""

CONFUSION_MATRIX_SQL = f"""
SELECT c.t AS TARGET, c.p AS prediction,
  (SELECT count(*) FROM {_SCORED_SQL} s WHERE s.TARGET = c.t AND s.p = c.p)::BIGINT AS n, c.cell
FROM (VALUES (0, 0, 'TN'), (0, 1, 'FP'), (1, 0, 'FN'), (1, 1, 'TP')) c(t, p, cell)
"""


def metrics_from_counts(scored: DataFrame, label: str = LABEL, pred: str = "prediction"
                        ) -> DataFrame:
    """n, accuracy, precision, recall and F1 of class 1; a zero denominator gives 0."""
    y, p = q(label), q(pred)
    c = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if((y == 1) & (p == 1)).alias("tp"),
                   F.count_if((y == 0) & (p == 1)).alias("fp"),
                   F.count_if((y == 1) & (p == 0)).alias("fn"),
                   F.count_if((y == 0) & (p == 0)).alias("tn"))

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)

    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(F.col("n").cast("long"),
                    ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
                    prec.alias("precision"), rec.alias("recall")).withColumn(
        "f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the stand-in prediction on training labels."""
    return metrics_from_counts(scored_training_rows(spark, data_dir))


CLASSIFICATION_METRICS_SQL = f"""
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE TARGET = 1 AND p = 1) AS tp,
  count(*) FILTER (WHERE TARGET = 0 AND p = 1) AS fp, count(*) FILTER (WHERE TARGET = 1 AND p = 0)
  AS fn, count(*) FILTER (WHERE TARGET = 0 AND p = 0) AS tn FROM {_SCORED_SQL}),
m AS (SELECT n, CASE WHEN n = 0 THEN 0 ELSE (tp + tn)::DOUBLE / n END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END AS recall FROM c)
SELECT n::BIGINT AS n, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END
    AS f1
FROM m
"""


def payoff_expr(preset: str, label: str = LABEL, pred: str = "prediction") -> F.Column:
    table = PAYOFFS[preset]
    y, p = q(label), q(pred)
    out = None
    for (t, pr), v in table.items():
        cond = (y == t) & (p == pr)
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return out


def business_scores(scored: DataFrame, label: str = LABEL, pred: str = "prediction") -> DataFrame:
    """(preset, n, score): mean payoff per scored row under each payoff table."""
    return scored.agg(F.count(F.lit(1)).alias("n"), *[
        F.avg(payoff_expr(name, label, pred)).alias(name) for name in PAYOFFS]).select(
        F.explode(F.array(*[F.struct(F.lit(name).alias("preset"), F.col(name).alias("score"))
                            for name in PAYOFFS])).alias("s"), "n").select(
        "s.preset", F.col("n").cast("long"), "s.score")


def business_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lender's payoff metric of the stand-in prediction, under both payoff tables."""
    return business_scores(scored_training_rows(spark, data_dir))


BUSINESS_SCORE_SQL = f"""
SELECT 'training' AS preset, count(*)::BIGINT AS n,
  avg(CASE WHEN TARGET = 0 AND p = 0 THEN 1.0 WHEN TARGET = 0 AND p = 1 THEN 0.5
           WHEN TARGET = 1 AND p = 0 THEN 0.0 WHEN TARGET = 1 AND p = 1 THEN 1.0 END) AS score
FROM {_SCORED_SQL}
UNION ALL
SELECT 'serving', count(*)::BIGINT,
  avg(CASE WHEN TARGET = 0 AND p = 0 THEN 0.5 WHEN TARGET = 0 AND p = 1 THEN 0.0
           WHEN TARGET = 1 AND p = 0 THEN 0.25 WHEN TARGET = 1 AND p = 1 THEN 1.0 END)
FROM {_SCORED_SQL}
"""


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """(label, n, balanced_weight, positive_weight) per label value present."""
    counts = df.groupBy(q(label)).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    # the window runs over the grouped counts: one row per label value
    neg = F.sum(F.when(q(label) == 0, F.col("n"))).over(w)
    pos = F.sum(F.when(q(label) == 1, F.col("n"))).over(w)
    return counts.select(
        q(label).cast("int").alias(label), F.col("n").cast("long"),
        (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n"))).alias("balanced_weight"),
        F.when(pos.isNull(), F.lit(None).cast("double"))
        .otherwise(F.coalesce(neg, F.lit(0)) / pos).alias("positive_weight"))


def class_weight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, balanced weights and the majority-to-minority ratio of the training labels."""
    return class_weights(load(spark, data_dir, "application_train"))


CLASS_WEIGHT_TABLE_SQL = """
WITH c AS (SELECT TARGET, count(*) AS n FROM application_train GROUP BY TARGET),
t AS (SELECT sum(n) AS a, count(*) AS k, sum(n) FILTER (WHERE TARGET = 0) AS neg,
             sum(n) FILTER (WHERE TARGET = 1) AS pos FROM c)
SELECT TARGET::INTEGER AS TARGET, n::BIGINT AS n, a::DOUBLE / (k * n) AS balanced_weight,
  CASE WHEN pos IS NULL THEN NULL ELSE coalesce(neg, 0)::DOUBLE / pos END AS positive_weight
FROM c, t
"""
