"""Binning and feature selection jobs: quantile bins, WoE tables, IV and mutual information."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import binning as B
from riskframe.operators.reshape import name_at
from riskframe.plans.common import persist_result, write_case_sensitive
from riskframe.plans.history import applicant_features
from riskframe.session import output_path
from riskframe.sources.tables import KEY, LABEL, is_numeric, is_string, load, q

QUANTILE_COLUMNS = ["EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH", "AMT_CREDIT"]


def _candidates(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (KEY, LABEL, "is_train")]


def quantile_binning(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten quantile bins of the external scores, age and credit with counts and default rates."""
    train = load(spark, data_dir, "application_train")
    return B.quantile_bin_table(train, LABEL, QUANTILE_COLUMNS, bins)


def _quantile_binning_sql() -> str:
    parts = []
    for c in QUANTILE_COLUMNS:
        edges = ", ".join(f"vs[floor((n - 1) * {i} / 10)::BIGINT + 1]" for i in range(1, 10))
        parts.append(f"""
SELECT '{c}' AS column_name, b::INTEGER AS bin, min(x) AS min_value, max(x) AS max_value,
  count(*)::BIGINT AS n, sum(TARGET)::BIGINT AS n_events, sum(TARGET)::DOUBLE / count(*)
    AS event_rate
FROM (SELECT x, TARGET, len(list_filter([{edges}], lambda e: e < x)) AS b
      FROM (SELECT {c}::DOUBLE AS x, TARGET FROM application_train WHERE {c} IS NOT NULL),
           (SELECT count({c}) AS n, list_sort(list({c}::DOUBLE)) AS vs FROM application_train
            WHERE {c} IS NOT NULL))
GROUP BY b""")
    return "\nUNION ALL\n".join(parts)


QUANTILE_BINNING_SQL = _quantile_binning_sql()


def monotonic_woe_binning(spark: SparkSession, data_dir: str, max_bins: int = 20) -> DataFrame:
    """WoE table of numeric training columns with many values, largest monotonic binning; written."""
    train = load(spark, data_dir, "application_train")
    mono, _ = B.split_routes(train, _candidates(train))
    table = B.monotonic_bins(train, LABEL, mono, max_bins)
    return persist_result(spark, table, "woe-monotonic")


def _woe_sql(bins: str) -> str:
    """Complete a DuckDB bin table (VAR_NAME, BIN, LEVEL, MIN_VALUE, MAX_VALUE, COUNT, EVENT)."""
    return f"""
c AS (SELECT *, COUNT - EVENT AS NONEVENT,
        EVENT::DOUBLE / NULLIF(sum(EVENT) OVER (PARTITION BY VAR_NAME), 0) AS DIST_EVENT,
        (COUNT - EVENT)::DOUBLE / NULLIF(sum(COUNT - EVENT) OVER (PARTITION BY VAR_NAME), 0)
          AS DIST_NON_EVENT FROM ({bins})),
d AS (SELECT *, CASE WHEN EVENT > 0 AND NONEVENT > 0 THEN ln(DIST_EVENT / DIST_NON_EVENT)
                ELSE 0 END AS WOE FROM c)
SELECT VAR_NAME, BIN::INTEGER AS BIN, LEVEL::VARCHAR AS LEVEL, MIN_VALUE::DOUBLE AS MIN_VALUE,
  MAX_VALUE::DOUBLE AS MAX_VALUE, COUNT::BIGINT AS COUNT, EVENT::BIGINT AS EVENT,
  EVENT::DOUBLE / COUNT AS EVENT_RATE, NONEVENT::BIGINT AS NONEVENT,
  NONEVENT::DOUBLE / COUNT AS NON_EVENT_RATE, DIST_EVENT, DIST_NON_EVENT, WOE,
  sum(CASE WHEN EVENT > 0 AND NONEVENT > 0 THEN (DIST_EVENT - DIST_NON_EVENT) * WOE ELSE 0 END)
    OVER (PARTITION BY VAR_NAME) AS IV
FROM d
"""


def _monotonic_woe_sql(max_bins: int = 20) -> str:
    from riskframe.sources.tables import schema_of
    parts = []
    for f in schema_of("application_train").fields:
        c = f.name
        if c in (KEY, LABEL) or not is_numeric(f.dataType):
            continue
        x = f'(CASE WHEN isnan("{c}"::DOUBLE) THEN NULL ELSE "{c}"::DOUBLE END)'
        parts.append(f"SELECT '{c}' AS var, {x} AS x, TARGET AS y FROM application_train "
                     f"WHERE (SELECT count(DISTINCT {x}) + max(({x} IS NULL)::INTEGER) "
                     f"FROM application_train) > 2")
    return "WITH " + _monotonic_ctes("\nUNION ALL\n".join(parts), max_bins) + \
        _woe_sql("SELECT * FROM bins")


def _monotonic_ctes(long_sql: str, max_bins: int = 20) -> str:
    """CTEs ending in ``bins`` (the chosen monotonic bins) over a long table (var, x, y)."""
    return f"""la AS ({long_sql}),
l AS (SELECT * FROM la WHERE x IS NOT NULL),
s AS (SELECT var, count(*) AS n, list_sort(list(x)) AS vs FROM l GROUP BY var),
cand AS (SELECT s.var, r.nb, list_transform(range(0, r.nb + 1),
           lambda i: vs[((s.n - 1) * i // r.nb) + 1]) AS edges
         FROM s, range(2, {max_bins + 1}) r(nb)),
fb AS (SELECT var, list_sort(list_distinct(edges)) AS e FROM cand WHERE nb = 2),
allc AS (SELECT var, nb, edges FROM cand WHERE len(list_distinct(edges)) = len(edges)
         UNION ALL
         SELECT var, 0, CASE WHEN len(e) = 2 THEN list_sort(list_distinct([1.0, e[1] / 2, e[1], e[2]]))
                             ELSE e END FROM fb),
b AS (SELECT allc.var, allc.nb, len(list_filter(edges[2:len(edges) - 1], lambda e: e < l.x)) AS bin,
             l.x, l.y FROM allc JOIN l USING (var)),
g AS (SELECT var, nb, bin, count(*) AS cnt, sum(y) AS ev, min(x) AS mn, max(x) AS mx FROM b
      GROUP BY ALL),
m AS (SELECT var, nb, count(*) AS k, min(st) AS lo, max(st) AS hi FROM (
        SELECT var, nb, sign(ev * lag(cnt) OVER w - lag(ev) OVER w * cnt) AS st FROM g
        WINDOW w AS (PARTITION BY var, nb ORDER BY bin)) GROUP BY var, nb),
best AS (SELECT s.var, coalesce(max(m.nb) FILTER (WHERE m.nb > 0 AND m.k >= 2 AND
           ((m.lo > 0 AND m.hi > 0) OR (m.lo < 0 AND m.hi < 0))), 0) AS nb
         FROM s LEFT JOIN m USING (var) GROUP BY s.var),
bins AS (SELECT g.var AS VAR_NAME, g.bin AS BIN, NULL AS LEVEL, g.mn AS MIN_VALUE, g.mx AS MAX_VALUE,
                g.cnt AS COUNT, g.ev AS EVENT FROM g JOIN best USING (var, nb)
         UNION ALL
         SELECT var, -1, NULL, NULL, NULL, count(*), sum(y) FROM la WHERE x IS NULL GROUP BY var),
"""


MONOTONIC_WOE_BINNING_SQL = _monotonic_woe_sql()


def categorical_woe_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE table with one bin per value for string and two-valued columns; written."""
    train = load(spark, data_dir, "application_train")
    _, cat = B.split_routes(train, _candidates(train))
    return persist_result(spark, B.categorical_bins(train, LABEL, cat), "woe-categorical")


def _categorical_woe_sql() -> str:
    from riskframe.sources.tables import schema_of
    fields = [f for f in schema_of("application_train").fields if f.name not in (KEY, LABEL)]
    parts = []
    for f in fields:
        c = f.name
        if is_numeric(f.dataType):
            route = (f"(SELECT count(DISTINCT {c}) + max(({c} IS NULL)::INTEGER) FROM "
                     f"application_train) <= 2")
            num = f"{c}::DOUBLE"
        elif is_string(f.dataType):
            route = "TRUE"
            num = "NULL::DOUBLE"
        else:
            continue
        parts.append(f"SELECT '{c}' AS VAR_NAME, {c}::VARCHAR AS txt, {num} AS num, TARGET "
                     f"FROM application_train WHERE {route}")
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH l AS ({body}),
b AS (SELECT VAR_NAME, (row_number() OVER (PARTITION BY VAR_NAME ORDER BY num, txt) - 1)::INTEGER
        AS BIN, txt AS LEVEL, num AS MIN_VALUE, num AS MAX_VALUE, count(*) AS COUNT,
        sum(TARGET) AS EVENT
      FROM l WHERE txt IS NOT NULL GROUP BY VAR_NAME, txt, num
      UNION ALL
      SELECT VAR_NAME, -1, NULL, NULL, NULL, count(*), sum(TARGET) FROM l WHERE txt IS NULL
      GROUP BY VAR_NAME),
c AS (SELECT *, COUNT - EVENT AS NONEVENT,
        EVENT::DOUBLE / NULLIF(sum(EVENT) OVER (PARTITION BY VAR_NAME), 0) AS DIST_EVENT,
        (COUNT - EVENT)::DOUBLE / NULLIF(sum(COUNT - EVENT) OVER (PARTITION BY VAR_NAME), 0)
          AS DIST_NON_EVENT FROM b),
d AS (SELECT *, CASE WHEN EVENT > 0 AND NONEVENT > 0 THEN ln(DIST_EVENT / DIST_NON_EVENT)
                ELSE 0 END AS WOE FROM c)
SELECT VAR_NAME, BIN, LEVEL, MIN_VALUE, MAX_VALUE, COUNT::BIGINT AS COUNT, EVENT::BIGINT AS EVENT,
  EVENT::DOUBLE / COUNT AS EVENT_RATE, NONEVENT::BIGINT AS NONEVENT,
  NONEVENT::DOUBLE / COUNT AS NON_EVENT_RATE, DIST_EVENT, DIST_NON_EVENT, WOE,
  sum(CASE WHEN EVENT > 0 AND NONEVENT > 0 THEN (DIST_EVENT - DIST_NON_EVENT) * WOE ELSE 0 END)
    OVER (PARTITION BY VAR_NAME) AS IV
FROM d
"""


CATEGORICAL_WOE_BINNING_SQL = _categorical_woe_sql()


def information_value_ranking(spark: SparkSession, data_dir: str, max_bins: int = 20
                              ) -> DataFrame:
    """IV of every training column (monotonic or categorical route); writes the WoE table."""
    train = load(spark, data_dir, "application_train")
    table = B.information_value_bins(train, LABEL, _candidates(train), max_bins)
    return B.information_value_summary(persist_result(spark, table, "woe-table"))


def feature_bins(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], DataFrame]:
    """(feature table, feature names, WoE bins of its training rows). Writes the bins.

    ``VAR_NAME`` of the bins is the feature's name.
    """
    feats, names = applicant_features(spark, data_dir)
    # positional column names keep features that differ only by case apart
    frame = feats.toDF(KEY, "is_train", LABEL, *[f"f{i}" for i in range(len(names))])
    table = B.information_value_bins(frame.where("is_train"), LABEL, [f"f{i}" for i in range(len(names))],
                                     with_edges=True)
    return frame, names, persist_result(spark, table.withColumn("VAR_NAME", name_at(names, "VAR_NAME")),
                                        "iv-woe-table")


def useful_features(bins: DataFrame, threshold: float = 0.02) -> DataFrame:
    """(VAR_NAME, IV, kept): Information Value of every feature and whether it exceeds the threshold."""
    return B.information_value_summary(bins).select(
        "VAR_NAME", "IV", (F.col("IV") > F.lit(threshold)).alias("kept"))


def kept_positions(selection: DataFrame, names: list[str]) -> list[int]:
    """Places of the kept features in the feature table."""
    kept = {r["VAR_NAME"] for r in selection.where("kept").select("VAR_NAME").collect()}
    return [i for i, n in enumerate(names) if n in kept]


def iv_feature_selection(spark: SparkSession, data_dir: str, threshold: float = 0.02
                         ) -> DataFrame:
    """Rank the applicant feature table's training features by IV and keep those above 0.02.

    Writes the WoE bin table and the selected feature table (SK_ID_CURR plus kept features).
    """
    frame, names, bins = feature_bins(spark, data_dir)
    result = persist_result(spark, useful_features(bins, threshold), "iv-selection")
    chosen = kept_positions(result, names)
    selected = frame.select(q(KEY), *[f"f{i}" for i in chosen]).toDF(KEY, *[names[i] for i in chosen])
    write_case_sensitive(spark, selected, output_path(spark, "iv-selected-features"))
    return result


def mutual_information_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned mutual information (nats) between each training column and default."""
    train = load(spark, data_dir, "application_train")
    return B.mutual_information(train, LABEL, _candidates(train))


def _mi_sql() -> str:
    from riskframe.sources.tables import schema_of
    parts = []
    for f in schema_of("application_train").fields:
        c = f.name
        if c in (KEY, LABEL):
            continue
        if is_numeric(f.dataType):
            edges = ", ".join(f"vs[floor((n - 1) * {i} / 10)::BIGINT + 1]" for i in range(1, 10))
            bin_expr = (f"CASE WHEN {c} IS NULL THEN 'null' ELSE "
                        f"len(list_filter([{edges}], lambda e: e < {c}::DOUBLE))::VARCHAR END")
            src = (f"application_train, (SELECT count({c}) AS n, list_sort(list({c}::DOUBLE)) AS vs "
                   f"FROM application_train WHERE {c} IS NOT NULL)")
        else:
            bin_expr = f"coalesce('v:' || {c}, 'null')"
            src = "application_train"
        parts.append(f"SELECT '{c}' AS VAR_NAME, {bin_expr} AS bin, TARGET FROM {src}")
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH j AS (SELECT VAR_NAME, bin, TARGET, count(*) AS cnt FROM ({body}) GROUP BY ALL),
m AS (SELECT *, sum(cnt) OVER (PARTITION BY VAR_NAME) AS n,
        sum(cnt) OVER (PARTITION BY VAR_NAME, bin) AS px,
        sum(cnt) OVER (PARTITION BY VAR_NAME, TARGET) AS py FROM j)
SELECT VAR_NAME, greatest(sum(cnt / n * ln(cnt * n / (px * py))), 0) AS mi,
  count(DISTINCT bin)::INTEGER AS n_bins
FROM m GROUP BY VAR_NAME
"""


MUTUAL_INFORMATION_SCORES_SQL = _mi_sql()


def top_k_mi_features(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k applicant features with the highest mutual information with default.

    Writes the selected feature table (SK_ID_CURR plus chosen features, in stored order).
    """
    feats, names = applicant_features(spark, data_dir)
    train = feats.where(F.col("is_train"))
    pos_names = [f"f{i}" for i in range(len(names))]
    pos = train.toDF(KEY, "is_train", LABEL, *pos_names)
    mi = B.mutual_information(pos, LABEL, pos_names)
    mapping = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(f"f{i}"), F.lit(n))])
    position = F.create_map(*[x for i in range(len(names)) for x in (F.lit(f"f{i}"), F.lit(i))])
    named = mi.select(mapping[F.col("VAR_NAME")].alias("VAR_NAME"), "mi",
                      position[F.col("VAR_NAME")].cast("int").alias("position"))
    w = Window.orderBy(F.desc("mi"), F.asc("VAR_NAME"))
    # one row per feature: the ranking window sees only the small score table
    ranked = named.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    ranked = persist_result(spark, ranked.select("VAR_NAME", "mi", "rank", "position"),
                            "mi-top-features")
    chosen = sorted(r["position"] for r in ranked.select("position").collect())
    selected = feats.select(q(KEY), *[feats[3 + i] for i in chosen]).toDF(
        KEY, *[names[i] for i in chosen])
    write_case_sensitive(spark, selected, output_path(spark, "mi-selected-features"))
    return ranked


INFORMATION_VALUE_RANKING_SQL = f"""
SELECT VAR_NAME, method, count(*)::INTEGER AS n_bins, max(IV) AS IV FROM (
  SELECT *, 'monotonic' AS method FROM ({MONOTONIC_WOE_BINNING_SQL})
  UNION ALL
  SELECT *, 'categorical' AS method FROM ({CATEGORICAL_WOE_BINNING_SQL}))
GROUP BY VAR_NAME, method
"""


def _iv_selection_sql() -> str:
    """DuckDB WoE bins of every feature of the training rows of the feature table."""
    from riskframe.plans.history import APPLICANT_FEATURE_TABLE_SQL
    long = f"""SELECT f.feature AS var, f.value AS x, t.TARGET AS y
  FROM ({APPLICANT_FEATURE_TABLE_SQL}) f JOIN application_train t USING (SK_ID_CURR)"""
    routed = f"""feat AS ({long}),
route AS (SELECT var, count(DISTINCT x) + max((x IS NULL)::INTEGER) > 2 AS mono FROM feat
          GROUP BY var),"""
    mono_long = "SELECT feat.* FROM feat JOIN route USING (var) WHERE mono"
    cat = """cbins AS (SELECT var AS VAR_NAME, 0 AS BIN, NULL AS LEVEL, NULL AS MIN_VALUE,
                NULL AS MAX_VALUE, count(*) AS COUNT, sum(y) AS EVENT
         FROM feat JOIN route USING (var) WHERE NOT mono GROUP BY var, x),"""
    woe = _woe_sql("SELECT * FROM bins UNION ALL SELECT * FROM cbins")
    return f"""WITH {routed}
{_monotonic_ctes(mono_long)}
{cat}
{woe}"""


def _iv_selection_result_sql(threshold: float = 0.02) -> str:
    inner = _iv_selection_sql()
    return (f"SELECT VAR_NAME, max(IV) AS IV, max(IV) > {threshold} AS kept FROM ({inner}) "
            f"GROUP BY VAR_NAME")


IV_FEATURE_SELECTION_SQL = _iv_selection_result_sql()
