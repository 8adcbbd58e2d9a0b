"""Credit-history rollups, the wide applicant feature table and history integrity checks."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import exprs as X
from riskframe.operators import encode
from riskframe.operators import history as H
from riskframe.operators.reshape import melt, name_at
from riskframe.plans.common import write_case_sensitive
from riskframe.session import output_path, shared_root
from riskframe.sources.tables import (HISTORY_PREFIXES, KEY, LABEL, applicants, is_numeric,
                                      is_string, load, q, schema_of, string_columns,
                                      table_path)

_APPLICANTS_SQL = """
    SELECT *, TRUE AS is_train FROM application_train
    UNION ALL BY NAME
    SELECT *, NULL::INTEGER AS TARGET, FALSE AS is_train FROM application_test
"""


def _nan_free_sql(table: str) -> str:
    """DuckDB select of a table with NaN turned into NULL (NaN equals itself there)."""
    cols = []
    for f in schema_of(table).fields:
        if f.dataType.typeName() == "double":
            cols.append(f'CASE WHEN isnan("{f.name}") THEN NULL ELSE "{f.name}" END AS "{f.name}"')
        else:
            cols.append(f'"{f.name}"')
    return f"SELECT {', '.join(cols)} FROM {table}"


# --- bureau summary -----------------------------------------------------------------

BUREAU_SUMMARY_COLUMNS = ["BUREAU_LOAN_COUNT", "BUREAU_LOAN_TYPES", "BUREAU_CREDIT_ACTIVE_Active",
                          "BUREAU_CREDIT_ACTIVE_Closed", "BUREAU_AMT_CREDIT_SUM",
                          "DEBT_CREDIT_RATIO", "OVERDUE_DEBT_RATIO"]


def bureau_summary(bureau: DataFrame) -> DataFrame:
    """One row per applicant key found in bureau, all summary columns in one aggregation."""
    return H.rollup(bureau, "BUREAU_", levels={"CREDIT_ACTIVE": ["Active", "Closed"]},
                    extra=[F.avg("AMT_CREDIT_SUM").alias("BUREAU_AMT_CREDIT_SUM"),
                           *H.bureau_extra_aggs()], means=False)


def bureau_credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, types, status shares, mean amount and two ratios per applicant; 0 without history."""
    apps = applicants(spark, data_dir).select(KEY)
    summary = bureau_summary(load(spark, data_dir, "bureau"))
    out = H.attach(apps, summary, fill=0.0)
    return out.select(q(KEY), *[q(c).cast("long" if c in ("BUREAU_LOAN_COUNT", "BUREAU_LOAN_TYPES")
                                          else "double").alias(c) for c in BUREAU_SUMMARY_COLUMNS])


BUREAU_CREDIT_SUMMARY_SQL = f"""
WITH a AS ({_APPLICANTS_SQL}), b AS ({_nan_free_sql("bureau")}),
g AS (
  SELECT SK_ID_CURR, count(SK_ID_BUREAU) AS n, count(DISTINCT CREDIT_TYPE) AS t,
    avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1.0 ELSE 0.0 END) AS act,
    avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN 1.0 ELSE 0.0 END) AS clo,
    avg(AMT_CREDIT_SUM) AS mc,
    sum(coalesce(AMT_CREDIT_SUM, 0)) AS sc, sum(coalesce(AMT_CREDIT_SUM_DEBT, 0)) AS sd,
    sum(coalesce(AMT_CREDIT_SUM_OVERDUE, 0)) AS so
  FROM b GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, coalesce(n, 0)::BIGINT AS BUREAU_LOAN_COUNT,
  coalesce(t, 0)::BIGINT AS BUREAU_LOAN_TYPES,
  coalesce(act, 0) AS BUREAU_CREDIT_ACTIVE_Active, coalesce(clo, 0) AS BUREAU_CREDIT_ACTIVE_Closed,
  coalesce(mc, 0) AS BUREAU_AMT_CREDIT_SUM,
  coalesce(sd / NULLIF(sc, 0), 0) AS DEBT_CREDIT_RATIO,
  coalesce(so / NULLIF(sd, 0), 0) AS OVERDUE_DEBT_RATIO
FROM a LEFT JOIN g ON a.SK_ID_CURR = g.SK_ID_CURR
"""


# --- per-table rollups in long form -------------------------------------------------

def history_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """(SK_ID_CURR, feature, mean) for every history table and numeric column."""
    parts = []
    for table, prefix in HISTORY_PREFIXES.items():
        child = load(spark, data_dir, table)
        cols = H.numeric_feature_columns(child)
        wide = H.rollup(child, prefix)
        parts.append(melt(wide, [KEY], [prefix + c for c in cols], "double", "feature", "mean"))
    return reduce(DataFrame.unionByName, parts)


def _numeric_means_sql() -> str:
    parts = []
    for table, prefix in HISTORY_PREFIXES.items():
        for f in schema_of(table).fields:
            if is_numeric(f.dataType) and f.name not in H.ID_COLUMNS:
                parts.append(
                    f"SELECT SK_ID_CURR, '{prefix}{f.name}' AS feature, avg(\"{f.name}\") AS mean "
                    f"FROM ({_nan_free_sql(table)}) GROUP BY SK_ID_CURR")
    return "\nUNION ALL\n".join(parts)


HISTORY_NUMERIC_MEANS_SQL = _numeric_means_sql()


def history_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """(SK_ID_CURR, feature, share) for every history string column and level, zeros included."""
    parts = []
    for table, prefix in HISTORY_PREFIXES.items():
        child = load(spark, data_dir, table)
        cols = H.string_feature_columns(child)
        if cols:
            parts.append(H.level_shares(child, cols, prefix))
    return reduce(DataFrame.unionByName, parts)


def _melt_by_position(wide: DataFrame, names: list[str], value_name: str) -> DataFrame:
    """Unpivot columns whose names may differ only by case, addressing them by position."""
    renamed = wide.toDF(KEY, *[f"_c{i}" for i in range(len(names))])
    long = melt(renamed, [KEY], [f"_c{i}" for i in range(len(names))], "double", "_pos", value_name)
    return long.select(q(KEY), name_at(names, "_pos", "_c").alias("feature"), value_name)


def _category_shares_sql() -> str:
    parts = []
    for table, prefix in HISTORY_PREFIXES.items():
        for f in schema_of(table).fields:
            if is_string(f.dataType):
                c = f.name
                parts.append(f"""
SELECT i.SK_ID_CURR, '{prefix}{c}_' || l.lv AS feature,
  coalesce(k.n, 0)::DOUBLE / i.total AS share
FROM (SELECT SK_ID_CURR, count(*) AS total FROM {table} GROUP BY SK_ID_CURR) i
JOIN (SELECT DISTINCT "{c}" AS lv FROM {table} WHERE "{c}" IS NOT NULL) l ON TRUE
LEFT JOIN (SELECT SK_ID_CURR, "{c}" AS lv, count(*) AS n FROM {table} GROUP BY ALL) k
  ON k.SK_ID_CURR = i.SK_ID_CURR AND k.lv = l.lv""")
    return "\nUNION ALL\n".join(parts)


HISTORY_CATEGORY_SHARES_SQL = _category_shares_sql()

# Contract-id column of each history table, for depth and fan-out checks.
CONTRACT_KEYS = {
    "bureau": "SK_ID_BUREAU",
    "previous_application": "SK_ID_PREV",
    "pos_cash_balance": "SK_ID_PREV",
    "installments_payments": "SK_ID_PREV",
    "credit_card_balance": "SK_ID_PREV",
}


def history_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct contracts per applicant and history table, zeros included."""
    rows = reduce(DataFrame.unionByName, [
        load(spark, data_dir, t).select(q(KEY), F.lit(t).alias("source"),
                                        q(c).cast("long").alias("contract"))
        for t, c in CONTRACT_KEYS.items()])
    counts = rows.groupBy(KEY, "source").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.count_distinct("contract").alias("n_contracts"))
    apps = applicants(spark, data_dir).select(
        KEY, F.explode(F.array(*[F.lit(t) for t in CONTRACT_KEYS])).alias("source"))
    out = apps.join(counts, on=[KEY, "source"], how="left")
    return out.select(KEY, "source", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                      F.coalesce("n_contracts", F.lit(0)).cast("long").alias("n_contracts"))


def _row_counts_sql() -> str:
    src = "\nUNION ALL\n".join(
        f"SELECT SK_ID_CURR, '{t}' AS source, {c} AS contract FROM {t}"
        for t, c in CONTRACT_KEYS.items())
    names = ", ".join(f"('{t}')" for t in CONTRACT_KEYS)
    return f"""
WITH a AS ({_APPLICANTS_SQL}), r AS ({src}),
g AS (SELECT SK_ID_CURR, source, count(*) AS n, count(DISTINCT contract) AS c FROM r GROUP BY ALL)
SELECT a.SK_ID_CURR, s.source, coalesce(g.n, 0)::BIGINT AS n_rows,
  coalesce(g.c, 0)::BIGINT AS n_contracts
FROM a CROSS JOIN (VALUES {names}) s(source)
LEFT JOIN g ON g.SK_ID_CURR = a.SK_ID_CURR AND g.source = s.source
"""


HISTORY_ROW_COUNTS_SQL = _row_counts_sql()


def key_relationship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest fan-out each way between applicant key and contract key, per history table."""
    parts = []
    for t, c in CONTRACT_KEYS.items():
        pairs = (load(spark, data_dir, t).select(q(KEY).alias("a"), q(c).alias("b"))
                 .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
        ab = pairs.groupBy("a").count().agg(F.max("count").alias("m")).first()["m"] or 0
        ba = pairs.groupBy("b").count().agg(F.max("count").alias("m")).first()["m"] or 0
        parts.append((t, KEY, c, int(ab), int(ba)))
    out = spark.createDataFrame(parts, "table_name string, col_a string, col_b string, "
                                       "max_b_per_a long, max_a_per_b long")
    return out.withColumn("one_to_one", (F.col("max_b_per_a") == 1) & (F.col("max_a_per_b") == 1))


def _key_relationship_sql() -> str:
    parts = []
    for t, c in CONTRACT_KEYS.items():
        parts.append(f"""
SELECT '{t}' AS table_name, 'SK_ID_CURR' AS col_a, '{c}' AS col_b,
  (SELECT coalesce(max(n), 0) FROM (SELECT count(*) n FROM (SELECT DISTINCT SK_ID_CURR, {c}
     FROM {t} WHERE SK_ID_CURR IS NOT NULL AND {c} IS NOT NULL) GROUP BY SK_ID_CURR))::BIGINT
     AS max_b_per_a,
  (SELECT coalesce(max(n), 0) FROM (SELECT count(*) n FROM (SELECT DISTINCT SK_ID_CURR, {c}
     FROM {t} WHERE SK_ID_CURR IS NOT NULL AND {c} IS NOT NULL) GROUP BY {c}))::BIGINT
     AS max_a_per_b""")
    return ("SELECT *, max_b_per_a = 1 AND max_a_per_b = 1 AS one_to_one FROM ("
            + "\nUNION ALL\n".join(parts) + ")")


KEY_RELATIONSHIP_CHECK_SQL = _key_relationship_sql()

# Child table, key column and parent of each referential-integrity check.
ORPHAN_CHECKS = [
    ("bureau", "SK_ID_CURR", "applicants"),
    ("previous_application", "SK_ID_CURR", "applicants"),
    ("pos_cash_balance", "SK_ID_CURR", "applicants"),
    ("installments_payments", "SK_ID_CURR", "applicants"),
    ("credit_card_balance", "SK_ID_CURR", "applicants"),
    ("shap_values", "ID", "applicants"),
    ("pos_cash_balance", "SK_ID_PREV", "previous_application"),
    ("installments_payments", "SK_ID_PREV", "previous_application"),
    ("credit_card_balance", "SK_ID_PREV", "previous_application"),
    ("bureau_balance", "SK_ID_BUREAU", "bureau"),
]
_PARENT_KEYS = {"applicants": "SK_ID_CURR", "previous_application": "SK_ID_PREV",
                "bureau": "SK_ID_BUREAU"}


def orphan_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct keys of each child table that point to no parent row."""
    parents = {
        "applicants": applicants(spark, data_dir).select(q(KEY).alias("_pk")),
        "previous_application": load(spark, data_dir, "previous_application")
        .select(q("SK_ID_PREV").alias("_pk")),
        "bureau": load(spark, data_dir, "bureau").select(q("SK_ID_BUREAU").alias("_pk")),
    }
    parts = []
    for table, key, parent in ORPHAN_CHECKS:
        child = load(spark, data_dir, table).select(q(key).alias("_k"))
        pk = parents[parent].where(F.col("_pk").isNotNull()).distinct()
        # Count per key first, so a key owning many rows becomes one row before the join.
        per_key = child.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
        joined = per_key.join(pk, per_key["_k"] == pk["_pk"], "left")
        orphan = F.col("_pk").isNull()
        parts.append(joined.agg(
            F.sum("_n").alias("n_rows"),
            F.sum(F.when(orphan, F.col("_n")).otherwise(0)).alias("n_orphan_rows"),
            F.count_if(orphan & F.col("_k").isNotNull()).alias("n_orphan_keys"),
        ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                 F.lit(parent).alias("parent"),
                 *[F.coalesce(q(c), F.lit(0)).cast("long").alias(c)
                   for c in ("n_rows", "n_orphan_rows", "n_orphan_keys")]))
    return reduce(DataFrame.unionByName, parts)


def _orphan_sql() -> str:
    parent_sql = {"applicants": "SELECT SK_ID_CURR AS pk FROM application_train UNION "
                                "SELECT SK_ID_CURR FROM application_test",
                  "previous_application": "SELECT DISTINCT SK_ID_PREV AS pk FROM previous_application",
                  "bureau": "SELECT DISTINCT SK_ID_BUREAU AS pk FROM bureau"}
    parts = []
    for table, key, parent in ORPHAN_CHECKS:
        parts.append(f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, '{parent}' AS parent,
  count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE p.pk IS NULL)::BIGINT AS n_orphan_rows,
  count(DISTINCT c.{key}) FILTER (WHERE p.pk IS NULL AND c.{key} IS NOT NULL)::BIGINT
    AS n_orphan_keys
FROM {table} c LEFT JOIN ({parent_sql[parent]}) p ON c.{key} = p.pk""")
    return "\nUNION ALL\n".join(parts)


ORPHAN_HISTORY_ROWS_SQL = _orphan_sql()

# Large monthly and payment tables summarised with approximate quartiles.
QUARTILE_TABLES = ["installments_payments", "pos_cash_balance", "credit_card_balance",
                   "bureau_balance"]


def approximate_history_quartiles(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error about 1/accuracy) of every numeric history column.

    ``percentile_approx`` keeps a bounded sketch per column and merges sketches
    across partitions, so no task ever holds a column's values.
    """
    parts = []
    for t in QUARTILE_TABLES:
        df = load(spark, data_dir, t)
        cols = H.numeric_feature_columns(df)
        long = melt(df, [], cols, "double")
        parts.append(long.groupBy("column_name").agg(
            F.count("value").alias("n"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        ).select(F.lit(t).alias("table_name"), "column_name", F.col("n").cast("long"),
                 F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q75")))
    return reduce(DataFrame.unionByName, parts)


# --- the wide applicant feature table --------------------------------------------------

COUNT_FEATURES = ["BUREAU_LOAN_COUNT", "BUREAU_LOAN_TYPES", "DEBT_CREDIT_RATIO",
                  "OVERDUE_DEBT_RATIO", "PREV_APP_COUNT"]


def build_feature_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Wide applicant table (SK_ID_CURR, is_train, TARGET, features...) and the feature names.

    Application features keep their NULLs; every history feature an applicant
    lacks is 0. Each history table is aggregated once and joined once, all on
    SK_ID_CURR, so the joins share one partitioning.
    """
    train = load(spark, data_dir, "application_train")
    apps = applicants(spark, data_dir)
    app_numeric = [f.name for f in apps.schema.fields
                   if is_numeric(f.dataType) and f.name not in (KEY, LABEL)]
    children = {t: load(spark, data_dir, t) for t in HISTORY_PREFIXES}
    vocab = H.fit_levels_many({
        "application_train": (train, string_columns(train, exclude=tuple(X.YES_NO_FLAGS))),
        **{t: (df, H.string_feature_columns(df)) for t, df in children.items()}})
    # one-hot indicators drop the first sorted level
    onehot_levels = {c: v[1:] for c, v in vocab["application_train"].items()}
    ratios = X.application_ratios()
    app_exprs = []
    for c in app_numeric:
        src = X.null_sentinel(q(c)) if c == "DAYS_EMPLOYED" else q(c)
        app_exprs.append(src.cast("double").alias(c))
    app_exprs += [X.yes_no(q(c), y, n).cast("double").alias(c)
                  for c, (y, n) in X.YES_NO_FLAGS.items()]
    app_exprs += [e.cast("double").alias(f"{c}_{lv}") for e, (c, lv) in zip(
        encode.one_hot_columns(onehot_levels),
        [(c, lv) for c, lvs in onehot_levels.items() for lv in lvs])]
    app_exprs += [e.cast("double").alias(n) for n, e in ratios.items()]
    base = apps.select(q(KEY), "is_train", q(LABEL), *app_exprs)
    app_names = base.columns[3:]

    history_names: list[str] = []
    rollups = []
    for table, prefix in HISTORY_PREFIXES.items():
        child = children[table]
        levels = vocab[table]
        extra = []
        if table == "bureau":
            extra = H.bureau_extra_aggs()
        if table == "previous_application":
            extra = [F.count(F.lit(1)).alias("PREV_APP_COUNT")]
        wide = H.rollup(child, prefix, levels=levels, extra=extra)
        rollups.append(wide)
        history_names += wide.columns[1:]
    names = app_names + history_names
    if len(set(names)) != len(names):
        raise ValueError("feature names collide")
    out = base
    for wide in rollups:
        out = out.join(wide, on=KEY, how="left")
    # Positional: names may differ only by case, which Spark would resolve ambiguously.
    filled = _positional_fill(out, 3 + len(app_names))
    return filled.toDF(KEY, "is_train", LABEL, *names), names


def _positional_fill(df: DataFrame, first_history: int) -> DataFrame:
    renamed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return renamed.select(*[F.col(f"_c{i}") if i < first_history
                            else F.coalesce(F.col(f"_c{i}").cast("double"), F.lit(0.0))
                            for i in range(len(df.columns))])


def write_feature_table(spark: SparkSession, data_dir: str) -> tuple[str, list[str]]:
    wide, names = build_feature_table(spark, data_dir)
    path = output_path(spark, "applicant-features")
    write_case_sensitive(spark, wide.toDF(KEY, "is_train", LABEL,
                                          *[f"f{i}" for i in range(len(names))]), path)
    return path, names


def read_feature_table(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    return spark.read.parquet(path).toDF(KEY, "is_train", LABEL, *names)


def _input_signature(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """Hash of the input files' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for t in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, t))
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        parts.append(f"{path}|{summary.getLength()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


FEATURE_INPUTS = ["application_train", "application_test", *HISTORY_PREFIXES]


def applicant_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The wide feature table, built and written once per application and set of input
    files, then reused.

    Later jobs (selection, modelling, serving) read the written table, so the
    rollups run once and every later plan starts from files, not lineage.
    """
    root = f"{shared_root(spark)}/riskframe-cache/{spark.sparkContext.applicationId}/features-" \
           f"{_input_signature(spark, data_dir, FEATURE_INPUTS)}"
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{root}/names/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(marker):
        wide, names = build_feature_table(spark, data_dir)
        write_case_sensitive(spark, wide.toDF(KEY, "is_train", LABEL,
                                              *[f"f{i}" for i in range(len(names))]),
                             f"{root}/table")
        spark.createDataFrame(list(enumerate(names)), "position int, name string").coalesce(1) \
            .write.parquet(f"{root}/names")
    names = [r["name"] for r in spark.read.parquet(f"{root}/names").orderBy("position").collect()]
    return read_feature_table(spark, f"{root}/table", names), names


def applicant_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form (SK_ID_CURR, is_train, feature, value) of the written wide table."""
    path, names = write_feature_table(spark, data_dir)
    stored = spark.read.parquet(path)
    positional = [f"f{i}" for i in range(len(names))]
    long = melt(stored, [KEY, "is_train"], positional, "double", "_pos", "value")
    return long.select(q(KEY), "is_train", name_at(names, "_pos").alias("feature"), "value")


def _feature_table_sql() -> str:
    """DuckDB statement of the long-form applicant feature table."""
    from riskframe.plans.applicants import ONE_HOT_EXCLUDE
    app = schema_of("application_train")
    parts = []
    for f in app.fields:
        c = f.name
        if c in (KEY, LABEL):
            continue
        if is_numeric(f.dataType):
            v = (f"CASE WHEN {c} = 365243 THEN NULL ELSE {c} END" if c == "DAYS_EMPLOYED" else c)
            parts.append(f"SELECT SK_ID_CURR, is_train, '{c}' AS feature, ({v})::DOUBLE AS value "
                         f"FROM a")
    for c, (yes, no) in X.YES_NO_FLAGS.items():
        parts.append(f"SELECT SK_ID_CURR, is_train, '{c}', (CASE {c} WHEN '{yes}' THEN 1 "
                     f"WHEN '{no}' THEN 0 END)::DOUBLE FROM a")
    for f in app.fields:
        c = f.name
        if is_string(f.dataType) and c not in ONE_HOT_EXCLUDE:
            parts.append(f"SELECT a.SK_ID_CURR, a.is_train, '{c}_' || l.lv, "
                         f"coalesce((a.{c} = l.lv)::DOUBLE, 0) FROM a, (SELECT DISTINCT {c} AS lv "
                         f"FROM application_train WHERE {c} > (SELECT min({c}) FROM "
                         f"application_train)) l")
    emp = "CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END"
    ratios = {
        "Credit_flag": "coalesce(AMT_INCOME_TOTAL > AMT_CREDIT, FALSE)::DOUBLE",
        "Percent_Days_employed": f"100.0 * (({emp})::DOUBLE / NULLIF(DAYS_BIRTH::DOUBLE, 0))",
        "Annuity_as_percent_income": "100.0 * (AMT_ANNUITY / NULLIF(AMT_INCOME_TOTAL, 0))",
        "Credit_as_percent_income": "100.0 * (AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0))",
    }
    for name, expr in ratios.items():
        parts.append(f"SELECT SK_ID_CURR, is_train, '{name}', {expr} FROM a")
    for table, prefix in HISTORY_PREFIXES.items():
        src = f"({_nan_free_sql(table)})"
        for f in schema_of(table).fields:
            c = f.name
            if is_numeric(f.dataType) and c not in H.ID_COLUMNS:
                parts.append(f"SELECT a.SK_ID_CURR, a.is_train, '{prefix}{c}', coalesce(g.v, 0) "
                             f"FROM a LEFT JOIN (SELECT SK_ID_CURR, avg({c}) AS v FROM {src} "
                             f"GROUP BY 1) g USING (SK_ID_CURR)")
            elif is_string(f.dataType):
                parts.append(f"""SELECT a.SK_ID_CURR, a.is_train, '{prefix}{c}_' || l.lv,
  coalesce(k.n::DOUBLE / t.total, 0)
FROM a CROSS JOIN (SELECT DISTINCT "{c}" AS lv FROM {table} WHERE "{c}" IS NOT NULL) l
LEFT JOIN (SELECT SK_ID_CURR, count(*) AS total FROM {table} GROUP BY 1) t USING (SK_ID_CURR)
LEFT JOIN (SELECT SK_ID_CURR, "{c}" AS lv, count(*) AS n FROM {table} GROUP BY ALL) k
  ON k.SK_ID_CURR = a.SK_ID_CURR AND k.lv = l.lv""")
    b = f"({_nan_free_sql('bureau')})"
    extras = {
        "BUREAU_LOAN_COUNT": f"SELECT SK_ID_CURR, count(SK_ID_BUREAU) AS v FROM {b} GROUP BY 1",
        "BUREAU_LOAN_TYPES": f"SELECT SK_ID_CURR, count(DISTINCT CREDIT_TYPE) AS v FROM {b} "
                             f"GROUP BY 1",
        "DEBT_CREDIT_RATIO": f"SELECT SK_ID_CURR, coalesce(sum(coalesce(AMT_CREDIT_SUM_DEBT, 0)) / "
                             f"NULLIF(sum(coalesce(AMT_CREDIT_SUM, 0)), 0), 0) AS v FROM {b} "
                             f"GROUP BY 1",
        "OVERDUE_DEBT_RATIO": f"SELECT SK_ID_CURR, coalesce(sum(coalesce(AMT_CREDIT_SUM_OVERDUE, 0))"
                              f" / NULLIF(sum(coalesce(AMT_CREDIT_SUM_DEBT, 0)), 0), 0) AS v "
                              f"FROM {b} GROUP BY 1",
        "PREV_APP_COUNT": "SELECT SK_ID_CURR, count(*) AS v FROM previous_application GROUP BY 1",
    }
    for name, sub in extras.items():
        parts.append(f"SELECT a.SK_ID_CURR, a.is_train, '{name}', coalesce(g.v, 0)::DOUBLE "
                     f"FROM a LEFT JOIN ({sub}) g USING (SK_ID_CURR)")
    body = "\nUNION ALL\n".join(parts)
    return f"WITH a AS ({_APPLICANTS_SQL}) SELECT * FROM ({body}) t(SK_ID_CURR, is_train, feature, value)"


APPLICANT_FEATURE_TABLE_SQL = _feature_table_sql()
