"""Data profiling and quality reports over the credit tables.

Each report is one aggregation per table (or one over the unpivoted columns),
so its cost is a scan of the data whatever the number of columns. Reports are
small long-format tables: one row per table, or per table and column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions import exprs as X
from riskframe.operators import profile as P
from riskframe.operators.encode import fit_one_hot
from riskframe.operators.ranks import exact_quantiles
from riskframe.operators.reshape import melt
from riskframe.plans.applicants import MEDIAN_COLUMNS, fit_exact_medians
from riskframe.plans.common import persist_result
from riskframe.sources.tables import (ALL_TABLES, DATA_TABLES, KEY, LABEL, applicants, is_floating,
                                      is_numeric, is_string, kind_of, load, q, read_raw, schema_of,
                                      string_columns, table_path, type_name)


def _meta_frame(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Schema metadata (names and types) as a DataFrame; its size is the column count."""
    return spark.createDataFrame(rows, ddl)


# --- inventories --------------------------------------------------------------------

def column_type_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """numeric / string / other per table and column, from the schemas the files store."""
    rows = []
    for t in ALL_TABLES:
        for f in spark.read.parquet(table_path(data_dir, t)).schema.fields:
            rows.append((t, f.name, kind_of(f.dataType)))
    return _meta_frame(spark, rows, "table_name string, column_name string, kind string")


def _inventory_sql() -> str:
    parts = []
    for t in ALL_TABLES:
        for f in schema_of(t).fields:
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"'{kind_of(f.dataType)}' AS kind")
    return "\nUNION ALL\n".join(parts)


COLUMN_TYPE_INVENTORY_SQL = _inventory_sql()


def _nan_null_sql(name: str, dtype) -> str:
    if is_floating(dtype):
        return f'CASE WHEN isnan("{name}") THEN NULL ELSE "{name}" END'
    return f'"{name}"'


# --- per-table, per-column profile ---------------------------------------------------

def table_column_profile(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, data_type, n_rows, n_null, null_pct, n_distinct).

    Null counts come from one aggregation; distinct counts from the unpivoted
    (column, value) pairs, de-duplicated in one shuffle.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(q(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(type_name(df.schema[c].dataType))
                 .alias("data_type"), F.col(f"_n{i}").alias("n_null")) for i, c in enumerate(cols)]))
    nulls = one.select(F.col("_rows").alias("n_rows"), stack.alias("s")).select(
        "n_rows", "s.column_name", "s.data_type", "s.n_null")
    distinct = P.distinct_count_frame(df, cols)
    out = nulls.join(distinct, "column_name", "left")
    return out.select(
        F.lit(table).alias("table_name"), "column_name", "data_type",
        F.col("n_rows").cast("long"), F.col("n_null").cast("long"),
        (F.lit(100.0) * F.col("n_null") / F.nullif(F.col("n_rows"), F.lit(0))).alias("null_pct"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))


def data_profiling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, nulls and distinct values of every column of the ten data tables; written."""
    parts = [table_column_profile(load(spark, data_dir, t), t) for t in DATA_TABLES]
    return persist_result(spark, reduce(DataFrame.unionByName, parts), "profile-report")


def _profiling_sql() -> str:
    parts = []
    for t in DATA_TABLES:
        for f in schema_of(t).fields:
            v = _nan_null_sql(f.name, f.dataType)
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                f"'{type_name(f.dataType)}' AS data_type, count(*)::BIGINT AS n_rows, "
                f"count(*) FILTER (WHERE {v} IS NULL)::BIGINT AS n_null, "
                f"100.0 * count(*) FILTER (WHERE {v} IS NULL) / NULLIF(count(*), 0) AS null_pct, "
                f"count(DISTINCT {v})::BIGINT AS n_distinct FROM {t}")
    return "\nUNION ALL\n".join(parts)


DATA_PROFILING_REPORT_SQL = _profiling_sql()


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, columns per kind and total null cells of every table."""
    parts = []
    for t in ALL_TABLES:
        df = load(spark, data_dir, t)
        kinds = [kind_of(f.dataType) for f in df.schema.fields]
        nulls = reduce(lambda a, b: a + b, [F.count_if(q(c).isNull()) for c in df.columns])
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"), nulls.alias("null_cells")).select(
            F.lit(t).alias("table_name"), F.col("n_rows").cast("long"),
            F.lit(len(kinds)).cast("int").alias("n_columns"),
            F.lit(kinds.count("numeric")).cast("int").alias("n_numeric"),
            F.lit(kinds.count("string")).cast("int").alias("n_string"),
            F.lit(kinds.count("other")).cast("int").alias("n_other"),
            F.col("null_cells").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def _table_profile_sql() -> str:
    parts = []
    for t in ALL_TABLES:
        fields = schema_of(t).fields
        kinds = [kind_of(f.dataType) for f in fields]
        nulls = " + ".join(f"count(*) FILTER (WHERE {_nan_null_sql(f.name, f.dataType)} IS NULL)"
                           for f in fields)
        parts.append(f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows, "
                     f"{len(fields)}::INTEGER AS n_columns, {kinds.count('numeric')}::INTEGER "
                     f"AS n_numeric, {kinds.count('string')}::INTEGER AS n_string, "
                     f"{kinds.count('other')}::INTEGER AS n_other, ({nulls})::BIGINT AS null_cells "
                     f"FROM {t}")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _table_profile_sql()


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per application column, ranked worst first within each table."""
    parts = []
    for t in ("application_train", "application_test"):
        prof = table_column_profile(load(spark, data_dir, t), t)
        parts.append(prof)
    allp = reduce(DataFrame.unionByName, parts)
    w = Window.partitionBy("table_name").orderBy(F.desc("n_null"), F.asc("column_name"))
    return allp.select("table_name", "column_name", "data_type", "n_null",
                       F.col("null_pct").alias("pct_null"),
                       F.row_number().over(w).cast("int").alias("rank"))


def _missing_sql() -> str:
    parts = []
    for t in ("application_train", "application_test"):
        for f in schema_of(t).fields:
            v = _nan_null_sql(f.name, f.dataType)
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"'{type_name(f.dataType)}' AS data_type, "
                         f"count(*) FILTER (WHERE {v} IS NULL)::BIGINT AS n_null, "
                         f"100.0 * count(*) FILTER (WHERE {v} IS NULL) / count(*) AS pct_null "
                         f"FROM {t}")
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY n_null DESC, "
            f"column_name)::INTEGER AS rank FROM ({body})")


MISSING_VALUE_REPORT_SQL = _missing_sql()


def null_shape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with any null, entirely null columns and entirely null rows per application table."""
    parts = []
    for t in ("application_train", "application_test"):
        df = load(spark, data_dir, t)
        cols = [c for c in df.columns if c not in (KEY, LABEL)]
        all_null_row = reduce(lambda a, b: a & b, [q(c).isNull() for c in cols])
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(all_null_row).alias("_anr"),
                     *[F.count_if(q(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        with_null = reduce(lambda a, b: a + b, [F.when(F.col(f"_n{i}") > 0, 1).otherwise(0)
                                                for i in range(len(cols))])
        all_null = reduce(lambda a, b: a + b, [F.when(F.col(f"_n{i}") == F.col("_rows"), 1)
                                               .otherwise(0) for i in range(len(cols))])
        parts.append(agg.select(F.lit(t).alias("table_name"),
                                with_null.cast("int").alias("n_columns_with_null"),
                                all_null.cast("int").alias("n_all_null_columns"),
                                F.col("_anr").cast("long").alias("n_all_null_rows")))
    return reduce(DataFrame.unionByName, parts)


def _null_shape_sql() -> str:
    parts = []
    for t in ("application_train", "application_test"):
        fields = [f for f in schema_of(t).fields if f.name not in (KEY, LABEL)]
        vs = [_nan_null_sql(f.name, f.dataType) for f in fields]
        with_null = " + ".join(f"(count(*) FILTER (WHERE {v} IS NULL) > 0)::INTEGER" for v in vs)
        all_null = " + ".join(f"(count(*) FILTER (WHERE {v} IS NULL) = count(*))::INTEGER"
                              for v in vs)
        row_null = " AND ".join(f"{v} IS NULL" for v in vs)
        parts.append(f"SELECT '{t}' AS table_name, ({with_null})::INTEGER AS n_columns_with_null, "
                     f"({all_null})::INTEGER AS n_all_null_columns, "
                     f"count(*) FILTER (WHERE {row_null})::BIGINT AS n_all_null_rows FROM {t}")
    return "\nUNION ALL\n".join(parts)


NULL_SHAPE_SUMMARY_SQL = _null_shape_sql()


def duplicate_row_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeats per table; NULL equals NULL and NaN equals NaN."""
    parts = []
    for t in DATA_TABLES:
        raw = read_raw(spark, data_dir, t)
        n_rows = raw.count()
        n_distinct = raw.distinct().count()
        parts.append((t, n_rows, n_distinct, n_rows - n_distinct))
    return spark.createDataFrame(parts, "table_name string, n_rows long, n_distinct_rows long, "
                                        "n_repeats long")


DUPLICATE_ROW_DETECTION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS n_distinct_rows, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT "
    f"AS n_repeats" for t in DATA_TABLES)


def find_duplicate_columns(df: DataFrame, key: str = KEY) -> list[tuple[str, str]]:
    """(column, first earlier column it repeats value for value), in stored column order.

    A per-column fingerprint, the XOR of hash(key, value) over rows, finds
    candidates in one pass; each candidate pair is then confirmed exactly with a
    null-safe equality over every row, also in one pass.
    """
    cols = df.columns

    def norm(c):
        col = q(c)
        if is_floating(df.schema[c].dataType):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        return col

    fp = df.agg(*[F.bit_xor(F.xxhash64(q(key), norm(c))).alias(f"_h{i}")
                  for i, c in enumerate(cols)]).first()
    by_fp: dict[tuple, list[str]] = {}
    for i, c in enumerate(cols):
        by_fp.setdefault((type_name(df.schema[c].dataType), fp[f"_h{i}"]), []).append(c)
    pairs = []
    for group in by_fp.values():
        for j in range(1, len(group)):
            for i in range(j):
                pairs.append((group[j], group[i]))
    if not pairs:
        return []
    checks = df.agg(*[F.bool_and(norm(a).eqNullSafe(norm(b))).alias(f"_e{k}")
                      for k, (a, b) in enumerate(pairs)]).first()
    found: dict[str, str] = {}
    order = {c: i for i, c in enumerate(cols)}
    for k, (a, b) in enumerate(pairs):
        if checks[f"_e{k}"] and (a not in found or order[b] < order[found[a]]):
            found[a] = b
    return sorted(found.items(), key=lambda kv: order[kv[0]])


def duplicate_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application columns equal to an earlier column on every row."""
    found = find_duplicate_columns(load(spark, data_dir, "application_train"))
    return _meta_frame(spark, found, "column_name string, duplicate_of string")


# --- column statistics -----------------------------------------------------------------

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, counts, distinct values, mean, sample std and quartiles of each training column."""
    train = load(spark, data_dir, "application_train")
    cols = train.columns
    base = table_column_profile(train, "application_train").select(
        "column_name", "data_type", (F.col("n_rows") - F.col("n_null")).alias("n_non_null"),
        "n_null", "n_distinct")
    num = [c for c in cols if is_numeric(train.schema[c].dataType)]
    summary = P.numeric_summary(train, num).drop("n")
    quarts = P.quartiles(train, num).drop("n")
    out = base.join(summary, "column_name", "left").join(quarts, "column_name", "left")
    return out.select("column_name", "data_type", F.col("n_non_null").cast("long"),
                      "n_null", "n_distinct", "mean", "std", "min", "q25", "median", "q75", "max")


def _quantile_sql(col: str, p: float, src: str) -> str:
    """DuckDB: value at position (n-1)*p of the sorted non-null values, interpolated linearly."""
    return (f"(SELECT CASE WHEN count(v) = 0 THEN NULL ELSE "
            f"list_sort(list(v))[floor((count(v) - 1) * {p})::BIGINT + 1] + "
            f"((count(v) - 1) * {p} - floor((count(v) - 1) * {p})) * "
            f"(list_sort(list(v))[ceil((count(v) - 1) * {p})::BIGINT + 1] - "
            f"list_sort(list(v))[floor((count(v) - 1) * {p})::BIGINT + 1]) END "
            f"FROM (SELECT {col}::DOUBLE AS v FROM {src} WHERE {col} IS NOT NULL))")


def _column_profile_sql() -> str:
    parts = []
    for f in schema_of("application_train").fields:
        v = _nan_null_sql(f.name, f.dataType)
        src = f"(SELECT {v} AS x FROM application_train)"
        if is_numeric(f.dataType):
            stats = (f"avg(x::DOUBLE) AS mean, stddev_samp(x::DOUBLE) AS std, "
                     f"min(x)::DOUBLE AS min, {_quantile_sql('x', 0.25, src)} AS q25, "
                     f"{_quantile_sql('x', 0.5, src)} AS median, "
                     f"{_quantile_sql('x', 0.75, src)} AS q75, max(x)::DOUBLE AS max")
        else:
            stats = ("NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, "
                     "NULL::DOUBLE AS q25, NULL::DOUBLE AS median, NULL::DOUBLE AS q75, "
                     "NULL::DOUBLE AS max")
        parts.append(f"SELECT '{f.name}' AS column_name, '{type_name(f.dataType)}' AS data_type, "
                     f"count(x)::BIGINT AS n_non_null, (count(*) - count(x))::BIGINT AS n_null, "
                     f"count(DISTINCT x)::BIGINT AS n_distinct, {stats} FROM {src}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()


def high_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count per training column, banded high (>1000), low (<=100) or middle."""
    train = load(spark, data_dir, "application_train")
    prof = table_column_profile(train.drop(KEY, LABEL), "application_train")
    band = (F.when(F.col("n_distinct") > 1000, "high").when(F.col("n_distinct") <= 100, "low")
            .otherwise("middle"))
    return prof.select("column_name", "n_distinct", band.alias("band"))


HIGH_CARDINALITY_COLUMNS_SQL = f"""
SELECT column_name, n_distinct,
  CASE WHEN n_distinct > 1000 THEN 'high' WHEN n_distinct <= 100 THEN 'low' ELSE 'middle' END
    AS band
FROM ({_profiling_sql()}) WHERE table_name = 'application_train'
  AND column_name NOT IN ('SK_ID_CURR', 'TARGET')
"""


def sparse_columns(train: DataFrame, ratio: float = 0.3, keep: tuple[str, ...] = ("OCCUPATION_TYPE",)
                   ) -> DataFrame:
    """(column_name, null_ratio, dropped) fitted on the training table."""
    prof = table_column_profile(train.drop(KEY, LABEL), "application_train")
    r = F.col("n_null") / F.col("n_rows")
    return prof.select("column_name", r.alias("null_ratio"),
                       ((r >= F.lit(ratio)) & ~F.col("column_name").isin(*keep)).alias("dropped"))


def sparse_column_drop(spark: SparkSession, data_dir: str, ratio: float = 0.3) -> DataFrame:
    """Drop columns at least 30% null on train from train and test; write both."""
    train = load(spark, data_dir, "application_train")
    report = sparse_columns(train, ratio)
    dropped = [r["column_name"] for r in report.where("dropped").select("column_name").collect()]
    apps = applicants(spark, data_dir).drop(*dropped)
    persist_result(spark, apps, "sparse-dropped", partition_by=["is_train"])
    return report


SPARSE_COLUMN_DROP_SQL = f"""
SELECT column_name, n_null::DOUBLE / n_rows AS null_ratio,
  n_null::DOUBLE / n_rows >= 0.3 AND column_name <> 'OCCUPATION_TYPE' AS dropped
FROM ({_profiling_sql()}) WHERE table_name = 'application_train'
  AND column_name NOT IN ('SK_ID_CURR', 'TARGET')
"""


def _encoded_columns(df: DataFrame) -> list[str]:
    """Columns of a table after one-hot encoding on its own levels (first level dropped)."""
    sources = string_columns(df, exclude=tuple(X.YES_NO_FLAGS))
    levels = fit_one_hot(df, sources)
    kept = [c for c in df.columns if c not in sources]
    return kept + [f"{c}_{lv}" for c, lvs in levels.items() for lv in lvs]


def train_test_column_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode train and test separately, keep the columns both have, restore the label."""
    tr = _encoded_columns(load(spark, data_dir, "application_train"))
    te = _encoded_columns(load(spark, data_dir, "application_test"))
    names = list(dict.fromkeys(tr + te))
    str_, ste = set(tr), set(te)
    rows = [(n, n in str_, n in ste, (n in str_ and n in ste) or n == LABEL) for n in names]
    return _meta_frame(spark, rows, "column_name string, in_train boolean, in_test boolean, "
                                    "kept boolean")


def category_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts of each string column in train and test, flagging one-sided levels."""
    apps = applicants(spark, data_dir)
    cols = [c for c in string_columns(load(spark, data_dir, "application_train"))
            if c in string_columns(load(spark, data_dir, "application_test"))]
    long = melt(apps, ["is_train"], cols, "string", "column_name", "level").where(
        F.col("level").isNotNull())
    out = long.groupBy("column_name", "level").agg(
        F.count_if(F.col("is_train")).alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test"))
    return out.select("column_name", "level", F.col("n_train").cast("long"),
                      F.col("n_test").cast("long"),
                      ((F.col("n_train") > 0) & (F.col("n_test") > 0)).alias("in_both"))


def _drift_sql() -> str:
    cols = [f.name for f in schema_of("application_train").fields if is_string(f.dataType)]
    parts = []
    for c in cols:
        parts.append(f"SELECT '{c}' AS column_name, {c} AS level, is_train FROM ("
                     f"SELECT {c}, TRUE AS is_train FROM application_train UNION ALL "
                     f"SELECT {c}, FALSE FROM application_test) WHERE {c} IS NOT NULL")
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT column_name, level, count(*) FILTER (WHERE is_train)::BIGINT AS n_train, "
            f"count(*) FILTER (WHERE NOT is_train)::BIGINT AS n_test, "
            f"count(*) FILTER (WHERE is_train) > 0 AND count(*) FILTER (WHERE NOT is_train) > 0 "
            f"AS in_both FROM ({body}) GROUP BY column_name, level")


CATEGORY_VOCABULARY_DRIFT_SQL = _drift_sql()


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share (over all rows) of each value of TARGET and the string columns."""
    train = load(spark, data_dir, "application_train")
    cols = [LABEL] + string_columns(train)
    long = melt(train, [], cols, "string", "column_name", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    total = train.count()
    return counts.select("column_name", "value", F.col("n").cast("long"),
                         (F.col("n") / F.lit(total)).alias("share"))


def _value_freq_sql() -> str:
    cols = ["TARGET"] + [f.name for f in schema_of("application_train").fields
                         if is_string(f.dataType)]
    parts = [f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value, count(*)::BIGINT AS n, "
             f"count(*)::DOUBLE / (SELECT count(*) FROM application_train) AS share "
             f"FROM application_train WHERE {c} IS NOT NULL GROUP BY {c}" for c in cols]
    return "\nUNION ALL\n".join(parts)


VALUE_FREQUENCIES_SQL = _value_freq_sql()


def central_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and mode (smallest on ties) of every numeric training column."""
    train = load(spark, data_dir, "application_train")
    num = [c for c in train.columns if is_numeric(train.schema[c].dataType) and c not in (KEY, LABEL)]
    long = melt(train, [], num, "double").where(F.col("value").isNotNull())
    long = long.withColumn("value", F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value")))
    means = long.groupBy("column_name").agg(F.avg("value").alias("mean"))
    medians = exact_quantiles(long, ["column_name"], "value", {"median": 0.5}).drop("n")
    modes = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c")).groupBy(
        "column_name").agg(F.min(F.struct((-F.col("c")).alias("n"), F.col("value").alias("v")))
                           .alias("m")).select("column_name", F.col("m.v").alias("mode"))
    names = _meta_frame(spark, [(c,) for c in num], "column_name string")
    return (names.join(means, "column_name", "left").join(medians, "column_name", "left")
            .join(modes, "column_name", "left").select("column_name", "mean", "median", "mode"))


def _central_sql() -> str:
    parts = []
    for f in schema_of("application_train").fields:
        if is_numeric(f.dataType) and f.name not in (KEY, LABEL):
            v = _nan_null_sql(f.name, f.dataType)
            src = f"(SELECT {v} AS x FROM application_train)"
            parts.append(
                f"SELECT '{f.name}' AS column_name, (SELECT avg(x::DOUBLE) FROM {src}) AS mean, "
                f"{_quantile_sql('x', 0.5, src)} AS median, "
                f"(SELECT x::DOUBLE FROM {src} WHERE x IS NOT NULL GROUP BY x "
                f"ORDER BY count(*) DESC, x LIMIT 1) AS mode")
    return "\nUNION ALL\n".join(parts)


CENTRAL_VALUES_SQL = _central_sql()


def most_frequent_levels(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k levels of each string column over all applicants (ties: level ascending).

    The ``row_number() <= k`` filter lets Spark keep only k rows per column on
    each side of the shuffle.
    """
    apps = applicants(spark, data_dir)
    cols = [c for c in string_columns(load(spark, data_dir, "application_train"))
            if c in string_columns(load(spark, data_dir, "application_test"))]
    long = melt(apps, [], cols, "string", "column_name", "level").where(F.col("level").isNotNull())
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("level"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "column_name", "level", F.col("n").cast("long"), F.col("rank").cast("int"))


def _mfl_sql() -> str:
    cols = [f.name for f in schema_of("application_train").fields if is_string(f.dataType)]
    parts = [f"SELECT '{c}' AS column_name, {c} AS level FROM application_train "
             f"WHERE {c} IS NOT NULL UNION ALL SELECT '{c}', {c} FROM application_test "
             f"WHERE {c} IS NOT NULL" for c in cols]
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT column_name, level, n, rank FROM (SELECT column_name, level, "
            f"count(*)::BIGINT AS n, row_number() OVER (PARTITION BY column_name ORDER BY "
            f"count(*) DESC, level)::INTEGER AS rank FROM ({body}) GROUP BY column_name, level) "
            f"WHERE rank <= 10")


MOST_FREQUENT_LEVELS_SQL = _mfl_sql()


# --- ingest ----------------------------------------------------------------------------

# Key columns that must be non-null, and the subset that must be unique.
INGEST_KEYS = {
    "application_train": (["SK_ID_CURR"], "SK_ID_CURR"),
    "application_test": (["SK_ID_CURR"], "SK_ID_CURR"),
    "bureau": (["SK_ID_CURR", "SK_ID_BUREAU"], "SK_ID_BUREAU"),
    "bureau_balance": (["SK_ID_BUREAU", "MONTHS_BALANCE"], None),
    "previous_application": (["SK_ID_PREV", "SK_ID_CURR"], "SK_ID_PREV"),
    "pos_cash_balance": (["SK_ID_PREV", "SK_ID_CURR"], None),
    "installments_payments": (["SK_ID_PREV", "SK_ID_CURR"], None),
    "credit_card_balance": (["SK_ID_PREV", "SK_ID_CURR"], None),
    "score_requests": (["request_id"], None),
    "shap_values": (["ID"], "ID"),
    "cohort_profiles": (["profile_id"], "profile_id"),
}


def raw_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every table with its declared schema, NaN to NULL, quarantine bad keys, write both.

    Each table is written once, with one folder per verdict: valid, null_key or duplicate_key.
    A row is quarantined when a key column is NULL or its unique key occurs more
    than once (every copy; application ids are unique across train and test).
    Duplicate keys are found with a grouped count joined back on the key.
    """
    raws = {t: read_raw(spark, data_dir, t) for t in ALL_TABLES}
    app_counts = (raws["application_train"].select(KEY)
                  .unionByName(raws["application_test"].select(KEY))
                  .groupBy(KEY).agg(F.count(F.lit(1)).alias("_copies")))
    reports = []
    for t, (keys, unique) in INGEST_KEYS.items():
        raw = raws[t]
        doubles = [f.name for f in raw.schema.fields if is_floating(f.dataType)]
        nan_cells = reduce(lambda a, b: a + b, [F.isnan(q(c)).cast("long") for c in doubles],
                           F.lit(0).cast("long"))
        df = raw.withColumn("_nan_cells", F.coalesce(nan_cells, F.lit(0)))
        null_key = reduce(lambda a, b: a | b, [q(k).isNull() for k in keys])
        if unique:
            counts = (app_counts if t.startswith("application_") else
                      raw.groupBy(unique).agg(F.count(F.lit(1)).alias("_copies")))
            df = df.join(counts, on=unique, how="left")
            dup = F.coalesce(F.col("_copies") > 1, F.lit(False))
        else:
            df = df.withColumn("_copies", F.lit(1).cast("long"))
            dup = F.lit(False)
        reason = F.when(null_key, F.lit("null_key")).when(dup, F.lit("duplicate_key"))
        df = df.withColumn("_reason", reason)
        cleaned = [F.nanvl(q(c), F.lit(None).cast("double")).alias(c) if c in doubles else q(c)
                   for c in raw.columns]
        tagged = persist_result(spark, df.select(
            *cleaned, "_nan_cells", F.coalesce("_reason", F.lit("valid")).alias("verdict")),
            f"ingest/{t}", partition_by=["verdict"])
        reports.append(tagged.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("verdict") == "valid").alias("rows_valid"),
            F.count_if(F.col("verdict") != "valid").alias("rows_quarantined"),
            F.sum("_nan_cells").alias("nan_cells")).select(
            F.lit(t).alias("table_name"),
            *[F.coalesce(q(c), F.lit(0)).cast("long").alias(c)
              for c in ("rows_read", "rows_valid", "rows_quarantined", "nan_cells")]))
    return persist_result(spark, reduce(DataFrame.unionByName, reports), "ingest-report")


def _ingest_sql() -> str:
    parts = []
    apps = ("SELECT SK_ID_CURR FROM application_train UNION ALL "
            "SELECT SK_ID_CURR FROM application_test")
    for t, (keys, unique) in INGEST_KEYS.items():
        fields = schema_of(t).fields
        nan = " + ".join(f'coalesce(isnan("{f.name}")::INTEGER, 0)' for f in fields
                         if is_floating(f.dataType)) or "0"
        null_key = " OR ".join(f"{k} IS NULL" for k in keys)
        if unique:
            src = apps if t.startswith("application_") else f"SELECT {unique} FROM {t}"
            dup = (f"{unique} IN (SELECT {unique} FROM ({src}) GROUP BY {unique} "
                   f"HAVING count(*) > 1)")
        else:
            dup = "FALSE"
        bad = f"(({null_key}) OR coalesce({dup}, FALSE))"
        parts.append(f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows_read, "
                     f"count(*) FILTER (WHERE NOT {bad})::BIGINT AS rows_valid, "
                     f"count(*) FILTER (WHERE {bad})::BIGINT AS rows_quarantined, "
                     f"coalesce(sum({nan}), 0)::BIGINT AS nan_cells FROM {t}")
    return "\nUNION ALL\n".join(parts)


RAW_TABLE_INGEST_SQL = _ingest_sql()


def application_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning stage: absolute days, sparse columns dropped, medians and modes from train,
    repeated rows and repeated columns removed. Writes the cleaned train and test tables."""
    train = load(spark, data_dir, "application_train")
    apps = applicants(spark, data_dir)
    for c in X.DAY_COLUMNS:
        src = X.null_sentinel(q(c)) if c == "DAYS_EMPLOYED" else q(c)
        apps = apps.withColumn(c, F.abs(src))
        train = train.withColumn(c, F.abs(src))
    sparse = sparse_columns(train).where("dropped").select("column_name").collect()
    dropped = [r["column_name"] for r in sparse]
    apps, train = apps.drop(*dropped), train.drop(*dropped)
    medians = fit_exact_medians(train, [c for c in MEDIAN_COLUMNS if c in train.columns])
    apps = apps.fillna({c: v for c, v in medians.items() if v is not None})
    train = train.fillna({c: v for c, v in medians.items() if v is not None})
    candidates = [c for c in train.columns if c not in (KEY, LABEL)]
    nd = P.distinct_counts(train, candidates)
    modes = P.column_modes(train, [c for c in candidates if 1 <= nd[c] <= 100])
    apps = apps.select(*[F.coalesce(q(c), F.lit(modes[c]).cast(apps.schema[c].dataType)).alias(c)
                         if c in modes and modes[c] is not None else q(c) for c in apps.columns])
    dup_cols = [a for a, _ in find_duplicate_columns(train.fillna(
        {c: v for c, v in medians.items() if v is not None}))]
    apps = apps.drop(*dup_cols)
    # Whole rows are compared: two applicants with equal attributes are still two applicants.
    apps = apps.dropDuplicates()
    out = persist_result(spark, apps, "cleaned-applications", partition_by=["is_train"])
    return out.withColumn("is_train", F.col("is_train").cast("boolean"))
