"""Per-applicant jobs over application_train ∪ application_test.

Cleaning, flags, ratios, encodings, scaling, imputation, numbering, splits and
scoring with a saved model. Every job is one scan of the two application
tables plus, where state is fitted, one small aggregation over the training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import exprs as X
from riskframe.ml.scorer import LinearScoreModel, standin_scorer
from riskframe.operators import encode
from riskframe.operators.ranks import dense_numbering, exact_quantiles
from riskframe.operators.relational import only_keys, sample_n
from riskframe.operators.reshape import melt, name_at
from riskframe.plans.common import persist_result
from riskframe.session import output_path
from riskframe.sources.tables import KEY, LABEL, applicants, load, q, string_columns
from riskframe.streaming.requests import parse_requests

# NaN in DuckDB compares equal to itself, so oracles turn it into NULL first.
_APPLICANTS_SQL = """
    SELECT *, TRUE AS is_train FROM application_train
    UNION ALL BY NAME
    SELECT *, NULL::INTEGER AS TARGET, FALSE AS is_train FROM application_test
"""


# --- flags, ratios and day columns -------------------------------------------------

def flag_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y/N and Yes/No flags as 1/0; each table maps its own column; others give NULL."""
    apps = applicants(spark, data_dir)
    return apps.select(q(KEY), *[X.yes_no(q(c), y, n).alias(c)
                                 for c, (y, n) in X.YES_NO_FLAGS.items()])


FLAG_ENCODING_SQL = f"""
WITH a AS ({_APPLICANTS_SQL})
SELECT SK_ID_CURR,
  CASE FLAG_OWN_CAR WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END::INTEGER AS FLAG_OWN_CAR,
  CASE FLAG_OWN_REALTY WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END::INTEGER AS FLAG_OWN_REALTY,
  CASE EMERGENCYSTATE_MODE WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END::INTEGER AS EMERGENCYSTATE_MODE
FROM a
"""


def application_derived_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the 365243 employment placeholder, then derive the four ratios."""
    apps = applicants(spark, data_dir)
    emp = X.null_sentinel(q("DAYS_EMPLOYED"))
    ratios = X.application_ratios(emp)
    return apps.select(q(KEY), emp.alias("DAYS_EMPLOYED"),
                       *[c.alias(n) for n, c in ratios.items()])


APPLICATION_DERIVED_RATIOS_SQL = f"""
WITH a AS ({_APPLICANTS_SQL}),
b AS (SELECT *, CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS emp FROM a)
SELECT SK_ID_CURR, emp AS DAYS_EMPLOYED,
  COALESCE(AMT_INCOME_TOTAL > AMT_CREDIT, FALSE) AS Credit_flag,
  100.0 * (emp::DOUBLE / NULLIF(DAYS_BIRTH::DOUBLE, 0)) AS Percent_Days_employed,
  100.0 * (AMT_ANNUITY / NULLIF(AMT_INCOME_TOTAL, 0)) AS Annuity_as_percent_income,
  100.0 * (AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0)) AS Credit_as_percent_income
FROM b
"""


def absolute_day_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day offsets as positive day counts (placeholder cleared first) and AGE in days."""
    apps = applicants(spark, data_dir)
    cols = []
    for c in X.DAY_COLUMNS:
        src = X.null_sentinel(q(c)) if c == "DAYS_EMPLOYED" else q(c)
        cols.append(F.abs(src).alias(c))
    return apps.select(q(KEY), *cols, (-q("DAYS_BIRTH")).alias("AGE"))


ABSOLUTE_DAY_COLUMNS_SQL = f"""
WITH a AS ({_APPLICANTS_SQL})
SELECT SK_ID_CURR, abs(DAYS_BIRTH) AS DAYS_BIRTH,
  abs(CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) AS DAYS_EMPLOYED,
  abs(DAYS_REGISTRATION) AS DAYS_REGISTRATION, abs(DAYS_ID_PUBLISH) AS DAYS_ID_PUBLISH,
  abs(DAYS_LAST_PHONE_CHANGE) AS DAYS_LAST_PHONE_CHANGE, -DAYS_BIRTH AS AGE
FROM a
"""


def dense_client_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based client number by SK_ID_CURR, computed without a global window."""
    return dense_numbering(applicants(spark, data_dir).select(KEY), KEY)


DENSE_CLIENT_NUMBERING_SQL = f"""
WITH a AS ({_APPLICANTS_SQL})
SELECT SK_ID_CURR, (row_number() OVER (ORDER BY SK_ID_CURR) - 1)::BIGINT AS row_id FROM a
"""


# --- scoring and decisions ---------------------------------------------------------

def save_standin_scorer(spark: SparkSession) -> str:
    path = output_path(spark, "scoring-model")
    standin_scorer().save(path)
    return path


def score_applicants(model: LinearScoreModel, apps: DataFrame) -> DataFrame:
    return model.transform(apps)


def batch_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None
                  ) -> DataFrame:
    """Score every applicant with a saved model and write the score table."""
    path = model_path or save_standin_scorer(spark)
    model = LinearScoreModel.load(path)
    scored = model.transform(applicants(spark, data_dir)).select(
        q(KEY), "is_train", F.col("probability").cast("double"), F.col("prediction").cast("int"))
    return persist_result(spark, scored, "score-table")


BATCH_SCORING_SQL = f"""
WITH a AS ({_APPLICANTS_SQL})
SELECT SK_ID_CURR, is_train,
  1.0 / (1.0 + exp(0.9 + 4.0 * EXT_SOURCE_2)) AS probability,
  CASE WHEN EXT_SOURCE_2 IS NULL THEN NULL
       WHEN 1.0 / (1.0 + exp(0.9 + 4.0 * EXT_SOURCE_2)) > 0.15 THEN 1 ELSE 0 END::INTEGER
    AS prediction
FROM a
"""


def decisions(spark: SparkSession, data_dir: str, refuse_class: int = 1) -> DataFrame:
    apps = applicants(spark, data_dir)
    scored = standin_scorer().transform(apps)
    return scored.withColumn("decision", X.decision(F.col("prediction"), refuse_class))


def credit_decision(spark: SparkSession, data_dir: str, refuse_class: int = 1) -> DataFrame:
    """Grant or refuse every applicant from the predicted class; writes the decision table."""
    out = decisions(spark, data_dir, refuse_class).select(
        q(KEY), F.col("prediction").cast("int"), "decision")
    return persist_result(spark, out, "decision-table")


CREDIT_DECISION_SQL = f"""
WITH s AS ({BATCH_SCORING_SQL})
SELECT SK_ID_CURR, prediction,
  CASE WHEN prediction IS NULL THEN NULL WHEN prediction = 1 THEN 'refuse' ELSE 'grant' END
    AS decision
FROM s
"""


def refusal_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For refused applicants, the first non-positive of document 3 and the external scores."""
    scored = decisions(spark, data_dir)
    return (scored.where(F.col("decision") == "refuse")
            .select(q(KEY), X.reason_code().alias("reason_code")))


_REASON_SQL = """CASE WHEN FLAG_DOCUMENT_3 <= 0 THEN 'FLAG_DOCUMENT_3'
       WHEN EXT_SOURCE_1 <= 0 THEN 'EXT_SOURCE_1'
       WHEN EXT_SOURCE_2 <= 0 THEN 'EXT_SOURCE_2'
       WHEN EXT_SOURCE_3 <= 0 THEN 'EXT_SOURCE_3' ELSE 'other' END"""

REFUSAL_REASON_CODES_SQL = f"""
WITH a AS ({_APPLICANTS_SQL})
SELECT SK_ID_CURR, {_REASON_SQL} AS reason_code
FROM a WHERE 1.0 / (1.0 + exp(0.9 + 4.0 * EXT_SOURCE_2)) > 0.15
"""


def score_ids(model: LinearScoreModel, apps: DataFrame, ids: DataFrame) -> DataFrame:
    """Score requested ids: lookup by key, unknown ids give no row, repeats give one."""
    wanted = ids.select(F.col(ids.columns[0]).alias(KEY))
    return (model.transform(only_keys(apps, wanted, KEY))
            .select(q(KEY), F.col("probability").cast("double"), F.col("prediction").cast("int")))


def score_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every applicant named by a valid request of the log (each request id's earliest row)."""
    from riskframe.streaming.scoring import representatives
    reps = representatives(load(spark, data_dir, "score_requests"))
    ids = parse_requests(reps).select("requested_id")
    return score_ids(standin_scorer(), applicants(spark, data_dir), ids)


SCORE_BY_ID_SQL = f"""
WITH a AS ({_APPLICANTS_SQL}),
reps AS (SELECT request_id, arg_min(path, (received_at, path)) AS path FROM score_requests
         GROUP BY request_id),
ids AS (SELECT DISTINCT TRY_CAST(substr(path, 10) AS BIGINT) AS id FROM reps
        WHERE regexp_full_match(path, '/predict/[0-9]+'))
SELECT SK_ID_CURR, 1.0 / (1.0 + exp(0.9 + 4.0 * EXT_SOURCE_2)) AS probability,
  CASE WHEN EXT_SOURCE_2 IS NULL THEN NULL
       WHEN 1.0 / (1.0 + exp(0.9 + 4.0 * EXT_SOURCE_2)) > 0.15 THEN 1 ELSE 0 END::INTEGER
    AS prediction
FROM a WHERE SK_ID_CURR IN (SELECT id FROM ids)
"""


# --- encodings and scaling -----------------------------------------------------------

ONE_HOT_EXCLUDE = tuple(X.YES_NO_FLAGS)


def one_hot_source_columns(train: DataFrame) -> list[str]:
    return string_columns(train, exclude=ONE_HOT_EXCLUDE)


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named 0/1 indicators in long form; vocabulary from train, first sorted level dropped."""
    train = load(spark, data_dir, "application_train")
    levels = encode.fit_one_hot(train, one_hot_source_columns(train))
    apps = applicants(spark, data_dir)
    names = [f"{c}_{lv}" for c, lvs in levels.items() for lv in lvs]
    # by position: two levels may differ only by case, which Spark can't tell apart in names
    positions = [f"f{i}" for i in range(len(names))]
    wide = apps.select(q(KEY), *encode.one_hot_columns(levels)).toDF(KEY, *positions)
    return melt(wide, [KEY], positions, "int", "_pos", "value").select(
        q(KEY), name_at(names, "_pos").alias("feature"), "value")


def _one_hot_sql() -> str:
    from riskframe.sources.tables import is_string, schema_of
    cols = [f.name for f in schema_of("application_train").fields
            if is_string(f.dataType) and f.name not in ONE_HOT_EXCLUDE]
    parts = []
    for c in cols:
        parts.append(f"""
SELECT a.SK_ID_CURR, '{c}_' || l.lv AS feature, coalesce((a.{c} = l.lv)::INTEGER, 0) AS value
FROM a, (SELECT DISTINCT {c} AS lv FROM application_train WHERE {c} IS NOT NULL
         AND {c} > (SELECT min({c}) FROM application_train)) l""")
    return f"WITH a AS ({_APPLICANTS_SQL})" + "\nUNION ALL\n".join(parts)


def ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions in the fixed level lists; an unlisted value fails the job."""
    apps = applicants(spark, data_dir)
    return apps.select(q(KEY), *[encode.ordinal_column(c, lv)
                                 for c, lv in encode.ORDINAL_LEVELS.items()])


ONE_HOT_ENCODING_SQL = _one_hot_sql()

ORDINAL_ENCODING_SQL = f"""
WITH a AS ({_APPLICANTS_SQL})
SELECT SK_ID_CURR,
  (list_position(['Cash loans', 'Revolving loans'], NAME_CONTRACT_TYPE) - 1)::INTEGER
    AS NAME_CONTRACT_TYPE,
  (list_position(['M', 'F', 'XNA'], CODE_GENDER) - 1)::INTEGER AS CODE_GENDER,
  (list_position(['N', 'Y'], FLAG_OWN_CAR) - 1)::INTEGER AS FLAG_OWN_CAR,
  (list_position(['N', 'Y'], FLAG_OWN_REALTY) - 1)::INTEGER AS FLAG_OWN_REALTY,
  (list_position(['Unemployed', 'Student', 'Pensioner', 'Working', 'Commercial associate',
                  'State servant', 'Businessman', 'Maternity leave'], NAME_INCOME_TYPE) - 1)::INTEGER
    AS NAME_INCOME_TYPE,
  (list_position(['Lower secondary', 'Secondary / secondary special', 'Incomplete higher',
                  'Higher education', 'Academic degree'], NAME_EDUCATION_TYPE) - 1)::INTEGER
    AS NAME_EDUCATION_TYPE,
  (list_position(['Widow', 'Separated', 'Single / not married', 'Married', 'Civil marriage',
                  'Unknown'], NAME_FAMILY_STATUS) - 1)::INTEGER AS NAME_FAMILY_STATUS
FROM a
"""

SCALED_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
                  "DAYS_BIRTH", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x − training mean) / training population std; constant columns use 1."""
    train = load(spark, data_dir, "application_train")
    stats = encode.fit_standardizer(train, SCALED_COLUMNS)
    return applicants(spark, data_dir).select(q(KEY), *encode.standardize_columns(stats))


def _scaling_sql() -> str:
    fit = ", ".join(f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 "
                    f"ELSE stddev_pop({c}) END AS s_{c}" for c in SCALED_COLUMNS)
    cols = ", ".join(f"({c}::DOUBLE - m_{c}) / s_{c} AS {c}" for c in SCALED_COLUMNS)
    return (f"WITH a AS ({_APPLICANTS_SQL}), f AS (SELECT {fit} FROM application_train) "
            f"SELECT SK_ID_CURR, {cols} FROM a, f")


STANDARD_SCALING_SQL = _scaling_sql()


# --- imputation ----------------------------------------------------------------------

MEDIAN_COLUMNS = ["AMT_ANNUITY", "AMT_GOODS_PRICE", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def fit_exact_medians(train: DataFrame, columns: list[str]) -> dict[str, float | None]:
    long = melt(train, [], columns)
    rows = exact_quantiles(long, ["column_name"], "value", {"median": 0.5}).collect()
    found = {r["column_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in columns}


def fit_approx_medians(train: DataFrame, columns: list[str], accuracy: int = 10000
                       ) -> dict[str, float | None]:
    """Approximate medians whose rank error is at most about 1/accuracy of the rows."""
    row = train.agg(*[F.percentile_approx(q(c), 0.5, accuracy).alias(c) for c in columns]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in columns}


def _impute_and_write(spark: SparkSession, data_dir: str, fills: dict, name: str) -> DataFrame:
    apps = applicants(spark, data_dir)
    filled = apps.select(q(KEY), "is_train", *[
        F.coalesce(q(c).cast("double"), F.lit(v).cast("double")).alias(c) for c, v in fills.items()])
    out = persist_result(spark, filled, name, partition_by=["is_train"])
    return out.withColumn("is_train", F.col("is_train").cast("boolean"))


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill four columns with their exact training median; writes imputed train and test."""
    train = load(spark, data_dir, "application_train")
    medians = fit_exact_medians(train, MEDIAN_COLUMNS)
    out = _impute_and_write(spark, data_dir, medians, "median-imputed")
    return out.select(q(KEY), "is_train", *MEDIAN_COLUMNS)


MEDIAN_IMPUTATION_SQL = f"""
WITH a AS ({_APPLICANTS_SQL}),
m AS (SELECT quantile_cont(AMT_ANNUITY, 0.5) AS m1, quantile_cont(AMT_GOODS_PRICE, 0.5) AS m2,
             quantile_cont(EXT_SOURCE_2, 0.5) AS m3, quantile_cont(EXT_SOURCE_3, 0.5) AS m4
      FROM application_train)
SELECT SK_ID_CURR, is_train, coalesce(AMT_ANNUITY, m1) AS AMT_ANNUITY,
  coalesce(AMT_GOODS_PRICE, m2) AS AMT_GOODS_PRICE, coalesce(EXT_SOURCE_2, m3) AS EXT_SOURCE_2,
  coalesce(EXT_SOURCE_3, m4) AS EXT_SOURCE_3
FROM a, m
"""


def approximate_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median imputation with approximate medians; one report row per column."""
    train = load(spark, data_dir, "application_train")
    medians = fit_approx_medians(train, MEDIAN_COLUMNS)
    _impute_and_write(spark, data_dir, medians, "approx-median-imputed")
    apps = applicants(spark, data_dir)
    counts = apps.agg(*[F.count_if(q(c).isNull()).alias(c) for c in MEDIAN_COLUMNS]).first()
    rows = [(c, medians[c], int(counts[c]) if medians[c] is not None else 0)
            for c in MEDIAN_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, fill_value double, n_filled long")


def mode_imputation(spark: SparkSession, data_dir: str, max_levels: int = 100) -> DataFrame:
    """Fill low-cardinality columns with the training mode (ties to the smallest)."""
    from riskframe.operators.profile import column_modes, distinct_counts
    train = load(spark, data_dir, "application_train")
    candidates = [c for c in train.columns if c not in (KEY, LABEL)]
    nd = distinct_counts(train, candidates)
    chosen = [c for c in candidates if 1 <= nd[c] <= max_levels]
    modes = column_modes(train, chosen)
    apps = applicants(spark, data_dir)
    fills = {c: modes[c] for c in chosen}
    filled = apps.select(q(KEY), "is_train", *[
        F.coalesce(q(c), F.lit(v).cast(apps.schema[c].dataType)).alias(c) for c, v in fills.items()],
        *[c for c in apps.columns if c not in fills and c not in (KEY, "is_train")])
    persist_result(spark, filled, "mode-imputed", partition_by=["is_train"])
    counts = apps.groupBy("is_train").agg(
        *[F.count_if(q(c).isNull()).alias(c) for c in chosen]).collect() if chosen else []
    by_split = {r["is_train"]: r for r in counts}
    rows = []
    string_cols = set(string_columns(train))
    for c in chosen:
        text = modes[c] if c in string_cols else None
        number = float(modes[c]) if c not in string_cols else None
        n_tr = int(by_split[True][c]) if True in by_split else 0
        n_te = int(by_split[False][c]) if False in by_split else 0
        rows.append((c, text, number, n_tr, n_te))
    return spark.createDataFrame(
        rows, "column_name string, fill_text string, fill_number double, "
              "n_filled_train long, n_filled_test long")


def _mode_sql() -> str:
    from riskframe.sources.tables import is_string, schema_of
    parts = []
    for f in schema_of("application_train").fields:
        c = f.name
        if c in (KEY, LABEL):
            continue
        mode = (f"(SELECT {c} FROM application_train WHERE {c} IS NOT NULL GROUP BY {c} "
                f"ORDER BY count(*) DESC, {c} LIMIT 1)")
        text, number = ((mode, "NULL::DOUBLE") if is_string(f.dataType)
                        else ("NULL::VARCHAR", f"{mode}::DOUBLE"))
        parts.append(
            f"SELECT '{c}' AS column_name, {text} AS fill_text, {number} AS fill_number, "
            f"(SELECT count(*) FROM application_train WHERE {c} IS NULL)::BIGINT AS n_filled_train, "
            f"(SELECT count(*) FROM application_test WHERE {c} IS NULL)::BIGINT AS n_filled_test "
            f"WHERE (SELECT count(DISTINCT {c}) FROM application_train) BETWEEN 1 AND 100")
    return "\nUNION ALL\n".join(parts)


MODE_IMPUTATION_SQL = _mode_sql()


# --- splits and samples --------------------------------------------------------------

def split_column(key: str = KEY, seed: int = 42, test_share: float = 0.2):
    return F.when(X.uniform(f"split{seed}", q(key)) < F.lit(test_share), F.lit("test")
                  ).otherwise(F.lit("train"))


def train_validation_split(spark: SparkSession, data_dir: str, seed: int = 42,
                           test_share: float = 0.2) -> DataFrame:
    """80/20 unstratified split drawn from a hash of (seed, SK_ID_CURR)."""
    train = load(spark, data_dir, "application_train")
    return train.select(q(KEY), split_column(KEY, seed, test_share).alias("split"))


TRAIN_VALIDATION_SPLIT_SQL = """
SELECT SK_ID_CURR,
  CASE WHEN ('0x' || substr(md5('split42:' || SK_ID_CURR::VARCHAR), 1, 8))::BIGINT::DOUBLE
            / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM application_train
"""


def exact_applicant_sample(spark: SparkSession, data_dir: str, n: int = 1000,
                           seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) training applicants, drawn by a hash of (seed, key)."""
    train = load(spark, data_dir, "application_train").select(KEY, LABEL)
    return sample_n(train, n, KEY, seed)
