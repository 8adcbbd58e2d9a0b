"""Peer cohorts, decisions and explanations for every applicant at once.

A cohort profile fixes a gender indicator, an age bound, optionally a car age
and optionally an all-closed or none-closed bureau history. Membership is one
join of the applicants with the profile table on the gender indicator and year of age,
with the other conditions as a join filter; every per-cohort statistic is then a
grouped aggregation keyed by profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import exprs as X
from riskframe.ml.scorer import standin_scorer
from riskframe.operators.history import attach
from riskframe.operators.ranks import exact_quantiles
from riskframe.operators.reshape import melt
from riskframe.plans.common import persist_result
from riskframe.plans.history import bureau_summary
from riskframe.sources.tables import KEY, LABEL, applicants, load, q

SUMMARY_DIMENSIONS = ["NAME_FAMILY_STATUS", "NAME_INCOME_TYPE", "OCCUPATION_TYPE",
                      "ORGANIZATION_TYPE"]


#: Years of age from here on are one group of the cohort join.
OLDEST = 120


def applicants_with_closed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants with their share of closed bureau credits (0 without history)."""
    summary = bureau_summary(load(spark, data_dir, "bureau")).select(
        KEY, "BUREAU_CREDIT_ACTIVE_Closed")
    return attach(applicants(spark, data_dir), summary, fill=0.0)


def select_members(apps: DataFrame, profiles: DataFrame) -> DataFrame:
    """(profile columns prefixed p_, applicant columns) for every profile and member.

    Spark broadcasts the profile table while it is small, by its own size check. Beyond it, the
    join spreads applicants by gender and year of age; a profile has a row for each year it covers.
    """
    def year(days: Column) -> Column:
        return F.least(F.floor(days / 365), F.lit(OLDEST)).cast("int")

    prof = profiles.select(*[q(c).alias(f"p_{c}") for c in profiles.columns]).withColumn(
        "_male", F.col("p_CODE_GENDER") == F.lit("M")).where("p_MAX_AGE_DAYS >= 0").withColumn(
        "_year", F.explode(F.sequence(F.lit(0), year(F.col("p_MAX_AGE_DAYS")))))
    apps = apps.withColumn("_male", F.coalesce(q("CODE_GENDER") == F.lit("M"), F.lit(False)))
    apps = apps.withColumn("_year", year(F.abs(q("DAYS_BIRTH"))))
    cond = [
        apps["_male"] == prof["_male"],
        apps["_year"] == prof["_year"],
        F.abs(q("DAYS_BIRTH")) <= F.col("p_MAX_AGE_DAYS"),
        F.col("p_OWN_CAR_AGE").isNull() | (q("OWN_CAR_AGE") == F.col("p_OWN_CAR_AGE")),
        F.col("p_CLOSED_SHARE").isNull()
        | (q("BUREAU_CREDIT_ACTIVE_Closed") == F.col("p_CLOSED_SHARE")),
    ]
    return apps.join(prof, cond, "inner").drop("_male", "_year")


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = load(spark, data_dir, "cohort_profiles")
    return select_members(applicants_with_closed_share(spark, data_dir), profiles).withColumnRenamed(
        "p_profile_id", "profile_id")


def peer_cohort_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """(profile_id, SK_ID_CURR, is_train) for every profile and member."""
    return members(spark, data_dir).select("profile_id", KEY, "is_train")


_MEMBERS_SQL = """
WITH a AS (SELECT *, TRUE AS is_train FROM application_train
           UNION ALL BY NAME
           SELECT *, NULL::INTEGER AS TARGET, FALSE AS is_train FROM application_test),
cs AS (SELECT SK_ID_CURR, avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN 1.0 ELSE 0.0 END) AS closed
       FROM bureau GROUP BY SK_ID_CURR),
ac AS (SELECT a.*, coalesce(cs.closed, 0) AS closed FROM a LEFT JOIN cs USING (SK_ID_CURR)),
m AS (SELECT p.profile_id, ac.* FROM cohort_profiles p JOIN ac
      ON (CASE WHEN p.CODE_GENDER = 'M' THEN ac.CODE_GENDER IS NOT DISTINCT FROM 'M'
               ELSE ac.CODE_GENDER IS DISTINCT FROM 'M' END)
     AND abs(ac.DAYS_BIRTH) <= p.MAX_AGE_DAYS
     AND (p.OWN_CAR_AGE IS NULL OR ac.OWN_CAR_AGE = p.OWN_CAR_AGE)
     AND (p.CLOSED_SHARE IS NULL OR ac.closed = p.CLOSED_SHARE))
"""

PEER_COHORT_SELECTION_SQL = _MEMBERS_SQL + "SELECT profile_id, SK_ID_CURR, is_train FROM m"


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and level counts of four dimensions per non-empty cohort (NULL is its own level)."""
    m = members(spark, data_dir)
    size = m.groupBy("profile_id").agg(F.count(F.lit(1)).alias("n")).select(
        "profile_id", F.lit("size").alias("dimension"), F.lit(None).cast("string").alias("level"),
        F.col("n").cast("long"))
    long = melt(m, ["profile_id"], SUMMARY_DIMENSIONS, "string", "dimension", "level")
    dims = long.groupBy("profile_id", "dimension", "level").agg(
        F.count(F.lit(1)).cast("long").alias("n"))
    return size.unionByName(dims)


COHORT_SUMMARY_SQL = _MEMBERS_SQL + """
SELECT profile_id, 'size' AS dimension, NULL::VARCHAR AS level, count(*)::BIGINT AS n FROM m
GROUP BY profile_id
UNION ALL
SELECT profile_id, d.dimension, d.level, count(*)::BIGINT AS n FROM m,
  LATERAL (VALUES ('NAME_FAMILY_STATUS', m.NAME_FAMILY_STATUS),
                  ('NAME_INCOME_TYPE', m.NAME_INCOME_TYPE),
                  ('OCCUPATION_TYPE', m.OCCUPATION_TYPE),
                  ('ORGANIZATION_TYPE', m.ORGANIZATION_TYPE)) d(dimension, level)
GROUP BY profile_id, d.dimension, d.level
"""


def cohort_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile, empty ones included: size, labelled members, default rate, price and income."""
    m = members(spark, data_dir)
    stats = m.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("n_members"), F.count_if("is_train").alias("n_labelled"),
        F.avg(F.when(F.col("is_train"), q(LABEL))).alias("default_rate"),
        F.avg("AMT_GOODS_PRICE").alias("mean_goods_price"))
    inc = exact_quantiles(m.select("profile_id", q("AMT_INCOME_TOTAL").cast("double").alias("v")),
                          ["profile_id"], "v",
                          {"income_q1": 0.25, "income_median": 0.5, "income_q3": 0.75}).drop("n")
    prof = load(spark, data_dir, "cohort_profiles").select("profile_id")
    out = prof.join(stats, "profile_id", "left").join(inc, "profile_id", "left")
    return out.select("profile_id", F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"),
                      F.coalesce("n_labelled", F.lit(0)).cast("long").alias("n_labelled"),
                      F.col("default_rate").cast("double"), "mean_goods_price", "income_q1",
                      "income_median", "income_q3")


def _qs(p: float) -> str:
    return (f"vs[floor((k - 1) * {p})::BIGINT + 1] + ((k - 1) * {p} - floor((k - 1) * {p})) * "
            f"(vs[ceil((k - 1) * {p})::BIGINT + 1] - vs[floor((k - 1) * {p})::BIGINT + 1])")


COHORT_PROFILE_REPORT_SQL = _MEMBERS_SQL + f""",
s AS (SELECT profile_id, count(*) AS n_members, count(*) FILTER (WHERE is_train) AS n_labelled,
        avg(TARGET) FILTER (WHERE is_train) AS default_rate,
        avg(AMT_GOODS_PRICE) AS mean_goods_price,
        count(AMT_INCOME_TOTAL) AS k,
        list_sort(list(AMT_INCOME_TOTAL) FILTER (WHERE AMT_INCOME_TOTAL IS NOT NULL)) AS vs
      FROM m GROUP BY profile_id)
SELECT p.profile_id, coalesce(n_members, 0)::BIGINT AS n_members,
  coalesce(n_labelled, 0)::BIGINT AS n_labelled, default_rate::DOUBLE AS default_rate,
  mean_goods_price,
  CASE WHEN k > 0 THEN {_qs(0.25)} END AS income_q1,
  CASE WHEN k > 0 THEN {_qs(0.5)} END AS income_median,
  CASE WHEN k > 0 THEN {_qs(0.75)} END AS income_q3
FROM cohort_profiles p LEFT JOIN s USING (profile_id)
"""


def decided_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with prediction, decision, cohort mean price, gap and gap reason."""
    m = standin_scorer().transform(members(spark, data_dir))
    m = m.withColumn("decision", X.decision(F.col("prediction")))
    means = m.groupBy("profile_id").agg(F.avg("AMT_GOODS_PRICE").alias("cohort_mean_goods_price"))
    # one row per profile: cheaper to send around than to shuffle every member to its profile
    m = m.join(F.broadcast(means), "profile_id")
    gap = q("AMT_GOODS_PRICE") - F.col("cohort_mean_goods_price")
    refused = F.col("decision") == F.lit("refuse")
    reason = (F.when(refused & (q("AMT_GOODS_PRICE") >= F.col("cohort_mean_goods_price")),
                     F.lit("too_high"))
              .when(refused, F.lit("not_the_cause")))
    return m.withColumn("amount_gap", gap).withColumn("gap_reason", reason)


def amount_gap_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested goods price minus the cohort mean, and whether it explains a refusal."""
    return decided_members(spark, data_dir).select(
        "profile_id", KEY, "decision", "cohort_mean_goods_price", "amount_gap", "gap_reason")


_DECIDED_SQL = _MEMBERS_SQL + """,
d AS (SELECT m.*, CASE WHEN EXT_SOURCE_2 IS NULL THEN NULL
             WHEN 1.0 / (1.0 + exp(0.9 + 4.0 * EXT_SOURCE_2)) > 0.15 THEN 1 ELSE 0 END AS pred
      FROM m),
e AS (SELECT d.*, CASE WHEN pred IS NULL THEN NULL WHEN pred = 1 THEN 'refuse' ELSE 'grant' END
             AS decision,
             avg(AMT_GOODS_PRICE) OVER (PARTITION BY profile_id) AS cohort_mean_goods_price
      FROM d),
g AS (SELECT e.*, AMT_GOODS_PRICE - cohort_mean_goods_price AS amount_gap,
        CASE WHEN decision = 'refuse' AND AMT_GOODS_PRICE >= cohort_mean_goods_price THEN 'too_high'
             WHEN decision = 'refuse' THEN 'not_the_cause' END AS gap_reason
      FROM e)
"""

AMOUNT_GAP_VS_PEERS_SQL = _DECIDED_SQL + """
SELECT profile_id, SK_ID_CURR, decision, cohort_mean_goods_price, amount_gap, gap_reason FROM g
"""


def peer_comparison(spark: SparkSession, data_dir: str, selected: int = 100002,
                    variable: str = "AMT_GOODS_PRICE") -> DataFrame:
    """A variable for each peer, the selected applicant flagged, with the cohort mean."""
    m = members(spark, data_dir)
    means = m.groupBy("profile_id").agg(F.avg(q(variable)).alias("cohort_mean"))
    return m.join(F.broadcast(means), "profile_id").select(
        "profile_id", KEY, q(variable).cast("double").alias("value"),
        (q(KEY) == F.lit(selected)).alias("is_selected"), "cohort_mean")


PEER_COMPARISON_SQL = _MEMBERS_SQL + """
SELECT profile_id, SK_ID_CURR, AMT_GOODS_PRICE AS value, SK_ID_CURR = 100002 AS is_selected,
  avg(AMT_GOODS_PRICE) OVER (PARTITION BY profile_id) AS cohort_mean
FROM m
"""


def decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile and member: prediction, decision, amount gap and refusal reason; written."""
    d = decided_members(spark, data_dir)
    out = d.select("profile_id", KEY, F.col("prediction").cast("int"), "decision",
                   "cohort_mean_goods_price", "amount_gap", "gap_reason",
                   F.when(F.col("decision") == "refuse", X.reason_code()).alias("reason_code"))
    return persist_result(spark, out, "decision-report")


DECISION_REPORT_SQL = _DECIDED_SQL + """
SELECT profile_id, SK_ID_CURR, pred::INTEGER AS prediction, decision, cohort_mean_goods_price,
  amount_gap, gap_reason,
  CASE WHEN decision = 'refuse' THEN
    CASE WHEN FLAG_DOCUMENT_3 <= 0 THEN 'FLAG_DOCUMENT_3' WHEN EXT_SOURCE_1 <= 0 THEN 'EXT_SOURCE_1'
         WHEN EXT_SOURCE_2 <= 0 THEN 'EXT_SOURCE_2' WHEN EXT_SOURCE_3 <= 0 THEN 'EXT_SOURCE_3'
         ELSE 'other' END END AS reason_code
FROM g
"""


def attributions_long(wide: DataFrame, id_col: str = "ID") -> DataFrame:
    """(id, feature, value, sign): negative when < 0, otherwise positive; NULL value, NULL sign."""
    feats = [c for c in wide.columns if c != id_col]
    long = melt(wide, [id_col], feats, "double", "feature", "value")
    sign = (F.when(F.col("value").isNull(), F.lit(None).cast("string"))
            .when(F.col("value") < 0, F.lit("negative")).otherwise(F.lit("positive")))
    return long.withColumn("sign", sign)


def attribution_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precomputed per-applicant attributions as one row per applicant and feature."""
    return attributions_long(load(spark, data_dir, "shap_values"))


def _attrib_sql() -> str:
    from riskframe.sources.tables import schema_of
    feats = [f.name for f in schema_of("shap_values").fields if f.name != "ID"]
    parts = [f"SELECT ID, '{c}' AS feature, CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS value "
             f"FROM shap_values" for c in feats]
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT ID, feature, value, CASE WHEN value IS NULL THEN NULL WHEN value < 0 "
            f"THEN 'negative' ELSE 'positive' END AS sign FROM ({body})")


ATTRIBUTION_LONG_FORMAT_SQL = _attrib_sql()
