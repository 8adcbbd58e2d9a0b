"""Serving jobs: request validation, streaming scoring and the exported serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.applicants import save_standin_scorer
from riskframe.plans.common import write_case_sensitive, write_table
from riskframe.plans.history import applicant_features
from riskframe.session import output_path
from riskframe.sources.tables import KEY, LABEL, applicants, load, table_path
from riskframe.streaming.monitoring import monitor_requests
from riskframe.streaming.requests import classify_requests
from riskframe.streaming.scoring import StreamPaths, run_request_stream

_VALID_PATH_SQL = "regexp_full_match(path, '/predict/[0-9]+')"


def request_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be served: malformed paths and ids naming no applicant."""
    requests = load(spark, data_dir, "score_requests").select(
        "request_id", "received_at", "path").distinct()
    judged = classify_requests(requests, applicants(spark, data_dir).select(KEY))
    return judged.where(F.col("reason").isNotNull()).select(
        "request_id", "received_at", "path", "reason")


REQUEST_LOG_VALIDATION_SQL = f"""
WITH a AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test),
r AS (SELECT DISTINCT request_id, received_at, path FROM score_requests)
SELECT request_id, received_at, path,
  CASE WHEN NOT {_VALID_PATH_SQL} THEN 'malformed_path' ELSE 'unknown_applicant' END AS reason
FROM r
WHERE NOT {_VALID_PATH_SQL}
   OR TRY_CAST(substr(path, 10) AS BIGINT) IS NULL
   OR TRY_CAST(substr(path, 10) AS BIGINT) NOT IN (SELECT SK_ID_CURR FROM a)
"""


def _stream(spark: SparkSession, data_dir: str, with_decisions: bool) -> DataFrame:
    model_path = save_standin_scorer(spark)
    paths = StreamPaths(output_path(spark, "request-stream"))
    return run_request_stream(spark, table_path(data_dir, "score_requests"),
                              applicants(spark, data_dir), model_path, paths, with_decisions)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each prediction request of the log as a stream; retries and invalid ones removed."""
    return _stream(spark, data_dir, with_decisions=False).select(
        "request_id", KEY, "requested_at", "received_at", "prediction")


def request_decision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the request stream into grant/refuse decisions with refusal reasons."""
    return _stream(spark, data_dir, with_decisions=True).select(
        "request_id", KEY, "decision", "reason_code")


_REPS_SQL = f"""
WITH a AS (SELECT *, TRUE AS is_train FROM application_train
           UNION ALL BY NAME SELECT *, FALSE AS is_train FROM application_test),
r AS (SELECT request_id, arg_min(path, (received_at, path)) AS path,
             arg_min(requested_at, (received_at, path)) AS requested_at,
             min(received_at) AS received_at
      FROM score_requests GROUP BY request_id),
v AS (SELECT r.*, TRY_CAST(substr(path, 10) AS BIGINT) AS id FROM r WHERE {_VALID_PATH_SQL}),
s AS (SELECT v.request_id, a.*, v.requested_at, v.received_at AS rec,
        CASE WHEN a.EXT_SOURCE_2 IS NULL THEN NULL
             WHEN 1.0 / (1.0 + exp(0.9 + 4.0 * a.EXT_SOURCE_2)) > 0.15 THEN 1 ELSE 0 END AS pred
      FROM v JOIN a ON a.SK_ID_CURR = v.id)
"""

SCORE_REQUEST_STREAM_SQL = _REPS_SQL + """
SELECT request_id, SK_ID_CURR, requested_at, rec AS received_at, pred::INTEGER AS prediction FROM s
"""

REQUEST_DECISION_STREAM_SQL = _REPS_SQL + """
SELECT request_id, SK_ID_CURR,
  CASE WHEN pred IS NULL THEN NULL WHEN pred = 1 THEN 'refuse' ELSE 'grant' END AS decision,
  CASE WHEN pred = 1 THEN
    CASE WHEN FLAG_DOCUMENT_3 <= 0 THEN 'FLAG_DOCUMENT_3' WHEN EXT_SOURCE_1 <= 0 THEN 'EXT_SOURCE_1'
         WHEN EXT_SOURCE_2 <= 0 THEN 'EXT_SOURCE_2' WHEN EXT_SOURCE_3 <= 0 THEN 'EXT_SOURCE_3'
         ELSE 'other' END END AS reason_code
FROM s
"""


def score_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, refusal rate and mean default probability per day and source, from the request stream."""
    return monitor_requests(spark, table_path(data_dir, "score_requests"), applicants(spark, data_dir),
                            save_standin_scorer(spark), output_path(spark, "score-monitoring"))


SCORE_MONITORING_SQL = f"""
WITH a AS (SELECT SK_ID_CURR, EXT_SOURCE_2 FROM application_train
           UNION ALL SELECT SK_ID_CURR, EXT_SOURCE_2 FROM application_test),
r AS (SELECT * FROM score_requests QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY received_at, path, requested_at, source NULLS LAST) = 1),
s AS (SELECT r.requested_at::DATE AS day, source,
        CASE WHEN NOT isnan(EXT_SOURCE_2) THEN 1.0 / (1.0 + exp(0.9 + 4.0 * EXT_SOURCE_2)) END AS p
      FROM r LEFT JOIN a ON {_VALID_PATH_SQL} AND a.SK_ID_CURR = TRY_CAST(substr(path, 10) AS BIGINT)
      WHERE received_at - requested_at <= INTERVAL 3 DAYS)
SELECT day, source, count(*) AS n_requests, count(p) AS n_scored,
  avg(CASE WHEN p > 0.15 THEN 1.0 WHEN p IS NOT NULL THEN 0.0 END) AS refusal_rate, avg(p) AS mean_probability
FROM s GROUP BY day, source
"""


def serving_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving tables keyed by an explicit client id: train and test features,
    labels, and raw application attributes. Returns the export index."""
    feats, names = applicant_features(spark, data_dir)
    root = output_path(spark, "serving")
    keyed = feats.withColumnRenamed(KEY, "ID_CLIENT")
    for flag, name in ((True, "X_train"), (False, "X_test")):
        write_case_sensitive(spark, keyed.where(F.col("is_train") == flag).drop("is_train", LABEL),
                             f"{root}/{name}")
    apps = applicants(spark, data_dir)
    write_table(apps.where("is_train").select(F.col(KEY).alias("ID_CLIENT"), LABEL),
                f"{root}/y_train")
    write_table(apps.withColumnRenamed(KEY, "ID_CLIENT"), f"{root}/app_all")
    index = apps.select(F.col(KEY).alias("ID_CLIENT"), "is_train", F.col(LABEL).cast("int"))
    write_table(index, f"{root}/index")
    return spark.read.parquet(f"{root}/index")


SERVING_TABLE_EXPORT_SQL = """
SELECT SK_ID_CURR AS ID_CLIENT, TRUE AS is_train, TARGET FROM application_train
UNION ALL SELECT SK_ID_CURR, FALSE, NULL::INTEGER FROM application_test
"""
