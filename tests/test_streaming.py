"""The request stream resumes after a stop without losing or repeating requests."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from riskframe.ml.scorer import standin_scorer
from riskframe.sources.tables import applicants, schema_of
from riskframe.streaming.monitoring import late_requests, monitor_requests
from riskframe.streaming.scoring import StreamPaths, run_request_stream


def test_stream_restarts_without_loss_or_repeats(spark, sf001):
    apps = applicants(spark, sf001)
    ids = [r["SK_ID_CURR"] for r in apps.select("SK_ID_CURR").orderBy("SK_ID_CURR").limit(3).collect()]
    t0 = dt.datetime(2026, 11, 1, 12, 0, 0)
    # made-up request log rows: a retry of request 1 arrives in the second file
    first = [(1, f"/predict/{ids[0]}", t0, t0, "api"), (2, "/predict/abc", t0, t0, None),
             (3, f"/predict/{ids[1]}", t0, t0, "dashboard")]
    second = [(1, f"/predict/{ids[0]}", t0, t0 + dt.timedelta(hours=1), "api"),
              (4, f"/predict/{ids[2]}", t0, t0 + dt.timedelta(days=2), "batch-replay"),
              (5, "/predict/1", t0, t0, "api")]
    root = tempfile.mkdtemp(prefix="riskframe-stream-")
    source = os.path.join(root, "requests")
    schema = schema_of("score_requests")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(source, "part1"))
    model_path = os.path.join(root, "model")
    standin_scorer().save(model_path)
    paths = StreamPaths(os.path.join(root, "run"))
    files = os.path.join(source, "*", "*.parquet")
    out1 = run_request_stream(spark, files, apps, model_path, paths, max_files_per_trigger=1)
    assert sorted(r["request_id"] for r in out1.collect()) == [1, 3]
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(source, "part2"))
    out2 = run_request_stream(spark, files, apps, model_path, paths, max_files_per_trigger=1)
    rows = out2.collect()
    assert sorted(r["request_id"] for r in rows) == [1, 3, 4]
    one = [r for r in rows if r["request_id"] == 1][0]
    assert one["received_at"] == t0
    quarantined = spark.read.parquet(paths.quarantine)
    reasons = {r["request_id"]: r["reason"] for r in quarantined.collect()}
    assert reasons == {2: "malformed_path", 5: "unknown_applicant"}
    assert out2.where(F.col("prediction").isNull() & F.col("SK_ID_CURR").isNull()).count() == 0


def test_monitoring_keeps_request_ids_in_state_and_sets_late_ones_apart(spark, sf001):
    apps = applicants(spark, sf001)
    scored = apps.where("EXT_SOURCE_2 is not null").select("SK_ID_CURR").orderBy("SK_ID_CURR").limit(2)
    a, b = (f"/predict/{r['SK_ID_CURR']}" for r in scored.collect())
    noon = dt.datetime(2026, 11, 5, 12)
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    # Made-up request log. The stream stops in the middle of the day; then an earlier received row
    # of request 1 turns up, as do a retry of request 2, a late request and one just in time.
    files = [
        [(1, a, noon, noon + hour, "api"), (2, b, noon, noon, None), (3, "/predict/x", noon, noon, "api")],
        [(1, a, noon, noon, "batch"), (2, b, noon, noon + 9 * hour, "api"), (4, a, noon, noon + 3 * day + hour, "api"),
         (5, b, noon, noon + 3 * day, "api")],
        [(6, a, noon + 90 * day, noon + 90 * day, "api")],
    ]
    root = tempfile.mkdtemp(prefix="riskframe-monitoring-")
    standin_scorer().save(f"{root}/model")
    counts = []
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema_of("score_requests")).coalesce(1).write.parquet(f"{root}/requests/part{i}")
        daily = monitor_requests(spark, f"{root}/requests/*/*.parquet", apps, f"{root}/model", f"{root}/run",
                                 max_files_per_trigger=1)
        counts.append({(r["day"].day, r["source"]): (r["n_requests"], r["n_scored"]) for r in daily.collect()
                       if r["day"].year == 2026})
    assert counts[0] == {(5, "api"): (2, 1), (5, None): (1, 1)}
    assert counts[1] == counts[2] == {(5, "api"): (2, 1), (5, "batch"): (1, 1), (5, None): (1, 1)}
    assert [r["request_id"] for r in late_requests(spark, f"{root}/run").collect()] == [4]
