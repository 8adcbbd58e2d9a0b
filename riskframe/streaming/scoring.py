"""Structured Streaming scorer of prediction requests.

The request log is read as a file stream. Each micro-batch is handled in
``foreachBatch``:

1. every request is reduced to its representative row, the earliest received
   (ties: smallest path), within the batch;
2. request ids already represented in an earlier batch are dropped with an
   anti join against the ``seen`` table, so retries never score twice;
3. representatives are validated: malformed paths and unknown applicants go to
   a quarantine table with their reason, the rest are joined with the applicant
   table and scored with the saved model;
4. every output is written to a folder named by the batch id, overwritten on
   replay, so a restart from the checkpoint neither loses nor repeats rows.

Late rows count like any others: there is no watermark and nothing is dropped
for lateness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import exprs as X
from riskframe.ml.scorer import LinearScoreModel
from riskframe.sources.tables import KEY, schema_of
from riskframe.streaming.requests import classify_requests


@dataclass
class StreamPaths:
    """Folders of one streaming job: checkpoint, results, quarantine and seen ids."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen"


def representatives(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest received, ties broken by the smallest path."""
    best = F.min(F.struct("received_at", "path", "requested_at", "source")).alias("_r")
    return requests.groupBy("request_id").agg(best).select("request_id", "_r.*")


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def _previous(spark: SparkSession, base: str, batch_id: int) -> DataFrame | None:
    try:
        prev = spark.read.parquet(base)
    except AnalysisException:
        return None
    return prev.where(F.col("batch_id") < batch_id)


def process_batch(batch: DataFrame, batch_id: int, applicants: DataFrame,
                  model: LinearScoreModel, paths: StreamPaths, with_decisions: bool) -> None:
    spark = batch.sparkSession
    reps = representatives(batch)
    prev = _previous(spark, paths.seen, batch_id)
    if prev is not None:
        reps = reps.join(prev.select("request_id").distinct(), "request_id", "left_anti")
    reps = reps.persist()
    reps.select("request_id", "received_at", "path").write.mode("overwrite").parquet(
        _batch_folder(paths.seen, batch_id))
    judged = classify_requests(reps, applicants.select(KEY))
    judged.where(F.col("reason").isNotNull()).select(
        "request_id", "received_at", "path", "reason").write.mode("overwrite").parquet(
        _batch_folder(paths.quarantine, batch_id))
    good = judged.where(F.col("reason").isNull()).select(
        "request_id", F.col("requested_id").alias(KEY), "requested_at", "received_at")
    scored = model.transform(good.join(applicants, KEY, "inner"))
    if with_decisions:
        decided = scored.withColumn("decision", X.decision(F.col("prediction")))
        out = decided.select("request_id", KEY, "decision", F.when(
            F.col("decision") == "refuse", X.reason_code()).alias("reason_code"))
    else:
        out = scored.select("request_id", KEY, "requested_at", "received_at",
                            F.col("prediction").cast("int"))
    out.write.mode("overwrite").parquet(_batch_folder(paths.results, batch_id))
    reps.unpersist()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """The path to stream from: a folder as is; a single file as a one-file glob pattern.

    The file stream source lists a folder for new files; a table stored as one
    file is matched by a pattern that names exactly that file.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(hpath).isFile():
        return path
    folder, name = path.rstrip("/").rsplit("/", 1)
    return f"{folder}/[{name[0]}]{name[1:]}"


def run_request_stream(spark: SparkSession, source_path: str, applicants: DataFrame,
                       model_path: str, paths: StreamPaths, with_decisions: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every request file available now, then return the accumulated results.

    Running again with the same ``paths`` resumes from the checkpoint.
    """
    model = LinearScoreModel.load(model_path)
    reader = spark.readStream.schema(schema_of("score_requests"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(spark, source_path))
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: process_batch(df, bid, applicants, model, paths,
                                                         with_decisions))
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_results(spark, paths)


def read_results(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.results).drop("batch_id")
