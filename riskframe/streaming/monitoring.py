"""Daily monitoring of the scoring service from its request stream.

Every request id is represented by its earliest received row. The row is kept in Spark's state
store, so a retry in any later batch is recognised without reading earlier requests again. A
batch gives out changes: a new representative counts once, and one that it replaces is taken
back. Daily figures are sums of changes, so they depend neither on batches nor on the order of
files.

A request that was received more than ``MAX_DELAY_DAYS`` after it was made is too late and is
written apart. Once the watermark shows that nothing in time can come any more for the
day of a request, the day is closed and the request leaves the state. The watermark follows the
time of receipt and leaves files ``disorder`` to arrive in another order than they were received.

Each batch writes to folders of its own number, which a replay overwrites. So a stopped stream
goes on without loss or repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskframe.ml.scorer import LinearScoreModel
from riskframe.sources.tables import KEY, schema_of
from riskframe.streaming.requests import classify_requests
from riskframe.streaming.scoring import stream_source_path

MAX_DELAY_DAYS = 3
_DAY = 86_400_000_000

_ROW = "received long, path string, requested long, source string"
_FIELDS = ["received", "path", "requested", "source"]


def _order(row: tuple) -> tuple:
    received, path, requested, source = row
    return received, path, requested, source is None, source or ""


def _represent(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the representative of one request id: 1 for a new one, -1 for one it replaces."""
    if state.hasTimedOut:
        state.remove()
        return
    old = state.get if state.exists else None
    # Most requests have one row, so this is called for nearly every row: plain lists are quickest.
    rows = [tuple(None if v != v else v for v in row)
            for batch in batches for row in zip(*(batch[field].tolist() for field in _FIELDS))]
    best = min(rows + ([old] if old else []), key=_order)
    if best != old:
        state.update(best)
        changes = [(1, *best)] + ([(-1, *old)] if old else [])
        columns = dict(zip(["change", *_FIELDS], map(list, zip(*changes))))
        yield pd.DataFrame(columns | {"request_id": [key[0]] * len(changes)})
    closes = (max(best[0], best[2]) + (MAX_DELAY_DAYS + 1) * _DAY) // 1000
    state.setTimeoutTimestamp(max(closes, state.getCurrentWatermarkMs() + 1))


def _write_batch(changes: DataFrame, batch_id: int, applicants: DataFrame, model: LinearScoreModel,
                 root: str) -> None:
    changes = changes.persist()
    late = F.col("received") - F.col("requested") > MAX_DELAY_DAYS * _DAY
    (changes.where(late).select("change", "request_id", "path", F.timestamp_micros("requested").alias("requested_at"),
                                F.timestamp_micros("received").alias("received_at"), "source")
     .write.mode("overwrite").parquet(f"{root}/late/batch_id={batch_id}"))
    judged = classify_requests(changes.where(~late), applicants.select(KEY))
    asked = F.when(F.col("reason").isNull(), F.col("requested_id"))
    scored = model.transform(judged.withColumn(KEY, asked).join(applicants, KEY, "left"))
    counted = F.when(F.col("prediction").isNotNull(), F.col("change")).otherwise(0)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("requested") / _DAY).cast("int"))
    (scored.groupBy(day.alias("day"), "source").agg(
        F.sum("change").alias("requests"), F.sum(counted).alias("scored"),
        F.sum(counted * F.coalesce(F.col("prediction").cast("int"), F.lit(0))).alias("refused"),
        F.sum(counted * F.coalesce("probability", F.lit(0.0))).alias("probability"))
     .write.mode("overwrite").parquet(f"{root}/daily/batch_id={batch_id}"))
    changes.unpersist()


def monitor_requests(spark: SparkSession, source_path: str, applicants: DataFrame, model_path: str, root: str,
                     disorder: str = "31 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all request files that are there, then return the daily figures so far.

    Running again with the same ``root`` goes on where the last run stopped.
    """
    model = LinearScoreModel.load(model_path)
    reader = spark.readStream.schema(schema_of("score_requests"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = (reader.parquet(stream_source_path(spark, source_path)).withWatermark("received_at", disorder)
                .select("request_id", "received_at", "path", "source", F.unix_micros("received_at").alias("received"),
                        F.unix_micros("requested_at").alias("requested")))
    changes = requests.groupBy("request_id").applyInPandasWithState(
        _represent, f"change int, {_ROW}, request_id long", _ROW, "update", GroupStateTimeout.EventTimeTimeout)
    query = (changes.writeStream.outputMode("update")
             .foreachBatch(lambda batch, number: _write_batch(batch, number, applicants, model, root))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return daily_figures(spark, root)


def daily_figures(spark: SparkSession, root: str) -> DataFrame:
    """(day, source, n_requests, n_scored, refusal_rate, mean_probability) from all batches so far."""
    sums = spark.read.parquet(f"{root}/daily").groupBy("day", "source").agg(
        *[F.sum(c).alias(c) for c in ("requests", "scored", "refused", "probability")])
    return sums.where("requests > 0").select(
        "day", "source", F.col("requests").alias("n_requests"), F.col("scored").alias("n_scored"),
        F.try_divide("refused", "scored").alias("refusal_rate"),
        F.try_divide("probability", "scored").alias("mean_probability"))


def late_requests(spark: SparkSession, root: str) -> DataFrame:
    """The requests that came too late."""
    columns = ["request_id", "path", "requested_at", "received_at", "source"]
    return (spark.read.parquet(f"{root}/late").groupBy(*columns).agg(F.sum("change").alias("change"))
            .where("change > 0").select(*columns))
