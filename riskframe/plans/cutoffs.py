"""From which default probability does refusing an applicant pay?

A cut-off refuses everyone above it and grants the others. Every distinct probability is tried,
from running counts of granted applicants, so the rows are read once and not once per cut-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.ranks import with_rank_offsets
from riskframe.plans.common import persist_result
from riskframe.plans.statistics import PAYOFFS, scored_training_rows
from riskframe.sources.tables import LABEL


def cutoff_scores(scored: DataFrame, label: str = LABEL, probability: str = "probability") -> DataFrame:
    """Refusals, defaults among granted loans and mean payoff at 0 and every distinct probability.

    One row per payoff table and cut-off; no rows without applicants.
    """
    spark = scored.sparkSession
    counts = (scored.groupBy(F.col(probability).alias("cutoff"))
              .agg(F.count_if(F.col(label) == 0).alias("good"), F.count_if(F.col(label) == 1).alias("bad")))
    good, bad = counts.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    n = good + bad
    lowest = spark.createDataFrame([(0.0, 0, 0)] if n else [], "cutoff double, good long, bad long")
    outcomes = F.explode(F.create_map(F.lit("good"), F.col("good"), F.lit("bad"), F.col("bad")))
    ranked = with_rank_offsets(
        counts.unionByName(lowest).select("cutoff", outcomes.alias("outcome", "cnt"))
        .groupBy("outcome", "cutoff").agg(F.sum("cnt").alias("cnt")), ["outcome"], "cutoff")
    upto = F.col("before") + F.col("cnt")
    granted = ranked.groupBy("cutoff").agg(F.max(F.when(F.col("outcome") == "good", upto)).alias("good"),
                                           F.max(F.when(F.col("outcome") == "bad", upto)).alias("bad"))
    payoffs = F.explode(F.array(*[F.struct(F.lit(preset).alias("preset"), (
        (F.col("good") * pay[0, 0] + (good - F.col("good")) * pay[0, 1]
         + F.col("bad") * pay[1, 0] + (bad - F.col("bad")) * pay[1, 1]) / n if n else F.lit(None).cast("double")
    ).alias("score")) for preset, pay in PAYOFFS.items()]))
    n_granted = F.col("good") + F.col("bad")
    rows = granted.select("*", payoffs.alias("paid")).select(
        "paid.preset", "cutoff", (n - n_granted).alias("n_refused"),
        ((n - n_granted) / F.lit(n)).alias("refusal_rate"),
        F.try_divide("bad", n_granted).alias("granted_default_rate"), "paid.score")
    rows = persist_result(spark, rows, "cutoff-scores")
    # one row per payoff table; of equal scores the largest cut-off wins
    best = rows.groupBy("preset").agg(F.max(F.struct("score", "cutoff"))["cutoff"].alias("best"))
    return rows.join(F.broadcast(best), "preset").withColumn("is_best", F.col("cutoff") == F.col("best")).drop("best")


def refusal_cutoff_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business score of the training applicants at every possible cut-off of their probability."""
    scored = scored_training_rows(spark, data_dir)
    return cutoff_scores(scored.select(LABEL, F.round("probability", 9).alias("probability")))


REFUSAL_CUTOFF_SEARCH_SQL = """
WITH a AS (SELECT TARGET, round(1.0 / (1.0 + exp(0.9 + 4.0 * EXT_SOURCE_2)), 9) AS p
  FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)),
c AS (SELECT cutoff, sum(n) AS n, sum(bad) AS bad FROM (
    SELECT p AS cutoff, 1 AS n, TARGET AS bad FROM a
    UNION ALL SELECT 0.0, 0, 0 WHERE EXISTS (SELECT 1 FROM a)) GROUP BY cutoff),
g AS (SELECT cutoff, sum(n) OVER (ORDER BY cutoff) AS gn, sum(bad) OVER (ORDER BY cutoff) AS gb,
    sum(n) OVER () AS tn, sum(bad) OVER () AS tb FROM c),
s AS (
  SELECT 'training' AS preset, *, ((gn - gb) + 0.5 * (tn - tb - gn + gb) + (tb - gb))::DOUBLE / tn AS score FROM g
  UNION ALL
  SELECT 'serving', *, (0.5 * (gn - gb) + 0.25 * gb + (tb - gb))::DOUBLE / tn FROM g)
SELECT preset, cutoff::DOUBLE AS cutoff, (tn - gn)::BIGINT AS n_refused,
  (tn - gn)::DOUBLE / tn AS refusal_rate,
  CASE WHEN gn > 0 THEN gb::DOUBLE / gn END AS granted_default_rate, score,
  row_number() OVER (PARTITION BY preset ORDER BY score DESC, cutoff DESC) = 1 AS is_best
FROM s
"""
