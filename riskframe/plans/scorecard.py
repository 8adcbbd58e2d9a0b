"""Uses of stored Weight-of-Evidence bins: drift of the scored population, and a points scorecard.

Bins are fixed on the training applicants. Any applicant's value finds its bin again: by the
stored edges where bins are ranges, also beyond the outer ones, and by equal value otherwise.
``BIN`` is -1 for missing values and -2 for values that no bin holds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.common import persist_result, write_table
from riskframe.plans.selection import feature_bins, kept_positions, useful_features
from riskframe.session import output_path
from riskframe.sources.tables import KEY, LABEL

MISSING, UNKNOWN = -1, -2
LEAST_SHARE = 0.0001
BASE_POINTS, BASE_ODDS, DOUBLING_POINTS = 600, 50, 20


@dataclass
class Bins:
    """The bins of one feature: inner edges, or single values with their bin numbers."""

    edges: np.ndarray | None
    values: np.ndarray
    numbers: np.ndarray
    woe: dict[int, float]

    def find(self, x: np.ndarray) -> np.ndarray:
        if self.edges is not None:
            found = np.searchsorted(self.edges, x, side="left")
        elif len(self.values):
            at = np.minimum(np.searchsorted(self.values, x), len(self.values) - 1)
            found = np.where(self.values[at] == x, self.numbers[at], UNKNOWN)
        else:
            found = np.full(len(x), UNKNOWN)
        return np.where(np.isnan(x), MISSING, found)

    def possible(self) -> list[int]:
        inner = range(len(self.edges) + 1) if self.edges is not None else self.numbers.tolist()
        return [UNKNOWN, MISSING, *inner]


def stored_bins(table: DataFrame, names: list[str]) -> list[Bins]:
    """The bins of each named feature. A numeric feature has at most some twenty."""
    rows = table.select("VAR_NAME", "BIN", "MIN_VALUE", "WOE", "EDGES").toPandas()
    groups = dict(list(rows.groupby("VAR_NAME")))
    result = []
    for name in names:
        bins = groups[name]
        edges = next((e for e in bins["EDGES"] if e is not None), None)
        single = bins[bins["BIN"] >= 0].sort_values("MIN_VALUE") if edges is None else bins[:0]
        result.append(Bins(None if edges is None else np.array(edges[1:-1], float),
                           single["MIN_VALUE"].to_numpy(float), single["BIN"].to_numpy(int),
                           dict(zip(bins["BIN"], bins["WOE"]))))
    return result


def bin_numbers(features: list[Bins], columns: list[str]) -> Column:
    """An array with the bin of each column's value."""
    def find(values: pa.Array) -> pa.Array:
        x = values.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(features))
        found = np.empty(x.shape, np.int32)
        for i, feature in enumerate(features):
            found[:, i] = feature.find(x[:, i])
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(features), dtype=np.int32), found.ravel())

    return F.arrow_udf(find, "array<int>").asNondeterministic()(F.array(*[F.col(c).cast("double") for c in columns]))


def stability_index(counts: DataFrame) -> DataFrame:
    """Shares and the index of each feature from (VAR_NAME, BIN, n_train, n_test)."""
    totals = counts.groupBy("VAR_NAME").agg(F.sum("n_train").alias("train"), F.sum("n_test").alias("test"))
    shares = counts.join(F.broadcast(totals), "VAR_NAME").select(
        "VAR_NAME", "BIN", "n_train", "n_test", F.try_divide("n_train", "train").alias("train_share"),
        F.try_divide("n_test", "test").alias("test_share"))
    train, test = (F.when(F.col(c).isNotNull(), F.greatest(c, F.lit(LEAST_SHARE))) for c in ("train_share", "test_share"))
    index = shares.groupBy("VAR_NAME").agg(F.sum((test - train) * F.log(test / train)).alias("psi"))
    return shares.join(F.broadcast(index), "VAR_NAME")


def population_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how far the test applicants' shares in the WoE bins are from the training ones'."""
    frame, names, table = feature_bins(spark, data_dir)
    numbers = bin_numbers(stored_bins(table, names), [f"f{i}" for i in range(len(names))])
    counts = (frame.select("is_train", numbers.alias("bins")).select("is_train", F.posexplode("bins").alias("at", "BIN"))
              .groupBy("at", "BIN").agg(F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test")))
    counts = persist_result(spark, counts.select(F.get(F.array(*map(F.lit, names)), F.col("at")).alias("VAR_NAME"), "BIN",
                                                 "n_train", "n_test"), "bin-counts")
    return stability_index(counts)


def scorecard_points(spark: SparkSession, data_dir: str, base_points: float = BASE_POINTS, base_odds: float = BASE_ODDS,
                     doubling_points: float = DOUBLING_POINTS) -> DataFrame:
    """Default probability and scorecard points of every applicant, from the WoE of their bins.

    ``base_points`` mean odds of ``base_odds`` to one against default, and ``doubling_points`` more
    double them. Writes the scorecard, whose points per feature and bin add up to an applicant's.
    """
    frame, names, table = feature_bins(spark, data_dir)
    chosen = kept_positions(useful_features(table), names)
    names = [names[i] for i in chosen]
    bins = stored_bins(table, names)
    binned = frame.select(KEY, "is_train", LABEL, (bin_numbers(bins, [f"f{i}" for i in chosen]) if bins else
                                                   F.array().cast("array<int>")).alias("bins"))
    binned = persist_result(spark, binned, "binned-applicants")
    evidence = F.array(*[F.create_map(*[F.lit(v) for b in f.possible() for v in (b, float(f.woe.get(b, 0.0)))])
                         for f in bins]) if bins else F.array(F.create_map(F.lit(0), F.lit(0.0)))
    woe = F.zip_with("bins", evidence, lambda b, known: F.try_element_at(known, b)) if bins else F.array(F.lit(0.0))
    rows = persist_result(spark, binned.select(KEY, "is_train", LABEL, woe.alias("woe")), "applicant-evidence")

    fitted = rows.where("is_train").select(F.col(LABEL).cast("double").alias("label"), array_to_vector("woe").alias("features"))
    # MLlib weighs the mean loss, so a penalty of half the squared weights is divided by the rows.
    model = LogisticRegression(regParam=1 / max(fitted.count(), 1), standardization=False, maxIter=500, tol=1e-10).fit(fitted)
    weights, factor = model.coefficients.toArray(), doubling_points / math.log(2)
    start = base_points - factor * (model.intercept + math.log(base_odds))
    card = [(name, int(b), float(f.woe.get(b, 0.0)), float(start / len(bins) - factor * w * f.woe.get(b, 0.0)))
            for name, f, w in zip(names, bins, weights) for b in f.possible()]
    write_table(spark.createDataFrame(card, "VAR_NAME string, BIN int, WOE double, points double"),
                output_path(spark, "scorecard"))

    margin = F.aggregate(F.zip_with("woe", F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w),
                         F.lit(float(model.intercept)), lambda total, x: total + x)
    points = rows.withColumn("margin", margin).select(
        KEY, "is_train", (1 / (1 + F.exp(-F.col("margin")))).alias("probability"),
        (F.lit(float(base_points)) - factor * (F.col("margin") + math.log(base_odds))).alias("points"))
    return persist_result(spark, points, "scorecard-points")
