"""Imputation of many columns by round-robin Bayesian ridge regression, as an MLlib stage.

Columns are standardised, and gaps start at the mean. In each round every column with gaps is
regressed on the other columns of its block over the rows where it is observed, and all gaps
are filled anew. The rows where a column is observed are all rows but those with its gap. So one
pass sums a matrix of products for all rows, which the columns share, and one for the rows
with a gap in each column that has any. Partitions are added up by Spark, row by row of the
matrices, and the regressions are solved on the driver.

Columns without gaps in the fitted rows are regressed once, after the last round, for rows that
come later. The model keeps the regressions of all rounds and replays them. Observed values never
change, and a row's values depend on no other row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.ml.iterative import bayesian_ridge
from riskframe.plans.common import persist_result
from riskframe.sources.tables import q


def _param(name: str, doc: str, kind) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=kind)


def _vector(columns: list[str]) -> F.Column:
    """The columns as one array of doubles, without NaN and infinity."""
    return F.array(*[F.when(F.abs(q(c).cast("double")) < float("inf"), q(c).cast("double")) for c in columns])


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


class RidgeImputerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fills the gaps of ``inputCols`` in place; all other columns stay as they are."""

    inputCols = _param("inputCols", "columns to fill", TypeConverters.toListString)
    means = _param("means", "mean of each column", TypeConverters.toListFloat)
    deviations = _param("deviations", "deviation of each column", TypeConverters.toListFloat)
    sizes = _param("sizes", "columns filled in each round", TypeConverters.toListInt)
    targets = _param("targets", "positions of the columns filled, round by round", TypeConverters.toListInt)
    weights = _param("weights", "weights of all columns and an intercept for each target", TypeConverters.toListFloat)

    def rounds(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """(positions, weights) of each round; the last weight is the intercept."""
        ends = np.cumsum(self.getOrDefault(self.sizes))[:-1]
        targets = np.array(self.getOrDefault(self.targets), int)
        weights = np.array(self.getOrDefault(self.weights)).reshape(len(targets), -1)
        return list(zip(np.split(targets, ends), np.split(weights, ends)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getOrDefault(self.inputCols)
        if not columns:
            return dataset
        means, deviations = (np.array(self.getOrDefault(p)) for p in (self.means, self.deviations))
        rounds = self.rounds()

        def fill(values: pd.Series) -> pd.Series:
            x = np.array(values.tolist(), float).reshape(-1, len(columns))
            filled = replay((x - means) / deviations, rounds)[:, :-1] * deviations + means
            return pd.Series(list(np.where(np.isnan(x), filled, x)))

        filled = F.pandas_udf(fill, "array<double>").asNondeterministic()(_vector(columns))
        place = {c: i for i, c in enumerate(columns)}
        return dataset.withColumn("_filled", filled).select(*[
            F.get("_filled", F.lit(place[c])).alias(c) if c in place else q(c) for c in dataset.columns])


def replay(x: np.ndarray, rounds: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Standardised rows with their gaps filled, and a column of ones."""
    gaps = np.isnan(x)
    filled = np.hstack([np.where(gaps, 0.0, x), np.ones((len(x), 1))])
    for targets, weights in rounds:
        filled[:, targets] = np.where(gaps[:, targets], filled @ weights.T, x[:, targets])
    return filled


def _products(rows: DataFrame, width: int, gaps: list[int], means: np.ndarray, deviations: np.ndarray,
              rounds: list) -> np.ndarray:
    """Sums of products of the filled columns: over all rows, then over those with each gap."""
    def multiply(batches):
        total = np.zeros((len(gaps) + 1, width + 1, width + 1))
        for batch in batches:
            x = (_matrix(batch.column("x"), width) - means) / deviations
            filled = replay(x, rounds)
            total[0] += filled.T @ filled
            for i, j in enumerate(gaps):
                part = filled[np.isnan(x[:, j])]
                total[i + 1] += part.T @ part
        lines = total.reshape(-1, width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(lines))), pa.array(list(lines))], ["line", "v"])

    def add(lines: pa.Table) -> pa.Table:
        return pa.table({"line": lines["line"][:1], "v": pa.array([_matrix(lines["v"], width + 1).sum(0)])})

    summed = (rows.mapInArrow(multiply, "line long, v array<double>")
              .groupBy("line").applyInArrow(add, "line long, v array<double>").orderBy("line").toArrow())
    return _matrix(summed["v"], width + 1).reshape(len(gaps) + 1, width + 1, width + 1)


def _regression(products: np.ndarray, target: int, others: np.ndarray) -> np.ndarray:
    """Weights of all columns and the intercept for one target, from its products."""
    weights = np.zeros(len(products))
    n = products[-1, -1]
    if n < 2:
        return weights
    mean = products[-1] / n
    centred = products - n * np.outer(mean, mean)
    coefficients, intercept = bayesian_ridge(centred[np.ix_(others, others)], centred[others, target],
                                             centred[target, target], n, mean[others], mean[target])
    weights[others], weights[-1] = coefficients, intercept
    return weights


class RidgeImputer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a :class:`RidgeImputerModel`.

    ``blocks`` are lists of columns, each column in exactly one, that are regressed only on each
    other. By default one block holds all columns.
    """

    inputCols = _param("inputCols", "columns to fill", TypeConverters.toListString)
    blocks = _param("blocks", "block number of each column", TypeConverters.toListInt)
    maxIter = _param("maxIter", "rounds at most", TypeConverters.toInt)
    tol = _param("tol", "change of weights, in deviations, at which to stop", TypeConverters.toFloat)

    def __init__(self, columns: list[str] | None = None, blocks: list[list[str]] | None = None,
                 max_iter: int = 10, tol: float = 1e-3):
        super().__init__()
        columns = columns or []
        blocks = blocks or [columns]
        if sorted(c for block in blocks for c in block) != sorted(columns):
            raise ValueError("every column must be in exactly one block")
        number = {c: i for i, block in enumerate(blocks) for c in block}
        self._set(inputCols=columns, blocks=[number[c] for c in columns], maxIter=max_iter, tol=tol)

    def _fit(self, dataset: DataFrame) -> RidgeImputerModel:
        columns = self.getOrDefault(self.inputCols)
        block, width = np.array(self.getOrDefault(self.blocks)), len(columns)
        rows = persist_result(dataset.sparkSession, dataset.select(_vector(columns).alias("x")), "imputer-rows")
        stats = (rows.select(F.posexplode("x").alias("at", "v")).groupBy("at")
                 .agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("deviation"), F.count_if(F.isnull("v")).alias("gaps"))
                 .toPandas().set_index("at").reindex(range(width)))
        means = stats["mean"].fillna(0.0).to_numpy(float)
        deviations = stats["deviation"].fillna(0.0).to_numpy(float)
        deviations = np.where(deviations > 0, deviations, 1.0)
        with_gaps = np.flatnonzero(stats["gaps"].fillna(0) > 0).tolist()
        others = {j: np.flatnonzero((block == block[j]) & (np.arange(width) != j)) for j in range(width)}

        rounds, before = [], None
        for _ in range(self.getOrDefault(self.maxIter) if with_gaps else 0):
            products = _products(rows, width, with_gaps, means, deviations, rounds)
            weights = np.array([_regression(products[0] - products[i + 1], j, others[j])
                                for i, j in enumerate(with_gaps)])
            rounds.append((np.array(with_gaps), weights))
            if before is not None and np.abs(weights - before).max() < self.getOrDefault(self.tol):
                break
            before = weights
        whole = [j for j in range(width) if j not in set(with_gaps)]
        if whole:
            products = _products(rows, width, [], means, deviations, rounds)[0]
            rounds.append((np.array(whole), np.array([_regression(products, j, others[j]) for j in whole])))
        model = RidgeImputerModel()
        return model._set(
            inputCols=columns, means=means.tolist(), deviations=deviations.tolist(),
            sizes=[len(t) for t, _ in rounds], targets=[int(j) for t, _ in rounds for j in t],
            weights=[float(v) for _, w in rounds for v in w.ravel()])
