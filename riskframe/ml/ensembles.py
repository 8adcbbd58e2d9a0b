"""Fitted tree ensembles as arrays, scored many rows at a time, and local explanations of them.

``TreeScorer`` holds what MLlib's boosted-tree pipeline does after imputation: scaling and trees.
It needs no Spark session, so tasks can score perturbed rows by the thousand.

An applicant is explained by a local linear surrogate. Perturbed applicants are drawn feature by
feature from the quartile bins of the fitted rows and scored. A regression of their scores,
weighted towards the applicant, has one indicator per feature: whether the perturbed value lies in
the applicant's own bin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.ml.explain import bin_tables, draw_bins, local_surrogate, scaling_factor
from riskframe.session import shuffle_partitions


@dataclass
class TreeScorer:
    """Trees as arrays with one row per tree: a leaf is its own child."""

    mean: np.ndarray
    scale: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int
    factor: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of unscaled features."""
        x = (rows - self.mean) * self.scale * self.factor
        margin, every = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, children, value in zip(self.feature, self.threshold, self.children, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                right = x[every, feature[node]] > threshold[node]
                node = children[node, right.astype(np.int64)]
            margin += value[node]
        return 1 / (1 + np.exp(-2 * margin))

    def binned(self, values: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """``probability`` of rows whose features take few values, as a function of their places in ``values``.

        ``values`` has one row per feature. A split then has one answer per place, and trees share many splits.
        """
        x = (values.T - self.mean) * self.scale * self.factor
        number = np.min_scalar_type(self.feature.shape[1]).type
        # All bits set where a row goes right, so that whole columns of node numbers are chosen at once.
        right = np.where(x.T[self.feature] > self.threshold[..., None], np.iinfo(number).max, 0).astype(number)

        splits: dict[tuple[int, bytes], int] = {}

        def branches(tree: int, node: int) -> tuple | np.integer:
            """(split, left branches, right branches) or a leaf; splits that all values pass alike are left out."""
            left, other = self.children[tree, node]
            if left == node:
                return number(node)
            answer = right[tree, node]
            if answer.all() or not answer.any():
                return branches(tree, other if answer.all() else left)
            split = splits.setdefault((self.feature[tree, node], answer.tobytes()), len(splits))
            return split, branches(tree, left), branches(tree, other)

        trees = [branches(tree, 0) for tree in range(len(self.value))]
        tables = [(feature, np.frombuffer(answer, number)) for feature, answer in splits]

        def probability(places: np.ndarray) -> np.ndarray:
            places, margin = places.T.astype(np.intp, order="C"), np.zeros(len(places))
            answers = [table.take(places[feature]) for feature, table in tables]

            def leaf(tree: tuple | np.integer) -> np.ndarray:
                """Number of the leaf that each row comes to."""
                if type(tree) is not tuple:
                    return tree
                split, left, other = tree
                low = leaf(left)
                return low ^ (answers[split] & (low ^ leaf(other)))

            for tree, value in zip(trees, self.value):
                margin += value.take(leaf(tree))
            return 1 / (1 + np.exp(-2 * margin))

        return probability


def tree_scorer(model: PipelineModel, n_features: int) -> TreeScorer:
    """The scaling and the trees of a fitted boosted-tree pipeline."""
    scaler = next((s for s in model.stages if isinstance(s, StandardScalerModel)), None)
    mean, deviation = ((scaler.mean.toArray(), scaler.std.toArray()) if scaler
                       else (np.zeros(n_features), np.ones(n_features)))
    boosted = next(s for s in model.stages if isinstance(s, GBTClassificationModel))
    trees = []
    for tree, weight in zip(boosted.trees, boosted.treeWeights):
        nodes, waiting = [], [(tree._call_java("rootNode"), None, 0)]
        while waiting:
            node, parent, side = waiting.pop()
            at = len(nodes)
            if parent is not None:
                nodes[parent][2][side] = at
            if node.subtreeDepth() == 0:
                nodes.append((0, np.inf, [at, at], node.prediction() * weight))
                continue
            nodes.append((node.split().featureIndex(), node.split().threshold(), [at, at], 0.0))
            waiting += [(node.leftChild(), at, 0), (node.rightChild(), at, 1)]
        trees.append(nodes)
    most = max(map(len, trees))
    padded = [nodes + [(0, np.inf, [0, 0], 0.0)] * (most - len(nodes)) for nodes in trees]
    feature, threshold, children, value = (np.array([[node[i] for node in nodes] for nodes in padded]) for i in range(4))
    return TreeScorer(mean, np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0),
                      feature, threshold, children, value, max(t.depth for t in boosted.trees),
                      scaling_factor(model, n_features))


def explain_trees(model: PipelineModel, fitted: DataFrame, rows: DataFrame, key: str, features: list[str],
                  names: list[str], n_samples: int = 5000, seed: int = 42) -> DataFrame:
    """(key, feature, weight, rank, probability, surrogate) for every row of ``rows`` and feature.

    ``features`` hold no nulls, in ``fitted`` as in ``rows``. The same seed gives the same result.
    """
    scorer = tree_scorer(model, len(features))
    edges, counts, means = bin_tables(fitted, features)
    state = rows.sparkSession.sparkContext.broadcast((scorer, edges, counts, means))
    by_name = np.argsort(np.argsort(names))
    width = len(features)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer, edges, counts, means = state.value
        upto = np.cumsum(counts, 1) / np.maximum(counts.sum(1, keepdims=True), 1)
        drawn_probability = scorer.binned(means)
        for batch in batches:
            rows = batch[features].to_numpy(float)
            for own_key, x, probability in zip(batch[key], rows, scorer.probability(rows)):
                own = (x[:, None] > edges).sum(1).astype(np.uint8)
                drawn = draw_bins(np.random.default_rng([seed, int(own_key)]), upto, n_samples)
                drawn[0] = own
                score = drawn_probability(drawn)
                score[0] = probability
                same = drawn == own
                # Squared distance over the squared width of the kernel, 0.75 times the root of the features.
                near = np.exp(-(width - same.sum(1)) / (0.5625 * width) / 2)
                weights = local_surrogate(same, near, score)
                rank = np.empty(width, int)
                rank[np.lexsort((by_name, -np.abs(weights[:-1])))] = np.arange(1, width + 1)
                yield pd.DataFrame({key: own_key, "feature": names, "weight": weights[:-1], "rank": rank,
                                    "probability": score[0], "surrogate": weights.sum()})

    return (rows.select(key, *[F.col(c).cast("double").alias(c) for c in features])
            .repartition(shuffle_partitions(rows.sparkSession), key)
            .mapInPandas(explain, f"{key} long, feature string, weight double, rank int, probability double, "
                                  "surrogate double"))
