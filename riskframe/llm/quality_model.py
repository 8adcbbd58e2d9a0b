"""Text quality from random-indexing word vectors and a small neural network.

Every token of the fitting sample has a fixed random index vector. A token's word
vector is the sum of the index vectors of its neighbours, so tokens used alike get
similar vectors without any matrix factorisation. A document is the mean of its word
vectors, with a few figures on repeated tokens, which a mean cannot show. A two-layer
network turns that into a quality score, whose temperature is
then set on rows the network was not trained on.

Tokens outside the vocabulary fall back to the vector of their shape (lower case,
capitalised, upper case, digits, marks), so unknown words still say something.

Edge cases: a null or empty text pools to the zero vector and gets the score of that;
without labels of both classes the score is the share of good labels.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from riskframe.llm.labelled import labelled_sample
from riskframe.llm.texts import per_text

#: Rows and characters of either class in the sample that the model is fitted on.
FIT_ROWS_PER_CLASS = 2000
FIT_TOTAL_CHARS = 20_000_000
MIN_DOCUMENTS = 5
DIMENSIONS = 64
#: The mean vector, shares of tokens repeated 1 to 3 places on, log length, concentration.
POOLED = DIMENSIONS + 5
HIDDEN = 32
EPOCHS = 60
SEED = 17

_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


def shape(token: str) -> str:
    if token.isdigit():
        return "<digits>"
    if not token[0].isalpha():
        return "<marks>"
    if token.isupper() and len(token) > 1:
        return "<upper>"
    return "<capital>" if token[0].isupper() else "<lower>"


class TokenIds(dict):
    """Row of each token's vector; rows of unknown tokens are those of their shapes."""

    #: Unknown tokens remembered at most, so that a worker's memory stays bounded.
    LIMIT = 500_000

    def __missing__(self, token: str) -> int:
        row = self[shape(token)]
        if len(self) < self.LIMIT:
            self[token] = row
        return row

    def of(self, text: str) -> np.ndarray:
        tokens = _TOKEN.findall(text)
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


@dataclass
class QualityModel:
    ids: TokenIds
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple
    temperature: float

    def pooled(self, text: str) -> np.ndarray:
        ids = self.ids.of(text)
        counts = np.bincount(ids, minlength=len(self.vectors))
        used = np.flatnonzero(counts)
        n = max(1, len(ids))
        again = [(ids[k:] == ids[:-k]).sum() / n if len(ids) > k else 0.0 for k in (1, 2, 3)]
        return np.concatenate([counts[used] @ self.vectors[used] / n, again,
                               [np.log1p(len(ids)), (counts[used].astype(float) ** 2).sum() / n ** 2]])

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        odds = forward((pooled - self.centre) / self.spread, self.layers)[1]
        return 1 / (1 + np.exp(-np.clip(odds / self.temperature, -30, 30)))


def word_vectors(rows: list[np.ndarray], size: int, rng: np.random.Generator) -> np.ndarray:
    """Sum of the sparse random index vectors of the neighbours up to two tokens away."""
    index = rng.choice([-1.0, 0.0, 1.0], (size, DIMENSIONS), p=[0.1, 0.8, 0.1])
    gap = np.full(2, size)
    stream = np.concatenate([part for row in rows for part in (row, gap)] or [gap])
    index = np.vstack([index, np.zeros(DIMENSIONS)])
    total = np.zeros((size + 1, DIMENSIONS))
    for away in (1, 2):
        left, right = stream[:-away], stream[away:]
        for d in range(DIMENSIONS):
            total[:, d] += np.bincount(left, index[right, d], size + 1)
            total[:, d] += np.bincount(right, index[left, d], size + 1)
    total = total[:size]
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def forward(x: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def train_network(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> tuple:
    """Two layers by Adam on the class-balanced logistic loss."""
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    step = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            step += 1
            hidden, odds = forward(x[rows], tuple(layers))
            error = weight[rows] * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[rows].T @ back + 1e-3 * layers[0], back.sum(0),
                      hidden.T @ error + 1e-3 * layers[2], error.sum()]
            for i, g in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g ** 2
                layers[i] = layers[i] - 0.003 * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def calibrate(odds: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the smallest log loss on rows kept out of training."""
    grid = np.geomspace(0.25, 8, 41)
    losses = [np.logaddexp(0, np.where(y == 1, -odds, odds) / t).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def fit(texts: list[str], labels: list[int]) -> QualityModel:
    rng = np.random.default_rng(SEED)
    spread = Counter(t for text in texts for t in set(_TOKEN.findall(text)))
    shapes = ["<digits>", "<marks>", "<upper>", "<capital>", "<lower>"]
    known = sorted(t for t, n in spread.items() if n >= MIN_DOCUMENTS)
    ids = TokenIds({t: i for i, t in enumerate([*shapes, *known])})
    size = len(ids)
    vectors = word_vectors([ids.of(t) for t in texts], size, rng)
    model = QualityModel(TokenIds({t: i for t, i in ids.items() if i >= len(shapes) and t in spread
                                   and spread[t] >= MIN_DOCUMENTS or t in shapes}),
                         vectors, np.zeros(POOLED), np.ones(POOLED), (), 1.0)
    y = np.array(labels, float)
    if len(set(labels)) < 2:
        share = min(max(y.mean() if len(y) else 0.5, 1e-6), 1 - 1e-6)
        model.layers = (np.zeros((POOLED, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN),
                        np.log(share / (1 - share)))
        return model
    x = np.array([model.pooled(t) for t in texts])
    model.centre, model.spread = x.mean(0), x.std(0) + 1e-6
    x = (x - model.centre) / model.spread
    kept = rng.random(len(x)) < 0.2
    if len(set(y[kept])) < 2 or len(set(y[~kept])) < 2:
        kept = np.zeros(len(x), bool)
    model.layers = train_network(x[~kept], y[~kept], rng)
    if kept.any():
        model.temperature = calibrate(forward(x[kept], model.layers)[1], y[kept])
    return model


def fit_on(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
           rows_per_class: int = FIT_ROWS_PER_CLASS, total_chars: int = FIT_TOTAL_CHARS
           ) -> QualityModel:
    """Fit on a bounded sample of the labelled documents."""
    return fit(*labelled_sample(docs, labels, label_col, rows_per_class, total_chars))


def quality(spark: SparkSession, model: QualityModel, text: Column | str) -> Column:
    """A struct with the calibrated probability that a text is good."""
    shared = spark.sparkContext.broadcast(model)

    def score(whole: str) -> tuple:
        return (float(shared.value.scores(shared.value.pooled(whole))),)

    return per_text(score, "score double")(text)
