"""Toxicity by multiple-instance learning.

Only whole documents carry labels, but a document is toxic because of single
sentences. Each sentence gets a probability from the words in it, and a document's
probability is their noisy-or: one minus the chance that no sentence is toxic. Sentences
without any telling word add nothing, and of those that are only faintly suspicious a few
count, so a text is not toxic for its length alone. The
word weights are trained through that formula from document labels, after which the
sentence scores say where the offending passages are.

Edge cases: a null or empty text scores 0; without labels of both classes every word
weighs nothing and all texts score alike; repeated rows score alike.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from riskframe.llm.labelled import labelled_sample
from riskframe.llm.texts import per_text, plain_words

#: Rows of either class, and characters of all of them, in the sample that the weights are fitted on.
FIT_ROWS_PER_CLASS = 3000
FIT_TOTAL_CHARS = 30_000_000
#: A word needs this many standard deviations more toxic documents than chance gives it.
MIN_EVIDENCE = 4.5
MIN_DOCUMENTS = 3
#: Sentences below this probability are faint, and only the ``FEW`` likeliest of them count. They
#: can't make a document toxic by themselves: 0.8 cubed is over a half.
FAINT, FEW = 0.2, 3
STEPS = 150
SHRINKAGE = 1e-4

SCHEMA = "score double, sentences array<string>, sentence_scores array<double>"

_SENTENCE = re.compile(r"[^.!?\n]+")


#: Lengths of the word beginnings that count as features, so that inflected forms share weight.
STEMS = (4, 5, 6)


def features(word: bytes) -> list[bytes]:
    """The word itself and its beginnings."""
    text = word.decode("utf-8", "surrogatepass")
    return [word, *(text[:n].encode("utf-8", "surrogatepass") + b"*"
                    for n in STEMS if len(text) >= n)]


class WordOdds(dict):
    """Summed feature weights of each word, kept for up to ``LIMIT`` words."""

    LIMIT = 500_000

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        odds = sum(self.weights.get(f, 0.0) for f in features(word))
        if len(self) < self.LIMIT:
            self[word] = odds
        return odds


class ToxicityModel:
    """Feature weights and the bias of a sentence's log-odds."""

    def __init__(self, weights: dict[bytes, float], bias: float):
        self.weights, self.bias = weights, bias
        self.odds = WordOdds(weights)

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.bias)

    def sentence_scores(self, sentences: list[str]) -> np.ndarray:
        odds = np.array([sum(map(self.odds.__getitem__, set(plain_words(s)))) for s in sentences], float)
        return np.where(odds == 0, 0.0, 1 / (1 + np.exp(-np.clip(odds + self.bias, -30, 30))))


def noisy_or(scores: np.ndarray) -> float:
    counted = np.append(scores[scores >= FAINT], np.sort(scores[scores < FAINT])[-FEW:])
    return float(1 - np.prod(1 - counted))


def telling_features(texts: list[str], labels: list[int]) -> list[bytes]:
    """Features found in clearly more toxic documents than their frequency explains."""
    spread, toxic = Counter(), Counter()
    for text, label in zip(texts, labels):
        held = {f for w in set(plain_words(text)) for f in features(w)}
        spread.update(held)
        if label:
            toxic.update(held)
    # A long text holds more words of any kind, so the share is that of the features found.
    share = sum(toxic.values()) / max(1, sum(spread.values()))
    return [f for f, n in spread.items() if n >= MIN_DOCUMENTS
            and toxic[f] - n * share > MIN_EVIDENCE * (n * share * (1 - share)) ** 0.5]


def fit(texts: list[str], labels: list[int], steps: int = STEPS) -> ToxicityModel:
    """Fit feature weights through the noisy-or likelihood of the document labels."""
    vocabulary = {f: i for i, f in enumerate(sorted(telling_features(texts, labels)))}
    bias = -5.0
    if len(set(labels)) < 2 or not vocabulary:
        return ToxicityModel({}, bias)
    document, sentence, word = [], [], []
    for d, text in enumerate(texts):
        for part in _SENTENCE.findall(text):
            known = [vocabulary[f] for w in set(plain_words(part)) for f in features(w)
                     if f in vocabulary]
            if not known:
                continue
            word += known
            sentence += [len(document)] * len(known)
            document.append(d)
    document, sentence, word = map(np.array, (document, sentence, word))
    toxic = np.array(labels, bool)
    weights, moved, bias_moved = np.zeros(len(vocabulary)), np.full(len(vocabulary), 1e-8), 1e-8
    for _ in range(steps):
        odds = np.bincount(sentence, weights[word], len(document)) + bias
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))
        pull = np.where(toxic, 1 / np.maximum(1 - clean, 1e-6), 0.0)
        slope = p * (1 - pull[document])
        step = np.bincount(word, slope[sentence], len(weights)) + SHRINKAGE * len(texts) * weights
        moved += step ** 2
        weights -= 0.5 * step / np.sqrt(moved)
        bias_moved += slope.sum() ** 2
        bias -= 0.1 * slope.sum() / np.sqrt(bias_moved)
    return ToxicityModel({w: float(weights[i]) for w, i in vocabulary.items()
                          if abs(weights[i]) > 1e-3}, float(bias))


def fit_on(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
           rows_per_class: int = FIT_ROWS_PER_CLASS, total_chars: int = FIT_TOTAL_CHARS
           ) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents."""
    return fit(*labelled_sample(docs, labels, label_col, rows_per_class, total_chars=total_chars))


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column | str) -> Column:
    """A struct of the document's score and its offending sentences with their scores.

    A sentence is offending if it alone is likelier toxic than not.
    """
    shared = spark.sparkContext.broadcast(model)

    def score(whole: str) -> tuple:
        sentences = _SENTENCE.findall(whole)
        scores = shared.value.sentence_scores(sentences)
        worst = np.flatnonzero(scores >= 0.5)
        return (noisy_or(scores), [sentences[i].strip() for i in worst], scores[worst].tolist())

    return per_text(score, SCHEMA)(text)
