"""A fixed linear scorer as a persistable ML Transformer.

Serves a logistic model whose coefficients are known in advance (a scorecard,
or a model trained elsewhere): probability = 1 / (1 + exp(−(b + Σ wᵢ·xᵢ))),
prediction = 1 when the probability exceeds a threshold. NULL inputs give NULL
probability and prediction. It saves and loads like any MLlib stage, so batch
and stream scoring can read it from a path.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.tables import q


class LinearScoreModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns",
                      typeConverter=TypeConverters.toListString)
    weights = Param(Params._dummy(), "weights", "one weight per input column",
                    typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept",
                      typeConverter=TypeConverters.toFloat)
    threshold = Param(Params._dummy(), "threshold", "probability above which class 1",
                      typeConverter=TypeConverters.toFloat)
    probabilityCol = Param(Params._dummy(), "probabilityCol", "output probability column",
                           typeConverter=TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output prediction column",
                          typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, weights=None, intercept=0.0, threshold=0.5,
                 probabilityCol="probability", predictionCol="prediction"):
        super().__init__()
        self._setDefault(intercept=0.0, threshold=0.5, probabilityCol="probability",
                         predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = F.lit(self.getOrDefault(self.intercept))
        for col, w in zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.weights)):
            margin = margin + F.lit(w) * q(col).cast("double")
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
        pred = (F.when(p > F.lit(self.getOrDefault(self.threshold)), F.lit(1))
                .when(p.isNotNull(), F.lit(0)).cast("int"))
        return dataset.withColumns({self.getOrDefault(self.probabilityCol): p,
                                    self.getOrDefault(self.predictionCol): pred})


def standin_scorer() -> LinearScoreModel:
    """The fixed stand-in scorer: p = 1/(1 + exp(0.9 + 4·EXT_SOURCE_2)), class 1 when p > 0.15."""
    return LinearScoreModel(inputCols=["EXT_SOURCE_2"], weights=[-4.0], intercept=-0.9,
                            threshold=0.15)
