"""Saveable pipeline stages for the text features and the thresholds.

Every stage has Spark's ``inputCol`` and ``outputCol`` parameters and can be saved
and loaded inside a ``PipelineModel``.  Tokenising runs as JVM expressions;
stemming is the one Python step, an Arrow pandas UDF that stems each distinct
word of a batch once.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import functions as F
from pyspark.sql import types as T

import moodmill
from moodmill.functions import labels, porter, text
from moodmill.operators import features

# Executors may not have this package installed: ship its functions inside
# the pickled UDFs instead of importing them by name on the workers.
cloudpickle.register_pickle_by_value(moodmill)


class _InOut(HasInputCol, HasOutputCol):
    def setInputCol(self, value):
        return self._set(inputCol=value)

    def setOutputCol(self, value):
        return self._set(outputCol=value)


class TweetTokenizer(Transformer, _InOut, DefaultParamsReadable, DefaultParamsWritable):
    """Tweet-aware, lower-cased tokens without single-character punctuation."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, inputCol=None, outputCol=None):
        return self._set(**self._input_kwargs)

    def _transform(self, dataset):
        tokens = text.drop_punctuation(text.tweet_tokens(F.col(self.getInputCol())))
        return dataset.withColumn(self.getOutputCol(), tokens)


class WordTokenizer(Transformer, _InOut, DefaultParamsReadable, DefaultParamsWritable):
    """Lower-cased maximal runs of Unicode letters or digits."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        return dataset.withColumn(self.getOutputCol(), text.words(F.col(self.getInputCol())))


def _stem_series(tokens: pd.Series) -> pd.Series:
    cache: dict[str, str] = {}

    def one(arr):
        if arr is None:
            return None
        out = []
        for w in arr:
            s = cache.get(w)
            if s is None:
                s = porter.stem(w) if w is not None else None
                cache[w] = s
            out.append(s)
        return out

    return tokens.map(one)


stem_tokens = F.pandas_udf(_stem_series, T.ArrayType(T.StringType()))


class Stemmer(Transformer, _InOut, DefaultParamsReadable, DefaultParamsWritable):
    """Porter stem of every token; length and order unchanged."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        return dataset.withColumn(self.getOutputCol(), stem_tokens(F.col(self.getInputCol())))


# Stands in for an empty vocabulary: tokens never contain a NUL character.
EMPTY_VOCABULARY_TERM = "\x00"


class RankedVocabulary(Estimator, _InOut, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a term-count vocabulary with a repeatable order.

    Keeps the ``vocabSize`` terms with the highest total count among terms in
    at least ``minDF`` documents, ties by term, and returns a standard
    ``CountVectorizerModel``.  When no term qualifies, the vocabulary is a
    single term no tokenizer emits, so every count vector is zero.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "maximum vocabulary size", TypeConverters.toInt)
    minDF = Param(Params._dummy(), "minDF", "minimum document frequency", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, vocabSize=20_000, minDF=3):
        super().__init__()
        self._setDefault(vocabSize=20_000, minDF=3)
        self._set(**self._input_kwargs)

    def _fit(self, dataset):
        vocab = features.fit_vocabulary(dataset, self.getInputCol(),
                                        self.getOrDefault(self.vocabSize), self.getOrDefault(self.minDF))
        terms = features.vocabulary_terms(vocab) or [EMPTY_VOCABULARY_TERM]
        return CountVectorizerModel.from_vocabulary(terms, inputCol=self.getInputCol(),
                                                    outputCol=self.getOutputCol())


class ThresholdLabeler(Transformer, _InOut, DefaultParamsReadable, DefaultParamsWritable):
    """Three-class label from a positive-class probability.

    ``rule='stream'``: ``(p > neg) + (p > pos)``.  ``rule='inclusive'``:
    ``p <= neg`` is 0, ``p >= pos`` is 2, otherwise 1.  The input may be a
    probability vector (element 1 is used) or a double column.
    """

    negThreshold = Param(Params._dummy(), "negThreshold", "upper bound of negative", TypeConverters.toFloat)
    posThreshold = Param(Params._dummy(), "posThreshold", "lower bound of positive", TypeConverters.toFloat)
    rule = Param(Params._dummy(), "rule", "'stream' or 'inclusive'", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, negThreshold=labels.NEGATIVE_THRESHOLD,
                 posThreshold=labels.POSITIVE_THRESHOLD, rule="stream"):
        super().__init__()
        self._setDefault(negThreshold=labels.NEGATIVE_THRESHOLD, posThreshold=labels.POSITIVE_THRESHOLD,
                         rule="stream")
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        c = F.col(self.getInputCol())
        if not isinstance(dataset.schema[self.getInputCol()].dataType, T.NumericType):
            c = positive_probability(self.getInputCol())
        neg, pos = self.getOrDefault(self.negThreshold), self.getOrDefault(self.posThreshold)
        rule = self.getOrDefault(self.rule)
        if rule == "stream":
            label = labels.sentiment_label(c, neg, pos)
        elif rule == "inclusive":
            label = labels.sentiment_label_inclusive(c, neg, pos)
        else:
            raise ValueError(f"unknown rule {rule!r}")
        return dataset.withColumn(self.getOutputCol(), label)


def positive_probability(col: str = "probability") -> F.Column:
    """Element 1 of a probability vector."""
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(col))[1]
