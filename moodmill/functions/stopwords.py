"""English stop words of the production model.

The list is Spark's default English list (``StopWordsRemover``) united with
the words below, which a second common English list adds to it: 211 words in
all.  Note that ``not``, ``no`` and ``nor`` are stop words here too.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover

# Words present in the second list but not in Spark's default English list.
EXTRA_STOP_WORDS = [
    "ain", "aren", "couldn", "d", "didn", "doesn", "hadn", "hasn", "haven", "isn",
    "ll", "m", "ma", "mightn", "mightn't", "mustn", "needn", "needn't", "o", "re",
    "shan", "should've", "shouldn", "that'll", "ve", "wasn", "weren", "won",
    "wouldn", "y",
]


def stopword_list() -> list[str]:
    """Spark's default English stop words plus the extra words, de-duplicated, sorted."""
    return sorted(set(StopWordsRemover.loadDefaultStopWords("english")) | set(EXTRA_STOP_WORDS))
