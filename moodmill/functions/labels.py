"""Label encodings and probability thresholds.

Corpus polarity is 0 (negative), 2 (neutral) or 4 (positive).  The models are
binary; the stream and the evaluation derive three classes (0, 1, 2) from the
positive-class probability with two thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE_THRESHOLD = 0.33
POSITIVE_THRESHOLD = 0.66


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_not_negative(c) -> Column:
    """0 stays 0; any other non-NULL polarity becomes 1; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c == 0, 0).otherwise(1)


def label_positive(c) -> Column:
    """4 becomes 1; any other non-NULL polarity becomes 0; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c == 4, 1).otherwise(0)


def label_inverted(c) -> Column:
    """1 means negative: ``1 - not_negative``."""
    return (F.lit(1) - label_not_negative(c)).cast("int")


def label_three_class(c) -> Column:
    """0, 2, 4 become 0, 1, 2 (integer division by two)."""
    return F.floor(_col(c) / F.lit(2)).cast("int")


def binary_target(c) -> Column:
    """Training target: 0 for polarity 0, 1 for polarity 4, NULL otherwise."""
    c = _col(c)
    return F.when(c == 0, 0).when(c == 4, 1).otherwise(F.lit(None)).cast("int")


def predict_at_threshold(p, t: float) -> Column:
    """Binary prediction ``p > t`` (strict)."""
    return (_col(p) > F.lit(t)).cast("int")


def sentiment_label(p, neg: float = NEGATIVE_THRESHOLD, pos: float = POSITIVE_THRESHOLD) -> Column:
    """The stream's rule: ``(p > neg) + (p > pos)``, so exactly ``neg`` is negative."""
    p = _col(p)
    return (predict_at_threshold(p, neg) + predict_at_threshold(p, pos)).cast("int")


def sentiment_label_inclusive(p, neg: float = NEGATIVE_THRESHOLD, pos: float = POSITIVE_THRESHOLD) -> Column:
    """The evaluation's rule: ``p <= neg`` is 0, ``p >= pos`` is 2, otherwise 1."""
    p = _col(p)
    return (F.when(p.isNull(), F.lit(None))
            .when(p <= F.lit(neg), 0)
            .when(p >= F.lit(pos), 2)
            .otherwise(1)).cast("int")


def glyph(label) -> Column:
    """Display glyph of a three-class label: '-', '0' or '+'."""
    c = _col(label)
    return (F.when(c == 0, "-").when(c == 1, "0").when(c == 2, "+")
            .otherwise(F.lit(None).cast("string")))
