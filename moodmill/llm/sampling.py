"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int):
    """True where the CRC-32 of the id, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == fold


def sample_per_class(rows: DataFrame, label_col: str, id_col: str, per_class: int) -> DataFrame:
    """``id_col, label_col`` of up to ``per_class`` rows of every class.

    Rows are ranked by a hash of their id, so the choice does not depend on
    partitioning; classes with fewer rows are taken whole.  Only ids and labels
    are shuffled, and every task first keeps its own best ``per_class``.
    """
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy(F.xxhash64(id_col), id_col))
    ranked = rows.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label_col)
    return ranked.withColumn("rank", rank).where(F.col("rank") <= per_class).drop("rank")
