"""Repeatable, partition-independent splits of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.hashing import in_fraction

SPLIT_SALT = "train-test"
VALIDATION_SALT = "validation"


def split_side(df: DataFrame, id_col: str = "id", test_percent: int = 5,
               salt: str = SPLIT_SALT, keep_null_ids: bool = False) -> DataFrame:
    """Add ``side`` ('train' or 'test'); rows with the same id share a side.

    Rows with a NULL id have no repeatable side: they are dropped, or with
    ``keep_null_ids`` they all go to the training side."""
    test = in_fraction(F.col(id_col), salt, test_percent, 100)
    if not keep_null_ids:
        df = df.where(F.col(id_col).isNotNull())
    return df.withColumn("side", F.when(test, F.lit("test")).otherwise(F.lit("train")))


def sample_train_test(df: DataFrame, id_col: str = "id", test_percent: int = 5,
                      salt: str = SPLIT_SALT, keep_null_ids: bool = True) -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test) DataFrames from ``split_side``."""
    sided = split_side(df, id_col, test_percent, salt, keep_null_ids)
    return (sided.where(F.col("side") == "train").drop("side"),
            sided.where(F.col("side") == "test").drop("side"))
