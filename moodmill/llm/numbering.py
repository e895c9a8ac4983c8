"""Gapless row numbers without a task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group are spread over so many hash buckets; each is numbered on its own.
BUCKETS = 4096


def number_rows(rows: DataFrame, group_cols: list[str], key_cols: list[str], name: str,
                buckets: int = BUCKETS) -> DataFrame:
    """``rows`` with ``name``, a number from 0 without gaps inside every group.

    The order is that of a hash of ``key_cols`` (then the columns themselves),
    so it is random but the same for the same rows, however they are
    partitioned.  Rows that agree in all key columns are numbered in any order.
    ``rows`` is read twice and should be a stored table.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*key_cols))
    hashed = hashed.withColumn("_bucket", F.pmod("_hash", F.lit(buckets)).cast("int"))
    keys = [*group_cols, "_bucket"]
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = hashed.groupBy(*keys).agg(F.count("*").alias("_rows"))
    offsets = counts.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    offsets = offsets.select(*[F.col(k).alias(f"_of{i}") for i, k in enumerate(keys)], "_before")
    same = [F.col(k).eqNullSafe(F.col(f"_of{i}")) for i, k in enumerate(keys)]
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash", *key_cols))
    numbered = hashed.withColumn("_within", within).join(offsets, same)
    return numbered.select(*rows.columns, (F.col("_before") + F.col("_within") - 1).alias(name))
