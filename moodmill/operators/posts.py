"""Posts keyed by status id: re-delivered and replayed lines never duplicate a post.

``merge_posts`` folds any set of flat-post rows into one row per ``post_id`` in
a single aggregation: the earliest landed copy (least ``landed_at``, then
``msg_id``) supplies the columns and ``deliveries`` counts the copies (each
landed line has its own ``msg_id``).  The aggregate combines map-side, so only
one row per post and partition crosses the shuffle.

The stored posts table is a log of merged batches.  ``merge_into`` writes every
batch to its own partition and touches no other, so a crash cannot harm older
posts, and merging a batch again replaces it by the same rows.
``read_posts_table`` folds the batches into one row per post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MERGED_COLUMNS = ["post_id", "first_msg_id", "first_landed_at", "deliveries", "created_at",
                  "event_time", "text", "hashtags", "place_name", "lon", "lat", "lang"]

_CARRIED = MERGED_COLUMNS[4:]


def _fold(rows: DataFrame, keys: list[str], landed_at: str, msg_id: str, deliveries: Column,
          columns: list[str]) -> DataFrame:
    """One row per ``keys``, with the ``columns`` of the earliest landed copy."""
    first = F.min(F.struct(F.col(landed_at).alias("landed_at"), F.col(msg_id).alias("msg_id"), *columns))
    folded = rows.groupBy(*keys).agg(first.alias("_first"), deliveries.alias("deliveries"))
    return folded.select(
        *keys, F.col("_first.msg_id").alias("first_msg_id"), F.col("_first.landed_at").alias("first_landed_at"),
        "deliveries", *[F.col(f"_first.{c}").alias(c) for c in columns])


def merge_posts(flat: DataFrame, carry: list[str] | None = None, columns: list[str] | None = None,
                by: list[str] | None = None) -> DataFrame:
    """One row per non-NULL ``post_id`` from flat posts with ``msg_id`` and ``landed_at``.

    ``columns`` names what is taken from the earliest copy (by default all of
    a post's columns) and ``carry`` adds more (for example ``author_id``).
    Nothing else is shuffled.  ``by`` adds grouping columns.
    """
    wanted = (_CARRIED if columns is None else columns) + (carry or [])
    return _fold(flat.where(F.col("post_id").isNotNull()), ["post_id", *(by or [])], "landed_at", "msg_id",
                 F.count("*"), wanted)


def merge_into(table_path: str, flat: DataFrame, batch: Column) -> None:
    """Merge flat posts into the posts table; ``batch`` tells each row's batch number.

    A batch must come whole: it replaces what was merged under its number.
    Any number of batches can be merged at once, in any order.
    """
    merged = merge_posts(flat.withColumn("batch_id", batch.cast("bigint")), by=["batch_id"])
    (merged.hint("rebalance", "batch_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table_path))


def read_posts_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The posts table in its published columns, one row per post."""
    return _fold(spark.read.parquet(table_path), ["post_id"], "first_landed_at", "first_msg_id",
                 F.sum("deliveries"), _CARRIED).select(*MERGED_COLUMNS)
