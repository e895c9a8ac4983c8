"""Helpers shared by the streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodmill.sources.sessions import new_session_id


def write_batch_partition(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (idempotent per batch)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def with_trigger(writer, trigger: dict | None):
    """``trigger`` is a keyword dict for ``DataStreamWriter.trigger``;
    ``None`` processes what is available and stops."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def await_batches(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Block until an ``availableNow`` query has drained its source."""
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


def durable_session_id(spark: SparkSession, checkpoint: str) -> str:
    """The session id kept next to a query's checkpoint, created on first start.

    A restart reads the same id back, so a replayed batch lands in the same
    session partition instead of a second one.
    """
    path = checkpoint.rstrip("/") + "/_session"
    try:
        return spark.read.json(path).first()["session_id"]
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    sid = new_session_id()
    spark.createDataFrame([(sid,)], "session_id string").coalesce(1).write.mode("errorifexists").json(path)
    return spark.read.json(path).first()["session_id"]


def final_watermark(query: StreamingQuery) -> str | None:
    """The event-time watermark after the query's last batch (ISO text), if any."""
    progress = query.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark")
