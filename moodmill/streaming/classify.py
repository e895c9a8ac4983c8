"""Live classification: score a stream of posts and write the session sinks.

Each micro-batch is cached once and written twice: the scored posts into the
session's ``(session_id, batch_id)`` partition, and one diagnostics row
(oldest post time, count of texts, processing time, worst-case latency).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.labels import sentiment_label
from moodmill.functions.time import format_unix
from moodmill.operators.models import score
from moodmill.sources.sessions import write_diagnostics, write_scored
from moodmill.streaming.common import with_trigger

SCORED_COLUMNS = ["msg_id", "post_id", "created_at", "text", "hashtags", "place_name", "lon", "lat",
                  "p_positive", "label", "created_at_unix", "created_at_timestamp"]


def classify_stream(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Stateless chain on a (streaming) DataFrame of flat posts: score with the
    model, label three ways, add the epoch and text time columns."""
    scored = score(model, posts)
    unix = F.unix_seconds(F.col("event_time"))
    return scored.select(
        *[c for c in SCORED_COLUMNS if c not in ("p_positive", "label", "created_at_unix", "created_at_timestamp")],
        "p_positive", sentiment_label("p_positive").alias("label"),
        unix.alias("created_at_unix"), format_unix(unix).alias("created_at_timestamp"))


def batch_stats(batch: DataFrame, batch_id: int) -> DataFrame:
    """Oldest event time and count of non-NULL texts of a batch, tagged with its id
    (an empty batch gives a NULL time and 0)."""
    return batch.agg(F.min("created_at_unix").alias("created_at_unix"), F.count("text").alias("count")) \
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def batch_latency(stats: DataFrame, now=None) -> DataFrame:
    """Processing time and whole seconds since the oldest post of the batch."""
    ts = now if now is not None else F.current_timestamp()
    return (stats.withColumn("timestamp", ts)
            .withColumn("latency", F.unix_seconds(F.col("timestamp")) - F.col("created_at_unix")))


def start_classifier(posts: DataFrame, model: PipelineModel, sink_root: str, session_id: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Score a post stream and write scored posts and diagnostics per batch."""
    scored = classify_stream(posts, model)

    def write(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_scored(cached, sink_root, session_id, batch_id)
            diag = batch_latency(batch_stats(cached, batch_id)).drop("batch_id")
            write_diagnostics(diag, sink_root, session_id, batch_id)
        finally:
            cached.unpersist()

    writer = scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
