"""Event-time window aggregates over streams, with watermarks bounding state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.operators.feed import label_counts, lower_tags
from moodmill.operators.reports import SESSION_POST_COLUMNS
from moodmill.functions.time import parse_created_at
from moodmill.streaming.common import with_trigger, write_batch_partition


def hourly_hashtag_counts(posts: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Posts per (hour window, lower-cased hashtag); each status id counts once.

    Rows later than the watermark are dropped; windows are emitted once the
    watermark passes their end."""
    dated = posts.where(F.col("event_time").isNotNull() & F.col("post_id").isNotNull())
    unique = dated.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["post_id"])
    tags = unique.select("event_time", F.explode(lower_tags("hashtags")).alias("hashtag"))
    counts = tags.groupBy(F.window("event_time", "1 hour"), "hashtag").agg(F.count("*").alias("posts"))
    return counts.select(F.col("window.start").alias("window_start"), "hashtag", "posts")


def start_trending(posts: DataFrame, sink: str, checkpoint: str, watermark: str = "2 hours",
                   trigger: dict | None = None) -> StreamingQuery:
    """Append closed hourly windows to a Parquet sink (exactly once through
    the sink's commit log)."""
    writer = (hourly_hashtag_counts(posts, watermark).writeStream.outputMode("append")
              .format("parquet").option("path", sink).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def minute_summary(session_posts: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Per session and UTC minute: posts and class counts; identical rows count once."""
    dated = (session_posts.withColumn("event_time", parse_created_at("created_at"))
             .where(F.col("event_time").isNotNull()))
    unique = (dated.withWatermark("event_time", watermark)
              .dropDuplicatesWithinWatermark(SESSION_POST_COLUMNS))
    counts = unique.groupBy("session_id", F.window("event_time", "1 minute")).agg(*label_counts("label"))
    return counts.select("session_id", F.col("window.start").alias("window_start"),
                         "posts", "negative", "neutral", "positive")


def start_update_log(windows: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the windows that each batch changed to a log partitioned by batch id, once a minute by default.

    A batch that runs again after a failure replaces its own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), sink, ["batch_id"])

    writer = windows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger or {"processingTime": "1 minute"}).start()


def start_live_summary(session_posts: DataFrame, sink: str, checkpoint: str, watermark: str = "10 minutes",
                       trigger: dict | None = None) -> StreamingQuery:
    """Refresh the per-minute summary: every batch appends the windows it
    changed to an update log partitioned by batch id; readers keep the latest
    version of each window.  State older than the watermark is dropped."""
    return start_update_log(minute_summary(session_posts, watermark), sink, checkpoint, trigger)


def latest_windows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The latest version of every window in an update log, without its batch id."""
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def read_live_summary(spark: SparkSession, sink: str) -> DataFrame:
    """The latest version of every (session, minute) window in the update log."""
    return latest_windows(spark.read.parquet(sink), ["session_id", "window_start"])


def compact_live_summary(spark: SparkSession, sink: str, out: str) -> DataFrame:
    """Write the latest version of every window of an update log to a new
    table ``out`` (the log itself is left as it is) and read it back.

    A long-running summary appends one small partition per batch; readers of
    the compacted table scan one row per window instead of every version."""
    read_live_summary(spark, sink).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
