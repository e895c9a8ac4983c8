"""Streaming jobs: each reads a table of the data folder as an unbounded
source, runs until the available input is drained, and returns its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators import feed
from moodmill.operators.normalize import flatten_status_lines
from moodmill.plans import feed_jobs, model_jobs
from moodmill.session import use_utc, work_dir
from moodmill.sources.models import load_model
from moodmill.streaming import classify, ingest, monitor, windows
from moodmill.streaming.common import await_batches, durable_session_id, final_watermark


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the data folder read as a file stream with its stored schema.

    The table may be one file or a folder of files; new files landing there
    become new micro-batches."""
    use_utc(spark)
    base = data_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path + "*")


def stream_status_lines(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed status lines as a stream into posts and rejects sinks."""
    root = work_dir(spark, "ingest")
    lines = table_stream(spark, data_dir, "status_lines", max_files_per_trigger)
    await_batches(ingest.start_ingest(lines, root, f"{root}/_checkpoint"))
    return ingest.read_ingested(spark, root, "posts")


def classify_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the landed stream live with the saved production model and write
    the session's post and diagnostics sinks."""
    model_path, _ = model_jobs.production_model(spark, data_dir)
    model = load_model(model_path)
    root = work_dir(spark, "sessions")
    checkpoint = f"{root}/_checkpoint"
    session_id = durable_session_id(spark, checkpoint)
    posts = flatten_status_lines(table_stream(spark, data_dir, "status_lines"))
    await_batches(classify.start_classifier(posts, model, root, session_id, checkpoint))
    out = spark.read.parquet(f"{root}/posts")
    return out.select("session_id", F.col("batch_id").cast("bigint"), *classify.SCORED_COLUMNS)


def stream_trending_hashtags(spark: SparkSession, data_dir: str, watermark: str = "2 hours") -> DataFrame:
    """Hourly hashtag counts from the landed stream.

    Windows the watermark has closed come from the streaming sink.  Windows
    still open when the input is drained are counted from all landed lines,
    each status once, so the report covers every hour whenever a line landed."""
    from moodmill.operators.posts import merge_posts

    root = work_dir(spark, "trending")
    posts = flatten_status_lines(table_stream(spark, data_dir, "status_lines"))
    query = await_batches(windows.start_trending(posts, f"{root}/windows", f"{root}/_checkpoint", watermark))
    closed = spark.read.parquet(f"{root}/windows").select("window_start", "hashtag", "posts")
    mark = final_watermark(query)
    lines = feed_jobs.status_lines(spark, data_dir)
    recent = merge_posts(flatten_status_lines(lines, extra=["landed_at"]), columns=["event_time", "hashtags"])
    recent = recent.where(F.col("event_time").isNotNull())
    hour = F.date_trunc("hour", "event_time")
    if mark is not None:
        # A window is still open while its end is after the watermark.
        recent = recent.where(hour + F.expr("INTERVAL 1 HOUR") > F.to_timestamp(F.lit(mark)))
        closed = closed.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.to_timestamp(F.lit(mark)))
    open_windows = (recent.select(hour.alias("window_start"), F.explode(feed.lower_tags("hashtags")).alias("hashtag"))
                    .groupBy("window_start", "hashtag").agg(F.count("*").alias("posts")))
    return closed.unionByName(open_windows)


def live_summary(spark: SparkSession, data_dir: str, watermark: str = "10 minutes",
                 trigger: dict | None = None) -> DataFrame:
    """Per-minute volume and sentiment of stored session posts, maintained
    incrementally (about once a minute when left running)."""
    root = work_dir(spark, "live_summary")
    posts = table_stream(spark, data_dir, "session_posts")
    query = windows.start_live_summary(posts, f"{root}/summary", f"{root}/_checkpoint", watermark,
                                       trigger or {"availableNow": True})
    await_batches(query)
    return windows.read_live_summary(spark, f"{root}/summary")


def monitor_city_stream(spark: SparkSession, data_dir: str, city: str = "Brightwater", attenuation: int = 1,
                        watermark: str = "2 hours", trigger: dict | None = None) -> DataFrame:
    """Volume and sentiment per minute of one city's posts, scored with the
    saved production model as lines land (about once a minute when left running)."""
    path, _ = model_jobs.production_model(spark, data_dir)
    root = work_dir(spark, "city_monitor")
    posts = flatten_status_lines(table_stream(spark, data_dir, "status_lines"), extra=["place_full_name"])
    counts = monitor.city_minutes(posts, load_model(path), city, attenuation, watermark)
    await_batches(windows.start_update_log(counts, f"{root}/minutes", f"{root}/_checkpoint",
                                           trigger or {"availableNow": True}))
    return windows.latest_windows(spark.read.parquet(f"{root}/minutes"), ["window_start"])
