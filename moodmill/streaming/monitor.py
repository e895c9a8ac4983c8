"""The live view of one city: its posts, scored as they land and counted per minute."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.labels import sentiment_label
from moodmill.operators.feed import label_counts
from moodmill.operators.filters import attenuate, is_in_city
from moodmill.operators.models import score


def city_minutes(posts: DataFrame, model: PipelineModel, city: str, attenuation: int = 0,
                 watermark: str = "2 hours") -> DataFrame:
    """``window_start`` and class counts of one city's posts per UTC minute.

    ``posts`` are flat posts with ``place_full_name``, a stream or a table.
    Load is shed first, by status id, then come the city filter and the one
    count per status, so the model only scores what is counted.  Posts older
    than the watermark are dropped, which bounds the state of both steps.
    """
    kept = attenuate(posts, attenuation).where(is_in_city(city, "place_full_name"))
    kept = kept.where(F.col("event_time").isNotNull() & F.col("post_id").isNotNull()).select("post_id", "event_time", "text")
    kept = kept.withWatermark("event_time", watermark)
    once = kept.dropDuplicatesWithinWatermark(["post_id"]) if posts.isStreaming else kept.dropDuplicates(["post_id"])
    scored = score(model, once).select("event_time", sentiment_label("p_positive").alias("label"))
    counts = scored.groupBy(F.window("event_time", "1 minute")).agg(*label_counts("label"))
    return counts.select(F.col("window.start").alias("window_start"), "posts", "negative", "neutral", "positive")
