"""Dashboard tables over stored session posts and batch logs.

Stored posts may hold replayed batches twice, so every report first counts
identical rows once (``stored_posts``).  Reports are grouped aggregates; the
running totals run a window per session over already aggregated rows (one row
per minute or per batch), never over raw posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.labels import glyph
from moodmill.functions.time import parse_created_at, floor_seconds
from moodmill.operators.feed import label_counts, lower_tags, with_percentages

SESSION_POST_COLUMNS = ["session_id", "batch_id", "created_at", "text", "hashtags",
                        "place_name", "lon", "lat", "label"]


def stored_posts(session_posts: DataFrame) -> DataFrame:
    """Session posts with rows identical in every column counted once."""
    return session_posts.dropDuplicates()


def with_event_time(posts: DataFrame) -> DataFrame:
    return posts.withColumn("event_time", parse_created_at("created_at"))


def batch_diagnostics(session_posts: DataFrame, session_batches: DataFrame) -> DataFrame:
    """Per (session, batch): oldest post time, post count, first write time,
    number of writes and worst-case latency in whole seconds."""
    posts = with_event_time(stored_posts(session_posts))
    per_batch = (posts.groupBy("session_id", "batch_id")
                 .agg(F.unix_seconds(F.min("event_time")).alias("created_at_unix"),
                      F.count("text").alias("count")))
    writes = (session_batches.groupBy("session_id", "batch_id")
              .agg(F.min("processed_at").alias("processed_at"), F.count("*").alias("writes")))
    joined = writes.join(per_batch, ["session_id", "batch_id"], "left")
    return joined.select(
        "session_id", "batch_id", "created_at_unix",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "processed_at", "writes",
        (floor_seconds(F.col("processed_at")) - F.col("created_at_unix")).alias("latency"))


def latency_series(diagnostics: DataFrame) -> DataFrame:
    """Latency against the batch's and the session's running post count."""
    w = (Window.partitionBy("session_id").orderBy("batch_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return diagnostics.select("session_id", "batch_id", F.col("count").alias("batch_count"),
                              F.sum("count").over(w).alias("running_count"), "latency")


def latency_quantiles(diagnostics: DataFrame) -> DataFrame:
    """Per session: batches with a latency, their median and 95th-percentile
    latency (linear interpolation) and the worst latency.  Exact percentiles
    hold one value per batch of the session, a small group."""
    known = diagnostics.where(F.col("latency").isNotNull())
    return (known.groupBy("session_id")
            .agg(F.count("*").alias("batches"),
                 F.percentile(F.col("latency"), F.lit(0.5)).alias("p50_latency"),
                 F.percentile(F.col("latency"), F.lit(0.95)).alias("p95_latency"),
                 F.max("latency").alias("max_latency")))


def post_rate(session_posts: DataFrame, every: str = "1 minute") -> DataFrame:
    """Posts per session and time bucket (UTC minutes by default)."""
    posts = with_event_time(stored_posts(session_posts)).where(F.col("event_time").isNotNull())
    return (posts.groupBy("session_id", F.window("event_time", every).start.alias("minute"))
            .agg(F.count("*").alias("posts")))


def running_total(rate: DataFrame) -> DataFrame:
    """Total posts so far, bucket by bucket within each session."""
    w = (Window.partitionBy("session_id").orderBy("minute")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rate.withColumn("running_posts", F.sum("posts").over(w))


def sentiment_share(session_posts: DataFrame, every: str = "1 minute") -> DataFrame:
    """Per session and time bucket: posts, class counts and class percentages."""
    posts = with_event_time(stored_posts(session_posts)).where(F.col("event_time").isNotNull())
    counts = (posts.groupBy("session_id", F.window("event_time", every).start.alias("minute"))
              .agg(*label_counts("label")))
    return with_percentages(counts)


def cumulative_sentiment(session_posts: DataFrame) -> DataFrame:
    """Stored posts per label value and each label's share of all stored posts."""
    per_label = stored_posts(session_posts).groupBy("label").agg(F.count("*").alias("posts"))
    total = per_label.agg(F.sum("posts")).scalar()
    return per_label.withColumn("share", F.col("posts") / total)


def geo_distribution(session_posts: DataFrame) -> DataFrame:
    """Posts per geo-tag with the mean coordinates; untagged posts left out."""
    return (stored_posts(session_posts).where(F.col("place_name").isNotNull())
            .groupBy("place_name")
            .agg(F.count("*").alias("posts"),
                 F.avg(F.col("lon").cast("double")).alias("lon"),
                 F.avg(F.col("lat").cast("double")).alias("lat")))


def sentiment_by_key(posts: DataFrame, key: str) -> DataFrame:
    """Class counts and percentages per value of ``key`` (NULL keys left out)."""
    return with_percentages(posts.where(F.col(key).isNotNull()).groupBy(key).agg(*label_counts("label")))


def sentiment_by_geotag(session_posts: DataFrame) -> DataFrame:
    return sentiment_by_key(stored_posts(session_posts), "place_name")


def sentiment_by_hashtag(session_posts: DataFrame) -> DataFrame:
    """Per lower-cased hashtag: posts carrying it and their class mix."""
    tagged = stored_posts(session_posts).select(
        F.explode(lower_tags("hashtags")).alias("hashtag"), "label")
    return sentiment_by_key(tagged, "hashtag")


def sentiment_by_subject(posts: DataFrame, subject_col: str = "subject") -> DataFrame:
    """Class counts and percentages per subject (topic)."""
    return sentiment_by_key(posts, subject_col)


def geotag_options(session_posts: DataFrame, all_option: str = "All") -> DataFrame:
    """Drop-down values: every distinct place name, plus ``All``."""
    places = session_posts.where(F.col("place_name").isNotNull()).select(
        F.col("place_name").alias("option")).distinct()
    everything = session_posts.sparkSession.range(1).select(F.lit(all_option).alias("option"))
    return places.unionByName(everything).distinct()


def filter_options(posts: DataFrame, column: str, all_option: str = "All") -> DataFrame:
    """Drop-down values of any column, plus ``All``."""
    values = posts.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("option")).distinct()
    everything = posts.sparkSession.range(1).select(F.lit(all_option).alias("option"))
    return values.unionByName(everything).distinct()


def session_catalog(session_posts: DataFrame, session_batches: DataFrame) -> DataFrame:
    """One row per session: run span, batches, replayed batches, posts and stored rows."""
    per_batch = session_batches.groupBy("session_id", "batch_id").agg(F.count("*").alias("writes"))
    batches = (session_batches.groupBy("session_id")
               .agg(F.min("processed_at").alias("first_processed_at"),
                    F.max("processed_at").alias("last_processed_at")))
    replays = (per_batch.groupBy("session_id")
               .agg(F.count("*").alias("batches"),
                    F.count_if(F.col("writes") > 1).alias("replayed_batches")))
    rows = session_posts.groupBy("session_id").agg(F.count("*").alias("stored_rows"))
    posts = stored_posts(session_posts).groupBy("session_id").agg(F.count("*").alias("posts"))
    out = (batches.join(replays, "session_id")
           .join(posts, "session_id", "left").join(rows, "session_id", "left"))
    return out.select("session_id", "first_processed_at", "last_processed_at", "batches",
                      "replayed_batches",
                      F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                      F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"))


def session_post_times(session_posts: DataFrame) -> DataFrame:
    """created_at as epoch seconds and as ``yyyy-MM-dd HH:mm:ss`` UTC text."""
    unix = F.unix_seconds(parse_created_at("created_at"))
    return session_posts.select(
        "session_id", "batch_id", "created_at", unix.alias("created_at_unix"),
        F.from_unixtime(unix, "yyyy-MM-dd HH:mm:ss").alias("created_at_timestamp"))


def classification_samples(session_posts: DataFrame, n: int = 10, seed: int = 7) -> DataFrame:
    """``n`` distinct stored posts with text, chosen uniformly by a seeded hash.

    The order key is a hash of the seed and the whole row, so the choice
    depends only on the seed and the posts; it is planned as a top-k, each
    partition keeping at most ``n`` rows.
    """
    posts = stored_posts(session_posts).where(F.col("text").isNotNull())
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in SESSION_POST_COLUMNS])
    chosen = posts.withColumn("_k", key).orderBy("_k", *SESSION_POST_COLUMNS).limit(n)
    return chosen.select(glyph(F.col("label")).alias("glyph"), "text")


def dashboard_panels(session_posts: DataFrame, chosen: F.Column) -> DataFrame:
    """All panels of the dashboard in one pass: ``session_id, panel, item``, class counts and coordinates.

    ``activity`` has an item per minute and ``map`` one per place, over all
    stored posts.  ``river`` has an item per minute and ``total`` one per
    session, over the posts for which ``chosen`` is true; ``total`` is there
    for every session, with zeros if nothing is chosen.

    Grouping sets count each post by minute, by place and by session in the
    same aggregate, all posts and the chosen ones side by side.
    """
    posts = with_event_time(stored_posts(session_posts)).select(
        "session_id", F.date_format("event_time", "yyyy-MM-dd HH:mm").alias("minute"), "place_name",
        F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat"), "label", chosen.alias("chosen"))
    names = ["posts", "negative", "neutral", "positive"]
    some = [F.count_if("chosen")] + [F.count_if(F.col("chosen") & (F.col("label") == k)) for k in range(3)]
    level = F.grouping_id().alias("level")
    counts = posts.groupingSets([["session_id", "minute"], ["session_id", "place_name"], ["session_id"]],
                                "session_id", "minute", "place_name").agg(
        level, F.struct(*label_counts("label")).alias("every"),
        F.struct(*[c.alias(n) for c, n in zip(some, names)]).alias("some"), F.avg("lon").alias("lon"), F.avg("lat").alias("lat"))

    def panel(name: str, item: F.Column, counted: str, place: bool = False) -> F.Column:
        middle = [F.when(F.lit(place), F.col(c)).alias(c) for c in ("lon", "lat")]
        return F.struct(F.lit(name).alias("panel"), item.alias("item"), *[F.col(f"{counted}.{n}").alias(n) for n in names], *middle)

    # A grouped-out column sets its bit: minute is the second lowest, place_name the lowest.
    by_minute = F.array(panel("activity", F.col("minute"), "every"), panel("river", F.col("minute"), "some"))
    rows = (F.when(F.col("level") == 1, by_minute)
            .when(F.col("level") == 2, F.array(panel("map", F.col("place_name"), "every", place=True)))
            .otherwise(F.array(panel("total", F.lit("All"), "some"))))
    out = counts.select("session_id", F.explode(rows).alias("row")).select("session_id", "row.*")
    return out.where(F.col("item").isNotNull() & ((F.col("posts") > 0) | (F.col("panel") == "total")))
