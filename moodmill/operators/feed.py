"""Monitoring reports over the merged raw feed (one row per status id).

All of them are grouped aggregates with map-side combining; the per-hour
top-k ranks the already aggregated (hour, tag) counts, never raw rows.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _dated(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("event_time").isNotNull())


def lower_tags(hashtags) -> F.Column:
    """Distinct hashtags of a post after Unicode lower-casing, NULLs left out."""
    col = F.col(hashtags) if isinstance(hashtags, str) else hashtags
    return F.array_distinct(F.transform(F.array_compact(F.coalesce(col, F.array().cast("array<string>"))),
                                        lambda h: F.lower(h)))


def language_mix(posts: DataFrame) -> DataFrame:
    """Daily posts per declared language and each language's share of the day."""
    daily = (_dated(posts).withColumn("day", F.to_date("event_time"))
             .groupBy("day", "lang").agg(F.count("*").alias("posts")))
    day_total = F.sum("posts").over(Window.partitionBy("day"))
    return daily.withColumn("share", F.col("posts") / day_total)


def stream_hourly_volume(posts: DataFrame) -> DataFrame:
    """Hourly posts, geo-tagged posts, English posts and extended posts."""
    return (_dated(posts).withColumn("hour", F.date_trunc("hour", "event_time"))
            .groupBy("hour")
            .agg(F.count("*").alias("posts"),
                 F.count("place_name").alias("geotagged"),
                 F.count_if(F.col("lang") == "en").alias("english"),
                 F.count_if(F.col("extended")).alias("extended")))


def top_authors(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most posts (ties by id) and their share of
    all posts with a known author.

    The total is summed from the per-author counts, so both sides share one
    aggregation (and one shuffle) of the posts."""
    per_author = (posts.where(F.col("author_id").isNotNull())
                  .groupBy("author_id").agg(F.count("*").alias("posts")))
    total = per_author.agg(F.sum("posts")).scalar()
    order = [F.desc("posts"), F.asc("author_id")]
    top = per_author.orderBy(*order).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "author_id", "posts", (F.col("posts") / total).alias("share"))


def approx_distinct_authors_daily(posts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact daily posts and a mergeable-sketch estimate of distinct authors.

    The HyperLogLog sketch keeps exact coupons while a day has few authors, so
    small days come out exact; beyond that the relative error is about
    ``1.04 / sqrt(2^lg_config_k)``.
    """
    return (_dated(posts).withColumn("day", F.to_date("event_time"))
            .groupBy("day")
            .agg(F.count("*").alias("posts"),
                 F.hll_sketch_agg(F.col("author_id"), lg_config_k).alias("_sketch"))
            .select("day", "posts",
                    F.round(F.hll_sketch_estimate("_sketch")).cast("bigint").alias("distinct_authors")))


def delay_seconds(posts: DataFrame) -> DataFrame:
    """Add ``delay``: seconds from ``event_time`` to the first landing (may be negative)."""
    return posts.withColumn(
        "delay", (F.unix_micros("first_landed_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0))


def landing_delay_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily approximate 50th, 90th and 99th percentile of the landing delay."""
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (delay_seconds(_dated(posts)).withColumn("day", F.to_date("event_time"))
            .groupBy("day")
            .agg(F.count("*").alias("posts"), q.alias("_q"), F.max("delay").alias("max_delay"))
            .select("day", "posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "max_delay"))


def late_arrival_report(posts: DataFrame) -> DataFrame:
    """Daily posts by lateness bucket (on time, minutes, hours, days) and re-deliveries."""
    d = F.col("delay")
    return (delay_seconds(_dated(posts)).withColumn("day", F.to_date("event_time"))
            .groupBy("day")
            .agg(F.count("*").alias("posts"),
                 F.count_if(d < 60).alias("on_time"),
                 F.count_if((d >= 60) & (d < 3600)).alias("minutes"),
                 F.count_if((d >= 3600) & (d < 86400)).alias("hours"),
                 F.count_if(d >= 86400).alias("days"),
                 F.count_if(F.col("deliveries") > 1).alias("redelivered")))


def trending_hashtags_hourly(posts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` lower-cased hashtags of each UTC hour by posts carrying them."""
    hourly = _dated(posts).withColumn("hour", F.date_trunc("hour", "event_time"))
    totals = hourly.groupBy("hour").agg(F.count("*").alias("hour_posts"))
    tags = (hourly.select("hour", F.explode(lower_tags("hashtags")).alias("hashtag"))
            .groupBy("hour", "hashtag").agg(F.count("*").alias("posts")))
    ranked = tags.withColumn("rank", F.row_number().over(
        Window.partitionBy("hour").orderBy(F.desc("posts"), F.asc("hashtag"))).cast("int"))
    return (ranked.where(F.col("rank") <= k).join(totals, "hour")
            .select("hour", "rank", "hashtag", "posts",
                    (F.col("posts") / F.col("hour_posts")).alias("share")))


def hashtag_buzz(posts: DataFrame) -> DataFrame:
    """Per hashtag and UTC day: posts, accounts that carry it, accounts new to it and the busiest account's posts.

    Posts are first counted per account, so a hashtag or an account with very
    many posts is one row a day from then on."""
    tagged = _dated(posts).select(F.explode(lower_tags("hashtags")).alias("hashtag"), F.to_date("event_time").alias("day"), "author_id")
    counts = tagged.groupBy("hashtag", "author_id", "day").agg(F.count("*").alias("n"))
    first = F.min("day").over(Window.partitionBy("hashtag", "author_id"))
    known = F.col("author_id").isNotNull()
    return counts.withColumn("first", first).groupBy("hashtag", "day").agg(
        F.sum("n").alias("posts"), F.count("author_id").alias("accounts"),
        F.count_if(known & (F.col("day") == F.col("first"))).alias("new_accounts"),
        F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).cast("bigint").alias("busiest_posts"))


def label_counts(label) -> list:
    """posts and the counts of labels 0, 1 and 2."""
    c = F.col(label) if isinstance(label, str) else label
    return [F.count("*").alias("posts"),
            F.count_if(c == 0).alias("negative"),
            F.count_if(c == 1).alias("neutral"),
            F.count_if(c == 2).alias("positive")]


def with_percentages(df: DataFrame) -> DataFrame:
    """pct_negative, pct_neutral, pct_positive as percentages of posts."""
    for name in ("negative", "neutral", "positive"):
        df = df.withColumn(f"pct_{name}", F.col(name) * F.lit(100.0) / F.col("posts"))
    return df


def sentiment_surges(tagged: DataFrame, base_hours: int = 24, alert_score: float = 3.09) -> DataFrame:
    """Hashtags whose posts turn negative, from scored posts' ``hashtag, event_time, label``.

    One row per hashtag and UTC hour.  ``score`` compares the hour's share of
    negative posts with that of the ``base_hours`` hours before it, as the
    two-proportion z statistic; it is NULL without posts before or if all or
    none of the posts are negative.  The range window runs over one row per
    hashtag and hour, however many posts a hashtag has.
    """
    hourly = (tagged.groupBy("hashtag", F.date_trunc("hour", "event_time").alias("hour"))
              .agg(F.count("*").alias("posts"), F.count_if(F.col("label") == 0).alias("negative")))
    before = Window.partitionBy("hashtag").orderBy(F.unix_seconds("hour")).rangeBetween(-base_hours * 3600, -3600)
    none = F.lit(0).cast("bigint")
    hourly = (hourly.withColumn("base_posts", F.coalesce(F.sum("posts").over(before), none))
              .withColumn("base_negative", F.coalesce(F.sum("negative").over(before), none)))
    n, m = F.col("posts"), F.col("base_posts")
    both = F.col("negative") + F.col("base_negative")
    share = both / (n + m)
    spread = F.sqrt(share * (1 - share) * (1 / n + F.try_divide(F.lit(1.0), m)))
    apart = F.col("negative") / n - F.try_divide(F.col("base_negative").cast("double"), m)
    score = F.when((m > 0) & (both > 0) & (both < n + m), apart / spread)
    return hourly.withColumn("score", score).withColumn(
        "alert", F.coalesce(F.col("score") >= F.lit(alert_score), F.lit(False)))


#: Periods of the given length are searched in groups of so many.
PERIODS_AT_ONCE = 10_000


def feed_outages(lines: DataFrame, seconds: int = 1000, time_col: str = "landed_at") -> DataFrame:
    """``started_at, ended_at, seconds``: neighbouring landing times more than ``seconds`` apart.

    Time is cut into periods of ``seconds``.  An outage never fits into one,
    so the first and the last line of each period tell everything: one
    aggregate, with no order over the lines themselves.  Neighbouring periods
    are compared in groups, and then the edges of the groups.
    """
    at = F.unix_micros(time_col)
    period = F.expr(f"floor(unix_micros({time_col}) / {seconds * 1_000_000}L)").alias("period")
    periods = (lines.where(F.col(time_col).isNotNull()).groupBy(period)
               .agg(F.min(at).alias("first"), F.max(at).alias("last")))
    grouped = periods.withColumn("part", F.floor(F.col("period") / PERIODS_AT_ONCE))
    inside = grouped.select("last", F.lead("first").over(Window.partitionBy("part").orderBy("period")).alias("next"))
    edges = grouped.groupBy("part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    # One row for each group of periods with lines.
    between = edges.select("last", F.lead("first").over(Window.orderBy("part")).alias("next"))
    gap = F.col("next") - F.col("last")
    return inside.unionByName(between).where(gap > seconds * 1_000_000).select(
        F.timestamp_micros("last").alias("started_at"), F.timestamp_micros("next").alias("ended_at"),
        (gap / 1_000_000.0).cast("double").alias("seconds"))


def vocabulary_drift(posts: DataFrame, words_col: str, vocabulary: list[str]) -> DataFrame:
    """How many of the posts' words are in the vocabulary, per UTC day and declared language.

    Each post is judged inside its own row: what is left after taking the
    vocabulary out of its words is unknown.
    """
    words = _dated(posts).select(F.to_date("event_time").alias("day"), "lang",
                                 F.coalesce(words_col, F.array().cast("array<string>")).alias("_words"))
    remover = StopWordsRemover(inputCol="_words", outputCol="_unknown", stopWords=vocabulary, caseSensitive=True)
    known = F.size("_words") - F.size("_unknown")
    totals = remover.transform(words).groupBy("day", "lang").agg(
        F.count("*").alias("posts"), F.sum(F.size("_words")).alias("words"), F.sum(known).alias("known_words"),
        F.count_if(known == 0).alias("unknown_posts"))
    share = F.try_divide(F.col("known_words").cast("double"), F.col("words"))
    return totals.select("day", "lang", "posts", "words", "known_words", share.alias("known_share"), "unknown_posts")


def daily_terms(posts: DataFrame, words_col: str, k: int = 10, least: int = 3) -> DataFrame:
    """The ``k`` words of each day that its posts use more than those of other days, from ``day`` and the words.

    Words are ranked by the log-likelihood ratio of their shares of posts,
    ties by the word.  A word counts once a post, and needs ``least`` posts on
    the day.  Only counts per day and word are shuffled.
    """
    # The null term counts the posts themselves.
    terms = F.array_append(F.array_distinct(F.array_compact(F.coalesce(words_col, F.array().cast("array<string>")))), F.lit(None))
    counted = (posts.select("day", F.explode(terms).alias("term")).groupBy("day", "term").agg(F.count("*").alias("posts"))
               .withColumn("other_posts", F.sum("posts").over(Window.partitionBy("term")) - F.col("posts")))
    days = counted.where("term is null").select("day", F.col("posts").alias("n"), F.col("other_posts").alias("m"))
    a, b, n, m = (F.col(c).cast("double") for c in ("posts", "other_posts", "n", "m"))
    share = (a + b) / (n + m)
    other = F.when(b > 0, b * F.ln(b / (m * share))).otherwise(0.0)
    scored = (counted.where(F.col("term").isNotNull() & (F.col("posts") >= least)).join(days, "day")
              .where(F.col("posts") * F.col("m") > F.col("other_posts") * F.col("n"))
              .withColumn("score", 2 * (a * F.ln(a / (n * share)) + other)))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("score"), "term"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "day", "rank", "term", "posts", "other_posts", "score")
