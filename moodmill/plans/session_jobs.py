"""Jobs over stored streaming sessions (``session_posts``, ``session_batches``)
and the monitored city list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators import filters, reports
from moodmill.operators.feed import label_counts, with_percentages
from moodmill.session import work_dir
from moodmill.sources.corpus import register_view
from moodmill.sources.sessions import read_cities_table, read_session as read_session_rows, read_sessions, write_sessions
from moodmill.sources.tables import read_table, table_version


def _posts(spark, data_dir):
    return read_table(spark, data_dir, "session_posts")


def _batches(spark, data_dir):
    return read_table(spark, data_dir, "session_batches")


def batch_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.batch_diagnostics(_posts(spark, data_dir), _batches(spark, data_dir))


def latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latency_series(batch_diagnostics(spark, data_dir))


def session_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream health per session: median, 95th percentile and worst batch latency."""
    return reports.latency_quantiles(batch_diagnostics(spark, data_dir))


def post_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.post_rate(_posts(spark, data_dir))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.running_total(post_rate(spark, data_dir))


def sentiment_share(spark: SparkSession, data_dir: str, every: str = "1 minute") -> DataFrame:
    return reports.sentiment_share(_posts(spark, data_dir), every)


def cumulative_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_sentiment(_posts(spark, data_dir))


def geo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_distribution(_posts(spark, data_dir))


def sentiment_by_geotag(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sentiment_by_geotag(_posts(spark, data_dir))


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sentiment_by_hashtag(_posts(spark, data_dir))


def geotag_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geotag_options(_posts(spark, data_dir))


def session_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_catalog(_posts(spark, data_dir), _batches(spark, data_dir))


def session_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_post_times(_posts(spark, data_dir))


def classification_samples(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 7) -> DataFrame:
    return reports.classification_samples(_posts(spark, data_dir), n, seed)


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cities_table(read_table(spark, data_dir, "cities"))


def posts_in_monitored_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir).where(F.col("place_name").isNotNull())
    return filters.filter_city(posts, read_cities(spark, data_dir))


def geotag_filter(spark: SparkSession, data_dir: str,
                  places: tuple[str, ...] = ("Brightwater, MN, United States",
                                             "Redfern, NY, United States")) -> DataFrame:
    return filters.filter_geotags(_posts(spark, data_dir), list(places))


def keyword_search(spark: SparkSession, data_dir: str, keyword: str = "delay") -> DataFrame:
    return filters.filter_keyword(_posts(spark, data_dir), keyword)


def city_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume and class mix per monitored city."""
    posts = reports.with_event_time(reports.stored_posts(_posts(spark, data_dir)))
    posts = posts.where(F.col("event_time").isNotNull() & F.col("place_name").isNotNull())
    matched = filters.match_cities(posts, read_cities(spark, data_dir))
    counts = (matched.groupBy("city", F.date_trunc("hour", "event_time").alias("hour"))
              .agg(*label_counts("label")))
    return with_percentages(counts)


def keyword_sentiment_trend(spark: SparkSession, data_dir: str, keyword: str = "delay") -> DataFrame:
    """Hourly volume and class mix of stored posts mentioning ``keyword``."""
    posts = reports.with_event_time(reports.stored_posts(_posts(spark, data_dir)))
    posts = filters.filter_keyword(posts, keyword).where(F.col("event_time").isNotNull())
    counts = posts.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(*label_counts("label"))
    return with_percentages(counts)


def read_session(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    """One session's stored rows, by default the latest session's, from a store with a folder per session."""
    posts = _posts(spark, data_dir)
    store = work_dir(spark, "session_store") + "/posts"
    write_sessions(posts, store)
    stored = read_sessions(spark, store, posts.schema)
    if session_id is None:
        session_id = stored.agg(F.max("session_id")).first()[0]  # reads no column, only folder names
    return read_session_rows(stored, session_id)


def dashboard_refresh(spark: SparkSession, data_dir: str,
                      places: tuple[str, ...] = ("Brightwater, MN, United States", "Redfern, NY, United States"),
                      keyword: str = "day") -> DataFrame:
    """Recompile all panels of the dashboard under the geo-tag and keyword choices.

    They are written as one table, which SQL reads as ``dashboard_panels``."""
    chosen = filters.chosen_value("place_name", list(places)) & filters.has_keyword(keyword)
    table = work_dir(spark, "dashboard") + "/panels"
    reports.dashboard_panels(_posts(spark, data_dir), chosen).write.parquet(table)
    return register_view(spark.read.parquet(table), "dashboard_panels")


# Reference SQL (DuckDB dialect) stating what the session jobs return.

STORED_POSTS_SQL = r"""
SELECT *, timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS event_time
FROM (SELECT DISTINCT * FROM session_posts)
"""

BATCH_DIAGNOSTICS_SQL = r"""
WITH p AS (SELECT session_id, batch_id, epoch(min(event_time))::BIGINT AS created_at_unix,
                  count(text) AS count
           FROM (""" + STORED_POSTS_SQL + r""") GROUP BY 1, 2),
b AS (SELECT session_id, batch_id, min(processed_at) AS processed_at, count(*) AS writes
      FROM session_batches GROUP BY 1, 2)
SELECT b.session_id, b.batch_id, p.created_at_unix, coalesce(p.count, 0) AS count,
       b.processed_at, b.writes,
       CAST(floor(epoch_us(b.processed_at) / 1e6) AS BIGINT) - p.created_at_unix AS latency
FROM b LEFT JOIN p USING (session_id, batch_id)
"""

LATENCY_SERIES_SQL = r"""
SELECT session_id, batch_id, count AS batch_count,
       sum(count) OVER (PARTITION BY session_id ORDER BY batch_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count,
       latency
FROM (""" + BATCH_DIAGNOSTICS_SQL + r""")
"""

SESSION_LATENCY_QUANTILES_SQL = r"""
SELECT session_id, count(*) AS batches, quantile_cont(latency, 0.5) AS p50_latency,
       quantile_cont(latency, 0.95) AS p95_latency, max(latency) AS max_latency
FROM (""" + BATCH_DIAGNOSTICS_SQL + r""") WHERE latency IS NOT NULL GROUP BY 1
"""

POST_RATE_SQL = r"""
SELECT session_id, date_trunc('minute', event_time) AS minute, count(*) AS posts
FROM (""" + STORED_POSTS_SQL + r""") WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

RUNNING_TOTAL_SQL = r"""
SELECT session_id, minute, posts,
       sum(posts) OVER (PARTITION BY session_id ORDER BY minute
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_posts
FROM (""" + POST_RATE_SQL + r""")
"""

_CLASS_MIX = r"""count(*) AS posts,
       count(*) FILTER (WHERE label = 0) AS negative,
       count(*) FILTER (WHERE label = 1) AS neutral,
       count(*) FILTER (WHERE label = 2) AS positive"""

_PCT = r"""negative * 100.0 / posts AS pct_negative, neutral * 100.0 / posts AS pct_neutral,
       positive * 100.0 / posts AS pct_positive"""

SENTIMENT_SHARE_SQL = r"""
SELECT *, """ + _PCT + r""" FROM (
  SELECT session_id, date_trunc('minute', event_time) AS minute, """ + _CLASS_MIX + r"""
  FROM (""" + STORED_POSTS_SQL + r""") WHERE event_time IS NOT NULL GROUP BY 1, 2)
"""

CUMULATIVE_SENTIMENT_SQL = r"""
SELECT label, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM session_posts) GROUP BY 1
"""

GEO_DISTRIBUTION_SQL = r"""
SELECT place_name, count(*) AS posts, avg(CAST(lon AS DOUBLE)) AS lon, avg(CAST(lat AS DOUBLE)) AS lat
FROM (SELECT DISTINCT * FROM session_posts) WHERE place_name IS NOT NULL GROUP BY 1
"""

SENTIMENT_BY_GEOTAG_SQL = r"""
SELECT *, """ + _PCT + r""" FROM (
  SELECT place_name, """ + _CLASS_MIX + r"""
  FROM (SELECT DISTINCT * FROM session_posts) WHERE place_name IS NOT NULL GROUP BY 1)
"""

SENTIMENT_BY_HASHTAG_SQL = r"""
WITH t AS (SELECT unnest(list_distinct(list_transform(hashtags, lambda h: lower(h)))) AS hashtag, label
           FROM (SELECT DISTINCT * FROM session_posts))
SELECT *, """ + _PCT + r""" FROM (
  SELECT hashtag, """ + _CLASS_MIX + r""" FROM t WHERE hashtag IS NOT NULL GROUP BY 1)
"""

GEOTAG_OPTIONS_SQL = r"""
SELECT DISTINCT place_name AS option FROM session_posts WHERE place_name IS NOT NULL
UNION SELECT 'All'
"""

SESSION_CATALOG_SQL = r"""
WITH pb AS (SELECT session_id, batch_id, count(*) AS writes FROM session_batches GROUP BY 1, 2),
s AS (SELECT session_id, min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
      FROM session_batches GROUP BY 1),
r AS (SELECT session_id, count(*) AS batches, count(*) FILTER (WHERE writes > 1) AS replayed_batches
      FROM pb GROUP BY 1),
p AS (SELECT session_id, count(*) AS posts FROM (SELECT DISTINCT * FROM session_posts) GROUP BY 1),
sr AS (SELECT session_id, count(*) AS stored_rows FROM session_posts GROUP BY 1)
SELECT s.session_id, first_processed_at, last_processed_at, batches, replayed_batches,
       coalesce(posts, 0) AS posts, coalesce(stored_rows, 0) AS stored_rows
FROM s JOIN r USING (session_id) LEFT JOIN p USING (session_id) LEFT JOIN sr USING (session_id)
"""

SESSION_POST_TIMES_SQL = r"""
SELECT session_id, batch_id, created_at,
       epoch(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'))::BIGINT AS created_at_unix,
       strftime(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')),
                '%Y-%m-%d %H:%M:%S') AS created_at_timestamp
FROM session_posts
"""

READ_CITIES_SQL = r"""
SELECT DISTINCT regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS city FROM cities
WHERE length(regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) > 0
"""

POSTS_IN_MONITORED_CITIES_SQL = r"""
SELECT p.*, regexp_replace(split_part(place_name, ',', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS city
FROM session_posts p
WHERE place_name IS NOT NULL
  AND lower(regexp_replace(split_part(place_name, ',', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
      IN (SELECT lower(city) FROM (""" + READ_CITIES_SQL + r"""))
"""

GEOTAG_FILTER_SQL = r"""
SELECT * FROM session_posts
WHERE place_name IN ('Brightwater, MN, United States', 'Redfern, NY, United States')
"""

KEYWORD_SEARCH_SQL = r"""
SELECT * FROM session_posts WHERE contains(lower(text), 'delay')
"""

CITY_HOURLY_SENTIMENT_SQL = r"""
WITH p AS (SELECT * FROM (""" + STORED_POSTS_SQL + r""")
           WHERE event_time IS NOT NULL AND place_name IS NOT NULL),
c AS (""" + READ_CITIES_SQL + r""")
SELECT *, """ + _PCT + r""" FROM (
  SELECT c.city, date_trunc('hour', event_time) AS hour, """ + _CLASS_MIX + r"""
  FROM p JOIN c ON lower(regexp_replace(split_part(p.place_name, ',', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
                   = lower(c.city)
  GROUP BY 1, 2)
"""

KEYWORD_SENTIMENT_TREND_SQL = r"""
SELECT *, """ + _PCT + r""" FROM (
  SELECT date_trunc('hour', event_time) AS hour, """ + _CLASS_MIX + r"""
  FROM (""" + STORED_POSTS_SQL + r""")
  WHERE event_time IS NOT NULL AND contains(lower(text), 'delay') GROUP BY 1)
"""

DASHBOARD_REFRESH_SQL = r"""
WITH p AS (SELECT *, strftime(event_time, '%Y-%m-%d %H:%M') AS minute FROM (""" + STORED_POSTS_SQL + r""")),
c AS (SELECT * FROM p WHERE place_name IN ('Brightwater, MN, United States', 'Redfern, NY, United States')
      AND contains(lower(text), 'day')),
s AS (SELECT DISTINCT session_id FROM session_posts)
SELECT session_id, 'activity' AS panel, minute AS item, """ + _CLASS_MIX + r""", NULL::DOUBLE AS lon, NULL::DOUBLE AS lat
FROM p WHERE minute IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT session_id, 'map', place_name, """ + _CLASS_MIX + r""", avg(lon::DOUBLE), avg(lat::DOUBLE)
FROM p WHERE place_name IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT session_id, 'river', minute, """ + _CLASS_MIX + r""", NULL, NULL FROM c WHERE minute IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT s.session_id, 'total', 'All', count(c.session_id), count(*) FILTER (WHERE label = 0),
       count(*) FILTER (WHERE label = 1), count(*) FILTER (WHERE label = 2), NULL, NULL
FROM s LEFT JOIN c USING (session_id) GROUP BY 1
"""

READ_SESSION_SQL = r"""
SELECT * FROM session_posts WHERE session_id = (SELECT max(session_id) FROM session_posts)
"""


_TOPIC_MODELS: dict = {}


def subject_model(spark: SparkSession, data_dir: str, k: int = 6):
    """The LDA topic model of the distinct stored post texts and its topic
    names, fitted and saved once per session and state of the table."""
    from moodmill.operators import topics
    from moodmill.sources.models import save_model

    key = (spark.sparkContext.applicationId, table_version(spark, data_dir, "session_posts"), k)
    if key not in _TOPIC_MODELS:
        texts = reports.stored_posts(_posts(spark, data_dir)).where(F.col("text").isNotNull())
        model, names = topics.fit_topics(texts, "text", k)
        save_model(model, work_dir(spark, "models/topics"))
        _TOPIC_MODELS[key] = (model, names.cache())
    return _TOPIC_MODELS[key]


def _with_subjects(spark, data_dir, posts, k):
    from moodmill.operators import topics
    model, names = subject_model(spark, data_dir, k)
    return topics.assign_topics(model, names, posts)


def assign_subjects(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Topic and subject of every stored post from an LDA model of the
    distinct post texts; the fitted topic model is saved."""
    posts = _posts(spark, data_dir)
    return _with_subjects(spark, data_dir, posts, k).select("session_id", "batch_id", "text", "topic", "subject")


def sentiment_by_subject(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Class counts and percentages per subject of the stored posts (identical
    rows counted once; posts without text have no subject)."""
    posts = reports.stored_posts(_posts(spark, data_dir)).where(F.col("text").isNotNull())
    return reports.sentiment_by_subject(_with_subjects(spark, data_dir, posts, k), "subject")


def subject_filter(spark: SparkSession, data_dir: str, subjects: tuple[str, ...] | None = None,
                   campaign: str = "FlashDeal", k: int = 6) -> DataFrame:
    """Stored posts of the chosen subjects, with their subject; by default the
    subject that most posts with the ``campaign`` hashtag have."""
    posts = _posts(spark, data_dir)
    columns = [*posts.columns, "subject"]
    posts = _with_subjects(spark, data_dir, posts, k).select(*columns)
    if subjects is None:
        tagged = posts.where(F.array_contains("hashtags", campaign) & F.col("subject").isNotNull())
        top = tagged.groupBy("subject").count().orderBy(F.desc("count"), "subject").first()
        subjects = (top["subject"],) if top else ()
    return filters.filter_subjects(posts, list(subjects))


def subject_options(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Values for the subject drop-down: every subject name, plus All."""
    _, names = subject_model(spark, data_dir, k)
    return reports.filter_options(names, "subject")
