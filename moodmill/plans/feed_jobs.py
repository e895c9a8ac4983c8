"""Jobs over the raw landed feed (``status_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators import feed, normalize, posts as posts_ops
from moodmill.operators.filters import attenuate
from moodmill.session import work_dir
from moodmill.sources.status import read_post_lines, write_post_lines
from moodmill.sources.tables import read_table, spread


def status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "status_lines"))


def flat_posts(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return normalize.flatten_status_lines(status_lines(spark, data_dir), extra=extra)


def merged_posts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per status id with ``columns`` of the first copy: by default
    all of a post's columns, the author and the extended flag.  Only these
    columns cross the shuffle."""
    flat = flat_posts(spark, data_dir, extra=["landed_at", "author_id", "extended", "place_full_name"])
    return posts_ops.merge_posts(flat, carry=["author_id", "extended"] if columns is None else None, columns=columns)


def flatten_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat posts of every readable status line (re-deliveries included).

    They are written as a table (``posts``) and as JSON lines (``lines``)."""
    out = work_dir(spark, "flat_posts")
    flat_posts(spark, data_dir).write.parquet(f"{out}/posts")
    posts = spark.read.parquet(f"{out}/posts")
    write_post_lines(posts, f"{out}/lines")
    return posts


def status_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that cannot become posts, with the reason, written as a table."""
    out = work_dir(spark, "flat_posts") + "/rejects"
    normalize.status_rejects(status_lines(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.filter_language(flat_posts(spark, data_dir), "en")


def attenuate_posts(spark: SparkSession, data_dir: str, x: int = 3) -> DataFrame:
    """Flat posts thinned to about ``1 / 2^x`` by status id."""
    return attenuate(flat_posts(spark, data_dir), x)


def merge_posts_by_id(spark: SparkSession, data_dir: str, batch_days: int = 7) -> DataFrame:
    """The posts table keyed by status id, merged from batches of ``batch_days`` of landing time.

    All batches are merged in one pass, each into its own partition of the
    table.  ``merged_posts`` computes the same rows without a stored table for
    reports that only need the result."""
    table = work_dir(spark, "posts_by_id") + "/posts"
    batch = F.floor(F.unix_seconds("landed_at") / F.lit(batch_days * 86_400))
    posts_ops.merge_into(table, flat_posts(spark, data_dir, extra=["landed_at"]), batch)
    return posts_ops.read_posts_table(spark, table)


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = merged_posts(spark, data_dir, ["event_time", "lang"])
    return feed.language_mix(posts).select("day", "lang", "posts", "share")


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.stream_hourly_volume(merged_posts(spark, data_dir, ["event_time", "place_name", "lang", "extended"]))


def top_authors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return feed.top_authors(merged_posts(spark, data_dir, ["author_id"]), k)


def approx_distinct_authors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.approx_distinct_authors_daily(merged_posts(spark, data_dir, ["event_time", "author_id"]))


def landing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.landing_delay_quantiles(merged_posts(spark, data_dir, ["event_time"]))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.late_arrival_report(merged_posts(spark, data_dir, ["event_time"]))


def trending_hashtags_hourly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return feed.trending_hashtags_hourly(merged_posts(spark, data_dir, ["event_time", "hashtags"]), k)


def hashtag_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts carry each hashtag per day, and how many of them are new to it."""
    return feed.hashtag_buzz(merged_posts(spark, data_dir, ["event_time", "hashtags", "author_id"]))


def feed_outages(spark: SparkSession, data_dir: str, seconds: int = 1000) -> DataFrame:
    """Periods of more than ``seconds`` in which no line of any kind landed."""
    return feed.feed_outages(read_table(spark, data_dir, "status_lines"), seconds)


def relay_flat_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every flat post as one JSON line, then read the lines back with the post schema."""
    path = work_dir(spark, "relayed_posts") + "/lines"
    write_post_lines(flat_posts(spark, data_dir), path)
    return read_post_lines(spark, path)


# Reference SQL (DuckDB dialect) stating what the feed jobs return, over the
# tables registered as views under their own names.  Tests compare each job
# with its statement.

FLAT_POSTS_SQL = r"""
SELECT msg_id, landed_at, author_id, value,
       CASE WHEN value IS NULL OR regexp_matches(value, '^[\s\p{Z}]*$') THEN 'blank'
            WHEN NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT' THEN 'malformed'
            WHEN NOT list_contains(json_keys(value), 'created_at') THEN 'missing_created_at'
            ELSE 'post' END AS kind
FROM status_lines
"""

FLAT_WIDE_SQL = r"""
WITH lines AS (""" + FLAT_POSTS_SQL + r"""),
s AS (
  SELECT msg_id, landed_at, author_id, value,
         coalesce(json_type(value, '$.extended_tweet'), 'NULL') <> 'NULL' AS extended,
         TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) AS post_id,
         json_extract_string(value, '$.created_at') AS created_at,
         json_extract_string(value, '$.lang') AS lang,
         json_extract_string(value, '$.place.full_name') AS place_full_name,
         json_extract_string(value, '$.place.full_name') || ', ' ||
           json_extract_string(value, '$.place.country') AS place_name,
         json_extract_string(value, '$.place.bounding_box.type') AS box_type,
         TRY_CAST(json_extract(value, '$.place.bounding_box.coordinates[0]') AS DOUBLE[][]) AS ring
  FROM lines WHERE kind = 'post')
SELECT msg_id, post_id, created_at,
       timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS event_time,
       CASE WHEN extended THEN json_extract_string(value, '$.extended_tweet.full_text')
            ELSE json_extract_string(value, '$.text') END AS text,
       coalesce(CASE WHEN extended
                     THEN json_extract_string(value, '$.extended_tweet.entities.hashtags[*].text')
                     ELSE json_extract_string(value, '$.entities.hashtags[*].text') END,
                []::VARCHAR[]) AS hashtags,
       place_name,
       CASE WHEN len(ring) > 0 THEN CASE WHEN box_type = 'Polygon'
            THEN list_sum(list_transform(ring, lambda v: v[1])) / len(ring) ELSE ring[1][1] END END AS lon,
       CASE WHEN len(ring) > 0 THEN CASE WHEN box_type = 'Polygon'
            THEN list_sum(list_transform(ring, lambda v: v[2])) / len(ring) ELSE ring[1][2] END END AS lat,
       lang,
       landed_at, author_id, extended, place_full_name
FROM s
"""

FLATTEN_STATUS_LINES_SQL = r"""
SELECT msg_id, post_id, created_at, event_time, text, hashtags, place_name, lon, lat, lang
FROM (""" + FLAT_WIDE_SQL + r""")
"""

STATUS_REJECTS_SQL = r"""
WITH lines AS (""" + FLAT_POSTS_SQL + r""")
SELECT msg_id, landed_at, kind AS reason, value FROM lines
WHERE kind IN ('malformed', 'missing_created_at')
"""

ENGLISH_POSTS_SQL = r"""
SELECT msg_id, post_id, created_at, event_time, text, hashtags, place_name, lon, lat, lang
FROM (""" + FLATTEN_STATUS_LINES_SQL + r""") WHERE lang = 'en'
"""

ATTENUATE_POSTS_SQL = r"""
SELECT msg_id, post_id, created_at, event_time, text, hashtags, place_name, lon, lat, lang
FROM (""" + FLATTEN_STATUS_LINES_SQL + r""")
WHERE post_id IS NOT NULL
  AND ('0x' || substr(md5('attenuate:' || CAST(post_id AS VARCHAR)), 1, 8))::BIGINT % 8 = 0
"""

MERGED_POSTS_SQL = r"""
WITH flat AS (""" + FLAT_WIDE_SQL + r"""),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY landed_at, msg_id) AS copy_no,
         count(*) OVER (PARTITION BY post_id) AS deliveries
  FROM flat WHERE post_id IS NOT NULL)
SELECT post_id, msg_id AS first_msg_id, timezone('UTC', landed_at) AS first_landed_at, deliveries,
       created_at, event_time, text, hashtags, place_name, lon, lat, lang, author_id, extended,
       place_full_name
FROM ranked WHERE copy_no = 1
"""

MERGE_POSTS_BY_ID_SQL = r"""
SELECT post_id, first_msg_id, first_landed_at, deliveries, created_at, event_time, text,
       hashtags, place_name, lon, lat, lang
FROM (""" + MERGED_POSTS_SQL + r""")
"""

LANGUAGE_MIX_SQL = r"""
WITH m AS (""" + MERGED_POSTS_SQL + r"""),
d AS (SELECT CAST(event_time AS DATE) AS day, lang, count(*) AS posts
      FROM m WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT day, lang, posts, posts / sum(posts) OVER (PARTITION BY day) AS share FROM d
"""

STREAM_HOURLY_VOLUME_SQL = r"""
SELECT date_trunc('hour', event_time) AS hour, count(*) AS posts, count(place_name) AS geotagged,
       count(*) FILTER (WHERE lang = 'en') AS english, count(*) FILTER (WHERE extended) AS extended
FROM (""" + MERGED_POSTS_SQL + r""") WHERE event_time IS NOT NULL GROUP BY 1
"""

TOP_AUTHORS_SQL = r"""
WITH m AS (SELECT * FROM (""" + MERGED_POSTS_SQL + r""") WHERE author_id IS NOT NULL),
a AS (SELECT author_id, count(*) AS posts FROM m GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, author_id) AS INTEGER) AS rank, author_id, posts,
       posts / (SELECT count(*) FROM m) AS share
FROM a ORDER BY posts DESC, author_id LIMIT 20
"""

LATE_ARRIVAL_REPORT_SQL = r"""
WITH m AS (SELECT *, (epoch_us(first_landed_at) - epoch_us(event_time)) / 1e6 AS delay
           FROM (""" + MERGED_POSTS_SQL + r""") WHERE event_time IS NOT NULL)
SELECT CAST(event_time AS DATE) AS day, count(*) AS posts,
       count(*) FILTER (WHERE delay < 60) AS on_time,
       count(*) FILTER (WHERE delay >= 60 AND delay < 3600) AS minutes,
       count(*) FILTER (WHERE delay >= 3600 AND delay < 86400) AS hours,
       count(*) FILTER (WHERE delay >= 86400) AS days,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered
FROM m GROUP BY 1
"""

TRENDING_HASHTAGS_HOURLY_SQL = r"""
WITH m AS (SELECT date_trunc('hour', event_time) AS hour, list_distinct(list_transform(hashtags, lambda h: lower(h))) AS tags
           FROM (""" + MERGED_POSTS_SQL + r""") WHERE event_time IS NOT NULL),
totals AS (SELECT hour, count(*) AS hour_posts FROM m GROUP BY 1),
t AS (SELECT hour, unnest(tags) AS hashtag FROM m),
c AS (SELECT hour, hashtag, count(*) AS posts FROM t GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY posts DESC, hashtag) AS INTEGER) AS rank FROM c)
SELECT r.hour, rank, hashtag, posts, posts / hour_posts AS share
FROM r JOIN totals USING (hour) WHERE rank <= 10
"""

FEED_OUTAGES_SQL = r"""
WITH t AS (SELECT DISTINCT landed_at FROM status_lines),
n AS (SELECT landed_at AS started_at, lead(landed_at) OVER (ORDER BY landed_at) AS ended_at FROM t)
SELECT started_at, ended_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
FROM n WHERE epoch_us(ended_at) - epoch_us(started_at) > 1000000000
"""

HASHTAG_BUZZ_SQL = r"""
WITH t AS (SELECT unnest(list_distinct(list_transform(hashtags, lambda h: lower(h)))) AS hashtag,
                  CAST(event_time AS DATE) AS day, author_id
           FROM (""" + MERGED_POSTS_SQL + r""") WHERE event_time IS NOT NULL),
f AS (SELECT hashtag, author_id, min(day) AS first FROM t GROUP BY 1, 2),
b AS (SELECT hashtag, day, max(n) AS busiest
      FROM (SELECT hashtag, day, author_id, count(*) AS n FROM t WHERE author_id IS NOT NULL GROUP BY ALL) GROUP BY 1, 2)
SELECT t.hashtag, t.day, count(*) AS posts, count(DISTINCT t.author_id) AS accounts,
       count(DISTINCT t.author_id) FILTER (WHERE f.first = t.day) AS new_accounts,
       coalesce(any_value(b.busiest), 0) AS busiest_posts
FROM t LEFT JOIN f ON f.hashtag = t.hashtag AND f.author_id = t.author_id
     LEFT JOIN b ON b.hashtag = t.hashtag AND b.day = t.day
WHERE t.hashtag IS NOT NULL GROUP BY 1, 2
"""
