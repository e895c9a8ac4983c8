"""Jobs that score the merged raw feed with the naive Bayes reference model
and report sentiment by day, hashtag and monitored city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.labels import label_three_class, sentiment_label
from moodmill.functions.text import words
from moodmill.operators import evaluation, features, feed, filters, topics
from moodmill.operators.feed import label_counts, lower_tags, with_percentages
from moodmill.plans import corpus_jobs, feed_jobs, session_jobs


def scored_feed(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Merged posts with an event time, scored: ``columns``, ``p_positive`` and three-class ``label``."""
    posts = feed_jobs.merged_posts(spark, data_dir, ["event_time", "text", *columns]).where(F.col("event_time").isNotNull())
    scored = corpus_jobs.score_with_naive_bayes(spark, data_dir, posts)
    return scored.withColumn("label", sentiment_label("p_positive"))


def daily_sentiment_share_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily class counts and percentages of the scored feed."""
    daily = scored_feed(spark, data_dir, []).groupBy(F.to_date("event_time").alias("day")).agg(*label_counts("label"))
    return with_percentages(daily)


def hashtag_sentiment_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts per lower-cased hashtag of the scored feed."""
    tagged = scored_feed(spark, data_dir, ["hashtags"]).select(F.explode(lower_tags("hashtags")).alias("hashtag"), "label")
    return tagged.groupBy("hashtag").agg(*label_counts("label"))


def sentiment_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a hashtag's posts are more negative than on the day before."""
    tagged = scored_feed(spark, data_dir, ["hashtags"]).select(
        F.explode(lower_tags("hashtags")).alias("hashtag"), "event_time", "label")
    return feed.sentiment_surges(tagged)


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of the incoming posts' words that the models' vocabulary has, per day and language."""
    posts = feed_jobs.merged_posts(spark, data_dir, ["event_time", "text", "lang"]).withColumn("words", words("text"))
    terms = features.vocabulary_terms(corpus_jobs.fit_vocabulary(spark, data_dir))
    return feed.vocabulary_drift(posts, "words", terms)


def subject_report(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Posts and class counts per day and subject of the scored feed, with the subject's share of the day.

    Subjects come from the topic model of the stored posts; posts that it
    knows no word of have none.
    """
    model, names = session_jobs.subject_model(spark, data_dir, k)
    posts = topics.assign_topics(model, names, scored_feed(spark, data_dir, []), known_only=True)
    counts = posts.groupBy(F.to_date("event_time").alias("day"), "subject").agg(*label_counts("label"))
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("day")))


def complaint_terms_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words that the negative posts of a day use more than those of other days: what people complain about."""
    negative = scored_feed(spark, data_dir, []).where("label = 0")
    return feed.daily_terms(negative.select(F.to_date("event_time").alias("day"), words("text").alias("words")), "words", k)


def population_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment shares of the feed, corrected for the errors that the model makes on the test corpus."""
    tested = corpus_jobs.score_naive_bayes(spark, data_dir).where(F.col("label").isin(0, 2, 4)).select(
        label_three_class("label").alias("true_class"), sentiment_label("p_positive").alias("predicted_class"))
    shares = ["pct_negative", "pct_neutral", "pct_positive"]
    daily = scored_feed(spark, data_dir, []).groupBy(F.to_date("event_time").alias("day")).agg(*label_counts("label"))
    return evaluation.correct_shares(daily, evaluation.confusion_matrix(tested, "true_class", "predicted_class"),
                                     ["negative", "neutral", "positive"], shares).select("day", "posts", *shares)


def city_sentiment_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily class counts of scored feed posts per monitored city."""
    posts = scored_feed(spark, data_dir, ["place_full_name"])
    matched = filters.match_cities(posts, session_jobs.read_cities(spark, data_dir), "place_full_name")
    return (matched.groupBy("city", F.to_date("event_time").alias("day"))
            .agg(*label_counts("label")))


def author_sentiment_daily(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Daily class counts of the ``k`` most active accounts (by posts with a
    known author, ties by id) in the scored feed, to see whether campaign or
    bot accounts skew the sentiment series."""
    from moodmill.operators.feed import top_authors

    top = top_authors(feed_jobs.merged_posts(spark, data_dir, ["author_id"]), k).select("author_id", "rank")
    scored = scored_feed(spark, data_dir, ["author_id"])
    # At most k accounts: a bounded side of the join.
    joined = scored.join(F.broadcast(top), "author_id")
    return (joined.groupBy("rank", "author_id", F.to_date("event_time").alias("day"))
            .agg(*label_counts("label")))


# Reference SQL (DuckDB dialect).  The model statement is the naive Bayes
# table of corpus_jobs; each post is scored from its words.

def _scored_feed_sql() -> str:
    return r"""
WITH m AS (""" + corpus_jobs.NAIVE_BAYES_MODEL_SQL + r"""),
x AS (SELECT * FROM (""" + feed_jobs.MERGED_POSTS_SQL + r""") WHERE event_time IS NOT NULL),
w AS (SELECT post_id, unnest(coalesce(list_transform(regexp_extract_all(text, '[\p{L}\p{N}]+'),
                                                     lambda v: lower(v)), [])) AS term FROM x),
l AS (SELECT post_id, sum(CASE WHEN m.class = 0 THEN ln(probability) END) AS l0,
             sum(CASE WHEN m.class = 1 THEN ln(probability) END) AS l1
      FROM w JOIN m ON m.term = w.term GROUP BY post_id),
p AS (SELECT x.*,
             1.0 / (1.0 + exp(coalesce(l.l0, 0) + (SELECT ln(probability) FROM m WHERE term IS NULL AND class = 0)
                              - coalesce(l.l1, 0) - (SELECT ln(probability) FROM m WHERE term IS NULL AND class = 1)))
               AS p_positive
      FROM x LEFT JOIN l USING (post_id))
SELECT *, (p_positive > 0.33)::INTEGER + (p_positive > 0.66)::INTEGER AS label FROM p
"""


SCORED_FEED_SQL = _scored_feed_sql()

_CLASS_MIX = r"""count(*) AS posts, count(*) FILTER (WHERE label = 0) AS negative,
       count(*) FILTER (WHERE label = 1) AS neutral, count(*) FILTER (WHERE label = 2) AS positive"""

DAILY_SENTIMENT_SHARE_NB_SQL = r"""
SELECT *, negative * 100.0 / posts AS pct_negative, neutral * 100.0 / posts AS pct_neutral,
       positive * 100.0 / posts AS pct_positive
FROM (SELECT CAST(event_time AS DATE) AS day, """ + _CLASS_MIX + r""" FROM (""" + SCORED_FEED_SQL + r""") GROUP BY 1)
"""

HASHTAG_SENTIMENT_NB_SQL = r"""
WITH t AS (SELECT unnest(list_distinct(list_transform(hashtags, lambda h: lower(h)))) AS hashtag, label
           FROM (""" + SCORED_FEED_SQL + r"""))
SELECT hashtag, """ + _CLASS_MIX + r""" FROM t WHERE hashtag IS NOT NULL GROUP BY 1
"""

CITY_SENTIMENT_NB_SQL = r"""
WITH c AS (""" + session_jobs.READ_CITIES_SQL + r"""),
p AS (SELECT * FROM (""" + SCORED_FEED_SQL + r""") WHERE place_full_name IS NOT NULL)
SELECT c.city, CAST(event_time AS DATE) AS day, """ + _CLASS_MIX + r"""
FROM p JOIN c ON lower(regexp_replace(split_part(p.place_full_name, ',', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
                 = lower(c.city)
GROUP BY 1, 2
"""

AUTHOR_SENTIMENT_DAILY_SQL = r"""
WITH s AS (""" + SCORED_FEED_SQL + r"""),
m AS (SELECT author_id FROM (""" + feed_jobs.MERGED_POSTS_SQL + r""") WHERE author_id IS NOT NULL),
a AS (SELECT author_id, count(*) AS n FROM m GROUP BY 1),
t AS (SELECT author_id, CAST(row_number() OVER (ORDER BY n DESC, author_id) AS INTEGER) AS rank FROM a
      QUALIFY rank <= 20)
SELECT t.rank, s.author_id, CAST(s.event_time AS DATE) AS day, """ + _CLASS_MIX + r"""
FROM s JOIN t USING (author_id) GROUP BY 1, 2, 3
"""

SENTIMENT_SURGES_SQL = r"""
WITH t AS (SELECT unnest(list_distinct(list_transform(hashtags, lambda h: lower(h)))) AS hashtag,
                  date_trunc('hour', event_time) AS hour, label
           FROM (""" + SCORED_FEED_SQL + r""")),
h AS (SELECT hashtag, hour, count(*) AS posts, count(*) FILTER (WHERE label = 0) AS negative
      FROM t WHERE hashtag IS NOT NULL GROUP BY 1, 2),
b AS (SELECT h.hashtag, h.hour, h.posts, h.negative, coalesce(sum(o.posts), 0)::BIGINT AS base_posts,
             coalesce(sum(o.negative), 0)::BIGINT AS base_negative
      FROM h LEFT JOIN h o ON o.hashtag = h.hashtag AND o.hour < h.hour AND o.hour >= h.hour - INTERVAL 24 HOUR
      GROUP BY ALL),
q AS (SELECT *, (negative + base_negative) / (posts + base_posts) AS q FROM b),
z AS (SELECT *, CASE WHEN base_posts > 0 AND q > 0 AND q < 1
                     THEN (negative / posts - base_negative / base_posts)
                          / sqrt(q * (1 - q) * (1 / posts + 1 / base_posts)) END AS score FROM q)
SELECT hashtag, hour, posts, negative, base_posts, base_negative, score, coalesce(score >= 3.09, false) AS alert FROM z
"""

VOCABULARY_DRIFT_SQL = r"""
WITH v AS (""" + corpus_jobs.FIT_VOCABULARY_SQL + r"""),
p AS (SELECT post_id, CAST(event_time AS DATE) AS day, lang,
             coalesce(list_transform(regexp_extract_all(text, '[\p{L}\p{N}]+'), lambda w: lower(w)), []) AS words
      FROM (""" + feed_jobs.MERGED_POSTS_SQL + r""") WHERE event_time IS NOT NULL),
w AS (SELECT post_id, unnest(words) AS term FROM p),
k AS (SELECT post_id, count(*) AS known FROM w SEMI JOIN v ON v.term = w.term GROUP BY 1)
SELECT day, lang, count(*) AS posts, sum(len(words))::BIGINT AS words, coalesce(sum(known), 0)::BIGINT AS known_words,
       CASE WHEN sum(len(words)) > 0 THEN coalesce(sum(known), 0) / sum(len(words)) END AS known_share,
       count(*) FILTER (WHERE known IS NULL) AS unknown_posts
FROM p LEFT JOIN k USING (post_id) GROUP BY 1, 2
"""

COMPLAINT_TERMS_DAILY_SQL = r"""
WITH p AS (SELECT post_id, CAST(event_time AS DATE) AS day, text FROM (""" + SCORED_FEED_SQL + r""") WHERE label = 0),
d AS (SELECT day, count(*) AS n, (SELECT count(*) FROM p) - count(*) AS m FROM p GROUP BY 1),
w AS (SELECT day, unnest(list_distinct(list_transform(regexp_extract_all(text, '[\p{L}\p{N}]+'),
                                                      lambda v: lower(v)))) AS term FROM p),
c AS (SELECT day, term, count(*) AS a FROM w GROUP BY 1, 2),
o AS (SELECT *, (sum(a) OVER (PARTITION BY term) - a)::BIGINT AS b FROM c),
s AS (SELECT o.*, 2 * (a * ln(a / (n * (a + b) / (n + m)))
                       + CASE WHEN b > 0 THEN b * ln(b / (m * (a + b) / (n + m))) ELSE 0 END) AS score
      FROM o JOIN d USING (day) WHERE a >= 3 AND a * m > b * n)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY round(score, 9) DESC, term) AS INTEGER) AS rank, term,
       a AS posts, b AS other_posts, score
FROM s QUALIFY rank <= 10
"""
