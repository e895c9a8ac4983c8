"""Approximate feed reports stay within their stated error of exact answers."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from moodmill.operators import feed
from moodmill.plans import feed_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_authors_within_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    merged = feed_jobs.merged_posts(spark, d).where(F.col("event_time").isNotNull())
    exact = {r.day: r.n for r in merged.groupBy(F.to_date("event_time").alias("day"))
             .agg(F.count_distinct("author_id").alias("n")).collect()}
    got = feed_jobs.approx_distinct_authors_daily(spark, d).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        if exact[r.day] < 100:
            assert r.distinct_authors == exact[r.day]
        else:
            assert abs(r.distinct_authors - exact[r.day]) <= 0.05 * exact[r.day]


def test_delay_quantiles_within_rank_error(spark, sf001):
    merged = feed.delay_seconds(feed_jobs.merged_posts(spark, sf001).where(F.col("event_time").isNotNull()))
    delays = {}
    for r in merged.select(F.to_date("event_time").alias("day"), "delay").collect():
        delays.setdefault(r.day, []).append(r.delay)
    for r in feed_jobs.landing_delay_quantiles(spark, sf001).collect():
        values = sorted(delays[r.day])
        n = len(values)
        assert r.posts == n and r.max_delay == values[-1]
        assert r.p50 <= r.p90 <= r.p99 <= r.max_delay
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1 or lo <= target <= hi


def test_delete_notices_never_become_posts(spark, sf001):
    rejects = feed_jobs.status_rejects(spark, sf001)
    deletes = rejects.where(F.col("value").contains('"delete"'))
    assert deletes.where(F.col("reason") != "missing_created_at").count() == 0
    lines = spark.read.parquet(os.path.join(sf001, "status_lines.parquet")).count()
    blank = spark.read.parquet(os.path.join(sf001, "status_lines.parquet")).where(
        F.col("value").rlike(r"^[\s\p{Z}]*$")).count()
    assert feed_jobs.flatten_status_lines(spark, sf001).count() + rejects.count() + blank == lines
