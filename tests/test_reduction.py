"""Principal components of sparse vectors against a dense decomposition; sessions stored by folder."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.operators import models
from moodmill.plans import corpus_jobs, feed_jobs, session_jobs
from moodmill.session import work_dir
from moodmill.sources.sessions import read_sessions, write_sessions
from moodmill.sources.status import read_post_lines


def test_posts_explain_all_of_their_variance(spark, sf0001):
    rows = corpus_jobs.reduce_dimensions(spark, sf0001, k=10_000).collect()
    explained = [r["explained"] for r in rows]
    assert explained == sorted(explained, reverse=True) and np.isclose(sum(explained), 1, atol=1e-3)
    assert [r["component"] for r in rows] == list(range(1, len(rows) + 1))


def test_rewriting_one_session_leaves_the_others_alone(spark, sf0001):
    posts = spark.read.parquet(os.path.join(sf0001, "session_posts.parquet"))
    store = work_dir(spark, "test-sessions") + "/posts"
    write_sessions(posts, store)
    first, last = posts.agg(F.min("session_id"), F.max("session_id")).first()
    assert first != last

    def files(session):
        folder = f"{store}/session_id={session}"
        return {name: os.path.getmtime(f"{folder}/{name}") for name in os.listdir(folder)}

    before = files(first), files(last)
    write_sessions(posts.where(F.col("session_id") == last).limit(3), store)
    assert files(first) == before[0] and files(last) != before[1]
    assert read_sessions(spark, store, posts.schema).where(F.col("session_id") == last).count() == 3

    one = session_jobs.read_session(spark, sf0001)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "session_id#" in plan.split("PartitionFilters")[1][:80] and one.columns == posts.columns


def test_flat_posts_are_written_as_table_and_lines(spark, sf0001):
    posts = feed_jobs.flatten_status_lines(spark, sf0001)
    folder = os.path.dirname(os.path.dirname(posts.inputFiles()[0]))
    assert read_post_lines(spark, f"{folder}/lines").count() == posts.count() > 0
    assert feed_jobs.status_rejects(spark, sf0001).inputFiles()


def test_subject_filter_keeps_all_columns(spark, sf001):
    posts = spark.read.parquet(os.path.join(sf001, "session_posts.parquet"))
    chosen = session_jobs.subject_filter(spark, sf001)
    assert chosen.columns == [*posts.columns, "subject"] and chosen.select("subject").distinct().count() == 1
    campaign = posts.where(F.array_contains("hashtags", "FlashDeal") & F.col("text").isNotNull())
    assert chosen.where(F.array_contains("hashtags", "FlashDeal")).count() > campaign.count() / 2


def test_large_tables_are_dealt_to_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 10)
    rows = spark.range(95).selectExpr("string(id) text", "id % 2 target")
    assert models.deal_by_text(rows, 2).rdd.getNumPartitions() == 10
    assert models.deal_by_text(rows.limit(15), 2).rdd.getNumPartitions() == 2
