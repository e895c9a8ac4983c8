"""Properties the jobs promise beyond exact values."""

import os

import pytest
from pyspark.sql import functions as F

from moodmill.operators import reports
from moodmill.operators.filters import attenuate
from moodmill.plans import corpus_jobs, feed_jobs, model_jobs, session_jobs


def test_classification_samples_are_seeded(spark, sf001):
    a = session_jobs.classification_samples(spark, sf001, n=10, seed=7).collect()
    b = session_jobs.classification_samples(spark, sf001, n=10, seed=7).collect()
    c = session_jobs.classification_samples(spark, sf001, n=10, seed=8).collect()
    assert a == b and len(a) == 10 and a != c
    assert all(r.glyph in ("-", "0", "+") and r.text is not None for r in a)
    many = session_jobs.classification_samples(spark, sf001, n=100_000, seed=7).count()
    posts = reports.stored_posts(spark.read.parquet(os.path.join(sf001, "session_posts.parquet")))
    assert many == posts.where(F.col("text").isNotNull()).count()


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_split_share_at_scale(spark, sf01):
    sides = corpus_jobs.split_train_test(spark, sf01)
    total = sides.count()
    share = sides.where(F.col("side") == "test").count() / total
    assert total >= 10_000 and 0.04 <= share <= 0.06
    per_id = sides.groupBy("id").agg(F.count_distinct("side").alias("n"))
    assert per_id.where(F.col("n") > 1).count() == 0


def test_attenuation_share_at_scale(spark, sf01):
    flat = feed_jobs.flat_posts(spark, sf01)
    ids = flat.where(F.col("post_id").isNotNull()).select("post_id").distinct()
    kept = attenuate(flat, 3).select("post_id").distinct().count()
    total = ids.count()
    assert total >= 10_000 and abs(kept / total - 1 / 8) <= 0.2 / 8


def test_evaluation_orders_classes(spark, sf001):
    m = {(r.true_class, r.predicted_class): r["count"]
         for r in model_jobs.evaluate_sentiment_model(spark, sf001).collect()}
    assert len(m) == 9
    pos = sum(m[(2, p)] for p in range(3))
    neg = sum(m[(0, p)] for p in range(3))
    assert m[(2, 2)] / pos > m[(0, 2)] / neg
    assert m[(0, 0)] / neg > m[(2, 0)] / pos


def test_hot_account_posts_score_positive(spark, sf001):
    top = feed_jobs.top_authors(spark, sf001, k=1).first().author_id
    merged = feed_jobs.merged_posts(spark, sf001).where(F.col("author_id") == top).select("post_id")
    scored = model_jobs.score_posts_batch(spark, sf001).join(merged, "post_id")
    labels = scored.groupBy("label").count().collect()
    counts = {r.label: r["count"] for r in labels}
    assert counts.get(2, 0) > 0.5 * sum(counts.values())
    assert scored.where((F.col("p_positive") < 0) | (F.col("p_positive") > 1)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_tokens_laws(spark, data_root, folder):
    from moodmill.functions.stopwords import stopword_list
    stops = set(stopword_list())
    d = os.path.join(data_root, folder)
    rows = corpus_jobs.clean_tokens(spark, d).collect()
    assert len(rows) == spark.read.parquet(os.path.join(d, "train_corpus.parquet")).count()
    for r in rows:
        assert r.tokens is not None
        for t in r.tokens:
            assert t and not any(ch.isspace() for ch in t), (r.id, t)
            assert t.lower() not in stops, (r.id, t)
