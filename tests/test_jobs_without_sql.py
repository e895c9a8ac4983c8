"""Jobs whose results cannot be stated in SQL, checked by brute force or laws."""

import os
import re

import pytest
from pyspark.sql import functions as F

from moodmill.functions.porter import stem
from moodmill.functions.stopwords import stopword_list
from moodmill.plans import corpus_jobs, model_jobs, scoring_jobs, session_jobs


def test_stem_words_brute_force(spark, sf001):
    texts = [r.text for r in spark.read.parquet(os.path.join(sf001, "train_corpus.parquet")).collect()]
    words = {w.lower() for t in texts if t for w in re.findall(r"[A-Za-z]+", t)}
    got = {r.word: r.stem for r in corpus_jobs.stem_words(spark, sf001).collect()}
    assert set(got) == words
    assert all(got[w] == stem(w) for w in words)


def _tfidf(docs, vocab_size, min_df):
    """Brute-force unigram-style TF-IDF over lists of terms (repeats count)."""
    import math
    from collections import Counter
    total, dfreq = Counter(), Counter()
    for terms in docs:
        total.update(terms)
        dfreq.update(set(terms))
    kept = sorted((t for t in total if dfreq[t] >= min_df), key=lambda t: (-total[t], t))[:vocab_size]
    index = {t: i for i, t in enumerate(kept)}
    idf = {t: math.log((len(docs) + 1) / (dfreq[t] + 1)) for t in kept}
    return index, idf


def test_combined_features_brute_force(spark, sf001):
    stops = set(stopword_list())
    rows = corpus_jobs.training_rows(spark, sf001).select("id", "text").collect()
    words = [[w.lower() for w in re.findall(r"[^\W_]+", r.text or "")] for r in rows]
    unigrams = [[w for w in ws if w not in stops] for ws in words]
    grams = [[" ".join(ws[i:i + 3]) for i in range(len(ws) - 2)] for ws in words]
    i1, idf1 = _tfidf(unigrams, 15_000, 3)
    i2, idf2 = _tfidf(grams, 5_000, 3)
    want = {}
    for r, u, g in zip(rows, unigrams, grams):
        for terms, index, idf, offset in ((u, i1, idf1, 0), (g, i2, idf2, len(i1))):
            kept = [t for t in terms if t in index]
            for t in set(kept):
                want[(r.id, r.text, offset + index[t])] = kept.count(t) / len(kept) * idf[t]
    got = {(r.id, r.text, r["index"]): r.value for r in corpus_jobs.combined_features(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_tune_naive_bayes_picks_the_best(spark, sf001):
    rows = model_jobs.tune_naive_bayes(spark, sf001).collect()
    assert sorted(r.smoothing for r in rows) == [0.0, 0.5, 1.0, 10.0, 100.0]
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    top = max(r.auc for r in rows if r.auc is not None)
    assert best[0].auc == top and best[0].smoothing == min(r.smoothing for r in rows if r.auc == top)


def test_tune_lr_picks_the_best(spark, sf001):
    rows = model_jobs.tune_lr(spark, sf001).collect()
    assert len(rows) == 9 and sum(r.is_best for r in rows) == 1
    top = max(r.auc for r in rows)
    best = next(r for r in rows if r.is_best)
    tied = [r for r in rows if r.auc == top]
    assert best.auc == top and best.reg_param == max(r.reg_param for r in tied)


def test_assign_subjects_groups_the_campaign(spark, sf001):
    out = session_jobs.assign_subjects(spark, sf001)
    posts = spark.read.parquet(os.path.join(sf001, "session_posts.parquet"))
    assert out.count() == posts.count()
    per_topic = out.where(F.col("text").isNotNull()).groupBy("topic").agg(F.countDistinct("subject").alias("n"))
    assert per_topic.where(F.col("n") != 1).count() == 0
    campaign = (out.join(posts.where(F.array_contains("hashtags", "FlashDeal")).select("text").distinct(), "text")
                .groupBy("topic").count().collect())
    counts = sorted((r["count"] for r in campaign), reverse=True)
    assert counts and counts[0] > 0.5 * sum(counts)


def test_compare_models_ranks(spark, sf001):
    rows = model_jobs.compare_models(spark, sf001).collect()
    assert {r.recipe for r in rows} == {"unigram_lr", "ngram_lr", "combined_lr", "naive_bayes", "pca_gbt", "mlp"}
    ordered = sorted(rows, key=lambda r: r.rank)
    assert [r.rank for r in ordered] == list(range(1, 7))
    assert all(a.auc >= b.auc for a, b in zip(ordered, ordered[1:]))


def test_subject_report_adds_up_to_the_daily_counts(spark, sf001):
    counts = ["posts", "negative", "neutral", "positive"]
    report = scoring_jobs.subject_report(spark, sf001).toPandas()
    daily = scoring_jobs.daily_sentiment_share_nb(spark, sf001).toPandas().set_index("day")[counts].sort_index()
    by_day = report.groupby("day")
    assert by_day[counts].sum().sort_index().equals(daily)
    assert (by_day["share"].sum() - 1).abs().max() < 1e-9
    assert not report.duplicated(["day", "subject"]).any() and report["subject"].nunique() <= 6
