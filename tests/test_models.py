
import pytest
from pyspark.sql import functions as F

from moodmill.llm.staging import connected_components
from moodmill.operators import models
from moodmill.plans import model_jobs, stream_jobs
from moodmill.sources.models import load_model


@pytest.fixture(scope="module")
def production(spark, sf001):
    path, report = model_jobs.production_model(spark, sf001)
    return path, report.first()


def test_production_model_quality_and_reload(spark, sf001, production):
    path, report = production
    assert report.test_rows > 0 and report.train_rows > 10 * report.test_rows
    assert report.auc >= 0.85
    test = model_jobs.training_rows(spark, sf001).limit(200)
    a = models.score(load_model(path), test).select("id", "text", "p_positive").collect()
    fitted = models.fit_recipe(models.unigram_lr(), model_jobs._split(spark, sf001)[0])
    b = models.score(fitted, test).select("id", "text", "p_positive").collect()
    for x, y in zip(sorted(map(tuple, a), key=str), sorted(map(tuple, b), key=str)):
        assert x[:2] == y[:2] and abs(x[2] - y[2]) < 1e-6
    assert all(0.0 <= r.p_positive <= 1.0 for r in a)


def test_empty_and_null_texts_score(spark, production):
    path, _ = production
    df = spark.createDataFrame([(None,), ("",)], "text string")
    rows = models.score(load_model(path), df).collect()
    assert len(rows) == 2 and all(0.0 <= r.p_positive <= 1.0 for r in rows)


def test_split_is_disjoint_and_repeatable(spark, sf001):
    a = model_jobs.training_rows(spark, sf001)
    train, test = model_jobs._split(spark, sf001)
    ids_train = {r.id for r in train.select("id").distinct().collect()}
    ids_test = {r.id for r in test.select("id").distinct().collect()}
    assert not (ids_train & ids_test)
    assert train.count() + test.count() == a.count()
    again = {r.id for r in model_jobs._split(spark, sf001)[1].repartition(3).select("id").distinct().collect()}
    assert again == ids_test


def test_classify_stream_writes_each_post_once(spark, sf001, production):
    out = stream_jobs.classify_status_stream(spark, sf001)
    assert out.count() == out.select("msg_id").distinct().count()
    from moodmill.plans import feed_jobs
    assert out.count() == feed_jobs.flatten_status_lines(spark, sf001).count()
    assert out.where(F.col("label").isNull() | ~F.col("label").isin(0, 1, 2)).count() == 0
    assert out.select("session_id").distinct().count() == 1


def test_recipes_reach_their_floors(spark, sf001):
    """Held-out rows are few here, so the floors lie a little below what larger corpora give."""
    for job, floor in ((model_jobs.train_combined_lr, 0.8), (model_jobs.train_pca_gbt, 0.7)):
        assert job(spark, sf001).first().auc >= floor


def test_tuned_bigrams(spark, data_root):
    """Pairs of stems are rare, so the floor needs the larger corpus."""
    row = model_jobs.train_bigram_lr(spark, f"{data_root}/sf0.1").first()
    assert row.reg_param in model_jobs.REGULARISATIONS and row.elastic_net in model_jobs.ELASTIC_NETS
    assert row.test_rows >= 500 and row.auc >= 0.7


def test_tuned_vocabulary(spark, sf001):
    sizes = model_jobs.tune_vocabulary_size(spark, sf001, sizes=(10, 100, 5000, 20_000)).collect()
    assert [r.terms for r in sizes] == sorted(r.terms for r in sizes) and sizes[0].terms == 10
    assert sizes[2].auc == sizes[3].auc and sum(r.is_best for r in sizes) == 1
    assert sizes[2].auc > sizes[0].auc


def test_rescored_sessions(spark, sf001):
    rows = model_jobs.rescore_sessions(spark, sf001).collect()
    posts = spark.read.parquet(f"{sf001}/session_posts.parquet").distinct()
    stored = {(r.session_id, r.label): r["count"] for r in posts.groupBy("session_id", "label").count().collect()}
    for key, count in stored.items():
        assert sum(r.posts for r in rows if (r.session_id, r.stored_label) == key) == count
    share = {(old, new): sum(r.posts for r in rows if (r.stored_label, r.new_label) == (old, new)) for old in (0, 2) for new in (0, 2)}
    assert share[2, 2] > share[2, 0] and share[0, 0] > share[0, 2]


def test_a_model_is_fitted_anew_when_its_table_changes(spark):
    from moodmill.plans import corpus_jobs
    from moodmill.session import work_dir
    folder = work_dir(spark, "test-corpus")

    def land(word):
        rows = [(label, k, "d", "q", "u", text) for k, (label, text) in enumerate([(4, word), (0, "day")] * 5)]
        spark.createDataFrame(rows, "label int, id long, date string, query string, user string, text string").write.mode(
            "append").parquet(f"{folder}/train_corpus.parquet")
        scored = corpus_jobs.score_with_naive_bayes(spark, folder, spark.createDataFrame([("great",)], "text string"))
        return scored.first()["p_positive"]

    assert land("fine") == 0.5 and land("great") > 0.6


def test_models_are_fitted_after_a_search_for_components(spark, sf0001, monkeypatch):
    """A session that has joined links must still be able to fit and apply models."""
    links = spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(1, 1), (2, 1), (3, 1), (5, 5), (6, 5)}
    monkeypatch.setattr(model_jobs, "_PRODUCTION", {})
    assert model_jobs.train_sentiment_model(spark, sf0001).count() == 1
