import math
import random

import pytest
from pyspark.ml.feature import CountVectorizerModel, IDF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from moodmill.functions import text as X
from moodmill.operators import evaluation, features, naive_bayes
from moodmill.operators.stages import RankedVocabulary, Stemmer, ThresholdLabeler, TweetTokenizer


@pytest.fixture(scope="module")
def tiny_docs(spark):
    return spark.createDataFrame([(1, "a a b"), (2, "a c"), (3, ""), (4, "a b z")], "id long, text string") \
        .withColumn("words", X.words("text"))


def test_vocabulary_idf_and_weights(spark, tiny_docs):
    vocab = features.fit_vocabulary(tiny_docs, "words", 20, 2)
    assert [(r.term, r.rank) for r in vocab.orderBy("rank").collect()] == [("a", 1), ("b", 2)]
    idf = {r.term: round(r.idf, 6) for r in features.idf_table(vocab, 4).collect()}
    assert idf == {"a": 0.223144, "b": 0.510826}
    counts = features.term_counts(tiny_docs, "words", vocab, ["id", "text"])
    w = features.tfidf_weights(tiny_docs, "words", vocab, 4, ["id", "text"])
    first = {r.term: round(r.weight, 6) for r in w.where("id = 1").collect()}
    assert first == {"a": 0.148762, "b": 0.170275}
    assert w.where("id = 3").count() == 0


def test_long_form_equals_ml_stages(spark, tiny_docs):
    vocab = features.fit_vocabulary(tiny_docs, "words", 20, 2)
    model = RankedVocabulary(inputCol="words", outputCol="c", vocabSize=20, minDF=2).fit(tiny_docs)
    assert isinstance(model, CountVectorizerModel) and model.vocabulary == ["a", "b"]
    v = Normalizer(p=1.0, inputCol="c", outputCol="n").transform(model.transform(tiny_docs))
    v = IDF(inputCol="n", outputCol="f").fit(v).transform(v)
    dense = {r.id: [round(x, 6) for x in r.f] for r in v.select("id", vector_to_array("f").alias("f")).collect()}
    counts = features.term_counts(tiny_docs, "words", vocab, ["id", "text"])
    long = features.tfidf_weights(tiny_docs, "words", vocab, 4, ["id", "text"])
    for r in long.collect():
        assert dense[r["id"]][r["index"]] == round(r["weight"], 6)
    assert dense[3] == [0.0, 0.0]


def test_naive_bayes_closed_form(spark):
    docs = spark.createDataFrame([("a a b", 1), ("b", 1), ("a c", 0)], "text string, target int") \
        .withColumn("words", X.words("text"))
    vocab = features.fit_vocabulary(docs, "words", 10, 1)
    table = {(r["class"], r.term): r.probability
             for r in naive_bayes.probability_table(docs, "words", "target", vocab, 1.0).collect()}
    assert table[(0, None)] == pytest.approx(0.4) and table[(1, None)] == pytest.approx(0.6)
    assert [table[(0, t)] for t in "abc"] == pytest.approx([2 / 5, 1 / 5, 2 / 5])
    assert [table[(1, t)] for t in "abc"] == pytest.approx([3 / 7, 3 / 7, 1 / 7])
    model = naive_bayes.fit_scorer(docs, "text", "target", vocab, 1.0)
    probe = spark.createDataFrame([("a b b d",), (None,)], "text string")
    got = [r.p_positive for r in naive_bayes.score(model, probe).collect()]
    l1 = math.log(0.6) + math.log(3 / 7) + 2 * math.log(3 / 7)
    l0 = math.log(0.4) + math.log(2 / 5) + 2 * math.log(1 / 5)
    assert got[0] == pytest.approx(1 / (1 + math.exp(l0 - l1)))
    assert got[1] == pytest.approx(0.6)


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_example_and_brute_force(spark):
    df = spark.createDataFrame([(0.8, True), (0.5, True), (0.5, False), (0.2, False)], "s double, y boolean")
    assert evaluation.auc_value(df, "s", "y") == pytest.approx(0.875)
    rnd = random.Random(5)
    pairs = [(round(rnd.random(), 2), rnd.random() < 0.4) for _ in range(3000)]
    big = spark.createDataFrame(pairs, "s double, y boolean")
    assert evaluation.auc_value(big, "s", "y") == pytest.approx(_brute_auc(pairs))
    one_sided = spark.createDataFrame([(0.1, True)], "s double, y boolean")
    assert evaluation.auc(one_sided, "s", "y").first().auc is None


def test_roc_curve_keeps_every_threshold(spark):
    rnd = random.Random(9)
    pairs = [(round(rnd.random(), 3), rnd.random() < 0.3) for _ in range(2000)]
    curve = evaluation.roc_curve(spark.createDataFrame(pairs, "s double, y boolean"), "s", "y") \
        .orderBy("point").collect()
    distinct = sorted({s for s, _ in pairs}, reverse=True)
    assert [r.threshold for r in curve[1:]] == distinct
    assert (curve[0].fpr, curve[0].tpr) == (0.0, 0.0) and (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)
    P = sum(1 for _, y in pairs if y)
    for r in curve[1:50]:
        assert r.tpr == pytest.approx(sum(1 for s, y in pairs if y and s >= r.threshold) / P)


def test_class_metrics_never_predicted_class(spark):
    rows = [(0, 0)] * 3 + [(1, 0)] * 2 + [(2, 2)] * 4
    m = evaluation.confusion_matrix(spark.createDataFrame(rows, "t int, p int"), "t", "p") \
        .withColumnRenamed("t", "true_class").withColumnRenamed("p", "predicted_class")
    assert m.count() == 9
    metrics = {r["class"]: r for r in evaluation.class_metrics(m).collect()}
    assert metrics[1].precision is None and metrics[1].recall == 0.0 and metrics[1].f1 is None
    assert metrics[0].precision == pytest.approx(0.6) and metrics[2].f1 == pytest.approx(1.0)
    shares = evaluation.normalize_confusion(m).agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(1.0)


def test_stages_save_and_load(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel
    df = spark.createDataFrame([("Running happily :) ponies",), (None,)], "text string") \
        .withColumn("p", F.lit(0.7))
    pipe = Pipeline(stages=[TweetTokenizer(inputCol="text", outputCol="tok"), Stemmer(inputCol="tok", outputCol="st"),
                            ThresholdLabeler(inputCol="p", outputCol="label")]).fit(df)
    path = str(tmp_path / "stages")
    pipe.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(df).collect()
    assert again[0].st == ["run", "happili", ":)", "poni"] and again[0].label == 2
    assert again[1].st == []


def test_naive_bayes_without_smoothing_has_no_error(spark):
    docs = spark.createDataFrame([("a b", 1), ("a", 1)], "text string, target int").withColumn("words", X.words("text"))
    vocab = features.fit_vocabulary(docs, "words", 10, 1)
    table = {(r["class"], r.term): r.probability
             for r in naive_bayes.probability_table(docs, "words", "target", vocab, 0.0).collect()}
    assert table[(0, None)] == 0.0 and table[(1, None)] == 1.0
    assert table[(0, "a")] is None and table[(1, "a")] == pytest.approx(2 / 3)
