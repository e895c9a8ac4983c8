from pyspark.sql import functions as F

from moodmill.functions import labels as L
from moodmill.functions import text as X
from moodmill.functions.hashing import hash_bucket
from moodmill.functions.porter import stem
from moodmill.functions.stopwords import stopword_list
from moodmill.functions.time import created_at_unix, format_unix


def test_created_at_parsing(spark):
    df = spark.createDataFrame([("Mon May 06 20:01:29 +0000 2019",), ("Mon May 06 20:01:29 -0700 2019",),
                                ("junk",), (None,), ("2026-03-05T10:00:00Z",)], "c string")
    got = [r[0] for r in df.select(created_at_unix("c")).collect()]
    assert got == [1557172889, 1557198089, None, None, None]
    text = df.select(format_unix(created_at_unix("c"))).first()[0]
    assert text == "2019-05-06 20:01:29"


def test_label_encodings(spark):
    df = spark.createDataFrame([(0,), (2,), (4,), (None,)], "label int")
    rows = df.select(L.label_not_negative("label"), L.label_positive("label"), L.label_three_class("label"),
                     L.label_inverted("label")).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, 1), (1, 0, 1, 0), (1, 1, 2, 0), (None, None, None, None)]


def test_threshold_rules(spark):
    df = spark.createDataFrame([(0.33,), (0.5,), (0.66,), (0.67,), (None,)], "p double")
    rows = df.select(L.sentiment_label("p"), L.sentiment_label_inclusive("p"), L.glyph(L.sentiment_label("p"))).collect()
    assert [r[0] for r in rows] == [0, 1, 1, 2, None]
    assert [r[1] for r in rows] == [0, 1, 2, 2, None]
    assert [r[2] for r in rows] == ["-", "0", "0", "+", None]


def test_tweet_tokens_example(spark):
    df = spark.createDataFrame([("@Sam LOVED it ... #Win :D !",), (None,), ("",)], "t string")
    rows = df.select(X.drop_punctuation(X.tweet_tokens("t"))).collect()
    assert rows[0][0] == ["@sam", "loved", "it", "...", "#win", ":D"]
    assert rows[1][0] == [] and rows[2][0] == []


def test_tokens_decode_entities_and_hold_no_space(spark):
    # made-up text with entities, a no-break space and a URL
    df = spark.createDataFrame([("fish &amp; chips now :-( https://t.example.net/Ab don't",)], "t string")
    toks = df.select(X.drop_punctuation(X.tweet_tokens("t"))).first()[0]
    assert toks == ["fish", "chips", "now", ":-(", "https://t.example.net/ab", "don't"]
    assert not any(any(ch.isspace() for ch in t) for t in toks)


def test_stop_words_are_removed_ignoring_case(spark):
    stops = stopword_list()
    assert len(stops) == 211 and "not" in stops and "that'll" in stops
    df = spark.createDataFrame([(["The", "cat", "NOT", "sat", "the"],)], "t array<string>")
    assert df.select(X.remove_words("t", stops)).first()[0] == ["cat", "sat"]


def test_ngrams(spark):
    df = spark.createDataFrame([(["a", "c"],), (["a", "b", "c", "d"],)], "t array<string>")
    rows = df.select(X.ngrams("t", 3)).collect()
    assert rows[0][0] == [] and rows[1][0] == ["a b c", "b c d"]


def test_words_are_unicode_runs(spark):
    df = spark.createDataFrame([("Café-au-lait, 42 NAÏVE!",), (None,)], "t string")
    rows = df.select(X.words("t")).collect()
    assert rows[0][0] == ["café", "au", "lait", "42", "naïve"] and rows[1][0] == []


def test_term_frequencies(spark):
    df = spark.createDataFrame([(["a", "b", "a"],)], "t array<string>")
    got = sorted((r["term"], r["count"]) for r in df.select(F.explode(X.term_frequencies("t")).alias("x")).select("x.*").collect())
    assert got == [("a", 2), ("b", 1)]


def test_porter_paper_examples():
    cases = {"caresses": "caress", "ponies": "poni", "hopping": "hop", "relational": "relat",
             "agreed": "agre", "motoring": "motor", "sized": "size", "happy": "happi",
             "conditional": "condit", "generalizations": "gener", "oscillators": "oscil",
             "adoption": "adopt", "controll": "control", "probate": "probat", "rate": "rate"}
    assert {w: stem(w) for w in cases} == cases
    assert [stem(w) for w in ("as", "us", "by", "a", "")] == ["a", "u", "by", "a", ""]


def test_hash_bucket_is_repeatable_across_partitionings(spark):
    a = spark.range(1000).repartition(7).select("id", hash_bucket("id", "s").alias("b"))
    b = spark.range(1000).coalesce(1).select("id", hash_bucket("id", "s").alias("b"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
