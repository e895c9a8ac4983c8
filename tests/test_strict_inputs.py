"""Token boundaries, JSON lines and evaluation tables at their edges; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from moodmill.functions.text import tweet_tokens
from moodmill.operators.evaluation import auc, class_pair_auc
from moodmill.operators.normalize import line_kind


@pytest.mark.parametrize("text, tokens", [
    ("8pm", ["8pm"]),
    ("@8ball", ["@8ball"]),
    ("note:Please", ["note", ":", "please"]),
    ("see HTTPS://T.co/Ab-c", ["see", "https://t.co/ab-c"]),
    ("it&#8217;s caf&eacute; &amp;lt;", ["it’s", "café", "&", "lt", ";"]),
    ("@Sam LOVED it ... #Win :D ! <3", ["@sam", "loved", "it", "...", "#win", ":D", "!", "<3"]),
])
def test_tokens_stay_whole(spark, text, tokens):
    assert spark.createDataFrame([(text,)], "t string").select(tweet_tokens("t")).first()[0] == tokens


def test_only_complete_objects_are_posts(spark):
    post = '{"created_at": "x"}'
    lines = [post, post + " junk", post + post, post + ", " + post, "{'created_at': 'x'}", '{"created_at": "x"', "  ", "[]"]
    got = spark.createDataFrame([(x,) for x in lines], "v string").select(line_kind(F.col("v"))).collect()
    assert [r[0] for r in got] == ["post"] + ["malformed"] * 5 + ["blank", "malformed"]


def test_auc_tables_without_a_class(spark):
    rows = spark.createDataFrame([(0.9, 4), (0.4, 4)], "score double, label int")
    got = {(r["comparison"], r["mode"]): tuple(r)[2:] for r in class_pair_auc(rows, "score", "label").collect()}
    assert got == {("negative", "pair"): (0, 0, None), ("negative", "rest"): (0, 2, None),
                   ("positive", "pair"): (2, 0, None), ("positive", "rest"): (2, 0, None)}
    empty = rows.where("false").withColumn("p", F.col("label") == 4)
    assert tuple(auc(empty, "score", "p").first()) == (0, 0, None)
