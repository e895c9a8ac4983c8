"""Jobs over the labelled corpora: encodings, splits, tokens, features, the
naive Bayes reference model and its evaluation."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, NGram, Normalizer, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions import labels as L
from moodmill.functions import text as X
from moodmill.functions.stopwords import stopword_list
from moodmill.operators import evaluation, features, naive_bayes, reduction, sampling
from moodmill.operators.stages import stem_tokens
from moodmill.session import work_dir
from moodmill.sources.corpus import CORPUS_SCHEMA
from moodmill.sources.tables import read_table, spread, table_version

VOCAB_SIZE = 20_000
MIN_DF = 3


def corpus(spark: SparkSession, data_dir: str, name: str = "train_corpus") -> DataFrame:
    """A labelled corpus table in its declared six-column schema."""
    df = spread(read_table(spark, data_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CORPUS_SCHEMA.fields])


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with polarity 0 or 4 and their 0/1 target; repeats kept."""
    df = corpus(spark, data_dir)
    return df.where(F.col("label").isin(0, 4)).withColumn("target", L.binary_target("label"))


def binary_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir).select("id", "text", "target")


def corpus_label_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus row with every label encoding the project uses."""
    def encoded(name: str, source: str) -> DataFrame:
        c = corpus(spark, data_dir, name)
        return c.select(F.lit(source).alias("source"), "id", "label",
                        L.label_not_negative("label").alias("not_negative"),
                        L.label_positive("label").alias("positive"),
                        L.label_inverted("label").alias("inverted"),
                        L.label_three_class("label").alias("three_class"))
    return encoded("train_corpus", "train").unionByName(encoded("test_corpus", "test"))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class values present in the evaluation corpus, with row counts."""
    c = corpus(spark, data_dir, "test_corpus")
    return c.groupBy(L.label_three_class("label").alias("three_class")).agg(F.count("*").alias("rows"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable train/test side of each corpus row, about 95/5 by id."""
    return sampling.split_side(corpus(spark, data_dir), "id").select("id", "label", "side")


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet tokens without punctuation tokens and stop words."""
    c = corpus(spark, data_dir).select(
        "id", X.drop_punctuation(X.tweet_tokens("text")).alias("_tokens"))
    remover = StopWordsRemover(inputCol="_tokens", outputCol="tokens", stopWords=stopword_list(),
                               caseSensitive=False)
    return remover.transform(c).select("id", "tokens")


def stem_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter stem of every distinct ASCII word of the training corpus."""
    distinct = (corpus(spark, data_dir).select(F.explode(X.ascii_words("text")).alias("word"))
                .distinct())
    return distinct.select("word", F.get(stem_tokens(F.array("word")), 0).alias("stem"))


def post_ngrams(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Word n-grams of each corpus text."""
    words = corpus(spark, data_dir).select("id", X.words("text").alias("_words"))
    return NGram(n=n, inputCol="_words", outputCol="ngrams").transform(words).select("id", "ngrams")


def _word_docs(spark, data_dir) -> DataFrame:
    return training_rows(spark, data_dir).withColumn("words", X.words("text"))


def fit_vocabulary(spark: SparkSession, data_dir: str, vocab_size: int = VOCAB_SIZE,
                   min_df: int = MIN_DF) -> DataFrame:
    return features.fit_vocabulary(_word_docs(spark, data_dir), "words", vocab_size, min_df)


def _distinct_docs(spark, data_dir) -> DataFrame:
    return _word_docs(spark, data_dir).select("id", "text").distinct().withColumn("words", X.words("text"))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = fit_vocabulary(spark, data_dir)
    return features.term_counts(_distinct_docs(spark, data_dir), "words", vocab, ["id", "text"])


def idf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = fit_vocabulary(spark, data_dir)
    n_docs = training_rows(spark, data_dir).agg(F.count("*")).scalar()
    return features.idf_table(vocab, n_docs)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = fit_vocabulary(spark, data_dir)
    n_docs = training_rows(spark, data_dir).agg(F.count("*")).scalar()
    weights = features.tfidf_weights(_distinct_docs(spark, data_dir), "words", vocab, n_docs, ["id", "text"])
    return weights.select("id", "text", "term", "tf", "weight")


def reduce_dimensions(spark: SparkSession, data_dir: str, k: int = 250) -> DataFrame:
    """How much of the variance of the training posts' TF-IDF weights each principal component explains.

    Every post's coordinates and the projection (a row of weights per term) are
    written next to the result.  Components below a millionth are left out."""
    out = work_dir(spark, "reduced_dimensions")
    n_docs = training_rows(spark, data_dir).count()
    vocab = fit_vocabulary(spark, data_dir).withColumn("idf", features.idf_column(n_docs)).orderBy("rank").collect()
    # At most VOCAB_SIZE terms.
    if not vocab:
        return spark.createDataFrame([], "component int, explained double")
    counts = CountVectorizerModel.from_vocabulary([r["term"] for r in vocab], inputCol="words", outputCol="counts")
    weigh = ElementwiseProduct(scalingVec=Vectors.dense([r["idf"] for r in vocab]), inputCol="shares", outputCol="weights")
    docs = _distinct_docs(spark, data_dir).withColumn("words", F.coalesce("words", F.array().cast("array<string>")))
    weighed = weigh.transform(Normalizer(p=1.0, inputCol="counts", outputCol="shares").transform(counts.transform(docs)))
    weighed.select("id", "text", reduction.sparse_struct("weights").alias("weights")).write.parquet(f"{out}/weights")
    stored = spark.read.parquet(f"{out}/weights")
    found = reduction.fit_components(stored, "weights", len(vocab), k)
    reduction.project(stored, "weights", found, "reduced", ["id", "text"]).write.parquet(f"{out}/posts")
    projection = [(r["term"], float(m), a.tolist()) for r, m, a in zip(vocab, found.mean, found.axes)]
    spark.createDataFrame(projection, "term string, mean double, axes array<double>").write.parquet(f"{out}/projection")
    return spark.createDataFrame([(i + 1, float(e)) for i, e in enumerate(found.explained) if e >= 1e-6],
                                 "component int, explained double")


def combined_features(spark: SparkSession, data_dir: str, n: int = 3, unigram_vocab: int = 15_000,
                      ngram_vocab: int = 5_000, min_df: int = MIN_DF) -> DataFrame:
    """Unigram TF-IDF without stop words, then word n-gram TF-IDF with them,
    as one sparse feature space in long form."""
    stops = stopword_list()
    rows = training_rows(spark, data_dir).withColumn("words", X.words("text"))
    rows = (rows.withColumn("unigrams", X.remove_words("words", stops))
            .withColumn("grams", X.ngrams("words", n)))
    docs = rows.select("id", "text", "unigrams", "grams").dropDuplicates(["id", "text"])
    n_docs = rows.agg(F.count("*")).scalar()
    blocks = []
    offset = F.lit(0)
    for col, size in (("unigrams", unigram_vocab), ("grams", ngram_vocab)):
        vocab = features.fit_vocabulary(rows, col, size, min_df)
        weights = features.tfidf_weights(docs, col, vocab, n_docs, ["id", "text"])
        blocks.append(weights.select("id", "text", (offset + F.col("index")).cast("int").alias("index"),
                                     F.col("weight").alias("value")))
        offset = vocab.agg(F.count("*")).scalar()
    return blocks[0].unionByName(blocks[1])


# --- naive Bayes reference model -------------------------------------------

def naive_bayes_model(spark: SparkSession, data_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Priors and term probabilities of the multinomial naive Bayes model."""
    vocab = fit_vocabulary(spark, data_dir)
    return naive_bayes.probability_table(_word_docs(spark, data_dir), "words", "target", vocab, smoothing)


_NB_MODELS: dict = {}


def naive_bayes_scorer(spark: SparkSession, data_dir: str, smoothing: float = 1.0):
    """The fitted naive Bayes pipeline for a data folder (fitted once per session and state of the corpus)."""
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir, "train_corpus"), float(smoothing))
    if key not in _NB_MODELS:
        vocab = fit_vocabulary(spark, data_dir)
        _NB_MODELS[key] = naive_bayes.fit_scorer(training_rows(spark, data_dir), "text", "target",
                                                 vocab, smoothing)
    return _NB_MODELS[key]


def score_with_naive_bayes(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    return naive_bayes.score(naive_bayes_scorer(spark, data_dir), df)


def score_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    test = corpus(spark, data_dir, "test_corpus").select("id", "label", "text")
    return score_with_naive_bayes(spark, data_dir, test).select("id", "label", "text", "p_positive", "prediction")


def top_sentiment_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return naive_bayes.top_terms(naive_bayes.log_odds(naive_bayes_model(spark, data_dir)), k)


def threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary and three-class labels of each scored test row under both rules,
    applied by the saveable threshold stage."""
    from moodmill.operators.stages import ThresholdLabeler
    scored = score_naive_bayes(spark, data_dir).withColumnRenamed("p_positive", "p")
    stream_rule = ThresholdLabeler(inputCol="p", outputCol="stream_label", rule="stream")
    inclusive_rule = ThresholdLabeler(inputCol="p", outputCol="inclusive_label", rule="inclusive")
    labelled = inclusive_rule.transform(stream_rule.transform(scored))
    return labelled.select("id", "label", "p", L.predict_at_threshold("p", 0.5).alias("binary"),
                           "stream_label", "inclusive_label", L.glyph("stream_label").alias("glyph"))


def _scored_test(spark, data_dir) -> DataFrame:
    return score_naive_bayes(spark, data_dir).where(F.col("label").isin(0, 2, 4))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_test(spark, data_dir).withColumn("_pos", F.col("label") == 4)
    return evaluation.roc_curve(scored, "p_positive", "_pos")


def auc_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_naive_bayes(spark, data_dir).where(F.col("label").isin(0, 4))
    return evaluation.auc(scored.withColumn("_pos", F.col("label") == 4), "p_positive", "_pos")


def class_pair_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.class_pair_auc(_scored_test(spark, data_dir), "p_positive", "label")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_test(spark, data_dir).select(
        L.label_three_class("label").alias("true_class"),
        L.sentiment_label_inclusive("p_positive").alias("predicted_class"))
    return evaluation.confusion_matrix(scored, "true_class", "predicted_class")


def confusion_matrix_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.normalize_confusion(confusion_matrix(spark, data_dir)).select(
        "true_class", "predicted_class", "share")


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.class_metrics(confusion_matrix(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what the corpus jobs return.

BINARY_TRAINING_SET_SQL = r"""
SELECT id, text, CASE WHEN label = 0 THEN 0 ELSE 1 END AS target FROM train_corpus WHERE label IN (0, 4)
"""

CORPUS_LABEL_ENCODINGS_SQL = r"""
SELECT source, id, label,
       CASE WHEN label IS NULL THEN NULL WHEN label = 0 THEN 0 ELSE 1 END AS not_negative,
       CASE WHEN label IS NULL THEN NULL WHEN label = 4 THEN 1 ELSE 0 END AS positive,
       CASE WHEN label IS NULL THEN NULL WHEN label = 0 THEN 1 ELSE 0 END AS inverted,
       CAST(floor(label / 2) AS INTEGER) AS three_class
FROM (SELECT 'train' AS source, * FROM train_corpus UNION ALL SELECT 'test', * FROM test_corpus)
"""

DISTINCT_LABELS_SQL = r"""
SELECT CAST(floor(label / 2) AS INTEGER) AS three_class, count(*) AS rows FROM test_corpus GROUP BY 1
"""

SPLIT_TRAIN_TEST_SQL = r"""
SELECT id, label,
       CASE WHEN ('0x' || substr(md5('train-test:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 100 < 5
            THEN 'test' ELSE 'train' END AS side
FROM train_corpus WHERE id IS NOT NULL
"""

_WORDS = r"list_transform(regexp_extract_all(text, '[\p{L}\p{N}]+'), lambda w: lower(w))"

POST_NGRAMS_SQL = r"""
WITH d AS (SELECT id, coalesce(""" + _WORDS + r""", []) AS ws FROM train_corpus)
SELECT id, list_transform(range(1, len(ws) - 1), lambda i: array_to_string(list_slice(ws, i, i + 2), ' ')) AS ngrams
FROM d
"""

TRAINING_WORDS_SQL = r"""
SELECT row_number() OVER () AS rid, id, text, CASE WHEN label = 0 THEN 0 ELSE 1 END AS target,
       coalesce(""" + _WORDS + r""", []) AS ws
FROM train_corpus WHERE label IN (0, 4)
"""

FIT_VOCABULARY_SQL = r"""
WITH d AS (""" + TRAINING_WORDS_SQL + r"""),
t AS (SELECT rid, unnest(ws) AS term FROM d),
s AS (SELECT term, count(*) AS total_count, count(DISTINCT rid) AS doc_count FROM t GROUP BY 1)
SELECT term, CAST(row_number() OVER (ORDER BY total_count DESC, term) AS INTEGER) AS rank,
       total_count, doc_count
FROM s WHERE doc_count >= 3 ORDER BY total_count DESC, term LIMIT 20000
"""

IDF_TABLE_SQL = r"""
SELECT term, doc_count AS doc_freq,
       ln(((SELECT count(*) FROM train_corpus WHERE label IN (0, 4)) + 1) / (doc_count + 1)) AS idf
FROM (""" + FIT_VOCABULARY_SQL + r""")
"""

TERM_COUNTS_SQL = r"""
WITH v AS (""" + FIT_VOCABULARY_SQL + r"""),
d AS (SELECT DISTINCT id, text FROM train_corpus WHERE label IN (0, 4)),
t AS (SELECT id, text, unnest(coalesce(""" + _WORDS + r""", [])) AS term FROM d)
SELECT id, text, term, CAST(rank - 1 AS INTEGER) AS index, count(*) AS count
FROM t JOIN v USING (term) GROUP BY id, text, term, rank
"""

TFIDF_WEIGHTS_SQL = r"""
WITH c AS (""" + TERM_COUNTS_SQL + r"""),
i AS (""" + IDF_TABLE_SQL + r""")
SELECT id, text, term, count / sum(count) OVER (PARTITION BY id, text) AS tf,
       count / sum(count) OVER (PARTITION BY id, text) * idf AS weight
FROM c JOIN i USING (term)
"""

NAIVE_BAYES_MODEL_SQL = r"""
WITH v AS (""" + FIT_VOCABULARY_SQL + r"""),
d AS (""" + TRAINING_WORDS_SQL + r"""),
t AS (SELECT target, unnest(ws) AS term FROM d),
c AS (SELECT target AS class, term, count(*) AS n FROM t JOIN v USING (term) GROUP BY 1, 2),
g AS (SELECT class, term, coalesce(n, 0) AS n
      FROM (SELECT term, unnest([0, 1]) AS class FROM v) LEFT JOIN c USING (class, term))
SELECT CAST(class AS INTEGER) AS class, term,
       (n + 1.0) / (sum(n) OVER (PARTITION BY class) + (SELECT count(*) FROM v)) AS probability FROM g
UNION ALL
SELECT k.class, NULL, (count(d.rid) + 1.0) / ((SELECT count(*) FROM d) + 2.0)
FROM (VALUES (0), (1)) k(class) LEFT JOIN d ON d.target = k.class GROUP BY k.class
"""

SCORE_NAIVE_BAYES_SQL = r"""
WITH m AS (""" + NAIVE_BAYES_MODEL_SQL + r"""),
x AS (SELECT row_number() OVER () AS rid, id, label, text FROM test_corpus),
w AS (SELECT rid, unnest(coalesce(""" + _WORDS + r""", [])) AS term FROM x),
l AS (SELECT rid, sum(CASE WHEN m.class = 0 THEN ln(probability) END) AS l0,
             sum(CASE WHEN m.class = 1 THEN ln(probability) END) AS l1
      FROM w JOIN m ON m.term = w.term GROUP BY rid),
p AS (SELECT x.id, x.label, x.text,
             1.0 / (1.0 + exp(coalesce(l.l0, 0) + (SELECT ln(probability) FROM m WHERE term IS NULL AND class = 0)
                              - coalesce(l.l1, 0) - (SELECT ln(probability) FROM m WHERE term IS NULL AND class = 1)))
               AS p_positive
      FROM x LEFT JOIN l USING (rid))
SELECT *, CASE WHEN p_positive > 0.5 THEN 1 ELSE 0 END AS prediction FROM p
"""

THRESHOLD_LABELS_SQL = r"""
SELECT id, label, p_positive AS p, CASE WHEN p_positive > 0.5 THEN 1 ELSE 0 END AS binary,
       (p_positive > 0.33)::INTEGER + (p_positive > 0.66)::INTEGER AS stream_label,
       CASE WHEN p_positive <= 0.33 THEN 0 WHEN p_positive >= 0.66 THEN 2 ELSE 1 END AS inclusive_label,
       CASE (p_positive > 0.33)::INTEGER + (p_positive > 0.66)::INTEGER WHEN 0 THEN '-' WHEN 1 THEN '0' ELSE '+' END AS glyph
FROM (""" + SCORE_NAIVE_BAYES_SQL + r""")
"""

AUC_NAIVE_BAYES_SQL = r"""
WITH s AS (SELECT p_positive AS p, label = 4 AS pos FROM (""" + SCORE_NAIVE_BAYES_SQL + r""") WHERE label IN (0, 4)),
pairs AS (SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins
          FROM s a JOIN s b ON a.pos AND NOT b.pos)
SELECT (SELECT count(*) FROM s WHERE pos) AS positives, (SELECT count(*) FROM s WHERE NOT pos) AS negatives,
       CASE WHEN (SELECT count(*) FROM s WHERE pos) > 0 AND (SELECT count(*) FROM s WHERE NOT pos) > 0
            THEN wins / ((SELECT count(*) FROM s WHERE pos) * (SELECT count(*) FROM s WHERE NOT pos)) END AS auc
FROM pairs
"""

ROC_CURVE_SQL = r"""
WITH s AS (SELECT p_positive AS p, label = 4 AS pos FROM (""" + SCORE_NAIVE_BAYES_SQL + r""")
           WHERE label IN (0, 2, 4)),
c AS (SELECT p, count(*) FILTER (WHERE pos) AS np, count(*) FILTER (WHERE NOT pos) AS nn FROM s GROUP BY p)
SELECT 0 AS point, 1.0 AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY p DESC) AS INTEGER), p,
       sum(nn) OVER (ORDER BY p DESC) / (SELECT count(*) FROM s WHERE NOT pos),
       sum(np) OVER (ORDER BY p DESC) / (SELECT count(*) FROM s WHERE pos)
FROM c
"""

CONFUSION_MATRIX_SQL = r"""
WITH s AS (SELECT CAST(floor(label / 2) AS INTEGER) AS true_class,
                  CASE WHEN p_positive <= 0.33 THEN 0 WHEN p_positive >= 0.66 THEN 2 ELSE 1 END AS predicted_class
           FROM (""" + SCORE_NAIVE_BAYES_SQL + r""") WHERE label IN (0, 2, 4))
SELECT g.tc AS true_class, g.pc AS predicted_class, count(s.true_class) AS count
FROM (SELECT t, unnest([0, 1, 2]) AS p FROM (SELECT unnest([0, 1, 2]) AS t)) g(tc, pc)
LEFT JOIN s ON s.true_class = g.tc AND s.predicted_class = g.pc GROUP BY 1, 2
"""

CONFUSION_MATRIX_NORMALIZED_SQL = r"""
SELECT true_class, predicted_class,
       CASE WHEN sum(count) OVER () > 0 THEN count / sum(count) OVER () END AS share
FROM (""" + CONFUSION_MATRIX_SQL + r""")
"""

CLASS_METRICS_SQL = r"""
WITH m AS (""" + CONFUSION_MATRIX_SQL + r"""),
k AS (SELECT c AS class,
             (SELECT sum(count) FROM m WHERE true_class = c) AS support,
             (SELECT sum(count) FROM m WHERE predicted_class = c) AS predicted,
             (SELECT sum(count) FROM m WHERE true_class = c AND predicted_class = c) AS tp
      FROM (VALUES (0), (1), (2)) t(c)),
r AS (SELECT class, support, CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
             CASE WHEN support > 0 THEN tp / support END AS recall FROM k)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM r
"""

CLASS_PAIR_AUC_SQL = r"""
WITH s AS (SELECT p_positive AS p, label FROM (""" + SCORE_NAIVE_BAYES_SQL + r""") WHERE label IN (0, 2, 4)),
sides AS (
  SELECT 'negative' AS comparison, 'pair' AS mode, 1 - p AS score, label = 0 AS target FROM s WHERE label IN (0, 2)
  UNION ALL SELECT 'negative', 'rest', 1 - p, label = 0 FROM s
  UNION ALL SELECT 'positive', 'pair', p, label = 4 FROM s WHERE label IN (4, 2)
  UNION ALL SELECT 'positive', 'rest', p, label = 4 FROM s),
n AS (SELECT comparison, mode, count(*) FILTER (WHERE target) AS target_rows,
             count(*) FILTER (WHERE NOT target) AS other_rows FROM sides GROUP BY 1, 2),
w AS (SELECT a.comparison, a.mode,
             sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
      FROM sides a JOIN sides b ON a.comparison = b.comparison AND a.mode = b.mode AND a.target AND NOT b.target
      GROUP BY 1, 2)
SELECT n.comparison, n.mode, target_rows, other_rows,
       CASE WHEN target_rows > 0 AND other_rows > 0 THEN wins / (target_rows * other_rows) END AS auc
FROM n LEFT JOIN w USING (comparison, mode)
"""

TOP_SENTIMENT_TERMS_SQL = r"""
WITH m AS (""" + NAIVE_BAYES_MODEL_SQL + r"""),
o AS (SELECT term, max(CASE WHEN class = 1 THEN ln(probability) END)
                   - max(CASE WHEN class = 0 THEN ln(probability) END) AS log_odds
      FROM m WHERE term IS NOT NULL GROUP BY term)
SELECT 'positive' AS side, CAST(row_number() OVER (ORDER BY log_odds DESC, term) AS INTEGER) AS rank, term, log_odds
FROM o QUALIFY rank <= 20
UNION ALL
SELECT 'negative', CAST(row_number() OVER (ORDER BY log_odds, term) AS INTEGER) AS rank, term, log_odds
FROM o QUALIFY rank <= 20
"""
