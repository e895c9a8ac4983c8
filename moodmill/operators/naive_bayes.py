"""Multinomial naive Bayes on raw term counts, in closed form.

The probability table is a distributed aggregate: per class and vocabulary
term, ``(count + s) / (class total + V s)``, and per class the prior
``(rows + s) / (all rows + 2 s)``.  Scoring uses Spark ML's ``NaiveBayes``
fitted on the same counts, which computes exactly these quantities and scores
each row in the JVM without a shuffle:

    L_c = ln prior_c + sum_t count_t ln theta_{c,t}
    p_positive = 1 / (1 + exp(L_0 - L_1))
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.operators import features
from moodmill.operators.stages import EMPTY_VOCABULARY_TERM, WordTokenizer, positive_probability

CLASSES = (0, 1)


def probability_table(docs: DataFrame, terms_col: str, class_col: str, vocab: DataFrame,
                      smoothing: float = 1.0) -> DataFrame:
    """``class, term, probability``: one prior row per class (term NULL) and one
    row per class and vocabulary term."""
    s = float(smoothing)
    counts = (features.term_counts(docs, terms_col, vocab, [class_col])
              .groupBy(class_col, "term").agg(F.sum("count").alias("n")))
    n_terms = vocab.agg(F.count("*")).scalar()
    grid = vocab.select("term", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("class"))
    cells = grid.join(counts.withColumnRenamed(class_col, "class"), ["class", "term"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)))
    class_total = F.sum("n").over(Window.partitionBy("class"))
    # try_divide: with no smoothing, a class without vocabulary words has no
    # defined probabilities (NULL rather than an error).
    terms = cells.select(F.col("class").cast("int"), "term",
                         F.try_divide(F.col("n") + F.lit(s), class_total + n_terms * F.lit(s)).alias("probability"))
    rows = docs.groupBy(F.col(class_col).alias("class")).agg(F.count("*").alias("rows"))
    all_rows = docs.agg(F.count("*")).scalar()
    priors = (docs.sparkSession.range(len(CLASSES))
              .select(F.col("id").cast("int").alias("class"))
              .join(rows, "class", "left")
              .select("class", F.lit(None).cast("string").alias("term"),
                      F.try_divide(F.coalesce("rows", F.lit(0)) + F.lit(s), all_rows + F.lit(2 * s))
                      .alias("probability")))
    return priors.unionByName(terms)


def fit_scorer(docs: DataFrame, text_col: str, label_col: str, vocab: DataFrame,
               smoothing: float = 1.0) -> PipelineModel:
    """A saveable pipeline: words, counts over ``vocab``, naive Bayes."""
    terms = features.vocabulary_terms(vocab) or [EMPTY_VOCABULARY_TERM]
    stages = [WordTokenizer(inputCol=text_col, outputCol="_nb_words"),
              CountVectorizerModel.from_vocabulary(terms, inputCol="_nb_words", outputCol="_nb_counts"),
              NaiveBayes(featuresCol="_nb_counts", labelCol=label_col, smoothing=float(smoothing),
                         modelType="multinomial", predictionCol="_nb_prediction",
                         probabilityCol="_nb_probability", rawPredictionCol="_nb_raw")]
    return Pipeline(stages=stages).fit(docs.withColumn(label_col, F.col(label_col).cast("double")))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``p_positive`` and ``prediction`` (``p_positive > 0.5``)."""
    scored = model.transform(df)
    p = positive_probability("_nb_probability")
    return (scored.withColumn("p_positive", p)
            .withColumn("prediction", (F.col("p_positive") > F.lit(0.5)).cast("int"))
            .drop("_nb_words", "_nb_counts", "_nb_prediction", "_nb_probability", "_nb_raw"))


def log_odds(table: DataFrame) -> DataFrame:
    """``term, log_odds`` = ln theta_1 - ln theta_0 for each vocabulary term."""
    t = table.where(F.col("term").isNotNull())
    return (t.groupBy("term")
            .agg(F.max(F.when(F.col("class") == 1, F.log("probability"))).alias("l1"),
                 F.max(F.when(F.col("class") == 0, F.log("probability"))).alias("l0"))
            .select("term", (F.col("l1") - F.col("l0")).alias("log_odds")))


def top_terms(odds: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms with the highest and the lowest log odds (ties by term)."""
    pos = odds.orderBy(F.desc("log_odds"), F.asc("term")).limit(k).withColumn("side", F.lit("positive"))
    neg = odds.orderBy(F.asc("log_odds"), F.asc("term")).limit(k).withColumn("side", F.lit("negative"))
    both = pos.unionByName(neg)
    order = F.when(F.col("side") == "positive", -F.col("log_odds")).otherwise(F.col("log_odds"))
    rank = F.row_number().over(Window.partitionBy("side").orderBy(order, F.asc("term"))).cast("int")
    return both.select("side", rank.alias("rank"), "term", "log_odds")
