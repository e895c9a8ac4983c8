"""Model recipes: Spark ML pipelines from text to a positive-class probability.

Every recipe is the same three parts:

* ``prep``     -- tokenising and stemming, fitted nothing; run once and cached,
  because every later fit (vocabulary, IDF, the classifier) passes over it.
* ``features`` -- vocabulary, L1 normalisation and IDF blocks, fitted on the
  training rows only.
* ``classifier`` -- logistic regression, naive Bayes, boosted trees or a
  perceptron.

``fit_recipe`` returns one ``PipelineModel`` holding all stages, so a saved
model reloads and scores a table or a stream in one ``transform``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IDF, NGram, Normalizer, StandardScaler, StopWordsRemover, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.stopwords import stopword_list
from moodmill.operators import evaluation
from moodmill.operators.perceptron import SparsePerceptron
from moodmill.operators.reduction import SparsePCA
from moodmill.operators.stages import RankedVocabulary, Stemmer, TweetTokenizer, WordTokenizer, positive_probability

LABEL = "target"
#: Rows that are dealt to partitions come in parts of about this size at most.
ROWS_PER_PARTITION = 50_000


def tfidf_block(prefix: str, input_col: str, vocab_size: int, min_df: int = 3,
                vocabulary: list[str] | None = None) -> list:
    """Counts over a fitted vocabulary, L1 normalisation, then IDF:
    outputs ``<prefix>_counts``, ``<prefix>_tf_normalized``, ``<prefix>_features``.

    ``vocabulary`` is used as it is instead of fitting one."""
    counts = (RankedVocabulary(inputCol=input_col, outputCol=f"{prefix}_counts", vocabSize=vocab_size, minDF=min_df)
              if vocabulary is None else
              CountVectorizerModel.from_vocabulary(vocabulary, inputCol=input_col, outputCol=f"{prefix}_counts"))
    return [counts,
            Normalizer(p=1.0, inputCol=f"{prefix}_counts", outputCol=f"{prefix}_tf_normalized"),
            IDF(inputCol=f"{prefix}_tf_normalized", outputCol=f"{prefix}_features")]


def _stopwords(input_col: str, output_col: str) -> StopWordsRemover:
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=stopword_list(),
                            caseSensitive=False)


@dataclass
class Recipe:
    """A named recipe: preparation stages, feature stages and a classifier factory.

    ``classifier`` receives the fitted feature width (the perceptron's input
    layer and the PCA size depend on it)."""
    name: str
    prep: list
    features: list
    classifier: Callable[[int], list]
    params: dict = field(default_factory=dict)
    # If set, training rows are dealt by their text to so many partitions, more for large tables, in
    # order, so that row sampling inside the fit does not depend on how the input was partitioned.
    partitions: int | None = None


def unigram_lr(reg: float = 0.01, elastic_net: float = 0.5, vocab_size: int = 20_000, min_df: int = 3,
               max_iter: int = 150) -> Recipe:
    """The production model: tokens, stop words, stems, unigram TF-IDF, LR."""
    prep = [TweetTokenizer(inputCol="text", outputCol="tokens"),
            _stopwords("tokens", "filtered"),
            Stemmer(inputCol="filtered", outputCol="stems")]
    feats = tfidf_block("unigram", "stems", vocab_size, min_df)
    clf = lambda width: [LogisticRegression(featuresCol="unigram_features", labelCol=LABEL, regParam=reg,
                                            elasticNetParam=elastic_net, maxIter=max_iter)]
    return Recipe("unigram_lr", prep, feats, clf, dict(reg=reg, elastic_net=elastic_net))


def ngram_lr(n: int = 3, reg: float = 0.1, elastic_net: float = 0.5, vocab_size: int = 20_000,
             min_df: int = 3, max_iter: int = 150) -> Recipe:
    """Tokens and stems (stop words kept), word n-grams, TF-IDF, LR."""
    prep = [TweetTokenizer(inputCol="text", outputCol="tokens"),
            Stemmer(inputCol="tokens", outputCol="stems"),
            NGram(n=n, inputCol="stems", outputCol="ngrams")]
    feats = tfidf_block("ngram", "ngrams", vocab_size, min_df)
    clf = lambda width: [LogisticRegression(featuresCol="ngram_features", labelCol=LABEL, regParam=reg,
                                            elasticNetParam=elastic_net, maxIter=max_iter)]
    return Recipe("ngram_lr", prep, feats, clf, dict(n=n))


def _two_blocks(n: int, unigram_vocab: int, ngram_vocab: int, min_df: int):
    prep = [TweetTokenizer(inputCol="text", outputCol="tokens"),
            Stemmer(inputCol="tokens", outputCol="stems"),
            _stopwords("stems", "stems_filtered"),
            NGram(n=n, inputCol="stems", outputCol="ngrams")]
    feats = (tfidf_block("unigram", "stems_filtered", unigram_vocab, min_df)
             + tfidf_block("ngram", "ngrams", ngram_vocab, min_df)
             + [VectorAssembler(inputCols=["unigram_features", "ngram_features"], outputCol="features")])
    return prep, feats


def combined_lr(n: int = 3, reg: float = 0.01, elastic_net: float = 0.5, unigram_vocab: int = 15_000,
                ngram_vocab: int = 5_000, min_df: int = 3, max_iter: int = 150) -> Recipe:
    """Unigram TF-IDF without stop words plus n-gram TF-IDF with them, then LR."""
    prep, feats = _two_blocks(n, unigram_vocab, ngram_vocab, min_df)
    clf = lambda width: [LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=reg,
                                            elasticNetParam=elastic_net, maxIter=max_iter)]
    return Recipe("combined_lr", prep, feats, clf, dict(n=n))


def naive_bayes_recipe(smoothing: float = 1.0, vocab_size: int = 20_000, min_df: int = 3) -> Recipe:
    """The naive Bayes reference model: words (runs of letters or digits), raw
    counts over the repeatable vocabulary, multinomial naive Bayes."""
    prep = [WordTokenizer(inputCol="text", outputCol="words")]
    feats = [RankedVocabulary(inputCol="words", outputCol="counts", vocabSize=vocab_size, minDF=min_df)]
    clf = lambda width: [NaiveBayes(featuresCol="counts", labelCol=LABEL, smoothing=float(smoothing),
                                    modelType="multinomial")]
    return Recipe("naive_bayes", prep, feats, clf, dict(smoothing=smoothing))


def pca_gbt(k: int = 250, unigram_vocab: int = 10_000, ngram_vocab: int = 5_000, min_df: int = 3,
            seed: int = 42, partitions: int = 8) -> Recipe:
    """Unigram and 1-gram TF-IDF blocks, principal components, scaling, boosted trees.

    ``k`` must not exceed the fitted feature width."""
    prep, feats = _two_blocks(1, unigram_vocab, ngram_vocab, min_df)

    def clf(width: int) -> list:
        if k > width:
            raise ValueError(f"{k} components asked for, but there are only {width} features")
        return [SparsePCA(k=k, inputCol="features", outputCol="pca_features"),
                StandardScaler(withMean=True, withStd=True, inputCol="pca_features", outputCol="scaled_features"),
                GBTClassifier(featuresCol="scaled_features", labelCol=LABEL, subsamplingRate=0.5, seed=seed)]
    return Recipe("pca_gbt", prep, feats, clf, dict(k=k), partitions=partitions)


def mlp(hidden: tuple[int, ...] = (32,), unigram_vocab: int = 15_000, ngram_vocab: int = 5_000,
        min_df: int = 3, max_iter: int = 150) -> Recipe:
    """Unigram plus bigram TF-IDF, then a perceptron ``[width, *hidden, 2]``."""
    prep, feats = _two_blocks(2, unigram_vocab, ngram_vocab, min_df)
    clf = lambda width: [SparsePerceptron(
        featuresCol="features", labelCol=LABEL, layers=[width, *hidden, 2], blockSize=64, seed=1234,
        maxIter=max_iter)]
    return Recipe("mlp", prep, feats, clf, dict(hidden=list(hidden)))


RECIPES = {"unigram_lr": unigram_lr, "ngram_lr": ngram_lr, "combined_lr": combined_lr,
           "naive_bayes": naive_bayes_recipe, "pca_gbt": pca_gbt, "mlp": mlp}


def _feature_width(feature_model: PipelineModel) -> int:
    """Width of the assembled features: the sum of the fitted vocabularies."""
    return sum(len(stage.vocabulary) for stage in feature_model.stages
               if isinstance(stage, CountVectorizerModel))


def prepare(recipe: Recipe, df: DataFrame) -> DataFrame:
    """Run a recipe's preparation stages (tokens, stems, n-grams)."""
    return PipelineModel(stages=list(recipe.prep)).transform(df)


def deal_by_text(rows: DataFrame, partitions: int) -> DataFrame:
    """The rows in ``partitions`` parts by their text, each in order; in more parts if there are very many rows."""
    parts = max(partitions, -(-rows.count() // ROWS_PER_PARTITION))
    return rows.repartition(parts, "text").sortWithinPartitions("text", LABEL)


def fit_recipe(recipe: Recipe, train: DataFrame, prepared: DataFrame | None = None) -> PipelineModel:
    """Fit a recipe on training rows (``text`` and ``target``).

    ``prepared`` may pass rows already run through the preparation stages.
    """
    rows = prepared if prepared is not None else prepare(recipe, train)
    rows = rows.withColumn(LABEL, F.col(LABEL).cast("double"))
    if recipe.partitions:
        rows = deal_by_text(rows, recipe.partitions)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feat_model = Pipeline(stages=list(recipe.features)).fit(rows)
        featured = feat_model.transform(rows)
        width = _feature_width(feat_model)
        clf_model = Pipeline(stages=recipe.classifier(width)).fit(featured)
    finally:
        rows.unpersist()
    return PipelineModel(stages=list(recipe.prep) + list(feat_model.stages) + list(clf_model.stages))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``p_positive``, the model's positive-class probability."""
    return model.transform(df).withColumn("p_positive", positive_probability("probability"))


def held_out_auc(model: PipelineModel, test: DataFrame) -> float | None:
    """AUC by positive-class probability on labelled rows (ties count one half)."""
    scored = score(model, test).select("p_positive", (F.col(LABEL) == 1).alias("_pos"))
    return evaluation.auc_value(scored, "p_positive", "_pos")
