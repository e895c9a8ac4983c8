"""Jobs that train, tune, compare, save and apply the sentiment models."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.labels import label_three_class, sentiment_label, sentiment_label_inclusive
from moodmill.functions.text import words
from moodmill.operators import evaluation, features, models, naive_bayes, reports, sampling
from moodmill.operators.stages import ThresholdLabeler, positive_probability
from moodmill.plans import corpus_jobs, feed_jobs
from moodmill.session import work_dir
from moodmill.sources.corpus import register_view
from moodmill.sources.models import load_model, save_model
from moodmill.sources.sessions import read_sessions, write_sessions
from moodmill.sources.tables import read_table, table_version

#: The tuning grid of the logistic-regression recipes.
REGULARISATIONS = (0.1, 0.01, 0.001)
ELASTIC_NETS = (0.0, 0.5, 1.0)

TRAINING_SQL = """
SELECT id, text, CAST(CASE WHEN label = 4 THEN 1 ELSE 0 END AS INT) AS target
FROM tweets WHERE label IN (0, 4)
"""


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binary training rows, read through the ``tweets`` SQL view."""
    register_view(corpus_jobs.corpus(spark, data_dir), "tweets")
    return spark.sql(TRAINING_SQL)


def _split(spark, data_dir, test_percent=5, salt=sampling.SPLIT_SALT):
    return sampling.sample_train_test(training_rows(spark, data_dir), "id", test_percent, salt)


def _train_and_report(spark, data_dir, recipe: models.Recipe, save_as: str) -> tuple[DataFrame, PipelineModel, str]:
    train, test = _split(spark, data_dir)
    model = models.fit_recipe(recipe, train)
    path = save_model(model, work_dir(spark, f"models/{save_as}"))
    auc = models.held_out_auc(model, test)
    sided = sampling.split_side(training_rows(spark, data_dir), "id", keep_null_ids=True)
    row = sided.agg(F.count_if(F.col("side") == "train").alias("train_rows"),
                    F.count_if(F.col("side") == "test").alias("test_rows")).first()
    report = spark.createDataFrame(
        [(recipe.name, row["train_rows"], row["test_rows"], auc)],
        "recipe string, train_rows bigint, test_rows bigint, auc double")
    return report, model, path


_PRODUCTION: dict = {}


def production_model(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Train (once per session and state of the corpus) and save the production model;
    returns its saved path and its one-row report."""
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir, "train_corpus"))
    if key not in _PRODUCTION:
        report, _, path = _train_and_report(spark, data_dir, models.unigram_lr(), "unigram_lr")
        _PRODUCTION[key] = (path, report.cache())
    return _PRODUCTION[key]


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and report the production unigram TF-IDF logistic regression."""
    _, report = production_model(spark, data_dir)
    return report.select("train_rows", "test_rows", "auc")


def train_ngram_lr(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return _train_and_report(spark, data_dir, models.ngram_lr(n=n), "ngram_lr")[0]


def train_bigram_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n-gram recipe on pairs of stems.

    Regularisation and elastic-net mix are tuned inside the training side; the
    best point is fitted again on all of it."""
    train, _ = _split(spark, data_dir)
    _, best = _validate_lr(models.ngram_lr(n=2), train, "ngram_features", REGULARISATIONS, ELASTIC_NETS)
    reg, mix = best[:2] if best else (REGULARISATIONS[0], ELASTIC_NETS[0])
    report, _, _ = _train_and_report(spark, data_dir, models.ngram_lr(n=2, reg=reg, elastic_net=mix), "bigram_lr")
    return report.select("recipe", "train_rows", "test_rows", F.lit(reg).alias("reg_param"),
                         F.lit(mix).alias("elastic_net"), "auc")


def train_combined_lr(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return _train_and_report(spark, data_dir, models.combined_lr(n=n), "combined_lr")[0]


def train_pca_gbt(spark: SparkSession, data_dir: str, k: int = 250) -> DataFrame:
    return _train_and_report(spark, data_dir, models.pca_gbt(k=k), "pca_gbt")[0]


def train_mlp(spark: SparkSession, data_dir: str, hidden: tuple[int, ...] = (32,)) -> DataFrame:
    return _train_and_report(spark, data_dir, models.mlp(hidden=hidden), "mlp")[0]


def score_posts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every merged feed post with the saved production model and write
    the scored posts table."""
    path, _ = production_model(spark, data_dir)
    model = load_model(path)
    posts = feed_jobs.merged_posts(spark, data_dir, ["event_time", "text"])
    scored = models.score(model, posts).select(
        "post_id", "event_time", "text", "p_positive", sentiment_label("p_positive").alias("label"))
    out = work_dir(spark, "scored_posts")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rescore_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the labels of past sessions' posts change under the current production model.

    Each distinct text is scored once.  The posts are written with their new
    probability and label, a folder per session; the stored ones stay as they are."""
    path, _ = production_model(spark, data_dir)
    posts = reports.stored_posts(read_table(spark, data_dir, "session_posts"))
    posts = posts.withColumn("scored_text", F.coalesce("text", F.lit("")))
    texts = posts.select(F.col("scored_text").alias("text")).distinct()
    scored = models.score(load_model(path), texts).select(
        F.col("text").alias("scored_text"), "p_positive", sentiment_label("p_positive").alias("new_label"))
    rescored = posts.join(scored, "scored_text").drop("scored_text")
    out = work_dir(spark, "rescored_sessions") + "/posts"
    write_sessions(rescored, out)
    return (read_sessions(spark, out, rescored.schema)
            .groupBy("session_id", F.col("label").alias("stored_label"), "new_label").agg(F.count("*").alias("posts")))


def evaluate_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class evaluation of the saved production model on the test corpus.

    Writes the label values present, the ROC curve (positive against the rest)
    and the confusion matrix under one evaluation folder; returns the matrix
    with each cell's share."""
    path, _ = production_model(spark, data_dir)
    model = load_model(path)
    test = corpus_jobs.corpus(spark, data_dir, "test_corpus")
    out = work_dir(spark, "evaluation")
    (test.groupBy(label_three_class("label").alias("three_class")).agg(F.count("*").alias("rows"))
     .write.mode("overwrite").parquet(f"{out}/labels"))
    scored = (models.score(model, test.where(F.col("label").isin(0, 2, 4)))
              .select("label", "p_positive").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        roc = evaluation.roc_curve(scored.withColumn("_pos", F.col("label") == 4), "p_positive", "_pos")
        roc.write.mode("overwrite").parquet(f"{out}/roc_curve")
        matrix = evaluation.confusion_matrix(
            scored.select(label_three_class("label").alias("true_class"),
                          sentiment_label_inclusive("p_positive").alias("predicted_class")),
            "true_class", "predicted_class")
        evaluation.normalize_confusion(matrix).write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    finally:
        scored.unpersist()
    return spark.read.parquet(f"{out}/confusion_matrix").select("true_class", "predicted_class", "count", "share")


# --- tuning -------------------------------------------------------------------

def _grid_auc(fit_and_score, points, parallelism: int = 3):
    """Evaluate independent fits concurrently: each thread submits its own
    Spark jobs, which the scheduler runs side by side on the cluster."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(fit_and_score, points))


def _best(results: list[tuple], preference) -> tuple | None:
    """The result with the highest AUC (its last value), ties by ``preference``; None if none has an AUC."""
    known = [r for r in results if r[-1] is not None]
    return max(known, key=lambda r: (r[-1], *preference(r))) if known else None


def _validate_lr(recipe: models.Recipe, rows: DataFrame, features_col: str, regs, mixes) -> tuple[list[tuple], tuple | None]:
    """Validation AUC of a recipe's logistic regression over regularisation x
    elastic-net mix, and the best point.

    All points share one repeatable split of ``rows`` and one fit of the features."""
    train, valid = sampling.sample_train_test(rows, "id", 5, sampling.VALIDATION_SALT)
    prepared = models.prepare(recipe, train).withColumn("target", F.col("target").cast("double"))
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    feat_model = Pipeline(stages=list(recipe.features)).fit(prepared)
    featured = feat_model.transform(prepared).select(features_col, "target").persist(StorageLevel.MEMORY_AND_DISK)
    valid_feat = (feat_model.transform(models.prepare(recipe, valid))
                  .select(features_col, (F.col("target") == 1).alias("_pos"))
                  .persist(StorageLevel.MEMORY_AND_DISK))

    def fit_and_score(point):
        reg, mix = point
        lr = LogisticRegression(featuresCol=features_col, labelCol="target", regParam=reg,
                                elasticNetParam=mix, maxIter=150).fit(featured)
        scored = lr.transform(valid_feat).withColumn("p", positive_probability("probability"))
        return (reg, mix, evaluation.auc_value(scored, "p", "_pos"))

    try:
        results = _grid_auc(fit_and_score, [(r, m) for r in regs for m in mixes])
    finally:
        for df in (prepared, featured, valid_feat):
            df.unpersist()
    return results, _best(results, lambda r: (r[0], -r[1]))


def tune_lr(spark: SparkSession, data_dir: str, regs=REGULARISATIONS, mixes=ELASTIC_NETS) -> DataFrame:
    """Validation AUC of the production recipe over regularisation x elastic-net
    mix; the best point is refitted on all rows and saved."""
    rows = training_rows(spark, data_dir)
    results, best = _validate_lr(models.unigram_lr(), rows, "unigram_features", regs, mixes)
    if best is not None:
        final = models.fit_recipe(models.unigram_lr(reg=best[0], elastic_net=best[1]), rows)
        save_model(final, work_dir(spark, "models/tuned_unigram_lr"))
    table = [(float(r), float(m), a, best is not None and (r, m) == (best[0], best[1])) for r, m, a in results]
    return spark.createDataFrame(table, "reg_param double, elastic_net double, auc double, is_best boolean")


def tune_vocabulary_size(spark: SparkSession, data_dir: str, sizes=(100, 1000, 10_000, 20_000)) -> DataFrame:
    """Validation AUC of the production recipe per vocabulary size; the best
    size is refitted on all rows and saved.

    A smaller vocabulary is the beginning of a larger one, so one fit of the
    largest serves all sizes, and sizes that hold the same terms share a model."""
    rows = training_rows(spark, data_dir)
    train, valid = sampling.sample_train_test(rows, "id", 5, sampling.VALIDATION_SALT)
    recipe = models.unigram_lr()
    prepared, valid = [models.prepare(recipe, side).select("stems", F.col("target").cast("double").alias("target"))
                       .persist(StorageLevel.MEMORY_AND_DISK) for side in (train, valid)]
    vocabulary = features.vocabulary_terms(features.fit_vocabulary(prepared, "stems", max(sizes)))

    def fit_and_score(terms):
        if not terms:
            return (terms, None)
        stages = models.tfidf_block("unigram", "stems", terms, vocabulary=vocabulary[:terms]) + recipe.classifier(terms)
        scored = models.score(Pipeline(stages=stages).fit(prepared), valid)
        return (terms, evaluation.auc_value(scored.withColumn("_pos", F.col("target") == 1), "p_positive", "_pos"))

    try:
        aucs = dict(_grid_auc(fit_and_score, sorted({min(size, len(vocabulary)) for size in sizes})))
    finally:
        prepared.unpersist()
        valid.unpersist()
    results = [(int(size), min(size, len(vocabulary)), aucs[min(size, len(vocabulary))]) for size in sizes]
    best = _best(results, lambda r: (-r[0],))
    if best is not None:
        final = models.fit_recipe(models.unigram_lr(vocab_size=best[0]), rows)
        save_model(final, work_dir(spark, "models/tuned_vocabulary"))
    return spark.createDataFrame([(*r, r == best) for r in results],
                                 "vocab_size int, terms int, auc double, is_best boolean")


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the three classes under every pair of whole-percentage thresholds
    on the production model's probability; the best pair is saved as a labelling stage."""
    path, _ = production_model(spark, data_dir)
    test = corpus_jobs.corpus(spark, data_dir, "test_corpus").where(F.col("label").isin(0, 2, 4))
    scored = models.score(load_model(path), test).select(label_three_class("label").alias("true_class"), "p_positive")
    table = work_dir(spark, "thresholds") + "/pairs"
    evaluation.threshold_pairs(scored, "true_class", "p_positive").write.parquet(table)
    pairs = spark.read.parquet(table)
    best = pairs.where("is_best").first()
    labeler = ThresholdLabeler(inputCol="p_positive", outputCol="label", negThreshold=best["neg_pct"] / 100,
                               posThreshold=best["pos_pct"] / 100, rule="inclusive")
    labeler.write().save(work_dir(spark, "models/thresholds") + "/labeler")
    return pairs


def tune_naive_bayes(spark: SparkSession, data_dir: str, grid=(0.0, 0.5, 1.0, 10.0, 100.0)) -> DataFrame:
    """Validation AUC of the naive Bayes reference model per smoothing value;
    the best model is saved."""
    rows = corpus_jobs.training_rows(spark, data_dir)
    train, valid = sampling.sample_train_test(rows, "id", 10, sampling.VALIDATION_SALT)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    vocab = features.fit_vocabulary(train.withColumn("words", words("text")), "words",
                                                corpus_jobs.VOCAB_SIZE, corpus_jobs.MIN_DF).cache()

    def fit_and_score(s):
        model = naive_bayes.fit_scorer(train, "text", "target", vocab, s)
        scored = naive_bayes.score(model, valid).select("p_positive", (F.col("target") == 1).alias("_pos"))
        nan = scored.where(F.isnan("p_positive")).limit(1).count() > 0
        return (s, None if nan else evaluation.auc_value(scored, "p_positive", "_pos"), model)

    try:
        results = _grid_auc(fit_and_score, list(grid))
    finally:
        train.unpersist()
        vocab.unpersist()
    scored_points = [r for r in results if r[1] is not None]
    best = max(scored_points, key=lambda r: (r[1], -r[0])) if scored_points else None
    if best is not None:
        save_model(best[2], work_dir(spark, "models/tuned_naive_bayes"))
    table = [(float(s), a, best is not None and s == best[0]) for s, a, _ in results]
    return spark.createDataFrame(table, "smoothing double, auc double, is_best boolean")


def tune_pca(spark: SparkSession, data_dir: str, ks=(200, 250, 300), unigram_vocab: int = 10_000,
             ngram_vocab: int = 5_000) -> DataFrame:
    """Validation AUC of the reduced-dimension recipe per component count; the
    same features serve every count."""
    rows = training_rows(spark, data_dir)
    train, valid = sampling.sample_train_test(rows, "id", 10, sampling.VALIDATION_SALT)
    recipe = models.pca_gbt(unigram_vocab=unigram_vocab, ngram_vocab=ngram_vocab)
    prepared = models.prepare(recipe, train).withColumn("target", F.col("target").cast("double"))
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    feat_model = Pipeline(stages=list(recipe.features)).fit(prepared)
    width = models._feature_width(feat_model)
    featured = feat_model.transform(prepared).select("features", "target").persist(StorageLevel.MEMORY_AND_DISK)
    valid_feat = feat_model.transform(models.prepare(recipe, valid)).select(
        "features", "target").persist(StorageLevel.MEMORY_AND_DISK)

    def fit_and_score(k):
        _, scaler, trees = models.pca_gbt(k=k).classifier(width)
        first = VectorSlicer(inputCol="pca_features", outputCol="first_components", indices=list(range(k)))
        model = Pipeline(stages=[first, scaler.setInputCol("first_components"), trees]).fit(components.transform(featured))
        scored = models.score(model, components.transform(valid_feat)).select("p_positive", (F.col("target") == 1).alias("_pos"))
        return (k, evaluation.auc_value(scored, "p_positive", "_pos"))

    try:
        # The components of a smaller count are the first ones of a larger count.
        components = models.pca_gbt(k=max(ks)).classifier(width)[0].fit(featured)
        # One at a time: each fit holds all rows in memory.
        results = [fit_and_score(k) for k in ks]
    finally:
        for df in (prepared, featured, valid_feat):
            df.unpersist()
    best = _best(results, lambda r: (-r[0],))
    table = [(int(k), a, best is not None and k == best[0]) for k, a in results]
    return spark.createDataFrame(table, "k int, auc double, is_best boolean")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of every recipe on one shared split, ranked."""
    train, test = _split(spark, data_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)

    def fit_and_score(name):
        model = models.fit_recipe(models.RECIPES[name](), train)
        return (name, models.held_out_auc(model, test))

    try:
        # The boosted trees alone: other jobs beside them may change the order of sums, and with it their splits.
        # The others side by side, the longest first: a single fit often leaves cores idle.
        alone, others = "pca_gbt", sorted(models.RECIPES.keys() - {"pca_gbt"}, key=lambda name: (name != "mlp", name))
        aucs = dict([fit_and_score(alone), *_grid_auc(fit_and_score, others)])
    finally:
        train.unpersist()
    results = [(name, aucs[name]) for name in models.RECIPES]
    order = sorted(results, key=lambda r: (-(r[1] if r[1] is not None else float("-inf")), r[0]))
    ranks = {name: i + 1 for i, (name, _) in enumerate(order)}
    return spark.createDataFrame([(n, a, ranks[n]) for n, a in results], "recipe string, auc double, rank int")
