"""Text features as Spark jobs: vocabulary, term counts, IDF and TF-IDF.

Documents carry an array column of terms.  Each document's term counts are
computed inside its row (``term_frequencies``), so the only shuffle of the
vocabulary fit is one aggregate per term with map-side combining.  The fitted
vocabulary is at most ``vocab_size`` rows, which bounds every broadcast of it.

The same weights come out of the ML stages (``CountVectorizerModel``,
``Normalizer(p=1)``, ``IDF``) used in the model recipes; these functions give
the long form ``(document, term, value)`` that SQL and reports consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.text import term_frequencies


def exploded_counts(docs: DataFrame, terms_col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per document and distinct term: ``keep`` columns, ``term``, ``count``."""
    keep = list(keep or [])
    return (docs.select(*keep, F.explode(term_frequencies(terms_col)).alias("_tf"))
            .select(*keep, F.col("_tf.term").alias("term"), F.col("_tf.count").alias("count")))


def count_threshold(stats: DataFrame, count_col: str, k: int) -> F.Column:
    """The least count that the ``k``-th highest row reaches (a scalar).

    Computed from the histogram of counts, which has one row per distinct
    count value and so stays small however many rows there are.  Every row of
    the top ``k`` has a count at or above it; 0 when there are fewer than ``k``
    rows."""
    hist = stats.groupBy(F.col(count_col).alias("c")).agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = hist.withColumn("cum", F.sum("n").over(above)).where(F.col("cum") >= k)
    return F.coalesce(reached.agg(F.max("c")).scalar(), F.lit(0))


def fit_vocabulary(docs: DataFrame, terms_col: str, vocab_size: int = 20_000, min_df: int = 3) -> DataFrame:
    """Among terms present in at least ``min_df`` documents, the ``vocab_size``
    with the highest total count (ties by term, code-point order).

    Returns ``term, rank, total_count, doc_count`` with ``rank`` from 1.  Before
    the final sort, terms below the count of the ``vocab_size``-th term are
    dropped, so the single-task top-k only ever sees about ``vocab_size`` rows.
    """
    stats = (exploded_counts(docs, terms_col).groupBy("term")
             .agg(F.sum("count").alias("total_count"), F.count("*").alias("doc_count"))
             .where(F.col("doc_count") >= min_df))
    order = [F.desc("total_count"), F.asc("term")]
    candidates = stats.where(F.col("total_count") >= count_threshold(stats, "total_count", vocab_size))
    top = candidates.orderBy(*order).limit(vocab_size)
    # At most vocab_size rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("term", "rank", "total_count", "doc_count")


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The vocabulary in rank order, for ``CountVectorizerModel.from_vocabulary``.

    The list is bounded by the vocabulary size the model was fitted with."""
    return [r.term for r in vocab.orderBy("rank").select("term").collect()]


def term_counts(docs: DataFrame, terms_col: str, vocab: DataFrame, keep: list[str],
                carry: list[str] | None = None) -> DataFrame:
    """In-vocabulary term counts per document: ``keep``, term, index (rank - 1),
    count, and any ``carry`` columns of the vocabulary (such as ``idf``)."""
    carry = list(carry or [])
    v = F.broadcast(vocab.select("term", (F.col("rank") - 1).cast("int").alias("index"), *carry))
    return exploded_counts(docs, terms_col, keep).join(v, "term").select(*keep, "term", "index", "count", *carry)


def idf_column(n_docs) -> F.Column:
    """``ln((N + 1) / (doc_count + 1))``; ``n_docs`` is a number or a scalar column."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return F.log((n + F.lit(1)) / (F.col("doc_count") + F.lit(1)))


def idf_table(vocab: DataFrame, n_docs) -> DataFrame:
    """``term, doc_freq, idf`` per vocabulary term."""
    return vocab.select("term", F.col("doc_count").alias("doc_freq"), idf_column(n_docs).alias("idf"))


def tfidf_weights(docs: DataFrame, terms_col: str, vocab: DataFrame, n_docs, doc_keys: list[str]) -> DataFrame:
    """L1-normalised in-vocabulary counts times IDF per document and term:
    ``doc_keys``, term, index, count, tf, idf, weight.

    The vocabulary with its IDF is broadcast once (at most ``vocab_size``
    rows); the per-document total is a window over the document's own terms."""
    with_idf = vocab.withColumn("idf", idf_column(n_docs))
    counts = term_counts(docs, terms_col, with_idf, doc_keys, carry=["idf"])
    total = F.sum("count").over(Window.partitionBy(*doc_keys))
    return (counts.withColumn("tf", F.col("count") / total)
            .withColumn("weight", F.col("tf") * F.col("idf")))
