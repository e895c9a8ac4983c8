"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.decontamination import find_benchmark_passages
from moodmill.llm.language_id import identify_languages, learn_languages
from moodmill.llm.near_duplicates import similar_components
from moodmill.llm.packing import pack
from moodmill.llm.periodic_runs import find_periodic_runs
from moodmill.llm.personal_data import BASE_KINDS as PERSONAL_KINDS
from moodmill.llm.personal_data import find_personal_data, learn_personal_words
from moodmill.llm.quality_classifier import RuleEnsemble, learn_quality, score_quality
from moodmill.llm.quality_rules import judge_quality
from moodmill.llm.sampling import in_fold
from moodmill.llm.secret_scan import BASE_KINDS, scan_secrets, span_text
from moodmill.llm.sharding import assign_shards
from moodmill.llm.token_counts import count_tokens
from moodmill.llm.warc import normalise_archives, read_records, write_archives
from moodmill.llm.whitening import fit_whitening, is_whole
from moodmill.session import work_dir
from moodmill.sources.tables import read_table

SHARDS = 8
TOKEN_LIMIT = 4096
GOOD_FROM = 0.7


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the weighed rules keep it."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def token_lengths(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of ``docs``; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return count_tokens(docs, model, work_dir(spark, "token-cache") + "/counts")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, and which are over the limit."""
    counted = token_lengths(spark, read_table(spark, data_dir, "documents"), tokenizer_dir)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: numbers by kind, places, and how many look live."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long")
    return found.select("doc_id", *map(number, BASE_KINDS), F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"), live.alias("n_live"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, make them seekable and read every record back."""
    written = write_archives(read_table(spark, data_dir, "pages"), work_dir(spark, "warc"))
    return read_records(normalise_archives(written, work_dir(spark, "warc-members"))).drop("payload")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle; shards differ by one row at most."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, SHARDS, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of all documents, by their token counts."""
    return pack(token_lengths(spark, read_table(spark, data_dir, "documents")), "doc_id", "n_tokens")


def quality_model(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Learned from three quarters of the labels."""
    return learn_quality(docs, labels.where(~in_fold("doc_id", 4, 2)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of good quality of every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs.select("doc_id", "text"), quality_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similar_components(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the leading principal components of the distinct ones, in standard deviations.

    Entries are first rounded down to 1/256, so that sums over any number of
    embeddings are exact.  ``deviation`` is the squared distance from the mean,
    times the square of ``n``; it is null where it does not fit a long.
    """
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding").where(is_whole(F.col("embedding")))
    rows = rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 256)).alias("x"))
    fitted = fit_whitening(rows, "x")
    columns = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
               "identity_error double")
    if fitted is None:
        return spark.createDataFrame([], columns)
    n, sums = F.lit(fitted.count).cast("long"), F.array(*[F.lit(int(s)).cast("long") for s in fitted.sums])
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / max(fitted.total_variance, 1e-300))) for v in fitted.variances])
    scored = rows.where(F.size("x") == len(fitted.sums)).select(
        "vec_id", deviation.alias("deviation"), F.posexplode(fitted.whiten(F.col("x"))).alias("place", "whitened"))
    return scored.select("vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                         F.get(explained, F.col("place")).alias("explained"),
                         F.lit(fitted.identity_error).alias("identity_error"))


def run_report(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, with digests of all its runs and of its text without repeats.

    Of runs of equal length the first counts, then the one with the smallest period.
    """
    found = find_periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("longest.shorter")
    return found.select(
        "doc_id", "n_runs", F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.floor(length * 1000 / F.col("longest.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
