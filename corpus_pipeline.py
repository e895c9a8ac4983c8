"""Prepare a text corpus for training: drop junk, copies and benchmark leaks, mask secrets, form batches.

Each stage reads what the stage before it kept, from a stored table.  A stage
stores only its decisions about rows; its other tables are gone when it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.decontamination import find_benchmark_passages
from moodmill.llm.near_duplicates import one_of_each
from moodmill.llm.packing import pack
from moodmill.llm.quality_classifier import score_quality
from moodmill.llm.queries import GOOD_FROM, quality_model, token_lengths
from moodmill.llm.secret_scan import mask_spans, scan_secrets
from moodmill.llm.staging import ROW, free_name, number_stored, stage, working_tables
from moodmill.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    It learns from the labelled rows of the folder's ``documents``, whatever
    ``docs`` holds.  If nothing tells good from bad there, all documents stay.
    """
    known = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").join(known.select("doc_id"), "doc_id", "left_semi")
    model = quality_model(known, labels)
    if not model.rules:
        return docs
    return score_quality(docs, model, score_col="quality score").where(
        F.col("quality score") >= GOOD_FROM).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest id."""
    row = free_name(docs, ROW)
    rows = number_stored(docs, row)
    with working_tables(spark):
        kept = stage(one_of_each(rows, row), "kept-copies", result=True)
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    row = free_name(docs, ROW)
    rows = number_stored(docs, row)
    with working_tables(spark):
        found = find_benchmark_passages(rows, read_table(spark, data_dir, "benchmark"), row)
        leaks = stage(found.select(row).distinct(), "leaks", result=True)
    return rows.join(leaks, row, "left_anti").select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked and ``n_chars`` counted anew."""
    row = free_name(docs, ROW)
    rows = number_stored(docs, row)
    with working_tables(spark):
        found = stage(scan_secrets(rows, row).where(F.size("spans") > 0), "secrets", result=True)
    masked = mask_spans(rows, found, row).select(*docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def form_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Batches of documents with similar token counts."""
    return pack(token_lengths(spark, docs), "doc_id", "n_tokens")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", mask_credentials),
    ("packing", form_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
