"""Landed status lines: one raw JSON status (or junk) per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodmill.operators.normalize import decode_post, encode_post

STATUS_LINE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("author_id", T.LongType(), True),
    T.StructField("value", T.StringType(), False),
])


def read_status_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines text files as ``value`` rows, blank keep-alive lines skipped."""
    lines = spark.read.text(path)
    return lines.where(~F.col("value").rlike(r"^[\s\p{Z}]*$"))


def read_status_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       file_format: str = "parquet") -> DataFrame:
    """Landed status lines under ``path`` as an unbounded source.

    New files are picked up as they land; the schema is declared, never
    inferred.  ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.format(file_format)
    if file_format == "parquet":
        reader = reader.schema(STATUS_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_post_stream(spark: SparkSession, file_format: str = "text", **options) -> DataFrame:
    """An unbounded source of one ``value`` string per line (text files by
    default; ``socket`` and other formats pass through)."""
    reader = spark.readStream.format(file_format)
    for key, value in options.items():
        if key != "path":
            reader = reader.option(key, value)
    return reader.load(options["path"]) if "path" in options else reader.load()


def write_post_lines(posts: DataFrame, path: str) -> None:
    """Flat posts as a folder of text files with one JSON object per line."""
    encode_post(posts).write.text(path)


def read_post_lines(spark: SparkSession, path: str) -> DataFrame:
    """Written posts as stored (``value``) and in their declared columns."""
    # Only a line feed ends a line: other line breaks may stand inside a text.
    return decode_post(spark.read.option("lineSep", "\n").text(path), keep=["value"])
