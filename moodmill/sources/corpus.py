"""Labelled corpora: headerless comma-separated files of six columns.

The declared schema reads ``id`` as a 64-bit integer (post ids exceed 2^31)
and ``date`` as text (dates carry zone names), and treats a doubled quote
inside a quoted field as one quote.  No schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_SCHEMA = T.StructType([
    T.StructField("label", T.IntegerType(), True),
    T.StructField("id", T.LongType(), True),
    T.StructField("date", T.StringType(), True),
    T.StructField("query", T.StringType(), True),
    T.StructField("user", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
])

CSV_OPTIONS = {"header": "false", "sep": ",", "quote": '"', "escape": '"',
               "multiLine": "true", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_labeled_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Scan a headerless CSV corpus with the declared six-column schema.

    Quoted texts may hold line breaks, so each file is read by one task.  With
    ``line_breaks=False``, for files that have none, large files are split."""
    options = CSV_OPTIONS | {"multiLine": str(line_breaks).lower()}
    return spark.read.options(**options).schema(CORPUS_SCHEMA).csv(path)


def write_labeled_csv(df: DataFrame, path: str) -> None:
    """Write a corpus as headerless CSV: every non-NULL field quoted, inner
    quotes doubled, NULL as an empty unquoted field."""
    (df.select(*[f.name for f in CORPUS_SCHEMA.fields])
       .write.mode("overwrite")
       .options(header="false", sep=",", quote='"', escape='"', quoteAll="true",
                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
       .csv(path))


def register_view(df: DataFrame, name: str = "tweets") -> DataFrame:
    """Expose a corpus to SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df
