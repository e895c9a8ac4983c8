"""Streaming session output: scored posts and batch diagnostics per session.

A session is one run of the live classifier, identified by its start time
formatted ``yyyyMMdd-HHmmss``.  Both sinks are partitioned by ``session_id``
and ``batch_id``; writes overwrite their own batch partition, so a replayed
micro-batch replaces its earlier output instead of duplicating it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodmill.operators.filters import trim_space

SESSION_ID_FORMAT = "%Y%m%d-%H%M%S"


def new_session_id(now: _dt.datetime | None = None) -> str:
    """A session id from the run's start time (UTC)."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime(SESSION_ID_FORMAT)


def session_layout(root: str) -> dict[str, str]:
    """Paths of the two sinks under ``root``."""
    root = root.rstrip("/")
    return {"posts": f"{root}/posts", "batches": f"{root}/batches"}


def _write_partition(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("session_id", "batch_id").parquet(path))


def write_scored(df: DataFrame, root: str, session_id: str, batch_id: int) -> None:
    """Write one batch of scored posts into its (session, batch) partition."""
    out = df.withColumn("session_id", F.lit(session_id)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    _write_partition(out, session_layout(root)["posts"])


def write_diagnostics(df: DataFrame, root: str, session_id: str, batch_id: int) -> None:
    """Write one batch's diagnostics row into its (session, batch) partition."""
    out = df.withColumn("session_id", F.lit(session_id)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    _write_partition(out, session_layout(root)["batches"])


def write_sessions(posts: DataFrame, path: str) -> None:
    """Store posts with a folder per session; folders of sessions that ``posts`` lacks stay as they are."""
    (posts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("session_id").parquet(path))


def read_sessions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Posts stored by ``write_sessions``, in the columns of ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_session(posts: DataFrame, session_id: str) -> DataFrame:
    """Rows of one session; on a table partitioned by ``session_id`` the
    filter prunes every other session's files."""
    return posts.where(F.col("session_id") == F.lit(session_id))


def read_session_output(spark: SparkSession, root: str, session_id: str, sink: str = "posts") -> DataFrame:
    """Read back a session's sink written by ``write_scored``/``write_diagnostics``."""
    out = spark.read.parquet(session_layout(root)[sink]).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    return read_session(out, session_id)


def read_cities_table(cities: DataFrame, col: str = "city") -> DataFrame:
    """Monitored city names: white space trimmed, blank lines dropped, one row
    per distinct name (case kept)."""
    cleaned = cities.select(trim_space(col).alias("city"))
    return cleaned.where(F.length("city") > 0).distinct()


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """A city list stored as a text file, one name per line."""
    return read_cities_table(spark.read.text(path).withColumnRenamed("value", "city"))
