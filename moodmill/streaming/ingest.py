"""Streaming ingest: landed status lines to the flat posts and rejects sinks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.operators.normalize import POST_COLUMNS, REJECT_COLUMNS, parse_status_lines
from moodmill.streaming.common import with_trigger, write_batch_partition


def ingest_paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {"posts": f"{root}/posts", "rejects": f"{root}/rejects"}


def start_ingest(lines: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flatten a stream of landed lines; each micro-batch writes its posts and
    rejects into its own ``batch_id`` partition of the two sinks."""
    paths = ingest_paths(sink_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_status_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tag = F.lit(batch_id).cast("bigint").alias("batch_id")
            write_batch_partition(parsed.where(F.col("kind") == "post").select(*POST_COLUMNS, tag),
                                  paths["posts"], ["batch_id"])
            rejects = parsed.where(F.col("kind").isin("malformed", "missing_created_at"))
            write_batch_partition(rejects.withColumn("reason", F.col("kind")).select(*REJECT_COLUMNS, tag),
                                  paths["rejects"], ["batch_id"])
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_ingested(spark: SparkSession, sink_root: str, sink: str = "posts") -> DataFrame:
    """The content of an ingest sink without its batch partition column."""
    cols = POST_COLUMNS if sink == "posts" else REJECT_COLUMNS
    return spark.read.parquet(ingest_paths(sink_root)[sink]).select(*cols)
