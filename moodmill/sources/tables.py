"""Access to the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.session import use_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (column pruning and filter
    push-down reach the scan)."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Files, sizes and change times of a table, to tell whether new data landed; one entry for each file."""
    files = read_table(spark, data_dir, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(sorted(map(tuple, files.collect())))


def spread(df: DataFrame, min_partitions: int = 8) -> DataFrame:
    """Deal out a scan that arrives in fewer than ``min_partitions`` partitions.

    Landed files can hold a single row group, which Spark reads as a single
    task; text parsing then runs on one core.  Any larger scan is left alone,
    so at scale this adds no shuffle.
    """
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)
