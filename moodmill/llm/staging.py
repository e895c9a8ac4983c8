"""Intermediate tables in the shared checkpoint folder, and label propagation over links."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.session import work_dir

ROW = "row number"
#: Rows of one file have numbers below this.
FILE_ROWS = 1 << 40
#: A task joins about so many links at a time.
LINKS_AT_ONCE = 1_000_000
#: For each open ``working_tables``, the tables made inside it.
_WORKING: list[list[str]] = []


def stage(df: DataFrame, name: str, result: bool = False) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from files that survive a lost executor, and the
    steps before are not repeated.  Inside ``working_tables`` only a table
    marked as ``result`` stays.
    """
    spark = df.sparkSession
    path = work_dir(spark, name) + "/table"
    if _WORKING and not result:
        _WORKING[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stage`` makes inside, all but results, at the end.

    What leaves the block must not read them any more.
    """
    made: list[str] = []
    _WORKING.append(made)
    try:
        yield
    finally:
        _WORKING.remove(made)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stage_numbered(df: DataFrame, name: str, row_col: str = ROW, result: bool = False) -> DataFrame:
    """``df``, stored once, with a number of its own for every row in the column ``row_col``.

    Decisions about rows are joined back by this number, so null and repeated
    ids do no harm.  The numbers have gaps.
    """
    return stage(df.withColumn(row_col, F.monotonically_increasing_id()), name, result)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += " "
    return name


def number_stored(df: DataFrame, row_col: str = ROW) -> DataFrame:
    """A table as read from Parquet files, with a number of its own for every row in the column ``row_col``.

    The number tells the file and the place in it, so the table is not stored
    again.  A DataFrame from elsewhere is stored first.
    """
    try:
        place = df.select("*", F.col("_metadata.file_path").alias("file path"), F.col("_metadata.row_index").alias("place in file"))
    except AnalysisException:
        return stage_numbered(df, "numbered-rows", row_col, result=True)
    number = F.row_number().over(Window.orderBy("file path")).cast("long")  # one row for each file
    files = stage(place.select("file path").distinct().withColumn("file number", number), "files", result=True)
    # As many rows as files, each a path and a number.
    return place.join(F.broadcast(files), "file path").select(
        *df.columns, (F.col("file number") * FILE_ROWS + F.col("place in file")).alias(row_col))


def _hang_on_least(links_at_once: int):
    def hang(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links ``u, v`` that connect the same nodes: each one with the smallest it is connected with in this task."""
        def run(links: pa.Table) -> Iterator[pa.RecordBatch]:
            ends = np.concatenate([links[c].to_numpy() for c in ("u", "v")])
            nodes, at = np.unique(ends, return_inverse=True)
            u, v = at.reshape(2, -1)
            least = np.arange(len(nodes))
            while True:
                lower, new = np.minimum(least[u], least[v]), least.copy()
                for place in (u, v, least[u], least[v]):
                    np.minimum.at(new, place, lower)
                new = new[new]
                if (new == least).all():
                    break
                least = new
            moved = np.flatnonzero(least != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[k], links.schema.field("u").type) for k in (moved, least[moved])], ["u", "v"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if held and sum(b.num_rows for b in held) + batch.num_rows > links_at_once:
                yield from run(pa.Table.from_batches(held))
                held = []
            held.append(batch)
        if held:
            yield from run(pa.Table.from_batches(held))
    return hang


def connected_components(links: DataFrame, links_at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Every task first joins what its own links connect.  What is left is dealt
    to one task for every ``links_at_once`` links, which do the same; a single
    task ends the search.  Otherwise two contractions follow, until every node
    hangs on one root: every node hangs its larger neighbours on its smallest
    one, then its smaller ones.  Chains shrink by half or better each time.
    Only minima are gathered per node, so a node with very many links is not
    collected anywhere.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v")
    hang = _hang_on_least(links_at_once)
    while True:
        edges = stage(edges.mapInArrow(hang, edges.schema), "links")
        tasks = max(-(-edges.count() // links_at_once), 1)
        edges = stage(edges.coalesce(tasks).mapInArrow(hang, edges.schema), "links")
        roots = edges.union(edges.select("v", "v")).groupBy(F.col("u").alias("node")).agg(
            F.min("v").alias("component"), F.max("v").alias("other"))
        if tasks == 1 or roots.where("component < other").isEmpty():
            return roots.select("node", "component")
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = small.select("e.u", "e.v").where("u <> v").distinct()
