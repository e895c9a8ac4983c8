"""Near-duplicate texts: an n-gram Jaccard join with signature trees.

Two texts link when the Jaccard similarity of their five-word shingle sets
reaches a percentage; a component holds all texts that links connect.

Texts with equal sets are one node.  Nodes that agree in a pair of minimum
hashes, in one of ``BANDS`` independent bands, share a block; a link of
exactly 75 % misses every band with a probability of about 2e-9.  First, nodes
that are neighbours in several blocks are compared, which joins most copies at
a cost linear in their number.  Then signature trees search all pairs that are
left between different components of a block, and every pair they cannot rule
out is compared by its full sets.  So no link between components is lost, and
large groups of copies never turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.llm.signature_tree import bitmap, bitmap_bytes, similar_pairs
from moodmill.llm.staging import ROW, connected_components, free_name, stage, stage_numbered
from moodmill.llm.wordhash import mix, shingle_sets
from moodmill.session import bound_batches

BANDS = 24
ROWS_AT_ONCE = 1000
#: Blocks of more nodes are searched in parts, each pair of parts on its own.
BLOCK_NODES = 50_000
#: Neighbours are compared early if they are neighbours in so many bands.
EARLY_BANDS = 3


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its set's digest and size, the band keys and the bitmap."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**62, 2 * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    masks = rng.integers(0, 2**63, 2 * BANDS, dtype=np.uint64)
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            hashes, bounds = shingle_sets(batch.column(1))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            starts = bounds[:-1][full]
            keys = np.zeros((len(sizes), BANDS), np.uint64)
            node = np.zeros(len(sizes), np.uint64)
            with np.errstate(over="ignore"):
                if len(full):
                    node[full] = mix(np.add.reduceat(mix(hashes), starts) + sizes[full].astype(np.uint64))
                    for band in range(BANDS):
                        a, b = (np.minimum.reduceat((hashes ^ masks[k]) * factors[k], starts)
                                for k in (2 * band, 2 * band + 1))
                        keys[full, band] = mix(a + mix(b) + np.uint64(band))
            widths = bitmap_bytes(sizes)
            maps = [bitmap(hashes[a:b], w) for a, b, w in zip(bounds[:-1], bounds[1:], widths)]
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS),
                                             pa.array(keys.ravel().view(np.int64)))
            short = [row.tobytes() for row in (keys >> np.uint64(32)).astype(np.uint32)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(node.view(np.int64)), pa.array(sizes), bands,
                 pa.array(short, pa.binary()), pa.array(maps, pa.binary())],
                ["id", "node", "n_shingles", "bands", "short_keys", "bitmap"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its set's digest and the set's hashes in ascending order."""
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            hashes, bounds = shingle_sets(whole.slice(at, ROWS_AT_ONCE).column(1))
            rows = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:]) if b > a]
            with np.errstate(over="ignore"):
                nodes = [mix(mix(r).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(r))) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(nodes or [hashes]).view(np.int64)),
                 pa.array([r.tobytes() for r in rows], pa.binary())], ["node", "hashes"])


def _search_blocks(percent: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block; blocks are searched many at a time and never cut."""
        held: list[pa.RecordBatch] = []

        def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
            if table.num_rows < 2:
                return
            block, node, size, own = (table[c].to_numpy() for c in ("block", "node", "n_shingles", "component"))
            part = table["part"].to_numpy()
            fresh = np.r_[True, (block[1:] != block[:-1]) | (part[1:] != part[:-1])]
            group = np.unique(own, return_inverse=True)[1]
            keys = np.frombuffer(b"".join(table["short_keys"].to_pylist()), np.uint32).reshape(-1, BANDS)
            later = np.arange(BANDS) >= table["band"].to_numpy()[:, None]
            for x, y in similar_pairs(np.cumsum(fresh), size, group, table["bitmap"].to_pylist(), percent):
                new = ((keys[x] != keys[y]) | later[x]).all(1)  # else an earlier band has the pair
                x, y = x[new], y[new]
                x, y = np.where(node[x] < node[y], x, y), np.where(node[x] < node[y], y, x)
                pairs = np.unique(np.stack([node[x], node[y], own[x], own[y]], 1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs.T.copy()], ["a", "b", "of_a", "of_b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) < 20_000:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            block, part = table["block"].to_numpy(), table["part"].to_numpy()
            last = np.flatnonzero((block != block[-1]) | (part != part[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            yield from run(table.slice(0, cut))
            held = table.slice(cut).to_batches()
        if held:
            yield from run(pa.Table.from_batches(held).combine_chunks())
    return search


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The components of the pairs whose full sets are similar enough."""
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return compare


def join_components(known: DataFrame | None, links: DataFrame) -> DataFrame:
    """``node, component`` after joining the components ``a, b`` that each link connects.

    A node that ``known`` lacks is a component of its own.  Only components
    take part in the search for connected ones, not all their nodes.
    """
    joined = connected_components(links)
    if known is not None:
        joined = stage(joined, "joined-components")
        moved = known.join(joined.select(F.col("node").alias("component"), F.col("component").alias("new")), "component", "left")
        joined = joined.join(known, "node", "left_anti").union(
            moved.select("node", F.coalesce("new", "component").alias("component")))
    return stage(joined, "components")


def with_components(nodes: DataFrame, known: DataFrame | None) -> DataFrame:
    """``nodes`` with the ``component`` of each, itself if ``known`` lacks it."""
    if known is None:
        return nodes.withColumn("component", F.col("node"))
    return nodes.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       percent: int = 75) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links connect with the row's
    text.  A null, empty or blank text has no shingles and links with nothing;
    a text of fewer than five words is one shingle.  Rows with equal texts are
    one component, however often they occur; a null id takes no part and has a
    null component.  Columns other than the two named ones are ignored.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stage(texts.mapInArrow(
        _signatures, "id long, node long, n_shingles long, bands array<long>, short_keys binary, bitmap binary"), "signatures")
    usable = signed.where("n_shingles > 0 and id is not null")

    nodes = usable.groupBy("node").agg(F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"))
    rows = usable.select("node", "n_shingles", F.posexplode("bands").alias("band", "block")).distinct()
    shared = rows.groupBy("block").agg(F.count("*").alias("nodes")).where("nodes > 1")
    rows = stage(rows.join(shared, "block"), "blocks")

    # The full sets of all nodes that share a block with another one.
    wanted = nodes.join(rows.select("node").distinct(), "node", "left_semi").select("id")
    sets = stage(texts.join(wanted, "id", "left_semi").mapInArrow(_sets, "node long, hashes binary"), "sets")

    def links(pairs: DataFrame) -> DataFrame:
        """The components ``a, b`` of every pair of similar nodes."""
        full = (pairs.join(sets.withColumnRenamed("node", "a").withColumnRenamed("hashes", "x"), "a")
                .join(sets.withColumnRenamed("node", "b").withColumnRenamed("hashes", "y"), "b"))
        return full.select(F.col("of_a").alias("a"), F.col("of_b").alias("b"), "x", "y").mapInArrow(_compare(percent), "a long, b long")

    # Neighbours by size in several blocks, again between what they joined: most copies, in linear time.
    # Each round pairs nodes of about equal size anew.
    known = None
    for turn in count():
        owned = with_components(rows, known)
        after = F.lead(F.struct("node", "n_shingles", "component")).over(
            Window.partitionBy("block").orderBy(F.floor(F.log2("n_shingles") * 4), F.xxhash64("node", F.lit(turn)), "node"))
        near = (owned.select("node", "n_shingles", "component", after.alias("next"))
                .where("component <> next.component")
                .select(F.array_sort(F.array(F.struct("node", "component"), F.struct("next.node", "next.component"))).alias("pair"))
                .groupBy(*[F.col("pair")[k][c].alias(name) for c, names in (("node", "ab"), ("component", ("of_a", "of_b")))
                           for k, name in enumerate(names)])
                .agg(F.count("*").alias("bands")).where(F.col("bands") >= EARLY_BANDS))
        near = stage(near.drop("bands"), "neighbours")
        new = stage(links(near), "near-links")
        pairs, joined = near.select(F.lit(0).alias("similar")).union(new.select(F.lit(1))).agg(
            F.count_if(F.col("similar") == 0), F.count_if(F.col("similar") == 1)).first()
        if joined:
            known = join_components(known, new)
        if joined * 100 <= pairs:  # the search below finds the rest
            break

    # All other pairs between different components of a block.
    owned = with_components(rows, known)
    mixed = owned.groupBy("block").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    owned = owned.join(mixed.select("block"), "block", "left_semi")
    parts = F.ceil(F.col("nodes") / BLOCK_NODES)
    own = F.pmod(F.xxhash64("node"), parts)
    owned = (owned.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .withColumn("part", F.least("own", "other") * parts + F.greatest("own", "other")))
    maps = usable.select("node", "short_keys", "bitmap").join(owned.select("node").distinct(), "node", "left_semi")
    maps = maps.groupBy("node").agg(F.first("short_keys").alias("short_keys"), F.first("bitmap").alias("bitmap"))
    searched = (owned.select("block", "band", "part", "node", "n_shingles", "component").join(maps, "node")
                .repartition("block", "part").sortWithinPartitions("block", "part")
                .mapInArrow(_search_blocks(percent), "a long, b long, of_a long, of_b long"))
    last = stage(links(stage(searched, "candidates")), "links")
    if not last.isEmpty():
        known = join_components(known, last)

    labels = with_components(nodes, known)
    least = labels.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = stage(labels.join(least, "component").select("node", "component_id"), "labels")
    linked = usable.select("id", "node", "n_shingles").join(labels, "node").select("id", "n_shingles", "component_id")
    alone = signed.where("not (n_shingles > 0 and id is not null)").select(
        "id", "n_shingles", F.col("id").alias("component_id"))
    return linked.union(alone).withColumnRenamed("id", id_col)


def one_of_each(rows: DataFrame, row_col: str, id_col: str = "doc_id", text_col: str = "text",
                percent: int = 75) -> DataFrame:
    """The ``row_col`` of one row of every component of ``rows``, the one with the smallest id.

    ``row_col`` has a number of its own for every row.  Null ids come last.  Of
    rows with equal ids and similar texts one stays; an id never links texts
    that are not similar.
    """
    found = similar_components(rows, row_col, text_col, percent).select(row_col, "component_id")
    ids = rows.select(row_col, F.col(id_col).alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", F.col(row_col).alias("row")))
    return found.join(ids, row_col).groupBy("component_id").agg(first.alias("first")).select(
        F.col("first.row").alias(row_col))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     percent: int = 75) -> DataFrame:
    """``docs`` without copies: the rows that ``one_of_each`` chooses."""
    row = free_name(docs, ROW)
    rows = stage_numbered(docs, "numbered-texts", row)
    return rows.join(one_of_each(rows, row, id_col, text_col, percent), row, "left_semi").select(*docs.columns)
