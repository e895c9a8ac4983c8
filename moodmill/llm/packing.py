"""Batches of similar lengths: optimal buckets under a token budget.

A dynamic program over the histogram of all lengths chooses the bucket
lengths that leave the least padding.  Inside a bucket all sequences are
padded to its length, and a batch takes as many as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.numbering import number_rows
from moodmill.llm.staging import stage


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Bucket lengths with the least total padding, ascending; the last is the longest length.

    ``lengths`` ascend; ``counts`` says how many sequences need each one.
    """
    top = np.array(lengths, np.float64)
    rows = np.r_[0, np.cumsum(np.array(counts, np.float64))]
    size = len(top)
    # padding of one bucket over lengths i..j is top[j] * rows minus tokens; the tokens are the same for any choice
    best = top * rows[1:]
    choice = [np.zeros(size, np.int64)]
    for _ in range(min(buckets, size) - 1):
        cost = best[None, :-1] + top[1:, None] * (rows[2:, None] - rows[None, 1:-1])
        cost[np.triu_indices(size - 1, 1)] = np.inf
        pick = cost.argmin(1)
        better = cost[np.arange(size - 1), pick]
        choice.append(np.r_[0, np.where(better < best[1:], pick + 1, -1)])
        best = np.r_[best[0], np.minimum(better, best[1:])]
    found, at = [], size
    for step in choice[::-1]:
        if at <= 0:
            break
        cut = int(step[at - 1])
        if cut == -1:  # one bucket less is as good
            continue
        found.append(int(top[at - 1]))
        at = cut
    return found[::-1]


def pack(docs: DataFrame, id_col: str, length_col: str, token_budget: int = 65_536, max_length: int = 16_384,
         buckets: int = 16) -> DataFrame:
    """One row per sequence: ``id_col, part, start, length, bucket_length, batch, slot``.

    A document longer than ``max_length`` becomes several sequences, cut every
    ``max_length`` tokens; all others are one.  A null length counts as 0, and
    an empty document still gets its slot.  ``batch`` numbers the batches of a
    bucket and ``slot`` the rows of a batch, both from 0.  A batch never holds
    more than ``token_budget`` tokens, padding included.

    Lengths are rounded up to one of 128 steps between two powers of two, so
    the histogram stays small for any data.
    """
    if max_length > token_budget:
        raise ValueError("max_length must not exceed token_budget")
    total = F.coalesce(F.greatest(F.col(length_col), F.lit(0)), F.lit(0)).cast("long")
    parts = docs.select(F.col(id_col), total.alias("total")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.expr(f"cast(greatest(total - 1, 0) div {max_length} as int)"))))
    start = F.col("part").cast("long") * max_length
    parts = parts.select(id_col, "part", start.alias("start"),
                         F.least(F.col("total") - start, F.lit(max_length)).alias("length"))
    step = F.expr("shiftleft(1L, greatest(length(bin(length)) - 8, 0))")
    padded = F.least(F.greatest(F.ceil(F.col("length") / step) * step, F.lit(1)), F.lit(max_length))
    parts = stage(parts.withColumn("padded", padded.cast("long")), "sequences")

    histogram = parts.groupBy("padded").count().collect()
    bins = sorted((r["padded"], r["count"]) for r in histogram)
    bounds = best_boundaries(*map(list, zip(*bins)), buckets) if bins else [max_length]
    bucket = F.element_at(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b >= F.col("padded")), 1)
    parts = parts.withColumn("bucket_length", bucket).drop("padded")
    numbered = number_rows(parts, ["bucket_length"], [id_col, "part"], "number", buckets=256)
    room = F.expr(f"{token_budget} div bucket_length")
    return (numbered.withColumn("batch", F.expr(f"number div ({token_budget} div bucket_length)"))
            .withColumn("slot", F.col("number") % room).drop("number"))
