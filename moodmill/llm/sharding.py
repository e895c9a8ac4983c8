"""A reproducible shuffle of rows into shards by a Feistel permutation.

Rows are numbered from 0 without gaps.  A keyed permutation of the numbers
gives each row its place in the shuffled order; places are dealt to shards in
turn, so shard sizes differ by one row at most.  Shard and slot follow from a
row's number by arithmetic alone, and back again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.numbering import number_rows
from moodmill.llm.staging import stage
from moodmill.llm.wordhash import mix

ROUNDS = 6


def _rounds(total: int, seed: int):
    """The two moduli, whose product is ``total`` or slightly more, and the round keys."""
    left = max(math.isqrt(max(total - 1, 0)) + 1, 1)
    right = max(-(-total // left), 1)
    return np.uint64(left), np.uint64(right), mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + (np.uint64(seed) << np.uint64(8)))


def permute(numbers: np.ndarray, total: int, seed: int, back: bool = False) -> np.ndarray:
    """The places of row numbers below ``total``; with ``back``, the numbers at places.

    Results outside the range are permuted again until they fall inside.
    """
    left, right, keys = _rounds(total, seed)
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    with np.errstate(over="ignore"):
        while len(todo):
            a, b = out[todo] // right, out[todo] % right
            for r in range(ROUNDS)[::-1 if back else 1]:
                if r % 2:
                    step = mix(a ^ keys[r]) % right
                    b = (b + (right - step if back else step)) % right
                else:
                    step = mix(b ^ keys[r]) % left
                    a = (a + (left - step if back else step)) % left
            out[todo] = a * right + b
            todo = todo[out[todo] >= np.uint64(total)]
    return out.astype(np.int64)


def place_of(number: int, total: int, shards: int, seed: int = 0) -> tuple[int, int]:
    """Shard and slot of one row number."""
    place = int(permute(np.array([number]), total, seed)[0])
    return place % shards, place // shards


def number_at(shard: int, slot: int, total: int, shards: int, seed: int = 0) -> int:
    """The row number at a shard's slot."""
    return int(permute(np.array([slot * shards + shard]), total, seed, back=True)[0])


def assign_shards(rows: DataFrame, shards: int, key_cols: list[str], seed: int = 0) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` and ``slot``.

    Slots count from 0 without gaps in every shard.  Rows are numbered by a
    hash of ``key_cols``; the same rows, shards and seed give the same result.
    Nulls in the key columns are ordinary values.  Repeated rows each get a
    place of their own.
    """
    rows = stage(rows, "shard-rows")
    total = rows.count()
    numbered = number_rows(rows, [], key_cols, "row_number")

    def places(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(), total, seed))

    place = F.arrow_udf(places, "long")
    return (numbered.withColumn("_place", place("row_number"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.expr(f"_place div {shards}")).drop("_place"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows as Parquet, one folder per shard, each file a run of its slots in order."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
