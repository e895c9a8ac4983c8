"""Sums of numpy arrays over all rows of a table, added up inside Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Tasks that add up the arrays of all others before the last few reach the driver.
ADDING_TASKS = 4


def sum_arrays(rows: DataFrame, value: Callable[[pa.RecordBatch], np.ndarray], size: int, dtype=np.float64) -> np.ndarray:
    """The sum of ``value(batch)``, flat arrays of ``size`` numbers, over all Arrow batches of ``rows``."""
    def one(batches: Iterator[np.ndarray]) -> pa.RecordBatch:
        total = np.zeros(size, dtype)
        for array in batches:
            total += array
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield one(value(batch) for batch in batches if batch.num_rows)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield one(np.frombuffer(blob.as_buffer(), dtype) for batch in batches for blob in batch.column(0))

    added = rows.mapInArrow(parts, "sums binary").repartition(ADDING_TASKS).mapInArrow(add, "sums binary")
    return sum((np.frombuffer(row["sums"], dtype) for row in added.toLocalIterator()), np.zeros(size, dtype))
