"""Count vectors summed over all partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

BLOCK = 1 << 14
GROUPS = 64


def summed_vector(df: DataFrame, length: int, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum over partitions of ``count(batches)``, an integer vector of a fixed ``length``.

    Vectors travel in blocks and are added in two levels, so a task adds a bounded
    number of blocks; only the one summed vector comes to the driver.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count(batches)
        part = TaskContext.get().partitionId() % GROUPS
        for i in range(0, length, BLOCK):
            piece = total[i:i + BLOCK]
            if piece.any():
                yield pa.record_batch({"block": pa.array([i // BLOCK], pa.int32()), "part": pa.array([part], pa.int32()),
                                       "counts": pa.array([piece.astype(np.int64)], pa.list_(pa.int64()))})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.int64)
        for chunk in table["counts"].chunks:
            for row in chunk:
                values = row.values.to_numpy()
                total[:len(values)] += values
        return pa.table({"block": table["block"][:1], "part": pa.array([0], pa.int32()),
                         "counts": pa.array([total], pa.list_(pa.int64()))})

    schema = "block int, part int, counts array<bigint>"
    sums = df.mapInArrow(blocks, schema).groupBy("block", "part").applyInArrow(add, schema)
    sums = sums.groupBy("block").applyInArrow(add, schema)
    out = np.zeros(-(-length // BLOCK) * BLOCK, np.int64)
    table = sums.toArrow()
    for block, counts in zip(table["block"].to_pylist(), table["counts"]):
        out[block * BLOCK:(block + 1) * BLOCK] = counts.values.to_numpy()
    return out[:length]
