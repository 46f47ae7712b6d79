"""Counts of hashed items in a fixed number of cells, summed over all partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CELLS = 1 << 18
_PIECE = 1 << 12


def cell_counts(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How many of the hashes that ``hashes`` finds in the batches of ``rows`` fall into each cell.

    A cell's count is never below that of any item in it, and an item found in a
    large share of the rows stands out at every input size.  The result is always
    ``CELLS`` numbers (2 MB), so it may be sent to every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            held, size = [], 0
            for found in hashes(batch):
                held.append(found)
                size += len(found)
                if size > 1 << 20:
                    total += cells(held)
                    held, size = [], 0
            if held:
                total += cells(held)
        pieces = total.astype(np.uint32).reshape(-1, _PIECE)
        yield pa.record_batch([pa.array(range(len(pieces)), pa.int32()), pa.array([p.tobytes() for p in pieces])], ["piece", "counts"])

    def cells(held: list[np.ndarray]) -> np.ndarray:
        return np.bincount((np.concatenate(held) & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(_PIECE, np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.uint32)
        return pa.table({"piece": table["piece"][:1], "counts": pa.array([total.tobytes()])})

    schema = "piece int, counts binary"
    total = np.zeros(CELLS, np.int64)
    for row in rows.mapInArrow(count, schema).groupBy("piece").applyInArrow(add, schema).collect():
        total[row["piece"] * _PIECE : (row["piece"] + 1) * _PIECE] = np.frombuffer(row["counts"], np.int64)
    return total
