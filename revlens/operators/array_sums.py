"""Element-wise sums of array columns, which Spark's own aggregates lack.

Rows are summed per key within each Arrow batch first, so a key on very many rows costs few rows in the shuffle.  After it the rows of a key
lie next to each other, and only the last key's sum is held between batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SUMS = "key string, sums array<double>"


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long arrays as the rows of a matrix; null elements are 0."""
    return pc.fill_null(pc.list_flatten(column), 0.0).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _per_key(keys: pa.Array, values: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """(distinct keys, sums of their rows), in the order in which the keys first occur; null is a key."""
    codes = keys.dictionary_encode("encode")
    places = codes.indices.to_numpy()
    order = np.argsort(places, kind="stable")
    start = np.flatnonzero(np.append(True, np.diff(places[order]) != 0))
    return codes.dictionary, np.add.reduceat(values[order], start, axis=0)


def _batch(keys: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    width = values.shape[1]
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * width, pa.int32()), pa.array(values.ravel()))
    return pa.record_batch([keys.cast(pa.string()), lists], ["key", "sums"])


def _multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        last = _matrix(batch["b"])
        by_column = lambda name: batch[name].to_numpy(zero_copy_only=False)[:, None]
        values = last * by_column("slope")
        if "a" in batch.schema.names:
            values = values * _matrix(batch["a"]) + last * by_column("offset")
        if "since" in batch.schema.names:
            values = np.where(np.arange(last.shape[1]) >= by_column("since"), values, 0.0)
        yield _batch(*_per_key(batch["key"], values))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.RecordBatch | None = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        keys, sums = _per_key(rows["key"].chunk(0), _matrix(rows["sums"].chunk(0)))
        if len(keys) > 1:
            yield _batch(keys[:-1], sums[:-1])
        held = _batch(keys[-1:], sums[-1:])
    if held is not None:
        yield held


def sum_products(rows: DataFrame) -> DataFrame:
    """``(key, sums)``: per key the element-wise sum of ``slope * b`` over ``rows(key, slope, b)``, all arrays equally long.

    With columns ``a`` and ``offset`` a row adds ``slope * a * b + offset * b``; with ``since`` only the elements from that place on.  Null
    elements add nothing, and null is a key of its own.
    """
    parts = rows.mapInArrow(_multiply, SUMS)
    return parts.repartition("key").sortWithinPartitions("key").mapInArrow(_merge, SUMS)
