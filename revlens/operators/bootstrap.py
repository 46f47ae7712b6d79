"""Bootstrap sums: how a mean would vary if other rows had been drawn."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 2000


def bootstrap_means(rows: DataFrame, id_col: str, columns: list[str], draws: int = DRAWS) -> np.ndarray:
    """Means of ``columns`` in ``draws`` resamples of ``rows``, as an array of draws by columns.

    In each draw a row counts as often as a Poisson number of mean one says, which is what drawing with replacement amounts to for many
    rows.  A row's numbers follow from its id, so all draws take one pass, a repeated run gives the same means, and every column sees the
    same draws.  Only the sums of each draw reach the driver.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((draws, len(columns) + 1))
        for batch in batches:
            values = np.column_stack([np.ones(len(batch)), *[batch[c].to_numpy(zero_copy_only=False) for c in columns]])
            ids = batch[id_col].to_numpy(zero_copy_only=False)
            for start in range(0, len(batch), 1000):
                times = np.array([np.random.default_rng(int(i) & (2**63 - 1)).poisson(1.0, draws) for i in ids[start : start + 1000]])
                total += times.T @ values[start : start + 1000]
        yield pa.record_batch([pa.array(np.arange(draws), pa.int32()), *map(pa.array, total.T)], ["draw", "n", *columns])

    kinds = ", ".join(f"{c} double" for c in ["n", *columns])
    sums = rows.select(id_col, *columns).mapInArrow(weigh, f"draw int, {kinds}").groupBy("draw").agg(*[F.sum(c).alias(c) for c in ["n", *columns]])
    table = np.array(sorted(map(tuple, sums.collect())))
    return table[:, 2:] / table[:, 1:2] if len(table) else np.zeros((0, len(columns)))
