"""Matrix factorisation by alternating least squares, on a table of pairs.

Each row says how far a pair of levels lies from what the levels' own offsets explain, and on how many observations that rests.  One side's
vectors are fixed while the other side's are solved, in turn.  A level's equations are sums over its pairs, which Spark combines before the
shuffle, so a level on a large share of all pairs is no burden; only the small systems are solved in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import attach
from revlens.session import stage


def _solve(pairs: DataFrame, side: str, other: str, vectors: DataFrame, rank: int, penalty: float) -> DataFrame:
    """``(level, vector)`` of every level of ``side``, given the vectors of ``other``."""
    v = F.col("vector")
    known = attach(pairs, vectors, pairs[other].eqNullSafe(F.col("level")), how="inner", materialize=False)
    products = [F.sum(F.col("n") * v[i] * v[j]).alias(f"p{i}_{j}") for i in range(rank) for j in range(i + 1)]
    targets = [F.sum(F.col("n") * F.col("residual") * v[i]).alias(f"t{i}") for i in range(rank)]
    sums = known.groupBy(F.col(side).alias("level")).agg(*products, *targets)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch[name].to_numpy(zero_copy_only=False)
            left = np.empty((len(batch), rank, rank))
            for i in range(rank):
                for j in range(i + 1):
                    left[:, i, j] = left[:, j, i] = column(f"p{i}_{j}")
            right = np.stack([column(f"t{i}") for i in range(rank)], axis=1)
            solved = np.linalg.solve(left + penalty * np.eye(rank), right[:, :, None])[:, :, 0]
            yield pa.record_batch([batch["level"], pa.array(list(solved), pa.list_(pa.float64()))], ["level", "vector"])

    return sums.mapInArrow(solve, "level string, vector array<double>")


def factorise(pairs: DataFrame, first: str, second: str, path: str, rank: int = 3, penalty: float = 25.0, turns: int = 5) -> tuple[DataFrame, DataFrame]:
    """``(level, vector)`` for the levels of both sides of ``pairs(first, second, n, residual)``, as written tables.

    The inner product of two levels' vectors approximates the residual of their pair.  The start follows from a hash of each level, so
    the same pairs give the same vectors.  Null is a level of its own.
    """
    start = [(F.pmod(F.xxhash64(F.coalesce(F.col("level"), F.lit("")), F.lit(i)), F.lit(2001)) / 1000.0 - 1.0) for i in range(rank)]
    left = stage(pairs.select(F.col(first).alias("level")).distinct().select("level", F.array(*start).alias("vector")), f"{path}/start")
    right = None
    for turn in range(turns):
        right = stage(_solve(pairs, second, first, left, rank, penalty), f"{path}/{second}-{turn}")
        left = stage(_solve(pairs, first, second, right, rank, penalty), f"{path}/{first}-{turn}")
    return left, right
