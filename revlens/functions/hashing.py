"""Seeded hashes that order and bucket rows independently of partitioning.

A row's position in a sample or its fold depends only on the seed and its id,
so the result is the same however the table is split into partitions, and any
engine with MD5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int, id_col: Column | str) -> Column:
    """Hex MD5 of ``'<seed>:<id>'``, with the id written in decimal."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def hash_fold(seed: int, id_col: Column | str, k: int) -> Column:
    """Fold number 0..k-1: the first 12 hex digits of the seeded MD5, modulo ``k``."""
    digits = F.substring(seeded_md5(seed, id_col), 1, 12)
    return F.pmod(F.conv(digits, 16, 10).cast("bigint"), F.lit(k)).cast("int")
