"""Session helpers: working folders and materialised intermediate tables.

Jobs that reuse an intermediate result many times (the clean review table, the
split, the fitted effect tables) write it once as parquet into a working folder
and read it back.  That cuts the lineage, so a lost executor only recomputes the
last stage, and later reads get column pruning and filter pushdown.

The working folder lives under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster must be a shared file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    On a local master with no directory configured, a fresh temporary folder is
    set as the checkpoint directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/revlens/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, path: str, partition_by: list[str] | None = None, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as parquet to ``path`` (replacing it) and return the table read back.

    A row group is read by one task; ``row_group_bytes`` makes them smaller than usual.
    """
    writer = df.write.mode("overwrite")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
