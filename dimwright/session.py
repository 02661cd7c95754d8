"""Session-level settings the jobs rely on.

Jobs cut lineage by writing intermediate results as Parquet under the
session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster
is a shared, fault-tolerant file system.  Reading a written table back gives a
stable partitioning, which the dense-key operators need, and lets later steps
read only the columns they use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.dimwright.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; fails when none is configured."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (a shared folder) "
            "or call SparkContext.setCheckpointDir before running jobs"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint directory for one intermediate."""
    return f"{checkpoint_root(spark)}/dimwright/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage", codec: str | None = None, block_rows: int | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint directory and read it back.

    The result has no lineage back to the inputs, so a lost executor re-reads
    the files instead of recomputing the upstream shuffles, and every later
    scan of it sees the same rows in the same partitions.  ``codec`` compresses
    the files otherwise than the session does.  Writers and readers hold
    thousands of rows at a time; where rows take megabytes, ``block_rows``
    bounds how many.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    writer = df.write.mode("errorifexists")
    if block_rows:
        writer = writer.option("parquet.block.row.count.limit", block_rows)
    writer.parquet(path, compression=codec)
    return spark.read.parquet(path)


def warehouse_root(spark: SparkSession) -> str:
    """Where the job entry points keep their tables.

    ``spark.dimwright.warehouse.dir`` when set, else the session's
    ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")
