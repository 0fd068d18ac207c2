"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tranchebook.sinks import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, setting it up if needed.

    Local sessions fall back to a temporary directory. On a cluster the setting is required,
    because executors cannot access each other's local disks.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    if configured_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        if not (
            current_dir
            and current_dir.startswith(
                f"{filesystem.qualify_path(spark, configured_dir)}/"
            )
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tranchebook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving partitioning and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table and read it back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics and allows column
    pruning downstream. Row order is not preserved.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    This leaves no files behind, which matters for long-running streaming queries.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
