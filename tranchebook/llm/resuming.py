"""Checkpoint the stages of a corpus pipeline so that an interrupted run can resume.

Each stage writes a uniquely named table, then commits it by writing a marker under a key derived
from the input files and the stage names so far. Nothing is overwritten, and uncommitted tables are
never read.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.sinks import filesystem
from tranchebook.sinks.output import JobOutput, StoredOutput

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_resumable_pipeline(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    output_dir: str,
    side_tables: Sequence[str] = (),
) -> dict[str, StoredOutput]:
    """Run ``stages`` in order on the ``documents`` table and return each stage's stored output.

    A stage is skipped if it already completed with the same upstream stages and the same files for
    ``documents`` and the ``side_tables`` that stages read from ``data_dir``. Stages are identified
    by name only, so rename a stage when its code or configuration changes.

    Tables are written to ``<output_dir>/corpus``. Those upstream of a redaction stage contain
    unredacted data, so that directory needs the same access restrictions as the input.
    """
    output = JobOutput(spark, output_dir, "corpus")
    input_paths = [
        f"{data_dir}/{table}.parquet" for table in ("documents", *side_tables)
    ]
    checkpoint_key = _version(spark, input_paths)
    docs = spark.read.parquet(input_paths[0])
    results = {}
    for name, run_stage in stages:
        checkpoint_key = hashlib.sha256(f"{checkpoint_key}/{name}".encode()).hexdigest()
        marker_dir = output.path(f"finished/{checkpoint_key}")
        table = next(
            filter(str.isalnum, filesystem.list_names(spark, marker_dir)), None
        )
        if table is None:
            table = uuid.uuid4().hex
            run_stage(spark, docs, data_dir).write.parquet(
                output.writable_path(f"{name}/{table}")
            )
            filesystem.touch(spark, f"{marker_dir}/{table}")
        path = output.path(f"{name}/{table}")
        docs = spark.read.parquet(path)
        results[name] = StoredOutput(path, docs)
    return results


def _version(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of all files at ``paths``. No content is read."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )
