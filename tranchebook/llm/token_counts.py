"""Incrementally maintained token totals by source, language and tokenizer version.

The totals are additive, so corpus changes are applied as signed deltas. No text is tokenized twice,
and the cost of a commit is proportional to its batch size.
"""

import hashlib
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from tranchebook.llm.byte_pairs import BytePairTokenizer
from tranchebook.llm.columns import text_or_empty
from tranchebook.sinks import filesystem
from tranchebook.sinks.output import JobOutput, create_empty_dataframe

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_tokens", "n_chars")

_SCHEMA = StructType(
    [StructField(key, StringType()) for key in KEYS]
    + [StructField(measure, LongType()) for measure in MEASURES]
)


def count_tokens(docs_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Count the tokens and characters in each document.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer_version``, ``n_tokens`` and ``n_chars``
    for every row, including duplicates. Null text is treated as empty, and other columns are
    ignored. Store the result: deleting or updating a document later requires its previous counts.
    """

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.encoder()
        for texts in batches:
            yield pa.array([len(encode(text.as_py())) for text in texts], pa.int64())

    text = text_or_empty("text")
    return docs_df.select(
        *("doc_id", "source", "lang"),
        F.lit(tokenizer.version).alias("tokenizer_version"),
        count_tokens_udf(text).alias("n_tokens"),
        F.length(text).cast("long").alias("n_chars"),
    )


def inserted(counts_df: DataFrame) -> DataFrame:
    """Return positive deltas from the counts of inserted documents."""
    return _to_signed_deltas(counts_df, 1)


def compute_delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts_df, -1)


def compute_update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return deltas for documents whose counts, source, language or tokenizer have changed."""
    return compute_delete_deltas(before_df).unionByName(inserted(after_df))


class _Commit(NamedTuple):
    """A commit log entry, stored as the name of an empty file so that it is written atomically."""

    number: str
    batch: str
    table: str


class TokenRollup:
    """Token totals stored in ``<output_dir>/token_rollup``. Concurrent writers are not supported.

    A commit writes its aggregated deltas to a new table and then records that table in the log.
    Readers only see logged tables, so an interrupted commit has no effect and can be retried. Every
    ``snapshot_every``-th commit writes a full snapshot and starts a new log page. Only the last
    page is read, and earlier batches are tracked by marker files, so commits and reads stay cheap
    as the history grows.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, snapshot_every: int = 20
    ):
        self._output = JobOutput(spark, output_dir, "token_rollup")
        self._snapshot_every = snapshot_every

    def commit(self, batch_id: str | int, deltas_df: DataFrame) -> bool:
        """Apply a batch of deltas idempotently. Return False if its id was already committed."""
        page, commits = self._last_page()
        batch_hash = hashlib.sha256(str(batch_id).encode()).hexdigest()
        has_marker = filesystem.exists(
            self._output.spark, self._output.path(f"applied/{batch_hash}")
        )
        if has_marker or any(commit.batch == batch_hash for commit in commits):
            return False
        commit_number = int(commits[-1].number) + 1 if commits else 1
        commit_df = deltas_df.select(_SCHEMA.names)
        if commits and commit_number % self._snapshot_every == 0:
            for previous_commit in commits:
                self._touch(f"applied/{previous_commit.batch}")
            page = page + 1
            commit_df = commit_df.unionByName(self._stored_rows(commits))
        commit = _Commit(f"{commit_number:010d}", batch_hash, uuid.uuid4().hex)
        _aggregate_deltas(commit_df).write.parquet(
            self._output.writable_path(f"tables/{commit.table}")
        )
        self._touch(f"log/{page}/{'.'.join(commit)}")
        return True

    def follow(self, deltas_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that, once started, commits each micro-batch of deltas.

        A rollup supports one stream, whose checkpoint is stored next to the log. A micro-batch that
        Spark replays after a crash keeps its id, so it is applied exactly once.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.commit(f"micro-batch/{batch_id}", batch_df)

        checkpoint_path = self._output.writable_path("progress")
        return deltas_df.writeStream.foreachBatch(commit_batch).option(
            "checkpointLocation", checkpoint_path
        )

    def totals(self) -> DataFrame:
        """Return ``MEASURES`` summed over all commits, grouped by ``KEYS``.

        Null is a valid grouping key. Groups whose measures are all 0 are dropped. Batches commute,
        so a delete that arrives out of order shows as a negative total until its insert arrives.
        """
        _, commits = self._last_page()
        return _aggregate_deltas(self._stored_rows(commits))

    def _last_page(self) -> tuple[int, list[_Commit]]:
        """Find the last log page by exponential search, and return its number and commits."""
        upper_bound = 1
        while self._page(upper_bound):
            upper_bound *= 2
        pages = range(1, upper_bound)
        last_page = bisect_left(
            pages, True, lo=upper_bound // 2, key=lambda page: not self._page(page)
        )
        return last_page, self._page(last_page)

    def _page(self, page: int) -> list[_Commit]:
        names = filesystem.list_names(
            self._output.spark, self._output.path(f"log/{page}")
        )
        return [_Commit(*name.split(".")) for name in names if name[0].isdigit()]

    def _touch(self, name: str) -> None:
        filesystem.touch(self._output.spark, self._output.path(name))

    def _stored_rows(self, commits: list[_Commit]) -> DataFrame:
        tables = [
            self._output.read(f"tables/{commit.table}", _SCHEMA) for commit in commits
        ]
        return reduce(
            DataFrame.unionByName,
            tables,
            create_empty_dataframe(self._output.spark, _SCHEMA),
        )


def _to_signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    measures_df = counts_df.withColumn("n_documents", F.lit(1))
    return measures_df.select(
        *[F.col(key).cast("string") for key in KEYS],
        *[
            (sign * F.coalesce(name, F.lit(0)).cast("long")).alias(name)
            for name in MEASURES
        ],
    )


def _aggregate_deltas(deltas_df: DataFrame) -> DataFrame:
    totals_df = deltas_df.groupBy(*KEYS).agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )
    return totals_df.filter(F.greatest(*map(F.abs, MEASURES)) > 0)
