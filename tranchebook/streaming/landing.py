"""Streaming ingestion of feed responses and files into tables, with invalid input quarantined.

The streams are stateless. Each micro-batch is parsed once and written to one ``batch_id``
partition of each table.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.scratch import cached
from tranchebook.session import run_concurrently
from tranchebook.sinks.output import JobOutput, partition
from tranchebook.sources import deliveries, feed
from tranchebook.sources.schemas import DATE, TEXT, columns
from tranchebook.streaming.runtime import LiveTable, start_stream

RECEIPTS = "receipts"

_IDENTIFIERS = {
    "holdings": "cusip",
    "transactions": "cusip",
    "attributes": "attribute_cusip",
}


def ingest_responses(
    replies: DataFrame, output_dir: str | None, every: str | None = None
) -> LiveTable:
    """Append feed responses to ``positions``, ``transactions``, ``rejects`` and ``receipts``.

    The returned ``LiveTable`` reports ingestion counts per endpoint and request date.
    """
    output = JobOutput(replies.sparkSession, output_dir, "feed_landing")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(feed.parse_responses(batch_df)) as parsed_df:
            tables = {
                "positions": feed.position_records(parsed_df),
                "transactions": feed.transaction_records(parsed_df),
                "rejects": feed.rejected_replies(parsed_df),
                RECEIPTS: parsed_df.select(
                    "response_id", "endpoint", "request_date", "reason"
                ),
            }
            _append_batch(output, tables, batch_id)

    def read_stats() -> DataFrame:
        record_dfs = [
            output.read(table, columns(**{date_col: DATE}, security_id=TEXT))
            .toDF("request_date", "identifier")
            .withColumn("endpoint", F.lit(endpoint))
            for table, date_col, endpoint in (
                ("positions", "as_of_date", feed.POSITIONS),
                ("transactions", "request_date", feed.TRANSACTIONS),
            )
        ]
        receipts_df = output.read(
            RECEIPTS, columns(endpoint=TEXT, request_date=DATE, reason=TEXT)
        )
        return _compute_ingestion_stats(
            receipts_df, record_dfs, ["endpoint", "request_date"], "replies", "records"
        )

    return start_stream(replies, output, write_batch, read_stats, every)


def ingest_files(
    files: DataFrame, output_dir: str | None, every: str | None = None
) -> LiveTable:
    """Append a stream of files to one table per file kind, plus ``quarantine`` and ``receipts``.

    The returned ``LiveTable`` reports ingestion counts per file date and kind. A late-arriving
    file may sort before those already ingested, so transactions store their file name and row
    number instead of a ``source_order``.
    """
    output = JobOutput(files.sparkSession, output_dir, "file_landing")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deliveries.decode_files(batch_df)) as decoded_df:
            tables = {
                layout.kind: deliveries.parse_typed_rows(decoded_df, layout)
                for layout in deliveries.LAYOUTS
            }
            tables["quarantine"] = deliveries.get_rejected_files(decoded_df)
            tables[RECEIPTS] = deliveries.receipts(decoded_df)
            _append_batch(output, tables, batch_id)

    def read_stats() -> DataFrame:
        record_dfs = [
            output.read(kind, columns(file_date=DATE, **{id_col: TEXT}))
            .toDF("file_date", "identifier")
            .withColumn("file_kind", F.lit(kind))
            for kind, id_col in _IDENTIFIERS.items()
        ]
        receipts_df = output.read(
            RECEIPTS, columns(file_date=DATE, file_kind=TEXT, reason=TEXT)
        )
        return _compute_ingestion_stats(
            receipts_df, record_dfs, ["file_date", "file_kind"], "files", "row_count"
        )

    return start_stream(files, output, write_batch, read_stats, every)


def _append_batch(
    output: JobOutput, tables: Mapping[str, DataFrame], batch_id: int
) -> None:
    partition_dir = partition("batch_id", batch_id)
    write_tasks = [
        partial(output.replace, f"{name}/{partition_dir}", df)
        for name, df in tables.items()
    ]
    run_concurrently(output.spark, *write_tasks)


def _compute_ingestion_stats(
    receipts_df: DataFrame,
    record_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    receipt_count_col: str,
    row_count_col: str,
) -> DataFrame:
    """Count received inputs, rejected inputs, ingested rows and distinct identifiers per key."""
    records_df = reduce(DataFrame.unionByName, record_dfs).withColumn(
        "is_row", F.lit(True)
    )
    return (
        records_df.unionByName(receipts_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("is_row").isNull()).alias(receipt_count_col),
            F.count("reason").alias("rejected"),
            F.count("is_row").alias(row_count_col),
            F.count_distinct("identifier").alias("securities"),
        )
    )
