"""Batch ingestion of inbound files into tables partitioned by month-end date."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.errors import raise_if_not_empty
from tranchebook.functions.dates import date_literals
from tranchebook.scratch import stage
from tranchebook.session import run_concurrently
from tranchebook.sinks.output import JobOutput
from tranchebook.sources import deliveries
from tranchebook.sources.deliveries import FileLayout

QUARANTINE = "quarantine"
DATE_REJECTS = "date_rejects"


def file_dates(files: DataFrame) -> list[date]:
    """Collect the sorted, distinct file dates. There is at most one per calendar day."""
    return sorted(
        row.file_date for row in files.select("file_date").distinct().collect()
    )


def ingest_files(
    files: DataFrame,
    layout: FileLayout,
    file_format: str,
    output_dir: str | None,
    stop_on_bad_dates: bool = False,
) -> DataFrame:
    """Ingest files of one kind and format, and return the stored rows.

    Invalid files go to a quarantine table and unparseable dates to a rejects table. Each date's
    partition is overwritten in all three tables, so pass all of a date's files together.
    """
    output = JobOutput(
        files.sparkSession, output_dir, f"{layout.kind}_{file_format}_intake"
    )
    files = files.filter(
        (F.col("file_kind") == layout.kind) & (F.col("file_format") == file_format)
    )
    decode = partial(stage, deliveries.decode_files(files, [layout]))
    dates, decoded_df = run_concurrently(
        output.spark, partial(file_dates, files), decode
    )
    bad_dates_df = deliveries.find_unparseable_dates(decoded_df, layout)
    if stop_on_bad_dates:
        raise_if_not_empty(bad_dates_df, "unreadable dates")
    records_df = deliveries.build_table_rows(decoded_df, layout)
    tables = {
        "rows": records_df,
        DATE_REJECTS: bad_dates_df,
        QUARANTINE: deliveries.get_rejected_files(decoded_df),
    }
    _overwrite_date_partitions(output, tables, dates)
    return output.read("rows", records_df.schema).filter(
        F.col("file_date").isin(date_literals(dates))
    )


def quarantine_files(files: DataFrame, output_dir: str | None) -> DataFrame:
    """Validate files of every kind without ingesting them; quarantine and return the rejects."""
    output = JobOutput(files.sparkSession, output_dir, "file_validation")
    rejected_df = stage(
        deliveries.get_rejected_files(
            deliveries.decode_files(files, receipts_only=True)
        )
    )
    _overwrite_date_partitions(output, {QUARANTINE: rejected_df}, file_dates(files))
    return rejected_df


def _overwrite_date_partitions(
    output: JobOutput, tables: Mapping[str, DataFrame], dates: list[date]
) -> None:
    write_tasks = [
        partial(output.replace_values, name, df, "file_date", dates)
        for name, df in tables.items()
    ]
    run_concurrently(output.spark, *write_tasks)
