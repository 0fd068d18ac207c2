"""Jobs that build extracts or a full report from one day's feed responses."""

import math
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tranchebook.config import STRATEGY, Portfolios
from tranchebook.plans.extracts import (
    as_holdings,
    as_transactions,
    get_lookback_transactions,
    requested_attributes,
)
from tranchebook.scratch import checkpoint, stage
from tranchebook.session import run_concurrently
from tranchebook.sinks.output import JobOutput, StoredOutput, build_partition_path
from tranchebook.sources import feed, schemas
from tranchebook.sources.csv_files import REQUEST_HEADER
from tranchebook.sources.deliveries import ATTRIBUTE_FILE_LAYOUT, scan_files
from tranchebook.sources.tables import Inputs

ATTRIBUTE_EXTRACT = "attribute_extract"
ATTRIBUTE_FILE = "attribute_file"
EXTRACT = "extract"
REJECTED_RESPONSES = "rejected_replies"

FEED_REPORT = replace(STRATEGY, name="feed_report")

# Maps column names to CSV headers in the exported file. Other request columns keep their names.
_HEADERS = {
    "cusip": REQUEST_HEADER,
    "security_id": "securityId",
    **dict(zip(ATTRIBUTE_FILE_LAYOUT.schema.names, ATTRIBUTE_FILE_LAYOUT.headers)),
}

# Limit the file size, because each file is read by a single task during ingestion.
_ROWS_PER_FILE = 200_000


def extract_attributes(
    inputs: Inputs, report_date: date, output_dir: str | None
) -> tuple[DataFrame, StoredOutput]:
    """Write the requested securities' attributes as CSV; return the typed rows and the export.

    Invalid responses are written to a rejects table alongside the extract and do not fail the job.
    """
    output = JobOutput(inputs.spark, output_dir, ATTRIBUTE_EXTRACT)
    df = _extract_requested_attributes(inputs, report_date, output)
    return df, output.replace_csv(build_partition_path(EXTRACT, report_date), df)


def export_attribute_file(
    inputs: Inputs, report_date: date, output_dir: str | None
) -> StoredOutput:
    """Write the extract in the attribute file format that reports ingest, and read it back.

    The file has the standard headers, and an empty column for each attribute missing from the feed.
    """
    output = JobOutput(inputs.spark, output_dir, ATTRIBUTE_FILE)
    df = _extract_requested_attributes(inputs, report_date, output)
    df = df.withColumn("attribute_cusip", F.col("security_id"))
    missing_fields = [
        field for field in ATTRIBUTE_FILE_LAYOUT.schema if field.name not in df.columns
    ]
    df = df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
    headers = tuple(_HEADERS.get(name, name) for name in df.columns)
    positional_df = df.toDF(*[f"field_{index}" for index in range(len(headers))])
    csv_df = positional_df.select(*map(_format_csv_column, positional_df.schema)).toDF(
        *headers
    )
    path = output.replace_csv(
        build_partition_path(EXTRACT, report_date), csv_df, _ROWS_PER_FILE
    ).path
    layout = replace(ATTRIBUTE_FILE_LAYOUT, schema=df.schema, headers=headers)
    return StoredOutput(path, scan_files(inputs.spark, path, layout))


def extract_transactions(
    responses_df: DataFrame,
    portfolios: Portfolios,
    report_date: date,
    output_dir: str | None,
) -> DataFrame:
    """Extract the lookback period's transactions from the responses fetched for ``report_date``.

    Invalid responses are written to a rejects table and do not fail the job.
    """
    output = JobOutput(responses_df.sparkSession, output_dir, "transaction_extract")
    filtered_df = feed.filter_responses(responses_df, feed.TRANSACTIONS, report_date)
    parsed_df = checkpoint(feed.parse_responses(filtered_df))
    _write_rejects(parsed_df, report_date, output)
    return get_lookback_transactions(
        feed.transaction_records(parsed_df), portfolios, report_date
    )


def load_inputs_from_feeds(
    inputs: Inputs, report_date: date
) -> tuple[Inputs, DataFrame]:
    """Return ``inputs`` with feed-sourced holdings and transactions, and the rejected responses."""
    endpoint = F.col("endpoint")
    is_snapshot = (endpoint == feed.POSITIONS) & (F.col("request_date") == report_date)
    responses_df = inputs["feed_responses"].filter(
        is_snapshot | (endpoint == feed.TRANSACTIONS)
    )
    parsed_df = stage(feed.parse_responses(responses_df))
    history_df = inputs["feed_transactions"]
    incoming_df = feed.transaction_records(parsed_df)
    feed_inputs = inputs.replacing(
        bond_holdings=as_holdings(feed.position_records(parsed_df)),
        bond_transactions=as_transactions(history_df, incoming_df, report_date),
    )
    return feed_inputs, feed.rejected_replies(parsed_df)


def _extract_requested_attributes(
    inputs: Inputs, report_date: date, output: JobOutput
) -> DataFrame:
    """Write the rejected responses and return the requested securities' attributes."""
    responses_df = feed.filter_responses(
        inputs["feed_responses"], feed.POSITIONS, report_date
    )
    parsed_df = checkpoint(feed.parse_responses(responses_df))
    attributes_df, _ = run_concurrently(
        inputs.spark,
        partial(
            requested_attributes,
            inputs["security_requests"],
            feed.position_records(parsed_df),
        ),
        partial(_write_rejects, parsed_df, report_date, output),
    )
    return attributes_df


def _format_csv_column(field: StructField) -> Column:
    """Format a column for CSV. Infinities become ``1e999`` or ``-1e999`` so they round-trip."""
    value = F.col(field.name)
    if field.dataType != schemas.NUMBER:
        return value
    infinity_text = F.when(value == math.inf, "1e999").when(
        value == -math.inf, "-1e999"
    )
    return infinity_text.otherwise(value.cast("string"))


def _write_rejects(opened: DataFrame, report_date: date, output: JobOutput) -> None:
    output.replace(
        build_partition_path(REJECTED_RESPONSES, report_date),
        feed.rejected_replies(opened),
    )
