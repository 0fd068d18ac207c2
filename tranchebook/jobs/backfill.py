"""Backfill reports for past month ends directly from their inbound files."""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tranchebook.config import ALL_PORTFOLIOS, STRATEGY, ReportProfile
from tranchebook.errors import raise_if_not_empty
from tranchebook.functions.dates import DATE_STAMP_FORMAT, date_literals, date_stamp
from tranchebook.jobs.intake import DATE_REJECTS, QUARANTINE
from tranchebook.jobs.reports import (
    ISSUE_DATE_REJECTS,
    REPORT,
    FailurePolicy,
    issue_date_rejects,
    write_details,
)
from tranchebook.plans.book import Book
from tranchebook.plans.report import REPORT_SCHEMA, stacked_report
from tranchebook.scratch import stage
from tranchebook.session import run_concurrently
from tranchebook.sinks.output import (
    DATE_STAMP,
    JobOutput,
    StoredOutput,
    build_partition_path,
    create_empty_dataframe,
)
from tranchebook.sinks.publishing import Publisher
from tranchebook.sources import deliveries, schemas
from tranchebook.sources.tables import Inputs


def backfill_reports(
    inputs: Inputs,
    output_dir: str | None,
    profile: ReportProfile = STRATEGY,
    stop_on: FailurePolicy = FailurePolicy(),
    dates_per_pass: int = 60,
) -> DataFrame:
    """Publish missing or stale reports and return the reports for all dates in ``inbound_files``.

    The job name is ``<profile>_backfill``. A report is stale if its source files or the
    configuration have changed since it was published. Dates are processed in batches of
    ``dates_per_pass``. Each batch is built by a single plan and published only after all its
    tables are written, so a failure loses at most one batch of work.
    """
    publisher = Publisher(inputs.spark, output_dir, f"{profile.name}_backfill")
    digests = _compute_source_digests(inputs, profile)
    partition_paths = {
        day: build_partition_path(REPORT, day, ALL_PORTFOLIOS)
        for day in sorted(digests)
    }
    pending_dates = [
        day
        for day, partition_path in partition_paths.items()
        if (release := publisher.current(partition_path)) is None
        or release.source_digest != digests[day]
    ]
    for batch_start in range(0, len(pending_dates), dates_per_pass):
        run, dates = (
            publisher.new_run(),
            pending_dates[batch_start : batch_start + dates_per_pass],
        )
        _write_reports_for_dates(inputs, dates, run, profile, stop_on)
        for day in dates:
            publisher.publish(run, partition_paths[day], digests[day])

    dates_by_path = defaultdict(list)
    for day, partition_path in partition_paths.items():
        dates_by_path[publisher.current(partition_path).run.path(REPORT)].append(day)
    read_schema = StructType(
        [*schemas.columns(date_stamp=schemas.TEXT), *REPORT_SCHEMA]
    )
    report_dfs = [
        _filter_by_dates(
            inputs.spark.read.schema(read_schema)
            .parquet(path)
            .select(read_schema.names),
            dates,
        )
        for path, dates in dates_by_path.items()
    ]
    return reduce(
        DataFrame.unionByName,
        report_dfs,
        _filter_by_dates(create_empty_dataframe(inputs.spark, read_schema), []),
    )


def _compute_source_digests(inputs: Inputs, profile: ReportProfile) -> dict[date, str]:
    """Return an order-independent digest of each date's undecoded files and the configuration."""
    book = Book(inputs, profile)
    configuration = (book.portfolios, sorted(inputs.rating_scale.items()))
    file_hash = F.xxhash64(*schemas.INBOUND_FILES.names).cast("decimal(20,0)")
    hash_sums = (
        inputs["inbound_files"].groupBy("file_date").agg(F.sum(file_hash)).collect()
    )
    return {
        day: hashlib.sha256(repr((hash_sum, configuration)).encode()).hexdigest()[:16]
        for day, hash_sum in hash_sums
    }


def _write_reports_for_dates(
    inputs: Inputs,
    dates: Sequence[date],
    run: JobOutput,
    profile: ReportProfile,
    stop_on: FailurePolicy,
) -> None:
    files_df = inputs["inbound_files"].filter(
        F.col("file_date").isin(date_literals(dates))
    )
    decoded_df = stage(deliveries.decode_files(files_df))
    dfs_by_table = {
        table: deliveries.build_table_rows(decoded_df, layout).drop(
            "file_name", "row_no"
        )
        for table, layout in deliveries.LAYOUT_BY_TABLE.items()
    }
    staged_dfs = run_concurrently(
        inputs.spark, *[partial(stage, df) for df in dfs_by_table.values()]
    )
    book = Book(
        inputs.replacing(**dict(zip(dfs_by_table, staged_dfs))),
        profile,
        by=["file_date"],
    )

    date_rejects_df = reduce(
        DataFrame.unionByName,
        [
            deliveries.find_unparseable_dates(decoded_df, layout)
            for layout in deliveries.LAYOUTS
        ],
    )
    if stop_on.bad_dates:
        raise_if_not_empty(date_rejects_df, "unreadable dates")
    stop_on.check(book)

    def write_table(table: str, rows: DataFrame) -> StoredOutput:
        stored_df = run.replace(table, _with_date_stamp(rows), [DATE_STAMP])
        return StoredOutput(run.path(table), _filter_by_dates(stored_df, dates))

    reports_df, *_ = run_concurrently(
        inputs.spark,
        partial(stacked_report, book, editions={"file_date": date_literals(dates)}),
        partial(write_details, book, write_table),
        partial(write_table, QUARANTINE, deliveries.get_rejected_files(decoded_df)),
        partial(write_table, DATE_REJECTS, date_rejects_df),
        partial(write_table, ISSUE_DATE_REJECTS, issue_date_rejects(book)),
    )
    output_df = _with_date_stamp(reports_df).withColumn("view", F.lit(ALL_PORTFOLIOS))
    run.replace(REPORT, output_df, [DATE_STAMP, "view"])


def _with_date_stamp(rows: DataFrame) -> DataFrame:
    """Replace ``file_date`` with the date stamp partition column."""
    date_stamp_col = F.date_format("file_date", DATE_STAMP_FORMAT)
    return rows.withColumn(DATE_STAMP, date_stamp_col).drop("file_date")


def _filter_by_dates(stored_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter to ``dates`` and convert the date stamp partition column back to ``file_date``."""
    filtered_df = stored_df.filter(
        F.col(DATE_STAMP).isin([date_stamp(day) for day in dates])
    )
    file_date = F.to_date(DATE_STAMP, DATE_STAMP_FORMAT).alias("file_date")
    return filtered_df.select(file_date, "*").drop(DATE_STAMP)
