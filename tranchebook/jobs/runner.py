"""Running the month-end jobs by name."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.config import (
    ACCOUNTS,
    ALL_PORTFOLIOS,
    LEGACY,
    STRATEGY,
    Measure,
    ReportProfile,
)
from tranchebook.functions.dates import date_stamp, parse_report_date
from tranchebook.jobs import extracts
from tranchebook.jobs.reports import FailurePolicy, publish_report
from tranchebook.plans.book import Book
from tranchebook.plans.shared import SharedResultCache
from tranchebook.plans.template import build_report_templates
from tranchebook.session import run_concurrently
from tranchebook.sinks.output import StoredOutput
from tranchebook.sources.tables import Inputs


@dataclass(frozen=True)
class ReportOptions:
    """Options for a single report run.

    Attributes:
        view: The portfolio name to compute totals for, or all portfolios.
        stop_on: The data quality checks that fail the run.
        csv: Whether to also export the sections as CSV.
        template: The column labels to export, keyed by section name. Implies ``csv``.
        extra_measures: Measures to include in addition to the default columns.
    """

    view: str = ALL_PORTFOLIOS
    stop_on: FailurePolicy = FailurePolicy()
    csv: bool = False
    template: Mapping[str, Sequence[str]] | None = None
    extra_measures: tuple[Measure, ...] = ()


Job = Callable[[Inputs, date, str | None, ReportOptions], dict[str, StoredOutput]]


def _run_report(
    profile: ReportProfile,
    inputs: Inputs,
    day: date,
    output_dir: str | None,
    options: ReportOptions,
    side_tables: Mapping[str, DataFrame] | None = None,
    shared: SharedResultCache | None = None,
) -> dict[str, StoredOutput]:
    book = Book(inputs, replace(profile, extra_measures=options.extra_measures))
    export_csv = options.csv or options.template is not None
    templates = (
        build_report_templates(book.profile, options.template) if export_csv else ()
    )
    return publish_report(
        book,
        day,
        output_dir,
        options.view,
        options.stop_on,
        templates,
        side_tables,
        shared,
    )


def _run_feed_report(
    inputs: Inputs, day: date, output_dir: str | None, options: ReportOptions
) -> dict[str, StoredOutput]:
    feed_inputs, rejects_df = extracts.load_inputs_from_feeds(inputs, day)
    side_tables = {extracts.REJECTED_RESPONSES: rejects_df}
    return _run_report(
        extracts.FEED_REPORT, feed_inputs, day, output_dir, options, side_tables
    )


def _run_attribute_extract(
    inputs: Inputs, day: date, output_dir: str | None, _
) -> dict[str, StoredOutput]:
    return {extracts.EXTRACT: extracts.extract_attributes(inputs, day, output_dir)[1]}


def _run_attribute_file_export(
    inputs: Inputs, day: date, output_dir: str | None, _
) -> dict[str, StoredOutput]:
    return {extracts.EXTRACT: extracts.export_attribute_file(inputs, day, output_dir)}


# These reports read the input tables unchanged, so they can share intermediate results.
_TABLE_REPORTS = (STRATEGY, ACCOUNTS, LEGACY)

MONTH_END_JOBS: dict[str, Job] = {
    **{profile.name: partial(_run_report, profile) for profile in _TABLE_REPORTS},
    extracts.ATTRIBUTE_EXTRACT: _run_attribute_extract,
}
JOBS = MONTH_END_JOBS | {
    extracts.FEED_REPORT.name: _run_feed_report,
    extracts.ATTRIBUTE_FILE: _run_attribute_file_export,
}


def run_jobs(
    spark: SparkSession,
    names: Sequence[str],
    input_dir: str,
    output_dir: str,
    date_text: str | None = None,
    options: ReportOptions = ReportOptions(),
    **table_overrides: DataFrame,
) -> DataFrame:
    """Run the named jobs for a ``yyyy/MM/dd`` date (default: today) and return a manifest.

    The manifest has one row per output, with its row count. Each job writes to a subdirectory
    named after the job. Job names and the date are validated before anything is written.
    ``table_overrides`` are used instead of the tables with the same names in ``input_dir``.
    """
    if not names or not set(names) <= set(JOBS):
        raise ValueError(f"Cannot run {list(names)}; choose from {', '.join(JOBS)}")
    report_date = parse_report_date(date_text)
    inputs = Inputs(spark, input_dir, **table_overrides)
    jobs = {
        name: partial(JOBS[name], inputs, report_date, output_dir, options)
        for name in names
    }
    profiles = [profile for profile in _TABLE_REPORTS if profile.name in jobs]
    cache = SharedResultCache(profiles)
    jobs |= {
        profile.name: partial(jobs[profile.name], shared=cache) for profile in profiles
    }
    manifest_dfs = [
        output.rows.select(
            F.lit(job_name).alias("job_name"),
            F.lit(output_name).alias("output_name"),
            F.lit(date_stamp(report_date)).alias("date_stamp"),
            F.count("*").alias("row_count"),
            F.lit(output.path).alias("output_path"),
        )
        for job_name, outputs in zip(jobs, run_concurrently(spark, *jobs.values()))
        for output_name, output in outputs.items()
    ]
    return reduce(DataFrame.unionByName, manifest_dfs)
