"""Publishing month-end reports.

A run writes tables partitioned by ``date_stamp=<yyyyMMdd>``: ``master``, ``positions``,
``ledger``, ``issue_date_rejects`` and ``report``. ``report`` is also partitioned by view and sorted
by section and line, so reading one section skips the other sections' files. All tables are then
published atomically, so a failed rerun leaves the previously published report intact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.config import ALL_PORTFOLIOS
from tranchebook.errors import raise_if_not_empty
from tranchebook.functions.numbers import total
from tranchebook.jobs.exports import export_report
from tranchebook.plans.book import Book
from tranchebook.plans.holdings import find_invalid_issue_dates
from tranchebook.plans.positions import enrich_positions
from tranchebook.plans.report import (
    validate_view,
    holdings_by_tranche,
    build_report_for_all_views,
    stacked_report,
)
from tranchebook.plans.sections import build_report_sections
from tranchebook.plans.shared import SharedResultCache
from tranchebook.plans.template import Template
from tranchebook.quality.attributes import conflicts
from tranchebook.session import run_concurrently
from tranchebook.sinks.output import JobOutput, StoredOutput, build_partition_path
from tranchebook.sinks.publishing import Publisher

REPORT = "report"
DETAILS = "details"
ISSUE_DATE_REJECTS = "issue_date_rejects"


@dataclass(frozen=True)
class FailurePolicy:
    """Data quality checks that fail a run before it overwrites anything. All are off by default."""

    bad_dates: bool = False
    conflicts: bool = False

    def check(self, book: Book) -> None:
        """Raise :class:`tranchebook.errors.DataQualityError` if ``book`` fails an enabled check."""
        if self.bad_dates:
            raise_if_not_empty(issue_date_rejects(book), "invalid issue dates")
        if self.conflicts:
            raise_if_not_empty(
                conflicts(book.inputs["bond_attributes"], book.by),
                "attribute conflicts",
            )


def issue_date_rejects(book: Book) -> DataFrame:
    """Return the invalid issue dates, which the book's report leaves blank."""
    return book.reuse(
        ISSUE_DATE_REJECTS, find_invalid_issue_dates(book.lots, book.rated, book.by)
    )


def store_details(
    book: Book, report_date: date, output_dir: str | None
) -> dict[str, StoredOutput]:
    """Overwrite the master, positions and ledger partitions for ``report_date`` only."""
    publisher = Publisher(book.spark, output_dir, book.profile.name)
    run = publisher.new_run()
    detail_outputs = _write_detail_tables(book, report_date, run)
    publisher.publish(run, build_partition_path(DETAILS, report_date))
    return detail_outputs


def publish_report(
    book: Book,
    report_date: date,
    output_dir: str | None,
    view: str = ALL_PORTFOLIOS,
    stop_on: FailurePolicy = FailurePolicy(),
    templates: Sequence[Template] = (),
    side_tables: Mapping[str, DataFrame] | None = None,
    shared: SharedResultCache | None = None,
) -> dict[str, StoredOutput]:
    """Publish the twelve report sections, their detail tables and the issue date rejects.

    ``report_date`` sets the output partition and does not filter rows. Sections in ``templates``
    are also exported as CSV, and ``side_tables`` are written unchanged. A rerun replaces all
    outputs atomically. Reports that run together on the same inputs pass the same ``shared`` cache.
    """
    validate_view(book, view)
    stop_on.check(book)
    book = book.staged(shared)
    publisher = Publisher(book.spark, output_dir, book.profile.name)
    run = publisher.new_run()
    report_path = build_partition_path(REPORT, report_date, view)

    def write_sections() -> dict[str, StoredOutput]:
        report_df = stacked_report(book, view)
        outputs = {
            REPORT: StoredOutput(
                run.path(report_path), run.replace(report_path, report_df)
            )
        }
        return outputs | export_report(report_df, templates, run, report_date, view)

    extra_tables = {ISSUE_DATE_REJECTS: issue_date_rejects(book), **(side_tables or {})}
    section_outputs, detail_outputs, *_ = run_concurrently(
        book.spark,
        write_sections,
        partial(_write_detail_tables, book, report_date, run),
        *[
            partial(run.replace, build_partition_path(name, report_date), df)
            for name, df in extra_tables.items()
        ],
    )
    publisher.publish(run, report_path)
    return detail_outputs | section_outputs


def read_published(
    spark: SparkSession,
    output_dir: str,
    job: str,
    report_date: date,
    table: str = REPORT,
    view: str = ALL_PORTFOLIOS,
) -> DataFrame:
    """Read the report, or another ``table``, from the current release for a date and view."""
    report_path = build_partition_path(REPORT, report_date, view)
    release = Publisher(spark, output_dir, job).current(report_path)
    if release is None:
        raise FileNotFoundError(f"{job} has published no {report_path} in {output_dir}")
    partition_path = (
        report_path if table == REPORT else build_partition_path(table, report_date)
    )
    return spark.read.parquet(release.run.path(partition_path))


def publish_all_views(
    book: Book, report_date: date, output_dir: str | None
) -> DataFrame:
    """Publish the report sections for every portfolio view using a single sort."""
    partition_path = build_partition_path("report_per_view", report_date)
    return _publish_table(
        book, output_dir, partition_path, build_report_for_all_views(book), "view"
    )


def build_validated_holdings(
    book: Book,
    report_date: date,
    output_dir: str | None,
    view: str = ALL_PORTFOLIOS,
    stop_on: FailurePolicy = FailurePolicy(),
) -> DataFrame:
    """Build only the eight holdings sections and write their invalid issue dates as rejects."""
    stop_on.check(book)
    output = JobOutput(book.spark, output_dir, book.profile.name)
    book.prepare("bond_holdings")
    rejects_df = issue_date_rejects(book)
    holdings_df, _ = run_concurrently(
        book.spark,
        partial(holdings_by_tranche, book, view),
        partial(
            output.replace,
            build_partition_path(ISSUE_DATE_REJECTS, report_date),
            rejects_df,
        ),
    )
    return holdings_df


def publish_per_portfolio(
    book: Book, report_date: date, output_dir: str | None
) -> DataFrame:
    """Publish one report per portfolio name, containing only that portfolio's rows and totals.

    All reports are built in a single pass over the inputs and partitioned by portfolio name.
    """
    reports_df = stacked_report(
        book, editions={"portfolio_name": book.portfolios.names}
    )
    partition_path = build_partition_path("report_per_portfolio", report_date)
    return _publish_table(
        book, output_dir, partition_path, reports_df, "portfolio_name"
    )


def compute_section_sizes(book: Book, reports_df: DataFrame) -> DataFrame:
    """Return the line count, security count and total face value per portfolio and section.

    ``reports_df`` is the output of :func:`publish_per_portfolio`.
    """
    section_keys = ["portfolio_name", "section_no"]
    section_numbers = [
        section.number for section in build_report_sections(book.profile)
    ]
    all_sections_df = (
        book.spark.range(0, 1, numPartitions=1)
        .select(F.explode(F.lit(book.portfolios.names)).alias("portfolio_name"))
        .withColumn("section_no", F.explode(F.lit(section_numbers)))
        .withColumns({"lines": F.lit(0), "has_placeholder": F.lit(False)})
    )
    # Each row repeats its security's total face value, so take it once to avoid double counting.
    per_security_df = reports_df.groupBy(*section_keys, "cusip").agg(
        F.count_if(~F.col("is_placeholder")).alias("lines"),
        F.max(F.coalesce("face_value", "current_face")).alias("face"),
        F.bool_or("is_placeholder").alias("has_placeholder"),
    )
    return (
        per_security_df.unionByName(all_sections_df, allowMissingColumns=True)
        .groupBy(section_keys)
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("cusip").alias("securities"),
            total("face").alias("face"),
            F.bool_or("has_placeholder").alias("has_placeholder"),
        )
    )


def write_details(
    book: Book, write: Callable[[str, DataFrame], StoredOutput]
) -> dict[str, StoredOutput]:
    """Write the three detail tables with ``write``. Positions are built from the written master."""

    def write_master_and_positions() -> dict[str, StoredOutput]:
        master_output = write("master", book.master)
        positions_df = enrich_positions(
            book.lots, master_output.rows, book.crowded, book.profile, book.by
        )
        return {"master": master_output, "positions": write("positions", positions_df)}

    outputs, ledger_output = run_concurrently(
        book.spark, write_master_and_positions, partial(write, "ledger", book.ledger)
    )
    return outputs | {"ledger": ledger_output}


def _write_detail_tables(
    book: Book, report_date: date, output: JobOutput
) -> dict[str, StoredOutput]:
    def write_partition(table: str, rows: DataFrame) -> StoredOutput:
        partition_path = build_partition_path(table, report_date)
        return StoredOutput(
            output.path(partition_path), output.replace(partition_path, rows)
        )

    return write_details(book, write_partition)


def _publish_table(
    book: Book, output_dir: str | None, name: str, rows: DataFrame, partition_col: str
) -> DataFrame:
    publisher = Publisher(book.spark, output_dir, book.profile.name)
    run = publisher.new_run()
    written_df = run.replace(name, rows, [partition_col])
    publisher.publish(run, name)
    return written_df
