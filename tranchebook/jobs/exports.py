"""CSV export of report sections for use in spreadsheets."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.config import ALL_PORTFOLIOS
from tranchebook.plans.book import Book
from tranchebook.plans.report import build_section_report
from tranchebook.plans.template import Template
from tranchebook.session import run_concurrently
from tranchebook.sinks.output import JobOutput, StoredOutput, build_partition_path


def export_section(
    book: Book,
    section: str,
    labels: Sequence[str],
    report_date: date,
    output_dir: str | None,
    view: str = ALL_PORTFOLIOS,
) -> DataFrame:
    """Write one section as CSV with ``labels`` as headers, and return its formatted lines."""
    template = Template(book.profile, section, labels)
    lines_df = template.lay_out(build_section_report(book, section, view))
    _write(
        lines_df,
        template,
        JobOutput(book.spark, output_dir, book.profile.name),
        report_date,
        view,
    )
    return lines_df


def export_report(
    report_df: DataFrame,
    templates: Sequence[Template],
    output: JobOutput,
    report_date: date,
    view: str = ALL_PORTFOLIOS,
) -> dict[str, StoredOutput]:
    """Write each template's section as CSV, and a ``contents`` file with the sections' titles.

    ``report_df`` must come directly from ``stacked_report``, because its rows are not re-sorted.
    """
    if not templates:
        return {}

    def write_section(template: Template) -> tuple[str, StoredOutput]:
        lines_df = template.lay_out(
            report_df.filter(F.col("section_no") == template.section.number)
        )
        return template.section.name, _write(
            lines_df, template, output, report_date, view
        )

    contents_df = build_table_of_contents(output.spark, templates)
    output.replace_csv(build_partition_path("contents", report_date, view), contents_df)
    return dict(
        run_concurrently(
            output.spark, *[partial(write_section, template) for template in templates]
        )
    )


def build_table_of_contents(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return one row per template with its section number, name and title."""
    entries = [
        F.struct(
            F.lit(template.section.number).alias("section_no"),
            F.lit(template.section.name).alias("section"),
            F.lit(template.section.title).cast("string").alias("title"),
        )
        for template in templates
    ]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*entries)))


def _write(
    lines_df: DataFrame,
    template: Template,
    output: JobOutput,
    report_date: date,
    view: str,
) -> StoredOutput:
    partition_path = build_partition_path(
        f"{template.section.name}_export", report_date, view
    )
    return output.replace_csv(partition_path, template.labelled(lines_df))
