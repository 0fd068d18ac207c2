"""Single-call entry points that run the batch jobs on a directory of input tables.

Each job writes its results under ``output_dir``, or to a new scratch directory if none is given.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.config import (
    ACCOUNTS,
    ALL_PORTFOLIOS,
    DEFAULT_REPORT_DATE,
    LEGACY,
    STRATEGY,
    Measure,
)
from tranchebook.functions.numbers import total, totals
from tranchebook.functions.ratings import AGENCIES, TRANCHES
from tranchebook.jobs import (
    backfill,
    exports,
    extracts,
    intake,
    merges,
    reports,
    runner,
)
from tranchebook.jobs.reports import REPORT, FailurePolicy
from tranchebook.operators.joins import lookup
from tranchebook.plans.activity import OPTIONAL_MEASURES
from tranchebook.plans.book import Book
from tranchebook.plans.report import stacked_report
from tranchebook.plans.template import unpivot_report_cells, build_report_templates
from tranchebook.scratch import new_scratch_path
from tranchebook.session import run_concurrently
from tranchebook.sinks.output import JobOutput
from tranchebook.sources import feed
from tranchebook.sources.deliveries import (
    ATTRIBUTE_FILE_LAYOUT,
    HOLDINGS_FILE_LAYOUT,
    TRANSACTION_FILE_LAYOUT,
)
from tranchebook.sources.tables import Inputs, read_table

SALE_TEMPLATE = (
    "Cusip",
    "Issuer",
    "Security Description",
    "Trade Date",
    "Settle Date",
    "Sale Price",
    "Face Value",
    "Broker",
)

_TRADE_LABELS = (
    "Cusip",
    "Trade Date",
    "Sale Price",
    "Purchase Price",
    "Face Value",
    "Market Value",
)
_HOLDING_LABELS = (
    "Security Description",
    "Cusip",
    "NRSRO Rating",
    "WAL",
    "Current Face",
    "Market Value",
)
BRIEF_TEMPLATE = {
    "managers": ("Manager Name",),
    "paydowns": ("Type", "Cusip", "Issuer", "Settle Date", "Coupon Rate", "Face Value"),
    "sales": _TRADE_LABELS,
    "purchases": _TRADE_LABELS,
    **{f"holdings_{tranche.lower()}": _HOLDING_LABELS for tranche in TRANCHES},
}


def strategy_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    stop_on: FailurePolicy = FailurePolicy(),
) -> DataFrame:
    """Publish the twelve-section report for the strategy portfolios and return its rows."""
    book = Book.open(spark, data_dir)
    return reports.publish_report(book, report_date, output_dir, stop_on=stop_on)[
        REPORT
    ].rows


def accounts_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    stop_on: FailurePolicy = FailurePolicy(),
) -> DataFrame:
    """Publish the twelve-section report for the account portfolios and return its rows."""
    book = Book.open(spark, data_dir, ACCOUNTS)
    return reports.publish_report(book, report_date, output_dir, stop_on=stop_on)[
        REPORT
    ].rows


def legacy_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    stop_on: FailurePolicy = FailurePolicy(),
) -> DataFrame:
    """Publish the legacy strategy report, which trims ratings and lists only paydowns and calls."""
    book = Book.open(spark, data_dir, LEGACY)
    return reports.publish_report(book, report_date, output_dir, stop_on=stop_on)[
        REPORT
    ].rows


def selected_portfolio_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    view: str = "IG",
) -> DataFrame:
    """Publish the strategy report with totals for one portfolio name, without filtering rows."""
    book = Book.open(spark, data_dir)
    return reports.publish_report(book, report_date, output_dir, view)[REPORT].rows


def templated_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    view: str = ALL_PORTFOLIOS,
    template: Mapping[str, Sequence[str]] = BRIEF_TEMPLATE,
    extra_measures: Sequence[Measure] = tuple(OPTIONAL_MEASURES.values()),
) -> DataFrame:
    """Publish the strategy report with a template and extra measures, and return it unpivoted."""
    profile = replace(
        STRATEGY, name="templated_report", extra_measures=tuple(extra_measures)
    )
    templates = build_report_templates(profile, template)
    book = Book.open(spark, data_dir, profile)
    outputs = reports.publish_report(
        book, report_date, output_dir, view, templates=templates
    )
    return unpivot_report_cells(outputs[REPORT].rows, templates)


def report_from_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Publish the strategy report from the two feeds instead of holdings and transaction files."""
    job = runner.JOBS[extracts.FEED_REPORT.name]
    outputs = job(
        Inputs(spark, data_dir), report_date, output_dir, runner.ReportOptions()
    )
    return outputs[REPORT].rows


def all_views_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Publish the strategy report for every portfolio view in a single run."""
    return reports.publish_all_views(
        Book.open(spark, data_dir), report_date, output_dir
    )


def holdings_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    view: str = ALL_PORTFOLIOS,
    stop_on: FailurePolicy = FailurePolicy(),
) -> DataFrame:
    """Return the strategy portfolios' holdings by rating tranche, with face and market value."""
    book = Book.open(spark, data_dir)
    return reports.build_validated_holdings(
        book, report_date, output_dir, view, stop_on
    )


def per_account_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Publish a separate report for each account and return the size of each section."""
    book = Book.open(spark, data_dir, ACCOUNTS)
    return reports.compute_section_sizes(
        book, reports.publish_per_portfolio(book, report_date, output_dir)
    )


def template_section_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    section: str = "sales",
    labels: Sequence[str] = SALE_TEMPLATE,
) -> DataFrame:
    """Export one section of the strategy report as CSV, using a template's columns."""
    book = Book.open(spark, data_dir)
    return exports.export_section(book, section, labels, report_date, output_dir)


def report_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Export all twelve strategy report sections as labelled CSV and return their row counts."""
    book = Book.open(spark, data_dir)
    templates = build_report_templates(book.profile)
    output = JobOutput(spark, output_dir, book.profile.name)
    section_outputs = exports.export_report(
        stacked_report(book), templates, output, report_date
    )
    count_dfs = [
        section_output.rows.select(
            F.lit(name).alias("section"), F.count("*").alias("row_count")
        )
        for name, section_output in section_outputs.items()
    ]
    toc_df = exports.build_table_of_contents(spark, templates)
    toc_with_counts_df = toc_df.join(
        reduce(DataFrame.unionByName, count_dfs), "section"
    )
    return toc_with_counts_df.select(*toc_df.columns, "row_count")


def replace_detail_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    removed_code: str = "PF1",
) -> DataFrame:
    """Write detail tables for two days, rerun the second without one portfolio code, and return
    summary statistics for each date and table.
    """
    output_dir = output_dir or new_scratch_path(spark)
    book = Book.open(spark, data_dir)
    previous_date = report_date - timedelta(days=1)
    previous_outputs, _ = run_concurrently(
        spark,
        partial(reports.store_details, book, previous_date, output_dir),
        partial(reports.store_details, book, report_date, output_dir),
    )
    corrected_book = Book(book.inputs, portfolios=book.portfolios.without(removed_code))
    rerun_outputs = reports.store_details(corrected_book, report_date, output_dir)

    amount_cols = {
        "master": F.lit(0),
        "positions": "market_value",
        "ledger": "quantity",
    }
    summary_dfs = [
        output.rows.select(
            F.lit(day).alias("report_date"),
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("cusip").alias("securities"),
            total(amount_cols[table]).alias("amount"),
        )
        for day, outputs in (
            (previous_date, previous_outputs),
            (report_date, rerun_outputs),
        )
        for table, output in outputs.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def report_backfill_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the strategy report for every month end that has inbound files."""
    return backfill.backfill_reports(Inputs(spark, data_dir), output_dir)


def run_jobs_by_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_text: str | None = f"{DEFAULT_REPORT_DATE:%Y/%m/%d}",
    names: Sequence[str] = tuple(runner.MONTH_END_JOBS),
) -> DataFrame:
    """Run the three reports and the attribute extract, and return a manifest of their outputs."""
    return runner.run_jobs(
        spark, names, data_dir, output_dir or new_scratch_path(spark), date_text
    )


def attribute_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Write a CSV of the feed's attributes for every security on the request list."""
    attributes_df, _ = extracts.extract_attributes(
        Inputs(spark, data_dir), report_date, output_dir
    )
    return attributes_df


def attribute_file_from_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Export the attribute extract with the attribute file's headers and read it back."""
    return extracts.export_attribute_file(
        Inputs(spark, data_dir), report_date, output_dir
    ).rows


def transaction_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Extract the strategy portfolios' feed transactions for the lookback period."""
    book = Book.open(spark, data_dir)
    responses_df = book.inputs["feed_responses"]
    return extracts.extract_transactions(
        responses_df, book.portfolios, report_date, output_dir
    )


def read_holdings_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_on_bad_dates: bool = False,
) -> DataFrame:
    """Ingest the inbound holdings workbooks into one typed table."""
    files_df = read_table(spark, data_dir, "inbound_files")
    return intake.ingest_files(
        files_df, HOLDINGS_FILE_LAYOUT, "xlsx", output_dir, stop_on_bad_dates
    )


def read_transaction_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_on_bad_dates: bool = False,
) -> DataFrame:
    """Ingest the inbound transaction workbooks into one typed table, preserving row order."""
    files_df = read_table(spark, data_dir, "inbound_files")
    return intake.ingest_files(
        files_df, TRANSACTION_FILE_LAYOUT, "xlsx", output_dir, stop_on_bad_dates
    )


def read_attribute_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_on_bad_dates: bool = False,
) -> DataFrame:
    """Ingest the inbound attribute workbooks into one typed table."""
    files_df = read_table(spark, data_dir, "inbound_files")
    return intake.ingest_files(
        files_df, ATTRIBUTE_FILE_LAYOUT, "xlsx", output_dir, stop_on_bad_dates
    )


def read_attribute_csvs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_on_bad_dates: bool = False,
) -> DataFrame:
    """Ingest the inbound attribute CSV files into one typed table."""
    files_df = read_table(spark, data_dir, "inbound_files")
    df = intake.ingest_files(
        files_df, ATTRIBUTE_FILE_LAYOUT, "csv", output_dir, stop_on_bad_dates
    )
    return df.drop("row_no")


def input_file_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine unusable inbound files, recording the rejection reason for each."""
    return intake.quarantine_files(
        read_table(spark, data_dir, "inbound_files"), output_dir
    )


def feed_response_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed responses that yield no data, including bodies, and return the reasons."""
    parsed_df = feed.parse_responses(read_table(spark, data_dir, "feed_responses"))
    output = JobOutput(spark, output_dir, "reply_validation")
    rejects_df = output.replace(
        extracts.REJECTED_RESPONSES, feed.rejected_replies(parsed_df)
    )
    return rejects_df.select(
        "response_id", "endpoint", "request_date", "http_status", "reason"
    )


def feed_transaction_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each transaction's current version, upsert the feed responses, and return the table."""
    inputs = Inputs(spark, data_dir)
    store = merges.TransactionStore(spark, output_dir)
    store.start_from(inputs["feed_transactions"])
    outcomes_df = store.merge(
        feed.transaction_records(feed.parse_responses(inputs["feed_responses"]))
    )
    return (
        store.read()
        .drop("security_desc", "maturity_date", "coupon_rate", "broker_abbr")
        .join(outcomes_df, "txn_num", "left")
        .fillna({"outcome": "kept"})
    )


def feed_snapshot_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the position history, merge the incoming snapshots, and summarise each slice."""
    inputs = Inputs(spark, data_dir)
    history = merges.PositionHistory(spark, output_dir)
    history.start_from(inputs["feed_positions"])
    outcomes_df = history.merge(
        feed.position_records(feed.parse_responses(inputs["feed_responses"]))
    )
    slice_stats_df = (
        history.read()
        .groupBy(*history.SLICE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("security_id").alias("securities"),
            *totals("current_face"),
        )
    )
    return (
        lookup(slice_stats_df, outcomes_df, history.SLICE)
        .fillna({"outcome": "kept"})
        .select(*history.SLICE, "outcome", "row_count", "securities", "current_face")
    )


def attribute_refresh_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Load the attributes, refresh them from one day's positions feed, and return the table."""
    inputs = Inputs(spark, data_dir)
    store = merges.AttributeStore(spark, output_dir)
    store.start_from(inputs["bond_attributes"])
    responses_df = feed.filter_responses(
        inputs["feed_responses"], feed.POSITIONS, report_date
    )
    store.merge(feed.position_records(feed.parse_responses(responses_df)))
    return store.read().select(
        "attribute_cusip",
        "manager",
        "issuer_name",
        *AGENCIES,
        "implied_dm",
        "market_price",
        "vintage",
        "collateral_type",
        "par_sub",
        "outcome",
    )
