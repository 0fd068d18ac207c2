"""Build report tables and sections for the strategy portfolios from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.config import ACCOUNTS, ALL_PORTFOLIOS, DEFAULT_REPORT_DATE
from tranchebook.operators.portfolios import aggregate_by_view
from tranchebook.plans import activity, extracts
from tranchebook.plans.book import Book
from tranchebook.plans.holdings import as_position_totals, build_holding_measures
from tranchebook.plans.ledger import build_face_measures
from tranchebook.plans.master import CHOSEN_RATING_COLUMNS
from tranchebook.plans.report import build_section_report
from tranchebook.scratch import checkpoint
from tranchebook.sources import feed
from tranchebook.sources.tables import Inputs


def security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every known security with its attributes, chosen rating, agency and tranche."""
    return Book.open(spark, data_dir).master


def enriched_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every open lot with its portfolio name, manager, tranche and bands."""
    return Book.open(spark, data_dir).positions


def transaction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its portfolio name, type and formatted dates."""
    return Book.open(spark, data_dir).ledger


def manager_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manager section: every manager in the master, with or without holdings."""
    return build_section_report(Book.open(spark, data_dir), "managers").select(
        "manager", "line_no"
    )


def paydown_report(
    spark: SparkSession, data_dir: str, view: str = ALL_PORTFOLIOS
) -> DataFrame:
    """Return the section for maturities, paydowns, redemptions and calls."""
    return build_section_report(Book.open(spark, data_dir), "paydowns", view)


def sale_report(
    spark: SparkSession, data_dir: str, view: str = ALL_PORTFOLIOS
) -> DataFrame:
    """Return the sale section: one line per security, trade date and price."""
    return build_section_report(Book.open(spark, data_dir), "sales", view)


def purchase_report(
    spark: SparkSession, data_dir: str, view: str = ALL_PORTFOLIOS
) -> DataFrame:
    """Return the purchase section: one line per security, trade date and price."""
    return build_section_report(Book.open(spark, data_dir), "purchases", view)


def tranche_section(
    spark: SparkSession, data_dir: str, tranche: str = "BBB", view: str = ALL_PORTFOLIOS
) -> DataFrame:
    """Return the holdings section for one rating tranche."""
    return build_section_report(
        Book.open(spark, data_dir), f"holdings_{tranche.lower()}", view
    )


def holdings_all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate face and market value per security for every portfolio view."""
    book = Book.open(spark, data_dir)
    lots = book.lots.filter(F.col("cusip").isNotNull())
    totals_by_view = aggregate_by_view(
        lots, "cusip", build_holding_measures(), book.portfolios
    )
    return as_position_totals(totals_by_view, book.rated, book.profile)


def activity_all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paydown, sale and purchase face per security, by account and overall."""
    book = Book.open(spark, data_dir, ACCOUNTS)
    transactions = book.transactions.filter(F.col("cusip").isNotNull())
    return aggregate_by_view(
        transactions, "cusip", build_face_measures(), book.portfolios
    )


def paydown_weighted_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity-weighted coupon for each line of the paydown section."""
    return activity.compute_weighted_coupons(Book.open(spark, data_dir).transactions)


def trade_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cash paid and received per security, by portfolio and overall."""
    return activity.aggregate_proceeds_by_view(Book.open(spark, data_dir).transactions)


def positions_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Return the positions dated exactly ``as_of`` from the stored feed history."""
    book = Book.open(spark, data_dir)
    return extracts.get_position_snapshot(
        book.inputs["feed_positions"], book.portfolios, as_of
    )


def transactions_window(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the latest version of each uncancelled feed transaction in the lookback period."""
    book = Book.open(spark, data_dir)
    active_transactions = extracts.exclude_cancelled(
        extracts.get_latest_versions(book.inputs["feed_transactions"])
    )
    return extracts.get_lookback_transactions(
        active_transactions, book.portfolios, report_date
    )


def master_from_feed_extract(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Build the security master from the feed's attribute extract instead of the manual file."""
    inputs = Inputs(spark, data_dir)
    responses = feed.filter_responses(
        inputs["feed_responses"], feed.POSITIONS, report_date
    )
    positions = feed.position_records(feed.parse_responses(responses))
    extract = extracts.requested_attributes(inputs["security_requests"], positions)
    book = Book(
        inputs.replacing(bond_attributes=checkpoint(extracts.as_attributes(extract)))
    )
    return book.master.select(
        "cusip",
        F.col("attribute_cusip").isNotNull().alias("has_attributes"),
        "manager",
        "issuer_name",
        F.col("wal").cast("double").alias("wal"),
        "implied_dm",
        "market_price",
        *CHOSEN_RATING_COLUMNS,
    ).distinct()
