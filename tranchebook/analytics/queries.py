"""Entry points that run each analysis on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tranchebook.analytics import (
    activity,
    changes,
    exposure,
    issuers,
    lots,
    ratings,
    trading,
)
from tranchebook.config import ACCOUNTS, DEFAULT_REPORT_DATE, FIRM_WIDE
from tranchebook.plans.book import Book
from tranchebook.plans.master import managers
from tranchebook.sources.tables import Inputs


def template_summary_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strategy report summary: each view's total and six breakdowns."""
    return exposure.summarize_exposure(Book.open(spark, data_dir).exposures)


def exposure_by_tranche(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return face, value, cost and value share by tranche, per strategy portfolio and overall."""
    return exposure.aggregate_by_tranche(Book.open(spark, data_dir).exposures)


def exposure_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposure and rank of every listed manager, per strategy portfolio and overall."""
    book = Book.open(spark, data_dir)
    return exposure.aggregate_by_manager(
        book.exposures, managers(book.rated), book.portfolios
    )


def manager_tranche_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the strategy portfolios' market value to manager rows and tranche columns."""
    return exposure.pivot_manager_by_tranche(Book.open(spark, data_dir).exposures)


def exposure_by_wal_and_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure by average-life band and coupon band, per strategy portfolio and overall."""
    return exposure.aggregate_by_wal_and_coupon(Book.open(spark, data_dir).exposures)


def exposure_by_collateral_and_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each strategy portfolio by collateral type and vintage, with subtotals and shares."""
    return exposure.rollup_by_collateral_and_vintage(
        Book.open(spark, data_dir).exposures
    )


def portfolio_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value-weighted coupon, yield, spread, WAL and DM by strategy portfolio and tranche."""
    return exposure.compute_weighted_metrics(Book.open(spark, data_dir).exposures)


def account_gains_by_investment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value, cost and unrealized gains and losses per account and investment type."""
    return lots.compute_gains_by_investment_type(
        Book.open(spark, data_dir, ACCOUNTS).lots
    )


def top_issuer_concentration(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each portfolio's largest issuers, with individual and cumulative shares."""
    return lots.get_top_issuers(Book.open(spark, data_dir, FIRM_WIDE).lots, count)


def maturity_and_call_ladder(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return each portfolio's maturing and newly callable face per upcoming quarter."""
    book = Book.open(spark, data_dir, FIRM_WIDE)
    return lots.build_maturity_ladder(
        book.lots, book.inputs["bond_attributes"], report_date
    )


def portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlap in holdings between each pair of portfolios."""
    return lots.compute_portfolio_overlap(Book.open(spark, data_dir, FIRM_WIDE).lots)


def portfolio_cashflow_yield(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the yield that discounts each portfolio's scheduled cash flows to its market value."""
    return lots.compute_cashflow_yields(
        Book.open(spark, data_dir, FIRM_WIDE).lots, report_date
    )


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group securities into families by shared issuer names, with each family's exposure."""
    inputs = Inputs(spark, data_dir)
    return issuers.find_issuer_families(
        inputs["bond_holdings"], inputs["bond_attributes"]
    )


def lookback_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals over each month end's lookback period, per strategy portfolio and type."""
    return activity.compute_lookback_totals(Book.open(spark, data_dir).transactions)


def additive_activity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strategy portfolios' activity as additive lines that reconcile to the ledger."""
    return activity.build_additive_lines(Book.open(spark, data_dir).transactions)


def monthly_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly purchases, sales, paydowns and calls per portfolio, with the running net."""
    return activity.summarize_monthly_activity(
        Book.open(spark, data_dir, FIRM_WIDE).transactions
    )


def approx_traded_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct securities each portfolio traded, per month and overall."""
    return activity.estimate_distinct_securities(
        Book.open(spark, data_dir, FIRM_WIDE).transactions
    )


def approx_trade_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade price quantiles for the strategy portfolios, per tranche and side."""
    book = Book.open(spark, data_dir)
    return activity.estimate_price_quantiles(book.transactions, book.rated)


def approx_busiest_securities(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the securities with the most transactions in every portfolio."""
    most_active = activity.get_most_active_securities(
        Book.open(spark, data_dir, FIRM_WIDE).transactions, count
    )
    return most_active.withColumnRenamed("bookings", "approx_count")


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return securities whose report section depends on rating agency precedence."""
    inputs = Inputs(spark, data_dir)
    return ratings.find_split_ratings(inputs["bond_attributes"], inputs.rating_scale)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's rating validity periods for point-in-time lookups."""
    inputs = Inputs(spark, data_dir)
    return ratings.build_rating_periods(inputs["feed_positions"], inputs.rating_scale)


def rating_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tranche transition counts and probabilities between consecutive snapshots."""
    inputs = Inputs(spark, data_dir)
    return ratings.build_migration_matrix(inputs["feed_positions"], inputs.rating_scale)


def projected_tranche_exposure(
    spark: SparkSession, data_dir: str, steps: int = 12
) -> DataFrame:
    """Project the strategy portfolios' tranche exposure from historical rating migration."""
    book = Book.open(spark, data_dir)
    matrix = ratings.build_migration_matrix(
        book.inputs["feed_positions"], book.inputs.rating_scale
    )
    return ratings.project_exposure(book.exposures, matrix, steps)


def trades_against_last_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with the latest market price before its trade date."""
    inputs = Inputs(spark, data_dir)
    return trading.join_prior_snapshot_price(
        inputs["bond_transactions"], inputs["feed_positions"]
    )


def cross_portfolio_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities sold by one portfolio and bought by another at the same date and price."""
    return trading.find_cross_trades(Book.open(spark, data_dir, FIRM_WIDE).transactions)


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the realized gain of each sale, matching face to purchases in FIFO order."""
    return trading.compute_fifo_gains(
        Book.open(spark, data_dir, FIRM_WIDE).transactions
    )


def market_value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each portfolio's month-to-month value change to entries, exits, face and price."""
    book = Book.open(spark, data_dir, FIRM_WIDE)
    return changes.compute_value_bridge(book.inputs["feed_positions"], book.portfolios)


def closed_month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed-month activity restated by late bookings, amendments and cancellations."""
    book = Book.open(spark, data_dir, FIRM_WIDE)
    return changes.find_restatements(book.inputs["feed_transactions"], book.portfolios)
