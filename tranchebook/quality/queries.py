"""Entry points for running data quality checks on a directory of input tables.

Checks that write output use ``output_dir``, or a new scratch directory if none is given.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.config import DEFAULT_REPORT_DATE, FIRM_WIDE
from tranchebook.errors import raise_if_not_empty
from tranchebook.plans.book import Book
from tranchebook.plans.holdings import find_invalid_issue_dates
from tranchebook.quality import (
    attributes,
    identifiers,
    prices,
    reconciliation,
    transactions,
)
from tranchebook.scratch import checkpoint
from tranchebook.session import run_concurrently
from tranchebook.sinks.output import JobOutput
from tranchebook.sources import schemas
from tranchebook.sources.csv_files import REQUEST_HEADER
from tranchebook.sources.tables import Inputs, read_table


def attribute_conflicts(
    spark: SparkSession, data_dir: str, fail_on_conflict: bool = False
) -> DataFrame:
    """Return securities with conflicting attribute rows, raising on any if ``fail_on_conflict``.

    To fail a report run on conflicts, pass it ``StopOn(conflicts=True)``.
    """
    conflicts = attributes.conflicts(read_table(spark, data_dir, "bond_attributes"))
    if fail_on_conflict:
        raise_if_not_empty(conflicts, "attribute conflicts")
    return conflicts


def missing_attribute_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a CSV request list of held or traded securities that have no attributes."""
    book = Book.open(spark, data_dir, FIRM_WIDE)
    requests = checkpoint(
        attributes.undescribed(
            book.lots, book.transactions, book.inputs["bond_attributes"]
        )
    )
    output = JobOutput(spark, output_dir, "attribute_requests")
    output.replace_csv("requests", requests.withColumnRenamed("cusip", REQUEST_HEADER))
    return requests


def unmapped_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings missing from the rating scale, which silently default to tranche NR."""
    inputs = Inputs(spark, data_dir)
    return attributes.find_unlisted_ratings(
        inputs["bond_attributes"], inputs.rating_scale
    )


def issue_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid issue dates, which the strategy report leaves blank."""
    book = Book.open(spark, data_dir)
    return find_invalid_issue_dates(book.lots, book.rated)


def cusip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid CUSIPs in the three report inputs, with a correction where one is evident."""
    inputs = Inputs(spark, data_dir)
    return identifiers.find_invalid_cusips(
        inputs["bond_holdings"], inputs["bond_transactions"], inputs["bond_attributes"]
    )


def name_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of manager or issuer names that are likely spelling variants."""
    inputs = Inputs(spark, data_dir)
    return identifiers.find_name_variants(
        inputs["bond_holdings"], inputs["bond_attributes"]
    )


def transaction_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all portfolios' transactions into clean and quarantine tables; return the latter."""
    flagged = transactions.flag_missing_values(
        Book.open(spark, data_dir, FIRM_WIDE).transactions
    )
    is_complete = F.col("missing_columns") == ""
    flag_columns = ["missing_columns", "forms_line"]
    valid = flagged.filter(is_complete).select(schemas.TRANSACTIONS.names)
    invalid = flagged.filter(~is_complete).select(
        *schemas.TRANSACTIONS.names, *flag_columns
    )
    output = JobOutput(spark, output_dir, "transaction_screening")
    _, quarantined = run_concurrently(
        spark,
        partial(output.replace, "clean", valid),
        partial(output.replace, "quarantine", invalid),
    )
    return quarantined.select(
        "source_order",
        "portfolio_code",
        "cusip",
        "tran_type",
        "quantity",
        *flag_columns
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transactions, which are double-counted in the totals."""
    return transactions.find_duplicates(
        read_table(spark, data_dir, "bond_transactions")
    )


def stale_price_runs(
    spark: SparkSession, data_dir: str, min_snapshots: int = 3
) -> DataFrame:
    """Return runs of consecutive snapshots in which a security's market price was unchanged."""
    return prices.find_stale_price_runs(
        read_table(spark, data_dir, "feed_positions"), min_snapshots
    )


def report_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals showing drops and fan-out between holdings and the strategy report."""
    return reconciliation.compute_control_totals(Book.open(spark, data_dir))


def position_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings whose change between two snapshots is not explained by their transactions."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.find_rollforward_breaks(
        inputs["feed_positions"], inputs["bond_transactions"]
    )


def feed_file_reconciliation(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return mismatches between the transaction feed and file over the lookback period."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_feed_with_file(
        inputs["feed_transactions"], inputs["bond_transactions"], report_date
    )
