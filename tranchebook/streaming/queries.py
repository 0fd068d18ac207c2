"""Entry points that run each stream over all available input and return the persisted result.

When rerun with the same ``output_dir``, a stream resumes from its checkpoint and processes only
new files. Without an ``output_dir``, it starts from the beginning in a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tranchebook.plans.book import Book
from tranchebook.sources.tables import Inputs, stream_table
from tranchebook.streaming import downgrades, landing, transactions


def stream_feed_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest feed responses into tables and return ingestion counts per endpoint and date."""
    responses_df = stream_table(spark, data_dir, "feed_responses")
    return landing.ingest_responses(responses_df, output_dir).result()


def stream_file_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest workbooks and CSV files into tables and return ingestion counts per date and kind."""
    files_df = stream_table(spark, data_dir, "inbound_files")
    return landing.ingest_files(files_df, output_dir).result()


def stream_activity_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the strategy report's paydown, sale and purchase totals."""
    transactions_df = stream_table(spark, data_dir, "bond_transactions")
    portfolios = Book.open(spark, data_dir).portfolios
    return transactions.maintain_activity_totals(
        transactions_df, portfolios, output_dir
    ).result()


def stream_net_face(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each portfolio's net change in face value, applying amendments and cancellations."""
    feed_df = stream_table(spark, data_dir, "feed_transactions")
    return transactions.maintain_net_face(feed_df, output_dir).result()


def stream_hourly_feed_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update hourly counts of transaction versions, duplicate deliveries and late arrivals."""
    feed_df = stream_table(spark, data_dir, "feed_transactions")
    return transactions.maintain_hourly_volume(feed_df, output_dir).result()


def stream_settlement_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match bookings with their confirmations, and flag late or missing settlement."""
    feed_df = stream_table(spark, data_dir, "feed_transactions")
    return transactions.maintain_settlement_status(feed_df, output_dir).result()


def stream_downgrade_watch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record an alert for each snapshot in which a security is downgraded to a lower tranche."""
    positions_df = stream_table(spark, data_dir, "feed_positions")
    rating_scale = Inputs(spark, data_dir).rating_scale
    return downgrades.stream_downgrade_alerts(
        positions_df, rating_scale, output_dir
    ).result()
