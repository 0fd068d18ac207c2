"""Entry points that run each model on a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.config import FIRM_WIDE
from tranchebook.models import anomalies, peers, securities
from tranchebook.plans.book import Book
from tranchebook.sinks.output import JobOutput
from tranchebook.sources.tables import read_table

log = logging.getLogger(__name__)


def shadow_rating_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each security's tranche from its market data and report the held-out accuracy."""
    result = securities.train_tranche_classifier(Book.open(spark, data_dir).rated)
    _log_and_save_metrics(result, JobOutput(spark, output_dir, "shadow_rating_model"))
    return result.predictions


def discount_margin_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each security's fair discount margin and report the held-out error."""
    result = securities.train_margin_regressor(Book.open(spark, data_dir).rated)
    _log_and_save_metrics(result, JobOutput(spark, output_dir, "discount_margin_model"))
    return result.predictions


def security_peer_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 8
) -> DataFrame:
    """Cluster securities into peer groups by WAL, margin, subordination and price."""
    return peers.peer_clusters(read_table(spark, data_dir, "bond_attributes"), clusters)


def comparable_securities(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each security's nearest neighbours within its tranche and collateral type."""
    return peers.find_comparables(Book.open(spark, data_dir).rated, count)


def unusual_trade_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trades across all portfolios by anomaly score for price, size and settlement lag."""
    book = Book.open(spark, data_dir, FIRM_WIDE)
    return anomalies.score_trades(book.transactions, book.inputs["bond_attributes"])


def _log_and_save_metrics(result: securities.TrainingResult, output: JobOutput) -> None:
    """Log the held-out metrics and write them to the single-row ``test_metrics`` table."""
    metrics = result.test_metrics
    log.info("Held-out metrics of %s: %s", output.root, metrics)
    metric_cols = [
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    output.replace(
        "test_metrics", output.spark.range(0, 1, numPartitions=1).select(metric_cols)
    )
