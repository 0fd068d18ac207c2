"""Snapshot dates and security prices derived from the stored position snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.functions.numbers import is_finite


def build_snapshot_calendar(feed_positions: DataFrame) -> DataFrame:
    """Return each distinct ``as_of_date`` with its ``snapshot_no`` and ``next_date``, if any.

    The result has at most one row per calendar day, so it is safe to broadcast.
    """
    dates = feed_positions.select("as_of_date").distinct()
    return (
        dates.select(F.sort_array(F.collect_list("as_of_date")).alias("dates"))
        .select("dates", F.posexplode("dates").alias("snapshot_no", "as_of_date"))
        .withColumn("next_date", F.get("dates", F.col("snapshot_no") + 1))
        .drop("dates")
    )


def get_snapshot_prices(feed_positions: DataFrame) -> DataFrame:
    """Return the highest finite ``market_price`` across portfolios for each security and date."""
    return (
        feed_positions.filter(
            F.col("security_id").isNotNull() & is_finite(F.col("market_price"))
        )
        .groupBy("security_id", "as_of_date")
        .agg(F.max("market_price").alias("market_price"))
    )
