"""Stale market price detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.analytics.snapshots import build_snapshot_calendar, get_snapshot_prices


def find_stale_price_runs(
    feed_positions: DataFrame, min_snapshots: int = 3
) -> DataFrame:
    """Find runs of at least ``min_snapshots`` consecutive snapshots with an unchanged price.

    Uses gaps-and-islands: the snapshot number minus the row number at that price is constant within
    a run, so it serves as the run ID. A missing snapshot or a price change starts a new run.
    """
    price_window = Window.partitionBy("security_id", "market_price").orderBy(
        "as_of_date"
    )
    return (
        get_snapshot_prices(feed_positions)
        .join(F.broadcast(build_snapshot_calendar(feed_positions)), "as_of_date")
        .withColumn("run", F.col("snapshot_no") - F.row_number().over(price_window))
        .groupBy("security_id", "market_price", "run")
        .agg(
            F.min("as_of_date").alias("first_date"),
            F.max("as_of_date").alias("last_date"),
            F.count("*").alias("snapshots"),
            F.bool_or(F.col("next_date").isNull()).alias("still_stale"),
        )
        .filter(F.col("snapshots") >= min_snapshots)
        .select(
            "security_id",
            "first_date",
            "last_date",
            "snapshots",
            "market_price",
            "still_stale",
        )
    )
