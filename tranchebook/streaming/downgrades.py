"""Streaming job that detects rating downgrades in position snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.functions.numbers import totals
from tranchebook.functions.ratings import (
    FEED_RATING_COLUMNS,
    RatingScale,
    coalesce_ratings,
    rank_to_tranche,
    rating_to_tranche,
    tranche_to_rank,
)
from tranchebook.sinks.output import JobOutput
from tranchebook.sinks.versioned import IS_DELETED, VersionedTable, hash_partition_id
from tranchebook.streaming.runtime import LiveTable, start_stream

_LOWEST_INVESTMENT_GRADE = "BBB"
_KEY = ["security_id", "as_of_date"]


def get_worst_tranches(positions: DataFrame, scale: RatingScale) -> DataFrame:
    """Return the worst tranche rank (``step``) and total rated face per security and date."""
    tranche_rank = tranche_to_rank(
        rating_to_tranche(coalesce_ratings(FEED_RATING_COLUMNS), scale)
    )
    return (
        positions.withColumn("step", tranche_rank)
        .dropna(subset=["security_id", "step"])
        .groupBy(_KEY)
        .agg(F.max("step").alias("step"), *totals("current_face"))
    )


def detect_downgrades(tranches_df: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_worst_tranches` rated below the security's previous row."""
    security_window = Window.partitionBy("security_id").orderBy("as_of_date")
    tranche_rank = F.col("step")
    previous = F.col("previous")
    cutoff_rank = tranche_to_rank(F.lit(_LOWEST_INVESTMENT_GRADE))
    return (
        tranches_df.withColumn(
            "previous", F.lag(F.struct("as_of_date", "step")).over(security_window)
        )
        .filter(tranche_rank > previous["step"])
        .select(
            *_KEY,
            previous["as_of_date"].alias("previous_date"),
            rank_to_tranche(previous["step"]).alias("from_tranche"),
            rank_to_tranche(tranche_rank).alias("to_tranche"),
            "current_face",
            ((previous["step"] <= cutoff_rank) & (tranche_rank > cutoff_rank)).alias(
                "left_investment_grade"
            ),
        )
    )


def stream_downgrade_alerts(
    positions: DataFrame,
    scale: RatingScale,
    output_dir: str | None,
    every: str | None = None,
) -> LiveTable:
    """Maintain a table of downgrade alerts, with the affected face amount.

    A late-arriving snapshot can add or retract an alert, including on the following date. Alerts
    are therefore recomputed from stored history for every security affected by a micro-batch.
    """
    tranches_df = get_worst_tranches(positions, scale)
    output = JobOutput(positions.sparkSession, output_dir, "downgrade_watch")
    partition_id = hash_partition_id("security_id")
    history = VersionedTable(
        output, "tranches", tranches_df.schema, _KEY, part=partition_id
    )
    alert_schema = detect_downgrades(history.read(before=0)).schema
    alerts = VersionedTable(output, "alerts", alert_schema, _KEY, part=partition_id)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_ids_df = (
            history.upsert(batch_df, batch_id).select("security_id").distinct()
        )
        partitions = history.parts_of(affected_ids_df)
        downgrades_df = detect_downgrades(
            history.read(parts=partitions).join(
                affected_ids_df, "security_id", "left_semi"
            )
        )
        existing_df = alerts.read(before=batch_id, parts=partitions).join(
            affected_ids_df, "security_id", "left_semi"
        )
        changes_df = downgrades_df.join(existing_df.select(_KEY), _KEY, "full")
        alerts.upsert(
            changes_df.withColumn(IS_DELETED, F.col("to_tranche").isNull()), batch_id
        )

    return start_stream(tranches_df, output, upsert_batch, alerts.read, every)
