"""Split ratings, rating history and rating migration.

Snapshots are deduplicated to one row per security and date before windowing, so window partitions
are bounded by the number of snapshots, regardless of how many portfolios hold the security.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.analytics.snapshots import build_snapshot_calendar
from tranchebook.functions.mappings import map_lookup
from tranchebook.functions.numbers import total
from tranchebook.functions.ratings import (
    AGENCIES,
    FEED_RATING_COLUMNS,
    TRANCHES,
    RatingScale,
    coalesce_ratings,
    rank_to_tranche,
    rating_to_tranche,
    tranche_to_rank,
)


def find_split_ratings(attributes: DataFrame, scale: RatingScale) -> DataFrame:
    """Return securities whose agency ratings map to different tranches, with the tranche gap."""
    agency_ranks = {
        name: tranche_to_rank(rating_to_tranche(F.col(name), scale))
        for name in AGENCIES
    }
    agency_count = sum((F.count(name) > 0).cast("int") for name in AGENCIES)
    return (
        attributes.filter(F.col("attribute_cusip").isNotNull())
        .withColumns(agency_ranks)
        .groupBy(F.col("attribute_cusip").alias("cusip"))
        .agg(
            F.min(F.least(*AGENCIES)).alias("best"),
            F.max(F.greatest(*AGENCIES)).alias("worst"),
            agency_count.alias("agencies"),
        )
        .filter(F.col("best") < F.col("worst"))
        .select(
            "cusip",
            rank_to_tranche("best").alias("best_tranche"),
            rank_to_tranche("worst").alias("worst_tranche"),
            (F.col("worst") - F.col("best")).alias("tranche_gap"),
            "agencies",
        )
    )


def get_ratings_by_date(feed_positions: DataFrame, scale: RatingScale) -> DataFrame:
    """Return the most frequent ``rating`` and its tranche for each security and date.

    Ties are broken by the lowest symbol in code point order.
    """
    modal_rating = F.min(F.struct(-F.col("votes"), "rating"))["rating"]
    return (
        feed_positions.filter(F.col("security_id").isNotNull())
        .groupBy(
            "security_id",
            "as_of_date",
            coalesce_ratings(FEED_RATING_COLUMNS).alias("rating"),
        )
        .agg(F.count("*").alias("votes"))
        .groupBy("security_id", "as_of_date")
        .agg(modal_rating.alias("rating"))
        .withColumn("tranche_rating", rating_to_tranche(F.col("rating"), scale))
    )


def build_rating_periods(feed_positions: DataFrame, scale: RatingScale) -> DataFrame:
    """Build SCD type 2 rating history per security. ``valid_to`` is exclusive, or null if open."""
    security_window = Window.partitionBy("security_id").orderBy("as_of_date")
    unbounded_window = security_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_change_index = F.coalesce(
        F.lead("date_no").over(security_window), F.col("dates") + 1
    )
    return (
        get_ratings_by_date(feed_positions, scale)
        .withColumns(
            {
                "previous": F.lag("rating").over(security_window),
                "date_no": F.row_number().over(security_window),
                "dates": F.count("*").over(unbounded_window),
            }
        )
        .filter(~F.col("rating").eqNullSafe(F.col("previous")))
        .select(
            "security_id",
            F.col("as_of_date").alias("valid_from"),
            F.lead("as_of_date").over(security_window).alias("valid_to"),
            "rating",
            "tranche_rating",
            (next_change_index - F.col("date_no")).alias("snapshots"),
        )
    )


def build_migration_matrix(feed_positions: DataFrame, scale: RatingScale) -> DataFrame:
    """Compute tranche transition counts and probabilities between consecutive snapshots."""
    security_window = Window.partitionBy("security_id").orderBy("as_of_date")
    from_tranche_total = F.sum("observations").over(Window.partitionBy("from_tranche"))
    consecutive_dates = build_snapshot_calendar(feed_positions).select(
        "as_of_date", "next_date"
    )
    return (
        get_ratings_by_date(feed_positions, scale)
        .select(
            "as_of_date",
            F.lead("as_of_date").over(security_window).alias("next_date"),
            F.col("tranche_rating").alias("from_tranche"),
            F.lead("tranche_rating").over(security_window).alias("to_tranche"),
        )
        .join(F.broadcast(consecutive_dates), ["as_of_date", "next_date"])
        .groupBy("from_tranche", "to_tranche")
        .agg(F.count("*").alias("observations"))
        .withColumn("probability", F.col("observations") / from_tranche_total)
    )


def project_exposure(
    positions: DataFrame, matrix: DataFrame, steps: int = 12
) -> DataFrame:
    """Project expected value per portfolio and tranche over ``steps`` transitions of ``matrix``.

    The matrix has at most 64 entries. Its powers are precomputed on the driver and embedded in the
    plan as literals, so all steps share a single aggregation instead of needing one join each.
    """
    transitions = np.zeros((len(TRANCHES), len(TRANCHES)))
    for row in matrix.collect():
        transitions[
            TRANCHES.index(row.from_tranche), TRANCHES.index(row.to_tranche)
        ] = row.probability
    # Treat a tranche with no observations as an absorbing state, so it keeps its value.
    transitions += np.diag(transitions.sum(axis=1) == 0)
    projections = {
        from_tranche: [
            {"step_no": step_no, "tranche_rating": to_tranche, "share": share}
            for step_no in range(steps + 1)
            for to_tranche, share in zip(
                TRANCHES, np.linalg.matrix_power(transitions, step_no)[index]
            )
        ]
        for index, from_tranche in enumerate(TRANCHES)
    }
    projection_type = "array<struct<step_no:int,tranche_rating:string,share:double>>"
    return (
        positions.filter(F.col("market_value") > 0)
        .groupBy("portfolio_name", F.col("tranche_rating").alias("start"))
        .agg(total("market_value").alias("value"))
        .select(
            "portfolio_name",
            "value",
            F.inline(map_lookup("start", projections, projection_type)),
        )
        .groupBy("portfolio_name", "step_no", "tranche_rating")
        .agg(F.sum(F.col("value") * F.col("share")).alias("expected_value"))
        .filter(F.col("expected_value") > 0)
    )
