"""The security master: every known security with its attributes and one chosen rating."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.functions.numbers import nans_to_null
from tranchebook.functions.ratings import (
    AGENCIES,
    NOT_RATED,
    RatingScale,
    chosen_agency,
    coalesce_ratings,
    rating_to_tranche,
)
from tranchebook.functions.text import strip_white_space
from tranchebook.operators.joins import SkewedKeys
from tranchebook.plans.shared import Reuse, no_reuse

UNKNOWN_MANAGER = "Unknown"
CHOSEN_RATING_COLUMNS = ("nrsro_rating", "nrsro", "tranche_rating")


def with_defaults(attributes: DataFrame) -> DataFrame:
    """Convert NaN to null, then fill null managers with ``Unknown`` and ratings with ``NR``."""
    rating_defaults = {
        name: NOT_RATED for name in AGENCIES if name in attributes.columns
    }
    return nans_to_null(attributes).fillna(
        {"manager": UNKNOWN_MANAGER, **rating_defaults}
    )


def rate_attributes(
    attributes: DataFrame,
    scale: RatingScale,
    *,
    trim_ratings: bool = False,
    agencies: Mapping[str, str] = AGENCIES,
) -> DataFrame:
    """Drop attribute rows without a CUSIP and add ``cusip``, defaults, rating, agency and tranche.

    The result is the master's rows for securities that have attributes, before deduplication.
    It requires no shuffle and no scan of holdings or transactions, so steps that need only a few
    master columns start from here. ``agencies`` sets the order of precedence.
    """
    rows_with_cusip = attributes.filter(F.col("attribute_cusip").isNotNull())
    if trim_ratings:
        rows_with_cusip = rows_with_cusip.withColumns(
            {name: strip_white_space(name) for name in agencies}
        )
    return (
        with_defaults(rows_with_cusip)
        .select(
            F.col("attribute_cusip").alias("cusip"),
            "*",
            coalesce_ratings(agencies).alias("nrsro_rating"),
            chosen_agency(agencies).alias("nrsro"),
        )
        .withColumn("tranche_rating", rating_to_tranche(F.col("nrsro_rating"), scale))
    )


def build_master(
    lots: DataFrame,
    transactions: DataFrame,
    rated_attributes: DataFrame,
    by: Sequence[str] = (),
    reuse: Reuse = no_reuse,
) -> DataFrame:
    """Union ``rated_attributes`` with an unrated row for each security that has no attributes.

    ``rated_attributes`` must already be deduplicated. Conflicting attribute rows are all retained,
    because picking one would hide the conflict. The ``by`` columns group the inputs into separate
    books, such as one per month end.
    """
    keys = [*by, "cusip"]
    unmatched_securities = (
        lots.select(keys)
        .unionByName(transactions.select(keys))
        .filter(F.col("cusip").isNotNull())
        .withColumn("is_described", F.lit(False))
        .unionByName(rated_attributes.select(*keys, F.lit(True).alias("is_described")))
        .groupBy(keys)
        .agg(F.bool_or("is_described").alias("is_described"))
        .filter(~F.col("is_described"))
        .select(keys)
        .withColumns(
            {name: F.lit(NOT_RATED) for name in (*AGENCIES, *CHOSEN_RATING_COLUMNS)}
        )
    )
    return rated_attributes.unionByName(
        reuse("undescribed", unmatched_securities), allowMissingColumns=True
    )


def managers(master: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct managers in the master, whether or not their securities are held."""
    return master.filter(F.col("manager").isNotNull()).select(*by, "manager").distinct()


def drop_conflicting_securities(securities: DataFrame) -> DataFrame:
    """Deduplicate to one row per ``cusip``, dropping securities with conflicting rows."""
    values = F.struct(*[name for name in securities.columns if name != "cusip"])
    return (
        securities.groupBy("cusip")
        .agg(F.min(values).alias("lowest"), F.max(values).alias("highest"))
        .filter(F.col("lowest") == F.col("highest"))
        .select("cusip", "lowest.*")
    )


def get_master_join_keys(master: DataFrame, by: Sequence[str]) -> list[str]:
    """Return the join keys: the ``by`` columns present in the master, plus ``cusip``.

    Reports that differ only in portfolio share a master, so it may lack some ``by`` columns.
    """
    return [*(name for name in by if name in master.columns), "cusip"]


def crowded_securities(master: DataFrame, by: Sequence[str] = ()) -> SkewedKeys:
    """Return the skewed keys: securities with so many attribute rows that joins must split them."""
    return SkewedKeys(master, get_master_join_keys(master, by))
