"""Data quality checks for the manually maintained attribute file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.functions.numbers import totals
from tranchebook.functions.ratings import (
    AGENCIES,
    RatingScale,
    chosen_agency,
    rating_to_tranche,
)
from tranchebook.functions.text import concat_matching_names, strip_white_space
from tranchebook.plans.master import with_defaults
from tranchebook.sources import schemas


def conflicts(attributes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find securities with conflicting attribute rows, which fan out lines and inflate totals."""
    compare_cols = [
        name for name in schemas.ATTRIBUTES.names if name != "attribute_cusip"
    ]
    versions = (
        with_defaults(attributes.filter(F.col("attribute_cusip").isNotNull()))
        .groupBy(*by, F.col("attribute_cusip").alias("cusip"), *compare_cols)
        .agg(F.count("*").alias("copies"))
    )
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in compare_cols
    }
    return (
        versions.groupBy(*by, "cusip")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            concat_matching_names(conflict_conditions).alias("differing_columns"),
        )
        .filter(F.col("version_count") > 1)
    )


def undescribed(
    lots: DataFrame, transactions: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Find held or traded securities without attributes, with their row counts and market value."""
    held = lots.select(
        "cusip", "security_description", "market_value", F.lit(True).alias("is_lot")
    )
    traded = transactions.select(
        "cusip", "security_description", F.lit(False).alias("is_lot")
    )
    attribute_cusips = attributes.select(
        F.col("attribute_cusip").alias("cusip")
    ).distinct()
    return (
        held.unionByName(traded, allowMissingColumns=True)
        .filter(F.col("cusip").isNotNull())
        .groupBy("cusip", "security_description")
        .agg(
            F.count_if("is_lot").alias("lots"),
            F.count_if(~F.col("is_lot")).alias("transaction_count"),
            *totals("market_value"),
        )
        .groupBy("cusip")
        .agg(
            F.min("security_description").alias("security_description"),
            F.sum("lots").alias("lots"),
            F.sum("transaction_count").alias("transaction_count"),
            *totals("market_value"),
        )
        .join(attribute_cusips, "cusip", "left_anti")
    )


def find_unlisted_ratings(attributes: DataFrame, scale: RatingScale) -> DataFrame:
    """Find ratings missing from ``scale`` and count the securities whose tranche they determine."""
    rating = F.col("rating")
    is_chosen_agency = F.col("agency") == F.col("chosen_agency")
    return (
        attributes.filter(F.col("attribute_cusip").isNotNull())
        .withColumn("chosen_agency", chosen_agency(AGENCIES))
        .withColumnsRenamed(AGENCIES)
        .unpivot(
            ["attribute_cusip", "chosen_agency"],
            list(AGENCIES.values()),
            "agency",
            "rating",
        )
        .filter(rating.isNotNull() & ~rating.isin(list(scale)))
        .groupBy("agency", "rating", "attribute_cusip")
        .agg(F.bool_or(is_chosen_agency).alias("decides"))
        .groupBy("agency", "rating")
        .agg(
            F.count("*").alias("securities"),
            F.count_if("decides").alias("deciding_securities"),
        )
        .withColumn(
            "tranche_if_trimmed",
            rating_to_tranche(strip_white_space(rating), scale, None),
        )
    )
