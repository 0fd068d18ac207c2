"""Select open lots and enrich them from the security master to build positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.config import Portfolios, ReportProfile
from tranchebook.functions.bands import COUPON_BANDS, WAL_BANDS
from tranchebook.functions.numbers import nans_to_null, parse_number
from tranchebook.operators.joins import SkewedKeys
from tranchebook.operators.portfolios import filter_to_portfolios

_LOT_COLUMNS = (
    "portfolio_code",
    "portfolio_name",
    "cusip",
    "current_face",
    "market_value",
    "original_cost",
    "issuer_name",
    "coupon_rate",
    "security_description",
    "maturity_date",
    "spread",
    "factor",
)


def is_open() -> Column:
    """Return true unless a lot's market value is exactly 0. Null and negative values are open."""
    return ~F.col("market_value").eqNullSafe(0)


def get_open_lots(holdings: DataFrame, portfolios: Portfolios) -> DataFrame:
    """Return the open lots in ``portfolios``, with their portfolio name and a numeric coupon."""
    lots = filter_to_portfolios(holdings, portfolios).filter(is_open())
    return nans_to_null(lots).withColumn(
        "coupon_rate", parse_number(F.col("coupon_rate"))
    )


def enrich_positions(
    lots: DataFrame,
    master: DataFrame,
    skewed_keys: SkewedKeys,
    profile: ReportProfile,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the profile's attributes and the weighted average life and coupon bands to each lot.

    A lot fans out to one row per distinct version of those attributes. The join key is the master's
    ``attribute_cusip``, so a security without attributes has a null tranche here, while a lot
    with a null CUSIP matches the master's rows without attributes and becomes ``NR``.
    """
    versions = master.select(
        *by, F.col("attribute_cusip").alias("cusip"), *profile.position_attributes
    ).distinct()
    parsed_versions = versions.withColumn("wal", parse_number(F.col("wal")))
    projected_lots = lots.select(*by, *_LOT_COLUMNS, profile.lot_column)
    return skewed_keys.join(
        projected_lots, parsed_versions, [*by, "cusip"]
    ).withColumns(
        {
            "wal_range": WAL_BANDS.label(F.col("wal")),
            "coupon_range": COUPON_BANDS.label(F.col("coupon_rate")),
        }
    )
