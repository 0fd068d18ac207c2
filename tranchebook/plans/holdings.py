"""Build the report lines for the eight holdings sections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.config import ALL_PORTFOLIOS, ReportProfile
from tranchebook.functions.dates import format_display_date, parse_issue_date
from tranchebook.functions.numbers import TOTAL_TYPE, parse_number, total
from tranchebook.functions.ratings import NOT_RATED
from tranchebook.operators.joins import SkewedKeys, plain_join
from tranchebook.operators.portfolios import in_view
from tranchebook.plans.master import CHOSEN_RATING_COLUMNS, get_master_join_keys

HOLDING_MEASURES = ("current_face", "market_value")

# Security master columns included in a holdings line, in addition to the tranche.
SECURITY_DETAILS = (
    "issue_date",
    "market_price",
    "nrsro_rating",
    "nrsro",
    "wal",
    "par_sub",
    "implied_dm",
    "next_payment_date",
    "non_call_date",
)


def build_holding_measures(view: str = ALL_PORTFOLIOS) -> dict[str, Column]:
    """Build aggregate expressions for the face and market value of the lots in ``view``."""
    return {name: total(name, where=in_view(view)) for name in HOLDING_MEASURES}


def build_holdings_lines(
    lots: DataFrame,
    master: DataFrame,
    skewed_keys: SkewedKeys,
    profile: ReportProfile,
    view: str = ALL_PORTFOLIOS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build unnumbered holdings lines for all tranches.

    A held security gets one line per distinct combination of lot and master attributes. Face and
    market value are security-level position totals repeated on each line, so they must not be
    summed across lines. ``view`` affects these totals but never filters out a line.
    """
    lots_with_cusip = lots.filter(F.col("cusip").isNotNull())
    lines = lots_with_cusip.select(
        *by,
        "cusip",
        F.col("issuer_name").alias("issuer"),
        F.col("coupon_rate").alias("coupon"),
        "security_description",
        "maturity_date",
        "spread",
        "factor",
    ).distinct()
    lot_totals = lots_with_cusip.groupBy(*by, "cusip").agg(
        *[measure.alias(name) for name, measure in build_holding_measures(view).items()]
    )
    join_keys = get_master_join_keys(master, by)
    totals = as_position_totals(lot_totals, master, profile, by)
    enriched_totals = skewed_keys.join(
        totals,
        _format_security_details(master, skewed_keys, join_keys),
        join_keys,
        plain=plain_join,
    )
    enriched_totals = enriched_totals.fillna(NOT_RATED, subset=CHOSEN_RATING_COLUMNS)
    return skewed_keys.join(lines, enriched_totals, [*by, "cusip"]).withColumn(
        "maturity_date", format_display_date("maturity_date")
    )


def as_position_totals(
    lot_totals: DataFrame,
    master: DataFrame,
    profile: ReportProfile,
    by: Sequence[str] = (),
    amounts: Sequence[str] = HOLDING_MEASURES,
) -> DataFrame:
    """Convert each security's lot totals to position totals.

    Each lot fans out to one position per version of its security's attributes. Multiplying by the
    version count gives the same sums and avoids the shuffle of a lot-level join.
    """
    join_keys = get_master_join_keys(master, by)
    versions = master.select(*join_keys, *profile.position_attributes).distinct()
    version_counts = (
        versions.groupBy(join_keys)
        .agg(F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    multiplier = F.coalesce("versions", F.lit(1))
    return (
        lot_totals.join(version_counts, join_keys, "left")
        .withColumns(
            {name: (F.col(name) * multiplier).cast(TOTAL_TYPE) for name in amounts}
        )
        .drop("versions")
    )


def find_invalid_issue_dates(
    lots: DataFrame, master: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Find unparseable issue dates of held securities. The report leaves these dates blank."""
    join_keys = get_master_join_keys(master, by)
    raw_date = F.col("issue_date")
    invalid = master.filter(raw_date.isNotNull() & parse_issue_date(raw_date).isNull())
    return (
        invalid.select(*join_keys, "issue_date")
        .distinct()
        .join(lots.select(join_keys).distinct(), join_keys)
    )


def _format_security_details(
    master: DataFrame, skewed_keys: SkewedKeys, join_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate security details on their raw values, then format them for display."""
    versions = skewed_keys.distinct(
        master.select(*join_keys, "tranche_rating", *SECURITY_DETAILS)
    )
    return versions.withColumns(
        {
            "issue_date": parse_issue_date(F.col("issue_date")).cast("string"),
            "wal": parse_number(F.col("wal")),
            "par_sub": F.col("par_sub") / 100,
            "next_payment_date": format_display_date("next_payment_date"),
            "non_call_date": format_display_date("non_call_date"),
        }
    )
