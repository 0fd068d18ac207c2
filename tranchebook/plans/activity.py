"""Report lines for the paydown, sale and purchase sections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.config import ALL_PORTFOLIOS, Measure
from tranchebook.functions.dates import format_display_date
from tranchebook.functions.numbers import is_finite, total, totals, weighted_mean
from tranchebook.functions.ratings import coalesce_not_rated
from tranchebook.functions.text import LIST_SEPARATOR
from tranchebook.operators.joins import SkewedKeys, plain_join
from tranchebook.operators.portfolios import in_view, expand_for_subtotals
from tranchebook.plans.ledger import BUY, PAYDOWN, SELL, trades
from tranchebook.plans.master import get_master_join_keys
from tranchebook.plans.shared import Reuse, no_reuse

_LINE_KEYS = ("type", "cusip", "security_description")
_TRADE_KEYS = ("trade_date", "maturity_date", "price")

# Optional measures that a report can enable by name.
OPTIONAL_MEASURES = {
    "proceeds": Measure(
        "market_value",
        ("sales", "purchases"),
        lambda condition: total("cost_proceeds", where=condition),
    ),
    "weighted_coupon": Measure(
        "coupon_rate",
        ("paydowns",),
        lambda condition: weighted_mean(
            F.col("coupon_rate"), F.when(condition, F.col("quantity"))
        ),
        keys=_LINE_KEYS,
    ),
}


def get_transaction_side() -> Column:
    """Return a transaction's activity section: ``SELL``, ``BUY``, or otherwise ``Paydown``."""
    return F.when(F.col("type").isin(BUY, SELL), F.col("type")).otherwise(PAYDOWN)


def activity_lines(
    transactions: DataFrame,
    master: DataFrame,
    skewed_keys: SkewedKeys,
    view: str = ALL_PORTFOLIOS,
    by: Sequence[str] = (),
    reuse: Reuse = no_reuse,
) -> DataFrame:
    """Build the unnumbered lines of all three activity sections in one pass.

    ``side`` identifies the section. ``face_value`` is the security's total on that side, repeated
    on each of its lines, so it must not be summed across lines. ``view`` affects that total but
    never filters out a line.
    """
    with_side = transactions.filter(F.col("cusip").isNotNull()).withColumn(
        "side", get_transaction_side()
    )
    lines = reuse(("activity_lines", *by), _aggregate_lines(with_side, by))
    security_details = _build_security_details(
        with_side, master, skewed_keys, view, by, reuse
    )
    return skewed_keys.join(
        lines, security_details, [*by, "cusip", "side"]
    ).withColumns(
        {
            "type": F.when(F.col("side") == PAYDOWN, F.col("type")),
            "trade_date": format_display_date("trade_date"),
            "maturity_date": format_display_date("maturity_date"),
            "sale_price": F.when(F.col("side") == SELL, F.col("price")),
            "purchase_price": F.when(F.col("side") == BUY, F.col("price")),
        }
    )


def compute_weighted_coupons(transactions: DataFrame) -> DataFrame:
    """Compute the quantity-weighted coupon per paydown line; null if the quantities sum to zero."""
    coupon = F.col("coupon_rate")
    quantity = F.col("quantity")
    return (
        transactions.filter(~F.col("type").isin(BUY, SELL))
        .dropna(subset=_LINE_KEYS)
        .groupBy(*_LINE_KEYS)
        .agg(
            total(quantity, where=is_finite(coupon)).alias("weighed_quantity"),
            weighted_mean(coupon, quantity).alias("weighted_coupon"),
        )
    )


def aggregate_proceeds_by_view(transactions: DataFrame) -> DataFrame:
    """Aggregate trade count, face and proceeds per security, side and non-empty portfolio view."""
    by_portfolio = (
        trades(transactions)
        .filter(F.col("cusip").isNotNull())
        .groupBy("cusip", F.col("type").alias("side"), "portfolio_name")
        .agg(
            F.count("*").alias("trades"),
            total("quantity").alias("face_value"),
            total("cost_proceeds").alias("proceeds"),
        )
    )
    return (
        expand_for_subtotals(by_portfolio)
        .groupBy("cusip", "side", "portfolio_view")
        .agg(F.sum("trades").alias("trades"), *totals("face_value", "proceeds"))
    )


def _aggregate_lines(transactions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate to one row per report line, listing settle dates in order of first booking.

    Transactions are first reduced to one row per line and settle date, so the window size is
    bounded by the number of dates rather than the number of transactions. The window sorts them
    once, whereas a second aggregation would sort twice. The side, hash and formatted date are
    derived from other columns, so they are added after both shuffles to reduce shuffle size.
    """
    is_trade = F.col("side") != PAYDOWN
    keys = [*_LINE_KEYS, *_TRADE_KEYS, *by]
    valid_df = transactions.filter(F.col("security_description").isNotNull())
    for name in _TRADE_KEYS:
        valid_df = valid_df.filter(~is_trade | F.col(name).isNotNull())
    # Sorting by a hash first avoids string comparisons for most lines.
    line_hash = F.xxhash64(*keys)
    window = Window.partitionBy("line_hash", *keys).orderBy("first_booked")
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dates = F.array_join(F.collect_list("settle_date").over(full_frame), LIST_SEPARATOR)
    return (
        valid_df.withColumns(
            {name: F.when(is_trade, F.col(name)) for name in _TRADE_KEYS}
        )
        .groupBy(*keys, "settle_date")
        .agg(F.min("source_order").alias("first_booked"))
        .repartition(line_hash)
        .withColumns(
            {"settle_date": format_display_date("settle_date"), "line_hash": line_hash}
        )
        .select(
            *keys,
            dates.alias("settle_dates"),
            F.row_number().over(window).alias("date_no"),
        )
        .filter(F.col("date_no") == 1)
        .drop("date_no")
        .withColumn("side", get_transaction_side())
    )


def _build_security_details(
    transactions: DataFrame,
    master: DataFrame,
    skewed_keys: SkewedKeys,
    view: str,
    by: Sequence[str],
    reuse: Reuse,
) -> DataFrame:
    """Join the face total per security and side to each distinct version of the master columns.

    The total includes transactions that lack the fields required for a line. On the paydown side
    it includes true paydowns only, so call and maturity lines show the security's paid-down face.
    """
    is_trade = F.col("side") != PAYDOWN
    face = F.when(is_trade, F.col("quantity")).when(
        F.col("type") == PAYDOWN, -F.col("quantity")
    )
    face_totals = transactions.groupBy(*by, "cusip", "side").agg(
        total(face, where=in_view(view)).alias("face_value")
    )
    face_totals = reuse(("activity_faces", view, *by), face_totals)
    join_keys = get_master_join_keys(master, by)
    # Paydown lines omit the market price, so their versions are deduplicated without it.
    for_trades = F.col("for_trades")
    versions = master.withColumn("for_trades", F.explode(F.lit([False, True]))).select(
        *join_keys,
        for_trades,
        F.when(for_trades, F.col("market_price")).alias("market_price"),
        F.col("issuer_name").alias("issuer"),
        "tranche_rating",
    )
    return (
        skewed_keys.join(
            face_totals, skewed_keys.distinct(versions), join_keys, plain=plain_join
        )
        .filter(for_trades.isNull() | (for_trades == is_trade))
        .drop("for_trades")
        .withColumn("tranche_rating", coalesce_not_rated("tranche_rating"))
    )
