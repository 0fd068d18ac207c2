"""Trade analytics: market price comparison, cross trades and FIFO realized gains."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tranchebook.analytics.snapshots import get_snapshot_prices
from tranchebook.functions.numbers import (
    TOTAL_TYPE,
    is_finite,
    nans_to_null,
    coalesce_zero,
    total,
)
from tranchebook.operators.joins import as_of_join, lookup
from tranchebook.operators.ordered import (
    Accumulate,
    RunningAggregate,
    apply_by_group_size,
)
from tranchebook.plans.ledger import BUY, SELL, trades
from tranchebook.scratch import stage

_HOLDING_KEY = ("portfolio_code", "cusip")

# Sized so that face times price, and its sums, stay exact within Spark's 38-digit precision limit.
_PRICE_TYPE = DecimalType(15, 6)
_FACE_TYPE = DecimalType(20, 4)
_COST_TYPE = DecimalType(36, 10)
_INTEGER_PART_TYPE = DecimalType(31, 0)

_SALE_COLUMNS = ("source_order", *_HOLDING_KEY, "trade_date", "quantity")


def join_prior_snapshot_price(
    transactions: DataFrame, feed_positions: DataFrame
) -> DataFrame:
    """As-of join each trade to the latest market price before its trade date, with no age limit."""
    prices = get_snapshot_prices(feed_positions.filter(F.col("market_price") > 0))
    price_history = prices.toDF("cusip", "snapshot_date", "snapshot_price")
    trade_prices = nans_to_null(trades(transactions)).select(
        "source_order", "cusip", F.col("tran_type").alias("side"), "trade_date", "price"
    )
    joined = as_of_join(
        trade_prices, price_history, "cusip", "trade_date", "snapshot_date"
    )
    return joined.withColumn("price_ratio", F.col("price") / F.col("snapshot_price"))


def find_cross_trades(transactions: DataFrame) -> DataFrame:
    """Find securities sold by one portfolio and bought by another at the same date and price.

    Trades are pre-aggregated per portfolio, so each (security, date, price) group has at most one
    seller and one buyer entry per configured portfolio code, regardless of the trade count.
    """
    match_keys = ["cusip", "trade_date", "price"]
    counterparty = F.struct("portfolio_code", "face")
    return (
        _filter_valid_trades(transactions)
        .groupBy(*match_keys, "portfolio_code", "type")
        .agg(total("quantity").alias("face"))
        .groupBy(match_keys)
        .agg(
            F.collect_list(F.when(F.col("type") == SELL, counterparty)).alias(
                "sellers"
            ),
            F.collect_list(F.when(F.col("type") == BUY, counterparty)).alias("buyers"),
        )
        .select("*", F.inline("sellers").alias("seller_code", "sold_face"))
        .select("*", F.inline("buyers").alias("buyer_code", "bought_face"))
        .filter(F.col("seller_code") != F.col("buyer_code"))
        .select(*match_keys, "seller_code", "buyer_code", "sold_face", "bought_face")
        .withColumn("crossed_face", F.least("sold_face", "bought_face"))
    )


def compute_fifo_gains(transactions: DataFrame) -> DataFrame:
    """Compute the realized gain of each sale, matching face to purchases in FIFO order.

    Running totals of face are computed separately for a holding's purchases and sales, so each
    sale covers an interval of cumulative face. Its cost basis is the cumulative purchase cost at
    the interval's end minus that at its start. This avoids joining sales to the purchases they
    span, and takes two ordered passes for a holding of any size.

    The result is exact for any price, and null only if the gain itself overflows. A price too wide
    for ``_PRICE_TYPE`` is split into limbs (fixed-width digit groups), and its holding is
    processed once per limb.
    """
    valid_trades = _filter_valid_trades(transactions).select(
        *_SALE_COLUMNS, "type", "price"
    )
    return apply_by_group_size(
        _explode_price_limbs(valid_trades),
        _HOLDING_KEY,
        lambda df, accumulate: _compute_sale_gains(
            _match_sales_to_purchases(df, accumulate)
        ),
    )


def _filter_valid_trades(transactions: DataFrame) -> DataFrame:
    """Filter classified transactions to complete purchases and sales, excluding reversals."""
    complete_trades = trades(transactions).dropna(subset=["cusip", "trade_date"])
    return complete_trades.filter((F.col("quantity") > 0) & is_finite(F.col("price")))


def _explode_price_limbs(valid_trades: DataFrame) -> DataFrame:
    """Explode each trade into one row per ``limb`` of the widest price in its holding.

    ``price`` is replaced by the limb's value. Limb 0 holds the 15 least significant digits,
    including six decimal places, and limb 1 the next 15.
    """
    price = F.col("price")
    limb = F.col("limb")
    limb_width = _PRICE_TYPE.precision
    single_limb_price = price.try_cast(_PRICE_TYPE)
    reversed_digits = F.reverse(
        F.replace(F.format_string("%.6f", F.abs(price)), F.lit("."))
    )
    last_limb = (
        F.max(F.floor((F.length(reversed_digits) - 1) / limb_width))
        .cast("int")
        .alias("last_limb")
    )
    overflow_holdings = stage(
        valid_trades.filter(single_limb_price.isNull())
        .groupBy(*_HOLDING_KEY)
        .agg(last_limb)
    )
    if overflow_holdings.isEmpty():
        return valid_trades.withColumns({"limb": F.lit(0), "price": single_limb_price})
    unscaled_limb = F.reverse(
        F.substring(reversed_digits, limb * limb_width + 1, limb_width)
    ).try_cast(DecimalType(limb_width, 0))
    scaled_limb = F.when(price < 0, -unscaled_limb).otherwise(unscaled_limb) * F.lit(
        Decimal(10) ** -_PRICE_TYPE.scale
    )
    limb_price = F.when(single_limb_price.isNull(), scaled_limb.cast(_PRICE_TYPE)).when(
        limb == 0, single_limb_price
    )
    return (
        lookup(valid_trades, overflow_holdings, _HOLDING_KEY)
        .withColumn(
            "limb", F.explode(F.sequence(F.lit(0), F.coalesce("last_limb", F.lit(0))))
        )
        .withColumn("price", F.coalesce(limb_price, F.lit(0).cast(_PRICE_TYPE)))
        .drop("last_limb")
    )


def _match_sales_to_purchases(
    trade_limbs: DataFrame, accumulate: Accumulate
) -> DataFrame:
    """Return two rows per sale: each interval boundary (``mark``) with its matched ``purchase``."""
    face, price = F.col("quantity"), F.col("price")
    intervals = accumulate(
        trade_limbs,
        [*_HOLDING_KEY, "limb", "type"],
        ["trade_date", "source_order"],
        end=RunningAggregate(F.sum, face),
        cost=RunningAggregate(F.sum, face * price),
    )
    # Emit the start boundary of each purchase, and both boundaries of a sale with opposite signs.
    is_purchase = F.col("type") == BUY
    start = F.col("end") - face
    signs = F.when(is_purchase, F.lit([0])).otherwise(F.lit([-1, 1]))
    boundaries = intervals.withColumn("sign", F.explode(signs)).select(
        *trade_limbs.columns,
        "sign",
        F.when(F.col("sign") == 1, F.col("end")).otherwise(start).alias("mark"),
        F.when(is_purchase, F.struct("end", "cost", "price")).alias("own"),
    )
    # ``end`` increases with each purchase, so the running max is the one containing the boundary.
    containing_purchase = RunningAggregate(F.max, F.col("own"))
    matched_boundaries = accumulate(
        boundaries,
        [*_HOLDING_KEY, "limb"],
        ["mark", ~is_purchase],
        purchase=containing_purchase,
    )
    return matched_boundaries.filter(~is_purchase)


def _compute_sale_gains(sale_boundaries: DataFrame) -> DataFrame:
    """Compute each sale's matched face and gain from the difference between its two boundaries."""
    limb_totals = sale_boundaries.groupBy(*_SALE_COLUMNS, "limb", "price").agg(
        *[
            _signed_sum(amount).alias(name)
            for name, amount in _cumulative_purchases_at_mark().items()
        ]
    )
    matched_face = coalesce_zero("matched")
    margin = matched_face.cast(_FACE_TYPE) * F.col("price") - F.coalesce(
        "cost", F.lit(0)
    ).cast(_COST_TYPE)
    limbs_desc = F.sort_array(
        F.collect_list(F.struct("limb", margin.alias("margin"))), False
    )
    sales = limb_totals.groupBy(*_SALE_COLUMNS, "matched").agg(
        limbs_desc["margin"].alias("margins")
    )
    return sales.withColumn("total", _sum_limb_margins(F.col("margins"))).select(
        "source_order",
        *_HOLDING_KEY,
        "trade_date",
        matched_face.alias("matched_face"),
        (F.col("quantity") - matched_face).cast(TOTAL_TYPE).alias("unmatched_face"),
        _scale_to_money(F.col("total")).alias("realized_gain"),
    )


def _cumulative_purchases_at_mark() -> dict[str, Column]:
    """Return face and cost up to ``mark``: its purchase's running totals less the remainder."""
    purchase = F.col("purchase")
    remaining_face = F.greatest(purchase["end"] - F.col("mark"), F.lit(0)).cast(
        _FACE_TYPE
    )
    return {
        "matched": purchase["end"] - remaining_face,
        "cost": purchase["cost"].cast(_COST_TYPE) - remaining_face * purchase["price"],
    }


def _signed_sum(amount: Column) -> Column:
    return F.sum(F.when(F.col("sign") > 0, amount).otherwise(-amount))


def _sum_limb_margins(margins: Column) -> Column:
    """Combine per-limb margins into a struct of ``whole`` (null on overflow) and ``fraction``.

    Any intermediate value that overflows is too large for the lower limbs to cancel out.
    """

    def split_with_carry(carry: Column, margin: Column) -> Column:
        whole = F.floor(margin)
        fraction = (margin % 1 + 1) % 1
        return F.struct(
            (carry + whole).try_cast(_INTEGER_PART_TYPE).alias("whole"),
            fraction.cast(DecimalType(_COST_TYPE.scale, _COST_TYPE.scale)).alias(
                "fraction"
            ),
        )

    def shift_one_limb(acc: Column) -> Column:
        base = F.lit(Decimal(10**_PRICE_TYPE.precision))
        whole, fraction = [
            F.try_multiply(acc[field], base) for field in ("whole", "fraction")
        ]
        return F.try_add(whole, fraction.cast(_INTEGER_PART_TYPE)).try_cast(
            _INTEGER_PART_TYPE
        )

    lower_margins = F.slice(margins, 2, F.size(margins))
    return F.aggregate(
        lower_margins,
        split_with_carry(F.lit(0), margins[0]),
        lambda acc, margin: split_with_carry(shift_one_limb(acc), margin),
    )


def _scale_to_money(total_margin: Column) -> Column:
    """Divide a result of :func:`_sum_limb_margins` by 100, rounding half away from zero."""
    whole = total_margin["whole"]
    fraction = total_margin["fraction"]
    rounded_fraction = F.when(whole >= 0, F.round(fraction, 2)).otherwise(
        1 - F.round(1 - fraction, 2)
    )
    return ((whole + rounded_fraction) * F.lit(Decimal("0.01"))).try_cast(TOTAL_TYPE)
