"""Transaction classification and face amount aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.config import Portfolios
from tranchebook.functions.dates import format_display_date
from tranchebook.functions.mappings import map_lookup
from tranchebook.functions.numbers import nans_to_null, total
from tranchebook.operators.portfolios import filter_to_portfolios

BUY = "BUY"
SELL = "SELL"
PAYDOWN = "Paydown"
CALL = "Call"
OTHER = "Other"

FACE_COLUMN_BY_SIDE = {PAYDOWN: "paydown_face", SELL: "sale_face", BUY: "purchase_face"}

# Maps transaction codes to report types by exact match. Unmapped codes become `Other`.
_TYPE_BY_CODE = {"MBS PMT": PAYDOWN, "CALL": CALL, "SELL": SELL, "BUY": BUY}


def transaction_type(code: Column) -> Column:
    """Map a transaction code to its report type."""
    return F.coalesce(map_lookup(code, _TYPE_BY_CODE), F.lit(OTHER))


def classify_transactions(transactions: DataFrame, portfolios: Portfolios) -> DataFrame:
    """Filter transactions to ``portfolios`` and add ``portfolio_name`` and ``type``."""
    in_scope = nans_to_null(filter_to_portfolios(transactions, portfolios))
    return in_scope.withColumn("type", transaction_type(F.col("tran_type")))


def trades(transactions: DataFrame, *sides: str) -> DataFrame:
    """Filter to ``sides`` (default: buys and sells). The predicate is pushed down to the scan."""
    return transactions.filter(F.col("tran_type").isin(*(sides or (BUY, SELL))))


def filter_by_types(transactions: DataFrame, types: Sequence[str]) -> DataFrame:
    """Filter transactions by report type, using the raw codes to allow predicate pushdown."""
    code = F.col("tran_type")
    included_codes = [
        raw_code for raw_code, type_name in _TYPE_BY_CODE.items() if type_name in types
    ]
    if OTHER not in types:
        return transactions.filter(code.isin(included_codes))
    excluded_codes = [
        raw_code for raw_code in _TYPE_BY_CODE if raw_code not in included_codes
    ]
    return (
        transactions.filter(code.isNull() | ~code.isin(excluded_codes))
        if excluded_codes
        else transactions
    )


def format_ledger(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format classified transactions, with display dates, for storage alongside a report."""
    return transactions.select(
        *by,
        "source_order",
        "portfolio_code",
        "portfolio_name",
        "cusip",
        "type",
        "security_description",
        "coupon_rate",
        *[
            format_display_date(name).alias(name)
            for name in ("trade_date", "settle_date", "maturity_date")
        ],
        "quantity",
        "price",
        "cost_proceeds",
    )


def build_face_measures() -> dict[str, Column]:
    """Build aggregate expressions for paydown, sale and purchase face amounts.

    Paydowns are booked as negative amounts, so they are negated.
    """
    quantity = F.col("quantity")
    return {
        name: total(
            -quantity if side == PAYDOWN else quantity, where=F.col("type") == side
        )
        for side, name in FACE_COLUMN_BY_SIDE.items()
    }


def compute_face_change(code: Column, quantity: Column) -> Column:
    """Return the signed change in face held. Only sales are booked with the opposite sign."""
    return F.when(code == SELL, -quantity).otherwise(quantity)
