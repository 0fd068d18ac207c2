"""Extracts from the positions and transactions feeds."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.config import Portfolios
from tranchebook.functions.dates import lookback_start
from tranchebook.functions.numbers import is_finite, nans_to_null
from tranchebook.operators.joins import SkewedKeys, get_latest_rows
from tranchebook.operators.portfolios import filter_to_portfolios
from tranchebook.plans.master import with_defaults
from tranchebook.scratch import stage
from tranchebook.sources import schemas

# Maps positions feed columns to attribute file columns, where the names differ.
ATTRIBUTE_NAMES = {
    "next_call_date": "non_call_date",
    "dm": "implied_dm",
    "portfolio_manager": "manager",
    "sp": "sp_rating",
    "moody": "moody_rating",
    "fitch": "fitch_rating",
    "kbra": "kbra_rating",
}

# Maps transactions feed columns to transaction file columns, where the names differ.
BOOKING_NAMES = {
    "profit_center_code": "portfolio_code",
    "transaction_type": "tran_type",
    "security_id": "cusip",
    "security_desc": "security_description",
    "trade_price": "price",
}

# Columns that determine a feed transaction's current version and whether it is cancelled.
VERSION_COLUMNS = ("txn_num", "last_update_date_time", "record_no", "is_canceled")

_EXTRACT_COLUMNS = (
    "security_id",
    "wal",
    "next_payment_date",
    "non_call_date",
    "par_sub",
    "implied_dm",
    "market_price",
    "manager",
    "issue_date",
    "sp_rating",
    "moody_rating",
    "fitch_rating",
    "kbra_rating",
    "issuer_name",
)


def get_position_snapshot(
    feed_positions: DataFrame, portfolios: Portfolios, as_of: date
) -> DataFrame:
    """Return the in-scope positions dated ``as_of``, with no fallback to an earlier snapshot."""
    snapshot = feed_positions.filter(F.col("as_of_date") == as_of)
    in_scope = filter_to_portfolios(
        snapshot.withColumnRenamed("portfolio", "portfolio_code"), portfolios
    )
    return nans_to_null(in_scope).select(
        "as_of_date",
        "portfolio_code",
        "portfolio_name",
        "security_id",
        "current_face",
        "market_price",
        "wal",
        "dm",
        "portfolio_manager",
        "issuer_name",
    )


def get_latest_versions(
    versions: DataFrame, arrival_order: Sequence[str] = ("record_no",)
) -> DataFrame:
    """Return the latest version per non-null ``txn_num``, breaking ties by latest arrival."""
    valid_df = versions.filter(F.col("txn_num").isNotNull())
    return get_latest_rows(
        valid_df, ["txn_num"], ["last_update_date_time", *arrival_order]
    )


def exclude_cancelled(versions: DataFrame) -> DataFrame:
    """Filter out cancelled feed transactions, treating a null flag as not cancelled."""
    return versions.filter(~F.col("is_canceled").eqNullSafe(True))


def filter_to_lookback(
    df: DataFrame, report_date: date, date_column: str = "trade_date"
) -> DataFrame:
    """Keep the rows dated within the report's lookback period, inclusive of both ends."""
    end = F.lit(report_date)
    return df.filter(F.col(date_column).between(lookback_start(end), end))


def get_lookback_transactions(
    records: DataFrame, portfolios: Portfolios, report_date: date
) -> DataFrame:
    """Return in-scope feed transactions in the lookback period, with transaction file columns."""
    transactions = filter_to_lookback(
        records.withColumnsRenamed(BOOKING_NAMES), report_date
    )
    return nans_to_null(filter_to_portfolios(transactions, portfolios)).select(
        "portfolio_code",
        "tran_type",
        "cusip",
        "security_description",
        "trade_date",
        "settle_date",
        "maturity_date",
        "quantity",
        "price",
        "cost_proceeds",
        "coupon_rate",
        "portfolio_name",
    )


def requested_attributes(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """Left join each request to its security's distinct attribute rows in the ``positions`` feed.

    Unmatched requests are kept as unrated. The feed has no subordination data, so ``par_sub`` is 0
    on matched rows.
    """
    if conflicts := [
        name for name in requests.columns if name.lower() in _EXTRACT_COLUMNS
    ]:
        raise ValueError(
            f"The request list already has the columns {', '.join(conflicts)}"
        )
    attributes = stage(
        positions.withColumnsRenamed(ATTRIBUTE_NAMES)
        .withColumn("par_sub", F.lit(0.0))
        .select(F.col("security_id").alias("cusip"), *_EXTRACT_COLUMNS)
        .distinct()
    )
    extract = with_defaults(
        SkewedKeys(attributes, ["cusip"]).join(requests, attributes, ["cusip"])
    )
    return extract.withColumn("manager", F.upper("manager"))


def as_attributes(df: DataFrame) -> DataFrame:
    """Convert an extract or feed positions to the attribute schema; missing columns are null."""
    renamed = df.withColumnsRenamed(
        {**ATTRIBUTE_NAMES, "security_id": "attribute_cusip"}
    )
    return _align_to_schema(renamed, "bond_attributes")


def as_holdings(positions: DataFrame) -> DataFrame:
    """Convert feed positions to holdings file lots, each valued at its own market price."""
    lots = positions.select(
        F.col("portfolio").alias("portfolio_code"),
        F.col("security_id").alias("cusip"),
        "current_face",
        _compute_market_value(F.col("current_face"), F.col("market_price")).alias(
            "market_value"
        ),
        "issuer_name",
    )
    return _align_to_schema(lots, "bond_holdings")


def as_transactions(
    history: DataFrame, new_records: DataFrame, report_date: date
) -> DataFrame:
    """Convert the lookback period's current feed transactions to the transaction file schema.

    A new record takes precedence over a stored version with the same timestamp. Deduplication runs
    before filtering, so a cancelled or moved transaction never falls back to an older version.
    """
    versions = history.unionByName(new_records, allowMissingColumns=True)
    latest = get_latest_versions(versions, ("response_id", "record_pos", "record_no"))
    active = filter_to_lookback(exclude_cancelled(latest), report_date)
    renamed = active.withColumnsRenamed({**BOOKING_NAMES, "txn_num": "source_order"})
    return _align_to_schema(renamed, "bond_transactions")


def _align_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    columns = schemas.TABLES[table_name].names
    missing_columns = {name: F.lit(None) for name in columns if name not in df.columns}
    return schemas.conform(df.withColumns(missing_columns).select(columns), table_name)


def _compute_market_value(face: Column, price: Column) -> Column:
    """Compute ``face * price / 100``, rounded half up; null if it overflows the money type.

    The price is taken to six decimals. Both operands are scaled to integers before multiplying,
    because Spark would round a decimal product of this precision twice.
    """
    scaled_face = (face * 10**4).cast("decimal(20,0)")
    scaled_price = (price.try_cast("decimal(28,6)") * 10**6).cast("decimal(28,0)")
    product = F.try_multiply(scaled_face, scaled_price).try_cast("decimal(28,0)")
    value = (F.round(product, -8) * F.lit(Decimal("1e-12"))).try_cast(schemas.MONEY)
    return F.when((face == 0) & is_finite(price), face).otherwise(value)
