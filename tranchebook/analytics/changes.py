"""Month-end change analysis: portfolio value bridges and restatements of reported activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.analytics.snapshots import build_snapshot_calendar, get_snapshot_prices
from tranchebook.config import Portfolios
from tranchebook.functions.dates import lookback_start, utc_date
from tranchebook.functions.numbers import coalesce_zero, total, totals
from tranchebook.operators.joins import lookup
from tranchebook.operators.portfolios import filter_to_portfolios
from tranchebook.plans.extracts import exclude_cancelled
from tranchebook.plans.ledger import transaction_type

# A trade date falls in the lookback period of its own month end and at most the next two.
_CLOSES_PER_TRADE = 3


def compute_value_bridge(
    feed_positions: DataFrame, portfolios: Portfolios
) -> DataFrame:
    """Break down the change in value between consecutive snapshots, per portfolio name.

    The change is attributed to entries, exits, face changes (at the closing price) and price
    changes (on the opening face). Securities held without a price on either date are counted but
    excluded from the values.

    Each holding is pre-aggregated to one row per date, so window partitions are bounded by the
    number of snapshots. Rows are duplicated for their two adjacent periods only after the shuffle.
    """
    start = F.col("period_start")
    end = F.col("period_end")
    as_of_date = F.col("as_of_date")
    period_boundaries = (
        build_snapshot_calendar(feed_positions)
        .dropna(subset="next_date")
        .select(
            as_of_date.alias("period_start"), F.col("next_date").alias("period_end")
        )
        .withColumn("as_of_date", F.explode(F.array(start, end)))
    )
    face_totals = (
        filter_to_portfolios(
            feed_positions.dropna(subset="security_id"), portfolios, "portfolio"
        )
        .groupBy("portfolio_name", "security_id", "as_of_date")
        .agg(*totals("current_face"))
    )
    prices = get_snapshot_prices(feed_positions.filter(F.col("market_price") > 0))
    period_keys = ["portfolio_name", "period_end", "period_start"]
    holding_window = Window.partitionBy("security_id", "portfolio_name").orderBy(
        as_of_date
    )
    lead_columns = {
        f"next_{name}": F.lead(name).over(holding_window)
        for name in ("as_of_date", "current_face", "market_price")
    }
    # Keep one row per holding and period: the opening row if present, otherwise the closing row.
    has_opening_row = F.col("last_seen").eqNullSafe(start)
    holdings = (
        lookup(face_totals, prices, ["security_id", "as_of_date"])
        .withColumns(
            {"last_seen": F.lag(as_of_date).over(holding_window), **lead_columns}
        )
        .join(F.broadcast(period_boundaries), "as_of_date")
        .filter((as_of_date == start) | ~has_opening_row)
        .select(
            *period_keys,
            *_holding_columns_as_of(start, "opening"),
            *_holding_columns_as_of(end, "closing"),
        )
    )

    opening_face = F.col("opening_face")
    closing_face = F.col("closing_face")
    opening_price = F.col("opening_price")
    closing_price = F.col("closing_price")
    is_unpriced = ((opening_face != 0) & opening_price.isNull()) | (
        (closing_face != 0) & closing_price.isNull()
    )
    is_retained = (opening_face != 0) & (closing_face != 0)
    components = {
        "opening_value": opening_face * opening_price,
        "entered_value": F.when(opening_face == 0, closing_face * closing_price),
        "exited_value": F.when(closing_face == 0, -opening_face * opening_price),
        "face_effect": F.when(
            is_retained, (closing_face - opening_face) * closing_price
        ),
        "price_effect": F.when(
            is_retained, opening_face * (closing_price - opening_price)
        ),
        "closing_value": closing_face * closing_price,
    }
    sums = [
        F.coalesce(F.sum(F.when(~is_unpriced, component / 100)), F.lit(0.0)).alias(name)
        for name, component in components.items()
    ]
    return holdings.groupBy(period_keys).agg(
        *sums, F.count_if(is_unpriced).alias("unpriced_securities")
    )


def find_restatements(deliveries: DataFrame, portfolios: Portfolios) -> DataFrame:
    """Return the activity totals that have changed since their month-end close.

    Each month with a delivery closes on its last day (UTC). For each close, portfolio name,
    security and type, transactions in the lookback period are totalled twice: using the versions
    known at the close and using the current versions. Each version is checked against only three
    candidate closes.
    """
    received_month_end = F.last_day(utc_date(F.col("received_at")))
    # There is at most one close date per calendar month, so this is safe to broadcast.
    close_dates = F.broadcast(
        deliveries.select(received_month_end.alias("close_date")).distinct()
    )
    close_date = F.col("close_date")
    trade_date = F.col("trade_date")
    candidate_closes = [
        F.last_day(F.add_months(trade_date, months))
        for months in range(_CLOSES_PER_TRADE)
    ]
    is_current = F.col("known_until").isNull()
    was_reported = (F.col("known_from") <= close_date) & (
        is_current | (close_date < F.col("known_until"))
    )
    versions = exclude_cancelled(
        _build_version_history(deliveries.withColumn("known_from", received_month_end))
    )
    return (
        filter_to_portfolios(versions, portfolios, "profit_center_code")
        .withColumn("close_date", F.explode(F.array(*candidate_closes)))
        .filter(trade_date >= lookback_start(close_date))
        .join(close_dates, "close_date")
        .groupBy(
            close_date,
            "portfolio_name",
            F.col("security_id").alias("cusip"),
            transaction_type(F.col("transaction_type")).alias("type"),
        )
        .agg(
            F.count_if(was_reported).alias("reported_rows"),
            F.count_if(is_current).alias("current_rows"),
            total("quantity", where=was_reported).alias("reported_quantity"),
            total("quantity", where=is_current).alias("current_quantity"),
        )
        .filter(
            "reported_rows != current_rows OR reported_quantity != current_quantity"
        )
    )


def _holding_columns_as_of(boundary_date: Column, prefix: str) -> list[Column]:
    """Return a holding's face and price at a period boundary, from the current or next row."""

    def value_at_boundary(name: str) -> Column:
        current_row_value = F.when(F.col("as_of_date") == boundary_date, F.col(name))
        return current_row_value.when(
            F.col("next_as_of_date") == boundary_date, F.col(f"next_{name}")
        )

    return [
        coalesce_zero(value_at_boundary("current_face")).alias(f"{prefix}_face"),
        value_at_boundary("market_price").alias(f"{prefix}_price"),
    ]


def _build_version_history(deliveries: DataFrame) -> DataFrame:
    """Return the latest version of each transaction as of each close, as validity intervals.

    Deliveries are deduplicated to one per transaction and month, so window partitions are bounded
    by the number of months.
    """
    version = F.struct(
        *("last_update_date_time", "record_no", "is_canceled", "profit_center_code"),
        *("security_id", "transaction_type", "trade_date", "quantity"),
    )
    txn_window = Window.partitionBy("txn_num").orderBy("known_from")
    return (
        deliveries.dropna(subset="txn_num")
        .groupBy("txn_num", "known_from")
        .agg(F.max(version).alias("version"))
        .withColumn("version", F.max("version").over(txn_window))
        .select(
            "known_from",
            F.lead("known_from").over(txn_window).alias("known_until"),
            "version.*",
        )
    )
