"""Totals and summaries of classified transactions over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.functions.dates import lookback_start
from tranchebook.functions.numbers import (
    TOTAL_TYPE,
    is_finite,
    coalesce_zero,
    total,
    totals,
)
from tranchebook.functions.ratings import coalesce_not_rated
from tranchebook.operators.joins import lookup
from tranchebook.operators.portfolios import expand_for_subtotals
from tranchebook.plans.ledger import CALL, build_face_measures, trades

# A theta sketch with 2^14 entries is exact up to that cardinality, with about 1% error above it.
_SKETCH_SIZE_LOG2 = 14
# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"price_p05": 0.05, "price_p50": 0.5, "price_p95": 0.95}


def compute_lookback_totals(transactions: DataFrame) -> DataFrame:
    """Compute month-end lookback totals by portfolio and type for each month with transactions.

    Lookback periods overlap, so daily totals are exploded to the month ends whose period could
    include them: the same month and the next two.
    """
    trade_date = F.col("trade_date")
    report_date = F.col("report_date")
    month_ends = F.array(
        *[F.last_day(F.add_months(trade_date, offset)) for offset in range(3)]
    )
    amount_cols = ("quantity", "cost_proceeds")
    return (
        transactions.filter(trade_date.isNotNull())
        .groupBy("portfolio_name", "type", "trade_date")
        .agg(F.count("*").alias("bookings"), *totals(*amount_cols))
        .withColumn("report_date", F.explode(month_ends))
        .withColumn("lookback_start", lookback_start(report_date))
        .filter(trade_date >= F.col("lookback_start"))
        .groupBy("report_date", "portfolio_name", "type", "lookback_start")
        .agg(
            F.sum("bookings").alias("transaction_count"),
            *totals(*amount_cols),
            F.bool_or(F.last_day(trade_date) == report_date).alias("in_month"),
        )
        .withColumn(
            "in_month", F.bool_or("in_month").over(Window.partitionBy("report_date"))
        )
        .filter("in_month")
        .drop("in_month")
    )


def build_additive_lines(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions into activity lines whose amounts sum to the ledger totals."""
    return transactions.groupBy("type", "cusip", "trade_date", "price").agg(
        F.count("*").alias("transaction_count"),
        F.count_distinct("portfolio_name").alias("portfolio_count"),
        *totals("quantity", "cost_proceeds"),
        F.min("settle_date").alias("first_settle_date"),
        F.max("settle_date").alias("last_settle_date"),
    )


def summarize_monthly_activity(transactions: DataFrame) -> DataFrame:
    """Sum purchase, sale, paydown and call face by portfolio and month, with a running net total.

    Months with no transactions between a portfolio's first and last active month are zero-filled.
    Window functions run after aggregation, on one row per portfolio and month.
    """
    face_cols = ("purchase_face", "sale_face", "paydown_face", "call_face")
    measures = build_face_measures() | {
        "call_face": total(-F.col("quantity"), F.col("type") == CALL)
    }
    monthly_totals = (
        transactions.filter(F.col("trade_date").isNotNull())
        .groupBy("portfolio_name", F.trunc("trade_date", "month").alias("booked_month"))
        .agg(*[measures[name].alias(name) for name in face_cols])
    )
    portfolio_window = Window.partitionBy("portfolio_name")
    gap_end_month = F.add_months(
        F.lead("booked_month").over(portfolio_window.orderBy("booked_month")), -1
    )
    months = F.sequence("booked_month", "last_month", F.expr("INTERVAL 1 MONTH"))
    has_activity = F.col("month_start") == F.col("booked_month")
    bought, sold, paid_down, called = map(F.col, face_cols)
    running_total = F.sum("net_face").over(portfolio_window.orderBy("month_start"))
    return (
        monthly_totals.withColumn(
            "last_month", F.coalesce(gap_end_month, "booked_month")
        )
        .withColumn("month_start", F.explode(months))
        .withColumns(
            {
                name: coalesce_zero(F.when(has_activity, F.col(name)))
                for name in face_cols
            }
        )
        .select("portfolio_name", "month_start", *face_cols)
        .withColumn("net_face", (bought - sold - paid_down - called).cast(TOTAL_TYPE))
        .withColumn("running_net_face", running_total.cast(TOTAL_TYPE))
    )


def estimate_distinct_securities(transactions: DataFrame) -> DataFrame:
    """Estimate the distinct security count per view, both by month and across all months.

    One fixed-size theta sketch is built per portfolio and month. Subtotals merge these sketches,
    which avoids shuffling the identifiers.
    """
    sketches = (
        transactions.dropna(subset=["cusip", "trade_date"])
        .groupBy("portfolio_name", F.trunc("trade_date", "month").alias("month"))
        .agg(
            F.count("*").alias("bookings"),
            # Hash the identifier first because the sketch ignores empty strings.
            F.theta_sketch_agg(F.xxhash64("cusip"), _SKETCH_SIZE_LOG2).alias("sketch"),
        )
        .withColumn("trade_month", F.date_format("month", "yyyy-MM"))
    )
    merged_sketch = F.theta_union_agg("sketch", _SKETCH_SIZE_LOG2)
    return (
        expand_for_subtotals(sketches, "trade_month")
        .groupBy("portfolio_view", "trade_month")
        .agg(
            F.sum("bookings").alias("transaction_count"),
            F.theta_sketch_estimate(merged_sketch).alias("approx_securities"),
        )
    )


def estimate_price_quantiles(
    transactions: DataFrame, security_master: DataFrame
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of trade prices by tranche and side."""
    priced_trades = trades(transactions).filter(
        F.col("cusip").isNotNull() & is_finite(F.col("price"))
    )
    tranches = security_master.select("cusip", "tranche_rating").distinct()
    quantiles = F.percentile_approx(
        "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup(
            priced_trades.select("cusip", F.col("type").alias("side"), "price"),
            tranches,
            ["cusip"],
        )
        .groupBy(coalesce_not_rated("tranche_rating").alias("tranche_rating"), "side")
        .agg(F.count("*").alias("trades"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def get_most_active_securities(transactions: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each portfolio's ``top_n`` securities by transaction count (``bookings``).

    Counts are exact. Partial aggregation before the shuffle and a per-task top-N limit keep the
    cost acceptable. A frequent-items sketch would return too few securities when transactions
    are evenly distributed.
    """
    rank_window = Window.partitionBy("portfolio_name").orderBy(
        F.desc("bookings"), "cusip"
    )
    return (
        transactions.filter(F.col("cusip").isNotNull())
        .groupBy("portfolio_name", "cusip")
        .agg(F.count("*").alias("bookings"))
        .withColumn("busy_rank", F.row_number().over(rank_window))
        .filter(F.col("busy_rank") <= top_n)
        .select("portfolio_name", "busy_rank", "cusip", "bookings")
    )
