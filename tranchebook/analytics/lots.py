"""Open-lot analytics that need no ratings: gains, concentration, ladders, overlap and yield."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.functions.numbers import is_finite, safe_divide, total, totals
from tranchebook.operators.joins import lookup
from tranchebook.scratch import checkpoint

_DAYS_PER_YEAR = 365

# Bisection searches for log(1 + y) within plus or minus this bound, which covers any amounts the
# money columns can hold. The iteration count is enough to converge to double precision.
_LOG_GROWTH_BOUND = 256.0
_BISECTION_ITERATIONS = 70


def compute_gains_by_investment_type(lots: DataFrame) -> DataFrame:
    """Compute value, cost and unrealized gains and losses per portfolio and investment type."""
    unrealized_pnl = F.col("market_value") - F.col("original_cost")
    return lots.groupBy("portfolio_name", "investment_type").agg(
        F.count("*").alias("lots"),
        *totals("market_value", "original_cost"),
        total(unrealized_pnl, where=unrealized_pnl > 0).alias("unrealized_gain"),
        total(unrealized_pnl, where=unrealized_pnl < 0).alias("unrealized_loss"),
        F.count_if(unrealized_pnl.isNull()).alias("unvalued_lots"),
    )


def get_top_issuers(lots: DataFrame, count: int = 10) -> DataFrame:
    """Return each portfolio's ``count`` largest issuers, with individual and cumulative shares.

    Spark applies the rank limit within each task before the shuffle, so no single task processes
    all of a portfolio's issuers.
    """
    valued_lots = lots.filter(F.col("market_value") > 0)
    portfolio_totals = valued_lots.groupBy("portfolio_name").agg(
        total("market_value").alias("whole")
    )
    rank_window = Window.partitionBy("portfolio_name").orderBy(
        F.desc("market_value"), "issuer_name"
    )
    return (
        valued_lots.filter(F.col("issuer_name").isNotNull())
        .groupBy("portfolio_name", "issuer_name")
        .agg(F.count_distinct("cusip").alias("securities"), *totals("market_value"))
        .withColumn("issuer_rank", F.row_number().over(rank_window))
        .filter(F.col("issuer_rank") <= count)
        .join(portfolio_totals, "portfolio_name")
        .select(
            "portfolio_name",
            "issuer_rank",
            "issuer_name",
            "securities",
            "market_value",
            safe_divide(F.col("market_value"), F.col("whole")).alias("value_share"),
            safe_divide(F.sum("market_value").over(rank_window), F.col("whole")).alias(
                "cumulative_share"
            ),
        )
    )


def build_maturity_ladder(
    lots: DataFrame, attributes: DataFrame, report_date: date
) -> DataFrame:
    """Sum the face that matures and the face that becomes callable, per portfolio and quarter."""
    call_dates = (
        attributes.filter(F.col("attribute_cusip").isNotNull())
        .groupBy(F.col("attribute_cusip").alias("cusip"))
        .agg(F.min("non_call_date").alias("call_date"))
    )
    face_totals = lots.groupBy("portfolio_name", "cusip", "maturity_date").agg(
        *totals("current_face")
    )
    event_date = F.col("day")
    bucket = (
        F.when(event_date.isNull(), "none")
        .when(event_date <= report_date, "past")
        .otherwise(F.date_format(event_date, "yyyy-'Q'Q"))
    )
    return (
        lookup(face_totals, call_dates, ["cusip"])
        .unpivot(
            ["portfolio_name", "current_face"],
            ["maturity_date", "call_date"],
            "event",
            "day",
        )
        .groupBy("portfolio_name", bucket.alias("bucket"))
        .agg(
            total("current_face", where=F.col("event") == "maturity_date").alias(
                "maturing_face"
            ),
            total("current_face", where=F.col("event") == "call_date").alias(
                "callable_face"
            ),
        )
    )


def compute_portfolio_overlap(lots: DataFrame) -> DataFrame:
    """Compute the number and value of securities shared by each pair of portfolios.

    Lots are pre-aggregated to one row per security and portfolio name, so each security's array of
    holders is bounded by the number of configured names, regardless of its lot count.
    """
    holders = (
        lots.filter(F.col("cusip").isNotNull() & (F.col("market_value") > 0))
        .groupBy("cusip", F.col("portfolio_name").alias("name"))
        .agg(total("market_value").alias("stake"))
        .groupBy("cusip")
        .agg(F.sort_array(F.collect_list(F.struct("name", "stake"))).alias("holders"))
    )
    # Include self-pairs to get each portfolio's own security count in the same pass.
    pairs = checkpoint(
        holders.select("holders", F.posexplode("holders").alias("place", "a"))
        .withColumn(
            "b", F.explode(F.slice("holders", F.col("place") + 1, F.size("holders")))
        )
        .groupBy(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"))
        .agg(
            F.count("*").alias("shared_securities"),
            total(F.least("a.stake", "b.stake")).alias("shared_value"),
        )
    )
    shared_count = F.col("shared_securities")
    is_self_pair = F.col("name_a") == F.col("name_b")
    security_counts = pairs.filter(is_self_pair).select("name_a", shared_count)
    return (
        pairs.filter(~is_self_pair)
        .join(security_counts.toDF("name_a", "held_a"), "name_a")
        .join(security_counts.toDF("name_b", "held_b"), "name_b")
        .withColumn(
            "overlap_ratio",
            safe_divide(shared_count, F.col("held_a") + F.col("held_b") - shared_count),
        )
        .select(*pairs.columns, "overlap_ratio")
    )


def compute_cashflow_yields(lots: DataFrame, report_date: date) -> DataFrame:
    """Compute each portfolio's annual yield (IRR) from its coupons, principal and market value.

    Lots with the same term in years share payment dates, so they are aggregated first. The yield
    is then solved over one payment per year, which keeps the array small regardless of lot count.
    """
    face = F.col("current_face")
    coupon = F.col("coupon_rate")
    term = F.ceil(F.datediff("maturity_date", F.lit(report_date)) / _DAYS_PER_YEAR)
    totals_by_term = (
        lots.filter((face > 0) & (F.col("market_value") > 0))
        .filter(
            (F.col("maturity_date") > report_date) & is_finite(coupon) & (coupon >= 0)
        )
        .groupBy("portfolio_name", term.alias("term"))
        .agg(
            F.count("*").alias("lots"),
            *totals("market_value", "current_face"),
            F.sum(face * coupon / 100).alias("coupons"),
        )
    )
    is_maturity_year = F.col("year") == F.col("term")
    annual_cashflows = (
        totals_by_term.withColumn("year", F.explode(F.sequence(F.lit(1), "term")))
        .groupBy("portfolio_name", "year")
        .agg(
            F.sum(F.when(is_maturity_year, F.col("lots"))).alias("lots"),
            total("market_value", where=is_maturity_year).alias("market_value"),
            (F.sum("coupons") + total(face, where=is_maturity_year)).alias("amount"),
        )
    )
    # Skip years without a payment: 0 times an overflowing discount factor would be NaN.
    payment = F.when(F.col("amount") > 0, F.struct("year", "amount"))
    return (
        annual_cashflows.groupBy("portfolio_name")
        .agg(
            F.sum("lots").alias("lots"),
            *totals("market_value"),
            F.sort_array(F.collect_list(payment)).alias("payments"),
        )
        .withColumn(
            "cashflow_yield", _solve_yield(F.col("payments"), F.col("market_value"))
        )
        .drop("payments")
    )


def _solve_yield(payments: Column, price: Column) -> Column:
    """Solve for the yield by bisection. Payments are non-negative, so PV falls as yield rises."""

    def present_value(log_growth: Column) -> Column:
        return F.aggregate(
            payments,
            F.lit(0.0),
            lambda acc, payment: acc
            + payment["amount"] * F.exp(-log_growth * payment["year"]),
        )

    def bisection_step(log_growth: Column, iteration: Column) -> Column:
        step_size = _LOG_GROWTH_BOUND * F.pow(0.5, iteration)
        return log_growth + F.signum(present_value(log_growth) - price) * step_size

    return F.expm1(
        F.aggregate(
            F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)),
            F.lit(0.0),
            bisection_step,
        )
    )
