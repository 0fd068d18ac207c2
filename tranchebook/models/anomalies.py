"""Anomaly scoring and ranking of trades against security and portfolio baselines."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.functions.numbers import finite_or_null
from tranchebook.operators.joins import lookup
from tranchebook.operators.ordered import number_lines
from tranchebook.plans.ledger import trades
from tranchebook.scratch import checkpoint
from tranchebook.session import run_concurrently

# Prior weight, in trades, given to the parent group when smoothing a group's baseline.
_PRIOR_TRADES = 8
# Distance from the median to either quartile of a normal distribution, in standard deviations.
_NORMAL_QUARTILE = 0.6745
_QUARTILE_ACCURACY = 1_000
# Replaces non-positive prices so that their logarithm is defined and they score as outliers.
_MIN_PRICE = 1e-4
_PAR = 100.0


@dataclass(frozen=True)
class _TradeFeature:
    """A trade feature and the floors on its spread, which apply however little past trades vary.

    Portfolio history is less informative than the security's own, so its floor may be higher.
    """

    name: str
    own_spread: float
    general_spread: float


# Price and size are natural logarithms, so 0.02 is about 2 percent. The lag is in days.
_PRICE_FEATURE = _TradeFeature("price", 0.02, 0.1)
_TRADE_FEATURES = (
    _PRICE_FEATURE,
    _TradeFeature("size", 0.75, 0.75),
    _TradeFeature("lag", 7.0, 7.0),
)


def score_trades(
    transactions_df: DataFrame, attributes_df: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Score all purchases and sales, and rank them from most to least anomalous.

    Price, size and settlement lag each get a robust z-score: the absolute deviation from the
    baseline centre, divided by the baseline spread. Both statistics use quartiles to resist
    outliers, and blend the security, portfolio and firm levels by trade count. Prices are relative
    to the security's quote, or to par, so even a security's first trade is scored.

    ``score`` is the largest of the three and ``main_reason`` names its feature. ``needs_review`` is
    true at or above ``threshold``. A trade that settles before its trade date is always flagged.
    """
    features_df = _measure(trades(transactions_df))
    quotes_df = _compute_log_prices(attributes_df)
    normalised_df = lookup(features_df, quotes_df, ["cusip"]).withColumn(
        "price_measure", F.col("price_measure") - _get_reference_value(_PRICE_FEATURE)
    )
    portfolio_stats_df = normalised_df.rollup("portfolio_code").agg(
        _aggregate_robust_stats().alias("general")
    )
    security_stats_df = (
        features_df.dropna(subset="cusip")
        .groupBy("cusip")
        .agg(_aggregate_robust_stats().alias("own"))
    )
    security_stats_df = security_stats_df.join(quotes_df, "cusip", "left")
    # Approximate quartiles can differ slightly when recomputed. Checkpoint them so that a retried
    # task scores and sorts each trade exactly as the first attempt did.
    security_stats_df, portfolio_stats_df = run_concurrently(
        transactions_df.sparkSession,
        partial(checkpoint, security_stats_df),
        partial(checkpoint, portfolio_stats_df),
    )
    # The rollup has one row per configured portfolio code, plus a firm-wide row with a null code.
    firm_stats = F.max(F.when(F.col("portfolio_code").isNull(), F.col("general")))
    portfolio_stats_df = F.broadcast(
        portfolio_stats_df.withColumn(
            "firm", firm_stats.over(Window.partitionBy(F.lit(0)))
        )
    )
    joined_df = lookup(features_df, security_stats_df, ["cusip"]).join(
        portfolio_stats_df, "portfolio_code"
    )
    scores = {f"{feature.name}_score": _score(feature) for feature in _TRADE_FEATURES}
    negative_lag_score = F.when(F.col("settle_lag_days") < 0, threshold)
    scores["lag_score"] = F.greatest(scores["lag_score"], negative_lag_score)
    score = F.col("score")
    reasons = [
        F.when(F.col(f"{feature.name}_score") == score, feature.name)
        for feature in _TRADE_FEATURES
    ]
    scored_df = (
        joined_df.withColumns(scores)
        .withColumn("score", F.greatest(*scores, F.lit(0.0)))
        .select(
            "source_order",
            "portfolio_code",
            "cusip",
            F.col("type").alias("side"),
            "trade_date",
            "price",
            "quantity",
            "settle_lag_days",
            *scores,
            "score",
            F.when(score > 0, F.coalesce(*reasons)).alias("main_reason"),
            (score >= threshold).alias("needs_review"),
        )
    )
    ranked_df = number_lines(
        scored_df, [], [score.desc(), "source_order"], "review_rank"
    )
    return ranked_df.select("review_rank", *scored_df.columns)


def _measure(trades_df: DataFrame) -> DataFrame:
    """Add ``settle_lag_days`` and a ``<name>_measure`` column for each trade feature."""
    price = finite_or_null(F.col("price"))
    lag = F.datediff("settle_date", "trade_date")
    return trades_df.withColumns(
        {
            "settle_lag_days": lag,
            "price_measure": F.ln(F.when(price <= 0, _MIN_PRICE).otherwise(price)),
            "size_measure": F.log1p(F.abs("quantity")),
            "lag_measure": lag.cast("double"),
        }
    )


def _compute_log_prices(attributes_df: DataFrame) -> DataFrame:
    """Return the log market price of each security in the attributes table."""
    return (
        attributes_df.filter(F.col("attribute_cusip").isNotNull())
        .groupBy(F.col("attribute_cusip").alias("cusip"))
        .agg(F.ln(F.max(finite_or_null(F.col("market_price")))).alias("log_quote"))
    )


def _get_reference_value(feature: _TradeFeature) -> Column:
    """Return the value subtracted from a feature to make it comparable across securities."""
    return (
        F.coalesce("log_quote", F.ln(F.lit(_PAR)))
        if feature is _PRICE_FEATURE
        else F.lit(0.0)
    )


def _aggregate_robust_stats() -> Column:
    """Aggregate each feature's non-null count (``trades``), median (``centre``) and ``spread``.

    The spread uses the quartile nearer the median, as the other may be an outlier in small samples.
    """
    summaries = []
    for feature in _TRADE_FEATURES:
        measure_col = f"{feature.name}_measure"
        quartiles = F.percentile_approx(
            measure_col, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY
        )
        min_quartile_distance = F.least(
            quartiles[1] - quartiles[0], quartiles[2] - quartiles[1]
        )
        summary = F.struct(
            F.count(measure_col).alias("trades"),
            quartiles[1].alias("centre"),
            (min_quartile_distance / _NORMAL_QUARTILE).alias("spread"),
        )
        summaries.append(summary.alias(feature.name))
    return F.struct(*summaries)


def _score(feature: _TradeFeature) -> Column:
    """Compute a feature's z-score, shrinking each level's statistics towards its parent level."""
    reference = _get_reference_value(feature)
    remaining_weight = F.lit(1.0)
    centre = spread = F.lit(0.0)
    for level, min_spread, offset in (
        ("own", feature.own_spread, reference),
        ("general", feature.general_spread, 0.0),
        ("firm", feature.general_spread, 0.0),
    ):
        stats = F.col(level)[feature.name]
        count = F.coalesce(stats["trades"], F.lit(0))
        # Only price has a fallback beyond the firm level: its reference value.
        is_last = level == "firm" and feature is not _PRICE_FEATURE
        weight = (
            remaining_weight
            if is_last
            else remaining_weight * count / (count + _PRIOR_TRADES)
        )
        centre += weight * F.coalesce(stats["centre"] - offset, F.lit(0.0))
        spread += weight * F.greatest(stats["spread"], F.lit(min_spread))
        remaining_weight -= weight
    deviation = F.abs(F.col(f"{feature.name}_measure") - reference - centre)
    return deviation / (spread + remaining_weight * feature.general_spread)
