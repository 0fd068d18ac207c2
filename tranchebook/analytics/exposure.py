"""Portfolio exposure by tranche, manager, band and collateral.

These functions take enriched positions whose missing tranche has been set to ``NR``; see
:attr:`tranchebook.plans.book.Book.exposures`. Each pre-aggregates the positions at the finest
grain it needs, then derives subtotals and shares from the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.config import Portfolios
from tranchebook.functions.numbers import is_finite, safe_divide, total, totals
from tranchebook.functions.ratings import TRANCHES
from tranchebook.operators.joins import with_group_total
from tranchebook.operators.ordered import Rank, with_running_aggregates
from tranchebook.operators.portfolios import SUBTOTAL, expand_for_subtotals
from tranchebook.plans.holdings import HOLDING_MEASURES
from tranchebook.plans.master import UNKNOWN_MANAGER
from tranchebook.scratch import checkpoint

# Maps each value-weighted average to its source column in the positions.
WEIGHTED_AVERAGE_COLUMNS = {
    "avg_coupon": "coupon_rate",
    "avg_yield": "yield_rate",
    "avg_spread": "spread",
    "avg_wal": "wal",
    "avg_dm": "implied_dm",
}

# Position columns used as breakdown dimensions in the exposure summary.
SUMMARY_DIMENSIONS = (
    "tranche_rating",
    "wal_range",
    "coupon_range",
    "vintage",
    "collateral_type",
    "manager",
)

_AMOUNT_COLUMNS = (*HOLDING_MEASURES, "original_cost")


def aggregate_by_tranche(positions: DataFrame) -> DataFrame:
    """Aggregate position count, face, value, cost and value share by portfolio view and tranche."""
    tranche_totals = _aggregate_positions(
        positions, ["tranche_rating"], _AMOUNT_COLUMNS, subtotals=[]
    )
    # Each window partition has only one row per tranche.
    view_value = F.sum("market_value").over(Window.partitionBy("portfolio_view"))
    return tranche_totals.withColumn(
        "value_share", safe_divide(F.col("market_value"), view_value)
    )


def aggregate_by_wal_and_coupon(positions: DataFrame) -> DataFrame:
    """Aggregate each portfolio view by average-life band and coupon band, with all subtotals."""
    band_columns = ["wal_range", "coupon_range"]
    return _aggregate_positions(
        positions, band_columns, HOLDING_MEASURES, subtotals=band_columns
    )


def aggregate_by_manager(
    positions: DataFrame, managers: DataFrame, portfolios: Portfolios
) -> DataFrame:
    """Compute exposure and value rank per view for each of ``managers``, with zeros if not held."""
    holdings = (
        positions.filter(F.col("manager").isNotNull())
        .groupBy("portfolio_name", "manager", "cusip")
        .agg(*totals(*HOLDING_MEASURES))
    )
    manager_views = managers.withColumn(
        "portfolio_view", F.explode(F.lit(portfolios.views))
    )
    exposure = checkpoint(
        expand_for_subtotals(holdings)
        .unionByName(manager_views, allowMissingColumns=True)
        .groupBy("portfolio_view", "manager")
        .agg(F.count_distinct("cusip").alias("securities"), *totals(*HOLDING_MEASURES))
    )
    return with_running_aggregates(
        exposure, ["portfolio_view"], [F.desc("market_value")], value_rank=Rank()
    )


def pivot_manager_by_tranche(positions: DataFrame) -> DataFrame:
    """Pivot market value to one row per manager and a column for each of the eight tranches."""
    tranche_columns = [
        total("market_value", where=F.col("tranche_rating") == name).alias(
            f"value_{name.lower()}"
        )
        for name in TRANCHES
    ]
    return (
        positions.fillna({"manager": UNKNOWN_MANAGER})
        .groupBy("manager")
        .agg(*tranche_columns, total("market_value").alias("value_total"))
    )


def rollup_by_collateral_and_vintage(positions: DataFrame) -> DataFrame:
    """Roll up by portfolio, collateral type and vintage, with each row's share of its parent.

    ``depth`` distinguishes subtotals from groups with a null collateral type or vintage.
    """
    levels = ["portfolio_name", "collateral_type", "vintage"]
    depth = F.col("depth")
    rollup_keys = {
        name: F.when(depth > index, F.col(name)) for index, name in enumerate(levels)
    }
    rollup = checkpoint(
        positions.groupBy(*levels, "cusip")
        .agg(*totals(*HOLDING_MEASURES))
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.lit(len(levels)))))
        .withColumns(rollup_keys)
        .groupBy("depth", *levels)
        .agg(F.count_distinct("cusip").alias("securities"), *totals(*HOLDING_MEASURES))
    )
    # A parent's value is the sum of its child rows.
    with_parent_key = rollup.withColumn(
        "parent", F.slice(F.array(*levels), 1, depth - 1)
    )
    return with_group_total(
        with_parent_key, ["parent"], "market_value", "parent_value"
    ).select(
        *rollup.columns,
        safe_divide(F.col("market_value"), F.col("parent_value")).alias("parent_share"),
    )


def compute_weighted_metrics(positions: DataFrame) -> DataFrame:
    """Compute value-weighted coupon, yield, spread, WAL and DM per view, by tranche and overall."""
    partial_sums = (
        positions.filter(F.col("market_value") > 0)
        .groupBy("portfolio_name", "tranche_rating")
        .agg(*totals("market_value"), *_weighted_sums())
    )
    return (
        expand_for_subtotals(partial_sums, "tranche_rating")
        .groupBy("portfolio_view", "tranche_rating")
        .agg(*totals("market_value"), *_weighted_averages())
    )


def summarize_exposure(positions: DataFrame) -> DataFrame:
    """Build the report summary: each view's total and six breakdowns in a single table.

    Each row holds the totals, value share and weighted averages for one view, ``dimension`` and
    ``bucket``. The buckets of each dimension sum to the view's ``total`` row.
    """
    buckets = {"total": F.lit(SUBTOTAL)} | {
        name: F.coalesce(name, F.lit("Unknown")) for name in SUMMARY_DIMENSIONS
    }
    bucket_map = F.map_from_arrays(F.lit(list(buckets)), F.array(*buckets.values()))
    partial_sums = (
        positions.select("*", F.explode(bucket_map).alias("dimension", "bucket"))
        .groupBy("portfolio_name", "dimension", "bucket")
        .agg(
            F.count("*").alias("position_count"),
            *totals(*_AMOUNT_COLUMNS),
            *_weighted_sums(),
        )
    )
    summary = checkpoint(
        expand_for_subtotals(partial_sums)
        .groupBy("portfolio_view", "dimension", "bucket")
        .agg(
            F.sum("position_count").alias("position_count"),
            *totals(*_AMOUNT_COLUMNS),
            *_weighted_averages(),
        )
    )
    return with_group_total(
        summary, ["portfolio_view", "dimension"], "market_value", "whole"
    ).select(
        *summary.columns,
        safe_divide(F.col("market_value"), F.col("whole")).alias("value_share"),
    )


def _aggregate_positions(
    positions: DataFrame,
    group_columns: list[str],
    amount_columns: tuple[str, ...],
    subtotals: list[str],
) -> DataFrame:
    """Count positions and sum ``amount_columns`` by portfolio view and ``group_columns``."""
    partial_sums = positions.groupBy("portfolio_name", *group_columns).agg(
        F.count("*").alias("position_count"), *totals(*amount_columns)
    )
    return (
        expand_for_subtotals(partial_sums, *subtotals)
        .groupBy("portfolio_view", *group_columns)
        .agg(F.sum("position_count").alias("position_count"), *totals(*amount_columns))
    )


def _weighted_sums() -> list[Column]:
    """Return each average's numerator and denominator, summed over rows with positive value."""
    sums = []
    for name, column in WEIGHTED_AVERAGE_COLUMNS.items():
        is_valid = is_finite(F.col(column)) & (F.col("market_value") > 0)
        weight = F.when(is_valid, F.col("market_value").cast("double"))
        sums.append(F.sum(weight * F.col(column)).alias(f"{name}_sum"))
        sums.append(F.sum(weight).alias(f"{name}_weight"))
    return sums


def _weighted_averages() -> list[Column]:
    """Return aggregates that combine the output of :func:`_weighted_sums` into averages."""
    return [
        safe_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_weight")).alias(name)
        for name in WEIGHTED_AVERAGE_COLUMNS
    ]
