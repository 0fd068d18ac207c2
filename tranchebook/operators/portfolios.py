"""Filter rows to a report's portfolios and aggregate them by portfolio view."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.config import ALL_PORTFOLIOS, Portfolios
from tranchebook.functions.mappings import map_lookup
from tranchebook.functions.numbers import coalesce_zero, totals

OTHER_PORTFOLIO = "Other"
SUBTOTAL = "All"


def portfolio_name(code: Column, portfolios: Portfolios) -> Column:
    """Map a portfolio code to its display name, or to ``Other`` if it is out of scope."""
    return F.coalesce(map_lookup(code, portfolios.name_by_code), F.lit(OTHER_PORTFOLIO))


def filter_to_portfolios(
    df: DataFrame, portfolios: Portfolios, code_column: str = "portfolio_code"
) -> DataFrame:
    """Keep the rows that exactly match an in-scope code, and add their ``portfolio_name``.

    The codes are literals, so the filter is pushed down to the file scan and no join is needed.
    """
    code = F.col(code_column)
    return df.filter(code.isin(portfolios.codes)).withColumn(
        "portfolio_name", portfolio_name(code, portfolios)
    )


def in_view(view: str) -> Column:
    """Return a predicate for rows whose amounts count towards the portfolio ``view``."""
    return F.lit(True) if view == ALL_PORTFOLIOS else F.col("portfolio_name") == view


def expand_for_subtotals(df: DataFrame, *columns: str) -> DataFrame:
    """Replicate each row for every subtotal it belongs to, ready for re-aggregation.

    ``portfolio_view`` is the row's portfolio name or ``All Portfolios``, and each of ``columns``
    keeps its value or becomes ``All``. Pass pre-aggregated rows so that, unlike with ``cube``,
    only the groups are replicated rather than the raw input.
    """
    views = F.array("portfolio_name", F.lit(ALL_PORTFOLIOS))
    df = df.withColumn("portfolio_view", F.explode(views)).drop("portfolio_name")
    for name in columns:
        df = df.withColumn(name, F.explode(F.array(name, F.lit(SUBTOTAL))))
    return df


def aggregate_by_view(
    df: DataFrame, key: str, measures: Mapping[str, Column], portfolios: Portfolios
) -> DataFrame:
    """Aggregate to one row per key and portfolio view, filling missing combinations with 0.

    ``measures`` are monetary aggregates that are additive across portfolios. They are computed per
    key and portfolio name first, so each key collects at most one entry per configured name.
    """
    by_portfolio = df.groupBy(key, "portfolio_name").agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    entries = F.collect_list(F.struct("portfolio_name", F.struct(*measures)))
    grand_totals = F.create_map(F.lit(ALL_PORTFOLIOS), F.struct(*totals(*measures)))
    amounts = F.try_element_at("by_view", "portfolio_view")
    return (
        by_portfolio.groupBy(key)
        .agg(F.map_concat(grand_totals, F.map_from_entries(entries)).alias("by_view"))
        .withColumn("portfolio_view", F.explode(F.lit(portfolios.views)))
        .select(
            key,
            "portfolio_view",
            *[coalesce_zero(amounts[name]).alias(name) for name in measures]
        )
    )
