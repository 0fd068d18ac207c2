"""Tests for analytics against approximation error bounds and hand-computed results."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import REPORT_DATE, inputs, make_rows
from tests.comparing import run_reference_query, to_sorted_tuples
from tranchebook.analytics import activity, changes, lots, queries, trading
from tranchebook.plans.book import Book


def test_distinct_count_is_exact_within_sketch_capacity(spark, medium_dir):
    estimated = queries.approx_traded_securities(spark, medium_dir)
    assert to_sorted_tuples(estimated) == to_sorted_tuples(
        run_reference_query("exact_traded_securities", medium_dir)
    )


def test_high_cardinality_estimate_ignores_duplicates(spark):
    transactions = spark.range(300_000).select(
        F.hex("id").alias("cusip"),
        F.lit("IG").alias("portfolio_name"),
        F.lit(REPORT_DATE).alias("trade_date"),
    )
    without_duplicates, with_duplicates = [
        to_sorted_tuples(
            activity.estimate_distinct_securities(df).select("approx_securities")
        )
        for df in (
            transactions.coalesce(1),
            transactions.union(transactions).repartition(5),
        )
    ]
    assert (
        without_duplicates
        == with_duplicates
        == [(pytest.approx(300_000, rel=0.03),)] * 4
    )


def test_price_quantile_rank_error_is_within_one_percent(spark, medium_dir):
    prices_by_group = {
        row[:2]: row[2]
        for row in to_sorted_tuples(
            run_reference_query("sorted_trade_prices", medium_dir)
        )
    }
    estimated = to_sorted_tuples(
        queries.approx_trade_price_quantiles(spark, medium_dir)
    )
    assert [row[:2] for row in estimated] == list(prices_by_group)
    for tranche, side, count, *quantiles in estimated:
        prices = prices_by_group[tranche, side]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_computes_fifo_realized_gains(spark):
    transactions = make_rows(
        "source_order cusip tran_type quantity price",
        (1, "X", "BUY", 100, 90.0),
        (2, "X", "SELL", 150, 100.0),
        (3, "X", "BUY", 100, 96.0),
        (4, "X", "SELL", 80, 95.0),
        (5, "X", "SELL", 10, 99.0),
        (6, "half", "BUY", 5_000, 100.0000005),
        (7, "half", "SELL", 5_000, 100.0),
        (8, "never bought", "SELL", 7, 100.0),
        (9, "absurd", "BUY", 1, 1e300),
        (10, "absurd", "BUY", 100, 99.0),
        (11, "absurd", "SELL", 1, 100.0),
        (12, "absurd", "SELL", 100, 100.0),
        portfolio_code="PF0",
        trade_date=REPORT_DATE,
    )
    gains = trading.compute_fifo_gains(
        Book(inputs(spark, bond_transactions=transactions)).transactions
    )
    assert to_sorted_tuples(gains.drop("portfolio_code", "cusip", "trade_date")) == [
        (2, 150, 0, 12),
        (4, 50, 30, Decimal("-0.5")),
        (5, 0, 10, 0),
        (7, 5_000, 0, Decimal("-0.0001")),
        (8, 0, 7, 0),
        (11, 1, 0, None),
        (12, 100, 0, 1),
    ]


def test_gains_are_exact_for_extreme_prices_and_null_on_overflow(spark):
    cases = {
        "billion": ([(100, 100.0)], (100, 1e9), Decimal("999999900")),
        "cancelling": ([(1, 1e300), (1, -1e300)], (2, 50.0), 1),
        "equal": ([(3, 1.5e308)], (2, 1.5e308), 0),
        "neighbours": (
            [(100, 999_999_999.999999)],
            (100, 1_000_000_000.0001),
            Decimal("0.0001"),
        ),
        "rounded half": (
            [(0.0001, 1_000_000_050.0)],
            (0.0001, 0.0),
            Decimal("-1000.0001"),
        ),
        "just fits": (
            [(1_000_000, 0.000001)],
            (1_000_000, 1e22),
            Decimal("9" * 26 + ".99"),
        ),
        "too large": ([(1_000_000, 0.0)], (1_000_000, 1e22), None),
        "unmatched": ([], (1, 1e300), 0),
    }
    trades = [
        (cusip, side, *trade)
        for cusip, (purchases, sale, _) in cases.items()
        for side, trade in [
            *[("BUY", purchase) for purchase in purchases],
            ("SELL", sale),
        ]
    ]
    transactions = make_rows(
        "source_order cusip tran_type quantity price",
        *[(source_order, *trade) for source_order, trade in enumerate(trades)],
        portfolio_code="PF0",
        trade_date=REPORT_DATE,
    )
    gains = trading.compute_fifo_gains(
        Book(inputs(spark, bond_transactions=transactions)).transactions
    )
    expected = {cusip: gain for cusip, (*_, gain) in cases.items()}
    assert dict(to_sorted_tuples(gains.select("cusip", "realized_gain"))) == expected


def test_value_bridge_compares_only_consecutive_snapshots(spark):
    dates = [date(2025, month, 28) for month in range(1, 6)]
    positions = make_rows(
        "as_of_date portfolio security_id current_face market_price",
        (dates[0], "PF0", "returns", 100, 100.0),
        (dates[2], "PF0", "returns", 50, 90.0),
        (dates[2], "PF0", "returns", 50, 90.0),
        (dates[3], "PF1", "returns", 300, None),
        (dates[3], None, "returns", 7, 110.0),
        (dates[1], "PF0", None, 9, 100.0),
        (dates[0], "PF2", "unpriced", None, None),
        (dates[1], "PF2", "unpriced", 10, math.nan),
        (dates[4], "PF2", "returns", 10, 50.0),
        (None, "PF0", "returns", 1, 100.0),
    )
    input_tables = inputs(spark, feed_positions=positions)
    bridge = changes.compute_value_bridge(
        input_tables["feed_positions"], input_tables.portfolios()
    )
    assert to_sorted_tuples(bridge) == [
        ("HY", dates[1], dates[0], 0, 0, 0, 0, 0, 0, 1),
        ("HY", dates[2], dates[1], 0, 0, 0, 0, 0, 0, 1),
        ("HY", dates[4], dates[3], 0, 5, 0, 0, 0, 5, 0),
        ("IG", dates[1], dates[0], 100, 0, -100, 0, 0, 0, 0),
        ("IG", dates[2], dates[1], 0, 90, 0, 0, 0, 90, 0),
        ("IG", dates[3], dates[2], 90, 0, 0, 220, 20, 330, 0),
        ("IG", dates[4], dates[3], 330, 0, -330, 0, 0, 0, 0),
    ]


def test_yield_excludes_lot_whose_coupon_overflows_double(spark):
    lot = {
        "portfolio_code": "PF0",
        "current_face": 1,
        "market_value": 1,
        "maturity_date": date.max,
    }
    holdings = [lot | {"coupon_rate": coupon} for coupon in ("5", "1e999")]
    yields = lots.compute_cashflow_yields(
        Book(inputs(spark, bond_holdings=holdings)).lots, REPORT_DATE
    )
    assert to_sorted_tuples(yields.select("lots", "cashflow_yield")) == [
        (1, pytest.approx(0.05))
    ]


@pytest.mark.parametrize(
    ("coupon", "value", "maturity", "expected"),
    [
        ("5", 100, date(2056, 1, 1), 0.05),
        ("0", 81, REPORT_DATE + timedelta(days=366), 1 / 9),
        ("0", 125, REPORT_DATE + timedelta(days=1), -0.2),
        ("0", 0.0001, REPORT_DATE + timedelta(days=365), 999_999),
        ("0", 200, REPORT_DATE + timedelta(days=365 * 7_000), 0.5 ** (1 / 7_000) - 1),
    ],
)
def test_yields_match_closed_form_solutions(spark, coupon, value, maturity, expected):
    holdings = make_rows(
        "coupon_rate market_value maturity_date",
        (coupon, value, maturity),
        portfolio_code="PF0",
        current_face=100,
    )
    yields = lots.compute_cashflow_yields(
        Book(inputs(spark, bond_holdings=holdings)).lots, REPORT_DATE
    )
    assert yields.first().cashflow_yield == pytest.approx(expected, rel=1e-9)
