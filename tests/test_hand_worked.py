"""Test queries against hand-calculated results for a small synthetic dataset.

The reference SQL could misinterpret a requirement in the same way as the code it validates,
so these expected values provide an independent check.
"""

import json
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.builders import utc_timestamp, reply, make_rows, write_tables
from tests.catalogue import QUERIES

SEP30, OCT31, NOV29, NOV30 = [
    date(2025, *day) for day in ((9, 30), (10, 31), (11, 29), (11, 30))
]
DEC15 = date(2025, 12, 15)
DEC31 = date(2025, 12, 31)
JAN5, JAN30, JAN31 = [date(2026, 1, day) for day in (5, 30, 31)]
END_OF_NOVEMBER = datetime(2025, 11, 30, 23, 59, 59, tzinfo=UTC)
START_OF_DECEMBER = datetime(2025, 12, 1, tzinfo=UTC)

PORTFOLIOS = make_rows(
    "portfolio_code profile portfolio_name",
    ("PF0", "strategy", "IG"),
    ("PF1", "strategy", "IG"),
    ("PF2", "strategy", "HY"),
    ("PF6", "accounts", "Acc"),
)
HOLDINGS = make_rows(
    "portfolio_code cusip current_face market_value original_cost issuer_name coupon_rate "
    "maturity_date yield_rate investment_type",
    ("PF0", "A", 100, 90, 80, "Oak", "4", JAN30, 5.0, None),
    ("PF1", "A", 100, 10, None, "Oak", "FLOAT", JAN31, math.nan, None),
    ("PF2", "A", 50, 50, 60, "Oak", "7", None, None, None),
    ("PF2", "B", 40, 25, 20, "Elm", "3", date(2026, 4, 1), 8.0, None),
    ("PF0", "C", 10, -20, 5, None, None, None, None, None),
    ("PF0", "A", 999, 0, 999, "Oak", "4", None, None, None),
    ("PFX", "A", 7, 7, 7, "Oak", "4", None, None, None),
    ("PF6", "A", 30, 30, 20, "Elm", None, None, None, "CLO"),
    ("PF6", "B", 10, 30, 45, "Ash", None, None, None, "CLO"),
    ("PF6", None, 5, 40, None, None, None, None, None, None),
)
ATTRIBUTES = make_rows(
    "attribute_cusip manager sp_rating moody_rating fitch_rating wal implied_dm vintage "
    "collateral_type non_call_date",
    *[("A", "M1", "AAA", "Baa1", None, "2", 100.0, "2020", "CLO", date(2026, 3, 31))]
    * 2,
    ("B", "M2", "BB", None, None, "10", 300.0, None, "CLO", date(2027, 7, 1)),
    ("B", "M2", "NR", "\xa0B", "zzz", "tbd", None, None, None, None),
    ("D", "M3", "zzz", None, None, None, None, None, None, None),
)
TRANSACTIONS = make_rows(
    "source_order portfolio_code cusip tran_type trade_date quantity price cost_proceeds "
    "coupon_rate",
    (1, "PF0", "A", "BUY", NOV30, 100, 99.0, 99, None),
    (2, "PF0", "A", "BUY", NOV30, 100, 99.0, 99, math.nan),
    (3, "PF2", "A", "SELL", NOV30, 50, 99.0, -49, None),
    (4, "PF0", "A", "SELL", NOV30, 20, 99.0, None, None),
    (5, "PF0", "B", "MBS PMT", JAN5, -30, None, 30, 4.0),
    (6, "PF1", "B", "MBS PMT", JAN31, -10, None, 10, 8.0),
    (7, "PF0", "B", "MBS PMT", None, -5, None, None, math.nan),
    (8, "PF2", "B", "CALL", NOV29, -7, None, 7, 5.0),
    (9, "PF2", "B", "CALL", NOV29, 7, None, -7, 5.0),
    (10, "PF6", "A", "MBS PMT", DEC15, -3, None, None, None),
    (11, "PF6", "B", "sell", DEC15, 9, None, None, None),
    security_description="note",
)
FEED_POSITIONS = make_rows(
    "as_of_date portfolio security_id current_face market_price sp moody",
    (SEP30, "PF0", "A", 100, 100.0, "AAA", None),
    (OCT31, "PF0", "A", 100, 100.0, "AAA", None),
    (NOV30, "PF0", "A", 280, 100.0, "BB", None),
    (NOV30, "PF2", "A", -50, 90.0, "AAA", None),
    (DEC31, "PF0", "A", 280, 110.0, "NR", "Baa1"),
    (SEP30, "PF0", "B", 10, None, "BB", None),
    (NOV30, "PF0", "B", 10, 50.0, "BB", None),
    (DEC31, "PF0", "B", 10, 50.0, "BB", None),
)
FEED_TRANSACTIONS = make_rows(
    "record_no received_at txn_num last_update_date_time is_canceled profit_center_code "
    "transaction_type security_id trade_date quantity",
    (1, END_OF_NOVEMBER, 1, utc_timestamp(1), False, "PF0", "BUY", "A", NOV30, 100),
    (2, START_OF_DECEMBER, 1, utc_timestamp(2), None, "PF0", "BUY", "A", NOV30, 200),
    (3, END_OF_NOVEMBER, 2, utc_timestamp(1), False, "PF2", "SELL", "A", NOV30, 50),
    (4, utc_timestamp(10), 2, utc_timestamp(1), True, "PF2", "SELL", "A", NOV30, 50),
    (5, utc_timestamp(10), 3, None, False, "PF0", "SELL", "A", NOV30, 25),
    (
        6,
        utc_timestamp(10),
        None,
        utc_timestamp(1),
        False,
        "PF0",
        "SELL",
        "A",
        NOV30,
        77,
    ),
    (7, utc_timestamp(10), 4, utc_timestamp(1), False, "PFX", "BUY", None, JAN30, 1),
    (
        8,
        utc_timestamp(10),
        5,
        utc_timestamp(1),
        False,
        "PF0",
        "MBS PMT",
        "B",
        JAN5,
        -30,
    ),
    (9, utc_timestamp(11), 5, None, False, "PF0", "MBS PMT", "B", JAN5, -99),
    security_desc="note",
    maturity_date=JAN31,
    trade_price=99.0,
)
LANDED_POSITIONS = make_rows(
    "portfolio securityId currentFace marketPrice sp moody portfolioManager wal",
    ("PF0", "A", 5_000, 100.0000005, "NR", "Aa2", "Straße", 2.5),
    ("PF2", "A", -0.0001, 100.0000005, "NR", "Aa2", "Straße", 2.5),
    ("PF0", "E", 0.0001, 1e18, "zzz", None, None, None),
    ("PF0", "E", 1, 1e18, "zzz", None, None, None),
)
LANDED_TRANSACTIONS = make_rows(
    "txnNum isCanceled profitCenterCode transactionType securityId tradeDate quantity",
    (1, False, "PF0", "BUY", "A", "2025-11-30", 300),
    (5, True, "PF0", "MBS PMT", "B", "2026-01-05", -30),
    (6, False, "PF0", "BUY", "A", "2025-11-29", 1),
    (7, False, "PF6", "BUY", "A", "2026-01-30", 1),
    (8, None, "PF2", "SELL", "A", "2026-01-30", 5),
    lastUpdateDateTime="2026-01-02T00:00:00Z",
    securityDesc="note",
    maturityDate="2026-01-31",
    tradePrice=99,
)
RESPONSES = [
    reply(1, json.dumps({"positions": LANDED_POSITIONS})),
    reply(2, json.dumps({"positions": LANDED_POSITIONS}), request_date=DEC31),
    reply(
        3, json.dumps({"basisTransactions": LANDED_TRANSACTIONS}), "basisTransactions"
    ),
    reply(
        4,
        '{"basisTransactions": [{"txnNum": 8, "isCanceled": true}',
        "basisTransactions",
    ),
]

BOOKINGS_QUERY = "portfolio_code, tran_type, cusip, trade_date, quantity, portfolio_name FROM {result}"

# Per query: the SQL to select from its result, then the expected rows. A dash represents null.
EXPECTED = {
    "exposure_by_tranche": """* FROM {result}
        All Portfolios, AAA, 3, 250, 150, 140, 0.8333
        All Portfolios, BB, 1, 40, 25, 20, 0.1389
        All Portfolios, NR, 2, 50, 5, 25, 0.02778
        HY, AAA, 1, 50, 50, 60, 0.5
        HY, BB, 1, 40, 25, 20, 0.25
        HY, NR, 1, 40, 25, 20, 0.25
        IG, AAA, 2, 200, 100, 80, 1.25
        IG, NR, 1, 10, -20, 5, -0.25""",
    "exposure_by_manager": """* FROM {result}
        All Portfolios, M1, 1, 250, 150, 1
        All Portfolios, M2, 1, 80, 50, 2
        All Portfolios, M3, 0, 0, 0, 3
        HY, M1, 1, 50, 50, 1
        HY, M2, 1, 80, 50, 1
        HY, M3, 0, 0, 0, 3
        IG, M1, 1, 200, 100, 1
        IG, M2, 0, 0, 0, 2
        IG, M3, 0, 0, 0, 2""",
    "exposure_by_wal_and_coupon": """* FROM {result} WHERE portfolio_view = 'IG'
        IG, 2<4, 4<5, 1, 100, 90
        IG, 2<4, 0, 1, 100, 10
        IG, 2<4, All, 2, 200, 100
        IG, unknown, 0, 1, 10, -20
        IG, unknown, All, 1, 10, -20
        IG, All, 4<5, 1, 100, 90
        IG, All, 0, 2, 110, -10
        IG, All, All, 3, 210, 80""",
    "exposure_by_collateral_and_vintage": """* FROM {result}
        1, HY, -, -, 2, 130, 100, 0.5556
        1, IG, -, -, 2, 210, 80, 0.4444
        2, HY, CLO, -, 2, 90, 75, 0.75
        2, HY, -, -, 1, 40, 25, 0.25
        2, IG, CLO, -, 1, 200, 100, 1.25
        2, IG, -, -, 1, 10, -20, -0.25
        3, HY, CLO, 2020, 1, 50, 50, 0.6667
        3, HY, CLO, -, 1, 40, 25, 0.3333
        3, HY, -, -, 1, 40, 25, 1
        3, IG, CLO, 2020, 1, 200, 100, 1
        3, IG, -, -, 1, 10, -20, 1""",
    "manager_tranche_matrix": """* FROM {result}
        M1, 150, 0, 0, 0, 0, 0, 0, 0, 150
        M2, 0, 0, 0, 0, 25, 0, 0, 25, 50
        Unknown, 0, 0, 0, 0, 0, 0, 0, -20, -20""",
    "portfolio_weighted_metrics": """* FROM {result} WHERE tranche_rating IN ('All', 'NR')
        All Portfolios, All, 200, 4.526, 6.071, -, 3.143, 128.6
        All Portfolios, NR, 25, 3, 8, -, -, -
        HY, All, 100, 5, 8, -, 4.667, 166.7
        HY, NR, 25, 3, 8, -, -, -
        IG, All, 100, 4, 5, -, 2, 100""",
    "template_summary_block": """bucket, position_count, market_value, avg_coupon, value_share \
        FROM {result} WHERE portfolio_view = 'IG' AND dimension IN ('total', 'tranche_rating')
        All, 3, 80, 4, 1
        AAA, 2, 100, 4, 1.25
        NR, 1, -20, -, -0.25""",
    "account_gains_by_investment_type": """* FROM {result}
        Acc, CLO, 2, 60, 65, 10, -15, 0
        Acc, -, 1, 40, 0, 0, 0, 1""",
    "top_issuer_concentration": """* FROM {result}
        Acc, 1, Ash, 1, 30, 0.3, 0.3
        Acc, 2, Elm, 1, 30, 0.3, 0.6
        HY, 1, Oak, 1, 50, 0.6667, 0.6667
        HY, 2, Elm, 1, 25, 0.3333, 1
        IG, 1, Oak, 1, 100, 1, 1""",
    "maturity_and_call_ladder": """* FROM {result}
        Acc, 2026-Q1, 0, 30
        Acc, 2027-Q3, 0, 10
        Acc, none, 45, 5
        HY, 2026-Q1, 0, 50
        HY, 2026-Q2, 40, 0
        HY, 2027-Q3, 0, 40
        HY, none, 50, 0
        IG, past, 100, 0
        IG, 2026-Q1, 100, 200
        IG, none, 10, 10""",
    "portfolio_overlap": """* FROM {result}
        Acc, HY, 2, 55, 1
        Acc, IG, 1, 30, 0.5
        HY, IG, 1, 50, 0.5""",
    "holdings_all_views": """* FROM {result}
        A, All Portfolios, 250, 150
        A, HY, 50, 50
        A, IG, 200, 100
        B, All Portfolios, 80, 50
        B, HY, 80, 50
        B, IG, 0, 0
        C, All Portfolios, 10, -20
        C, HY, 0, 0
        C, IG, 10, -20""",
    "report_control_totals": """* FROM {result}
        input, 1, 10, 3, 1351, 262
        in_scope, 2, 6, 3, 1299, 155
        open, 3, 5, 3, 300, 155
        positions, 4, 6, 3, 340, 180
        report_securities, 5, 3, 3, 340, 180
        report_lines, 6, 6, 3, 920, 530""",
    "split_ratings": """* FROM {result}
        A, AAA, BBB, 3, 2""",
    "unmapped_ratings": """* FROM {result}
        Fitch, zzz, 1, 0, -
        Moody's, \xa0B, 1, 1, B
        SP, zzz, 1, 1, -""",
    "paydown_weighted_coupon": """* FROM {result}
        Call, B, note, 0, -
        Paydown, B, note, -40, 5""",
    "trade_proceeds": """* FROM {result}
        A, BUY, All Portfolios, 2, 200, 198
        A, BUY, IG, 2, 200, 198
        A, SELL, All Portfolios, 2, 70, -49
        A, SELL, HY, 1, 50, -49
        A, SELL, IG, 1, 20, 0""",
    "activity_all_views": """* FROM {result}
        A, Acc, 3, 0, 0
        A, All Portfolios, 3, 0, 0
        B, Acc, 0, 0, 0
        B, All Portfolios, 0, 0, 0""",
    "lookback_window_totals": """* FROM {result}
        2025-11-30, HY, Call, 2025-09-30, 2, 0, 0
        2025-11-30, HY, SELL, 2025-09-30, 1, 50, -49
        2025-11-30, IG, BUY, 2025-09-30, 2, 200, 198
        2025-11-30, IG, SELL, 2025-09-30, 1, 20, 0
        2026-01-31, HY, SELL, 2025-11-30, 1, 50, -49
        2026-01-31, IG, BUY, 2025-11-30, 2, 200, 198
        2026-01-31, IG, Paydown, 2025-11-30, 2, -40, 40
        2026-01-31, IG, SELL, 2025-11-30, 1, 20, 0""",
    "monthly_activity_summary": """* FROM {result}
        Acc, 2025-12-01, 0, 0, 3, 0, -3, -3
        HY, 2025-11-01, 0, 50, 0, 0, -50, -50
        IG, 2025-11-01, 200, 20, 0, 0, 180, 180
        IG, 2025-12-01, 0, 0, 0, 0, 0, 180
        IG, 2026-01-01, 0, 0, 40, 0, -40, 140""",
    "approx_busiest_securities": """* FROM {result}
        Acc, 1, A, 1
        Acc, 2, B, 1
        HY, 1, B, 2
        HY, 2, A, 1
        IG, 1, A, 3
        IG, 2, B, 3""",
    "cross_portfolio_trades": """* FROM {result}
        A, 2025-11-30, 99, PF2, PF0, 50, 200, 50""",
    "duplicate_transactions": """* FROM {result}
        2, 1, 2, PF0, A, BUY, 100""",
    "rating_history": """* FROM {result}
        A, 2025-09-30, 2025-12-31, AAA, AAA, 3
        A, 2025-12-31, -, Baa1, BBB, 1
        B, 2025-09-30, -, BB, BB, 3""",
    "rating_migration_matrix": """* FROM {result}
        AAA, AAA, 2, 0.6667
        AAA, BBB, 1, 0.3333
        BB, BB, 1, 1""",
    "projected_tranche_exposure": """* FROM {result} WHERE step_no = 2
        HY, 2, AAA, 22.22
        HY, 2, BBB, 27.78
        HY, 2, BB, 25
        HY, 2, NR, 25
        IG, 2, AAA, 44.44
        IG, 2, BBB, 55.56""",
    "stale_price_runs": """* FROM {result}
        A, 2025-09-30, 2025-11-30, 3, 100, False""",
    "position_rollforward": """* FROM {result}
        PF0, B, 2025-10-31, 2025-09-30, 10, 0, 0, -10
        PF0, B, 2025-11-30, 2025-10-31, 0, 0, 10, 10
        PF2, A, 2025-12-31, 2025-11-30, -50, 0, 0, 50
        PF6, A, 2025-12-31, 2025-11-30, 0, -3, 0, 3
        PF6, B, 2025-12-31, 2025-11-30, 0, 9, 0, -9""",
    "market_value_bridge": """* FROM {result}
        HY, 2025-11-30, 2025-10-31, 0, -50, 0, 0, 0, -50, 0
        HY, 2025-12-31, 2025-11-30, -50, 0, 50, 0, 0, 0, 0
        IG, 2025-10-31, 2025-09-30, 100, 0, 0, 0, 0, 100, 1
        IG, 2025-11-30, 2025-10-31, 100, 5, 0, 180, 0, 285, 0
        IG, 2025-12-31, 2025-11-30, 285, 0, 0, 0, 28, 313, 0""",
    "feed_file_reconciliation": """* FROM {result}
        PF0, A, BUY, 2025-11-30, 2, 1, 200, 200, count_differs
        PF0, A, SELL, 2025-11-30, 1, 1, 20, 25, quantity_differs
        PF2, A, SELL, 2025-11-30, 1, 0, 50, 0, file_only
        PF6, A, MBS PMT, 2025-12-15, 1, 0, -3, 0, file_only
        PF6, B, sell, 2025-12-15, 1, 0, 9, 0, file_only
        PFX, -, BUY, 2026-01-30, 0, 1, 0, 1, feed_only""",
    "closed_month_restatements": """* FROM {result}
        2025-11-30, HY, A, SELL, 1, 0, 50, 0
        2025-11-30, IG, A, BUY, 1, 1, 100, 200
        2025-11-30, IG, A, SELL, 0, 1, 0, 25
        2025-12-31, HY, A, SELL, 1, 0, 50, 0
        2025-12-31, IG, A, SELL, 0, 1, 0, 25""",
    "transactions_window": f"""{BOOKINGS_QUERY}
        PF0, BUY, A, 2025-11-30, 200, IG
        PF0, MBS PMT, B, 2026-01-05, -30, IG
        PF0, SELL, A, 2025-11-30, 25, IG""",
    "transaction_extract": f"""{BOOKINGS_QUERY}
        PF0, BUY, A, 2025-11-30, 300, IG
        PF0, MBS PMT, B, 2026-01-05, -30, IG
        PF2, SELL, A, 2026-01-30, 5, HY""",
    "master_from_feed_extract": """* FROM {result}
        A, True, STRASSE, -, 2.5, -, 100, Aa2, Moody's, AA
        B, False, -, -, -, -, -, NR, NR, NR
        C, False, -, -, -, -, -, NR, NR, NR
        E, True, UNKNOWN, -, -, -, 1e+18, zzz, SP, NR""",
    "report_from_feeds": """section_no, cusip, trade_date, face_value, current_face, market_value \
        FROM {result} WHERE cusip IS NOT NULL
        3, A, 01-30-2026, 30, -, -
        3, A, 11-30-2025, 30, -, -
        4, A, 11-30-2025, 300, -, -
        5, A, -, -, 4999.9999, 5000
        12, E, -, -, 1.0001, 1000000000000""",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("book"),
        portfolios=PORTFOLIOS,
        bond_holdings=HOLDINGS,
        bond_attributes=ATTRIBUTES,
        bond_transactions=TRANSACTIONS,
        security_requests=[{"cusip": cusip} for cusip in "AAEF"],
        feed_positions=FEED_POSITIONS,
        feed_transactions=FEED_TRANSACTIONS,
        feed_responses=RESPONSES,
    )


def _format_value(value: object) -> str:
    """Format a value as in ``EXPECTED``: decimals in full, floats to four significant digits."""
    if isinstance(value, Decimal):
        return f"{value.normalize():f}"
    if isinstance(value, float):
        return f"{value + 0:.4g}"
    return "-" if value is None else str(value)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(spark, data_dir, name):
    select_sql, *expected = [line.strip() for line in EXPECTED[name].splitlines()]
    rows = spark.sql(
        f"SELECT {select_sql}", result=QUERIES[name](spark, data_dir)
    ).collect()
    assert sorted(", ".join(map(_format_value, row)) for row in rows) == sorted(
        expected
    )
