"""Randomly generated input tables of synthetic edge-case values.

Values are sampled from small pools, so key collisions, duplicates and conflicts are far more common
than in real data. The data is skewed: one security accounts for about a third of all rows.
"""

import json
import math
import random
from datetime import date, timedelta
from typing import AnyStr

from tests.builders import REPORT_DATE, utc_timestamp, reply

_SKEWED_CUSIP = "037833100"
_CUSIPS = [
    None,
    "",
    "37833100",
    " 037833100",
    "1235hhaa3",
    "1235HHAA3",
    "1235HHAA4",
    "12é5HHAA3",
]
_CUSIPS += [f"S{number}" for number in range(8)] + [_SKEWED_CUSIP] * 8
_CODES = [None, "pf0", "PF0", "PF0", "PF0", "PF1", "PF2", "PF6", "PF7", "PF8", "PF23"]
_TEXTS = [None, "", "a", "a", "a", "B", "b ", "\U0001f600", "～"]
_NAMES = [
    None,
    " .,",
    "Oak, Ltd.",
    "oak ltd",
    "Oaks Ltd",
    "Öak Ltd",
    "Elm",
    "El\U0001f600",
    "Ash",
]
_RATINGS = [None] * 6 + ["NR", "NR", "NR ", "WR", "", "\t", "\xa0BB", "aaa"]
_RATINGS += ["AAA", "Aa2", "A", "BBB", "Baa1", "BB", "B"]
_NUMBER_TEXTS = [
    None,
    "",
    "tbd",
    "5%",
    "1d",
    "NaN",
    " -1",
    "0",
    "2",
    "2.0",
    "4.5",
    "7e0",
    "+10.",
]
_DOUBLES = [None, math.nan, math.inf, -1.0, 0.0, 99.5, 99.5, 99.5, 100.0000005, 101.25]
_AMOUNTS = [None, 0, -100, 100, 100, 250.5, 0.0001, 4_000_000.1234]
_TYPES = [None, "sell", "INT", "CALL", "MBS PMT", "MBS PMT"] + ["BUY", "SELL"] * 5
_SNAPSHOTS = [date(2025, month, 28) for month in range(6, 12)] + [date(2025, 12, 31)]
_DAYS = [None, date(2025, 7, 28), date(2025, 11, 29), date(2025, 11, 30), REPORT_DATE]
_MATURITIES = [
    None,
    REPORT_DATE,
    date(2027, 1, 30),
    date(2027, 1, 31),
    date(2040, 10, 1),
]
_TIMES = [
    None,
    utc_timestamp(5, 9),
    utc_timestamp(5, 9, 59, 59),
    utc_timestamp(5, 10),
    utc_timestamp(30, 23, 30),
]
_FLAGS = [None, True, False, False]


def damaged(rng: random.Random, text: AnyStr, alphabet: AnyStr) -> AnyStr:
    """Corrupt ``text`` with up to three edits that insert from ``alphabet`` or delete short spans."""
    for _ in range(rng.randint(1, 3)):
        pos = rng.randint(0, len(text))
        char_idx = rng.randint(0, len(alphabet))
        text = (
            text[:pos]
            + alphabet[char_idx : char_idx + 1]
            + text[pos + rng.choice([0, 1, 1, 4]) :]
        )
    return text


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the delivered files."""
    rng = random.Random(seed)

    def generate_rows(size: int, **value_pools: list) -> list[dict]:
        rows = [
            {name: rng.choice(pool) for name, pool in value_pools.items()}
            for _ in range(size)
        ]
        return rows + rng.choices(rows[:5], k=size // 10)

    def add_unique_ids(column: str, rows: list[dict]) -> list[dict]:
        ids = rng.sample(range(10**12), len(rows))
        return [row | {column: row_id} for row, row_id in zip(rows, ids)]

    attribute_values = {
        "manager": _NAMES,
        "issuer_name": _NAMES,
        **{
            f"{agency}_rating": _RATINGS
            for agency in ("sp", "moody", "fitch", "kbra", "dbrs")
        },
        "wal": _NUMBER_TEXTS,
        "implied_dm": _DOUBLES,
        "vintage": [None, "2020", "2021R"],
        "collateral_type": [None, "Loans", "Loans", "Leases"],
        "market_price": _DOUBLES,
        "par_sub": _DOUBLES,
        "issue_date": [None, "20240131", "20240131.0", "20240230", "2024131", "TBA"],
        "next_payment_date": _MATURITIES,
        "non_call_date": _MATURITIES,
    }
    unheld_values = {
        "attribute_cusip": [f"U{n}" for n in range(900)],
        "issuer_name": [None, "Fir", "Yew"],
    }
    return {
        "bond_holdings": generate_rows(
            200,
            portfolio_code=_CODES,
            cusip=_CUSIPS,
            current_face=_AMOUNTS,
            market_value=_AMOUNTS,
            original_cost=_AMOUNTS,
            issuer_name=_NAMES,
            coupon_rate=_NUMBER_TEXTS,
            security_description=_TEXTS,
            maturity_date=_MATURITIES,
            spread=_DOUBLES,
            factor=[None, math.nan, 1.0],
            yield_rate=_DOUBLES,
            investment_type=[None, "ABS", "abs"],
        ),
        "bond_transactions": add_unique_ids(
            "source_order",
            generate_rows(
                900,
                portfolio_code=_CODES,
                cusip=_CUSIPS,
                tran_type=_TYPES,
                security_description=_TEXTS,
                coupon_rate=_DOUBLES,
                trade_date=_DAYS,
                settle_date=_DAYS,
                maturity_date=[None] + _MATURITIES[-1:] * 9,
                quantity=_AMOUNTS,
                price=_DOUBLES,
                cost_proceeds=_AMOUNTS,
            ),
        ),
        "bond_attributes": generate_rows(
            16, attribute_cusip=_CUSIPS, **attribute_values
        )
        + generate_rows(250, **attribute_values | unheld_values),
        "security_requests": generate_rows(
            30, cusip=_CUSIPS, desk=_TEXTS, remark=_NAMES
        ),
        "feed_positions": generate_rows(
            400,
            as_of_date=_SNAPSHOTS,
            portfolio=[None, "", "pf0", "PF0", "PF2"],
            security_id=_CUSIPS,
            current_face=_AMOUNTS,
            wal=_DOUBLES,
            dm=_DOUBLES,
            market_price=_DOUBLES + [101.25] * 5,
            portfolio_manager=_NAMES,
            **{agency: _RATINGS for agency in ("sp", "moody", "fitch", "kbra")},
        ),
        "feed_transactions": add_unique_ids(
            "record_no",
            generate_rows(
                300,
                received_at=[
                    utc_timestamp(5, 10),
                    utc_timestamp(5, 10, 0, 1),
                    utc_timestamp(31) + timedelta(1),
                ],
                txn_num=[None, *range(100)] + [7] * 50,
                last_update_date_time=_TIMES,
                is_canceled=_FLAGS + [False] * 4,
                is_settled=_FLAGS,
                profit_center_code=_CODES,
                transaction_type=_TYPES,
                security_id=_CUSIPS,
                trade_date=_DAYS,
                settle_date=_DAYS,
                quantity=_AMOUNTS,
            ),
        ),
        "feed_responses": _generate_feed_responses(rng, generate_rows),
    }


def _generate_feed_responses(rng: random.Random, generate_rows) -> list[dict]:
    numbers = [None, "tbd", "4.50", 1, 99.5, -2.25]
    dates = [None, "0000-00-00", "2025-11-29", "2025-11-30T00:00:00", "2026-01-30"]
    endpoint_fields = {
        "positions": {
            "portfolio": [None, "", "PF0", "PF6"],
            "securityId": _CUSIPS,
            "currentFace": numbers,
            "dm": numbers,
            "nextCallDate": dates,
            "portfolioManager": [None, "Straße", "Elm"],
            "sp": _RATINGS,
            "pricing": [None, {"sp": "AAA"}],
        },
        "basisTransactions": {
            "txnNum": [None, *range(60, 130)],
            "lastUpdateDateTime": [
                None,
                "soon",
                "2026-01-05T09:00:00Z",
                "2026-01-30T23:30:00Z",
            ],
            "isCanceled": _FLAGS,
            "profitCenterCode": _CODES,
            "securityId": _CUSIPS,
            "tradeDate": dates,
            "quantity": numbers,
        },
    }
    responses = []
    for response_id in range(50):
        endpoint = rng.choice(list(endpoint_fields))
        body = json.dumps(
            {
                "page": 1,
                endpoint: [None, {}, *generate_rows(6, **endpoint_fields[endpoint])],
            }
        )
        responses.append(
            reply(
                response_id,
                rng.choice([body] * 12 + [None, "", body[:-9], "[]", '{"page": 1}']),
                endpoint,
                http_status=rng.choice([200] * 12 + [None, 399, 400]),
                request_date=rng.choice([REPORT_DATE, REPORT_DATE, _SNAPSHOTS[-1]]),
            )
        )
    return responses
