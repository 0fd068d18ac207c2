"""Edge-case tests for column expressions."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import SCALE, utc_timestamp
from tranchebook.functions import cusip, dates, numbers, ratings, text
from tranchebook.functions.bands import COUPON_BANDS, WAL_BANDS
from tranchebook.functions.mappings import map_lookup
from tranchebook.plans.ledger import transaction_type


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict) -> None:
        df = spark.createDataFrame(pa.table({"given": list(cases)}))
        results = df.select(column_fn(F.col("given"))).toArrow()[0].to_pylist()
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_number(check):
    valid = {"4.5": 4.5, " -1 ": -1.0, "5e0": 5.0, "+.5": 0.5, "7.": 7.0}
    invalid = [
        "5%",
        "5,25",
        "1d",
        "NaN",
        "Infinity",
        "0x10",
        ".",
        "",
        "\t1",
        "1\n",
        None,
    ]
    check(numbers.parse_number, valid | dict.fromkeys(invalid))


def test_decimal_parsing_rounds_half_up_and_preserves_precision(check):
    cases = {
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "1234567890123456.78904": Decimal("1234567890123456.7890"),
        "1.5E3": Decimal(1500),
        "1e16": None,
    }
    check(lambda col: numbers.parse_number(col, "decimal(20,4)"), cases)


def test_parse_integer(check):
    valid = {"9007199254740993": 9007199254740993, "12.0": 12, "1.2e1": 12}
    check(numbers.parse_integer, valid | {"1.5": None, "1e19": None})


def test_is_finite(check):
    check(
        numbers.is_finite, {1.0: True, math.nan: False, -math.inf: False, None: False}
    )


def test_wal_and_coupon_band_labels(check):
    wal_cases = {-1.0: "0<2", 1.99: "0<2", 2.0: "2<4", 9.99: "8<10", 10.0: "10+"}
    check(WAL_BANDS.label, wal_cases | {math.nan: "unknown", None: "unknown"})
    check(
        COUPON_BANDS.label, {0.0: "0<3", 3.0: "3<4", 6.99: "6<7", 7.0: "7+", None: "0"}
    )


def test_transaction_type_requires_exact_match(check):
    known = {"MBS PMT": "Paydown", "CALL": "Call", "BUY": "BUY", "SELL": "SELL"}
    check(
        transaction_type, known | dict.fromkeys(["sell", "BUY ", "INT", None], "Other")
    )


def test_rating_to_tranche_requires_exact_match(check):
    cases = {
        "Aa2": "AA",
        "Baa1": "BBB",
        "WR": "NR",
        "aaa": "NR",
        " BB ": "NR",
        None: "NR",
    }
    check(lambda col: ratings.rating_to_tranche(col, SCALE), cases)


def test_map_lookup_handles_special_characters_and_empty_mapping(check):
    mapping = {'"quoted"\\': "a", "é\n": "b", "": "c"}
    check(lambda col: map_lookup(col, mapping), mapping | {"other": None, None: None})
    check(lambda col: map_lookup(col, {}), {"other": None})


def test_coalesce_ratings_skips_null_and_nr(spark):
    agencies = {"first": "SP", "second": "Fitch"}
    data = {
        "first": ["B", "WR", "NR", None, "NR ", None],
        "second": ["AAA"] * 5 + ["NR"],
    }
    actual_df = spark.createDataFrame(pa.table(data)).select(
        ratings.coalesce_ratings(agencies), ratings.chosen_agency(agencies)
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        ("B", "SP"),
        ("WR", "SP"),
        ("AAA", "Fitch"),
        ("AAA", "Fitch"),
        ("NR ", "SP"),
        ("NR", "NR"),
    ]


def test_strips_whitespace_and_normalizes_names(check):
    check(
        text.strip_white_space, {"\t B B\xa0\n": "B B", " ": "", "AA": "AA", None: None}
    )
    check(text.plain_name, {"Öak & Co., LTD.": "Öak&coltd", " ,.": ""})


def test_parse_issue_date(check):
    invalid = dict.fromkeys(
        ["20240230", "2024131", "00000101", "20240131.00", " 20240131", "TBA"]
    )
    valid = dict.fromkeys(["20240131", "20240131.0"], date(2024, 1, 31))
    check(dates.parse_issue_date, valid | invalid)


def test_parse_text_date(check):
    invalid = ["2024-2-9", "02/30/2024", "0000-01-01", "2024-02-09 x", "45331", "2024"]
    valid = dict.fromkeys(["2024-02-09", "02/09/2024"], date(2024, 2, 9))
    check(dates.parse_text_date, valid | dict.fromkeys(invalid))


def test_parse_serial_date_supports_1900_and_1904_systems(check):
    leap_year_bug_cases = {59.0: date(1900, 2, 28), 60.0: None, 61.0: date(1900, 3, 1)}
    cases_1900 = leap_year_bug_cases | {
        45331.99: date(2024, 2, 9),
        0.5: None,
        3e6: None,
        1e300: None,
    }
    check(lambda col: dates.parse_serial_date(col, F.lit(False)), cases_1900)
    cases_1904 = {0.0: date(1904, 1, 1), 43869.0: date(2024, 2, 9), -1.0: None}
    check(lambda col: dates.parse_serial_date(col, F.lit(True)), cases_1904)


def test_lookback_start(check):
    cases = {
        date(2025, 4, 30): date(2025, 2, 28),
        date(2024, 4, 30): date(2024, 2, 29),
        date(2026, 1, 30): date(2025, 11, 30),
    }
    check(dates.lookback_start, cases)


def test_utc_functions_ignore_session_time_zone(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    check(
        dates.parse_utc_timestamp,
        {"2026-01-29T14:09:02Z": utc_timestamp(29, 14, 9, 2), "14:09": None},
    )
    check(dates.utc_hour, {utc_timestamp(5, 23, 59, 59): utc_timestamp(5, 23)})
    check(
        dates.utc_date,
        {utc_timestamp(5, 23, 59): date(2026, 1, 5), before_epoch: date(1969, 12, 31)},
    )


def test_parse_report_date():
    assert dates.date_stamp(dates.parse_report_date("2026/01/30")) == "20260130"
    assert abs((dates.parse_report_date(None) - date.today()).days) <= 1
    for malformed in ("2026-01-30", "2026/1/30", "2026/02/30", ""):
        with pytest.raises(ValueError):
            dates.parse_report_date(malformed)


def test_validates_and_restores_cusips(check):
    validation_cases = {
        "037833100": None,
        "1235HHAA3": None,
        "37833100": "bad_length",
        "1235hhaa3": "bad_character",
        "1235HHAA4": "bad_check_digit",
        "1235HHAAA": "bad_check_digit",
    }
    check(cusip.cusip_problem, validation_cases)
    restore_cases = {
        " 37833100 ": "037833100",
        "1235hhaa3": "1235HHAA3",
        "0378331000": "0378331000",
    }
    check(cusip.restore_cusip, restore_cases)
