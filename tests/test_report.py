"""Report tests using a small dataset with manually calculated expected results."""

import math
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import inputs, make_rows
from tests.comparing import assert_same_rows, sort_rows, to_sorted_tuples
from tranchebook.config import ACCOUNTS, LEGACY, STRATEGY, Portfolios
from tranchebook.errors import DataQualityError, MissingColumnError
from tranchebook.operators import joins
from tranchebook.plans.book import Book
from tranchebook.plans.report import (
    REPORT_SCHEMA,
    holdings_by_tranche,
    build_section_report,
    stacked_report,
)
from tranchebook.plans.sections import find_section
from tranchebook.sources.tables import Inputs

HOLDINGS = make_rows(
    "portfolio_code cusip current_face market_value",
    ("PF0", "X1", 100, 99),
    ("PF1", "X1", 50, 49),
    ("PF2", "X1", 25, None),
    ("PF2", "X2", 200, 180),
    ("PF0", "X3", 10, -5),
    ("PF0", "X5", 70, 0),
    ("PF23", "X1", 999, 999),
    ("PF0", None, 1, 1),
)
ATTRIBUTES = make_rows(
    "attribute_cusip manager sp_rating moody_rating",
    ("X1", "Alpha", None, "Aa2"),
    ("X2", None, "WR", "Baa1"),
    ("X4", "Beta", "AAA", None),
)
TRANSACTIONS = make_rows(
    "source_order portfolio_code cusip tran_type settle_date quantity price",
    (1, "PF0", "X1", "MBS PMT", date(2026, 1, 20), -10, 100.0),
    (2, "PF2", "X1", "MBS PMT", date(2026, 1, 5), -5, 100.0),
    (3, "PF0", "X1", "MBS PMT", date(2026, 1, 20), -10, 100.0),
    (4, "PF0", "X1", "CALL", date(2026, 1, 25), -40, 100.0),
    (5, "PF2", "X2", "MATURITY", None, -7, 100.0),
    (6, "PF2", "X2", "SELL", date(2026, 1, 12), 20, 98.0),
    (7, "PF2", "X2", "SELL", date(2026, 1, 13), 30, 99.0),
    (8, "PF2", "X2", "SELL", date(2026, 1, 14), 5, None),
    (9, "PF0", "X3", "BUY", date(2026, 1, 8), 10, 101.0),
    security_description="note",
    trade_date=date(2026, 1, 2),
    maturity_date=date(2030, 1, 15),
)


@pytest.fixture
def book_of(spark):
    def build_book(profile=STRATEGY, portfolios=None, **overrides) -> Book:
        tables = {
            "bond_holdings": HOLDINGS,
            "bond_attributes": ATTRIBUTES,
            "bond_transactions": TRANSACTIONS,
        }
        return Book(inputs(spark, **tables | overrides), profile, portfolios)

    return build_book


def test_master_includes_open_traded_and_listed_securities(book_of):
    master = book_of().master.select(
        "cusip", "manager", "nrsro_rating", "nrsro", "tranche_rating"
    )
    assert to_sorted_tuples(master) == [
        ("X1", "Alpha", "Aa2", "Moody's", "AA"),
        ("X2", "Unknown", "WR", "SP", "NR"),
        ("X3", None, "NR", "NR", "NR"),
        ("X4", "Beta", "AAA", "SP", "AAA"),
    ]


def test_positions_without_attributes_or_identifier(book_of):
    positions = book_of().positions.select("cusip", "tranche_rating")
    assert to_sorted_tuples(positions) == [
        (None, "NR"),
        *[("X1", "AA")] * 3,
        ("X2", "NR"),
        ("X3", None),
    ]


def test_null_cusip_lot_has_null_tranche_when_all_securities_have_attributes(book_of):
    positions = book_of(
        bond_attributes=[*ATTRIBUTES, {"attribute_cusip": "X3"}]
    ).positions
    assert to_sorted_tuples(
        positions.filter("cusip IS NULL").select("tranche_rating")
    ) == [(None,)]


@pytest.mark.parametrize(
    ("view", "amounts"),
    [
        ("All Portfolios", [25, 0, 25, 55, 55, 10, 175, 200, 10]),
        ("IG", [20, 0, 20, 0, 0, 10, 150, 0, 10]),
        ("Idle", [0] * 9),
    ],
)
def test_view_changes_totals_and_preserves_all_lines(book_of, view, amounts):
    report = stacked_report(book_of(), view)
    assert report.dtypes == [(f.name, f.dataType.simpleString()) for f in REPORT_SCHEMA]
    amount = F.coalesce("face_value", "current_face")
    actual = report.filter("cusip IS NOT NULL").select(
        "section_no", "line_no", "type", "cusip", "settle_dates", amount
    )
    expected_lines = [
        (2, 1, "Call", "X1", "01-25-2026"),
        (2, 2, "Other", "X2", ""),
        (2, 3, "Paydown", "X1", "01-20-2026, 01-05-2026"),
        (3, 1, None, "X2", "01-12-2026"),
        (3, 2, None, "X2", "01-13-2026"),
        (4, 1, None, "X3", "01-08-2026"),
        (6, 1, None, "X1", None),
        (12, 1, None, "X2", None),
        (12, 2, None, "X3", None),
    ]
    assert to_sorted_tuples(actual) == [
        (*line, total) for line, total in zip(expected_lines, amounts)
    ]
    managers = report.filter("section_no = 1").select("line_no", "manager", "title")
    assert to_sorted_tuples(managers) == [
        (1, "Alpha", None),
        (2, "Beta", None),
        (3, "Unknown", None),
    ]
    placeholders = report.filter("is_placeholder").select("section_no", "line_no")
    assert to_sorted_tuples(placeholders) == [
        (section, 1) for section in (5, 7, 8, 9, 10, 11)
    ]


def test_conflicting_attributes_multiply_totals_only_when_joined_to_positions(book_of):
    conflicting = [*ATTRIBUTES, ATTRIBUTES[0] | {"vintage": "2020"}]
    portfolios = book_of().portfolios
    for profile, expected_totals in ((STRATEGY, (350, 296)), (ACCOUNTS, (175, 148))):
        lines = holdings_by_tranche(
            book_of(profile, portfolios, bond_attributes=conflicting)
        )
        actual = lines.filter("cusip = 'X1'").select("current_face", "market_value")
        assert to_sorted_tuples(actual) == [expected_totals]


@pytest.mark.parametrize(
    "most_rows", [joins.MAX_ROWS_PER_KEY, 2], ids=["ordinary", "crowded"]
)
def test_conflicting_prices_duplicate_trades_and_holdings_but_not_paydowns(
    book_of, monkeypatch, most_rows
):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", most_rows)
    prices = [99.0, 99.0, -0.0, 0.0, None, math.nan]
    attributes = make_rows(
        "attribute_cusip market_price", *product(["X2", None], prices)
    )
    report = stacked_report(book_of(bond_attributes=attributes))
    actual = to_sorted_tuples(
        report.filter("cusip = 'X2'").selectExpr("section_no", "string(market_price)")
    )
    # X2 has one paydown line, two sale lines and one holdings line.
    assert actual == sort_rows([(2, None), *product([3, 3, 12], [None, "0.0", "99.0"])])
    unmatched_counts = (
        report.filter("cusip IN ('X1', 'X3')").groupBy("section_no").count()
    )
    assert to_sorted_tuples(unmatched_counts) == [(2, 2), (4, 1), (12, 2)]


def test_legacy_rules(book_of):
    padded_ratings = make_rows(
        "attribute_cusip sp_rating moody_rating",
        ("X1", " BB\xa0", "Aa2"),
        ("X2", "NR\t", "Aa2"),
        ("X3", " ", "Aa2"),
    )
    non_sales = [row for row in TRANSACTIONS if row["tran_type"] != "SELL"]
    book = book_of(LEGACY, bond_attributes=padded_ratings, bond_transactions=non_sales)
    report = stacked_report(book)
    ratings = report.filter("nrsro IS NOT NULL").select(
        "cusip", "nrsro_rating", "tranche_rating"
    )
    assert to_sorted_tuples(ratings) == [
        ("X1", "BB", "BB"),
        ("X2", "Aa2", "AA"),
        ("X3", "", "NR"),
    ]
    activity = report.filter("section_no IN (2, 3)").select("line_no", "type")
    assert to_sorted_tuples(activity) == [(1, "Call"), (2, "Paydown")]


def test_lines_sort_by_code_point_with_nulls_last(book_of):
    expected_order = ["B", "a", "b", "～", "\U0001f600", None]
    lots = [
        HOLDINGS[0] | {"security_description": text}
        for text in reversed(expected_order)
    ]
    lines = holdings_by_tranche(book_of(bond_holdings=lots))
    assert to_sorted_tuples(lines.select("line_no", "security_description")) == list(
        enumerate(expected_order, 1)
    )


@pytest.mark.parametrize("name", ["paydowns", "holdings_nr"])
def test_section_report_matches_same_section_of_full_report(book_of, name):
    actual = build_section_report(book_of(), name)
    expected = stacked_report(book_of()).filter(
        f"section_no = {find_section(STRATEGY, name).number}"
    )
    assert_same_rows(actual, expected.select(actual.columns))


def test_empty_scope_returns_managers_and_placeholders(book_of):
    report = stacked_report(book_of(portfolios=Portfolios({})))
    assert to_sorted_tuples(report.groupBy("is_placeholder").count()) == [
        (False, 3),
        (True, 9),
    ]


def test_rejects_unknown_views_and_sections(book_of):
    with pytest.raises(ValueError, match="Unknown view 'ig'"):
        stacked_report(book_of(), "ig")
    with pytest.raises(ValueError, match="Unknown section"):
        build_section_report(book_of(), "holdings_d")


def test_rejects_missing_column(book_of):
    base_inputs = book_of().inputs
    with pytest.raises(
        MissingColumnError, match="bond_holdings lacks the columns market_value"
    ):
        base_inputs.replacing(
            bond_holdings=base_inputs["bond_holdings"].drop("market_value")
        )


def test_extra_attribute_columns_propagate_to_master(book_of):
    base_inputs = book_of().inputs
    with_trustee = base_inputs["bond_attributes"].withColumn("trustee", F.lit("Elm"))
    master = Book(base_inputs.replacing(bond_attributes=with_trustee)).master
    assert to_sorted_tuples(master.groupBy("trustee").count()) == [
        (None, 1),
        ("Elm", 3),
    ]


def test_default_rating_scale_matches_sample_data(spark, small_dir):
    assert Inputs(spark).rating_scale == Inputs(spark, small_dir).rating_scale


def test_rejects_invalid_configuration(spark):
    duplicate_codes = make_rows(
        "portfolio_name", ("IG",), ("HY",), portfolio_code="PF0", profile="strategy"
    )
    with pytest.raises(DataQualityError, match="repeated keys"):
        inputs(spark, portfolios=duplicate_codes).portfolios()
    with pytest.raises(DataQualityError, match="unknown tranches"):
        assert inputs(
            spark, rating_scale=[{"rating": "D", "tranche_rating": "D"}]
        ).rating_scale
    with pytest.raises(ValueError, match="overall view"):
        Portfolios({"PF0": "All Portfolios"})
