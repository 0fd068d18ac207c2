"""Property-based tests for report invariants."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import inputs
from tests.comparing import assert_same_rows, to_sorted_tuples
from tranchebook.analytics.activity import build_additive_lines
from tranchebook.config import ALL_PORTFOLIOS
from tranchebook.functions.numbers import totals
from tranchebook.plans.book import Book
from tranchebook.plans.holdings import HOLDING_MEASURES
from tranchebook.plans.report import (
    holdings_by_tranche,
    build_report_for_all_views,
    stacked_report,
)

property_test_settings = settings(
    max_examples=2, deadline=None, derandomize=True, database=None
)
seeds = st.integers(min_value=100, max_value=10_000)


@property_test_settings
@given(seeds)
def test_report_is_independent_of_input_row_order(spark, seed):
    tables = generate_edge_case_tables(seed)
    shuffled = {
        name: random.Random(seed).sample(rows, len(rows))
        for name, rows in tables.items()
    }
    reports = [
        stacked_report(Book(inputs(spark, **dataset))) for dataset in (tables, shuffled)
    ]
    assert_same_rows(*reports)


@property_test_settings
@given(seeds)
def test_named_views_sum_to_all_portfolios_view(spark, seed):
    report = build_report_for_all_views(
        Book(inputs(spark, **generate_edge_case_tables(seed)))
    )
    is_overall = (F.col("view") == ALL_PORTFOLIOS).alias("is_overall")
    sums = report.groupBy(is_overall, "section_no", "line_no").sum(
        "face_value", *HOLDING_MEASURES
    )
    rows = to_sorted_tuples(sums)
    assert [row[1:] for row in rows if row[0]] == [
        row[1:] for row in rows if not row[0]
    ]


@property_test_settings
@given(seeds)
def test_lines_reconcile_with_detail_tables(spark, seed):
    book = Book(inputs(spark, **generate_edge_case_tables(seed)))
    report_totals = (
        holdings_by_tranche(book).select("cusip", *HOLDING_MEASURES).distinct()
    )
    position_totals = (
        book.positions.dropna(subset="cusip")
        .groupBy("cusip")
        .agg(*totals(*HOLDING_MEASURES))
    )
    assert_same_rows(report_totals, position_totals)
    sum_exprs = totals("quantity", "cost_proceeds")
    assert_same_rows(
        build_additive_lines(book.transactions).select(sum_exprs),
        book.ledger.select(sum_exprs),
    )
