"""Build numbered report sections, individually or unioned into the full report."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from graphlib import TopologicalSorter
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tranchebook.config import ALL_PORTFOLIOS
from tranchebook.functions.mappings import map_lookup
from tranchebook.functions.numbers import TOTAL_TYPE
from tranchebook.operators.joins import lookup
from tranchebook.operators.ordered import ascending_nulls_last, number_lines
from tranchebook.operators.portfolios import in_view, aggregate_by_view
from tranchebook.plans.activity import activity_lines, get_transaction_side
from tranchebook.plans.book import Book
from tranchebook.plans.holdings import (
    HOLDING_MEASURES,
    as_position_totals,
    build_holding_measures,
    build_holdings_lines,
)
from tranchebook.plans.ledger import (
    FACE_COLUMN_BY_SIDE,
    PAYDOWN,
    build_face_measures,
    filter_by_types,
)
from tranchebook.plans.master import managers
from tranchebook.plans.sections import Section, find_section, build_report_sections
from tranchebook.session import run_concurrently
from tranchebook.sources.schemas import BOOLEAN, NUMBER, TEXT, LONG, columns

REPORT_SCHEMA = columns(
    section_no=IntegerType(),
    line_no=LONG,
    title=TEXT,
    is_placeholder=BOOLEAN,
    manager=TEXT,
    type=TEXT,
    cusip=TEXT,
    security_description=TEXT,
    issuer=TEXT,
    tranche_rating=TEXT,
    settle_dates=TEXT,
    trade_date=TEXT,
    maturity_date=TEXT,
    sale_price=NUMBER,
    purchase_price=NUMBER,
    market_price=NUMBER,
    face_value=TOTAL_TYPE,
    coupon=NUMBER,
    spread=NUMBER,
    factor=NUMBER,
    issue_date=TEXT,
    nrsro_rating=TEXT,
    nrsro=TEXT,
    wal=NUMBER,
    par_sub=NUMBER,
    implied_dm=NUMBER,
    next_payment_date=TEXT,
    non_call_date=TEXT,
    current_face=TOTAL_TYPE,
    market_value=TOTAL_TYPE,
)

# Maps a column name to the values that each get a separate report.
Editions = Mapping[str, Sequence]


def build_section_report(
    book: Book, section_name: str, view: str = ALL_PORTFOLIOS
) -> DataFrame:
    """Build the numbered lines of one section, using that section's column layout."""
    validate_view(book, view)
    section = find_section(book.profile, section_name)
    lines = _build_section_lines(book, [section], view, book.by)
    if section.tranche:
        lines = lines.filter(F.col("tranche_rating") == section.tranche)
    output_cols = section.layout.columns
    numbered = number_lines(
        lines.select(*book.by, *output_cols), book.by, _build_sort_order([section])
    )
    return numbered.select(*book.by, "line_no", *output_cols)


def holdings_by_tranche(book: Book, view: str = ALL_PORTFOLIOS) -> DataFrame:
    """Build the lines of all eight holdings sections, numbered within each tranche."""
    validate_view(book, view)
    sections = [
        section for section in build_report_sections(book.profile) if section.tranche
    ]
    keys = [*book.by, "tranche_rating"]
    output_cols = sections[0].layout.columns
    lines = _build_section_lines(book, sections, view, book.by).select(
        *keys, *output_cols
    )
    return number_lines(lines, keys, _build_sort_order(sections)).select(
        *keys, "line_no", *output_cols
    )


def stacked_report(
    book: Book, view: str = ALL_PORTFOLIOS, editions: Editions | None = None
) -> DataFrame:
    """Union all twelve sections in display order, filling missing columns with null.

    With ``editions``, a single plan builds multiple reports, such as one per month end or per
    account, and the edition columns come first in the result. They must include the book's
    ``by`` columns.
    """
    validate_view(book, view)
    editions = editions or {}
    if not set(book.by) <= set(editions):
        raise ValueError(f"List the values of {', '.join(book.by)} that get a report")
    by = list(editions)
    sections = build_report_sections(book.profile)
    section_groups = [
        list(group) for _, group in groupby(sections, lambda section: section.kind)
    ]
    sort_tasks = [
        partial(
            _number_and_pad_lines,
            _build_section_lines(book, group, view, by),
            group,
            editions,
        )
        for group in section_groups
    ]
    report = reduce(_union_by_name, run_concurrently(book.spark, *sort_tasks))
    titles = {section.number: section.title for section in sections}
    extra_cols = [measure.name for measure in book.profile.extra_measures]
    output_cols = dict.fromkeys([*by, *REPORT_SCHEMA.names, *extra_cols])
    return report.withColumn("title", map_lookup("section_no", titles)).select(
        *output_cols
    )


def build_report_for_all_views(book: Book) -> DataFrame:
    """Build the full report for every portfolio view, identified by the ``view`` column.

    Views differ only in their amounts, so the lines are built and sorted once.
    """
    amounts = book.lots.select(
        "portfolio_name", "cusip", *HOLDING_MEASURES
    ).unionByName(
        book.transactions.select("portfolio_name", "cusip", "type", "quantity"),
        allowMissingColumns=True,
    )
    measures = build_holding_measures() | build_face_measures()
    amounts_with_cusip = amounts.filter(F.col("cusip").isNotNull())
    totals_by_view = aggregate_by_view(
        amounts_with_cusip, "cusip", measures, book.portfolios
    )
    totals_lookup = as_position_totals(totals_by_view, book.rated, book.profile).select(
        "cusip",
        F.col("portfolio_view").alias("view"),
        F.struct(*measures).alias("in_view"),
    )
    face_exprs = [
        F.when(
            F.col("section_no") == section.number,
            F.col("in_view")[FACE_COLUMN_BY_SIDE[section.side]],
        )
        for section in build_report_sections(book.profile)
        if section.side
    ]
    holding_exprs = {
        name: F.when(F.col(name).isNotNull(), F.col("in_view")[name])
        for name in HOLDING_MEASURES
    }
    lines = stacked_report(book).withColumn(
        "view", F.explode(F.lit(book.portfolios.views))
    )
    return (
        lookup(lines, totals_lookup, ["cusip", "view"])
        .withColumns({"face_value": F.coalesce(*face_exprs), **holding_exprs})
        .select("view", *REPORT_SCHEMA.names)
    )


def validate_view(book: Book, view: str) -> None:
    """Raise ``ValueError`` for an unknown portfolio view, which would otherwise show only zeros."""
    if view != ALL_PORTFOLIOS and view not in book.portfolios.names:
        raise ValueError(
            f"Unknown view {view!r}; choose from {', '.join(book.portfolios.views)}"
        )


def _build_section_lines(
    book: Book, sections: Sequence[Section], view: str, by: Sequence[str]
) -> DataFrame:
    """Build unnumbered lines with ``section_no`` for sections of the same kind in a single plan."""
    section_by_side = {
        section.side: section.number for section in sections if section.side
    }
    section_by_tranche = {
        section.tranche: section.number for section in sections if section.tranche
    }
    if section_by_tranche:
        book.prepare("bond_holdings", for_joins=True)
        lines = build_holdings_lines(
            book.lots, book.rated, book.crowded, book.profile, view, by
        )
        lines = lines.withColumn(
            "section_no", map_lookup("tranche_rating", section_by_tranche, "int")
        )
        return _with_extra_measures(lines, book.lots, book, sections, view, by)
    if section_by_side:
        book.prepare("bond_transactions", for_joins=True)
        types_by_side = {PAYDOWN: book.profile.paydown_types}
        types = [
            name for side in section_by_side for name in types_by_side.get(side, [side])
        ]
        section_transactions = filter_by_types(book.transactions, types).withColumn(
            "side", get_transaction_side()
        )
        if book.shares_scope and PAYDOWN in types:
            # Additional types only add separate lines, so each report can filter one shared result.
            all_transactions = book.transactions
            lines = activity_lines(
                all_transactions, book.rated, book.crowded, view, by, book.reuse
            )
            lines = lines.filter(F.coalesce("type", "side").isin(types))
        else:
            lines = activity_lines(
                section_transactions, book.rated, book.crowded, view, by
            )
        lines = lines.withColumn(
            "section_no", map_lookup("side", section_by_side, "int")
        )
        lines = _with_extra_measures(
            lines, section_transactions, book, sections, view, [*by, "side"]
        )
        return lines.drop("side", "price")
    return managers(book.rated, book.by).withColumn(
        "section_no", F.lit(sections[0].number)
    )


def _with_extra_measures(
    lines: DataFrame,
    source_rows: DataFrame,
    book: Book,
    sections: Sequence[Section],
    view: str,
    by: Sequence[str],
) -> DataFrame:
    """Add the profile's extra measures, aggregated from ``source_rows``, to applicable sections."""
    for measure in book.profile.extra_measures:
        if section_numbers := [
            section.number for section in sections if section.shows(measure)
        ]:
            if measure.name in lines.columns:
                raise ValueError(
                    f"The {sections[0].kind} lines already have {measure.name}"
                )
            keys = [*by, *measure.keys]
            aggregated = source_rows.groupBy(keys).agg(
                measure.aggregate(in_view(view)).alias(measure.name)
            )
            measure_expr = F.when(
                F.col("section_no").isin(section_numbers), F.col(measure.name)
            )
            lines = lookup(lines, aggregated, keys).withColumn(
                measure.name, measure_expr
            )
    return lines


def _number_and_pad_lines(
    lines: DataFrame, sections: Sequence[Section], editions: Editions
) -> DataFrame:
    """Sort and number lines for sections of one kind. Empty padded sections get a placeholder."""
    lines = _expand_to_editions(
        lines.withColumn("is_placeholder", F.lit(False)), editions
    )
    if padded_sections := [section.number for section in sections if section.padded]:
        placeholders = lines.sparkSession.range(0, 1, numPartitions=1).select(
            F.explode(F.lit(padded_sections)).alias("section_no"),
            F.lit(True).alias("is_placeholder"),
        )
        lines = _union_by_name(lines, _expand_to_editions(placeholders, editions))
    # A placeholder sorts last, so it is line 1 only when its section is otherwise empty.
    sort_order = [F.col("is_placeholder"), *_build_sort_order(sections)]
    numbered = number_lines(lines, [*editions, "section_no"], sort_order)
    return numbered.filter(~F.col("is_placeholder") | (F.col("line_no") == 1))


def _union_by_name(above: DataFrame, below: DataFrame) -> DataFrame:
    return above.unionByName(below, allowMissingColumns=True)


def _expand_to_editions(lines: DataFrame, editions: Editions) -> DataFrame:
    """Replicate shared lines across editions and filter to the requested editions."""
    for column, values in editions.items():
        if column in lines.columns:
            lines = lines.filter(F.col(column).isin(list(values)))
        else:
            lines = lines.withColumn(column, F.explode(F.array(*map(F.lit, values))))
    return lines


def _build_sort_order(sections: Sequence[Section]) -> list[Column]:
    """Build a combined sort order that preserves each section's ordering.

    Columns that a section lacks are null in all of its rows, so the sort keys can be merged.
    """
    sorter = TopologicalSorter()
    for section in sections:
        for index, name in enumerate(section.layout.order):
            sorter.add(name, *section.layout.order[:index])
    sort_cols = list(sorter.static_order())
    description_first_sections = [
        section.number for section in sections if section.layout.by_description
    ]
    if len(description_first_sections) == len(sections):
        return ascending_nulls_last(
            *dict.fromkeys(["security_description", *sort_cols])
        )
    leading_key = F.when(
        F.col("section_no").isin(description_first_sections),
        F.col("security_description"),
    )
    return (
        [leading_key.asc_nulls_last(), *ascending_nulls_last(*sort_cols)]
        if description_first_sections
        else ascending_nulls_last(*sort_cols)
    )
