"""Titles, columns and sort order of the twelve report sections."""

from dataclasses import dataclass, replace

from tranchebook.config import Measure, ReportProfile
from tranchebook.functions.ratings import TRANCHES
from tranchebook.plans.holdings import HOLDING_MEASURES, SECURITY_DETAILS
from tranchebook.plans.ledger import BUY, PAYDOWN, SELL

# Section titles. The manager section has none.
_PAYDOWN_TITLE = "Maturity/Paydown/Redemption/Call Report"
_SALE_TITLE = "Sale Transactions"
_PURCHASE_TITLE = "Purchase Transaction Report"
_HOLDINGS_TITLE = "CLO/ABS Debt - {tranche}"


@dataclass(frozen=True)
class Layout:
    """The column layout of a section.

    Attributes:
        details: The descriptive columns. Lines are sorted by them, from left to right.
        measures: The monetary columns, which depend on the portfolio view.
        by_description: Whether lines are sorted by description first.
    """

    details: tuple[str, ...]
    measures: tuple[str, ...] = ()
    by_description: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns in display order."""
        return (*self.details, *self.measures)

    @property
    def order(self) -> tuple[str, ...]:
        """The sort keys. Excludes ``settle_dates``, which the preceding columns determine."""
        return tuple(name for name in self.details if name != "settle_dates")


@dataclass(frozen=True)
class Section:
    """One section of the report.

    Attributes:
        side: For an activity section, the transaction side that it lists.
        tranche: For a holdings section, the tranche that it lists.
        padded: Whether the section shows a blank placeholder line when empty.
    """

    number: int
    name: str
    title: str | None
    layout: Layout
    side: str | None = None
    tranche: str | None = None
    padded: bool = False

    @property
    def kind(self) -> str:
        """The section category. Sections of the same kind are built and sorted together."""
        return "holdings" if self.tranche else "activity" if self.side else self.name

    def shows(self, measure: Measure) -> bool:
        """Return whether an extra measure applies to this section."""
        return self.name in measure.sections or self.kind in measure.sections


MANAGERS = Section(1, "managers", None, Layout(("manager",)))

PAYDOWN_LAYOUT = Layout(
    (
        "type",
        "cusip",
        "security_description",
        "settle_dates",
        "issuer",
        "tranche_rating",
    ),
    measures=("face_value",),
)

HOLDINGS_LAYOUT = Layout(
    (
        "cusip",
        "issuer",
        "coupon",
        "security_description",
        "maturity_date",
        "spread",
        "factor",
    )
    + SECURITY_DETAILS,
    measures=HOLDING_MEASURES,
    by_description=True,
)


def build_report_sections(profile: ReportProfile) -> list[Section]:
    """Build the report sections for a profile, in display order."""
    sales_by_description = profile.sales_by_description
    sales_layout = _build_trade_layout(
        "sale_price", by_description=sales_by_description
    )
    purchases_layout = _build_trade_layout("purchase_price", by_description=False)
    leading_sections = [
        MANAGERS,
        Section(2, "paydowns", _PAYDOWN_TITLE, PAYDOWN_LAYOUT, side=PAYDOWN),
        Section(
            3,
            "sales",
            _SALE_TITLE,
            sales_layout,
            side=SELL,
            padded=sales_by_description,
        ),
        Section(4, "purchases", _PURCHASE_TITLE, purchases_layout, side=BUY),
    ]
    holdings_sections = [
        Section(
            number,
            f"holdings_{tranche.lower()}",
            _HOLDINGS_TITLE.format(tranche=tranche),
            HOLDINGS_LAYOUT,
            tranche=tranche,
            padded=True,
        )
        for number, tranche in enumerate(TRANCHES, start=len(leading_sections) + 1)
    ]
    return [
        _with_extra_measures(section, profile)
        for section in leading_sections + holdings_sections
    ]


def find_section(profile: ReportProfile, name: str) -> Section:
    """Look up a section by name, such as ``sales`` or ``holdings_bbb``."""
    sections = {section.name: section for section in build_report_sections(profile)}
    if name not in sections:
        raise ValueError(f"Unknown section {name!r}; choose from {', '.join(sections)}")
    return sections[name]


def _with_extra_measures(section: Section, profile: ReportProfile) -> Section:
    extra_cols = [
        measure.name for measure in profile.extra_measures if section.shows(measure)
    ]
    layout = replace(section.layout, measures=(*section.layout.measures, *extra_cols))
    return replace(section, layout=layout)


def _build_trade_layout(price_col: str, by_description: bool) -> Layout:
    trade_cols = (
        "cusip",
        "security_description",
        "trade_date",
        "maturity_date",
        price_col,
        "settle_dates",
    )
    security_cols = ("issuer", "tranche_rating", "market_price")
    return Layout(
        trade_cols + security_cols,
        measures=("face_value",),
        by_description=by_description,
    )
