"""Report configuration: which portfolios a report covers and which rules it follows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column

ALL_PORTFOLIOS = "All Portfolios"

# Default month-end date for the predefined queries.
DEFAULT_REPORT_DATE = date(2026, 1, 30)


@dataclass(frozen=True)
class Portfolios:
    """The portfolio codes in scope, each with its display name. Codes may share a name."""

    name_by_code: Mapping[str, str]

    def __post_init__(self) -> None:
        if ALL_PORTFOLIOS in self.name_by_code.values():
            raise ValueError(
                f"{ALL_PORTFOLIOS!r} is the overall view and cannot name a portfolio"
            )

    @property
    def codes(self) -> list[str]:
        """The portfolio codes, sorted."""
        return sorted(self.name_by_code)

    @property
    def names(self) -> list[str]:
        """The distinct display names, sorted."""
        return sorted(set(self.name_by_code.values()))

    @property
    def views(self) -> list[str]:
        """The available report views: the overall view, then one per portfolio name."""
        return [ALL_PORTFOLIOS, *self.names]

    def without(self, *codes: str) -> "Portfolios":
        """Return a copy that excludes the given portfolio codes."""
        remaining = {
            code: name for code, name in self.name_by_code.items() if code not in codes
        }
        return Portfolios(remaining)


@dataclass(frozen=True)
class Measure:
    """An additional aggregate column shown in selected report sections.

    Attributes:
        name: Output column name.
        sections: Where it is shown: ``paydowns``, ``sales``, ``purchases`` or all ``holdings``.
        aggregate: Builds the aggregate expression over a section's transactions or lots, given a
            predicate that selects the rows in the view.
        keys: Join keys that match a report line to the rows aggregated for it.
    """

    name: str
    sections: tuple[str, ...]
    aggregate: Callable[[Column], Column]
    keys: tuple[str, ...] = ("cusip",)


@dataclass(frozen=True)
class ReportProfile:
    """Settings for one variant of the month-end report.

    Attributes:
        name: Job name, also used as the report's output directory.
        portfolio_group: The ``profile`` value to filter the portfolios table by, or ``None`` to
            include all portfolios.
        lot_column: The single optional holdings column to include in positions.
        position_attributes: Security master columns joined onto positions. A lot appears once for
            each distinct combination of these values for its security.
        trim_ratings: Whether to strip surrounding whitespace from agency ratings before use.
        paydown_types: Transaction types listed in the paydown section.
        sales_by_description: Whether sales are listed by description and padded when there are
            none, as holdings are. Otherwise they are listed like purchases.
        manager_heading: Column label of the manager section in exports.
        extra_measures: Columns to show in addition to the standard ones.
    """

    name: str
    portfolio_group: str | None
    lot_column: str = "yield_rate"
    position_attributes: tuple[str, ...] = (
        "manager",
        "wal",
        "implied_dm",
        "vintage",
        "collateral_type",
        "tranche_rating",
    )
    trim_ratings: bool = False
    paydown_types: tuple[str, ...] = ("Paydown", "Call", "Other")
    sales_by_description: bool = True
    manager_heading: str = "Manager Name"
    extra_measures: tuple[Measure, ...] = ()


STRATEGY = ReportProfile(name="strategy_report", portfolio_group="strategy")

ACCOUNTS = ReportProfile(
    name="accounts_report",
    portfolio_group="accounts",
    lot_column="investment_type",
    position_attributes=("manager", "wal", "tranche_rating"),
)

LEGACY = replace(
    STRATEGY,
    name="legacy_report",
    trim_ratings=True,
    paydown_types=("Paydown", "Call"),
    sales_by_description=False,
    manager_heading="CLO/ABS Debt",
)

FIRM_WIDE = ReportProfile(name="firm_wide_report", portfolio_group=None)
