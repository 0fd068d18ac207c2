"""The input tables with one report's portfolio scope and rules applied."""

from collections.abc import Hashable, Sequence
from functools import cached_property, partial
from operator import getitem

from pyspark.sql import DataFrame, SparkSession

from tranchebook.config import STRATEGY, Portfolios, ReportProfile
from tranchebook.functions.ratings import coalesce_not_rated
from tranchebook.operators.joins import SkewedKeys
from tranchebook.plans.ledger import classify_transactions, format_ledger
from tranchebook.plans.master import build_master, crowded_securities, rate_attributes
from tranchebook.plans.positions import enrich_positions, get_open_lots
from tranchebook.plans.shared import SharedResultCache
from tranchebook.session import run_concurrently
from tranchebook.sources.tables import Inputs


class Book:
    """Lazily built DataFrames shared by the reports and analyses of one profile.

    Args:
        inputs: The input tables. Each is opened only when needed.
        profile: The report profile whose portfolios and rules apply.
        portfolios: An override for the profile's configured portfolio scope.
        by: Columns common to the holdings, transactions and attributes that partition them into
            separate books, such as the reporting month end.
    """

    # Results that a staged book shares with the other reports in its run.
    _shared: SharedResultCache | None = None

    def __init__(
        self,
        inputs: Inputs,
        profile: ReportProfile = STRATEGY,
        portfolios: Portfolios | None = None,
        by: Sequence[str] = (),
    ):
        self.inputs = inputs
        self.spark = inputs.spark
        self.profile = profile
        self.by = tuple(by)
        self._portfolios = portfolios

    @classmethod
    def open(
        cls, spark: SparkSession, input_dir: str, profile: ReportProfile = STRATEGY
    ) -> "Book":
        """Create a book from the Parquet tables in ``input_dir``."""
        return cls(Inputs(spark, input_dir), profile)

    def prepare(self, *tables: str, for_joins: bool = False) -> None:
        """Open ``tables``, the configuration and the attributes concurrently.

        Each requires a file listing and a small job. ``for_joins`` also detects the skewed keys
        in :attr:`crowded`.
        """
        run_concurrently(
            self.spark,
            lambda: self.portfolios,
            lambda: self.crowded if for_joins else self.rated,
            *[partial(getitem, self.inputs, name) for name in tables],
        )

    def staged(self, shared: SharedResultCache | None = None) -> "Book":
        """Return a copy with lots, transactions and deduplicated attributes in scratch storage.

        A job that builds many tables then scans each input once, and its outputs stay consistent
        even if an input changes mid-run. Books with the same inputs and ``shared`` cache stage a
        table only once when their portfolios or rating rules match.
        """
        shared = shared or SharedResultCache()
        shared.once(
            "inputs", partial(self.prepare, "bond_holdings", "bond_transactions")
        )
        book = Book(self.inputs, self.profile, self.portfolios, self.by)
        rules_key = (self.profile.trim_ratings, self.by)
        book.lots, book.transactions, book.rated = run_concurrently(
            self.spark,
            partial(shared.stage, ("lots", self._scope), self.lots),
            partial(shared.stage, ("transactions", self._scope), self.transactions),
            partial(shared.stage, ("rated", rules_key), self._distinct_rated),
        )
        book._distinct_rated = book.rated
        detect_skewed_keys = partial(crowded_securities, book.rated, self.by)
        book.crowded = shared.once(("crowded", rules_key), detect_skewed_keys)
        book._shared = shared
        return book

    @property
    def shares_scope(self) -> bool:
        """Whether another report in the same run covers the same portfolios."""
        return self._shared is not None and self._shared.shares_scope(self.profile)

    def reuse(self, cache_key: Hashable, df: DataFrame) -> DataFrame:
        """Compute ``df`` once for all reports in this scope. It must not depend on profile rules.

        Staging only pays off if another report shares the scope; otherwise ``df`` is returned as is.
        """
        return (
            self._shared.stage((cache_key, self._scope), df)
            if self.shares_scope
            else df
        )

    @cached_property
    def portfolios(self) -> Portfolios:
        """The portfolios in scope."""
        return self._portfolios or self.inputs.portfolios(self.profile.portfolio_group)

    @cached_property
    def lots(self) -> DataFrame:
        """The open lots in scope."""
        return get_open_lots(self.inputs["bond_holdings"], self.portfolios)

    @cached_property
    def transactions(self) -> DataFrame:
        """The classified transactions in scope, with dates kept as ``DateType``."""
        return classify_transactions(self.inputs["bond_transactions"], self.portfolios)

    @cached_property
    def rated(self) -> DataFrame:
        """The attribute rows with their selected rating, agency and tranche."""
        return rate_attributes(
            self.inputs["bond_attributes"],
            self.inputs.rating_scale,
            trim_ratings=self.profile.trim_ratings,
        )

    @cached_property
    def crowded(self) -> SkewedKeys:
        """The skewed join keys: securities with enough attribute rows to require salting."""
        return crowded_securities(self.rated, self.by)

    @cached_property
    def master(self) -> DataFrame:
        """The security master."""
        self.prepare("bond_holdings", "bond_transactions")
        return build_master(
            self.lots, self.transactions, self._distinct_rated, self.by, self.reuse
        )

    @cached_property
    def positions(self) -> DataFrame:
        """The lots enriched from the security master."""
        self.prepare("bond_holdings", "bond_transactions", for_joins=True)
        return enrich_positions(
            self.lots, self.master, self.crowded, self.profile, self.by
        )

    @cached_property
    def exposures(self) -> DataFrame:
        """The positions with missing tranches set to ``NR``, which avoids reading transactions."""
        self.prepare("bond_holdings", for_joins=True)
        positions = enrich_positions(
            self.lots, self.rated, self.crowded, self.profile, self.by
        )
        return positions.withColumn(
            "tranche_rating", coalesce_not_rated("tranche_rating")
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The transactions formatted for storage alongside a report."""
        return format_ledger(self.transactions, self.by)

    @cached_property
    def _distinct_rated(self) -> DataFrame:
        return self.rated.distinct()

    @property
    def _scope(self) -> Hashable:
        return frozenset(self.portfolios.name_by_code.items()), self.by
