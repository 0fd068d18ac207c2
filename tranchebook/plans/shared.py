"""Caching of intermediate results shared across the reports in a run."""

import threading
from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tranchebook.config import ReportProfile
from tranchebook.scratch import stage

# Takes a cache key and a DataFrame and returns the same rows, possibly from a materialized copy.
Reuse = Callable[[Hashable, DataFrame], DataFrame]


def no_reuse(_: Hashable, rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, without materializing them."""
    return rows


class SharedResultCache:
    """Thread-safe cache of results shared by the reports of ``profiles`` on the same inputs.

    The first report to request a result computes it, and the others block until it is ready.
    """

    def __init__(self, profiles: Iterable[ReportProfile] = ()):
        self._reports_of_group = Counter(
            profile.portfolio_group for profile in profiles
        )
        self._locks = {}
        self._results = {}

    def shares_scope(self, profile: ReportProfile) -> bool:
        """Return whether another report covers the same portfolios as ``profile``."""
        return self._reports_of_group[profile.portfolio_group] > 1

    def once(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return the memoized result of ``compute``.

        ``key`` must include every setting that the result depends on.
        """
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def stage(self, key: Hashable, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a scratch table shared by all reports using the same ``key``."""
        return self.once(key, partial(stage, rows))
