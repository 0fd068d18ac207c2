"""Weighted average life (WAL) and coupon bands used to group positions."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Numeric bins defined by ascending boundaries, labelled like ``0<2``, ``2<4`` and ``4+``."""

    cuts: tuple[int, ...]
    missing: str

    @property
    def labels(self) -> list[str]:
        """The labels from the lowest band to the highest."""
        bounded_labels = [f"{low}<{high}" for low, high in pairwise((0, *self.cuts))]
        return [*bounded_labels, f"{self.cuts[-1]}+"]

    def label(self, value: Column) -> Column:
        """Return the band label for ``value``.

        Upper bounds are exclusive, and negative values fall in the first band.
        """
        band = F.when(value.isNull() | F.isnan(value), self.missing)
        for upper_bound, label in zip(self.cuts, self.labels):
            band = band.when(value < upper_bound, label)
        return band.otherwise(self.labels[-1])


# WAL is in years and coupon in percent. `missing` is the label for null and NaN values.
WAL_BANDS = Bands(cuts=(2, 4, 6, 8, 10), missing="unknown")
COUPON_BANDS = Bands(cuts=(3, 4, 5, 6, 7), missing="0")
