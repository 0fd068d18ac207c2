"""Selection of one credit rating per security and mapping of ratings to tranches."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tranchebook.functions.mappings import map_lookup

NOT_RATED = "NR"

# Rating tranches from best to worst.
RATED_TRANCHES = ("AAA", "AA", "A", "BBB", "BB", "B", "CCC")
TRANCHES = (*RATED_TRANCHES, NOT_RATED)

# Maps each rating column to its agency, in priority order.
AGENCIES = {
    "sp_rating": "SP",
    "moody_rating": "Moody's",
    "fitch_rating": "Fitch",
    "kbra_rating": "KBRA",
    "dbrs_rating": "DBRS",
}
FEED_RATING_COLUMNS = ("sp", "moody", "fitch", "kbra")

# Maps each rating symbol to its tranche. Symbols must match exactly.
RatingScale = Mapping[str, str]

# The agencies' symbols for each tranche. Ratings below CCC count as not rated.
_STANDARD_SYMBOLS = {
    "AAA": "AAA Aaa",
    "AA": "AA+ AA AA- AA1 AA2 AA3 Aa1 Aa2 Aa3 AAL",
    "A": "A+ A A- A1 A2 A3",
    "BBB": "BBB+ BBB BBB- BAA1 BAA2 BAA3 Baa1 Baa2 Baa3",
    "BB": "BB+ BB BB- BA1 BA2 BA3 Ba1 Ba2 Ba3",
    "B": "B+ B B- B1 B2 B3",
    "CCC": "CCC+ CCC CCC- CAA1 CAA2 CAA3 Caa1 Caa2 Caa3",
    "NR": "NR WR D",
}
STANDARD_SCALE: RatingScale = {
    symbol: tranche
    for tranche, symbols in _STANDARD_SYMBOLS.items()
    for symbol in symbols.split()
}


def coalesce_ratings(columns: Iterable[str]) -> Column:
    """Return the first rating that is neither null nor exactly ``NR``, defaulting to ``NR``.

    Ratings are selected by column order, not credit quality: a withdrawn ``WR`` from the first
    agency takes precedence over an active rating from the second.
    """
    ratings = [F.when(F.col(name) != NOT_RATED, F.col(name)) for name in columns]
    return F.coalesce(*ratings, F.lit(NOT_RATED))


def chosen_agency(agencies: Mapping[str, str]) -> Column:
    """Return the agency whose rating :func:`coalesce_ratings` selects, or ``NR``."""
    names = [
        F.when(F.col(column) != NOT_RATED, agency)
        for column, agency in agencies.items()
    ]
    return F.coalesce(*names, F.lit(NOT_RATED))


def rating_to_tranche(
    rating: Column, scale: RatingScale, default: str | None = NOT_RATED
) -> Column:
    """Map a rating to its tranche, returning ``default`` if it is not in ``scale``."""
    return F.coalesce(map_lookup(rating, scale), F.lit(default))


def coalesce_not_rated(rating: Column | str) -> Column:
    """Replace a null rating, agency or tranche with ``NR``."""
    return F.coalesce(rating, F.lit(NOT_RATED))


def tranche_to_rank(tranche: Column) -> Column:
    """Return a rated tranche's rank, starting at 1 for AAA, or null for any other value."""
    rank = F.array_position(F.lit(list(RATED_TRANCHES)), tranche).cast("int")
    return F.nullif(rank, F.lit(0))


def rank_to_tranche(rank: Column | str) -> Column:
    """Return the tranche with the given rank. The inverse of :func:`tranche_to_rank`."""
    return F.try_element_at(F.lit(list(RATED_TRANCHES)), rank)
