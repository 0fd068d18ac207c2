"""String cleaning and normalization."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "


def strip_white_space(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def plain_name(name: Column | str) -> Column:
    """Normalize a name for comparison: lowercase A-Z and remove spaces, commas and periods."""
    return F.translate(name, string.ascii_uppercase + " ,.", string.ascii_lowercase)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the sorted names whose condition is true, or return an empty string if none."""
    return F.concat_ws(
        LIST_SEPARATOR, *[F.when(conditions[name], name) for name in sorted(conditions)]
    )
