"""Validation and normalization of CUSIPs, the nine-character security identifiers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_LENGTH = 9


def check_digit(cusip: Column) -> Column:
    """Compute the check digit from the first eight characters, which must be 0-9 or A-Z."""
    digit_sum = F.lit(0)
    for position in range(1, _LENGTH):
        value = F.conv(F.substring(cusip, position, 1), 36, 10).cast("int")
        weighted = value * 2 if position % 2 == 0 else value
        digit_sum += F.floor(weighted / 10) + weighted % 10
    return F.pmod(-digit_sum, F.lit(10)).cast("string")


def cusip_problem(cusip: Column) -> Column:
    """Return the first validation error for a raw CUSIP, or null if it is valid."""
    return (
        F.when(F.length(cusip) != _LENGTH, "bad_length")
        .when(cusip.rlike("[^0-9A-Z]"), "bad_character")
        .when(~cusip.endswith(check_digit(cusip)), "bad_check_digit")
    )


def restore_cusip(cusip: Column) -> Column:
    """Trim, uppercase and zero-pad a CUSIP to repair spreadsheet and data entry errors."""
    cleaned = F.translate(F.trim(cusip), string.ascii_lowercase, string.ascii_uppercase)
    return F.lpad(cleaned, F.greatest(F.length(cleaned), F.lit(_LENGTH)), "0")
