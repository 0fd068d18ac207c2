"""Exceptions raised when a job's input is invalid."""

from pyspark.sql import DataFrame

_MAX_ERROR_EXAMPLES = 5


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


class DataQualityError(ValueError):
    """Raised when a data quality check configured to fail the job finds invalid rows."""


def raise_if_not_empty(invalid_df: DataFrame, description: str) -> None:
    """Raise :class:`DataQualityError` with a few example rows if ``invalid_df`` is not empty."""
    examples = invalid_df.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"Found {description}, such as {[row.asDict() for row in examples]}"
        )
