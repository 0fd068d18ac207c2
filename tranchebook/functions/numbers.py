"""Numeric parsing and aggregation of monetary amounts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType

# Amounts are summed as decimals, so that totals do not depend on how rows are partitioned.
TOTAL_TYPE = DecimalType(30, 4)

# Decimal notation with optional sign and exponent. A plain cast would also accept `1d` and `NaN`.
_NUMBER_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"


def parse_number(text: Column, data_type: DataType | str = "double") -> Column:
    """Parse a number, returning null if invalid. Decimals are rounded half up."""
    return F.when(text.rlike(_NUMBER_PATTERN), F.trim(text).try_cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse an integer such as ``12`` or ``1.2e1``, returning null if invalid."""
    number = parse_number(text, DecimalType(38, 18))
    return F.when(number % 1 == 0, number.try_cast("bigint"))


def is_finite(value: Column) -> Column:
    """Return true unless ``value`` is null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns, so missing values have one representation."""
    double_columns = [
        field.name for field in df.schema if field.dataType == DoubleType()
    ]
    return df.replace(math.nan, None, subset=double_columns)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum a monetary column, optionally filtered by ``where``. Return 0 if there are no values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else F.when(where, amount)
    return coalesce_zero(F.sum(filtered_amount))


def totals(*columns: str) -> list[Column]:
    """Return a :func:`total` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in columns]


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast the result to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns as doubles, returning null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean of the finite values, or null if their weights sum to 0."""
    weight = F.when(is_finite(value), weight)
    return safe_divide(F.sum(value * weight), F.sum(weight))
