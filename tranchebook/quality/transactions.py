"""Completeness and duplicate checks for transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.functions.numbers import nans_to_null
from tranchebook.functions.text import concat_matching_names
from tranchebook.operators.joins import lookup
from tranchebook.operators.ordered import RunningAggregate, with_running_aggregates
from tranchebook.plans.ledger import BUY, SELL
from tranchebook.scratch import stage
from tranchebook.sources import schemas


def flag_missing_values(classified: DataFrame) -> DataFrame:
    """Add ``missing_columns``, listing required columns that are null, and a ``forms_line`` flag.

    ``missing_columns`` is an empty string for complete rows. A row missing only its settle date or
    quantity still produces a report line, though an incomplete one.
    """
    is_trade = F.col("type").isin(BUY, SELL)
    line_checks = {
        name: F.col(name).isNull() for name in ("cusip", "security_description")
    } | {
        name: is_trade & F.col(name).isNull()
        for name in ("trade_date", "maturity_date", "price")
    }
    display_checks = {
        name: F.col(name).isNull() for name in ("settle_date", "quantity")
    }
    return classified.withColumns(
        {
            "missing_columns": concat_matching_names(line_checks | display_checks),
            "forms_line": concat_matching_names(line_checks) == "",
        }
    )


def find_duplicates(transactions: DataFrame) -> DataFrame:
    """Return exact duplicates of earlier transactions, each with its occurrence number.

    Duplicates are rare, so the first pass shuffles only a hash of each row. Only rows with a
    repeated hash are compared in full and numbered. Duplicate groups can be arbitrarily large.
    """
    booking_columns = schemas.BOOKING.names
    hashed = nans_to_null(transactions.select(schemas.TRANSACTIONS.names)).withColumn(
        "fingerprint", F.xxhash64(*booking_columns)
    )
    duplicate_hashes = stage(
        hashed.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    numbered = with_running_aggregates(
        stage(lookup(hashed, duplicate_hashes, ["fingerprint"], "left_semi")),
        ["fingerprint", *booking_columns],
        ["source_order"],
        first_source_order=RunningAggregate(F.min, F.col("source_order")),
        copy_no=RunningAggregate(F.sum, F.lit(1)),
    )
    detail_columns = ["portfolio_code", "cusip", "tran_type", "quantity"]
    duplicates = numbered.filter(F.col("copy_no") > 1)
    return duplicates.select(
        "source_order", "first_source_order", "copy_no", *detail_columns
    )
