"""Queries over the landed feed responses in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tranchebook.sources import feed
from tranchebook.sources.tables import read_table


def feed_position_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the positions feed as typed rows."""
    return feed.position_records(_read_parsed_responses(spark, data_dir))


def feed_transaction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the transactions feed as typed rows."""
    return feed.transaction_records(_read_parsed_responses(spark, data_dir))


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's fields by date to detect schema drift: new, missing or null fields."""
    return feed.profile_fields(_read_parsed_responses(spark, data_dir))


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_responses(read_table(spark, data_dir, "feed_responses"))
