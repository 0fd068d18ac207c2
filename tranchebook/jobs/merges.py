"""Incremental merges of incoming feed records into stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tranchebook.functions.dates import date_literals
from tranchebook.functions.numbers import nans_to_null
from tranchebook.operators.joins import get_latest_rows, lookup
from tranchebook.plans.extracts import as_attributes, get_latest_versions
from tranchebook.scratch import checkpoint
from tranchebook.session import run_concurrently
from tranchebook.sinks.output import JobOutput
from tranchebook.sinks.versioned import VersionedTable
from tranchebook.sources import schemas

_ARRIVAL_ORDER = ("response_id", "record_pos")

# Attribute columns for which the feed takes precedence over the manually maintained file.
_REFRESHED_COLUMNS = (
    "market_price",
    "implied_dm",
    "sp_rating",
    "moody_rating",
    "fitch_rating",
    "kbra_rating",
)


class TransactionStore:
    """The current version of every feed transaction. Cancelled ones are retained and flagged."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self._output = JobOutput(spark, output_dir, "transaction_store")
        self._table = VersionedTable(
            self._output, "current", schemas.TRANSACTION_RECORD, key=["txn_num"]
        )
        quarantine_schema = StructType(
            [*schemas.RECORD_LINEAGE, *schemas.TRANSACTION_RECORD]
        )
        self._quarantine = VersionedTable(
            self._output, "quarantine", quarantine_schema, _ARRIVAL_ORDER
        )

    def read(self) -> DataFrame:
        """Return the stored transactions."""
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return the records that could not be merged because they have no transaction number."""
        return self._quarantine.read()

    def start_from(self, history_df: DataFrame) -> None:
        """Overwrite the store with the latest version of each transaction in the feed history."""
        self._table.replace(get_latest_versions(history_df))

    def merge(self, records_df: DataFrame) -> DataFrame:
        """Upsert parsed records and return the ``outcome`` of each upserted transaction.

        A record is applied unless the stored version is newer. Only applied records are written,
        as a single new table version, so an interrupted merge changes nothing. Records without a
        transaction number are quarantined.
        """
        records_df = checkpoint(records_df)
        existing_df = self.read().select(
            "txn_num", F.struct("last_update_date_time").alias("stored_version")
        )
        is_new = F.col("stored_version").isNull()
        # Struct comparison is null-safe: a null timestamp sorts first and equals another null.
        upserts_df = checkpoint(
            get_latest_versions(records_df, _ARRIVAL_ORDER)
            .join(existing_df, "txn_num", "left")
            .filter(
                is_new | (F.struct("last_update_date_time") >= F.col("stored_version"))
            )
            .withColumn("outcome", F.when(is_new, "inserted").otherwise("replaced"))
        )
        run_concurrently(
            self._output.spark,
            partial(
                self._quarantine.upsert, records_df.filter(F.col("txn_num").isNull())
            ),
            partial(self._table.upsert, upserts_df),
        )
        return upserts_df.select("txn_num", "outcome")


class PositionHistory:
    """Position snapshots, partitioned by date and portfolio.

    A restatement overwrites only the affected partitions, so an interrupted write can only corrupt
    data that a rerun would replace anyway.
    """

    SLICE = ("as_of_date", "portfolio")
    _TABLE = "snapshots"
    _FOLDERS = ("as_of_date", "slice")

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self._output = JobOutput(spark, output_dir, "position_history")

    def read(self) -> DataFrame:
        """Return the stored positions. Filtering on ``as_of_date`` enables partition pruning."""
        return self._output.read(self._TABLE, schemas.FEED_POSITIONS)

    def start_from(self, positions_df: DataFrame) -> None:
        """Overwrite the entire history with ``positions_df``."""
        self._output.replace(self._TABLE, self._in_folders(positions_df), self._FOLDERS)

    def merge(self, records_df: DataFrame) -> DataFrame:
        """Overwrite the partitions present in ``records_df`` and return each one's ``outcome``."""
        records_df = checkpoint(records_df)
        incoming_keys_df = records_df.select(*self.SLICE).distinct()
        # Collect the dates (at most one per calendar day) to use as literals for partition pruning.
        dates = [
            row.as_of_date
            for row in records_df.select("as_of_date").distinct().collect()
        ]
        existing_df = self.read().filter(F.col("as_of_date").isin(date_literals(dates)))
        existing_keys_df = existing_df.select(*self.SLICE).distinct()
        outcomes_df = checkpoint(
            lookup(
                incoming_keys_df,
                existing_keys_df.withColumn("outcome", F.lit("replaced")),
                self.SLICE,
            )
        )
        self._output.replace_partitions(
            self._TABLE, self._in_folders(records_df), self._FOLDERS
        )
        return outcomes_df.fillna({"outcome": "added"})

    def _in_folders(self, positions_df: DataFrame) -> DataFrame:
        """Add the ``slice`` partition column and rebalance to avoid small files.

        The partition value is a hash of the portfolio code, because null and empty codes map to
        the same directory, as do codes that differ only by case on some file systems. Unlike a
        repartition, a rebalance still splits a skewed partition across multiple tasks.
        """
        df = positions_df.select(schemas.FEED_POSITIONS.names)
        keyed_df = df.withColumn(
            "slice", F.concat_ws("-", F.lit("code"), F.md5("portfolio"))
        )
        return keyed_df.hint("rebalance", *self._FOLDERS)


class AttributeStore:
    """Manually maintained security attributes, refreshed with the feed's prices and ratings."""

    _SCHEMA = StructType([*schemas.ATTRIBUTES, *schemas.columns(outcome=schemas.TEXT)])

    def __init__(self, spark: SparkSession, output_dir: str | None):
        output = JobOutput(spark, output_dir, "attribute_store")
        self._table = VersionedTable(output, "attributes", self._SCHEMA)

    def read(self) -> DataFrame:
        """Return the stored rows, each with its ``outcome`` from the last merge."""
        return self._table.read()

    def start_from(self, attributes_df: DataFrame) -> None:
        """Overwrite the store with ``attributes_df``."""
        self._table.replace(
            nans_to_null(attributes_df).withColumn("outcome", F.lit("kept"))
        )

    def merge(self, records_df: DataFrame) -> None:
        """Update existing rows from each security's latest record, and insert new securities.

        The table has no primary key, so the merge rewrites it in full as a new version.
        """
        valid_df = records_df.filter(F.col("security_id").isNotNull())
        latest_df = checkpoint(
            as_attributes(get_latest_rows(valid_df, ["security_id"], _ARRIVAL_ORDER))
        )
        existing_df = self.read()
        updates_df = latest_df.select(
            "attribute_cusip", F.struct(*_REFRESHED_COLUMNS).alias("fresh")
        )
        refreshed_df = (
            lookup(existing_df, updates_df, ["attribute_cusip"])
            .withColumns(
                {name: F.coalesce(f"fresh.{name}", name) for name in _REFRESHED_COLUMNS}
            )
            .withColumn(
                "outcome", F.when(F.col("fresh").isNull(), "kept").otherwise("matched")
            )
            .drop("fresh")
        )
        inserts_df = latest_df.join(
            existing_df.select("attribute_cusip").distinct(), "attribute_cusip", "anti"
        )
        self._table.replace(
            refreshed_df.unionByName(
                inserts_df.withColumn("outcome", F.lit("inserted"))
            )
        )
