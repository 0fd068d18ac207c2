"""Streaming queries that incrementally maintain transaction totals and statuses.

Each is a streaming aggregation, so rows are partially aggregated before the shuffle and hot keys
need no extra state. There are no watermarks because bookings can be backdated by weeks and must
still be counted. Each micro-batch writes only the rows it changed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.config import Portfolios
from tranchebook.functions.dates import utc_date, utc_hour
from tranchebook.functions.numbers import total
from tranchebook.operators.joins import lookup
from tranchebook.plans.extracts import (
    VERSION_COLUMNS,
    get_latest_versions,
    exclude_cancelled,
)
from tranchebook.plans.ledger import (
    BUY,
    SELL,
    classify_transactions,
    compute_face_change,
    build_face_measures,
)
from tranchebook.scratch import cached
from tranchebook.sinks.output import JobOutput
from tranchebook.sinks.versioned import (
    IS_DELETED,
    VersionedTable,
    hash_partition_id,
    range_partition_id,
)
from tranchebook.streaming.runtime import LiveTable, start_stream

_MICROSECONDS_PER_SECOND = 1_000_000

# The feed assigns transaction numbers sequentially, so a batch touches few range partitions.
_TRANSACTIONS_PER_RANGE = 1_000_000


def maintain_activity_totals(
    transactions: DataFrame,
    portfolios: Portfolios,
    output_dir: str | None,
    every: str | None = None,
) -> LiveTable:
    """Maintain paydown, sale and purchase face value totals per portfolio and security."""
    group_cols = ["portfolio_name", "cusip"]
    totals_df = (
        classify_transactions(transactions, portfolios)
        .filter(F.col("cusip").isNotNull())
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("transaction_count"),
            *[measure.alias(name) for name, measure in build_face_measures().items()],
            F.max("trade_date").alias("last_trade_date"),
        )
    )
    output = JobOutput(transactions.sparkSession, output_dir, "activity_totals")
    table = VersionedTable(output, "totals", totals_df.schema, group_cols)
    return start_stream(totals_df, output, table.upsert, table.read, every)


def maintain_net_face(
    feed_df: DataFrame, output_dir: str | None, every: str | None = None
) -> LiveTable:
    """Maintain the net change in face value per portfolio and security.

    Only the latest version of each transaction counts. When a transaction is amended, moved or
    cancelled, its contribution is retracted from its previous group.
    """
    group_cols = ["profit_center_code", "security_id"]
    required_cols = [*VERSION_COLUMNS, *group_cols, "transaction_type", "quantity"]
    versions_df = get_latest_versions(feed_df.select(required_cols))

    def aggregate_net_face(df: DataFrame) -> DataFrame:
        face_change = compute_face_change(F.col("transaction_type"), F.col("quantity"))
        return (
            exclude_cancelled(df)
            .dropna(subset=group_cols)
            .groupBy(group_cols)
            .agg(
                F.count("*").alias("live_transactions"),
                total(face_change).alias("net_face"),
            )
        )

    output = JobOutput(feed_df.sparkSession, output_dir, "net_face")
    return _maintain_rollup(
        versions_df, ["txn_num"], aggregate_net_face, group_cols, output, every
    )


def maintain_hourly_volume(
    feed_df: DataFrame,
    output_dir: str | None,
    every: str | None = None,
    late_after_seconds: int = 3_600,
) -> LiveTable:
    """Maintain counts of versions, duplicate deliveries and late arrivals per update hour."""
    version_key = ["txn_num", "last_update_date_time"]
    versions_df = (
        feed_df.dropna(subset=version_key)
        .groupBy(version_key)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("received_at").alias("first_received"),
        )
    )

    def aggregate_hourly_volume(df: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("first_received") - F.unix_micros(
            "last_update_date_time"
        )
        is_late = delay_micros > late_after_seconds * _MICROSECONDS_PER_SECOND
        return df.groupBy(
            utc_hour(F.col("last_update_date_time")).alias("hour_start")
        ).agg(
            F.count("*").alias("versions"),
            F.sum(F.col("deliveries") - 1).alias("repeats"),
            F.count_if(is_late).alias("late_versions"),
        )

    output = JobOutput(feed_df.sparkSession, output_dir, "hourly_feed_volume")
    return _maintain_rollup(
        versions_df, version_key, aggregate_hourly_volume, ["hour_start"], output, every
    )


def maintain_settlement_status(
    feed_df: DataFrame, output_dir: str | None, every: str | None = None
) -> LiveTable:
    """Maintain each trade's settlement status: ``settled``, ``late`` or ``unconfirmed``.

    Cancelled trades are deleted. Bookings and confirmations are matched by aggregating per
    transaction rather than with a stream-stream join, so they can arrive in either order and
    with any delay between them.
    """
    updated_at = F.col("last_update_date_time")
    confirmed_at = F.col("confirmed_at")
    is_booking = (
        updated_at.isNotNull()
        & F.col("transaction_type").isin(BUY, SELL)
        & ~F.col("is_settled")
    )
    booking = F.struct(
        updated_at.alias("booked_at"), "record_no", "security_id", "settle_date"
    )
    status = (
        F.when(confirmed_at.isNull(), "unconfirmed")
        .when(utc_date(confirmed_at) > F.col("booking.settle_date"), "late")
        .otherwise("settled")
    )
    statuses_df = (
        feed_df.filter(F.col("txn_num").isNotNull())
        .groupBy("txn_num")
        .agg(
            F.min(F.when(is_booking, booking)).alias("booking"),
            F.min(F.when(F.col("is_settled"), updated_at)).alias("confirmed_at"),
            F.bool_or(F.col("is_canceled").eqNullSafe(True)).alias("is_canceled"),
        )
        .filter(F.col("booking").isNotNull())
        .select(
            "txn_num",
            "booking.security_id",
            "booking.booked_at",
            "booking.settle_date",
            confirmed_at,
            status.alias("status"),
            F.col("is_canceled").alias(IS_DELETED),
        )
    )
    output = JobOutput(feed_df.sparkSession, output_dir, "settlement_status")
    table = VersionedTable(
        output, "statuses", statuses_df.drop(IS_DELETED).schema, ["txn_num"]
    )
    return start_stream(statuses_df, output, table.upsert, table.read, every)


def _maintain_rollup(
    items_df: DataFrame,
    item_key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    group: Sequence[str],
    output: JobOutput,
    every: str | None,
) -> LiveTable:
    """Incrementally maintain ``aggregate(items_df)``, where ``items_df`` is a streaming aggregate.

    Spark cannot chain two streaming aggregations without a watermark, so the second is updated
    with deltas: each group's new sums are its stored sums plus the changed items' new values,
    minus their previous values. All measures must be additive, and the first must be the item
    count. Each batch reads only the partitions of the item and sum tables that its keys map to.
    """
    partition_id = range_partition_id(F.col("txn_num"), _TRANSACTIONS_PER_RANGE)
    item_table = VersionedTable(
        output, "items", items_df.schema, item_key, part=partition_id
    )
    schema = aggregate(item_table.read(before=0)).schema
    sum_table = VersionedTable(
        output, "sums", schema, group, part=hash_partition_id(*group)
    )
    measures = [field for field in schema if field.name not in group]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = item_table.upsert(batch_df, batch_id)
        previous_df = item_table.read(
            before=batch_id, parts=item_table.parts_of(changed_df)
        )
        superseded_df = aggregate(
            lookup(previous_df, changed_df.select(*item_key), item_key, "left_semi")
        )
        retractions_df = superseded_df.withColumns(
            {f.name: -F.col(f.name) for f in measures}
        )
        with cached(aggregate(changed_df).unionByName(retractions_df)) as deltas_df:
            stored_sums_df = sum_table.read(
                before=batch_id, parts=sum_table.parts_of(deltas_df)
            )
            sums_df = (
                lookup(stored_sums_df, deltas_df, group, "left_semi")
                .unionByName(deltas_df)
                .groupBy(*group)
                .agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures])
            )
            sum_table.upsert(
                sums_df.withColumn(IS_DELETED, F.col(measures[0].name) == 0), batch_id
            )

    return start_stream(items_df, output, write_batch, sum_table.read, every)
