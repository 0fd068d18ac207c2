"""Reconciliation checks between report stages, between snapshots, and between feed and file."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.analytics.snapshots import build_snapshot_calendar
from tranchebook.functions.numbers import TOTAL_TYPE, total, totals
from tranchebook.operators.joins import lookup
from tranchebook.plans.book import Book
from tranchebook.plans.extracts import (
    BOOKING_NAMES,
    VERSION_COLUMNS,
    get_latest_versions,
    filter_to_lookback,
    exclude_cancelled,
)
from tranchebook.plans.holdings import (
    HOLDING_MEASURES,
    as_position_totals,
    build_holdings_lines,
)
from tranchebook.plans.ledger import compute_face_change
from tranchebook.plans.positions import is_open
from tranchebook.scratch import checkpoint, stage


def compute_control_totals(book: Book) -> DataFrame:
    """Compute row, security, face and value totals at each stage from raw holdings to report lines.

    Out-of-scope portfolios, closed lots and missing identifiers reduce the totals. Conflicting
    attributes and securities with multiple report lines inflate them. The first four stages are
    derived from a single per-security aggregation.
    """
    holdings = book.inputs["bond_holdings"]
    in_scope = F.col("portfolio_code").isin(book.portfolios.codes)
    last_stage = (
        F.when(in_scope & is_open(), 3)
        .when(in_scope, 2)
        .otherwise(1)
        .alias("last_stage")
    )
    security_totals = stage(
        holdings.groupBy("cusip", last_stage).agg(
            F.count("*").alias("row_count"), *totals(*HOLDING_MEASURES)
        )
    )
    filter_stages = [
        security_totals.filter(F.col("last_stage") >= stage_no)
        for stage_no in (1, 2, 3)
    ]
    lines = build_holdings_lines(book.lots, book.rated, book.crowded, book.profile)
    lines = checkpoint(
        lines.select("cusip", F.lit(1).alias("row_count"), *HOLDING_MEASURES)
    )
    amounts = ["row_count", *HOLDING_MEASURES]
    stages = {
        **dict(zip(("input", "in_scope", "open"), filter_stages)),
        "positions": as_position_totals(
            filter_stages[-1], book.rated, book.profile, amounts=amounts
        ),
        "report_securities": lines.distinct(),
        "report_lines": lines,
    }
    summaries = [
        df.select(
            F.lit(name).alias("stage"),
            F.lit(stage_no).alias("stage_no"),
            total("row_count").cast("long").alias("row_count"),
            F.count_distinct("cusip").alias("securities"),
            *totals(*HOLDING_MEASURES),
        )
        for stage_no, (name, df) in enumerate(stages.items(), start=1)
    ]
    return reduce(DataFrame.unionByName, summaries)


def find_rollforward_breaks(
    feed_positions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Find holdings whose opening face plus net activity differs from closing face, per period.

    Positions and transactions are assigned to periods by an equi-join on calendar day, which avoids
    a range join. A single aggregation then computes all three amounts.
    """
    periods = checkpoint(
        build_snapshot_calendar(feed_positions)
        .dropna(subset="next_date")
        .select(
            F.col("as_of_date").alias("period_start"),
            F.col("next_date").alias("period_end"),
        )
    )
    start = F.col("period_start")
    end = F.col("period_end")
    day = F.col("day")
    period_boundaries = periods.withColumn("day", F.explode(F.array(start, end)))
    period_days = periods.withColumn(
        "day", F.explode(F.sequence(F.date_add(start, 1), end))
    )

    keys = ["portfolio_code", "cusip", "period_end", "period_start"]
    positions = feed_positions.withColumnsRenamed(
        {"portfolio": "portfolio_code", "security_id": "cusip", "as_of_date": "day"}
    )
    balances = positions.join(F.broadcast(period_boundaries), "day").select(
        *keys,
        F.when(day == start, F.col("current_face")).alias("opening_face"),
        F.when(day == end, F.col("current_face")).alias("closing_face"),
    )
    movements = transactions.join(
        F.broadcast(period_days), F.col("trade_date") == day
    ).select(
        *keys,
        compute_face_change(F.col("tran_type"), F.col("quantity")).alias(
            "net_activity"
        ),
    )
    break_face = F.col("closing_face") - F.col("opening_face") - F.col("net_activity")
    breaks = (
        balances.unionByName(movements, allowMissingColumns=True)
        .dropna(subset=["portfolio_code", "cusip"])
        .groupBy(keys)
        .agg(*totals("opening_face", "net_activity", "closing_face"))
        .withColumn("break_face", break_face.cast(TOTAL_TYPE))
        .filter(F.col("break_face") != 0)
    )
    return lookup(breaks, positions.select("cusip").distinct(), ["cusip"], "left_semi")


def reconcile_feed_with_file(
    feed_transactions: DataFrame, transactions: DataFrame, report_date: date
) -> DataFrame:
    """Find mismatches between active feed transactions and the file over the lookback period.

    The sources share no join key, so totals are compared by portfolio, security, type and day.
    """
    keys = ["portfolio_code", "cusip", "tran_type", "trade_date"]
    feed = feed_transactions.withColumnsRenamed(BOOKING_NAMES)
    active = exclude_cancelled(
        get_latest_versions(feed.select(*VERSION_COLUMNS, *keys, "quantity"))
    )
    from_feed = active.withColumn("in_file", F.lit(False))
    from_file = transactions.withColumn("in_file", F.lit(True))
    combined = from_file.select(*keys, "quantity", "in_file").unionByName(
        from_feed.select(*keys, "quantity", "in_file")
    )
    in_file = F.col("in_file")
    file_rows = F.col("file_rows")
    feed_rows = F.col("feed_rows")
    status = (
        F.when(feed_rows == 0, "file_only")
        .when(file_rows == 0, "feed_only")
        .when(file_rows != feed_rows, "count_differs")
        .when(F.col("file_quantity") != F.col("feed_quantity"), "quantity_differs")
    )
    return (
        filter_to_lookback(combined, report_date)
        .groupBy(keys)
        .agg(
            F.count_if(in_file).alias("file_rows"),
            F.count_if(~in_file).alias("feed_rows"),
            total("quantity", where=in_file).alias("file_quantity"),
            total("quantity", where=~in_file).alias("feed_quantity"),
        )
        .withColumn("status", status)
        .filter(F.col("status").isNotNull())
    )
