"""Tests for the query plan properties needed to scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import REPORT_DATE, append_table_file, inputs, reply
from tests.catalogue import QUERIES
from tranchebook.config import ACCOUNTS
from tranchebook.jobs.merges import PositionHistory
from tranchebook.operators.joins import lookup
from tranchebook.plans import extracts
from tranchebook.plans.activity import activity_lines
from tranchebook.plans.book import Book
from tranchebook.plans.holdings import build_holdings_lines
from tranchebook.plans.ledger import filter_by_types
from tranchebook.sources import feed
from tranchebook.sources.tables import read_table

# Disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def final_plan(capsys, configure):
    """Provide a function that executes a DataFrame and returns its final physical plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_executed_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


def test_skew_join_on_aggregate_applies_to_lookup_but_not_plain_join(
    spark, configure, final_plan
):
    configure(LARGE_CLUSTER_CONF)
    df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    counts = df.groupBy("key").count()
    assert "skew=true" in final_plan(lookup(df, counts, ["key"]))
    assert "skew=true" not in final_plan(df.join(counts, "key", "left"))


@pytest.mark.parametrize(
    "result",
    [
        lambda book: book.positions,
        lambda book: build_holdings_lines(
            book.lots, book.rated, book.crowded, book.profile
        ),
        lambda book: activity_lines(book.transactions, book.rated, book.crowded),
    ],
    ids=["positions", "holdings", "activity"],
)
def test_security_with_one_third_of_rows_triggers_skew_join(
    spark, medium_dir, configure, final_plan, result
):
    def with_hot_key(df: DataFrame) -> DataFrame:
        is_hot_key = F.pmod(F.xxhash64("cusip"), F.lit(3)) == 0
        return df.withColumn(
            "cusip", F.when(is_hot_key, "busy").otherwise(F.col("cusip"))
        )

    configure(LARGE_CLUSTER_CONF)
    base_inputs = Book.open(spark, medium_dir).inputs
    tables = ("bond_holdings", "bond_transactions")
    skewed = {name: with_hot_key(base_inputs[name]).repartition(8) for name in tables}
    assert "skew=true" in final_plan(result(Book(base_inputs.replacing(**skewed))))


def test_per_account_lines_shuffle_details_by_security_only(
    spark, small_dir, configure, final_plan
):
    configure(LARGE_CLUSTER_CONF)
    book = Book.open(spark, small_dir, ACCOUNTS)
    group_cols = ["portfolio_name"]
    activity_plan = final_plan(
        activity_lines(book.transactions, book.rated, book.crowded, by=group_cols)
    )
    holdings_plan = final_plan(
        build_holdings_lines(
            book.lots, book.rated, book.crowded, ACCOUNTS, by=group_cols
        )
    )
    assert (activity_plan.count("Exchange "), holdings_plan.count("Exchange ")) == (
        7,
        8,
    )
    assert not re.search(
        r"Exchange [^\n]*(market_price|line_hash)", activity_plan + holdings_plan
    )
    # Transactions on a skewed line are still partially aggregated before the first shuffle.
    assert re.search(r"Exchange [^\n]*\n[^\n]*partial_min\(source_order", activity_plan)


def test_market_value_bridge_shuffles_only_totals_by_period(
    spark, small_dir, configure, final_plan
):
    configure(LARGE_CLUSTER_CONF)
    plan = final_plan(QUERIES["market_value_bridge"](spark, small_dir))
    (period_exchange,) = re.findall(
        r"Exchange hashpartitioning[^\n]*period_end[^\n]*", plan
    )
    assert "security_id" not in period_exchange
    # Rows for a skewed security are still partially aggregated before the first shuffle.
    assert re.search(r"Exchange [^\n]*\n[^\n]*partial_sum\(current_face", plan)


def test_pushes_down_scope_filters_and_prunes_columns(spark, small_dir, final_plan):
    plan = final_plan(QUERIES["trade_proceeds"](spark, small_dir))
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(portfolio_code, [^\n]*In\(tran_type, ", plan
    )
    assert "security_description" not in plan and "Join" not in plan


def test_reconciliation_reads_only_compared_columns(spark, small_dir, final_plan):
    plan = final_plan(QUERIES["feed_file_reconciliation"](spark, small_dir))
    assert (
        "GreaterThanOrEqual(trade_date,2025-11-30)" in plan
        and "security_desc" not in plan
    )


@pytest.mark.parametrize(
    "name", ["top_issuer_concentration", "approx_busiest_securities"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, final_plan, name):
    assert re.search(
        r"WindowGroupLimit [^\n]*Partial", final_plan(QUERIES[name](spark, small_dir))
    )


def test_ledger_requires_no_shuffle(spark, small_dir, final_plan):
    assert "Exchange" not in final_plan(QUERIES["transaction_ledger"](spark, small_dir))


def test_responses_are_filtered_at_scan_and_parsed_once_in_jvm(
    spark, small_dir, final_plan
):
    plan = final_plan(QUERIES["feed_position_records"](spark, small_dir))
    assert "EqualTo(endpoint,positions)" in plan
    assert plan.count("regexp_replace(") == 1 and plan.count("from_json(") == 3
    assert not re.search("Python|Arrow", plan)


def test_snapshot_prunes_partitions_by_date(spark, small_dir, output_dir, final_plan):
    book = Book.open(spark, small_dir)
    history = PositionHistory(spark, output_dir)
    history.start_from(book.inputs["feed_positions"])
    plan = final_plan(
        extracts.get_position_snapshot(
            history.read(), book.portfolios, date(2025, 12, 31)
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*as_of_date#\d+ = 2025-12-31", plan)


def _count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_security_with_many_versions_is_spread_across_partitions(spark, configure):
    configure({**LARGE_CLUSTER_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"})
    lots = [{"portfolio_code": "PF0", "cusip": cusip} for cusip in ("busy", "unknown")]
    attributes = [{"attribute_cusip": "busy"}]
    base_inputs = inputs(
        spark, bond_holdings=lots, bond_attributes=attributes, bond_transactions=[]
    )
    margins = F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    versions = base_inputs["bond_attributes"].withColumn("implied_dm", margins)
    partition_sizes = _count_rows_per_partition(
        Book(base_inputs.replacing(bond_attributes=versions)).positions
    )
    assert sum(partition_sizes) == 100_001 and max(partition_sizes) < 50_000


@pytest.mark.parametrize("types", [("Paydown", "Call"), ("Paydown", "Call", "Other")])
def test_pushes_down_paydown_type_filter(spark, small_dir, final_plan, types):
    plan = final_plan(filter_by_types(Book.open(spark, small_dir).transactions, types))
    assert re.search(r"PushedFilters: \[[^\n]*In\(tran_type, ", plan)


def test_single_date_in_multi_file_table_is_parsed_in_parallel(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    append_table_file(tmp_path, "feed_responses", [reply(i, "{}") for i in range(400)])
    for i in range(3 * spark.sparkContext.defaultParallelism):
        append_table_file(
            tmp_path, "feed_responses", [reply(-i, "{}", request_date=date(2025, 1, 1))]
        )
    responses = read_table(spark, str(tmp_path), "feed_responses")
    parsed = feed.parse_responses(
        feed.filter_responses(responses, feed.POSITIONS, REPORT_DATE)
    )
    assert max(_count_rows_per_partition(parsed)) < 200
