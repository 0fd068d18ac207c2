"""Test that streams match batch results regardless of arrival order, batch size or restarts."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    SCALE,
    append_table_file,
    utc_timestamp,
    make_rows,
    write_tables,
)
from tests.catalogue import QUERIES
from tests.comparing import assert_same_rows, run_reference_query, to_sorted_tuples
from tests.workbooks import (
    MONTH_END,
    make_inbound_file,
    build_cell_grid,
    build_workbook,
)
from tranchebook.errors import MissingColumnError
from tranchebook.sources.deliveries import HOLDINGS_FILE_LAYOUT
from tranchebook.sources.tables import stream_table
from tranchebook.streaming import downgrades, landing, queries, runtime, transactions

SOURCES = {
    "stream_feed_landing": "feed_responses",
    "stream_activity_totals": "bond_transactions",
    "stream_net_face": "feed_transactions",
    "stream_hourly_feed_volume": "feed_transactions",
    "stream_settlement_matching": "feed_transactions",
    "stream_downgrade_watch": "feed_positions",
}


@pytest.fixture
def run_and_crash(spark, output_dir, monkeypatch):
    """Run a stream that fails after writing a micro-batch but before Spark commits it."""

    def start_failing_stream(df, output, store, read, every):
        def write_batch_and_fail(batch, batch_id):
            store(batch, batch_id)
            raise InterruptedError

        return runtime.start_stream(df, output, write_batch_and_fail, read, every)

    def run(query, data_dir: str) -> None:
        expect_failure = pytest.raises(
            StreamingQueryException, match="InterruptedError"
        )
        with monkeypatch.context() as patch, expect_failure:
            for module in (landing, transactions, downgrades):
                patch.setattr(module, "start_stream", start_failing_stream)
            query(spark, data_dir, output_dir)

    return run


@pytest.mark.parametrize("name", SOURCES)
def test_recovers_from_crash_with_out_of_order_input(
    spark, tmp_path, output_dir, run_and_crash, name
):
    query, source = QUERIES[name], SOURCES[name]
    rows = generate_edge_case_tables(seed=5)[source]
    random.Random(1).shuffle(rows)
    data_dir = write_tables(tmp_path / "input", **{source: rows[0::3]})
    query(spark, data_dir, output_dir)
    append_table_file(data_dir, source, rows[1::3])
    run_and_crash(query, data_dir)
    append_table_file(data_dir, source, rows[2::3])
    assert_same_rows(
        query(spark, data_dir, output_dir), run_reference_query(name, data_dir)
    )
    assert len(list(Path(output_dir).glob("*/checkpoint/commits/[0-9]"))) == 3


def test_late_files_are_ingested_exactly_once(
    spark, tmp_path, output_dir, run_and_crash
):
    content = build_workbook(
        {
            "Holdings": build_cell_grid(
                HOLDINGS_FILE_LAYOUT, [{"cusip": "a"}, {"cusip": "A"}, {}]
            )
        }
    )
    november = date(2024, 11, 29)
    first_file = make_inbound_file("1.xlsx", "holdings", content)
    data_dir = write_tables(tmp_path / "input", inbound_files=[first_file])
    queries.stream_file_intake(spark, data_dir, output_dir)
    late_files = [
        make_inbound_file("2.xlsx", "holdings", content),
        make_inbound_file("3.csv", "memo", content, november),
    ]
    append_table_file(data_dir, "inbound_files", late_files)
    run_and_crash(queries.stream_file_intake, data_dir)
    assert to_sorted_tuples(
        queries.stream_file_intake(spark, data_dir, output_dir)
    ) == [
        (november, "memo", 1, 1, 0, 0),
        (MONTH_END, "holdings", 2, 0, 6, 2),
    ]


def test_reassigned_or_cancelled_transaction_is_retracted(spark, tmp_path, output_dir):
    versions = make_rows(
        "record_no last_update_date_time profit_center_code is_canceled",
        (1, utc_timestamp(2), "PF0", False),
        (2, utc_timestamp(3), "PF1", None),
        (3, utc_timestamp(1), "PF2", False),
        (4, utc_timestamp(3), "PF1", True),
        txn_num=1,
        security_id="X",
        transaction_type="SELL",
        quantity=5,
    )
    data_dir = write_tables(tmp_path / "input")
    updates = stream_table(spark, data_dir, "feed_transactions")
    stream = transactions.maintain_net_face(updates, output_dir, every="0 seconds")
    try:
        for version, expected_portfolios in zip(
            versions, [["PF0"], ["PF1"], ["PF1"], []]
        ):
            append_table_file(data_dir, "feed_transactions", [version])
            stream.query.processAllAvailable()
            assert to_sorted_tuples(stream.read()) == [
                (code, "X", 1, -5) for code in expected_portfolios
            ]
    finally:
        stream.query.stop()


def test_stream_accepts_empty_source_but_rejects_missing_column(spark, tmp_path):
    table_dir = tmp_path / "feed_transactions.parquet"
    table_dir.mkdir()
    assert to_sorted_tuples(queries.stream_net_face(spark, str(tmp_path))) == []
    spark.range(1).toDF("record_no").write.mode("append").parquet(str(table_dir))
    with pytest.raises(MissingColumnError, match="txn_num"):
        queries.stream_net_face(spark, str(tmp_path))


def test_late_snapshot_updates_downgrade_alert(spark, tmp_path, output_dir):
    january, february, march = [date(2025, month, 28) for month in (1, 2, 3)]
    first_snapshot, last_snapshot, late_snapshot = make_rows(
        "as_of_date sp",
        (january, "BBB"),
        (march, "BB"),
        (february, "B"),
        security_id="X",
    )
    data_dir = write_tables(
        tmp_path / "input", feed_positions=[first_snapshot, last_snapshot]
    )

    def collect_alerts() -> list[tuple]:
        positions = stream_table(spark, data_dir, "feed_positions")
        return to_sorted_tuples(
            downgrades.stream_downgrade_alerts(positions, SCALE, output_dir).result()
        )

    assert collect_alerts() == [("X", march, january, "BBB", "BB", 0, True)]
    append_table_file(data_dir, "feed_positions", [late_snapshot])
    assert collect_alerts() == [("X", february, january, "BBB", "B", 0, True)]
