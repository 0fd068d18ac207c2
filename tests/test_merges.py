"""Tests for repeated and interrupted merges into persisted tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.comparing import assert_same_rows, to_sorted_tuples
from tranchebook.functions.numbers import nans_to_null
from tranchebook.jobs import merges
from tranchebook.sinks.output import JobOutput
from tranchebook.sinks.versioned import IS_DELETED, VersionedTable, range_partition_id
from tranchebook.sources import feed, schemas
from tranchebook.sources.tables import Inputs


@pytest.fixture(scope="module")
def given(spark, tmp_path_factory) -> Inputs:
    return Inputs(
        spark,
        write_tables(
            tmp_path_factory.mktemp("inputs"), **generate_edge_case_tables(seed=4)
        ),
    )


@pytest.fixture
def table(spark, output_dir) -> VersionedTable:
    schema = schemas.columns(id=schemas.LONG, note=schemas.TEXT)
    output = JobOutput(spark, output_dir, "job")
    return VersionedTable(output, "notes", schema, ["id"], compact_after=3)


def _make_notes(spark, first_id: int, last_id: int, note: str):
    return spark.range(first_id, last_id + 1, numPartitions=2).withColumn(
        "note", F.lit(note)
    )


def test_upserts_deletes_and_replays_across_compaction(spark, table, output_dir):
    assert to_sorted_tuples(table.read()) == []
    table.replace(_make_notes(spark, 1, 3, "first"))
    table.upsert(_make_notes(spark, 3, 4, "second"))
    table.upsert(_make_notes(spark, 2, 3, "gone").withColumn(IS_DELETED, F.lit(True)))
    for _ in range(2):
        table.upsert(_make_notes(spark, 3, 3, "back"), version=3)
    table.upsert(_make_notes(spark, 4, 4, "last"))
    assert Path(output_dir, "job/notes/0000000003.full/_SUCCESS").exists()
    assert to_sorted_tuples(table.read()) == [(1, "first"), (3, "back"), (4, "last")]
    assert to_sorted_tuples(table.read(before=3)) == [(1, "first"), (4, "second")]


def test_uncommitted_version_is_ignored(spark, table, output_dir):
    table.replace(_make_notes(spark, 1, 2, "old"))
    table.upsert(_make_notes(spark, 1, 2, "half done"))
    Path(output_dir, "job/notes/0000000001.changes/_SUCCESS").unlink()
    assert to_sorted_tuples(table.read()) == [(1, "old"), (2, "old")]
    table.upsert(_make_notes(spark, 2, 2, "new"))
    assert to_sorted_tuples(table.read()) == [(1, "old"), (2, "new")]


def test_single_row_upsert_reads_and_rewrites_one_partition(spark, output_dir):
    history_df = _make_notes(spark, 0, 29_999, "old")
    output = JobOutput(spark, output_dir, "job")
    partition_expr = range_partition_id(F.col("id"), 1_000)
    table = VersionedTable(
        output, "notes", history_df.schema, ["id"], compact_after=2, part=partition_expr
    )
    table.replace(history_df)
    partition_ids = table.parts_of(
        table.upsert(_make_notes(spark, 7_500, 7_500, "new"))
    )
    affected_df = table.read(parts=partition_ids)
    assert {Path(file).parent.name for file in affected_df.inputFiles()} == {"part=7"}
    assert to_sorted_tuples(affected_df.groupBy("note").count()) == [
        ("new", 1),
        ("old", 999),
    ]

    table.upsert(
        _make_notes(spark, 9_000, 9_999, "gone").withColumn(IS_DELETED, F.lit(True))
    )
    for _ in range(2):
        table.upsert(_make_notes(spark, 0, 0, "new"))
    rewritten_partitions = [
        path.name for path in Path(output_dir).glob("job/notes/*[24].full/part=*")
    ]
    assert sorted(rewritten_partitions) == ["part=0", "part=7"]
    assert to_sorted_tuples(table.read().groupBy("note").count()) == [
        ("new", 2),
        ("old", 28_998),
    ]


@pytest.mark.parametrize(
    ("store_type", "start", "unwrap"),
    [
        (merges.TransactionStore, "feed_transactions", feed.transaction_records),
        (merges.PositionHistory, "feed_positions", feed.position_records),
        (merges.AttributeStore, "bond_attributes", feed.position_records),
    ],
)
def test_merge_is_idempotent(spark, given, output_dir, store_type, start, unwrap):
    store_type(spark, output_dir).start_from(given[start])
    results = []
    for _ in range(2):
        store = store_type(spark, output_dir)
        store.merge(unwrap(feed.parse_responses(given["feed_responses"])))
        results.append(nans_to_null(store.read()).drop("outcome").toArrow())
    assert_same_rows(*results)


def test_records_with_null_txn_num_are_quarantined_once(spark, given, output_dir):
    store = merges.TransactionStore(spark, output_dir)
    records_df = feed.transaction_records(feed.parse_responses(given["feed_responses"]))
    for _ in range(2):
        store.merge(records_df)
    assert not store.quarantined().isEmpty()
    assert_same_rows(store.quarantined(), records_df.filter("txn_num IS NULL"))


def test_restatement_rewrites_only_affected_partition(spark, given, output_dir):
    history = merges.PositionHistory(spark, output_dir)
    history.start_from(given["feed_positions"])
    files_before = set(Path(output_dir).rglob("*.parquet"))
    restated_df = given["feed_positions"].filter(
        "as_of_date = '2025-12-31' AND portfolio IS NULL"
    )
    assert to_sorted_tuples(history.merge(restated_df)) == [
        (date(2025, 12, 31), None, "replaced")
    ]
    changed_files = files_before ^ set(Path(output_dir).rglob("*.parquet"))
    assert len({path.parent for path in changed_files}) == 1
