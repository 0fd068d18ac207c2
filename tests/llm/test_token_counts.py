"""Tests for incrementally maintained token totals against a full recomputation."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    read_table_rows,
)
from tranchebook.llm.queries import load_default_tokenizer
from tranchebook.llm.token_counts import (
    TokenRollup,
    count_tokens,
    compute_delete_deltas,
    inserted,
    compute_update_deltas,
)
from tranchebook.scratch import stage
from tranchebook.sinks import filesystem


@pytest.fixture(scope="module")
def counts_of(spark):
    tokenizer = load_default_tokenizer()
    return lambda rows: stage(count_tokens(documents(spark, rows), tokenizer))


def collect_totals(rollup: TokenRollup) -> dict[tuple, list[int]]:
    return {row[:2]: list(row[3:]) for row in rollup.totals().collect()}


def compute_reference_totals(rows: list[dict]) -> dict[tuple, list[int]]:
    """Compute totals independently with Hugging Face tokenizers, using the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    groups = defaultdict(list)
    for row in rows:
        text = row["text"] or ""
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        groups[row.get("source"), row.get("lang")].append((1, n_tokens, len(text)))
    return {key: np.sum(group, axis=0).tolist() for key, group in groups.items()}


def test_totals_reflect_inserts_updates_and_deletes(
    spark, small_dir, output_dir, counts_of
):
    initial_rows = read_table_rows(small_dir)
    edge_case_rows = (
        make_documents([*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text(0, 50_000)])
        * 2
    )
    updated_rows = [
        row | {"source": "moved", "text": row["text"][::2]} for row in initial_rows[:50]
    ]
    rollup = TokenRollup(spark, output_dir, snapshot_every=3)
    assert collect_totals(rollup) == {}
    batches = [
        inserted(counts_of(initial_rows)),
        inserted(counts_of(edge_case_rows)),
        compute_update_deltas(counts_of(initial_rows[:50]), counts_of(updated_rows)),
        compute_delete_deltas(counts_of(initial_rows[60:])),
        inserted(counts_of([])),
    ]
    assert all(
        rollup.commit(batch_id, deltas) for batch_id, deltas in enumerate(batches)
    )
    reopened = TokenRollup(spark, output_dir)
    assert not any(
        reopened.commit(batch_id, deltas) for batch_id, deltas in enumerate(batches)
    )
    assert collect_totals(reopened) == compute_reference_totals(
        edge_case_rows + updated_rows + initial_rows[50:60]
    )
    assert len({Path(file).parent for file in reopened.totals().inputFiles()}) == 3


def test_retrying_interrupted_commit_is_idempotent(
    spark, output_dir, counts_of, monkeypatch
):
    def fail(*_):
        raise InterruptedError

    deltas = inserted(counts_of(make_documents(["one two"])))
    rollup = TokenRollup(spark, output_dir)
    rollup.commit("day/1", deltas)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", fail)
        rollup.commit("day/2", deltas)
    assert collect_totals(rollup) == {(None, None): [1, 2, 7]}
    assert [rollup.commit("day/2", deltas) for _ in range(2)] == [True, False]
    assert collect_totals(rollup) == {(None, None): [2, 4, 14]}


def test_totals_are_grouped_by_tokenizer_version(spark, output_dir, counts_of):
    new_counts = counts_of(make_documents(["one two", "three"]))
    old_counts = new_counts.withColumns(
        {"tokenizer_version": F.lit("old"), "n_tokens": F.lit(5)}
    )
    rollup = TokenRollup(spark, output_dir)
    rollup.commit(1, inserted(old_counts))
    rollup.commit(
        2,
        compute_update_deltas(
            old_counts.filter("doc_id = 0"), new_counts.filter("doc_id = 0")
        ),
    )
    totals = dict(rollup.totals().select("tokenizer_version", "n_tokens").collect())
    assert totals == {"old": 5, load_default_tokenizer().version: 2}


def test_stream_counts_replayed_micro_batch_exactly_once(
    spark, tmp_path, output_dir, counts_of
):
    class CrashingRollup(TokenRollup):
        def commit(self, *args):
            super().commit(*args)
            raise InterruptedError

    def run_stream(rollup: TokenRollup) -> None:
        stream = spark.readStream.schema(deltas.schema).parquet(landing_dir)
        rollup.follow(stream).trigger(availableNow=True).start().awaitTermination()

    landing_dir = str(tmp_path / "landing")
    rows = make_documents(["one two", "three", None])
    deltas = inserted(counts_of(rows))
    deltas.write.parquet(landing_dir)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_stream(CrashingRollup(spark, output_dir))
    compute_delete_deltas(counts_of(rows[:1])).write.parquet(landing_dir, mode="append")
    run_stream(rollup := TokenRollup(spark, output_dir, snapshot_every=2))
    assert collect_totals(rollup) == compute_reference_totals(rows[1:])


@pytest.mark.parametrize("snapshot_every", [1, 3])
def test_log_listing_is_bounded_by_snapshot_interval(
    spark, output_dir, counts_of, monkeypatch, snapshot_every
):
    def spy_list_names(*args) -> list[str]:
        listings.append(original_list_names(*args))
        return listings[-1]

    deltas = inserted(counts_of(make_documents(["one two"])))
    rollup = TokenRollup(spark, output_dir, snapshot_every)
    assert all(rollup.commit(batch_id, deltas) for batch_id in range(10))
    listings = []
    original_list_names = filesystem.list_names
    monkeypatch.setattr(filesystem, "list_names", spy_list_names)
    assert not any(rollup.commit(batch_id, deltas) for batch_id in range(10))
    assert collect_totals(rollup) == {(None, None): [10, 20, 70]}
    assert max(map(len, listings)) <= snapshot_every


def test_interrupted_snapshot_does_not_lose_batches(
    spark, output_dir, counts_of, monkeypatch
):
    def fail_after_creating_log_dir(session, path: str) -> None:
        if Path(path).parent.parent.name != "log":
            return original_touch(session, path)
        Path(path).parent.mkdir()
        raise InterruptedError

    deltas = inserted(counts_of(make_documents(["one two"])))
    original_touch = filesystem.touch
    rollup = TokenRollup(spark, output_dir, snapshot_every=2)
    rollup.commit("day/1", deltas)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", fail_after_creating_log_dir)
        rollup.commit("day/2", deltas)
    assert collect_totals(rollup) == {(None, None): [1, 2, 7]}
    assert [rollup.commit(f"day/{day}", deltas) for day in (2, 1, 2)] == [
        True,
        False,
        False,
    ]
    assert collect_totals(rollup) == {(None, None): [2, 4, 14]}
