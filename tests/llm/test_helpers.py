"""Test the helpers shared by the text operators."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_documents, collect_rows
from tranchebook.llm import frames
from tranchebook.llm.batches import bounded_slices, rebatch_by_key
from tranchebook.llm.columns import extract_substrings


def test_slices_respect_limit_unless_single_item_exceeds_it():
    slices = list(bounded_slices([2, 3, 9, 0, 1, 4, 1], limit=5))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]
    assert not list(bounded_slices([], limit=5))


def test_rebatching_keeps_each_key_in_one_batch():
    keys = ([1, 2], [2], [], [2, 3, 4], [4])
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1], [2, 2, 2, 3], [4, 4]]


def test_substrings_use_code_point_offsets_across_chunks(spark):
    text = "aé😀\n" * 1024
    spans = [(0, 0), (0, 4096), (1023, 1025), (1024, 2048), (2047, 4000), (4096, 4096)]
    df = spark.createDataFrame(
        [(text, spans)], "t string, s array<struct<start:int,end:int>>"
    )
    (actual,) = df.select(extract_substrings(F.col("t"), F.col("s"))).first()
    assert actual == [text[start:end] for start, end in spans]


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    rng = random.Random(0)
    values = [rng.random() * 1e-9 for _ in range(300)] + [0.5] * 100 + [1e12, -1e12]
    df = spark.createDataFrame(pa.table({"value": values}))
    for k in (1, 50, 102, 250, 402):
        assert frames.kth_largest(df, "value", k) == sorted(values)[-k]


@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_deduplicate_by_doc_id_keeps_last_text(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", most_broadcast)
    docs = documents(
        spark,
        make_documents("ab") * 2
        + make_documents([None, "c", "d"])
        + [{"text": "e"}] * 2,
    )
    deduplicated_df = frames.deduplicate_by_doc_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row["text"] for row in collect_rows(deduplicated_df)) == [
        "a",
        "c",
        "d",
        "e",
        "e",
    ]


@pytest.mark.parametrize(
    ("most_broadcast", "most_sieved"), [(500, 500), (0, 500), (0, 0)]
)
def test_id_filter_is_exact_for_every_join_strategy(
    spark, monkeypatch, most_broadcast, most_sieved
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", most_broadcast)
    monkeypatch.setattr(frames, "MAX_SIEVED_IDS", most_sieved)
    monkeypatch.setattr(frames, "SIEVE_WORDS", 4)
    ids = [*range(-150, 150), 0, 1, None]
    columns = {
        "word": range(len(ids)),
        "doc_id": pa.array(ids, pa.int32()),
        "bits": ids,
    }
    df = spark.createDataFrame(pa.table(columns))
    filter_ids = range(-150, 150, 3)
    id_filter = frames.IdFilter(spark.range(-150, 150, 3).toDF("doc_id"))
    for result_df, should_match in (
        (id_filter.keep(df), True),
        (id_filter.drop(df), False),
    ):
        expected = [
            (i, doc_id, doc_id)
            for i, doc_id in enumerate(ids)
            if (doc_id in filter_ids) == should_match
        ]
        assert (result_df.columns, sorted(result_df.collect())) == (
            df.columns,
            expected,
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", 1_000)
    bloom_filter = frames.BloomFilter(spark.range(3_000).toDF("doc_id"))
    candidates_df, unmatched_df = bloom_filter.split(
        spark.range(103_000).toDF("doc_id")
    )
    assert unmatched_df.filter(F.col("doc_id") < 3_000).isEmpty()
    assert candidates_df.count() == 103_000 - unmatched_df.count() < 3_000 + 1_500
