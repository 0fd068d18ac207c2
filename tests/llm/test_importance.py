"""Test the held-out accuracy and sampling distribution of importance resampling."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_documents,
    generate_text,
    collect_rows,
    read_table_rows,
)
from tranchebook.llm import importance
from tranchebook.llm.importance import (
    ResamplingConfig,
    hash_ngrams,
    filter_resampled,
    resample,
)
from tranchebook.llm.queries import importance_sample, read_corpus_table

LABELS_SCHEMA = "doc_id long, quality int"


def retention_rate(results: dict[int, dict], labels: list[dict], quality: int) -> float:
    return np.mean(
        [results[row["doc_id"]]["kept"] for row in labels if row["quality"] == quality]
    )


def test_predicts_held_out_labels(spark, medium_dir):
    docs, labels = [
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    ]
    results = collect_by_doc_id(resample(docs, labels.filter(F.col("doc_id") % 2 == 0)))
    held_out_labels = [
        row for row in read_table_rows(medium_dir, "labels") if row["doc_id"] % 2
    ]
    assert retention_rate(results, held_out_labels, quality=1) >= 0.98
    assert retention_rate(results, held_out_labels, quality=0) <= 0.1


def test_small_corpus_retains_high_quality_documents(spark, small_dir):
    results = collect_by_doc_id(importance_sample(spark, small_dir))
    assert retention_rate(results, read_table_rows(small_dir, "labels"), quality=1) == 1
    assert 0.8 < np.mean([row["kept"] for row in results.values()]) < 0.95


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs = documents(spark, make_documents(["red", "blue"] * 10_000))
    mostly_red = [(n, 1) for n in range(8_000) if n % 2 == 0 or n % 8 == 1]
    labels = spark.createDataFrame(mostly_red, LABELS_SCHEMA)
    rows = collect_by_doc_id(
        resample(docs, labels, ResamplingConfig(sample_size=600, passage_tokens=1))
    )
    odds = math.exp(rows[0]["log_weight"] - rows[1]["log_weight"])
    sample_is_red = [doc_id % 2 == 0 for doc_id, row in rows.items() if row["kept"]]
    min_sampled_key = min(row["sample_key"] for row in rows.values() if row["kept"])
    assert odds == pytest.approx(4**2, rel=0.15)
    assert (
        len(sample_is_red)
        == sum(row["sample_key"] >= min_sampled_key for row in rows.values())
        == 600
    )
    assert np.mean(sample_is_red) == pytest.approx(odds / (odds + 1), abs=0.03)


def test_drops_low_quality_and_blank_rows_and_preserves_the_rest(spark):
    high_quality = [generate_text(n) for n in range(200)] + [generate_text(0, 200_000)]
    low_quality = [generate_text(n).replace(" ", "$$ ") for n in range(20)] + [
        f"{n} " * 50 for n in range(20)
    ]
    rows = (
        make_documents(high_quality + low_quality + EDGE_CASE_TEXTS[:3])
        + make_documents(high_quality[:2])
        + [{"text": generate_text(999)}]
    )
    labels = [(n, int(n < 201)) for n in range(1, 241, 2)]
    labels += [(None, 1), (2, None), (201, 1), (4, 7)]
    docs = documents(spark, rows)
    filtered_df = filter_resampled(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        ResamplingConfig(max_labels=100),
    )
    assert filtered_df.columns == docs.columns
    assert sorted(row["text"] for row in collect_rows(filtered_df)) == sorted(
        [*high_quality, *high_quality[:2], generate_text(999)]
    )


def test_keeps_all_non_blank_texts_without_labels(spark):
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    results = collect_by_doc_id(
        resample(documents(spark, make_documents(EDGE_CASE_TEXTS)), empty_labels)
    )
    assert [results[n]["kept"] for n in range(6)] == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert not resample(documents(spark, []), empty_labels).collect()


def test_features_are_independent_of_adjacent_texts():
    def extract_features(*texts: bytes) -> list:
        ((row_indices, hashes),) = hash_ngrams(pa.array(texts), bits=30)
        return hashes[:, row_indices == len(texts) - 1].tolist()

    assert extract_features(b"b a", b"", b" ", b"a, b") == extract_features(b"a ,\nb")
    assert extract_features(b"x x x")[0][1:] == extract_features(b"yy yy yy")[0][1:]
    assert extract_features(b"ab")[0] != extract_features(b"ba")[0]


@pytest.mark.parametrize("portion", [1, 2, 7, 50, 333])
def test_features_are_independent_of_chunk_boundaries(monkeypatch, portion):
    def extract_features() -> list:
        return np.hstack(
            [np.vstack(chunk) for chunk in hash_ngrams(texts, bits=30)]
        ).tolist()

    edge_cases = [
        "x " * 40,
        "",
        f"a{' ' * 400}a a",
        "ab" * 200 + "?!" * 50,
        *EDGE_CASE_TEXTS[1:],
    ]
    texts = pa.array(
        [
            text.encode()
            for text in (generate_text(0, 300), *edge_cases, generate_text(1))
        ]
    )
    expected = extract_features()
    monkeypatch.setattr(importance, "_BYTES_AT_ONCE", portion)
    assert extract_features() == expected
