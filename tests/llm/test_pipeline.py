"""Tests for each corpus pipeline stage, using injected documents with known defects."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_documents,
    collect_rows,
    read_table_rows,
)
from tranchebook.llm.queries import load_default_tokenizer
from tranchebook.scratch import stage

# Fake credential for testing.
FAKE_AWS_KEY = "AKIA" + "Q7ZP4M2XW9RT5KJ3"

CLEAN, COPY, NEAR_COPY, JUNK, SHORT, ECHO, LEAKY, NULL, EMPTY = PLANTED = range(
    10_000, 10_009
)


@pytest.fixture(scope="module")
def results(spark, small_dir) -> dict:
    rows = read_table_rows(small_dir)
    high_quality_ids = {
        label["doc_id"]
        for label in read_table_rows(small_dir, "labels")
        if label["quality"]
    }
    words = " ".join(
        row["text"] for row in rows if row["doc_id"] in high_quality_ids
    ).split()
    clean_text = " ".join(words[0:600:3])
    other_text = " ".join(words[1:600:3])
    texts = [
        clean_text,
        clean_text,
        f"{clean_text} the",
        other_text.replace(" ", "### "),
        "the of the",
    ]
    injected_rows = make_documents(
        [
            *texts,
            f"{other_text} {other_text}",
            f"{other_text} {FAKE_AWS_KEY}",
            None,
            "",
        ],
        CLEAN,
    )
    stage_outputs = {
        "input": (docs := documents(spark, rows + injected_rows + injected_rows[:1]))
    }
    for name, transform in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = stage(transform(spark, docs, small_dir))
    return stage_outputs


@pytest.mark.parametrize(
    ("name", "left"),
    [
        ("quality_classifier", {CLEAN, COPY, NEAR_COPY, SHORT, ECHO, LEAKY}),
        ("quality_rules", {CLEAN, COPY, NEAR_COPY, LEAKY}),
        ("near_dedup", {CLEAN, LEAKY}),
        ("secret_scan", {CLEAN, LEAKY}),
    ],
)
def test_each_stage_drops_expected_documents(results, name, left):
    assert results[name].dtypes == results["input"].dtypes
    assert collect_by_doc_id(results[name]).keys() & set(PLANTED) == left


def test_batches_contain_each_redacted_document_once(results):
    docs = collect_by_doc_id(results["secret_scan"])
    tokenizer = load_default_tokenizer()
    redacted_doc = docs[LEAKY]
    assert redacted_doc["text"].endswith(" [REDACTED]") and redacted_doc[
        "n_chars"
    ] == len(redacted_doc["text"])
    first_sequences = collect_rows(results["packing"].filter("sequence_no = 0"))
    assert sorted(row["doc_id"] for row in first_sequences) == sorted(docs)
    (ids,) = [row["token_ids"] for row in first_sequences if row["doc_id"] == LEAKY]
    assert ids == [*tokenizer.encoder()(redacted_doc["text"]), tokenizer.end_id]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
