"""Tests for length bucketing against brute-force search and for lossless sequence packing."""

from collections import defaultdict
from itertools import combinations
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    collect_rows,
    read_table_rows,
)
from tranchebook.llm.packing import (
    PackingConfig,
    find_optimal_boundaries,
    pack_documents,
    build_padded_batches,
)
from tranchebook.llm.queries import load_default_tokenizer, training_batches

SMALL_PACKING_CONFIG = PackingConfig(max_length=64, n_buckets=3, token_budget=200)


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


def assert_valid_packing(
    rows: list[dict], docs: list[dict], tokenizer, config: PackingConfig
) -> None:
    encode = tokenizer.encoder()
    expected = [
        (doc.get("doc_id"), sequence_no, ids[start : start + config.max_length])
        for doc in docs
        for ids in [[*encode(doc["text"] or "").tolist(), tokenizer.end_id]]
        for sequence_no, start in enumerate(range(0, len(ids), config.max_length))
    ]
    actual = map(itemgetter("doc_id", "sequence_no", "token_ids"), rows)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    batches = defaultdict(list)
    for row in rows:
        assert (
            len(row["token_ids"])
            == row["n_tokens"]
            == row["bucket_length"] - row["padding"]
        )
        assert row["padding"] >= 0
        batches[row["batch_id"], row["bucket_length"]].append(row["slot"])
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert len({length for _, length in batches}) == config.n_buckets
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) * length <= config.token_budget
        if (batch_id + 1, length) in batches:
            assert len(slots) == config.token_budget // length


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), max_size=10),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    def total_padded_length(boundaries) -> int:
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    actual = find_optimal_boundaries(histogram, n_buckets)
    candidates = [
        inner for count in range(n_buckets) for inner in combinations(histogram, count)
    ]
    assert len(actual) <= n_buckets and actual == sorted(set(actual))
    assert total_padded_length(actual) == min(
        total_padded_length([*inner, max(histogram, default=0)]) for inner in candidates
    )


def test_packs_sample_documents_losslessly(spark, small_dir, tokenizer):
    rows = collect_rows(training_batches(spark, small_dir))
    assert_valid_packing(rows, read_table_rows(small_dir), tokenizer, PackingConfig())


def test_edge_case_packing_is_independent_of_partitioning(spark, tokenizer, configure):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(0, 5_000),
        *[generate_text(n, n) for n in range(60)],
    ]
    rows = make_documents(texts) * 2 + [{"text": "no id"}]
    packed = pack_documents(
        documents(spark, rows), tokenizer, SMALL_PACKING_CONFIG
    ).toArrow()
    assert_valid_packing(packed.to_pylist(), rows, tokenizer, SMALL_PACKING_CONFIG)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        pack_documents(documents(spark, rows[::-1]), tokenizer, SMALL_PACKING_CONFIG),
        packed,
    )


def test_pads_batch_sequences_to_equal_length(spark, tokenizer):
    docs = documents(spark, make_documents(["a b", "", "c"]))
    (batch,) = collect_rows(
        build_padded_batches(
            pack_documents(docs, tokenizer, PackingConfig(n_buckets=1)), -1
        )
    )
    (a, b), (c,), end_id = *map(tokenizer.encoder(), ["a b", "c"]), tokenizer.end_id
    input_ids_by_doc = {
        sequence["doc_id"]: ids
        for sequence, ids in zip(batch["sequences"], batch["input_ids"])
    }
    assert input_ids_by_doc == {
        0: [a, b, end_id],
        1: [end_id, -1, -1],
        2: [c, end_id, -1],
    }


def test_encodes_long_whitespace_run(tokenizer):
    assert len(tokenizer.encoder()(" " * 2_000_000)) == 2_000_000


def test_empty_input_produces_no_batches(spark, tokenizer):
    assert not pack_documents(documents(spark, []), tokenizer).collect()


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError):
        PackingConfig(max_length=100, token_budget=99)
