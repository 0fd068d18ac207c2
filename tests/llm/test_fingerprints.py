"""Test prefix hashes against direct string comparison."""

import random
import tracemalloc
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    collect_rows,
)
from tranchebook.llm.fingerprints import (
    PrefixHashes,
    compare_spans,
    compute_fingerprints,
)

SPAN_QUERY_SCHEMA = (
    "doc_id long, start long, other_id long, other_start long, length long"
)


@settings(deadline=None)
@given(st.text("a\x00\U0010ffff", max_size=12), st.integers(4080, 4100))
def test_span_hashes_match_iff_spans_are_equal(text, padding):
    hashes = PrefixHashes(["\U0010ffff" * padding, text])
    spans = [(start, end) for end in range(len(text) + 1) for start in range(end + 1)]
    starts, ends = np.array(spans).T
    span_hashes = hashes.span_hashes(starts + padding, ends - starts).tolist()
    substrings = [text[start:end] for start, end in spans]
    assert (
        len(set(span_hashes))
        == len(set(substrings))
        == len(set(zip(span_hashes, substrings)))
    )


def test_peak_memory_per_code_point_is_bounded():
    text = "aé😀 " * 500_000
    tracemalloc.start()
    try:
        PrefixHashes([text])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 10 * len(text)


def test_similarity_is_common_prefix_and_suffix_ratio(spark):
    long_text = generate_text(0, 100_000)
    texts = [*EDGE_CASE_TEXTS, "abab", "ab", "abXab", "\x00", "\x00\x00"]
    pairs = [(left, right) for left in texts for right in texts]
    pairs += [
        (long_text, long_text),
        (long_text, long_text[:300_000] + "😀" + long_text[300_001:]),
        (long_text, None),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    for row in collect_rows(
        pairs_df.withColumn("prints", compute_fingerprints("one", "other"))
    ):
        left, right = row["one"] or "", row["other"] or ""
        left_result, right_result = row["prints"]
        prefix_len = len(commonprefix([left, right]))
        suffix_len = len(
            commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]])
        )
        max_len = max(len(left), len(right))
        assert (left_result["n_chars"], left_result["likeness"]) == (len(left), 1)
        assert (left_result["fingerprint"] == right_result["fingerprint"]) == (
            left == right
        )
        assert (right_result["common_prefix"], right_result["common_suffix"]) == (
            prefix_len,
            suffix_len,
        )
        assert right_result["likeness"] == (
            (prefix_len + suffix_len) / max_len if max_len else 1
        )


def test_span_queries_return_longest_common_extension(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aaaaa😀", k=40)) for _ in range(4)] + [None, ""]
    positions = [(rng.randrange(7), rng.randrange(-2, 43)) for _ in range(600)]
    queries = [
        (*left, *right, rng.randrange(6))
        for left, right in zip(positions, positions[1:])
    ] * 2
    queries_df = spark.createDataFrame(
        [*queries, (0, None, 0, 0, 1)], SPAN_QUERY_SCHEMA
    )
    results = compare_spans(
        documents(spark, make_documents(texts) * 2), queries_df
    ).collect()

    def get_suffix(doc_id: int, start: int) -> str:
        return ([*texts, None][doc_id] or "")[start:] if start >= 0 else ""

    assert len(results) == len(queries)
    for row in results:
        prefix = commonprefix(
            [
                get_suffix(row.doc_id, row.start),
                get_suffix(row.other_id, row.other_start),
            ]
        )
        assert (row.common_extension, row.is_equal) == (
            len(prefix),
            len(prefix) >= row.length,
        )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert not docs.select(compute_fingerprints("text")).collect()
    assert not compare_spans(
        docs, spark.createDataFrame([], SPAN_QUERY_SCHEMA)
    ).collect()
