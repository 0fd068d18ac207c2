"""Tests for quality signals against reference counts and for blocking of low-quality hosts."""

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_documents,
    generate_text,
    collect_rows,
)
from tranchebook.llm.quality_rules import (
    SIGNALS,
    extract_domain,
    build_host_report,
    evaluate_document_quality,
    filter_by_quality,
)
from tranchebook.llm.queries import quality_verdicts
from tranchebook.statements import render_statement


def compute_reference_signals(text: str | None) -> list[int]:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    n_symbols = sum(byte in b"#*$%&|<>" for byte in data)
    n_word_chars = len(b"".join(words).decode())
    return [
        len(words),
        n_word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def make_host_documents(host: str | None, n_passing: int, n_failing: int) -> list[dict]:
    return [
        {"source": host, "text": text}
        for text in [generate_text(0)] * n_passing + ["too short"] * n_failing
    ]


@pytest.fixture(scope="module")
def crawl(spark):
    rows = [
        row
        for n in range(30)
        for row in make_host_documents(f"https://h{n}.example/", 18, n % 4)
    ]
    rows += make_host_documents(
        "http://WWW.spam.example/a", 5, 40
    ) + make_host_documents("spam.example", 5, 40)
    rows += make_host_documents("unlucky.example", 1, 2) + make_host_documents(
        None, 1, 50
    )
    return documents(
        spark, [row | {"doc_id": doc_id} for doc_id, row in enumerate(rows)]
    )


def test_sample_document_verdicts_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(render_statement("quality_verdicts")).to_arrow_table()
    assert_same_rows(quality_verdicts(spark, small_dir), expected)


def test_signals_match_reference_counts(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "b ", "b\n", "😀#\t", "\n", "\r\n", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        generate_text(1, 100_000) + " x" * 50_000,
    ]
    quality_by_doc = collect_by_doc_id(
        evaluate_document_quality(documents(spark, make_documents(texts)), "source")
    )
    for doc_id, text in enumerate(texts):
        row, (n_words, *_, n_repeated_words) = quality_by_doc[
            doc_id
        ], compute_reference_signals(text)
        assert [row[name] for name in SIGNALS] == compute_reference_signals(text)
        assert row["base_failed"] == (
            n_words < 10 or 100 * n_repeated_words > 20 * n_words
        )
        assert not (row["base_failed"] and row["kept"])


def test_blocks_host_only_with_sufficient_evidence(crawl):
    hosts = {
        row["host"]: row for row in collect_rows(build_host_report(crawl, "source"))
    }
    spam_host = hosts["spam.example"]
    low_volume_host = hosts["unlucky.example"]
    assert [host for host, row in hosts.items() if row["host_blocked"]] == [
        "spam.example"
    ]
    assert (
        spam_host["n_docs"],
        spam_host["n_too_short"],
        spam_host["n_many_symbols"],
    ) == (90, 80, 0)
    assert 0.8 < spam_host["host_failure_rate"] < 80 / 90
    assert (
        hosts["h3.example"]["host_failure_rate"]
        < low_volume_host["host_failure_rate"]
        < 0.5
    )


def test_drops_all_documents_from_blocked_host(crawl):
    filtered_df = filter_by_quality(
        crawl.union(crawl.filter(F.col("source").isNull())), "source"
    )
    assert filtered_df.columns == crawl.columns
    source_counts = Counter(row["source"] for row in collect_rows(filtered_df))
    assert (
        source_counts["spam.example"],
        source_counts["unlucky.example"],
        source_counts[None],
    ) == (0, 1, 2)
    assert (
        collect_by_doc_id(filtered_df).keys()
        == collect_by_doc_id(
            evaluate_document_quality(crawl, "source").filter("kept")
        ).keys()
    )


def test_extracts_domain_from_urls_and_bare_names(spark):
    expected = {
        "HTTPS://me@www.A.example:80/x?y": "a.example",
        " Src1 ": "src1",
        " ": None,
    }
    domains_df = spark.range(1).select(
        [extract_domain(F.lit(address)) for address in expected]
    )
    assert list(domains_df.first()) == list(expected.values())


def test_empty_input_produces_no_verdicts(spark):
    assert evaluate_document_quality(documents(spark, []), "source").count() == 0
