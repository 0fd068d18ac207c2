"""Tests for secret scanning against reference regexes. All credentials here are fake."""

import hashlib
import random
import re

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_documents,
    collect_rows,
    read_table_rows,
)
from tranchebook.llm.queries import secret_findings
from tranchebook.llm.secret_scan import redact_secrets, scan_secrets

FAKE_AWS_KEY = "AKIA" + "Q7ZP4M2XW9RT5KJ3"
HEX = "0123456789abcdef" * 2

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_findings_match_reference_patterns(spark, small_dir, tmp_path):
    rng = random.Random(1)
    fragments = ["token", "API_KEY", "Passwd", "=", "=", ": ", '"', " ", "\n", "😀é"]
    fragments += ["AKIA", FAKE_AWS_KEY, HEX[:17]]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghij",
        "ſecret=abcdefghij",
        f"{HEX} é " * 20_000,
    ]
    texts += [row["text"] for row in read_table_rows(small_dir)]
    documents(spark, make_documents(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    findings_by_doc = collect_by_doc_id(secret_findings(spark, str(tmp_path)))
    assert len(findings_by_doc) == len(texts)
    for doc_id, text in enumerate(texts):
        row, expected = findings_by_doc[doc_id], find_reference_spans(text)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            s for s in row["spans"].split(",") if s.split(":")[0] in REFERENCE_PATTERNS
        ] == expected
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_owner_count_distinguishes_examples_from_live_keys(spark):
    multi_owner_rows = [
        {"text": f"see {HEX}", "source": f"s{n % 5}", "lang": f"l{n}"} for n in range(8)
    ]
    single_owner_rows = [
        {"text": f"{n} {FAKE_AWS_KEY}", "source": "one", "lang": f"l{n % 20}"}
        for n in range(40)
    ]
    null_owner_rows = [{"text": "password = 'changeme123'"}] * 2 + [
        {"text": "db://app:pa55-w0rd@host"}
    ]
    scanned = collect_rows(
        scan_secrets(
            documents(spark, multi_owner_rows + single_owner_rows + null_owner_rows),
            "source",
            "lang",
        )
    )
    fields = ("kind", "n_owners", "n_repositories", "verdict")
    assert len(scanned) == 51
    assert {
        tuple(map(secret.get, fields)) for row in scanned for secret in row["secrets"]
    } == {
        ("hex", 5, 8, "example"),
        ("access", 1, 20, "live"),
        ("assign", 1, 1, "placeholder"),
        ("url", 1, 1, "live"),
    }


def test_redacts_only_live_secrets(spark):
    expected = {
        f'😀 token = "{HEX}" and {FAKE_AWS_KEY}': '😀 token = "[REDACTED]" and [REDACTED]',
        f"secret:{HEX}-{HEX}-tail!": "secret:[REDACTED]!",
        "api_key=your_key_here": "api_key=your_key_here",
        f"{FAKE_AWS_KEY} é " * 5_000: "[REDACTED] é " * 5_000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = documents(spark, make_documents(expected) * 2)
    redacted_df = redact_secrets(docs, "source", "lang")
    assert redacted_df.columns == docs.columns
    actual = sorted((row["doc_id"], row["text"]) for row in collect_rows(redacted_df))
    assert actual == sorted([*enumerate(expected.values())] * 2)


def test_empty_input_produces_no_findings(spark):
    assert scan_secrets(documents(spark, []), "source", "lang").count() == 0
