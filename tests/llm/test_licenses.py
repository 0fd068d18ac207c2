"""Test license scanning against a brute-force search of word spans. Misspellings are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_documents,
    generate_text,
    collect_rows,
    read_table_rows,
)
from tranchebook.llm.licenses import (
    NOTICES,
    Notice,
    NoticeMatcher,
    normalize,
    scan_licenses,
)
from tranchebook.llm.queries import license_summary

BASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[i + 1] + 1,
                    prev_costs[i] + (source_char != target_char),
                )
            )
    return costs[-1]


def test_exact_phrases_match_at_correct_word_offsets(spark, medium_dir, tmp_path):
    rng = random.Random(7)
    fragments = [
        "CC",
        "cc by",
        "by",
        "All rights",
        "reserved",
        "general",
        "PUBLIC license",
        "é",
        "1",
    ]
    separators = [" ", " ", "-", ".\n", "_", "", "\xa0"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(25))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by " * 20_000,
        *[row["text"] for row in read_table_rows(medium_dir)],
    ]
    documents(spark, make_documents(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    summaries = collect_by_doc_id(license_summary(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        labels_by_offset = {
            start: label
            for phrase, label in BASE_LABELS.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        }
        row = summaries[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_offset))
        assert row["first_word"] == min(labels_by_offset, default=None)
        assert row["last_word"] == max(labels_by_offset, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_offset.values())))
        assert set(labels_by_offset.values()) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


@pytest.mark.parametrize("notice", [*NOTICES, Notice("test", "free for any use", 3)])
def test_seed_search_finds_every_match_within_max_edits(notice):
    rng = random.Random(8)
    matcher = NoticeMatcher([notice])
    for _ in range(300):
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "e", "l", " "])
        text = rng.choice(["", "a "]) + "".join(chars) + rng.choice(["", " d"])
        words = normalize(text).split()
        spans = [
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        ]
        min_distance = min(
            edit_distance(" ".join(span), notice.phrase) for span in spans
        )
        expected = [min_distance] if min_distance <= notice.max_edits else []
        assert [edits for *_, edits, _ in matcher.scan(text)[1]] == expected, text


@pytest.mark.parametrize(
    ("text", "edits"),
    [("pache license version 2", 3), ("apache license version 2 and", 2)],
)
def test_notice_matches_when_short_last_word_is_missing(text, edits):
    matcher = NoticeMatcher([Notice("apache", "apache license version 2 0", 3)])
    ((start, end, *_, actual_edits, _),) = matcher.scan(text)[1]
    assert (text[start:end], actual_edits) == (text.removesuffix(" and"), edits)


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 (c) ALL  Rigths\nReserved!  Under the GNU General Public Licence."
    docs = documents(spark, make_documents([text, generate_text(0, 50_000), None]) * 2)
    scanned_df = scan_licenses(docs)
    assert scanned_df.columns == docs.columns
    actual = [
        (
            row["doc_id"],
            match["label"],
            text[match["start"] : match["end"]],
            match["edits"],
        )
        for row in collect_rows(scanned_df)
        for match in row["notices"]
    ]
    expected_per_row = [
        (0, "reserved", "ALL  Rigths\nReserved", 2),
        (0, "gpl", "General Public Licence", 1),
    ]
    assert actual == expected_per_row * 2


def test_invalid_notices_raise_value_error():
    for phrase, edits in (("Upper Case", 0), ("mit", 1), ("", 0)):
        with pytest.raises(ValueError):
            Notice("test", phrase, edits)


def test_empty_input_returns_no_matches(spark):
    assert not scan_licenses(documents(spark, [])).collect()
