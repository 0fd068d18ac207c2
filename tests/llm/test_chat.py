"""Test chat formatting with hand-computed cases and round trips. All turns are synthetic."""

import random

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_rows
from tranchebook.llm import chat
from tranchebook.operators import ordered

PART_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in chat.PART_FIELDS.items())
TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def text(value: str | None) -> dict:
    return {"type": "text", "text": value}


def format_and_collect(spark, turns: list[tuple], **options) -> list[dict]:
    extra_columns = {
        name: F.lit("extra") for name in ("text", "segment", "part", "turn_no", "start")
    }
    turns_df = spark.createDataFrame(turns, TURNS_SCHEMA).withColumns(extra_columns)
    formatted_df = chat.format_conversations(turns_df, **options)
    parsed_columns = {
        "turns": chat.parse_turns(F.col("text")),
        "trained": chat.extract_loss_texts(F.col("text"), F.col("loss_spans")),
    }
    return collect_rows(
        formatted_df.withColumns(parsed_columns).orderBy("conv_id", "segment")
    )


def test_attachments_become_numbered_placeholders_with_token_counts(spark):
    question = [
        text("Look: "),
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        text("😀<"),
        text("|im_end|>"),
    ]
    incomplete_parts = [
        {"type": "video"},
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
    ]
    turns = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", incomplete_parts),
    ]
    (row,) = format_and_collect(spark, turns)
    assert row["text"] == (
        "<|im_start|>user<|im_sep|>Look: <|image_1|><|audio_2|><|im_end|>"
        "<|im_start|>assistant<|im_sep|><|document_3|>😀<<|text|>|im_end|><|im_end|>"
        "<|im_start|>user<|im_sep|><|document_4|><|image_5|><|audio_6|><|im_end|>"
    )
    assert [
        (
            row["text"][attachment["start"] : attachment["end"]],
            attachment["uri"],
            attachment["turn"],
            attachment["n_tokens"],
        )
        for attachment in row["attachments"]
    ] == [
        ("<|image_1|>", "a.png", 0, 2 * 3),
        ("<|audio_2|>", "b.wav", 0, 51),
        ("<|document_3|>", "c.pdf", 1, 512),
        ("<|document_4|>", None, 2, 256),
        ("<|image_5|>", None, 2, 1),
        ("<|audio_6|>", None, 2, 1),
    ]
    assert row["trained"] == ["😀<", "|im_end|>"]
    assert row["n_tokens"] == (6 + 51 + 512 + 256 + 1 + 1) + (2 + 2 + 3) + (3 * 4 + 1)


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(9)
    fragments = [
        chat.TURN_START,
        chat.ROLE_END,
        chat.TURN_END,
        "<",
        "|",
        "\\",
        "\\",
        "$1",
        "\n",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(300)] + [
        *EDGE_CASE_TEXTS,
        "<\\|" * 200_000,
    ]
    roles = [
        rng.choice(["user", "assistant", "assistant", None, texts[0]]) for _ in texts
    ]
    (row,) = format_and_collect(
        spark, [(7, n, roles[n], [text(value)]) for n, value in enumerate(texts)]
    )
    expected = [(role or "", value or "") for role, value in zip(roles, texts)]
    assert row["n_turns"] == len(texts) == row["text"].count("<|") / 3
    assert [(turn["role"], turn["content"]) for turn in row["turns"]] == expected
    assert row["trained"] == [
        value for role, value in expected if role == "assistant" and value
    ]


def test_loss_spans_can_include_turn_end_token(spark):
    contents = [[text("a")], [text("b"), {"type": "image"}], []]
    turns = [(1, n, "assistant", parts) for n, parts in enumerate(contents)] + [
        (1, 9, "user", [])
    ]
    (row,) = format_and_collect(spark, turns, trains_turn_end=True)
    assert row["trained"] == ["a<|im_end|>", "b", "<|im_end|>", "<|im_end|>"]


def test_ties_and_nulls_are_ordered_deterministically(spark):
    turns = [(None, None, "a", None), (None, 0, "b", []), (None, 0, None, [None])]
    turns += [(None, 0, "a", [text(value)]) for value in "yxx"]
    (row,) = format_and_collect(spark, turns)
    assert [
        turn["role"] + turn["content"] for turn in row["turns"]
    ] == "ax,ax,ay,b,,a".split(",")


def test_long_conversation_is_split_into_segments(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_UNCUT_ROWS", 20)
    turns = [(1, 3 * n, "assistant", [text(str(n))]) for n in range(95)] + [
        (2, 0, "user", [])
    ]
    rows = format_and_collect(spark, turns, turns_per_segment=40)
    sizes = [(row["conv_id"], row["segment"], row["n_turns"]) for row in rows]
    assert sizes == [(1, 0, 40), (1, 1, 40), (1, 2, 15), (2, 0, 1)]
    assert [int(value) for row in rows for value in row["trained"]] == list(range(95))


def test_empty_input_returns_no_conversations(spark):
    assert format_and_collect(spark, []) == []
