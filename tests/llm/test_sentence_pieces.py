"""Tests for the batched Viterbi encoder against SentencePiece and for lossless round trips."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_documents,
    generate_text,
    collect_rows,
    read_table_rows,
)
from tranchebook.llm.queries import piece_encodings
from tranchebook.llm.sentence_pieces import (
    PieceModel,
    decode_token_ids,
    encode_documents,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_path) -> PieceModel:
    return PieceModel(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def generate_edge_case_texts(processor) -> list[str]:
    """Generate texts with concatenated pieces, character runs and out-of-vocabulary characters."""
    rng = random.Random(5)
    pieces = [
        processor.id_to_piece(n).replace("▁", " ") for n in range(259, len(processor))
    ]
    texts = [
        "".join(rng.choices(pieces[:n], k=30)) for n in (500, None) for _ in range(300)
    ]
    texts += [char * count + "a" for char in " -=a." for count in range(70)]
    return [*texts, "𓀀𓀁 a𓀀b", "<s> </s> <unk> <0x41>", *filter(None, EDGE_CASE_TEXTS)]


def test_bpe_ids_match_sentencepiece(model, library):
    texts = generate_edge_case_texts(library)
    assert model.encode(texts, model.processors()).to_pylist() == library.encode(texts)


def test_unigram_ids_match_sentencepiece(model_path, library, tmp_path):
    # Synthetic unigram model: same vocabulary, with scores that sum exactly and rarely tie.
    unigram = sentencepiece_model_pb2.ModelProto.FromString(
        Path(model_path).read_bytes()
    )
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    rng = random.Random(6)
    for piece in unigram.pieces:
        piece.score = -rng.randrange(256, 4096) / 256
    path = tmp_path / "unigram.model"
    path.write_bytes(unigram.SerializeToString())
    model = PieceModel(str(path))
    texts = generate_edge_case_texts(library)
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert model.encode(texts, model.processors()).to_pylist() == expected


def test_sample_documents_encode_and_round_trip(spark, small_dir, library):
    encodings_by_doc = collect_by_doc_id(piece_encodings(spark, small_dir))
    for row in read_table_rows(small_dir):
        ids = library.encode(row["text"])
        assert list(encodings_by_doc[row["doc_id"]].values()) == [
            row["doc_id"],
            len(ids),
            ids,
            True,
        ]


def test_edge_case_texts_round_trip_losslessly(spark, model):
    texts = [*EDGE_CASE_TEXTS, "a" * 300_000, generate_text(0, 100_000)]
    encoded_df = encode_documents(documents(spark, make_documents(texts) * 2), model)
    rows = collect_rows(
        encoded_df.withColumn("text", decode_token_ids("token_ids", model))
    )
    assert len(rows) == 2 * len(texts)
    assert all(
        row["round_trip"] and row["text"] == (texts[row["doc_id"]] or "")
        for row in rows
    )


def test_flags_lossy_round_trip(spark, model):
    (row,) = encode_documents(documents(spark, [{"text": "a▁b"}]), model).collect()
    assert (row.doc_id, row.round_trip) == (None, False)


def test_invalid_ids_decode_to_null(spark, model, library):
    id_sequences = [
        [1, *library.encode("a b"), 2],
        [],
        [0],
        None,
        [None],
        [-1],
        [len(library)],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_sequences], "ids array<int>")
    texts = [row[0] for row in ids_df.select(decode_token_ids("ids", model)).collect()]
    assert texts == ["a b", "", "⁇ ", None, None, None, None]


def test_empty_input_produces_no_encodings(spark, model):
    assert encode_documents(documents(spark, []), model).count() == 0
    assert model.encode(["", ""], model.processors()).to_pylist() == [[], []]
