"""SentencePiece encoding and decoding for unigram and byte-pair encoding (BPE) models.

Each task splits its texts into words at boundaries that no piece can span, and runs the Viterbi
search once per distinct word. The model is serialized with the tasks, and no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tranchebook.llm.batches import (
    bounded_slices,
    byte_sizes,
    to_code_points,
    sizes_to_offsets,
)
from tranchebook.llm.columns import text_or_empty
from tranchebook.llm.viterbi import Lattice

# Longer words are too rare to batch by length, so they fall back to the native encoder.
MAX_BATCHED_CHARS = 64

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_BYTES_AT_ONCE = 3 << 20
_WORDS_PER_BATCH = 8192
_PAIR_SLOTS = 1 << 20


class PieceModel:
    """A SentencePiece model prepared for batched encoding, with ids matching the native encoder."""

    def __init__(self, path: str):
        self._serialized = Path(path).read_bytes()
        model = sentencepiece_model_pb2.ModelProto.FromString(self._serialized)
        types = model.SentencePiece
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
            or any(
                piece.type in (types.USER_DEFINED, types.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError(f"{path} is not a plain unigram or byte-pair model")

        piece_to_id = {
            p.piece: i for i, p in enumerate(model.pieces) if p.type == types.NORMAL
        }
        scores = [piece.score for piece in model.pieces]
        self._lattice = Lattice(piece_to_id, scores, trainer.model_type == trainer.BPE)

        code_points, offsets = to_code_points(list(piece_to_id))
        self._letters = np.zeros(code_points.max() + 2, np.uint32)
        self._letters[code_points] = code_points + 1
        self._is_inside_piece = np.zeros(_PAIR_SLOTS, bool)
        self._is_inside_piece[
            np.delete(self._pair_slots(code_points), offsets[1:-1] - 1)
        ] = True
        # Never split between unknown characters: a model may encode the whole run as one id.
        self._is_inside_piece[0] = True

        def get_surface_bytes(piece) -> bytes:
            if piece.type == types.BYTE:
                return bytes([int(piece.piece.strip("<>"), 16)])
            special_surfaces = {types.CONTROL: "", types.UNKNOWN: trainer.unk_surface}
            return special_surfaces.get(
                piece.type, piece.piece.replace(_SPACE, " ")
            ).encode()

        self._surfaces = pa.array(map(get_surface_bytes, model.pieces), pa.binary())
        self._added_prefix = " " * normalizer.add_dummy_prefix
        normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
        normalizer.precompiled_charsmap = b""
        self._serialized_verbatim = model.SerializeToString()

    def processors(self) -> tuple[sentencepiece.SentencePieceProcessor, ...]:
        """Load two processors: one to normalize text and one to encode already normalized text."""
        return tuple(
            sentencepiece.SentencePieceProcessor(model_proto=serialized)
            for serialized in (self._serialized, self._serialized_verbatim)
        )

    def encode(self, texts: list[str], processors: tuple) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalizer, fallback_encoder = processors
        code_points, offsets = to_code_points(
            [normalizer.normalize(text) for text in texts]
        )
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._is_inside_piece[self._pair_slots(code_points)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(boundaries * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encoded_words = self._spell(words.dictionary, fallback_encoder).take(
            words.indices
        )
        text_offsets = encoded_words.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(text_offsets, encoded_words.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text, or to null if it is null or has a null or out-of-range id."""
        flat_ids = ids.flatten()
        is_valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        surfaces = self._surfaces.take(pc.if_else(is_valid, flat_ids, None))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        surface_lists = pa.ListArray.from_arrays(offsets, surfaces, mask=ids.is_null())
        texts = [
            (
                None
                if data is None
                else data.decode(errors="replace").removeprefix(self._added_prefix)
            )
            for data in pc.binary_join(surface_lists, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _pair_slots(self, code_points: np.ndarray) -> np.ndarray:
        """Hash each pair of adjacent characters. A collision only results in a longer word."""
        char_codes = self._letters.take(code_points, mode="clip")
        return (char_codes[:-1] * np.uint32(40_503) + char_codes[1:]) & np.uint32(
            _PAIR_SLOTS - 1
        )

    def _spell(self, words: pa.Array, fallback_encoder) -> pa.ListArray:
        """Encode each distinct UTF-32 word as a list of token ids."""
        lengths = byte_sizes(words) // 4
        encoded_indices = [np.empty(0, np.int64)]
        encoded_batches = []
        for length in np.unique(lengths[lengths <= MAX_BATCHED_CHARS]):
            indices = np.flatnonzero(lengths == length)
            for batch in np.split(
                indices, range(_WORDS_PER_BATCH, len(indices), _WORDS_PER_BATCH)
            ):
                data = words.take(batch).buffers()[2]
                chars = np.frombuffer(data, np.uint32, len(batch) * length).reshape(
                    -1, length
                )
                ids, counts = self._lattice.split(chars)
                encoded_indices.append(batch[counts > 0])
                encoded_batches.append(
                    pa.ListArray.from_arrays(sizes_to_offsets(counts[counts > 0]), ids)
                )
        fallback_indices = np.delete(
            np.arange(len(words)), np.concatenate(encoded_indices)
        )
        fallback_ids = [
            fallback_encoder.encode(word.as_py().decode("utf-32-le"))
            for word in words.take(fallback_indices)
        ]
        encoded = pa.concat_arrays(
            [*encoded_batches, pa.array(fallback_ids, pa.list_(pa.int32()))]
        )
        return encoded.take(
            np.argsort(np.concatenate([*encoded_indices, fallback_indices]))
        )


def encode_documents(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false when encoding is
    lossy: the model normalizes the text, lacks a character, or reads a literal whitespace marker as
    a space. Out-of-vocabulary characters get the model's byte-fallback or unknown ids.

    Null text is treated as empty and has no ids. All rows are returned, including duplicates and
    those with a null ``doc_id``. Other columns are ignored.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processors = model.processors()
        for batch in batches:
            for row_slice in bounded_slices(byte_sizes(batch["text"]), _BYTES_AT_ONCE):
                texts = batch["text"][row_slice]
                ids = model.encode(texts.to_pylist(), processors)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "token_ids": ids,
                        "round_trip": pc.equal(model.decode(ids), texts),
                    }
                )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    schema = "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean"
    return texts_df.mapInArrow(encode_batches, schema)


def decode_token_ids(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an id array to text, or to null if it is null or has a null or out-of-range id.

    Control ids produce no text, and byte ids that form invalid UTF-8 decode to U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return decode(token_ids)
