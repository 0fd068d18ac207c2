"""A pretrained byte-pair (BPE) tokenizer, loaded from its rank file and shipped to executors."""

import base64
import hashlib
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken

# The published pre-tokenization regex for the 50,000-token BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Split whitespace runs at this length, because the regex engine overflows on much longer ones.
MAX_BLANK_RUN = 100_000


class BytePairTokenizer:
    """A BPE tokenizer loaded from a file with one base64 token and its rank per line.

    ``version`` changes with the file's content and the pattern. ``end_id`` is the end-of-document
    token ID. It is the first ID after the vocabulary, so encoding text never produces it.
    """

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        content = Path(path).read_bytes()
        lines = map(bytes.split, content.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = pattern
        digest = hashlib.sha256(content + pattern.encode()).hexdigest()
        self.version = f"{Path(path).stem}@{digest[:8]}"
        self.end_id = max(self._ranks.values()) + 1

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Build a function that encodes text as token IDs. Setup is slow, so call once per task."""
        encoding = tiktoken.Encoding(
            self.version,
            pat_str=self._pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

        def encode(text: str) -> np.ndarray:
            offsets = [0, *_find_whitespace_split_points(text), len(text)]
            chunks = [
                encoding.encode_to_numpy(text[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
            return np.concatenate(chunks).view(np.int32)

        return encode


def _find_whitespace_split_points(text: str) -> list[int]:
    matches = re.finditer(r"\s{2,}", text) if len(text) > MAX_BLANK_RUN else ()
    return [
        offset
        for match in matches
        for offset in range(*match.span(), MAX_BLANK_RUN)[1:]
    ]
