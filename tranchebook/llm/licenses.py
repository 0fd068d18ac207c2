"""Detect short licence notices in text, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds. Each edit affects at most one seed, so at
least one matches exactly. All seeds are searched in a single pass, and the slower fuzzy matcher
runs only on a small window around each hit. No shuffle is required.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tranchebook.llm.batches import to_code_points
from tranchebook.llm.columns import text_or_empty


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a licence, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if self.phrase != normalize(self.phrase) or not 0 <= 3 * self.max_edits < len(
            self.phrase
        ):
            raise ValueError(
                f"{self.phrase!r} is not normalized, or too short for its edits"
            )

    def seeds(self) -> list[tuple[int, str]]:
        """Split the phrase into ``max_edits + 1`` seeds of near-equal length, each with its offset."""
        n_seeds = self.max_edits + 1
        boundaries = [len(self.phrase) * i // n_seeds for i in range(n_seeds + 1)]
        return [(start, self.phrase[start:end]) for start, end in pairwise(boundaries)]


_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_SEPARATORS = bytes(np.flatnonzero(~_IS_WORD_BYTE).tolist())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def normalize(text: str) -> str:
    """Lowercase the ASCII letters in ``text`` and join its words with single spaces.

    Every non-alphanumeric ASCII character is a word separator.
    """
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


# Names and boilerplate phrases of common licences. Short names require an exact match.
NOTICES = (
    Notice("reserved", "all rights reserved", 2),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("apache", "apache license", 1),
    Notice("apache", "apache license version 2 0", 3),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("public-domain", "cc0 1 0"),
    Notice("public-domain", "released into the public domain", 3),
)

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "word": pa.int64(),
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words`` and ``notices``: the matches in each row's ``text``, sorted by start offset.

    Matches align to word boundaries. Each has ``start`` and exclusive ``end`` code point offsets,
    the index of its first ``word`` (all zero-based), the notice's ``label`` and ``phrase``, the
    number of ``edits``, and a ``score`` of ``1 - edits / len(phrase)``. Every exact match is
    reported. A fuzzy match is dropped if it overlaps a better match of the same notice, with ties
    going to the earlier one.

    Null or empty texts have no words and no matches. All rows are returned, including duplicates.
    Existing ``n_words`` and ``notices`` columns are overwritten, and all others are passed through.
    """
    if not notices:
        raise ValueError("There are no notices to search for")

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = NoticeMatcher(notices)
        for texts in batches:
            yield pa.array(
                [matcher.scan(text.as_py()) for text in texts], _SCAN_RESULT_TYPE
            )

    scanned = docs.withColumn("notices", scan_batches(text_or_empty("text")))
    return scanned.withColumns(
        {field.name: F.col("notices")[field.name] for field in _SCAN_RESULT_TYPE}
    )


class NoticeMatcher:
    """Match notices using an Aho-Corasick automaton over all seeds and a fuzzy regex per notice."""

    def __init__(self, notices: Sequence[Notice]):
        notices_by_seed = defaultdict(list)
        for notice in notices:
            for offset, seed in notice.seeds():
                notices_by_seed[seed].append((notice, offset + len(seed) - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, notice_offsets in notices_by_seed.items():
            self._seeds.add_word(seed, notice_offsets)
        self._seeds.make_automaton()
        self._patterns = {
            notice: regex.compile(
                f"(?b)(?:{regex.escape(notice.phrase)}){{e<={notice.max_edits}}}"
            )
            for notice in notices
        }

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and notice matches for ``text``."""
        normalized = f" {normalize(text)} "
        candidates = defaultdict(set)
        for seed_end, notice_offsets in self._seeds.iter(normalized):
            for notice, offset in notice_offsets:
                candidates[notice].add(seed_end - offset)
        spans = [
            (*span, notice)
            for notice, starts in candidates.items()
            for span in _drop_overlapping_spans(
                {self._verify(normalized, notice, start) for start in starts}
            )
        ]
        n_words = normalized.count(" ") - 1 if len(normalized) > 2 else 0
        return n_words, (
            sorted(_map_spans_to_text(text, normalized, spans)) if spans else []
        )

    def _verify(
        self, normalized: str, notice: Notice, start: int
    ) -> tuple[int, int, int] | None:
        """Return ``(edits, start, end)`` for the best match near a candidate start, or None.

        Shifting either end by a character costs one edit, so few word-aligned spans qualify. Each
        uses ``fullmatch``, because ``search`` never drops a matching character to end on a word
        boundary.
        """
        end = start + len(notice.phrase)
        max_edits = notice.max_edits
        if start > 0 and normalized.startswith(f" {notice.phrase} ", start - 1):
            return 0, start, end
        matches = [
            (sum(match.fuzzy_counts), left_space + 1, right_space)
            for left_space in _find_nearby_spaces(normalized, start - 1, max_edits)
            for right_space in _find_nearby_spaces(
                normalized, end, max_edits - abs(left_space + 1 - start)
            )
            if (
                match := self._patterns[notice].fullmatch(
                    normalized[left_space + 1 : right_space]
                )
            )
        ]
        return min(matches, default=None)


def _find_nearby_spaces(normalized: str, position: int, max_distance: int) -> list[int]:
    window = range(
        max(position - max_distance, 0),
        min(position + max_distance + 1, len(normalized)),
    )
    return [i for i in window if normalized[i] == " "]


def _drop_overlapping_spans(spans: set) -> Iterator[tuple[int, int, int]]:
    covered_positions = set()
    for edits, start, end in sorted(spans - {None}):
        if edits == 0 or covered_positions.isdisjoint(range(start, end)):
            covered_positions.update(range(start, end))
            yield edits, start, end


def _map_spans_to_text(
    text: str, normalized: str, spans: list[tuple]
) -> Iterator[tuple]:
    """Map spans in ``normalized`` to matches in the original ``text`` using word indices."""
    in_word = _IS_WORD_BYTE.take(to_code_points([text])[0], mode="clip")
    word_spans = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(
        -1, 2
    )
    spaces = np.flatnonzero(to_code_points([normalized])[0] == ord(" "))
    for edits, start, end, notice in spans:
        first_word, last_word = (np.searchsorted(spaces, [start, end]) - 1).tolist()
        location = (
            int(word_spans[first_word, 0]),
            int(word_spans[last_word, 1]),
            first_word,
        )
        yield *location, notice.label, notice.phrase, edits, 1 - edits / len(
            notice.phrase
        )
