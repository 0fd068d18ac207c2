"""Helpers for the NumPy and Arrow work inside tasks, which keep its memory bounded."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each item starts when all are laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of every ``range(start, start + size)``, in one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def bounded_slices(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of items whose sizes add up to at most ``limit``, or of a single item."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        )
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """The size of each text, none of which may be null."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all ``texts`` in one array, and the texts' offsets in it."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, sizes_to_offsets([len(text) for text in texts])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by the integer ``key``, so that no key spans two of them."""
    unfinished = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([*unfinished, batch])
            keys = rows[key].to_numpy()
            last_group = int(np.searchsorted(keys, keys[-1]))
            if last_group:
                yield rows[:last_group]
            unfinished = [rows[last_group:]]
    yield from unfinished
