"""Text fingerprints from polynomial prefix hashes, with constant-time comparison of any two spans.

Each text is treated as a polynomial with one coefficient per code point, modulo two primes. The
difference of two prefix sums gives the hash of the span between them, and a binary search over
span hashes finds the longest common extension of two texts. Distinct spans collide about once in
2^62 comparisons. The bases are public, so the hash does not resist deliberate collisions.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.llm.batches import (
    bounded_slices,
    byte_sizes,
    to_code_points,
    sizes_to_offsets,
)
from tranchebook.llm.columns import text_or_empty
from tranchebook.llm.frames import deduplicate_by_doc_id
from tranchebook.operators.ordered import RunningAggregate, with_running_aggregates

# Two prime moduli below 2^31, and the polynomial base for each.
_PRIMES = np.array([[2_147_483_647], [2_147_483_629]], np.uint64)
_BASES = (1_583_458_089, 1_234_567_891)

# Number of code points per stored prefix sum.
_BLOCK_SIZE = 32

_BYTES_AT_ONCE = 2 << 20
_QUERY_BATCH_SIZE = 10_000

_FINGERPRINT_SCHEMA = "n_chars long, fingerprint string, common_prefix long, common_suffix long, likeness double"


class PrefixHashes:
    """Prefix hashes of concatenated texts. Positions are code point offsets into the concatenation.

    Prefix sums are stored only at block boundaries, and the remainder is computed on lookup.
    This keeps the lookup arrays smaller than the code point array.
    """

    def __init__(self, texts: Sequence[str]):
        code_points, offsets = to_code_points([*texts, " " * _BLOCK_SIZE])
        n_blocks = len(code_points) // _BLOCK_SIZE
        self.offsets = offsets[:-1]
        self._points = code_points[: n_blocks * _BLOCK_SIZE].reshape(
            n_blocks, _BLOCK_SIZE
        )
        self._weights = _compute_base_powers(1, _BLOCK_SIZE + 1)[:, 1:]
        self._scales = _compute_base_powers(_BLOCK_SIZE, n_blocks)
        # Each coefficient is its code point plus 1. Unlike `@`, einsum avoids a 64-bit copy.
        sums = np.einsum("pk,bk->pb", self._weights, self._points)
        sums += self._weights.sum(axis=1, keepdims=True)
        scaled_sums = sums % _PRIMES * self._scales % _PRIMES
        self._before = (np.cumsum(scaled_sums, axis=1) - scaled_sums) % _PRIMES
        self._inverse_scales = _compute_base_powers(-_BLOCK_SIZE, n_blocks)
        self._inverse_powers = _compute_base_powers(-1, _BLOCK_SIZE)

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each span's code points."""
        block, offset = np.divmod(starts, _BLOCK_SIZE)
        shift = (
            self._inverse_scales[:, block] * self._inverse_powers[:, offset] % _PRIMES
        )
        sums = self._prefixes(starts + lengths) + _PRIMES - self._prefixes(starts)
        high, low = sums * shift % _PRIMES
        return high << 32 | low

    def common_extensions(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limits: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Count the consecutive matching code points from each pair of positions, up to its limit."""
        low = np.where(left == right, limits, 0)
        high = limits.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active] + 1) // 2
            starts = [
                positions[active] - mid * backwards for positions in (left, right)
            ]
            is_match = np.equal(*[self.span_hashes(start, mid) for start in starts])
            low[active[is_match]] = mid[is_match]
            high[active[~is_match]] = mid[~is_match] - 1
        return low

    def _prefixes(self, ends: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(ends, _BLOCK_SIZE)
        coefficients = (self._points[block] + 1) * (
            np.arange(_BLOCK_SIZE) < offset[:, None]
        )
        partial_sums = self._weights @ coefficients.T % _PRIMES
        return (
            self._before[:, block] + partial_sums * self._scales[:, block]
        ) % _PRIMES


def compute_fingerprints(text: Column | str, *others: Column | str) -> Column:
    """Fingerprint each argument and compare it with ``text``, returning an array of structs.

    The fields are ``n_chars``, ``fingerprint``, ``common_prefix``, ``common_suffix`` (excluding the
    common prefix) and ``likeness``: the fraction of the longer text covered by prefix and suffix.
    Equal texts have equal fingerprints and a likeness of 1. Null is treated as an empty string.
    Each row uses under 10 bytes of memory per code point.
    """

    @F.arrow_udf(f"array<struct<{_FINGERPRINT_SCHEMA}>>")
    def fingerprint_batch(*columns: pa.Array) -> pa.Array:
        chunks = bounded_slices(sum(map(byte_sizes, columns)), _BYTES_AT_ONCE)
        results = [
            _fingerprint_and_compare([column[chunk].to_pylist() for column in columns])
            for chunk in chunks
        ]
        return pa.concat_arrays(results)

    return fingerprint_batch(*map(text_or_empty, (text, *others)))


def compare_spans(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """Compare spans given by ``doc_id``, ``start``, ``other_id``, ``other_start`` and ``length``.

    Returns those columns of ``queries`` plus ``common_extension``, the number of consecutive code
    points that match from the two starts, and ``is_equal``, true if that is at least ``length``.
    Queries on the same document pair share prefix sums, and skewed pairs are split into batches.

    Starts are zero-based, and an out-of-range start gives an extension of 0. Missing documents and
    null texts are treated as empty. Queries containing a null are dropped, and duplicate queries
    are preserved. For duplicate document ids, the text that sorts last is used. Other columns are
    ignored.
    """
    pair_cols = ["doc_id", "other_id"]
    span_cols = ["start", "other_start", "length"]
    valid_queries = queries.select(
        [F.col(name).cast("long") for name in pair_cols + span_cols]
    ).dropna()
    numbered = with_running_aggregates(
        valid_queries, pair_cols, span_cols, number=RunningAggregate(F.sum, F.lit(1))
    )
    batch_id = F.floor(F.col("number") / _QUERY_BATCH_SIZE)
    query_batches = numbered.groupBy(*pair_cols, batch_id).agg(
        F.collect_list(F.struct(*span_cols)).alias("spans")
    )
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
        "doc_id", "text"
    )
    extensions = F.arrow_udf(_compute_common_extensions, "array<long>")(
        text_or_empty("text"), text_or_empty("other_text"), "spans"
    )
    return (
        query_batches.join(texts, "doc_id", "left")
        .join(texts.toDF("other_id", "other_text"), "other_id", "left")
        .select(*pair_cols, "spans", extensions.alias("common_extension"))
        .select(*pair_cols, F.inline(F.arrays_zip("spans", "common_extension")))
        .select(*pair_cols, "spans.*", "common_extension")
        .withColumn("is_equal", F.col("common_extension") >= F.col("length"))
    )


def _fingerprint_and_compare(columns: list[list[str]]) -> pa.ListArray:
    """Fingerprint every text in each row and compare it with the text in the first column."""
    n_columns = len(columns)
    hashes = PrefixHashes([text for row in zip(*columns) for text in row])
    starts = hashes.offsets[:-1]
    ends = hashes.offsets[1:]
    sizes = np.diff(hashes.offsets)
    reference_idx = np.arange(len(sizes)) // n_columns * n_columns
    min_sizes = np.minimum(sizes, sizes[reference_idx])
    max_sizes = np.maximum(sizes, sizes[reference_idx])
    prefix = hashes.common_extensions(starts, starts[reference_idx], min_sizes)
    suffix = hashes.common_extensions(
        ends, ends[reference_idx], min_sizes - prefix, backwards=True
    )
    sizes_and_hashes = zip(sizes.tolist(), hashes.span_hashes(starts, sizes).tolist())
    fields = {
        "n_chars": sizes,
        "fingerprint": [
            f"{size:08x}{text_hash:016x}" for size, text_hash in sizes_and_hashes
        ],
        "common_prefix": prefix,
        "common_suffix": suffix,
        "likeness": np.divide(
            prefix + suffix, max_sizes, out=np.ones(len(sizes)), where=max_sizes > 0
        ),
    }
    fingerprints = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(
        np.arange(0, len(sizes) + 1, n_columns), fingerprints
    )


def _compute_common_extensions(
    texts: pa.Array, others: pa.Array, spans: pa.Array
) -> pa.Array:
    """For each pair of texts, compute the longest common extension from each pair of starts."""
    results = []
    row_bytes = (
        byte_sizes(texts)
        + byte_sizes(others)
        + spans.value_lengths().to_numpy() * _BLOCK_SIZE
    )
    for chunk in bounded_slices(row_bytes, _BYTES_AT_ONCE):
        hashes = PrefixHashes(texts[chunk].to_pylist() + others[chunk].to_pylist())
        counts, queries = (
            spans[chunk].value_lengths().to_numpy(),
            spans[chunk].flatten(),
        )
        row_idx = np.repeat(np.arange(len(counts)), counts)
        text_idx = np.stack([row_idx, row_idx + len(counts)])
        starts = np.stack(
            [queries.field(name).to_numpy() for name in ("start", "other_start")]
        )
        sizes = np.diff(hashes.offsets)[text_idx]
        starts = np.where(starts < 0, sizes, np.minimum(starts, sizes))
        positions = hashes.offsets[text_idx] + starts
        extensions = hashes.common_extensions(*positions, (sizes - starts).min(axis=0))
        results.append(pa.ListArray.from_arrays(sizes_to_offsets(counts), extensions))
    return pa.concat_arrays(results)


def _compute_base_powers(step: int, count: int) -> np.ndarray:
    """Raise each base to the powers 0, ``step``, 2 * ``step`` and so on, modulo its prime."""
    powers = np.ones_like(_PRIMES)
    while (n_computed := powers.shape[1]) < count:
        factors = [
            [pow(base, step * n_computed, int(p))]
            for base, p in zip(_BASES, _PRIMES.flat)
        ]
        powers = np.hstack([powers, powers * np.array(factors, np.uint64) % _PRIMES])
    return powers[:, :count]
