"""Shingling, MinHash signatures, and two-stage verification of candidate pairs.

The first stage follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012): signatures are compared one batch of hashes at a time, and a pair is
pruned once its posterior probability of being similar is too low. The second stage computes exact
Jaccard similarity on the full shingle sets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash

from tranchebook.llm.batches import (
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_key,
)

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"
SURVIVOR_SCHEMA = "tile long, doc_id long, component long, partners array<long>"
EDGE_SCHEMA = "doc_id long, partner long"

# Signatures store two bytes per MinHash value. Truncation can add false matches but never lose one.
HASH_BYTES = 2

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative bound for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent``. The false negative rate at the threshold is at most
    ``miss_probability``, split evenly between banding and pruning. It is far lower for more similar
    pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must lie in (0, 100] and miss_probability in (0, 1)"
            )

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that meets the false negative bound at the threshold."""
        if self.min_percent == 100:
            return 1
        band_match_probability = (self.min_percent / 100) ** self.band_hashes
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-band_match_probability)
        )

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.band_hashes

    def pruning_plan(self) -> list[tuple[slice, int]]:
        """Return the signature slice and minimum cumulative match count for each batch of hashes.

        With a uniform prior, m matches in n hashes give the posterior Beta(m + 1, n - m + 1), whose
        mass above the threshold t is P(Binomial(n + 1, t) <= m). A pair at the threshold is pruned
        with probability at most 1 / (1 - t) times the bound on that mass, so the bound is scaled
        to compensate.
        """
        starts = range(0, self.hashes, self.batch_hashes)
        match_pct = self.min_percent
        mismatch_pct = 100 - self.min_percent
        bound = self.miss_probability / 2 / len(starts) * mismatch_pct / 100
        plan = []
        for start in starts:
            n = min(start + self.batch_hashes, self.hashes)
            masses = accumulate(
                math.comb(n + 1, m)
                * match_pct**m
                * mismatch_pct ** (n + 1 - m)
                / 100 ** (n + 1)
                for m in range(n + 1)
            )
            plan.append((slice(start, n), sum(mass < bound for mass in masses)))
        return plan

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles in ``text``.

        Words are split on ASCII whitespace, and only ASCII letters are lowercased. A non-blank text
        with fewer than ``shingle_words`` words produces a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _MULTIPLIER
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty results of :meth:`shingles` meet the Jaccard threshold."""
        if 100 * min(len(left), len(right)) < self.min_percent * max(
            len(left), len(right)
        ):
            return False
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )


def sketch(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Map ``doc_id`` and binary ``text`` to the shingle set's size, digest and MinHash signature."""
    rng = np.random.default_rng(similarity.seed)
    permutations = rng.integers(1 << 32, size=similarity.hashes, dtype=np.uint32) | 1
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in batch["text"]:
            shingles = similarity.shingles(text.as_py())
            # Force keys to be odd so ranks are uniform; 0 would be the minimum in every permutation.
            keys = (shingles >> 32).astype(np.uint32)[:, None] | 1
            min_hashes = np.full_like(permutations, 0xFFFFFFFF)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                permuted = keys[start : start + _SHINGLE_BATCH_SIZE] * permutations
                min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            signatures.append((min_hashes >> 1).astype(np.uint16).tobytes())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "signature": pa.array(signatures, pa.binary()),
            }
        )


def screen(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Prune each tile's candidate pairs by signature and yield the documents in the remaining pairs.

    Input must be sorted by tile. Each pair is listed once, in ``partners`` of its left document.
    """
    plan = similarity.pruning_plan()
    for batch in rebatch_by_key(batches, "tile"):
        signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16)
        signatures = signatures.reshape(batch.num_rows, similarity.hashes)
        by_band = signatures.reshape(
            batch.num_rows, similarity.bands, similarity.band_hashes
        )
        band_keys = by_band @ np.cumprod(np.full(similarity.band_hashes, _MULTIPLIER))
        retained_pairs = [np.empty((2, 0), np.int64)]
        for candidate_pairs in _generate_candidate_pairs(batch):
            pairs = _deduplicate_pairs_across_bands(
                candidate_pairs, band_keys, batch["band"].to_numpy()
            )
            matches = np.zeros(pairs.shape[1], np.int64)
            for hash_slice, min_matches in plan:
                matches += np.equal(*signatures[pairs, hash_slice]).sum(axis=1)
                pairs = pairs[:, matches >= min_matches]
                matches = matches[matches >= min_matches]
            retained_pairs.append(pairs)
        left, right = np.concatenate(retained_pairs, axis=1)
        offsets = sizes_to_offsets(np.bincount(left, minlength=batch.num_rows))
        partners = pa.ListArray.from_arrays(offsets, batch["doc_id"].take(right))
        with_partners = batch.select(["tile", "doc_id", "component"]).append_column(
            "partners", partners
        )
        yield with_partners.take(np.union1d(left, right))


def confirm(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact Jaccard similarity. Input must include text and be sorted by tile."""
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    tiles = groupby(rows, itemgetter("tile"))
    edges = chain.from_iterable(
        _find_spanning_edges(list(tile), similarity) for _, tile in tiles
    )
    while edge_batch := list(islice(edges, _PAIR_BATCH_SIZE)):
        doc_ids, partners = zip(*edge_batch)
        yield pa.record_batch({"doc_id": doc_ids, "partner": partners})


def _generate_candidate_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield chunks of (left, right) row index pairs in the same tile but different components."""
    tile, doc_id, component, is_probe, is_left, is_right = [
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "doc_id", "component", "is_probe", "is_left", "is_right")
    ]
    left_idx = np.flatnonzero(is_left)
    right_idx = np.flatnonzero(is_right)
    starts = np.searchsorted(tile[right_idx], tile[left_idx])
    counts = np.searchsorted(tile[right_idx], tile[left_idx], side="right") - starts
    for chunk in bounded_slices(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(left_idx[chunk], counts[chunk])
        right = right_idx[concat_ranges(starts[chunk], counts[chunk])]
        is_reverse_pair = is_probe[right] & (doc_id[right] < doc_id[left])
        yield np.stack([left, right])[
            :, (component[left] != component[right]) & ~is_reverse_pair
        ]


def _deduplicate_pairs_across_bands(
    pairs: np.ndarray, band_keys: np.ndarray, bands: np.ndarray
) -> np.ndarray:
    """Drop pairs that also collide in an earlier band, since they are compared there."""
    left, right = pairs
    for band in range(bands.max()):
        keys = band_keys[:, band]
        is_first_collision = (keys[left] != keys[right]) | (bands[left] <= band)
        left = left[is_first_collision]
        right = right[is_first_collision]
    return np.stack([left, right])


def _find_spanning_edges(
    tile_rows: list[dict], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a tile's verified pairs, using union-find to skip pairs that are already connected."""
    shingle_sets = {
        row["doc_id"]: similarity.shingles(row["text"]) for row in tile_rows
    }
    components = {row["doc_id"]: row["component"] for row in tile_rows}
    parents = {component: component for component in components.values()}

    def find_root(doc_id: int) -> int:
        node = components[doc_id]
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for doc_id, partners in map(itemgetter("doc_id", "partners"), tile_rows):
        for partner in partners:
            doc_root = find_root(doc_id)
            partner_root = find_root(partner)
            if doc_root != partner_root and similarity.links(
                shingle_sets[doc_id], shingle_sets[partner]
            ):
                parents[partner_root] = doc_root
                yield doc_id, partner
