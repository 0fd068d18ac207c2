"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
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
from tranchebook.llm import frames, minhash, near_duplicates
from tranchebook.llm.minhash import SimilarityConfig
from tranchebook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tranchebook.llm.queries import near_duplicate_groups


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(rows: list[dict], width: int) -> dict[int, dict]:
    shingles = {row["doc_id"]: shingle_set(row["text"], width) for row in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(
        [doc_id for doc_id in shingles if shingles[doc_id]], 2
    ):
        overlap = len(shingles[left] & shingles[right])
        if 100 * overlap >= 80 * (len(shingles[left]) + len(shingles[right]) - overlap):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": min(component),
            "kept": doc_id == min(component),
        }
        for doc_id, component in components.items()
    }


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_small_corpus_groups_match_brute_force(spark, small_dir):
    expected = brute_force_components(read_table_rows(small_dir), width=4)
    assert not all(row["kept"] for row in expected.values())
    assert collect_by_doc_id(near_duplicate_groups(spark, small_dir)) == expected


def test_tiled_buckets_match_brute_force_near_similarity_threshold(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 7)
    monkeypatch.setattr(near_duplicates, "_COPIES_AT_ONCE", 3)
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text(0, 120), rng.randint(0, 4), rng)
        for _ in range(120)
    ]
    texts += [apply_random_edits(text, 1, rng) for text in texts[::2]]
    words = [f"w{number}" for number in range(400)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(words[::-1][:size]) for size in (104, 84, 67)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One TWO",
        "one\ttwo",
        "É",
        "é",
        *[generate_text(1, 200_000)] * 2,
    ]
    rng.shuffle(texts)
    rows = make_documents(texts, first_id=-5)
    assert collect_by_doc_id(
        find_near_duplicate_components(documents(spark, rows))
    ) == brute_force_components(rows, 5)


def test_keeps_one_full_row_per_duplicate_group(spark):
    rows = (
        make_documents(
            [
                generate_text(1),
                generate_text(1) + " more",
                generate_text(2),
                None,
                None,
            ],
            lang="en",
        )
        * 2
    )
    docs = documents(spark, [*rows, {"text": generate_text(1)}]).select(
        "lang", "row", "text", "doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row["doc_id"]) for row in collect_rows(deduplicated_df)) == [
        "0",
        "2",
        "3",
        "4",
        "None",
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_components(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("likeness", "least", "most"), [(0.8, 0.99, 1.0), (0.4, 0.0, 0.0)]
)
def test_pruning_keeps_similar_pairs_and_drops_dissimilar_ones(likeness, least, most):
    config = SimilarityConfig(miss_probability=0.02)
    hash_matches = np.random.default_rng(0).random((20_000, config.hashes)) < likeness
    passes = [
        hash_matches[:, : hash_slice.stop].sum(axis=1) >= min_matches
        for hash_slice, min_matches in config.pruning_plan()
    ]
    assert least <= round(np.all(passes, axis=0).mean(), 3) <= most
    assert (1 - 0.8**config.band_hashes) ** config.bands <= 0.01


def test_signature_match_counts_are_consistent_with_independent_hashes():
    config = SimilarityConfig(shingle_words=1)
    words = [[f"{pair}-{number}" for number in range(50)] for pair in range(2_000)]
    texts = [
        " ".join(pair_words[:size]).encode()
        for pair_words in words
        for size in (50, 40)
    ]
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    (sketches,) = minhash.sketch([batch], config)
    signatures = np.frombuffer(b"".join(sketches["signature"].to_pylist()), np.uint16)
    match_counts = np.equal(
        *signatures.reshape(-1, 2, config.hashes).swapaxes(0, 1)
    ).sum(axis=1)
    assert match_counts.mean() == pytest.approx(config.hashes * 0.8, rel=0.005)
    assert match_counts.var() == pytest.approx(config.hashes * 0.8 * 0.2, rel=0.15)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    def spy_on_tiles(members):
        probe_counts.append(
            dict(members.filter("is_probe").groupBy("bucket").count().collect())
        )
        return original_tiles(members)

    probe_counts = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    monkeypatch.setattr(near_duplicates, "MANY_PROBES", 10)
    monkeypatch.setattr(near_duplicates, "MANY_PAIRS", 100)
    unique_words = [
        [f"{page}-{n}" for n in range(8 + page % 25)] for page in range(500)
    ]
    rows = make_documents(
        " ".join([generate_text(0, 104), *words]) for words in reversed(unique_words)
    )
    expected = brute_force_components(rows, 5)
    assert 100 < sum(row["kept"] for row in expected.values()) < 400
    assert (
        collect_by_doc_id(find_near_duplicate_components(documents(spark, rows)))
        == expected
    )
    assert max(probe_counts[-1].values(), default=0) <= near_duplicates.MANY_PROBES


def test_single_shingle_cannot_dominate_signature():
    class PrehashedConfig(SimilarityConfig):
        def shingles(self, text: bytes) -> np.ndarray:
            return np.frombuffer(text, np.uint64)

    shared_hashes = np.random.default_rng(0).bytes(8 * 500)
    batch = pa.record_batch(
        {"doc_id": [0, 1], "text": [shared_hashes, bytes(8) + shared_hashes]}
    )
    (sketches,) = minhash.sketch([batch], PrehashedConfig())
    left, right = [
        np.frombuffer(signature, np.uint16)
        for signature in sketches["signature"].to_pylist()
    ]
    assert np.mean(left == right) > 0.95
