"""Near-duplicate detection with MinHash LSH, verified against full shingle sets.

1. Deduplicate documents with identical shingle sets, so exact copies need no further work.
2. Split signatures into bands. Documents that match in a band share a bucket.
3. Compare each document with the first member of each of its buckets. This connects a cluster of
   near duplicates in linear time, regardless of its size.
4. In buckets that still span several components, mark members outside the largest one as probes.
   While a bucket has too many probes, as with templated pages, prune members that provably overlap
   too little with any other component, and repeat step 3 with new pivots.
5. Compare the remaining probes with every member of their buckets, so no connection is missed.

Comparisons run in tiles of bounded size. Pairs are materialized only inside a tile's task, which
emits fewer edges than the tile has members.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.llm import minhash
from tranchebook.llm.columns import text_or_empty
from tranchebook.llm.frames import IdFilter, deduplicate_by_doc_id
from tranchebook.llm.minhash import SimilarityConfig
from tranchebook.operators.components import connected_components
from tranchebook.operators.joins import lookup
from tranchebook.scratch import stage

# One side of a tile holds about this many documents or, if they are long, this many shingles.
TILE_DOCUMENTS = 500
SHINGLES_PER_TILE = 1_000_000

# Above both thresholds, pruning a bucket is cheaper than comparing all of its pairs.
MANY_PROBES = 200
MANY_PAIRS = 8_000_000
# Keep pruning while each pass leaves at most this fraction of the probes in oversized buckets.
_REPEAT_PASS_THRESHOLD = 0.75

_COPIES_AT_ONCE = 4096


def find_near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each connected component is identified by its smallest ``doc_id``, and that document is kept.

    Null or blank text has no shingles and matches nothing. Rows with the same integer ``doc_id``
    are deduplicated, keeping the text that sorts last. Rows with a null id are kept and belong to
    no component. Other columns are ignored.
    """
    sketches, duplicates = _sketch_and_cluster(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), similarity
    )
    return sketches.join(duplicates, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicate_components`, with all columns."""
    docs = deduplicate_by_doc_id(docs)
    _, duplicates = _sketch_and_cluster(docs, similarity)
    return IdFilter(duplicates).drop(docs)


def _sketch_and_cluster(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all document sketches and the component ``root`` of each non-root document."""
    text = text_or_empty("text").cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    sketch = partial(minhash.sketch, similarity=similarity)
    sketches = stage(texts.mapInArrow(sketch, minhash.SIGNATURE_SCHEMA))
    eligible = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    exact_duplicates = stage(_find_identical_shingle_sets(eligible))
    members = stage(
        _find_candidate_buckets(IdFilter(exact_duplicates).drop(eligible), similarity)
    )

    candidate_filter = IdFilter(stage(members.select("doc_id").distinct()))
    signatures = candidate_filter.keep(sketches.select("doc_id", "signature"))
    roots = _find_component_roots(
        members, signatures, stage(candidate_filter.keep(texts)), similarity
    )
    duplicate_roots = lookup(exact_duplicates, roots, ["node"]).select(
        "doc_id", F.coalesce("root", "node")
    )
    return sketches, stage(roots.union(duplicate_roots).toDF("doc_id", "root"))


def _find_component_roots(
    members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the ``root`` of each bucket member (``node``) that is connected to a smaller id."""
    find_edges = partial(_find_verified_edges, signatures, texts, similarity)
    singletons = members.withColumn("component", F.col("doc_id"))
    roots = connected_components(find_edges(_build_star_buckets(singletons)))
    unresolved = _find_multi_component_buckets(members.filter(F.col("size") > 2), roots)
    probe_count = math.inf
    while True:
        oversized = _find_oversized_buckets(unresolved)
        prev_probe_count = probe_count
        probe_count = oversized.agg(F.sum("probes")).first()[0]
        if not probe_count or probe_count > _REPEAT_PASS_THRESHOLD * prev_probe_count:
            return connected_components(roots.union(find_edges(unresolved)))
        candidates = _prune_candidates(
            lookup(unresolved, oversized, ["bucket"], "left_semi"), texts, similarity
        )
        roots = connected_components(
            roots.union(
                find_edges(_build_star_buckets(_assign_bucket_probes(candidates)))
            )
        )
        other_members = lookup(unresolved, oversized, ["bucket"], "left_anti")
        unresolved = _find_multi_component_buckets(
            other_members.unionByName(candidates.drop("own")), roots
        )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to the smallest id with the same shingle set, as ``node``."""
    matches = _find_duplicate_key_rows(sketches.select("doc_id", "digest"), "digest")
    duplicates = matches.filter(F.col("doc_id") != F.col("first_id"))
    return duplicates.select("doc_id", F.col("first_id").alias("node"))


def _find_candidate_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per document and LSH band in which it collides with another document."""
    band_bytes = similarity.band_hashes * minhash.HASH_BYTES
    bands = F.sequence(F.lit(0), F.lit(similarity.bands - 1))
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    banded = sketches.withColumn("band", F.explode(bands))
    members = banded.select("doc_id", "n_shingles", "band", bucket.alias("bucket"))
    return _find_duplicate_key_rows(members, "bucket")


def _find_duplicate_key_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate ``key``, adding the key's row count and smallest ``doc_id``."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    return lookup(rows, groups.filter(F.col("size") > 1), [key], "inner")


def _build_star_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets that share a ``first_id`` into one, with that document as the only probe."""
    pairs = members.select("first_id", "doc_id", "n_shingles", "component").distinct()
    probe_columns = {"band": F.lit(0), "is_probe": F.col("doc_id") == F.col("first_id")}
    return stage(
        pairs.withColumns(probe_columns).withColumnRenamed("first_id", "bucket")
    )


def _find_multi_component_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-component buckets. Those outside the largest component are probes."""
    with_roots = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    component = F.coalesce("root", "doc_id").alias("component")
    labeled = stage(
        with_roots.select("bucket", "doc_id", "n_shingles", "band", component)
    )
    largest = F.max_by("component", F.struct("count", "component")).alias("largest")
    unresolved_buckets = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest, F.count("*").alias("components"))
        .filter(F.col("components") > 1)
    )
    is_probe = (F.col("component") != F.col("largest")).alias("is_probe")
    return stage(
        lookup(labeled, unresolved_buckets, ["bucket"], "inner").select(
            *labeled.columns, is_probe
        )
    )


def _find_oversized_buckets(members: DataFrame) -> DataFrame:
    probe_count = F.count_if("is_probe")
    is_oversized = (
        (probe_count > MANY_PROBES) & (probe_count > MANY_PAIRS / F.count("*"))
    ).alias("is_crowded")
    counts = members.groupBy("bucket").agg(probe_count.alias("probes"), is_oversized)
    return stage(counts.filter("is_crowded"))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep only the members that could still match another component in their bucket.

    This uses an upper bound on Jaccard similarity. ``own`` counts a member's shingles that occur in
    no other component, so they cannot be in the intersection. The other document adds at least the
    bucket's minimum ``own`` count to the union.
    """

    @F.arrow_udf("array<long>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = [
            similarity.shingles(text.as_py()).view(np.int64) for text in batch
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    docs = members.select("doc_id", "component").distinct().join(texts, "doc_id")
    shingle = F.explode(compute_shingles("text")).alias("shingle")
    shingles = stage(docs.select("doc_id", "component", shingle))
    is_shared = (F.min("component") < F.max("component")).alias("is_common")
    shared_shingles = shingles.groupBy("shingle").agg(is_shared).filter("is_common")
    shared_counts = (
        lookup(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("doc_id")
        .count()
    )
    n_shingles = F.col("n_shingles")
    n_exclusive = F.col("own")
    exclusive_expr = (n_shingles - F.coalesce("count", F.lit(0))).alias("own")
    with_counts = stage(
        members.join(shared_counts, "doc_id", "left").select(
            *members.columns, exclusive_expr
        )
    )
    min_exclusive = with_counts.groupBy("bucket").agg(
        F.min(n_exclusive).alias("fewest")
    )
    can_match = 100 * (n_shingles - n_exclusive) >= similarity.min_percent * (
        n_shingles + F.col("fewest")
    )
    return stage(
        lookup(with_counts, min_exclusive, ["bucket"]).filter(can_match).drop("fewest")
    )


def _assign_bucket_probes(candidates: DataFrame) -> DataFrame:
    """Give each member two ``first_id`` pivots: its bucket's most typical member and a random probe."""
    random_key = F.xxhash64("doc_id", "component")
    representative = F.min_by("doc_id", F.struct("own", random_key))
    probe = F.max_by("doc_id", F.struct("is_probe", random_key))
    pivots = candidates.groupBy("bucket").agg(
        F.array(representative, probe).alias("firsts")
    )
    return lookup(candidates, pivots, ["bucket"]).withColumn(
        "first_id", F.explode("firsts")
    )


def _find_verified_edges(
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    members: DataFrame,
) -> DataFrame:
    """Return enough edges to connect each probe to every similar member of its bucket.

    The chosen edges depend on row order, so the order must be deterministic across task retries.
    """

    def map_tiles(rows: DataFrame, payload: DataFrame, func, schema: str) -> DataFrame:
        partitioned = rows.join(payload, "doc_id").repartition("tile")
        sorted_rows = partitioned.sortWithinPartitions("tile", "doc_id")
        return sorted_rows.mapInArrow(partial(func, similarity=similarity), schema)

    candidates = map_tiles(
        _tiles(members), signatures, minhash.screen, minhash.SURVIVOR_SCHEMA
    )
    return map_tiles(candidates, texts, minhash.confirm, minhash.EDGE_SCHEMA)


def _tiles(members: DataFrame) -> DataFrame:
    """Partition each bucket into a grid, hashing probes to rows and all members to columns.

    A probe is on the left side of every tile in its row, and a member on the right side of every
    tile in its column, so each probe-member pair occurs exactly once. Most buckets fit in one tile.
    """
    weight = F.greatest(F.col("n_shingles"), F.lit(SHINGLES_PER_TILE // TILE_DOCUMENTS))
    grids = members.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(F.col("is_probe"), weight)) / SHINGLES_PER_TILE).alias(
            "rows"
        ),
        F.ceil(F.sum(weight) / SHINGLES_PER_TILE).alias("columns"),
    )
    n_rows, n_cols, is_probe, replica = map(
        F.col, ("rows", "columns", "is_probe", "copy")
    )
    doc_row, doc_col = [
        F.pmod(F.xxhash64("doc_id"), count) for count in (n_rows, n_cols)
    ]
    n_replicas = n_rows + F.when(is_probe, n_cols - 1).otherwise(0)
    tile_row = F.when(replica < n_rows, replica).otherwise(doc_row)
    tile_col = F.when(replica < n_rows, doc_col).otherwise(
        (doc_col + replica - n_rows + 1) % n_cols
    )
    return _replicate_rows(
        lookup(members, grids, ["bucket"], "inner"), n_replicas
    ).select(
        F.xxhash64("bucket", tile_row, tile_col).alias("tile"),
        *("doc_id", "band", "component", "is_probe"),
        (is_probe & (tile_row == doc_row)).alias("is_left"),
        (tile_col == doc_col).alias("is_right"),
    )


def _replicate_rows(rows: DataFrame, n_replicas: Column) -> DataFrame:
    """Repeat each row ``n_replicas`` times with a 0-based ``copy`` index, avoiding large arrays."""
    starts = F.sequence(F.lit(0), n_replicas - 1, F.lit(_COPIES_AT_ONCE))
    start = F.col("first_copy")
    indices = F.sequence(start, F.least(start + _COPIES_AT_ONCE, n_replicas) - 1)
    return rows.withColumn("first_copy", F.explode(starts)).withColumn(
        "copy", F.explode(indices)
    )
