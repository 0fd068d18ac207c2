"""Build training batches from length buckets whose boundaries minimize padding.

Every sequence is padded to its bucket length. Boundaries are found by dynamic programming over the
sequence length histogram, and each bucket is then split into batches that fit the token budget.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.llm.batches import bounded_slices, byte_sizes, sizes_to_offsets
from tranchebook.llm.byte_pairs import BytePairTokenizer
from tranchebook.llm.columns import collect_sorted, text_or_empty
from tranchebook.scratch import stage

_BYTES_AT_ONCE = 4 << 20
_TOKENS_PER_CHUNK = 2 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Maximum sequence length, bucket count, and token budget per batch, including padding."""

    max_length: int = 4096
    n_buckets: int = 16
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.max_length <= self.token_budget and self.n_buckets > 0):
            raise ValueError(
                "There must be a bucket, and a batch must hold the longest sequence"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one row per sequence, with its ``batch_id``, batch ``slot`` and ``token_ids``.

    A document's tokens plus one end token are split into sequences of at most ``max_length``,
    numbered by ``sequence_no``, so nothing is truncated. ``padding`` is ``bucket_length`` minus
    ``n_tokens``. Batch ids start at 0, and only a bucket's last batch can be partial. Within a
    bucket, the order is a seeded shuffle that does not depend on partitioning.

    Null or empty text yields one sequence containing only the end token. Duplicate rows and rows
    with a null id are packed like any other. Other columns are ignored. Tokens are staged once and
    shuffled once, both times in compressed form.
    """
    shuffle_key = F.xxhash64(F.lit(packing.seed), "doc_id", "sequence_no", "payload")
    sequences = stage(
        _tokenize_into_sequences(docs, tokenizer, packing.max_length).withColumn(
            "draw", shuffle_key
        )
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bucketed = sequences.withColumn(
        "bucket", _assign_length_bucket(F.col("n_tokens"), histogram, packing)
    )
    position = F.col("place")
    batch_size = F.col("batch_size")
    batched = _shuffle_within_buckets(
        bucketed.select("*", "bucket.*").drop("bucket")
    ).select(
        (F.col("first_batch") + F.floor(position / batch_size)).alias("batch_id"),
        (position % batch_size).cast("int").alias("slot"),
        *("bucket_length", "doc_id", "sequence_no", "n_tokens"),
        (F.col("bucket_length") - F.col("n_tokens")).alias("padding"),
        "payload",
    )
    return _with_token_ids(batched, tokenizer)


def build_padded_batches(packed: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per :func:`pack_documents` batch, with ``input_ids`` as a padded matrix.

    ``sequences`` lists the document id, sequence number and token count of each matrix row.
    """
    padded = F.concat("token_ids", F.array_repeat(F.lit(pad_id), F.col("padding")))
    return packed.groupBy("batch_id", "bucket_length").agg(
        collect_sorted(F.struct("doc_id", "sequence_no", "n_tokens"), "slot").alias(
            "sequences"
        ),
        collect_sorted(padded, "slot").alias("input_ids"),
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket lengths that minimize total padding.

    The optimal start of the last bucket is non-decreasing in its end, so each additional bucket is
    solved by divide and conquer. Ties go to the earliest start.
    """
    lengths = sorted(histogram)
    prefix_counts = sizes_to_offsets([histogram[length] for length in lengths])
    costs = prefix_counts * np.array([0, *lengths])
    backpointers = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_costs, costs, starts = costs, np.zeros_like(costs), np.zeros_like(costs)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                totals = (
                    prev_costs[candidates]
                    + (prefix_counts[end] - prefix_counts[candidates])
                    * lengths[end - 1]
                )
                costs[end], starts[end] = totals.min(), min_start + totals.argmin()
                stack.append((min_end, end - 1, min_start, starts[end]))
                stack.append((end + 1, max_end, starts[end], max_start))
        backpointers.append(starts)
    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end > 0]


def _tokenize_into_sequences(
    docs: DataFrame, tokenizer: BytePairTokenizer, max_length: int
) -> DataFrame:
    """Tokenize documents into sequences, storing the token ids as a compressed ``payload``."""

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        compress = zstandard.ZstdCompressor(level=1).compress
        id_type = np.min_scalar_type(tokenizer.end_id)

        def iter_sequences(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
            for row_index, text in enumerate(texts.to_pylist()):
                ids = np.append(encode(text), tokenizer.end_id).astype(id_type)
                for sequence_no, start in enumerate(range(0, len(ids), max_length)):
                    yield row_index, sequence_no, ids[start : start + max_length]

        for batch in batches:
            for chunk in bounded_slices(byte_sizes(batch["text"]), _BYTES_AT_ONCE):
                row_indices, sequence_numbers, sequences = zip(
                    *iter_sequences(batch["text"][chunk])
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(list(row_indices)),
                        "sequence_no": pa.array(sequence_numbers, pa.int32()),
                        "n_tokens": pa.array(map(len, sequences), pa.int32()),
                        "payload": pa.array(map(compress, sequences), pa.binary()),
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, sequence_no int, n_tokens int, payload binary"
    )


def _with_token_ids(sequences: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Replace the ``payload`` column with its decompressed ``token_ids``."""
    id_type = np.min_scalar_type(tokenizer.end_id)

    def decompress_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes = batch["n_tokens"].to_numpy()
            for chunk in bounded_slices(sizes, _TOKENS_PER_CHUNK):
                data = b"".join(map(decompress, batch["payload"][chunk].to_pylist()))
                ids = np.frombuffer(data, id_type).astype(np.int32)
                token_ids = pa.ListArray.from_arrays(
                    sizes_to_offsets(sizes[chunk]), ids
                )
                yield batch[chunk].drop_columns("payload").append_column(
                    "token_ids", token_ids
                )

    output_template = sequences.drop("payload").withColumn(
        "token_ids", F.lit(None).cast("array<int>")
    )
    return sequences.mapInArrow(decompress_batches, output_template.schema)


def _assign_length_bucket(
    length: Column, histogram: Mapping[int, int], packing: PackingConfig
) -> Column:
    """Return a struct of ``bucket_length``, ``batch_size`` and ``first_batch`` for a length."""
    cases, first_batch, prev_boundary = [], 0, 0
    for boundary in find_optimal_boundaries(histogram, packing.n_buckets) or [
        packing.max_length
    ]:
        batch_size = packing.token_budget // boundary
        bucket = F.struct(
            F.lit(boundary).alias("bucket_length"),
            F.lit(batch_size).alias("batch_size"),
            F.lit(first_batch).cast("long").alias("first_batch"),
        )
        cases.append(F.when(length <= boundary, bucket))
        n_sequences = sum(
            count
            for size, count in histogram.items()
            if prev_boundary < size <= boundary
        )
        first_batch, prev_boundary = (
            first_batch - (-n_sequences // batch_size),
            boundary,
        )
    return F.coalesce(*cases)


def _shuffle_within_buckets(sequences: DataFrame) -> DataFrame:
    """Add ``place``, each sequence's 0-based position in its bucket, ordered by ``draw``.

    ``draw`` is a uniform hash, so equal-width ranges split even the largest bucket evenly without
    sampling. One offset is broadcast per bucket and shuffle partition.
    """
    n_slices = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = sequences.withColumn("slice", F.floor(F.col("draw") / 2.0**64 * n_slices))
    keys = ["bucket_length", "slice"]
    running_count = F.sum("count").over(
        Window.partitionBy("bucket_length").orderBy("slice")
    )
    offsets = (
        sliced.groupBy(*keys)
        .count()
        .select(*keys, (running_count - F.col("count")).alias("offset"))
    )
    slice_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy("draw", "doc_id", "sequence_no")
    )
    return sliced.join(F.broadcast(offsets), keys).withColumn(
        "place", F.col("offset") + slice_rank - 1
    )
