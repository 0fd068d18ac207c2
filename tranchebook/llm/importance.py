"""Select documents that resemble a target distribution using importance resampling.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
bag-of-n-grams models are fitted over hashed features, one on the target and one on the whole
corpus. A document's weight is its likelihood ratio. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.llm.batches import bounded_slices, sizes_to_offsets, concat_ranges
from tranchebook.llm.columns import text_or_empty
from tranchebook.llm.frames import kth_largest
from tranchebook.scratch import stage

_BYTES_AT_ONCE = 1 << 18
_HASHED_POSITIONS = 32
_BIGRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REPEATED_TOKEN_HASH = np.uint64(0xD1B54A32D192ED03)

_BLANK, _WORD, _PUNCTUATION = range(3)
_BYTE_CLASSES = bytes(
    (
        _WORD
        if byte > 0x7F or chr(byte).isalnum()
        else _BLANK if byte <= 0x20 else _PUNCTUATION
    )
    for byte in range(256)
)
_TOKEN_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\x00-\x20]+")

# Label splits: target documents fit the target model; good and bad ones tune the threshold.
_TARGET, _GOOD, _BAD = "target", "good", "bad"


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for model fitting and sample size.

    Log weights are normalized to a length of ``passage_tokens`` to avoid length bias. At most
    ``max_labels`` labels are sampled by hash and broadcast; the raw model is fitted on every
    document. One in ``held_out_every`` good documents is held out of the target. If ``sample_size``
    is unset, it is the number of documents with a weight above the threshold that best separates
    held-out good documents from bad ones, or all documents if either class is missing.
    """

    sample_size: int | None = None
    feature_bits: int = 16
    passage_tokens: int = 128
    max_labels: int = 200_000
    held_out_every: int = 4
    seed: int = 0


def resample(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight``, noisy ``sample_key`` and ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality``: 1 for the target and 0 for bad text. Other labels are
    ignored. If a document has multiple labels, the lowest is used.

    Null or blank texts get a null weight and are never kept. The noise is a hash of id and text, so
    the sample is deterministic. Duplicate rows are counted separately and share a key, and all ties
    at the cutoff are kept. Other columns are ignored.
    """
    _, scores, cutoff = _compute_scores_and_cutoff(docs, labels, config)
    is_sampled = F.coalesce(F.col("sample_key") >= cutoff, F.lit(False))
    return scores.select("doc_id", "log_weight", "sample_key", is_sampled.alias("kept"))


def filter_resampled(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows selected by :func:`resample`, with all columns unchanged.

    Weights are recomputed, which is cheaper than shuffling the texts to join them with the scores.
    """
    log_weight, _, cutoff = _compute_scores_and_cutoff(docs, labels, config)
    return docs.filter(log_weight + _gumbel_noise(config.seed) >= cutoff)


def hash_ngrams(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each token's row index in the binary ``texts`` and its unigram and bigram features.

    Tokens are runs of alphanumerics or of punctuation. A token that repeats the previous one is
    replaced with a sentinel, so keyword stuffing is detectable for any word. Results are batched,
    and very long texts are processed in chunks without affecting the features.
    """
    prev_rows = np.empty(0, np.int64)
    prev_tokens = np.empty(0, np.uint64)
    for new_rows, new_tokens in _hash_tokens(texts):
        rows = np.append(prev_rows, new_rows)
        tokens = np.append(prev_tokens, new_tokens)
        is_same_row = np.diff(rows, prepend=-1) == 0
        unigrams = np.where(
            is_same_row & (tokens == np.roll(tokens, 1)), _REPEATED_TOKEN_HASH, tokens
        )
        bigrams = (
            np.roll(unigrams, 1) * is_same_row + 1
        ) * _BIGRAM_MULTIPLIER + unigrams
        features = np.stack([unigrams, bigrams]) >> (64 - bits)
        yield new_rows, features.view(np.int64)[:, len(prev_rows) :]
        prev_rows, prev_tokens = rows[-2:], tokens[-2:]


def _hash_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each token's row index in the binary ``texts`` and its 64-bit hash, in batches."""
    lookup_table = np.random.default_rng(0).integers(
        1 << 64, size=_HASHED_POSITIONS * 256, dtype=np.uint64
    )
    rows, chunks = [], []
    for row, text in enumerate(texts.to_pylist()):
        for chunk in _split_into_chunks(text):
            rows.append(row)
            chunks.append(chunk)
    sizes = [len(chunk) + 1 for chunk in chunks]
    for batch_slice in bounded_slices(sizes, _BYTES_AT_ONCE):
        data = b" ".join(chunks[batch_slice])
        classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
        starts = np.flatnonzero(np.append(True, classes[1:] != classes[:-1]))
        positions = concat_ranges(
            np.zeros_like(starts), np.diff(starts, append=len(data))
        )
        lookup_idx = (positions & _HASHED_POSITIONS - 1) << 8 | np.frombuffer(
            data, np.uint8
        )
        is_token = classes[starts] != _BLANK
        token_hashes = np.add.reduceat(lookup_table[lookup_idx], starts)[is_token]
        token_offsets = np.searchsorted(
            starts[is_token], sizes_to_offsets(sizes[batch_slice])
        )
        yield np.repeat(rows[batch_slice], np.diff(token_offsets)), token_hashes


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    """Split ``text`` into chunks of ``_BYTES_AT_ONCE`` bytes, extending each to a token boundary."""
    start = 0
    while start < len(text):
        last_token = _TOKEN_PATTERN.match(text, start + _BYTES_AT_ONCE - 1)
        end = last_token.end() if last_token else start + _BYTES_AT_ONCE
        yield text[start:end]
        start = end


def _compute_scores_and_cutoff(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> tuple[Column, DataFrame, float]:
    """Return the fitted log weight expression, per-row scores, and the lowest selected sample key."""
    label_splits = F.broadcast(stage(_sample_and_split_labels(labels, config)))
    labelled = docs.select("doc_id", "text").join(label_splits, "doc_id", "left")
    log_weight = _log_weight(_fit_log_ratios(labelled, config), config)
    noise = _gumbel_noise(config.seed).alias("noise")
    weighted = labelled.select("doc_id", "use", log_weight.alias("log_weight"), noise)
    scores = stage(weighted).withColumn(
        "sample_key", F.col("log_weight") + F.col("noise")
    )

    if config.sample_size is None:
        sample_size = scores.filter(
            F.col("log_weight") >= _find_decision_threshold(scores)
        ).count()
    else:
        sample_size = min(
            config.sample_size, scores.dropna(subset="log_weight").count()
        )
    return (
        log_weight,
        scores,
        kth_largest(scores, "sample_key", sample_size) if sample_size > 0 else math.inf,
    )


def _sample_and_split_labels(labels: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Sample up to ``max_labels`` labelled ``doc_id``s and assign each a split in ``use``."""
    quality = F.col("quality").cast("int")
    id_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    is_held_out = F.pmod(id_hash, config.held_out_every) == 0
    split = (
        F.when(F.min(quality) == 0, _BAD).when(is_held_out, _GOOD).otherwise(_TARGET)
    )
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & quality.isin(0, 1))
    return (
        valid_labels.groupBy("doc_id")
        .agg(split.alias("use"))
        .orderBy(id_hash)
        .limit(config.max_labels)
    )


def _fit_log_ratios(labelled: DataFrame, config: ResamplingConfig) -> np.ndarray:
    """Estimate each feature's log probability ratio between the target and the whole corpus.

    Both models are smoothed with the same uniform mixture weight, equal to add-one on the target.
    """
    n_features = 1 << config.feature_bits

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_features, np.int64)
        for batch in batches:
            offsets = batch["is_target"].to_numpy(zero_copy_only=False) * n_features
            for rows, features in hash_ngrams(batch["text"], config.feature_bits):
                np.add.at(counts, (features + offsets[rows]).ravel(), 1)
        non_target, target = counts.reshape(2, n_features)
        observed = np.flatnonzero(raw := non_target + target)
        yield pa.record_batch(
            {"feature": observed, "raw": raw[observed], "target": target[observed]}
        )

    totals = (
        labelled.select(
            _text_as_binary(), F.col("use").eqNullSafe(_TARGET).alias("is_target")
        )
        .mapInArrow(count_features, "feature long, raw long, target long")
        .groupBy("feature")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    features, raw, target = [
        totals[name].to_numpy() for name in ("feature", "raw", "target")
    ]
    log_ratios = np.zeros(n_features)
    log_ratios[features] = np.log1p(target) - np.log1p(
        raw * (target.sum() / max(raw.sum(), 1))
    )
    return log_ratios


def _log_weight(log_ratios: np.ndarray, config: ResamplingConfig) -> Column:
    """Compute the log weight of ``text``. The result is bitwise identical regardless of batching."""

    @F.arrow_udf("double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        sums, n_tokens = np.zeros((2, len(texts)))
        for rows, features in hash_ngrams(texts, config.feature_bits):
            sums += np.bincount(rows, log_ratios[features].sum(axis=0), len(texts))
            n_tokens += np.bincount(rows, minlength=len(texts))
        return pa.array(
            sums / np.maximum(n_tokens, 1) * config.passage_tokens, mask=n_tokens == 0
        )

    return compute_log_weights(_text_as_binary())


def _find_decision_threshold(scores: DataFrame) -> float:
    """Find the log weight threshold with the fewest held-out errors, breaking ties by widest margin."""
    is_good = F.col("use") == _GOOD
    is_bad = F.col("use") == _BAD
    histogram = (
        scores.filter((is_good | is_bad) & F.col("log_weight").isNotNull())
        .groupBy(F.floor("log_weight"))
        .agg(F.count_if(is_good), F.count_if(is_bad))
    )
    bins, n_good, n_bad = np.array(sorted(histogram.collect())).reshape(-1, 3).T
    if len(bins) < 2 or not (n_good.any() and n_bad.any()):
        return -math.inf
    errors = np.cumsum(n_good - n_bad)[:-1]
    best = np.lexsort([-np.diff(bins), errors])[0]
    return float(bins[best] + 1 + bins[best + 1]) / 2 if errors[best] < 0 else -math.inf


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))


def _text_as_binary() -> Column:
    return text_or_empty("text").cast("binary").alias("text")
