"""Table-level queries built on the text operators. Each takes a session and an input directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.llm.byte_pairs import BytePairTokenizer
from tranchebook.llm.importance import resample
from tranchebook.llm.licenses import scan_licenses
from tranchebook.llm.minhash import SimilarityConfig
from tranchebook.llm.near_duplicates import find_near_duplicate_components
from tranchebook.llm.packing import pack_documents
from tranchebook.llm.quality_rules import evaluate_document_quality
from tranchebook.llm.secret_scan import EXAMPLE, GENERIC_DETECTORS, LIVE, scan_secrets
from tranchebook.llm.sentence_pieces import PieceModel, encode_documents

# Phrases whose exact matches are counted separately in the license summary.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the 50,000-token BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return BytePairTokenizer(
        _get_vocabulary_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's candidate secrets by kind and verdict, and list their spans.

    Each source is treated as an owner with one repository per language. ``spans`` lists
    ``kind:start:end`` for every match and ``verdict:start:end`` for the secret within it.
    ``base_sha256`` hashes only the generic detectors' matches, which do not depend on the rest of
    the corpus.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    kinds = [detector.kind for detector in GENERIC_DETECTORS]

    def count_secrets(field: str, value: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret[field] == value)
        return F.size(matches).cast("long").alias(f"n_{value}")

    def build_spans(secrets: Column, label_field: str, start_field: str) -> Column:
        def build_span(secret: Column) -> Column:
            text = F.concat_ws(
                ":", secret[label_field], secret[start_field], secret["end"]
            ).alias("text")
            return F.struct(
                secret[start_field].alias("start"),
                F.lit(label_field),
                secret["detector_no"],
                text,
            )

        return F.transform(secrets, build_span)

    def format_spans(*span_arrays: Column) -> Column:
        return F.array_join(
            F.array_distinct(F.sort_array(F.concat(*span_arrays))["text"]), ","
        )

    all_secrets = F.col("secrets")
    generic_secrets = F.filter(all_secrets, lambda secret: secret["kind"].isin(kinds))
    match_spans = build_spans(all_secrets, "kind", "start")
    verdict_spans = build_spans(all_secrets, "verdict", "secret_start")
    return scan_secrets(docs, owner="source", repository="lang").select(
        "doc_id",
        *[count_secrets("kind", kind) for kind in kinds],
        F.sha2(format_spans(build_spans(generic_secrets, "kind", "start")), 256).alias(
            "base_sha256"
        ),
        format_spans(match_spans, verdict_spans).alias("spans"),
        *[count_secrets("verdict", verdict) for verdict in (LIVE, EXAMPLE)],
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag, using four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_components(docs, SimilarityConfig(shingle_words=4))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and verdict, using its source as the host."""
    return evaluate_document_quality(
        read_corpus_table(spark, data_dir, "documents"), host="source"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = PieceModel(_get_vocabulary_path(tokenizer_dir, "piece_bpe_32k.model"))
    return encode_documents(read_corpus_table(spark, data_dir, "documents"), model)


def license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, best match score (0 if none) and match spans.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover exact ``BASE_PHRASES`` only.
    """

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    def format_span(match: Column) -> Column:
        return F.concat_ws(
            ":", *[match[field] for field in ("label", "start", "end", "edits")]
        )

    all_notices = F.col("notices")
    base_notices = F.filter(
        all_notices,
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(all_notices).alias("labels"),
        F.coalesce(F.array_max(all_notices["score"]), F.lit(0.0)).alias("score"),
        F.array_join(F.transform(all_notices, format_span), ",").alias("spans"),
    )


def training_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and group sequences of similar length into batches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, load_default_tokenizer(tokenizer_dir))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to those labeled as good, and whether it is sampled."""
    docs, labels = [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    ]
    return resample(docs, labels)


def _get_vocabulary_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
