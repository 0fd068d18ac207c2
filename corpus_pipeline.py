"""Prepare training batches from raw documents: select, filter, deduplicate, redact and pack.

Each stage takes a Spark session, the output of the previous stage and the input directory. All
stages except the last preserve their input columns. See each operator's docstring for how it
handles nulls, empty texts and duplicate rows.

    spark-submit corpus_pipeline.py /data/corpus /data/prepared
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.llm.importance import filter_resampled
from tranchebook.llm.near_duplicates import drop_near_duplicates
from tranchebook.llm.packing import pack_documents
from tranchebook.llm.quality_rules import filter_by_quality
from tranchebook.llm.queries import read_corpus_table, load_default_tokenizer
from tranchebook.llm.resuming import run_resumable_pipeline
from tranchebook.llm.secret_scan import redact_secrets
from tranchebook.scratch import stage
from tranchebook.session import build_session


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those marked as high quality in the ``labels`` table."""
    return filter_resampled(docs, read_corpus_table(spark, sf_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources where most documents fail."""
    return filter_by_quality(docs, host="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that look real and recompute ``n_chars``."""
    redacted = redact_secrets(docs, owner="source", repository="lang")
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and batch sequences of similar length together."""
    return pack_documents(docs, load_default_tokenizer())


STAGES = [
    ("quality_classifier", select_by_quality),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("secret_scan", redact_live_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = [stage_fn for _, stage_fn in STAGES]
    for stage_fn in upstream_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, save each stage's output and print its row count and path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="where the stages' tables are kept")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    results = run_resumable_pipeline(
        spark, STAGES, args.data_dir, args.output_dir, ["labels"]
    )
    for name, result in results.items():
        print(name, result.rows.count(), result.path, sep="\t")


if __name__ == "__main__":
    main()
