"""Data quality checks for malformed CUSIPs and inconsistently spelled names."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.functions.cusip import cusip_problem, restore_cusip
from tranchebook.functions.text import plain_name
from tranchebook.operators.joins import lookup
from tranchebook.operators.spelling import find_one_edit_pairs
from tranchebook.scratch import stage


def find_invalid_cusips(
    holdings: DataFrame, transactions: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return each invalid CUSIP with its validation error, suggested fix and row count per input.

    Rows are aggregated by CUSIP first, so each check digit is computed only once.
    """
    sources = {
        "holding_rows": holdings.select("cusip"),
        "transaction_rows": transactions.select("cusip"),
        "attribute_rows": attributes.select(F.col("attribute_cusip").alias("cusip")),
    }
    tagged_sources = [
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    ]
    restored = F.col("restored")
    return (
        reduce(DataFrame.unionByName, tagged_sources)
        .filter(F.col("cusip").isNotNull())
        .groupBy("cusip")
        .agg(*[F.count_if(F.col("source") == name).alias(name) for name in sources])
        # Without explode, the filter would be pushed below the aggregation and run on every row.
        .withColumn("problem", F.explode(F.array(cusip_problem(F.col("cusip")))))
        .filter(F.col("problem").isNotNull())
        .withColumn("restored", restore_cusip(F.col("cusip")))
        .withColumn("repaired", F.when(cusip_problem(restored).isNull(), restored))
        .select("cusip", "problem", "repaired", *sources)
    )


def find_name_variants(holdings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Find pairs of manager names, or of issuer names, within an edit distance of one.

    Case, spaces, commas and periods are ignored when computing ``edits``.
    """
    issuers = holdings.select("issuer_name").unionByName(
        attributes.select("issuer_name")
    )
    names = stage(
        attributes.select(
            F.lit("manager").alias("name_kind"), F.col("manager").alias("name")
        )
        .union(issuers.select(F.lit("issuer"), "issuer_name"))
        .distinct()
        .withColumn("plain", plain_name("name"))
    ).filter(F.col("plain") != "")
    normalized_names = names.select("name_kind", "plain").distinct()
    exact_pairs = normalized_names.select("name_kind", "plain", "plain").toDF(
        "name_kind", "text_a", "text_b"
    )
    pairs = exact_pairs.unionByName(
        find_one_edit_pairs(normalized_names, "name_kind", "plain")
    )
    for suffix in ("a", "b"):
        spellings = names.toDF("name_kind", f"written_{suffix}", f"text_{suffix}")
        pairs = lookup(pairs, spellings, ["name_kind", f"text_{suffix}"], "inner")
    is_fuzzy_match = F.col("text_a") != F.col("text_b")
    return pairs.filter(
        is_fuzzy_match | (F.col("written_a") < F.col("written_b"))
    ).select(
        "name_kind",
        F.least("written_a", "written_b").alias("name_a"),
        F.greatest("written_a", "written_b").alias("name_b"),
        is_fuzzy_match.cast("int").alias("edits"),
    )
