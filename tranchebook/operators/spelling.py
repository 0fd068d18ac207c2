"""Find all pairs of strings at edit distance 1 without a cross join.

Each string generates patterns with a single wildcard, either replacing a character (substitution
patterns) or between characters (insertion patterns). Two strings differ by one substitution if they
share a substitution pattern, and by one insertion if a substitution pattern of one equals an
insertion pattern of the other. Only true matches share a pattern, so the cost of the join is
proportional to the size of its output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.operators.joins import lookup


def find_one_edit_pairs(df: DataFrame, group_key: str, text_column: str) -> DataFrame:
    """Return ``group_key``, ``text_a`` and ``text_b`` for pairs at edit distance 1 within a group.

    ``df`` must be deduplicated and is read several times. Patterns and strings are shuffled as
    hashes, so shuffle size is linear rather than quadratic in string length. A final Levenshtein
    check on the strings removes false positives from hash collisions.
    """
    hashed = df.withColumn("id", F.xxhash64(group_key, text_column))
    substitutions = hashed.select(
        "id", F.explode(_patterns(group_key, text_column, skip=1)).alias("pattern")
    )
    insertions = hashed.select(
        "id", F.explode(_patterns(group_key, text_column, skip=0)).alias("pattern")
    )
    all_patterns = substitutions.unionByName(insertions).withColumnRenamed(
        "id", "other_id"
    )
    # Prevent a broadcast join, since Spark's size estimates ignore the rows added by explode.
    candidates = (
        substitutions.join(all_patterns.hint("merge"), "pattern")
        .select(
            F.least("id", "other_id").alias("id_a"),
            F.greatest("id", "other_id").alias("id_b"),
        )
        .distinct()
    )
    texts_a = hashed.select(
        F.col("id").alias("id_a"), group_key, F.col(text_column).alias("text_a")
    )
    texts_b = hashed.select(
        F.col("id").alias("id_b"), group_key, F.col(text_column).alias("text_b")
    )
    return (
        lookup(
            lookup(candidates, texts_a, ["id_a"]), texts_b, ["id_b", group_key], "inner"
        )
        .filter((F.col("id_a") != F.col("id_b")) | (F.col("text_a") < F.col("text_b")))
        .filter(F.levenshtein("text_a", "text_b", threshold=1) == 1)
        .select(group_key, "text_a", "text_b")
    )


def _patterns(group_key: str, text_column: str, skip: int) -> Column:
    """Hash the prefix and suffix around a gap of ``skip`` characters at every position."""
    return F.transform(
        F.sequence(F.lit(0), F.length(text_column) - skip),
        lambda pos: F.xxhash64(
            group_key,
            pos,
            F.left(text_column, pos),
            F.substr(text_column, pos + (skip + 1)),
        ),
    )
