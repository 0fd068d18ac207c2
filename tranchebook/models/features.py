"""Feature engineering on securities for reproducible MLlib training."""

import math
from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.functions.numbers import finite_or_null, parse_number
from tranchebook.operators.joins import lookup
from tranchebook.scratch import checkpoint, stage

SEED = 1
TRAIN = "train"
TEST = "test"

# Prior weight, in rows, given to the global mean when smoothing each category's mean.
_PRIOR_ROWS = 5
_ROWS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 4
# Sentinel below every real value, so that a tree split can isolate missing values.
_MISSING = -1e9


def assign_train_test_split() -> Column:
    """Assign CUSIPs ending in 0 or 1 (about 20%) to ``test`` and the rest to ``train``."""
    return F.when(F.substring("cusip", -1, 1).isin("0", "1"), TEST).otherwise(TRAIN)


def repartition_deterministically(securities_df: DataFrame) -> DataFrame:
    """Repartition, sort and checkpoint deterministically. Expects one row per ``cusip``.

    MLlib draws random numbers per partition, so a fixed seed alone does not make a model
    reproducible across clusters or input orderings.
    """
    staged_df = stage(securities_df)
    n_partitions = max(
        math.ceil(staged_df.count() / _ROWS_PER_PARTITION), _MIN_PARTITIONS
    )
    return checkpoint(
        staged_df.repartition(n_partitions, "cusip").sortWithinPartitions("cusip")
    )


def build_structure_features() -> dict[str, Column]:
    """Return the numeric structure and price features available to all models."""
    return {
        "wal": parse_number(F.col("wal")),
        "par_sub": F.col("par_sub"),
        "market_price": F.col("market_price"),
        "vintage_year": parse_number(F.regexp_extract("vintage", "[0-9]{4}", 0)),
    }


def with_target_encoding(
    securities_df: DataFrame, category_col: str, output_col: str
) -> DataFrame:
    """Add the mean ``label`` of the ``train`` rows in each category, treating null as a category.

    Each mean is smoothed towards the global mean, which is also used for unseen categories. This
    gives one numeric feature regardless of cardinality. ``securities_df`` is scanned three times.
    """
    train_df = securities_df.filter(F.col("split") == TRAIN)
    global_mean = train_df.agg(F.avg("label")).first()[0] or 0.0
    smoothed_mean = (F.sum("label") + _PRIOR_ROWS * global_mean) / (
        F.count("*") + _PRIOR_ROWS
    )
    means_df = train_df.groupBy(category_col).agg(smoothed_mean.alias(output_col))
    return lookup(securities_df, means_df, [category_col]).fillna(
        {output_col: global_mean}
    )


def with_features(
    securities_df: DataFrame, numeric_features: Mapping[str, Column]
) -> DataFrame:
    """Add a ``features`` vector for tree models."""
    input_cols = {
        f"_{name}": F.coalesce(finite_or_null(value), F.lit(_MISSING))
        for name, value in numeric_features.items()
    }
    assembler = VectorAssembler(inputCols=list(input_cols), outputCol="features")
    return assembler.transform(securities_df.withColumns(input_cols)).drop(*input_cols)
