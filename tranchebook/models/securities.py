"""Random forest models that predict a security's tranche and fair discount margin."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.functions.numbers import is_finite
from tranchebook.functions.ratings import (
    NOT_RATED,
    RATED_TRANCHES,
    rank_to_tranche,
    tranche_to_rank,
)
from tranchebook.models import features
from tranchebook.models.features import TEST, TRAIN
from tranchebook.plans.master import drop_conflicting_securities
from tranchebook.scratch import stage

# Bootstrapping is disabled, so trees use all training rows and differ only by feature subsampling.
# On a small training set, a tree with an empty bootstrap sample would predict 0.
_RANDOM_FOREST_PARAMS = {
    "numTrees": 20,
    "maxDepth": 8,
    "maxBins": 64,
    "minInstancesPerNode": 3,
    "featureSubsetStrategy": "sqrt",
    "bootstrap": False,
    "seed": features.SEED,
}

# Quantising labels to this step makes their floating-point sums exact in small nodes, so task
# completion order cannot break ties between equally good splits.
_LABEL_STEP = 2**-20


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its predictions for all securities, and its held-out metrics.

    ``model`` is ``None`` if the training set was empty.
    """

    model: Model | None
    predictions: DataFrame
    test_metrics: dict[str, float | None]


def train_tranche_classifier(rated_df: DataFrame) -> TrainingResult:
    """Train a tranche classifier on market data only, then score rated and unrated securities."""
    tranche = F.col("tranche_rating")
    split = F.when(tranche == NOT_RATED, "unrated").otherwise(
        features.assign_train_test_split()
    )
    labelled_df = _prepare_training_data(
        rated_df, split, tranche_to_rank(tranche), implied_dm=F.col("implied_dm")
    )
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": len(RATED_TRANCHES) + 1}
    }
    model, scored_df = _fit_and_predict(
        RandomForestClassifier(**_RANDOM_FOREST_PARAMS),
        labelled_df.withMetadata("label", label_metadata),
    )
    predicted_tranche = rank_to_tranche(F.col("prediction").cast("int")).alias(
        "predicted_tranche"
    )
    predictions_df = scored_df.select("cusip", tranche, "split", predicted_tranche)
    accuracy = F.avg((F.col("predicted_tranche") == tranche).cast("double"))
    return TrainingResult(
        model, predictions_df, _compute_test_metrics(predictions_df, accuracy=accuracy)
    )


def train_margin_regressor(rated_df: DataFrame) -> TrainingResult:
    """Train a discount margin regressor on tranche and structure, and predict missing margins too.

    Variance grows with the margin, so the forest is trained on a log-like (asinh) scale. This also
    limits the effect of a mistyped margin on the predictions for similar securities.
    """
    margin = F.col("implied_dm")
    split = F.when(is_finite(margin), features.assign_train_test_split()).otherwise(
        "missing"
    )
    label = F.rint(F.asinh(margin) / _LABEL_STEP) * _LABEL_STEP
    labelled_df = _prepare_training_data(
        rated_df, split, label, tranche_step=tranche_to_rank(F.col("tranche_rating"))
    )
    model, scored_df = _fit_and_predict(
        RandomForestRegressor(**_RANDOM_FOREST_PARAMS), labelled_df
    )
    predicted_dm = F.sinh("prediction").alias("predicted_dm")
    predictions_df = scored_df.select("cusip", margin, "split", predicted_dm)
    mae = F.avg(F.abs(F.col("predicted_dm") - margin))
    return TrainingResult(
        model,
        predictions_df,
        _compute_test_metrics(predictions_df, mean_absolute_error=mae),
    )


def _prepare_training_data(
    rated_df: DataFrame, split: Column, label: Column, **extra_features: Column
) -> DataFrame:
    """Drop securities with conflicting attributes and add ``split``, ``label`` and ``features``."""
    labelled_df = drop_conflicting_securities(rated_df).withColumns(
        {"split": split, "label": label.cast("double")}
    )
    encoded_df = features.with_target_encoding(
        stage(labelled_df), "collateral_type", "collateral_mean"
    )
    numeric_features = features.build_structure_features() | extra_features
    numeric_features["collateral_mean"] = F.col("collateral_mean")
    return features.with_features(
        features.repartition_deterministically(encoded_df), numeric_features
    )


def _fit_and_predict(
    estimator: Estimator, labelled_df: DataFrame
) -> tuple[Model | None, DataFrame]:
    train_df = labelled_df.filter(F.col("split") == TRAIN)
    if train_df.isEmpty():
        return None, labelled_df.withColumn("prediction", F.lit(None).cast("double"))
    model = estimator.fit(train_df)
    return model, model.transform(labelled_df)


def _compute_test_metrics(
    predictions_df: DataFrame, **metrics: Column
) -> dict[str, float | None]:
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    test_df = predictions_df.filter(F.col("split") == TEST)
    return test_df.select(F.count("*").alias("test_rows"), *aggregates).first().asDict()
