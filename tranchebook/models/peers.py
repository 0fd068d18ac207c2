"""Security similarity: peer clustering and nearest-neighbour price comparables."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.functions.numbers import finite_or_null, parse_number
from tranchebook.models.features import SEED, repartition_deterministically
from tranchebook.operators.neighbours import euclidean_distance, find_nearest_neighbours
from tranchebook.plans.master import drop_conflicting_securities
from tranchebook.scratch import checkpoint, stage

_CLUSTER_AXES = ("wal", "implied_dm", "par_sub", "market_price")


def peer_clusters(attributes: DataFrame, clusters: int = 8) -> DataFrame:
    """Cluster securities with k-means on standardised WAL, margin, subordination and price.

    Securities with conflicting or missing values for any of the four features are excluded.
    """
    selected_df = attributes.select(
        F.col("attribute_cusip").alias("cusip"), *_CLUSTER_AXES
    )
    securities_df = repartition_deterministically(
        _filter_finite_features(drop_conflicting_securities(selected_df), _CLUSTER_AXES)
    )
    if securities_df.isEmpty():
        return securities_df.select("cusip").withColumns(
            {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        )

    assembler = VectorAssembler(inputCols=list(_CLUSTER_AXES), outputCol="features")
    features_df = assembler.transform(_standardise_features(securities_df))
    # K-means fails if k exceeds the number of distinct points.
    n_clusters = max(
        features_df.select(*_CLUSTER_AXES).distinct().limit(clusters).count(), 2
    )
    model = KMeans(k=n_clusters, seed=SEED, predictionCol="cluster_id").fit(features_df)

    # Recompute the centroids, since the model's lag one iteration behind its final assignment.
    assignments_df = checkpoint(model.transform(features_df).drop("features"))
    centroids_df = assignments_df.groupBy("cluster_id").agg(
        F.struct(*[F.avg(name).alias(name) for name in _CLUSTER_AXES]).alias("centre")
    )
    distance = euclidean_distance(_CLUSTER_AXES, F.col("centre"))
    return assignments_df.join(F.broadcast(centroids_df), "cluster_id").select(
        "cusip", "cluster_id", distance.alias("distance")
    )


def find_comparables(rated_df: DataFrame, count: int = 5) -> DataFrame:
    """Find each security's ``count`` nearest neighbours within its tranche and collateral type.

    Features are scaled so that one year of WAL, 100 basis points of margin and 10 points of
    subordination contribute equally to the distance. The search is exact.
    """
    feature_cols = ("wal", "implied_dm", "par_sub")
    group_cols = ("tranche_rating", "collateral_type")
    candidates_df = _filter_finite_features(
        drop_conflicting_securities(rated_df).select(
            "cusip", *group_cols, *feature_cols
        ),
        feature_cols,
    )
    scaled_df = candidates_df.withColumns(
        {"implied_dm": F.col("implied_dm") / 100, "par_sub": F.col("par_sub") / 10}
    )
    peers_df = find_nearest_neighbours(
        stage(scaled_df), "cusip", group_cols, feature_cols, count
    )
    return peers_df.withColumnsRenamed({"rank": "peer_rank", "neighbour": "peer_cusip"})


def _filter_finite_features(
    securities_df: DataFrame, feature_cols: tuple[str, ...]
) -> DataFrame:
    """Parse ``wal`` as a number, then drop rows with a non-finite feature or any null column."""
    parsed_df = securities_df.withColumn("wal", parse_number(F.col("wal")))
    return parsed_df.withColumns(
        {name: finite_or_null(F.col(name)) for name in feature_cols}
    ).dropna()


def _standardise_features(securities_df: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = securities_df.select(
        *[
            F.struct(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in _CLUSTER_AXES
        ]
    ).first()
    return securities_df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev > 0 else F.lit(0.0)
            for name, (mean, stddev) in zip(_CLUSTER_AXES, stats)
        }
    )
