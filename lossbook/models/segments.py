"""Claimant segmentation by claim frequency, severity and lifetime value."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from lossbook.functions.money import money_mean
from lossbook.runtime.scratch import materialize
from lossbook.runtime.session import run_concurrently

# Customers are binned into weighted grid cells of this width (standard deviations) for clustering.
CELL_WIDTH = 0.2
# k-means converges to a local optimum, so keep the best of this many initialisations.
KMEANS_RUNS = 3


def segment_claimants(
    claims_df: DataFrame, conformed_df: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Assign each known claimant a k-means ``segment``, numbered by ascending claim frequency."""
    claim_stats_df = (
        claims_df.filter(col("claim_amount") > 0)
        .groupBy("customer_id")
        .agg(
            count("*").alias("claim_rows"),
            money_mean("claim_amount").alias("average_claim_amount"),
        )
    )
    claimants_df = materialize(
        claim_stats_df.join(
            conformed_df.select("customer_id", "lifetime_value"), "customer_id"
        )
    )
    features = (
        "claim_rows",
        "average_claim_amount",
        greatest("lifetime_value", lit(0.0)),
    )
    scaled_features = _standardise(
        claimants_df, [log1p(feature) for feature in features]
    )
    feature_cols = [f"axis{i}" for i in range(len(scaled_features))]
    features_df = claimants_df.withColumns(dict(zip(feature_cols, scaled_features)))

    def squared_distance(centre: Sequence[float]) -> Column:
        return sum(
            (col(name) - coord) * (col(name) - coord)
            for name, coord in zip(feature_cols, centre)
        )

    distances = array(
        *map(
            squared_distance,
            _fit_cluster_centres(features_df, feature_cols, num_segments),
        )
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return features_df.select(
        *claimants_df.columns, nearest_cluster.cast("int").alias("segment")
    )


def _standardise(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    moments = df.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]


def _fit_cluster_centres(
    df: DataFrame, feature_cols: Sequence[str], k: int
) -> list[list[float]]:
    cells_df = materialize(
        df.groupBy([floor(col(name) / CELL_WIDTH) for name in feature_cols])
        .agg(array(*map(avg, feature_cols)).alias("mean"), count("*").alias("weight"))
        .select("mean", "weight")
    )
    if len(first_cells := cells_df.take(k + 1)) <= k:
        return sorted(cell.mean for cell in first_cells) or [[0.0] * len(feature_cols)]
    train_df = cells_df.sortWithinPartitions("mean").withColumn(
        "features", array_to_vector("mean")
    )
    fit_jobs = {
        f"seed {seed}": partial(
            KMeans(k=k, seed=seed, weightCol="weight", maxIter=100, tol=0.005).fit,
            train_df,
        )
        for seed in range(KMEANS_RUNS)
    }
    models = run_concurrently(df.sparkSession, fit_jobs).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())
