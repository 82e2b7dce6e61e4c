"""Cluster outlets into peer groups by sales pattern, independent of hand-entered type and size."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.lookups import lookup
from tapline.plans.profiles import build_sales_pattern_features
from tapline.session import map_concurrently
from tapline.sources.scratch import cached, materialize

log = logging.getLogger(__name__)

_OUTLETS_PER_TASK = 50_000
_MAX_ITERATIONS = 1000


def assign_segments(
    stats: DataFrame, n_segments: int = 6, n_starts: int = 3, seed: int = 42
) -> DataFrame:
    """Return each outlet's features and k-means `segment`, numbered from 1 by ascending mean volume.

    `stats` is a materialized `profiles.monthly_stats` table. The best of `n_starts` runs is kept.
    Fewer than `n_segments` segments are returned if there are too few distinct sales patterns.
    """
    patterns = build_sales_pattern_features(stats)
    scaled_df, n_outlets = _standardise_features(patterns)
    if n_outlets < 2:
        return patterns.withColumn("segment", F.lit(1))

    # Random initialisation depends on partitioning and row order, so make both deterministic.
    repartitioned = scaled_df.repartition(
        1 + n_outlets // _OUTLETS_PER_TASK, "outlet_id"
    )
    with cached(
        repartitioned.sortWithinPartitions("outlet_id").select("features")
    ) as training_df:
        best_model = _fit_best_kmeans(
            training_df, n_segments, range(seed, seed + n_starts)
        )

    assigned = materialize(best_model.transform(scaled_df).drop("features"))
    cluster_volumes = assigned.groupBy("prediction").agg(
        F.avg("mean_vol").alias("volume")
    )
    sorted_clusters = cluster_volumes.orderBy("volume", "prediction").take(n_segments)
    segment_by_cluster = {
        row["prediction"]: segment
        for segment, row in enumerate(sorted_clusters, start=1)
    }
    return assigned.select(
        *patterns.columns,
        lookup(F.col("prediction"), segment_by_cluster).alias("segment"),
    )


def _fit_best_kmeans(training_df: DataFrame, k: int, seeds: range) -> KMeansModel:
    """Return the lowest-cost model, retrying with more init steps if it has an empty cluster."""
    for init_steps in (2, 2 * k):
        params = {
            "k": k,
            "initSteps": init_steps,
            "maxIter": _MAX_ITERATIONS,
            "tol": 0.02,
        }
        estimators = [KMeans(seed=seed, **params) for seed in seeds]
        models = map_concurrently(
            training_df.sparkSession, lambda kmeans: kmeans.fit(training_df), estimators
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if (
            sum(map(bool, best_model.summary.clusterSizes)) == k
            or best_model.summary.trainingCost < 1e-9
        ):
            break
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning("the segments did not converge in %d iterations", _MAX_ITERATIONS)
    return best_model


def _standardise_features(patterns: DataFrame) -> tuple[DataFrame, int]:
    """Return the patterns with a zero-mean, unit-variance `features` vector, and the row count."""
    features = [F.log1p("mean_vol"), F.log1p("max_vol"), F.col("cv"), F.col("n_months")]
    n_outlets, *moments = patterns.agg(
        F.count("*"),
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features],
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    return patterns.withColumn("features", array_to_vector(F.array(*scaled))), n_outlets
