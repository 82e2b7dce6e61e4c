"""Anomaly detection on outlets' monthly sales patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.operators.aggregates import Quantiles, aggregate_by_key
from tapline.operators.isolation_forest import with_anomaly_scores
from tapline.plans.profiles import PATTERN_FEATURES, build_sales_pattern_features
from tapline.sources.scratch import materialize

UNUSUAL, ORDINARY = -1, 1


def flag_anomalies(
    monthly_stats: DataFrame, contamination: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return each outlet's sales pattern features, `anomaly_score` and `anomaly` label.

    `anomaly` is -1 for the top `contamination` fraction of scores and 1 otherwise.
    `monthly_stats` is the materialized output of `profiles.monthly_stats`.
    """
    features = build_sales_pattern_features(monthly_stats)
    scored = materialize(
        with_anomaly_scores(features, "outlet_id", PATTERN_FEATURES, seed=seed)
    )
    threshold = aggregate_by_key(
        scored, [], Quantiles("anomaly_score", {"threshold": 1 - contamination})
    )
    is_anomaly = F.col("anomaly_score") > threshold.scalar()
    return scored.withColumn("anomaly", F.when(is_anomaly, UNUSUAL).otherwise(ORDINARY))
