"""Queries for the individual outlet feature groups and the full Gold table."""

from pyspark.sql import DataFrame, SparkSession

from tapline.jobs.layers import GOLD_TABLE
from tapline.plans import features
from tapline.plans.views import Views
from tapline.sources.lakehouse import Lakehouse


def outlet_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume, bill, range and volatility features from each outlet's sales lines."""
    return features.volume_features(Views.of(spark, folder).sales)


def january_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency-weighted features from each outlet's January sales history."""
    return features.build_target_month_features(Views.of(spark, folder).lines)


def avg_monthly_reorders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each outlet's average number of orders per active month."""
    return features.compute_monthly_reorders(
        Views.of(spark, folder).raw("transactions")
    )


def outlet_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each outlet's primary distributor and its latest January seasonality score."""
    views = Views.of(spark, folder)
    return features.compute_outlet_seasonality(views.sales, views.seasons)


def holiday_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the January holiday multiplier applied to every outlet's potential."""
    return features.holiday_uplift(Views.of(spark, folder).holidays)


def capacity_multipliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size and cooler capacity factors for each cleaned outlet."""
    return features.with_capacity_factors(Views.of(spark, folder).outlets).drop(
        "outlet_type"
    )


def focus_sku_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each outlet's purchases of the focus SKU, overall and in January."""
    return features.build_focus_sku_features(Views.of(spark, folder).sales)


def focus_sku_peer_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gap between each outlet's focus SKU line volume and its peer group median."""
    views = Views.of(spark, folder)
    return features.compute_focus_sku_peer_gap(
        views.valid_sales, views.outlets, views.locations
    )


def gold_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 36-column Gold table and read it back."""
    return Lakehouse.fresh(spark).write(
        Views.of(spark, folder).gold, "gold", GOLD_TABLE
    )
