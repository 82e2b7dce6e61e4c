"""Queries that fit and apply the machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from tapline.models.anomalies import flag_anomalies
from tapline.models.calibration import calibrate_multipliers
from tapline.models.censoring import fit_demand
from tapline.models.forecast import forecast_january
from tapline.models.segments import assign_segments
from tapline.models.sizes import predict_outlet_sizes
from tapline.plans import profiles
from tapline.plans.views import Views
from tapline.sources.scratch import materialize


def outlet_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score each outlet's monthly sales pattern with an isolation forest and flag the top 5%."""
    return flag_anomalies(
        materialize(profiles.monthly_stats(Views.of(spark, folder).sales))
    )


def outlet_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster outlets into six segments by monthly sales pattern."""
    return assign_segments(
        materialize(profiles.monthly_stats(Views.of(spark, folder).sales))
    )


def outlet_size_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict size from type, cooler count and sales, for unlabelled outlets and a test set."""
    views = Views.of(spark, folder)
    return predict_outlet_sizes(views.raw("outlet_master"), views.valid_sales)


def january_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each outlet's January volume in the last allowed year, using prior years' data."""
    views = Views.of(spark, folder)
    last_year = views.settings.cleaning.year_range[1]
    return forecast_january(views.sales.map(profiles.outlet_months), last_year)


def censored_demand_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each outlet's latent monthly demand from sales censored by a supply limit."""
    return fit_demand(Views.of(spark, folder).sales.map(profiles.outlet_months))


def multiplier_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the configured size, cooler, season and holiday multipliers with estimates from sales."""
    views = Views.of(spark, folder)
    return calibrate_multipliers(
        views.sales, views.outlets, views.seasons, views.holidays
    )
