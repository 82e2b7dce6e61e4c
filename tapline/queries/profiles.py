"""Exact and approximate profiling queries over the cleaned sales, outlet and seasonality data."""

from pyspark.sql import DataFrame, SparkSession

from tapline.jobs.profile_report import write_season_matrix
from tapline.plans import features, profiles, sketches
from tapline.plans.views import Views
from tapline.sources.scratch import materialize, new_scratch_path


def volume_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of sales line volume on linear and logarithmic scales."""
    volumes = Views.of(spark, folder).lines.select("volume_liters")
    return profiles.compute_volume_histograms(materialize(volumes))


def volume_bill_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 5,000 cleaned lines for plotting volume against bill value."""
    return profiles.sample_volume_and_bill(Views.of(spark, folder).lines)


def monthly_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sum volume by calendar month, numbering the months chronologically."""
    return profiles.compute_monthly_trend(Views.of(spark, folder).lines)


def sku_volume_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each SKU's share of total volume."""
    return profiles.compute_sku_shares(Views.of(spark, folder).lines)


def distributor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute line count and volume sum, mean and stddev per distributor, ranked by descending sum."""
    return profiles.profile_distributors(Views.of(spark, folder).lines)


def volume_box_by_distributor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact box-plot statistics of line volume per distributor."""
    lines = Views.of(spark, folder).lines.select("distributor_id", "volume_liters")
    return profiles.compute_volume_box_stats(materialize(lines))


def province_volume_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each province's share of total volume."""
    return profiles.compute_province_shares(Views.of(spark, folder).lines)


def province_month_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Sum volume by province and month of the year to show seasonal patterns."""
    return profiles.sum_liters_by_province_month(Views.of(spark, folder).lines)


def outlet_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return each outlet's monthly sales time series."""
    return profiles.outlet_months(Views.of(spark, folder).sales)


def demand_censoring_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, variability and maximum of each outlet's monthly volume."""
    return profiles.monthly_stats(Views.of(spark, folder).sales)


def outlet_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and share of outlets by type and by size."""
    return profiles.compute_outlet_mix(Views.of(spark, folder).outlets)


def outlet_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of cooler count, ceiling ratio and active months across outlets."""
    views = Views.of(spark, folder)
    stats = materialize(profiles.monthly_stats(views.sales))
    return profiles.compute_outlet_histograms(views.outlets, stats)


def cooler_box_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box-plot statistics of cooler count per outlet size."""
    outlets = Views.of(spark, folder).outlets.select("outlet_size", "cooler_count")
    return profiles.compute_cooler_box_stats(materialize(outlets))


def outlet_geo_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each cleaned location with outlet attributes and total volume."""
    views = Views.of(spark, folder)
    return profiles.build_outlet_map(views.locations, views.outlets, views.sales)


def seasonality_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the month-by-distributor pivot of seasonality scores and return it in long format."""
    return write_season_matrix(
        Views.of(spark, folder).seasons, new_scratch_path(spark, "report")
    )


def holidays_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean number of holiday entries per month of the year."""
    return features.average_holidays_by_month(Views.of(spark, folder).holidays)


def seasonality_vs_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each distributor's declared seasonality score with its observed seasonal index."""
    views = Views.of(spark, folder)
    return profiles.compare_seasonality_with_sales(views.lines, views.seasons)


def approx_volume_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate line volume quartiles per distributor in a single pass."""
    return sketches.approx_distributor_quartiles(Views.of(spark, folder).lines)


def approx_outlet_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p90 and p95 line volume per outlet in a single pass."""
    return sketches.outlet_percentiles(Views.of(spark, folder).sales)


def approx_active_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct outlets buying each SKU per month, per year and overall."""
    return sketches.approx_count_active_outlets(Views.of(spark, folder).lines)
