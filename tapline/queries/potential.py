"""Queries for each stage of the sales potential model, and diagnostics on its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators.checks import log_violations
from tapline.plans import diagnostics, potential
from tapline.plans.features import PEER_GROUP_KEYS
from tapline.plans.potential import (
    DERIVED_FACTORS,
    BASE_POTENTIAL_COLUMN,
    POTENTIAL_COLUMN,
)
from tapline.plans.views import Views


def potential_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each outlet's base demand and the four derived factors used in its potential."""
    factors = potential.with_demand_factors(
        potential.prepare_model_inputs(Views.of(spark, folder).features)
    )
    return factors.select("outlet_id", "base_demand", *DERIVED_FACTORS)


def estimate_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each outlet's base January potential, before the peer lift."""
    base_potential = F.col(BASE_POTENTIAL_COLUMN).alias("potential")
    return Views.of(spark, folder).estimates.select(
        "outlet_id", "mean_monthly_vol", base_potential
    )


def peer_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Return each outlet's potential before and after the lift toward its peer group median."""
    return Views.of(spark, folder).potentials.select(
        "outlet_id",
        *PEER_GROUP_KEYS,
        BASE_POTENTIAL_COLUMN,
        "peer_median",
        "own_weight",
        POTENTIAL_COLUMN
    )


def cold_start_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate potential from peers alone for cleaned outlets with no sales history."""
    views = Views.of(spark, folder)
    return potential.estimate_cold_start(views.outlets, views.estimates)


def potential_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report the range and median of potential, and the number of outlets with a peer lift."""
    return diagnostics.summary(Views.of(spark, folder).potentials)


def peer_uplift_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return outlets with a non-negligible peer lift, and the lift in litres."""
    lifted_outlets = diagnostics.find_lifted_outlets(Views.of(spark, folder).potentials)
    return log_violations(lifted_outlets, "outlets lifted by their peers")


def potential_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of base potential, final potential and peer lift."""
    return diagnostics.compute_potential_histograms(Views.of(spark, folder).potentials)


def potential_box_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box-plot statistics of potential per outlet type."""
    return diagnostics.compute_box_stats_by_type(Views.of(spark, folder).potentials)


def potential_vs_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each outlet's potential with its historical mean volume."""
    return diagnostics.compare_with_history(Views.of(spark, folder).potentials)


def potential_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location and potential of each outlet that has both."""
    views = Views.of(spark, folder)
    return diagnostics.build_map_points(views.potentials, views.locations)


def potential_grid_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Sum potential by 0.05-degree grid cell."""
    views = Views.of(spark, folder)
    return diagnostics.aggregate_map_cells(views.potentials, views.locations)


def top_headroom_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 target outlets, ranked by headroom (potential above historical volume)."""
    return diagnostics.rank_by_headroom(Views.of(spark, folder).potentials)


def potential_territory_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up potential by distributor, by province and overall, for supply planning."""
    return diagnostics.rollup_by_territory(Views.of(spark, folder).potentials)


def potential_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Build a full-year plan with each outlet's potential for all twelve months."""
    views = Views.of(spark, folder)
    features = views.features_with([potential.collect_history_by_month()])
    return potential.build_year_plan(features, views.seasons, views.holidays)


def potential_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest potentials estimated from prior years against the last allowed January's actuals."""
    views = Views.of(spark, folder)
    year = views.settings.cleaning.year_range[1]
    month = views.settings.features.target_month
    holdout_lines = views.lines.filter(
        (F.col("year") == year) & (F.col("month") == month)
    )
    return diagnostics.backtest(views.before(year).potentials, holdout_lines)
