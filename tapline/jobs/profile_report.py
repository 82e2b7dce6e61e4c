"""Data profiling job that writes one table per chart of sales, outlets and seasonality."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tapline.jobs.run_reports import row_counts
from tapline.models.anomalies import flag_anomalies
from tapline.operators.distributions import pivot_matrix
from tapline.plans import diagnostics, features, profiles
from tapline.plans.views import Views
from tapline.session import map_concurrently
from tapline.sources import files
from tapline.sources.scratch import materialize, scope

TableBuilders = dict[str, Callable[[], DataFrame]]


def write_profiles(views: Views, report_folder: str) -> DataFrame:
    """Overwrite the profile tables in the folder and return their names and row counts.

    The inputs are cleaned once, so all tables describe the same data.
    """
    get_builders = partial(_profile_tables, views, views.lines, report_folder)
    return _write_tables(views, get_builders, report_folder)


def write_model_diagnostics(views: Views, report_folder: str) -> DataFrame:
    """Overwrite the potential model's diagnostic tables and return their row counts."""
    return _write_tables(
        views, partial(_diagnostic_tables, views, views.potentials), report_folder
    )


def _profile_tables(
    views: Views, sales: DataFrame, report_folder: str
) -> TableBuilders:
    lines, outlets = map_concurrently(
        sales.sparkSession, materialize, [sales, views.outlets]
    )
    stats = materialize(profiles.monthly_stats(lines))
    return {
        "outlet_anomalies": lambda: flag_anomalies(stats),
        "volume_box_by_distributor": lambda: profiles.compute_volume_box_stats(lines),
        "volume_histograms": lambda: profiles.compute_volume_histograms(lines),
        "volume_bill_sample": lambda: profiles.sample_volume_and_bill(lines),
        "monthly_volume_trend": lambda: profiles.compute_monthly_trend(lines),
        "sku_volume_share": lambda: profiles.compute_sku_shares(lines),
        "distributor_profile": lambda: profiles.profile_distributors(lines),
        "province_volume_share": lambda: profiles.compute_province_shares(lines),
        "province_month_volume": lambda: profiles.sum_liters_by_province_month(lines),
        "demand_censoring_stats": lambda: stats,
        "outlet_mix": lambda: profiles.compute_outlet_mix(outlets),
        "outlet_histograms": lambda: profiles.compute_outlet_histograms(outlets, stats),
        "cooler_box_by_size": lambda: profiles.compute_cooler_box_stats(outlets),
        "outlet_geo_volume": lambda: profiles.build_outlet_map(
            views.locations, outlets, lines
        ),
        "seasonality_pivot": lambda: write_season_matrix(views.seasons, report_folder),
        "holidays_by_month": lambda: features.average_holidays_by_month(views.holidays),
    }


def _diagnostic_tables(views: Views, scored_df: DataFrame) -> TableBuilders:
    potentials = materialize(scored_df)
    model_settings = views.settings.model
    return {
        "potential_summary": lambda: diagnostics.summary(potentials),
        "potential_histograms": lambda: diagnostics.compute_potential_histograms(
            potentials, model_settings
        ),
        "peer_uplift_effect": lambda: diagnostics.find_lifted_outlets(
            potentials, model_settings
        ),
        "potential_vs_history": lambda: diagnostics.compare_with_history(potentials),
        "potential_box_by_type": lambda: diagnostics.compute_box_stats_by_type(
            potentials
        ),
        "potential_geo": lambda: diagnostics.build_map_points(
            potentials, views.locations
        ),
    }


def write_season_matrix(seasons: DataFrame, report_folder: str) -> DataFrame:
    """Write mean seasonality scores as a month-by-distributor pivot and return them in long format."""
    scores_df = profiles.average_seasonality_scores(seasons)
    matrix_df = pivot_matrix(scores_df, "month", "distributor_id", "mean_score")
    _write_table(matrix_df, files.join(report_folder, "seasonality_matrix"))
    return scores_df


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_tables(
    views: Views, get_builders: Callable[[], TableBuilders], folder: str
) -> DataFrame:
    """Write the tables, release the materialized intermediates and return the row counts."""
    spark = views.outlets.sparkSession

    def build_and_write(name: str) -> DataFrame:
        return _write_table(builders[name](), files.join(folder, name))

    with scope(spark):
        builders = get_builders()
        written_dfs = map_concurrently(spark, build_and_write, builders)
    return row_counts(
        {(name,): df for name, df in zip(builders, written_dfs)}, ["table_name"]
    )
