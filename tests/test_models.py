import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapline.models import anomalies, censoring, forecast, segments, sizes
from tapline.plans import profiles
from tapline.plans.profiles import PATTERN_FEATURES
from tapline.plans.views import Views
from tapline.queries import models as queries
from tapline.queries import sql
from tapline.sources.schemas import OUTLET_MASTER
from tapline.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    make_sales_df,
    sample_data_dir,
    table,
    write_inputs,
)

STATS_SCHEMA = (
    "outlet_id string, mean_vol double, max_vol double, cv double, n_months long"
)
MONTHLY_SCHEMA = "outlet_id string, year int, month int, total_liters double"


@pytest.fixture(scope="module")
def views(spark):
    return Views.of(spark, sample_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def stats(views):
    return materialize(profiles.monthly_stats(views.sales))


def reference_isolation_depths(points, rng):
    """Return each point's path length in one isolation tree, using the standard recursion."""

    def split_node(sample, indices, depth):
        splittable_axes = [
            axis for axis in range(sample.shape[1]) if np.ptp(sample[:, axis]) > 0
        ]
        if depth == 8 or not splittable_axes:
            depths[indices] = depth + 2 * sum(1 / n for n in range(2, len(sample) + 1))
            return
        axis = rng.choice(splittable_axes)
        threshold = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        split_node(
            sample[sample[:, axis] <= threshold],
            indices[points[indices, axis] <= threshold],
            depth + 1,
        )
        split_node(
            sample[sample[:, axis] > threshold],
            indices[points[indices, axis] > threshold],
            depth + 1,
        )

    depths = np.zeros(len(points))
    split_node(rng.choice(points, 256, replace=False), np.arange(len(points)), 0)
    return depths


def test_anomaly_ranking_matches_reference_isolation_forest_regardless_of_partitioning(
    stats,
):
    flagged_df = anomalies.flag_anomalies(stats)
    result = flagged_df.toPandas()
    points = result[list(PATTERN_FEATURES)].to_numpy(float)
    rng = np.random.default_rng(0)
    total_depth = pd.Series(
        sum(reference_isolation_depths(points, rng) for _ in range(100))
    )
    assert result["anomaly_score"].rank().corr((-total_depth).rank()) > 0.9
    is_above_p95 = result["anomaly_score"] > result["anomaly_score"].quantile(0.95)
    assert (result["anomaly"] == np.where(is_above_p95, -1, 1)).all()
    assert result.loc[result["mean_vol"].idxmax(), "anomaly"] == -1
    assert_same_rows(anomalies.flag_anomalies(stats.repartition(3)), flagged_df)


def test_identical_outlets_are_not_anomalies_and_share_a_segment(spark):
    identical_df = table(
        spark, STATS_SCHEMA, [(f"OUT_{n}", 5, 5, None, 1) for n in range(9)]
    )
    assert set(
        collect_rows(anomalies.flag_anomalies(identical_df).select("anomaly"))
    ) == {(1,)}
    mixed_df = identical_df.union(
        table(spark, STATS_SCHEMA, [("large", 90, 99, 0.2, 12)])
    )
    result = segments.assign_segments(mixed_df).select("mean_vol", "segment")
    assert set(collect_rows(result)) == {(5.0, 1), (90.0, 2)}


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_k_means_cost(points, rng):
    centroids = rng.choice(points, 1)
    while len(centroids) < 6:
        min_sq_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == n].mean(axis=0) for n in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_segments_are_compact_ordered_and_deterministic(stats):
    segments_df = segments.assign_segments(stats)
    result = segments_df.toPandas()
    features = np.column_stack(
        [np.log1p(result[["mean_vol", "max_vol"]]), result[["cv", "n_months"]]]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result["segment"].to_numpy() - 1
    distances = squared_distances(
        points, np.array([points[labels == n].mean(axis=0) for n in range(6)])
    )
    rng = np.random.default_rng(0)
    best_cost = min(reference_k_means_cost(points, rng) for _ in range(10))
    assert distances[np.arange(len(labels)), labels].sum() < 1.15 * best_cost
    assert (distances.argmin(axis=1) == labels).mean() > 0.97
    assert result.groupby("segment")["mean_vol"].mean().is_monotonic_increasing
    assert_same_rows(segments.assign_segments(stats.repartition(3)), segments_df)


def test_size_predictions_beat_majority_class_baseline_without_label_leakage(views):
    master_df = views.raw("outlet_master")
    sales_df = materialize(views.valid_sales.rows())
    predictions_df = sizes.predict_outlet_sizes(master_df, sales_df)
    result = predictions_df.toPandas().set_index("subset")
    majority_class = result.loc["train", "outlet_size"].mode()[0]
    baseline = (result.loc["test", "outlet_size"] == majority_class).mean()
    assert sizes.compute_holdout_accuracy(predictions_df) > baseline + 0.1
    assert result.loc["missing", "outlet_size"].isna().all()

    is_held_out = F.col("outlet_id").rlike("[05]$") & (F.col("outlet_size") == "Small")
    relabelled_df = master_df.withColumn(
        "outlet_size", F.when(is_held_out, "Large").otherwise(F.col("outlet_size"))
    )
    new_predictions_df = sizes.predict_outlet_sizes(relabelled_df, sales_df)
    assert_same_rows(
        new_predictions_df.drop("outlet_size"), predictions_df.drop("outlet_size")
    )


def test_forecast_beats_seasonal_naive_baseline_without_target_year_leakage(views):
    monthly_df = materialize(profiles.outlet_months(views.sales))
    forecasts_df = forecast.forecast_january(monthly_df, 2025)
    model_error, naive_error = forecast.compute_rmsle(forecasts_df)
    assert model_error < 0.8 * naive_error
    history_only_forecasts_df = forecast.forecast_january(
        monthly_df.where(F.col("year") < 2025), 2025
    )
    assert_same_rows(
        history_only_forecasts_df.drop("actual_liters"),
        forecasts_df.drop("actual_liters"),
    )


def test_size_model_handles_high_cardinality_outlet_types(spark):
    size_labels = ["Small", "Medium", "Large", "Extra Large"]
    master = [
        (f"OUT_{n:05}", size_labels[n % 61 % 4], "1", f"Type {n % 61}")
        for n in range(1220)
    ]
    predictions_df = sizes.predict_outlet_sizes(
        table(spark, OUTLET_MASTER, master), make_sales_df(spark, [])
    )
    assert sizes.compute_holdout_accuracy(predictions_df) == 1


def compute_forecasts(spark, n_outlets, years, liters_fn):
    rows = [
        (f"OUT_{outlet}", year, month, float(liters_fn(outlet, year, month)))
        for outlet, year, month in product(range(n_outlets), years, range(1, 13))
    ]
    result = forecast.forecast_january(table(spark, MONTHLY_SCHEMA, rows), 2025)
    return dict(collect_rows(result.select("outlet_id", "forecast_liters")))


def test_forecast_is_stable_when_one_outlet_is_added(spark):
    def monthly_liters(outlet, year, month):
        return (80 + outlet) * (2 if month == 1 else 1)

    before, after = (
        compute_forecasts(spark, n, [2023, 2024], monthly_liters)["OUT_0"]
        for n in (29, 30)
    )
    assert before == pytest.approx(after, rel=0.005) and after == pytest.approx(
        160, rel=0.1
    )


def test_forecast_extrapolates_trend_without_january_training_examples(spark):
    forecasts = compute_forecasts(
        spark, 200, [2024], lambda outlet, _, month: (1 + outlet % 2) * 2**month
    )
    assert 1.5 * 2**12 < forecasts["OUT_0"] < 1.25 * 2**13


def test_forecast_trains_on_all_prior_januaries(spark):
    def forecast_with(peak):
        def monthly_liters(outlet, year, month):
            return peak if outlet > 0 and (year, month) == (2023, 1) else 100

        return compute_forecasts(spark, 40, range(2021, 2025), monthly_liters)["OUT_0"]

    assert forecast_with(peak=400) > 1.1 * forecast_with(peak=100)


@pytest.mark.parametrize("sigma", [0.05, 0.1, 0.2, 0.4])
def test_supply_limit_detection_has_low_false_positive_rate(spark, sigma):
    liters = np.exp(np.random.default_rng(1).normal(5, sigma, (600, 36)))
    rows = [
        (str(i), 2023 + n // 12, n % 12 + 1, value)
        for (i, n), value in np.ndenumerate(liters)
    ]
    censored_df = censoring.flag_censored_months(
        table(spark, MONTHLY_SCHEMA, rows)
    ).where("is_limited")
    assert censored_df.select("outlet_id").distinct().count() < 0.05 * 600


def test_fitted_multipliers_match_line_level_weighted_least_squares(spark):
    input_dir = sample_data_dir("sf0.01")
    lines = run_sql(
        sql.build_table_statement("calibration_lines"), input_dir
    ).to_pandas()
    sqrt_weights = np.sqrt(lines.pop("weight").to_numpy())
    targets = lines.pop("log_liters")
    design_matrix = lines.assign(constant=1).to_numpy(float) * sqrt_weights[:, None]
    fitted = np.exp(np.linalg.lstsq(design_matrix, targets * sqrt_weights)[0]).tolist()
    assumed = [0.8, 1.35, 1.65, 1.06, 0.8, 1.15, 1.3, 1.02]
    expected = list(zip(lines.columns, (lines != 0).sum().tolist(), assumed, fitted))
    assert_same_rows(queries.multiplier_calibration(spark, input_dir), expected)


def test_terms_without_observations_are_not_fitted(spark, tmp_path):
    result = queries.multiplier_calibration(spark, write_inputs(tmp_path))
    assert collect_rows(result.select("n_lines", "fitted_mult")) == [(0, None)] * 8


def test_censored_fit_recovers_latent_demand(spark):
    rng = np.random.default_rng(5)
    rows = []
    ground_truth = []
    for outlet in range(200):
        log_mean = rng.uniform(3, 7)
        is_limited = outlet < 60
        demand = np.exp(
            log_mean
            + 0.2 * np.sin(np.arange(36) * math.pi / 6)
            + rng.normal(0, 0.4, 36)
        )
        supply_limit = (
            math.exp(log_mean) * rng.uniform(0.99, 1, 36) if is_limited else math.inf
        )
        sold = np.minimum(demand, supply_limit)
        rows += [
            (str(outlet), 2023 + n // 12, n % 12 + 1, liters)
            for n, liters in enumerate(sold)
        ]
        ground_truth.append((str(outlet), is_limited, demand.mean()))

    fit = censoring.fit_demand(table(spark, MONTHLY_SCHEMA, rows)).toPandas()
    fit = fit.merge(
        pd.DataFrame(ground_truth, columns=["outlet_id", "is_limited", "demand"])
    )
    censored = fit[fit["is_limited"]]
    uncensored = fit[~fit["is_limited"]]
    assert (
        censored["supply_limit"].notna().all()
        and uncensored["supply_limit"].notna().mean() < 0.05
    )
    assert (censored["mean_sold_liters"] / censored["demand"]).mean() < 0.85
    assert (
        censored["mean_demand_liters"] / censored["demand"]
    ).mean() == pytest.approx(1, abs=0.03)
    assert (censored["mean_demand_liters"] / censored["demand"] - 1).abs().mean() < 0.07
    assert fit["log_sigma"].mean() == pytest.approx(0.4, abs=0.03)
    assert uncensored["unmet_share"].mean() < 0.005
    assert fit["converged"].all()


MODEL_QUERIES = [
    queries.outlet_anomalies,
    queries.outlet_segments,
    queries.outlet_size_imputation,
    queries.january_volume_forecast,
    queries.censored_demand_fit,
]


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_models_handle_edge_case_rows(spark, odd_folder, query):
    result = query(spark, odd_folder).toPandas()
    assert len(result) > 25 and result["outlet_id"].is_unique
    assert result.iloc[:, -1].notna().all()


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_models_handle_empty_input(spark, tmp_path, query):
    assert query(spark, write_inputs(tmp_path)).collect() == []
