"""Estimate latent demand from supply-censored monthly sales: a Tobit model with outlet effects.

    ln demand = outlet level + calendar month effect + Gaussian noise
    sales     = min(demand, outlet supply limit)

Supply limits are not recorded, so they are inferred from plateaus: several of an outlet's highest
months at nearly the same volume. These months are right-censored and only bound demand from below.

Spark detects the plateaus and estimates the month effects and pooled variance from uncensored
outlets. Each outlet's level and variance are then fitted by expectation maximisation (EM) in
vectorised batches. An outlet's series is bounded at one value per month of the allowed years,
regardless of its line count.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapline.operators.skew import KeySplit
from tapline.plans.cleaning import OUTLET_KEY
from tapline.sources.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLATEAU_WIDTH = 0.015
MIN_PLATEAU_MONTHS = 3

# Minimum log-likelihood ratio of a band's observed month count against its expected count.
MIN_PLATEAU_EVIDENCE = 4.0

# Weight of the pooled variance prior, in months. Stabilises the fit for short histories.
_PRIOR_MONTHS = 6
_FALLBACK_VARIANCE, _MIN_VARIANCE = 0.25, 1e-4
_MAX_STEPS, _TOLERANCE = 20_000, 1e-7

# Log survival function of the standard normal, tabulated finely enough to interpolate.
_TAIL_GRID = np.linspace(-9, 31, 20_001)
_LOG_TAIL = np.log([math.erfc(z / math.sqrt(2)) / 2 for z in _TAIL_GRID])


def flag_censored_months(months: DataFrame) -> DataFrame:
    """Add the outlet's `supply_limit` and an `is_limited` flag to `profiles.outlet_months` rows.

    A plateau is a narrow volume band containing at least three months, and at least four times as
    many as lie above it. This tolerates outliers above the limit, such as data entry errors.
    The band must also contain significantly more months than the outlet's variance predicts, so
    that outlets with stable sales are not flagged as censored.
    """
    outlet_window = Window.partitionBy(*OUTLET_KEY)
    volume_window = outlet_window.orderBy(F.floor(F.log("total_liters") * 1e4))
    band_width = math.ceil(PLATEAU_WIDTH * 1e4)
    n_in_band = F.count("*").over(volume_window.rangeBetween(-band_width, 0))
    n_above = F.count("*").over(outlet_window) - F.count("*").over(volume_window)
    is_plateau = (n_in_band >= MIN_PLATEAU_MONTHS) & (n_in_band >= 4 * n_above)
    is_plateau &= _plateau_evidence(n_in_band, outlet_window) >= MIN_PLATEAU_EVIDENCE
    bands = months.withColumn(
        "band", F.when(is_plateau, F.struct(n_in_band, "total_liters"))
    )

    limit = F.col("supply_limit")
    liters = F.col("total_liters")
    with_limit = bands.withColumn(
        "supply_limit", F.max("band").over(outlet_window)["total_liters"]
    )
    is_limited = limit.isNotNull() & liters.between(limit * (1 - PLATEAU_WIDTH), limit)
    return with_limit.select(*months.columns, limit, is_limited.alias("is_limited"))


def fit_demand(months: DataFrame | KeySplit) -> DataFrame:
    """Return mean monthly sales and estimated demand for each outlet in `profiles.outlet_months`.

    `log_level` and `log_sigma` are the fitted parameters. `mean_demand_liters` imputes censored
    months with their expected demand, and `unmet_share` is the unserved fraction of that demand.
    An outlet censored in every month is indistinguishable from one with stable demand. `converged`
    reports EM convergence per outlet. Input already split by outlet keeps its partitioning.
    """
    split = months if isinstance(months, KeySplit) else KeySplit(OUTLET_KEY, months)
    outlets = materialize(split.map(_collect_outlet_series).rows())
    month_effects, pooled_variance = _estimate_month_effects(
        outlets.where(F.col("supply_limit").isNull())
    )

    @F.pandas_udf(
        "log_level double, log_sigma double, unmet_liters double, converged boolean"
    )
    def fit_batch(
        liters: pd.Series, month: pd.Series, is_limited: pd.Series
    ) -> pd.DataFrame:
        outlet_idx = np.repeat(np.arange(len(liters)), liters.map(len))
        liters, month, is_limited = (
            np.concatenate(list(c)) for c in (liters, month, is_limited)
        )
        return _fit_outlets(
            outlet_idx, liters, month_effects[month - 1], is_limited, pooled_variance
        )

    series = F.col("series")
    fitted = outlets.withColumn(
        "fit", fit_batch(series.total_liters, series.month, series.is_limited)
    )
    mean_unmet = F.col("fit.unmet_liters") / F.col("n_months")
    mean_demand = F.col("mean_sold_liters") + mean_unmet
    return fitted.select(
        *outlets.drop("mean_log", "series").columns,
        "fit.log_level",
        "fit.log_sigma",
        mean_demand.alias("mean_demand_liters"),
        (mean_unmet / mean_demand).alias("unmet_share"),
        "fit.converged",
    )


def _collect_outlet_series(months: DataFrame) -> DataFrame:
    """Aggregate to one row per outlet, with its flagged months in `series`, sorted by volume."""
    sorted_series = F.sort_array(
        F.collect_list(F.struct("total_liters", "month", "is_limited"))
    )
    return (
        flag_censored_months(months)
        .groupBy(*OUTLET_KEY)
        .agg(
            F.count("*").alias("n_months"),
            F.count_if("is_limited").alias("n_limited_months"),
            F.max("supply_limit").alias("supply_limit"),
            F.avg("total_liters").alias("mean_sold_liters"),
            F.avg(F.log("total_liters")).alias("mean_log"),
            sorted_series.alias("series"),
        )
    )


def _plateau_evidence(n_in_band: Column, outlet_window: WindowSpec) -> Column:
    """Return the log-likelihood ratio for an excess of other months in the band below each month.

    The null model is a normal distribution with the mean and standard deviation of the outlet's
    log volume, evaluated at the band's highest-density point.
    """
    log_liters = F.log("total_liters")
    stddev = F.greatest(
        F.stddev(log_liters).over(outlet_window), F.lit(PLATEAU_WIDTH / 2)
    )
    distance_to_mean = F.abs(
        log_liters - PLATEAU_WIDTH / 2 - F.avg(log_liters).over(outlet_window)
    )
    z = F.greatest(distance_to_mean - PLATEAU_WIDTH / 2, F.lit(0.0)) / stddev
    band_probability = (
        PLATEAU_WIDTH / stddev * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    )
    observed = n_in_band - 1
    expected = (F.count("*").over(outlet_window) - 1) * band_probability
    return F.when(
        observed > expected,
        observed * F.log(F.try_divide(observed, expected)) - observed + expected,
    )


def _estimate_month_effects(uncensored_outlets: DataFrame) -> tuple[np.ndarray, float]:
    """Estimate the effect of each calendar month and the pooled residual variance."""
    deviation = F.log("total_liters") - F.col("mean_log")
    dof_per_row = 1 - 1 / F.col("n_months")
    month_stats = (
        uncensored_outlets.select("mean_log", "n_months", F.inline("series"))
        .groupBy("month")
        .agg(F.avg(deviation), F.var_pop(deviation) * F.count("*"), F.sum(dof_per_row))
        .collect()
    )
    effects, rss, dof = np.zeros(12), 0.0, 0.0
    for month, effect, month_rss, month_dof in month_stats:
        effects[month - 1] = effect
        rss, dof = rss + month_rss, dof + month_dof - 1
    return effects, max(rss / dof, _MIN_VARIANCE) if dof >= 1 else _FALLBACK_VARIANCE


def _normal_survival(z: np.ndarray) -> np.ndarray:
    return np.exp(np.interp(z, _TAIL_GRID, _LOG_TAIL))


def _fit_outlets(
    outlet_idx: np.ndarray,
    liters: np.ndarray,
    month_effects: np.ndarray,
    is_limited: np.ndarray,
    pooled_variance: float,
) -> pd.DataFrame:
    """Fit a batch of concatenated outlet series by EM; `outlet_idx` gives each month's outlet."""
    n_outlets = outlet_idx[-1] + 1
    log_sales = np.log(liters) - month_effects

    def sum_by_outlet(
        indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, values, n_outlets).astype(float)

    # The fit diverges for a fully censored outlet, so treat its lowest month as uncensored.
    n_months = sum_by_outlet(outlet_idx)
    is_lowest = np.diff(outlet_idx, prepend=-1) > 0
    is_censored = is_limited & ~(
        is_lowest & (sum_by_outlet(outlet_idx[~is_limited]) == 0)[outlet_idx]
    )
    uncensored_sum, uncensored_sum_sq = (
        sum_by_outlet(outlet_idx[~is_censored], log_sales[~is_censored] ** p)
        for p in (1, 2)
    )
    censored_idx = outlet_idx[is_censored]
    lower_bounds = log_sales[is_censored]

    level = sum_by_outlet(outlet_idx, log_sales) / n_months
    sigma = np.full(n_outlets, math.sqrt(pooled_variance))
    is_active = np.ones(n_outlets, bool)
    for _ in range(_MAX_STEPS):
        active_idx = censored_idx[is_active[censored_idx]]
        active_bounds = lower_bounds[is_active[censored_idx]]
        z = np.minimum((active_bounds - level[active_idx]) / sigma[active_idx], 30)
        hazard = np.exp(-z * z / 2) / math.sqrt(2 * math.pi) / _normal_survival(z)
        truncated_mean = level[active_idx] + sigma[active_idx] * hazard
        truncated_var = sigma[active_idx] ** 2 * (1 + z * hazard - hazard**2)

        new_level = (
            uncensored_sum + sum_by_outlet(active_idx, truncated_mean)
        ) / n_months
        rss = (
            uncensored_sum_sq
            + sum_by_outlet(active_idx, truncated_mean**2 + truncated_var)
            - n_months * new_level**2
        )
        variance = (rss.clip(0) + _PRIOR_MONTHS * pooled_variance) / (
            n_months + _PRIOR_MONTHS
        )
        delta = np.abs(new_level - level) + np.abs(np.sqrt(variance) - sigma)
        level = np.where(is_active, new_level, level)
        sigma = np.where(is_active, np.sqrt(variance), sigma)
        is_active &= delta > _TOLERANCE
        if not is_active.any():
            break

    z = np.minimum((lower_bounds - level[censored_idx]) / sigma[censored_idx], 30)
    mean_demand = np.exp(
        level[censored_idx] + month_effects[is_censored] + sigma[censored_idx] ** 2 / 2
    )
    conditional_demand = (
        mean_demand * _normal_survival(z - sigma[censored_idx]) / _normal_survival(z)
    )
    unmet = sum_by_outlet(
        censored_idx, (conditional_demand - liters[is_censored]).clip(0)
    )
    result = {
        "log_level": level,
        "log_sigma": sigma,
        "unmet_liters": unmet,
        "converged": ~is_active,
    }
    return pd.DataFrame(result)
