"""Rule-based model of how many litres each outlet could sell in the target month.

Historical sales are limited by supply, so they can understate demand. The model starts from an
outlet's high-volume sales, applies multipliers for unmet demand, seasonality and capacity, and then
lifts outlets that fall below the median of their peer group (same type and size).
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.config import DEFAULT_SETTINGS, ModelSettings, Settings
from tapline.functions.numbers import clamp, safe_divide, round_half_up
from tapline.operators.aggregates import (
    Quantiles,
    with_group_aggregates,
    aggregate_by_key,
)
from tapline.operators.ordering import with_row_number
from tapline.operators.skew import small_lookup_join
from tapline.plans import features as feature_plans
from tapline.plans.cleaning import OUTLET_KEY
from tapline.plans.features import PEER_GROUP_KEYS
from tapline.sources.scratch import materialize

POTENTIAL_COLUMN = "maximum_monthly_liters"
BASE_POTENTIAL_COLUMN = "potential_before_peer"
DERIVED_FACTORS = ("uncap_mult", "cv_mult", "sku_mult", "reorder_mult")
INPUT_FACTORS = ("seasonality_score", "holiday_uplift", "size_mult", "cooler_mult")
MONTHS = range(1, 13)

# Default values for features that are null or missing from the input table.
FEATURE_DEFAULTS = {
    "jan_weighted_mean": 0.0,
    "jan_max_vol": 0.0,
    "p90_vol": 0.0,
    "mean_monthly_vol": 1.0,
    "ceiling_ratio": 1.5,
    "cv": 0.5,
    "sku06_peer_gap": 0.0,
    "avg_monthly_reorders": 1.0,
    **dict.fromkeys(INPUT_FACTORS, 1.0),
}


def prepare_model_inputs(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the base features used by the model and its reports, and add the peer gap.

    Unused columns are pruned before the table is materialized, so they are never computed.
    """
    used_columns = {*OUTLET_KEY, *PEER_GROUP_KEYS, *FEATURE_DEFAULTS, *extra_columns}
    used_columns |= {
        "distributor_id",
        "n_distinct_months",
        "peer_weight",
        "sku06_mean_vol",
    }
    return feature_plans.with_peer_gap(
        features.drop(*set(features.columns) - used_columns)
    )


def _coalesce_with_defaults(features: DataFrame) -> Mapping[str, Column]:
    available_columns = set(features.columns)
    return {
        name: (
            F.coalesce(name, F.lit(default))
            if name in available_columns
            else F.lit(default)
        )
        for name, default in FEATURE_DEFAULTS.items()
    }


def _weighted_average(
    first_weight: Column | float, first: Column, second: Column
) -> Column:
    return first_weight * first + (1 - first_weight) * second


def with_demand_factors(
    features: DataFrame, model: ModelSettings = DEFAULT_SETTINGS.model
) -> DataFrame:
    """Add `base_demand` and four multipliers that estimate unmet demand from an outlet's history.

    - `base_demand`: a weighted average of the target-month mean and the 90th percentile line
      volume, moved most of the way toward the target-month maximum if that is higher.
    - `uncap_mult`: a high peak-to-mean ratio indicates what the outlet can sell when in stock.
    - `cv_mult`: volatile line volumes suggest inconsistent supply.
    - `sku_mult`: the outlet buys less of the focus SKU than its peers.
    - `reorder_mult`: reorders within a month suggest stockouts.
    """
    inputs = _coalesce_with_defaults(features)
    target_mean = inputs["jan_weighted_mean"]
    target_max = inputs["jan_max_vol"]
    p90 = inputs["p90_vol"]
    mean_volume = inputs["mean_monthly_vol"]

    blended = F.when(
        target_mean > 0, _weighted_average(model.target_month_share, target_mean, p90)
    )
    blended = blended.when(p90 != 0, p90).otherwise(mean_volume)
    peak_ratio = clamp(inputs["ceiling_ratio"], *model.ceiling_ratio_range)
    shortfall = safe_divide(clamp(-inputs["sku06_peer_gap"], low=0.0), mean_volume)
    extra_orders = clamp(
        inputs["avg_monthly_reorders"] - 1, high=model.max_extra_reorders
    )
    base = F.when(
        target_max > blended, _weighted_average(model.peak_share, target_max, blended)
    ).otherwise(blended)
    return features.withColumns(
        {
            "base_demand": base,
            "uncap_mult": 1 + model.uncap_gain * F.log(peak_ratio),
            "cv_mult": 1
            + model.volatility_gain * clamp(inputs["cv"], high=model.max_cv),
            "sku_mult": clamp(
                1 + model.sku_gap_gain * shortfall, high=model.max_sku_mult
            ),
            "reorder_mult": 1 + model.reorder_gain * extra_orders,
        }
    )


def with_base_potential(
    features: DataFrame, model: ModelSettings = DEFAULT_SETTINGS.model
) -> DataFrame:
    """Add `potential_before_peer`: base demand times all factors, floored at the outlet's mean volume."""
    inputs = _coalesce_with_defaults(features)
    factors = [*map(F.col, DERIVED_FACTORS), *(inputs[name] for name in INPUT_FACTORS)]
    estimate = reduce(operator.mul, factors, F.col("base_demand"))
    base_potential = round_half_up(
        F.greatest(estimate, inputs["mean_monthly_vol"]), model.decimals
    )
    return with_demand_factors(features, model).withColumn(
        BASE_POTENTIAL_COLUMN, base_potential
    )


def with_peer_lift(
    scored: DataFrame,
    model: ModelSettings = DEFAULT_SETTINGS.model,
    peer_keys: Sequence[str] = PEER_GROUP_KEYS,
) -> DataFrame:
    """Add `peer_median`, `own_weight` and the final potential, `maximum_monthly_liters`.

    Estimates below the peer median are shrunk toward it, more strongly for outlets with fewer
    months of history. No estimate is lowered. The median is weighted by `peer_weight` if that
    column is present.
    """
    weight = "peer_weight" if "peer_weight" in scored.columns else None
    with_median = with_group_aggregates(
        scored,
        peer_keys,
        Quantiles(BASE_POTENTIAL_COLUMN, {"peer_median": 0.5}, weight),
    )
    base_potential = F.col(BASE_POTENTIAL_COLUMN)
    median = F.col("peer_median")
    own_weight = clamp(
        F.col("n_distinct_months") / model.full_trust_months, high=model.max_own_weight
    )
    lifted = round_half_up(
        _weighted_average(own_weight, base_potential, median), model.decimals
    )
    return with_median.withColumns(
        {
            "own_weight": own_weight,
            POTENTIAL_COLUMN: F.when(base_potential < median, lifted).otherwise(
                base_potential
            ),
        }
    )


def estimate_cold_start(
    outlets: DataFrame,
    estimates: DataFrame,
    model: ModelSettings = DEFAULT_SETTINGS.model,
) -> DataFrame:
    """Assign the peer median to each clean outlet without an estimate, or null if `n_peers` is 0.

    These outlets have no sales history, so they take the median as is and do not contribute to it.
    """
    median = Quantiles(BASE_POTENTIAL_COLUMN, {"peer_median": 0.5}, "peer_weight")
    peer_stats = materialize(
        aggregate_by_key(
            estimates, PEER_GROUP_KEYS, F.count("*").alias("n_peers"), median
        )
    )
    cold_start_outlets = outlets.join(
        estimates.select(*OUTLET_KEY), "outlet_id", "left_anti"
    )
    return small_lookup_join(
        cold_start_outlets, peer_stats, PEER_GROUP_KEYS, null_safe=True
    ).select(
        *OUTLET_KEY,
        *PEER_GROUP_KEYS,
        F.zeroifnull("n_peers").alias("n_peers"),
        round_half_up(F.col("peer_median"), model.decimals).alias(POTENTIAL_COLUMN),
    )


def with_holiday_uplift(
    features: DataFrame, holidays: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the target month's `holiday_uplift`, which is the same for every row."""
    uplift = feature_plans.holiday_uplift(holidays, settings.features).select(
        "holiday_uplift"
    )
    return features.withColumn("holiday_uplift", uplift.scalar())


def score_gold(
    gold: DataFrame, holidays: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each outlet's final potential from a Gold table, which has one row per location."""
    base_potentials = with_base_potential(
        with_holiday_uplift(gold, holidays, settings), settings.model
    )
    potentials = with_peer_lift(base_potentials, settings.model)
    return potentials.groupBy(*OUTLET_KEY).agg(
        F.max(POTENTIAL_COLUMN).alias(POTENTIAL_COLUMN)
    )


def build_submission(
    potentials: DataFrame, template: DataFrame | None = None
) -> DataFrame:
    """Build the submission table, with `row_id` assigned in outlet ID order by default.

    If a template is given, only its outlets are included, in template order. An outlet that appears
    in the template more than once uses its last position.
    """
    predictions = potentials.select(*OUTLET_KEY, POTENTIAL_COLUMN)
    if template is None:
        return with_row_number(predictions, OUTLET_KEY, "row_id")
    positions = template.groupBy(*OUTLET_KEY).agg(F.max("position").alias("position"))
    return with_row_number(
        predictions.join(positions, "outlet_id"), ["position"], "row_id"
    ).drop("position")


def collect_history_by_month(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return an aggregate expression with all twelve months' target-month features for `build_year_plan`."""
    month_structs = []
    for month in MONTHS:
        liters = F.when(F.col("month") == month, F.col("volume_liters"))
        weighted_mean = feature_plans.recency_weighted_mean(liters, settings.features)
        month_structs.append(
            F.struct(
                F.lit(month).alias("target_month"),
                weighted_mean.alias("jan_weighted_mean"),
                F.max(liters).alias("jan_max_vol"),
            )
        )
    return F.array(*month_structs).alias("history_by_month")


def build_year_plan(
    features: DataFrame,
    seasonality: DataFrame,
    holidays: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each outlet's potential per `target_month` from its base features and `history_by_month`."""
    outlet_inputs = prepare_model_inputs(
        features.drop("jan_weighted_mean", "jan_max_vol"), "history_by_month"
    )
    monthly_inputs = outlet_inputs.select("*", F.inline("history_by_month")).drop(
        "history_by_month"
    )
    monthly_holidays = F.broadcast(feature_plans.average_holidays_by_month(holidays))
    uplift = feature_plans.holiday_uplift_factor(
        F.col("mean_holiday_count"), settings.features
    )
    model_inputs = (
        feature_plans.with_seasonality_score(
            monthly_inputs, seasonality, F.col("target_month")
        )
        .join(
            monthly_holidays.withColumnRenamed("month", "target_month"),
            "target_month",
            "left",
        )
        .withColumn("holiday_uplift", uplift)
    )
    base_potentials = with_base_potential(model_inputs, settings.model)
    potentials = with_peer_lift(
        base_potentials, settings.model, ["target_month", *PEER_GROUP_KEYS]
    )
    return potentials.select(*OUTLET_KEY, "target_month", POTENTIAL_COLUMN)
