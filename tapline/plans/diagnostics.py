"""Diagnostic reports on predicted potential. Input is `with_peer_lift` output, one row per outlet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.config import DEFAULT_SETTINGS, PROVINCES, ModelSettings
from tapline.functions.lookups import lookup
from tapline.operators.aggregates import Quantiles, aggregate_by_key
from tapline.operators.distributions import compute_box_stats, compute_histograms
from tapline.operators.ordering import take_top_n
from tapline.operators.skew import lookup_join
from tapline.plans.cleaning import OUTLET_KEY
from tapline.plans.features import PEER_GROUP_KEYS
from tapline.plans.places import select_primary_locations
from tapline.plans.potential import BASE_POTENTIAL_COLUMN, POTENTIAL_COLUMN

ALL = "ALL"


def _uplift() -> Column:
    return F.col(POTENTIAL_COLUMN) - F.col(BASE_POTENTIAL_COLUMN)


def summary(potentials: DataFrame) -> DataFrame:
    """Return one row with the min, max and median potential and the total and lifted outlet counts."""
    return aggregate_by_key(
        potentials,
        [],
        F.count("*").alias("n_outlets"),
        F.min(POTENTIAL_COLUMN).alias("min_potential"),
        F.max(POTENTIAL_COLUMN).alias("max_potential"),
        Quantiles(POTENTIAL_COLUMN, {"median_potential": 0.5}),
        F.count_if(_uplift() > 0).alias("n_lifted"),
    )


def find_lifted_outlets(
    potentials: DataFrame, model: ModelSettings = DEFAULT_SETTINGS.model
) -> DataFrame:
    """Return the outlets whose peer lift exceeds `noticeable_uplift`, with the uplift in litres."""
    uplifts = potentials.select(
        *OUTLET_KEY, BASE_POTENTIAL_COLUMN, POTENTIAL_COLUMN, _uplift().alias("uplift")
    )
    return uplifts.filter(F.col("uplift") > model.noticeable_uplift)


def compute_potential_histograms(
    potentials: DataFrame, model: ModelSettings = DEFAULT_SETTINGS.model
) -> DataFrame:
    """Compute histograms of potential before and after peer lift, and of uplifts above the threshold."""
    measures = potentials.select(
        F.col(BASE_POTENTIAL_COLUMN).alias("before_peer"),
        F.col(POTENTIAL_COLUMN).alias("after_peer"),
        F.when(_uplift() > model.noticeable_uplift, _uplift()).alias("uplift"),
    )
    return compute_histograms(
        measures, {"before_peer": 80, "after_peer": 80, "uplift": 60}
    )


def compute_box_stats_by_type(potentials: DataFrame) -> DataFrame:
    """Compute box-plot statistics of the potential per outlet type."""
    return compute_box_stats(potentials, ["outlet_type"], POTENTIAL_COLUMN, "n_outlets")


def compare_with_history(potentials: DataFrame) -> DataFrame:
    """Select each outlet's historical mean line volume and its predicted potential."""
    return potentials.select(*OUTLET_KEY, "mean_monthly_vol", POTENTIAL_COLUMN)


def rank_by_headroom(potentials: DataFrame, n: int = 200) -> DataFrame:
    """Return the top `n` outlets by headroom (potential minus mean line volume), largest first."""
    headroom = (F.col(POTENTIAL_COLUMN) - F.col("mean_monthly_vol")).alias("headroom")
    outlets = potentials.select(
        *OUTLET_KEY, *PEER_GROUP_KEYS, "mean_monthly_vol", POTENTIAL_COLUMN, headroom
    )
    return take_top_n(outlets, n, [F.desc("headroom"), "outlet_id"])


def build_map_points(potentials: DataFrame, locations: DataFrame) -> DataFrame:
    """Return every location of each scored outlet, repeating the outlet's full potential on each."""
    return lookup_join(
        locations, potentials.select(*OUTLET_KEY, POTENTIAL_COLUMN), OUTLET_KEY, "inner"
    )


def aggregate_map_cells(
    potentials: DataFrame, locations: DataFrame, cells_per_degree: int = 20
) -> DataFrame:
    """Aggregate the potential per grid cell, counting each outlet once at its primary location."""
    outlet_locations = select_primary_locations(locations).join(potentials, "outlet_id")
    return outlet_locations.groupBy(
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_row"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_col"),
    ).agg(
        F.count("*").alias("n_outlets"),
        F.sum(POTENTIAL_COLUMN).alias("total_potential"),
        F.avg(POTENTIAL_COLUMN).alias("mean_potential"),
        F.max(POTENTIAL_COLUMN).alias("max_potential"),
    )


def rollup_by_territory(potentials: DataFrame) -> DataFrame:
    """Roll up the potential by main distributor, by province and overall; `ALL` marks a subtotal."""
    keys = ("province", "distributor_id")
    distributor = F.col("distributor_id")
    all_label = F.lit(ALL)
    province = lookup(distributor, PROVINCES, "Unmapped")
    levels = [(province, distributor), (province, all_label), (all_label, all_label)]
    territories = F.stack(
        F.lit(len(levels)), *[column for level in levels for column in level]
    )
    return aggregate_by_key(
        potentials.select(territories.alias(*keys), POTENTIAL_COLUMN),
        keys,
        F.count("*").alias("n_outlets"),
        F.sum(POTENTIAL_COLUMN).alias("total_potential"),
        Quantiles(POTENTIAL_COLUMN, {"median_potential": 0.5}),
    )


def backtest(
    potentials: DataFrame,
    held_out_lines: DataFrame,
    model: ModelSettings = DEFAULT_SETTINGS.model,
) -> DataFrame:
    """Compare the predicted potential with actual sales in a held-out month, per peer group."""
    actuals = held_out_lines.groupBy(*OUTLET_KEY).agg(
        F.sum("volume_liters").alias("actual")
    )
    with_actuals = potentials.join(actuals, "outlet_id", "left").fillna(0, "actual")
    residual = F.col("actual") - F.col(POTENTIAL_COLUMN)
    return with_actuals.groupBy(*PEER_GROUP_KEYS).agg(
        F.count("*").alias("n_outlets"),
        F.avg(POTENTIAL_COLUMN).alias("mean_potential"),
        F.avg("actual").alias("mean_actual"),
        F.avg(F.abs(residual)).alias("mean_abs_error"),
        F.count_if(residual > 10.0**-model.decimals).alias("n_exceeded"),
    )
