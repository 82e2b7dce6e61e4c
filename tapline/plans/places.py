"""Geospatial outlet features: nearby points of interest, neighbour benchmarks and clusters."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.operators.aggregates import with_group_aggregates
from tapline.operators.linkage import cluster_by_distance
from tapline.operators.radius import COORDINATE_COLUMNS, sum_within_radius
from tapline.plans.cleaning import OUTLET_KEY
from tapline.sources.scratch import materialize

WALKING_RADIUS_M = 500.0
CLUSTER_DISTANCE_M = 100.0

# Maps each point-of-interest (POI) category to a map tag key and a regex to search for in its value.
POI_CATEGORIES = {
    "poi_schools": ("amenity", "school|college|university"),
    "poi_hospitals": ("amenity", "hospital|clinic|pharmacy"),
    "poi_bus_stops": ("highway", r"\Abus_stop\z"),
    "poi_fuel": ("amenity", r"\Afuel\z"),
    "poi_worship": ("amenity", "place_of_worship"),
    "poi_markets": ("shop", "supermarket|convenience|marketplace"),
    "poi_tourism": ("tourism", "hotel|guest_house|attraction"),
}


def select_primary_locations(locations: DataFrame) -> DataFrame:
    """Select one location per outlet: the southernmost, with ties going to the westernmost."""
    primary_locations = locations.groupBy(*OUTLET_KEY).agg(
        F.min(F.struct(*COORDINATE_COLUMNS)).alias("site")
    )
    return primary_locations.select(*OUTLET_KEY, "site.*")


def with_poi_counts(
    locations: DataFrame,
    pois: DataFrame,
    radius_m: float = WALKING_RADIUS_M,
    categories: Mapping[str, tuple[str, str]] = POI_CATEGORIES,
) -> DataFrame:
    """Add the count of POIs within the radius per category, or null for rows without coordinates."""
    matches = {
        name: F.try_element_at("tags", F.lit(tag)).rlike(pattern)
        for name, (tag, pattern) in categories.items()
    }
    matching_pois = pois.filter(reduce(operator.or_, matches.values())).select(
        *COORDINATE_COLUMNS,
        *[F.when(match, 1).otherwise(0).alias(name) for name, match in matches.items()],
    )
    poi_counts = sum_within_radius(locations, matching_pois, radius_m, list(categories))
    has_location = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return poi_counts.withColumns(
        {name: F.when(has_location, F.col(name)) for name in categories}
    )


def benchmark_against_neighbours(
    totals: DataFrame, locations: DataFrame, radius_m: float = WALKING_RADIUS_M
) -> DataFrame:
    """Compare each located outlet's `total_liters` with the mean of other outlets within the radius."""
    sites = materialize(totals.join(select_primary_locations(locations), "outlet_id"))
    liters = F.col("total_liters")
    # Sum the integer and fractional parts separately. This avoids losing floating-point precision
    # when a wholesaler's own volume is subtracted from a sum that includes much smaller neighbours.
    own_values = {
        "outlets": F.lit(1),
        "whole": F.floor(liters),
        "fraction": liters - F.floor(liters),
    }
    radius_sums = sum_within_radius(
        sites, sites.withColumns(own_values), radius_m, list(own_values)
    )
    neighbour_sums = {name: F.col(name) - value for name, value in own_values.items()}
    neighbour_mean = F.try_divide(
        neighbour_sums["whole"] + neighbour_sums["fraction"], neighbour_sums["outlets"]
    )
    return radius_sums.select(
        *OUTLET_KEY,
        liters,
        neighbour_sums["outlets"].alias("n_neighbours"),
        neighbour_mean.alias("neighbour_mean_liters"),
        F.try_divide(liters, neighbour_mean).alias("volume_ratio"),
    )


def cluster_outlets(
    outlets: DataFrame, locations: DataFrame, max_distance_m: float = CLUSTER_DISTANCE_M
) -> DataFrame:
    """Group nearby outlets, such as shopping streets and markets, by single-linkage clustering.

    Each cluster is identified by its smallest outlet ID.
    """
    sites = materialize(
        select_primary_locations(locations).join(outlets, "outlet_id", "left_semi")
    )
    assignments = materialize(
        cluster_by_distance(sites, max_distance_m).select(*OUTLET_KEY, "cluster")
    )
    cluster_id = F.min("outlet_id").alias("cluster_id")
    cluster_size = F.count("*").alias("cluster_size")
    return with_group_aggregates(
        assignments, ["cluster"], cluster_id, cluster_size
    ).drop("cluster")
