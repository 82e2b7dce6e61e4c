"""Geospatial queries: nearby points of interest, neighbouring outlets and site clusters."""

from pyspark.sql import DataFrame, SparkSession

from tapline.jobs import layers
from tapline.operators.radius import COORDINATE_COLUMNS
from tapline.plans import places, profiles
from tapline.plans.features import PEER_GROUP_KEYS
from tapline.plans.views import Views
from tapline.sources.lakehouse import Lakehouse


def poi_radius_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count points of interest in seven categories within 500 metres of each cleaned location."""
    views = Views.of(spark, folder)
    return layers.write_poi_counts(
        views.locations, views.raw("pois"), Lakehouse.fresh(spark)
    )


def gold_with_poi(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Gold table, enrich it with nearby POI counts and return the main columns."""
    views = Views.of(spark, folder)
    lake = Lakehouse.fresh(spark)
    gold = lake.write(views.gold, "gold", layers.GOLD_TABLE)
    enriched = layers.write_gold_with_poi(gold, views.raw("pois"), lake)
    return enriched.select(
        "outlet_id",
        *PEER_GROUP_KEYS,
        "total_volume",
        *COORDINATE_COLUMNS,
        *places.POI_CATEGORIES
    )


def neighbour_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark each outlet's volume against the other outlets within 500 metres."""
    views = Views.of(spark, folder)
    return places.benchmark_against_neighbours(
        profiles.compute_outlet_totals(views.sales), views.locations
    )


def outlet_site_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find shopping streets and markets as connected components, linking outlets within 100 metres."""
    views = Views.of(spark, folder)
    return places.cluster_outlets(views.outlets, views.locations)
