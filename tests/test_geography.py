import math
import random
from collections import defaultdict

import pytest

from tapline.operators.components import connected_components
from tapline.operators.linkage import cluster_by_distance
from tapline.operators.radius import sum_within_radius
from tapline.plans import places
from tapline.sources import schemas
from tests.support import assert_same_rows, collect_rows, table

PLACES_SCHEMA = "latitude double, longitude double, n long"


def haversine_metres(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[:2], *b[:2]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def make_random_places(seed, points_per_area):
    """Generate numbered points in a town, two dense areas, across the antimeridian and at the pole."""
    rng = random.Random(seed)
    coords = []
    for _ in range(points_per_area):
        coords += [
            (rng.gauss(7, 0.004), rng.gauss(80, 0.004)),
            (rng.gauss(7, 0.0001), rng.gauss(80, 0.0001)),
            (rng.gauss(8, 0.00003), rng.gauss(81 + rng.choice([0, 0.00102]), 0.00003)),
            (rng.gauss(-17, 0.002), rng.choice([-1, 1]) * (180 - rng.random() * 0.004)),
            (90 - rng.random() * 0.006, rng.uniform(-180, 180)),
        ]
    return [(*coord, index) for index, coord in enumerate(coords + coords[:1] * 10)]


def partition(pairs):
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return {frozenset(group) for group in groups.values()}


def brute_force_clusters(members, is_linked):
    clusters = []
    for member in members:
        linked = [c for c in clusters if any(is_linked(member, other) for other in c)]
        clusters = [c for c in clusters if c not in linked] + [
            frozenset({member}).union(*linked)
        ]
    return set(clusters)


@pytest.mark.parametrize("max_points_per_cell", [256, 12])
def test_sum_within_radius_matches_brute_force(spark, max_points_per_cell):
    sites = make_random_places(1, 30) + [(0.0, 0.0, -1)]
    points = make_random_places(2, 60)
    invalid_points = [(None, 80.0, -2), (7.0, 440.0, -3)]
    weights_df = table(spark, PLACES_SCHEMA, points + invalid_points).withColumnRenamed(
        "n", "weight"
    )
    result = sum_within_radius(
        table(spark, PLACES_SCHEMA, sites + invalid_points),
        weights_df,
        500,
        ["weight"],
        max_points_per_cell,
    )
    expected = [
        (s[2], sum(p[2] for p in points if haversine_metres(s, p) <= 500))
        for s in sites
    ]
    assert_same_rows(result.select("n", "weight"), expected + [(-2, 0), (-3, 0)])


def test_radius_boundary_has_millimetre_precision(spark):
    degrees_per_metre = 180 / math.pi / 6_371_000
    points = [
        (7 + metres * degrees_per_metre, 80.0, n)
        for metres, n in ((499.999, 1), (500.001, 2))
    ]
    site_df = table(spark, "latitude double, longitude double", [(7, 80)])
    assert (
        sum_within_radius(
            site_df, table(spark, PLACES_SCHEMA, points), 500, ["n"]
        ).first()["n"]
        == 1
    )


@pytest.mark.parametrize("max_comparisons", [1024, 2])
def test_cluster_by_distance_matches_brute_force(spark, max_comparisons):
    sites = make_random_places(4, 40)
    result = cluster_by_distance(
        table(spark, PLACES_SCHEMA, sites), 100, max_comparisons
    ).select("n", "cluster")
    expected = brute_force_clusters(
        range(len(sites)), lambda a, b: haversine_metres(sites[a], sites[b]) <= 100
    )
    assert partition(collect_rows(result)) == expected


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(60)]
    star = [(n, 100) for n in range(101, 150)]
    edges_df = table(spark, "a long, b long", [*chain, *star, *star, (200, 200)])
    components = partition(
        collect_rows(connected_components(edges_df, edges_per_task=50))
    )
    assert components == {frozenset(range(61)), frozenset(range(100, 150))}


def test_neighbour_mean_keeps_precision_for_very_large_outlet(spark):
    totals = [("giant", 1e15), ("small", 0.003), ("remote", 5)]
    coordinates = [
        ("giant", 7, 80),
        ("small", 7, 80),
        ("small", 9, 81),
        ("remote", 9, 81),
    ]
    result = places.benchmark_against_neighbours(
        table(spark, "outlet_id string, total_liters double", totals),
        table(spark, schemas.COORDINATES, coordinates),
    )
    assert_same_rows(
        result.select("outlet_id", "n_neighbours", "neighbour_mean_liters"),
        [("giant", 1, 0.003), ("small", 1, 1e15), ("remote", 0, None)],
    )
