"""Single-linkage clustering of geographic points with a distance threshold.

Space is divided into cubes small enough that all points in a cube are linked, so each cube is one
graph node regardless of its point count. Two nodes are linked if any pair of their points is. Most
node pairs are resolved by their bounding boxes or by one representative point each. Unresolved
pairs are compared point by point if they are sparse, and subdivided if they are dense.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions import sphere
from tapline.operators.components import connected_components
from tapline.operators.skew import lookup_join, split_hot_keys
from tapline.sources.scratch import materialize

MAX_COMPARISONS_PER_PAIR = 1024

_PAIR_SIDES = ("a", "b")
_SPLITS_PER_AXIS = 4


def cluster_by_distance(
    sites: DataFrame,
    max_distance_m: float,
    max_comparisons: int = MAX_COMPARISONS_PER_PAIR,
) -> DataFrame:
    """Add a `cluster` ID shared by sites connected through links of at most `max_distance_m`.

    Every row must have a valid `latitude` and `longitude`. Cluster IDs are arbitrary.
    """
    max_chord = sphere.chord_length(max_distance_m)
    cell_size = 0.999 * max_chord / math.sqrt(3)
    point = sphere.to_cartesian(F.col("latitude"), F.col("longitude"))

    points = materialize(sites.select(point.alias("point")).distinct())
    nodes = materialize(
        _aggregate_cubes(points, cell_size).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    pairs = _find_candidate_pairs(nodes, cell_size, max_chord)
    components = connected_components(
        _find_linked_pairs(pairs, points, cell_size, max_chord, max_comparisons)
    )

    clusters = nodes.join(components, "node", "left").select(
        "cube.cell", F.coalesce("component", "node").alias("cluster")
    )
    sites_with_cell = sites.withColumn("cell", sphere.grid_cell(point, cell_size))
    return lookup_join(sites_with_cell, clusters, ["cell"]).drop("cell")


def _aggregate_cubes(points: DataFrame, cell_size: float) -> DataFrame:
    """Return a `cube` per non-empty cell: cell, count, bounding box and representative `point`."""
    point = F.col("point")
    cubes = points.groupBy(sphere.grid_cell(point, cell_size).alias("cell")).agg(
        F.count("*").alias("n_places"),
        *sphere.bounding_box(point),
        F.min(point).alias("point")
    )
    return cubes.select(F.struct(*cubes.columns).alias("cube"))


def _find_candidate_pairs(
    nodes: DataFrame, cell_size: float, max_chord: float
) -> DataFrame:
    """Pair nodes in neighboring blocks of a coarser grid; the block size bounds the pair count."""
    block_size = 2.001 * (max_chord + cell_size)
    anchor = F.col("cube.low")
    left = nodes.withColumn(
        "block", F.explode(sphere.neighbor_cells(anchor, block_size))
    )
    right = nodes.withColumn("block", sphere.grid_cell(anchor, block_size))
    pairs = left.withColumnsRenamed({"node": "a", "cube": "cube_a"}).join(
        right.withColumnsRenamed({"node": "b", "cube": "cube_b"}), "block"
    )
    return pairs.filter(F.col("a") < F.col("b")).drop("block")


def _find_linked_pairs(
    pairs: DataFrame,
    points: DataFrame,
    cell_size: float,
    max_chord: float,
    max_comparisons: int,
) -> DataFrame:
    """Return the node pairs that have at least one pair of points within `max_chord`."""
    cube_a, cube_b = F.col("cube_a"), F.col("cube_b")
    may_link = (
        sphere.squared_box_distance(cube_a.low, cube_a.high, cube_b.low, cube_b.high)
        <= max_chord**2
    )
    is_linked = sphere.squared_distance(cube_a.point, cube_b.point) <= max_chord**2
    is_sparse = cube_a.n_places <= max_comparisons / cube_b.n_places
    point_cubes = points.select(F.struct("point").alias("cube"))

    edges = []
    while True:
        pairs = materialize(pairs.filter(may_link))
        linked = pairs.filter(is_linked).select(*_PAIR_SIDES).distinct()
        unresolved = pairs.join(linked, list(_PAIR_SIDES), "left_anti")
        point_pairs = _subdivide_pairs(
            unresolved.filter(is_sparse), point_cubes, cell_size
        )
        edges += [linked, point_pairs.filter(is_linked).select(*_PAIR_SIDES)]
        dense_pairs = unresolved.filter(~is_sparse)
        if dense_pairs.isEmpty():
            return reduce(DataFrame.union, edges)
        pairs = _subdivide_pairs(
            dense_pairs,
            _aggregate_cubes(points, cell_size / _SPLITS_PER_AXIS),
            cell_size,
        )
        cell_size /= _SPLITS_PER_AXIS


def _subdivide_pairs(
    pairs: DataFrame, children: DataFrame, cell_size: float
) -> DataFrame:
    """Replace each cube in the pairs with the smaller cubes or individual points it contains."""
    keyed_children = children.select(
        sphere.grid_cell(F.col("cube.point"), cell_size).alias("outer"), "cube"
    )
    children_by_parent = split_hot_keys(keyed_children, ["outer"])
    for cube_col in ("cube_a", "cube_b"):
        keyed_pairs = pairs.withColumn("outer", F.col(cube_col).cell).drop(cube_col)
        expanded = children_by_parent.join(keyed_pairs, "inner", is_lookup=False).rows()
        pairs = expanded.drop("outer").withColumnRenamed("cube", cube_col)
    return pairs
