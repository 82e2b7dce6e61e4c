"""Sums over all points within a radius of each site, without a cross join.

Sites are matched to points by an equi-join on grid cells. Only points in sparse cells are tested
individually. Dense cells are subdivided instead: subcells fully inside a site's radius contribute
their pre-aggregated totals, those fully outside are pruned, and only those on the boundary are
refined further. The result is exact, and the cost per site grows with the number of points near
the boundary rather than the number within the radius. Sites in a hot cell stay distributed across
tasks, and that cell's few points or subcells are replicated to them.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions import sphere
from tapline.operators.skew import lookup_join, split_hot_keys
from tapline.session import get_shuffle_partitions
from tapline.sources.scratch import materialize

COORDINATE_COLUMNS = ("latitude", "longitude")
MAX_POINTS_PER_CELL = 256

# A dense cell is split in four along each axis, so it has at most 64 subcells.
_SPLITS_PER_AXIS = 4

# A site is compared with every point in a cell, so it costs as much as many ordinary rows.
_SITE_COST = 16


def sum_within_radius(
    sites: DataFrame,
    points: DataFrame,
    radius_m: float,
    measures: Sequence[str],
    max_points_per_cell: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Add to each site the sums of `measures` over all points at most `radius_m` away.

    Both DataFrames must have `latitude` and `longitude`. The sums are 0 if no point is in range.
    Rows with invalid coordinates never match.
    """
    max_chord = sphere.chord_length(radius_m)
    cell_size = 2.001 * max_chord
    site, point, low, high = map(F.col, ("site", "point", "low", "high"))
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    lat_lon = [F.col(name) for name in COORDINATE_COLUMNS]
    is_valid = sphere.is_valid_coordinate(*lat_lon)
    cartesian = sphere.to_cartesian(*lat_lon)

    point_totals = materialize(
        points.filter(is_valid).groupBy(cartesian.alias("point")).agg(*sum_exprs)
    )
    distinct_sites = materialize(
        sites.filter(is_valid).select(*COORDINATE_COLUMNS).distinct()
    )
    # Site rows are small but expensive to process, so AQE must not coalesce these partitions.
    probes = (
        distinct_sites.repartition(
            get_shuffle_partitions(sites.sparkSession), *COORDINATE_COLUMNS
        )
        .withColumn("site", cartesian)
        .withColumn("cell", F.explode(sphere.neighbor_cells(site, cell_size)))
    )
    is_in_radius = sphere.squared_distance(site, point) <= max_chord**2
    is_overlapping = sphere.squared_box_distance(site, site, low, high) <= max_chord**2
    is_contained = sphere.squared_max_distance_to_box(site, low, high) <= max_chord**2

    matches = []
    while True:
        point_totals = point_totals.withColumn(
            "cell", sphere.grid_cell(point, cell_size)
        )
        dense_cells = materialize(
            _find_dense_cells(point_totals, cell_size, measures, max_points_per_cell)
        )
        probes_by_cell = split_hot_keys(probes, ["cell"], _SITE_COST)
        if dense_cells.isEmpty():
            matches.append(
                probes_by_cell.join(point_totals, "inner", is_lookup=False)
                .rows()
                .filter(is_in_radius)
            )
            break
        points_by_cell, dense_keys = split_hot_keys(
            point_totals, ["cell"]
        ), dense_cells.select("cell")
        sparse_points, dense_points = (
            points_by_cell.join(dense_keys, how).rows() for how in ("anti", "semi")
        )
        matches.append(
            probes_by_cell.join(sparse_points, "inner", is_lookup=False)
            .rows()
            .filter(is_in_radius)
        )
        subcells = dense_cells.select("cell", F.inline("parts"))
        site_subcells = probes_by_cell.join(subcells, "inner", is_lookup=False).rows()
        matches.append(site_subcells.filter(is_contained))
        on_boundary = site_subcells.filter(is_overlapping & ~is_contained).withColumn(
            "cell", F.col("part")
        )
        probes = materialize(on_boundary.select(*probes.columns))
        point_totals = materialize(dense_points)
        cell_size /= _SPLITS_PER_AXIS

    contributions = reduce(
        DataFrame.union, [df.select(*COORDINATE_COLUMNS, *measures) for df in matches]
    )
    totals = contributions.groupBy(*COORDINATE_COLUMNS).agg(*sum_exprs)
    return lookup_join(sites, totals, COORDINATE_COLUMNS).fillna(0, list(measures))


def _find_dense_cells(
    points: DataFrame, cell_size: float, measures: Sequence[str], max_points: int
) -> DataFrame:
    """Return cells above `max_points` distinct points, with subcell boxes and totals in `parts`."""
    subcell = sphere.grid_cell(F.col("point"), cell_size / _SPLITS_PER_AXIS)
    subcells = points.groupBy("cell", subcell.alias("part")).agg(
        F.count("*").alias("n_points"),
        *sphere.bounding_box(F.col("point")),
        *[F.sum(name).alias(name) for name in measures],
    )
    summary = F.struct("part", "low", "high", *measures)
    cells = subcells.groupBy("cell").agg(
        F.sum("n_points").alias("n_points"), F.collect_list(summary).alias("parts")
    )
    return cells.filter(F.col("n_points") > max_points).drop("n_points")
