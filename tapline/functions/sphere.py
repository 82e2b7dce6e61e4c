"""Spherical geometry using Earth-centred Cartesian coordinates in metres.

Chord length increases with great-circle distance, so a radius check needs no per-pair
trigonometry, and a 3D grid has no discontinuity at the poles or the antimeridian. Points and
grid cells are structs of `x`, `y` and `z`; a bounding box is a pair of `low` and `high` corners.
"""

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def _build_xyz_struct(component_fn: Callable[[str], Column]) -> Column:
    return F.struct(*[component_fn(axis).alias(axis) for axis in AXES])


def _sum_of_squares(component_fn: Callable[[str], Column]) -> Column:
    x, y, z = (F.pow(component_fn(axis), 2) for axis in AXES)
    return x + y + z


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are in range. Returns false for NaN and null for null."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    phi = F.radians(latitude)
    lam = F.radians(longitude)
    unit_vector = {
        "x": F.cos(phi) * F.cos(lam),
        "y": F.cos(phi) * F.sin(lam),
        "z": F.sin(phi),
    }
    return _build_xyz_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_M)


def chord_length(great_circle_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length in metres."""
    if great_circle_m <= 0:
        raise ValueError(f"the distance must be positive, not {great_circle_m}")
    angle = min(great_circle_m / EARTH_RADIUS_M, math.pi)
    return 2 * EARTH_RADIUS_M * math.sin(angle / 2)


def squared_distance(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance between two points."""
    return _sum_of_squares(lambda axis: a[axis] - b[axis])


def squared_box_distance(
    a_low: Column, a_high: Column, b_low: Column, b_high: Column
) -> Column:
    """Return the squared minimum distance between two bounding boxes, or 0 if they overlap."""
    return _sum_of_squares(
        lambda axis: F.greatest(
            a_low[axis] - b_high[axis], b_low[axis] - a_high[axis], F.lit(0.0)
        )
    )


def squared_max_distance_to_box(point: Column, low: Column, high: Column) -> Column:
    """Return the squared distance from a point to the farthest corner of a bounding box."""
    return _sum_of_squares(
        lambda axis: F.greatest(point[axis] - low[axis], high[axis] - point[axis])
    )


def bounding_box(point: Column) -> list[Column]:
    """Return aggregate expressions for the `low` and `high` corners of the points' bounding box."""
    return [
        _build_xyz_struct(lambda axis: F.min(point[axis])).alias("low"),
        _build_xyz_struct(lambda axis: F.max(point[axis])).alias("high"),
    ]


def grid_cell(point: Column, cell_size: float) -> Column:
    """Return the point's grid cell. Grids whose cell sizes differ by a power of 2 nest exactly."""
    return _build_xyz_struct(lambda axis: F.floor(point[axis] / cell_size))


def neighbor_cells(point: Column, cell_size: float) -> Column:
    """Return an array of the eight cells covering all points closer than half of `cell_size`."""
    min_cell = {axis: F.floor(point[axis] / cell_size - 0.5) for axis in AXES}
    axis_indices = [
        (index.alias(axis), (index + 1).alias(axis)) for axis, index in min_cell.items()
    ]
    return F.array(*[F.struct(*cell) for cell in product(*axis_indices)])
