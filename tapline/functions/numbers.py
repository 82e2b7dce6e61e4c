"""Numeric helpers shared by the features and the potential model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-6


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, adding `EPSILON` to the denominator to avoid division by zero."""
    return numerator / (denominator + EPSILON)


def clamp(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp the value to [low, high], preserving nulls. Both bounds are optional."""
    clamped = value if low is None else F.greatest(value, F.lit(low))
    clamped = clamped if high is None else F.least(clamped, F.lit(high))
    return F.when(value.isNotNull(), clamped)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round to the given number of decimal places, with ties rounded up.

    A weighted average of two four-decimal numbers often lands on a tie that floating-point error
    shifts slightly. Adding 1e-6 of the last decimal place makes these round up on every platform.
    """
    scale = 10.0**decimals
    return F.floor(value * scale + 0.5 + 1e-6) / scale


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate non-null values into a weighted mean, or null if their weights sum to 0."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def count_distinct_small(value: Column) -> Column:
    """Count the distinct integers in a group. The values must differ by less than 64.

    Each value sets one bit in a 64-bit mask, so months or years are counted without the extra
    shuffle that `count_distinct` needs.
    """
    bitmask = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63))
    return F.coalesce(F.bit_count(F.bit_or(bitmask)), F.lit(0)).cast("long")
