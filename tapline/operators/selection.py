"""Exact quantiles for groups that are too large to sort or to fit in one task.

A quantile needs the values at two ranks. Each pass counts a group's values per bucket, using
map-side aggregation, and keeps the bucket that contains a target rank. That bucket is the rank's
bracket, and the next pass splits it into finer buckets. Once a bracket is small, each distinct
value gets its own bucket and the rank is resolved. A few hundred million rows per group take two
passes, and each additional pass supports 4,096 times as many.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.operators.skew import get_hot_key_threshold, broadcast_or_salted_join
from tapline.sources.scratch import materialize

# The initial buckets are logarithmic because the value range is not yet known.
_BUCKETS_PER_LOG_UNIT = 512
_BUCKETS_PER_BRACKET = 4096


def interpolate(position: Column, lower: Column, upper: Column) -> Column:
    """Linearly interpolate the value at a fractional rank from those at the two adjacent ranks."""
    fraction = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def select_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    weight: Column,
    levels: Mapping[str, float],
) -> DataFrame:
    """Return the keys and one column per quantile level for each group with a non-null value.

    `weight` is an integer frequency weight. Null keys form their own group.
    """
    values = df.select(
        F.struct(F.lit(0).alias("_any"), *keys).alias("group"),
        value.alias("value"),
        weight.alias("weight"),
    ).filter(F.col("value").isNotNull())

    is_small = (F.col("n_rows") <= get_hot_key_threshold(df.sparkSession)) | (
        F.col("lo") == F.col("hi")
    )
    brackets = materialize(_build_initial_brackets(values, list(levels.values())))
    while not brackets.filter(~is_small).isEmpty():
        brackets = materialize(_narrow_brackets(values, brackets, is_small))
    rank_values = _narrow_brackets(values, brackets, is_small)

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col("lo")))

    quantiles = []
    for name, level in levels.items():
        position = _fractional_rank(level)
        quantile = interpolate(
            position, value_at_rank(F.floor(position)), value_at_rank(F.ceil(position))
        )
        quantiles.append(quantile.alias(name))
    per_group = rank_values.groupBy("group", "total").agg(*quantiles)
    return per_group.select(*[F.col("group")[key].alias(key) for key in keys], *levels)


def _fractional_rank(level: float) -> Column:
    """Return the zero-based fractional rank of a quantile level."""
    return (F.col("total") - 1) * level


def _build_initial_brackets(values: DataFrame, levels: Sequence[float]) -> DataFrame:
    value = F.col("value")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    ranks = [
        round_fn(_fractional_rank(level))
        for level in levels
        for round_fn in (F.floor, F.ceil)
    ]
    buckets = (
        _aggregate_buckets(values, "group", bucket)
        .withColumn("total", F.sum("weight").over(Window.partitionBy("group")))
        .withColumn("rank", F.explode(F.array_distinct(F.array(*ranks))))
    )
    return _filter_buckets_containing_rank(buckets)


def _narrow_brackets(
    values: DataFrame, brackets: DataFrame, is_small: Column
) -> DataFrame:
    value = F.col("value")
    lo = F.col("lo")
    hi = F.col("hi")
    target = F.struct("group", "total", "rank", F.col("before").alias("before_bracket"))
    joined = broadcast_or_salted_join(
        values, brackets.withColumn("wanted", target), ["group"], "inner"
    )
    bucket = F.when(is_small, value).otherwise(
        F.floor((value - lo) / (hi - lo) * _BUCKETS_PER_BRACKET)
    )
    buckets = _aggregate_buckets(
        joined.filter(value.between(lo, hi)), "wanted", bucket
    ).select("wanted.*", "*")
    weight_before = F.col("before_bracket") + F.col("before")
    return _filter_buckets_containing_rank(buckets.withColumn("before", weight_before))


def _aggregate_buckets(values: DataFrame, group_col: str, bucket: Column) -> DataFrame:
    """Compute each bucket's size, min and max, and the weight of the lower buckets in its group."""
    buckets = values.groupBy(group_col, bucket.alias("slot")).agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("n_rows"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(group_col).orderBy("slot")
    )
    return buckets.withColumn("before", cumulative_weight - F.col("weight"))


def _filter_buckets_containing_rank(buckets: DataFrame) -> DataFrame:
    contains_rank = (F.col("rank") - F.col("before")).between(0, F.col("weight") - 1)
    return buckets.filter(contains_rank).select(
        "group", "total", "rank", "before", "n_rows", "lo", "hi"
    )
