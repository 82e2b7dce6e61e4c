"""Exact grouped aggregations for groups of any size.

Sums and counts benefit from map-side partial aggregation. Quantiles, distinct counts and modes are
holistic: they need all of a group's values. `aggregate_by_key` computes these in a single pass for
groups that fit in one task, and in multiple pre-aggregated passes for hot keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.numbers import nan_to_null
from tapline.operators.selection import interpolate, select_quantiles
from tapline.operators.skew import (
    KeySplit,
    join_on_keys,
    small_lookup_join,
    split_hot_keys,
)
from tapline.sources.scratch import materialize


class HolisticAggregate(ABC):
    """An aggregate that depends on all of a group's values at once."""

    @abstractmethod
    def in_one_task(self) -> list[Column]:
        """Return aggregate expressions for groups known to fit in a single task's memory."""

    @abstractmethod
    def across_tasks(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the keys and the same columns as `in_one_task`, for groups of any size."""


@dataclass(frozen=True)
class Quantiles(HolisticAggregate):
    """Linearly interpolated quantiles, keyed by output column name. Nulls and NaNs are ignored.

    `weight` names an optional column of frequency weights.
    """

    column: str
    levels: Mapping[str, float]
    weight: str | None = None

    def in_one_task(self) -> list[Column]:
        if self.weight:
            percentiles = F.percentile(
                self._value(), list(self.levels.values()), F.col(self.weight)
            )
            return [
                percentiles[index].alias(name) for index, name in enumerate(self.levels)
            ]
        # For many small groups, a sorted list is much cheaper than `percentile`'s hash map.
        sorted_values = F.sort_array(F.collect_list(self._value()))
        quantiles = []
        for name, level in self.levels.items():
            position = (F.size(sorted_values) - 1) * level
            lower, upper = (
                F.get(sorted_values, round_fn(position).cast("int"))
                for round_fn in (F.floor, F.ceil)
            )
            quantiles.append(interpolate(position, lower, upper).alias(name))
        return quantiles

    def across_tasks(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        weight = F.col(self.weight) if self.weight else F.lit(1)
        return select_quantiles(df, keys, self._value(), weight, self.levels)

    def _value(self) -> Column:
        return nan_to_null(F.col(self.column).cast("double"))


@dataclass(frozen=True)
class DistinctCount(HolisticAggregate):
    """The number of distinct non-null values."""

    column: str
    name: str

    def in_one_task(self) -> list[Column]:
        return [F.size(F.collect_set(self.column)).cast("long").alias(self.name)]

    def across_tasks(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.count_distinct(self.column).alias(self.name))


@dataclass(frozen=True)
class Mode(HolisticAggregate):
    """The most frequent non-null value, named after the input column. Ties go to the smallest."""

    column: str

    def in_one_task(self) -> list[Column]:
        return [F.mode(self.column, deterministic=True).alias(self.column)]

    def across_tasks(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        counts = (
            df.filter(F.col(self.column).isNotNull())
            .groupBy(*keys, self.column)
            .count()
        )
        most_frequent = F.min_by(self.column, F.struct(-F.col("count"), self.column))
        return counts.groupBy(*keys).agg(most_frequent.alias(self.column))


Measure = Column | HolisticAggregate


def aggregate_by_key(
    data: DataFrame | KeySplit, keys: Sequence[str], *measures: Measure
) -> DataFrame:
    """Aggregate like `groupBy(keys).agg(measures)`, without collecting a hot key into one task."""
    if all(isinstance(measure, Column) for measure in measures):
        return _aggregate_builtin(data, keys, measures)

    split = split_hot_keys(data, keys)
    regular_agg = (
        split.clustered().regular.groupBy(*keys).agg(*_to_builtin_aggregates(measures))
    )
    if split.hot is None:
        return regular_agg
    if keys:
        return regular_agg.unionByName(
            _aggregate_distributed(split.hot, keys, measures)
        )
    return _aggregate_distributed(split.rows(), keys, measures).select(
        *regular_agg.columns
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *measures: Measure
) -> DataFrame:
    """Add group aggregates to every row, as a skew-safe alternative to an unbounded window."""
    split = split_hot_keys(df, keys)
    group_aggregates = materialize(aggregate_by_key(split, keys, *measures))
    if split.hot is None:
        return join_on_keys(df, group_aggregates, keys, "left", null_safe=True)
    return small_lookup_join(df, group_aggregates, keys, null_safe=True)


def _aggregate_builtin(
    data: DataFrame | KeySplit, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Run a standard aggregation, per part of a split where possible to preserve partitioning."""
    if isinstance(data, DataFrame):
        return data.groupBy(*keys).agg(*aggregates)
    if set(data.keys) <= set(keys):
        return data.map(lambda df: _aggregate_builtin(df, keys, aggregates)).rows()
    return _aggregate_builtin(data.rows(), keys, aggregates)


def _to_builtin_aggregates(measures: Sequence[Measure]) -> list[Column]:
    columns = []
    for measure in measures:
        columns += (
            measure.in_one_task()
            if isinstance(measure, HolisticAggregate)
            else [measure]
        )
    return columns


def _aggregate_distributed(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Compute holistic measures separately and the rest in one pass, then merge them by key."""
    results = [
        m.across_tasks(df, keys) for m in measures if isinstance(m, HolisticAggregate)
    ]
    builtin_aggs = [m for m in measures if isinstance(m, Column)]
    results.append(
        df.groupBy(*keys).agg(*builtin_aggs)
        if builtin_aggs
        else df.select(*keys).distinct()
    )
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), results)
    measure_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[F.first(name, True).alias(name) for name in measure_cols]
    )
