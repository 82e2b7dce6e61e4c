"""Generic data-quality checks.

Each `check_*` function returns the failing rows with all their columns. The predicates are also
exposed as column expressions, so that a set of `ValidationRule`s can be evaluated in one pass.
"""

import logging
import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.numbers import nan_to_null
from tapline.functions.text import matches_prefix
from tapline.operators.ordering import replicate_rows
from tapline.operators.skew import lookup_join, with_key_count
from tapline.sources.scratch import materialize

log = logging.getLogger(__name__)


def without_nan(df: DataFrame) -> DataFrame:
    """Replace every NaN with null. The predicates below assume this has been applied."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: nan_to_null(F.col(name)) for name in float_cols})


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(operator.or_, map(F.isnull, columns), F.lit(False))


def is_out_of_range(column: str, low: float, high: float) -> Column:
    """Return whether the value is strictly outside [low, high]; false for null."""
    value = F.col(column)
    return F.isnotnull(value) & ~value.between(low, high)


def is_malformed(column: str, pattern: str) -> Column:
    """Return whether the value is null or, as a string, does not start with a match of `pattern`."""
    return F.isnull(column) | ~matches_prefix(F.col(column).cast("string"), pattern)


def is_not_in(column: str, allowed: Collection[Any]) -> Column:
    """Return whether the value is null or has no exact match in `allowed`."""
    return F.isnull(column) | ~F.col(column).isin(list(allowed))


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """A rejection reason and its violation condition, which must never evaluate to null."""

    reason: str
    broken: Column


def violates_any_rule(rules: Sequence[ValidationRule]) -> Column:
    """Return whether the row violates at least one rule."""
    return reduce(operator.or_, [rule.broken for rule in rules], F.lit(False))


def filter_valid_rows(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(~violates_any_rule(rules))


def filter_rejected_rows(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return each failing row once, with a `reasons` array in rule order."""
    reasons = F.array_compact(
        F.array(*[F.when(rule.broken, rule.reason) for rule in rules])
    )
    return df.filter(violates_any_rule(rules)).withColumn("reasons", reasons)


def build_reject_log(
    df: DataFrame,
    rules: Sequence[ValidationRule],
    dataset: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return `columns`, `reject_reason` and `source_dataset` for each row and violated rule."""
    return filter_rejected_rows(df, rules).select(
        *(columns or df.columns),
        F.explode_outer("reasons").alias("reject_reason"),
        F.lit(dataset).alias("source_dataset"),
    )


def check_nulls(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows in which a required column is null or NaN."""
    return without_nan(df).filter(any_null(required_cols))


def check_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Return rows whose value is strictly outside [low, high]; null and NaN pass."""
    return without_nan(df).filter(is_out_of_range(column, low, high))


def check_format(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return rows whose value is null or does not start with a match of the regex."""
    return without_nan(df).filter(is_malformed(column, pattern))


def check_allowed_values(
    df: DataFrame, column: str, allowed: Collection[Any]
) -> DataFrame:
    """Return rows whose value is null or not in `allowed` (case- and whitespace-sensitive)."""
    return without_nan(df).filter(is_not_in(column, allowed))


def check_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence. Nulls compare equal."""
    with_counts = with_key_count(without_nan(df), keys, "_key_rows")
    return with_counts.filter(F.col("_key_rows") > 1).drop("_key_rows")


def check_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return all but one copy of each set of rows that are identical in every column."""
    duplicate_counts = (
        without_nan(df).groupBy(*df.columns).agg((F.count("*") - 1).alias("_surplus"))
    )
    return replicate_rows(
        duplicate_counts.filter(F.col("_surplus") > 0), "_surplus", "_copy"
    ).drop("_copy")


def check_foreign_key(
    df: DataFrame,
    keys: Sequence[str],
    parent_df: DataFrame,
    parent_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return rows whose key is missing from `parent_df`, using null-safe equality."""
    parent_keys_df = (
        without_nan(parent_df.select(*(parent_keys or keys))).toDF(*keys).distinct()
    )
    return lookup_join(
        without_nan(df), parent_keys_df, keys, "left_anti", null_safe=True
    )


def log_violations(violations: DataFrame, description: str) -> DataFrame:
    """Materialize the violations, log their count and return them."""
    materialized = materialize(violations)
    log.info("%s: %d", description, materialized.count())
    return materialized
