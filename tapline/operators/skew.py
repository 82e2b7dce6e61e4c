"""Skew handling for joins and aggregations, so that no hot key overloads a single task.

A DataFrame is split in two by key. Regular keys are shuffled by key as usual. Hot keys stay
distributed across all tasks: they are pre-aggregated, and joined by broadcast or, if there are too
many of them, with salting. Every row is in exactly one part, so the split affects only how the work
is distributed, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, StringType

from tapline.session import get_shuffle_partitions, get_task_row_limit
from tapline.sources.scratch import materialize

HOT_KEY_ROWS_CONF = "spark.tapline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 150_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 10_000
MAX_SIEVE_ROWS = 1_000_000

# Expected number of sampled rows for a key at the threshold. A key at twice the threshold is then
# missed with a probability below 1e-14.
_SAMPLES_AT_THRESHOLD = 100

# Partition counts are multiples of this, so each task writes one file of a table with this many
# key buckets.
_PARTITION_COUNT_STEP = 16


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys above the threshold, and the number of salts the largest key needs.

    Up to `MAX_HOT_KEYS` hashes are kept in `listed`. Larger sets are materialized in `stored`.
    """

    n_salts: int
    listed: tuple[int, ...] = ()
    stored: DataFrame | None = None

    def divide(
        self, df: DataFrame, keys: Sequence[str | Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Split a DataFrame into its regular-key rows and its hot-key rows."""
        hashed = df.withColumn("_key_hash", _key_hash(keys))
        if self.stored is None:
            is_hot = F.expr(
                f"_key_hash IN ({', '.join(f'{key_hash}L' for key_hash in self.listed)})"
            )
        else:
            hot_flags, is_hot = self.stored.withColumn(
                "_hot", F.lit(True)
            ), F.isnotnull("_hot")
            hashed = materialize(
                salted_join(hashed, hot_flags, ["_key_hash"], "left", self.n_salts)
            )
        return tuple(
            hashed.filter(predicate).drop("_key_hash", "_hot")
            for predicate in (~is_hot, is_hot)
        )


@dataclass(frozen=True)
class KeySplit:
    """A DataFrame split into regular-key rows and, if there are any, hot-key rows.

    `n_tasks` is the partition count for the regular rows; None lets Spark choose for small inputs.
    `has_large_hot_part` indicates whether the hot rows also need an explicit partition count.
    """

    keys: tuple[str, ...]
    regular: DataFrame
    hot: DataFrame | None = None
    hot_keys: HotKeys | None = None
    is_clustered: bool = False
    n_tasks: int | None = None
    has_large_hot_part: bool = False

    def rows(self) -> DataFrame:
        """Return the union of both parts."""
        return self.regular if self.hot is None else self.regular.unionByName(self.hot)

    def map(self, step: Callable[[DataFrame], DataFrame]) -> "KeySplit":
        """Transform both parts. `step` must preserve the keys and never mix rows across keys."""
        hot = None if self.hot is None else step(self.hot)
        return replace(self, regular=step(self.regular), hot=hot)

    def clustered(self) -> "KeySplit":
        """Repartition the regular rows by key, so that later per-key steps share one shuffle."""
        if self.is_clustered or not self.keys:
            return self
        return replace(self, regular=self._dealt(self.regular), is_clustered=True)

    def merge_copies(self, merge_fn: Callable[[DataFrame], DataFrame]) -> "KeySplit":
        """Cluster by key and apply `merge_fn`, which collapses each set of duplicates into one row.

        A large hot part is split again on all columns, so that it is also partitioned according to
        its size, while heavily duplicated rows are still merged before the shuffle.
        """
        merged = self.clustered().map(merge_fn)
        if not self.has_large_hot_part:
            return merged
        split_by_row = split_hot_keys(self.hot, self.hot.columns).clustered()
        return replace(merged, hot=split_by_row.map(merge_fn).rows())

    def with_hot_part_stored(self) -> "KeySplit":
        """Materialize the hot part before steps that scan it several times."""
        return self if self.hot is None else replace(self, hot=materialize(self.hot))

    def with_key_total(self, column: str, output_col: str) -> "KeySplit":
        """Add the per-key sum of a column to each row."""
        split = self.clustered()
        regular = split.regular.withColumn(
            output_col, F.sum(column).over(Window.partitionBy(*self.keys))
        )
        if self.hot is None:
            return replace(split, regular=regular)
        totals = self.hot.groupBy(*self.keys).agg(F.sum(column).alias(output_col))
        return replace(
            split, regular=regular, hot=self.join_hot(totals, "inner", null_safe=True)
        )

    def join(
        self,
        other: DataFrame,
        how: str,
        null_safe: bool = False,
        is_lookup: bool = True,
    ) -> "KeySplit":
        """Inner, left, semi or anti join. `is_lookup` means `other` has at most one row per key."""
        # Unless both sides are co-partitioned, Spark may shuffle the clustered rows a second time.
        copartitioned = (
            self._dealt(other) if self.is_clustered and self.n_tasks else other
        )
        regular = join_on_keys(self.regular, copartitioned, self.keys, how, null_safe)
        if self.hot is None:
            return replace(self, regular=regular)
        cast_keys = [
            F.col(key).try_cast(self.hot.schema[key].dataType) for key in self.keys
        ]
        _, other_hot = self.hot_keys.divide(other, cast_keys)
        hot = self.join_hot(other_hot, how, null_safe, is_lookup)
        return replace(self, regular=regular, hot=hot)

    def join_hot(
        self, other_hot: DataFrame, how: str, null_safe: bool, is_lookup: bool = True
    ) -> DataFrame:
        """Join the hot part with a DataFrame that contains only hot keys."""
        if is_lookup and self.hot_keys.stored is None:
            return join_on_keys(
                self.hot, F.broadcast(other_hot), self.keys, how, null_safe
            )
        n_salts = self.hot_keys.n_salts
        return broadcast_or_salted_join(
            self.hot, materialize(other_hot), self.keys, how, null_safe, n_salts
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by key. Spark would size partitions by compressed bytes, not memory use."""
        if self.n_tasks is None:
            return df.repartition(*self.keys)
        return df.repartition(self.n_tasks, *self.keys)


def split_hot_keys(
    df: DataFrame | KeySplit, keys: Sequence[str], row_cost: int = 1
) -> KeySplit:
    """Split a DataFrame into regular and hot keys, unless it is already split on these keys.

    Runs one lightweight job on the key columns. Key counts are estimated from a small random
    sample, so very little is shuffled. With no keys, the whole DataFrame is one group. Each row
    counts as `row_cost` rows, to account for rows that are expensive to process.
    """
    keys = tuple(keys)
    if isinstance(df, KeySplit):
        return df if df.keys == keys else split_hot_keys(df.rows(), keys, row_cost)
    threshold = ceil(get_hot_key_threshold(df.sparkSession) / row_cost)
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / threshold)
    sample = df.sample(fraction, seed=0).select(_key_hash(keys).alias("_key_hash"))
    key_counts = sample.rollup("_key_hash").count()
    is_total = F.isnull("_key_hash")
    is_hot = F.col("count") > threshold * fraction
    top_counts = (
        key_counts.filter(is_total | is_hot)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS + 2)
    )
    hot_counts = [row for row in top_counts if row["_key_hash"] is not None]
    n_hot = sum(row["count"] for row in hot_counts)
    n_regular = top_counts[0]["count"] - n_hot if top_counts else 0
    n_tasks = _estimate_partition_count(df.sparkSession, n_regular / fraction)
    if not hot_counts:
        return KeySplit(keys, df, n_tasks=n_tasks)
    n_salts = min(
        ceil(hot_counts[0]["count"] / (threshold * fraction)),
        get_shuffle_partitions(df.sparkSession),
    )
    if len(hot_counts) <= MAX_HOT_KEYS:
        hot_keys = HotKeys(
            n_salts, listed=tuple(row["_key_hash"] for row in hot_counts)
        )
    else:
        hot_keys_df = key_counts.filter(is_hot & ~is_total)
        hot_keys = HotKeys(n_salts, stored=materialize(hot_keys_df.select("_key_hash")))
    regular, hot = hot_keys.divide(df, keys)
    is_large = _estimate_partition_count(df.sparkSession, n_hot / fraction) is not None
    return KeySplit(
        keys, regular, hot, hot_keys, n_tasks=n_tasks, has_large_hot_part=is_large
    )


def repartition_if_large(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition unskewed data by key based on its row count; small inputs are left unchanged."""
    n_partitions = _estimate_partition_count(df.sparkSession, n_rows)
    return df.repartition(n_partitions, *keys) if n_partitions else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame with a lookup table of any size that has one row per key."""
    return split_hot_keys(df, keys).join(lookup_df, how, null_safe).rows()


def small_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Left join a lookup table by broadcast, falling back to `lookup_join` if it is too large."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return join_on_keys(df, F.broadcast(lookup_df), keys, "left", null_safe)
    return lookup_join(df, lookup_df, keys, "left", null_safe)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus some false positives, to reduce a join's shuffle.

    `keys_df` should be materialized. Each of its keys sets three bits in one row of a broadcast
    Bloom filter of bounded size. Exceeding the filter's capacity only raises the false positive
    rate. Key comparison is null-safe.
    """
    n_blocks = min(keys_df.count() // 4 + 1, MAX_SIEVE_ROWS)
    key_hash = _key_hash([F.col(key).try_cast(df.schema[key].dataType) for key in keys])
    block = F.pmod(key_hash, F.lit(n_blocks))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    first, second, third = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_filter = keys_df.groupBy(block.alias("_slot")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (block == F.col("_slot")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def broadcast_or_salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
    n_salts: int | None = None,
) -> DataFrame:
    """Join hot-key rows with a materialized DataFrame: broadcast if it is small, else salted."""
    if other.count() <= MAX_BROADCAST_ROWS:
        return join_on_keys(df, F.broadcast(other), keys, how, null_safe)
    n_salts = n_salts or get_shuffle_partitions(df.sparkSession)
    return salted_join(df, other, keys, how, n_salts, null_safe)


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    n_salts: int,
    null_safe: bool = False,
) -> DataFrame:
    """Join by spreading each key's rows over `n_salts` salts and replicating `other` for each salt.

    The salt must be deterministic across task retries. It is therefore derived from the partition
    ID and the binary, integer and string columns, rather than from random numbers, row order or
    floating-point sums that may differ in the last digit.
    """
    exact_types = (BinaryType, IntegralType, StringType)
    row = F.struct("*")
    exact_cols = [
        row[field.name]
        for field in df.schema
        if isinstance(field.dataType, exact_types)
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *exact_cols), F.lit(n_salts))
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    joined = join_on_keys(
        df.withColumn("_salt", salt), replicated, [*keys, "_salt"], how, null_safe
    )
    return joined.drop("_salt")


def with_key_count(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add the per-key row count to each row. Key comparison is null-safe."""
    split = split_hot_keys(df, keys)
    regular = split.regular.withColumn(
        output_col, F.count("*").over(Window.partitionBy(*keys))
    )
    if split.hot is None:
        return regular
    hot_counts = split.hot.groupBy(*keys).agg(F.count("*").alias(output_col))
    return regular.unionByName(split.join_hot(hot_counts, "inner", null_safe=True))


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left side's key columns and column order."""
    right_keys = {key: f"{key}__right" for key in keys}
    conditions = [
        F.equal_null(key, right_key) if null_safe else F.col(key) == F.col(right_key)
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _estimate_partition_count(spark: SparkSession, n_rows: float) -> int | None:
    min_partitions = n_rows / get_task_row_limit(spark)
    return (
        ceil(min_partitions / _PARTITION_COUNT_STEP) * _PARTITION_COUNT_STEP
        if min_partitions > 2
        else None
    )


def _key_hash(keys: Sequence[str | Column]) -> Column:
    return F.xxhash64(F.lit(0), *keys)
