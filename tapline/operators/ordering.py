"""Row numbering, selection and replication without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.session import get_shuffle_partitions
from tapline.sources.scratch import materialize

# `monotonically_increasing_id` stores the row's index within its partition in the lowest 33 bits.
_ROW_BITS = 33
_COPIES_PER_CHUNK = 100_000


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Prepend a column of consecutive row numbers in the given order, starting at 1.

    Each task numbers one sorted range partition. The partitions are materialized so that a retry
    cannot change their boundaries. Each is then offset by the sizes of the preceding partitions,
    which requires collecting only one count per partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    row_number = partition_offset + F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def take_top_n(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """Return the first `n` rows in the given order, with a 1-based `position`."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(n).select(position.alias("position"), *df.columns)
    )


def sample_deterministic(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Uniformly sample exactly `n` rows from distinct input rows, or all if there are fewer.

    The sample depends only on the seed and the row values, not on row order or partitioning.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), *df.columns), *df.columns).limit(n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key; nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times (at least once), numbering copies from 1 in `index_col`.

    Only rows with a very large count are shuffled, in chunks, so many tasks generate their copies.
    """
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    count = F.col(count_col)
    chunks = df.withColumn(
        index_col, F.explode(F.sequence(F.lit(1), count, chunk_size))
    )
    repartitioned = chunks.filter(count > chunk_size).repartition(
        get_shuffle_partitions(df.sparkSession)
    )
    copy_index = F.explode(
        F.sequence(F.col(index_col), F.least(F.col(index_col) + chunk_size - 1, count))
    )
    return (
        chunks.filter(count <= chunk_size)
        .union(repartitioned)
        .withColumn(index_col, copy_index)
        .drop(count_col)
    )
