"""Aggregations for histograms, box plots, bar and pie charts and heat maps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.lookups import lookup
from tapline.functions.numbers import clamp
from tapline.functions.parsing import finite_or_null
from tapline.operators.aggregates import Quantiles, with_group_aggregates
from tapline.operators.ordering import with_row_number
from tapline.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def compute_histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms of the given columns, each with its own number of bins.

    Returns `measure`, `bin` (1-based), the edges `lo` and `hi`, and `n_values`. Bins span a
    column's finite values, the last bin includes the maximum, and empty bins are included. The
    range of a constant column is padded by 0.5 on each side; a column with no finite values
    produces no rows. The input is scanned twice.
    """
    index, value, low, high = map(F.col, ("index", "value", "low", "high"))
    n_bins = lookup(index, dict(enumerate(bins.values())))
    measure_array = F.array(
        *[finite_or_null(F.col(name).cast("double")) for name in bins]
    )
    values = df.select(F.posexplode(measure_array).alias("index", "value")).filter(
        value.isNotNull()
    )

    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bounds = values.groupBy(index).agg(
        (F.min(value) - padding).alias("low"), (F.max(value) + padding).alias("high")
    )
    bin_id = clamp(
        F.floor((value - low) * n_bins / (high - low)).cast("int") + 1, 1, n_bins
    )
    # `bounds` has one row per measure, so it is safe to broadcast.
    counts = (
        values.join(F.broadcast(bounds), "index")
        .groupBy(index, bin_id.alias("bin"))
        .count()
    )

    def bin_edge(edge_index: Column) -> Column:
        return F.when(edge_index == n_bins, high).otherwise(
            low + (high - low) * edge_index / n_bins
        )

    all_bins = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), n_bins)))
    return all_bins.join(counts, ["index", "bin"], "left").select(
        lookup(index, dict(enumerate(bins))).alias("measure"),
        "bin",
        bin_edge(F.col("bin") - 1).alias("lo"),
        bin_edge(F.col("bin")).alias("hi"),
        F.coalesce("count", F.lit(0)).alias("n_values"),
    )


def classify_outlier(value: Column) -> Column:
    """Return `low` or `high` for a value outside the IQR fences of `q1` and `q3`, else null."""
    q1, q3 = F.col("q1"), F.col("q3")
    fence_offset = IQR_MULTIPLIER * (q3 - q1)
    return F.when(value < q1 - fence_offset, "low").when(
        value > q3 + fence_offset, "high"
    )


def compute_box_stats(
    df: DataFrame, keys: Sequence[str], column: str, count_col: str
) -> DataFrame:
    """Compute the count, exact quartiles, whiskers and number of outliers for each group.

    A whisker ends at the most extreme value within the fences, but never inside the box. The input
    is scanned several times, so pass a materialized DataFrame.
    """
    value = F.col("value")
    values = df.select(*keys, F.col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    with_quartiles = with_group_aggregates(values, keys, Quantiles("value", QUARTILES))
    outlier_side = classify_outlier(value)
    inlier = F.when(outlier_side.isNull(), value)
    return with_quartiles.groupBy(*keys).agg(
        F.count("*").alias(count_col),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.least(F.min(inlier), F.max("q1")).alias("whisker_low"),
        F.greatest(F.max(inlier), F.max("q3")).alias("whisker_high"),
        F.count(outlier_side).alias("n_outliers"),
    )


def compute_share_of_total(
    df: DataFrame, key: str, column: str, total_col: str
) -> DataFrame:
    """Sum a column per non-null key and add its `share_pct` of the total over those keys."""
    non_null_df = df.filter(F.col(key).isNotNull())
    totals = materialize(non_null_df.groupBy(key).agg(F.sum(column).alias(total_col)))
    grand_total = totals.agg(F.sum(total_col)).scalar()
    return totals.withColumn(
        "share_pct", F.try_divide(100 * F.col(total_col), grand_total)
    )


def value_counts(df: DataFrame, columns: Sequence[str], count_col: str) -> DataFrame:
    """Count the occurrences of each non-null value (`label`) in each column (`attribute`).

    `share_pct` and `position` (most frequent first, ties by label) are computed per attribute.
    """
    labels = df.select([F.col(name).cast("string") for name in columns])
    unpivoted = labels.unpivot([], list(columns), "attribute", "label").dropna()
    counts = unpivoted.groupBy("attribute", "label").count()
    ranked = with_row_number(counts, ["attribute", F.desc("count"), "label"], "rank")
    # One row per attribute, so it is safe to broadcast.
    totals = ranked.groupBy("attribute").agg(
        F.sum("count").alias("total"), F.min("rank").alias("first_rank")
    )
    return ranked.join(F.broadcast(totals), "attribute").select(
        "attribute",
        "label",
        F.col("count").alias(count_col),
        (100 * F.col("count") / F.col("total")).alias("share_pct"),
        (F.col("rank") - F.col("first_rank") + 1).cast("int").alias("position"),
    )


def pivot_matrix(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot one row per cell into a matrix with a row per `index_col` and a column per `pivot_col`.

    Tables cannot have column names that differ only in case, so colliding names get a numeric
    suffix. Fails if there are more pivot values than `spark.sql.pivotMaxValues`.
    """
    matrix = (
        df.groupBy(F.col(index_col).alias("_index"))
        .pivot(pivot_col)
        .agg(F.first(value_col))
    )
    column_names: dict[str, str] = {}
    for label in [index_col, *matrix.columns[1:]]:
        name, suffix = label, 1
        while not name or name.lower() in column_names:
            suffix += 1
            name = f"{label}#{suffix}"
        column_names[name.lower()] = name
    return matrix.toDF(*column_names.values())
