"""Check the maximum rows per task with auto-broadcast and partition coalescing disabled."""

import pytest
from pyspark.sql import functions as F

from tapline.operators import skew
from tapline.operators.aggregates import Quantiles, aggregate_by_key
from tapline.operators.ordering import replicate_rows
from tapline.operators.radius import sum_within_radius
from tests.support import assert_same_rows

N_ROWS = 120_000


@pytest.mark.parametrize("broadcast_rows", [skew.MAX_BROADCAST_ROWS, 0])
def test_median_of_single_hot_key_is_spread_across_tasks(
    spark, no_task_reads_more_than, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    df = spark.range(0, N_ROWS, 1, 60).withColumn("key", F.lit("giant"))
    with no_task_reads_more_than(N_ROWS / 5):
        median = aggregate_by_key(df, ["key"], Quantiles("id", {"median": 0.5}))
        assert_same_rows(median, [("giant", (N_ROWS - 1) / 2)])


def test_handles_skew_when_hot_key_limit_is_exceeded(
    spark, no_task_reads_more_than, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    key = F.when(F.col("id") < 3, F.col("id") + 10).otherwise(
        F.nullifzero(F.col("id") % 3)
    )
    df = spark.range(N_ROWS + 3).withColumn("key", key)
    lookup_df = spark.range(12).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("name")
    )
    rows_per_hot_key = N_ROWS // 3
    with no_task_reads_more_than(rows_per_hot_key / 2):
        counted_df = skew.with_key_count(df, ["key"], "size")
        assert_same_rows(
            counted_df.groupBy("size").count(), [(rows_per_hot_key, N_ROWS), (1, 3)]
        )
        name_counts = skew.lookup_join(df, lookup_df, ["key"]).groupBy("name").count()
        assert_same_rows(
            name_counts,
            [
                (None, rows_per_hot_key + 1),
                (2, rows_per_hot_key),
                (4, rows_per_hot_key),
                (20, 1),
                (22, 1),
            ],
        )
        assert skew.split_hot_keys(df, ["key"]).clustered().regular.count() == 3


@pytest.mark.parametrize("n_points", [20, 600])
def test_radius_sum_spreads_dense_cell_across_tasks(
    spark, no_task_reads_more_than, n_points
):
    def make_dense_points(n):
        return spark.range(n).selectExpr(
            "7 + id / 1e9 AS latitude", "80e0 AS longitude"
        )

    with no_task_reads_more_than(N_ROWS / 5):
        sums = sum_within_radius(
            make_dense_points(N_ROWS),
            make_dense_points(n_points).selectExpr("*", "1 n"),
            500,
            ["n"],
        )
        assert_same_rows(sums.groupBy("n").count(), [(n_points, N_ROWS)])


def test_replicate_rows_shuffles_only_highly_replicated_rows(
    spark, no_task_reads_more_than
):
    df = spark.range(1000).withColumn(
        "times", F.when(F.col("id") == 0, 250_000).otherwise(2)
    )
    with no_task_reads_more_than(3):
        assert len(replicate_rows(df, "times", "copy").toArrow()) == 250_000 + 2 * 999
