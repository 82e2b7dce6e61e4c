from pyspark.sql import functions as F

from tapline.operators import ordering
from tests.support import assert_same_rows, collect_rows, session_settings, table


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("text"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ordering.with_row_number(df, [F.desc("text")], "row_id")
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df,
        list(enumerate(sorted(map(str, range(3000)), reverse=True), start=1)),
    )


def test_with_row_number_handles_empty_input(spark):
    assert ordering.with_row_number(spark.range(0), ["id"], "row_id").collect() == []


def test_take_top_n_includes_rank(spark):
    df = table(spark, "n int", [(2,), (None,), (9,), (5,)])
    assert_same_rows(ordering.take_top_n(df, 2, [F.desc("n")]), [(1, 9), (2, 5)])


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(4000)
    sample = collect_rows(ordering.sample_deterministic(df, 400, seed=42))
    assert len(set(sample)) == 400
    assert 155 < sum(row_id < 2000 for (row_id,) in sample) < 245
    assert (
        collect_rows(ordering.sample_deterministic(df.repartition(3), 400, seed=42))
        == sample
    )
    assert collect_rows(ordering.sample_deterministic(df, 400, seed=43)) != sample
    assert ordering.sample_deterministic(spark.range(5), 400, seed=42).count() == 5


def test_get_latest_per_key_ranks_nulls_lowest_and_breaks_ties_by_next_column(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        ("b", None, 1, "z"),
    ]
    latest_df = ordering.get_latest_per_key(
        table(spark, "k string, t int, id int, v string", rows), ["k"], ["t", "id"]
    )
    assert_same_rows(latest_df, [("a", 1, 2, None), ("b", None, 1, "z")])


def test_replicate_rows_spreads_large_counts_across_partitions(spark):
    counts_df = table(
        spark, "key string, times long", [("many", 1_000_001), ("one", 1)]
    )
    replicated_df = ordering.replicate_rows(counts_df, "times", "copy").withColumn(
        "task", F.spark_partition_id()
    )
    summary_df = replicated_df.groupBy("key").agg(
        F.count("*"), F.sum("copy"), F.max("task") > F.min("task")
    )
    assert_same_rows(
        summary_df,
        [("many", 1_000_001, sum(range(1_000_002)), True), ("one", 1, 1, False)],
    )
