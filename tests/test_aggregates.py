import random
from collections import Counter, defaultdict
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapline.operators import skew
from tapline.operators.aggregates import (
    DistinctCount,
    Mode,
    Quantiles,
    with_group_aggregates,
    aggregate_by_key,
)
from tests.support import force_large_data_plans, assert_same_rows, table

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "p95": 0.95,
    "highest": 1.0,
}
SCHEMA = "key string, value double, label string, weight long"


@pytest.fixture(scope="module")
def grouped_rows():
    """Build wide-ranging, mostly constant, tightly clustered, single-row and all-null groups."""
    rng = random.Random(1)
    values_by_key = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 4) for _ in range(300)],
        None: [5.0] * 50 + [0.0, -0.0, None, nan],
        "crowded": [100 + rng.random() * 1e-9 for _ in range(60)] + [100.01],
        "single": [7.0],
        "blank": [None] * 5,
    }
    return [
        (key, value, rng.choice(["a", "b", "c", None]), rng.randint(1, 4))
        for key, group in values_by_key.items()
        for value in group
    ]


def brute_force_aggregates(rows, weighted):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    for key, members in groups.items():
        weighted_values = [
            (v, w if weighted else 1) for v, _, w in members if v is not None and v == v
        ]
        values = [value for value, weight in weighted_values for _ in range(weight)]
        quantiles = (
            np.quantile(values, list(QUANTILE_LEVELS.values())).tolist()
            if values
            else [None] * len(QUANTILE_LEVELS)
        )
        label_counts = Counter(label for _, label, _ in members if label)
        mode = min(
            label_counts, key=lambda label: (-label_counts[label], label), default=None
        )
        yield (key, *quantiles, len(members), len(label_counts), mode)


def build_all_measures(weight=None):
    quantiles = Quantiles("value", QUANTILE_LEVELS, weight)
    row_count = F.count("*").alias("n")
    return quantiles, row_count, DistinctCount("label", "n_labels"), Mode("label")


@pytest.mark.parametrize("weight", [None, "weight"])
def test_grouped_aggregates_match_brute_force(spark, any_scale, grouped_rows, weight):
    result_df = aggregate_by_key(
        table(spark, SCHEMA, grouped_rows), ["key"], *build_all_measures(weight)
    )
    assert_same_rows(
        result_df, list(brute_force_aggregates(grouped_rows, bool(weight)))
    )


def test_quantile_selection_is_exact_for_nearly_equal_values(spark, grouped_rows):
    clustered_rows = [row for row in grouped_rows if row[0] == "crowded"]
    with force_large_data_plans(spark, hot_rows=3):
        median_df = aggregate_by_key(
            table(spark, SCHEMA, clustered_rows),
            [],
            Quantiles("value", {"median": 0.5}),
        )
        assert median_df.first()[0] == sorted(row[1] for row in clustered_rows)[30]


def test_aggregates_are_exact_when_max_hot_keys_is_exceeded(
    spark, grouped_rows, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    with force_large_data_plans(spark, hot_rows=50):
        split = skew.split_hot_keys(table(spark, SCHEMA, grouped_rows), ["key"])
        assert split.hot_keys.stored.count() > 1
        assert split.regular.groupBy("key").count().filter("count > 50").isEmpty()
        result_df = aggregate_by_key(split, ["key"], *build_all_measures())
        assert_same_rows(
            result_df, list(brute_force_aggregates(grouped_rows, weighted=False))
        )


def test_quantiles_interpolate_and_handle_infinity(spark, any_scale):
    df = table(
        spark, "key int, value double", [(1, v) for v in (1, 2, 4, 10)] + [(2, inf)] * 4
    )
    assert_same_rows(
        aggregate_by_key(df, ["key"], Quantiles("value", {"p90": 0.9})),
        [(1, 8.2), (2, inf)],
    )


def test_global_aggregate_of_empty_input_returns_one_row(spark):
    result_df = aggregate_by_key(table(spark, SCHEMA, []), [], *build_all_measures())
    assert_same_rows(result_df, [(*[None] * len(QUANTILE_LEVELS), 0, 0, None)])


@pytest.mark.parametrize("max_broadcast_rows", [10, 1])
def test_with_group_aggregates_preserves_all_rows(
    spark, any_scale, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rows = [(None, n) for n in range(5)] + [("a", 7), ("a", 9)]
    result_df = with_group_aggregates(
        table(spark, "key string, n int", rows), ["key"], F.max("n").alias("top")
    )
    assert_same_rows(result_df, [(key, n, 9 if key else 4) for key, n in rows])


def test_small_sample_detects_hot_key_with_a_third_of_the_rows(spark):
    df = spark.range(300_000).select(
        F.greatest(F.col("id"), F.lit(100_000)).alias("key")
    )
    with force_large_data_plans(spark, hot_rows=20_000):
        split = skew.split_hot_keys(df, ["key"])
    assert split.hot.distinct().collect() == [(100_000,)]
    assert (split.hot.count(), split.regular.count()) == (100_001, 199_999)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_lookup_join_matches_plain_join(spark, how):
    keys = ["hot"] * 9 + ["unlisted"] * 9 + [None] * 9 + ["a", "b"]
    df = table(spark, "key string, n int", [(key, n) for n, key in enumerate(keys)])
    lookup_df = table(
        spark,
        "key string, name string",
        [("hot", "H"), ("a", "A"), (None, "N"), ("z", "Z")],
    )
    with force_large_data_plans(spark, hot_rows=3):
        assert_same_rows(
            skew.lookup_join(df, lookup_df, ["key"], how),
            df.join(lookup_df, "key", how),
        )
