import random
from math import inf, nan

import numpy as np

from tapline.operators import distributions
from tests.support import assert_same_rows, table


def test_histograms_match_numpy(spark):
    rng = random.Random(3)
    values = [rng.lognormvariate(0, 1) for _ in range(500)]
    df = table(spark, "v double", [(value,) for value in (*values, None, nan, inf)])
    counts, edges = (array.tolist() for array in np.histogram(values, bins=40))
    expected = [
        ("v", n + 1, edges[n], edges[n + 1], count) for n, count in enumerate(counts)
    ]
    assert_same_rows(distributions.compute_histograms(df, {"v": 40}), expected)


def test_histograms_handle_bin_edges_and_constant_or_all_null_columns(spark):
    df = table(
        spark, "steps int, same int, none int", [(n, 3, None) for n in (0, 1, 2)]
    )
    assert_same_rows(
        distributions.compute_histograms(df, {"steps": 2, "same": 2, "none": 5}),
        [
            ("steps", 1, 0.0, 1.0, 1),
            ("steps", 2, 1.0, 2.0, 2),
            ("same", 1, 2.5, 3.0, 0),
            ("same", 2, 3.0, 3.5, 3),
        ],
    )


def test_box_plot_whiskers_never_end_inside_the_iqr(spark, any_scale):
    groups = {"plain": [1, 2, 3, 4, 7], "far": [0, 0, 0, 100], "alone": [5, None]}
    df = table(
        spark,
        "key string, v int",
        [(key, v) for key, values in groups.items() for v in values],
    )
    assert_same_rows(
        distributions.compute_box_stats(df, ["key"], "v", "n"),
        [
            ("plain", 5, 2.0, 3.0, 4.0, 1.0, 7.0, 0),
            ("far", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1),
            ("alone", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
        ],
    )


def test_share_of_total_excludes_null_keys(spark):
    df = table(
        spark, "key string, v double", [("a", 1), ("a", 2), ("b", 1), (None, 96)]
    )
    shares_df = distributions.compute_share_of_total(df, "key", "v", "total")
    assert_same_rows(shares_df, [("a", 3.0, 75.0), ("b", 1.0, 25.0)])


def test_value_counts_are_ranked_per_column(spark):
    df = table(spark, "x string, y int", [("b", 1), ("a", 1), ("Z", 1), ("b", None)])
    assert_same_rows(
        distributions.value_counts(df, ["x", "y"], "n"),
        [
            ("x", "b", 2, 50.0, 1),
            ("x", "Z", 1, 25.0, 2),
            ("x", "a", 1, 25.0, 3),
            ("y", "1", 3, 100.0, 1),
        ],
    )


def test_pivot_column_names_are_unique_ignoring_case(spark):
    rows = [(1, "A", 1), (1, "a", 2), (2, "month", 3), (2, "A", 4)]
    df = table(spark, "month int, name string, v double", rows)
    pivot_df = distributions.pivot_matrix(df, "month", "name", "v")
    assert pivot_df.columns == ["month", "A", "a#2", "month#2"]
    assert_same_rows(pivot_df, [(1, 1.0, 2.0, None), (2, 4.0, None, 3.0)])
