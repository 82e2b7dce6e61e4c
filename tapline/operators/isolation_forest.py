"""Isolation forest anomaly scores (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Random splits isolate an anomalous row sooner than a normal one. Each tree's rows are sampled by
hash, the trees are fitted in parallel, and every task scores its own rows against the broadcast
forest. A tree fitted on 256 rows has at most 256 leaves, so model size is independent of the input.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module's functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each tree is a complete binary tree in level order: node i has children 2i + 1 and 2i + 2.
_TREE_SCHEMA = (
    "tree int, features array<int>, cuts array<double>, path_lengths array<double>"
)


def with_anomaly_scores(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    n_trees: int = 100,
    rows_per_tree: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Add an `anomaly_score` in (0, 1], which is higher for rows that are easier to isolate.

    `key` must be unique and the features non-null. The input is scanned three times, so pass a
    materialized DataFrame. The result depends on the seed and the data, not on row order or
    partitioning.
    """
    n_rows = df.count()
    sample_size = min(rows_per_tree, n_rows)
    if sample_size < 2:
        return df.withColumn("anomaly_score", F.lit(0.5))

    # Cast to single precision to drop the low-order digits, which vary with summation order.
    point = F.struct(*[F.col(name).cast("float").alias(name) for name in features])
    max_depth = math.ceil(math.log2(sample_size))

    def fit_tree(candidates_pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(candidates_pdf["tree"].iloc[0])
        sample = candidates_pdf.nsmallest(sample_size, "ticket")[
            list(features)
        ].to_numpy(float)
        rng = np.random.default_rng([seed, tree_id])
        return pd.DataFrame([(tree_id, *_build_tree(sample, max_depth, rng))])

    candidates = _sample_tree_candidates(
        df.select(key, point.alias("point")), n_rows, sample_size, n_trees, seed
    )
    trees = sorted(
        candidates.groupBy("tree").applyInPandas(fit_tree, _TREE_SCHEMA).collect()
    )
    forest = df.sparkSession.sparkContext.broadcast(
        [tuple(np.array(field) for field in tree[1:]) for tree in trees]
    )

    @F.pandas_udf("double")
    def score(points: pd.DataFrame) -> pd.Series:
        matrix = np.ascontiguousarray(points.to_numpy(float))
        mean_path = (
            sum(
                _compute_path_lengths(matrix, max_depth, *tree) for tree in forest.value
            )
            / n_trees
        )
        return pd.Series(2 ** (-mean_path / _expected_path_length(sample_size)))

    return df.withColumn("anomaly_score", score(point))


def _sample_tree_candidates(
    points: DataFrame, n_rows: int, sample_size: int, n_trees: int, seed: int
) -> DataFrame:
    """Oversample candidate rows for each tree, keeping those with the lowest sort key (`ticket`).

    Rows are placed on a hash ring and each tree takes an arc from its own offset, so a row's few
    trees can be computed directly. A margin of ten standard deviations makes an undersized sample
    practically impossible, while limiting the shuffle to a few hundred rows per tree.
    """
    arc_length = n_trees * min(
        (sample_size + 10 * math.sqrt(sample_size) + 50) / n_rows, 1.0
    )
    position = (F.xxhash64(F.lit(seed), points.columns[0]) / 2.0**64 + 0.5) * n_trees
    first = F.floor(position - arc_length) + 1
    last = F.floor(position)
    sampled = points.where(first <= last).withColumn(
        "start", F.explode(F.sequence(first, last))
    )
    tree_id = F.pmod("start", F.lit(n_trees)).cast("int")
    return sampled.select(
        tree_id.alias("tree"), (position - F.col("start")).alias("ticket"), "point.*"
    )


def _expected_path_length(n: int) -> float:
    """Return the expected number of additional splits needed to isolate one of `n` rows."""
    if n <= 2:
        return max(n - 1.0, 0.0)
    return 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def _build_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each internal node's split feature and threshold, and each leaf's path length.

    A branch that terminates early keeps infinite thresholds, which route rows to its leftmost leaf.
    """
    n_internal = 2**max_depth - 1
    features = np.zeros(n_internal, np.int32)
    thresholds = np.full(n_internal, np.inf)
    path_lengths = np.zeros(n_internal + 1)
    stack = [(0, 0, sample)]
    while stack:
        node, depth, node_rows = stack.pop()
        mins = node_rows.min(axis=0)
        maxs = node_rows.max(axis=0)
        splittable = np.flatnonzero(mins < maxs)
        if depth == max_depth or not splittable.size:
            leftmost_leaf = (node + 1) * 2 ** (max_depth - depth) - 1 - n_internal
            path_lengths[leftmost_leaf] = depth + _expected_path_length(len(node_rows))
            continue
        feature = features[node] = splittable[rng.integers(splittable.size)]
        thresholds[node] = min(
            rng.uniform(mins[feature], maxs[feature]),
            np.nextafter(maxs[feature], -np.inf),
        )
        right_mask = node_rows[:, feature] > thresholds[node]
        stack.append((2 * node + 1, depth + 1, node_rows[~right_mask]))
        stack.append((2 * node + 2, depth + 1, node_rows[right_mask]))
    return features, thresholds, path_lengths


def _compute_path_lengths(
    matrix: np.ndarray,
    max_depth: int,
    features: np.ndarray,
    thresholds: np.ndarray,
    path_lengths: np.ndarray,
) -> np.ndarray:
    """Return each row's path length in one tree, using a vectorized level-by-level traversal."""
    flat = matrix.ravel()
    row_offsets = np.arange(len(matrix)) * matrix.shape[1]
    nodes = np.zeros(len(matrix), np.intp)
    for _ in range(max_depth):
        nodes = (
            2 * nodes + 1 + (flat[row_offsets + features[nodes]] > thresholds[nodes])
        )
    return path_lengths[nodes - len(thresholds)]
