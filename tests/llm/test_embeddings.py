import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapline.llm import nearest, polytope
from tests.llm.corpus import brute_force_component_ids, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, table

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<float>", rows)
    )


def clustered(n_clusters, cluster_size, dimensions, noise):
    rng = np.random.default_rng(1)
    centres = np.repeat(
        rng.standard_normal((n_clusters, dimensions)), cluster_size, axis=0
    )
    return (centres + noise * rng.standard_normal(centres.shape)).astype(np.float32)


def similar_pairs_mask(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("magnitude", [0.004, 1, 1e5])
def test_top_inner_products_match_brute_force(spark, magnitude):
    vectors = clustered(20, 15, 6, 0.2) * np.float32(magnitude)
    vectors[40:50] = vectors[0]
    quantized = [[math.floor(256 * float(x)) for x in vector] for vector in vectors]
    expected = []
    for query_id in range(0, 300, 20):
        scores = [
            (-math.sumprod(quantized[query_id], quantized[i]), i)
            for i in range(300)
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)
        ]

    df = make_embeddings_df(
        spark,
        [*enumerate(vectors.tolist()), *zip(range(400, 500, 20), INVALID_VECTORS)],
    )
    is_query = F.col("vec_id") % 20 == 0
    result_df = nearest.top_inner_products(df, is_query, shard_rows=120, block_rows=8)
    assert_same_rows(result_df, expected)


def test_top_inner_products_handle_edge_cases_and_duplicates(spark):
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [2.0]),
        (1, [1.0]),
        (2, []),
        (3, [1e30]),
    ]
    rows.append((None, [9.0]))
    result_df = nearest.top_inner_products(
        make_embeddings_df(spark, rows), F.col("vec_id") == 0
    )
    assert_same_rows(result_df, [(0, 1, 1, 2 * 256 * 256), (0, 2, 2, 0)])
    assert (
        collect_rows(
            nearest.top_inner_products(make_embeddings_df(spark, []), F.lit(True))
        )
        == []
    )


def test_pivots_prune_most_candidates_on_clustered_vectors():
    vectors = np.floor(256 * polytope._l2_normalize(clustered(40, 100, 16, 0.05)))
    distances = nearest.pivot_distances(
        vectors, nearest.select_farthest_pivots(vectors, 24)
    )
    shard = nearest.PivotTable(np.arange(4000), vectors, distances)
    for query_id in range(0, 4000, 100):
        scores = np.delete(vectors @ vectors[query_id], query_id)
        top_k = shard.best(query_id, vectors[query_id], distances[query_id], 5)
        assert [score for _, score in top_k] == sorted(scores)[::-1][:5]
    assert shard.n_scored < 0.1 * 40 * 4000


def test_clusters_match_brute_force(spark, any_scale):
    vectors = np.vstack([clustered(1, 150, 24, 0.05), clustered(60, 3, 24, 0.1)[3:]])
    vectors[10:30] = vectors[0]
    is_similar = similar_pairs_mask(vectors)
    component_ids = brute_force_component_ids(
        range(len(vectors)), lambda a, b: is_similar[a, b]
    )
    expected = [
        (i, is_similar[i].sum().item(), min_id, i == min_id)
        for i, min_id in enumerate(component_ids)
    ]
    edge_case_rows = list(
        enumerate([*INVALID_VECTORS, [], [0.0, -0.0], [0.0, -0.0]], start=1000)
    )

    df = make_embeddings_df(spark, [*enumerate(vectors.tolist()), *edge_case_rows])
    result_df = polytope.cluster_embeddings(df, slice_rows=40)
    assert_same_rows(result_df, expected + [(i, 0, i, True) for i, _ in edge_case_rows])


def test_high_recall_near_threshold_without_false_positives(spark):
    vectors = clustered(300, 8, 64, 0.33)
    expected_degrees = similar_pairs_mask(vectors).sum(axis=1)
    result_df = polytope.cluster_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    degrees = np.array([row[1] for row in sorted(collect_rows(result_df))])
    assert 4000 < expected_degrees.sum() < 12_000
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.99 * expected_degrees.sum()


@pytest.mark.parametrize("n_vectors", [1000, 10**6, 10**9])
def test_lsh_tuning_maintains_recall_at_any_dataset_size(n_vectors):
    hasher = polytope.tune_hash(n_vectors, 64, 0.9, 0.99, 3, seed=5)
    vectors = clustered(1000, 2, 64, 0.33)
    a, b = np.nonzero(np.triu(similar_pairs_mask(vectors)))
    buckets = hasher.buckets(vectors)
    collisions = (buckets[a] == buckets[b][..., :1]) | (
        buckets[b] == buckets[a][..., :1]
    )
    assert collisions.any(axis=(1, 2)).mean() >= 0.98
    assert n_vectors / math.prod(2 * axes for axes in hasher.axes) <= 128


def test_clustering_handles_duplicates_null_ids_and_shorter_vectors(spark):
    rows = [(1, [3.0, 0.1]), (1, [3.0, 0.1]), (None, [1e30]), (2, [0.0, 1e-40])]
    expected = [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (2, 0, 2, True)]
    assert_same_rows(
        polytope.cluster_embeddings(make_embeddings_df(spark, rows)), expected
    )
    assert (
        collect_rows(polytope.cluster_embeddings(make_embeddings_df(spark, []))) == []
    )


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = [[(-1) ** (i & j).bit_count() / 4 for j in range(16)] for i in range(16)]
    assert np.allclose(polytope.hadamard_transform(np.eye(16)), matrix)
