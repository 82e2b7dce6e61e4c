"""Connected components by randomised contraction.

Nodes are ranked by hash. Each task computes the components of its local edges, and every node is
then merged into the lowest-ranked node it was connected to in any task. Even with one edge per
task, a step is expected to remove a quarter of the non-isolated nodes (Boegeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020), so a long path takes O(log n) steps.
"""

import sys
from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.sources.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow batches buffered per task at a time: one million edges at Spark's default batch size.
_MAX_BUFFERED_BATCHES = 100

# Larger partitions contract the graph further in each step.
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of each non-isolated `node`, given edges as long columns `a`, `b`."""
    merge_history = []
    edges = materialize(_normalize_edges(edges))
    while n_edges := edges.count():
        coalesced = edges.coalesce(ceil(n_edges / edges_per_task))
        merge_targets = materialize(
            _find_merge_targets(coalesced, step=len(merge_history))
        )
        merge_history.append(merge_targets)
        for endpoint in ("a", "b"):
            edges = edges.join(merge_targets, F.col(endpoint) == F.col("node"))
            edges = edges.drop(endpoint, "node").withColumnRenamed("target", endpoint)
        edges = materialize(_normalize_edges(edges))

    labels = merge_history.pop() if merge_history else edges
    for merge_targets in reversed(merge_history):
        final_labels = labels.toDF("target", "final")
        labels = merge_targets.join(final_labels, "target", "left").select(
            "node", F.coalesce("final", "target")
        )
    return labels.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _find_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    rank_a, rank_b, root_rank = (
        F.xxhash64(F.lit(step), name) for name in ("a", "b", "offer")
    )
    ranked = edges.withColumns({"rank_a": rank_a, "rank_b": rank_b})
    local_roots = ranked.mapInPandas(_find_local_roots, "node long, offer long")
    return local_roots.groupBy("node").agg(F.min_by("offer", root_rank).alias("target"))


def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node in a task's edges to the lowest-ranked node of its local component."""
    while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        edges = pd.concat(buffered)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        rank_order = np.argsort(np.concatenate([edges["rank_a"], edges["rank_b"]]))
        nodes = pd.Index(endpoints[rank_order]).unique()
        root_idx = compute_component_labels(
            *np.split(nodes.get_indexer(endpoints), 2), len(nodes)
        )
        yield pd.DataFrame({"node": nodes, "offer": nodes[root_idx]})


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with its component's lowest index, using union-find with path compression."""
    root = np.arange(n_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root
