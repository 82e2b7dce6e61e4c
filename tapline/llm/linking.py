"""Shared near-duplicate helpers: bounded tiles for pairwise comparison, and component labeling."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.arrays import rebatch_by_group
from tapline.operators.components import connected_components, compute_component_labels
from tapline.operators.skew import lookup_join, small_lookup_join
from tapline.session import get_shuffle_partitions
from tapline.sources.scratch import materialize

_MAX_SMALL_SLICES = 8


def partition_into_tiles(
    df: DataFrame, slice_rows: int, small_slice_rows: int | None = None
) -> DataFrame:
    """Partition the rows of each `cell` into tiles of bounded size, sorted by cell and `tile`.

    A cell with more than `slice_rows` rows is split into slices by a hash of `node`. Each pair of
    slices gets its own tile, which spreads a skewed cell across many tasks. Each pair of rows in a
    cell appears in exactly one tile in which their `side` values sum to zero.

    If a few expensive cells would leave most tasks idle, `small_slice_rows` splits them further.
    This is capped at eight slices because each row is replicated once per slice.
    """
    size = F.count("*")
    n_small_slices = F.least(
        F.ceil(size / (small_slice_rows or slice_rows)), F.lit(_MAX_SMALL_SLICES)
    )
    slice_counts = df.groupBy("cell").agg(
        F.greatest(F.ceil(size / slice_rows), n_small_slices).alias("n_slices")
    )
    joined = small_lookup_join(
        df, materialize(slice_counts.filter("n_slices > 1")), ["cell"]
    )
    n_slices = F.coalesce("n_slices", F.lit(1))
    row_slice = F.pmod(F.xxhash64("node"), n_slices)
    other_slice = F.col("other")
    tiled = joined.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_slices - 1))
    ).select(
        *df.columns,
        (
            F.least(row_slice, other_slice) * n_slices
            + F.greatest(row_slice, other_slice)
        ).alias("tile"),
        F.signum(row_slice - other_slice).cast("byte").alias("side"),
    )
    partitioned = tiled.repartition(
        get_shuffle_partitions(df.sparkSession), "cell", "tile"
    )
    return partitioned.sortWithinPartitions("cell", "tile")


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup a `partition_into_tiles` partition into batches of whole tiles, with tile offsets."""
    return rebatch_by_group(batches, "cell", "tile")


def find_local_roots(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the root of each node's connected component, given edges as indexes `src` and `dst`.

    Linking each node to its root preserves connectivity with at most one edge per node.
    """
    return nodes[compute_component_labels(src, dst, len(nodes))]


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`: the minimum `lowest_id` in each `node`'s connected component.

    Components are defined by the edges (`a`, `b`). An isolated node keeps its own `lowest_id`.
    """
    components = connected_components(edges)
    members = materialize(components.join(nodes.select("node", "lowest_id"), "node"))
    min_ids = members.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    labels = lookup_join(members, min_ids, ["component"]).select("node", "component_id")
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "lowest_id"))
