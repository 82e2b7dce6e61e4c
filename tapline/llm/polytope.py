"""Near-duplicate embedding detection using multiprobe cross-polytope LSH.

Each vector is rotated by three rounds of sign flips and fast Hadamard transforms, then hashed to
the nearest cross-polytope vertex: its largest component and that component's sign (Andoni, Indyk,
Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular distance", NIPS 2015).
In each table, a vector has one primary bucket and also probes the next most likely ones. A vector
forms a candidate pair with every other vector that probes its primary bucket. Candidates are
verified in double precision.

Because each vector maps to many buckets, only a compact sketch of its direction is shuffled first.
The full vector is shuffled only to the few buckets where its sketch matched a similar one.

Candidate pairs are never shuffled. Each link is counted only in the first bucket where its vectors
collide, and a tile emits just a link count and one connected-component edge per vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import acos, ceil, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.arrays import as_lists, as_matrix
from tapline.llm.columns import is_finite_vector, zero_pad
from tapline.llm.linking import (
    partition_into_tiles,
    find_local_roots,
    rebatch_by_tile,
    with_component_id,
)
from tapline.operators.skew import lookup_join
from tapline.sources.scratch import materialize

_ROTATION_STEPS = 3
_MIN_WIDTH = 16
_TARGET_BUCKET_SIZE = 128
_COMPONENTS_PER_BATCH = 100_000
_CALIBRATION_PAIRS = 2000

# Sketches match if their Hamming distance is at most _SKETCH_MARGIN standard deviations above the
# expected distance at the cosine threshold. This misses about one in a million pairs at the threshold.
_SKETCH_BITS, _SKETCH_MARGIN = 256, 5


@dataclass(frozen=True)
class PolytopeHash:
    """LSH tables whose bucket keys combine one vertex from each of several cross-polytopes.

    `width` is a power of two, and `axes` holds the number of rotated components per polytope.
    """

    width: int
    axes: tuple[int, ...]
    n_probes: int
    n_tables: int
    seed: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe); probe 0 is the primary bucket."""
        columns = self._as_columns(vectors)
        return np.stack(
            [self._probes(columns, table) for table in range(self.n_tables)], axis=1
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sign bits of the rotated components, packed into longs.

        Each bit differs between two vectors with probability angle / pi.
        """
        columns = self._as_columns(vectors)
        rng = np.random.default_rng([self.seed, self.n_tables])
        signs = [
            _random_rotate(columns, rng) > 0 for _ in range(0, _SKETCH_BITS, self.width)
        ]
        return np.packbits(np.vstack(signs)[:_SKETCH_BITS].T.copy(), axis=1).view(
            np.int64
        )

    def _as_columns(self, vectors: np.ndarray) -> np.ndarray:
        columns = np.zeros((self.width, len(vectors)))
        columns[: vectors.shape[1]] = _rescale_vectors(vectors).T
        return columns

    def _probes(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Return the best probe keys, ranked by squared score gap to the nearest vertices."""
        rng = np.random.default_rng([self.seed, table])
        n = columns.shape[1]
        keys, costs = np.full((n, 1), table), np.zeros((n, 1))
        for n_axes in self.axes:
            rotated = _random_rotate(columns, rng)[:n_axes]
            scores = np.vstack([rotated, -rotated]).T
            vertices = np.argsort(-scores, kind="stable")[:, : self.n_probes]
            scores = np.take_along_axis(scores, vertices, axis=1)
            squared_gaps = (scores[:, :1] - scores) ** 2
            keys = (keys[:, :, None] * 2 * n_axes + vertices[:, None]).reshape(n, -1)
            costs = (costs[:, :, None] + squared_gaps[:, None]).reshape(n, -1)
            best = np.argsort(costs, kind="stable")[:, : self.n_probes]
            keys, costs = (
                np.take_along_axis(values, best, axis=1) for values in (keys, costs)
            )
        return keys


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    n_probes: int = 3,
    slice_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept`.

    `n_links` counts the other rows found whose `embedding` has a cosine similarity of at least
    `min_cosine`. `component_id` is the smallest ID in the connected component, and `kept` marks its
    representative. Pairs below the threshold are never linked. The number of tables is tuned so
    that, at any input size, a pair exactly at the threshold is found with probability `recall`.
    Closer pairs are more likely to be found, and identical vectors are always linked.

    Vectors that are null, empty, zero or contain a null or non-finite component are never linked.
    Shorter vectors are zero-padded. Duplicate rows are preserved and linked to each other. A row
    with a null ID can be linked, but never supplies the component ID and is never kept.
    Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and 1 <= n_probes <= _MIN_WIDTH):
        raise ValueError(
            f"need a positive cosine, a recall below 1 and 1-{_MIN_WIDTH} probes"
        )
    vector = F.col("embedding")
    is_valid = is_finite_vector(vector) & F.exists(vector, lambda x: x != 0)
    digest = F.when(is_valid, F.unhex(F.md5(vector.cast("string")))).alias("digest")
    hashed = materialize(
        embeddings.select(F.col("vec_id").cast("long"), digest, vector)
    )
    valid = hashed.filter("digest IS NOT NULL")
    invalid = hashed.filter("digest IS NULL")

    dedup_aggs = [F.min("vec_id").alias("lowest_id"), F.count("*").alias("copies")]
    distinct = valid.groupBy("digest").agg(
        *dedup_aggs, F.any_value(vector).alias("embedding")
    )
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))
    n_nodes, dimensions = nodes.agg(F.count("*"), F.max(F.size(vector))).first()
    hasher = tune_hash(n_nodes, dimensions or 1, min_cosine, recall, n_probes, seed)
    padded = zero_pad(vector, dimensions or 1).cast(nodes.schema["embedding"].dataType)
    vectors = nodes.select("node", "copies", padded.alias("embedding"))
    links = materialize(_find_links(vectors, hasher, min_cosine, slice_rows))

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    edges = links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    components = with_component_id(nodes, edges).join(degrees, "node", "left")
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    components = materialize(
        components.select("digest", n_links.alias("n_links"), "component_id")
    )
    clustered = lookup_join(
        valid.select("vec_id", "digest"), components, ["digest"]
    ).drop("digest")
    singletons = invalid.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")
    is_representative = F.coalesce(
        F.col("vec_id") == F.col("component_id"), F.lit(False)
    )
    return clustered.unionByName(singletons).withColumn("kept", is_representative)


def tune_hash(
    n_vectors: int,
    dimensions: int,
    min_cosine: float,
    recall: float,
    n_probes: int,
    seed: int,
) -> PolytopeHash:
    """Choose LSH parameters that keep buckets small for `n_vectors` and achieve the target recall.

    A pair's collision probability in one table depends only on its angle, so it is estimated from
    random pairs exactly at the threshold.
    """
    width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
    axes = [width]
    load_factor = n_vectors / _TARGET_BUCKET_SIZE / (2 * width)
    while load_factor > 1:
        axes.append(min(width, ceil(load_factor / 2)))
        load_factor /= 2 * axes[-1]

    a, orthogonal = np.random.default_rng(seed).standard_normal(
        (2, _CALIBRATION_PAIRS, width)
    )
    a = _l2_normalize(a)
    orthogonal = _l2_normalize(
        orthogonal - a * (a * orthogonal).sum(axis=1, keepdims=True)
    )
    b = min_cosine * a + sqrt(1 - min_cosine**2) * orthogonal
    single_table = PolytopeHash(width, tuple(axes), n_probes, 1, seed)
    collided = _probes_collide(
        single_table.buckets(a)[:, 0], single_table.buckets(b)[:, 0]
    )
    miss_rate = (np.count_nonzero(~collided) + 1) / (_CALIBRATION_PAIRS + 2)
    return PolytopeHash(
        width, tuple(axes), n_probes, ceil(log(1 - recall) / log(miss_rate)), seed
    )


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column."""
    result = np.ascontiguousarray(columns / sqrt(len(columns)))
    stride = 1
    while stride < len(columns):
        upper, lower = result.reshape(-1, 2, stride, columns.shape[1]).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
        stride *= 2
    return result


def _random_rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    for signs in rng.choice([-1.0, 1.0], (_ROTATION_STEPS, len(columns), 1)):
        columns = hadamard_transform(columns * signs)
    return columns


def _find_links(
    vectors: DataFrame, hasher: PolytopeHash, min_cosine: float, slice_rows: int
) -> DataFrame:
    """Return each linked `node` per tile, with its linked row count `n_links` and local `root`."""
    options = {"n_probes": hasher.n_probes, "min_cosine": min_cosine}
    probes = F.posexplode("buckets").alias("slot", "cell")
    index = materialize(_hash_vectors(vectors, hasher))
    sketch_tiles = partition_into_tiles(
        index.select("node", "sketch", probes), slice_rows
    )
    matches = sketch_tiles.mapInArrow(
        partial(_prefilter_tiles, **options), "node long, slot int"
    )
    slots = matches.groupBy("node").agg(F.collect_set("slot").alias("slots"))

    candidates = materialize(
        slots.join(index.drop("sketch"), "node").join(vectors, "node")
    )
    members = candidates.select("*", probes).filter(
        F.array_contains("slots", F.col("slot"))
    )
    tiles = partition_into_tiles(
        members.drop("slots"), slice_rows, ceil(slice_rows / 4)
    )
    return tiles.mapInArrow(
        partial(_link_tiles, **options), "node long, n_links long, root long"
    )


def _hash_vectors(vectors: DataFrame, hasher: PolytopeHash) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(_COMPONENTS_PER_BATCH // hasher.width, 1)
        for chunk in (
            b.slice(start, step) for b in batches for start in range(0, len(b), step)
        ):
            matrix = as_matrix(chunk["embedding"])
            hashes = hasher.buckets(matrix).reshape(len(chunk), -1), hasher.sketches(
                matrix
            )
            columns = [chunk["node"], *map(as_lists, hashes)]
            yield pa.record_batch(columns, names=["node", "buckets", "sketch"])

    return vectors.mapInArrow(
        hash_batches, "node long, buckets array<long>, sketch array<long>"
    )


def _prefilter_tiles(
    batches: Iterator[pa.RecordBatch], n_probes: int, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that belong to a candidate pair with similar sketches within their tile."""
    expected = _SKETCH_BITS * acos(min_cosine) / pi
    threshold = expected + _SKETCH_MARGIN * sqrt(
        expected * (1 - expected / _SKETCH_BITS) + 1
    )
    for batch, offsets in rebatch_by_tile(batches):
        sketches = np.ascontiguousarray(as_matrix(batch["sketch"]).T).view(np.uint64)
        sides = batch["side"].to_numpy()
        is_primary = batch["slot"].to_numpy() % n_probes == 0
        has_match = np.zeros(len(batch), bool)
        for tile in (np.arange(*bounds) for bounds in pairwise(offsets)):
            primary = tile[is_primary[tile], None]
            distances = np.zeros((len(primary), len(tile)), np.uint16)
            for bits in sketches:
                distances += np.bitwise_count(bits[primary] ^ bits[tile])
            similar = (
                (distances <= int(threshold))
                & (sides[primary] == -sides[tile])
                & (primary != tile)
            )
            has_match[tile] = similar.any(axis=0)
            has_match[primary] |= similar.any(axis=1, keepdims=True)
        yield batch.select(["node", "slot"]).filter(has_match)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], n_probes: int, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_tile(batches):
        nodes, copies, sides = (
            batch[name].to_numpy() for name in ("node", "copies", "side")
        )
        tables, probes = np.divmod(batch["slot"].to_numpy(), n_probes)
        buckets = as_matrix(batch["buckets"]).reshape(len(batch), -1, n_probes)
        vectors = as_matrix(batch["embedding"])
        n_links = np.zeros(len(batch), np.int64)
        roots = nodes.copy()
        for tile in (slice(*bounds) for bounds in pairwise(offsets)):
            a, b = _verify_pairs(
                vectors[tile], probes[tile] == 0, sides[tile], min_cosine
            )
            a, b = _deduplicate_pairs(
                a, b, nodes[tile], buckets[tile], tables[tile.start]
            )
            if len(a):
                np.add.at(n_links[tile], a, copies[tile][b])
                np.add.at(n_links[tile], b, copies[tile][a])
                roots[tile] = find_local_roots(nodes[tile], a, b)
        links = pa.record_batch({"node": nodes, "n_links": n_links, "root": roots})
        yield links.filter(n_links > 0)


def _verify_pairs(
    vectors: np.ndarray, is_primary: np.ndarray, sides: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (primary-bucket row, tile row) index pairs that meet the cosine threshold."""
    primary = np.flatnonzero(is_primary)
    vectors = _rescale_vectors(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[primary] @ vectors.T / np.outer(norms[primary], norms)
    a, b = np.nonzero((cosines >= min_cosine) & (sides[primary, None] + sides == 0))
    return primary[a], b


def _deduplicate_pairs(
    a: np.ndarray, b: np.ndarray, nodes: np.ndarray, buckets: np.ndarray, table: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs already found in an earlier table.

    If both vectors probe each other's primary bucket, keep the pair with the lower node ID first.
    """
    is_mutual = (buckets[a, table] == buckets[b, table, :1]).any(axis=1)
    keep_mask = ~is_mutual | (nodes[a] < nodes[b])
    for prev_table in range(table):
        a, b = a[keep_mask], b[keep_mask]
        keep_mask = ~_probes_collide(buckets[a, prev_table], buckets[b, prev_table])
    return a[keep_mask], b[keep_mask]


def _probes_collide(probes_a: np.ndarray, probes_b: np.ndarray) -> np.ndarray:
    """Check whether either vector of each pair probes the other's primary bucket in one table."""
    return ((probes_a == probes_b[:, :1]) | (probes_b == probes_a[:, :1])).any(axis=1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale to doubles by powers of two, preserving cosines and keeping squared values in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return vectors * np.ldexp(1.0, -exponents.clip(min=-1000))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
