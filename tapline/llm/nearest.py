"""Exact top-k inner product search with pivot-table pruning.

Each vector's distances to a few dozen pivots are precomputed. The largest difference between a
query's and a candidate's pivot distances is a lower bound on their distance, which gives an upper
bound on their inner product. Candidates are scored in descending order of that bound until it falls
below the k-th best score (Mico, Oncina and Vidal, "A new version of the nearest-neighbour
approximating and eliminating search algorithm", 1994).

Pruning depends on the data: it skips nearly all candidates for clustered vectors, and almost none
for uniformly distributed high-dimensional vectors. Each pair of query block and candidate shard is
processed in one task, so neither side is broadcast or has to fit in memory.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.arrays import as_lists, as_matrix
from tapline.llm.columns import is_finite_vector, zero_pad
from tapline.llm.samples import bounded_sample
from tapline.session import get_shuffle_partitions
from tapline.sources.scratch import materialize

_MAX_PIVOT_CANDIDATES = 1024
_MIN_SHARD_ROWS = 1024
_FIRST_STEP, _LARGEST_STEP = 32, 2048

# Pivot distances are stored as float32. To stay valid, bounds are relaxed by this fraction of the
# largest distance, which is several times the worst-case rounding error.
_PIVOT_DISTANCE_TOLERANCE = 1e-6


def top_inner_products(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    n_pivots: int = 24,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to `k` top matches per query, excluding itself: `query_id`, `rank`, `vec_id`, `score`.

    Each component x of `embedding` is quantized to floor(`scale` * x), and the score is the exact
    integer inner product. Ties are broken by ascending `vec_id`. The pivots are chosen from a sample
    of 1,024 vectors; like `shard_rows` and `block_rows`, they affect only performance.

    Rows are dropped if the ID is null, or if the vector is null, has a null or non-finite component,
    or has a norm too large for 64-bit scores (2^31 after scaling). Shorter and empty vectors are
    zero-padded. Rows that share an ID are deduplicated, keeping the highest score.
    Other columns are ignored, and empty input returns no rows.
    """
    if k < 1 or n_pivots < 1:
        raise ValueError("need k and n_pivots of at least 1")
    vectors = materialize(_quantize_vectors(embeddings, is_query, scale))
    n_rows, n_queries, dimensions = vectors.agg(
        F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))
    ).first()
    vectors = vectors.withColumn("vector", zero_pad(F.col("vector"), dimensions or 1))
    pivot_table = materialize(_with_pivot_distances(vectors, n_pivots))

    min_shards = min(
        get_shuffle_partitions(pivot_table.sparkSession), ceil(n_rows / _MIN_SHARD_ROWS)
    )
    n_shards = max(ceil(n_rows / shard_rows), min_shards, 1)
    pairs = _pair_blocks_with_shards(
        pivot_table, max(ceil(n_queries / block_rows), 1), n_shards
    ).groupBy("meeting")

    def search(table: pa.Table) -> pa.Table:
        return _search_shard(table, k)

    hits = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


class PivotTable:
    """One shard of candidates with their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.by_pivot = np.ascontiguousarray(distances.T)
        self.largest_distance = distances.max(initial=0)
        self.squares = _squared_norms(vectors)
        self.n_scored = 0

    def best(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> list[tuple[int, int]]:
        """Return the IDs and scores of the top `k` candidates, excluding `query_id`."""
        bounds = self._score_bounds(query, distances)
        order = np.argsort(-bounds)
        top_k = []
        threshold = np.iinfo(np.int64).min
        offset = 0
        batch_size = _FIRST_STEP
        while offset < len(order) and bounds[order[offset]] >= threshold:
            batch = order[offset : offset + batch_size]
            ids = self.ids[batch]
            scores = (self.vectors.take(batch, axis=0) @ query).astype(np.int64)
            matches = np.flatnonzero((scores >= threshold) & (ids != query_id))
            if len(matches):
                top_k = _top_k_distinct(
                    [*top_k, *zip(ids[matches].tolist(), scores[matches].tolist())], k
                )
                threshold = top_k[-1][1] if len(top_k) == k else threshold
            offset = offset + len(batch)
            batch_size = min(4 * batch_size, _LARGEST_STEP)
        self.n_scored += offset
        return top_k

    def _score_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        diffs = self.by_pivot - distances[:, None]
        min_dist = np.abs(diffs, out=diffs).max(axis=0).astype(np.float64)
        min_dist = np.maximum(
            min_dist
            - _PIVOT_DISTANCE_TOLERANCE * max(self.largest_distance, distances.max()),
            0,
        )
        return (
            (self.squares + _squared_norms(query)) * (1 + _PIVOT_DISTANCE_TOLERANCE)
            - min_dist**2
        ) / 2


def select_farthest_pivots(vectors: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots from the vectors by farthest-first traversal."""
    pivot_indexes, min_sq_distances = [0], np.inf
    while len(pivot_indexes) < min(n_pivots, len(vectors)):
        min_sq_distances = np.minimum(
            min_sq_distances, _squared_norms(vectors - vectors[pivot_indexes[-1]])
        )
        pivot_indexes.append(int(min_sq_distances.argmax()))
    return vectors[pivot_indexes]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance matrix, with one row per vector and one column per pivot."""
    sq_distances = np.column_stack(
        [_squared_norms(vectors - pivot) for pivot in pivots]
    )
    return np.sqrt(sq_distances).astype(np.float32)


def _quantize_vectors(embeddings: DataFrame, is_query: Column, scale: int) -> DataFrame:
    scaled = embeddings.select(
        F.col("vec_id").cast("long"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform("embedding", lambda x: x.cast("double") * scale).alias("vector"),
    )
    fits_int64 = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    valid = scaled.filter(
        F.col("vec_id").isNotNull() & is_finite_vector(F.col("vector")) & fits_int64
    )
    return valid.withColumn("vector", F.transform("vector", lambda x: F.floor(x)))


def _with_pivot_distances(vectors: DataFrame, n_pivots: int) -> DataFrame:
    sample = bounded_sample(vectors, "vec_id", _MAX_PIVOT_CANDIDATES).toArrow()[
        "vector"
    ]
    pivots = (
        select_farthest_pivots(as_matrix(sample), n_pivots) if len(sample) else None
    )

    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(as_matrix(batch["vector"]), pivots)
            yield batch.append_column("distances", as_lists(distances))

    return vectors.mapInArrow(
        append_distances, f"{vectors.schema.toDDL()}, distances array<float>"
    )


def _pair_blocks_with_shards(df: DataFrame, n_blocks: int, n_shards: int) -> DataFrame:
    """Pair every query block with every candidate shard, in one partition per pair (`meeting`)."""

    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    queries = df.filter("is_query")
    candidates = df.withColumn("is_query", F.lit(False))
    queries = queries.withColumns(
        {"block": hash_bucket(n_blocks), "shard": explode_buckets(n_shards)}
    )
    candidates = candidates.withColumns(
        {"block": explode_buckets(n_blocks), "shard": hash_bucket(n_shards)}
    )
    pair_id = (F.col("block") * n_shards + F.col("shard")).cast("int")
    paired = queries.unionByName(candidates).select(
        *df.columns, pair_id.alias("meeting")
    )
    return paired.repartitionById(n_blocks * n_shards, "meeting")


def _search_shard(table: pa.Table, k: int) -> pa.Table:
    ids = table["vec_id"].to_numpy()
    is_query = table["is_query"].to_numpy()
    vectors = as_matrix(table["vector"])
    distances = as_matrix(table["distances"])
    vectors = vectors.astype(_fastest_exact_dtype(vectors))
    shard = PivotTable(ids[~is_query], vectors[~is_query], distances[~is_query])
    results: dict[int, list[tuple[int, int]]] = {}
    for query_id, query, query_dists in zip(
        ids[is_query].tolist(), vectors[is_query], distances[is_query]
    ):
        results[query_id] = _top_k_distinct(
            results.get(query_id, []) + shard.best(query_id, query, query_dists, k), k
        )
    hits = np.array(
        [(query_id, *hit) for query_id, top_k in results.items() for hit in top_k],
        np.int64,
    )
    return pa.table(dict(zip(("query_id", "vec_id", "score"), hits.reshape(-1, 3).T)))


def _top_k_distinct(hits: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    """Return the top `k` (ID, score) pairs, deduplicated by ID."""
    best_scores: dict[int, int] = {}
    for vec_id, score in sorted(hits, key=lambda hit: (-hit[1], hit[0])):
        best_scores.setdefault(vec_id, score)
    return list(best_scores.items())[:k]


def _fastest_exact_dtype(vectors: np.ndarray) -> type:
    """Pick the fastest dtype that keeps partial sums exact; none exceeds the max squared norm."""
    max_sq_norm = _squared_norms(vectors).max()
    return (
        np.float32
        if max_sq_norm < 2**24
        else np.float64 if max_sq_norm < 2**52 else np.int64
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=-1)
