"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

For each distinct fingerprint, the pivot table stores its Hamming distances to a few dozen pivot
fingerprints. By the triangle inequality, the largest difference between two rows of that table is a
lower bound on their distance. This prunes most pairs, leaving only the candidates to be verified.

The table is partitioned by blocking key so that no task needs all of it. With the bits split into
`b` blocks, two fingerprints within `d` bits match on at least `b - d` blocks. Each combination of
that many blocks defines a key, so the two share a cell. No match is missed at any input size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.arrays import rebatch_by_text_size, unflatten_bytes, flatten_bytes
from tapline.llm.columns import select_text_bytes
from tapline.llm.linking import (
    partition_into_tiles,
    find_local_roots,
    rebatch_by_tile,
    with_component_id,
)
from tapline.operators.skew import lookup_join, split_hot_keys
from tapline.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

_CHUNK_BYTES = 4 << 20
_TARGET_CELL_ROWS = 128
_MAX_BUFFERED_LINKS = 1_000_000


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_pivots: int = 24,
    slice_rows: int = 1024,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (64 bits in a long) and `component_id`.

    Shingles are n-grams of `shingle_words` words, with A-Z lowercased and duplicates kept; a
    shorter text is a single shingle. A fingerprint bit is set if it is set in more than half of the
    shingles' XXH64 hashes, so a tie gives 0. Fingerprints within `max_distance` bits are linked,
    and `component_id` is the smallest ID in the connected component. `n_pivots` and `slice_rows`
    only affect performance.

    A null or blank text has fingerprint 0 and is clustered like any other. Duplicate rows are
    preserved. A row with a null ID is also clustered, but never supplies the `component_id`.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"need at least one word per shingle and a distance below {FINGERPRINT_BITS}"
        )
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    by_fingerprint = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = materialize(by_fingerprint.agg(F.min("doc_id").alias("lowest_id")))
    edges = _spanning_edges(nodes.select("node"), max_distance, n_pivots, slice_rows)
    components = with_component_id(nodes, edges).select(
        F.col("node").alias("fingerprint"), "component_id"
    )
    return lookup_join(fingerprints, materialize(components), ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest ID in each `cluster_by_simhash` cluster.

    Rows that share an ID are deduplicated to the one whose text sorts first. Rows with a null ID
    are dropped. All columns are preserved.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    canonical_ids = clusters.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    split_docs = split_hot_keys(
        docs.select("doc_id", F.struct("*").alias("row")), ["doc_id"]
    )
    canonical_docs = split_docs.join(canonical_ids.distinct(), "left_semi")

    # Rows with a hot ID are still spread across tasks; each task shuffles only its first row per ID.
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = canonical_docs.map(
        lambda df: df.withColumn("copy", row_number).filter("copy = 1")
    )
    return deduplicated.rows().select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, as defined in `cluster_by_simhash`."""

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            fingerprints = [
                _fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return select_text_bytes(docs).mapInArrow(
        fingerprint_partition, "doc_id long, fingerprint long"
    )


def build_blocking_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any two linked fingerprints are equal under at least one.

    Larger inputs get more and wider masks to keep the typical cell small.
    """
    target_bits, n_blocks = (
        log2(max(n_fingerprints, 1) / _TARGET_CELL_ROWS),
        max_distance + 1,
    )
    while (
        n_blocks < FINGERPRINT_BITS
        and FINGERPRINT_BITS * (n_blocks - max_distance) / n_blocks < target_bits
    ):
        n_blocks += 1
    blocks = [
        bits.sum()
        for bits in np.array_split(1 << np.arange(FINGERPRINT_BITS), n_blocks)
    ]
    return [
        int(sum(combination))
        for combination in combinations(blocks, n_blocks - max_distance)
    ]


def filter_pairs_by_pivots(
    pivot_table: np.ndarray, offsets: np.ndarray, sides: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's row pairs whose pivot distances all differ by at most `max_distance`.

    Rows are sorted by their distance to the first pivot, so each is compared with only the next
    few. All tiles are processed together, one lag at a time, and each further pivot prunes the
    candidate pairs.
    """
    tile_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    sort_key = tile_idx * 2 * FINGERPRINT_BITS + pivot_table[:, 0]
    order = np.argsort(sort_key)
    window_end = np.searchsorted(
        sort_key[order], sort_key[order] + max_distance, side="right"
    )
    pivot_distances = np.ascontiguousarray(pivot_table[order, 1:].T)
    sides = sides[order]
    active, lag = np.arange(len(order)), 1
    while len(active := active[active + lag < window_end[active]]):
        candidates = active[sides[active] + sides[lag:][active] == 0]
        for distances in pivot_distances:
            candidates = candidates[
                np.abs(distances[candidates] - distances[lag:][candidates])
                <= max_distance
            ]
        yield order[candidates], order[candidates + lag]
        lag += 1


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _spanning_edges(
    nodes: DataFrame, max_distance: int, n_pivots: int, slice_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full similarity graph."""
    pivots = np.array(
        [row.node for row in nodes.orderBy(F.xxhash64("node")).take(n_pivots)], int
    )
    pivot_table = materialize(
        nodes.mapInArrow(
            partial(_compute_pivot_distances, pivots=pivots),
            "node long, distances binary",
        )
    )
    blocking_keys = [
        F.xxhash64(F.lit(index), F.col("node").bitwiseAND(F.lit(mask)))
        for index, mask in enumerate(
            build_blocking_masks(pivot_table.count(), max_distance)
        )
    ]
    tiles = partition_into_tiles(
        pivot_table.withColumn("cell", F.explode(F.array(*blocking_keys))), slice_rows
    )
    return tiles.mapInArrow(
        partial(_link_tiles, max_distance=max_distance), "a long, b long"
    )


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _compute_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = _hamming_distance(batch["node"].to_numpy()[:, None], pivots)
        packed_distances = unflatten_bytes(
            distances.ravel(), np.arange(len(batch) + 1) * len(pivots)
        )
        yield batch.append_column("distances", packed_distances.cast(pa.binary()))


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_tile(batches):
        nodes = batch["node"].to_numpy()
        sides = batch["side"].to_numpy()
        pivot_table = (
            flatten_bytes(batch["distances"])[0].view(np.int8).reshape(len(batch), -1)
        )
        row_idx = np.arange(len(batch))
        edges, n_edges = [np.stack([row_idx, row_idx])], 0
        for a, b in filter_pairs_by_pivots(pivot_table, offsets, sides, max_distance):
            edges.append(
                np.stack([a, b])[
                    :, _hamming_distance(nodes[a], nodes[b]) <= max_distance
                ]
            )
            n_edges += edges[-1].shape[1]
            if n_edges > _MAX_BUFFERED_LINKS:
                edges = [
                    np.stack([row_idx, find_local_roots(row_idx, *np.hstack(edges))])
                ]
                n_edges = 0
        roots = find_local_roots(nodes, *np.hstack(edges))
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
