"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are split only at multiples of the sequence length, so a document that fits in one
sequence is never split. The pieces are hash-partitioned into batches of a few thousand, and each
task balances a batch's pieces across as few bins as it can fit them in (Karmarkar and Karp, "The
differencing method of set partitioning", 1982).
"""

import heapq
from bisect import insort
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.arrays import (
    rebatch_by_text_size,
    unflatten_bytes,
    concat_ranges,
    run_starts,
)
from tapline.llm.columns import select_text_bytes
from tapline.llm.tokens import ID_BYTES, TextEncoder
from tapline.operators.skew import get_hot_key_threshold, split_hot_keys
from tapline.sources import files
from tapline.sources.scratch import materialize

_CHUNK_BYTES = 12 << 20
_REBALANCE_PASSES = 3
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_PIECE_KEY = ("doc_id", "start", "length")


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of up to `capacity` tokens.

    Each piece has `doc_id`, its `start` in the document, `length`, `ids` (little-endian unsigned
    32-bit integers) and the document's `doc_tokens`. Null or empty text yields only the end ID.
    Every row is treated as a separate document, even if its ID is null or duplicated.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    if not files.exists(spark, tokenizer_path):
        raise FileNotFoundError(f"there is no tokenizer at {tokenizer_path}")
    tokenizer_json = spark.sparkContext.broadcast(
        files.read_text_file(spark, tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            yield _split_documents(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )

    return select_text_bytes(docs).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, batch_pieces: int = 4096
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, packing each sequence contiguously from 0.

    Pieces require `doc_id`, `start` and a `length` from 1 to `capacity`. Other columns pass
    through, but existing `sequence_id` and `offset` columns are replaced. Sequence IDs are unique
    but may have gaps. Ties in length are broken by ID and start, so the result is independent of
    partitioning. Duplicate pieces are all packed. Their batch assignment depends on input order
    only if a piece occurs about `batch_pieces` times or more, e.g. when many rows have a null ID.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    n_pieces, n_valid = materialized.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces do not have 1 to {capacity} tokens"
        )
    n_batches = max(ceil(n_pieces / batch_pieces), 1)

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([(name, "ascending") for name in _PIECE_KEY])
        lengths = batch["length"].to_numpy().astype(np.int64)
        bin_ids = assign_bins(lengths, capacity)
        sequence_ids = bin_ids * n_batches + batch["sequence_id"].to_numpy()
        packed = batch.set_column(
            batch.num_columns - 1, "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column(
            "offset", pa.array(_compute_offsets(bin_ids, lengths))
        )

    batched = _assign_batches(materialized, n_batches, batch_pieces)
    schema = f"{materialized.schema.toDDL()}, sequence_id long, offset long"
    return batched.groupBy("sequence_id").applyInArrow(pack_batch, schema)


def build_padded_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build training rows with `sequence_id`, `ids` padded to `capacity`, and piece `lengths`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    chunks = F.array_append(
        "pieces.ids", F.lit(np.full(capacity, pad_id, "<u4").tobytes())
    )
    ids = F.aggregate(chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.substring(ids, 1, capacity * ID_BYTES).alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


def assign_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a zero-based bin ID for each piece such that no bin exceeds `capacity`.

    Pieces are balanced across a lower bound on the number of bins, then overflowing bins are
    rebalanced against the emptiest ones. Bins within capacity are finalized; pieces in the
    remaining bins are retried with more bins than they occupied.
    """
    bin_ids = np.cumsum(lengths == capacity) - 1
    pending = np.flatnonzero(lengths < capacity)
    n_finalized = len(lengths) - len(pending)
    n_overflowing = 0
    while len(pending):
        sizes = lengths[pending]
        min_bins = max(
            ceil(sizes.sum() / capacity), np.count_nonzero(2 * sizes > capacity)
        )
        assignments = partition_balanced(
            sizes.tolist(), max(min_bins, n_overflowing + 1)
        )
        for _ in range(_REBALANCE_PASSES):
            _rebalance_overflow(assignments, sizes, capacity)
        fits = np.bincount(assignments, sizes) <= capacity
        bin_ids[pending] = n_finalized + (np.cumsum(fits) - 1)[assignments]
        n_finalized = n_finalized + fits.sum()
        n_overflowing = np.count_nonzero(~fits)
        pending = pending[~fits[assignments]]
    return bin_ids


def partition_balanced(sizes: list[int], n_bins: int) -> np.ndarray:
    """Assign each size to a bin using the largest differencing method.

    Each size starts as its own partial partition. The two most imbalanced partitions are merged,
    pairing the smallest bins of one with the largest of the other, until one remains. A partition
    stores only its non-empty bins, in ascending order, as (sum, union-find root) tuples.
    """
    parent = np.arange(len(sizes))
    heap = [(-size, index, [(size, index)]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        other_bins, bins = sorted((first, second), key=len)
        n_paired = max(len(other_bins) + len(bins) - n_bins, 0)
        to_insert = other_bins[n_paired:]
        for (load_a, a), (load_b, b) in zip(
            bins[:n_paired], reversed(other_bins[:n_paired])
        ):
            parent[b] = a
            to_insert.append((load_a + load_b, a))
        del bins[:n_paired]
        for entry in to_insert:
            insort(bins, entry)
        min_load = bins[0][0] if len(bins) == n_bins else 0
        heapq.heappush(heap, (min_load - bins[-1][0], tiebreaker, bins))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return np.unique(parent, return_inverse=True)[1]


def _assign_batches(pieces: DataFrame, n_batches: int, batch_pieces: int) -> DataFrame:
    """Hash each piece to a batch, identified by the batch's first `sequence_id`.

    Duplicates that would skew a batch are hashed by row ID instead, and materialized so that task
    retries cannot reassign them.
    """

    def with_batch_id(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.withColumn("sequence_id", F.pmod(F.xxhash64(*keys), F.lit(n_batches)))

    row_cost = ceil(get_hot_key_threshold(pieces.sparkSession) / batch_pieces)
    split = split_hot_keys(pieces, _PIECE_KEY, row_cost)
    regular = with_batch_id(split.regular, *_PIECE_KEY)
    if split.hot is None:
        return regular
    return regular.union(
        materialize(with_batch_id(split.hot, F.monotonically_increasing_id()))
    )


def _rebalance_overflow(bin_ids: np.ndarray, sizes: np.ndarray, capacity: int) -> None:
    """Pair overflowing bins with the least loaded ones and rebalance each pair in place."""
    loads = np.bincount(bin_ids, sizes)
    members = np.split(
        np.argsort(bin_ids, kind="stable"), np.cumsum(np.bincount(bin_ids))
    )
    order = np.argsort(loads, kind="stable")
    for light, heavy in zip(
        order[: len(order) // 2], order[loads[order] > capacity][::-1]
    ):
        indices = np.concatenate([members[light], members[heavy]])
        bin_ids[indices] = np.where(
            partition_balanced(sizes[indices].tolist(), 2), light, heavy
        )


def _split_documents(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(doc_ids)), n_pieces)
    start = concat_ranges(0, n_pieces) * capacity
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)
    pieces = unflatten_bytes(
        ids.view(np.uint8), np.append(0, np.cumsum(length)) * ID_BYTES
    )
    columns = [
        doc_ids.take(doc_idx),
        start,
        length,
        pieces.cast(pa.binary()),
        doc_tokens[doc_idx],
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "ids", "doc_tokens"]
    )


def _compute_offsets(bin_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(bin_ids, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(lengths)
    offsets[order] = (
        prefix_sums - prefix_sums[run_starts(bin_ids[order])][bin_ids[order]]
    )
    return offsets
