"""Split texts into passages so that identical substrings always get the same shard key.

A window is any `window` consecutive bytes of a text. Its anchor is the minimum hash of its
substrings of length `anchor_bytes` (its minimizer: Roberts et al., "Reducing storage requirements
for biological sequence comparison", 2004). The anchor depends only on the window's bytes, and
adjacent windows usually share it. A passage is the text spanned by a run of windows with the same
anchor, so every window belongs to exactly one passage.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.arrays import (
    rebatch_by_text_size,
    flatten_bytes,
    pack_ngrams,
    concat_ranges,
)
from tapline.operators.skew import KeySplit
from tapline.sources.scratch import materialize

# Identifies a position in the corpus; `version` distinguishes different texts with the same ID.
POSITION_COLUMNS = ("doc_id", "version", "start")

_CHUNK_BYTES = 256 << 10

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
_GOLDEN, _MIX_A, _MIX_B = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


class Passages(NamedTuple):
    """Passages from a batch of texts. Only a `periodic` passage can contain duplicate windows."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_candidate_passages(
    texts: KeySplit, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the passages that could contain duplicates: those that share an anchor or are periodic.

    Only anchors and offsets are shuffled to find candidates; `extract_passages` then fetches their
    bytes. `texts` must be split by `doc_id`. Offsets are collected as a set per ID, so their number
    is bounded by the length of that ID's longest text.
    """
    anchors_df = _extract_anchors(texts.rows(), window, anchor_bytes)
    counted_df = anchors_df.withColumn(
        "count", F.count("*").over(Window.partitionBy("anchor"))
    )
    candidates_df = counted_df.where(F.col("known") | (F.col("count") > 1))
    offsets_df = materialize(
        candidates_df.groupBy("doc_id").agg(F.collect_set("start").alias("wanted"))
    )
    joined_df = texts.join(offsets_df, "inner").rows()
    positioned_df = joined_df.withColumns(
        {"version": F.xxhash64("text"), "start": F.lit(0).cast("long")}
    )
    return extract_passages(positioned_df, window, anchor_bytes)


def extract_passages(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return each passage's `POSITION_COLUMNS`, `anchor`, `periodic`, `text` and `digest`.

    The input must have `POSITION_COLUMNS`. If it also has a `wanted` column, only passages that
    start at those offsets are returned.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
            data, offsets = flatten_bytes(chunk["text"])
            passages = split_passages(data, offsets, window, anchor_bytes)
            if "wanted" in chunk.column_names:
                row_indices = pc.list_parent_indices(chunk["wanted"]).to_numpy()
                wanted_starts = (
                    offsets[row_indices] + chunk["wanted"].flatten().to_numpy()
                )
                is_wanted = np.isin(
                    offsets[passages.owner] + passages.start,
                    wanted_starts,
                    kind="table",
                )
                passages = Passages(*(column[is_wanted] for column in passages))
            buffer, buffer_starts = (
                data.tobytes(),
                offsets[passages.owner] + passages.start,
            )
            passage_bytes = [
                buffer[a:b]
                for a, b in zip(
                    buffer_starts.tolist(), (buffer_starts + passages.length).tolist()
                )
            ]
            doc_id, version, start = (
                chunk[name].to_numpy()[passages.owner] for name in POSITION_COLUMNS
            )
            columns = [
                doc_id,
                version,
                start + passages.start,
                passages.anchor,
                passages.periodic,
            ]
            names = [*POSITION_COLUMNS, "anchor", "periodic", "text"]
            yield pa.record_batch(
                [*columns, pa.array(passage_bytes, pa.binary())], names=names
            )

    schema = "doc_id long, version long, start long, anchor long, periodic boolean, text binary"
    return texts.mapInArrow(extract_partition, schema).withColumn(
        "digest", F.xxhash64("text")
    )


def split_passages(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Passages:
    """Split the texts delimited by `offsets` into passages of at most `window` windows each."""
    hashes = _ngram_hashes(data, anchor_bytes)
    anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])

    same_anchor = anchors[1:] == anchors[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(anchors)] = ~same_anchor
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    text_index = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    n_passages = np.where(
        boundaries[:-1] < window_ends[text_index], -(-np.diff(boundaries) // window), 0
    )

    run_index = np.repeat(np.arange(len(text_index)), n_passages)
    first_window = boundaries[run_index] + concat_ranges(0, n_passages) * window
    last_window = np.minimum(first_window + window, boundaries[run_index + 1]) - 1

    # If the anchor is unchanged after its n-gram slides out of the window, that n-gram repeats.
    repeats = np.flatnonzero(same_anchor & (hashes[: len(same_anchor)] == anchors[:-1]))
    periodic = np.searchsorted(repeats, first_window) < np.searchsorted(
        repeats, last_window
    )
    start = first_window - offsets[text_index[run_index]]
    anchor = (anchors[first_window] * _GOLDEN).view(np.int64)
    return Passages(
        text_index[run_index],
        start,
        last_window - first_window + window,
        anchor,
        periodic,
    )


def _extract_anchors(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return each passage's anchor and position, flagging candidates found in-batch as `known`.

    Other batches need to see an anchor only once, so its duplicates within a batch are salted.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_results = []
            for chunk in rebatch_by_text_size([batch], _CHUNK_BYTES):
                passages = split_passages(
                    *flatten_bytes(chunk["text"]), window, anchor_bytes
                )
                doc_id = chunk["doc_id"].to_numpy()[passages.owner]
                chunk_results.append(
                    (
                        passages.anchor,
                        doc_id,
                        passages.start.astype(np.int32),
                        passages.periodic,
                    )
                )
            anchor, doc_id, start, periodic = map(np.concatenate, zip(*chunk_results))
            is_duplicate = pd.Index(anchor).duplicated()
            is_candidate = periodic | pd.Index(anchor).isin(anchor[is_duplicate])
            anchor[is_duplicate] += np.flatnonzero(is_duplicate)
            yield pa.record_batch(
                dict(anchor=anchor, doc_id=doc_id, start=start, known=is_candidate)
            )

    return texts.mapInArrow(
        extract_partition, "anchor long, doc_id long, start int, known boolean"
    )


def _ngram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` bytes by repeatedly combining the hashes of its two halves."""
    span = min(width, 8)
    hashes = pack_ngrams(data, span) * _GOLDEN
    while span < width:
        step = min(span, width - span)
        hashes ^= hashes >> np.uint64(29)
        hashes = (hashes[:-step] * _MIX_A + hashes[step:]) * _MIX_B
        span += step
    return hashes[: max(len(data) - width + 1, 0)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
