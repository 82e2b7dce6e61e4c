"""Exact substring deduplication using a suffix array sharded across the cluster.

1. Texts are split into passages whose anchor (the shard key) is the same for every occurrence of
   a string. Only anchors are shuffled at first, and most passages turn out to have a unique one.
2. The remaining passages are fetched and deduplicated before the shuffle. Skewed anchors with many
   distinct passages are replaced by longer anchors to keep every shard small.
3. Each shard's enhanced suffix array yields its maximal repeats and all their occurrences.

Anchors only determine partitioning. String equality is checked on the actual bytes.

Positions are zero-based UTF-8 byte offsets, and matches never cross document boundaries. "Earlier"
means a smaller `doc_id` or, within a document, a smaller start. Rows with the same ID and text are
treated as one document; different texts with the same ID are ordered by hash. Rows with a null ID
are excluded from matching.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.anchors import (
    POSITION_COLUMNS,
    extract_passages,
    find_candidate_passages,
)
from tapline.llm.arrays import flatten_bytes, chunk_ranges, rebatch_by_group
from tapline.llm.columns import select_text_bytes
from tapline.llm.suffix_array import (
    Occurrences,
    is_outermost_duplicate,
    find_maximal_repeats,
)
from tapline.operators.skew import (
    KeySplit,
    lookup_join,
    small_lookup_join,
    split_hot_keys,
)
from tapline.session import get_shuffle_partitions
from tapline.sources.scratch import materialize, materialize_with_cleanup

SHARD_SUFFIXES = 100_000

# Anchor lengths as fractions of the window. At 1.0, each anchor has exactly one distinct window.
_ANCHOR_FRACTIONS = (0.36, 0.7, 1.0)
_SUFFIXES_PER_BATCH = 20_000

_FIRST_POSITION_COLUMNS = ("first_doc_id", "first_version", "first_start")
_DOCUMENT_KEY = ["doc_id", "version"]
_PASSAGE_KEY = ["anchor", "digest"]
_OCCURRENCE_COLUMNS = (
    *POSITION_COLUMNS,
    *_PASSAGE_KEY,
    "offset",
    "length",
    *_FIRST_POSITION_COLUMNS,
    "n_occurrences",
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_suffixes: int = SHARD_SUFFIXES
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also starts earlier in the input.

    Returns each row's `doc_id`, `n_bytes`, maximal removed `spans` (`start`, `stop`) and `kept`
    bytes. Null, empty and short texts, and rows with a null ID, have no spans. Overlapping
    occurrences count as repeats. `shard_suffixes` bounds task memory without affecting the result.
    Duplicate rows get the same result, and neither counts as earlier than the other.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    docs_with_spans = _with_spans(docs, min_bytes, shard_suffixes)
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    remaining_bytes = _remove_spans(F.col("spans")).cast("binary").alias("kept")
    return docs_with_spans.select("doc_id", n_bytes, "spans", remaining_bytes)


def strip_repeated_text(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Apply `remove_repeats` to the `text` column, preserving all rows and other columns.

    Partially removed characters are dropped entirely so the text remains valid UTF-8. Null text
    becomes an empty string.
    """
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    docs_with_spans = _with_spans(docs, min_bytes, SHARD_SUFFIXES, passthrough)
    text = _remove_spans(F.transform("spans", _expand_to_char_boundaries))
    columns = [text if name == "text" else F.col("row")[name] for name in docs.columns]
    return docs_with_spans.select(*columns).toDF(*docs.columns)


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = 100, shard_suffixes: int = SHARD_SUFFIXES
) -> DataFrame:
    """Return every occurrence (`doc_id`, `start`) of each maximal repeat of at least `min_bytes`.

    Each group is keyed by `first_doc_id`, `first_start` and `length`, and has `n_occurrences`.
    Per-shard repeats are merged as long as they have the same occurrences, so a long repeat forms
    one group and is split only where it overlaps text with additional occurrences. A run of a
    short periodic pattern is reported in segments shorter than twice `min_bytes`.
    """
    texts = split_hot_keys(materialize(select_text_bytes(docs).distinct()), ["doc_id"])
    passages, occurrences = _build_repeat_index(
        texts, min_bytes, shard_suffixes, nested=True
    )
    copies = split_hot_keys(
        passages.select(*POSITION_COLUMNS, *_PASSAGE_KEY), _PASSAGE_KEY
    )
    matches = copies.join(
        occurrences.drop(*POSITION_COLUMNS), "inner", is_lookup=False
    ).rows()
    start = F.col("start") + F.col("offset")
    span_cols = {
        "start": start,
        "stop": start + F.col("length"),
        "shift": start - F.col("first_start"),
    }
    matches = materialize(matches.withColumns(span_cols))

    group_keys = [*_FIRST_POSITION_COLUMNS, "length"]
    layout_hash = F.sum(
        F.xxhash64("doc_id", "version", "shift").cast("decimal(38,0)")
    ).alias("layout")
    segments = lookup_join(
        matches, matches.groupBy(*group_keys).agg(layout_hash), group_keys
    )
    merge_keys = [
        "doc_id",
        "version",
        "first_doc_id",
        "n_occurrences",
        "layout",
        "shift",
    ]
    return _merge_spans(segments, merge_keys, min_overlap=min_bytes - 1).select(
        "first_doc_id",
        (F.col("start") - F.col("shift")).alias("first_start"),
        (F.col("stop") - F.col("start")).alias("length"),
        "n_occurrences",
        "doc_id",
        "start",
    )


def _with_spans(
    docs: DataFrame, window: int, shard_suffixes: int, *extra_cols: Column
) -> DataFrame:
    """Return each row's `doc_id`, binary `text`, sorted duplicate `spans` and `extra_cols`."""
    versioned = select_text_bytes(docs, *extra_cols).withColumn(
        "version", F.xxhash64("text")
    )
    split = split_hot_keys(versioned, ["doc_id"])
    spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_spans(split, window, shard_suffixes)
    )
    joined = split.regular.join(spans, _DOCUMENT_KEY, "left")
    if split.hot is not None:
        joined = joined.unionByName(lookup_join(split.hot, spans, _DOCUMENT_KEY))
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _find_duplicate_spans(
    split: KeySplit, window: int, shard_suffixes: int
) -> DataFrame:
    """Return each document's merged repeat spans, excluding the first occurrence of each repeat."""
    texts = split.map(lambda df: df.select("doc_id", "text"))
    if texts.hot is not None:
        # Duplicate rows add no spans, but would skew the partition that merges their document's spans.
        texts = replace(texts, hot=materialize(texts.hot.distinct()))
    passages, occurrences = _build_repeat_index(
        texts, window, shard_suffixes, nested=False
    )
    first_copy_matches = occurrences.withColumn(
        "start", F.col("start") + F.col("offset")
    )

    # In the other copies of a passage, its longest repeat covers all the shorter ones.
    longest_repeats = occurrences.filter("is_whole").select(
        *_PASSAGE_KEY, "length", *_FIRST_POSITION_COLUMNS
    )
    copies = passages.select(*POSITION_COLUMNS, *_PASSAGE_KEY)
    all_copy_matches = lookup_join(copies, longest_repeats, _PASSAGE_KEY, "inner")

    matches = all_copy_matches.unionByName(
        first_copy_matches.select(*all_copy_matches.columns)
    )
    duplicates = matches.filter(
        F.array(*POSITION_COLUMNS) != F.array(*_FIRST_POSITION_COLUMNS)
    )
    duplicates = duplicates.select(
        *POSITION_COLUMNS, (F.col("start") + F.col("length")).alias("stop")
    )
    merged = _merge_spans(duplicates, _DOCUMENT_KEY, min_overlap=0)
    spans = F.array_sort(F.collect_list(F.struct("start", "stop")))
    return merged.groupBy(*_DOCUMENT_KEY).agg(spans.alias("spans"))


def _merge_spans(spans: DataFrame, keys: list[str], min_overlap: int) -> DataFrame:
    """Merge each key's spans (`start`, `stop`) that overlap by at least `min_overlap` bytes."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("is_apart", F.col("start") + min_overlap > prev_max_stop)
    numbered = flagged.withColumn("run", F.count_if("is_apart").over(window_spec))
    bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
    return numbered.groupBy(*keys, "run").agg(*bounds).drop("run")


def _remove_spans(spans: Column) -> Column:
    """Return `text` with the sorted byte spans removed."""
    starts = F.array_prepend(spans["stop"], F.lit(0).cast("long"))
    stops = F.array_append(spans["start"], F.octet_length("text").cast("long"))
    gaps = F.zip_with(
        starts, stops, lambda a, b: F.substring("text", a + 1, b - a).cast("string")
    )
    return F.array_join(gaps, "")


def _expand_to_char_boundaries(span: Column) -> Column:
    """Expand the span so that both ends fall on UTF-8 character boundaries in `text`."""

    def snap_to_boundary(offset: Column, direction: int) -> Column:
        positions = [offset + direction * distance for distance in range(4)]
        is_continuation = [
            F.substring("text", pos + 1, 1).between(b"\x80", b"\xbf")
            for pos in positions
        ]
        return F.coalesce(
            *(
                F.when(~mid_char, pos)
                for pos, mid_char in zip(positions, is_continuation)
            ),
            offset,
        )

    return F.struct(
        snap_to_boundary(span["start"], -1).alias("start"),
        snap_to_boundary(span["stop"], 1).alias("stop"),
    )


def _build_repeat_index(
    texts: KeySplit, window: int, shard_suffixes: int, nested: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate passages and the repeat occurrences in the first copy of each.

    Periodic text produces a large number of nested occurrences. If `nested` is false, tasks emit
    only those needed for removal: outermost duplicates, and those that span an entire duplicated
    passage.
    """
    if window < 1:
        raise ValueError("a repeat has at least one byte")
    anchor_bytes, *fallback_lengths = (
        ceil(fraction * window) for fraction in _ANCHOR_FRACTIONS
    )
    texts_with_id = texts.map(lambda df: df.filter(F.col("doc_id").isNotNull()))
    passages = materialize(find_candidate_passages(texts_with_id, window, anchor_bytes))
    distinct = materialize(_deduplicate_passages(passages))

    for anchor_bytes in fallback_lengths:
        sizes = distinct.groupBy("anchor").agg(
            F.sum(F.col("n_bytes") - window + 1).alias("size")
        )
        hot_anchors = materialize(sizes.filter(F.col("size") > shard_suffixes))
        if hot_anchors.isEmpty():
            break
        passages = small_lookup_join(passages, hot_anchors, ["anchor"])
        resharded = passages.filter("size IS NOT NULL").select(
            *POSITION_COLUMNS, "text"
        )
        resharded = materialize(extract_passages(resharded, window, anchor_bytes))
        passages = passages.filter("size IS NULL").drop("size").unionByName(resharded)
        distinct = small_lookup_join(distinct, hot_anchors, ["anchor"]).filter(
            "size IS NULL"
        )
        distinct = distinct.drop("size").unionByName(
            materialize(_deduplicate_passages(resharded))
        )

    shards = distinct.repartition(
        get_shuffle_partitions(distinct.sparkSession), "anchor"
    )
    schema = (
        ", ".join(f"{name} long" for name in _OCCURRENCE_COLUMNS) + ", is_whole boolean"
    )
    scan = partial(_scan_passages, window=window, nested=nested)
    return passages, materialize(
        shards.sortWithinPartitions("anchor").mapInArrow(scan, schema)
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Collapse identical passages into one row with their count and earliest position."""
    deduplicated = passages.groupBy(*_PASSAGE_KEY, "periodic", "text").agg(
        F.count("*").alias("copies"), F.min(F.struct(*POSITION_COLUMNS)).alias("place")
    )
    return deduplicated.select(
        "*", "place.*", F.octet_length("text").alias("n_bytes")
    ).drop("place")


def _scan_passages(
    batches: Iterator[pa.RecordBatch], window: int, nested: bool
) -> Iterator[pa.RecordBatch]:
    """Yield maximal repeat occurrences in distinct passages; small shards share a suffix array."""
    for batch, offsets in rebatch_by_group(batches, "anchor"):
        # A passage that shares its anchor only with its copies is left-diverse only at its start.
        is_singleton = np.repeat(np.diff(offsets) == 1, np.diff(offsets))
        first_suffix_only = is_singleton & ~batch["periodic"].to_numpy(
            zero_copy_only=False
        )
        n_suffixes = np.where(
            first_suffix_only, 1, batch["n_bytes"].to_numpy() - window + 1
        )
        batch = batch.append_column("n_suffixes", pa.array(n_suffixes))
        for low, high in chunk_ranges(
            np.add.reduceat(n_suffixes, offsets[:-1]), _SUFFIXES_PER_BATCH
        ):
            shards = batch.slice(offsets[low], offsets[high] - offsets[low])
            sorted_passages = shards.sort_by(
                [(name, "ascending") for name in POSITION_COLUMNS]
            )
            yield _find_occurrences(sorted_passages, window, nested)


def _find_occurrences(
    batch: pa.RecordBatch, window: int, nested: bool
) -> pa.RecordBatch:
    copies, n_bytes, n_suffixes = (
        batch[n].to_numpy() for n in ("copies", "n_bytes", "n_suffixes")
    )
    data, offsets = flatten_bytes(batch["text"])
    repeats = find_maximal_repeats(data, offsets, copies, n_suffixes, window)
    is_whole = repeats.length == np.where(copies > 1, n_bytes, 0)[repeats.passage]
    if not nested:
        keep_idx = np.flatnonzero(is_whole | is_outermost_duplicate(repeats, offsets))
        repeats, is_whole = (
            Occurrences(*(column[keep_idx] for column in repeats)),
            is_whole[keep_idx],
        )
    passage_cols = [
        batch[name].to_numpy()[repeats.passage]
        for name in (*POSITION_COLUMNS, *_PASSAGE_KEY)
    ]
    first_position_cols = [
        batch[name].to_numpy()[repeats.first_passage] for name in POSITION_COLUMNS
    ]
    first_position_cols[-1] += repeats.first_offset
    columns = [
        *passage_cols,
        repeats.offset,
        repeats.length,
        *first_position_cols,
        repeats.n_occurrences,
        is_whole,
    ]
    return pa.record_batch(columns, names=[*_OCCURRENCE_COLUMNS, "is_whole"])
