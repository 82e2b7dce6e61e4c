"""Maximal repeat detection in one shard of passages, using an enhanced suffix array.

Suffixes that share a prefix form an interval of the suffix array, and these intervals nest like
the nodes of a suffix tree. One stack-based scan of the longest common prefix (LCP) array visits
them all. An interval's prefix is right-maximal. If the bytes preceding its suffixes differ, it is
also left-maximal, and therefore a maximal repeat (Abouelhoda, Kurtz and Ohlebusch,
"Replacing suffix trees with enhanced suffix arrays", 2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tapline.llm.arrays import concat_ranges


class Occurrences(NamedTuple):
    """All occurrences of the maximal repeats, each with its repeat's first position and count."""

    passage: np.ndarray
    offset: np.ndarray
    first_passage: np.ndarray
    first_offset: np.ndarray
    length: np.ndarray
    n_occurrences: np.ndarray


def find_maximal_repeats(
    data: np.ndarray,
    passage_offsets: np.ndarray,
    copies: np.ndarray,
    n_suffixes: np.ndarray,
    min_length: int,
) -> Occurrences:
    """Find the maximal repeats of at least `min_length` bytes in deduplicated passages.

    Passages are delimited by `passage_offsets` and must be in corpus order. Each represents
    `copies` identical passages, and its first `n_suffixes` suffixes are indexed. The start of a
    passage is treated as a unique sentinel that differs from every byte.
    """
    passage = np.repeat(np.arange(len(copies)), n_suffixes)
    position = concat_ranges(passage_offsets[:-1], n_suffixes)
    offset = position - passage_offsets[passage]
    length = passage_offsets[passage + 1] - position
    suffixes, lcp = _enhanced_suffix_array(data, position, length)

    # List suffixes of duplicated passages twice, with a full-length LCP; more would be redundant.
    entries = np.repeat(
        np.arange(len(suffixes)), np.minimum(copies[passage[suffixes]], 2)
    )
    is_duplicate = np.append(False, entries[1:] == entries[:-1])
    suffixes = suffixes[entries]
    lcp = np.where(is_duplicate, length[suffixes], lcp[entries])
    weight = np.where(is_duplicate, 0, copies[passage[suffixes]])

    sentinels = -1 - np.arange(len(entries))
    preceding_bytes = np.where(
        offset[suffixes] > 0, data[position[suffixes] - 1], sentinels
    )
    lengths, lefts, rights = _left_diverse_intervals(lcp, preceding_bytes, min_length)

    sizes = rights - lefts
    members = concat_ranges(lefts, sizes)
    group_starts = np.cumsum(sizes) - sizes
    first_suffixes = np.minimum.reduceat(suffixes[members], group_starts)
    counts = np.add.reduceat(weight[members], group_starts)
    is_original = ~is_duplicate[members]
    group = np.repeat(np.arange(len(sizes)), sizes)[is_original]
    suffix = suffixes[members[is_original]]
    first = first_suffixes[group]
    return Occurrences(
        passage[suffix],
        offset[suffix],
        passage[first],
        offset[first],
        lengths[group],
        counts[group],
    )


def is_outermost_duplicate(
    occurrences: Occurrences, passage_offsets: np.ndarray
) -> np.ndarray:
    """Flag duplicates (occurrences after a repeat's first) not contained in another duplicate."""
    start = passage_offsets[occurrences.passage] + occurrences.offset
    is_duplicate = (
        start != passage_offsets[occurrences.first_passage] + occurrences.first_offset
    )
    stop = (start + occurrences.length) * is_duplicate
    max_stop = np.zeros(passage_offsets[-1] + 1, np.int64)
    np.maximum.at(max_stop[1:], start, stop)
    np.maximum.accumulate(max_stop, out=max_stop)
    return (stop > max_stop[start]) & (stop == max_stop[1:][start])


def lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP intervals bottom-up as (prefix length, start index, exclusive end index).

    `lcp[i]` is the length of the longest common prefix of suffix i and its predecessor.
    """
    stack = [(0, 0)]
    for index, length in enumerate([*lcp, 0]):
        left = index - 1
        while length < stack[-1][0]:
            prefix_length, left = stack.pop()
            yield prefix_length, left, index
        if length > stack[-1][0]:
            stack.append((length, left))


def _enhanced_suffix_array(
    data: np.ndarray, position: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes and their LCP array.

    Passages are short, so suffixes are sorted as zero-padded keys, with length as the tiebreaker.
    """
    width = int(length.max())
    keys = sliding_window_view(
        np.append(data, np.zeros(width + 4, np.uint8)), width + 4
    )[position]
    keys *= np.arange(width + 4, dtype=np.int32) < length.astype(np.int32)[:, None]
    keys[:, width:] = length.astype(">u4")[:, None].view(np.uint8)
    order = np.argsort(keys.view(f"S{width + 4}").ravel(), kind="stable")
    keys, length = keys[order], length[order]
    is_mismatch = keys[1:] != keys[:-1]
    is_mismatch[:, width] = True
    lcp = np.minimum(is_mismatch.argmax(axis=1), np.minimum(length[1:], length[:-1]))
    return order, np.append(0, lcp)


def _left_diverse_intervals(
    lcp: np.ndarray, preceding_bytes: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the intervals with an LCP of at least `min_length` whose preceding bytes differ.

    If a subtree's root is not left-diverse, none of its nodes are, so the subtree is skipped.
    """
    lcp = np.where(lcp >= min_length, lcp, 0)
    change_counts = np.append(0, np.cumsum(preceding_bytes[1:] != preceding_bytes[:-1]))
    subtree_starts = np.flatnonzero(lcp == 0)
    sizes = np.diff(subtree_starts, append=len(lcp))
    is_diverse = (
        change_counts[subtree_starts + sizes - 1] > change_counts[subtree_starts]
    )
    scan_idx = concat_ranges(subtree_starts[is_diverse], sizes[is_diverse])

    change_counts = change_counts[scan_idx].tolist()
    intervals = [
        (length, left, right)
        for length, left, right in lcp_intervals(lcp[scan_idx].tolist())
        if change_counts[right - 1] > change_counts[left]
    ]
    lengths, lefts, rights = np.array(intervals, np.int64).reshape(-1, 3).T
    return np.stack([lengths, scan_idx[lefts], scan_idx[rights - 1] + 1])
