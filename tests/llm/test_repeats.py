import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapline.llm import repeats
from tapline.llm.anchors import split_passages
from tapline.llm.arrays import flatten_bytes
from tapline.llm.suffix_array import find_maximal_repeats
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import force_large_data_plans, assert_same_rows, collect_rows

small_texts = st.lists(
    st.text("ab\0", max_size=24).map(str.encode), min_size=1, max_size=5
)


def reference_remove_repeats(rows, window):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, r in zip(data, removal_mask) if not r),
            )
        )
    return result


def test_remove_repeats_matches_brute_force(spark):
    passage = generate_text(1, 80)
    line = "a line that very many of the documents have in common\n"
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 100,
        "y" * 101,
        "z" * 5000,
        "é" * 400,
        "pattern " * 300,
    ]
    texts += [
        generate_text(2, 9) * 7,
        passage + " and again " + passage,
        generate_text(3, 60_000) + passage,
    ]
    texts += [generate_text(4, 100)] * 5 + [
        generate_text(5, 100)[:length] for length in (90, 99, 100, 101, 300)
    ]
    texts += [
        generate_text(10 + i, 20)
        + line
        + passage[i : 150 + 3 * i]
        + generate_text(i, 9)
        for i in range(60)
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 50), len(texts)), texts))
    assert_same_rows(
        repeats.remove_repeats(make_documents_df(spark, rows)),
        reference_remove_repeats(rows, 100),
    )


@pytest.mark.parametrize("window", [1, 14])
def test_refining_hot_anchors_does_not_change_result(spark, window):
    rng = random.Random(window)
    rows = [
        (i, "".join(rng.choices("ab\0", [9, 9, 1], k=rng.randrange(90))))
        for i in range(150)
    ]
    with force_large_data_plans(spark, hot_rows=5):
        result_df = repeats.remove_repeats(
            make_documents_df(spark, rows), window, shard_suffixes=10
        )
        assert_same_rows(result_df, reference_remove_repeats(rows, window))


def test_strip_repeated_text_preserves_valid_utf8_and_columns(spark):
    shared = generate_text(1, 40)
    rows = [
        (1, f"é{shared}é"),
        (1, f"é{shared}é"),
        (2, f"a©{shared}èb"),
        (3, None),
        (None, shared),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (4, shared), (4, "another text under that ID")]
    )
    cleaned_df = repeats.strip_repeated_text(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        *rows[:2],
        (2, "ab"),
        (3, ""),
        rows[4],
        (4, ""),
        (4, "another text under that ID"),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_long_repeat_forms_one_group_with_all_occurrences(spark):
    first = generate_text(1, 300)
    second = generate_text(2, 50)
    rows = [
        (1, f"<{first}>"),
        (2, f"((({first})){second}|{second}"),
        (3, first),
        (4, generate_text(3, 99)),
    ]
    n_first = len(first.encode())
    n_second = len(second.encode())
    expected = [
        (1, 1, n_first, 3, doc_id, start) for doc_id, start in [(1, 1), (2, 3), (3, 0)]
    ]
    expected += [
        (2, n_first + 5, n_second, 2, 2, n_first + 5 + offset)
        for offset in (0, n_second + 1)
    ]
    assert_same_rows(
        repeats.find_repeat_groups(make_documents_df(spark, rows)), expected
    )


def test_empty_table_has_no_repeats(spark):
    assert collect_rows(repeats.remove_repeats(make_documents_df(spark, []))) == []


@settings(deadline=None, max_examples=300)
@given(small_texts, st.integers(1, 4))
def test_find_maximal_repeats_matches_brute_force(texts, min_length):
    texts = [text + b"abab" for text in texts]
    occurrences_by_substring = {}
    for index, text in enumerate(texts):
        for start in range(len(text)):
            for stop in range(start + min_length, len(text) + 1):
                context = (
                    text[start - 1 : start] or index,
                    text[stop : stop + 1] or index,
                )
                occurrences_by_substring.setdefault(text[start:stop], []).append(
                    (text, start, *context)
                )
    expected = {
        (text, start, *occurrences[0][:2], len(substring), len(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (2, 3)
        )
        for text, start, _, _ in occurrences
    }

    distinct = list(dict.fromkeys(texts))
    data, offsets = flatten_bytes(pa.array(distinct))
    counts = np.array([texts.count(text) for text in distinct])
    result = find_maximal_repeats(
        data, offsets, counts, np.diff(offsets) - min_length + 1, min_length
    )
    actual = [
        (distinct[text_idx], pos, distinct[first_idx], *rest)
        for text_idx, pos, first_idx, *rest in zip(*result)
    ]
    assert sorted(actual) == sorted(expected)


@settings(deadline=None, max_examples=300)
@given(small_texts, st.integers(1, 12), st.integers(0, 6))
def test_each_window_is_in_one_passage_and_equal_windows_share_an_anchor(
    texts, anchor_bytes, extra_bytes
):
    window = anchor_bytes + extra_bytes
    anchors = {}
    covered = []
    passages = split_passages(*flatten_bytes(pa.array(texts)), window, anchor_bytes)
    for text_idx, start, length, anchor, is_periodic in zip(*passages):
        starts = range(start, start + length - window + 1)
        windows = [texts[text_idx][pos : pos + window] for pos in starts]
        assert all(
            anchors.setdefault(substring, anchor) == anchor for substring in windows
        )
        assert is_periodic or len(set(windows)) == len(windows)
        covered += [(text_idx, pos) for pos in starts]
    assert covered == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - window + 1)
    ]
