"""Tests for skewed input, where one ID or duplicate row makes up a large share of the table."""

from collections import Counter

import pytest

from tapline.llm import mixing, repeats, simhash
from tapline.llm.samples import sample_labelled_texts
from tapline.sources.scratch import materialize
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows, table

PASSAGE, N_COPIES = generate_text(1, 25), 9000


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, PASSAGE, "web"),
        (2, "short", "books"),
        (3, generate_text(2, 25), "books"),
    ]
    rows += [(7, PASSAGE, "web"), (None, "nameless", "books")] * N_COPIES
    return materialize(make_documents_df(spark, rows, "source string").repartition(12))


def test_drop_near_duplicates_avoids_task_skew_on_hot_id(docs, no_task_reads_more_than):
    with no_task_reads_more_than(N_COPIES // 3):
        deduplicated = collect_rows(
            simhash.drop_near_duplicates(docs.filter("doc_id IS DISTINCT FROM 1"))
        )
    assert sorted(row[0] for row in deduplicated) == [2, 3, 7]


def test_strip_repeated_text_avoids_task_skew_on_hot_id(docs, no_task_reads_more_than):
    with no_task_reads_more_than(N_COPIES // 3):
        row_counts = Counter(
            row[:2] for row in collect_rows(repeats.strip_repeated_text(docs))
        )
    unique_rows = Counter([(1, PASSAGE), (2, "short"), (3, generate_text(2, 25))])
    assert row_counts == unique_rows + Counter(
        {(7, ""): N_COPIES, (None, "nameless"): N_COPIES}
    )


def test_mix_sources_avoids_task_skew_on_hot_id(spark, docs, no_task_reads_more_than):
    weights_df = table(spark, "source string, weight double", [("web", 1.0)])
    with no_task_reads_more_than(N_COPIES // 2):
        mix_df = materialize(mixing.mix_sources(docs, weights_df, share=1.5))
        mixed_rows = collect_rows(mixing.materialize_mix(docs, mix_df))
    planned_copies = dict(
        collect_rows(mix_df.filter("copies > 0").groupBy("doc_id").sum("copies"))
    )
    assert Counter(row[0] for row in mixed_rows) == planned_copies
    assert len(mixed_rows) == round(1.5 * (26 * N_COPIES + 51) / 25)


def test_texts_sharing_an_id_are_copied_round_robin_at_any_scale(spark, any_scale):
    docs_df = make_documents_df(spark, [(1, "x" * (1 + i % 5)) for i in range(10)])
    mixed_df = mixing.materialize_mix(
        docs_df, table(spark, "doc_id long, copies long", [(1, 13)])
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(len(row[1]) for row in collect_rows(mixed_df)) == {
        1: 4,
        2: 3,
        3: 2,
        4: 2,
        5: 2,
    }


def test_duplicate_rows_count_as_one_repeat_occurrence(spark):
    rows = [(1, PASSAGE), *[(2, PASSAGE), (3, generate_text(2, 25))] * 2]
    expected = [(1, 0, len(PASSAGE.encode()), 2, doc_id, 0) for doc_id in (1, 2)]
    assert_same_rows(
        repeats.find_repeat_groups(make_documents_df(spark, rows)), expected
    )


def test_sampling_returns_one_example_per_labelled_id(spark, docs):
    labels_df = table(
        spark, "doc_id long, label int", [(2, 0), (7, 1), (8, 1), (None, 1)]
    )
    examples = sample_labelled_texts(docs, labels_df, max_examples=10)
    assert_same_rows(examples, [(2, b"short", 0), (7, PASSAGE.encode(), 1)])


def test_cumsum_range_partitions_hot_key_across_tasks(spark, no_task_reads_more_than):
    df = spark.range(32_000).selectExpr("id", "7L AS doc_id", "2L AS size")
    with no_task_reads_more_than(1600):
        totals = collect_rows(
            mixing.with_exclusive_cumsum(df, ["doc_id"], ["id"], "size")
        )
    assert sorted(totals) == [(n, 7, 2, 2 * n) for n in range(32_000)]
