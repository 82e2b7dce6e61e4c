from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tapline.llm import mixing
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows, table


def reference_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def mix_with_cycling_weights(docs_df):
    return mixing.mix_sources(docs_df, mixing.assign_cyclic_weights(docs_df, [5, 2, 1]))


def test_sources_reach_target_size_with_full_epochs_plus_remainder(spark, any_scale):
    doc_counts = {
        "hot": 300,
        "Z": 2,
        "é": 40,
        "": 25,
        None: 30,
        "\U0001f642": 9,
        "\uffee": 12,
    }
    texts = [
        (generate_text(i, 5 + i % 40), source)
        for source, n in doc_counts.items()
        for i in range(n)
    ]
    texts += [(text, "odd") for text in EDGE_CASE_TEXTS] + [
        (None, "mute"),
        (generate_text(0, 20_000), "hot"),
    ]
    rows = [(i, *text) for i, text in enumerate(texts)]
    rows += [rows[0], (None, "no id", "hot")]
    docs_df = make_documents_df(spark, rows, "source string")
    actual = collect_rows(mix_with_cycling_weights(docs_df))

    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert_same_rows([(row[0], row[1], row[6]) for row in actual], doc_sizes)
    source_sizes = {
        source: sum(row[1] for row in doc_sizes if row[2] == source)
        for _, _, source in doc_sizes
    }
    for source, target in reference_target_sizes(source_sizes).items():
        source_rows = [row for row in actual if row[6] == source]
        assert all(
            row[2:4] == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(row[4] == row[1] * row[5] for row in source_rows)
        assert (
            abs(sum(row[4] for row in source_rows) - target)
            <= max(row[1] for row in source_rows) / 2
        )
        epochs = target // max(source_sizes[source], 1)
        assert {row[5] for row in source_rows if row[1]} <= {epochs, min(epochs + 1, 3)}
    assert Counter(
        collect_rows(mix_with_cycling_weights(docs_df.repartition(7)))
    ) == Counter(actual)


def test_sampling_probability_is_weighted_by_quality(spark):
    quality_scores = [3.0, 1.0, 0.0, None, float("nan")]
    rows = [(i, "a b", "web", quality_scores[i % 5]) for i in range(20_000)] + [
        (-1, "c", "other", 1.0)
    ]
    docs_df = make_documents_df(spark, rows, "source string, grade double")
    weights_df = table(
        spark, "source string, weight double", [("web", 0.1), ("other", None)]
    )
    mix_df = mixing.mix_sources(docs_df, weights_df, quality=F.col("grade"), share=0.04)
    sample_counts = Counter(
        doc_id % 5
        for (doc_id,) in collect_rows(mix_df.filter("taken > 0").select("doc_id"))
    )
    assert sample_counts[0] + sample_counts[1] == sample_counts.total() == 800
    assert 2.3 < sample_counts[0] / sample_counts[1] < 3.5


def test_materialize_mix_repeats_documents_by_copy_count(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (4, None), (None, "e")]
    )
    mix_df = table(
        spark, "doc_id long, copies long", [(1, 3), (2, 0), (3, 2), (3, 1), (None, 1)]
    )
    result_df = mixing.materialize_mix(docs_df, mix_df)
    assert result_df.columns == docs_df.columns
    assert sorted(text for (text,) in collect_rows(result_df.select("text"))) == list(
        "aaaccd"
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        collect_rows(
            mix_with_cycling_weights(make_documents_df(spark, [], "source string"))
        )
        == []
    )
