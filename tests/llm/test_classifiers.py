import numpy as np
import pyarrow as pa
import pytest

from tapline.llm import quality, toxicity
from tapline.llm.boosting import fit_forest
from tapline.llm.samples import sample_labelled_texts
from tapline.llm.sentences import split_sentences
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows, table

# Synthetic insults with realistic variation in casing, punctuation and inflection.
INSULTS = [
    "you “Grumbak” there!",
    "what a SNORZLE!",
    "zwöcker and more.",
    "all grumbaks here?",
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=1000),
    (1003, "one"),
    (None, "no id"),
]


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, label int", rows)


def make_toxic_text(seed):
    return f"{generate_text(seed, 5 + seed % 90)}. {INSULTS[seed // 7 % 4]} {generate_text(-seed, seed % 50)}"


def make_corrupted_text(seed):
    """Generate low-quality text using one of three corruption patterns."""
    words = generate_text(seed, 30 + seed % 90).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:5] * 9)),
    ][seed % 3]


def test_toxicity_model_flags_sentences_from_document_labels(spark):
    rows = [
        (i, generate_text(i, 10 + i % 150) if i % 7 else make_toxic_text(i))
        for i in range(700)
    ]
    long_text = generate_text(1, 150_000)
    rows += [*EDGE_CASE_ROWS, (2001, long_text), (2002, f"{long_text}. {INSULTS[1]}")]
    docs_df = make_documents_df(spark, rows)
    text_by_id = dict(rows)
    labels = [(i, int(i % 7 == 0)) for i in range(400)] + [
        (1000, 0),
        (1001, None),
        (None, 1),
    ]
    model = toxicity.fit_toxicity(
        docs_df, make_labels_df(spark, labels), max_examples=350
    )

    scored = collect_rows(toxicity.score_toxicity(docs_df, model))
    assert len(scored) == len(rows) and all(0 < score <= 1 for _, score, _ in scored)
    for doc_id, score, toxic_spans in scored:
        flagged = [
            text_by_id[doc_id].encode()[s["start"] : s["stop"]].decode()
            for s in toxic_spans
        ]
        assert flagged == [
            insult for insult in INSULTS if insult in (text_by_id[doc_id] or "")
        ]
        assert (score >= 0.5) == bool(flagged)

    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [(row[0],) for row in scored if row[1] < 0.5]
    )


@pytest.mark.parametrize(("dropout", "kept"), [(0.0, [1, 2]), (0.5, [2])])
def test_dropout_learns_insult_that_only_co_occurs_with_another(spark, dropout, kept):
    suffixes = {0: INSULTS[0], 5: f"{INSULTS[0]} {INSULTS[1]}"}
    docs_df = make_documents_df(
        spark,
        [
            (i, f"{generate_text(i, 30)}. {suffixes.get(i % 10, '')}")
            for i in range(300)
        ],
    )
    labels_df = make_labels_df(spark, [(i, int(i % 5 == 0)) for i in range(300)])
    model = toxicity.fit_toxicity(docs_df, labels_df, dropout=dropout)
    held_out_df = make_documents_df(
        spark, [(1, INSULTS[1]), (2, generate_text(999, 300))]
    )
    assert (
        sorted(row[0] for row in collect_rows(toxicity.drop_toxic(held_out_df, model)))
        == kept
    )


def test_sentence_scores_combine_by_noisy_or(spark):
    model = toxicity.ToxicityModel({"meh": 5.5}, leak=0.0)
    docs_df = make_documents_df(spark, [(1, "Meh."), (2, "Meh. Fine. So meh\nmeh")])
    (_, score_1x, spans_1x), (_, score_3x, spans_3x) = sorted(
        collect_rows(toxicity.score_toxicity(docs_df, model))
    )
    assert score_1x < 0.5 and score_3x == pytest.approx(1 - (1 - score_1x) ** 3)
    assert spans_1x == [] and [span["start"] for span in spans_3x] == [0, 11, 18]


def test_sentences_split_on_punctuation_before_space_and_on_newlines():
    result = split_sentences(
        pa.array(["v1.2 «é»! ...b\nc".encode(), b"", b"\xff\xfe d\xe2"])
    )
    assert result.words.to_pylist() == ["v1", "2", "é", "b", "c", "\ufffd\ufffd", "d"]
    assert (result.sentence.tolist(), result.owner.tolist()) == (
        [0, 0, 0, 1, 2, 3, 3],
        [0, 0, 0, 2],
    )


def test_quality_model_is_accurate_on_held_out_documents(spark):
    rows = [
        (i, generate_text(i, 20 + i % 200) if i % 4 else make_corrupted_text(i))
        for i in range(600)
    ]
    docs_df = make_documents_df(
        spark, [*rows, *EDGE_CASE_ROWS, (601, generate_text(1, 150_000))]
    )
    forest = quality.fit_quality(
        docs_df, make_labels_df(spark, [(i, int(i % 4 > 0)) for i in range(300)])
    )
    scored = collect_rows(quality.score_quality(docs_df, forest))
    assert len(scored) == 601 + len(EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scored
    )
    held_out = [(i, score) for i, score in scored if i in range(300, 602)]
    assert np.mean([(score >= 0.5) == (i % 4 > 0) for i, score in held_out]) >= 0.99


def test_text_statistics_match_names_and_are_zero_for_empty_text():
    empty_stats, text_stats = quality.text_statistics(
        pa.array([b"", b"Go go.\nGo go.\nso so"])
    )
    stats_by_name = dict(zip(quality.STATISTICS, text_stats, strict=True))
    assert not empty_stats.any()
    assert [stats_by_name[name] for name in ("upper_case", "stuttered_words")] == [
        2 / 19,
        1 / 6,
    ]
    assert [stats_by_name[name] for name in ("repeated_lines", "finished_lines")] == [
        1 / 3,
        2 / 3,
    ]


def test_forest_learns_feature_interaction_and_matches_naive_traversal():
    samples = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = ((samples[:, 0] > 0.2) ^ (samples[:, 2] > -0.3)).astype(int)
    forest = fit_forest(samples[:2000], labels[:2000])
    probabilities = forest.probabilities(samples[2000:])
    assert np.mean((probabilities >= 0.5) == labels[2000:]) > 0.97
    for sample, probability in zip(samples[2000:2020], probabilities):
        logit = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            logit += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_scores_fall_back_to_priors_without_labels(spark, rows):
    docs_df = make_documents_df(spark, rows)
    labels_df = make_labels_df(spark, [])
    scores_df = quality.score_quality(docs_df, quality.fit_quality(docs_df, labels_df))
    assert collect_rows(scores_df) == [(1, 0.5) for _ in rows]
    assert toxicity.drop_toxic(
        docs_df, toxicity.fit_toxicity(docs_df, labels_df)
    ).count() == len(rows)


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs_df = make_documents_df(spark, [(i, "text") for i in range(0, 2000, 2)])
    labels_df = make_labels_df(spark, [(i, i % 3) for i in range(2000)])
    sample = collect_rows(sample_labelled_texts(docs_df, labels_df, 50))
    assert len(sample) == 50 and all(
        label == doc_id % 3 < 2 for doc_id, _, label in sample
    )
    assert_same_rows(
        sample_labelled_texts(docs_df.repartition(5), labels_df.repartition(4), 50),
        sample,
    )
