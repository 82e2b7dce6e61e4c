from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql import functions as F

from tapline.llm.language_models import fit_ppm_model, fit_unigram_model
from tapline.llm.scoring import score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 20_000),
    *(generate_text(seed, 40) for seed in range(30)),
]
ROWS = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "Q? baba")]
ROWS += enumerate(
    [*EDGE_CASE_TEXTS, "unseen ΩΩ letters", generate_text(99, 300)], start=100
)
TRAINING_TEXTS = [text for doc_id, text in ROWS if doc_id is not None and doc_id < 100]


def context_target_pairs(text, order):
    padded = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_ppm(text, trie, order):
    log_p = 0.0
    for context, symbol in context_target_pairs(text, order):
        excluded = set()
        for start in range(order + 1):
            counts = {
                s: n for s, n in trie[context[start:]].items() if s not in excluded
            }
            if counts:
                escape_count = len(counts)
                log_p += log10(
                    counts.get(symbol, escape_count)
                    / (sum(counts.values()) + escape_count)
                )
            if symbol in counts:
                break
            excluded |= set(counts)
        else:
            log_p -= log10(256 - len(excluded))
    return log_p


@pytest.mark.parametrize(("order", "broadcast_entries"), [(0, 0), (4, 500), (6, 10**6)])
def test_ppm_matches_reference_trie_with_exclusion(spark, order, broadcast_entries):
    trie = defaultdict(Counter)
    for context, symbol in (
        pair for text in TRAINING_TEXTS for pair in context_target_pairs(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1
    docs_df = make_documents_df(spark, ROWS)
    model = fit_ppm_model(docs_df, F.col("doc_id") < 100, order)
    result_df = score_documents(docs_df, {"ppm": model}, broadcast_entries).select(
        "doc_id", "ppm_log_p"
    )
    assert_same_rows(
        result_df, [(doc_id, reference_ppm(text, trie, order)) for doc_id, text in ROWS]
    )


def test_unigram_scores_match_reference_counts(spark):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in ROWS:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(log10((count + 0.5) / smoothed_total) for count in token_counts)
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), score)
        )
    docs_df = make_documents_df(spark, ROWS)
    model = fit_unigram_model(docs_df, F.col("doc_id") < 100)
    assert_same_rows(
        score_documents(docs_df, {"word": model}, broadcast_entries=300), expected
    )
    with pytest.raises(Exception, match="built for other documents"):
        score_documents(
            make_documents_df(spark, [(1, "novel")]), {"word": model}
        ).collect()


def test_frequent_word_too_long_to_broadcast_does_not_cause_skew(
    spark, no_task_reads_more_than
):
    docs_df = make_documents_df(
        spark, [(i, " ".join(["x" * 100] * 50)) for i in range(400)]
    )
    with no_task_reads_more_than(2000):
        scores_df = score_documents(
            docs_df, {"word": fit_unigram_model(docs_df, F.lit(True))}
        )
        log_p = 50 * log10(20_000.5 / 20_401.5) + log10(400.5 / 20_401.5)
        assert_same_rows(scores_df, [(i, 51, 51, log_p) for i in range(400)])


@pytest.mark.parametrize("rows", [[], [(1, "ab")]])
def test_models_are_uniform_without_training_data(spark, rows):
    docs_df = make_documents_df(spark, rows)
    is_training = F.lit(False)
    models = {
        "word": fit_unigram_model(docs_df, is_training),
        "byte": fit_ppm_model(docs_df, is_training, order=1),
    }
    expected = [(1, 2, 0, 0.0, 3, 0, -3 * log10(256)) for _ in rows]
    assert_same_rows(score_documents(docs_df, models), expected)
