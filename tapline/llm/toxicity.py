"""Toxicity classification by multiple-instance learning, with documents as bags of sentences.

A logistic model over words and word stems scores each sentence. A document is toxic if any of its
sentences is, so its score is the noisy-OR of the sentence scores (Maron and Lozano-Perez, "A
framework for multiple-instance learning", 1998). Only documents are labelled. Fitting the noisy-OR
attributes those labels to individual sentences, which can then be flagged.

A sentence's hazard is -ln(1 - score), so the noisy-OR becomes a sum of hazards. A sentence with no
weighted terms has zero hazard, so length alone never makes a document toxic. A small per-document
`leak` accounts for labels that no term explains.

One sentence is enough to explain a label, so a plain fit never learns an insult that only co-occurs
with stronger ones in the training data. Training therefore uses sentence dropout: each toxic
document is presented as several views, each with a random subset of its sentences masked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.arrays import rebatch_by_text_size, to_list_array, run_starts, sigmoid
from tapline.llm.columns import select_text_bytes, text_or_empty
from tapline.llm.samples import sample_labelled_texts
from tapline.llm.sentences import split_sentences
from tapline.sources.scratch import materialize, scope

THRESHOLD = 0.5

_CHUNK_BYTES = 2 << 20
_STEM_LENGTH = 4
_BASE_LOGIT = -6.0
_VIEWS_PER_DOCUMENT = 8

# Feature selection thresholds on a term's log-likelihood ratio and odds ratio.
_MIN_EVIDENCE = 3.0
_MIN_ODDS_RATIO = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for lowercase words and stems (first four letters plus `*`), and the leak hazard."""

    weights: dict[str, float]
    leak: float


class _TermBags(NamedTuple):
    """Document labels, plus the document index, sentence offset and term index per occurrence."""

    labels: np.ndarray
    document: np.ndarray
    sentence: np.ndarray
    term: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    max_term_occurrences: int = 1_000_000,
    l1_penalty: float = 0.75,
    dropout: float = 0.5,
) -> ToxicityModel:
    """Fit a toxicity model to `labels` (`doc_id`, `label` 0 or 1), using only text features.

    Training uses a sample of at most `max_examples` labelled documents, from which Spark selects
    the `max_terms` terms most predictive of label 1. If these occur more than
    `max_term_occurrences` times, whole documents are downsampled to roughly that limit.
    `l1_penalty` is the regularization strength, which drives unneeded weights to zero. Without
    toxic examples, no term gets a weight. `dropout` is the probability of masking a sentence in a
    view of a toxic document; the masks use a fixed seed.
    """
    if not 0 <= dropout < 1:
        raise ValueError("the dropout must be at least 0 and below 1")
    with scope(docs.sparkSession):
        examples = sample_labelled_texts(docs, labels, max_examples)
        terms = _select_predictive_terms(examples, max_terms)
        bags = _collect_bags(
            examples, terms["term"].combine_chunks(), max_term_occurrences
        )
    weights, leak = _fit_noisy_or(bags, terms["share"].to_numpy(), l1_penalty, dropout)
    term_weights = zip(terms["term"].to_pylist(), weights.tolist())
    return ToxicityModel(
        {term: weight for term, weight in term_weights if weight > 0}, leak
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` from 0 to 1, and `offending` sentences.

    Each offending sentence has `start` and `stop` UTF-8 byte offsets and its own `score`. The list
    holds every sentence scoring at least 0.5 and, if the document scores at least 0.5, always its
    top-scoring sentences, including ties. A null or empty text is scored on the leak alone. Every
    row is scored, even if its ID is null or duplicated.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    scored = select_text_bytes(docs).select(
        "doc_id", _toxicity_column(F.col("text"), model).alias("judgement")
    )
    return scored.select("doc_id", "judgement.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below 0.5, preserving all columns."""
    return docs.filter(
        _toxicity_column(text_or_empty().cast("binary"), model)["score"] < THRESHOLD
    )


def _toxicity_column(text: Column, model: ToxicityModel) -> Column:
    terms = pa.array(list(model.weights), pa.string())
    weights = np.array(list(model.weights.values()))
    leak = model.leak

    @F.arrow_udf(
        "score double, offending array<struct<start long, stop long, score double>>"
    )
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        chunks = rebatch_by_text_size([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        return pa.concat_arrays(
            [_score_texts(chunk["text"], terms, weights, leak) for chunk in chunks]
        )

    return toxicity_udf(text)


def _score_texts(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray, leak: float
) -> pa.Array:
    sentences = split_sentences(texts)
    word_idx, term_idx = _find_term_occurrences(sentences.words, terms)
    matched, inverse = np.unique(sentences.sentence[word_idx], return_inverse=True)
    hazards = _hazard(np.bincount(inverse, weights[term_idx]))
    doc_idx = sentences.owner[matched]
    doc_scores = -np.expm1(-leak - np.bincount(doc_idx, hazards, minlength=len(texts)))

    sentence_scores = -np.expm1(-hazards)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_idx, sentence_scores)
    is_offending = (doc_scores[doc_idx] >= THRESHOLD) & (
        sentence_scores >= np.minimum(max_scores, THRESHOLD)[doc_idx]
    )
    spans = [
        sentences.start[matched[is_offending]],
        sentences.stop[matched[is_offending]],
        sentence_scores[is_offending],
    ]
    offending = to_list_array(
        pa.StructArray.from_arrays(spans, ["start", "stop", "score"]),
        np.bincount(doc_idx[is_offending], minlength=len(texts)),
    )
    return pa.StructArray.from_arrays([doc_scores, offending], ["score", "offending"])


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, _BASE_LOGIT + weight_sums) - np.logaddexp(0, _BASE_LOGIT)


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return the lowercased words, followed by their stems."""
    lowercased = pc.utf8_lower(words)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(lowercased, 0, _STEM_LENGTH), "*", ""
    )
    return pa.concat_arrays([lowercased, stems])


def _find_term_occurrences(
    words: pa.DictionaryArray, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and term index of every word or stem match, in text order."""
    term_idx = pc.index_in(_extract_terms(words.dictionary), terms).fill_null(-1)
    terms_by_code = term_idx.to_numpy().reshape(2, -1).T
    codes = words.indices.to_numpy()
    matched_words = np.flatnonzero((terms_by_code >= 0).any(axis=1)[codes])
    match_idx, term_type = np.nonzero(terms_by_code[codes[matched_words]] >= 0)
    return (
        matched_words[match_idx],
        terms_by_code[codes[matched_words[match_idx]], term_type],
    )


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Select the terms most predictive of label 1, with their smoothed toxic rate as `share`."""
    toxic, clean = F.col("toxic"), F.col("clean")
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "term string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    n_toxic, n_clean = examples.agg(
        *(F.count_if(F.col("label") == x) for x in (1, 0))
    ).first()

    def log_likelihood(a: Column, b: Column) -> Column:
        xlogx_a, xlogx_b, xlogx_total = (
            F.when(n > 0, n * F.log(n)).otherwise(0) for n in (a, b, a + b)
        )
        return xlogx_a + xlogx_b - xlogx_total

    log_likelihood_ratio = (
        log_likelihood(toxic, clean)
        + log_likelihood(n_toxic - toxic, n_clean - clean)
        - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    has_high_odds_ratio = toxic * (n_clean - clean) > _MIN_ODDS_RATIO * clean * (
        n_toxic - toxic
    )
    candidates = counts.filter(
        has_high_odds_ratio & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    top_terms = candidates.orderBy(log_likelihood_ratio.desc(), "term").limit(max_terms)
    return top_terms.select(
        "term", (toxic / (toxic + clean + 2)).alias("share")
    ).toArrow()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents that contain each term, per batch."""
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        sentences = split_sentences(batch["text"])
        terms = _extract_terms(sentences.words.dictionary).dictionary_encode()
        terms_by_word = terms.indices.to_numpy().reshape(2, -1)[
            :, sentences.words.indices.to_numpy()
        ]
        term_doc_keys = np.sort(
            (
                terms_by_word * np.int64(len(batch))
                + sentences.owner[sentences.sentence]
            ).ravel()
        )
        term_idx, doc_idx = np.divmod(
            term_doc_keys[run_starts(term_doc_keys)], len(batch)
        )
        labels, n_terms = batch["label"].to_numpy()[doc_idx], len(terms.dictionary)
        toxic, clean = (
            np.bincount(term_idx[labels == x], minlength=n_terms) for x in (1, 0)
        )
        yield pa.record_batch(
            {"term": terms.dictionary, "toxic": toxic, "clean": clean}
        )


def _collect_bags(
    examples: DataFrame, terms: pa.Array, max_term_occurrences: int
) -> _TermBags:
    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            sentences = split_sentences(batch["text"])
            word_idx, term_idx = _find_term_occurrences(sentences.words, terms)
            sentence_idx = sentences.sentence[word_idx]
            n_occurrences = np.bincount(
                sentences.owner[sentence_idx], minlength=len(batch)
            )
            bags = batch.select(["doc_id", "label"]).append_column(
                "term", to_list_array(term_idx, n_occurrences)
            )
            yield bags.append_column(
                "sentence", to_list_array(sentences.start[sentence_idx], n_occurrences)
            )

    schema = "doc_id long, label int, term array<int>, sentence array<long>"
    bags = materialize(examples.mapInArrow(extract_occurrences, schema))
    fraction = max_term_occurrences / max(
        bags.agg(F.sum(F.size("term"))).first()[0] or 0, 1
    )
    sample = (
        bags.filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
        .toArrow()
        .sort_by("doc_id")
    )
    doc_idx = np.repeat(
        np.arange(len(sample)), pc.list_value_length(sample["term"]).to_numpy()
    )
    sentence_starts, term_idx = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("sentence", "term")
    )
    return _TermBags(sample["label"].to_numpy(), doc_idx, sentence_starts, term_idx)


def _sample_dropout_views(
    doc_idx: np.ndarray, labels: np.ndarray, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence and view indices left after dropout. Clean documents are never masked."""
    draws = np.random.default_rng(0).random(
        (_VIEWS_PER_DOCUMENT, len(doc_idx)), np.float32
    )
    replica_idx, retained_idx = np.nonzero(draws >= dropout * labels[doc_idx])
    return retained_idx, replica_idx * len(labels) + doc_idx[retained_idx]


def _fit_noisy_or(
    bags: _TermBags, toxic_rates: np.ndarray, l1_penalty: float, dropout: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the leak by maximizing the L1-penalized likelihood with Rprop.

    Each parameter moves against its gradient by a step that grows while the sign is unchanged and
    halves when it flips. The maximum step size decays every iteration, so the fit always terminates.
    """
    starts = run_starts(bags.document, bags.sentence)
    sentence_idx = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(bags.term))
    )
    retained_idx, view_idx = _sample_dropout_views(
        bags.document[starts], bags.labels, dropout
    )
    is_toxic = np.tile(bags.labels == 1, _VIEWS_PER_DOCUMENT)

    def compute_gradient(weights: np.ndarray, leak: float) -> np.ndarray:
        weight_sums = np.bincount(sentence_idx, weights[bags.term])
        hazards = leak + np.bincount(
            view_idx, _hazard(weight_sums)[retained_idx], minlength=len(is_toxic)
        )
        grad_hazards = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        grad_hazards /= _VIEWS_PER_DOCUMENT
        grad_sums = np.bincount(
            retained_idx, grad_hazards[view_idx], len(weight_sums)
        ) * sigmoid(_BASE_LOGIT + weight_sums)
        grad_weights = (
            np.bincount(bags.term, grad_sums[sentence_idx], minlength=len(weights))
            + l1_penalty
        )
        # Prior on the leak: pseudo-counts of 0.5 toxic and 10 clean documents with no terms.
        return np.append(grad_weights, grad_hazards.sum() + 10 - 0.5 / np.expm1(leak))

    # Initialize weights so each term alone predicts its toxic rate; the last parameter is ln(leak).
    params = np.append(
        np.maximum(np.log(toxic_rates / (1 - toxic_rates)) - _BASE_LOGIT, 0), -4.0
    )
    steps = np.full(len(params), 0.1)
    grad_sign = np.zeros(len(params))
    max_step = 0.5
    while max_step > 0.01:
        prev_sign = grad_sign
        grad_sign = np.sign(compute_gradient(params[:-1], np.exp(params[-1])))
        steps = np.clip(
            steps * np.where(prev_sign * grad_sign < 0, 0.5, 1.2), 1e-3, max_step
        )
        params -= grad_sign * steps
        params[:-1] = np.maximum(params[:-1], 0)
        max_step *= 0.98
    return params[:-1], float(np.exp(params[-1]))
