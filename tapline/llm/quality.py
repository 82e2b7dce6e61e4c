"""Text quality classifier using gradient-boosted trees on document-level features."""

from collections import Counter
from collections.abc import Iterator
from math import log1p
from operator import eq
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapline.llm.arrays import as_lists, as_matrix, rebatch_by_text_size
from tapline.llm.boosting import Forest, fit_forest
from tapline.llm.columns import select_text_bytes
from tapline.llm.samples import bounded_sample, sample_labelled_texts
from tapline.sources.scratch import materialize, scope

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "white_space": whitespace.encode(),
    "line_feeds": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "outcries": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+=@^_|~/\\",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[b in byte_class for byte_class in _BYTE_CLASSES.values()] for b in range(256)],
    float,
)

STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_bytes",
    "bytes_per_word",
    "words_per_line",
    "distinct_words",
    "word_variety",
    "commonest_word",
    "stuttered_words",
    "repeated_lines",
    "finished_lines",
)

_CHUNK_BYTES = 4 << 20


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    n_trees: int = 60,
    depth: int = 4,
) -> Forest:
    """Train the classifier on `labels` (`doc_id`, `label` 0 or 1) using text features only.

    Spark extracts features for a sample of at most `max_examples` labelled rows, and the trees are
    fitted on the collected matrix. If the labels contain only one class, it is always predicted.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            statistics = as_lists(text_statistics(batch["text"]))
            yield batch.select(["doc_id", "label"]).append_column(
                "statistics", statistics
            )

    with scope(docs.sparkSession):
        texts = sample_labelled_texts(docs, labels, max_examples)
        featurized = texts.mapInArrow(
            extract_features, "doc_id long, label int, statistics array<double>"
        )
        examples = bounded_sample(
            materialize(featurized), "doc_id", max_examples
        ).toArrow()
    features = (
        as_matrix(examples["statistics"])
        if len(examples)
        else np.empty((0, len(STATISTICS)))
    )
    return fit_forest(features, examples["label"].to_numpy(), n_trees, depth)


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return each row's `doc_id` and `score`, the predicted probability of label 1.

    Null or empty text is scored with all features set to 0. Every row is scored, even if its ID is
    null or duplicated, and identical texts get identical scores.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            scores = forest.probabilities(text_statistics(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_text_bytes(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the features listed in `STATISTICS` for each UTF-8 encoded text."""
    texts = texts.to_pylist()
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    sizes = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    entropy = (counts / sizes * np.log2(sizes / np.maximum(counts, 1))).sum(axis=1)
    return np.column_stack(
        [
            counts @ _BYTE_CLASS_MATRIX / sizes,
            entropy,
            list(map(_word_and_line_stats, texts)),
        ]
    )


def _word_and_line_stats(text: bytes) -> list[float]:
    """Compute the word- and line-level features of a text."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        log1p(len(text)),
        len(text) / n_words,
        len(words) / n_lines,
        len(word_counts) / n_words,
        log1p(len(word_counts)) / log1p(n_words),
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    ]
