"""Byte-level prediction by partial matching (PPM), with a word unigram model as a baseline.

PPM predicts a byte from the longest context in which it occurred during training. Backing off from
a longer context costs an escape, and that context's symbols are excluded from the shorter ones
(Cleary and Witten, 1984; the escape estimate is method C of Moffat, "Implementing the PPM data
compression scheme", 1990).

The context trie is built from all training text, unpruned, and stored as one Spark table per depth.
An n-gram is a context plus the next byte, packed into a long with the oldest byte least
significant. A context has at most 256 symbols and an n-gram at most 256 children, so no window or
join here can be skewed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.arrays import flatten_bytes, pack_ngrams, concat_ranges
from tapline.llm.scoring import UnitModel, count_units
from tapline.sources.scratch import materialize, materialize_with_cleanup

MAX_ORDER = 6
ALPHABET_SIZE = 256

# This byte never occurs in UTF-8. It pads the context at the start of a text and marks its end.
BOUNDARY_BYTE = b"\xff"


def fit_ppm_model(docs: DataFrame, is_training: Column, order: int = 4) -> UnitModel:
    """Fit a PPM model with contexts of up to `order` bytes on the training rows, to score all rows.

    Each text is ASCII-lowercased and followed by an end marker, so a null or empty text consists of
    the marker only. Duplicate rows are each counted. Without training rows, the distribution is
    uniform over all 256 symbols.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _extract_byte_ngrams(texts, order)

    def build() -> DataFrame:
        return _with_ngram_log_probs(
            count_units(docs, is_training, tokenize, "long"), order
        )

    return UnitModel(tokenize, materialize_with_cleanup(docs.sparkSession, build))


def fit_unigram_model(
    docs: DataFrame, is_training: Column, smoothing: float = 0.5
) -> UnitModel:
    """Fit a smoothed unigram model over ASCII-lowercased words and one end marker per text.

    With N training tokens, vocabulary size V and smoothing s, a token with count c has probability
    (c + s) / (N + s (V + 1)).
    """
    counts = count_units(docs, is_training, _tokenize_words, "binary")
    n_tokens, vocab_size = counts.agg(
        F.sum("count"), F.count_if(F.col("count") > 0)
    ).first()
    denominator = (n_tokens or 0) + smoothing * (vocab_size + 1)
    log_p = F.log10((F.col("count") + smoothing) / denominator)
    return UnitModel(_tokenize_words, counts.withColumn("log_p", log_p))


def _with_ngram_log_probs(ngrams: DataFrame, order: int) -> DataFrame:
    """Add `log_p` to the highest-order n-gram counts by traversing the trie from its root.

    At each depth, `fallback` is the log probability of the n-gram's last byte after escaping from
    its context. A context's symbols are a superset of those of longer contexts, so excluding its
    own symbols is sufficient.
    """
    count = F.col("count")
    parent = F.shiftright("unit", 8)
    levels = [ngrams]
    for _ in range(order):
        lower_order = (
            levels[0].groupBy(parent.alias("unit")).agg(F.sum(count).alias("count"))
        )
        levels.insert(0, materialize(lower_order))

    uniform_log_p = -F.log10(ALPHABET_SIZE - F.col("n_symbols"))
    nodes = _with_context_sums(levels[0], 0).withColumn("fallback", uniform_log_p)
    for depth, level in enumerate(levels[1:], start=1):
        parent_stats = F.struct("count", "total", "n_symbols", "fallback").alias("up")
        parents = nodes.select(F.col("unit").alias("parent"), parent_stats)
        joined = level.withColumn("parent", parent).join(parents, "parent")
        excluded = F.when(count > 0, F.col("up.count")).otherwise(0)
        fallback = _log_probability(
            F.col("up.count"),
            F.col("up.total") - F.col("excluded"),
            F.col("up.n_symbols") - F.col("n_symbols"),
            F.col("up.fallback"),
        )
        nodes = _with_context_sums(joined, depth, excluded=excluded)
        nodes = nodes.withColumn("fallback", fallback)
    log_p = _log_probability(
        count, F.col("total"), F.col("n_symbols"), F.col("fallback")
    )
    return nodes.select("unit", "count", "uses", log_p.alias("log_p"))


def _log_probability(
    count: Column, total: Column, n_symbols: Column, fallback: Column
) -> Column:
    """Apply method C: one escape count per distinct symbol, and no cost if there are no symbols."""
    symbol_log_p, escape_log_p = (
        F.log10(F.try_divide(n, total + n_symbols)) for n in (count, n_symbols)
    )
    return F.when(count > 0, symbol_log_p).otherwise(
        F.coalesce(escape_log_p, F.lit(0.0)) + fallback
    )


def _with_context_sums(
    ngrams: DataFrame, depth: int, **extra_terms: Column
) -> DataFrame:
    """Add the `total` count, `n_symbols` and sums of `extra_terms` over each n-gram's context."""
    terms = {
        "total": F.col("count"),
        "n_symbols": (F.col("count") > 0).cast("int"),
        **extra_terms,
    }
    keyed = ngrams.withColumn("context", F.col("unit").bitwiseAND((1 << 8 * depth) - 1))
    context_window = Window.partitionBy("context")
    return keyed.withColumns(
        {name: F.sum(term).over(context_window) for name, term in terms.items()}
    )


def _to_lowercase(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts.view(pa.string())).view(pa.binary())


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    padded = pc.binary_join_element_wise(
        BOUNDARY_BYTE * order, _to_lowercase(texts), BOUNDARY_BYTE, b""
    )
    data, offsets = flatten_bytes(padded)
    valid_mask = np.ones(len(data), bool)
    valid_mask[concat_ranges(offsets[1:] - order, np.full(len(texts), order))] = False
    return (
        pa.array(pack_ngrams(data, order + 1).view(np.int64)[valid_mask]),
        np.diff(offsets) - order,
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    terminated = pc.binary_join_element_wise(
        _to_lowercase(texts), BOUNDARY_BYTE, b" "
    ).view(pa.string())
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    lengths = tokens.value_lengths().to_numpy().astype(np.int64)
    return tokens.flatten().view(pa.binary()), lengths
