"""Mix sources to target weights by Efraimidis-Spirakis sampling, using only DataFrame operations.

Each source first contributes as many full epochs as fit into its target. The remainder is a
weighted sample without replacement: every document draws an exponential key with its quality as the
rate, and documents are selected in key order until their cumulative size reaches the remaining
budget (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.columns import text_or_empty, words
from tapline.operators.ordering import with_row_number
from tapline.operators.skew import (
    KeySplit,
    join_on_keys,
    small_lookup_join,
    split_hot_keys,
)
from tapline.sources.scratch import materialize

_RANDOM_BITS = 52


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample to match the source weights.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source` for each row.
    Sizes, `target` and `taken` are in words. The budget is `share` of all words, allocated to
    sources by `weights` (`source`, `weight`). Each target is capped at `max_epochs` times the
    source's size, and the excess is redistributed to the other sources by weight. Documents are
    never split, so a source misses its target by at most half a document. `quality` is the sampling
    weight for the final, partial epoch and defaults to `lexical_diversity`. The result depends only
    on the seed and the input rows.

    Null is treated as a regular source. A source without a positive finite weight gets no budget,
    and a source's weights are summed if it is listed more than once. Documents without words are
    never sampled, and those with null or non-positive quality are sampled last. Ties between keys
    are broken by ID. Duplicate rows and rows with a null ID are each counted. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("need a share of at least 0 and at least one epoch")
    keyed = materialize(_with_sampling_keys(docs, quality, seed))
    sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(_allocate_source_targets(sources, weights, share, max_epochs))
    cumulative = with_exclusive_cumsum(
        keyed, ["source"], ["key", "doc_id", "size"], "size"
    )
    joined = small_lookup_join(cumulative, targets, ["source"], null_safe=True)

    size = F.col("size")
    source_size = F.col("source_size")
    target = F.col("target")
    full_epochs = F.floor(F.try_divide(target, source_size))
    is_sampled = F.col("size_before") + size / 2 <= target - full_epochs * source_size
    copies = F.when(size > 0, full_epochs + is_sampled.cast("long")).otherwise(0)
    sampled_words = (copies * size).alias("taken")
    return joined.select(
        "doc_id",
        size,
        source_size,
        target,
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def materialize_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, by its `copies` from `mix_sources`.

    Copies of a duplicated ID are assigned round-robin to its rows, shortest text first. Rows with a
    hot ID stay distributed across many tasks. Rows with a null ID cannot be joined and are dropped.
    """
    copies = (
        mix.filter("copies > 0").groupBy("doc_id").agg(F.sum("copies").alias("copies"))
    )
    split = split_hot_keys(
        docs.select("doc_id", F.struct("*").alias("row")), ["doc_id"]
    )
    ranked = _rank_duplicate_ids(split.join(materialize(copies), "inner"))
    copy_number = F.explode(F.sequence(F.col("turn").cast("long"), "copies", "n_rows"))
    return ranked.filter("turn <= copies").select("row", copy_number).select("row.*")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` over the sorted sources, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "position")
    pattern_array = F.array(*(F.lit(float(weight)) for weight in pattern))
    weight = F.get(pattern_array, ((F.col("position") - 1) % len(pattern)).cast("int"))
    return numbered.select("source", weight.alias("weight"))


def lexical_diversity(tokens: Column) -> Column:
    """Compute Herdan's C, log distinct words over log words: near 1 for prose, low if repetitive."""
    return F.try_divide(
        F.log1p(F.size(F.array_distinct(tokens))), F.log1p(F.size(tokens))
    )


def with_exclusive_cumsum(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str], *value_cols: str
) -> DataFrame:
    """Add `<value>_before`: each value column's sum over the preceding rows with the same key.

    The rows are range-partitioned and materialized, so a hot key spans many tasks. Each task sums
    its own range and adds the totals of the key's preceding ranges, stored as one row per range.
    Ties are broken by input partition ID, so tied rows can also span many tasks.
    """
    with_origin = df.withColumn("origin", F.spark_partition_id())
    range_keys = [*keys, "range"]
    partitioned = with_origin.repartitionByRange(*keys, *sort_cols, "origin").drop(
        "origin"
    )
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))

    def sum_preceding(
        value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(value).alias(value) for value in value_cols)
    )
    offsets = [
        sum_preceding(value, keys, ["range"]).alias(f"{value}_shift")
        for value in value_cols
    ]
    offsets = materialize(totals.select(*range_keys, *offsets))
    sums = [
        (F.col(f"{v}_shift") + sum_preceding(v, range_keys, sort_cols)).alias(
            f"{v}_before"
        )
        for v in value_cols
    ]
    with_offsets = small_lookup_join(partitioned, offsets, range_keys, null_safe=True)
    # Partition by ID, since hash partitioning could assign several ranges to the same task.
    n_ranges = (offsets.agg(F.max("range")).first()[0] or 0) + 1
    return with_offsets.repartitionById(n_ranges, "range").select(*df.columns, *sums)


def _rank_duplicate_ids(split: KeySplit) -> DataFrame:
    """Add `turn`, each `row`'s 1-based row number within its ID, and the ID's count `n_rows`."""
    text = F.col("row.text").cast("string")
    sort_cols = {"n_bytes": F.octet_length(text), "digest": F.xxhash64(text)}
    split = split.map(lambda df: df.withColumns(sort_cols))
    window = Window.partitionBy("doc_id").orderBy(*sort_cols)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "turn": F.row_number().over(window),
        "n_rows": F.count("*").over(full_window),
    }
    regular = split.regular.withColumns(rank_cols)
    if split.hot is None:
        return regular
    row_counts = materialize(
        split.hot.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
    )
    hot = small_lookup_join(split.hot, row_counts, ["doc_id"]).withColumn(
        "turn", F.lit(1)
    )
    hot = with_exclusive_cumsum(hot, ["doc_id"], list(sort_cols), "turn")
    return regular.unionByName(
        hot.withColumn("turn", F.col("turn_before") + 1).drop("turn_before")
    )


def _with_sampling_keys(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """Compute each document's `size` and `key`, an exponential draw with quality as the rate."""
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
    )
    df = docs.select(
        F.col("doc_id").cast("long"),
        "source",
        words(text_or_empty()).alias("words"),
        ((random_bits + 0.5) / 2.0**_RANDOM_BITS).alias("uniform"),
        *([] if quality is None else [quality.cast("double").alias("quality")]),
    )
    if quality is None:
        df = df.withColumn("quality", lexical_diversity(F.col("words")))
    rate = F.greatest(F.nanvl("quality", F.lit(0.0)), F.lit(0.0))
    key = F.coalesce(F.try_divide(-F.log("uniform"), rate), F.lit(float("inf")))
    size = F.size("words").cast("long")
    return df.select("doc_id", "source", size.alias("size"), key.alias("key"))


def _allocate_source_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate each source's `target` by water-filling: min(limit, weight * shared level).

    Sources saturate in ascending order of limit / weight. Assuming all sources before a given one
    are saturated yields a candidate level for the rest; the true level is the maximum candidate.
    """
    weight = F.col("weight").cast("double")
    limit = F.col("source_size") * max_epochs
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    sources = materialize(
        join_on_keys(sources, source_weights, ["source"], "left", null_safe=True)
    )
    total_size, max_weight = sources.agg(F.sum("source_size"), F.max(weight)).first()

    # Decimal sums are independent of row order, so reruns produce identical results.
    scaled = sources.withColumn("weight", (weight / max_weight).cast("decimal(24,18)"))
    weighted = scaled.filter(weight > 0).withColumns(
        {"limit": limit, "room": limit / weight}
    )
    weighted = with_exclusive_cumsum(
        weighted, [], ["room", "source"], "limit", "weight"
    )
    remaining_budget = share * (total_size or 0) - F.col("limit_before")
    remaining_weight = scaled.agg(F.sum("weight")).scalar() - F.col("weight_before")
    level = (
        weighted.agg(F.max(remaining_budget / remaining_weight.cast("double"))).first()[
            0
        ]
        or 0.0
    )
    target = F.least(limit.cast("double"), F.coalesce(weight, F.lit(0.0)) * level)
    return scaled.select("source", "source_size", target.alias("target"))
