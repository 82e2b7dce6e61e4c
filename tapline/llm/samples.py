"""Size-bounded, deterministic samples for fitting models and selecting pivots."""

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.columns import select_text_bytes
from tapline.sources.scratch import materialize


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest key hash, or all rows if there are fewer.

    Rows whose hash is far above the expected cutoff are filtered out before the sort, so the task
    that merges the per-partition results receives little more than the sample itself.
    """
    key_hash = F.xxhash64(F.lit("sample"), key)
    fraction = (max_rows + 8 * sqrt(max_rows) + 32) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` IDs and return one `doc_id`, `text`, `label` row for each.

    Labels other than 0 and 1, and labels without a matching document, are ignored. An ID with both
    labels is labelled 1, and a duplicate ID resolves to its smallest text in byte order. The limit
    also bounds the broadcast labels, so only the texts of sampled duplicate IDs are shuffled.
    """
    texts = select_text_bytes(docs)
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).filter(
        F.col("label").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    valid_labels = materialize(
        valid_labels.join(texts.groupBy("doc_id").count(), "doc_id")
    )
    sample = materialize(bounded_sample(valid_labels, "doc_id", max_examples))
    unique_ids, duplicate_ids = (
        sample.filter(condition).drop("count")
        for condition in ("count = 1", "count > 1")
    )
    examples = texts.join(F.broadcast(unique_ids), "doc_id")
    if duplicate_ids.isEmpty():
        return examples
    duplicates_by_id = texts.join(F.broadcast(duplicate_ids), "doc_id").groupBy(
        "doc_id", "label"
    )
    return examples.unionByName(
        materialize(duplicates_by_id.agg(F.min("text").alias("text")))
    )
