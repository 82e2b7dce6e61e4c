"""Document scoring with count-based language models whose tables are too large to broadcast.

A model splits a text into units, and the text's log probability is the sum of the units' entries in
the model table. A bounded number of the most frequent entries is broadcast and covers nearly all
units. The remaining units are looked up with a join, so the table is never pruned. That join is
skew-aware: a hot key, such as a very long word in a footer, stays distributed across tasks.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.arrays import rebatch_by_text_size, to_list_array
from tapline.llm.columns import select_text_bytes
from tapline.operators.skew import lookup_join
from tapline.session import preferring
from tapline.sources.scratch import materialize

# Returns the flattened units of all texts, in order, and the number of units per text.
UnitSplitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

MAX_BROADCAST_ENTRIES = 400_000

_CHUNK_BYTES = 2 << 20
_MAX_BUFFERED_COUNTS = 600_000
_MAX_BROADCAST_UNIT_LENGTH = 64

# Keep Arrow batches small to leave task memory for the count and lookup tables.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@dataclass(frozen=True)
class UnitModel:
    """A count-based language model: a unit splitter (`cutter`) and a lookup `table`.

    The table holds `unit`, `count` (training frequency), `uses` (corpus frequency) and `log_p` for
    every unit of the documents it was built for, including units not seen in training.
    """

    cutter: UnitSplitter
    table: DataFrame


def count_units(
    docs: DataFrame, is_training: Column, splitter: UnitSplitter, unit_type: str
) -> DataFrame:
    """Materialize each `unit` with its frequency in training rows (`count`) and all rows (`uses`).

    Counts are pre-aggregated within each task. A null `is_training` is treated as false.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            buffer.append(
                _count_batch_units(*splitter(batch["text"]), batch["is_training"])
            )
            if sum(map(len, buffer[1:])) > _MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    texts = select_text_bytes(
        docs, F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"unit {unit_type}, count long, uses long"
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("count", "uses")]
    with preferring(docs.sparkSession, _SMALL_BATCH_CONF):
        return materialize(partial_counts.groupBy("unit").agg(*agg_exprs))


def score_documents(
    docs: DataFrame,
    models: Mapping[str, UnitModel],
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return each row's `doc_id` and, per model, `<name>_units`, `<name>_known`, `<name>_log_p`.

    These are the unit count, the count of units seen in training, and the log10 probability.
    The models must have been built for these documents; a missing unit raises an error. Every row
    is scored, even if its ID is null or duplicated. `broadcast_entries` only affects performance.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    with preferring(docs.sparkSession, _SMALL_BATCH_CONF):
        partial_scores = materialize(
            _score_common_units(docs, models, broadcast_entries)
        )
    scores = partial_scores
    for name, model in models.items():
        rare_units = partial_scores.select(
            "row", F.explode(f"{name}_rare").alias("unit")
        )
        missing_unit_error = F.raise_error(
            F.lit(f"the model {name} was built for other documents")
        )
        by_row = lookup_join(rare_units, model.table, ["unit"]).groupBy("row")
        rare_scores = by_row.agg(
            F.count_if(F.col("count") > 0).alias("known"),
            F.sum(F.coalesce("log_p", missing_unit_error)).alias("log_p"),
        )
        totals = {
            f"{name}_{metric}": F.col(f"{name}_{metric}") + F.coalesce(metric, F.lit(0))
            for metric in ("known", "log_p")
        }
        scores = scores.join(rare_scores, "row", "left").withColumns(totals)
        scores = scores.drop("known", "log_p", f"{name}_rare")
    return scores.drop("row")


def _count_batch_units(
    units: pa.Array, lengths: np.ndarray, is_training: pa.Array
) -> pa.Table:
    encoded = units.dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    is_held_out = np.repeat(~is_training.to_numpy(zero_copy_only=False), lengths)
    total, held_out = (
        np.bincount(subset, minlength=vocab_size)
        for subset in (codes, codes[is_held_out])
    )
    return pa.table(
        {"unit": encoded.dictionary, "count": total - held_out, "uses": total}
    )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    pa.default_memory_pool().release_unused()
    grouped = pa.concat_tables(counts).group_by("unit", use_threads=False)
    sums = grouped.aggregate([("count", "sum"), ("uses", "sum")])
    return pa.table(
        {"unit": sums["unit"], "count": sums["count_sum"], "uses": sums["uses_sum"]}
    )


def _score_common_units(
    docs: DataFrame, models: Mapping[str, UnitModel], limit: int
) -> DataFrame:
    """Assign a `row` ID and, per model, score the broadcast units and list the remaining ones."""
    sc = docs.sparkSession.sparkContext
    splitters = {name: model.cutter for name, model in models.items()}
    broadcasts = {
        name: sc.broadcast(_most_frequent_units(m.table, limit))
        for name, m in models.items()
    }

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            columns = {"doc_id": batch["doc_id"]}
            for name, splitter in splitters.items():
                results = _lookup_units(
                    *splitter(batch["text"]), broadcasts[name].value
                )
                columns |= {
                    f"{name}_{suffix}": values for suffix, values in results.items()
                }
            yield pa.record_batch(columns)

    schema = "doc_id long" + "".join(
        f", {name}_units long, {name}_known long, {name}_log_p double"
        f", {name}_rare array<{model.table.schema['unit'].dataType.simpleString()}>"
        for name, model in models.items()
    )
    partial_scores = select_text_bytes(docs).mapInArrow(score_partition, schema)
    return partial_scores.withColumn("row", F.monotonically_increasing_id())


def _lookup_units(
    units: pa.Array, lengths: np.ndarray, lookup_table: pa.Table
) -> dict[str, pa.Array]:
    """Aggregate the units found in `lookup_table` per text; each must have at least one unit."""
    entry_idx = pc.index_in(units, lookup_table["unit"]).fill_null(-1).to_numpy()
    is_rare = entry_idx < 0
    starts = np.cumsum(lengths) - lengths
    is_known = np.append(lookup_table["count"].to_numpy() > 0, False)
    log_p = np.append(lookup_table["log_p"].to_numpy(), 0.0)
    return {
        "units": lengths,
        "known": np.add.reduceat(is_known[entry_idx], starts, dtype=np.int64),
        "log_p": np.add.reduceat(log_p[entry_idx], starts),
        "rare": to_list_array(
            units.filter(is_rare), np.add.reduceat(is_rare, starts, dtype=np.int64)
        ),
    }


def _most_frequent_units(table: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent short units, using a histogram for the cutoff."""
    short_units = table.filter(
        F.octet_length(F.col("unit").cast("string")) <= _MAX_BROADCAST_UNIT_LENGTH
    )
    frequency_bucket = F.floor(8 * F.log2("uses"))
    cutoff, n_entries = -1, 0
    for bucket, count in sorted(
        short_units.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        n_entries += count
        if n_entries > limit:
            cutoff = bucket
            break
    return (
        short_units.filter(frequency_bucket > cutoff)
        .select("unit", "count", "log_p")
        .toArrow()
        .combine_chunks()
    )
