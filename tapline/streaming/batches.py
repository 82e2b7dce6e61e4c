"""Shared streaming helpers: query startup, running counts and idempotent micro-batch writes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tapline.operators.skew import repartition_if_large
from tapline.session import preferring, get_task_row_limit
from tapline.sources import schemas
from tapline.sources.lakehouse import Lakehouse
from tapline.sources.scratch import cached

# State never expires, so keep it on executor disk in RocksDB and use changelog checkpointing.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Limit memory use: scan tasks buffer or sort their input, and each state partition has a write buffer.
_SMALL_SPLIT_OPTIONS = {"spark.sql.files.maxPartitionBytes": "16m"}
_SMALL_TASK_OPTIONS = {
    **_SMALL_SPLIT_OPTIONS,
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


def build_landing_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader that reads at most `files_per_batch` files per micro-batch."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_sales_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw sales rows from the Parquet files in the landing directory."""
    return (
        build_landing_reader(spark, files_per_batch)
        .schema(schemas.TRANSACTIONS)
        .parquet(landing_dir)
    )


@contextmanager
def sized_for(spark: SparkSession, rows_per_batch: int) -> Iterator[None]:
    """Size shuffle partitions to `rows_per_batch` for streams first started in this context.

    Spark never repartitions streaming state, so use one partition per core, or more if needed to
    keep each task within the session's row limit. Each batch's files are assigned to tasks using
    the session config in effect when it runs, so await the streams inside the context.
    """
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    partitions_per_core = max(
        1, ceil(rows_per_batch / (cores * get_task_row_limit(spark)))
    )
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, cores * partitions_per_core)
    try:
        with preferring(spark, _SMALL_TASK_OPTIONS if partitions_per_core > 1 else {}):
            yield
    finally:
        spark.conf.set(conf_key, previous_value)


def start(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    lake: Lakehouse,
    name: str,
    interval: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a `foreachBatch` query with its checkpoint in the lakehouse.

    `interval` sets a processing-time trigger, such as "5 minutes". If omitted, the query processes
    all available files and then stops.
    """
    checkpoint_path = lake.path("checkpoints", name)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    with preferring(stream_df.sparkSession, STATE_OPTIONS):
        return writer.start(outputMode=output_mode, checkpointLocation=checkpoint_path)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Unlike `dropDuplicates`, an aggregation combines duplicates map-side, so a heavily duplicated
    row does not skew one task. Batches are identified by timestamp, which is stable across replays.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    is_first = (F.min("batch_time") == F.max("batch_time")).alias("is_first")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_first)
        .filter("is_first")
        .drop("is_first")
    )


def with_running_counts(stream_df: DataFrame) -> DataFrame:
    """Union the incoming rows with one row per distinct row that holds its running count (`total`).

    The totals are kept in Spark's state store. `extract_batch_counts` converts a micro-batch of
    this stream into prior and current-batch counts.
    """
    totals_df = stream_df.groupBy(*stream_df.columns).agg(F.count("*").alias("total"))
    return totals_df.unionByName(stream_df, allowMissingColumns=True)


def extract_batch_counts(batch_df: DataFrame) -> DataFrame:
    """Count each distinct row in this batch (`copies`) and in prior batches (`earlier_copies`)."""
    batch_count = F.count_if(F.col("total").isNull())
    return batch_df.groupBy(*batch_df.drop("total").columns).agg(
        batch_count.alias("copies"),
        (F.max("total") - batch_count).alias("earlier_copies"),
    )


def upsert_totals(
    lake: Lakehouse,
    table: tuple[str, str],
    deltas_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> None:
    """Add a batch's deltas, one row per key, to the stored totals.

    Each stored row records the last batch ID applied to it, so replays are idempotent. For a
    partitioned table, only partitions with deltas are read and rewritten. The totals grow larger
    than any single batch, so the aggregation is repartitioned based on its own row count.
    """

    def existing_value(name: str) -> Column:
        return F.when(F.col("is_old"), F.col(name))

    with cached(
        deltas_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    ) as updates_df:
        existing_df = lake.read_touched(updates_df, *table)
        combined_df = existing_df.withColumn("is_old", F.lit(True)).unionByName(
            updates_df, allowMissingColumns=True
        )
        already_applied = F.max(existing_value("batch_id")) >= batch_id
        total_cols = [
            F.when(already_applied, F.sum(existing_value(name)))
            .otherwise(F.sum(name))
            .alias(name)
            for name in deltas_df.drop(*keys).columns
        ]
        grouped = repartition_if_large(
            combined_df, keys, existing_df.count() + updates_df.count()
        ).groupBy(*keys)
        with preferring(lake.spark, _SMALL_SPLIT_OPTIONS):
            lake.rewrite(
                grouped.agg(*total_cols, F.max("batch_id").alias("batch_id")), *table
            )
