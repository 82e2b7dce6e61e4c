"""Streaming, exactly-once ingestion of sales files into Bronze."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapline.jobs.layers import scan_sales_files
from tapline.operators.checks import any_null
from tapline.session import map_concurrently
from tapline.sources import csv_files, files
from tapline.sources.csv_files import CORRUPT_RECORD_COLUMN
from tapline.sources.lakehouse import Lakehouse
from tapline.sources.schemas import LINE_COLUMNS, SALES_LINE, TEXT, build_schema
from tapline.sources.scratch import cached
from tapline.streaming import batches

DELIVERED_SALES = "delivered_sales"

_LAYER_SCHEMAS = {
    "bronze": build_schema(SALES_LINE, file_name=TEXT),
    "set_aside": build_schema(file_name=TEXT, **{CORRUPT_RECORD_COLUMN: TEXT}),
    "receipts": build_schema(file_name=TEXT),
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def ingest_csv_files(
    landing_dir: str,
    lake: Lakehouse,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the rows of each new CSV file in `landing_dir` to Bronze, tagged with `file_name`.

    The stream only lists files; each micro-batch parses its files using their headers. Records with
    too many fields go to the `set_aside` layer. Every file is also logged in the `receipts` layer,
    so that files with no rows are still tracked.
    """
    reader = batches.build_landing_reader(lake.spark, files_per_batch)
    file_stream = reader.load(landing_dir, "binaryFile", _BINARY_FILE_SCHEMA).select(
        "path", "_metadata.file_path"
    )
    file_name = _relative_file_name(
        F.col("file_path"), files.depth(lake.spark, landing_dir)
    ).alias("file_name")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_layer(layer: str) -> None:
            lake.append(layer_dfs[layer], layer, DELIVERED_SALES, batch_id)

        paths = [row["path"] for row in batch_df.collect()]
        with cached(
            scan_sales_files(batch_df.sparkSession, landing_dir, paths)
        ) as raw_df:
            layer_dfs = {
                "bronze": csv_files.select_parsed_rows(raw_df, file_name),
                "set_aside": csv_files.select_corrupt_records(raw_df).select(
                    file_name, CORRUPT_RECORD_COLUMN
                ),
                "receipts": batch_df.select(file_name),
            }
            map_concurrently(batch_df.sparkSession, write_layer, layer_dfs)

    return batches.start(
        file_stream, write_batch, lake, "ingest_deliveries", interval, "append"
    )


def build_ingestion_report(lake: Lakehouse) -> DataFrame:
    """Return per-file counts of ingested rows, rows with a null field, and corrupt records."""
    bronze_df, corrupt_df, receipts_df = (
        lake.read_or_empty(layer, DELIVERED_SALES, schema)
        for layer, schema in _LAYER_SCHEMAS.items()
    )
    records_df = (
        bronze_df.select("file_name", any_null(LINE_COLUMNS).alias("is_incomplete"))
        .unionByName(corrupt_df, allowMissingColumns=True)
        .unionByName(receipts_df, allowMissingColumns=True)
    )
    return records_df.groupBy("file_name").agg(
        F.count("is_incomplete").alias("n_rows"),
        F.count_if("is_incomplete").alias("n_incomplete"),
        F.count(CORRUPT_RECORD_COLUMN).alias("n_set_aside"),
    )


def _relative_file_name(uri: Column, landing_depth: int) -> Column:
    """Return the path relative to the landing directory. A `*.csv` directory counts as one file."""
    prefix_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{landing_depth}}}/"
    encoded_name = F.regexp_extract(uri, prefix_pattern + r"(.*?\.csv(?=/)|.*)", 1)
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
