"""Table storage for the lakehouse layers: `bronze`, `silver`, `rejected`, `gold` and `output`."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapline.sources import csv_files, files, schemas, scratch

log = logging.getLogger(__name__)

# Layers stored as CSV for users and downstream systems, with their column-to-header mappings.
CSV_HEADERS = {
    "rejected": {
        "reject_reason": "__reject_reason__",
        "source_dataset": "__source_dataset__",
    },
    "output": {
        "outlet_id": "Outlet_ID",
        "maximum_monthly_liters": "Maximum_Monthly_Liters",
    },
}

# Tables that grow with the sales data are partitioned so an update rewrites only some partitions.
PARTITIONING = {
    ("silver", "transactions"): ("year",),
    ("silver", "outlet_features"): ("bucket",),
    ("gold", "outlet_months"): ("year", "month"),
}

_SCHEMAS = {
    "bronze": schemas.RAW,
    "silver": schemas.SILVER,
    "rejected": schemas.REJECTED,
    "output": {"predictions": schemas.PREDICTIONS},
}
_PENDING = "pending"

# Each appended batch is its own partition. Tables that start with a full load need the same layout.
BATCH_ID_COLUMN = "batch_id"
_OVERWRITE_THEN_APPEND_TABLES = {
    ("silver", "transactions"),
    ("silver", "monthly_orders"),
    ("rejected", "transactions"),
}


def batch_table_name(name: str, batch_id: int | str) -> str:
    """Return the table name used to read or rewrite a single batch partition."""
    return f"{name}/{BATCH_ID_COLUMN}={batch_id}"


@dataclass(frozen=True)
class Lakehouse:
    """Tables stored at `root/layer/name`, mostly as Parquet. Assumes one writer per table at a time."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the checkpoint directory, for jobs with no configured root."""
        return cls(spark, scratch.new_scratch_path(spark, "lakehouse"))

    def path(self, layer: str, name: str) -> str:
        """Return the table's directory."""
        return files.join(self.root, layer, name)

    def exists(self, layer: str, name: str) -> bool:
        """Check whether the table's directory exists, even if the write is incomplete."""
        return files.exists(self.spark, self.path(layer, name))

    def is_complete(self, layer: str, name: str) -> bool:
        """Check whether a write to the table has been committed."""
        return files.is_committed(self.spark, self.path(layer, name))

    def read(
        self, layer: str, name: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table. A missing table in the `rejected` layer is returned as an empty DataFrame."""
        path = self.path(layer, name)
        schema = schema or _SCHEMAS.get(layer, {}).get(name)
        if layer == "rejected" and not self.exists(layer, name):
            return schemas.create_empty_df(self.spark, schema)
        if layer in CSV_HEADERS:
            return csv_files.read_written_csv(
                self.spark, path, schema, CSV_HEADERS[layer]
            )
        if schema is None:
            return self.spark.read.parquet(path)
        df = self.spark.read.schema(schema).parquet(
            path, recursiveFileLookup=layer == "bronze"
        )
        return df if df.columns == schema.names else df.select(*schema.names)

    def read_as_delivered(self, name: str) -> DataFrame:
        """Read a Bronze table, merging the schemas of all its files."""
        path = self.path("bronze", name)
        return self.spark.read.parquet(path, recursiveFileLookup=True, mergeSchema=True)

    def read_or_empty(self, layer: str, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        if not self.exists(layer, name):
            return schemas.create_empty_df(self.spark, schema)
        return self.read(layer, name, schema)

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        whole: bool = True,
        batch_id: str = "first",
    ) -> DataFrame:
        """Overwrite the table (only the partitions in `df` if `whole` is false) and read it back."""
        output_df, partition_cols = df, []
        if (layer, name) in _OVERWRITE_THEN_APPEND_TABLES:
            output_df = df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id))
            partition_cols = [BATCH_ID_COLUMN]
        n_rows = self._save(
            output_df, layer, name, self.path(layer, name), partition_cols, whole
        )
        log.info(
            "%s/%s: wrote %d rows of %d columns", layer, name, n_rows, len(df.columns)
        )
        if self._is_pending(layer, name):
            files.write_text_file(
                self.spark, self._staging(layer, name, "state"), "written"
            )
        return self.read(layer, name, df.schema)

    def append(
        self, df: DataFrame, layer: str, name: str, batch_id: int | str | None = None
    ) -> None:
        """Append the rows as one batch. Replaying the same `batch_id` overwrites that batch.

        Each batch has its own directory, so files left by a failed writer are never committed
        with a later batch.
        """
        batch_table = batch_table_name(
            name, str(uuid4()) if batch_id is None else batch_id
        )
        n_rows = self._save(df, layer, name, self.path(layer, batch_table))
        log.info("%s/%s: added %d rows", layer, name, n_rows)

    def quarantine(
        self,
        rejected_df: DataFrame,
        name: str,
        append: bool = False,
        batch_id: int | str | None = None,
    ) -> None:
        """Write a dataset's rejected rows, overwriting the previous run's unless `append` is set.

        An empty DataFrame is only written if an earlier attempt's output has to be overwritten.
        """
        batch_id = uuid4().hex if batch_id is None else batch_id
        with scratch.cached(rejected_df):
            target_table = batch_table_name(name, batch_id) if append else name
            if not self.exists("rejected", target_table) and rejected_df.isEmpty():
                return
            if append:
                self.append(rejected_df, "rejected", name, batch_id)
            else:
                self.write(rejected_df, "rejected", name, batch_id=str(batch_id))

    def read_for_update(self, layer: str, name: str, schema: StructType) -> DataFrame:
        """Read a table as input to `rewrite`, first completing any interrupted rewrite."""
        self.finish_rewrite(layer, name)
        return self.read_or_empty(layer, name, schema)

    def read_touched(self, changes_df: DataFrame, layer: str, name: str) -> DataFrame:
        """Like `read_for_update`, but return only the partitions affected by `changes_df`."""
        existing_df = self.read_for_update(layer, name, changes_df.schema)
        if (layer, name) not in PARTITIONING:
            return existing_df
        partition_key = F.concat_ws("/", *PARTITIONING[layer, name])
        return existing_df.filter(
            partition_key.isin(changes_df.agg(F.collect_set(partition_key)).first()[0])
        )

    def rewrite(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Overwrite a table, or only the partitions in `df`, with rows derived from that table.

        An overwrite deletes the old files first, so a failure midway would lose data permanently.
        The new rows are therefore staged and marked as pending until they are copied to the table.
        """
        self.finish_rewrite(layer, name)
        partition_cols = PARTITIONING.get((layer, name))
        rebalanced_df = df.hint("rebalance", *partition_cols) if partition_cols else df
        rebalanced_df.write.parquet(
            self._staging(layer, name, "rows"), mode="overwrite"
        )
        files.write_text_file(self.spark, self._staging(layer, name, "state"), _PENDING)
        return self.read_for_update(layer, name, df.schema)

    def finish_rewrite(self, layer: str, name: str) -> None:
        """Copy the staged rows to the table if a rewrite is pending."""
        if self._is_pending(layer, name):
            staged_df = self.spark.read.parquet(self._staging(layer, name, "rows"))
            self.write(staged_df, layer, name, whole=False)

    def _save(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        path: str,
        outer_partition_cols: Sequence[str] = (),
        whole: bool = True,
    ) -> int:
        """Write `df` to the path with the table's format and partitioning, and return the row count."""
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        if layer in CSV_HEADERS:
            csv_files.write_csv(
                observed_df, path, CSV_HEADERS[layer], outer_partition_cols
            )
        else:
            partition_cols = [
                *outer_partition_cols,
                *PARTITIONING.get((layer, name), ()),
            ]
            overwrite_mode = "static" if whole else "dynamic"
            writer = observed_df.write.option("partitionOverwriteMode", overwrite_mode)
            writer.parquet(path, mode="overwrite", partitionBy=partition_cols)
        return observation.get["rows"]

    def _is_pending(self, layer: str, name: str) -> bool:
        return (
            files.read_text_file(self.spark, self._staging(layer, name, "state"))
            == _PENDING
        )

    def _staging(self, layer: str, name: str, subpath: str) -> str:
        return files.join(self.root, "staging", layer, name, subpath)
