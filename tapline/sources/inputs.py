"""Locate and read the raw input datasets."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tapline.sources import csv_files, files, schemas, scratch
from tapline.sources.csv_records import Export

log = logging.getLogger(__name__)

# Default file name of each dataset, without the `.parquet` or `.csv` extension.
FILE_STEMS = {
    "transactions": "transaction_history",
    "outlet_master": "outlet_master",
    "coordinates": "outlet_coordinates",
    "seasonality": "distributor_seasonality",
    "holidays": "holiday_calendar",
    "corrections": "outlet_corrections",
    "pois": "poi_nodes",
}

# Datasets used to estimate outlet potential.
CORE_DATASETS = (
    "transactions",
    "outlet_master",
    "coordinates",
    "seasonality",
    "holidays",
)


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory of input datasets, each a Parquet or CSV file or a directory of them.

    `file_names` overrides a dataset's default file name, including the extension. `exports` lists
    the sources of datasets that use other CSV dialects or span several locations. Both accept paths
    outside `folder`. When a dataset is read without going through Bronze, its corrupt CSV records
    (those with too many fields) are written under `set_aside_folder`, which defaults to a path in
    the session's checkpoint directory.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    exports: Mapping[str, Sequence[Export]] = field(default_factory=dict)
    set_aside_folder: str | None = None

    def parts(self, dataset: str) -> list[Export]:
        """Return the dataset's sources with resolved paths. Raises FileNotFoundError if one is missing."""
        if dataset in self.exports:
            return [
                replace(source, path=self._found(dataset, source.path))
                for source in self.exports[dataset]
            ]
        if dataset in self.file_names:
            return [Export(self._found(dataset, self.file_names[dataset]))]
        stem = FILE_STEMS[dataset]
        return [Export(self._found(dataset, f"{stem}.parquet", f"{stem}.csv"))]

    def version(self, dataset: str) -> str:
        """Return a hash that changes whenever one of the dataset's files changes."""
        return files.version(
            self.spark, [source.path for source in self.parts(dataset)]
        )

    def is_csv(self, dataset: str) -> bool:
        """Check whether the dataset is CSV rather than Parquet."""
        return not self.parts(dataset)[0].path.endswith(".parquet")

    def read(self, dataset: str) -> DataFrame:
        """Read the raw dataset using its declared schema."""
        if self.is_csv(dataset):
            return self.read_as_delivered(dataset).to(schemas.RAW[dataset])
        return self.spark.read.schema(schemas.RAW[dataset]).parquet(
            self.parts(dataset)[0].path
        )

    def read_as_delivered(self, dataset: str) -> DataFrame:
        """Read the raw dataset, keeping any extra columns after those in the declared schema."""
        if self.is_csv(dataset):
            scanned_df = self.scan_csv(dataset)
            self._keep_set_aside(csv_files.select_corrupt_records(scanned_df), dataset)
            return csv_files.select_parsed_rows(scanned_df)
        path = self.parts(dataset)[0].path
        declared_schema = schemas.RAW[dataset]
        file_schema = self.spark.read.parquet(path, mergeSchema=True).schema
        extra_columns = {
            c.name: c.dataType
            for c in file_schema
            if c.name.lower() not in declared_schema.names
        }
        return self.spark.read.schema(
            schemas.build_schema(declared_schema, **extra_columns)
        ).parquet(path)

    def scan_csv(self, dataset: str) -> DataFrame:
        """Scan a CSV dataset with `csv_files.scan_csv_sources`."""
        return csv_files.scan_csv_sources(
            self.spark, self.parts(dataset), schemas.RAW[dataset]
        )

    def _found(self, dataset: str, *names: str) -> str:
        for name in names:
            if files.exists(self.spark, path := files.resolve(self.folder, name)):
                return path
        raise FileNotFoundError(
            f"input '{dataset}': no {' or '.join(names)} in {self.folder}"
        )

    def _keep_set_aside(self, corrupt_df: DataFrame, dataset: str) -> None:
        if not corrupt_df.isEmpty():
            output_dir = self.set_aside_folder or scratch.new_scratch_path(
                self.spark, "set-aside"
            )
            path = files.join(output_dir, f"{dataset}-{self.version(dataset)}")
            corrupt_df.write.parquet(path, mode="overwrite")
            log.warning(
                "input '%s': records with too many fields are kept in %s", dataset, path
            )
