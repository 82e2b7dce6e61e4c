"""Track what a lakehouse has ingested since its last full run."""

import hashlib
import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from tapline.sources import files
from tapline.sources.csv_files import quoted_col
from tapline.sources.lakehouse import Lakehouse, batch_table_name


@dataclass
class Ledger:
    """Ingestion commit log. Jobs update it last, so listed work is complete and can be skipped.

    `deliveries` maps each sales batch to its invalid row count. The `feature_` fields describe
    the stored outlet features, and `last_change` identifies the change that last refreshed them.
    """

    run: str = "none"
    deliveries: dict[str, int] = field(default_factory=dict)
    corrections: list[str] = field(default_factory=list)
    feature_settings: str | None = None
    feature_columns: str | None = None
    last_change: str | None = None

    @classmethod
    def of(cls, lake: Lakehouse) -> "Ledger":
        """Load the lakehouse's ledger, or return an empty one if it has none."""
        for path in _ledger_paths(lake):
            try:
                return cls(**json.loads(files.read_text_file(lake.spark, path)))
            except json.JSONDecodeError:
                continue
        return cls()

    def save(self, lake: Lakehouse) -> None:
        """Write two copies of the ledger, so that one stays intact if the job fails mid-write."""
        for path in _ledger_paths(lake):
            files.write_text_file(lake.spark, path, json.dumps(asdict(self)))

    def sales_quarantines(self) -> list[str]:
        """Return the names of the quarantine batch tables for the current sales data.

        Batches from earlier runs are excluded. Streaming jobs keep no ledger, so their entire
        quarantine table is treated as current.
        """
        return [
            batch_table_name("transactions", batch) for batch in self.deliveries
        ] or ["transactions"]


def content_hash(df: DataFrame) -> str:
    """Return a hash of the rows that is independent of row order and file layout."""
    json_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    hash_inputs = []
    for column in df.schema:
        value = quoted_col(column.name)
        is_primitive = (
            isinstance(column.dataType, AtomicType) and column.dataType != VariantType()
        )
        # xxhash64 skips nulls, so prefix each value with its column name. Only nested values need JSON.
        hash_inputs.append(F.when(value.isNotNull(), F.xxhash64(F.lit(column.name))))
        hash_inputs.append(
            value if is_primitive else F.to_json(F.struct(value), json_options)
        )
    row_hash = F.xxhash64(*hash_inputs)
    n_rows, hash_sum = df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38)"))).first()
    return hashlib.sha256(f"{n_rows} {hash_sum}".encode()).hexdigest()[:20]


def _ledger_paths(lake: Lakehouse) -> list[str]:
    return [files.join(lake.root, name) for name in ("_ledger", "_ledger_copy")]
