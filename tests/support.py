"""Helpers that the tests share: the sample tables, DuckDB over them, and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapline.operators.skew import HOT_KEY_ROWS_CONF
from tapline.session import build_session
from tapline.sources import schemas
from tapline.sources.inputs import FILE_STEMS

VALID_SALE = {
    "outlet_id": "OUT_00001",
    "year": 2025,
    "month": 1,
    "distributor_id": "DIST_W_01",
    "sku_id": "SKU_01",
    "volume_liters": 10.0,
    "total_bill_value": 2500.0,
    "received_at": datetime(2025, 1, 15, tzinfo=UTC),
}

# Disable the optimising JIT compiler (C2); its overhead does not pay off on tiny tables.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def start_session(scratch_dir: Path) -> SparkSession:
    """Start a small local session, in a non-UTC time zone to catch results that assume UTC."""
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Colombo",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_data_dir(scale: str) -> str:
    """The folder of the sample tables of one scale, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_sale(**overrides: Any) -> tuple:
    """Build a raw sales row from valid defaults, applying the given column overrides."""
    return tuple({**VALID_SALE, **overrides}.values())


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from the rows via Arrow, which avoids starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_sales_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a raw sales DataFrame from rows built by `make_sale`."""
    return table(spark, schemas.TRANSACTIONS, rows)


def make_outlets_df(spark: SparkSession, *outlet_ids: str) -> DataFrame:
    """Create a DataFrame of cleaned outlets with the given IDs."""
    rows = [(outlet_id, "Small", 1, "Kiosk") for outlet_id in outlet_ids]
    return table(spark, schemas.SILVER["outlet_master"], rows)


def write_parquet(path: Path, schema: StructType, rows: Iterable[Sequence]) -> None:
    """Write the rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_inputs(input_dir: Path, **datasets: Iterable[Sequence]) -> str:
    """Write every input dataset to the directory; omitted datasets are written as empty tables."""
    for dataset, stem in FILE_STEMS.items():
        write_parquet(
            input_dir / f"{stem}.parquet",
            schemas.RAW[dataset],
            datasets.get(dataset, []),
        )
    return str(input_dir)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, Any]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_data_plans(
    spark: SparkSession, hot_rows: int
) -> AbstractContextManager[None]:
    """Force large-data code paths by lowering the hot-key threshold and disabling auto-broadcast."""
    settings = {HOT_KEY_ROWS_CONF: hot_rows, "spark.sql.autoBroadcastJoinThreshold": -1}
    return session_settings(spark, settings)


@contextmanager
def recorded_tasks(spark: SparkSession, log_dir: Path) -> Iterator[list[dict]]:
    """Yield a list that is filled on exit with the block's task metrics, read from an event log."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    task_metrics = []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args, conf)
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as log_file:
        task_metrics += filter(
            None, (json.loads(line).get("Task Metrics") for line in log_file)
        )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(source)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Sequence[tuple]
):
    """Assert equal rows, including duplicates, ignoring order and with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else side, key=_sort_key
        )
        for side in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(statement, data_dir)
    assert _column_types(actual_table) == _column_types(expected_table)
    assert_same_rows(collect_rows(actual_table), collect_rows(expected_table))


def _column_types(arrow_table: pa.Table) -> list[tuple[str, int]]:
    return [(column.name, column.type.id) for column in arrow_table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | datetime)
    ]
    timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
    floats = [f"{value:.8e}" if isinstance(value, float) else "" for value in row]
    return exact_values, timestamps, floats


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
