"""Batch pipeline stages. Each overwrites its own tables, so it can be rerun independently."""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapline.config import DEFAULT_SETTINGS, Settings
from tapline.jobs.feature_store import SALES_TABLE, read_features, write_features
from tapline.jobs.ledger import Ledger
from tapline.operators.radius import COORDINATE_COLUMNS
from tapline.plans import audits, cleaning, features, potential
from tapline.plans.places import WALKING_RADIUS_M, with_poi_counts
from tapline.session import map_concurrently, run_concurrently
from tapline.sources import csv_files
from tapline.sources.csv_records import Export
from tapline.sources.inputs import CORE_DATASETS, Inputs
from tapline.sources.lakehouse import Lakehouse
from tapline.sources.schemas import SALES_LINE
from tapline.sources.scratch import cached

log = logging.getLogger(__name__)

GOLD_TABLE = "outlet_gold"
PREDICTIONS_TABLE = "predictions"
HIGH_FREQUENCY = "high_frequency"
ORDERS_TABLE = ("silver", "monthly_orders")
QUARANTINED_DATASETS = ("transactions", "outlet_master", "coordinates", "seasonality")


def build_bronze(
    inputs: Inputs, lake: Lakehouse, datasets: Sequence[str] = CORE_DATASETS
) -> None:
    """Ingest the raw inputs into Parquet, keeping all columns and applying no cleaning.

    Nothing is written if any input is missing. CSV records with too many fields are written to the
    `set_aside` layer.
    """
    is_csv = {dataset: inputs.is_csv(dataset) for dataset in datasets}

    def load_dataset(dataset: str) -> None:
        if is_csv[dataset]:
            _load_scanned(inputs.scan_csv(dataset), lake, dataset)
        else:
            lake.write(inputs.read_as_delivered(dataset), "bronze", dataset)

    map_concurrently(lake.spark, load_dataset, datasets)


def load_sales_exports(exports: Sequence[Export], lake: Lakehouse) -> DataFrame:
    """Load sales exports with differing CSV dialects and schemas into one Bronze table.

    Adds `export_name`: the source file's name (for a part file, its folder's) without `.csv`.
    """
    # The regex runs on every row, so it avoids backtracking and scans each path segment only once.
    base_name = F.regexp_extract("file_path", r"/([^/]++)(?:(?<=[^/]\.csv)|\z)", 1)
    stem = F.regexp_replace(base_name, r"\.csv\z", "")
    export_name = F.url_decode(F.replace(stem, F.lit("+"), F.lit("%2B"))).alias(
        "export_name"
    )
    scanned_df = csv_files.scan_csv_sources(
        lake.spark, exports, SALES_LINE, reserved=["export_name"]
    )
    return _load_scanned(scanned_df, lake, "transactions", export_name)


def load_csv_with_inferred_schema(export: Export, lake: Lakehouse) -> DataFrame:
    """Load a CSV with a header into a Bronze table of the same name, inferring types from all rows."""
    scanned_df = csv_files.scan_csv_sources(lake.spark, [export], StructType())
    table_name = PurePosixPath(export.path).stem
    return _load_scanned(csv_files.with_inferred_types(scanned_df), lake, table_name)


def scan_sales_files(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Run `csv_files.scan_csv_sources` on plain sales files: single-line records, finite amounts."""
    strict_options = {"multiline": False, "keep_infinities": False}
    return csv_files.scan_csv_sources(
        spark,
        [Export(folder)],
        SALES_LINE,
        reserved=["file_name"],
        only=only,
        **strict_options
    )


def load_sales_files(folder: str, lake: Lakehouse) -> DataFrame:
    """Load all plain sales files under the folder into the Bronze transactions table."""
    return _load_scanned(scan_sales_files(lake.spark, folder), lake, "transactions")


def _load_scanned(
    scanned_df: DataFrame, lake: Lakehouse, dataset: str, *extra_columns: Column
) -> DataFrame:
    """Write parsed rows to Bronze, rescanning the files only to write or clear corrupt records."""
    observed_df, get_corrupt_count = csv_files.observe_corrupt_count(scanned_df)
    bronze_df = lake.write(
        csv_files.select_parsed_rows(observed_df, *extra_columns), "bronze", dataset
    )
    if get_corrupt_count() or lake.exists("set_aside", dataset):
        lake.write(csv_files.select_corrupt_records(scanned_df), "set_aside", dataset)
    return bronze_df


def build_silver(
    raw: Callable[[str], DataFrame],
    lake: Lakehouse,
    settings: Settings = DEFAULT_SETTINGS,
    append_rejects: bool = False,
    run_id: str | None = None,
) -> None:
    """Write the five Silver tables, four quarantine tables and the high-frequency review table.

    Appended rejects are keyed by `run_id`, so retrying a run does not duplicate them.
    """
    rules = settings.cleaning
    transactions, outlet_master, coordinates, seasonality, calendar = map(
        raw, CORE_DATASETS
    )

    def write_silver(df: DataFrame, name: str) -> DataFrame:
        return lake.write(df, "silver", name)

    def write_rejects(df: DataFrame, name: str) -> None:
        lake.quarantine(df, name, append_rejects, run_id)

    def write_outlets_and_sales() -> None:
        outlets = write_silver(
            cleaning.clean_outlets(outlet_master, rules), "outlet_master"
        )
        missing_location_df = audits.find_outlets_without_location(outlets, locations)
        sales_inputs = transactions, outlets, seasons
        run_concurrently(
            lake.spark,
            lambda: write_sales(*sales_inputs, lake, settings, append_rejects, run_id),
            lambda: log.info(
                "clean outlets without a location: %d", missing_location_df.count()
            ),
        )

    locations = cleaning.clean_locations(coordinates, rules)
    seasons = cleaning.clean_seasonality(seasonality, rules)
    run_concurrently(
        lake.spark,
        write_outlets_and_sales,
        lambda: write_silver(locations, "coordinates"),
        lambda: write_silver(seasons, "seasonality"),
        lambda: write_silver(cleaning.count_holidays(calendar), "holidays"),
        lambda: write_rejects(
            cleaning.build_outlet_rejects(outlet_master, rules), "outlet_master"
        ),
        lambda: write_rejects(
            cleaning.build_location_rejects(coordinates, rules), "coordinates"
        ),
        lambda: write_rejects(
            cleaning.build_seasonality_rejects(seasonality, rules), "seasonality"
        ),
    )


def write_sales(
    transactions: DataFrame,
    outlets: DataFrame,
    seasons: DataFrame | None,
    lake: Lakehouse,
    settings: Settings = DEFAULT_SETTINGS,
    append_rejects: bool = False,
    run_id: str | None = None,
) -> None:
    """Write every table derived from the raw sales, using one skew probe and one shuffle.

    The outputs are Silver sales, their quarantine, the high-frequency review table, and per-outlet
    order counts and features. The ledger is reset.
    """
    ledger = Ledger(run_id or uuid4().hex)
    rules = settings.cleaning
    find_high_frequency = partial(
        cleaning.high_frequency_orders, settings=rules, copies="copies"
    )

    with ExitStack() as cache_stack:
        line_counts = cleaning.build_line_counts_by_outlet(transactions, outlets)
        line_counts = line_counts.map(lambda df: cache_stack.enter_context(cached(df)))
        valid_sales = line_counts.map(partial(cleaning.kept_sales, settings=rules))
        # The count populates the cache, so the writes can reuse its partitioning by outlet. They
        # are planned concurrently so their small jobs do not queue behind each other's large ones.
        ledger.deliveries[ledger.run], rejects, history = run_concurrently(
            lake.spark,
            lambda: cleaning.count_invalid_rows(line_counts.rows(), rules),
            lambda: cleaning.build_sales_rejects(line_counts.rows(), seasons, rules),
            lambda: features.build_sales_history(valid_sales, settings.features),
        )
        run_concurrently(
            lake.spark,
            lambda: lake.quarantine(
                rejects, "transactions", append_rejects, ledger.run
            ),
            lambda: lake.quarantine(
                line_counts.map(find_high_frequency).rows(), HIGH_FREQUENCY
            ),
            lambda: write_features(
                history, lake, ledger, settings.features, ledger.run
            ),
            lambda: lake.write(valid_sales.rows(), *SALES_TABLE),
            lambda: lake.write(
                line_counts.map(features.monthly_orders).rows(), *ORDERS_TABLE
            ),
        )
    ledger.save(lake)


def build_gold(lake: Lakehouse, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the Gold table from the stored features, order counts and Silver dimension tables."""
    outlets, locations, seasons = (
        lake.read("silver", name)
        for name in ("outlet_master", "coordinates", "seasonality")
    )
    reorders = features.compute_monthly_reorders(lake.read(*ORDERS_TABLE), "copies")
    history = read_features(lake, settings.features).join(reorders, "outlet_id", "left")
    base_features = features.build_base_features(
        history, outlets, locations, settings.features
    )
    return lake.write(
        features.build_gold_table(base_features, locations, seasons, settings.features),
        "gold",
        GOLD_TABLE,
    )


def build_predictions(
    lake: Lakehouse,
    settings: Settings = DEFAULT_SETTINGS,
    template: DataFrame | None = None,
) -> DataFrame:
    """Score the stored Gold table and write the predictions as CSV, ordered by `row_id`."""
    gold = lake.read("gold", GOLD_TABLE)
    holidays = lake.read("silver", "holidays")
    submission_df = potential.build_submission(
        potential.score_gold(gold, holidays, settings), template
    )
    return lake.write(submission_df.orderBy("row_id"), "output", PREDICTIONS_TABLE)


def write_poi_counts(
    locations: DataFrame,
    pois: DataFrame,
    lake: Lakehouse,
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Write each location's counts of nearby points of interest as CSV in the Gold folder."""
    counts_df = with_poi_counts(locations, pois, radius_m).drop(*COORDINATE_COLUMNS)
    path = lake.path("gold", "poi_features.csv")
    csv_files.write_csv(counts_df, path)
    return csv_files.read_written_csv(lake.spark, path, counts_df.schema)


def write_gold_with_poi(
    gold: DataFrame,
    pois: DataFrame,
    lake: Lakehouse,
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Write the Gold table enriched with counts of nearby points of interest."""
    return lake.write(
        with_poi_counts(gold, pois, radius_m), "gold", "outlet_gold_with_poi"
    )
