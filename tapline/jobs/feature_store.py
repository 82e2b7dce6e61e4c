"""Feature store for per-outlet sales history, so Gold can be built without scanning the sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapline.config import DEFAULT_SETTINGS, FeatureSettings
from tapline.jobs.ledger import Ledger
from tapline.operators.skew import bloom_prefilter, split_hot_keys
from tapline.plans.cleaning import OUTLET_KEY
from tapline.plans.features import build_sales_history
from tapline.sources import schemas
from tapline.sources.lakehouse import Lakehouse
from tapline.sources.scratch import materialize

SALES_TABLE = ("silver", "transactions")
FEATURES_TABLE = ("silver", "outlet_features")

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
N_BUCKETS = 16

# Each batch is clustered by outlet, so filtering on a short list of outlet IDs skips most files.
_MAX_FILTER_OUTLETS = 200

_METADATA_SCHEMA = schemas.build_schema(
    change_type=schemas.TEXT, change=schemas.TEXT, bucket=schemas.INT
)


def write_features(
    history: DataFrame,
    lake: Lakehouse,
    ledger: Ledger,
    settings: FeatureSettings,
    change_id: str,
) -> None:
    """Overwrite the feature table with `build_sales_history` output and update the ledger."""
    lake.write(_with_metadata_columns(history, change_id), *FEATURES_TABLE)
    ledger.feature_settings, ledger.feature_columns = (
        repr(settings),
        history.schema.toDDL(),
    )
    ledger.last_change = change_id


def refresh_features(
    new_sales: DataFrame,
    lake: Lakehouse,
    ledger: Ledger,
    settings: FeatureSettings,
    change_id: str,
) -> None:
    """Recompute features for the outlets with new Silver sales and update the ledger.

    Only the affected buckets are rewritten. If the settings have changed, all buckets are rebuilt.
    """
    stored_sales = lake.read(*SALES_TABLE)
    if ledger.feature_settings != repr(settings):
        write_features(
            build_sales_history(stored_sales, settings),
            lake,
            ledger,
            settings,
            change_id,
        )
        return
    ledger.last_change = change_id
    affected_outlets = materialize(new_sales.select(*OUTLET_KEY).distinct())
    if not (
        outlet_ids := [
            row["outlet_id"] for row in affected_outlets.take(_MAX_FILTER_OUTLETS + 1)
        ]
    ):
        return
    if len(outlet_ids) <= _MAX_FILTER_OUTLETS:
        affected_sales = materialize(
            stored_sales.filter(F.col("outlet_id").isin(outlet_ids))
        )
    else:
        candidates = split_hot_keys(
            bloom_prefilter(stored_sales, affected_outlets, OUTLET_KEY), OUTLET_KEY
        )
        affected_sales = candidates.clustered().join(affected_outlets, "left_semi")

    recomputed = materialize(
        _with_metadata_columns(build_sales_history(affected_sales, settings), change_id)
    )
    stored = lake.read_touched(recomputed, *FEATURES_TABLE)
    # On retry, outlets inserted by an interrupted attempt at this change still count as inserts.
    existing = stored.filter(
        (F.col("change") != change_id) | (F.col("change_type") != INSERTED)
    )
    updated = recomputed.join(existing, "outlet_id", "left_semi").withColumn(
        "change_type", F.lit(UPDATED)
    )
    inserted = recomputed.join(existing, "outlet_id", "left_anti")
    unchanged = stored.join(recomputed, "outlet_id", "left_anti")
    lake.rewrite(unchanged.unionByName(updated).unionByName(inserted), *FEATURES_TABLE)


def read_features(
    lake: Lakehouse, settings: FeatureSettings = DEFAULT_SETTINGS.features
) -> DataFrame:
    """Return each outlet's sales history features and its `change_type` in the latest update.

    If the stored features were computed with different settings, rebuild them from Silver first.
    """
    ledger = Ledger.of(lake)
    if ledger.feature_settings != repr(settings):
        history = build_sales_history(lake.read(*SALES_TABLE), settings)
        write_features(history, lake, ledger, settings, "settings")
        ledger.save(lake)
    feature_schema = StructType.fromDDL(ledger.feature_columns)
    stored = lake.read_for_update(
        *FEATURES_TABLE, schemas.build_schema(feature_schema, _METADATA_SCHEMA)
    )
    is_latest_change = F.col("change") == ledger.last_change
    change_type = F.when(is_latest_change, F.col("change_type")).otherwise(KEPT)
    return stored.select(*feature_schema.names, change_type.alias("change_type"))


def _with_metadata_columns(history: DataFrame, change_id: str) -> DataFrame:
    bucket = F.pmod(F.hash(*OUTLET_KEY), F.lit(N_BUCKETS))
    metadata_cols = {
        "change_type": F.lit(INSERTED),
        "change": F.lit(change_id),
        "bucket": bucket,
    }
    return history.withColumns(metadata_cols)
