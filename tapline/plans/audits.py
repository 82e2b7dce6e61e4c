"""Audit reports on the impact of cleaning and on data quality issues that row-level rules miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.config import DEFAULT_SETTINGS, CleaningSettings
from tapline.operators import checks
from tapline.operators.aggregates import (
    Quantiles,
    with_group_aggregates,
    aggregate_by_key,
)
from tapline.operators.distributions import classify_outlier
from tapline.operators.skew import KeySplit
from tapline.plans.cleaning import OUTLET_KEY, location_rules
from tapline.sources.schemas import LINE_COLUMNS


def find_outlets_without_location(
    outlets: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the cleaned outlets that have no cleaned location."""
    return outlets.join(
        locations.select(*OUTLET_KEY).distinct(), "outlet_id", "left_anti"
    )


def find_distributors_without_seasonality(
    lines: DataFrame, seasonality: DataFrame
) -> DataFrame:
    """Return line counts and litres for distributors with sales but no valid seasonality label."""
    sales_totals = lines.groupBy("distributor_id").agg(
        F.count("*").alias("n_lines"), F.sum("volume_liters").alias("total_liters")
    )
    return sales_totals.join(seasonality, "distributor_id", "left_anti")


def audit_prediction_coverage(
    master: DataFrame, outlets: DataFrame, valid_sales: DataFrame | KeySplit
) -> DataFrame:
    """Report whether each outlet in the master or valid sales gets a prediction, or why not."""
    sales_totals = aggregate_by_key(
        valid_sales,
        OUTLET_KEY,
        F.count("*").alias("valid_lines"),
        F.sum("volume_liters").alias("valid_liters"),
    )
    master_keys = (
        master.select(*OUTLET_KEY, F.lit(True).alias("listed")).dropna().distinct()
    )
    accepted_keys = outlets.select(*OUTLET_KEY, F.lit(True).alias("accepted"))
    status = (
        F.when(F.col("listed").isNull(), "not_in_master")
        .when(F.col("accepted").isNull(), "rejected_in_master")
        .when(F.col("valid_lines").isNull(), "no_valid_lines")
        .otherwise("predicted")
    )
    all_outlets = master_keys.join(accepted_keys, "outlet_id", "left").join(
        sales_totals, "outlet_id", "full"
    )
    return all_outlets.select(
        *OUTLET_KEY, status.alias("status"), "valid_lines", "valid_liters"
    ).fillna(0)


def diagnose_locations(
    coordinates: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> DataFrame:
    """Return rejected locations with a `diagnosis`, and repaired coordinates if they were swapped."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_valid_if_swapped = longitude.between(
        *settings.latitude_range
    ) & latitude.between(*settings.longitude_range)
    diagnosis = (
        F.when(checks.any_null(coordinates.columns), "missing")
        .when((latitude == 0) & (longitude == 0), "zero")
        .when(is_valid_if_swapped, "swapped")
        .otherwise("outside")
    )
    rejected = checks.without_nan(coordinates).filter(
        checks.violates_any_rule(location_rules(settings))
    )
    return rejected.withColumns(
        {
            "diagnosis": diagnosis,
            "repaired_latitude": F.when(diagnosis == "swapped", longitude),
            "repaired_longitude": F.when(diagnosis == "swapped", latitude),
        }
    )


def find_unit_price_outliers(lines: DataFrame) -> DataFrame:
    """Return lines whose price per litre is outside the IQR fences for their SKU and year.

    The input is scanned several times, so pass a materialized DataFrame.
    """
    with_unit_price = lines.withColumn(
        "unit_price", F.col("total_bill_value") / F.col("volume_liters")
    )
    quartiles = Quantiles("unit_price", {"q1": 0.25, "q3": 0.75})
    classified = with_group_aggregates(
        with_unit_price, ["sku_id", "year"], quartiles
    ).select(
        *LINE_COLUMNS,
        "unit_price",
        "q1",
        "q3",
        classify_outlier(F.col("unit_price")).alias("side"),
    )
    return classified.filter(F.col("side").isNotNull())


def summarize_label_changes(master: DataFrame, outlets: DataFrame) -> DataFrame:
    """Count the outlets affected by each change that cleaning made to an outlet attribute.

    This shows which spellings appear in the source data, and which cooler counts failed to parse.
    """
    attributes = ("outlet_size", "cooler_count", "outlet_type")
    value_pairs = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(f"raw.{name}").alias("raw_value"),
            F.col(f"clean.{name}").cast("string").alias("clean_value"),
        )
        for name in attributes
    ]
    deduplicated = master.dropDuplicates(list(OUTLET_KEY))
    joined = deduplicated.alias("raw").join(outlets.alias("clean"), "outlet_id")
    values = joined.select(F.inline(F.array(*value_pairs)))
    changed = values.filter(~F.col("raw_value").eqNullSafe(F.col("clean_value")))
    return changed.groupBy(*changed.columns).agg(F.count("*").alias("n_outlets"))
