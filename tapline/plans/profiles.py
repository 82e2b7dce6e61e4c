"""Data profiling: aggregates of the cleaned data for the sales, outlet and seasonality charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.config import PROVINCES
from tapline.functions.dates import period_label
from tapline.functions.lookups import lookup
from tapline.functions.numbers import clamp, safe_divide
from tapline.operators.aggregates import aggregate_by_key
from tapline.operators.distributions import (
    compute_box_stats,
    compute_histograms,
    compute_share_of_total,
    value_counts,
)
from tapline.operators.ordering import with_row_number, sample_deterministic
from tapline.operators.skew import KeySplit, lookup_join
from tapline.plans.cleaning import OUTLET_KEY
from tapline.plans.features import Sales

# Marker sizes and colour codes for maps, with defaults for unmapped labels.
SIZE_CODES = {"Small": 10, "Medium": 30, "Large": 80}
OTHER_SIZE_CODE = 20
TYPE_CODES = {"Grocery": 0, "Hotel": 1, "Pharmacy": 2, "Kiosk": 3, "Eatery": 4}
OTHER_TYPE_CODE = 5

# Sales pattern features used as input to the unsupervised models.
PATTERN_FEATURES = ("mean_vol", "max_vol", "cv", "n_months")


def _sum_liters(sales: Sales, *keys: str) -> DataFrame:
    return aggregate_by_key(sales, keys, F.sum("volume_liters").alias("total_liters"))


def compute_volume_histograms(lines: DataFrame, bins: int = 60) -> DataFrame:
    """Compute histograms of sales line volume on linear and log1p scales."""
    liters = F.col("volume_liters")
    volumes = lines.select(liters.alias("volume"), F.log1p(liters).alias("log_volume"))
    return compute_histograms(volumes, {"volume": bins, "log_volume": bins})


def sample_volume_and_bill(
    lines: DataFrame, n: int = 5000, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of sales lines, small enough for a scatter plot."""
    return sample_deterministic(lines, n, seed)


def compute_monthly_trend(lines: DataFrame) -> DataFrame:
    """Sum volume by year and month, adding a period label and a chronological row number."""
    # The unpartitioned window is safe: its input has one row per month of the allowed years.
    position = F.row_number().over(Window.orderBy("year", "month"))
    period = period_label(F.col("year"), F.col("month"))
    return _sum_liters(lines, "year", "month").select(
        position.alias("position"),
        "year",
        "month",
        period.alias("period"),
        "total_liters",
    )


def compute_sku_shares(lines: DataFrame) -> DataFrame:
    """Compute each SKU's volume and share of the total."""
    return compute_share_of_total(lines, "sku_id", "volume_liters", "total_liters")


def profile_distributors(lines: DataFrame) -> DataFrame:
    """Compute line count and volume sum, mean and stddev per distributor, ranked by descending sum."""
    profile = lines.groupBy("distributor_id").agg(
        F.count("*").alias("n_lines"),
        F.sum("volume_liters").alias("total_liters"),
        F.avg("volume_liters").alias("mean_liters"),
        F.stddev("volume_liters").alias("std_liters"),
    )
    ranked = with_row_number(
        profile, [F.desc("total_liters"), "distributor_id"], "position"
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def compute_volume_box_stats(lines: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics of line volume per distributor. Expects materialized input."""
    return compute_box_stats(lines, ["distributor_id"], "volume_liters", "n_lines")


def _with_province(lines: DataFrame) -> DataFrame:
    mapped_lines = lines.filter(F.col("distributor_id").isin(*PROVINCES))
    return mapped_lines.withColumn(
        "province", lookup(F.col("distributor_id"), PROVINCES)
    )


def compute_province_shares(lines: DataFrame) -> DataFrame:
    """Compute each province's volume and share of the total, excluding unmapped distributors."""
    return compute_share_of_total(
        _with_province(lines), "province", "volume_liters", "total_liters"
    )


def sum_liters_by_province_month(lines: DataFrame) -> DataFrame:
    """Sum volume by province and month of the year, across all years."""
    return _sum_liters(_with_province(lines), "province", "month")


def compute_outlet_totals(sales: Sales) -> DataFrame:
    """Sum each outlet's volume over its full history."""
    return _sum_liters(sales, *OUTLET_KEY)


def outlet_months(sales: Sales) -> DataFrame:
    """Sum volume by outlet, year and month. Months without sales have no row."""
    return _sum_liters(sales, *OUTLET_KEY, "year", "month")


def monthly_stats(sales: Sales) -> DataFrame:
    """Compute summary statistics of each outlet's monthly volume.

    A low coefficient of variation and a low peak-to-mean ratio suggest a supply constraint.
    """
    if isinstance(sales, KeySplit):
        return sales.map(monthly_stats).rows()
    mean_vol, max_vol, std_vol = (
        agg_func("total_liters") for agg_func in (F.avg, F.max, F.stddev)
    )
    return (
        outlet_months(sales)
        .groupBy(*OUTLET_KEY)
        .agg(
            mean_vol.alias("mean_vol"),
            max_vol.alias("max_vol"),
            std_vol.alias("std_vol"),
            F.count("*").alias("n_months"),
            safe_divide(std_vol, mean_vol).alias("cv"),
            safe_divide(max_vol, mean_vol).alias("ceiling_ratio"),
        )
    )


def build_sales_pattern_features(stats: DataFrame) -> DataFrame:
    """Select the pattern features from `monthly_stats`. Single-month outlets get a `cv` of 0."""
    return stats.select(*OUTLET_KEY, *PATTERN_FEATURES).fillna(0, "cv")


def compute_outlet_mix(outlets: DataFrame) -> DataFrame:
    """Compute the count and share of outlets by type and by size."""
    return value_counts(outlets, ["outlet_type", "outlet_size"], "n_outlets")


def compute_outlet_histograms(outlets: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute histograms of cooler count, ceiling ratio (capped at 5) and active months."""
    capped_stats = stats.withColumn(
        "ceiling_ratio", clamp(F.col("ceiling_ratio"), 0.0, 5.0)
    )
    sales_histograms = compute_histograms(
        capped_stats, {"ceiling_ratio": 60, "n_months": 30}
    )
    return compute_histograms(outlets, {"cooler_count": 10}).union(sales_histograms)


def compute_cooler_box_stats(outlets: DataFrame) -> DataFrame:
    """Compute box-plot statistics of cooler count per outlet size. Expects materialized input."""
    return compute_box_stats(outlets, ["outlet_size"], "cooler_count", "n_outlets")


def build_outlet_map(
    locations: DataFrame, outlets: DataFrame, sales: Sales
) -> DataFrame:
    """Enrich each cleaned location with outlet attributes, total volume and map marker codes."""
    outlets_with_totals = outlets.join(
        compute_outlet_totals(sales), "outlet_id", "left"
    )
    return lookup_join(locations, outlets_with_totals, OUTLET_KEY).withColumns(
        {
            "log_volume": F.log1p(F.zeroifnull("total_liters")),
            "size_code": lookup(F.col("outlet_size"), SIZE_CODES, OTHER_SIZE_CODE),
            "type_code": lookup(F.col("outlet_type"), TYPE_CODES, OTHER_TYPE_CODE),
        }
    )


def average_seasonality_scores(seasonality: DataFrame) -> DataFrame:
    """Average the seasonality score by month and distributor, across all years."""
    keys = ["month", "distributor_id"]
    grouped = seasonality.dropna(subset=keys).groupBy(keys)
    return grouped.agg(F.avg("seasonality_score").alias("mean_score"))


def compare_seasonality_with_sales(
    lines: DataFrame, seasonality: DataFrame
) -> DataFrame:
    """Join each distributor's observed seasonal index to its declared seasonality score.

    The observed index is the month's volume divided by the distributor's monthly mean for that year.
    """
    keys = ["distributor_id", "year", "month"]
    # Each window partition has at most twelve rows, one per month.
    monthly_mean = F.avg("total_liters").over(
        Window.partitionBy("distributor_id", "year")
    )
    observed = _sum_liters(lines, *keys).withColumn(
        "observed_index", F.col("total_liters") / monthly_mean
    )
    declared = seasonality.groupBy(keys).agg(
        F.max("seasonality_score").alias("declared_score")
    )
    return observed.join(declared, keys, "left")
