"""Silver-to-Gold feature engineering: one row of features per outlet.

The volume features are computed over individual sales lines, even those named "monthly". For
statistics of actual monthly totals, see `plans.profiles.monthly_stats`.

Features are defined as groups of measures, so any combination can be computed in one aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.config import DEFAULT_SETTINGS, FeatureSettings
from tapline.functions.lookups import lookup
from tapline.functions.numbers import (
    clamp,
    count_distinct_small,
    safe_divide,
    weighted_mean,
)
from tapline.operators.aggregates import (
    DistinctCount,
    Measure,
    Mode,
    Quantiles,
    with_group_aggregates,
    aggregate_by_key,
)
from tapline.operators.ordering import get_latest_per_key
from tapline.operators.skew import (
    KeySplit,
    lookup_join,
    small_lookup_join,
    split_hot_keys,
)
from tapline.plans.cleaning import OUTLET_KEY
from tapline.sources.schemas import SALES_LINE
from tapline.sources.scratch import materialize

Sales = DataFrame | KeySplit

PEER_GROUP_KEYS = ("outlet_type", "outlet_size")
MAIN_DISTRIBUTOR = Mode("distributor_id")


def volume_measures() -> list[Measure]:
    """Return the summary statistics to compute over an outlet's sales lines."""
    liters = F.col("volume_liters")
    bill_value = F.col("total_bill_value")
    return [
        F.sum(liters).alias("total_volume"),
        F.avg(liters).alias("mean_monthly_vol"),
        F.max(liters).alias("max_monthly_vol"),
        Quantiles("volume_liters", {"p90_vol": 0.9, "p95_vol": 0.95}),
        F.stddev(liters).alias("std_vol"),
        F.count(liters).alias("n_transactions"),
        count_distinct_small(F.col("month")).alias("n_distinct_months"),
        DistinctCount("sku_id", "n_distinct_skus"),
        F.avg(bill_value).alias("mean_bill_value"),
        F.max(bill_value).alias("max_bill_value"),
        safe_divide(F.stddev(liters), F.avg(liters)).alias("cv"),
        safe_divide(F.max(liters), F.avg(liters)).alias("ceiling_ratio"),
    ]


def recency_weighted_mean(liters: Column, settings: FeatureSettings) -> Column:
    """Return an aggregate expression for the mean weighted by year, favouring recent years."""
    weight = lookup(F.col("year"), settings.year_weights, settings.other_year_weight)
    return weighted_mean(liters, weight)


def target_month_measures(settings: FeatureSettings) -> list[Measure]:
    """Return the target-month measures. All, including counts, are null without sales in that month."""
    is_target_month = F.col("month") == settings.target_month
    liters = F.when(is_target_month, F.col("volume_liters"))
    year = F.when(is_target_month, F.col("year"))
    return [
        F.max(liters).alias("jan_max_vol"),
        F.nullifzero(F.count(liters)).alias("jan_count"),
        F.nullifzero(count_distinct_small(year)).alias("jan_years_present"),
        recency_weighted_mean(liters, settings).alias("jan_weighted_mean"),
        *[
            F.avg(F.when(year == recent_year, liters)).alias(f"jan_{recent_year}_vol")
            for recent_year in settings.recent_years
        ],
    ]


def focus_sku_measures(settings: FeatureSettings) -> list[Measure]:
    """Return the measures of an outlet's focus SKU sales, overall and in the target month."""
    is_focus_sku = F.col("sku_id") == settings.focus_sku
    liters = F.when(is_focus_sku, F.col("volume_liters"))
    target_month_liters = F.when(F.col("month") == settings.target_month, liters)
    return [
        F.avg(liters).alias("sku06_mean_vol"),
        F.max(liters).alias("sku06_max_vol"),
        F.sum(liters).alias("sku06_total_vol"),
        count_distinct_small(F.when(is_focus_sku, F.col("month"))).alias(
            "sku06_active_months"
        ),
        safe_divide(F.sum(liters), F.sum("volume_liters")).alias("sku06_share"),
        recency_weighted_mean(target_month_liters, settings).alias(
            "sku06_jan_weighted_mean"
        ),
        F.max(target_month_liters).alias("sku06_jan_max"),
    ]


def volume_features(sales: Sales, *extra_measures: Measure) -> DataFrame:
    """Compute the volume features and any extra measures for each outlet with sales."""
    per_sku = safe_divide(F.col("total_volume"), F.col("n_distinct_skus"))
    return _aggregate_per_outlet(sales, *volume_measures(), *extra_measures).withColumn(
        "volume_per_sku", per_sku
    )


def _aggregate_per_outlet(sales: Sales, *measures: Measure) -> DataFrame:
    return aggregate_by_key(
        split_hot_keys(sales, OUTLET_KEY).with_hot_part_stored(), OUTLET_KEY, *measures
    )


def build_target_month_features(
    lines: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS.features
) -> DataFrame:
    """Build the target-month features for outlets with sales in that month."""
    target_month_lines = lines.filter(F.col("month") == settings.target_month)
    return aggregate_by_key(
        target_month_lines, OUTLET_KEY, *target_month_measures(settings)
    )


def build_focus_sku_features(
    sales: Sales, settings: FeatureSettings = DEFAULT_SETTINGS.features
) -> DataFrame:
    """Build the focus SKU features for outlets that buy that SKU."""
    features = aggregate_by_key(sales, OUTLET_KEY, *focus_sku_measures(settings))
    return features.filter(F.col("sku06_total_vol").isNotNull())


def monthly_orders(line_counts: DataFrame) -> DataFrame:
    """Sum the raw row counts (`copies`) per outlet, year and month, dropping null keys."""
    return (
        line_counts.groupBy(*OUTLET_KEY, "year", "month")
        .agg(F.sum("copies").alias("copies"))
        .dropna()
    )


def compute_monthly_reorders(
    transactions: DataFrame, copies: str | None = None
) -> DataFrame:
    """Compute each outlet's average number of orders per active month.

    Raw rows are counted because an invalid line still represents an order. For pre-aggregated
    input, `copies` names the column that holds the raw row count.
    """
    dated_orders = transactions.dropna(subset=["outlet_id", "year", "month"])
    avg_reorders = F.sum(copies or F.lit(1)) / F.count_distinct("year", "month")
    return dated_orders.groupBy(*OUTLET_KEY).agg(
        avg_reorders.alias("avg_monthly_reorders")
    )


def get_latest_seasonality_scores(seasonality: DataFrame) -> DataFrame:
    """Return the latest year's score per distributor and month. Ties go to the higher score."""
    keys = ["distributor_id", "month"]
    scores = seasonality.select(*keys, "year", "seasonality_score").dropna(subset=keys)
    return get_latest_per_key(scores, keys, ["year", "seasonality_score"])


def with_seasonality_score(
    outlets: DataFrame, seasonality: DataFrame, month: Column
) -> DataFrame:
    """Add the latest `seasonality_score` for each row's distributor and `month`, defaulting to 1.0."""
    scores = get_latest_seasonality_scores(seasonality).drop("year")
    with_month = outlets.withColumn("month", month)
    with_scores = small_lookup_join(with_month, scores, ["distributor_id", "month"])
    return with_scores.drop("month").fillna(1.0, "seasonality_score")


def compute_outlet_seasonality(
    sales: Sales,
    seasonality: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS.features,
) -> DataFrame:
    """Return each outlet's main distributor and that distributor's target-month seasonality score."""
    main_distributors = _aggregate_per_outlet(sales, MAIN_DISTRIBUTOR)
    return with_seasonality_score(
        main_distributors, seasonality, F.lit(settings.target_month)
    )


def average_holidays_by_month(holidays: DataFrame) -> DataFrame:
    """Average the holiday count per calendar month, over the years with holidays in that month."""
    return holidays.groupBy("month").agg(
        F.avg("holiday_count").alias("mean_holiday_count")
    )


def holiday_uplift_factor(
    mean_holiday_count: Column, settings: FeatureSettings
) -> Column:
    """Return the demand multiplier for a month's holidays, or 1.0 if there are none."""
    return 1 + settings.gain_per_holiday * F.zeroifnull(mean_holiday_count)


def holiday_uplift(
    holidays: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS.features
) -> DataFrame:
    """Return one row with the target month's mean holiday count and the resulting uplift."""
    mean_count = F.avg("holiday_count")
    return holidays.filter(F.col("month") == settings.target_month).agg(
        mean_count.alias("mean_holiday_count"),
        holiday_uplift_factor(mean_count, settings).alias("holiday_uplift"),
    )


def with_capacity_factors(
    outlets: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS.features
) -> DataFrame:
    """Add the stock capacity multipliers based on outlet size and cooler count."""
    cooler_count = clamp(F.zeroifnull("cooler_count"), 0, settings.max_coolers)
    return outlets.withColumns(
        {
            "size_mult": lookup(F.col("outlet_size"), settings.size_multipliers, 1.0),
            "cooler_mult": 1 + settings.gain_per_cooler * cooler_count,
        }
    )


def with_peer_gap(outlets: DataFrame) -> DataFrame:
    """Add the difference between an outlet's mean focus SKU line volume and its peer group median.

    An outlet that does not buy the SKU gets the lowest gap in its peer group. The input is
    materialized first so that this and later passes do not recompute the sales aggregation.
    """
    peer_median = Quantiles(
        "sku06_mean_vol", {"sku06_peer_median": 0.5}, weight="peer_weight"
    )
    peer_min = F.min("sku06_mean_vol").alias("peer_lowest")
    with_peer_stats = with_group_aggregates(
        materialize(outlets), PEER_GROUP_KEYS, peer_median, peer_min
    )
    gap = F.coalesce("sku06_mean_vol", "peer_lowest") - F.col("sku06_peer_median")
    return with_peer_stats.withColumn("sku06_peer_gap", gap).drop("peer_lowest")


def with_outlet_attributes(
    history: DataFrame, outlets: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add the outlet master attributes, `n_locations`, and the `peer_weight` used in peer medians.

    An outlet's weight equals its row count in Gold: one per location, with a minimum of one.
    """
    location_counts = locations.groupBy(*OUTLET_KEY).agg(
        F.count("*").alias("n_locations")
    )
    joined = history.join(outlets, "outlet_id").join(
        location_counts, "outlet_id", "left"
    )
    weighted = joined.withColumn("peer_weight", F.coalesce("n_locations", F.lit(1)))
    return weighted.fillna(0, "n_locations")


def compute_focus_sku_peer_gap(
    sales: Sales,
    outlets: DataFrame,
    locations: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS.features,
) -> DataFrame:
    """Compare the mean focus SKU line volume of each outlet with sales to its peer group median."""
    history = aggregate_by_key(sales, OUTLET_KEY, *focus_sku_measures(settings))
    enriched = with_outlet_attributes(history, outlets, locations)
    output_columns = [*OUTLET_KEY, *PEER_GROUP_KEYS, "sku06_mean_vol"]
    peer_gaps = with_peer_gap(enriched.select(*output_columns, "peer_weight"))
    return peer_gaps.drop("peer_weight").withColumnRenamed(
        "sku06_peer_median", "peer_median"
    )


def build_sales_history(
    sales: Sales,
    settings: FeatureSettings = DEFAULT_SETTINGS.features,
    extra_measures: Sequence[Measure] = (),
) -> DataFrame:
    """Build all features derived from an outlet's own sales lines in a single aggregation."""
    configured_measures = [
        *target_month_measures(settings),
        *focus_sku_measures(settings),
    ]
    return volume_features(
        sales, *configured_measures, MAIN_DISTRIBUTOR, *extra_measures
    )


def build_history_with_reorders(
    line_counts: KeySplit,
    is_valid: Column,
    settings: FeatureSettings = DEFAULT_SETTINGS.features,
    extra_measures: Sequence[Measure] = (),
) -> DataFrame:
    """Build the sales history from valid lines and `avg_monthly_reorders` from all raw rows.

    Invalid lines have their values set to null but still count as orders, so one aggregation gives
    the results of both `build_sales_history` and `compute_monthly_reorders`.
    """
    has_period = F.col("year").isNotNull() & F.col("month").isNotNull()
    period = F.shiftleft(F.col("year").cast("long"), 32) + F.col("month")
    columns = [
        *(
            F.when(F.col("is_valid"), F.col(name)).alias(name)
            for name in SALES_LINE.names[1:]
        ),
        F.when(has_period, F.col("copies")).alias("orders"),
        period.alias("period"),
    ]
    lines = line_counts.map(
        lambda df: df.withColumn("is_valid", is_valid).select(*OUTLET_KEY, *columns)
    )
    order_measures = [
        F.sum("orders").alias("orders"),
        DistinctCount("period", "periods"),
    ]
    history = build_sales_history(
        lines, settings, [*extra_measures, *order_measures]
    ).filter("n_transactions > 0")
    avg_reorders = F.try_divide("orders", "periods")
    return history.withColumn("avg_monthly_reorders", avg_reorders).drop(
        "orders", "periods"
    )


def build_base_features(
    history: DataFrame,
    outlets: DataFrame,
    locations: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS.features,
) -> DataFrame:
    """Build the features that need no peer or seasonality data, one row per clean outlet with sales.

    `history` includes the reorder averages and may contain orphan outlets, which the join drops.
    """
    return with_outlet_attributes(
        history, with_capacity_factors(outlets, settings), locations
    )


def build_gold_table(
    features: DataFrame,
    locations: DataFrame,
    seasonality: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS.features,
) -> DataFrame:
    """Build the Gold table from the output of `build_base_features`.

    There is one row per clean location, and a single row for each outlet without a location.
    """
    enriched = with_peer_gap(
        with_seasonality_score(features, seasonality, F.lit(settings.target_month))
    )
    with_location = lookup_join(locations, enriched, OUTLET_KEY, "inner")
    without_location = enriched.filter(F.col("n_locations") == 0)
    return with_location.unionByName(without_location, allowMissingColumns=True).select(
        get_gold_columns(settings)
    )


def get_gold_columns(
    settings: FeatureSettings = DEFAULT_SETTINGS.features,
) -> list[str]:
    """Return the Gold table's column names in order."""
    recent_year_columns = " ".join(f"jan_{year}_vol" for year in settings.recent_years)
    return f"""
        outlet_id total_volume mean_monthly_vol max_monthly_vol p90_vol p95_vol std_vol
        n_transactions n_distinct_months n_distinct_skus mean_bill_value max_bill_value
        cv ceiling_ratio volume_per_sku
        jan_max_vol jan_count jan_years_present jan_weighted_mean {recent_year_columns}
        avg_monthly_reorders outlet_size cooler_count outlet_type latitude longitude
        distributor_id seasonality_score size_mult cooler_mult
        sku06_mean_vol sku06_max_vol sku06_share sku06_jan_weighted_mean sku06_peer_gap
    """.split()
