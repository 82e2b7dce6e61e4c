"""Single-pass approximations of the most expensive exact statistics, using mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.dates import period_label
from tapline.operators.aggregates import aggregate_by_key
from tapline.operators.distributions import QUARTILES
from tapline.plans.cleaning import OUTLET_KEY
from tapline.plans.features import Sales


def _approx_volume_quantiles(
    probabilities: Mapping[str, float], rank_error: float
) -> list[Column]:
    quantiles = F.percentile_approx(
        "volume_liters", list(probabilities.values()), int(1 / rank_error)
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def approx_distributor_quartiles(
    lines: DataFrame, rank_error: float = 0.0004
) -> DataFrame:
    """Estimate line volume quartiles per distributor, with relative rank error up to `rank_error`."""
    return lines.groupBy("distributor_id").agg(
        F.count("*").alias("n_lines"),
        F.min("volume_liters").alias("min_liters"),
        *_approx_volume_quantiles(QUARTILES, rank_error),
        F.max("volume_liters").alias("max_liters"),
    )


def outlet_percentiles(sales: Sales, rank_error: float = 0.002) -> DataFrame:
    """Estimate p90 and p95 line volume per outlet, with relative rank error up to `rank_error`."""
    percentile_cols = _approx_volume_quantiles(
        {"p90_vol": 0.9, "p95_vol": 0.95}, rank_error
    )
    return aggregate_by_key(
        sales, OUTLET_KEY, F.count("*").alias("n_transactions"), *percentile_cols
    )


def approx_count_active_outlets(
    lines: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the distinct outlets buying each SKU per month, per year and overall (`ALL`).

    Builds one HyperLogLog sketch per SKU and month, then merges them for the longer periods. The
    standard error is about 1.04 / sqrt(2 ** precision_bits), which is 0.8% by default.
    """
    year, month = F.col("year"), F.col("month")
    monthly_sketches = lines.groupBy("sku_id", year, month).agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_agg("outlet_id", precision_bits).alias("sketch"),
    )
    periods = F.array(period_label(year, month), year.cast("string"), F.lit("ALL"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("sku_id", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_outlets"),
        )
    )
