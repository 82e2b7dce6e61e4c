"""Compare the manually configured potential multipliers with effects estimated from sales."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.config import DEFAULT_SETTINGS, Settings
from tapline.functions.numbers import clamp
from tapline.models.regression import compute_normal_equations
from tapline.operators.aggregates import aggregate_by_key
from tapline.operators.skew import small_lookup_join, split_hot_keys
from tapline.plans.cleaning import OUTLET_KEY
from tapline.plans.features import Sales
from tapline.sources.scratch import materialize

_MONTH_KEY = ("year", "month")
_SEASON_KEY = ("distributor_id", *_MONTH_KEY)


def calibrate_multipliers(
    sales: Sales,
    outlets: DataFrame,
    seasons: DataFrame,
    holidays: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return `assumed_mult`, `fitted_mult` and the applicable line count `n_lines` per `term`.

    Regresses the log volume of each cleaned sales line on outlet size, cooler count, distributor
    seasonality and monthly holiday count. Outlets are weighted equally regardless of line count.
    `fitted_mult` is null for terms that apply to no lines.
    """
    # Lines with the same outlet, distributor and month share all regressors, so fit on their mean.
    aggregates = F.count("*").alias("n_lines"), F.avg(F.log("volume_liters")).alias(
        "log_liters"
    )
    by_outlet = split_hot_keys(sales, OUTLET_KEY).clustered()
    means = by_outlet.map(
        lambda df: aggregate_by_key(df, [*OUTLET_KEY, *_SEASON_KEY], *aggregates)
    )
    with_totals = means.with_hot_part_stored().with_key_total("n_lines", "outlet_lines")
    outlet_attributes = outlets.select(*OUTLET_KEY, "outlet_size", "cooler_count")
    training_df = materialize(
        with_totals.join(outlet_attributes, "left").rows().drop(*OUTLET_KEY)
    )
    season_scores = seasons.groupBy(*_SEASON_KEY).agg(
        F.max("seasonality_score").alias("score")
    )
    training_df = small_lookup_join(
        small_lookup_join(training_df, season_scores, _SEASON_KEY), holidays, _MONTH_KEY
    )

    names, assumed, term_exprs = zip(*_regression_terms(settings))
    terms = [F.coalesce(expr.cast("double"), F.lit(0.0)) for expr in term_exprs]
    n_lines = training_df.agg(
        *(F.sum(F.when(term != 0, F.col("n_lines"))) for term in terms)
    ).first()
    weight = F.col("n_lines") / F.col("outlet_lines")
    coefficients = compute_normal_equations(
        training_df, [*terms, F.lit(1.0)], F.col("log_liters"), weight
    ).solve()
    report_rows = [
        (name, count or 0, float(multiplier), fitted if count else None)
        for name, count, multiplier, fitted in zip(
            names, n_lines, assumed, np.exp(coefficients).tolist()
        )
    ]
    schema = "term string, n_lines long, assumed_mult double, fitted_mult double"
    return training_df.sparkSession.createDataFrame(report_rows, schema)


def _regression_terms(settings: Settings) -> Iterator[tuple[str, float, Column]]:
    """Yield (name, assumed multiplier, expression) per term, omitting baseline size and season."""
    feature_settings = settings.features
    for size, multiplier in feature_settings.size_multipliers.items():
        if multiplier != 1:
            yield _term_name("size", size), multiplier, F.col("outlet_size") == size
    yield "cooler", 1 + feature_settings.gain_per_cooler, clamp(
        F.col("cooler_count"), 0, feature_settings.max_coolers
    )
    for label, score in settings.cleaning.season_scores.items():
        if score != 1:
            yield _term_name("season", label), score, F.col("score") == score
    yield "holiday", 1 + feature_settings.gain_per_holiday, F.col("holiday_count")


def _term_name(prefix: str, label: str) -> str:
    return "_".join([prefix, *label.lower().replace("-", "").split()])
