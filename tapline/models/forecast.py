"""Regression forecast of January volume, used as a benchmark for the rule-based potential.

Each earlier month of an outlet's history is a training example, with features computed from the
preceding months and that month's volume as the target. Januaries and recent years are weighted
most heavily. The forecast applies the same features to the held-out January.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.dates import month_index
from tapline.models.regression import compute_normal_equations
from tapline.operators.skew import KeySplit
from tapline.plans.cleaning import OUTLET_KEY
from tapline.sources.scratch import materialize

log = logging.getLogger(__name__)

# Exponential decay per month, applied to both the outlet level and the sample weights.
_MONTHLY_DECAY = 0.9
_JANUARY_WEIGHT = 12

# Ridge penalty, in equivalent examples, toward the prior of outlet level times activity rate.
_PRIOR_WEIGHT = 5.0


def forecast_january(months: DataFrame | KeySplit, year: int) -> DataFrame:
    """Return previous, actual and forecast January litres in `year` per outlet with prior sales.

    `months` is `profiles.outlet_months`. A single ridge regression is fitted for any number of
    examples, using only data before `year`. Logs the RMSLE of the forecast and of the
    previous-January baseline. Input already split by outlet keeps its partitioning.
    """
    split = months if isinstance(months, KeySplit) else KeySplit(OUTLET_KEY, months)
    examples = materialize(split.map(lambda df: _build_examples(df, year)).rows())
    age = F.col("age")
    weight = F.pow(_MONTHLY_DECAY, age) * F.when(
        age % 12 == 0, _JANUARY_WEIGHT
    ).otherwise(1)
    terms = _regression_terms()
    equations = compute_normal_equations(
        examples.filter(age > 0), terms, F.log1p("actual_liters"), weight
    )
    coefficients = (
        equations.solve(np.eye(len(terms))[0], _PRIOR_WEIGHT).round(8).tolist()
    )

    prediction = F.greatest(
        F.expm1(sum(c * term for c, term in zip(coefficients, terms))), F.lit(0.0)
    )
    forecasts = examples.filter(age == 0).select(
        *OUTLET_KEY,
        "previous_liters",
        "actual_liters",
        prediction.alias("forecast_liters"),
    )
    log.info(
        "log error of the forecast: %s, of the previous January: %s",
        *compute_rmsle(forecasts),
    )
    return forecasts


def compute_rmsle(forecasts: DataFrame) -> tuple[float | None, float | None]:
    """Return the RMSE in ln(1 + litres) of the forecast and of the previous-January baseline."""
    errors = [
        F.sqrt(F.avg((F.log1p(prediction_col) - F.log1p("actual_liters")) ** 2))
        for prediction_col in ("forecast_liters", "previous_liters")
    ]
    return tuple(forecasts.agg(*errors).first())


def _build_examples(months: DataFrame, year: int) -> DataFrame:
    """Build the target and lag features for every month after an outlet's first.

    `age` is the number of months before January of `year`.
    """
    age, liters = F.col("age"), F.col("liters")
    january_index = month_index(F.lit(year), F.lit(1))
    with_sale_age = months.withColumn(
        "sold", january_index - month_index(F.col("year"), F.col("month"))
    )
    next_sale_age = F.lead("sold", 1, -1).over(
        Window.partitionBy(*OUTLET_KEY).orderBy(F.desc("sold"))
    )
    gap_filled = (
        with_sale_age.filter(F.col("sold") >= 0)
        .withColumn("following", next_sale_age)
        .withColumn("age", F.explode(F.sequence("sold", F.col("following") + 1)))
        .select(
            *OUTLET_KEY,
            age,
            F.when(age == F.col("sold"), F.col("total_liters")).alias("liters"),
        )
    )

    time_window = Window.partitionBy(*OUTLET_KEY).orderBy(age.desc())
    history_window = time_window.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.when(liters.isNotNull(), F.pow(_MONTHLY_DECAY, age))
    examples = gap_filled.select(
        *OUTLET_KEY,
        age,
        F.zeroifnull(liters).alias("actual_liters"),
        F.coalesce(F.lag(liters, 12).over(time_window), F.lit(0.0)).alias(
            "previous_liters"
        ),
        (
            F.sum(weight * F.log1p(liters)).over(history_window)
            / F.sum(weight).over(history_window)
        ).alias("level"),
        (F.min(F.when(liters.isNotNull(), age)).over(history_window) - age).alias(
            "months_since_last"
        ),
        F.count("*").over(history_window).alias("months_since_first"),
        F.count(liters)
        .over(time_window.rowsBetween(-12, -1))
        .alias("active_in_last_year"),
    )
    return examples.filter(F.col("months_since_first") > 0)


def _regression_terms() -> list[Column]:
    """Return regressors that model expected log volume as outlet level times order probability."""
    activity_rate = F.col("active_in_last_year") / F.least(
        "months_since_first", F.lit(12)
    )
    recency = F.col("months_since_last")
    level = F.col("level")
    activity_terms = [
        activity_rate,
        *((recency <= months).cast("double") for months in (1, 3, 6)),
    ]
    january_activity = F.when(F.col("age") % 12 == 0, activity_rate).otherwise(0.0)
    other_terms = [level, F.log1p("previous_liters"), january_activity, F.lit(1.0)]
    return [*(level * term for term in activity_terms), *activity_terms, *other_terms]
