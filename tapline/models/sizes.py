"""Predict sizes for outlets that cleaning rejects only because their size is missing."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.config import DEFAULT_SETTINGS, Settings
from tapline.functions.lookups import lookup
from tapline.functions.numbers import clamp, count_distinct_small
from tapline.operators.aggregates import aggregate_by_key
from tapline.operators.skew import small_lookup_join
from tapline.plans.cleaning import OUTLET_KEY, clean_outlets
from tapline.plans.features import Sales
from tapline.sources.scratch import materialize

log = logging.getLogger(__name__)

# Pseudo-count for smoothing each outlet type's size distribution toward the overall one.
_PRIOR_OUTLETS = 20
_MAX_ITERATIONS = 1000
_HOLDOUT_ID_PATTERN = r"[05]\z"


def predict_outlet_sizes(
    master: DataFrame, valid_sales: Sales, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a `predicted_size` for every outlet in the `train`, `test` and `missing` subsets.

    Fits a multinomial logistic regression on outlet type, cooler count and sales features. Outlets
    whose ID ends in 0 or 5 are held out, and the holdout accuracy is logged. `valid_sales` must
    still contain orphan records, because these include the sales of outlets with no size.
    """
    sizes = list(settings.features.size_multipliers)
    activity = _build_activity_features(valid_sales)
    activity_cols = activity.drop(*OUTLET_KEY).columns
    outlets = _assign_subsets(master, sizes, settings).join(
        activity, "outlet_id", "left"
    )
    outlets = materialize(outlets)

    is_train = F.col("subset") == "train"
    label = lookup(
        F.col("outlet_size"), {size: index for index, size in enumerate(sizes)}
    )
    labelled = outlets.withColumn("label", label)
    size_counts = dict(labelled.filter(is_train).groupBy("label").count().collect())
    if size_counts:
        log_ratios = materialize(
            _compute_type_log_ratios(labelled.filter(is_train), size_counts)
        )
        enriched = small_lookup_join(labelled, log_ratios, ["outlet_type"])
        examples = enriched.withColumn(
            "features",
            _assemble_feature_vector([*activity_cols, *log_ratios.columns[1:]]),
        )
        predicted = _fit_model(examples.filter(is_train)).transform(examples)
    else:
        predicted = outlets.withColumn("prediction", F.lit(0))

    predicted_size = lookup(
        F.col("prediction").cast("int"), dict(enumerate(sizes))
    ).alias("predicted_size")
    predictions = materialize(
        predicted.select(*OUTLET_KEY, "subset", "outlet_size", predicted_size)
    )
    log.info(
        "accuracy of the proposed sizes on held-out outlets: %s",
        compute_holdout_accuracy(predictions),
    )
    return predictions


def compute_holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on the test subset, or None if it is empty."""
    is_correct = F.col("predicted_size") == F.col("outlet_size")
    return (
        predictions.filter(F.col("subset") == "test")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
    )


def _assign_subsets(
    master: DataFrame, sizes: list[str], settings: Settings
) -> DataFrame:
    """Assign labelled outlets to `train` or `test`, and valid but unsized ones to `missing`."""
    unsized = master.filter(F.col("outlet_size").isNull())
    missing = unsized.select(*OUTLET_KEY, F.lit("missing").alias("subset")).distinct()
    outlets = clean_outlets(master.fillna("", "outlet_size"), settings.cleaning)
    is_labelled = F.col("outlet_size").isin(sizes)
    train_or_test = F.when(
        F.col("outlet_id").rlike(_HOLDOUT_ID_PATTERN), "test"
    ).otherwise("train")
    assigned = outlets.join(missing, "outlet_id", "left").withColumns(
        {
            "subset": F.when(is_labelled, train_or_test).otherwise(F.col("subset")),
            "outlet_size": F.when(is_labelled, F.col("outlet_size")),
        }
    )
    return assigned.filter(F.col("subset").isNotNull())


def _build_activity_features(sales: Sales) -> DataFrame:
    """Compute order size and frequency features per outlet, log-scaling the long-tailed ones."""
    log_liters = F.log1p("volume_liters")
    yearly_stats = aggregate_by_key(
        sales,
        [*OUTLET_KEY, "year"],
        F.count("*").alias("lines"),
        F.sum(log_liters).alias("log_liters"),
        F.max(log_liters).alias("largest"),
        count_distinct_small(F.col("month")).alias("months"),
    )
    return yearly_stats.groupBy(*OUTLET_KEY).agg(
        F.lit(1).alias("has_sales"),
        (F.sum("log_liters") / F.sum("lines")).alias("typical_line"),
        F.avg("largest").alias("large_line"),
        F.log(F.sum("lines") / F.sum("months")).alias("order_rate"),
        F.avg("months").alias("months_per_year"),
    )


def _compute_type_log_ratios(
    training_df: DataFrame, size_counts: dict[int, int]
) -> DataFrame:
    """Compute the log ratio of each size's smoothed share per outlet type to its overall share."""
    log_ratios = []
    for label, count in sorted(size_counts.items()):
        overall_share = count / sum(size_counts.values())
        smoothed_count = (
            F.count_if(F.col("label") == label) + _PRIOR_OUTLETS * overall_share
        )
        type_share = smoothed_count / (F.count("*") + _PRIOR_OUTLETS)
        log_ratios.append(F.log(type_share / overall_share).alias(f"leaning_{label}"))
    return training_df.groupBy("outlet_type").agg(*log_ratios)


def _assemble_feature_vector(feature_cols: list[str]) -> Column:
    coolers = clamp(F.col("cooler_count"), low=0).cast("double")
    features = [
        F.log1p(coolers),
        coolers / (coolers + 3),
        coolers == 0,
        *map(F.zeroifnull, feature_cols),
    ]
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))


def _fit_model(training_df: DataFrame) -> LogisticRegressionModel:
    estimator = LogisticRegression(family="multinomial", regParam=0.001, tol=1e-4)
    model = estimator.setMaxIter(_MAX_ITERATIONS).fit(
        training_df.select("features", "label")
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning("the size model did not converge in %d iterations", _MAX_ITERATIONS)
    return model
