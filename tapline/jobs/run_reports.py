"""Reports on a pipeline run, computed from the stored tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tapline.functions.parsing import finite_or_null
from tapline.jobs import layers
from tapline.jobs.incremental import read_current_rejects
from tapline.jobs.ledger import Ledger
from tapline.jobs.potential_run import STAGE_OUTPUTS
from tapline.operators.aggregates import Quantiles, aggregate_by_key
from tapline.plans import cleaning
from tapline.plans.potential import POTENTIAL_COLUMN
from tapline.sources.csv_files import quoted_col
from tapline.sources.inputs import CORE_DATASETS, FILE_STEMS
from tapline.sources.lakehouse import Lakehouse
from tapline.sources.schemas import TEXT
from tapline.sources.scratch import materialize


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _row_count_scalar(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def row_counts(
    tables: Mapping[tuple[str, ...], DataFrame], key_columns: Sequence[str]
) -> DataFrame:
    """Return one row per table, with its key in `key_columns` and its `row_count`."""
    return _union_all(
        df.agg(*map(F.lit, key), F.count("*")).toDF(*key_columns, "row_count")
        for key, df in tables.items()
    )


def count_output_rows(lake: Lakehouse) -> DataFrame:
    """Return the row count of every output table of a full run."""
    tables = {
        table: lake.read(*table)
        for outputs in STAGE_OUTPUTS.values()
        for table in outputs
    }
    return row_counts(tables, ["layer", "dataset"])


def profile_columns(df: DataFrame, dataset: str) -> DataFrame:
    """Return each column's position, type, null count, character count and finite min and max."""
    column_stats = []
    for position, field in enumerate(df.schema, start=1):
        column = quoted_col(field.name)
        data_type = field.dataType
        char_count = (
            F.zeroifnull(F.sum(F.length(column))) if data_type == TEXT else F.lit(None)
        )
        numeric_value = (
            column if isinstance(data_type, NumericType) else F.lit(None)
        ).cast("double")
        column_stats.append(
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(data_type.simpleString()).alias("stored_type"),
                F.count("*").alias("row_count"),
                F.count_if(column.isNull()).alias("null_count"),
                char_count.cast("long").alias("char_count"),
                F.min(finite_or_null(numeric_value)).alias("min_value"),
                F.max(finite_or_null(numeric_value)).alias("max_value"),
            )
        )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def profile_bronze_columns(
    lake: Lakehouse, datasets: Sequence[str] = CORE_DATASETS
) -> DataFrame:
    """Return row, null and character counts for each column of each Bronze dataset."""

    def profile_dataset(dataset: str) -> DataFrame:
        df = lake.read_as_delivered(dataset)
        n_columns = F.lit(len(df.columns)).alias("column_count")
        return profile_columns(df, FILE_STEMS[dataset]).select(
            "dataset", "column_name", "row_count", n_columns, "null_count", "char_count"
        )

    return _union_all(map(profile_dataset, datasets))


def count_rule_failures(
    read_raw: Callable[[str], DataFrame], lake: Lakehouse
) -> DataFrame:
    """Count failed rows per dataset and validation rule, alongside raw and clean row counts."""

    def count_failures(dataset: str) -> DataFrame:
        rule_counts = [
            F.struct(
                F.lit(reason).alias("reject_reason"),
                F.count_if(F.col("reject_reason") == reason).alias("failed_rows"),
            )
            for reason in cleaning.get_reject_reasons()[dataset]
        ]
        failures_df = lake.read("rejected", dataset).agg(
            F.array(*rule_counts).alias("rules")
        )
        return failures_df.select(
            F.lit(dataset).alias("source_dataset"),
            F.inline("rules"),
            _row_count_scalar(read_raw(dataset)).alias("raw_rows"),
            _row_count_scalar(lake.read("silver", dataset)).alias("clean_rows"),
        )

    return _union_all(map(count_failures, layers.QUARANTINED_DATASETS))


def compare_quarantine_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare reject counts per reason between two stored results of `count_rule_failures`."""
    join_keys = ["source_dataset", "reject_reason"]
    before_counts = before_df.select(
        *join_keys, F.col("failed_rows").alias("rows_before")
    )
    after_counts = after_df.select(
        *join_keys, F.col("failed_rows").alias("rows_after"), "clean_rows"
    )
    return before_counts.join(after_counts, join_keys)


def compare_predictions(lake: Lakehouse, previous_df: DataFrame) -> DataFrame:
    """Join each stored prediction to its previous value, `gold_rows` count and features."""
    gold = lake.read("gold", layers.GOLD_TABLE).drop("latitude", "longitude")
    feature_aggs = [
        F.first(name).alias(name) for name in gold.drop("outlet_id").columns
    ]
    per_outlet_df = gold.groupBy("outlet_id").agg(
        F.count("*").alias("gold_rows"), *feature_aggs
    )
    baseline_df = previous_df.select(
        "outlet_id", F.col(POTENTIAL_COLUMN).alias("previous_liters")
    )
    joined_df = lake.read("output", layers.PREDICTIONS_TABLE).join(
        baseline_df, "outlet_id", "left"
    )
    return joined_df.join(per_outlet_df, "outlet_id").select(
        "row_id",
        "outlet_id",
        "previous_liters",
        POTENTIAL_COLUMN,
        *per_outlet_df.columns[1:]
    )


def build_run_summary(lake: Lakehouse) -> DataFrame:
    """Return a one-row summary of input, rejected and clean row counts and predicted potential.

    A raw row is either clean, an orphan, or quarantined by a row-level rule. Each category is
    counted independently (quarantined rows when their batch was cleaned), so the three reconcile
    with the raw count only if no rows were lost.
    """
    ledger = Ledger.of(lake)
    rejects = read_current_rejects(lake, ledger)
    gold = lake.read("gold", layers.GOLD_TABLE)
    january_outlets = (
        gold.filter(F.col("jan_count").isNotNull()).select("outlet_id").distinct()
    )
    tables_to_count = {
        "raw_lines": lake.read("bronze", "transactions"),
        "orphan_lines": rejects.filter(
            F.col("reject_reason") == cleaning.ORPHAN_OUTLET
        ),
        "clean_lines": lake.read("silver", "transactions"),
        "clean_outlets": lake.read("silver", "outlet_master"),
        "clean_locations": lake.read("silver", "coordinates"),
        "clean_seasonality_rows": lake.read("silver", "seasonality"),
        "gold_rows": gold,
        "january_outlets": january_outlets,
    }
    prediction_stats = aggregate_by_key(
        lake.read("output", layers.PREDICTIONS_TABLE),
        [],
        F.count("*").alias("outlets_predicted"),
        Quantiles(POTENTIAL_COLUMN, {"median_potential": 0.5}),
        F.max(POTENTIAL_COLUMN).alias("max_potential"),
    )
    summary_df = prediction_stats.select(
        *[_row_count_scalar(df).alias(name) for name, df in tables_to_count.items()],
        "*"
    )
    quarantined_count = F.lit(sum(ledger.deliveries.values())).cast("long")
    return summary_df.select(
        "raw_lines",
        quarantined_count.alias("quarantined_lines"),
        *summary_df.columns[1:]
    )


def snapshot_monthly_totals(lines: DataFrame) -> DataFrame:
    """Materialize monthly line counts and total liters, so later writes do not affect them."""
    by_month = lines.groupBy("year", "month")
    return materialize(
        by_month.agg(
            F.count("*").alias("n_lines"), F.sum("volume_liters").alias("total_liters")
        )
    )


def compare_monthly_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count the lines added per month between two results of `snapshot_monthly_totals`."""
    before_counts = before_df.select(
        "year", "month", F.col("n_lines").alias("lines_before")
    )
    joined_df = after_df.join(before_counts, ["year", "month"], "left").fillna(
        0, "lines_before"
    )
    return joined_df.select(
        "year",
        "month",
        "lines_before",
        (F.col("n_lines") - F.col("lines_before")).alias("lines_added"),
        F.col("n_lines").alias("lines_after"),
        "total_liters",
    )
