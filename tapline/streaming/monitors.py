"""Streaming monitors for the sales feed: daily rejects, reporting lag and high-frequency orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from tapline.config import DEFAULT_SETTINGS, CleaningSettings
from tapline.functions.dates import month_index, utc_date
from tapline.operators import checks
from tapline.plans.cleaning import ORDER_KEYS, line_rules
from tapline.sources.lakehouse import Lakehouse
from tapline.sources.schemas import DOUBLE, INT, LINE_COLUMNS, LONG, TEXT, build_schema
from tapline.streaming import batches

DAILY_REJECTS_TABLE = ("monitoring", "daily_rejects")
REPORTING_LAG_TABLE = ("monitoring", "reporting_lag")
ALERTS_TABLE = ("monitoring", "high_frequency_alerts")

_LAG_KEYS = build_schema(distributor_id=TEXT, months_late=INT)


def track_daily_rejects(
    sales_stream: DataFrame,
    lake: Lakehouse,
    settings: CleaningSettings = DEFAULT_SETTINGS.cleaning,
    interval: str | None = None,
) -> StreamingQuery:
    """Count incoming rows and violations of each line rule, grouped by UTC date received."""
    rules = line_rules(settings)
    received_df = checks.without_nan(sales_stream).filter(
        F.col("received_at").isNotNull()
    )
    daily_counts_df = received_df.groupBy(
        utc_date(F.col("received_at")).alias("received_date")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(checks.violates_any_rule(rules)).alias("n_failed"),
        *[F.count_if(rule.broken).alias(rule.reason) for rule in rules],
    )

    def write_batch(snapshot_df: DataFrame, _: int) -> None:
        lake.rewrite(snapshot_df, *DAILY_REJECTS_TABLE)

    return batches.start(
        daily_counts_df, write_batch, lake, "track_daily_rejects", interval, "complete"
    )


def read_daily_rejects(lake: Lakehouse) -> DataFrame:
    """Read the current counts written by `track_daily_rejects`."""
    rule_fields = {rule.reason: LONG for rule in line_rules()}
    schema = build_schema(
        received_date=DateType(), n_rows=LONG, n_failed=LONG, **rule_fields
    )
    return lake.read_or_empty(*DAILY_REJECTS_TABLE, schema)


def emit_frequency_alerts(
    sales_stream: DataFrame,
    lake: Lakehouse,
    settings: CleaningSettings = DEFAULT_SETTINGS.cleaning,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit one alert when an outlet's monthly order count for a product first exceeds the limit."""
    previous_count = F.col("earlier_copies")
    limit = settings.max_monthly_orders
    crosses_limit = (previous_count <= limit) & (
        previous_count + F.col("copies") > limit
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = (
            batches.extract_batch_counts(batch_df)
            .filter(crosses_limit)
            .select(*ORDER_KEYS)
        )
        lake.append(alerts_df, *ALERTS_TABLE, batch_id)

    stream = batches.with_running_counts(sales_stream.select(*ORDER_KEYS).dropna())
    return batches.start(stream, write_batch, lake, "raise_frequency_alerts", interval)


def read_frequency_alerts(lake: Lakehouse) -> DataFrame:
    """Read all alerts written by `emit_frequency_alerts`."""
    return lake.read_or_empty(
        *ALERTS_TABLE, build_schema(outlet_id=TEXT, year=INT, month=INT, sku_id=TEXT)
    )


def track_reporting_lag(
    sales_stream: DataFrame,
    lake: Lakehouse,
    settings: CleaningSettings = DEFAULT_SETTINGS.cleaning,
    interval: str | None = None,
) -> StreamingQuery:
    """Count each distributor's valid sales lines by the lag in months between sale and receipt.

    Duplicate lines count once, using the earliest received record. That record may arrive out of
    order in a later batch, which moves the line to a different lag bucket. To support this, the
    state stores a line's lag for every batch it appeared in, tagged with the batch timestamp,
    which is stable across replays.
    """
    received_date = utc_date(F.col("received_at"))
    lag = month_index(F.year(received_date), F.month(received_date)) - month_index(
        F.col("year"), F.col("month")
    )
    observation = F.struct(lag.alias("lag"), F.current_timestamp().alias("batch_time"))
    valid_df = checks.filter_valid_rows(sales_stream, line_rules(settings)).dropna(
        subset="received_at"
    )
    lines_df = (
        valid_df.withColumn("sighting", observation)
        .groupBy(*LINE_COLUMNS)
        .agg(F.collect_set("sighting").alias("sightings"))
        .withColumn("now", F.current_timestamp())
    )
    previous_observations = F.filter(
        "sightings", lambda x: x.batch_time != F.col("now")
    )
    stream = lines_df.select(
        "distributor_id",
        "volume_liters",
        F.array_min(previous_observations.lag).alias("old_lag"),
        F.array_min("sightings.lag").alias("new_lag"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batches.upsert_totals(
            lake,
            REPORTING_LAG_TABLE,
            _compute_lag_deltas(batch_df),
            _LAG_KEYS.names,
            batch_id,
        )

    return batches.start(stream, write_batch, lake, "track_reporting_lag", interval)


def read_reporting_lag(lake: Lakehouse) -> DataFrame:
    """Read the current line count and volume per distributor and number of months late."""
    schema = build_schema(_LAG_KEYS, n_lines=LONG, total_liters=DOUBLE)
    return lake.read_or_empty(*REPORTING_LAG_TABLE, schema).filter(F.col("n_lines") > 0)


def _compute_lag_deltas(lines_df: DataFrame) -> DataFrame:
    def build_delta(lag_col: str, sign: int) -> Column:
        return F.struct(F.col(lag_col).alias("months_late"), F.lit(sign).alias("sign"))

    changed_df = lines_df.filter(~F.col("new_lag").eqNullSafe(F.col("old_lag")))
    deltas_df = changed_df.select(
        "*", F.inline(F.array(build_delta("new_lag", 1), build_delta("old_lag", -1)))
    )
    return (
        deltas_df.dropna(subset="months_late")
        .groupBy(*_LAG_KEYS.names)
        .agg(
            F.sum("sign").alias("n_lines"),
            F.sum(F.col("sign") * F.col("volume_liters")).alias("total_liters"),
        )
    )
