"""Streaming sales cleaning and incremental monthly totals per outlet.

Duplicates can arrive arbitrarily late, so the state store holds one entry per distinct line. Each
micro-batch looks up only its own lines and never rescans previously written sales. A stream
therefore deduplicates only against lines it has processed itself; to append to a Silver table
written by a batch job, use `jobs.incremental`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapline.config import DEFAULT_SETTINGS, CleaningSettings
from tapline.operators.checks import filter_valid_rows
from tapline.plans import cleaning
from tapline.session import run_concurrently
from tapline.sources.lakehouse import Lakehouse
from tapline.sources.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from tapline.sources.scratch import cached
from tapline.streaming import batches

OUTLET_MONTHS_TABLE = ("gold", "outlet_months")

_MONTH_KEYS = build_schema(outlet_id=TEXT, year=INT, month=INT)
_MONTH_TOTALS = build_schema(
    _MONTH_KEYS, n_lines=LONG, total_liters=DOUBLE, total_bill=DOUBLE
)


def stream_to_silver(
    sales_stream: DataFrame,
    outlets_df: DataFrame,
    lake: Lakehouse,
    settings: CleaningSettings = DEFAULT_SETTINGS.cleaning,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid, deduplicated sales lines to Silver and quarantine all rejected rows."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_valid() -> None:
            lake.append(
                cleaning.kept_sales(flagged_df, settings),
                "silver",
                "transactions",
                batch_id,
            )

        def write_rejects() -> None:
            rejects_df = cleaning.build_sales_rejects(flagged_df, None, settings)
            lake.quarantine(rejects_df, "transactions", append=True, batch_id=batch_id)

        with cached(batches.extract_batch_counts(batch_df)) as counts_df:
            flagged_df = cleaning.flag_known_outlets(counts_df, outlets_df)
            run_concurrently(batch_df.sparkSession, write_valid, write_rejects)

    stream = batches.with_running_counts(cleaning.select_raw_lines(sales_stream))
    return batches.start(stream, write_batch, lake, "feed_silver", interval)


def track_outlet_months(
    sales_stream: DataFrame,
    outlets_df: DataFrame,
    lake: Lakehouse,
    settings: CleaningSettings = DEFAULT_SETTINGS.cleaning,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate valid, deduplicated sales lines into running totals per outlet and month of sale."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = batch_df.groupBy(*_MONTH_KEYS.names).agg(
            F.count("*").alias("n_lines"),
            F.sum("volume_liters").alias("total_liters"),
            F.sum("total_bill_value").alias("total_bill"),
        )
        # Join after aggregating, when even the largest outlet has one row per month. Always
        # materialize the aggregate first: a short-circuited join would leave the state uncommitted.
        with cached(deltas_df):
            if deltas_df.count():
                matched_df = deltas_df.join(outlets_df, "outlet_id", "left_semi")
                batches.upsert_totals(
                    lake, OUTLET_MONTHS_TABLE, matched_df, _MONTH_KEYS.names, batch_id
                )

    valid_df = filter_valid_rows(
        cleaning.select_raw_lines(sales_stream), cleaning.line_rules(settings)
    )
    stream = batches.deduplicate_stream(valid_df)
    return batches.start(stream, write_batch, lake, "track_outlet_months", interval)


def read_outlet_months(lake: Lakehouse) -> DataFrame:
    """Read the current line count, volume and bill total per outlet and month."""
    return lake.read_or_empty(*OUTLET_MONTHS_TABLE, _MONTH_TOTALS)
