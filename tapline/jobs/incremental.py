"""Incremental updates between full runs: merge sales, upsert corrections and replay orphans.

No input rows are lost, and the result matches a full run over all rows with the corrected outlet
master. Every job is idempotent and safe to retry: a delivery is identified by its content hash
and has its own batch in each table, and the other tables are replaced by `Lakehouse.rewrite`.
"""

import logging
from contextlib import ExitStack
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.config import DEFAULT_SETTINGS, Settings
from tapline.jobs.feature_store import (
    INSERTED,
    KEPT,
    SALES_TABLE,
    UPDATED,
    refresh_features,
    write_features,
)
from tapline.jobs.layers import HIGH_FREQUENCY, ORDERS_TABLE
from tapline.jobs.ledger import Ledger, content_hash
from tapline.operators.skew import (
    KeySplit,
    join_on_keys,
    bloom_prefilter,
    small_lookup_join,
)
from tapline.plans import cleaning, features
from tapline.plans.cleaning import ORDER_KEYS, OUTLET_KEY
from tapline.session import run_concurrently
from tapline.sources import schemas
from tapline.sources.lakehouse import BATCH_ID_COLUMN, Lakehouse, batch_table_name
from tapline.sources.schemas import LINE_COLUMNS, LONG, TEXT, TIMESTAMP
from tapline.sources.scratch import cached, materialize, materialize_with_cleanup, scope

log = logging.getLogger(__name__)

OUTLETS_TABLE = ("silver", "outlet_master")
SEASONALITY_TABLE = ("silver", "seasonality")
QUARANTINE_TABLE = ("rejected", "transactions")
REVIEW_TABLE = ("rejected", HIGH_FREQUENCY)

# Silver outlets plus metadata on the last applied correction. Other readers use the base schema.
_CORRECTED_OUTLETS_SCHEMA = schemas.build_schema(
    schemas.SILVER["outlet_master"],
    correction_id=LONG,
    corrected_at=TIMESTAMP,
    change_type=TEXT,
)
_BATCHED_LINES_SCHEMA = schemas.build_schema(
    schemas.SALES_LINE, **{BATCH_ID_COLUMN: TEXT}
)


def merge_delivery(
    delivery: DataFrame, lake: Lakehouse, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Merge a delivery of raw sales into a lakehouse whose Silver outlets are already loaded.

    All rows are appended to Bronze. New valid lines go to Silver and the rest are quarantined,
    including duplicates of earlier rows. Features are recomputed for the affected outlets, and the
    affected orders are recounted for the review table. Merging the same delivery again is a
    no-op.
    """
    ledger = Ledger.of(lake)
    cleaning_settings = settings.cleaning
    batch_id = f"{ledger.run}-{content_hash(delivery)}"
    if batch_id in ledger.deliveries:
        log.info("this delivery has been merged before, as %s", batch_id)
        return

    def write_sales_and_features() -> None:
        new_sales = line_counts.map(
            partial(cleaning.kept_sales, settings=cleaning_settings)
        )
        lake.append(new_sales.rows(), *SALES_TABLE, batch_id)
        if is_initial_load:
            history = features.build_sales_history(new_sales, settings.features)
            write_features(history, lake, ledger, settings.features, batch_id)
        else:
            refresh_features(
                new_sales.rows(), lake, ledger, settings.features, batch_id
            )

    def write_rejects() -> None:
        rejects = cleaning.build_sales_rejects(
            line_counts.rows(), _read_seasonality(lake), cleaning_settings
        )
        lake.quarantine(rejects, "transactions", append=True, batch_id=batch_id)

    def write_monthly_orders() -> None:
        lake.append(
            line_counts.map(features.monthly_orders).rows(), *ORDERS_TABLE, batch_id
        )

    def upsert_review_table() -> None:
        find_high_frequency = partial(
            cleaning.high_frequency_orders, settings=cleaning_settings, copies="copies"
        )
        flagged_orders = materialize(order_lines.map(find_high_frequency).rows())
        if not flagged_orders.isEmpty():
            existing = lake.read_for_update(*REVIEW_TABLE, flagged_orders.schema)
            unchanged = existing.join(flagged_orders, list(ORDER_KEYS), "left_anti")
            lake.rewrite(unchanged.unionByName(flagged_orders), *REVIEW_TABLE)

    prior_sales = lake.read_or_empty(*SALES_TABLE, _BATCHED_LINES_SCHEMA).filter(
        F.col(BATCH_ID_COLUMN) != batch_id
    )
    is_initial_load = not ledger.deliveries and prior_sales.isEmpty()
    with scope(lake.spark), ExitStack() as cache_stack:
        lake.append(delivery, "bronze", "transactions", batch_id)
        raw = lake.read(
            "bronze", batch_table_name("transactions", batch_id), schemas.SALES_LINE
        )
        outlets = lake.read_for_update(*OUTLETS_TABLE, _CORRECTED_OUTLETS_SCHEMA)
        line_counts = cleaning.build_line_counts_by_outlet(raw, outlets)
        if is_initial_load:
            # With no prior batches to deduplicate against, all outputs can reuse a single shuffle.
            line_counts = order_lines = line_counts.map(
                lambda df: cache_stack.enter_context(cached(df))
            )
        else:
            line_counts, order_lines = _count_delivery_duplicates(
                line_counts.rows(), lake, ledger, batch_id
            )
        ledger.deliveries[batch_id] = cleaning.count_invalid_rows(
            line_counts.rows(), cleaning_settings
        )
        run_concurrently(
            lake.spark,
            write_sales_and_features,
            write_rejects,
            write_monthly_orders,
            upsert_review_table,
        )
    ledger.save(lake)


def apply_corrections(
    corrections: DataFrame, lake: Lakehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert each outlet's latest valid correction into the Silver outlets and return that table.

    All corrections are appended to Bronze, and invalid ones are quarantined. A correction older
    than the one already applied to its outlet is ignored, so corrections may arrive out of order.
    """
    ledger = Ledger.of(lake)
    batch_id = content_hash(corrections)
    outlets = lake.read_for_update(*OUTLETS_TABLE, _CORRECTED_OUTLETS_SCHEMA)
    if batch_id in ledger.corrections:
        return outlets
    lake.append(corrections, "bronze", "corrections", batch_id)
    raw = lake.read(
        "bronze", batch_table_name("corrections", batch_id), schemas.CORRECTIONS
    )
    rejects = cleaning.build_correction_rejects(raw, settings.cleaning)
    lake.quarantine(rejects, "corrections", append=True, batch_id=batch_id)
    latest_corrections = cleaning.get_latest_corrections(raw, settings.cleaning)
    corrected_outlets = lake.rewrite(
        _upsert_corrections(outlets, latest_corrections), *OUTLETS_TABLE
    )
    ledger.corrections.append(batch_id)
    ledger.save(lake)
    return corrected_outlets


def replay_orphans(lake: Lakehouse, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Move quarantined orphan lines whose outlet now exists into Silver, and return them.

    Silver and the features are updated before the lines are removed from quarantine, so a failure
    in between loses no data. Lines whose distributor has no seasonality data also remain in
    quarantine as warnings.
    """
    is_recoverable = (F.col("reject_reason") == cleaning.ORPHAN_OUTLET) & F.col(
        "listed"
    )
    updated_reason = F.when(is_recoverable, cleaning.UNKNOWN_DISTRIBUTOR).otherwise(
        F.col("reject_reason")
    )

    def replay() -> DataFrame:
        ledger = Ledger.of(lake)
        outlets = lake.read_for_update(*OUTLETS_TABLE, _CORRECTED_OUTLETS_SCHEMA)
        rejects = cleaning.flag_known_outlets(
            materialize(read_current_rejects(lake, ledger)), outlets
        )
        rejects = materialize(
            cleaning.flag_known_distributors(rejects, _read_seasonality(lake))
        )
        recovered = materialize(
            rejects.filter(is_recoverable).select(*LINE_COLUMNS).distinct()
        )
        batch_names = (
            rejects.filter(is_recoverable).agg(F.collect_set("quarantine")).first()[0]
        )
        if batch_names:
            candidates = bloom_prefilter(
                _read_affected_months(recovered, lake), recovered, ORDER_KEYS
            )
            existing = materialize(candidates).join(
                recovered, list(LINE_COLUMNS), "left_semi"
            )
            lake.append(
                materialize(recovered.join(existing, list(LINE_COLUMNS), "left_anti")),
                *SALES_TABLE,
            )
            refresh_features(recovered, lake, ledger, settings.features, uuid4().hex)
            ledger.save(lake)
        remaining = rejects.filter(~is_recoverable | ~F.col("rated")).withColumn(
            "reject_reason", updated_reason
        )
        for batch_name in batch_names:
            batch_rejects = remaining.filter(F.col("quarantine") == batch_name)
            lake.rewrite(
                batch_rejects.select(*schemas.REJECTED["transactions"].names),
                "rejected",
                batch_name,
            )
        return recovered

    return materialize_with_cleanup(lake.spark, replay)


def read_current_rejects(lake: Lakehouse, ledger: Ledger) -> DataFrame:
    """Read the rejects for the currently loaded sales, with their batch name in `quarantine`."""
    schema = schemas.REJECTED["transactions"]
    batches = [
        lake.read_for_update("rejected", name, schema).withColumn(
            "quarantine", F.lit(name)
        )
        for name in ledger.sales_quarantines()
    ]
    return reduce(DataFrame.union, batches)


def _read_seasonality(lake: Lakehouse) -> DataFrame | None:
    return lake.read(*SEASONALITY_TABLE) if lake.exists(*SEASONALITY_TABLE) else None


def _read_affected_months(lines: DataFrame, lake: Lakehouse) -> DataFrame:
    """Read the Silver sales, with their batch IDs, for the months present in `lines`."""
    valid_date_lines = lines.filter(
        F.col("year").between(1, 9999) & F.col("month").between(1, 12)
    )
    month_filter = F.lit(False)
    for month, years in (
        valid_date_lines.groupBy("month").agg(F.collect_set("year")).collect()
    ):
        month_filter |= (F.col("month") == month) & F.col("year").isin(years)
    return lake.read_or_empty(*SALES_TABLE, _BATCHED_LINES_SCHEMA).filter(month_filter)


def _count_delivery_duplicates(
    line_counts: DataFrame, lake: Lakehouse, ledger: Ledger, batch_id: str
) -> tuple[KeySplit, KeySplit]:
    """Count a delivery's duplicates against prior batches.

    Return its line counts with `earlier_copies`, and the `copies` of all lines in its orders.
    """
    batch_counts = materialize(line_counts.drop("earlier_copies"))
    prior_counts = materialize(
        _find_prior_batch_lines(batch_counts, lake, ledger, batch_id)
    )
    joined = join_on_keys(
        batch_counts, prior_counts, LINE_COLUMNS, "left", null_safe=True
    )
    joined = materialize(joined.fillna(0, "earlier_copies"))
    order_lines = batch_counts.select(*ORDER_KEYS, "copies").union(
        prior_counts.select(*ORDER_KEYS, "earlier_copies")
    )
    return KeySplit(OUTLET_KEY, joined), KeySplit(OUTLET_KEY, order_lines)


def _find_prior_batch_lines(
    lines: DataFrame, lake: Lakehouse, ledger: Ledger, batch_id: str
) -> DataFrame:
    """Return other batches' lines for the same outlet, month and product, with `earlier_copies`.

    A line's first occurrence is in Silver or in quarantine, and each later one is quarantined as a
    duplicate, so Bronze does not need to be scanned. Both sources are filtered to the delivery's
    orders before any shuffle.
    """
    prior_sales = _read_affected_months(lines, lake).filter(
        F.col(BATCH_ID_COLUMN) != batch_id
    )
    prior_lines = prior_sales.select(*LINE_COLUMNS, F.lit(False).alias("is_surplus"))
    if ledger.deliveries:
        is_duplicate = F.col("reject_reason") == cleaning.EXACT_DUPLICATE
        prior_lines = prior_lines.union(
            read_current_rejects(lake, ledger).select(*LINE_COLUMNS, is_duplicate)
        )
    affected_orders = materialize(
        lines.select(*ORDER_KEYS, F.lit(True).alias("is_touched")).distinct()
    )
    prior_lines = materialize(bloom_prefilter(prior_lines, affected_orders, ORDER_KEYS))
    matched = small_lookup_join(
        prior_lines, affected_orders, ORDER_KEYS, null_safe=True
    ).filter("is_touched")
    earlier_copies = (1 + F.count_if("is_surplus")).alias("earlier_copies")
    return matched.groupBy(*LINE_COLUMNS).agg(earlier_copies)


def _upsert_corrections(outlets: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Upsert corrections into the outlets, ignoring stale ones, and set each `change_type`."""
    value_cols = outlets.drop(*OUTLET_KEY, "change_type").columns
    target = outlets.select(*OUTLET_KEY, F.struct(*value_cols).alias("old"))
    source = latest_corrections.select(*OUTLET_KEY, F.struct(*value_cols).alias("new"))
    new_version, old_version = (
        F.struct(f"{side}.corrected_at", f"{side}.correction_id")
        for side in ("new", "old")
    )
    change_type = (
        F.when(F.col("old").isNull(), INSERTED)
        .when(F.col("new").isNotNull() & (new_version >= old_version), UPDATED)
        .otherwise(KEPT)
    )
    merged_row = F.when(change_type == KEPT, F.col("old")).otherwise(F.col("new"))
    merged = target.join(source, "outlet_id", "full").withColumns(
        {"row": merged_row, "change_type": change_type}
    )
    return merged.select(*OUTLET_KEY, "row.*", "change_type")
