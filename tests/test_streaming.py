"""Test stream recovery by failing after a micro-batch is written but before it is committed."""

import itertools
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapline.plans import cleaning
from tapline.sources import schemas
from tapline.streaming import batches, ingest, monitors, sales
from tests.support import (
    assert_same_rows,
    make_outlets_df,
    make_sale,
    make_sales_df,
    session_settings,
    table,
    write_parquet,
)


@pytest.fixture
def run_with_a_stop(spark, monkeypatch):
    """Return a runner that fails a stream after its second batch is written, then restarts it."""
    original_start = batches.start

    def start_with_failure(stream, handle_batch, *args):
        def handle_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

        return original_start(stream, handle_then_fail, *args)

    def run(start_stream):
        with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
            with monkeypatch.context() as patch:
                patch.setattr(batches, "start", start_with_failure)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    start_stream().awaitTermination()
            start_stream().awaitTermination()

    return run


@pytest.fixture
def arrivals(spark, tmp_path):
    """Return a factory that streams each list of rows as one micro-batch, in order."""

    def make_stream(*input_batches):
        for index, rows in enumerate(input_batches):
            path = tmp_path / "landing" / f"{index}.parquet"
            write_parquet(path, schemas.TRANSACTIONS, rows)
            os.utime(path, (1_700_000_000 + index,) * 2)
        return batches.read_sales_stream(
            spark, str(tmp_path / "landing"), files_per_batch=1
        )

    return make_stream


def utc_timestamp(month, day=1, hour=0):
    return datetime(2025, month, day, hour, tzinfo=UTC)


MIXED_BATCHES = (
    [
        make_sale(),
        make_sale(month=13),
        make_sale(outlet_id="OUT_00002"),
        make_sale(volume_liters=None),
    ],
    [
        make_sale(),
        make_sale(sku_id="B"),
        make_sale(sku_id="B"),
        make_sale(month=13),
        make_sale(year=2021, received_at=None),
    ],
    [
        make_sale(outlet_id="OUT_00002"),
        make_sale(volume_liters=float("nan")),
        make_sale(sku_id="C"),
    ],
)


def test_streaming_silver_and_quarantine_match_batch_results(
    spark, lake, arrivals, run_with_a_stop
):
    stream = arrivals(*MIXED_BATCHES)
    outlets = make_outlets_df(spark, "OUT_00001")
    run_with_a_stop(lambda: sales.stream_to_silver(stream, outlets, lake))
    line_counts = cleaning.build_line_counts(
        make_sales_df(spark, itertools.chain(*MIXED_BATCHES)), outlets
    )
    assert_same_rows(
        lake.read("silver", "transactions"), cleaning.kept_sales(line_counts)
    )
    assert_same_rows(
        lake.read("rejected", "transactions"),
        cleaning.build_sales_rejects(line_counts, None),
    )
    assert list(
        Path(lake.root).rglob("*.changelog")
    ), "the state should be kept on disk"
    assert all(spark.conf.get(key, None) is None for key in batches.STATE_OPTIONS)


def test_late_records_update_monthly_totals_exactly_once(
    spark, lake, arrivals, run_with_a_stop
):
    stream = arrivals(*MIXED_BATCHES)
    outlets = make_outlets_df(spark, "OUT_00001")
    run_with_a_stop(lambda: sales.track_outlet_months(stream, outlets, lake))
    assert_same_rows(
        sales.read_outlet_months(lake),
        [
            ("OUT_00001", 2025, 1, 3, 30.0, 7500.0),
            ("OUT_00001", 2021, 1, 1, 10.0, 2500.0),
        ],
    )


def test_monthly_totals_are_empty_without_valid_outlets(
    spark, lake, arrivals, run_with_a_stop
):
    stream = arrivals([make_sale()], [make_sale(), make_sale(sku_id="B")])
    run_with_a_stop(
        lambda: sales.track_outlet_months(stream, make_outlets_df(spark), lake)
    )
    assert sales.read_outlet_months(lake).count() == 0


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    def upsert_and_list_files(batch_id, *months):
        deltas = table(
            spark, "year int, month int, n_lines long", [(*m, 1) for m in months]
        )
        batches.upsert_totals(
            lake, sales.OUTLET_MONTHS_TABLE, deltas, ["year", "month"], batch_id
        )
        return set(lake.read(*sales.OUTLET_MONTHS_TABLE).inputFiles())

    initial_files = upsert_and_list_files(
        0, (2024, 1), (2024, 12), (2025, 1), (2025, 12)
    )
    unchanged_files = sorted(
        initial_files & upsert_and_list_files(1, (2024, 12), (2025, 1))
    )
    assert [Path(path).parts[-3:-1] for path in unchanged_files] == [
        ("year=2024", "month=1"),
        ("year=2025", "month=12"),
    ]


def test_daily_rejects_are_grouped_by_utc_date(lake, arrivals, run_with_a_stop):
    late_evening = utc_timestamp(3, 1, hour=23)
    stream = arrivals(
        [make_sale(received_at=late_evening), make_sale(received_at=None, month=0)],
        [
            make_sale(received_at=late_evening, month=0, outlet_id=None),
            make_sale(received_at=utc_timestamp(1)),
        ],
    )
    run_with_a_stop(lambda: monitors.track_daily_rejects(stream, lake))
    assert_same_rows(
        monitors.read_daily_rejects(lake),
        [
            (date(2025, 3, 1), 2, 1, 1, 0, 0, 0, 1, 1, 0),
            (date(2025, 1, 1), 1, *[0] * 8),
        ],
    )


def test_frequency_alert_is_emitted_once_in_batch_that_exceeds_threshold(
    lake, arrivals, run_with_a_stop
):
    five_sales_per_sku = [
        make_sale(),
        make_sale(sku_id="B"),
        make_sale(sku_id=None),
    ] * 5
    stream = arrivals(
        five_sales_per_sku,
        [make_sale(volume_liters=-1.0), make_sale(sku_id=None)],
        [make_sale()] * 7,
    )
    run_with_a_stop(lambda: monitors.emit_frequency_alerts(stream, lake))
    assert_same_rows(
        monitors.read_frequency_alerts(lake), [("OUT_00001", 2025, 1, "SKU_01")]
    )
    assert lake.read(*monitors.ALERTS_TABLE).first()["batch_id"] == 1


def test_reporting_lag_uses_earliest_timestamp_of_out_of_order_duplicates(
    lake, arrivals, run_with_a_stop
):
    stream = arrivals(
        [
            make_sale(received_at=utc_timestamp(6)),
            make_sale(sku_id="B", received_at=None),
        ],
        [
            make_sale(received_at=utc_timestamp(3)),
            make_sale(month=4, received_at=utc_timestamp(3, 31, hour=23)),
        ],
        [
            make_sale(received_at=utc_timestamp(9)),
            make_sale(sku_id="B", received_at=utc_timestamp(3)),
        ],
    )
    run_with_a_stop(lambda: monitors.track_reporting_lag(stream, lake))
    expected = [("DIST_W_01", 2, 2, 20.0), ("DIST_W_01", -1, 1, 10.0)]
    assert_same_rows(monitors.read_reporting_lag(lake), expected)


def test_each_file_is_ingested_exactly_once(lake, tmp_path, run_with_a_stop):
    header = ",".join(schemas.LINE_COLUMNS)
    valid_line = "OUT_00001,2025,1,D,S,1,2"
    lines_by_file = {
        "a b+c%.csv": [
            valid_line,
            valid_line,
            "OUT_00001,2025",
            f"{valid_line},resent",
        ],
        "empty.csv": [],
        "march/parts.csv/0": [valid_line],
        "march/parts.csv/1": [valid_line],
    }
    for name, lines in lines_by_file.items():
        path = tmp_path / "landing.csv" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join([header, *lines]))
    run_with_a_stop(
        lambda: ingest.ingest_csv_files(str(tmp_path / "landing.csv"), lake, 2)
    )
    assert_same_rows(
        ingest.build_ingestion_report(lake),
        [("a b+c%.csv", 3, 1, 1), ("empty.csv", 0, 0, 0), ("march/parts.csv", 2, 0, 0)],
    )
