import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tapline import cli
from tapline.config import FeatureSettings, Settings
from tapline.jobs import incremental, layers, potential_run, run_reports
from tapline.jobs.feature_store import FEATURES_TABLE, SALES_TABLE, read_features
from tapline.jobs.ledger import Ledger
from tapline.plans.views import Views
from tapline.queries import sql
from tapline.sources import files, schemas
from tapline.sources.inputs import Inputs
from tapline.sources.lakehouse import Lakehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_outlets_df,
    recorded_tasks,
    collect_rows,
    make_sale,
    make_sales_df,
    session_settings,
    table,
    write_inputs,
)

STAGES = list(potential_run.STAGE_OUTPUTS)


def stop(*_):
    raise InterruptedError


class TestResuming:
    """Check which stages rerun on resume. Stages are stubbed to write only _SUCCESS markers."""

    @pytest.fixture
    def folder(self, odd_folder, tmp_path):
        return shutil.copytree(odd_folder, tmp_path / "in")

    @pytest.fixture
    def run(self, spark, lake, folder, monkeypatch):
        def make_stub(stage):
            def write_success_markers(*_):
                working_tables = potential_run.WORKING_TABLES.get(stage, [])
                for layer, name in potential_run.STAGE_OUTPUTS[stage] + working_tables:
                    Path(lake.path(layer, name)).mkdir(parents=True, exist_ok=True)
                    Path(lake.path(layer, name), "_SUCCESS").touch()

            return write_success_markers

        for stage in STAGES:
            monkeypatch.setattr(layers, f"build_{stage}", make_stub(stage))
        return lambda **options: potential_run.run(
            Inputs(spark, str(folder)), lake, **options
        )

    def test_skips_completed_stages_only_when_resuming(self, run):
        assert run(stop_after="silver") == STAGES[:2]
        assert run(resume=True) == STAGES[2:]
        assert run(resume=True) == []
        assert run() == STAGES

    def test_ignores_stale_tables_from_previous_run(self, run, monkeypatch):
        run()
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(layers, "build_silver", stop)
            run()
        assert run(resume=True) == STAGES[1:]

    def test_incomplete_table_reruns_its_stage_and_downstream_stages(self, run, lake):
        run()
        Path(lake.path("rejected", "coordinates"), "_SUCCESS").unlink()
        assert run(resume=True) == STAGES[1:]

    def test_changed_settings_rerun_all_stages(self, run):
        run(stop_after="gold")
        assert (
            run(
                resume=True, settings=Settings(features=FeatureSettings(target_month=2))
            )
            == STAGES
        )

    @pytest.mark.parametrize("name", ["transaction_history.parquet", "test.csv"])
    def test_changed_input_or_template_reruns_all_stages(self, run, folder, name):
        (folder / "test.csv").write_text("Outlet\nOUT_00001\n")
        run(stop_after="silver", template_folder=str(folder))
        (folder / name).write_text("other content")
        assert run(resume=True, template_folder=str(folder)) == STAGES


def test_cli_runs_updates_and_enriches_end_to_end(spark, lake, odd_folder, tmp_path):
    input_dir = shutil.copytree(odd_folder, tmp_path / "in")
    (input_dir / "test.csv").write_text("Outlet\nOUT_00003\nOUT_00091\nOUT_00001\n")
    path_args = ["--input", str(input_dir), "--output", lake.root]

    cli.main(["run", *path_args])
    (predictions_csv,) = Path(lake.path("output", layers.PREDICTIONS_TABLE)).glob(
        "*.csv"
    )
    header, *lines = predictions_csv.read_text().splitlines()
    assert header == "row_id,Outlet_ID,Maximum_Monthly_Liters"
    assert [line.rpartition(",")[0] for line in lines] == ["1,OUT_00003", "2,OUT_00001"]
    for table_id, sql_name in {
        ("gold", layers.GOLD_TABLE): "gold_feature_store",
        ("rejected", "transactions"): "quarantine_transactions",
        ("rejected", "outlet_master"): "quarantine_outlets",
        ("rejected", "coordinates"): "quarantine_coordinates",
        ("rejected", "seasonality"): "quarantine_seasonality",
        ("rejected", layers.HIGH_FREQUENCY): "high_frequency_orders",
    }.items():
        assert_matches_sql(
            lake.read(*table_id), sql.build_table_statement(sql_name), odd_folder
        )

    cli.main(["correct", *path_args])
    assert incremental.replay_orphans(lake).count() == 0
    corrected_sql = sql.build_table_statement("outlet_master_upsert")
    quarantine_sql = sql.build_standalone_sql(
        "FROM quarantine_transactions", silver_outlets=corrected_sql
    )
    assert_matches_sql(
        lake.read(*incremental.QUARANTINE_TABLE), quarantine_sql, odd_folder
    )
    cli.main(["merge", *path_args])
    valid_sales_sql = (
        "SELECT * FROM valid_lines SEMI JOIN outlet_master_upsert USING (outlet_id)"
    )
    assert_matches_sql(
        lake.read(*SALES_TABLE), sql.build_standalone_sql(valid_sales_sql), odd_folder
    )
    lines_per_outlet = lake.read(*SALES_TABLE).groupBy("outlet_id").count()
    assert_same_rows(
        read_features(lake)["outlet_id", "n_transactions"], lines_per_outlet
    )

    cli.main(["rescore", *path_args])
    assert_same_rows(
        lake.read("output", layers.PREDICTIONS_TABLE).select("row_id", "outlet_id"),
        [(1, "OUT_00003"), (2, "OUT_00091"), (3, "OUT_00001")],
    )

    cli.main(["poi", *path_args, "--radius", "300"])
    assert len(lake.read("gold", "outlet_gold_with_poi").columns) == 43


def test_many_shuffle_partitions_do_not_produce_small_files(spark, lake, odd_folder):
    views = Views.of(spark, odd_folder)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 64}):
        layers.write_sales(
            views.raw("transactions"), views.outlets, views.seasons, lake
        )
    sales_df = lake.read(*SALES_TABLE)
    assert len(sales_df.inputFiles()) == sales_df.select("year").distinct().count()
    assert len(lake.read(*incremental.QUARANTINE_TABLE).inputFiles()) <= 2


def test_run_scans_sales_three_times_and_cleans_up_intermediates(spark, lake, tmp_path):
    lines = [
        make_sale(outlet_id=f"OUT_0000{n % 5}", volume_liters=1.0 + n)
        for n in range(20_000)
    ]
    master = [(f"OUT_0000{n}", "Small", "1", "Kiosk") for n in range(5)]
    input_dir = write_inputs(tmp_path / "in", transactions=lines, outlet_master=master)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("tapline-intermediate-*/*"))
    with recorded_tasks(spark, tmp_path) as tasks:
        potential_run.run(Inputs(spark, input_dir), lake)

    # One scan to load Bronze, one to detect skewed outlets, and one to feed the only sales shuffle.
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 3.1 * len(
        lines
    )
    shuffled_records = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert shuffled_records < 1.1 * len(lines)
    assert set(checkpoint_dir.glob("tapline-intermediate-*/*")) == paths_before


def test_append_rejects_keeps_history_without_duplicating_on_resume(
    spark, lake, tmp_path
):
    lines = [make_sale(), make_sale(month=13), make_sale(outlet_id="OUT_00002")]
    master = [("OUT_00001", "Small", "1", "Kiosk")]
    input_dir = write_inputs(tmp_path / "in", transactions=lines, outlet_master=master)
    inputs = Inputs(spark, input_dir)
    potential_run.run(inputs, lake, stop_after="silver")
    potential_run.run(inputs, lake, stop_after="silver", append_rejects=True)
    Path(lake.path("silver", "holidays"), "_SUCCESS").unlink()
    cli.main(
        [
            "run",
            "--input",
            input_dir,
            "--output",
            lake.root,
            "--resume",
            "--append-rejects",
        ]
    )

    reason_counts = (
        lake.read(*incremental.QUARANTINE_TABLE).groupBy("reject_reason").count()
    )
    expected_reasons = [
        "distributor_not_in_seasonality",
        "month_out_of_range",
        "outlet_id_not_in_master",
    ]
    assert_same_rows(reason_counts, [(reason, 2) for reason in expected_reasons])
    assert collect_rows(run_reports.build_run_summary(lake))[0][:4] == (3, 1, 1, 1)


def test_incremental_updates_match_full_run_and_are_idempotent(spark, lake, tmp_path):
    orphan = make_sale(outlet_id="OUT_00002")
    invalid = make_sale(sku_id=None, volume_liters=-1.0)
    first_batch = [
        make_sale(),
        orphan,
        invalid,
        make_sale(outlet_id="OUT_00003", volume_liters=50.0),
    ]
    second_batch = [
        make_sale(),
        orphan,
        invalid,
        make_sale(year=2021),
        make_sale(year=2021),
        make_sale(outlet_id="OUT_00009"),
    ]
    second_batch += [
        make_sale(outlet_id="OUT_00002", distributor_id="DIST_S_02"),
        make_sale(volume_liters=-5.0),
    ]
    master = [(f"OUT_0000{n}", "Small", "1", "Kiosk") for n in (1, 3, 2)]
    corrections = [(1, *master[2], None), (2, "OUT_00009", None, "1", "Kiosk", None)]

    def run_pipeline(name, target_lake, lines, outlets):
        dimensions = {
            "seasonality": [("DIST_W_01", 2025, 1, "Favorable")],
            "outlet_master": outlets,
        }
        input_dir = write_inputs(tmp_path / name, transactions=lines, **dimensions)
        potential_run.run(Inputs(spark, input_dir), target_lake)

    def apply_updates():
        incremental.merge_delivery(make_sales_df(spark, second_batch), lake)
        incremental.apply_corrections(
            table(spark, schemas.CORRECTIONS, corrections), lake
        )
        incremental.replay_orphans(lake)

    full_run_lake = Lakehouse(spark, str(tmp_path / "whole"))
    run_pipeline("all", full_run_lake, first_batch + second_batch, master)
    run_pipeline("first", lake, first_batch, master[:2])
    apply_updates()
    layers.build_gold(lake)
    layers.build_predictions(lake)
    result_tables = [("gold", layers.GOLD_TABLE), ("output", layers.PREDICTIONS_TABLE)]
    for table_id in [
        ("bronze", "transactions"),
        SALES_TABLE,
        incremental.QUARANTINE_TABLE,
        *result_tables,
    ]:
        assert_same_rows(lake.read(*table_id), full_run_lake.read(*table_id))
    assert collect_rows(run_reports.build_run_summary(lake))[0][:4] == (12, 6, 1, 5)

    version = files.version(spark, [lake.root])
    apply_updates()
    assert files.version(spark, [lake.root]) == version


def test_merge_recomputes_high_frequency_orders_from_all_raw_rows(
    spark, lake, monkeypatch
):
    def make_review_rows(**counts):
        return [(outlet_id, 2025, 1, "SKU_01", n) for outlet_id, n in counts.items()]

    # Valid lines, duplicates, lines that fail two rules and orphans each count as one order.
    invalid = make_sale(volume_liters=-1.0, distributor_id=None)
    orphan = make_sale(outlet_id="OUT_00002")
    first_batch = [
        make_sale(),
        make_sale(),
        invalid,
        invalid,
        *[orphan] * 6,
        *[make_sale(outlet_id="OUT_00003")] * 7,
    ]
    outlets_df = lake.write(
        make_outlets_df(spark, "OUT_00001"), *incremental.OUTLETS_TABLE
    )
    layers.write_sales(make_sales_df(spark, first_batch), outlets_df, None, lake)

    second_batch = [
        make_sale(),
        make_sale(volume_liters=2.0),
        orphan,
        make_sale(month=2),
        *[make_sale(sku_id=None)] * 6,
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Ledger, "save", stop)
        incremental.merge_delivery(make_sales_df(spark, second_batch), lake)
    incremental.merge_delivery(make_sales_df(spark, second_batch), lake)
    expected = make_review_rows(OUT_00001=6, OUT_00002=7, OUT_00003=7)
    assert_same_rows(lake.read(*incremental.REVIEW_TABLE), expected)

    incremental.merge_delivery(
        make_sales_df(spark, [invalid, make_sale(volume_liters=3.0)]), lake
    )
    expected = make_review_rows(OUT_00001=8, OUT_00002=7, OUT_00003=7)
    assert_same_rows(lake.read(*incremental.REVIEW_TABLE), expected)


def test_merge_inserts_only_new_lines_and_ignores_uncommitted_files(spark, lake):
    lake.write(make_outlets_df(spark, "OUT_00001"), *incremental.OUTLETS_TABLE)
    incremental.merge_delivery(make_sales_df(spark, [make_sale()]), lake)
    totals_before = run_reports.snapshot_monthly_totals(lake.read(*SALES_TABLE))
    (batch_dir,) = Path(lake.path(*SALES_TABLE)).glob("batch_id=*")
    shutil.copytree(
        batch_dir,
        batch_dir.with_name("batch_id=killed") / "_temporary" / "0" / "task_0",
    )

    late_sale = make_sale(year=2021)
    delivery_df = make_sales_df(
        spark, [make_sale(received_at=None), late_sale, late_sale, make_sale(month=13)]
    )
    for _ in range(2):
        incremental.merge_delivery(delivery_df, lake)
        assert_same_rows(lake.read(*SALES_TABLE), [make_sale()[:7], late_sale[:7]])
    diff_df = run_reports.compare_monthly_totals(
        totals_before, run_reports.snapshot_monthly_totals(lake.read(*SALES_TABLE))
    )
    assert_same_rows(diff_df, [(2025, 1, 1, 0, 1, 10.0), (2021, 1, 0, 1, 1, 10.0)])


@pytest.mark.parametrize("stopped", [(Lakehouse, "rewrite"), (Ledger, "save")])
def test_interrupted_merge_can_be_retried_and_preserves_unaffected_files(
    spark, lake, monkeypatch, stopped
):
    other_ids = [f"OUT_0000{n}" for n in range(3, 10)]
    lake.write(
        make_outlets_df(spark, "OUT_00001", "OUT_00002", *other_ids),
        *incremental.OUTLETS_TABLE,
    )
    first_batch = [
        make_sale(),
        *(make_sale(outlet_id=outlet_id) for outlet_id in other_ids),
    ]
    second_batch = [
        *first_batch,
        make_sale(year=2021, volume_liters=30.0),
        make_sale(outlet_id="OUT_00002"),
    ]
    incremental.merge_delivery(make_sales_df(spark, first_batch), lake)
    files_before = [
        set(lake.read(*table_id).inputFiles())
        for table_id in (FEATURES_TABLE, SALES_TABLE)
    ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*stopped, stop)
        incremental.merge_delivery(make_sales_df(spark, second_batch), lake)
    incremental.merge_delivery(make_sales_df(spark, second_batch), lake)
    changed_rows = [("OUT_00001", 40.0, "updated"), ("OUT_00002", 10.0, "inserted")]
    assert_same_rows(
        read_features(lake).select("outlet_id", "total_volume", "change_type"),
        changed_rows + [(outlet_id, 10.0, "kept") for outlet_id in other_ids],
    )
    assert lake.read(*SALES_TABLE).count() == 10
    files_after = [
        set(lake.read(*table_id).inputFiles())
        for table_id in (FEATURES_TABLE, SALES_TABLE)
    ]
    assert (
        len(files_before[0]) > 4
        and len(files_before[0] - files_after[0]) <= 2
        and files_before[1] < files_after[1]
    )


def test_merging_small_delivery_avoids_full_sales_scan(spark, lake, tmp_path):
    outlet_ids = [f"OUT_{n:05}" for n in range(80)]
    lines = [
        make_sale(outlet_id=outlet_ids[n % 80], year=2024, volume_liters=1.0 + n)
        for n in range(20_000)
    ]
    outlets_df = lake.write(
        make_outlets_df(spark, *outlet_ids), *incremental.OUTLETS_TABLE
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        layers.write_sales(make_sales_df(spark, lines), outlets_df, None, lake)
    with recorded_tasks(spark, tmp_path) as tasks:
        incremental.merge_delivery(make_sales_df(spark, [make_sale()]), lake)
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < len(lines) / 4


def test_read_features_reflects_changed_settings(spark, lake):
    lake.write(make_outlets_df(spark, "OUT_00001"), *incremental.OUTLETS_TABLE)
    incremental.merge_delivery(
        make_sales_df(spark, [make_sale(), make_sale(month=4, volume_liters=7.0)]), lake
    )
    assert (
        read_features(lake, FeatureSettings(target_month=4)).first()["jan_max_vol"]
        == 7.0
    )


def test_out_of_order_correction_does_not_overwrite_newer_one(spark, lake):
    def apply_correction(correction_id, size, month):
        row = (
            correction_id,
            "OUT_00001",
            size,
            "1",
            "Kiosk",
            datetime(2025, month, 1, tzinfo=UTC),
        )
        outlets_df = incremental.apply_corrections(
            table(spark, schemas.CORRECTIONS, [row]), lake
        )
        return collect_rows(
            outlets_df.select("outlet_size", "change_type", "correction_id")
        )

    lake.write(make_outlets_df(spark, "OUT_00001"), *incremental.OUTLETS_TABLE)
    assert apply_correction(1, "large", month=9) == [("Large", "updated", 1)]
    assert apply_correction(2, None, month=10) == [("Large", "kept", 1)]
    assert apply_correction(3, "medium", month=8) == [("Large", "kept", 1)]
    rejected_df = lake.read("rejected", "corrections").select(
        "correction_id", "reject_reason"
    )
    assert collect_rows(rejected_df) == [(2, "null_mandatory_field")]
