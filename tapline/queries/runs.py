"""End-to-end job runs, each writing to a new lakehouse or report folder."""

from pyspark.sql import DataFrame, SparkSession

from tapline.jobs import incremental, layers, potential_run, profile_report, run_reports
from tapline.plans.views import Views
from tapline.sources.inputs import Inputs
from tapline.sources.lakehouse import Lakehouse
from tapline.sources.scratch import new_scratch_path


def potential_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Bronze, Silver and Gold stages and return each outlet's January potential."""
    return _run_pipeline(spark, folder).read("output", layers.PREDICTIONS_TABLE)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline and return its summary report."""
    return run_reports.build_run_summary(_run_pipeline(spark, folder))


def potential_run_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery by stopping a run after Silver and resuming it, then return output row counts."""
    reader = Inputs(spark, folder)
    lake = Lakehouse.fresh(spark)
    potential_run.run(reader, lake, stop_after="silver")
    potential_run.run(reader, lake, resume=True)
    return run_reports.count_output_rows(lake)


def silver_layer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write all Silver and quarantine tables and return the number of failed rows per rule."""
    read_raw = Views.of(spark, folder).raw
    lake = Lakehouse.fresh(spark)
    layers.build_silver(read_raw, lake)
    return run_reports.count_rule_failures(read_raw, lake)


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables for the data profiling charts and return their row counts."""
    return profile_report.write_profiles(
        Views.of(spark, folder), new_scratch_path(spark, "report")
    )


def diagnostic_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables for the potential model's diagnostic charts and return their row counts."""
    views = Views.of(spark, folder)
    return profile_report.write_model_diagnostics(
        views, new_scratch_path(spark, "report")
    )


def outlet_master_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert corrections into the Silver outlet table and return each outlet with its change type."""
    views = Views.of(spark, folder)
    lake = Lakehouse.fresh(spark)
    lake.write(views.outlets, *incremental.OUTLETS_TABLE)
    corrected_outlets = incremental.apply_corrections(views.raw("corrections"), lake)
    return corrected_outlets.select(
        *views.outlets.columns, "change_type", "correction_id"
    )


def orphan_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Apply outlet master corrections and return the quarantined sales lines replayed into Silver."""
    views = Views.of(spark, folder)
    lake = Lakehouse.fresh(spark)
    outlets = lake.write(views.outlets, *incremental.OUTLETS_TABLE)
    layers.write_sales(views.raw("transactions"), outlets, None, lake)
    incremental.apply_corrections(views.raw("corrections"), lake)
    return incremental.replay_orphans(lake)


def _run_pipeline(spark: SparkSession, folder: str) -> Lakehouse:
    lake = Lakehouse.fresh(spark)
    potential_run.run(Inputs(spark, folder), lake)
    return lake
