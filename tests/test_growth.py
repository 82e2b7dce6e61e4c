"""Scalability tests for shuffle volume, write volume and per-task load, using synthetic sales."""

import pytest

from tapline.jobs import incremental, layers
from tapline.jobs.feature_store import SALES_TABLE, read_features
from tapline.jobs.ledger import content_hash
from tapline.operators import skew
from tapline.plans import cleaning
from tapline.plans.views import Views
from tapline.queries import features, models, profiles, quality, silver
from tapline.session import TASK_ROWS_CONF
from tapline.sources.csv_records import Export
from tapline.sources.schemas import LINE_COLUMNS
from tapline.streaming import batches
from tests import support
from tests.support import assert_same_rows, make_sale

N_LINES = 20_000
OUTLET_IDS = [f"OUT_{n:05}" for n in range(400)]
SALES_LINES = [
    make_sale(
        outlet_id=OUTLET_IDS[n % 400],
        year=2024,
        sku_id=f"SKU_{n // 400}",
        volume_liters=1.0 + n,
    )
    for n in range(N_LINES)
]
MONTHLY_LINES = [
    make_sale(
        outlet_id=OUTLET_IDS[n // 50],
        year=2020 + n % 5,
        month=1 + n % 12,
        volume_liters=1.0 + n % 97,
    )
    for n in range(N_LINES)
] + [make_sale(total_bill_value=1e6 + n) for n in range(3000)]
CLEANED_SALES_QUERIES = [
    models.january_volume_forecast,
    models.multiplier_calibration,
    silver.silver_transactions,
    models.censored_demand_fit,
    profiles.outlet_monthly_volume,
    silver.quarantine_transactions,
    profiles.approx_active_outlets,
    profiles.approx_outlet_percentiles,
    profiles.approx_volume_quartiles,
    profiles.distributor_profile,
    profiles.monthly_volume_trend,
    features.outlet_features,
    quality.unit_price_outliers,
]
WHOLESALER_SKEW_QUERIES = [
    silver.silver_transactions,
    silver.quarantine_transactions,
    profiles.outlet_monthly_volume,
    profiles.approx_active_outlets,
    profiles.approx_outlet_percentiles,
    profiles.approx_volume_quartiles,
    profiles.distributor_profile,
    profiles.monthly_volume_trend,
    features.outlet_features,
    quality.unit_price_outliers,
]
LOW_PARALLELISM_CONF = {TASK_ROWS_CONF: 2000, "spark.sql.shuffle.partitions": 2}


def shuffle_records_written(tasks):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def output_records_written(tasks):
    return sum(task["Output Metrics"]["Records Written"] for task in tasks)


def max_shuffle_records_read(tasks):
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


def max_shuffle_read_at_low_parallelism(spark, tmp_path, query, lines):
    """Return the maximum number of shuffle records read by a single task.

    Also asserts that the query result matches a run with the default settings.
    """
    master = [
        (outlet_id, "Small", str(n % 4), "Kiosk")
        for n, outlet_id in enumerate(OUTLET_IDS)
    ]
    input_dir = support.write_inputs(
        tmp_path / "in", transactions=lines, outlet_master=master
    )
    with support.session_settings(
        spark, LOW_PARALLELISM_CONF
    ), support.force_large_data_plans(spark, 1000):
        with support.recorded_tasks(spark, tmp_path) as tasks:
            result = support.collect_rows(query(spark, input_dir))
    assert_same_rows(result, query(spark, input_dir))
    return max_shuffle_records_read(tasks)


def store_sales(lake, lines):
    outlets_df = lake.write(
        support.make_outlets_df(lake.spark, *OUTLET_IDS), *incremental.OUTLETS_TABLE
    )
    layers.write_sales(support.make_sales_df(lake.spark, lines), outlets_df, None, lake)


def test_long_paths_do_not_slow_down_export_name_extraction(spark, lake, tmp_path):
    def measure_cpu_seconds(base_dir, *subdirs):
        input_dir = tmp_path.joinpath(base_dir, "in", *subdirs)
        csv_text = ",".join(LINE_COLUMNS) + "\nOUT_1,2024,1,D,S,1,2" * 1000
        (input_dir / "parts.csv").mkdir(parents=True)
        for name in ("parts.csv/part-0.csv", "a+b c.csv.csv", "plain.txt"):
            (input_dir / name).write_text(csv_text)
        with support.recorded_tasks(spark, tmp_path / base_dir) as tasks:
            exports_df = layers.load_sales_exports([Export(str(input_dir))], lake)
        expected = [(name, 1000) for name in ("parts", "a+b c.csv", "plain.txt")]
        assert_same_rows(exports_df.groupBy("export_name").count(), expected)
        return sum(task["Executor CPU Time"] for task in tasks) / 1e9

    assert measure_cpu_seconds("short") + 5 > measure_cpu_seconds(
        "long", *["x" * 250] * 12
    )


@pytest.mark.parametrize("query", CLEANED_SALES_QUERIES)
def test_cleaning_parallelism_scales_with_input_size(spark, tmp_path, query):
    master = [(outlet_id, "Small", "1", "Kiosk") for outlet_id in OUTLET_IDS]
    input_dir = support.write_inputs(
        tmp_path / "in", transactions=SALES_LINES, outlet_master=master
    )
    small_tasks = support.session_settings(spark, {TASK_ROWS_CONF: 2000})
    with small_tasks, support.recorded_tasks(spark, tmp_path) as tasks:
        query(spark, input_dir).toArrow()
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < N_LINES / 5
    )


def test_merge_without_broadcast_shuffles_few_stored_sales(
    spark, lake, tmp_path, monkeypatch
):
    store_sales(lake, SALES_LINES)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with support.force_large_data_plans(spark, N_LINES), support.recorded_tasks(
        spark, tmp_path
    ) as tasks:
        incremental.merge_delivery(
            support.make_sales_df(spark, [SALES_LINES[7], make_sale(year=2024)]), lake
        )
    assert lake.read(*SALES_TABLE).count() == N_LINES + 1
    assert shuffle_records_written(tasks) < N_LINES / 5


@pytest.mark.parametrize(
    "sieve_rows, most_kept", [(skew.MAX_SIEVE_ROWS, 700), (4, 10_000)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, sieve_rows, most_kept
):
    monkeypatch.setattr(skew, "MAX_SIEVE_ROWS", sieve_rows)
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(500).selectExpr("int(nullif(id, 0)) AS key")
    matches = [key for (key,) in skew.bloom_prefilter(df, keys_df, ["key"]).collect()]
    assert {None, *range(1, 500)} <= set(matches) and len(set(matches)) == len(
        matches
    ) <= most_kept


def test_content_hash_depends_on_values_and_columns_but_not_row_order(spark):
    def hash_rows(*rows):
        return content_hash(
            support.table(spark, "a string, `b.c` string, d map<string,int>", rows)
        )

    base = ("x", None, None)
    swapped = (None, "x", None)
    nested = ("x", None, [("k", 1)])
    assert hash_rows(base, swapped) == hash_rows(swapped, base)
    assert (
        len(
            {
                hash_rows(base),
                hash_rows(swapped),
                hash_rows(nested),
                hash_rows(base, base),
            }
        )
        == 4
    )


def test_refreshing_many_outlets_shuffles_sales_once_without_rewriting_them(
    spark, lake, tmp_path
):
    store_sales(lake, SALES_LINES)
    delivery_df = support.make_sales_df(
        spark, [make_sale(outlet_id=outlet_id) for outlet_id in OUTLET_IDS[:210]]
    )
    with support.force_large_data_plans(spark, N_LINES), support.recorded_tasks(
        spark, tmp_path
    ) as tasks:
        incremental.merge_delivery(delivery_df, lake)
    change_counts = read_features(lake).groupBy("change_type", "n_transactions").count()
    assert_same_rows(change_counts, [("updated", 51, 210), ("kept", 50, 190)])
    assert (
        shuffle_records_written(tasks) < N_LINES
        and output_records_written(tasks) < N_LINES / 5
    )


def test_initial_load_is_shuffled_once_and_written_to_bronze_and_silver_only(
    spark, lake, tmp_path
):
    lake.write(support.make_outlets_df(spark, *OUTLET_IDS), *incremental.OUTLETS_TABLE)
    with support.recorded_tasks(spark, tmp_path) as tasks:
        incremental.merge_delivery(support.make_sales_df(spark, SALES_LINES), lake)
    change_counts = read_features(lake).groupBy("change_type", "n_transactions").count()
    assert_same_rows(change_counts, [("inserted", 50, 400)])
    assert (
        shuffle_records_written(tasks) < 1.2 * N_LINES
        and output_records_written(tasks) < 2.2 * N_LINES
    )


def test_replaying_orphans_shuffles_few_stored_sales(spark, lake, tmp_path):
    orphan = make_sale(outlet_id="OUT_99999", year=2024)
    store_sales(lake, [*SALES_LINES, orphan])
    lake.write(
        support.make_outlets_df(spark, *OUTLET_IDS, "OUT_99999"),
        *incremental.OUTLETS_TABLE,
    )
    with support.force_large_data_plans(spark, N_LINES), support.recorded_tasks(
        spark, tmp_path
    ) as tasks:
        assert_same_rows(incremental.replay_orphans(lake), [orphan[:7]])
    assert lake.read(*SALES_TABLE).count() == N_LINES + 1
    assert shuffle_records_written(tasks) < N_LINES / 5


def test_upsert_totals_parallelism_scales_with_table_size(spark, lake, tmp_path):
    def upsert_batch(batch_id, n_keys):
        deltas_df = spark.range(n_keys).selectExpr("id", "1L AS n_lines")
        batches.upsert_totals(lake, ("gold", "totals"), deltas_df, ["id"], batch_id)

    upsert_batch(0, N_LINES)
    low_parallelism = support.session_settings(spark, LOW_PARALLELISM_CONF)
    with low_parallelism, support.recorded_tasks(spark, tmp_path) as tasks:
        upsert_batch(1, 10)
        upsert_batch(1, 10)
    totals_df = lake.read("gold", "totals").groupBy("n_lines", "batch_id").count()
    assert_same_rows(totals_df, [(2, 1, 10), (1, 0, N_LINES - 10)])
    assert max_shuffle_records_read(tasks) < N_LINES / 5


@pytest.mark.parametrize("query", WHOLESALER_SKEW_QUERIES)
def test_cleaning_spreads_skewed_outlet_across_tasks(spark, tmp_path, query):
    lines = [
        make_sale(volume_liters=1.0 + n % 3, total_bill_value=1e6 + n)
        for n in range(N_LINES)
    ]
    lines += [*lines[:50], *SALES_LINES[:50]]
    assert (
        max_shuffle_read_at_low_parallelism(spark, tmp_path, query, lines) < N_LINES / 5
    )


def test_heavily_duplicated_lines_of_skewed_outlet_are_counted_across_tasks(
    spark, tmp_path
):
    lines = [make_sale(total_bill_value=1e6 + n) for n in range(N_LINES)]
    lines += [
        make_sale(volume_liters=liters) for liters in (0.0, -0.0, None, float("nan"))
    ] * 3000
    lines += [
        make_sale(total_bill_value=bill) for bill in (0.0, -0.0, None, float("nan"))
    ]
    with support.session_settings(
        spark, LOW_PARALLELISM_CONF
    ), support.force_large_data_plans(spark, 1000):
        with support.recorded_tasks(spark, tmp_path) as tasks:
            counts_df = cleaning.count_distinct_lines(
                support.make_sales_df(spark, lines)
            ).rows()
            assert_same_rows(
                counts_df.groupBy("copies").count(), [(1, N_LINES), (2, 2), (6000, 2)]
            )
    assert max_shuffle_records_read(tasks) < N_LINES / 5


def test_multiplier_calibration_parallelism_scales_with_outlet_months(spark, tmp_path):
    query = models.multiplier_calibration
    assert (
        max_shuffle_read_at_low_parallelism(spark, tmp_path, query, MONTHLY_LINES)
        < N_LINES / 5
    )


def test_censored_demand_fit_parallelism_scales_with_outlet_months(spark, tmp_path):
    query = models.censored_demand_fit
    assert (
        max_shuffle_read_at_low_parallelism(spark, tmp_path, query, MONTHLY_LINES)
        < N_LINES / 5
    )


def test_sales_repartitioning_is_preserved_at_any_broadcast_threshold(spark, tmp_path):
    master = [(outlet_id, "Small", "1", "Kiosk") for outlet_id in OUTLET_IDS]
    input_dir = support.write_inputs(
        tmp_path, transactions=SALES_LINES, outlet_master=master
    )
    high_parallelism_conf = {TASK_ROWS_CONF: 2000, "spark.sql.shuffle.partitions": 200}
    with support.session_settings(spark, high_parallelism_conf):
        lines_df = Views.of(spark, input_dir).lines
        for threshold in (-1, 1000, 10_000_000):
            with support.session_settings(
                spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
            ):
                plan = support.physical_plan(lines_df.select("*"))
            assert plan.count("REPARTITION_BY_NUM") == 2
            assert plan.index("Join") < plan.index(
                "HashAggregate"
            ), "copies are merged first"
