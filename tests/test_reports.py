"""Test audits and diagnostics against hand-computed cases and cross-result invariants."""

import pytest
from pyspark.sql import functions as F
from tapline.plans import audits, diagnostics, potential
from tapline.plans.views import Views
from tapline.queries import sql
from tapline.sources import schemas
from tapline.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_outlets_df,
    collect_rows,
    make_sale,
    make_sales_df,
    sample_data_dir,
    table,
)

SCORED_SCHEMA = """outlet_id string, outlet_type string, outlet_size string, distributor_id string,
    mean_monthly_vol double, potential_before_peer double, maximum_monthly_liters double"""


@pytest.fixture
def scored(spark):
    rows = [
        ("A", "Kiosk", "Small", "DIST_W_01", 4.0, 6.0, 10.0),
        ("B", "Kiosk", "Small", "DIST_W_02", 19.0, 19.995, 20.0),
        ("C", "Kiosk", "Small", "DIST_W_02", 24.0, 30.0, 30.0),
        ("D", "Hotel", "Large", "DIST_S_09", 50.0, 90.0, 90.0),
    ]
    return table(spark, SCORED_SCHEMA, rows)


@pytest.fixture
def locations(spark):
    rows = [
        ("A", 7.01, 80.01),
        ("A", 7.01, 80.01),
        ("B", 7.04, 80.04),
        ("D", 8.0, 81.0),
    ]
    return table(spark, schemas.COORDINATES, [*rows, ("unlisted", 7.0, 80.0)])


@pytest.fixture(scope="module")
def views(spark):
    return Views.of(spark, sample_data_dir("sf0.001"))


def test_outlets_without_location(spark, locations):
    result = audits.find_outlets_without_location(
        make_outlets_df(spark, *"ABCD"), locations
    )
    assert collect_rows(result) == [("C", "Small", 1, "Kiosk")]


def test_distributors_without_seasonality(spark):
    sales = [
        make_sale(),
        make_sale(distributor_id="X"),
        make_sale(distributor_id="X", volume_liters=2.5),
    ]
    seasonality_df = table(
        spark, schemas.SEASONALITY, [("DIST_W_01", 2023, 6, "Moderate")] * 2
    )
    result = audits.find_distributors_without_seasonality(
        make_sales_df(spark, sales), seasonality_df
    )
    assert collect_rows(result) == [("X", 2, 12.5)]


def test_prediction_coverage(spark):
    master_df = table(
        spark, "outlet_id string", [("A",), ("B",), ("C",), ("C",), (None,)]
    )
    sales_df = make_sales_df(spark, [make_sale(outlet_id=outlet) for outlet in "AACD"])
    assert_same_rows(
        audits.audit_prediction_coverage(
            master_df, make_outlets_df(spark, "A", "B"), sales_df
        ),
        [
            ("A", "predicted", 2, 20.0),
            ("B", "no_valid_lines", 0, 0.0),
            ("C", "rejected_in_master", 1, 10.0),
            ("D", "not_in_master", 1, 10.0),
        ],
    )


def test_diagnose_locations(spark):
    expected = [
        ("A", 80.5, 7.5, "swapped", 7.5, 80.5),
        ("B", 0.0, 0.0, "zero", None, None),
        (None, 80.5, 7.5, "missing", None, None),
        ("D", -7.5, 80.5, "outside", None, None),
    ]
    coordinates_df = table(
        spark,
        schemas.COORDINATES,
        [("fine", 5.9, 82.0), *(row[:3] for row in expected)],
    )
    assert_same_rows(audits.diagnose_locations(coordinates_df), expected)


def test_unit_price_outliers(spark):
    # Q1 is 10 and Q3 is 14, so the 1.5 * IQR bounds are 4 and 20.
    sales = [
        make_sale(total_bill_value=10.0 * price)
        for price in (3, 4, 10, 11, 12, 13, 14, 20, 21)
    ]
    outliers = audits.find_unit_price_outliers(
        make_sales_df(spark, [*sales, make_sale(year=2024)])
    )
    expected = [(3.0, 10.0, 14.0, "low"), (21.0, 10.0, 14.0, "high")]
    assert_same_rows(outliers.select("unit_price", "q1", "q3", "side"), expected)


def test_label_changes(spark):
    rows = [
        ("A", "small", "1", "Kade"),
        ("B", "small", "1.9", "Kiosk"),
        ("C", "x", "y", "z"),
    ]
    master_df = table(spark, schemas.OUTLET_MASTER, rows)
    assert_same_rows(
        audits.summarize_label_changes(master_df, make_outlets_df(spark, "A", "B")),
        [
            ("outlet_size", "small", "Small", 2),
            ("cooler_count", "1.9", "1", 1),
            ("outlet_type", "Kade", "Kiosk", 1),
        ],
    )


def test_summary_lifted_outlets_and_history_comparison(scored):
    assert collect_rows(diagnostics.summary(scored)) == [(4, 10.0, 90.0, 25.0, 2)]
    assert collect_rows(diagnostics.find_lifted_outlets(scored)) == [
        ("A", 6.0, 10.0, 4.0)
    ]
    assert collect_rows(diagnostics.compare_with_history(scored))[-1] == (
        "D",
        50.0,
        90.0,
    )


def test_histograms_and_box_plot_stats(scored):
    non_empty_bins = [
        row
        for row in collect_rows(diagnostics.compute_potential_histograms(scored))
        if row[-1]
    ]
    after_peer_bins = [row[2:] for row in non_empty_bins if row[0] == "after_peer"]
    assert_same_rows(
        after_peer_bins,
        [(10.0, 11.0, 1), (20.0, 21.0, 1), (30.0, 31.0, 1), (89.0, 90.0, 1)],
    )
    assert [row[-1] for row in non_empty_bins if row[0] == "uplift"] == [1]
    kiosk_stats = diagnostics.compute_box_stats_by_type(scored).filter(
        "outlet_type = 'Kiosk'"
    )
    assert collect_rows(kiosk_stats.select("n_outlets", "q1", "median", "q3")) == [
        (3, 15.0, 20.0, 25.0)
    ]


def test_rank_by_headroom_returns_top_200(spark, scored):
    ranked = diagnostics.rank_by_headroom(scored).select(
        "position", "outlet_id", "headroom"
    )
    assert_same_rows(
        ranked, [(1, "D", 40.0), (2, "A", 6.0), (3, "C", 6.0), (4, "B", 1.0)]
    )
    over_limit_df = table(
        spark,
        SCORED_SCHEMA,
        [(str(n), "Kiosk", "Small", "D", 0, n, n) for n in range(201)],
    )
    ranked = diagnostics.rank_by_headroom(over_limit_df).select("position", "headroom")
    assert_same_rows(ranked, [(n, 201.0 - n) for n in range(1, 201)])


def test_map_points_and_cells(scored, locations):
    points = diagnostics.build_map_points(scored, locations).drop(
        "latitude", "longitude"
    )
    assert_same_rows(points, [("A", 10.0), ("A", 10.0), ("B", 20.0), ("D", 90.0)])
    expected_cells = [
        (140, 1600, 2, 30.0, 15.0, 20.0),
        (160, 1620, 1, 90.0, 90.0, 90.0),
    ]
    assert_same_rows(diagnostics.aggregate_map_cells(scored, locations), expected_cells)


def test_territory_rollup_includes_subtotals_and_grand_total(scored):
    assert_same_rows(
        diagnostics.rollup_by_territory(scored),
        [
            ("Western", "DIST_W_01", 1, 10.0, 10.0),
            ("Western", "DIST_W_02", 2, 50.0, 25.0),
            ("Western", "ALL", 3, 60.0, 20.0),
            ("Unmapped", "DIST_S_09", 1, 90.0, 90.0),
            ("Unmapped", "ALL", 1, 90.0, 90.0),
            ("ALL", "ALL", 4, 150.0, 25.0),
        ],
    )


def test_backtest(spark, scored):
    sales_df = make_sales_df(
        spark, [make_sale(outlet_id=outlet) for outlet in "AAAABBZ"]
    )
    assert_same_rows(
        diagnostics.backtest(scored, sales_df),
        [
            ("Kiosk", "Small", 3, 20.0, 20.0, 20.0, 1),
            ("Hotel", "Large", 1, 90.0, 0.0, 90.0, 0),
        ],
    )


def test_cold_start_uses_weighted_peer_median(spark, scored):
    no_peers_df = table(
        spark, schemas.SILVER["outlet_master"], [("Y", "Large", 0, "Kiosk")]
    )
    weighted_df = scored.withColumn(
        "peer_weight", F.when(F.col("outlet_id") == "C", 2).otherwise(1)
    )
    assert_same_rows(
        potential.estimate_cold_start(
            make_outlets_df(spark, "A", "X").union(no_peers_df), weighted_df
        ),
        [("X", "Kiosk", "Small", 3, 24.9975), ("Y", "Kiosk", "Large", 0, None)],
    )


def test_year_plan_has_twelve_months_and_january_matches_default_potential(views):
    features = views.features_with([potential.collect_history_by_month()])
    plan = materialize(
        potential.build_year_plan(features, views.seasons, views.holidays)
    )
    january = plan.filter("target_month = 1").drop("target_month")
    assert_same_rows(january, views.potentials.select(*january.columns))
    assert plan.count() == 12 * january.count()


def test_future_data_does_not_leak_into_historical_potentials(views):
    def read_with_modified_future_rows(dataset):
        df = views.raw(dataset)
        is_future = F.col("year") >= 2025
        if dataset == "holidays":
            return df.union(
                df.filter(F.col("holiday_date").between("2025-01-03", "2026"))
            )
        return df.filter(~is_future) if "year" in df.columns else df

    historical_views = views.before(2025)
    assert historical_views.settings.features.year_weights == {
        2022: 0.10,
        2023: 0.35,
        2024: 0.55,
    }
    assert_same_rows(
        Views(read_with_modified_future_rows).before(2025).potentials,
        historical_views.potentials,
    )
