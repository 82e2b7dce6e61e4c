import pytest
from pyspark.sql import functions as F

from tapline.config import FeatureSettings
from tapline.plans import features, potential
from tapline.sources import schemas
from tests.support import (
    assert_same_rows,
    collect_rows,
    make_sale,
    make_sales_df,
    table,
)

MODEL_INPUTS = (
    "jan_weighted_mean",
    "jan_max_vol",
    "p90_vol",
    "mean_monthly_vol",
    "ceiling_ratio",
    "cv",
    "sku06_peer_gap",
    "avg_monthly_reorders",
    "seasonality_score",
    "size_mult",
    "cooler_mult",
)
PEER_SCHEMA = "outlet_type string, outlet_size string, peer_weight long"


@pytest.mark.parametrize(
    ("inputs", "base", "estimate"),
    [
        ((100, 130, 150, 80, 2.5, 0.5, -40, 3, 1.15, 1.35, 1.12), 128.5, 389.5598),
        ((None, None, 10, 10, 0.9999999, None, None, 1, 1, 0.8, 1), 10.0, 10.2079),
        ((None, None, 10, 10, 0.9999999, None, None, 1, 0.8, 0.8, 1), 10.0, 10.0),
    ],
    ids=["full history", "one sale", "floored at the mean"],
)
def test_base_potential_matches_worked_examples(spark, inputs, base, estimate):
    features_df = table(
        spark, ", ".join(f"{name} double" for name in MODEL_INPUTS), [inputs]
    )
    scored = potential.with_base_potential(
        features_df.withColumn("holiday_uplift", F.lit(1 + 0.02 * 34 / 3))
    )
    assert_same_rows(
        scored.select("base_demand", potential.BASE_POTENTIAL_COLUMN),
        [(base, estimate)],
    )


def test_missing_features_use_defaults(spark):
    scored = potential.with_base_potential(
        table(spark, "mean_monthly_vol double", [(100,)])
    )
    assert scored.first()[potential.BASE_POTENTIAL_COLUMN] == 112.4337


def test_peer_lift_is_larger_for_short_histories_and_never_negative(spark, any_scale):
    cases = [
        (1, 100, 12, 150.0),
        (1, 100, 3, 187.5),
        (2, 200, 12, 200.0),
        (1, 300, 1, 300.0),
    ]
    schema = f"{PEER_SCHEMA}, potential_before_peer double, n_distinct_months long, wanted double"
    rows = [("Kiosk", "Small", *case) for case in cases] + [
        ("Kiosk", "Large", 1, 5, 1, 5.0)
    ]
    lifted = potential.with_peer_lift(table(spark, schema, rows))
    assert all(
        actual == expected
        for actual, expected in collect_rows(
            lifted.select(potential.POTENTIAL_COLUMN, "wanted")
        )
    )


def test_missing_sku06_volume_defaults_to_minimum_peer_gap(spark):
    rows = [("Kiosk", "Small", 1, mean) for mean in (10, 20, 60, None)] + [
        ("Hotel", "Small", 1, None)
    ]
    result = features.with_peer_gap(
        table(spark, f"{PEER_SCHEMA}, sku06_mean_vol double", rows)
    )
    assert_same_rows(
        result.select("sku06_mean_vol", "sku06_peer_gap"),
        [(10.0, -10.0), (20.0, 0.0), (60.0, 40.0), (None, -10.0), (None, None)],
    )


def test_seasonality_uses_latest_score_of_primary_distributor(spark):
    distributors_by_outlet = {
        "OUT_00001": ["DIST_W_02", "DIST_W_01"],
        "OUT_00002": ["DIST_S_01"],
    }
    sales = [
        make_sale(outlet_id=o, distributor_id=d)
        for o, ds in distributors_by_outlet.items()
        for d in ds
    ]
    scores = [
        (None, 1, 1.3),
        (2024, 1, 0.8),
        (2024, 1, 1.15),
        (2023, 1, 1.3),
        (2025, 2, 1.3),
    ]
    seasonality_rows = [
        ("DIST_W_01", year, month, "", score) for year, month, score in scores
    ]
    result = features.compute_outlet_seasonality(
        make_sales_df(spark, sales),
        table(spark, schemas.SILVER["seasonality"], seasonality_rows),
    )
    assert_same_rows(
        result, [("OUT_00001", "DIST_W_01", 1.15), ("OUT_00002", "DIST_S_01", 1.0)]
    )


def test_holiday_uplift_uses_target_month(spark):
    holidays = table(
        spark, schemas.SILVER["holidays"], [(2023, 1, 4), (2024, 1, 6), (2025, 1, 11)]
    )
    assert_same_rows(features.holiday_uplift(holidays), [(7.0, 1.14)])
    assert_same_rows(
        features.holiday_uplift(holidays, FeatureSettings(target_month=2)),
        [(None, 1.0)],
    )


def test_submission_keeps_last_template_position_for_duplicate_outlets(spark):
    potentials = table(
        spark,
        "outlet_id string, maximum_monthly_liters double",
        [("A", 1), ("B", 2), ("C", 3)],
    )
    template = table(
        spark, "position int, outlet_id string", enumerate(["B", "A", "B", "Z", None])
    )
    assert_same_rows(
        potential.build_submission(potentials, template), [(1, "A", 1.0), (2, "B", 2.0)]
    )
