"""Physical plan checks for shuffles, broadcast joins and pushdown on large data."""

import re

import pytest

from tapline.plans import cleaning, features, profiles
from tapline.plans.views import Views
from tests.support import (
    force_large_data_plans,
    physical_plan,
    sample_data_dir,
    session_settings,
)

UNREACHABLE_HOT_KEY_THRESHOLD = 10**9


@pytest.fixture
def views(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield Views.of(spark, sample_data_dir("sf0.001"))


def shuffle_keys(df):
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", physical_plan(df))
    return sorted(re.sub(r"#\d+", "", keys) for keys in matches)


@pytest.mark.parametrize(
    "per_outlet", [features.volume_features, profiles.monthly_stats]
)
def test_cleaning_and_aggregation_shuffle_each_input_once(spark, views, per_outlet):
    with force_large_data_plans(spark, UNREACHABLE_HOT_KEY_THRESHOLD):
        result = per_outlet(views.sales)
        assert shuffle_keys(result) == ["outlet_id", "outlet_id"]
        assert "Broadcast" not in physical_plan(result)


def test_hot_key_rows_are_not_partitioned_by_outlet_alone(spark, views):
    with force_large_data_plans(spark, hot_rows=400):
        (keys,) = shuffle_keys(views.valid_sales.hot)
    assert "total_bill_value" in keys


def test_distributor_lookup_uses_broadcast_join(spark, views):
    with force_large_data_plans(spark, UNREACHABLE_HOT_KEY_THRESHOLD):
        line_counts = cleaning.build_line_counts(
            views.raw("transactions"), views.outlets
        )
        plan = physical_plan(cleaning.build_sales_rejects(line_counts, views.seasons))
    assert "BroadcastHashJoin [distributor_id" in plan


def test_validation_and_target_month_filters_are_pushed_down(views):
    plan = physical_plan(features.build_target_month_features(views.lines))
    assert "EqualTo(month,1)" in plan and "GreaterThanOrEqual(year,2020)" in plan
    assert "received_at" not in plan


def test_monthly_reorders_prunes_unused_columns(views):
    plan = physical_plan(features.compute_monthly_reorders(views.raw("transactions")))
    assert "ReadSchema: struct<outlet_id:string,year:int,month:int>" in plan
