from collections import Counter
from math import nan

import pytest

from tapline.config import CleaningSettings, Settings
from tapline.plans import cleaning
from tapline.plans.views import Views
from tapline.sources import schemas
from tests.support import (
    assert_same_rows,
    make_outlets_df,
    collect_rows,
    make_sale,
    make_sales_df,
    table,
)


def test_each_raw_row_is_logged_once_per_violated_rule(spark, any_scale):
    sale_without_seasonality = make_sale(distributor_id="DIST_S_09")
    raw_rows = [
        *[make_sale()] * 3,
        *[make_sale(volume_liters=1e6, month=13)] * 2,
        make_sale(total_bill_value=None),
        make_sale(total_bill_value=nan),
        *[make_sale(outlet_id="OUT_00002", distributor_id="DIST_S_09")] * 2,
        make_sale(outlet_id=None),
        sale_without_seasonality,
    ]
    line_counts = cleaning.build_line_counts(
        make_sales_df(spark, raw_rows), make_outlets_df(spark, "OUT_00001")
    )
    seasonality_df = table(
        spark, "distributor_id string", [("DIST_W_01",), ("DIST_W_01",), (None,)]
    )
    assert_same_rows(
        cleaning.kept_sales(line_counts),
        [make_sale()[:7], sale_without_seasonality[:7]],
    )
    assert Counter(
        row[7]
        for row in collect_rows(
            cleaning.build_sales_rejects(line_counts, seasonality_df)
        )
    ) == {
        "exact_copy_duplicate": 5,
        "non_positive_volume": 2,
        "month_out_of_range": 2,
        "null_mandatory_field": 3,
        "bad_outlet_id_format": 1,
        "outlet_id_not_in_master": 1,
        "distributor_not_in_seasonality": 1,
    }


def test_row_counts_reconcile_and_cleaning_is_idempotent(spark, odd_folder):
    views = Views.of(spark, odd_folder)
    raw_df = views.raw("transactions")
    assert (
        cleaning.get_rejected_lines(raw_df).count() + views.valid_sales.rows().count()
        == raw_df.count()
    )
    assert_same_rows(
        cleaning.clean_sales(views.lines, views.outlets).rows(), views.lines
    )


def test_duplicate_outlet_id_drops_all_its_rows_even_if_only_one_is_complete(spark):
    master_rows = [
        ("OUT_00001", "\xa0extra large", "2.7", "super market "),
        ("OUT_00002", "Small", "1", "Kiosk"),
        ("OUT_00002", None, "1", "Kiosk"),
        ("OUT_00002 ", "", None, "Eat"),
    ]
    assert_same_rows(
        cleaning.clean_outlets(table(spark, schemas.OUTLET_MASTER, master_rows)),
        [
            ("OUT_00001", "Extra Large", 2, "Supermarket"),
            ("OUT_00002 ", "", 0, "Eatery"),
        ],
    )


def test_swapped_coordinates_are_logged_twice_and_not_repaired(spark):
    df = table(
        spark, schemas.COORDINATES, [("a", 80.1, 7.2), ("b", 5.9, 82), ("c", nan, 80)]
    )
    assert collect_rows(cleaning.clean_locations(df)) == [("b", 5.9, 82.0)]
    assert_same_rows(
        cleaning.build_location_rejects(df).select("outlet_id", "reject_reason"),
        [
            ("a", "latitude_outside_sri_lanka"),
            ("a", "longitude_outside_sri_lanka"),
            ("c", "null_mandatory_field"),
        ],
    )


def test_validation_bounds_are_read_from_settings(spark):
    settings = Settings.from_dict(
        {
            "cleaning": {"year_range": [2026, 2030]},
            "features": {"year_weights": {"2026": 1.0}},
        }
    )
    raw_df = make_sales_df(spark, [make_sale(), make_sale(year=2026)])
    assert collect_rows(cleaning.valid_sales(raw_df, settings.cleaning).rows()) == [
        make_sale(year=2026)[:7]
    ]
    assert settings.features.year_weights == {2026: 1.0}


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="year_range"):
        CleaningSettings(year_range=(1900, 2025))
    with pytest.raises(ValueError, match="claening"):
        Settings.from_dict({"claening": {}})
