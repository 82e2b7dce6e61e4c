from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapline.functions import dates, lookups, numbers, parsing, text
from tests.support import collect_rows, table


def apply_to_values(spark, function, data_type, values):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def assert_maps_values(spark, function, data_type, cases):
    assert dict(zip(cases, apply_to_values(spark, function, data_type, cases))) == cases


def test_tidy_label_trims_whitespace_and_applies_title_case(spark):
    cases = {
        "\tSMMT": "Smmt",
        "\xa0 extra-large ": "Extra-Large",
        "extra  LARGE": "Extra  Large",
        "24h mart": "24H Mart",
        "farmer's": "Farmer'S",
        "ÉPICERIE": "Épicerie",
        "売店": "売店",
        " ": "",
        None: None,
    }
    assert_maps_values(spark, text.tidy_label, "string", cases)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abZßéΩж売1-' \t\xa0"), min_size=20, max_size=40))
def test_tidy_label_matches_python_strip_and_title(spark, labels):
    assert apply_to_values(spark, text.tidy_label, "string", labels) == [
        s.strip().title() for s in labels
    ]


def test_coerce_int_truncates_decimals_and_defaults_invalid_values_to_zero(spark):
    cases = {
        "2.7": 2,
        "-1.5": -1,
        " 3 ": 3,
        "+2": 2,
        "1e1": 10,
        ".5": 0,
        "2147483647.9": 2147483647,
    }
    invalid = [
        "1d",
        "two",
        "",
        "0x10",
        "1,5",
        "NaN",
        "inf",
        "1e999",
        "2147483648",
        "3\n",
        None,
    ]
    assert_maps_values(
        spark, parsing.coerce_int, "string", cases | dict.fromkeys(invalid, 0)
    )


def test_parse_integer_rejects_decimals_exponents_and_overflow(spark):
    cases = {
        " +2024 ": 2024,
        "-1": -1,
        "007": 7,
        "2024.0": None,
        "1e3": None,
        "9999999999": None,
    }
    assert_maps_values(spark, parsing.parse_integer, "string", cases)


def test_parse_double_accepts_exponents_and_infinity_but_rejects_suffixes(spark):
    cases = {
        " 1.5E2 ": 150.0,
        "5.": 5.0,
        "-Infinity": -inf,
        "12,5": None,
        "1f": None,
        "-": None,
    }
    assert_maps_values(spark, parsing.parse_double, "string", cases)


def test_iso_timestamps_convert_to_utc_dates(spark):
    cases = {
        "2023-01-31T23:00:00-05:00": date(2023, 2, 1),
        "2025-01-01T00:00:00+05:30": date(2024, 12, 31),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
        "2024-02-30T00:00:00Z": None,
        "2024-05-09T00:00:00": None,
        " 2024-05-09T00:00:00Z": None,
        "2024": None,
    }
    assert_maps_values(
        spark,
        lambda value: dates.utc_date(parsing.parse_iso_timestamp(value)),
        "string",
        cases,
    )


def test_utc_date_ignores_session_time_zone(spark):
    end_of_day = datetime(2025, 3, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    assert apply_to_values(spark, dates.utc_date, "timestamp", [end_of_day]) == [
        date(2025, 3, 31)
    ]


def test_round_half_up_tolerates_floating_point_error(spark):
    cases = {
        0.03125: 0.0313,
        (100.0001 + 200.0002) / 2: 150.0002,
        1.00004999: 1.0,
        None: None,
    }
    assert_maps_values(
        spark, lambda value: numbers.round_half_up(value, 4), "double", cases
    )


def test_clamp_preserves_null(spark):
    cases = {-1: 0, 3: 3, 9: 5, None: None}
    assert_maps_values(spark, lambda value: numbers.clamp(value, 0, 5), "int", cases)


def test_nan_to_null_preserves_infinity(spark):
    assert apply_to_values(spark, numbers.nan_to_null, "double", [nan, inf, 1.0]) == [
        None,
        inf,
        1.0,
    ]


def test_unmapped_keys_get_lookup_default_and_pass_through_replace_aliases(spark):
    lookup_cases = {"a": 1.5, "b": 1.0, None: 1.0}
    assert_maps_values(
        spark, lambda key: lookups.lookup(key, {"a": 1.5}, 1.0), "string", lookup_cases
    )
    alias_cases = {"Eat": "Eatery", "Eats": "Eats", None: None}
    assert_maps_values(
        spark,
        lambda key: lookups.replace_aliases(key, {"Eat": "Eatery"}),
        "string",
        alias_cases,
    )


def test_weighted_mean_and_count_distinct_small(spark):
    df = table(
        spark,
        "year int, liters double, weight double",
        [
            (2023, 10, 0.1),
            (2025, 20, 0.55),
            (2025, 40, 0.55),
            (2021, 30, 0.2),
            (None, None, 9),
        ],
    )
    liters, year = F.col("liters"), F.col("year")
    result = df.agg(
        numbers.weighted_mean(liters, F.col("weight")),
        numbers.weighted_mean(liters, F.lit(0.0)),
        numbers.count_distinct_small(year),
        numbers.count_distinct_small(F.when(year < 0, year)),
    )
    assert tuple(result.first()) == (pytest.approx(40 / 1.4), None, 3, 0)
