import logging
from math import inf, nan

from pyspark.sql import functions as F

from tapline.operators import checks
from tapline.operators.checks import ValidationRule
from tests.support import assert_same_rows, table


def make_single_column_df(spark, data_type, values):
    return table(spark, f"value {data_type}", [(value,) for value in values])


def as_rows(values):
    return [(value,) for value in values]


def test_null_check_flags_nan_but_not_empty_string_or_infinity(spark):
    df = table(
        spark,
        "a string, b double, c int",
        [("", inf, None), (None, 1, 1), ("NA", nan, 1)],
    )
    assert_same_rows(
        checks.check_nulls(df, ["a", "b"]), [(None, 1.0, 1), ("NA", None, 1)]
    )


def test_range_check_is_inclusive_and_ignores_missing_values(spark):
    df = make_single_column_df(
        spark, "double", [0, 0.001, 99999, 100000, None, nan, -inf]
    )
    assert_same_rows(
        checks.check_range(df, "value", 0.001, 99999), as_rows([0.0, 1e5, -inf])
    )


def test_format_check_anchors_every_regex_alternative_at_start(spark):
    passing = ["OUT_00001", "OUT_123456x", "X"]
    failing = ["xOUT_12345", "OUT_12", "aX", "\nX", None]
    df = make_single_column_df(spark, "string", passing + failing)
    assert_same_rows(
        checks.check_format(df, "value", "OUT_[0-9]{5}|X"), as_rows(failing)
    )


def test_allowed_values_check_requires_exact_match(spark):
    df = make_single_column_df(spark, "string", ["a", "A", "a ", None])
    assert_same_rows(
        checks.check_allowed_values(df, "value", {"a"}), as_rows(["A", "a ", None])
    )


def test_duplicate_check_includes_first_occurrence_and_null_keys(spark, any_scale):
    duplicates = (
        [("a", n) for n in range(5)]
        + [(None, n) for n in range(4)]
        + [("b", 1), ("b", 1)]
    )
    df = table(spark, "key string, n int", [*duplicates, ("A", 1), ("", 1)])
    assert_same_rows(checks.check_duplicates(df, ["key"]), duplicates)


def test_exact_duplicate_check_flags_all_but_one_occurrence(spark):
    df = make_single_column_df(spark, "double", [1, 1, 1, 2, None, nan])
    assert_same_rows(checks.check_exact_duplicates(df), as_rows([1.0, 1.0, None]))


def test_null_foreign_key_is_orphan_unless_parent_has_null_key(spark, any_scale):
    child_df = make_single_column_df(
        spark, "int", [1] * 5 + [2] * 5 + [3, 4] + [None] * 4
    )
    parent_df = table(spark, "id long", as_rows([1, 1, 3, None]))
    orphans = [2] * 5 + [4]
    assert_same_rows(
        checks.check_foreign_key(child_df, ["value"], parent_df, ["id"]),
        as_rows(orphans),
    )
    orphans_df = checks.check_foreign_key(
        child_df, ["value"], parent_df.dropna(), ["id"]
    )
    assert_same_rows(orphans_df, as_rows(orphans + [None] * 4))


def test_rules_split_valid_and_rejected_rows_and_log_each_violation(spark):
    df = make_single_column_df(spark, "int", [2, 2, 3, 3, 11, None])
    is_odd = F.coalesce(F.col("value").bitwiseAND(1) == 1, F.lit(False))
    rules = [
        ValidationRule("large", checks.is_out_of_range("value", 0, 9)),
        ValidationRule("odd", is_odd),
    ]
    assert_same_rows(checks.filter_valid_rows(df, rules), as_rows([2, 2, None]))
    rejected = [(3, ["odd"]), (3, ["odd"]), (11, ["large", "odd"])]
    assert_same_rows(checks.filter_rejected_rows(df, rules), rejected)
    expected_log = [
        (value, reason, "numbers") for value, reasons in rejected for reason in reasons
    ]
    assert_same_rows(
        checks.build_reject_log(df, rules, "numbers", ["value"]), expected_log
    )


def test_violation_count_is_logged(spark, caplog):
    with caplog.at_level(logging.INFO, "tapline"):
        violations_df = checks.log_violations(
            make_single_column_df(spark, "int", [1, 2]), "odd rows"
        )
    assert "odd rows: 2" in caplog.messages
    assert_same_rows(violations_df, as_rows([1, 2]))
