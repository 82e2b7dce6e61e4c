"""Parse numbers and timestamps from strings. Invalid input becomes null instead of raising.

Spark's casts are too permissive (`1d` is a valid double, `2024` a valid timestamp), so each cast
is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapline.functions.text import matches_fully

# Placeholders that spreadsheets and export tools write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
)

_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
_INFINITY_PATTERN = " *[+-]?(?i:inf|infinity) *"
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)"


def null_if_token(text: Column) -> Column:
    """Replace exact matches of `NULL_TOKENS` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def parse_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse an optionally signed integer as `sql_type`, returning null on overflow."""
    return F.when(matches_fully(text, _INTEGER_PATTERN), text.try_cast(sql_type))


def parse_double(text: Column) -> Column:
    """Parse a double from decimal notation, scientific notation or an infinity literal."""
    return F.when(
        matches_fully(text, f"{_DECIMAL_PATTERN}|{_INFINITY_PATTERN}"),
        text.try_cast("double"),
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def coerce_int(text: Column, default: int = 0) -> Column:
    """Parse a number and truncate toward zero, using `default` if null, invalid or out of range."""
    return F.coalesce(parse_double(text).try_cast("int"), F.lit(default))


def parse_iso_timestamp(text: Column) -> Column:
    """An ISO time with seconds and a zone, such as `2024-05-09T00:00:00+05:30`."""
    return F.when(
        matches_fully(text, _ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp")
    )
