"""Date arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since year 0, so that differences are in calendar months."""
    return year * 12 + month - 1


def period_label(year: Column, month: Column) -> Column:
    """Format a year and month as a label such as `2024-03`."""
    return F.format_string("%d-%02d", year, month)
