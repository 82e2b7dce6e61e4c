"""Queries that each write one Silver or quarantine table and read it back."""

from pyspark.sql import DataFrame, SparkSession

from tapline.jobs.layers import HIGH_FREQUENCY
from tapline.plans import cleaning
from tapline.plans.views import Views
from tapline.sources.inputs import Inputs
from tapline.sources.lakehouse import Lakehouse


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid, deduplicated sales lines that match a cleaned outlet."""
    return Lakehouse.fresh(spark).write(
        Views.of(spark, folder).lines, "silver", "transactions"
    )


def silver_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the complete, well-formed, unique outlets with normalized labels and cooler counts."""
    return Lakehouse.fresh(spark).write(
        Views.of(spark, folder).outlets, "silver", "outlet_master"
    )


def silver_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the locations that are complete and within the country's bounds."""
    return Lakehouse.fresh(spark).write(
        Views.of(spark, folder).locations, "silver", "coordinates"
    )


def silver_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid, normalized seasonality labels and their scores."""
    return Lakehouse.fresh(spark).write(
        Views.of(spark, folder).seasons, "silver", "seasonality"
    )


def silver_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Write the number of holiday entries per calendar month."""
    return Lakehouse.fresh(spark).write(
        Views.of(spark, folder).holidays, "silver", "holidays"
    )


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid raw sales rows, once per failed rule."""
    views = Views.of(spark, folder)
    line_counts = cleaning.build_line_counts(views.raw("transactions"), views.outlets)
    return _round_trip_rejects(
        cleaning.build_sales_rejects(line_counts, views.seasons), "transactions"
    )


def quarantine_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid outlet master rows, once per failed rule."""
    outlet_master = Inputs(spark, folder).read("outlet_master")
    return _round_trip_rejects(
        cleaning.build_outlet_rejects(outlet_master), "outlet_master"
    )


def quarantine_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine incomplete or out-of-country locations, once per failed rule."""
    coordinates = Inputs(spark, folder).read("coordinates")
    return _round_trip_rejects(
        cleaning.build_location_rejects(coordinates), "coordinates"
    )


def quarantine_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine seasonality rows whose label is not an allowed value."""
    seasonality = Inputs(spark, folder).read("seasonality")
    return _round_trip_rejects(
        cleaning.build_seasonality_rejects(seasonality), "seasonality"
    )


def high_frequency_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Flag for review the outlets that ordered the same SKU more than five times in a month."""
    transactions = Inputs(spark, folder).read("transactions")
    return _round_trip_rejects(
        cleaning.high_frequency_orders(transactions), HIGH_FREQUENCY
    )


def _round_trip_rejects(rejects: DataFrame, table_name: str) -> DataFrame:
    lake = Lakehouse.fresh(rejects.sparkSession)
    lake.quarantine(rejects, table_name)
    return lake.read("rejected", table_name)
