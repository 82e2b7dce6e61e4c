"""Data quality checks on the raw inputs, and audits of the records removed by cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tapline.config import DEFAULT_SETTINGS
from tapline.operators import checks
from tapline.plans import audits, cleaning
from tapline.plans.views import Views
from tapline.sources.inputs import Inputs
from tapline.sources.schemas import LINE_COLUMNS
from tapline.sources.scratch import materialize, materialize_with_cleanup


def _read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read("transactions")


def check_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw sales rows with a missing value in any of the seven `LINE_COLUMNS`."""
    violations = checks.check_nulls(_read_transactions(spark, folder), LINE_COLUMNS)
    return checks.log_violations(violations, "sales rows with a missing value")


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw sales rows with a duplicate (outlet, year, month, distributor, SKU) key."""
    keys = ["outlet_id", "year", "month", "distributor_id", "sku_id"]
    violations = checks.check_duplicates(_read_transactions(spark, folder), keys)
    return checks.log_violations(violations, "sales rows with a repeated key")


def check_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact duplicates of raw sales lines beyond the first occurrence, ignoring arrival time."""
    violations = checks.check_exact_duplicates(
        _read_transactions(spark, folder).select(*LINE_COLUMNS)
    )
    return checks.log_violations(violations, "surplus copies of sales lines")


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw sales rows whose volume is outside the allowed range."""
    bounds = DEFAULT_SETTINGS.cleaning.volume_range
    violations = checks.check_range(
        _read_transactions(spark, folder), "volume_liters", *bounds
    )
    return checks.log_violations(violations, "sales rows with a volume out of range")


def check_format(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw sales rows whose outlet ID is missing or malformed."""
    pattern = DEFAULT_SETTINGS.cleaning.outlet_id_pattern
    violations = checks.check_format(
        _read_transactions(spark, folder), "outlet_id", pattern
    )
    return checks.log_violations(violations, "sales rows with a malformed outlet ID")


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned outlets whose size has no capacity factor and so defaults to medium."""
    allowed_sizes = DEFAULT_SETTINGS.features.size_multipliers
    violations = checks.check_allowed_values(
        Views.of(spark, folder).outlets, "outlet_size", allowed_sizes
    )
    return checks.log_violations(violations, "outlets of an unknown size")


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw sales rows whose outlet ID has no match in the raw outlet master."""
    read = Inputs(spark, folder).read
    violations = checks.check_foreign_key(
        read("transactions"), ["outlet_id"], read("outlet_master")
    )
    return checks.log_violations(violations, "sales rows of an unlisted outlet")


def unknown_distributors(spark: SparkSession, folder: str) -> DataFrame:
    """Report distributors with cleaned sales but no seasonality label, and the affected sales."""
    views = Views.of(spark, folder)
    return audits.find_distributors_without_seasonality(views.lines, views.seasons)


def rejected_lines_with_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw sales row that fails row-level validation once, with all rejection reasons."""
    return cleaning.get_rejected_lines(_read_transactions(spark, folder))


def missing_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned outlets that have no valid location."""
    views = Views.of(spark, folder)
    return audits.find_outlets_without_location(views.outlets, views.locations)


def prediction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each outlet gets a prediction, and the valid sales dropped if it does not."""
    views = Views.of(spark, folder)
    return audits.audit_prediction_coverage(
        views.raw("outlet_master"), views.outlets, views.valid_sales
    )


def coordinate_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each location was rejected, with a fix where latitude and longitude were swapped."""
    return audits.diagnose_locations(Inputs(spark, folder).read("coordinates"))


def outlet_label_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the outlets affected by each cleaning change to size, cooler count or type."""
    views = Views.of(spark, folder)
    return audits.summarize_label_changes(views.raw("outlet_master"), views.outlets)


def unit_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned sales lines whose price per litre is an outlier under the IQR rule."""
    lines = Views.of(spark, folder).lines
    return materialize_with_cleanup(
        spark, lambda: audits.find_unit_price_outliers(materialize(lines))
    )
