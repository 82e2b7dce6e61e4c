"""Raw-to-Silver cleaning: validate each dataset and quarantine rejected rows with a reason.

Every rule is evaluated on all raw rows, so a row that violates several is logged once per rule.
Rejected rows keep their raw values so that the data provider can diagnose the problem.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.config import DEFAULT_SETTINGS, CleaningSettings
from tapline.functions.dates import utc_date
from tapline.functions.lookups import lookup, replace_aliases
from tapline.functions.parsing import coerce_int, parse_iso_timestamp
from tapline.functions.text import tidy_label
from tapline.operators import checks
from tapline.operators.checks import (
    ValidationRule,
    any_null,
    is_malformed,
    is_not_in,
    is_out_of_range,
)
from tapline.operators.ordering import get_latest_per_key, replicate_rows
from tapline.operators.skew import (
    KeySplit,
    small_lookup_join,
    split_hot_keys,
    with_key_count,
)
from tapline.sources import schemas
from tapline.sources.schemas import LINE_COLUMNS

OUTLET_KEY = ("outlet_id",)
ORDER_KEYS = ("outlet_id", "year", "month", "sku_id")

NULL_FIELD = "null_mandatory_field"
BAD_OUTLET_ID = "bad_outlet_id_format"
DUPLICATE_OUTLET = "duplicate_outlet"
EXACT_DUPLICATE = "exact_copy_duplicate"
ORPHAN_OUTLET = "outlet_id_not_in_master"
UNKNOWN_DISTRIBUTOR = "distributor_not_in_seasonality"


@cache
def line_rules(
    settings: CleaningSettings = DEFAULT_SETTINGS.cleaning,
) -> Sequence[ValidationRule]:
    """Return the validation rules that apply to a single sales line in isolation."""
    return (
        ValidationRule(NULL_FIELD, any_null(LINE_COLUMNS)),
        ValidationRule(
            "non_positive_volume",
            is_out_of_range("volume_liters", *settings.volume_range),
        ),
        ValidationRule(
            "non_positive_bill_value",
            is_out_of_range("total_bill_value", *settings.bill_range),
        ),
        ValidationRule(
            "year_out_of_range", is_out_of_range("year", *settings.year_range)
        ),
        ValidationRule("month_out_of_range", is_out_of_range("month", 1, 12)),
        ValidationRule(
            BAD_OUTLET_ID, is_malformed("outlet_id", settings.outlet_id_pattern)
        ),
        ValidationRule(
            "bad_distributor_id_format",
            is_malformed("distributor_id", settings.distributor_id_pattern),
        ),
    )


def select_raw_lines(transactions: DataFrame) -> DataFrame:
    """Select the seven sales line columns, replacing NaN with null."""
    return checks.without_nan(transactions.select(*LINE_COLUMNS))


def valid_sales(
    transactions: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> KeySplit:
    """Return the deduplicated lines that pass the line rules, split into hot and regular outlets.

    The deduplication shuffle also co-locates each regular outlet's lines, so the outlet join and
    any per-outlet aggregation need no additional shuffle.
    """
    rules = line_rules(settings)
    lines = split_hot_keys(transactions.select(*LINE_COLUMNS), OUTLET_KEY)
    valid_lines = lines.map(lambda df: checks.filter_valid_rows(df, rules))
    return valid_lines.merge_copies(DataFrame.distinct)


def clean_sales(
    transactions: DataFrame,
    outlets: DataFrame,
    settings: CleaningSettings = DEFAULT_SETTINGS.cleaning,
) -> KeySplit:
    """Return the valid lines of clean outlets as a `KeySplit`; `.rows()` gives the Silver table."""
    # Use an inner join: Spark may push a semi join below the deduplication and resize its shuffle.
    return valid_sales(transactions, settings).join(
        outlets.select(*OUTLET_KEY).distinct(), "inner"
    )


def build_line_counts(transactions: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return each distinct raw line with its row count (`copies`) and known-outlet flag (`listed`).

    Silver lines, rejects and order counts can all be derived from this table without rescanning
    the input. `earlier_copies` supports incremental loads and is always 0 here.
    """
    return build_line_counts_by_outlet(transactions, outlets).rows()


def build_line_counts_by_outlet(
    transactions: DataFrame, outlets: DataFrame
) -> KeySplit:
    """Return line counts as a `KeySplit`, so per-outlet aggregates skip skew detection and shuffling."""
    return _join_known_outlet_flag(count_distinct_lines(transactions), outlets)


def count_distinct_lines(transactions: DataFrame) -> KeySplit:
    """Count the occurrences of each distinct line, as a `KeySplit` without the `listed` flag."""
    return split_hot_keys(select_raw_lines(transactions), OUTLET_KEY).merge_copies(
        _count_duplicates
    )


def flag_known_outlets(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add `listed`, which is true if the line's outlet is in the clean outlets table."""
    return _join_known_outlet_flag(split_hot_keys(lines, OUTLET_KEY), outlets).rows()


def flag_known_distributors(
    lines: DataFrame, seasonality: DataFrame | None
) -> DataFrame:
    """Add `rated`, which is true if the distributor is in `seasonality` or `seasonality` is None."""
    if seasonality is None:
        return lines.withColumn("rated", F.lit(True))
    known_distributors = seasonality.select(
        "distributor_id", F.lit(True).alias("rated")
    ).distinct()
    return small_lookup_join(lines, known_distributors, ["distributor_id"]).fillna(
        False, "rated"
    )


def count_invalid_rows(
    line_counts: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> int:
    """Count the raw rows that violate a line rule or are duplicates, counting each row once."""
    is_valid_and_new = ~checks.violates_any_rule(line_rules(settings)) & (
        F.col("earlier_copies") == 0
    )
    return (
        line_counts.agg(F.sum(F.col("copies") - is_valid_and_new.cast("long"))).first()[
            0
        ]
        or 0
    )


def kept_sales(
    line_counts: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> DataFrame:
    """Return the lines to load into Silver: valid, from a clean outlet and not previously seen."""
    new_lines = line_counts.filter(F.col("listed") & (F.col("earlier_copies") == 0))
    return checks.filter_valid_rows(new_lines, line_rules(settings)).select(
        *LINE_COLUMNS
    )


def build_sales_rejects(
    line_counts: DataFrame,
    seasonality: DataFrame | None,
    settings: CleaningSettings = DEFAULT_SETTINGS.cleaning,
) -> DataFrame:
    """Build quarantine records from line counts, one per raw row and violated rule.

    A line that passes all row rules is an orphan if its outlet is not in the clean master. If
    `seasonality` is given, an accepted line whose distributor is missing from it is also logged,
    but only as a warning.
    """
    rules = _row_rules(settings)
    is_valid = ~checks.violates_any_rule(rules)
    is_known_outlet = F.col("listed")
    is_known_distributor = F.col("rated")
    rules.append(ValidationRule(ORPHAN_OUTLET, is_valid & ~is_known_outlet))
    rules.append(
        ValidationRule(
            UNKNOWN_DISTRIBUTOR, is_valid & is_known_outlet & ~is_known_distributor
        )
    )
    is_reject_candidate = (
        _is_invalid_or_duplicate(settings) | ~is_known_outlet | ~is_known_distributor
    )
    candidates = _expand_to_raw_rows(
        flag_known_distributors(line_counts, seasonality).filter(is_reject_candidate)
    )
    return checks.build_reject_log(candidates, rules, "transactions", LINE_COLUMNS)


def get_rejected_lines(
    transactions: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> DataFrame:
    """Return each invalid or duplicate raw row once, with all of its rejection `reasons`."""
    candidates = _count_duplicates(select_raw_lines(transactions)).filter(
        _is_invalid_or_duplicate(settings)
    )
    rejected = checks.filter_rejected_rows(
        _expand_to_raw_rows(candidates), _row_rules(settings)
    )
    return rejected.select(*LINE_COLUMNS, "reasons")


def _join_known_outlet_flag(lines: KeySplit, outlets: DataFrame) -> KeySplit:
    known_outlets = outlets.select(*OUTLET_KEY, F.lit(True).alias("listed"))
    return lines.join(known_outlets, "left").map(lambda df: df.fillna(False, "listed"))


def _count_duplicates(lines: DataFrame) -> DataFrame:
    line_counts = lines.groupBy(*LINE_COLUMNS).agg(F.count("*").alias("copies"))
    return line_counts.withColumn("earlier_copies", F.lit(0))


def _is_invalid_or_duplicate(settings: CleaningSettings) -> Column:
    has_duplicates = F.col("earlier_copies") + F.col("copies") > 1
    return has_duplicates | checks.violates_any_rule(line_rules(settings))


def _expand_to_raw_rows(line_counts: DataFrame) -> DataFrame:
    return replicate_rows(line_counts, "copies", "copy")


def _row_rules(settings: CleaningSettings) -> list[ValidationRule]:
    """Return the line rules plus a rule that rejects exact duplicates after the first occurrence."""
    null_rule, *value_rules = line_rules(settings)
    is_duplicate = F.col("earlier_copies") + F.col("copy") > 1
    return [null_rule, ValidationRule(EXACT_DUPLICATE, is_duplicate), *value_rules]


def high_frequency_orders(
    transactions: DataFrame,
    settings: CleaningSettings = DEFAULT_SETTINGS.cleaning,
    copies: str | None = None,
) -> DataFrame:
    """Find outlet, month and SKU combinations whose raw row count exceeds `max_monthly_orders`.

    For pre-aggregated input, `copies` names the column that holds the raw row count.
    """
    grouped_orders = transactions.dropna(subset=ORDER_KEYS).groupBy(*ORDER_KEYS)
    order_counts = grouped_orders.agg(F.sum(copies or F.lit(1)).alias("order_count"))
    return order_counts.filter(F.col("order_count") > settings.max_monthly_orders)


def clean_outlets(
    master: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> DataFrame:
    """Return the valid outlets that appear exactly once in the master, with normalized attributes.

    All rows of a duplicated outlet ID are dropped, since there is no way to tell which is correct.
    """
    is_valid = ~checks.violates_any_rule(_outlet_rules(settings))
    attributes = [F.first(name).alias(name) for name in schemas.OUTLET_MASTER.names[1:]]
    is_clean = (F.count("*") == 1) & F.every(is_valid)
    per_outlet = master.groupBy(*OUTLET_KEY).agg(
        *attributes, is_clean.alias("is_clean")
    )
    return _normalize_outlets(per_outlet.filter("is_clean").drop("is_clean"), settings)


def build_outlet_rejects(
    master: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> DataFrame:
    """Build the quarantine records for the outlet master."""
    with_id_counts = with_key_count(master, OUTLET_KEY, "id_rows")
    rules = [
        *_outlet_rules(settings),
        ValidationRule(DUPLICATE_OUTLET, F.col("id_rows") > 1),
    ]
    return checks.build_reject_log(
        with_id_counts, rules, "outlet_master", master.columns
    )


def get_latest_corrections(
    corrections: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> DataFrame:
    """Return each outlet's latest valid correction, normalized. Ties go to the last one received."""
    valid = checks.filter_valid_rows(corrections, _outlet_rules(settings))
    return _normalize_outlets(
        get_latest_per_key(valid, OUTLET_KEY, ["corrected_at", "correction_id"]),
        settings,
    )


def build_correction_rejects(
    corrections: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> DataFrame:
    """Build the quarantine records for the outlet corrections."""
    return checks.build_reject_log(corrections, _outlet_rules(settings), "corrections")


def _outlet_rules(settings: CleaningSettings) -> list[ValidationRule]:
    return [
        ValidationRule(
            NULL_FIELD, any_null(["outlet_id", "outlet_size", "outlet_type"])
        ),
        ValidationRule(
            BAD_OUTLET_ID, is_malformed("outlet_id", settings.outlet_id_pattern)
        ),
    ]


def _normalize_outlets(outlets: DataFrame, settings: CleaningSettings) -> DataFrame:
    normalized = outlets.withColumns(
        {
            "outlet_size": tidy_label(F.col("outlet_size")),
            "cooler_count": coerce_int(F.col("cooler_count")),
            "outlet_type": tidy_label(F.col("outlet_type")),
        }
    )
    canonical_type = replace_aliases(F.col("outlet_type"), settings.type_aliases)
    return normalized.withColumn("outlet_type", canonical_type)


def location_rules(
    settings: CleaningSettings = DEFAULT_SETTINGS.cleaning,
) -> list[ValidationRule]:
    """Return the location rules: no null fields, and coordinates within the country's bounding box."""
    return [
        ValidationRule(NULL_FIELD, any_null(schemas.COORDINATES.names)),
        ValidationRule(
            "latitude_outside_sri_lanka",
            is_out_of_range("latitude", *settings.latitude_range),
        ),
        ValidationRule(
            "longitude_outside_sri_lanka",
            is_out_of_range("longitude", *settings.longitude_range),
        ),
    ]


def clean_locations(
    coordinates: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> DataFrame:
    """Return the valid locations. An outlet may have several; invalid ones are not repaired."""
    return checks.filter_valid_rows(coordinates, location_rules(settings))


def build_location_rejects(
    coordinates: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> DataFrame:
    """Build the quarantine records for the coordinates."""
    locations = checks.without_nan(coordinates)
    return checks.build_reject_log(locations, location_rules(settings), "coordinates")


def clean_seasonality(
    seasonality: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> DataFrame:
    """Keep rows with a known seasonality label, normalize the label and add `seasonality_score`."""
    label = replace_aliases(F.col("seasonality_index"), settings.season_aliases)
    return checks.filter_valid_rows(
        seasonality, _seasonality_rules(settings)
    ).withColumns(
        {
            "seasonality_index": label,
            "seasonality_score": lookup(label, settings.season_scores),
        }
    )


def build_seasonality_rejects(
    seasonality: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS.cleaning
) -> DataFrame:
    """Build the quarantine records for the seasonality data."""
    return checks.build_reject_log(
        seasonality, _seasonality_rules(settings), "seasonality"
    )


def get_seasonality_labels(
    settings: CleaningSettings = DEFAULT_SETTINGS.cleaning,
) -> list[str]:
    """Return all accepted seasonality labels, including aliases."""
    return [*settings.season_scores, *settings.season_aliases]


def _seasonality_rules(settings: CleaningSettings) -> list[ValidationRule]:
    is_unknown = is_not_in("seasonality_index", get_seasonality_labels(settings))
    return [ValidationRule("invalid_seasonality_index", is_unknown)]


def count_holidays(calendar: DataFrame) -> DataFrame:
    """Count the holiday entries per UTC month, ignoring entries whose date cannot be parsed.

    A date listed under several holiday types counts once per type, as more people have the day off.
    """
    dates = calendar.select(
        utc_date(parse_iso_timestamp(F.col("holiday_date"))).alias("day")
    ).dropna()
    by_month = dates.groupBy(F.year("day").alias("year"), F.month("day").alias("month"))
    return by_month.agg(F.count("*").alias("holiday_count"))


def get_reject_reasons() -> dict[str, list[str]]:
    """Return the possible quarantine reasons for each dataset."""
    settings = DEFAULT_SETTINGS.cleaning

    def list_reasons(rules: Sequence[ValidationRule], *extra_reasons: str) -> list[str]:
        return [*(rule.reason for rule in rules), *extra_reasons]

    return {
        "transactions": list_reasons(
            _row_rules(settings), ORPHAN_OUTLET, UNKNOWN_DISTRIBUTOR
        ),
        "outlet_master": list_reasons(_outlet_rules(settings), DUPLICATE_OUTLET),
        "coordinates": list_reasons(location_rules(settings)),
        "seasonality": list_reasons(_seasonality_rules(settings)),
    }
