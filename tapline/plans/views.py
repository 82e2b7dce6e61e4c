"""Lazy views of the pipeline from raw inputs to potentials, for ad hoc use without a lakehouse."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.config import DEFAULT_SETTINGS, Settings
from tapline.operators.aggregates import Measure
from tapline.operators.checks import violates_any_rule
from tapline.operators.skew import KeySplit
from tapline.plans import cleaning, features, potential
from tapline.sources.inputs import Inputs


class Views:
    """The main tables derived from the raw datasets, each planned lazily on first access.

    `read_raw` loads a dataset by name and is called only for the requested table's dependencies.
    """

    def __init__(
        self,
        read_raw: Callable[[str], DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.raw = cache(read_raw)
        self.settings = settings

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> "Views":
        """Create views over a folder of raw input files."""
        return cls(Inputs(spark, folder).read, settings)

    @cached_property
    def outlets(self) -> DataFrame:
        """The cleaned outlet master."""
        return cleaning.clean_outlets(self.raw("outlet_master"), self.settings.cleaning)

    @cached_property
    def locations(self) -> DataFrame:
        """The cleaned outlet locations."""
        return cleaning.clean_locations(self.raw("coordinates"), self.settings.cleaning)

    @cached_property
    def seasons(self) -> DataFrame:
        """The cleaned seasonality labels and their scores."""
        return cleaning.clean_seasonality(
            self.raw("seasonality"), self.settings.cleaning
        )

    @cached_property
    def holidays(self) -> DataFrame:
        """The holiday count per calendar month."""
        return cleaning.count_holidays(self.raw("holidays"))

    @cached_property
    def valid_sales(self) -> KeySplit:
        """Deduplicated sales lines that pass row-level rules, including orphans, split by outlet."""
        return cleaning.valid_sales(self.raw("transactions"), self.settings.cleaning)

    @cached_property
    def sales(self) -> KeySplit:
        """The cleaned sales lines, split by outlet so that per-outlet aggregations avoid a shuffle."""
        return cleaning.clean_sales(
            self.raw("transactions"), self.outlets, self.settings.cleaning
        )

    @property
    def lines(self) -> DataFrame:
        """The cleaned sales lines as a single DataFrame."""
        return self.sales.rows()

    @cached_property
    def features(self) -> DataFrame:
        """The base features of each outlet with at least one cleaned sales line."""
        return self.features_with([])

    def features_with(self, extra_measures: Sequence[Measure]) -> DataFrame:
        """Compute the base features and `extra_measures` in a single aggregation of the sales lines."""
        line_counts = cleaning.count_distinct_lines(self.raw("transactions"))
        settings = self.settings.features
        is_valid = ~violates_any_rule(cleaning.line_rules(self.settings.cleaning))
        history = features.build_history_with_reorders(
            line_counts, is_valid, settings, extra_measures
        )
        return features.build_base_features(
            history, self.outlets, self.locations, settings
        )

    @cached_property
    def gold(self) -> DataFrame:
        """The Gold feature table."""
        tables = self.features, self.locations, self.seasons
        return features.build_gold_table(*tables, self.settings.features)

    @cached_property
    def estimates(self) -> DataFrame:
        """Each outlet's features, factors and base potential, before the peer lift."""
        target_month = F.lit(self.settings.features.target_month)
        with_seasonality = features.with_seasonality_score(
            self.features, self.seasons, target_month
        )
        with_holidays = potential.with_holiday_uplift(
            with_seasonality, self.holidays, self.settings
        )
        return potential.with_base_potential(
            potential.prepare_model_inputs(with_holidays), self.settings.model
        )

    @cached_property
    def potentials(self) -> DataFrame:
        """The estimates with the peer group median and the final potential added."""
        return potential.with_peer_lift(self.estimates, self.settings.model)

    def before(self, year: int) -> "Views":
        """Return point-in-time views as of the start of `year`, with year weights shifted to match."""

        def read_prior_years(dataset: str) -> DataFrame:
            df = self.raw(dataset)
            return df.filter(F.col("year") < year) if "year" in df.columns else df

        year_offset = max(self.settings.features.year_weights) + 1 - year
        shifted_settings = replace(
            self.settings, features=self.settings.features.years_earlier(year_offset)
        )
        views = Views(read_prior_years, shifted_settings)
        views.holidays = self.holidays.filter(F.col("year") < year)
        return views
