"""Business configuration: validation limits, lookup tables and model coefficients."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

# Maps misspelled or local outlet types (after title-casing) to their canonical names.
OUTLET_TYPE_ALIASES = {
    "Grocry": "Grocery",
    "Groc": "Grocery",
    "Smmt": "Supermarket",
    "Supermarkt": "Supermarket",
    "Super Market": "Supermarket",
    "Bakry": "Bakery",
    "Bakrey": "Bakery",
    "Kade": "Kiosk",
    "Eatry": "Eatery",
    "Eat": "Eatery",
}

# Demand multiplier for each season label reported by distributors, and alternate spellings.
SEASON_SCORES = {
    "Highly Favorable": 1.3,
    "Favorable": 1.15,
    "Moderate": 1.0,
    "Un-Favorable": 0.8,
}
SEASON_ALIASES = {"Unfavorable": "Un-Favorable"}

# Capacity multiplier for each outlet size, ordered from smallest to largest.
SIZE_MULTIPLIERS = {"Small": 0.80, "Medium": 1.00, "Large": 1.35, "Extra Large": 1.65}

# Weight of a sales line in weighted means, by year.
YEAR_WEIGHTS = {2023: 0.10, 2024: 0.35, 2025: 0.55}

# The province that each distributor serves.
PROVINCES = {
    "DIST_W_01": "Western",
    "DIST_W_02": "Western",
    "DIST_W_03": "Western",
    "DIST_C_01": "Central",
    "DIST_C_02": "Central",
    "DIST_C_03": "Central",
    "DIST_NW_01": "North-Western",
    "DIST_NW_02": "North-Western",
    "DIST_S_01": "Southern",
    "DIST_S_02": "Southern",
}


def _dict_field(default: dict) -> Any:
    return field(default_factory=default.copy, hash=False)


@dataclass(frozen=True)
class CleaningSettings:
    """Validation rules that a raw row must pass to reach Silver. Ranges are inclusive."""

    volume_range: tuple[float, float] = (0.001, 99_999.0)
    bill_range: tuple[float, float] = (0.001, 9_999_999.0)
    year_range: tuple[int, int] = (2020, 2025)
    latitude_range: tuple[float, float] = (5.9, 9.9)
    longitude_range: tuple[float, float] = (79.5, 82.0)
    outlet_id_pattern: str = "OUT_[0-9]{5}"
    distributor_id_pattern: str = "DIST_(W|C|NW|S)_0[0-9]"
    max_monthly_orders: int = 5
    type_aliases: Mapping[str, str] = _dict_field(OUTLET_TYPE_ALIASES)
    season_scores: Mapping[str, float] = _dict_field(SEASON_SCORES)
    season_aliases: Mapping[str, str] = _dict_field(SEASON_ALIASES)

    def __post_init__(self) -> None:
        min_year, max_year = self.year_range
        if not 0 <= max_year - min_year < 64:
            raise ValueError(
                "year_range must span 1 to 64 years: features keep one bit per year"
            )


@dataclass(frozen=True)
class FeatureSettings:
    """Target month, focus SKU and capacity coefficients for the outlet features.

    Feature columns keep their `jan_` and `sku06_` prefixes regardless of the configured month and
    SKU, so the Gold schema stays stable for downstream consumers.
    """

    target_month: int = 1
    recent_years: tuple[int, ...] = (2025, 2024)
    year_weights: Mapping[int, float] = _dict_field(YEAR_WEIGHTS)
    other_year_weight: float = 0.2
    focus_sku: str = "SKU_06"
    size_multipliers: Mapping[str, float] = _dict_field(SIZE_MULTIPLIERS)
    gain_per_cooler: float = 0.06
    max_coolers: int = 5
    gain_per_holiday: float = 0.02

    def years_earlier(self, years: int) -> "FeatureSettings":
        """Return a copy with `recent_years` and `year_weights` shifted back by `years`."""
        return replace(
            self,
            recent_years=tuple(year - years for year in self.recent_years),
            year_weights={
                year - years: weight for year, weight in self.year_weights.items()
            },
        )


@dataclass(frozen=True)
class ModelSettings:
    """Coefficients of the rule-based potential model. See `plans.potential` for each factor."""

    target_month_share: float = 0.6
    peak_share: float = 0.85
    uncap_gain: float = 0.2
    ceiling_ratio_range: tuple[float, float] = (1.001, 4.0)
    volatility_gain: float = 0.08
    max_cv: float = 2.5
    sku_gap_gain: float = 0.1
    max_sku_mult: float = 1.25
    reorder_gain: float = 0.05
    max_extra_reorders: float = 3.0
    full_trust_months: int = 24
    max_own_weight: float = 0.8
    noticeable_uplift: float = 0.01
    decimals: int = 4


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a pipeline run."""

    cleaning: CleaningSettings = field(default_factory=CleaningSettings)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    model: ModelSettings = field(default_factory=ModelSettings)

    @classmethod
    def from_dict(cls, overrides: Mapping[str, Mapping[str, Any]]) -> "Settings":
        """Build settings by applying parsed JSON overrides, grouped by section, to the defaults."""
        unknown_sections = set(overrides) - {"cleaning", "features", "model"}
        if unknown_sections:
            raise ValueError(f"unknown settings sections: {sorted(unknown_sections)}")

        def parse_section(name: str) -> dict[str, Any]:
            items = overrides.get(name, {}).items()
            return {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in items
            }

        features = FeatureSettings(**parse_section("features"))
        weights = {int(year): weight for year, weight in features.year_weights.items()}
        return cls(
            CleaningSettings(**parse_section("cleaning")),
            replace(features, year_weights=weights),
            ModelSettings(**parse_section("model")),
        )


DEFAULT_SETTINGS = Settings()
