"""Small synthetic test datasets covering every kind of data quality issue and skew."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

from tests.support import VALID_SALE, make_sale

WHOLESALER_ID = "OUT_00001"
SHOP_IDS = [f"OUT_{number:05d}" for number in range(2, 30)]
DISTRIBUTOR_IDS = ["DIST_W_01", "DIST_W_02", "DIST_NW_01", "DIST_S_09"]


def build_datasets() -> dict[str, list[tuple]]:
    """Return the rows of every input dataset, keyed by dataset name."""
    rng = random.Random(7)
    return {
        "transactions": _make_transactions(rng),
        "outlet_master": _make_outlet_master(rng),
        "coordinates": _make_coordinates(rng),
        "seasonality": _make_seasonality(rng),
        "holidays": _HOLIDAYS,
        "corrections": _CORRECTIONS,
        "pois": _make_pois(rng),
    }


def _make_transactions(rng: random.Random) -> list[tuple]:
    """Build skewed sales: a third belong to one outlet, and nearly a third duplicate one row."""

    def make_random_sale(outlet_id: str) -> tuple:
        year = rng.randint(2022, 2025)
        month = rng.choice([1, 1, 2, 6, 11, 12])
        liters = round(rng.lognormvariate(3, 1), 3)
        return make_sale(
            outlet_id=outlet_id,
            year=year,
            month=month,
            distributor_id=rng.choice(DISTRIBUTOR_IDS),
            sku_id=rng.choice(
                ["SKU_01", "SKU_06", "SKU_06", "sku_06", "NA", "", 'a,"b"\n']
            ),
            volume_liters=liters,
            total_bill_value=round(liters * rng.lognormvariate(5, 0.5), 2),
            received_at=datetime(year, month, 1, tzinfo=UTC)
            + timedelta(rng.uniform(-5, 90)),
        )

    other_ids = [*SHOP_IDS, "OUT_00090", "OUT_00091", "OUT_00092", "OUT_99999"]
    rows = [make_random_sale(WHOLESALER_ID) for _ in range(200)] + [
        make_random_sale(rng.choice(other_ids)) for _ in range(200)
    ]
    rows += [make_random_sale("OUT_100000x"), make_random_sale("OUT_00095")]
    rows += [make_sale(outlet_id=SHOP_IDS[0])] * 170
    rows += [make_sale(**{column: None}) for column in VALID_SALE] * 2 + [
        (None,) * len(VALID_SALE)
    ]
    rows += [
        make_sale(volume_liters=v)
        for v in (nan, inf, -inf, 0.0, -1.0, 0.001, 99999.0, 99999.5)
    ]
    rows += [make_sale(total_bill_value=v) for v in (nan, 0.0, 9999999.0, 1e7)]
    rows += [
        make_sale(year=2019),
        make_sale(year=2026),
        make_sale(month=0),
        make_sale(month=13, year=-(2**31)),
    ]
    rows += [
        make_sale(outlet_id=bad_id)
        for bad_id in (" OUT_00001", "out_00001", "OUT_1", "")
    ]
    rows += [
        make_sale(distributor_id=bad_id)
        for bad_id in ("DIST_E_01", "DIST_W_01 ", "dist_w_01")
    ]
    rows += [
        make_sale(outlet_id=SHOP_IDS[0], received_at=datetime(2026, 2, 1, tzinfo=UTC))
    ]
    rows += [
        make_sale(outlet_id="OUT_00096", received_at=datetime(2025, 12, 1, tzinfo=UTC))
    ]
    rng.shuffle(rows)
    return rows


def _make_outlet_master(rng: random.Random) -> list[tuple]:
    sizes = ["small", "Small\t", "LARGE", "extra-large"]
    types = ["Grocry", "\xa0grocery", "Kade "]
    cooler_counts = ["0", " 3 ", "2.7", "-1.5", "1e1", "1d", "two", None]
    rows = [
        (o, *map(rng.choice, (sizes, cooler_counts, types)))
        for o in (WHOLESALER_ID, *SHOP_IDS)
    ]
    return [
        *rows,
        ("OUT_100000x", " ", "99999999999", 'bar, "rooftop"'),
        ("OUT_00090", None, "1", "Kiosk"),
        *[("OUT_00091", "Small", "1", "Kiosk")] * 25,
        ("OUT_00092", "Small", "1", None),
        ("OUT_00094", "Medium", "1", "café"),
        ("OUT_00095", "Extra Large", "9", "売店"),
        ("OUT_00096", "Medium", "2", "Hotel"),
        ("SHOP_7", "Small", "1", "Kiosk"),
        *[(None, None, None, None)] * 2,
    ]


def _random_town_location(rng: random.Random) -> tuple[float, float]:
    return 7 + rng.uniform(0, 0.006), 80 + rng.uniform(0, 0.006)


def _make_coordinates(rng: random.Random) -> list[tuple]:
    rows = [
        (outlet_id, *_random_town_location(rng))
        for outlet_id in (*SHOP_IDS[3:], *SHOP_IDS[5:8], "OUT_77777")
    ]
    return [
        *rows,
        *[(WHOLESALER_ID, 7.003, 80.003)] * 30,
        ("OUT_00095", 7.003, 80.003),
        ("OUT_00094", 5.9, 82.0),
        (SHOP_IDS[0], 80.1, 7.2),
        (SHOP_IDS[1], 0.0, 0.0),
        (SHOP_IDS[2], nan, 80.0),
        (SHOP_IDS[2], -7.0, inf),
        (None, 7.0, 80.0),
    ]


def _make_seasonality(rng: random.Random) -> list[tuple]:
    labels = [
        "Highly Favorable",
        "Favorable",
        "Moderate",
        "Unfavorable",
        "moderate",
        None,
    ]
    keys = [
        (distributor, year, month)
        for distributor in (
            *DISTRIBUTOR_IDS[:3],
            "dist_w_01",
            "month",
            "a.`b",
            "",
            None,
        )
        for year in (None, 2024, 2025, 2025)
        for month in (1, 6, 13, None)
    ]
    return [(*key, rng.choice(labels)) for key in keys]


def _make_pois(rng: random.Random) -> list[tuple]:
    tags = [
        {"amenity": "driving_school;pharmacy", "tourism": "hotel"},
        {"amenity": "fuel"},
        {"amenity": "fuel\n"},
        {"amenity": "place_of_worship"},
        {"amenity": None},
        {"Amenity": "school"},
        {"highway": "bus_stop", "shop": "convenience"},
        {},
        None,
    ]
    locations = [_random_town_location(rng) for _ in range(60)] + [(7.001, 80.001)] * 30
    locations += [(None, 80.0), (nan, nan), (7.003, 440.003), (367.003, 80.003)]
    return [
        (poi_id, *location, rng.choice(tags))
        for poi_id, location in enumerate(locations)
    ]


_HOLIDAYS = [
    *[("2024-01-15T00:00:00Z", "Harvest", "National")] * 3,
    ("2025-01-01T00:00:00+05:30", "New year", None),
    ("2025-01-14T00:00:00Z", None, "Lunar"),
    ("2023-01-31T23:00:00-05:00", "Late night", "Trade"),
    ("2024-02-30T00:00:00Z", "Impossible", "Trade"),
    ("2024-06-01", "No time", "Trade"),
    (None, None, None),
]

_JULY_START = datetime(2025, 7, 1, tzinfo=UTC)
_CORRECTIONS = [
    (1, "OUT_00090", "large", "4", "eat", _JULY_START + timedelta(2)),
    (2, "OUT_00090", "Small", "1", "Kiosk", _JULY_START),
    (3, SHOP_IDS[0], "Medium", "x", "Hotel", _JULY_START),
    (4, SHOP_IDS[0], "Large", "2", "Hotel", _JULY_START),
    (5, SHOP_IDS[0], "Small", "2", "Hotel", None),
    (6, "OUT_00091", "Small", None, "Kiosk", None),
    (7, "OUT_00092", None, "1", "Kiosk", _JULY_START),
    (8, "out_99999", "Small", "1", "Kiosk", _JULY_START),
]
