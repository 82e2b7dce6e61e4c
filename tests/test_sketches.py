"""Compare approximate and sampled results with exact, brute-force results."""

import math

import pytest

from tapline.queries import profiles, sql
from tests.support import collect_rows, run_sql, sample_data_dir


@pytest.fixture(scope="module", params=["sample tables", "odd rows"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd rows" else sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def lines(folder):
    return run_sql(sql.build_table_statement("silver_transactions"), folder).to_pandas()


def is_within_rank_error(estimate, sorted_values, quantile, relative_error):
    n = len(sorted_values)
    min_rank = math.floor((quantile - relative_error) * n)
    max_rank = math.ceil((quantile + relative_error) * n) + 1
    return (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def test_distributor_quartiles(spark, folder, lines):
    volumes = lines.groupby("distributor_id")["volume_liters"].agg(sorted)
    result = collect_rows(profiles.approx_volume_quartiles(spark, folder))
    assert len(result) == len(volumes)
    for distributor, n_lines, min_volume, *quartiles, max_volume in result:
        sorted_volumes = volumes[distributor]
        assert (n_lines, min_volume, max_volume) == (
            len(sorted_volumes),
            sorted_volumes[0],
            sorted_volumes[-1],
        )
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert is_within_rank_error(estimate, sorted_volumes, quantile, 0.001)


def test_outlet_percentiles(spark, folder, lines):
    volumes = lines.groupby("outlet_id")["volume_liters"].agg(sorted)
    result = collect_rows(profiles.approx_outlet_percentiles(spark, folder))
    assert len(result) == len(volumes)
    for outlet, n_lines, p90, p95 in result:
        assert n_lines == len(volumes[outlet]) and p90 <= p95
        assert is_within_rank_error(p90, volumes[outlet], 0.9, 0.005)
        assert is_within_rank_error(p95, volumes[outlet], 0.95, 0.005)


def test_active_outlets(spark, folder, lines):
    outlets_by_sku_period = {}
    for line in lines.itertuples():
        for period in (f"{line.year}-{line.month:02d}", str(line.year), "ALL"):
            outlets_by_sku_period.setdefault((line.sku_id, period), []).append(
                line.outlet_id
            )
    result = collect_rows(profiles.approx_active_outlets(spark, folder))
    assert len(result) == len(outlets_by_sku_period)
    for sku, period, n_lines, n_outlets in result:
        outlets = outlets_by_sku_period[sku, period]
        assert n_lines == len(outlets)
        assert n_outlets == pytest.approx(len(set(outlets)), rel=0.05, abs=1)


def test_sample_is_representative_of_silver_transactions(spark, folder, lines):
    sample = profiles.volume_bill_sample(spark, folder).toPandas()
    assert (
        len(sample.drop_duplicates().merge(lines))
        == len(sample)
        == min(5000, len(lines))
    )
    for column in ("year", "month", "distributor_id", "outlet_id"):
        shares = lines[column].value_counts(normalize=True)
        for value, share in shares[shares >= 0.02].items():
            expected = share * len(sample)
            assert abs((sample[column] == value).sum() - expected) < 5 * math.sqrt(
                expected
            )
