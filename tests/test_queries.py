"""Compare queries that have exact, deterministic results with their reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tapline.queries import (
    features,
    places,
    potential,
    profiles,
    quality,
    runs,
    silver,
    sql,
)
from tests.support import (
    force_large_data_plans,
    assert_matches_sql,
    physical_plan,
    sample_data_dir,
    write_inputs,
)

EXACT_QUERIES = [
    query
    for module in (quality, silver, profiles, features, potential, places, runs)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in sql.load_definitions()
]

# Together, these queries cover every plan with special handling for hot keys.
SKEW_SENSITIVE_QUERIES = [
    quality.check_foreign_key,
    quality.prediction_coverage,
    quality.rejected_lines_with_reasons,
    quality.coordinate_repair,
    profiles.demand_censoring_stats,
    profiles.outlet_geo_volume,
    profiles.seasonality_pivot,
    places.poi_radius_counts,
    places.neighbour_benchmark,
    runs.potential_full_run,
]

# These queries return rows even for empty input, or branch on the data before returning.
EMPTY_SENSITIVE_QUERIES = [
    places.outlet_site_clusters,
    places.poi_radius_counts,
    runs.run_summary,
    runs.profile_tables,
    runs.orphan_replay,
]


@pytest.fixture(scope="module")
def started_on_samples(spark, request):
    """Submit the selected queries to a thread pool, since a single query leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if "started_on_samples" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    queries = [test.callspec.params["query"] for test in tests]
    yield {
        query: pool.submit(query, spark, sample_data_dir("sf0.001"))
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SKEW_SENSITIVE_QUERIES)
def test_matches_sql_on_edge_cases_with_hot_keys(spark, odd_folder, query):
    with force_large_data_plans(spark, hot_rows=20):
        assert_matches_sql(
            query(spark, odd_folder),
            sql.build_table_statement(query.__name__),
            odd_folder,
        )
