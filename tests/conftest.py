from contextlib import contextmanager

import pytest

from tapline.sources.lakehouse import Lakehouse
from tests import odd_inputs, support

NO_COALESCE_OPTIONS = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return support.start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return support.write_inputs(
        tmp_path_factory.mktemp("odd"), **odd_inputs.build_datasets()
    )


@pytest.fixture(params=["small groups", "hot groups"])
def any_scale(request, spark):
    """Run a test twice: with defaults, and treating keys with more than three rows as hot keys."""
    if request.param == "small groups":
        yield
    else:
        with support.force_large_data_plans(spark, hot_rows=3):
            yield


@pytest.fixture
def no_task_reads_more_than(spark, tmp_path):
    """Assert a per-task shuffle read limit within a block, with auto-broadcast and AQE disabled."""

    @contextmanager
    def assert_max_shuffle_read(max_rows):
        with support.force_large_data_plans(
            spark, hot_rows=2000
        ), support.session_settings(spark, NO_COALESCE_OPTIONS):
            with support.recorded_tasks(spark, tmp_path) as tasks:
                yield
        assert (
            max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
            <= max_rows
        )

    return assert_max_shuffle_read
