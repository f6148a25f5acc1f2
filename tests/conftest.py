from concurrent.futures import ThreadPoolExecutor

import pytest

from feedlake.runtime.session import build_session

pytest.register_assert_rewrite("tests.support")


def _non_utc_timezone(spark):
    """Set a time zone with a large, fractional-hour UTC offset to expose time zone bugs."""
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return spark


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    spark = build_session("tests", settings)
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    return _non_utc_timezone(session)


@pytest.fixture(scope="session")
def run_ahead(request, session):
    """Run the slow part of a test's selected cases concurrently, since each mostly waits.

    The returned function takes the test and a `task(spark, name)` callable, and returns a dict
    mapping each value of the `name` parameter to its future.
    """

    def run_cases(test_func, task):
        cases = [item for item in request.session.items if item.function is test_func]
        names = [case.callspec.params["name"] for case in cases]
        with ThreadPoolExecutor(max_workers=4) as pool:
            return {
                name: pool.submit(task, _non_utc_timezone(session), name)
                for name in names
            }

    return run_cases
