"""Every ready-made job against its SQL, on damaged sample tables, and on empty ones."""

import pytest

from feedlake.plans.catalog import all_jobs, equivalent_sql
from feedlake.runtime.parallel import parallel_map
from feedlake.runtime.session import temporary_settings
from feedlake.runtime.sizes import BROADCAST_SETTING
from feedlake.sources.tables import SCHEMAS
from tests.failures import lose_executors
from tests.roughen import make_dirty_table
from tests.support import (
    assert_same_rows,
    write_input_file,
    get_query_plan,
    run_duckdb_query,
)

JOBS = all_jobs()
# The streaming jobs are compared with their SQL in `test_streams`, across batches and restarts.
BATCH_JOBS_WITH_SQL = [
    name
    for name, job in JOBS.items()
    if equivalent_sql(job) and "options" not in (job.__kwdefaults__ or {})
]
JOBS_WITH_LOOKUPS = [
    "repo_watchlist",
    "article_sentiment",
    "domain_reputation_join",
    "ip_geolocation_join",
    "topic_year_over_year",
    "abstract_topics",
]


@pytest.fixture(scope="module")
def data_dir(session, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough")
    for name in SCHEMAS:
        write_input_file(folder, name, make_dirty_table("sf0.01", name))
    return str(folder)


@pytest.fixture(scope="module")
def outcomes(run_ahead, data_dir):
    def plan_and_rows(spark, name):
        result = JOBS[name](spark, data_dir)
        return get_query_plan(result), result.toArrow()

    return run_ahead(test_job_equals_its_sql_without_pairing_all_rows, plan_and_rows)


@pytest.mark.parametrize("name", BATCH_JOBS_WITH_SQL)
def test_job_equals_its_sql_without_pairing_all_rows(outcomes, data_dir, name):
    plan, result = outcomes[name].result()
    assert "Physical Plan" in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    expected = run_duckdb_query(data_dir, equivalent_sql(JOBS[name]))
    assert len(expected) > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_result_is_the_same_when_no_lookup_fits_a_broadcast(spark, data_dir, name):
    settings = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with temporary_settings(spark, settings):
        result = JOBS[name](spark, data_dir)
        assert_same_rows(result, run_duckdb_query(data_dir, equivalent_sql(JOBS[name])))


@pytest.mark.parametrize("name", ["dns_pair_stream", "coauthor_groups"])
def test_result_is_the_same_when_executors_are_lost(spark, data_dir, name):
    with lose_executors(spark):
        result = JOBS[name](spark, data_dir)
    assert_same_rows(result, run_duckdb_query(data_dir, equivalent_sql(JOBS[name])))


def test_all_jobs_run_side_by_side_on_empty_tables(spark, tmp_path):
    for name in SCHEMAS:
        write_input_file(tmp_path, name, [])
    sizes = parallel_map(
        spark, lambda job: len(job(spark, str(tmp_path)).collect()), JOBS.values()
    )
    assert {name: size for name, size in zip(JOBS, sizes) if size} == {
        "hot_document_count": 4
    }
