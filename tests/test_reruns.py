"""Jobs that are run again with the same root take in what has landed since, or refuse."""

import pytest

from feedlake.plans.catalog import all_jobs, equivalent_sql
from feedlake.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    data_files,
    write_input_file,
    sample_table,
    run_duckdb_query,
)

JOBS = all_jobs()
INCREMENTAL_JOBS = [
    "cold_incremental_merge",
    "arxiv_revision_upsert",
    "tiered_read",
    "reject_invalid",
    "apply_retention",
]
JOBS_REPORTING_NEW_ROWS = ["archive_aged_rows", "tier_repair"]


def write_input_half(folder, half: int) -> None:
    for name in (
        "api_responses",
        *(name for name in SCHEMAS if "stored_at" in SCHEMAS[name]),
    ):
        table = sample_table("sf0.001", name)
        in_order = table.sort_by(table.column_names[0])
        middle = len(table) // 2
        write_input_file(folder, name, in_order[middle:] if half else in_order[:middle])


@pytest.fixture(scope="module")
def outcomes(run_ahead, tmp_path_factory):
    parent = tmp_path_factory.mktemp("reruns")

    def three_runs(spark, name):
        folder, results, written = parent / name, [], []
        for half in (0, 1, None):
            if half is not None:
                write_input_half(folder, half)
            results.append(
                JOBS[name](spark, str(folder), root=str(folder / "root")).toArrow()
            )
            written.append(data_files(folder / "root"))
        return folder, results, written

    return run_ahead(
        test_a_second_run_adds_the_new_rows_and_a_third_no_file, three_runs
    )


@pytest.mark.parametrize("name", INCREMENTAL_JOBS + JOBS_REPORTING_NEW_ROWS)
def test_a_second_run_adds_the_new_rows_and_a_third_no_file(outcomes, name):
    folder, (first, second, third), written = outcomes[name].result()
    assert written[0] < written[1] == written[2]
    expected = run_duckdb_query(folder, equivalent_sql(JOBS[name]))
    if name in INCREMENTAL_JOBS:
        assert_same_rows(second, expected)
        assert_same_rows(third, expected)
    else:
        added = first["seq"].to_pylist() + second["seq"].to_pylist()
        assert set(expected["seq"].to_pylist()) <= set(added) and len(third) == 0


@pytest.mark.parametrize("name", ["changes_between", "table_as_of"])
def test_a_version_whose_load_has_grown_is_an_error(spark, tmp_path, name):
    write_input_half(tmp_path, 0)
    JOBS[name](spark, str(tmp_path), root=str(tmp_path / "root"))
    write_input_half(tmp_path, 1)
    with pytest.raises(ValueError, match="has new rows"):
        JOBS[name](spark, str(tmp_path), root=str(tmp_path / "root"))
