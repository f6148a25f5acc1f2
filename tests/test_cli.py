from datetime import date, timedelta

import pytest

from feedlake.cli import arguments, main
from feedlake.functions.times import utc
from feedlake.plans.catalog import all_jobs
from tests.support import sample_data_dir, sample_table, collect_sorted_tuples

DNS_IN_JANUARY = "--feed dns --since 2024-01-01 --before 2024-02-01"


def run(command: str) -> None:
    main(command.split())


def test_parses_timestamps_and_durations():
    assert arguments.moment("2024-01-31") == arguments.moment("2024-01-31T01:00+01:00")
    assert arguments.moment("2024-01-31") == utc(2024, 1, 31)
    assert arguments.duration("90m") == timedelta(hours=1.5)


@pytest.mark.parametrize(
    "command",
    ["run no_such_job", "process --root r --every soon", "expire --root r --feeds rss"],
)
def test_invalid_arguments_exit_with_usage_message(command, capsys):
    with pytest.raises(SystemExit):
        run(command)
    assert "usage: feedlake" in capsys.readouterr().err


def test_all_jobs_are_listed(capsys):
    run("jobs")
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_keyword_arguments_are_exposed_as_cli_options(spark, tmp_path):
    page_options = "--today 2024-01-20 --lookback-days 30 --offset 2 --page-size 3"
    run(
        f"run arxiv_latest --data-dir {sample_data_dir('sf0.01')} {page_options} --output {tmp_path}/page"
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/page"), "rank") == [
        (3,),
        (4,),
        (5,),
    ]


def test_expire_lists_expired_partition_directories(spark, tmp_path, capsys):
    dns_options = f"--root {tmp_path} --feeds dns"
    run(f"collect {dns_options} --data-dir {sample_data_dir('sf0.001')}")
    run(f"process {dns_options} --start earliest --as-of 2024-01-31")
    run(f"expire {dns_options} --as-of 2024-02-05")
    packets = sample_table("sf0.001", "dns_packets").to_pylist()
    capture_dates = {packet["captured_at"].date() for packet in packets}
    expired_dates = sorted(
        day for day in capture_dates if date(2024, 1, 21) <= day < date(2024, 1, 26)
    )
    partition_dirs = capsys.readouterr().out.split()
    assert (
        partition_dirs
        == [f"{tmp_path}/dns_recent/event_day={day}" for day in expired_dates]
        != []
    )
