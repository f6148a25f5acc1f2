"""Boundary tests for metric series, rates and alerts."""

from datetime import timedelta

import pytest
from feedlake.operators.alerts import AlertRule
from feedlake.plans.lifecycle.queries import metric_retention
from tests.support import at, write_input_file, collect_dicts, collect_sorted_tuples


@pytest.fixture
def scrape(spark, tmp_path):
    def write_samples(metric, samples, **labels):
        series = {"metric": metric, "labels": labels}
        write_input_file(
            tmp_path,
            "metric_samples",
            [{**series, "ts": at(s), "value": v} for s, v in samples],
        )
        return str(tmp_path)

    return write_samples


@pytest.mark.parametrize("max_bytes, n_kept", [(88, 4), (87, 3), (65, 1), (0, 0)])
def test_retention_drops_samples_by_age_and_whole_blocks_by_size(
    spark, scrape, tmp_path, max_bytes, n_kept
):
    hours = [0, 1, 2, 3, 4]
    # Each sample is 22 bytes: 16 for the timestamp and value, and 6 for the metric name and label.
    data_dir = scrape("up", [(3600 * hour, 1) for hour in hours], job="a")
    root = str(tmp_path / "out")
    limits = {"retention": timedelta(hours=4), "max_bytes": max_bytes}
    report_df = metric_retention(
        spark, data_dir, as_of=at(hours=5), root=root, **limits
    )
    assert sum(row["n_kept"] for row in collect_dicts(report_df)) == n_kept
    expected = [(at(hours=hour),) for hour in hours[len(hours) - n_kept :]]
    assert collect_sorted_tuples(spark.read.parquet(root), "ts") == expected
