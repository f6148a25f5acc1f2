import os
from dataclasses import replace
from datetime import date
from unittest.mock import DEFAULT, patch

import pytest

from feedlake.feeds import ARXIV
from feedlake.functions.times import HOUR, MICROSECOND, utc
from feedlake.runtime.retry import RetryPolicy, WriteRefused
from feedlake.storage.tiers import Tiers
from tests.support import data_files, create_df, collect_sorted_tuples

SCHEMA = "id string, seq bigint, timestamp timestamp"
NOW, CUTOFF = utc(2024, 1, 31), utc(2024, 1, 21)
PAPERS = [
    ("ancient", 1, utc(2022, 6, 1)),
    ("just expired", 2, CUTOFF - MICROSECOND),
    ("on the cutoff", 3, CUTOFF),
    ("that noon", 4, utc(2024, 1, 21, 12)),
    ("tomorrow", 5, utc(2024, 2, 1)),
]


@pytest.fixture
def tiers(spark, tmp_path):
    base_tiers = Tiers.under(spark, str(tmp_path), ARXIV, schema=SCHEMA)
    return replace(base_tiers, retry=RetryPolicy(first_pause_seconds=0))


@pytest.fixture
def papers(spark):
    return create_df(spark, SCHEMA, PAPERS)


def ids(df):
    return [paper_id for (paper_id,) in collect_sorted_tuples(df, "id")]


def test_tiered_read_returns_each_record_once_and_prunes_partitions(
    tiers, papers, tmp_path
):
    tiers.write(papers, 1)
    # Corrupt the files in partitions that the read should prune.
    for pruned_pattern in (
        "*_historical/*/*/day=1",
        "*_historical/*/*/day=21",
        "*_recent/*-01-20",
    ):
        for file in tmp_path.glob(f"{pruned_pattern}/*/*.parquet"):
            file.write_text("unreadable")
    assert collect_sorted_tuples(
        tiers.read(utc(2023, 1, 1), NOW, NOW), "id", "served_by"
    ) == [
        ("just expired", "cold"),
        ("on the cutoff", "hot"),
        ("that noon", "hot"),
    ]


def test_supports_relative_root_path_with_special_characters(spark, papers, tmp_path):
    tiers = Tiers.under(
        spark, os.path.relpath(tmp_path / "it's 50%"), ARXIV, schema=SCHEMA
    )
    tiers.write(papers, 1)
    assert ids(tiers.read(utc(2020, 1, 1), utc(2025, 1, 1), NOW)) == ids(papers)


def test_retention_hides_expired_rows_and_drops_only_whole_partitions(tiers, papers):
    tiers.write(papers, 1)
    morning, evening = NOW + 6 * HOUR, NOW + 18 * HOUR
    assert tiers.hot.drop_expired(morning) == [date(2022, 6, 1), date(2024, 1, 20)]
    assert tiers.hot.drop_expired(morning) == []
    assert ids(tiers.hot.read(morning)) == ["that noon", "tomorrow"]
    assert ids(tiers.hot.expired(morning)) == ["on the cutoff"]
    assert tiers.hot.drop_expired(evening) == [date(2024, 1, 21)]
    assert len(ids(tiers.cold.read())) == len(PAPERS)


def test_dropped_partitions_are_not_restored_by_replay_or_catalog_rebuild(
    spark, tiers, papers, tmp_path
):
    tiers.write(papers, 1)
    tiers.hot.drop_expired(NOW)
    tiers.write(papers, 1)
    retained_days = [date(2024, 1, 21), date(2024, 2, 1)]
    assert tiers.hot.days() == retained_days
    spark.sql(f"DROP TABLE {tiers.hot.name}")
    assert (
        Tiers.under(spark, str(tmp_path), ARXIV, schema=SCHEMA).hot.days()
        == retained_days
    )
    assert [path[-10:] for path in tiers.hot.dropped_folders()] == [
        "2022-06-01",
        "2024-01-20",
    ]


def test_refused_write_is_retried(tiers, papers):
    side_effects = [WriteRefused(), WriteRefused(), DEFAULT]
    with patch.object(
        tiers.hot, "append", wraps=tiers.hot.append, side_effect=side_effects
    ):
        tiers.write(papers, 1, as_of=NOW)
    assert ids(tiers.hot.read(NOW)) == ["on the cutoff", "that noon", "tomorrow"]
    assert ids(tiers.hot.expired(NOW)) == []


@pytest.mark.parametrize("error, attempts", [(WriteRefused, 4), (PermissionError, 1)])
def test_replay_completes_batch_written_to_only_one_tier(
    tiers, papers, error, attempts
):
    with patch.object(
        tiers.cold, "append", side_effect=error
    ) as mock_append, pytest.raises(error):
        tiers.write(papers, 1)
    assert mock_append.call_count == attempts
    tiers.write(papers, 1)
    totals_df = tiers.inventory("seq").groupBy("stored_in").sum("n_rows")
    assert collect_sorted_tuples(totals_df) == [
        ("cold", len(PAPERS)),
        ("hot", len(PAPERS)),
    ]


def test_merge_inserts_only_new_keys_regardless_of_date(spark, tiers, papers, tmp_path):
    tiers.cold.insert_missing(papers, 1)
    batch_df = create_df(
        spark, SCHEMA, [("ancient", 6, NOW), ("new", 8, NOW), ("new", 7, CUTOFF)]
    )
    tiers.cold.insert_missing(batch_df, 2)
    assert collect_sorted_tuples(tiers.cold.changes(1, 2), "id", "seq") == [("new", 7)]
    files_before = data_files(tmp_path)
    tiers.cold.insert_missing(batch_df, 3)
    assert data_files(tmp_path) == files_before


def test_archive_and_repair_backfill_missing_rows_idempotently(tiers, papers):
    tiers.hot.append(papers.filter("seq != 4"), 1)
    tiers.cold.append(papers.filter("seq IN (1, 4, 5)"), 1)
    assert ids(tiers.archive(NOW)) == ["just expired"]
    repaired = collect_sorted_tuples(tiers.repair(NOW), "id", "written_to")
    assert repaired == [("on the cutoff", "cold"), ("that noon", "hot")]
    assert ids(tiers.archive(NOW)) == ids(tiers.repair(NOW)) == []
    assert ids(tiers.cold.read()) == ids(papers)
