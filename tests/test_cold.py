"""Tests for partition pruning, compaction, schema evolution and backups of stored tables."""

import json
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlake.feeds import GITHUB
from feedlake.functions.times import utc
from feedlake.plans.lifecycle.queries import cold_table_maintenance
from feedlake.storage.backups import Backup, CorruptBackup
from feedlake.storage.cold import ColdTable
from feedlake.storage.tables import to_struct_type
from tests.failures import SimulatedCrash, lose_one_commit
from tests.support import (
    at,
    data_files,
    get_query_plan,
    collect_dicts,
    sample_data_dir,
    create_df,
    collect_sorted_tuples,
)

EVENT_SCHEMA = "event_id string, event_type string, timestamp timestamp, year int"


@pytest.fixture
def cold(spark, tmp_path):
    return ColdTable(spark, str(tmp_path), GITHUB, EVENT_SCHEMA)


def append(cold, version, *rows):
    cold.append(create_df(cold.spark, EVENT_SCHEMA, list(rows)), version)


def test_partition_filters_prune_without_dropping_edge_case_rows(cold):
    edge_case_rows = [
        ("claimed", "Push", at(days=-400), 2024),
        ("wide", "塔" * 99, at(0), 2024),
    ]
    append(
        cold,
        1,
        ("plain", "Push", at(0), 2024),
        ("unknown", "Push", at(0), None),
        *edge_case_rows,
    )
    pushes_df = cold.read().filter("event_type = 'Push' AND year = 2024")
    assert re.search(
        r"PartitionFilters: .*\(event_type#\d+ = Push\), \(year#",
        get_query_plan(pushes_df),
    )
    assert collect_sorted_tuples(pushes_df, "event_id") == [("claimed",), ("plain",)]
    assert collect_sorted_tuples(
        cold.read().filter("event_type != 'Push'"), "event_type"
    ) == [("塔" * 99,)]


def test_compaction_preserves_late_rows_and_time_travel(cold, tmp_path):
    def count_files():
        return (
            cold.read(file=F.col("_metadata.file_path"))
            .select("file")
            .distinct()
            .count()
        )

    today, now = at(days=1).date(), at(days=1)
    for version in (1, 2, 3):
        append(cold, version, (f"{version}", "Push", at(version), 2024))
    append(cold, 4, ("open", "Push", now, 2024))
    assert cold.compact(today, now, ["event_id"]) == [at(0).date()]
    assert (count_files(), cold.compact(today, now, ["event_id"])) == (2, [])

    append(cold, 5, ("late", "Push", at(0), 2024))
    assert count_files() == 3
    assert collect_sorted_tuples(cold.as_of(2), "event_id", "version") == [
        ("1", 1),
        ("2", 2),
    ]
    assert cold.replaced_folders(now + timedelta(hours=167)) == []
    replaced_dirs = cold.replaced_folders(now + timedelta(hours=168))
    assert [path[-9:] for path in replaced_dirs] == [
        "version=1",
        "version=2",
        "version=3",
    ]

    assert cold.compact(today, now, zorder_by=("event_id", "timestamp")) == [
        at(0).date()
    ]
    assert (count_files(), cold.between(at(0), now).count()) == (2, 4)
    assert len(cold.replaced_folders(now + timedelta(hours=168))) == 5
    assert cold.spark.read.parquet(str(tmp_path)).count() == 5


def test_maintenance_compacts_each_closed_partition_to_one_file(spark):
    rows = collect_dicts(cold_table_maintenance(spark, sample_data_dir("sf0.001")))
    assert all(
        r["compacted"] == (r["version"] < 4 and r["ts"] < utc(2024, 1, 29))
        for r in rows
    )
    file_partition_pairs = {
        (r["file"], (r["ts"].date(), r["event_type"])) for r in rows if r["compacted"]
    }
    files, partitions = map(set, zip(*file_partition_pairs))
    assert len(file_partition_pairs) == len(files) == len(partitions) > 9


def test_restore_requires_committed_and_uncorrupted_snapshot(spark, tmp_path):
    schema = to_struct_type("seq bigint, ts timestamp")
    backup = Backup(spark, str(tmp_path / "backup"), schema, "ts")
    df = create_df(spark, schema.toDDL(), [(1, at(0)), (2, at(1)), (3, at(days=2))])
    with lose_one_commit("manifests"), pytest.raises(SimulatedCrash):
        backup.take(1, df.filter("seq < 3"), at(0), ["seq"])
    with pytest.raises(ValueError, match="no finished snapshot"):
        backup.restore(1, str(tmp_path / "early"))
    [first_file] = data_files(tmp_path / "backup" / "rows")

    backup.take(1, df.filter("seq < 3"), at(0), ["seq"])
    backup.take(2, df.filter("seq > 1"), at(1), ["seq"])
    restored_df = backup.restore(2, str(tmp_path / "second")).read()
    assert collect_sorted_tuples(restored_df, "seq", "copied_by") == [(2, 1), (3, 2)]

    # Intentionally corrupt a backup file.
    pq.write_table(pq.ParquetFile(first_file).read(["seq"])[:1], first_file)
    with pytest.raises(CorruptBackup):
        backup.restore(1, str(tmp_path / "damaged"))
