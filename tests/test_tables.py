import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedlake.storage.tables import (
    KeyedTable,
    ParquetTable,
    VersionedTable,
    partition_by_day,
)
from tests.failures import SimulatedCrash, lose_one_commit
from tests.support import at, data_files, create_df, collect_sorted_tuples

SCHEMA = "name string, seq bigint"


def test_create_raises_if_table_exists(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "t"), SCHEMA)
    table.create(create_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(AnalysisException, match="already exists"):
        table.create(create_df(spark, SCHEMA, [("b", 2)]))


def test_append_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(ValueError, match="has columns"):
        VersionedTable(spark, str(tmp_path), SCHEMA).append(spark.range(1), version=1)


def test_partition_column_distinguishes_empty_string_from_null(spark, tmp_path):
    rows = [(None, 1), ("", 2), ("01", 3)]
    table = ParquetTable(spark, str(tmp_path / "t"), SCHEMA, {"name": F.col("name")})
    table.create(create_df(spark, SCHEMA, rows))
    assert collect_sorted_tuples(table.read()) == rows


def test_reads_snapshots_and_changes_by_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version, rows in {
        1: [("a", 1)],
        2: [],
        3: [("a", 1), ("b", 2)],
        4: [("c", 3)],
    }.items():
        table.append(create_df(spark, SCHEMA, rows), version)
    table.append(create_df(spark, SCHEMA, [("ignored", 9)]), version=1)
    assert collect_sorted_tuples(table.as_of(2)) == [("a", 1, 1)]
    assert collect_sorted_tuples(table.changes(1, 3)) == [
        ("a", 1, 3, "insert"),
        ("b", 2, 3, "insert"),
    ]
    assert table.next_version() == 5
    with pytest.raises(ValueError, match="no complete version 5"):
        table.as_of(5)


def test_retry_completes_partial_version_without_rewriting_files(spark, tmp_path):
    schema = "name string, ts timestamp"
    table = VersionedTable(spark, str(tmp_path), schema, partition_by_day("ts"))
    rows = [(None, at(0)), ("twice", at(0)), ("twice", at(0)), ("z", at(days=1))]
    with lose_one_commit(), pytest.raises(SimulatedCrash):
        table.append(create_df(spark, schema, rows[:2]), version=1)
    uncommitted_files = data_files(tmp_path)
    assert uncommitted_files and table.read().isEmpty()
    table.append(create_df(spark, schema, rows), version=1)
    assert collect_sorted_tuples(table.read(), "name", "ts") == rows
    assert uncommitted_files < data_files(tmp_path)
    assert table.days_written(1) == [at(0).date(), at(days=1).date()]


def test_keyed_retry_skips_written_keys_even_if_values_differ(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    with lose_one_commit(), pytest.raises(SimulatedCrash):
        table.append(create_df(spark, SCHEMA, [(None, 1)]), version=1, key=["name"])
    table.append(
        create_df(spark, SCHEMA, [(None, 5), ("b", 6)]), version=1, key=["name"]
    )
    assert collect_sorted_tuples(table.read(), "name", "seq") == [(None, 1), ("b", 6)]


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert_newer(
        create_df(spark, SCHEMA, [("a", 1), ("a", 5), ("b", 2), (None, 7)]), 1
    )
    updates_df = create_df(spark, SCHEMA, [("a", 4), ("b", 3), ("c", 1), (None, 6)])
    table.upsert_newer(updates_df, 2)
    assert collect_sorted_tuples(table.read()) == [
        (None, 7),
        ("a", 5),
        ("b", 3),
        ("c", 1),
    ]

    files_before = data_files(tmp_path)
    table.upsert_newer(updates_df, 3)
    assert data_files(tmp_path) == files_before

    table.upsert(updates_df.limit(0), 4, withdrawn=updates_df.filter("name != 'b'"))
    assert collect_sorted_tuples(table.read()) == [(None, 7), ("b", 3)]
    assert collect_sorted_tuples(table.read(before=2)) == [
        (None, 7),
        ("a", 5),
        ("b", 2),
    ]
