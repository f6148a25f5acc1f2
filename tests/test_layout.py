import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise
from statistics import mean

import pytest
from pyspark.sql import functions as F

from feedlake.feeds import ARXIV
from feedlake.functions.times import date_parts
from feedlake.plans.lifecycle import queries as lifecycle
from feedlake.sources.tables import read_table
from feedlake.storage import layout
from tests.roughen import make_dirty_table
from tests.support import (
    assert_same_rows,
    at,
    write_input_file,
    add_write_log_columns,
    collect_dicts,
    sample_data_dir,
    sample_table,
    create_df,
    collect_sorted_tuples,
)


def group_rows(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return list(groups.values())


@pytest.mark.parametrize("rows_per_file", [layout.ROWS_PER_FILE, 500, 100])
def test_compaction_writes_bounded_number_of_sorted_files_per_day(
    spark, tmp_path, rows_per_file
):
    messages = make_dirty_table("sf0.01", "dns_messages").to_pylist()
    for message in messages[::3]:
        message.update(domain="busy.example", record_type="A")
    write_input_file(tmp_path, "dns_messages", messages)
    rows = collect_dicts(
        lifecycle.compact_and_cluster(spark, str(tmp_path), rows_per_file=rows_per_file)
    )

    def sort_key(row):
        return [
            (row[name] is not None, row[name] or "")
            for name in ("domain", "record_type")
        ]

    assert sorted(row["seq"] for row in rows) == sorted(
        message["seq"] for message in messages
    )
    assert all(
        len({row["day"] for row in file_rows}) == 1
        for file_rows in group_rows(rows, "file")
    )
    for day_rows in group_rows(rows, "day"):
        ordered_rows = sorted(day_rows, key=lambda row: row["position"])
        keys_per_file = [
            list(map(sort_key, file_rows))
            for file_rows in group_rows(ordered_rows, "file")
        ]
        assert len(keys_per_file) <= 2 * math.ceil(len(day_rows) / rows_per_file)
        assert all(
            len(keys) <= rows_per_file and keys == sorted(keys)
            for keys in keys_per_file
        )
        key_ranges = sorted((keys[0], keys[-1]) for keys in keys_per_file)
        assert all(
            previous[1] <= current[0] for previous, current in pairwise(key_ranges)
        )


def test_compaction_preserves_columns_when_sorting_by_expressions(spark, tmp_path):
    papers_df = read_table(spark, sample_data_dir("sf0.001"), "arxiv_papers")
    table = layout.compact(
        papers_df, str(tmp_path / "new"), date_parts("ts"), ARXIV.cluster_by
    )
    assert_same_rows(table.read(), papers_df)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_zordered_files_have_narrow_min_max_ranges_on_both_columns(spark, scale):
    result = lifecycle.zorder_rewrite(spark, sample_data_dir(scale)).toArrow()
    columns = ["seq", "repository", "ts"]
    assert_same_rows(
        result.select(columns), sample_table(scale, "github_events").select(columns)
    )
    rows = collect_dicts(result)
    files = group_rows(rows, "file")
    assert len(files) <= 64 and max(map(len, files)) <= len(rows) / 10
    for column in ("repository", "ts"):
        sorted_values = sorted(row[column] for row in rows if row[column] is not None)
        values_per_file = (
            [row[column] for row in file_rows if row[column] is not None]
            for file_rows in files
        )
        rank_spans = [
            bisect_right(sorted_values, max(v)) - bisect_left(sorted_values, min(v))
            for v in values_per_file
            if v
        ]
        assert mean(rank_spans) <= 0.4 * len(rows)


def test_segments_roll_over_by_day_and_size_and_may_skip_numbers(spark):
    rows = [
        (1, 4, at(0)),
        (2, 6, at(0)),
        (3, 25, at(0)),
        (4, 0, at(days=1)),
        (5, 1, at(0)),
    ]
    df = create_df(spark, "seq bigint, size int, stored_at timestamp", rows)
    segmented_df = layout.assign_segments(df, F.col("size"), limit=10)
    assert collect_sorted_tuples(segmented_df, "seq", "segment") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 0),
        (5, 3),
    ]


def test_segments_can_be_read_independently(spark, tmp_path):
    write_input_file(
        tmp_path, "github_events", add_write_log_columns([{"payload": "é" * 3}] * 3)
    )
    lifecycle.rollover_segments(
        spark, str(tmp_path), limit=12, root=str(tmp_path / "out")
    )
    second_segment_df = spark.read.parquet(
        str(tmp_path / "out" / "day=2024-01-25" / "segment=1")
    )
    assert collect_sorted_tuples(second_segment_df, "seq") == [(3,)]
