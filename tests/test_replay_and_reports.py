"""Tests for quarantine replay, topic archiving and reports on ingested tables."""

import json
from collections import Counter, defaultdict

from feedlake.feeds import GITHUB
from feedlake.functions.times import utc
from feedlake.plans.catalog import all_jobs
from feedlake.plans.ingestion import queries
from feedlake.plans.inputs import AS_OF
from feedlake.streaming.deployment import Deployment
from feedlake.streaming.runner import StreamOptions
from tests.support import (
    assert_same_rows,
    write_input_file,
    collect_dicts,
    sample_data_dir,
    sample_table,
    collect_sorted_tuples,
)

JOBS = all_jobs()


def make_event(event_id, created_at):
    defaults = {"repo": {"name": "r"}, "actor": {"login": "u"}}
    return {
        "id": event_id,
        "type": "T",
        "payload": {},
        "created_at": created_at,
        **defaults,
    }


def test_replay_stores_repaired_entries_once_and_rejects_invalid_entries(
    spark, tmp_path
):
    entries = [
        make_event("good", "2024-01-30T00:00:00Z"),
        make_event("good", "2024-01-30T05:00:00.5Z"),
        make_event("offset", "2024-01-30T01:00:00.999+02:00"),
        make_event("offset", "2024-01-30T09:00:00.1Z"),
        make_event(None, "2024-01-30T09:00:00.1Z"),
        make_event("impossible", "2024-02-30T00:00:00.1Z"),
        "no object",
    ]
    response = {
        "response_id": 1,
        "feed": "github",
        "status": 200,
        "body": json.dumps(entries),
    }
    write_input_file(
        tmp_path,
        "api_responses",
        [response, {**response, "response_id": 2, "body": "<html>"}],
    )

    def replay():
        root = str(tmp_path / "lake")
        result = queries.quarantine_replay(
            spark, str(tmp_path), feeds=[GITHUB], root=root
        )
        return collect_sorted_tuples(
            result, "position", "outcome", "record_id", "timestamp"
        )

    assert replay() == [
        (1, "duplicate", "good", utc(2024, 1, 30, 5)),
        (2, "stored", "offset", utc(2024, 1, 29, 23)),
        (3, "duplicate", "offset", utc(2024, 1, 30, 9)),
        *((position, "rejected", None, None) for position in (4, 5, 6)),
    ]
    assert "stored" not in [outcome for _, outcome, _, _ in replay()]
    tiers = Deployment(spark, str(tmp_path / "lake")).tiers(GITHUB)
    for tier_df in (tiers.cold.read(), tiers.hot.read(AS_OF)):
        expected = [("good", utc(2024, 1, 30)), ("offset", utc(2024, 1, 29, 23))]
        assert collect_sorted_tuples(tier_df, "event_id", "timestamp") == expected


def test_topic_archive_writes_bounded_batches_in_offset_order(spark):
    messages = sample_table("sf0.001", "topic_messages")
    options = StreamOptions(batch_messages=len(messages) // 3 + 1)
    archived = queries.topic_archive(
        spark, sample_data_dir("sf0.001"), options=options
    ).toArrow()
    assert_same_rows(archived.select(messages.column_names), messages)
    batch_sizes = Counter(archived["batch_no"].to_pylist())
    assert (
        set(batch_sizes) == {1, 2, 3}
        and max(batch_sizes.values()) <= options.batch_messages
    )
    batches_by_partition = defaultdict(list)
    for row in collect_dicts(archived.sort_by("offset_no")):
        batches_by_partition[row["topic"], row["partition_no"]].append(row["batch_no"])
    assert all(
        batch_ids == sorted(batch_ids) for batch_ids in batches_by_partition.values()
    )
