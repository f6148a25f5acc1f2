"""Tests that streaming matches batch results regardless of batching, late data and failures."""

import random
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from feedlake.plans.catalog import all_jobs, equivalent_sql
from feedlake.runtime.session import temporary_settings
from feedlake.runtime.sizes import BROADCAST_SETTING
from feedlake.sources.tables import stream_table, table_file_source
from feedlake.storage.tables import VersionedTable
from feedlake.streaming import runner
from feedlake.streaming.dns import LookupTracker
from feedlake.streaming.floods import FloodDetector
from feedlake.streaming.runner import StreamOptions, run_deduplicated_batches
from tests.failures import crash_after_batch, lost_commits
from tests.roughen import split_with_late_arrivals, make_dirty_table
from tests.support import (
    assert_same_rows,
    at,
    write_input_file,
    add_write_log_columns,
    run_duckdb_query,
    await_and_count_stages,
    collect_sorted_tuples,
)

JOBS = all_jobs()
FILE_BY_FILE = StreamOptions(batch_bytes=1)


def run_with_injected_failure(spark, folder, job, table_name, failure_paths):
    """Run `job` on one input file, then on two more, failing midway through and restarting."""
    for lookup_name in ("lexicon", "repos", "domain_ratings", "ip_ranges"):
        write_input_file(folder, lookup_name, make_dirty_table("sf0.01", lookup_name))
    first_batch, *later_batches = split_with_late_arrivals(
        make_dirty_table("sf0.01", table_name), 3
    )

    def run():
        return job(spark, str(folder), options=FILE_BY_FILE, root=str(folder / "root"))

    write_input_file(folder, table_name, first_batch)
    run()
    for batch in later_batches:
        write_input_file(folder, table_name, batch)
    failure_paths.add(f"{folder}/")
    with pytest.raises(StreamingQueryException):
        run()
    return run()


def test_daily_activity_does_not_double_count_after_failure(spark, tmp_path):
    job = JOBS["daily_repo_activity_stream"]
    with lost_commits() as failure_paths:
        result = run_with_injected_failure(
            spark, tmp_path, job, "github_events", failure_paths
        )
    reference_sql = """
        SELECT CAST(timezone('UTC', ts) AS DATE) AS day, repository, count(*) AS n_events,
               CAST(coalesce(sum(CASE WHEN json_valid(payload)
                   THEN json_array_length(payload, '$.commits') END), 0) AS BIGINT) AS n_commits,
               count(DISTINCT lower(trim(login, ' '))) AS n_users
        FROM (FROM github_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1)
        GROUP BY ALL
    """
    assert_same_rows(result, run_duckdb_query(tmp_path, reference_sql))


def test_resumed_stream_keeps_lowest_seq_across_backlog_files(spark, tmp_path):
    def ingest(*duplicates):
        for seq, event_id in duplicates:
            event = {"event_id": event_id, "repository": f"copy {seq}"}
            write_input_file(
                tmp_path / "in put",
                "github_events",
                add_write_log_columns([event], seq),
            )
            time.sleep(0.01)
        job = JOBS["daily_repo_activity_stream"]
        root = str(tmp_path / "root")
        result = job(spark, str(tmp_path / "in put"), options=FILE_BY_FILE, root=root)
        return collect_sorted_tuples(result, "repository", "n_events")

    assert ingest((9, "a"), (1, "a")) == [("copy 1", 1)]
    assert ingest((19, "b"), (11, "b")) == [("copy 1", 1), ("copy 11", 1)]
    source = table_file_source(
        spark, str(tmp_path / "in put"), "github_events", batch_bytes=1
    )
    assert source.backlog(str(tmp_path / "root" / "checkpoint")) is None


def test_large_lookup_join_does_not_leak_scratch_dirs(spark, tmp_path):
    job = JOBS["github_enrich_stream"]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    write_input_file(tmp_path, "repos", make_dirty_table("sf0.01", "repos"))
    for batch in split_with_late_arrivals(
        make_dirty_table("sf0.01", "github_events"), 3
    ):
        write_input_file(tmp_path, "github_events", batch)
    dirs_before = set(checkpoint_dir.glob("feedlake/*/scratch-*"))
    with temporary_settings(spark, {BROADCAST_SETTING: "0"}):
        result = job(spark, str(tmp_path), options=FILE_BY_FILE)
    assert_same_rows(result, run_duckdb_query(tmp_path, equivalent_sql(job)))
    assert set(checkpoint_dir.glob("feedlake/*/scratch-*")) == dirs_before


class DeduplicationHarness:
    """Streams events into a table, keeping the first record for each event ID."""

    def __init__(self, spark, folder, options=runner.DEFAULT_STREAM_OPTIONS):
        self.spark = spark
        self.folder = folder
        self.options = options
        self.next_seq = 1
        self.table = VersionedTable(
            spark, str(folder / "firsts"), "seq bigint, event_id string"
        )

    def deliver(self, *event_ids, checkpoint="checkpoint"):
        write_input_file(
            self.folder,
            "github_events",
            add_write_log_columns([{"event_id": i} for i in event_ids], self.next_seq),
        )
        self.next_seq += len(event_ids)
        events_df = stream_table(self.spark, str(self.folder), "github_events")
        run_deduplicated_batches(
            events_df.select("seq", "event_id"),
            ["event_id"],
            self.table.append,
            str(self.folder / checkpoint),
            self.table,
            self.options,
        ).awaitTermination()
        return collect_sorted_tuples(self.table.read(), "seq", "event_id")


def test_dedupe_state_expires_only_after_ttl(spark, tmp_path):
    long_ttl_harness = DeduplicationHarness(
        spark, tmp_path / "long", StreamOptions(remember=timedelta(hours=1))
    )
    long_ttl_harness.deliver("a", "a")
    assert long_ttl_harness.deliver("a", "b") == [(1, "a"), (4, "b")]

    short_ttl_harness = DeduplicationHarness(
        spark, tmp_path / "short", StreamOptions(remember=timedelta(milliseconds=100))
    )
    short_ttl_harness.deliver("a", "a")
    time.sleep(0.2)
    assert short_ttl_harness.deliver("a") == [(1, "a"), (3, "a")]


def test_new_checkpoint_cannot_write_to_table_owned_by_another_stream(spark, tmp_path):
    harness = DeduplicationHarness(spark, tmp_path)
    harness.deliver("a")
    with pytest.raises(ValueError, match="written by a stream other than"):
        harness.deliver("b", checkpoint="another")


def message(query_id, seconds, is_response=False, message_id=7, domain="a.example"):
    return {
        "query_id": query_id,
        "ts": at(seconds),
        "is_response": is_response,
        "message_id": message_id,
        "domain": domain,
        "client": "c",
        "record_type": "A",
        "flags": 0,
    }


def run_dns_batch(spark, folder, job, first_seq, *messages):
    """Run `job` on synthetic DNS messages and return the number of Spark stages."""
    write_input_file(
        folder, "dns_messages", add_write_log_columns(list(messages), first_seq)
    )
    return await_and_count_stages(
        spark, job.start(stream_table(spark, str(folder), "dns_messages"))
    )


def test_pending_query_times_out_and_late_arriving_response_retracts_timeout(
    spark, tmp_path
):
    tracker = LookupTracker(spark, str(tmp_path / "root"))
    run_dns_batch(spark, tmp_path, tracker, 1, message("q", -100))
    assert collect_sorted_tuples(tracker.timeouts()) == []

    run_dns_batch(
        spark, tmp_path, tracker, 2, message("too late", 201, is_response=True)
    )
    assert collect_sorted_tuples(tracker.timeouts(), "query_id", "expired_at") == [
        ("q", at(200))
    ]

    run_dns_batch(
        spark, tmp_path, tracker, 3, message("just in time", 200, is_response=True)
    )
    assert collect_sorted_tuples(tracker.timeouts()) == []
    assert collect_sorted_tuples(tracker.pairs()) == [
        ("q", "just in time", 300_000_000, 0)
    ]


def test_lookup_tracker_does_not_recompute_stages(spark, tmp_path):
    tracker = LookupTracker(spark, str(tmp_path / "root"))
    answered = message("q", 0), message("response", 1, is_response=True)
    unanswered = message("overdue", 2), message("waiting", 900)
    assert run_dns_batch(spark, tmp_path, tracker, 1, *answered, *unanswered) <= 14
    assert collect_sorted_tuples(tracker.timeouts(), "query_id") == [("overdue",)]


def test_deadlines_are_exact_with_null_fields_and_after_replay(spark, tmp_path):
    tracker = LookupTracker(spark, str(tmp_path / "root"))
    null_field_rows = [
        message(f"{column} {is_response}", 0, is_response) | {column: None}
        for column in ("client", "domain", "record_type")
        for is_response in (False, True)
    ]
    with crash_after_batch(), pytest.raises(StreamingQueryException):
        run_dns_batch(
            spark,
            tmp_path,
            tracker,
            1,
            *null_field_rows,
            message("q", 0),
            message(None, 1, True),
        )
    # A batch containing only duplicates does not advance event time.
    run_dns_batch(spark, tmp_path, tracker, 10, message("q", 900), message(None, 900))
    run_dns_batch(spark, tmp_path, tracker, 12, message("at the deadline", 300))
    assert collect_sorted_tuples(tracker.timeouts()) == []

    run_dns_batch(spark, tmp_path, tracker, 13, message("past it", 300.000001))
    assert collect_sorted_tuples(tracker.timeouts(), "query_id") == [
        ("domain False",),
        ("record_type False",),
    ]
    pairs = collect_sorted_tuples(tracker.pairs(), "query_id", "response_id")
    assert pairs == [("client False", "client True"), ("q", None)]


def test_timeouts_are_written_exactly_once_across_restarts(spark, tmp_path):
    def ingest(first_seq, *messages):
        write_input_file(
            tmp_path, "dns_messages", add_write_log_columns(list(messages), first_seq)
        )
        JOBS["dns_unanswered"](
            spark, str(tmp_path), options=FILE_BY_FILE, root=str(tmp_path / "r")
        )
        return collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "r/timeouts")), "query_id", "withdrawn"
        )

    assert ingest(1, message("q", 0)) == [("q", False)]
    write_input_file(
        tmp_path, "dns_messages", add_write_log_columns([message("answered", 1000)], 2)
    )
    time.sleep(0.01)
    assert ingest(3, message("response", 1001, is_response=True)) == [("q", False)]


def test_sessions_merged_out_of_order_count_each_domain_once(spark, tmp_path):
    rng = random.Random(3)
    job = JOBS["dns_flood_sessions_stream"]
    for batch in range(4):
        queries = [
            message(
                f"{batch}-{n}",
                rng.randrange(-900, 900),
                domain=f"{n % 40}.zone.example",
            )
            | {"client": rng.choice("aaabc")}
            for n in rng.sample(range(1000), 70)
        ]
        write_input_file(
            tmp_path, "dns_messages", add_write_log_columns(queries, 100 * batch)
        )
    expected = run_duckdb_query(tmp_path, equivalent_sql(job))
    assert len(expected) > 3
    assert_same_rows(job(spark, str(tmp_path), options=FILE_BY_FILE), expected)


def test_late_query_merges_two_multi_day_sessions(spark, tmp_path):
    def make_queries(*hours):
        return [
            message(f"q{h}", 3600 * h, domain=f"h{h}.tunnel.example") for h in hours
        ]

    detector = FloodDetector(
        spark, str(tmp_path / "root"), timedelta(hours=12), min_domains=3
    )
    columns = ("started_at", "ended_at", "n_domains")
    run_dns_batch(
        spark, tmp_path, detector, 1, *make_queries(-48, -36, -24, -12, 12, 24, 36, 60)
    )
    assert collect_sorted_tuples(detector.read(), *columns) == [
        (at(hours=-48), at(hours=-12), 4),
        (at(hours=12), at(hours=36), 3),
    ]
    run_dns_batch(spark, tmp_path, detector, 20, *make_queries(0))
    assert collect_sorted_tuples(detector.read(), *columns) == [
        (at(hours=-48), at(hours=36), 8)
    ]


def test_flood_detector_does_not_recompute_stages(spark, tmp_path):
    detector = FloodDetector(spark, str(tmp_path / "root"), min_domains=2)
    burst = [message(name, 0, domain=f"{name}.zone.example") for name in "ab"]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            run_dns_batch(spark, tmp_path, detector, 1, *burst, message("lone", 0))
            <= 24
        )
    assert collect_sorted_tuples(detector.read(), "zone", "n_domains") == [
        ("zone.example", 2)
    ]


@pytest.mark.parametrize("min_domains", [1, 2])
def test_single_domain_sessions_count_once_with_dirty_rows_and_after_replay(
    spark, tmp_path, min_domains
):
    def make_query(query_id, seconds, subdomain):
        return message(query_id, seconds, domain=f"{subdomain}.zone.example")

    def filter_floods(*sessions):
        return [session for session in sessions if session[-1] >= min_domains]

    detector = FloodDetector(spark, str(tmp_path / "root"), min_domains=min_domains)
    columns = ("started_at", "n_queries", "n_domains")
    single_domain_rows = [
        make_query("q", 0, "a"),
        make_query(None, 1, "A"),
        make_query("r", 600, "a"),
    ]
    dirty_rows = [
        make_query(column, 2, "x") | {column: None}
        for column in ("client", "domain", "is_response", "ts")
    ]
    dirty_rows += [
        make_query("q", 2, "copy"),
        make_query(None, 2, "copy"),
        message("empty", 9, domain=""),
    ]
    with crash_after_batch(), pytest.raises(StreamingQueryException):
        run_dns_batch(spark, tmp_path, detector, 1, *single_domain_rows, *dirty_rows)
    run_dns_batch(spark, tmp_path, detector, 20)
    expected = filter_floods((at(0), 2, 1), (at(9), 1, 1), (at(600), 1, 1))
    assert collect_sorted_tuples(detector.read(), *columns) == expected

    next_batch = [
        make_query("s", -30, "b"),
        make_query("t", 660, "a"),
        make_query("r", 601, "copy"),
    ]
    run_dns_batch(spark, tmp_path, detector, 20, *next_batch)
    expected = filter_floods((at(-30), 3, 2), (at(9), 1, 1), (at(600), 2, 1))
    assert collect_sorted_tuples(detector.read(), *columns) == expected
