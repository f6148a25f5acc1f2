"""End-to-end tests for collectors and processors, using synthetic valid and malformed messages."""

import json
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedlake.feeds import ARXIV, DNS, FEEDS, GITHUB, NEWS
from feedlake.operators.enrichment import add_word_count
from feedlake.plans.ingestion.queries import all_feeds_end_to_end, topic_consumption
from feedlake.plans.inputs import AS_OF
from feedlake.runtime.retry import RetryPolicy, WriteRefused
from feedlake.sources.tables import read_table
from feedlake.sources.topics import Consumer, from_kafka_rows
from feedlake.streaming.collectors import COLLECTORS
from feedlake.streaming.deployment import Deployment
from feedlake.streaming.runner import StreamOptions
from tests.failures import crash_after_batch, lose_one_commit
from tests.support import (
    START,
    at,
    data_files,
    write_input_file,
    collect_dicts,
    sample_table,
    await_and_count_stages,
    create_df,
    collect_sorted_tuples,
)

DATE_FIELDS = {
    "timestamp": "2024-01-25T00:00:00",
    "year": 2024,
    "month": "1",
    "day": 25,
}
PAPER = {
    "id": "p",
    "title": "T",
    "abstract": "a b",
    "authors": "Li",
    "category": None,
    **DATE_FIELDS,
}


@pytest.fixture
def deployment(spark, tmp_path):
    return Deployment(spark, str(tmp_path), as_of=AS_OF, restarts=RetryPolicy(1, 0))


def publish(deployment, feed, version, *messages):
    payloads = [m if isinstance(m, str | None) else json.dumps(m) for m in messages]
    rows = [([index], payload) for index, payload in enumerate(payloads)]
    schema = "origin array<bigint>, message string"
    deployment.topic(feed).publish(create_df(deployment.spark, schema, rows), version)


def expected_days(spark, data_dir, feed):
    """Count records per day in plain Python, keeping the first valid record for each key."""
    collector = COLLECTORS[feed]
    entries = collect_dicts(
        collector.parse(read_table(spark, data_dir, collector.input_table))
    )
    day_by_key = {}
    for entry in sorted(entries, key=lambda entry: entry["origin"]):
        record = entry["record"]
        if entry["reason"] is None and record[feed.key[0]] is not None:
            day = date(record["year"], record["month"], record["day"])
            day_by_key.setdefault(tuple(record[name] for name in feed.key), day)
    return Counter(day_by_key.values())


def test_all_feeds_write_to_both_tiers_exactly_once_after_crash(spark, tmp_path):
    def run():
        return collect_sorted_tuples(
            all_feeds_end_to_end(spark, str(tmp_path), root=str(tmp_path / "root"))
        )

    tables = {
        name: sample_table("sf0.01", name) for name in ("api_responses", "dns_packets")
    }
    tables["api_responses"] = tables["api_responses"].sort_by("response_id")
    for name, table in tables.items():
        write_input_file(tmp_path, name, table[: len(table) * 2 // 3])
    with lose_one_commit("dns_recent"), pytest.raises(StreamingQueryException):
        run()
    for name, table in tables.items():
        write_input_file(tmp_path, name, table[len(table) // 2 :])

    expected = sorted(
        (feed.name, day, count, count if day >= date(2024, 1, 21) else 0)
        for feed in FEEDS.values()
        for day, count in expected_days(spark, str(tmp_path), feed).items()
    )
    assert run() == expected
    files_before_rerun = data_files(tmp_path)
    assert run() == expected
    assert data_files(tmp_path) == files_before_rerun


def test_ingestion_runs_no_extra_stages_for_caching(spark, deployment, tmp_path):
    write_input_file(
        tmp_path, "api_responses", sample_table("sf0.001", "api_responses")
    )
    # One stage each to repartition, parse, quarantine and publish.
    assert (
        await_and_count_stages(spark, deployment.start_collector(ARXIV, str(tmp_path)))
        == 4
    )
    # Three stages to deduplicate, one to quarantine and two for each tier.
    assert await_and_count_stages(spark, deployment.start_processor(ARXIV)) == 8


def test_replaying_written_batch_restores_deduplication_state(spark, deployment):
    publish(deployment, ARXIV, 1, PAPER, None)
    with crash_after_batch(), pytest.raises(StreamingQueryException):
        deployment.process([ARXIV])
    assert await_and_count_stages(spark, deployment.start_processor(ARXIV)) > 0
    publish(deployment, ARXIV, 2, {**PAPER, "title": "again"}, {**PAPER, "id": "q"})
    deployment.process([ARXIV])
    assert collect_sorted_tuples(
        deployment.tiers(ARXIV).cold.read(), "id", "title"
    ) == [("p", "T"), ("q", "T")]
    assert deployment.quarantine(ARXIV, "processor").read().count() == 1


def test_flattened_response_skips_nulls_and_keeps_empty_strings(deployment):
    cases = [
        (None, None),
        ("no list", None),
        ([], None),
        ([None, {}, {"data": None}], None),
        ([{"data": ""}], ""),
        ([{"data": "b"}, None, {"data": ""}, {"data": None}, {"data": "a"}], "b,,a"),
    ]
    messages = [
        {"query_id": n, "answers": answers, **DATE_FIELDS}
        for n, (answers, _) in enumerate(cases)
    ]
    publish(deployment, DNS, 1, *messages, *messages, {"query_id": None, **DATE_FIELDS})
    deployment.process([DNS])
    stored_rows = collect_sorted_tuples(
        deployment.tiers(DNS).cold.read(), "query_id", "response"
    )
    assert stored_rows == [(str(n), response) for n, (_, response) in enumerate(cases)]


def test_invalid_messages_are_quarantined_and_do_not_displace_valid_records(deployment):
    bad_timestamp = {**PAPER, "title": "invalid", "timestamp": "soon"}
    invalid_messages = [
        bad_timestamp,
        bad_timestamp,
        {**PAPER, "id": None},
        {"id": "p"},
        "[]",
        '{"id": ',
        None,
    ]
    publish(
        deployment, ARXIV, 1, *invalid_messages, PAPER, {**PAPER, "title": "second"}
    )
    deployment.process([ARXIV])
    stored_df = deployment.tiers(ARXIV).cold.read()
    assert collect_sorted_tuples(stored_df, "title", "authors", "month") == [
        ("T", ["Li"], 1)
    ]
    rejects = collect_sorted_tuples(
        deployment.quarantine(ARXIV, "processor").read(), "origin", "reason"
    )
    expected_reasons = (
        "bad_time bad_time null_id missing_key not_object bad_json bad_json".split()
    )
    assert [reason for _, reason in rejects] == expected_reasons


def test_source_partition_values_round_trip_and_old_records_skip_hot_tier(
    deployment, tmp_path
):
    sources = [
        "a/b:c=%20",
        "Ünï 塔",
        "x" * 400,
        "__HIVE_DEFAULT_PARTITION__",
        "007",
        " ",
    ]
    article = (
        dict.fromkeys(["title", "content", "author", "category", "url"]) | DATE_FIELDS
    )
    articles = [
        {**article, "article_id": n, "source": s} for n, s in enumerate([*sources, ""])
    ]
    articles[0]["timestamp"] = "2020-02-03T04:05:06Z"
    publish(deployment, NEWS, 1, *articles)
    deployment.process([NEWS])
    tiers = deployment.tiers(NEWS)
    expected = [
        (str(article_id), source) for article_id, source in enumerate([*sources, None])
    ]
    assert collect_sorted_tuples(tiers.cold.read(), "article_id", "source") == expected
    assert (
        collect_sorted_tuples(tiers.hot.read(AS_OF), "article_id", "source")
        == expected[1:]
    )
    partition_dir = tmp_path / "news_historical/year=2020/month=2/day=3"
    assert list(partition_dir.glob("source=*/*/*/*.snappy.parquet"))


def test_enrichment_can_be_added_to_running_deployment(deployment):
    publish(deployment, ARXIV, 1, {**PAPER, "id": "before"})
    deployment.process([ARXIV])
    enriched = replace(deployment, transforms={"arxiv": [add_word_count("abstract")]})
    publish(enriched, ARXIV, 2, {**PAPER, "id": "since"})
    enriched.process([ARXIV])
    tiers = enriched.tiers(ARXIV)
    for df in (tiers.cold.read(), tiers.hot.read(AS_OF)):
        assert collect_sorted_tuples(df, "id", "word_count") == [
            ("before", None),
            ("since", 2),
        ]


def test_transform_error_fails_job(deployment):
    def failing_transform(df):
        return df.withColumn("title", F.raise_error("no titles today").cast("string"))

    publish(deployment, ARXIV, 1, PAPER)
    with pytest.raises(StreamingQueryException, match="no titles today"):
        replace(deployment, transforms={"arxiv": [failing_transform]}).process([ARXIV])


def test_continuous_jobs_restart_on_retryable_error_and_all_stop_on_fatal_error(
    spark, deployment
):
    errors = [WriteRefused("busy"), ValueError("broken for good")]

    def failing_sink(records, version):
        raise errors.pop(0)

    publish(deployment, ARXIV, 1, PAPER)
    options = StreamOptions(every=timedelta(seconds=1))
    with pytest.raises(StreamingQueryException, match="broken for good"):
        replace(deployment, options=options, sinks={"arxiv": [failing_sink]}).process(
            [ARXIV, GITHUB]
        )
    assert spark.streams.active == []
    assert collect_sorted_tuples(deployment.tiers(ARXIV).cold.read(), "id") == [("p",)]


def test_starting_from_latest_skips_messages_published_before_first_run(deployment):
    from_latest = replace(deployment, start="latest")
    publish(from_latest, ARXIV, 1, {**PAPER, "id": "before"})
    from_latest.process([ARXIV])
    publish(from_latest, ARXIV, 2, {**PAPER, "id": "while stopped"})
    from_latest.process([ARXIV])
    assert collect_sorted_tuples(from_latest.tiers(ARXIV).cold.read(), "id") == [
        ("while stopped",)
    ]


def test_resumed_consumer_ignores_start_position(spark, tmp_path):
    def publish_and_consume(offset, **start_options):
        metadata = {"seq": offset, "topic": "t", "partition_no": 0, "offset_no": offset}
        write_input_file(
            tmp_path,
            "topic_messages",
            [{**metadata, "appended_at": at(offset), "message": "é"}],
        )
        stats_df = topic_consumption(
            spark, str(tmp_path), root=str(tmp_path / "root"), **start_options
        )
        return collect_sorted_tuples(
            stats_df, "n_messages", "first_offset", "last_offset", "n_bytes"
        )

    assert publish_and_consume(1, start="latest", started_at=at(2)) == []
    assert publish_and_consume(2, start="latest", started_at=datetime.now(UTC)) == [
        (1, 2, 2, 2)
    ]


def test_kafka_rows_are_ordered_by_time_partition_and_offset(spark):
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    [row] = collect_dicts(
        from_kafka_rows(create_df(spark, schema, [("t", 3, 9, START, "é".encode())]))
    )
    assert (row["message"], row["arrival"]) == (
        "é",
        [int(START.timestamp()) * 10**6, 3, 9],
    )


def test_batch_limit_sets_kafka_max_offsets_per_trigger(deployment):
    rate_limited = replace(
        deployment, kafka_servers="queue", options=StreamOptions(batch_messages=500)
    )
    assert (
        rate_limited.topic(ARXIV).reader_options(Consumer("unused"))[
            "maxOffsetsPerTrigger"
        ]
        == "500"
    )


def test_batch_limit_applies_to_file_based_topic(deployment):
    rate_limited = replace(deployment, options=StreamOptions(batch_messages=2))
    publish(rate_limited, ARXIV, 1, *({**PAPER, "id": paper_id} for paper_id in "abac"))
    rate_limited.process([ARXIV])
    stored_df = (
        rate_limited.tiers(ARXIV).cold.read().selectExpr("id", "version div 1000000")
    )
    assert collect_sorted_tuples(stored_df) == [("a", 1), ("b", 1), ("c", 2)]


def test_new_consumer_does_not_replay_expired_messages(deployment, tmp_path):
    publish(deployment, ARXIV, 1, {**PAPER, "id": "expired"})
    future_deployment = replace(deployment, as_of=datetime.now(UTC) + timedelta(days=7))
    assert future_deployment.expire(ARXIV) == [f"{tmp_path}/topics/arxiv_raw/version=1"]
    publish(deployment, ARXIV, 2, {**PAPER, "id": "kept"})
    deployment.process([ARXIV])
    assert collect_sorted_tuples(deployment.tiers(ARXIV).cold.read(), "id") == [
        ("kept",)
    ]
