"""Tests for operator correctness and task balance under skew: one key holds a third of the rows."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake.operators import dedupe, joins, lookups, ranking
from feedlake.runtime.session import temporary_settings
from feedlake.runtime.sizes import BROADCAST_SETTING
from tests.support import (
    assert_same_rows,
    at,
    get_query_plan,
    create_df,
    collect_sorted_tuples,
)

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    key = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 2000 END")
    return spark.range(N_ROWS, numPartitions=8).select(
        key.alias("key"), F.col("id").alias("seq")
    )


@pytest.fixture
def nothing_fits(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    settings = {
        BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_keeps_hot_key_distributed(spark, skewed, nothing_fits, how):
    lookup_df = spark.range(0, 2000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], how)
    result = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert max(Counter(result["task"].to_pylist()).values()) < N_ROWS / 6
    assert_same_rows(result.drop_columns("task"), skewed.join(lookup_df, "key", how))


def test_group_totals_match_window_sum_including_null_keys(skewed, nothing_fits):
    expected = skewed.selectExpr("*", "sum(seq) OVER (PARTITION BY key) AS total")
    assert_same_rows(
        joins.with_group_totals(skewed, ["key"], total=F.sum("seq")), expected
    )


def test_dedupe_uses_partial_aggregation_before_shuffle(skewed):
    deduped_df = dedupe.dedupe_with_counts(skewed, ["key"])
    assert "partial_min_by" in get_query_plan(deduped_df)
    agg_exprs = (F.min("seq").alias("seq"), F.count("*").alias("n_copies"))
    assert_same_rows(deduped_df, skewed.groupBy("key").agg(*agg_exprs))
    assert_same_rows(dedupe.dedupe_with_counts(deduped_df, ["key"]), deduped_df)


def test_dedupe_drops_key_when_first_record_fails_filter(skewed):
    skewed = skewed.fillna({"key": -1})
    predicate = F.col("seq") > 1000
    expected = dedupe.dedupe_keep_first(skewed, ["key"]).filter(predicate)
    filtered_df = dedupe.dedupe_keep_first_where(skewed, ["key"], predicate)
    assert_same_rows(filtered_df.select("key", "seq"), expected)


def test_top_per_group_uses_partial_window_group_limit(skewed):
    top_df = ranking.top_per_group(skewed, ["key"], [F.desc("seq")], 2)
    assert "Partial" in get_query_plan(top_df) and "WindowGroupLimit" in get_query_plan(
        top_df
    )
    assert collect_sorted_tuples(top_df.filter("key = 0"), "rank", "seq") == [
        (1, N_ROWS - 3),
        (2, N_ROWS - 6),
    ]


def test_global_rank_uses_multiple_partitions(skewed, nothing_fits):
    ranked_df = ranking.with_global_rank(skewed, [F.desc("seq")])
    assert ranked_df.filter(F.col("rank") == N_ROWS - F.col("seq")).count() == N_ROWS
    assert len(ranked_df.inputFiles()) > 4


def test_pagination_preserves_global_ranks(skewed):
    page_df = ranking.top_rows(skewed, ["seq"], k=2, offset=3)
    assert collect_sorted_tuples(page_df, "rank", "seq") == [(4, 3), (5, 4)]


def test_percentiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randrange(-(10**9), 10**9) for _ in range(700)] + [5] * 300,
        "narrow": [rng.randrange(10) for _ in range(99)],
        None: [-1],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    percentiles = (0, 50, 95, 100)
    df = create_df(spark, "name string, value bigint", rows)
    result = collect_sorted_tuples(
        ranking.exact_percentiles(df, ["name"], "value", percentiles)
    )
    assert {name: actual for name, *actual in result} == {
        name: [
            sorted(values)[max(math.ceil(p * len(values) / 100), 1) - 1]
            for p in percentiles
        ]
        for name, values in groups.items()
    }


def test_retry_storm_is_matched_without_join(spark):
    retries_df = spark.range(N_ROWS).select(
        F.col("id").alias("seq"),
        *(F.lit("same").alias(name) for name in lookups.LOOKUP_KEY),
        (F.col("id") % 2 == 1).alias("is_response"),
        F.timestamp_millis(F.unix_millis(F.lit(at(0))) + F.col("id") * 100).alias("ts"),
    )
    matched_df = lookups.with_first_response(retries_df)
    assert "Join" not in get_query_plan(matched_df)
    assert collect_sorted_tuples(matched_df.groupBy("latency_us").count()) == [
        (100_000, N_ROWS // 2)
    ]


def test_splitting_skewed_time_bucket_preserves_matches(spark, monkeypatch):
    rng = random.Random(0)
    time_offsets = [0.0] * 100 + [rng.uniform(-3, 3) for _ in range(200)]
    time_offsets += [rng.uniform(-2000, 2000) for _ in range(10)]
    rows = [
        (seq, client, 7, "A", domain, rng.random() < 0.2, at(rng.choice(time_offsets)))
        for seq in range(3000)
        for client, domain in rng.choices(
            [(None, "a"), ("c", "a"), ("c", None)], [9, 1, 1]
        )
    ]
    key_schema = "client string, message_id bigint, record_type string, domain string"
    messages_df = create_df(
        spark, f"seq bigint, {key_schema}, is_response boolean, ts timestamp", rows
    )
    expected = lookups.with_first_response(messages_df)
    monkeypatch.setattr(lookups, "TASK_BYTES", -1)
    monkeypatch.setattr(lookups, "_STORM_MESSAGES", 500)
    split_df = lookups.with_first_response(messages_df)
    assert "Union" in get_query_plan(split_df) and split_df.columns == expected.columns
    select_exprs = "seq", "client", "domain", "response.seq AS answer", "latency_us"
    assert_same_rows(
        split_df.selectExpr(*select_exprs), expected.selectExpr(*select_exprs)
    )
