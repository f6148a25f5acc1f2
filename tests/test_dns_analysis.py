"""Tests for DNS query/response matching, reputation, geolocation and approximate aggregates."""

import ipaddress
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feedlake.operators import answers, lookups, reputation, traffic
from feedlake.plans.dns import queries
from tests.support import (
    START,
    at,
    write_input_file,
    add_write_log_columns,
    collect_dicts,
    create_df,
    collect_sorted_tuples,
)


def write_dns_messages(data_dir, rows):
    defaults = {"is_response": False, "message_id": 1, "flags": 0, "record_type": "A"}
    messages = [{**defaults, "query_id": str(n), **row} for n, row in enumerate(rows)]
    write_input_file(data_dir, "dns_messages", add_write_log_columns(messages))
    return str(data_dir)


def test_responses_match_0_to_300_seconds_after_query_inclusive(spark, tmp_path):
    response = {"is_response": True, "domain": "A.example."}
    rows = [
        {"query_id": "q", "domain": "a.example", "ts": at(-1)},
        *({**response, "ts": at(delay - 1)} for delay in (-1e-6, 0, 300, 300 + 1e-6)),
        {**response, "client": "another"},
        {"domain": None},
        {**response, "domain": None},
    ]
    pairs_df = queries.dns_pair(spark, write_dns_messages(tmp_path, rows))
    assert collect_sorted_tuples(pairs_df, "query_id", "latency_us") == [
        ("q", 0),
        ("q", 300_000_000),
    ]


def test_reputation_prefers_longest_label_suffix_then_lowest_score(spark):
    ratings = [
        ("example", "any", 90),
        ("B.example.", "z", 20),
        ("b.example", "a", None),
    ]
    ratings += [("b.example", None, 20), ("a.b.c.d.e.f.g.h.i.example", "deep", 1)]
    domains = [
        "a.b.example",
        "ab.example",
        "example.org",
        "x.a.b.c.d.e.f.g.h.i.example",
        None,
    ]
    rated_df = reputation.rate_domains(
        create_df(spark, "place int, domain string", list(enumerate(domains))),
        create_df(spark, "suffix string, category string, score int", ratings),
    )
    categories = [
        category for _, category in collect_sorted_tuples(rated_df, "place", "category")
    ]
    assert categories == ["z", "any", None, "deep", None]


def test_geolocation_selects_narrowest_overlapping_range(spark):
    rng = random.Random(3)
    starts = [rng.randrange(2**26) for _ in range(60)]
    spans = [(start, start + int(2 ** rng.uniform(0, 27)) - 1) for start in starts]
    spans += [spans[0], (50, 40), (-5, 3), (2**31, 2**40), (-(2**63), 2**30)]
    ranges = [(range_id, low, high, "X") for range_id, (low, high) in enumerate(spans)]
    boundary_ips = {
        bound + delta for span in spans for bound in span for delta in (-1, 0, 1)
    }
    ips = sorted(ip for ip in boundary_ips | {0, 2**32 - 1} if 0 <= ip < 2**32)

    def find_narrowest_range(ip):
        matches = [
            (high - low, range_id)
            for range_id, low, high, _ in ranges
            if low <= ip <= high
        ]
        return min(matches)[1] if matches else None

    schema = "range_id bigint, ip_from bigint, ip_to bigint, country string"
    addresses = [(ip, str(ipaddress.IPv4Address(ip))) for ip in ips]
    geolocated_df = answers.geolocate(
        create_df(spark, "wanted bigint, address string", addresses),
        "address",
        answers.build_address_blocks(create_df(spark, schema, ranges)),
    )
    assert collect_sorted_tuples(geolocated_df, "wanted", "range_id") == [
        (ip, find_narrowest_range(ip)) for ip in ips
    ]


def test_query_spike_must_strictly_exceed_threshold(spark):
    # Counts that alternate between 0 and 4 have a mean of 2 and a standard deviation of 2.
    baseline = [hour for hour in range(0, 24, 2) for _ in range(4)]
    query_hours = {
        "tie": baseline + [24] * 8,
        "surge": baseline + [24] * 9,
        "too early": [23] * 50,
    }
    rows = [
        (domain, at(hours=hour))
        for domain in query_hours
        for hour in query_hours[domain]
    ]
    spikes_df = traffic.detect_query_spikes(
        create_df(spark, "domain string, ts timestamp", rows)
    )
    assert collect_sorted_tuples(spikes_df) == [("surge", at(hours=24), 9, 2.0, 2.0)]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_id = F.floor(F.pow(1000, F.rand(seed=1)))
    domain = (
        F.when(F.col("id") % 2 == 0, skewed_id).otherwise(-F.col("id")).cast("string")
    )
    queries_df = spark.range(400_000, numPartitions=4).select(domain.alias("domain"))
    counts = Counter(queries_df.toArrow()["domain"].to_pylist())
    total = counts.total()
    heavy_hitters = {
        row["domain"]: row
        for row in collect_dicts(traffic.heavy_hitter_domains(queries_df))
    }
    assert {name for name, n in counts.items() if n >= 0.002 * total} <= set(
        heavy_hitters
    )
    for name, row in heavy_hitters.items():
        assert counts[name] >= 0.001 * total and row["n_total"] == total
        assert abs(row["n_queries"] - counts[name]) <= 0.0005 * total


def test_distinct_clients_are_estimated_per_day_and_rolling_week(spark, tmp_path):
    rng = random.Random(4)
    clients_by_day = defaultdict(set)
    rows = [{"domain": "x.example", "client": None}, {"domain": None, "client": "c"}]
    for day, size in {0: 9000, 1: 3, 6: 5000, 7: 1, 20: 40}.items():
        for client in ["", *(str(rng.randrange(20_000)) for _ in range(size))]:
            rows.append(
                {"domain": f"h{day}.X.example.", "client": client, "ts": at(days=day)}
            )
            clients_by_day[day].add(client)
    estimates = collect_dicts(
        queries.dns_distinct_clients_approx(spark, write_dns_messages(tmp_path, rows))
    )
    assert [row["zone"] for row in estimates] == ["x.example"] * len(clients_by_day)
    for row in estimates:
        day = (row["day"] - START.date()).days
        weekly_clients = set().union(
            *(
                clients_by_day.get(window_day, ())
                for window_day in range(day - 6, day + 1)
            )
        )
        for column, exact in {
            "clients_day": len(clients_by_day[day]),
            "clients_7d": len(weekly_clients),
        }.items():
            assert abs(row[column] - exact) <= 0.05 * exact


def test_weekly_estimate_requires_only_stored_sketches(spark, tmp_path):
    def run(day, clients):
        rows = [
            {"domain": "x.example", "client": client, "ts": at(days=day)}
            for client in clients
        ]
        data_dir = write_dns_messages(tmp_path / str(day), rows)
        root = str(tmp_path / "sketches")
        since = at(days=day).date()
        return queries.dns_distinct_clients_approx(
            spark, data_dir, since=since, root=root
        )

    run(0, "abc")
    assert collect_sorted_tuples(run(1, "cd"), "day", "clients_day", "clients_7d") == [
        (at(days=0).date(), 3, 3),
        (at(days=1).date(), 2, 4),
    ]


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark):
    latencies_df = spark.range(50_000, numPartitions=4).select(
        F.when(F.col("id") < 3, "MX").otherwise("A").alias("record_type"),
        F.lit(START).alias("ts"),
        F.exp(F.rand(seed=2) * 19).cast("bigint").alias("latency_us"),
    )
    observed = collect_sorted_tuples(latencies_df, "record_type", "latency_us")
    estimates = collect_dicts(lookups.latency_quantiles(latencies_df))
    assert len(estimates) == 2
    for row in estimates:
        sorted_latencies = [
            latency
            for record_type, latency in observed
            if record_type == row["record_type"]
        ]
        assert row["n_answered"] == len(sorted_latencies)
        for percentile in (50, 95, 99):
            low, high = (
                (percentile + error) / 100 * len(sorted_latencies)
                for error in (-0.5, 0.5)
            )
            assert (
                row[f"p{percentile}_us"]
                in sorted_latencies[max(math.floor(low), 1) - 1 : math.ceil(high)]
            )
