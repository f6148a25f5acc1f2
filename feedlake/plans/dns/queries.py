"""Lookup, reputation, geolocation and traffic analysis of stored DNS messages."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import DNS
from feedlake.functions.network import canonical_domain
from feedlake.functions.times import DAY, to_utc_date, midnight
from feedlake.models import domain_risk
from feedlake.models.client_outliers import (
    ClientBaselineModel,
    aggregate_daily_client_counts,
)
from feedlake.operators import answers, enrichment, lookups, reputation, traffic
from feedlake.operators.dedupe import dedupe_keep_first
from feedlake.plans.inputs import AS_OF, read_log, read_records, log_file_source
from feedlake.runtime.workspace import materialize, unique_folder_path
from feedlake.sources.tables import read_table
from feedlake.storage.tables import EVENT_DAY, KeyedTable
from feedlake.streaming.dns import LookupTracker, RecordHistory
from feedlake.streaming.enriched import EnrichedTable
from feedlake.streaming.floods import FloodDetector
from feedlake.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions


def _read_lookup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_keep_first(
        lookups.lookup_messages(read_log(spark, data_dir, DNS)), DNS.key
    )


def dns_pair(
    spark: SparkSession, data_dir: str, *, timeout: timedelta = lookups.TIMEOUT
) -> DataFrame:
    """Join each query to every matching response within `timeout` and compute the latency.

    The join key is client, message id, record type and domain. A retried query or a repeated
    response therefore produces multiple pairs.
    """
    return lookups.join_queries_to_responses(
        _read_lookup_messages(spark, data_dir), timeout
    )


def dns_resolution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup timeouts, failures and latency per zone and day.

    A zone is a domain's last two labels. A query's outcome is determined by its first response,
    and counts as a failure if that response has an error code.
    """
    return lookups.resolution_report(
        lookups.with_first_response(_read_lookup_messages(spark, data_dir))
    )


def dns_latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail lookup latency per record type and day.

    Each estimate is an observed latency within 0.05 percent of the target rank.
    """
    return lookups.latency_quantiles(
        lookups.with_first_response(_read_lookup_messages(spark, data_dir))
    )


def _track_lookups(
    spark: SparkSession, data_dir: str, options: StreamOptions, root: str | None
) -> LookupTracker:
    tracker = LookupTracker(spark, root or unique_folder_path(spark, "lookups"))
    tracker.start(
        log_file_source(spark, data_dir, DNS, options), options
    ).awaitTermination()
    return tracker


def dns_pair_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Pair streaming queries with their first response, regardless of arrival order.

    Returns each answered query with its response, the latency and the response code.
    """
    return _track_lookups(spark, data_dir, options, root).pairs()


def dns_unanswered(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Return streaming queries that timed out, including those still pending at end of input.

    Timeouts use event time, not arrival time: a late-arriving response whose timestamp is within
    the timeout retracts it.
    """
    tracker = _track_lookups(spark, data_dir, options, root)
    tracker.close()
    return tracker.timeouts()


def dns_flood_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    min_domains: int = traffic.FLOOD_DOMAIN_THRESHOLD,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Detect sessions in which a client queries many names in one zone, as in DNS tunneling.

    A session ends after one minute of inactivity, and is reported if it has at least `min_domains`
    distinct names.
    """
    detector = FloodDetector(
        spark, root or unique_folder_path(spark, "floods"), min_domains=min_domains
    )
    detector.start(
        log_file_source(spark, data_dir, DNS, options), options
    ).awaitTermination()
    return detector.read()


def dns_record_history_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Maintain a passive DNS history of what each name resolved to and when.

    Each record has its first-seen and last-seen times, response count and TTL range.
    """
    history = RecordHistory(spark, root or unique_folder_path(spark, "record-history"))
    history.start(
        log_file_source(spark, data_dir, DNS, options), options
    ).awaitTermination()
    return history.read()


def dns_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each domain's hourly query count.

    An hour is flagged if it has at least five queries and is more than three standard deviations
    above the mean of the previous 24 hours.
    """
    messages = read_records(spark, data_dir, DNS, "is_response", "domain", "ts")
    return traffic.detect_query_spikes(traffic.queries_with_domain(messages))


def dns_heavy_domains_approx(
    spark: SparkSession, data_dir: str, *, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Return domains with at least `share` of all queries, counted to within `error` of the total.

    Counts come from a fixed-size sketch, so the long tail of one-off names is never shuffled.
    """
    queries = traffic.queries_with_domain(read_log(spark, data_dir, DNS))
    return traffic.heavy_hitter_domains(queries, share, error)


def dns_distinct_clients_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Upsert a client sketch per zone and day, and estimate daily and weekly distinct clients.

    Distinct counts are not additive across days, but sketches can be merged. An incremental run
    therefore reads only messages on or after `since`, and loads the rest of the week from `root`.
    """
    messages = read_log(spark, data_dir, DNS)
    if since is not None:
        messages = messages.filter(F.col("ts") >= midnight(since))
    sketches = traffic.client_sketches(traffic.queries_with_domain(messages))
    path = root or unique_folder_path(spark, "client-sketches")
    table = KeyedTable(
        spark, path, sketches.schema, ["zone", "day"], {EVENT_DAY: F.col("day")}
    )
    table.upsert(sketches, table.log.next_version())
    return traffic.estimate_distinct_clients(table.read())


def domain_reputation_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to the category and score of its domain's longest rated suffix.

    Scores range from 0 (harmful) to 100 (trusted). If lists disagree, the lowest score is used.
    """
    messages = read_log(spark, data_dir, DNS)
    domains = messages.select("seq", canonical_domain("domain").alias("domain"))
    return reputation.rate_domains(
        domains, read_table(spark, data_dir, "domain_ratings")
    )


def dns_client_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clients that queried harmful domains each day, with their lowest-scoring domain.

    A domain that scores below 30 is harmful. Such lookups often come from an infected machine.
    """
    messages = read_records(
        spark, data_dir, DNS, "client", "is_response", "domain", "ts"
    )
    ratings = read_table(spark, data_dir, "domain_ratings")
    return reputation.client_risk(messages.filter("NOT is_response"), ratings)


def domain_category_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the query count, query share and client count per day and domain category."""
    messages = read_records(
        spark, data_dir, DNS, "client", "is_response", "domain", "ts"
    )
    ratings = read_table(spark, data_dir, "domain_ratings")
    return reputation.category_traffic(traffic.queries_with_domain(messages), ratings)


def domain_reputation_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domains linked to harmful ones by shared IPs, each with its nearest harmful domain.

    Harmful sites tend to share servers, so domains within a few hops of one are worth reviewing.
    """
    ratings = read_table(spark, data_dir, "domain_ratings")
    return reputation.propagate_reputation(read_log(spark, data_dir, DNS), ratings)


def ip_geolocation_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each IPv4 answer to the country of the narrowest IP range that contains it.

    Answers with an invalid or unmatched address are kept with a null country.
    """
    a_records = answers.answers_of_type(
        read_log(spark, data_dir, DNS).select("seq", "answers"), "A"
    )
    addresses = a_records.selectExpr("seq", "position", "data AS address")
    blocks = answers.build_address_blocks(read_table(spark, data_dir, "ip_ranges"))
    return answers.geolocate(addresses, "address", blocks)


def dns_enrich_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Enrich streaming messages with a domain rating and country, and append them to a table.

    Each input row is written once, without deduplication. The country comes from the first IPv4
    answer.
    """
    ratings = read_table(spark, data_dir, "domain_ratings")
    transforms = enrichment.dns_transforms(
        ratings, read_table(spark, data_dir, "ip_ranges")
    )
    messages = log_file_source(spark, data_dir, DNS, options)
    enriched = EnrichedTable(
        messages, root or unique_folder_path(spark, "enriched-dns"), transforms
    )
    enriched.start(options).awaitTermination()
    enrichment_cols = ("suffix", "category", "score", "address", "country")
    return enriched.read().select("seq", "query_id", "domain", *enrichment_cols)


def dns_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each CNAME alias to its final target and hop count, or flag it as a cycle.

    A single response contains only part of a chain, so each name's latest CNAME record is selected
    across all responses.
    """
    return answers.resolve_alias_chains(read_log(spark, data_dir, DNS))


def domain_risk_model(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Train a lexical risk model on rated zone names, and score the unrated zones in traffic.

    Held-out rated zones are also scored, and keep their `harmful` label for model evaluation.
    """
    model_path = root or unique_folder_path(spark, "domain-risk")
    labeled_zones = domain_risk.build_labeled_zones(
        read_table(spark, data_dir, "domain_ratings")
    )
    domain_risk.train_risk_model(labeled_zones.filter("NOT held_out"), model_path)
    queried_zones = domain_risk.extract_queried_zones(read_log(spark, data_dir, DNS))
    zones_to_score = labeled_zones.filter("held_out").unionByName(
        queried_zones.join(labeled_zones, "name", "left_anti"), allowMissingColumns=True
    )
    return domain_risk.score_risk(zones_to_score.drop("held_out"), model_path)


def dns_client_outlier_model(
    spark: SparkSession,
    data_dir: str,
    *,
    recent: timedelta = 3 * DAY,
    as_of: datetime = AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Fit a daily baseline per client from history, and rank clients by recent deviation from it.

    The daily features are counts of queries, distinct names, uncommon record types and failures.
    Each client is returned with its most anomalous day in the `recent` period and its top signal.
    """
    columns = ("client", "is_response", "flags", "domain", "record_type", "ts")
    daily_counts = materialize(
        aggregate_daily_client_counts(read_records(spark, data_dir, DNS, *columns))
    )
    is_recent = F.col("day") >= to_utc_date(as_of - recent)
    model = ClientBaselineModel(
        spark, root or unique_folder_path(spark, "client-model")
    )
    model.train(daily_counts.filter(~is_recent))
    return model.outliers(daily_counts.filter(is_recent))
