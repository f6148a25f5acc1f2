"""Jobs that collect, publish, consume and store the four feeds."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import ARXIV, DNS, FEEDS, GITHUB, NEWS, Feed
from feedlake.functions.times import utc_day
from feedlake.operators import enrichment, polls
from feedlake.operators.joins import join_null_safe, union_all
from feedlake.operators.profiling import profile_json_fields
from feedlake.plans.inputs import AS_OF, read_log
from feedlake.plans.reports import REPORT_METRICS, write_reports
from feedlake.runtime.parallel import parallel_map
from feedlake.runtime.sizes import repartition_if_small
from feedlake.runtime.workspace import materialize, unique_folder_path
from feedlake.sources import dns, news
from feedlake.sources.messages import decode, decode_trusted
from feedlake.sources.tables import read_table, table_path
from feedlake.sources.topics import Consumer, TopicLog
from feedlake.storage.tables import VERSION, to_struct_type
from feedlake.streaming.archive import TopicArchive
from feedlake.streaming.collectors import COLLECTORS, Collector, Quarantine
from feedlake.streaming.consumption import ConsumptionLog
from feedlake.streaming.deployment import Deployment
from feedlake.streaming.replay import Repair, repair_times, replay_rejects
from feedlake.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions


def _create_deployment(
    spark: SparkSession, root: str | None, **settings: object
) -> Deployment:
    return Deployment(
        spark, root or unique_folder_path(spark, "deployment"), **settings
    )


def _run_collector(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    collector: Collector,
    topic_name: str,
    root: str | None,
) -> DataFrame:
    """Run a collector on all raw input and read its records back from the topic."""
    deployment = _create_deployment(spark, root, topic_names={feed.name: topic_name})
    topic = deployment.topic(feed)
    quarantine = deployment.quarantine(feed, "collector")
    raw_df = read_table(spark, data_dir, collector.input_table)
    schema = collector.run(raw_df, topic, quarantine, quarantine.next_version())
    return decode_trusted(topic.read(), schema)


def arxiv_collect(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = ARXIV.topic,
    root: str | None = None,
) -> DataFrame:
    """Publish papers from raw Atom responses, and return the records read back from the topic.

    The URL prefix and version are stripped from paper ids, so all revisions share one id. Entries
    without an id or a valid timestamp are quarantined; deduplication is left to the processor.
    """
    return _run_collector(spark, data_dir, ARXIV, COLLECTORS[ARXIV], topic, root)


def github_collect(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = GITHUB.topic,
    root: str | None = None,
) -> DataFrame:
    """Publish events from all polled repositories, and return the records read back from the topic.

    Each event is flattened to its id, type, repository, user and timestamp, and keeps its payload
    as JSON. Events without a key or a valid timestamp are quarantined.
    """
    return _run_collector(spark, data_dir, GITHUB, COLLECTORS[GITHUB], topic, root)


def news_collect(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = NEWS.topic,
    root: str | None = None,
) -> DataFrame:
    """Publish articles from all polled categories, and return the records read back from the topic.

    The provider supplies no id, so a surrogate key is hashed from the URL and publication time.
    The category comes from the request, and a missing author defaults to `Unknown`.
    """
    return _run_collector(spark, data_dir, NEWS, COLLECTORS[NEWS], topic, root)


def news_source_adapter(
    spark: SparkSession,
    data_dir: str,
    *,
    provider: news.NewsProvider = news.WIRE_PROVIDER,
    topic: str = NEWS.topic,
    root: str | None = None,
) -> DataFrame:
    """Map another provider's articles to the standard schema and publish them to the news topic.

    `provider` defines the field mapping for its responses. Articles without a URL or a valid
    timestamp are quarantined.
    """
    return _run_collector(
        spark, data_dir, NEWS, _provider_collector(provider), topic, root
    )


def _provider_collector(provider: news.NewsProvider) -> Collector:
    return Collector(
        "api_responses", lambda responses: news.adapt_articles(responses, provider)
    )


def news_feed_union(
    spark: SparkSession,
    data_dir: str,
    *,
    others: Sequence[news.NewsProvider] = (news.WIRE_PROVIDER,),
) -> DataFrame:
    """Union and deduplicate articles from all news providers, listing each article's providers.

    Use this to compare an additional provider's new coverage with its overlap.
    """
    responses = read_table(spark, data_dir, "api_responses")
    collectors = {news.HEADLINES_PROVIDER.name: COLLECTORS[NEWS]} | {
        p.name: _provider_collector(p) for p in others
    }
    return news.merge_providers(
        {name: c.parse(responses) for name, c in collectors.items()}
    )


def poll_yield(
    spark: SparkSession, data_dir: str, *, feeds: Sequence[Feed] = (ARXIV, GITHUB, NEWS)
) -> DataFrame:
    """Report daily poll failures, rejects and new records, for tuning polling intervals.

    Few new records suggest polling less often; no overlap between polls suggests that records are
    being missed.
    """
    responses = read_table(spark, data_dir, "api_responses")

    def parse_entries(feed: Feed) -> DataFrame:
        return (
            COLLECTORS[feed]
            .parse(responses)
            .select(
                F.lit(feed.name).alias("feed"),
                F.col("origin")[0].alias("response_id"),
                F.col("record")[feed.key[0]].alias("record_id"),
                "reason",
            )
        )

    feed_responses = responses.filter(F.col("feed").isin([feed.name for feed in feeds]))
    return polls.poll_yield(
        feed_responses, materialize(union_all(map(parse_entries, feeds)))
    )


def dns_collect(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = DNS.topic,
    root: str | None = None,
) -> DataFrame:
    """Publish the valid captured DNS messages, and return their headers and section sizes.

    The published records also include the questions and answers. Duplicate captures are published
    once, and malformed captures are quarantined.
    """
    section_sizes = {
        "n_questions": F.array_size("questions"),
        "n_answers": F.array_size("answers"),
    }
    records = _run_collector(spark, data_dir, DNS, COLLECTORS[DNS], topic, root)
    return records.withColumns(section_sizes).drop("questions", "answers")


def _dns_section(packets: DataFrame, section: str) -> DataFrame:
    messages = dns.parse_packets(packets).filter("reason IS NULL")
    items = F.posexplode(F.col("record")[section]).alias("position", "item")
    return messages.select("record.capture_id", items).select(
        "capture_id", "position", "item.*"
    )


def dns_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions of all valid captures, with decoded names, types and classes.

    Names keep their original case and trailing dot, and special bytes are escaped.
    """
    return _dns_section(read_table(spark, data_dir, "dns_packets"), "questions")


def dns_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers of all valid captured responses as text, each with its RRset's TTL.

    Record data uses zone file format. Records are deduplicated within each response.
    """
    responses = read_table(spark, data_dir, "dns_packets").filter(
        dns.is_response_capture()
    )
    return _dns_section(responses, "answers")


def dns_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captures that are not valid DNS messages, with the reason and hex-encoded payload."""
    packets = read_table(spark, data_dir, "dns_packets")
    rejects = dns.parse_packets(packets).filter("reason IS NOT NULL")
    return rejects.selectExpr("origin[0] AS capture_id", "reason", "raw")


def reject_invalid(
    spark: SparkSession,
    data_dir: str,
    *,
    feeds: Sequence[Feed] = (GITHUB, NEWS),
    root: str | None = None,
) -> DataFrame:
    """Quarantine invalid response bodies and entries, and return them for repair.

    Each row has the response id, position (-1 for a whole body), first error and raw text.
    """
    root = root or unique_folder_path(spark, "rejects")
    responses = read_table(spark, data_dir, "api_responses")

    def quarantine_rejects(feed: Feed) -> DataFrame:
        quarantine = Quarantine(spark, f"{root}/{feed.name}")
        new_entries = quarantine.missing_from(
            COLLECTORS[feed].parse(responses), ["origin"]
        )
        quarantine.set_aside(new_entries, quarantine.next_version())
        return quarantine.read().withColumn("feed", F.lit(feed.name))

    return union_all(parallel_map(spark, quarantine_rejects, feeds)).selectExpr(
        "origin[0] AS response_id",
        "int(origin[1]) AS position",
        "feed",
        "reason",
        "raw",
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    feeds: Sequence[Feed] = (GITHUB, NEWS),
    repair: Repair = repair_times,
    as_of: datetime = AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Ingest the feeds, then repair quarantined entries and store those that pass validation.

    The default `repair` normalizes timestamps with fractional seconds or a UTC offset. Returns each
    entry's outcome. Records that are already stored count as duplicates, so replay is idempotent.
    """
    deployment = _create_deployment(spark, root, as_of=as_of)
    deployment.ingest(data_dir, feeds)

    def replay_feed(feed: Feed) -> DataFrame:
        responses = read_table(spark, data_dir, "api_responses")
        return replay_rejects(deployment, feed, responses, repair).selectExpr(
            "origin[0] AS response_id",
            "int(origin[1]) AS position",
            f"'{feed.name}' AS feed",
            "outcome",
            f"record.{feed.key[0]} AS record_id",
            "record.timestamp",
        )

    return union_all(parallel_map(spark, replay_feed, feeds))


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic messages that each feed's processor would reject, with the reason.

    This is a dry run, so a new producer's messages can be validated before a processor reads them.
    """
    messages = repartition_if_small(
        read_table(spark, data_dir, "topic_messages"), "seq"
    )
    log = messages.withColumn("arrival", F.array("seq"))

    def find_rejects(feed: Feed) -> DataFrame:
        rejects = decode(log.filter(F.col("topic") == feed.topic), feed).filter(
            "reason IS NOT NULL"
        )
        seq = F.col("arrival")[0].alias("seq")
        return rejects.select(seq, F.lit(feed.topic).alias("topic"), "reason", "raw")

    return union_all(map(find_rejects, FEEDS.values()))


def _topic_log(
    spark: SparkSession, data_dir: str, topic_name: str | None, options: StreamOptions
) -> TopicLog:
    return TopicLog(
        spark, table_path(data_dir, "topic_messages"), topic_name, options.batch_bytes
    )


def _process_topic(
    deployment: Deployment, data_dir: str, feed: Feed, topic_name: str, *hot_exprs: str
) -> DataFrame:
    """Stream a feed's topic into both tiers. Returns cold rows with `in_hot` and `hot_exprs`."""
    topic = _topic_log(deployment.spark, data_dir, topic_name, deployment.options)
    deployment.start_processor(feed, topic).awaitTermination()
    tiers = deployment.tiers(feed)
    hot_df = tiers.hot.read(deployment.as_of).selectExpr(
        *feed.key, "true AS in_hot", *hot_exprs
    )
    joined_df = join_null_safe(
        tiers.cold.read().drop(VERSION), hot_df, feed.key, "left"
    )
    return joined_df.fillna({"in_hot": False})


def arxiv_process_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = ARXIV.topic,
    start: str = "earliest",
    as_of: datetime = AS_OF,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Stream deduplicated papers into both tiers. Returns the cold rows with `in_hot`.

    The first valid message per id is kept, regardless of the paper's age. A single author given as
    a string is converted to an array.
    """
    deployment = _create_deployment(
        spark, root, start=start, as_of=as_of, options=options
    )
    return _process_topic(deployment, data_dir, ARXIV, topic)


def github_process_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = GITHUB.topic,
    start: str = "earliest",
    as_of: datetime = AS_OF,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Stream deduplicated events into both tiers. Returns the cold rows with `in_hot`.

    The first valid message per id is kept. The cold table is partitioned by date and event type.
    """
    deployment = _create_deployment(
        spark, root, start=start, as_of=as_of, options=options
    )
    return _process_topic(deployment, data_dir, GITHUB, topic)


def news_process_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = NEWS.topic,
    start: str = "earliest",
    as_of: datetime = AS_OF,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Stream deduplicated articles into both tiers. Returns the cold rows with `in_hot`.

    The first valid message per article and category is kept. The cold table is partitioned by date
    and source.
    """
    deployment = _create_deployment(
        spark, root, start=start, as_of=as_of, options=options
    )
    return _process_topic(deployment, data_dir, NEWS, topic)


def dns_process_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = DNS.topic,
    start: str = "earliest",
    as_of: datetime = AS_OF,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Stream deduplicated DNS messages into the cold tier (flattened) and the hot tier (nested).

    A flattened row has the first question's domain and type and the answers' data. Returns the cold
    rows with `in_hot` and the answer count from the hot tier.
    """
    deployment = _create_deployment(
        spark, root, start=start, as_of=as_of, options=options
    )
    return _process_topic(
        deployment, data_dir, DNS, topic, "array_size(answers) AS n_hot_answers"
    )


def all_feeds_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Ingest all feeds from raw input into both tiers, and count records per feed, day and tier.

    This wraps `Deployment.ingest` with a report. Reruns with the same `root` are incremental and
    process only new input.
    """
    deployment = _create_deployment(spark, root, as_of=as_of, options=options)
    deployment.ingest(data_dir)

    def read_tiers(feed: Feed) -> DataFrame:
        tiers = deployment.tiers(feed)
        cold_df = tiers.cold.read().selectExpr("timestamp", "false AS is_hot")
        hot_df = tiers.hot.read(as_of).selectExpr("timestamp", "true AS is_hot")
        return cold_df.unionByName(hot_df).withColumn("feed", F.lit(feed.name))

    return (
        union_all(parallel_map(spark, read_tiers, FEEDS.values()))
        .groupBy("feed", utc_day("timestamp").alias("day"))
        .agg(
            F.count_if(~F.col("is_hot")).alias("n_cold"),
            F.count_if("is_hot").alias("n_hot"),
        )
    )


def topics_to_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    paper_id: str = "2101.00000",
    as_of: datetime = AS_OF,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Ingest the paper, event and news topics, then write five reports from the stored tables.

    Reports are written to `<root>/reports`. Returns each report row as an `item` and its main
    metric.
    """
    deployment = _create_deployment(spark, root, as_of=as_of, options=options)

    def ingest_topic(feed: Feed) -> None:
        topic = _topic_log(spark, data_dir, feed.topic, options)
        deployment.start_processor(feed, topic).awaitTermination()

    def select_metric(report_name: str, report_df: DataFrame) -> DataFrame:
        key_cols, metric_col = REPORT_METRICS[report_name]
        parts = (
            F.coalesce(F.col(column).cast("string"), F.lit("(null)"))
            for column in key_cols
        )
        return report_df.select(
            F.lit(report_name).alias("report"),
            F.concat_ws("|", *parts).alias("item"),
            F.col(metric_col).cast("double").alias("value"),
        )

    parallel_map(spark, ingest_topic, (ARXIV, GITHUB, NEWS))
    reports = write_reports(
        deployment, read_table(spark, data_dir, "lexicon"), paper_id
    )
    return union_all(starmap(select_metric, reports.items()))


def topic_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] = (),
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Archive the raw messages from `topics` (all by default), and return the archive.

    `options.batch_messages` limits the size of each batch, regardless of the backlog.
    """
    root = root or unique_folder_path(spark, "topic-archive")
    consumer = Consumer(f"{root}/checkpoint", "earliest")
    messages = _topic_log(spark, data_dir, None, options).stream(consumer)
    if topics:
        messages = messages.transform(
            lambda df: df.filter(F.col("topic").isin(*topics))
        )
    archive = TopicArchive(spark, f"{root}/messages")
    archive.start(messages, consumer.checkpoint, options).awaitTermination()
    return archive.read()


def topic_consumption(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "earliest",
    started_at: datetime | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Consume all topics from the consumer's checkpoint, and return its totals per partition.

    `start` applies only to a new consumer: `earliest` replays the log, and `latest` reads messages
    appended at or after `started_at`, which defaults to the time of the first run.
    """
    root = root or unique_folder_path(spark, "consumer")
    topics = _topic_log(spark, data_dir, None, options)
    consumer = Consumer(f"{root}/checkpoint", start, started_at)
    consumption_log = ConsumptionLog(spark, f"{root}/consumed")
    consumption_log.start(topics, consumer, options).awaitTermination()
    return consumption_log.read()


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's JSON fields and types to detect new, missing and retyped fields.

    Each row includes the share of the topic's objects with that field and type, and its first-seen
    and last-seen times.
    """
    messages = repartition_if_small(
        read_table(spark, data_dir, "topic_messages"), "seq"
    )
    return profile_json_fields(messages, "message", "topic", "appended_at")


def enrich_hook_metadata(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    text_columns: Mapping[Feed, str] = {ARXIV: "abstract", NEWS: "content"},
) -> DataFrame:
    """Enrich papers and articles with the feed name, ingestion time and word count.

    Uses the processors' `enrichment.enrich` hook, so each input row produces one output row.
    """

    def enrich_feed(feed: Feed, text_col: str) -> DataFrame:
        transforms = [
            enrichment.add_feed_name(feed.name),
            enrichment.add_ingestion_time(as_of),
            enrichment.add_word_count(text_col),
        ]
        return enrichment.enrich(read_log(spark, data_dir, feed), transforms).select(
            "feed",
            "seq",
            F.col(feed.key[0]).alias("record_id"),
            "ingested_at",
            "word_count",
        )

    return union_all(
        enrich_feed(feed, text_col) for feed, text_col in text_columns.items()
    )
