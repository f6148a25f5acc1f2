"""Input tables: one Parquet file or directory per table, read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.sources.arrivals import Arrivals

SCHEMAS = {
    "api_responses": (
        "response_id bigint, feed string, request string, lang string, status int, "
        "fetched_at timestamp, body string"
    ),
    "dns_packets": (
        "capture_id bigint, captured_at timestamp, client string, transport string, payload binary"
    ),
    "topic_messages": (
        "seq bigint, topic string, partition_no int, offset_no bigint, appended_at timestamp, "
        "message string"
    ),
    "arxiv_papers": (
        "seq bigint, id string, title string, abstract string, authors array<string>, "
        "category string, ts timestamp, stored_at timestamp, tier string"
    ),
    "github_events": (
        "seq bigint, event_id string, event_type string, repository string, login string, "
        "payload string, ts timestamp, stored_at timestamp, tier string"
    ),
    "news_articles": (
        "seq bigint, article_id string, title string, content string, source string, "
        "author string, category string, url string, lang string, ts timestamp, "
        "stored_at timestamp, tier string"
    ),
    "dns_messages": (
        "seq bigint, query_id string, client string, is_response boolean, message_id bigint, "
        "flags int, domain string, record_type string, "
        "answers array<struct<name: string, type: string, ttl: bigint, data: string>>, "
        "ts timestamp, stored_at timestamp, tier string"
    ),
    "metric_samples": "metric string, labels map<string, string>, ts timestamp, value double",
    "repos": "repository string, lang string, stars bigint, watched boolean",
    "domain_ratings": "suffix string, category string, score int",
    "ip_ranges": "range_id bigint, ip_from bigint, ip_to bigint, country string",
    "lexicon": "term string, weight int, category string, is_stop boolean",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    return table_file_source(spark, data_dir, name, batch_bytes).stream()


def table_file_source(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> Arrivals:
    return Arrivals(spark, table_path(data_dir, name), SCHEMAS[name], batch_bytes)
