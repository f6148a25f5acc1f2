"""Exact-match lookups, facets and ranked search over recent records."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import ARXIV, DNS, GITHUB, HOT_RETENTION, NEWS, Feed
from feedlake.functions.times import in_time_range, utc
from feedlake.operators import audits, search
from feedlake.operators.joins import union_all
from feedlake.operators.terms import term_positions
from feedlake.plans.inputs import AS_OF, read_log, read_records, log_file_source
from feedlake.runtime.parallel import parallel_map
from feedlake.runtime.workspace import materialize, unique_folder_path
from feedlake.sources.tables import read_table
from feedlake.streaming.articles import SearchIndex
from feedlake.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions

#: The field and value to look up in each feed.
LOOKUPS = {
    ARXIV: ("authors", "Ilvane Dorquessi"),
    GITHUB: ("repository", "orvalix/tensil"),
    NEWS: ("author", "Unknown"),
    DNS: ("domain", "api.veldrano.example"),
}

FACETS = {
    ARXIV: ("category",),
    GITHUB: ("event_type",),
    NEWS: ("source", "category"),
    DNS: ("record_type",),
}

#: Maps each search name to its payload path, value to match and facet paths.
PAYLOAD_SEARCHES = {
    "merged": ("pull_request.merged", "true", ("pull_request.base.ref", "number")),
    "bugs": ("issue.labels", "bug", ("action", "issue.labels")),
    "main": ("ref", "refs/heads/main", ("commits.distinct", "forced")),
}


def keyword_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    lookups: Mapping[Feed, tuple[str, str]] = LOOKUPS,
    start: datetime = utc(2024, 1, 22),
    end: datetime = AS_OF,
) -> DataFrame:
    """Return hot-tier rows in a time range where a field exactly matches the lookup value.

    An array matches if any element does. `start` is inclusive and `end` is exclusive. Results are
    not deduplicated.
    """

    def find_matches(feed: Feed) -> DataFrame:
        hot_rows = read_log(spark, data_dir, feed).filter(audits.in_tier("hot"))
        return search.lookup(
            hot_rows.filter(in_time_range("ts", start, end)), *lookups[feed]
        ).select(
            F.lit(feed.name).alias("feed"),
            "seq",
            F.col(feed.key[0]).alias("record_id"),
            "ts",
        )

    return union_all(map(find_matches, lookups))


def facet_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    facets: Mapping[Feed, Sequence[str]] = FACETS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count hot-tier rows by feed, facet value and hour, for dashboards and search filters.

    Exceeding the bucket limit raises an error instead of truncating the result. Rows without a
    facet value are excluded.
    """

    def count_facets(feed: Feed) -> DataFrame:
        hot_rows = audits.filter_hot_rows(read_log(spark, data_dir, feed), as_of)
        return search.facet_counts(hot_rows, facets[feed]).select(
            F.lit(feed.name).alias("feed"), "*"
        )

    return union_all(parallel_map(spark, count_facets, facets)).withColumnRenamed(
        "interval_start", "hour"
    )


def payload_facet_search(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Mapping[str, tuple[str, str, Sequence[str]]] = PAYLOAD_SEARCHES,
    start: datetime = AS_OF - HOT_RETENTION,
    end: datetime | None = None,
) -> DataFrame:
    """Filter hot-tier events on a payload field and count the matches by payload facets.

    Arrays along a path are expanded to all their elements. To get the matching events themselves,
    use `search.lookup`, or the `read` and `facets` commands for a deployment's tables.
    """
    events = read_log(spark, data_dir, GITHUB).filter(audits.in_tier("hot"))
    events = events.filter(in_time_range("ts", start, end)).select("payload", "ts")

    def run_search(name: str) -> DataFrame:
        path, value, facets = searches[name]
        matches = materialize(search.lookup(events, f"payload.{path}", value))
        counts = (
            search.explode_facet_values(
                matches, [f"payload.{facet}" for facet in facets], "ts"
            )
            .groupBy("field", "value")
            .agg(F.count("*").alias("n_rows"), F.max("ts").alias("newest_ts"))
        )
        return search.enforce_bucket_limit(counts).select(
            F.lit(name).alias("search"),
            F.regexp_replace("field", r"^payload\.", "").alias("path"),
            *("value", "n_rows", "newest_ts"),
            F.lit(matches.count()).cast("bigint").alias("n_matches"),
        )

    return union_all(parallel_map(spark, run_search, searches))


def english_tokens(
    spark: SparkSession, data_dir: str, *, fields: Sequence[str] = ARXIV.text_fields
) -> DataFrame:
    """Tokenize each paper's fields into search terms with their frequencies and positions.

    Tokens are lowercased and plurals are stemmed. Stop words and the possessive `s` are removed,
    leaving gaps in the positions.
    """
    papers = read_records(spark, data_dir, ARXIV, *fields)
    return term_positions(papers, "id", fields, read_table(spark, data_dir, "lexicon"))


def _recent(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    fields: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    is_recent = F.col("ts") >= as_of - HOT_RETENTION
    return read_records(spark, data_dir, feed, "ts", *fields, where=is_recent).drop(
        "ts"
    )


def _recent_terms(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    fields: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    documents = _recent(spark, data_dir, feed, fields, as_of)
    return search.term_occurrences(
        documents, fields, read_table(spark, data_dir, "lexicon")
    )


def text_search(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = ("velmor", "tasory", "brenik"),
    feed: Feed = NEWS,
    fields: Sequence[str] = NEWS.text_fields,
    k: int = 100,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return a feed's top `k` recent records for the search terms, ranked by BM25.

    `terms` must already be analyzed, as in the output of `english_tokens`. Each field is scored
    against its own statistics and the scores are summed.
    """
    return search.search(
        _recent_terms(spark, data_dir, feed, fields, as_of), feed.key[0], terms, k
    )


def phrase_search(
    spark: SparkSession,
    data_dir: str,
    *,
    phrases: Sequence[str] = ("velmor tasories", "velmor munudak", "velmor of brenik"),
    feed: Feed = NEWS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return all recent records that contain any of the `phrases`, such as a product name.

    Matching ignores case and plurals. A stop word inside a phrase acts as a single-word wildcard.
    """
    documents = _recent(spark, data_dir, feed, feed.text_fields, as_of)
    lexicon = read_table(spark, data_dir, "lexicon")
    return search.find_phrases(
        documents, feed.key[0], feed.text_fields, phrases, lexicon
    )


def recent_context_retrieval(
    spark: SparkSession,
    data_dir: str,
    *,
    n_headlines: int = 100,
    k: int = 5,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Retrieve the `k` most relevant recent papers for each of the latest headlines.

    All headlines are scored with BM25 in a single pass over the abstracts from the last ten days.
    """
    headlines = (
        read_records(spark, data_dir, NEWS, "title", "ts")
        .orderBy(F.desc("ts"), "article_id")
        .limit(n_headlines)
        .selectExpr("article_id AS question", "title AS text")
    )
    index = _recent_terms(spark, data_dir, ARXIV, ["abstract"], as_of)
    top_matches = search.search_many(
        index, "id", headlines, read_table(spark, data_dir, "lexicon"), k
    )
    return top_matches.withColumnRenamed("question", "article_id")


def search_index_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Index recent articles from the stream and return per-term index statistics.

    The index has one entry per article, field and term, which `SearchIndex.search` can query as
    soon as its micro-batch is written.
    """
    index = SearchIndex(spark, root or unique_folder_path(spark, "index"))
    since = as_of - HOT_RETENTION
    articles = log_file_source(spark, data_dir, NEWS, options)
    index.start(
        articles, read_table(spark, data_dir, "lexicon"), since, options
    ).awaitTermination()
    return index.term_statistics(since)
