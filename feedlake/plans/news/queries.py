"""Filtering, cleaning, enrichment and trend analysis for stored news articles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import HOT_RETENTION, NEWS
from feedlake.functions.text import clean_html, strip_tags
from feedlake.models.categories import NUM_HASH_FEATURES, TextClassifier
from feedlake.operators import enrichment, terms
from feedlake.operators.dedupe import dedupe_keep_first
from feedlake.operators.polls import filter_fresh_headlines
from feedlake.operators.ranking import top_per_group
from feedlake.plans.inputs import AS_OF, read_log, read_records, log_file_source
from feedlake.runtime.sizes import repartition_if_small
from feedlake.runtime.workspace import unique_folder_path
from feedlake.sources.tables import read_table
from feedlake.streaming.articles import TrendingTerms
from feedlake.streaming.enriched import EnrichedTable
from feedlake.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions


def news_feed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows matching the poll filter: English, in a tracked category, at most 15 minutes old.

    Age is measured at `stored_at`, which serves as a proxy for the poll time.
    """
    headlines = filter_fresh_headlines(read_log(spark, data_dir, NEWS))
    return headlines.select("seq", "article_id", "category", "title", "ts", "stored_at")


def news_latest_per_category(
    spark: SparkSession, data_dir: str, *, k: int = 100
) -> DataFrame:
    """Return the latest `k` articles in each category.

    An article that is listed in several categories can appear in each.
    """
    articles = read_log(spark, data_dir, NEWS).select(
        *NEWS.key, "seq", "title", "source", "ts"
    )
    latest = top_per_group(
        dedupe_keep_first(articles, NEWS.key),
        ["category"],
        [F.desc("ts"), "article_id"],
        k,
    )
    return latest.select("category", "rank", "article_id", "title", "source", "ts")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML from each row's content and normalize whitespace.

    Comments, scripts and styles are removed with their contents, and common entities are decoded.
    """
    articles = repartition_if_small(read_log(spark, data_dir, NEWS), "seq")
    return articles.select(
        "seq", "article_id", clean_html("content").alias("clean_content")
    )


def article_keywords(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Extract each article's top `k` keywords by TF-IDF, after stripping tags from its content.

    Keywords are sorted by descending score. Articles without text have no keywords.
    """
    articles = read_records(spark, data_dir, NEWS, "content")
    cleaned = articles.withColumn("content", strip_tags("content"))
    lexicon = read_table(spark, data_dir, "lexicon")
    return terms.extract_keywords(cleaned, "article_id", "content", lexicon, k)


def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each article's sentiment as the mean lexicon weight of the words in its content.

    The score ranges from -5 to 5 and is null if no word has a weight. `n_scored` out of `n_terms`
    gives the lexicon's coverage of the text.
    """
    articles = read_records(spark, data_dir, NEWS, "content")
    scores = terms.lexicon_scores(
        articles, "content", read_table(spark, data_dir, "lexicon")
    )
    return scores.select("article_id", "n_terms", "n_scored", "sentiment")


def source_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's weekly mean sentiment alongside the mean across all sources.

    Scored articles are weighted equally. The baseline separates source bias from overall trends.
    """
    articles = read_records(spark, data_dir, NEWS, "source", "ts", "content")
    scored = terms.lexicon_scores(
        articles, "content", read_table(spark, data_dir, "lexicon")
    )
    weekly = terms.weekly_sentiment(scored, "source")
    return weekly.withColumnRenamed("overall", "all_sources_sentiment")


def categorize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's listed category and the category with the most keyword matches.

    The listed category only reflects what the poll requested, so it may not match the text.
    """
    articles = read_records(
        spark, data_dir, NEWS, "category", "title", "content"
    ).select(
        "article_id",
        F.col("category").alias("listed_category"),
        F.concat_ws(" ", "title", "content").alias("text"),
    )
    scores = terms.lexicon_scores(
        articles, "text", read_table(spark, data_dir, "lexicon")
    )
    return scores.select("article_id", "listed_category", "keyword_category", "n_hits")


def news_enrich_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Stream articles to a table as plain text with word count, sentiment and keyword category.

    Each input row is written once, without deduplication. Scores are computed after stripping HTML.
    """
    transforms = enrichment.article_transforms(
        read_table(spark, data_dir, "lexicon"), key=["seq"]
    )
    articles = log_file_source(spark, data_dir, NEWS, options)
    enriched = EnrichedTable(
        articles, root or unique_folder_path(spark, "enriched-news"), transforms
    )
    enriched.start(options).awaitTermination()
    derived_columns = ("word_count", "sentiment", "keyword_category")
    return enriched.read().select("seq", "article_id", "content", *derived_columns)


def trending_topics(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return each day's top `k` trending headline terms relative to the preceding week.

    A term's score is its count divided by (1 + its mean daily count over the previous seven days).
    """
    headlines = read_records(spark, data_dir, NEWS, "title", "ts")
    return terms.trending_terms(
        headlines, "title", read_table(spark, data_dir, "lexicon"), k
    )


def trending_terms_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Maintain the top `k` headline terms per 24-hour sliding window over the article stream.

    Windows slide by six hours, and each term is counted once per article.
    """
    trending = TrendingTerms(spark, root or unique_folder_path(spark, "trending"), k)
    articles = log_file_source(spark, data_dir, NEWS, options)
    trending.start(
        articles, read_table(spark, data_dir, "lexicon"), options
    ).awaitTermination()
    return trending.read()


def news_category_model(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    n_features: int = NUM_HASH_FEATURES,
    root: str | None = None,
) -> DataFrame:
    """Train a category classifier on articles past hot-tier retention and score recent articles.

    The model uses only title and content and is saved under `root`. Returns each recent article's
    listed category, predicted category and prediction probability.
    """
    is_historical = F.col("ts") < as_of - HOT_RETENTION
    columns = ("ts", "category", *NEWS.text_fields)
    training_data = read_records(spark, data_dir, NEWS, *columns, where=is_historical)
    recent_articles = read_records(
        spark, data_dir, NEWS, *columns, where=~is_historical
    )
    path = root or unique_folder_path(spark, "news-categories")
    classifier = TextClassifier(spark, path, NEWS.text_fields)
    classifier.train(training_data, "category", n_features)
    top_prediction = F.get("ranking", 0)
    return (
        classifier.rank(recent_articles)
        .filter(F.array_size("ranking") > 0)
        .select(
            "article_id",
            "category",
            top_prediction["label"].alias("predicted"),
            top_prediction["probability"].alias("confidence"),
        )
    )
