"""Listing, trend, author, topic and citation queries for stored papers."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import ARXIV, GITHUB, NEWS, Feed
from feedlake.functions.text import normalize_person_names
from feedlake.functions.times import utc
from feedlake.models.categories import NUM_HASH_FEATURES, TextClassifier
from feedlake.models.topics import TopicModel
from feedlake.operators import research, terms
from feedlake.operators.polls import is_recently_submitted
from feedlake.operators.ranking import top_rows
from feedlake.plans.inputs import read_log, read_records, log_file_source
from feedlake.runtime.workspace import materialize, unique_folder_path
from feedlake.sources.tables import read_table
from feedlake.streaming.papers import CategorySuggestions
from feedlake.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions


def arxiv_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = date(2024, 1, 30),
    lookback_days: int = 1,
    offset: int = 0,
    page_size: int = 100,
) -> DataFrame:
    """Return one page of recently submitted papers, newest first.

    Covers `today` and the preceding `lookback_days`. `rank` is continuous across pages.
    """
    is_recent = is_recently_submitted(today, lookback_days)
    papers = read_records(
        spark, data_dir, ARXIV, "title", "category", "ts", where=is_recent
    )
    page = top_rows(papers, [F.desc("ts"), "id"], page_size, offset)
    return page.select("rank", "id", "title", "category", "ts")


def normalize_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each row's author names to `First Last`, dropping blanks and duplicates.

    Sources may use `Last, First` or extra whitespace; normalizing lets these variants be counted
    as one author. Author order is preserved.
    """
    papers = read_log(spark, data_dir, ARXIV)
    return papers.select(
        "seq", "id", normalize_person_names("authors").alias("authors")
    )


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each author to a connected component of the co-authorship graph.

    Each component is labeled with its first author in sort order and includes its author and
    paper counts.
    """
    return research.coauthor_groups(read_records(spark, data_dir, ARXIV, "authors"))


def period_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers per category by month, quarter and year, with totals.

    `level` identifies each row's aggregation level. Uncategorized papers form a separate group.
    """
    papers = read_records(spark, data_dir, ARXIV, "category", "ts")
    return research.period_counts(papers, "category", count_as="n_papers")


def topic_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's annual paper count, share and year-over-year change.

    The current year is not annualized, and no change is reported for a category with no papers in
    the previous year.
    """
    papers = read_records(spark, data_dir, ARXIV, "category", "ts")
    return research.year_over_year(papers, "category", count_as="n_papers")


def abstract_topics(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return the top `k` terms of each abstract by TF-IDF.

    A term scores high if it is frequent in the abstract and rare in the rest of the corpus.
    """
    papers = read_records(spark, data_dir, ARXIV, "abstract")
    return terms.top_tf_idf(
        papers, "id", "abstract", read_table(spark, data_dir, "lexicon"), k
    )


def paper_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the commits, repositories and news articles that reference each cited paper.

    A citation is `arXiv:ID` or a link to `/abs/ID`. IDs that match no stored paper are included
    with `known` set to false.
    """

    def read_citation_candidates(
        feed: Feed, text_column: str, *extra_columns: str
    ) -> DataFrame:
        may_cite = research.may_cite(F.col(text_column))
        return read_records(
            spark, data_dir, feed, "ts", text_column, *extra_columns, where=may_cite
        )

    events = read_citation_candidates(GITHUB, "payload", "repository")
    articles = read_citation_candidates(NEWS, "content")
    papers = read_records(spark, data_dir, ARXIV, "category")
    return research.paper_attention(papers, events, articles)


def abstract_topic_model(
    spark: SparkSession, data_dir: str, *, n_topics: int = 8, root: str | None = None
) -> DataFrame:
    """Train a topic model on the abstracts and return each paper's dominant topic and its terms.

    The model is saved under `root` as a table of term weights. `category` is not used in training
    and is returned only for comparison.
    """
    abstracts = read_records(spark, data_dir, ARXIV, "abstract")
    tokens = terms.tokenize_without_stop_words(
        abstracts, "abstract", read_table(spark, data_dir, "lexicon")
    )
    occurrences = materialize(tokens.select("id", "term").distinct())
    model = TopicModel(spark, root or unique_folder_path(spark, "topics"), n_topics)
    model.train(occurrences)
    return (
        model.assign(occurrences)
        .join(read_records(spark, data_dir, ARXIV, "category"), "id")
        # Small enough to broadcast: one row per topic.
        .join(F.broadcast(model.describe()), "topic")
        .select("id", "category", "topic", "topic_terms")
    )


def arxiv_category_model_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = utc(2024, 1, 1),
    n_features: int = NUM_HASH_FEATURES,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Train on labeled papers dated before `train_before`, then suggest categories for the rest.

    The model is saved under `root` and scores each streamed paper once, using its title and
    abstract. Returns the top three predicted categories alongside the paper's listed category.
    """
    root = root or unique_folder_path(spark, "paper-categories")
    is_training_row = (F.col("ts") < train_before) & F.col("category").isNotNull()
    columns = ("ts", "category", *ARXIV.text_fields)
    training_data = read_records(
        spark, data_dir, ARXIV, *columns, where=is_training_row
    )
    classifier = TextClassifier(spark, f"{root}/model", ARXIV.text_fields)
    classifier.train(training_data, "category", n_features)
    suggestions = CategorySuggestions(spark, root)
    papers = log_file_source(spark, data_dir, ARXIV, options)
    suggestions.start(papers, classifier, ~is_training_row, options).awaitTermination()
    return suggestions.read()
