"""Research paper metrics: counts over time, co-authorship and citations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import json_values as J
from feedlake.functions.columns import evaluate_once, translate
from feedlake.functions.text import cited_papers, normalize_person_names
from feedlake.functions.times import utc_day
from feedlake.operators.activity import with_commits
from feedlake.operators.graphs import connected_components
from feedlake.operators.joins import with_group_totals
from feedlake.operators.ranking import top_rows
from feedlake.runtime.workspace import materialize

# The grouping ID sets one bit for each column that a rollup level omits.
_ROLLUP_LEVELS = {0b0000: "month", 0b0001: "quarter", 0b0011: "year", 0b1111: "all"}


def period_counts(df: DataFrame, dimension: str, count_as: str = "n") -> DataFrame:
    """Roll up counts per `dimension` by UTC month, quarter and year, with totals.

    Includes a subtotal per dimension value and a grand total. `level` names the rollup level,
    which distinguishes a total from a group whose dimension is null.
    """
    day = utc_day("ts")
    periods = {"year": F.year(day), "quarter": F.quarter(day), "month": F.month(day)}
    monthly_counts = df.withColumns(periods).groupBy(dimension, *periods).count()
    return (
        monthly_counts.rollup(dimension, *periods)
        .agg(F.grouping_id().alias("level"), F.sum("count").alias(count_as))
        .withColumn("level", translate(F.col("level"), _ROLLUP_LEVELS, dimension))
        .select("level", dimension, *periods, count_as)
    )


def year_over_year(df: DataFrame, dimension: str, count_as: str = "n") -> DataFrame:
    """Compute the count, `share`, `change` and `growth` per `dimension` and UTC year.

    `change` and `growth` are null if the dimension value has no rows in the previous calendar year.
    """
    count = F.col(count_as)
    yearly_counts = df.groupBy(dimension, F.year(utc_day("ts")).alias("year")).agg(
        F.count("*").alias(count_as)
    )
    previous_count = F.sum(count).over(
        Window.partitionBy(dimension).orderBy("year").rangeBetween(-1, -1)
    )
    return with_group_totals(yearly_counts, ["year"], year_total=F.sum(count)).select(
        dimension,
        "year",
        count,
        (count / F.col("year_total")).alias("share"),
        (count - previous_count).alias("change"),
        ((count - previous_count) / previous_count).alias("growth"),
    )


def coauthor_groups(papers: DataFrame) -> DataFrame:
    """Return each `author` with the name and size of their component in the co-authorship graph.

    Each paper links its authors to one representative author rather than pairwise. This yields
    the same connected components with only one edge per author of the paper.
    """
    author_lists = papers.select(
        evaluate_once(normalize_person_names("authors")).alias("names")
    )
    edges = materialize(
        author_lists.select(F.array_min("names").alias("a"), "names")
        .select("a", F.explode("names").alias("b"))
        .groupBy("a", "b")
        .count()
    )
    # Each paper produces exactly one self-loop, so counting self-loops counts papers.
    authors = edges.groupBy(F.col("b").alias("node")).agg(
        F.sum(F.when(F.col("a") == F.col("b"), F.col("count")).otherwise(0)).alias(
            "n_led"
        )
    )
    members = authors.join(
        connected_components(edges.filter("a != b")), "node", "left"
    ).select(
        F.col("node").alias("author"),
        F.coalesce("component", "node").alias("component"),
        "n_led",
    )
    return with_group_totals(
        members,
        ["component"],
        group_name=F.min("author"),
        n_authors=F.count("*"),
        n_papers=F.sum("n_led"),
    ).drop("component", "n_led")


def may_cite(text: Column) -> Column:
    """Return a cheap prefilter for citations in plain text or JSON, with no false negatives."""
    return text.rlike(r"[:/]\d{4}\.\d|\\u00[23]")


def citing_commits(events: DataFrame) -> DataFrame:
    """Return each commit's `position`, `sha` and `message`, with one row per cited paper `id`."""
    return (
        with_commits(events)
        .select("*", F.posexplode("commits").alias("position", "commit"))
        .withColumns({name: J.text_at("commit", name) for name in ("sha", "message")})
        .withColumn("id", F.explode(cited_papers("message")))
        .drop("commits", "commit")
    )


def newest_citing_commits(events: DataFrame, paper_id: str, k: int) -> DataFrame:
    """Return the `k` latest commits that cite `paper_id`, with their `rank`."""
    commits = citing_commits(events).filter(F.col("id") == paper_id)
    latest_commits = top_rows(commits, [F.desc("ts"), "event_id", "position"], k)
    return latest_commits.select(
        "rank", "event_id", "position", "sha", "message", "repository", "ts"
    )


def paper_attention(
    papers: DataFrame, events: DataFrame, articles: DataFrame
) -> DataFrame:
    """Count citing commits, repositories and articles per paper `id`, with the first citation time.

    `known` and `category` come from `papers`. All three inputs must already be deduplicated.
    """
    commit_citations = citing_commits(events).selectExpr(
        "id", "ts", "repository", "true AS in_commit"
    )
    article_citations = articles.select(
        F.explode(cited_papers("content")).alias("id"),
        "ts",
        F.lit(False).alias("in_commit"),
    )
    citation_stats = (
        commit_citations.unionByName(article_citations, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.count_if("in_commit").alias("n_commits"),
            F.count_distinct("repository").alias("n_repositories"),
            F.count_if(~F.col("in_commit")).alias("n_articles"),
            F.min("ts").alias("first_cited_at"),
        )
    )
    known_papers = papers.selectExpr("id", "category", "true AS known")
    return (
        citation_stats.join(known_papers, "id", "left")
        .fillna({"known": False})
        .select("id", "known", "category", *citation_stats.columns[1:])
    )
