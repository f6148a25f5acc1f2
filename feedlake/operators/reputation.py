"""Domain reputation. `ratings` list a `suffix`, its `category` and a `score` from 0 to 100."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.network import (
    canonical_domain,
    is_ipv4,
    label_count,
    last_labels,
)
from feedlake.functions.times import utc_day
from feedlake.operators.answers import answers_of_type
from feedlake.operators.graphs import find_nearest_origins
from feedlake.operators.joins import with_best_match, with_group_totals
from feedlake.runtime.workspace import materialize

#: Domains that score below this threshold are considered harmful.
HARMFUL_SCORE_THRESHOLD = 30


def rate_domains(rows: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `suffix`, `category` and `score` by longest suffix match on a canonical `domain`.

    Suffixes match whole labels. Conflicting ratings are resolved by lowest score, then by category
    in ascending order, with nulls last. Unmatched rows get nulls, and no rows are duplicated.
    """
    ratings = ratings.withColumn("suffix", canonical_domain("suffix"))
    match_priority = F.struct(
        -F.length("suffix"),
        F.isnull("score"),
        "score",
        F.isnull("category"),
        "category",
        "suffix",
    )
    rating_lookup = ratings.groupBy(F.col("suffix").alias("key")).agg(
        F.min(match_priority).alias("match")
    )
    depths = ratings.agg(F.collect_set(label_count("suffix"))).first()[0] or [1]
    suffixes = [last_labels("domain", depth) for depth in sorted(depths)]
    rated = with_best_match(rows, "domain", suffixes, rating_lookup)
    return rated.select(*rows.columns, "match.suffix", "match.category", "match.score")


def client_risk(queries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return query counts and the worst domain for each client and UTC day with a harmful query."""
    client_queries = queries.filter(F.col("client").isNotNull()).select(
        "client", utc_day("ts").alias("day"), canonical_domain("domain").alias("domain")
    )
    is_risky = F.col("score") < HARMFUL_SCORE_THRESHOLD
    # Partial aggregation reduces harmless queries to one row per client and day before the shuffle.
    domain_counts = (
        rate_domains(client_queries, ratings)
        .withColumns(
            {name: F.when(is_risky, F.col(name)) for name in ("domain", "score")}
        )
        .groupBy("client", "day", "domain", "score")
        .count()
    )
    return (
        domain_counts.groupBy("client", "day")
        .agg(
            F.sum("count").alias("n_queries"),
            F.sum(F.when(is_risky, F.col("count"))).alias("n_risky"),
            F.count("domain").alias("n_risky_domains"),
            F.min(F.when(is_risky, F.struct("score", "domain")))["domain"].alias(
                "worst_domain"
            ),
            F.min("score").alias("worst_score"),
        )
        .filter("n_risky_domains > 0")
    )


def category_traffic(queries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count queries and clients per UTC day and domain `category`, with the daily query `share`.

    Domains without a rated category are grouped under a null category.
    """
    client_queries = queries.select("client", utc_day("ts").alias("day"), "domain")
    counts = (
        rate_domains(client_queries, ratings)
        .groupBy("day", "category")
        .agg(
            F.count("*").alias("n_queries"),
            F.count_if(F.col("score") < HARMFUL_SCORE_THRESHOLD).alias("n_risky"),
            F.count_distinct("client").alias("n_clients"),
        )
    )
    with_totals = with_group_totals(counts, ["day"], total=F.sum("n_queries"))
    return with_totals.withColumn("share", F.col("n_queries") / F.col("total")).drop(
        "total"
    )


def propagate_reputation(messages: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find harmful domains and those transitively linked to one by shared IPv4 addresses.

    Returns each `domain` with its nearest harmful `origin` and the `n_hops` to it.
    """
    edges = materialize(
        answers_of_type(messages.select("answers"), "A")
        .filter(F.col("name").isNotNull() & is_ipv4(F.col("data")))
        .select(canonical_domain("name").alias("node"), F.col("data").alias("hub"))
        .distinct()
    )
    rated = rate_domains(edges.selectExpr("node AS domain").distinct(), ratings)
    origins = rated.filter(F.col("score") < HARMFUL_SCORE_THRESHOLD).selectExpr(
        "domain AS node"
    )
    return find_nearest_origins(edges, origins).selectExpr(
        "node AS domain", "n_hops", "origin"
    )
