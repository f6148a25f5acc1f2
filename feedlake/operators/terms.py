"""Tokenization and term statistics: keywords, sentiment and trends.

A `lexicon` has the columns `term`, `weight`, `category` and `is_stop`. Its terms are matched
case-insensitively and may include duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import prefix_with_hash, evaluate_once
from feedlake.functions.text import stem, words
from feedlake.functions.times import utc_day, utc_week
from feedlake.operators.joins import join_lookup, with_group_totals
from feedlake.operators.ranking import score_desc, top_per_group
from feedlake.runtime.workspace import materialize


def stack_fields(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot `fields` into `field` and `text` columns, with one row per document and field."""
    other_columns = [name for name in documents.columns if name not in fields]
    pairs = (
        F.struct(F.lit(name).alias("field"), F.col(name).alias("text"))
        for name in fields
    )
    return documents.select(*other_columns, F.inline(F.array(*pairs)))


def tokenize(
    documents: DataFrame, text_column: str, keep_wordless: bool = False
) -> DataFrame:
    """Explode `text_column` into a row per word, with a 0-based `position` and lowercase `term`."""
    explode = F.posexplode_outer if keep_wordless else F.posexplode
    other_columns = [name for name in documents.columns if name != text_column]
    tokens = documents.select(
        *other_columns, explode(words(text_column)).alias("position", "term")
    )
    return tokens.withColumn("term", evaluate_once(F.lower("term")))


def tokenize_without_stop_words(
    documents: DataFrame, text_column: str, lexicon: DataFrame
) -> DataFrame:
    """Apply `tokenize` and remove stop words, preserving the original token positions."""
    stop_words = lexicon.filter("is_stop").select(F.lower("term").alias("term"))
    return join_lookup(
        tokenize(documents, text_column), stop_words, ["term"], "left_anti"
    )


def extract_english_terms(
    documents: DataFrame, text_column: str, lexicon: DataFrame
) -> DataFrame:
    """Extract stemmed search terms, dropping stop words and the `s` tokens left by possessives."""
    tokens = tokenize_without_stop_words(documents, text_column, lexicon).filter(
        F.col("term") != "s"
    )
    return tokens.withColumn("term", stem(F.col("term")))


def term_positions(
    documents: DataFrame, key: str, fields: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Build a positional index with the count `n` and `positions` per document, field and term."""
    return (
        extract_english_terms(
            stack_fields(documents.select(key, *fields), fields), "text", lexicon
        )
        .groupBy(*prefix_with_hash(key), "field", "term")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
        .select(key, "field", "term", F.array_size("positions").alias("n"), "positions")
    )


def top_tf_idf(
    documents: DataFrame, key: str, text_column: str, lexicon: DataFrame, k: int
) -> DataFrame:
    """Return each document's top `k` terms by TF-IDF, with `rank` and `score = tf * ln(N / df)`.

    N is the number of documents with at least one term.
    """
    terms = extract_english_terms(
        documents.select(key, text_column), text_column, lexicon
    )
    term_frequencies = materialize(
        terms.groupBy(key, "term").agg(F.count("*").alias("tf"))
    )
    n_documents = term_frequencies.agg(F.count_distinct(key)).scalar()
    doc_frequencies = term_frequencies.groupBy("term").agg(F.count("*").alias("df"))
    scored = join_lookup(
        term_frequencies, doc_frequencies, ["term"], frequency="df"
    ).select(
        key, "term", (F.col("tf") * F.ln(n_documents / F.col("df"))).alias("score")
    )
    top_terms = top_per_group(scored, [key], [score_desc(), "term"], k)
    return top_terms.select(key, "rank", "term", "score")


def extract_keywords(
    documents: DataFrame, key: str, text_column: str, lexicon: DataFrame, k: int
) -> DataFrame:
    """Collect `top_tf_idf` terms into a `keywords` array per document, empty if it has no terms."""
    top_terms = top_tf_idf(documents, key, text_column, lexicon, k)
    ranked_terms = top_terms.select(key, F.struct("rank", "term").alias("entry"))
    return (
        ranked_terms.unionByName(documents.select(key), allowMissingColumns=True)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("entry"))["term"].alias("keywords"))
    )


def lexicon_scores(
    documents: DataFrame, text_column: str, lexicon: DataFrame
) -> DataFrame:
    """Replace `text_column` with lexicon-based scores. The other columns must identify a document.

    - `n_terms` counts all words, `n_scored` counts those with a weight, and `sentiment` is their
      mean weight. A term with multiple weights uses the maximum.
    - `keyword_category` is the category with the most keyword matches, and `n_hits` is its match
      count. Ties go to the category that sorts first.
    """
    key_columns = [name for name in documents.columns if name != text_column]
    term_lookup = lexicon.groupBy(F.lower("term").alias("term")).agg(
        F.max("weight").alias("weight"), F.collect_set("category").alias("categories")
    )
    # Exploding repeats a word for each of its categories, so count only its first row.
    is_first = F.coalesce("place", F.lit(0)) == 0
    category_stats = (
        join_lookup(
            tokenize(documents, text_column, keep_wordless=True),
            term_lookup,
            ["term"],
            "left",
        )
        .select(
            "*", F.posexplode_outer("categories").alias("place", "keyword_category")
        )
        .groupBy(*key_columns, "keyword_category")
        .agg(
            F.count_if(is_first & F.isnotnull("term")).alias("n_terms"),
            F.count_if(is_first & F.isnotnull("weight")).alias("n_scored"),
            F.sum(F.when(is_first, F.col("weight"))).alias("weight"),
            F.count("keyword_category").alias("n_hits"),
        )
    )
    top_category = F.min_by(
        "keyword_category", F.struct(-F.col("n_hits"), "keyword_category")
    )
    return category_stats.groupBy(*key_columns).agg(
        F.sum("n_terms").alias("n_terms"),
        F.sum("n_scored").alias("n_scored"),
        F.try_divide(F.sum("weight"), F.sum("n_scored")).alias("sentiment"),
        top_category.alias("keyword_category"),
        F.max("n_hits").alias("n_hits"),
    )


def weekly_sentiment(scored_articles: DataFrame, group_column: str) -> DataFrame:
    """Compute mean `sentiment` per group and UTC week of `ts`, plus the week's `overall` mean."""
    weekly_stats = scored_articles.groupBy(
        group_column, utc_week("ts").alias("week")
    ).agg(
        F.count("*").alias("n_articles"),
        F.count("sentiment").alias("n_scored"),
        F.sum("sentiment").alias("total"),
    )
    overall_mean = F.try_divide(F.sum("total"), F.sum("n_scored"))
    return with_group_totals(weekly_stats, ["week"], overall=overall_mean).select(
        group_column,
        "week",
        "n_articles",
        "n_scored",
        F.try_divide("total", "n_scored").alias("sentiment"),
        "overall",
    )


def trending_terms(
    documents: DataFrame,
    text_column: str,
    lexicon: DataFrame,
    k: int = 10,
    baseline_days: int = 7,
) -> DataFrame:
    """Return each UTC day's top `k` terms by count `n` relative to their trailing daily mean.

    `score = n / (baseline + 1)`; add-one smoothing keeps previously unseen terms from dominating.
    """
    daily_counts = (
        tokenize_without_stop_words(
            documents.select(utc_day("ts").alias("day"), text_column),
            text_column,
            lexicon,
        )
        .groupBy("day", "term")
        .agg(F.count("*").alias("n"))
    )
    # Each term has at most one row per day after aggregation, so frequent terms cause no skew.
    baseline_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    scored = daily_counts.withColumn(
        "baseline",
        F.coalesce(F.sum("n").over(baseline_window), F.lit(0)) / baseline_days,
    ).withColumn("score", F.col("n") / (F.col("baseline") + 1))
    top_terms = top_per_group(scored, ["day"], [score_desc(), "term"], k)
    return top_terms.select("day", "rank", "term", "n", "baseline", "score")
