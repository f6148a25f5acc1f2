"""Ranked full-text search, phrase matching, exact lookups and facet counts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedlake.functions import json_values as J
from feedlake.functions.times import HOUR, truncated
from feedlake.operators.joins import join_lookup
from feedlake.operators.ranking import score_desc, top_per_group, top_rows
from feedlake.operators.terms import extract_english_terms, stack_fields
from feedlake.runtime.workspace import materialize

#: Maximum number of buckets per facet.
MAX_FACET_BUCKETS = 100_000

# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1 = 1.2
B = 0.75


class TooManyBuckets(ValueError):
    """Raised when a facet exceeds the caller's bucket limit."""


def term_occurrences(
    documents: DataFrame, fields: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Return one row per term occurrence in `fields`, with its `field`, `position` and `term`."""
    return extract_english_terms(stack_fields(documents, fields), "text", lexicon)


def build_postings(occurrences: DataFrame) -> DataFrame:
    """Compute term frequency `n` per document field. The other columns must identify a document."""
    return occurrences.groupBy(*occurrences.drop("position").columns).agg(
        F.count("*").alias("n")
    )


def _bm25_term_scores(
    postings: DataFrame, field_lengths: DataFrame, key: str
) -> DataFrame:
    """Compute each posting's contribution (`part`) to its document's BM25 score.

    `postings` covers only the query terms, while `field_lengths` covers every document field. Both
    include the field's `length`. Fields are scored separately, as in Robertson and Zaragoza,
    "The Probabilistic Relevance Framework" (2009).
    """
    doc_frequencies = postings.groupBy("field", "term").agg(F.count("*").alias("df"))
    # Safe to broadcast: one row per field.
    corpus_stats = F.broadcast(
        field_lengths.groupBy("field").agg(
            F.count("*").alias("size"), F.avg("length").alias("mean_length")
        )
    )
    idf = F.expr("ln(1 + (size - df + 0.5D) / (df + 0.5D))")
    length_norm = K1 * (1 - B + B * F.col("length") / F.col("mean_length"))
    term_score = idf * (K1 + 1) * F.col("n") / (F.col("n") + length_norm)
    return (
        join_lookup(postings, doc_frequencies, ["field", "term"], frequency="df")
        .join(corpus_stats, "field")
        .select(key, "term", term_score.alias("part"))
    )


def _scan_term_scores(
    occurrences: DataFrame, key: str, is_query_term: Column
) -> DataFrame:
    """Compute `_bm25_term_scores` in one pass over `term_occurrences`, without a stored index.

    Non-query terms contribute only to field length, so they are aggregated into one row per
    document field before the shuffle.
    """
    posting = F.when(F.col("term").isNotNull(), F.struct("term", "n"))
    field_stats = materialize(
        build_postings(
            occurrences.select(
                key, "field", F.when(is_query_term, F.col("term")).alias("term")
            )
        )
        .groupBy(key, "field")
        .agg(F.sum("n").alias("length"), F.collect_list(posting).alias("hits"))
    )
    return _bm25_term_scores(
        field_stats.select(key, "field", "length", F.inline("hits")), field_stats, key
    )


def _top_documents(term_scores: DataFrame, key: str, k: int) -> DataFrame:
    scores = term_scores.groupBy(key).agg(F.sum("part").alias("score"))
    return top_rows(scores, [score_desc(), key], k).select("rank", key, "score")


def search(occurrences: DataFrame, key: str, terms: Sequence[str], k: int) -> DataFrame:
    """Return the top `k` documents for already analysed `terms`, with `rank` and BM25 `score`."""
    return _top_documents(
        _scan_term_scores(occurrences, key, F.col("term").isin(list(terms))), key, k
    )


def search_index(
    postings: DataFrame,
    field_lengths: DataFrame,
    key: str,
    terms: Sequence[str],
    k: int,
) -> DataFrame:
    """Run `search` on stored `build_postings` output, reading only the postings for `terms`."""
    hits = postings.filter(F.col("term").isin(list(terms))).select(
        key, "field", "term", "n"
    )
    lengths = field_lengths.select(key, "field", "length")
    return _top_documents(
        _bm25_term_scores(
            materialize(hits.join(lengths, [key, "field"])), field_lengths, key
        ),
        key,
        k,
    )


def search_many(
    occurrences: DataFrame, key: str, queries: DataFrame, lexicon: DataFrame, k: int
) -> DataFrame:
    """Run `search` in one pass for a batch of `queries` with the columns `question` and `text`."""
    query_terms = materialize(
        extract_english_terms(queries, "text", lexicon)
        .groupBy("term")
        .agg(F.collect_set("question").alias("questions"))
    )
    term_flags = query_terms.selectExpr("term", "true AS is_asked")
    flagged = join_lookup(occurrences, term_flags, ["term"], "left")
    scores = (
        join_lookup(
            _scan_term_scores(flagged, key, F.col("is_asked")), query_terms, ["term"]
        )
        .select(F.explode("questions").alias("question"), key, "part")
        .groupBy("question", key)
        .agg(F.sum("part").alias("score"))
    )
    top_results = top_per_group(scores, ["question"], [score_desc(), key], k)
    return top_results.select("question", "rank", key, "score")


def search_text(
    documents: DataFrame,
    key: str,
    fields: Sequence[str],
    query_text: str,
    lexicon: DataFrame,
    k: int,
) -> DataFrame:
    """Run `search` for `query_text`, analysing it in the same way as the documents."""
    one_row = documents.sparkSession.range(1, numPartitions=1)
    query = one_row.select(
        F.col("id").alias("question"), F.lit(query_text).alias("text")
    )
    occurrences = term_occurrences(documents.select(key, *fields), fields, lexicon)
    return search_many(occurrences, key, query, lexicon, k).drop("question")


def find_phrases(
    documents: DataFrame,
    key: str,
    fields: Sequence[str],
    phrases: Sequence[str],
    lexicon: DataFrame,
) -> DataFrame:
    """Return `n_matches` and `first_position` per matching `phrase`, document and `field`.

    Each occurrence of a phrase term implies a candidate start position, and a position implied by
    every term is a match. A phrase of any length therefore needs one aggregation and no self-join
    of the occurrences.
    """
    exploded_phrases = F.explode(F.lit(sorted(set(phrases))).cast("array<string>"))
    phrases_df = documents.sparkSession.range(1, numPartitions=1).select(
        exploded_phrases.alias("phrase")
    )
    phrase_window = Window.partitionBy("phrase")
    phrase_position = F.struct(
        "phrase",
        (F.col("position") - F.min("position").over(phrase_window)).alias("offset"),
        F.count("*").over(phrase_window).alias("n_terms"),
    )
    phrase_index = (
        extract_english_terms(
            phrases_df.withColumn("text", F.col("phrase")), "text", lexicon
        )
        .select("term", phrase_position.alias("role"))
        .groupBy("term")
        .agg(F.collect_list("role").alias("roles"))
    )
    occurrences = term_occurrences(documents.select(key, *fields), fields, lexicon)
    start_position = (F.col("position") - F.col("offset")).alias("start")
    return (
        join_lookup(occurrences, phrase_index, ["term"])
        .select(key, "field", "position", F.inline("roles"))
        .groupBy("phrase", key, "field", start_position, "n_terms")
        .count()
        .filter("count = n_terms")
        .groupBy("phrase", key, "field")
        .agg(F.count("*").alias("n_matches"), F.min("start").alias("first_position"))
    )


def _prepare_field_values(
    df: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return `df` with any required JSON parsed, and a distinct-values array expression per field.

    A field is a column name, or a JSON column followed by a key path, such as `payload.ref`.
    """
    values = []
    for column, *keys in (field.split(".") for field in fields):
        if keys:
            if (parsed_column := f"parsed_{column}") not in df.columns:
                df = J.with_flat_json(df, parsed_column, F.col(column))
            values.append(J.get_keywords_at(parsed_column, keys))
        else:
            is_array = isinstance(df.schema[column].dataType, ArrayType)
            value_array = F.array_distinct(column) if is_array else F.array(column)
            values.append(value_array.cast("array<string>"))
    return df, values


def lookup(df: DataFrame, field: str, value: str) -> DataFrame:
    """Return rows where `field`, any of its elements or a value at its JSON path equals `value`."""
    column, *keys = field.split(".")
    if not keys:
        is_array = isinstance(df.schema[field].dataType, ArrayType)
        return df.filter(
            F.array_contains(field, value) if is_array else F.col(field) == value
        )
    # Skip parsing JSON that contains neither the value nor an escape sequence that could encode it.
    candidates = df.filter(F.col(column).contains(value) | F.col(column).contains("\\"))
    parsed, [values] = _prepare_field_values(candidates, [field])
    return parsed.filter(F.array_contains(values, value)).select(*df.columns)


def explode_facet_values(
    df: DataFrame, fields: Sequence[str], *keep_columns: Column | str
) -> DataFrame:
    """Explode each row into one per `field` and distinct non-null `value`, with `keep_columns`."""
    parsed, values = _prepare_field_values(df, fields)
    values_by_field = F.map_from_arrays(F.lit(list(fields)), F.array(*values))
    exploded = parsed.select(
        *keep_columns, F.explode(values_by_field).alias("field", "value")
    )
    return exploded.withColumn("value", F.explode("value")).filter(
        F.col("value").isNotNull()
    )


def enforce_bucket_limit(
    buckets: DataFrame, max_buckets: int = MAX_FACET_BUCKETS
) -> DataFrame:
    """Return all `buckets`, or raise `TooManyBuckets` if any `field` exceeds `max_buckets`."""
    buckets = materialize(buckets)
    oversized_facet = (
        buckets.groupBy("field").count().filter(F.col("count") > max_buckets).first()
    )
    if oversized_facet:
        field, count = oversized_facet
        raise TooManyBuckets(f"{field} has {count} buckets; the limit is {max_buckets}")
    return buckets


def facet_counts(
    df: DataFrame,
    fields: Sequence[str],
    interval: timedelta = HOUR,
    time_column: str = "ts",
    max_buckets: int = MAX_FACET_BUCKETS,
) -> DataFrame:
    """Return the row count `n` per `field`, non-null `value` and `interval_start`."""
    values = explode_facet_values(
        df, fields, truncated(time_column, interval).alias("interval_start")
    )
    counts = values.groupBy("field", "value", "interval_start").agg(
        F.count("*").alias("n")
    )
    return enforce_bucket_limit(counts, max_buckets)
