import math

import pyarrow.parquet as pq
import pytest

from feedlake.feeds import ARXIV, HOT_RETENTION, NEWS
from feedlake.operators import search
from feedlake.plans.inputs import AS_OF, log_file_source
from feedlake.plans.search import queries
from feedlake.sources.tables import read_table
from feedlake.streaming.articles import SearchIndex
from feedlake.streaming.runner import DEFAULT_STREAM_OPTIONS
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    write_input_file,
    add_write_log_columns,
    get_query_plan,
    sample_data_dir,
    create_df,
    collect_sorted_tuples,
)


@pytest.fixture
def data_dir(spark, tmp_path):
    abstracts = {"a": "The cat's stories: CATS!", "b": "dogs", "c": "the", "d": None}
    write_input_file(
        tmp_path,
        "arxiv_papers",
        add_write_log_columns([{"id": k, "abstract": v} for k, v in abstracts.items()]),
    )
    write_input_file(
        tmp_path, "lexicon", [{"term": "THE", "is_stop": True}] * 2 + [{"term": "dogs"}]
    )
    return str(tmp_path)


def test_dropped_tokens_leave_position_gaps(spark, data_dir):
    assert collect_sorted_tuples(
        queries.english_tokens(spark, data_dir), "id", "term", "positions"
    ) == [
        ("a", "cat", [1, 4]),
        ("a", "story", [3]),
        ("b", "dog", [0]),
    ]


def test_bm25_counts_only_documents_with_terms(spark, data_dir):
    search_kwargs = {
        "feed": ARXIV,
        "fields": ["title", "abstract"],
        "terms": ["cat", "cat", "absent"],
    }
    expected_score = (
        math.log(1 + 1.5 / 1.5) * 2.2 * 2 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2))
    )
    matches_df = queries.text_search(spark, data_dir, **search_kwargs)
    assert collect_sorted_tuples(matches_df) == [
        (1, "a", pytest.approx(expected_score))
    ]


def test_phrase_search_matches_in_order_with_stop_words_as_wildcards(spark, data_dir):
    phrases = [
        "Story cat",
        "cat story",
        "the cat the story",
        "cat",
        "cat cat",
        "the",
        "",
    ]
    matches_df = queries.phrase_search(spark, data_dir, phrases=phrases, feed=ARXIV)
    assert collect_sorted_tuples(
        matches_df, "phrase", "n_matches", "first_position"
    ) == [
        ("Story cat", 1, 3),
        ("cat", 2, 1),
        ("the cat the story", 1, 1),
    ]


def test_streaming_index_matches_batch_search(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    since = AS_OF - HOT_RETENTION
    terms = ["velmor", "brenik"]
    index = SearchIndex(spark, str(tmp_path))
    lexicon_df = read_table(spark, data_dir, "lexicon")
    index.start(
        log_file_source(spark, data_dir, NEWS, DEFAULT_STREAM_OPTIONS),
        lexicon_df,
        since,
    ).awaitTermination()
    expected = queries.text_search(spark, data_dir, terms=terms, k=10).toArrow()
    assert len(expected) == 10
    assert_same_rows(index.search(terms, since, k=10), expected)
    for file in data_files(tmp_path / "entries"):
        stored_terms = pq.ParquetFile(file).read()["term"].to_pylist()
        assert stored_terms == sorted(stored_terms)


def test_facet_counts_raises_above_max_buckets(spark):
    df = create_df(
        spark, "kind string, ts timestamp", [(k, at(0)) for k in ("", "a", "a", None)]
    )
    counts_df = search.facet_counts(df, ["kind"], max_buckets=2)
    assert collect_sorted_tuples(counts_df, "value", "interval_start", "n") == [
        ("", at(0), 1),
        ("a", at(0), 2),
    ]
    with pytest.raises(search.TooManyBuckets, match="kind has 2 buckets"):
        search.facet_counts(df, ["kind"], max_buckets=1)


def test_keyword_lookup_pushes_down_filters_and_prunes_text_columns(spark):
    plan = get_query_plan(queries.keyword_lookup(spark, sample_data_dir("sf0.001")))
    assert (
        "EqualTo(repository,orvalix/tensil)" in plan and "GreaterThanOrEqual(ts" in plan
    )
    assert not any(
        word in plan for word in ("Exchange", "payload", "content", "abstract")
    )
