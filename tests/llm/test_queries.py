"""Tests for the built-in corpus jobs on sample data, edge-case rows and empty tables."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake.llm import annotations, credentials, quality, queries
from feedlake.llm.__main__ import main
from feedlake.llm.near_duplicates import drop_near_duplicates
from feedlake.plans.catalog import equivalent_sql
from feedlake.runtime.parallel import parallel_map
from feedlake.runtime.workspace import materialize
from tests.failures import lose_executors
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, save
from tests.support import (
    assert_same_rows,
    get_query_plan,
    sample_data_dir,
    sample_table,
    run_duckdb_query,
    create_df,
)

JOBS = (
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.language_guesses,
    queries.benchmark_leaks,
    queries.quality_verdicts,
    queries.secret_scan,
    queries.archive_round_trip,
    queries.token_round_trip,
    queries.license_scan,
)
#: Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "digest",
    "score",
    "kept",
    "count",
    "leaks",
    "spans",
    "_spare0",
    "whole_row",
    "a.b",
)


def run_all(spark, data_dir):
    return dict(
        zip(JOBS, parallel_map(spark, lambda job: job(spark, data_dir).toArrow(), JOBS))
    )


def make_edge_case_tables(spark, keep_rows: bool = True):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *(generate_text(n % 9, 60) for n in range(20)),
    ]
    docs = [(n, text, ["aa", None][n % 2], None, None) for n, text in enumerate(texts)]
    docs += [
        docs[-1],
        docs[0],
        (None, generate_text(1, 60), "aa", "s", 1),
        (3, "same id", "bb", "s", 1),
    ]
    labels = [(9, 1, 0), (9, None, 1), (None, 0, None)]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            docs,
        ),
        "pages": ("page_id long, html string, url string", [row[:3] for row in docs]),
        "labels": ("doc_id long, quality int, toxic int", labels),
        "benchmark": (
            "item_id long, text string",
            [(None, generate_text(2, 30)), (1, None), (2, "")],
        ),
    }
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return {
        name: create_df(spark, schema, rows if keep_rows else []).withColumns(
            extra_columns
        )
        for name, (schema, rows) in tables.items()
    }


@pytest.fixture(scope="module")
def results(session):
    return run_all(session, sample_data_dir("sf0.01"))


def join_with_inputs(result, *table_names):
    """Inner-join a result with the named sample tables on `doc_id` and return the rows as dicts."""
    for name in table_names:
        result = result.join(sample_table("sf0.01", name), "doc_id", join_type="inner")
    return result.to_pylist()


@pytest.mark.parametrize("job", [queries.near_duplicates, queries.archive_round_trip])
def test_job_matches_equivalent_sql(results, job):
    assert_same_rows(
        results[job], run_duckdb_query(sample_data_dir("sf0.01"), equivalent_sql(job))
    )


def test_base_license_columns_match_brute_force(results):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    for row in join_with_inputs(results[queries.license_scan], "documents"):
        words = brute_force.words_between_punctuation(row["text"])
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start, window in enumerate(
                brute_force.sliding_windows(words, len(phrase.split()))
            )
            if window == phrase.split()
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(matches, default=None)
        assert row["last_word"] == max(matches, default=None)
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(","))


def test_base_secret_columns_match_reference_regexes(results):
    for row in join_with_inputs(results[queries.secret_scan], "documents"):
        spans = brute_force.find_basic_secrets(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)


def test_removed_passages_match_brute_force(results):
    rows = join_with_inputs(results[queries.repeated_passages], "documents")
    for row, spans in zip(
        rows, brute_force.repeated_spans([row["text"] for row in rows], 400)
    ):
        kept_bytes = brute_force.without_spans(row["text"], spans)
        assert (row["n_spans"], row["n_bytes"] - row["n_removed"]) == (
            len(spans),
            len(kept_bytes),
        )
        assert row["kept_sha256"] == hashlib.sha256(kept_bytes).hexdigest()


def test_shared_word_counts_match_brute_force(results):
    rows = join_with_inputs(results[queries.repeated_passages], "documents")
    for row, spans in zip(
        rows, brute_force.shared_passages([row["text"] for row in rows], 51)
    ):
        assert row["n_shared_words"] == sum(end - start for start, end in spans)
        assert row["shares_passage"] == bool(spans)


def test_tokenization_round_trip_is_lossless(results):
    for row in join_with_inputs(results[queries.token_round_trip], "documents"):
        assert row["decoded_sha256"] == hashlib.sha256(row["text"].encode()).hexdigest()


def test_flags_contaminated_documents_with_few_false_positives(results):
    items = sample_table("sf0.01", "benchmark")["text"].to_pylist()
    rows = join_with_inputs(results[queries.benchmark_leaks], "documents")
    confusion = Counter(
        (any(item in row["text"] for item in items), row["contaminated"])
        for row in rows
    )
    assert (
        confusion[True, True] > 10
        and confusion[True, False] == 0
        and confusion[False, True] <= 2
    )


def test_models_are_accurate_on_held_out_documents(results):
    def get_held_out_rows(job, table_name):
        return [
            row for row in join_with_inputs(results[job], table_name) if row["held_out"]
        ]

    predictions = get_held_out_rows(queries.language_guesses, "documents")
    assert sum(row["lang"] == row["lang_pred"] for row in predictions) > 0.99 * len(
        predictions
    )
    assert sum(row["rejected"] for row in predictions) < 0.01 * len(predictions)
    scores = get_held_out_rows(queries.toxicity_scores, "labels")
    assert sum(row["toxic"] == row["predicted"] for row in scores) > 0.94 * len(scores)


def test_calibrated_rules_drop_low_quality_documents_within_false_rejection_limit(
    results,
):
    rows = join_with_inputs(results[queries.quality_verdicts], "labels")
    confusion = Counter(
        (row["quality"], row["kept"]) for row in rows if not row["base_failed"]
    )
    assert confusion[1, False] <= 0.05 * confusion[1, True] and confusion[0, False] > 10


def test_quality_and_secret_scans_run_no_python_on_executors(spark, monkeypatch):
    plans = []
    for module in (credentials, quality):
        original_materialize = module.materialize
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: plans.append(get_query_plan(df)) or original_materialize(df),
        )
    for job in (queries.quality_verdicts, queries.secret_scan):
        plans.append(get_query_plan(job(spark, sample_data_dir("sf0.001"))))
    forbidden_operators = (
        "Python",
        "Arrow",
        "Pandas",
        "RDD",
        "CartesianProduct",
        "NestedLoopJoin",
    )
    assert len(plans) > 6 and not any(
        name in plan for plan in plans for name in forbidden_operators
    )


@pytest.mark.parametrize("job", [queries.repeated_passages, queries.archive_round_trip])
def test_result_is_unchanged_after_executor_loss(spark, results, job):
    with lose_executors(spark):
        result = job(spark, sample_data_dir("sf0.01"))
    assert_same_rows(result, results[job])


def test_results_are_unchanged_when_annotations_are_too_large_to_broadcast(
    spark, results, monkeypatch
):
    monkeypatch.setattr(annotations, "fits_broadcast", lambda _: False)
    exact_jobs = (
        queries.near_duplicates,
        queries.repeated_passages,
        queries.archive_round_trip,
    )
    jobs = (*exact_jobs, queries.toxicity_scores)
    *exact_results, scores = parallel_map(
        spark, lambda job: job(spark, sample_data_dir("sf0.01")).toArrow(), jobs
    )
    for job, result in zip(exact_jobs, exact_results):
        assert_same_rows(result, results[job])
    actual, expected = (
        table.sort_by("doc_id")["score"] for table in (scores, results[jobs[-1]])
    )
    assert actual.to_pylist() == pytest.approx(expected.to_pylist(), abs=1e-3)


def test_edge_case_deduplication_is_unchanged_without_broadcast(spark, monkeypatch):
    docs_df = materialize(make_edge_case_tables(spark)["documents"])
    expected_df = drop_near_duplicates(docs_df)
    monkeypatch.setattr(annotations, "fits_broadcast", lambda _: False)
    assert_same_rows(drop_near_duplicates(docs_df), expected_df)


def test_job_runs_from_cli(spark, tmp_path, results):
    main(
        f"license_scan --data-dir {sample_data_dir('sf0.01')} --output {tmp_path}/rows".split()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows"), results[queries.license_scan]
    )


def test_jobs_return_one_row_per_edge_case_input_row(spark, tmp_path, results):
    tables = make_edge_case_tables(spark)
    id_counts = Counter(tables["documents"].toArrow()["doc_id"].to_pylist())
    for job, result in run_all(spark, save(tmp_path, **tables)).items():
        assert result.column_names == results[job].column_names
        assert Counter(result.column(0).to_pylist()) == id_counts, job.__name__


def test_empty_tables_produce_empty_results(spark, tmp_path, results):
    for job, result in run_all(
        spark, save(tmp_path, **make_edge_case_tables(spark, False))
    ).items():
        assert (len(result), result.schema.types) == (0, results[job].schema.types)
