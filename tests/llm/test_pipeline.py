import hashlib

import pytest

import corpus_pipeline
from feedlake.llm.corpus import load
from feedlake.llm.svd import randomized_svd
from feedlake.runtime.parallel import parallel_map
from feedlake.runtime.workspace import materialize
from tests.llm.corpora import documents, generate_text, replace_words, save
from tests.llm.test_queries import make_edge_case_tables
from tests.support import collect_dicts, create_df

BENCHMARK_TEXT = generate_text("item", 40)
CLEAN_TEXTS = [generate_text(n, 120) for n in range(60)]
# The password below is fake test data.
INJECTED_TEXTS = {
    100: "The quick brown fox jumps over the lazy dog.",
    101: None,
    200: CLEAN_TEXTS[3],
    201: replace_words(CLEAN_TEXTS[4], [119], "kaki"),
    300: f"{generate_text('a', 50)} {BENCHMARK_TEXT} {generate_text('b', 50)}",
    400: f"{generate_text('c', 200)} password=made-up-value",
}


def make_input_tables(spark):
    texts = dict(enumerate(CLEAN_TEXTS)) | INJECTED_TEXTS
    rows = [
        (doc_id, text, None if doc_id == 100 else "aa", "s", len(text or ""))
        for doc_id, text in texts.items()
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return {
        "documents": create_df(spark, schema, rows),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(0, BENCHMARK_TEXT)]
        ),
    }


@pytest.fixture(scope="module")
def outputs(session, tmp_path_factory):
    """Map each test corpus to its input documents followed by the output of each stage."""
    corpora = {
        "planted": make_input_tables(session),
        "odd": make_edge_case_tables(session),
        "empty": make_edge_case_tables(session, keep_rows=False),
    }
    input_dirs = [
        save(tmp_path_factory.mktemp(name), **tables)
        for name, tables in corpora.items()
    ]

    def run_all_stages(input_dir):
        stage_dfs = [load(session, input_dir, "documents")]
        for _, stage in corpus_pipeline.STAGES:
            stage_dfs.append(materialize(stage(session, stage_dfs[-1], input_dir)))
        return stage_dfs

    return dict(zip(corpora, parallel_map(session, run_all_stages, input_dirs)))


def test_each_stage_removes_expected_cases_and_preserves_clean_documents(outputs):
    stage_rows = [
        {row["doc_id"]: row for row in collect_dicts(df)} for df in outputs["planted"]
    ]
    dropped_ids = [
        set(before) - set(after) for before, after in zip(stage_rows, stage_rows[1:])
    ]
    assert dropped_ids == [{100, 101}, {200, 201}, {300}, set(), set()]

    redacted = INJECTED_TEXTS[400].replace("made-up-value", "[REDACTED]")
    assert (stage_rows[4][400]["text"], stage_rows[4][400]["n_chars"]) == (
        redacted,
        len(redacted),
    )
    assert all(
        stage_rows[4][doc_id] == stage_rows[0][doc_id]
        for doc_id in range(len(CLEAN_TEXTS))
    )
    assert (
        stage_rows[5][400]["decoded_sha256"]
        == hashlib.sha256(redacted.encode()).hexdigest()
    )


@pytest.mark.parametrize("corpus", ["planted", "odd", "empty"])
def test_stages_before_tokenization_preserve_input_schema(outputs, corpus):
    input_df, *cleaned_dfs, tokens_df = outputs[corpus]
    assert all(df.dtypes == input_df.dtypes for df in cleaned_dfs)
    assert tokens_df.count() == cleaned_dfs[-1].count()


def test_decontamination_stage_fits_svd_on_all_texts(spark, tmp_path, monkeypatch):
    svd_results = []

    def svd_spy(*args, **kwargs):
        svd_results.append(randomized_svd(*args, **kwargs))
        return svd_results[-1]

    monkeypatch.setattr("feedlake.llm.decontamination.randomized_svd", svd_spy)
    # Pad the corpus to 12 MB with spaces. Each text is one benchmark word, so its row has unit norm.
    texts = [word.ljust(300_000 + n) for n, word in enumerate(BENCHMARK_TEXT.split())]
    input_dir = save(
        tmp_path, **make_input_tables(spark) | {"documents": documents(spark, texts)}
    )
    cleaned_df = corpus_pipeline.drop_benchmark_leaks(
        spark, load(spark, input_dir, "documents"), input_dir
    )
    [(singular_values, _)] = svd_results
    assert sum(singular_values**2) == pytest.approx(
        len([*texts, BENCHMARK_TEXT]), rel=1e-4
    )
    assert cleaned_df.count() == len(texts)


def test_deduplicates_edge_case_texts(outputs):
    texts = [row["text"] for row in collect_dicts(outputs["odd"][2])]
    assert len(texts) == len(set(texts)) > 5
