import math
import random

import pytest
from pyspark.sql import functions as F

from feedlake.llm import quality
from tests.llm.brute_force import quality_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import collect_dicts, create_df


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "\n", "#|\U0001f600 ", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "w " * 8,
        "w " * 9,
        f"{generate_text(1, 9)} {generate_text(2, 100_000)} {generate_text(1, 9)}",
    ]
    rows = collect_sorted_by_id(
        quality.compute_quality_metrics(
            documents(spark, texts).withColumn("lang", F.lit("aa"))
        )
    )
    for row, expected in zip(rows, map(quality_counts, texts), strict=True):
        n_words = expected["n_words"]
        n_repeated = expected["n_repeat_words"]
        expected["base_failed"] = n_words < 20 or 100 * n_repeated > 30 * n_words
        assert {name: row[name] for name in expected} == expected


def test_binomial_tail_at_upper_bound_equals_significance_level(spark):
    cases_df = create_df(
        spark, "k bigint, n bigint", [(0, 59), (3, 200), (40, 900), (5, 5), (0, 0)]
    )
    upper_bound = quality.binomial_upper_bound(F.col("k"), F.col("n"), 0.01)
    for k, n, rate in (
        row.values() for row in collect_dicts(cases_df.withColumn("rate", upper_bound))
    ):
        tail_prob = sum(
            math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1)
        )
        assert rate == 1 if k == n else tail_prob == pytest.approx(0.01)


def test_applies_per_stratum_thresholds_only_when_supported_by_labels(spark):
    def make_symbol_text(seed: int) -> str:
        return generate_text(seed, 30).replace(" ", " ## ")

    def make_plain_text(seed: int) -> str:
        return generate_text(seed, 30)

    def make_uppercase_text(seed: int) -> str:
        return generate_text(seed, 30).upper()

    # (stratum, text generator, label, row count, expected `kept` value)
    groups = [
        (None, make_plain_text, 1, 300, True),
        (None, make_symbol_text, 0, 40, False),
        (None, make_symbol_text, None, 5, False),
        ("code", make_symbol_text, 1, 300, True),
        ("code", make_uppercase_text, 0, 40, False),
        ("few labels", make_plain_text, 1, 30, True),
        ("few labels", make_symbol_text, 0, 30, True),
        ("too risky", make_plain_text, 1, 300, True),
        ("too risky", make_uppercase_text, 1, 30, True),
        ("too risky", make_uppercase_text, 0, 200, True),
    ]
    cases = [group for group in groups for _ in range(group[3])]
    docs = [
        (doc_id, make_text(doc_id), stratum)
        for doc_id, (stratum, make_text, *_) in enumerate(cases)
    ]
    labels = [(doc_id, label) for doc_id, (_, _, label, _, _) in enumerate(cases)]
    evaluated_df = quality.evaluate_quality(
        create_df(spark, "doc_id bigint, text string, source string", docs),
        create_df(
            spark, "doc_id bigint, quality int", [*labels, *labels[:9], (None, 0)]
        ),
        stratum="source",
    )
    results = collect_sorted_by_id(evaluated_df)
    assert [row["kept"] for row in results] == [
        expected_kept for *_, expected_kept in cases
    ]
    risk_bounds = {row["stratum"]: row["risk_bound"] for row in results}
    assert max(risk_bounds[None], risk_bounds["code"]) <= 0.05
    assert risk_bounds["few labels"] is risk_bounds["too risky"] is None
