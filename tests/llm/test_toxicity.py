"""Tests for toxicity scoring. The abusive texts are synthetic test data."""

import numpy as np
import pyarrow as pa

from feedlake.llm.label_model import fit_label_model
from feedlake.llm.toxicity import (
    _build_training_examples,
    score_toxicity,
    train_toxicity_model,
)
from feedlake.llm.voters import LABELING_FUNCTIONS, Terms, apply_labeling_functions
from tests.llm.corpora import collect_sorted_by_id, documents, generate_text
from tests.support import collect_dicts, create_df

LABEL_SCHEMA = "doc_id bigint, toxic int"


def predict_toxic_flags(spark, model, texts):
    return [
        row["score"] >= 0.5
        for row in collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    ]


def test_labeling_functions_match_words_stems_and_patterns():
    texts = ["You are such an IDIOT!", "Thanks a lot.", "shut up, f*ck", "Damnable", ""]
    votes = apply_labeling_functions(Terms(pa.array(texts)), LABELING_FUNCTIONS)
    assert [
        [lf.name for lf, fired in zip(LABELING_FUNCTIONS, row) if fired]
        for row in votes
    ] == [
        ["insults", "personal_attack"],
        ["courtesy"],
        ["dismissal", "masked_profanity"],
        ["profanity"],
        [],
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.7, 0.6, 0.5, 0.5, 0.05], [0.01, 0.03, 0.02, 0.2, 0.4]
    )
    votes = rng.random(rates.shape) < rates
    votes, polarities = np.column_stack([votes, votes[:, 3]]), np.array(
        [1, 1, 1, 1, -1, 1]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, polarities, np.full(len(counts), np.nan))

    expected_accuracies = [
        (y_true[fired] == (polarity > 0)).mean()
        for fired, polarity in zip(votes.T, polarities)
    ]
    assert np.allclose(model.accuracies, expected_accuracies, atol=0.02)
    assert abs(model.prior - 0.2) < 0.01
    assert model.correlations[3, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1]], bool)) < 0.1


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    abusive_phrases = ["idiot stupid", "moron shit", "pathetic loser, shut up"]
    toxic = [
        f"{generate_text(n, 40)} {abusive_phrases[n % 3]} zorbling" for n in range(45)
    ]
    docs_df = documents(spark, toxic + [generate_text(-n, 40) for n in range(1, 250)])
    model = train_toxicity_model(docs_df, create_df(spark, LABEL_SCHEMA, []))
    unseen_text = generate_text("new", 40)
    texts = [
        f"zorbling {unseen_text} zorbling",
        unseen_text,
        f"{generate_text(0, 50_000)} stupid idiot zorbling",
        "",
        None,
    ]
    assert predict_toxic_flags(spark, model, texts) == [True, False, True, False, False]


def test_classifier_learns_new_language_from_labels_without_overfitting_to_duplicates(
    spark,
):
    duplicate = f"{generate_text('copied', 30, 'bb')} гадость"
    toxic = [f"гадость {generate_text(n, 40, 'cc')} гадость" for n in range(12)] + [
        duplicate
    ] * 100
    clean = [generate_text(-n, 40, "cc") for n in range(1, 150)]
    label_rows = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [*label_rows, (0, None), (0, 0), (None, 1), (9999, 1)]
    )
    model = train_toxicity_model(documents(spark, toxic + clean), labels_df)
    texts = [
        f"Гадость! {generate_text('new', 30, 'cc')} гадость",
        duplicate.removesuffix("гадость"),
    ]
    assert predict_toxic_flags(spark, model, texts) == [True, False]


def test_training_examples_keep_all_rows_and_downweight_only_near_duplicates(spark):
    distinct_texts = [
        f"{generate_text(n, 30)} {generate_text('footer', 40)}" for n in range(60)
    ]
    duplicate = generate_text("copied", 200)
    texts = [
        *distinct_texts,
        duplicate,
        duplicate,
        f"{duplicate} kaki",
        f"{duplicate} toto",
        f"{duplicate} idiot",
    ]
    labels = [n % 2 for n in range(60)] + [0, 0, 0, 0, 1]
    rows = collect_dicts(
        _build_training_examples(
            documents(spark, texts),
            create_df(spark, LABEL_SCHEMA, [*enumerate(labels)]),
        )
    )
    assert len(rows) == len(texts)
    expected = zip(texts, labels, [1] * 60 + [1 / 4] * 4 + [1])
    assert sorted((row["text"], row["known"], row["weight"]) for row in rows) == sorted(
        expected
    )
