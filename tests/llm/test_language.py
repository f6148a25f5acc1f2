import math
import random
from collections import Counter

import numpy as np
import pytest

from feedlake.llm.language import identify_languages, train_language_models
from tests.llm.brute_force import sliding_windows
from tests.llm.corpora import SYLLABLES, collect_sorted_by_id, documents, generate_text
from tests.support import create_df

EXAMPLE_SCHEMA = "text string, lang string"
ALPHABET_SIZE = 2**14


@pytest.fixture(scope="module")
def models(session):
    rows = [
        (generate_text(n, 5 + n, lang), lang) for lang in SYLLABLES for n in range(90)
    ]
    edge_case_rows = [(None, "aa"), ("", "dd"), ("123", "ee"), ("unlabelled", None)]
    return train_language_models(
        create_df(session, EXAMPLE_SCHEMA, rows + edge_case_rows)
    )


def kneser_ney(texts: list[str], order: int):
    """Return a function computing P(last character | context) by the textbook Kneser-Ney recursion."""
    ngrams = (
        ngram
        for text in texts
        for ngram in sliding_windows(f"{' ' * (order - 1)}{text} ", order)
    )
    counts = {order: Counter(ngrams)}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        n1, n2 = (list(ngram_counts.values()).count(n) + 1 for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = discount * len(context_counts) * probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff_mass) / sum(
            context_counts
        )

    return probability


def test_cross_entropy_matches_kneser_ney_reference(spark):
    texts = [generate_text(n, 12, "bb") for n in range(4)]
    trained_models = train_language_models(
        create_df(spark, EXAMPLE_SCHEMA, [(t, "bb") for t in texts]), order=3
    )
    [row] = collect_sorted_by_id(
        identify_languages(
            documents(spark, ["Verlich, 42 Übung... xyz"]), trained_models
        )
    )
    probs = list(map(kneser_ney(texts, 3), sliding_windows("  verlich übung xyz ", 3)))
    assert row["n_scored"] == len(probs)
    assert row["cross_entropy"] == pytest.approx(
        -sum(map(math.log2, probs)) / len(probs)
    )


def test_model_with_over_a_million_ngrams_is_not_pruned(spark):
    # Use synthetic text of random ideographs so that almost every n-gram is unique.
    text = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x5E00), k=400_000)))
    trained_models = train_language_models(
        create_df(spark, EXAMPLE_SCHEMA, [(text, "zz"), ("kaki", "aa")])
    )
    zz_row, aa_row = collect_sorted_by_id(
        identify_languages(documents(spark, [text[500:512], "kaki"]), trained_models)
    )
    probs = list(map(kneser_ney([text], 4), sliding_windows(f"   {text[500:512]} ", 4)))
    assert zz_row["cross_entropy"] == pytest.approx(
        -sum(map(math.log2, probs)) / len(probs)
    )
    assert (zz_row["lang_pred"], aa_row["lang_pred"]) == ("zz", "aa")


@pytest.mark.parametrize("context", ["kak", " ve", "zzz"])
def test_probabilities_sum_to_one(models, context):
    ngrams = np.array(
        [
            [*map(ord, context), code_point]
            for code_point in range(1, ALPHABET_SIZE + 1)
        ],
        np.uint32,
    )
    assert np.allclose(models.probabilities(ngrams).sum(axis=1), 1)


def test_classifies_and_accepts_unseen_texts(spark, models):
    languages = list(SYLLABLES) * 60
    texts = [
        generate_text(f"new {n}", 2 + n, lang).title()
        for n, lang in enumerate(languages)
    ]
    rows = collect_sorted_by_id(identify_languages(documents(spark, texts), models))
    assert [row["lang_pred"] for row in rows] == languages
    assert all(row["score"] > 0.9 and not row["rejected"] for row in rows)


def test_scores_long_text_without_truncation(spark, models):
    text = f"{generate_text(0, 160_000, 'aa')} {generate_text(0, 300_000, 'bb')}"
    assert collect_sorted_by_id(
        identify_languages(documents(spark, [text]), models), "lang_pred"
    ) == ["bb"]


def test_rejects_unknown_languages_and_texts_without_letters(spark, models):
    noise = "".join(random.Random(0).choices("kitonamr ", k=500))
    texts = [
        "The quick brown fox jumps over a dog",
        "塔" * 20,
        noise,
        None,
        "",
        "12 + 3\u0301",
    ]
    rows = collect_sorted_by_id(identify_languages(documents(spark, texts), models))
    assert all(row["rejected"] for row in rows)
    assert all(row["lang_pred"] in SYLLABLES for row in rows[:3])
    assert [(row["lang_pred"], row["score"]) for row in rows[3:]] == [("und", 0.0)] * 3


def test_untrained_models_accept_text_with_letters(spark):
    untrained_models = train_language_models(
        create_df(spark, EXAMPLE_SCHEMA, [("unlabelled", None)])
    )
    [row] = collect_sorted_by_id(
        identify_languages(documents(spark, ["some text"]), untrained_models)
    )
    assert (row["lang_pred"], row["rejected"]) == ("und", False)
