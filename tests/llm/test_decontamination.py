"""The benchmark items in these tests are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm.decontamination import (
    LeakSearchConfig,
    find_best_lcs_window,
    find_leaks,
)
from feedlake.llm.svd import randomized_svd
from feedlake.llm.word_order import WordOrderIndex
from tests.llm.brute_force import lcs_length, words_between_punctuation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    replace_words,
)
from tests.support import sample_table, create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def find_leaked_item_ids(spark, texts, benchmark_df, *search_args):
    leaks_by_doc = collect_sorted_by_id(
        find_leaks(documents(spark, texts), benchmark_df, *search_args), "leaks"
    )
    return [[leak["item_id"] for leak in leaks] for leaks in leaks_by_doc]


@settings(deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=6), st.lists(st.integers(0, 7)))
def test_best_lcs_window_matches_dynamic_programming(pattern, words):
    windows = (words[start : start + 2 * len(pattern)] for start in range(len(words)))
    expected_length = max(
        (lcs_length(pattern, window) for window in windows), default=0
    )
    assert find_best_lcs_window(pattern, words, needed=1)[0] == expected_length


@pytest.mark.parametrize("longest", [5, 64, 90])
def test_word_order_index_has_no_false_negatives_with_random_weights(
    longest, monkeypatch
):
    monkeypatch.setattr("feedlake.llm.word_order._HITS_PER_STEP", 200)
    rng = np.random.default_rng(0)
    patterns = [rng.integers(20, size=n) for n in (1, longest // 2, longest)]
    min_matches = [len(p) * 2 // 5 + 1 for p in patterns]
    words = rng.integers(20, size=1000)
    batches = WordOrderIndex(patterns, min_matches, rng.random(20)).search(words)
    candidates = {pair for batch in batches for pair in zip(*batch)}
    for pattern_id, pattern in enumerate(patterns):
        windows = [
            range(n, min(n + 2 * len(pattern), len(words))) for n in range(len(words))
        ]
        matches = [
            w
            for w in windows
            if find_best_lcs_window(pattern, words[w], min_matches[pattern_id])[0]
        ]
        assert matches and all(
            any((position, pattern_id) in candidates for position in w) for w in matches
        )


def test_randomized_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(300, 5)) @ rng.normal(size=(5, 60)) * (rng.random(60) < 0.5)
    )
    rows = [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in matrix]
    matrix_df = create_df(
        spark, "columns array<int>, values array<float>", [*rows, ([], [])]
    )
    values, vectors = randomized_svd(matrix_df.repartition(3), n_columns=60, rank=3)
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    assert np.allclose(values, exact_values[:3], rtol=1e-4)
    assert np.allclose(np.abs(exact_vectors[:3] @ vectors), np.eye(3), atol=1e-3)


def test_detects_copies_paraphrases_and_answers_but_not_incidental_overlap(spark):
    item = generate_text("item", 40)
    long_item = generate_text("long item", 400)
    weak_match = replace_words(item, [n for n in range(40) if n % 5 < 3])
    cases = {
        item.upper().replace(" ", ",\n"): [1],
        replace_words(item, range(0, 40, 3)): [1],
        f"{weak_match} the answer is forty two": [1],
        weak_match: [],
        " ".join(reversed(item.split())): [],
        " ".join(long_item.split()[200:260]): [2],
        "": [],
    }
    texts = [
        f"{generate_text(n, 100)} {snippet} {generate_text(-n, 70)}"
        for n, snippet in enumerate(cases, 1)
    ]
    items = [
        (1, item, "Forty two"),
        (1, item, "Forty two"),
        (2, long_item, None),
        (3, None, None),
    ]
    benchmark_df = create_df(spark, f"{BENCHMARK_SCHEMA}, answer string", items)
    leaked_ids = find_leaked_item_ids(
        spark,
        [*texts, f"{generate_text(0, 200_000)} {item}", *EDGE_CASE_TEXTS],
        benchmark_df,
    )
    assert leaked_ids == [*cases.values(), [1], *[[]] * len(EDGE_CASE_TEXTS)]


def test_maintains_recall_with_more_items_than_dimensions_and_multiple_blocks(spark):
    rng = random.Random(0)
    items = [generate_text(f"item {n}", rng.randint(16, 60)) for n in range(400)]
    paraphrases = [
        replace_words(item, range(1, len(item.split()), 4)) for item in items
    ]
    texts = [
        f"{generate_text(n, n % 90)} {text} {generate_text(-n, 50)}"
        for n, text in enumerate(paraphrases)
    ]
    # Leak the first item into a third of the corpus so that its words are the most frequent.
    texts += [f"{generate_text(n, 30, 'bb')} {items[0]}" for n in range(200)]
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    leaked_ids = find_leaked_item_ids(
        spark, texts, benchmark_df, LeakSearchConfig(rank=64, block_bytes=60_000)
    )
    assert sum(leaked_ids[n] == [n] for n in range(400)) >= 0.98 * 400
    assert leaked_ids[400:] == [[0]] * 200


def test_search_has_high_recall_against_brute_force(spark):
    rng = random.Random(0)
    benchmark_texts = sample_table("sf0.01", "benchmark")["text"].to_pylist()
    items = [
        words_between_punctuation(text)[: LeakSearchConfig.passage_words]
        for text in benchmark_texts
    ]
    texts = []
    for text in sample_table("sf0.001", "documents")["text"].to_pylist():
        item = rng.choice(items)
        replaced_positions = rng.sample(
            range(len(item)), rng.randint(0, len(item) // 2)
        )
        texts.append(
            f"{text} {replace_words(' '.join(item), replaced_positions)} {text[:200]}"
        )
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(map(words_between_punctuation, texts))
        for item_id, item in enumerate(items)
        if find_best_lcs_window(
            item, words, max((len(item) + 1) // 2, LeakSearchConfig.min_words)
        )[0]
    }
    leaked_ids = find_leaked_item_ids(
        spark,
        texts,
        create_df(spark, BENCHMARK_SCHEMA, [*enumerate(map(" ".join, items))]),
    )
    actual = {
        (doc_id, item_id) for doc_id, ids in enumerate(leaked_ids) for item_id in ids
    }
    assert len(actual & expected) >= 0.9 * len(expected) > 100


def leaks_without_rare_words(spark, replace_fraction):
    """Return the (doc_id, item_id) pairs found by the search and those found by brute force."""
    benchmark_texts = sample_table("sf0.1", "benchmark")["text"].to_pylist()
    items = [
        words_between_punctuation(text.lower())[: LeakSearchConfig.passage_words]
        for text in benchmark_texts
    ]
    base_docs = sample_table("sf0.01", "documents")["text"].to_pylist()
    base_docs = [words_between_punctuation(text.lower()) for text in base_docs]
    word_counts = Counter(word for words in base_docs for word in words)
    texts = []
    for item, base_doc in zip(items * 3, base_docs):
        rarest_positions = sorted(
            range(len(item)), key=lambda position: word_counts[item[position]]
        )
        paraphrase = replace_words(
            " ".join(item), rarest_positions[: int(replace_fraction * len(item))]
        )
        texts.append(" ".join([*base_doc[:60], paraphrase, *base_doc[60:120]]))
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(map(str.split, texts))
        for item_id, item in enumerate(items)
        if find_best_lcs_window(
            item, words, max((len(item) + 1) // 2, LeakSearchConfig.min_words)
        )[0]
    }
    leaked_ids = find_leaked_item_ids(
        spark,
        texts,
        create_df(spark, BENCHMARK_SCHEMA, [*enumerate(map(" ".join, items))]),
    )
    return {
        (doc_id, item_id) for doc_id, ids in enumerate(leaked_ids) for item_id in ids
    }, expected


@pytest.mark.parametrize("share", [1 / 3, 1 / 2])
def test_detects_paraphrases_with_rarest_words_replaced(spark, share):
    actual, expected = leaks_without_rare_words(spark, share)
    assert len(actual & expected) == len(expected) > 500


def test_detects_short_item_leaked_into_one_third_of_large_corpus(spark):
    item = generate_text("short item", 15)
    docs = [[f"rare{n}x{position}" for position in range(70)] for n in range(10_000)]
    for n in range(0, len(docs), 3):
        docs[n].insert(n % 71, item)
    leaked_ids = find_leaked_item_ids(
        spark,
        list(map(" ".join, docs)),
        create_df(spark, BENCHMARK_SCHEMA, [(7, item)]),
    )
    assert leaked_ids[::3].count([7]) == 3334
    assert leaked_ids.count([]) == 6666


def test_cosine_scores_match_exact_svd_of_all_distinct_texts(spark):
    rng = random.Random(0)
    item = [f"word{n}" for n in range(12)]
    passages = [[*item[:9], "own"]] + [
        [*rng.sample(item, 4), f"own{n}"] for n in range(50)
    ]
    passages += [passages[1]] * 9
    word_counts = Counter(word for words in passages for word in words)
    idf = {
        word: np.log((len(passages) + 2) / (n + 1)) for word, n in word_counts.items()
    }

    def vectorize(words):
        norm = np.linalg.norm([idf[word] for word in words])
        return np.array([idf[word] * (word in words) for word in item]) / norm

    basis = np.linalg.svd(
        [vectorize(words) for words in [item, *set(map(tuple, passages))]]
    )[2][:2]
    query_vector = basis @ vectorize(item)
    leak_vector = basis @ vectorize(passages[0])
    # Pad with spaces to grow the corpus to 12 MB while keeping each text a single passage.
    docs_df = documents(spark, [" ".join(words).ljust(200_000) for words in passages])
    leaks_df = find_leaks(
        docs_df,
        create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))]),
        LeakSearchConfig(rank=2),
    )
    [leak], *other_leaks = collect_sorted_by_id(leaks_df.drop("text"), "leaks")
    assert leak["cosine"] == pytest.approx(
        leak_vector @ query_vector / (query_vector @ query_vector), abs=1e-5
    )
    assert leak["cosine"] < 1 and not any(other_leaks)


def test_empty_benchmark_yields_no_leaks(spark):
    assert find_leaked_item_ids(
        spark, [generate_text(0, 50)], create_df(spark, BENCHMARK_SCHEMA, [])
    ) == [[]]
