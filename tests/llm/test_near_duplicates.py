import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from feedlake.runtime.session import temporary_settings
from feedlake.runtime.sizes import BROADCAST_SETTING
from tests.llm.brute_force import connected_components, shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    replace_words,
)
from tests.support import create_df, collect_sorted_tuples


@settings(deadline=None)
@given(
    st.lists(st.text("aAb\x00é \n", max_size=60), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, width):
    hashes_a, hashes_b, *_ = map(set, MinHashConfig(width).sets(pa.array(texts)))
    shingles_a, shingles_b = (shingles(text, width) for text in texts[:2])
    assert [*map(len, (hashes_a, hashes_b, hashes_a & hashes_b))] == [
        *map(len, (shingles_a, shingles_b, shingles_a & shingles_b))
    ]


def test_densified_signatures_estimate_jaccard_similarity_of_small_sets():
    minhash = MinHashConfig()
    rng = np.random.default_rng(0)
    match_rates = []
    for _ in range(500):
        hashes = rng.integers(0, 2**64, 10, np.uint64)
        left, right = (
            minhash.signature(np.sort(subset)) for subset in (hashes[:9], hashes[1:])
        )
        match_rates.append((left == right).mean())
    assert abs(np.mean(match_rates) - 0.8) < 0.01


def test_groups_match_brute_force_with_broadcast_disabled(spark):
    rng = random.Random(0)
    base_text = generate_text("base", 150)
    shared_prefix = generate_text("shared", 80)
    chained_texts = [
        replace_words(generate_text("chain", 100), range(0, 8 * step, 8))
        for step in range(10)
    ]
    edited_texts = [
        replace_words(base_text, rng.sample(range(150), n % 6), f"e{n}x")
        for n in range(60)
    ]
    prefixed_texts = [f"{shared_prefix} {generate_text(n, n)}" for n in range(1, 60, 2)]
    threshold_cases = [
        "a b c d e f g",
        "A  b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chained_texts,
        *edited_texts,
        *prefixed_texts,
        *threshold_cases,
        *[base_text] * 70,
    ]
    with temporary_settings(spark, {BROADCAST_SETTING: "0"}):
        rows = collect_sorted_by_id(
            find_near_duplicate_groups(documents(spark, texts), MinHashConfig(4))
        )
    expected = connected_components(dict(enumerate(texts)), 4)
    assert [row["component_id"] for row in rows] == list(expected.values())
    assert [row["n_shingles"] for row in rows] == [
        len(shingles(text, 4)) for text in texts
    ]
    assert [row["kept"] for row in rows[-74:-70]] == [True, False, True, True]


def test_links_similar_texts_that_match_no_bucket_center(spark):
    class OneBucket(MinHashConfig):
        def signature(self, shingles):
            return np.zeros(self.bands * self.bins_per_band, np.uint64)

    texts = [
        text
        for n in range(8)
        for text in (generate_text(n, 90), replace_words(generate_text(n, 90), [40]))
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, [*texts, generate_text(9, 90)]), OneBucket(bands=1)
    )
    assert collect_sorted_by_id(groups_df, "component_id") == [
        n - n % 2 for n in range(17)
    ]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, f"{text} so"),
        (None, other_text),
        (8, ""),
        (9, ""),
    ]
    docs_df = create_df(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", "'mine' AS kept"
    )
    assert collect_sorted_tuples(drop_near_duplicates(docs_df)) == [
        (None, other_text, "mine"),
        (5, text, "mine"),
        (8, "", "mine"),
        (9, "", "mine"),
    ]
