import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm import collection_bwt
from feedlake.llm.queries import repeated_passages
from feedlake.llm.repeats import RepeatSearchConfig, remove_repeats
from feedlake.llm.tasks import counts_to_offsets
from feedlake.runtime.session import temporary_settings
from feedlake.runtime.sizes import BROADCAST_SETTING
from tests.llm.brute_force import repeated_spans, shared_passages, without_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    replace_words,
    save,
)


@settings(deadline=None)
@given(
    strings=st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=9), min_size=1)
)
def test_column_wise_bwt_matches_naive_suffix_sort(tmp_path_factory, strings):
    offsets = counts_to_offsets(list(map(len, strings)))
    work_dir = tmp_path_factory.mktemp("rounds")
    expected = sorted(
        (string[start:], offset + start, [0, *string][start])
        for string, offset in zip(strings, offsets)
        for start in range(len(string))
    )
    suffixes = [[], *(suffix for suffix, _, _ in expected)]
    expected_lcp = [
        next(
            n for n, (a, b) in enumerate(zip([*previous, -1], [*current, -2])) if a != b
        )
        for previous, current in zip(suffixes, suffixes[1:])
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(collection_bwt, "_CHUNK_SUFFIXES", 4)
        symbols = np.concatenate(strings).astype(np.int32)
        result = collection_bwt.sort_suffixes(symbols, offsets, f"file:{work_dir}")
    assert list(zip(result.place, result.before)) == [entry[1:] for entry in expected]
    assert result.common.tolist() == expected_lcp
    assert not any(work_dir.iterdir())


def assert_matches_brute_force(spark, texts, config):
    rows = collect_sorted_by_id(
        remove_repeats(documents(spark, texts).repartition(8), config)
    )
    expected = repeated_spans(texts, config.window)
    assert [
        [tuple(span.values()) for span in row["removed_spans"]] for row in rows
    ] == expected
    assert [row["kept_bytes"] for row in rows] == list(
        map(without_spans, texts, expected)
    )
    return expected


def test_removes_repeats_of_at_least_400_bytes_at_any_offset(spark):
    passage = generate_text(1, 99)[:400]
    short_passage = generate_text(2, 99)[:399]
    long_text = generate_text(3, 20_000, "bb")
    texts = [
        f"A{passage}B",
        f"CC{passage}D",
        f"A{short_passage}B",
        f"C{short_passage}D",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        passage[:200],
        passage[200:],
        f"{generate_text(4, 80)}!{generate_text(4, 80)}",
        *[generate_text(5, 70)] * 2,
    ]
    texts += [replace_words(long_text, range(0, 20_000, 97)), "ab" * 201, "cd" * 200]
    spans = assert_matches_brute_force(
        spark, texts, RepeatSearchConfig(collection_bytes=1)
    )
    assert spans[:4] == [[(1, 401)], [(2, 402)], [], []]


def test_skewed_anchors_are_split_without_missing_repeats(spark):
    rng = random.Random(0)
    passage = generate_text(0, 9)[:46]

    def generate_noise() -> str:
        return "".join(rng.choices("ab\0", k=rng.randrange(40)))

    texts = [f"{generate_noise()}{passage}{generate_noise()}" for _ in range(300)] + [
        "\0" * 48,
        "\0" * 47,
    ]
    shuffle_settings = {
        BROADCAST_SETTING: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_settings):
        spans = assert_matches_brute_force(
            spark, texts, RepeatSearchConfig(48, max_segments_per_anchor=4)
        )
    assert len(set(map(tuple, spans))) > 50


def test_reports_shared_51_word_passage_below_removal_threshold(spark, tmp_path):
    passage, short_passage, unshared_passage = (
        " ".join(f"{letter}{n}" for n in range(n_words))
        for letter, n_words in zip("pso", (51, 50, 60))
    )
    reformatted = passage.upper().replace(" ", "\n ")
    texts = [
        f"a {passage} b",
        f"c c {passage}",
        reformatted,
        f"a {short_passage} b",
        f"c {short_passage} d",
    ]
    texts += [f"{unshared_passage} e {unshared_passage}", None, ""]
    rows = collect_sorted_by_id(
        repeated_passages(spark, save(tmp_path, documents=documents(spark, texts)))
    )
    assert [row["n_shared_words"] for row in rows] == [51] * 3 + [0] * 5
    assert [row["shares_passage"] for row in rows] == [True] * 3 + [False] * 5
    assert [row["n_removed"] for row in rows] == [0] * 8


def test_shared_passages_match_brute_force_on_skewed_and_self_repeating_texts(
    spark, tmp_path
):
    rng = random.Random(0)
    passage = generate_text(0, 10)

    def generate_noise() -> str:
        return " ".join(
            rng.choices(["a", "bb", "c" * 9], [6, 2, 1], k=rng.randrange(30))
        )

    texts = [
        f"{generate_noise()} {passage} {generate_noise()} " * rng.randint(1, 3)
        for _ in range(120)
    ]
    texts += [
        *[generate_text(1, 12)] * 2,
        *[generate_text(2, 11)] * 2,
        "a " * 90,
        "z " * 90,
        *EDGE_CASE_TEXTS,
    ]
    data_dir = save(tmp_path, documents=documents(spark, texts))
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    config = RepeatSearchConfig(400, 32)
    with temporary_settings(spark, {BROADCAST_SETTING: "0"}):
        rows = collect_sorted_by_id(remove_repeats(docs_df, config, passage_words=12))
    expected = {
        "shared_passages": shared_passages(texts, 12),
        "removed_spans": repeated_spans(texts, 400),
    }
    for column, spans in expected.items():
        assert [[tuple(span.values()) for span in row[column]] for row in rows] == spans
    assert len(set(map(tuple, expected["shared_passages"]))) > 50
