import random

import pytest

from feedlake.llm.licenses import LicenseNotice, find_notices
from tests.llm.brute_force import edit_distance, words_between_punctuation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def found(spark, texts, *notices):
    def summarize_match(match, text):
        return (
            match["label"],
            match["edits"],
            match["word"],
            text[match["start"] : match["end"]],
        )

    rows = collect_sorted_by_id(find_notices(documents(spark, texts), *notices))
    return [
        [summarize_match(match, row["text"]) for match in row["notices"]]
        for row in rows
    ]


def test_notice_matching_tolerates_case_punctuation_and_typos(spark):
    texts = [
        "\U0001f600 é: the MIT\n-- License.",
        "Apach Licence, then apache license",
        "GNU Genral Publiclicense",
        "submit license; the IT license; a driving license",
    ]
    assert found(spark, texts) == [
        [("mit", 0, 3, "MIT\n-- License")],
        [("apache", 2, 0, "Apach Licence"), ("apache", 0, 3, "apache license")],
        [("gpl", 2, 1, "Genral Publiclicense")],
        [],
    ]


def test_detects_adjacent_notices_and_notice_at_end_of_long_text(spark):
    [matches] = found(
        spark, ["mit license " * 3 + generate_text(0, 300_000) + " mit license"]
    )
    assert [word_index for _, _, word_index, _ in matches] == [0, 2, 4, 300_006]


def test_min_edit_distance_matches_brute_force(spark):
    rng = random.Random(0)
    phrase = "general public license"

    def generate_text_with_typos() -> str:
        chars = list(phrase)
        for _ in range(rng.randrange(6)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", " ", "e", "x", "é"]
            )
        return f"{generate_text(rng.random(), rng.randrange(3))} {''.join(chars)} so"

    def min_edit_distance(text: str) -> int | None:
        words = words_between_punctuation(text)
        candidates = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(candidate, phrase) for candidate in candidates)
        return min_distance if min_distance <= 3 else None

    texts = [generate_text_with_typos() for _ in range(400)]
    matches = found(spark, texts, [LicenseNotice("gpl", phrase, 3)])
    assert [
        min((m[1] for m in doc_matches), default=None) for doc_matches in matches
    ] == [*map(min_edit_distance, texts)]


def test_edge_case_texts_have_correct_word_counts_and_no_notices(spark):
    rows = collect_sorted_by_id(find_notices(documents(spark, EDGE_CASE_TEXTS)))
    assert all(
        row["n_words"] == len(words_between_punctuation(row["text"])) for row in rows
    )
    assert not any(row["notices"] for row in rows)


def test_rejects_phrase_shorter_than_seed_count(spark):
    with pytest.raises(ValueError, match="too short"):
        find_notices(documents(spark, []), [LicenseNotice("x", "ab", 2)])
