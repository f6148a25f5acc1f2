import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlake.llm import bpe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import create_df, collect_sorted_tuples

TRICKY_PIECES = ["<|endoftext|>", "<|end", "'s", "'ll", "  ", "the", *"' \na0塔é"]


def tokenizer_file(name: str = bpe.DEFAULT_FILE) -> Path:
    return Path(os.environ[bpe.TOKENIZER_DIR_ENV_VAR], name)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.parse(tokenizer_file().read_text("utf-8"))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    runs=st.lists(
        st.tuples(st.sampled_from(TRICKY_PIECES) | st.text(), st.integers(1, 300))
    ),
    cuts=st.lists(st.floats(0, 1), max_size=7),
)
def test_chunked_encoding_matches_full_encoding_for_any_split(
    vocabulary, library_ids, runs, cuts
):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    bounds = [0, *sorted(int(cut * len(text)) for cut in cuts), len(text)]
    encoded_chunks = [
        vocabulary.encode(text[start:end]) for start, end in zip(bounds, bounds[1:])
    ]
    assert vocabulary.concatenate(encoded_chunks).tolist() == library_ids(text)


def test_boundary_window_expands_across_millions_of_newlines(vocabulary, library_ids):
    chunks = ["x" + "\n" * 1_200_001, "\n" * 1_200_000 + "y"]
    token_ids = vocabulary.concatenate(list(map(vocabulary.encode, chunks)))
    assert token_ids.tolist() == library_ids("".join(chunks))


def test_encoding_matches_reference_and_round_trips_at_any_length(spark, library_ids):
    vocabulary = bpe.Vocabulary.load(spark, str(tokenizer_file()))
    long_runs = [
        "a" * 20_001,
        " " * 9_000 + "x",
        "塔\U0001f600" * 3_000,
        "<|endoftext|>" * 300,
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000, "bb"), *long_runs]
    rows = collect_sorted_by_id(
        bpe.encode(documents(spark, texts), vocabulary, 500, with_decoded=True)
    )
    assert [row["token_ids"] for row in rows] == [library_ids(text) for text in texts]
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_preserves_duplicate_rows_and_duplicate_or_null_ids(spark, vocabulary):
    long_text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (None, long_text),
        (1, long_text),
        (1, long_text),
        (1, other_text),
        (2, "short"),
        (2, "short"),
    ]
    encoded_df = bpe.encode(
        create_df(spark, "doc_id bigint, text string", rows), vocabulary, 64
    )
    decoded_rows = collect_sorted_tuples(
        bpe.decode(encoded_df, vocabulary), "doc_id", "decoded"
    )
    assert sorted(decoded_rows, key=repr) == sorted(rows, key=repr)


def test_decoding_matches_reference_for_truncated_utf8_and_unknown_ids(
    spark, vocabulary, library_ids
):
    token_sequences = [library_ids("a塔")[:-1], [64, 999_999, 50_256], []]
    tokens_df = create_df(
        spark,
        "doc_id int, token_ids array<int>",
        list(enumerate([*token_sequences, None])),
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = tokenizer.decode_batch(token_sequences, skip_special_tokens=False)
    assert collect_sorted_by_id(bpe.decode(tokens_df, vocabulary), "decoded") == [
        *expected,
        None,
    ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.parse(tokenizer_file("word_bpe_49k.json").read_text("utf-8"))
