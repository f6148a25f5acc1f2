"""Byte-level BPE encoding and decoding, using divide and conquer for long texts.

A long text is recursively split at its midpoint, ignoring token boundaries, and the leaf chunks are
encoded in separate tasks. Chunks are then merged bottom-up: the tokens around each boundary are
re-encoded in a window that doubles until its first and last tokens match those on both sides. The
result is identical to encoding the whole text with the `tokenizers` library.
"""

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm.corpus import content_digest, repartition_if_small, sanitize_text
from feedlake.llm.tasks import as_lists, make_batch_udf, counts_to_offsets, share

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"
#: Maximum leaf chunk length in code points. Longer texts are recursively split in half.
LEAF_CHARACTERS = 2**15

#: Byte-level pre-tokenizer regex. Whitespace is first consumed in fixed-size blocks, which gives
#: the same matches but avoids a backtracking stack overflow on runs of millions of characters.
_SPLIT_PATTERN = (
    r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"""
    r"|(?:\s{256})*\s+(?!\S)|\s+"
)
#: A chunk boundary affects pre-tokenization for fewer bytes than this, unless it splits an
#: added token.
_SPLIT_CONTEXT_BYTES = 16
_IDS = pa.list_(pa.int32())


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE token IDs, keyed by token bytes in `ranks` and by token text in `added`."""

    ranks: dict[bytes, int]
    added: dict[str, int]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file from any filesystem that Spark supports.

        Defaults to `DEFAULT_FILE` in the local directory given by `TOKENIZER_DIR`.
        """
        if path:
            return cls.parse(spark.read.text(path, wholetext=True).first()[0])
        return cls.parse(
            Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE).read_text("utf-8")
        )

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse a tokenizer JSON definition.

        Raises ValueError if rank-based merging would not reproduce the tokenizer exactly.
        """
        config = json.loads(tokenizer_json)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        if not (
            _is_plain_byte_level(config)
            and _merges_follow_ids(tokenizer_json, added_tokens)
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        byte_decoder = _build_byte_decoder()
        ranks = {
            bytes(map(byte_decoder.get, token)): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        return cls(ranks, added_tokens)

    def encode(self, text: str) -> np.ndarray:
        return self._encoder.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        """Decode lists of token IDs, skipping unknown IDs and replacing invalid UTF-8."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._token_bytes) - 1
        tokens = self._token_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = pa.LargeListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
        byte_strings = pc.binary_join(tokens, b"").to_pylist()
        return [
            None if data is None else data.decode(errors="replace")
            for data in byte_strings
        ]

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token IDs of consecutive chunks into the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two token sequences, re-encoding the tokens around their boundary.

        A sequence is the correct encoding of its text if the same holds for each adjacent token
        pair. That is guaranteed once the re-encoded window matches each side over a longer span
        than the boundary's effect on pre-tokenization.
        """
        margin = _SPLIT_CONTEXT_BYTES + max(
            (len(text.encode()) for text in self.added), default=0
        )
        radius = 2 * margin
        while True:
            start = max(len(left) - radius, 0)
            stop = min(radius, len(right))
            while start > 0 and self._starts_inside_character[left[start]]:
                start -= 1
            while stop < len(right) and self._starts_inside_character[right[stop]]:
                stop += 1
            old_ids = np.concatenate([left[start:], right[:stop]])
            new_ids = self.encode(self._encoder.decode(old_ids.tolist()))
            left_matches = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[:margin]
            )
            right_matches = stop == len(right) or np.array_equal(
                new_ids[-margin:], old_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[stop:]])
            radius *= 2

    @cached_property
    def _encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "leaves",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.added,
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Token bytes indexed by ID, with a trailing empty sentinel for unknown IDs."""
        bytes_by_id = {rank: token for token, rank in self.ranks.items()}
        bytes_by_id |= {rank: text.encode() for text, rank in self.added.items()}
        return pa.array(
            [bytes_by_id.get(rank, b"") for rank in range(max(bytes_by_id) + 2)],
            pa.binary(),
        )

    @cached_property
    def _starts_inside_character(self) -> list[bool]:
        return [
            b"\x80" <= token[:1] < b"\xc0" for token in self._token_bytes.to_pylist()
        ]


def _build_byte_decoder() -> dict[str, int]:
    """Build the character-to-byte mapping used by byte-level tokenizer files.

    Visible bytes keep their own code point; the rest are assigned sequentially from U+0100.
    """
    visible_bytes = {
        chr(byte): byte for byte in range(33, 256) if chr(byte).isprintable()
    }
    remapped_bytes = [byte for byte in range(256) if chr(byte) not in visible_bytes]
    return visible_bytes | {
        chr(code_point): byte for code_point, byte in enumerate(remapped_bytes, 256)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, model_options))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _merges_follow_ids(tokenizer_json: str, added_tokens: dict[str, int]) -> bool:
    """Check whether merging by lowest token ID is equivalent to following the merge list.

    This holds if IDs increase along the list and every token's bytes encode to that token.
    """
    model_config = json.loads(tokenizer_json)["model"]
    model = Tokenizer.from_str(tokenizer_json).model
    merged_ids = [
        model_config["vocab"]["".join(pair).replace(" ", "")]
        for pair in model_config["merges"]
    ]
    all_round_trip = all(
        len(model.tokenize(token)) == 1
        for token in model_config["vocab"]
        if token not in added_tokens
    )
    return all_round_trip and bool(np.all(np.diff(merged_ids) > 0))


def _split_recursively(text: str, max_chunk_chars: int) -> list[str]:
    if len(text) <= max_chunk_chars:
        return [text]
    middle = len(text) // 2
    return _split_recursively(text[:middle], max_chunk_chars) + _split_recursively(
        text[middle:], max_chunk_chars
    )


def _to_token_id_lists(id_arrays: list[np.ndarray]) -> pa.Array:
    return as_lists(np.concatenate(id_arrays), list(map(len, id_arrays)))


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    max_chunk_chars: int = LEAF_CHARACTERS,
    with_decoded: bool = False,
) -> DataFrame:
    """Return `doc_id` and `token_ids` per row, with no truncation, padding or extra special tokens.

    Null or empty text yields an empty list. An added token that appears in the text, such as the
    end-of-text marker, is encoded as that token. Only texts longer than `max_chunk_chars` are
    shuffled; duplicate rows among them are encoded once, then expanded to their original count.

    `with_decoded` adds the same column as `decode`, avoiding a second round trip to Python.
    """
    spark = docs_df.sparkSession
    shared_vocab = share(spark, vocabulary)

    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_split_recursively(text, max_chunk_chars) for text in texts.to_pylist()]
        )

    def encode_chunks(texts: pa.Array) -> pa.Array:
        return _to_token_id_lists(
            [shared_vocab.value.encode(text) for text in texts.to_pylist()]
        )

    def merge_chunks(chunked_docs: pa.Array) -> pa.Array:
        chunks_per_doc = (
            [chunk.values.to_numpy() for chunk in doc.values] for doc in chunked_docs
        )
        return _to_token_id_lists(
            list(map(shared_vocab.value.concatenate, chunks_per_doc))
        )

    def build_result_column(
        compute_ids: Callable[[pa.Array], pa.Array], column: str
    ) -> Column:
        result_type = pa.struct(
            {"token_ids": _IDS} | ({"decoded": pa.string()} if with_decoded else {})
        )

        def process_batch(batch: pa.Array) -> pa.Array:
            ids = compute_ids(batch)
            decoded = (
                [pa.array(shared_vocab.value.decode(ids), pa.string())]
                if with_decoded
                else []
            )
            return pa.StructArray.from_arrays([ids, *decoded], fields=list(result_type))

        return make_batch_udf(spark, process_batch, result_type)(column).alias(
            "outcome"
        )

    texts_df = repartition_if_small(
        docs_df.select("doc_id", sanitize_text().alias("text"))
    )
    is_short = F.length("text") <= max_chunk_chars
    chunks = make_batch_udf(spark, split_texts, pa.list_(pa.string()))("text").alias(
        "halves"
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"]
    long_docs_df = (
        texts_df.filter(~is_short)
        .select("doc_id", content_digest(F.col("text")).alias("digest"), chunks)
        .select("doc_id", "digest", F.posexplode("halves").alias("place", "text"))
        .groupBy("doc_id", "digest", "place", "text")
        .count()
        .withColumn("ids", make_batch_udf(spark, encode_chunks, _IDS)("text"))
        .groupBy("doc_id", "digest", "count")
        .agg(sorted_chunks.alias("leaves"))
        .select("doc_id", "count", build_result_column(merge_chunks, "leaves"))
        .select(
            "doc_id", "outcome", F.explode(F.sequence(F.lit(1), "count")).alias("copy")
        )
    )
    short_docs_df = texts_df.filter(is_short).select(
        "doc_id", build_result_column(encode_chunks, "text")
    )
    return short_docs_df.union(long_docs_df.drop("copy")).select("doc_id", "outcome.*")


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, including added tokens, into a new `decoded` column.

    Null lists decode to null, unknown and null IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    shared_vocab = share(df.sparkSession, vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(shared_vocab.value.decode(id_lists), pa.string())

    decode_udf = make_batch_udf(df.sparkSession, decode_batch, pa.string())
    return df.withColumn("decoded", decode_udf("token_ids"))
