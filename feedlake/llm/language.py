"""Language identification with one character n-gram model per language.

The models use interpolated Kneser-Ney smoothing (Chen and Goodman, "An empirical study of smoothing
techniques for language modeling", 1998) over lower-cased letters, with runs of other characters
collapsed to one space. Counting and smoothing run in Spark; tasks look up n-grams in sorted hash arrays.

Each text is assigned the language with the lowest cross-entropy per character. It is rejected if
that value is still too far above the cross-entropy of the language's held-out texts.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm import hash_arrays
from feedlake.llm.corpus import repartition_if_small, sanitize_text, with_struct_fields
from feedlake.llm.hash_arrays import HashArray, ShardedHashArray
from feedlake.llm.tasks import (
    SLICE_BYTES,
    make_batch_udf,
    map_batches,
    counts_to_offsets,
    share,
    iter_slices,
)
from feedlake.llm.words import MULTIPLIER
from feedlake.operators.joins import with_group_totals
from feedlake.runtime.workspace import materialize

UNDETERMINED = "und"

_SPACE = ord(" ")
#: Approximate alphabet size of the uniform distribution that unseen characters back off to.
_ALPHABET = 2**14
_CALIBRATION_FOLDS = 5
_MIN_CALIBRATION_TEXTS = 5
#: Above roughly this length, texts vary more by topic than by sampling noise.
_STABLE_TEXT_LENGTH = 400
#: Lower bound on a language's cross-entropy standard deviation, in bits per character.
_MIN_DEVIATION = 1.0

_COUNTS = pa.schema(
    [
        ("lang", pa.string()),
        ("set_aside", pa.bool_()),
        ("gram", pa.string()),
        ("n", pa.int64()),
    ]
)
_RESULT = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("cross_entropy", pa.float64()),
        ("n_scored", pa.int64()),
        ("rejected", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (`shares`) and their sum per context (`claimed`).

    A context's remaining mass backs off to the next shorter context, so probabilities sum to one.
    """

    shares: HashArray | ShardedHashArray
    claimed: HashArray | ShardedHashArray

    @classmethod
    def of(cls, grams: list[str], probs: np.ndarray, order: int) -> "CharacterModel":
        return cls(
            *(
                HashArray.of_sums(keys, probs)
                for keys in _hash_ngrams_and_contexts(grams, order)
            )
        )


@dataclass(frozen=True)
class LanguageModels:
    """Character models keyed by language. `limits` holds each one's mean cross-entropy and tolerance."""

    order: int
    models: dict[str, CharacterModel]
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last code point given its context, per language."""
        probs = np.full((len(self.models), len(grams)), 1 / _ALPHABET)
        for length in range(1, self.order + 1):
            columns = grams.T[-length:]
            keys, key_idx = np.unique(_hash_ngrams(columns), return_inverse=True)
            contexts, context_idx = np.unique(
                _hash_ngrams(columns[:-1]), return_inverse=True
            )
            for lang_probs, model in zip(probs, self.models.values()):
                backoff_weights = np.maximum(
                    1 - model.claimed.get(contexts), np.finfo(float).eps
                )
                lang_probs *= backoff_weights[context_idx]
                lang_probs += model.shares.get(keys)[key_idx]
        return probs

    def identify(self, texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        for text_indices, chunks in _iter_text_chunks(texts):
            grams = _NGrams(chunks, self.order)
            surprisals = -np.log2(self.probabilities(grams.distinct)) * grams.is_real
            lengths[text_indices] += grams.lengths
            for lang_idx, surprisal in enumerate(surprisals):
                bits[text_indices, lang_idx] += np.add.reduceat(
                    surprisal[grams.places], grams.starts
                )
        return pa.array(map(self._verdict, texts, bits, lengths.tolist()), _RESULT)

    def _verdict(self, text: str, bits: np.ndarray, length: int) -> tuple:
        has_letter = any(map(str.isalpha, text))
        if not has_letter or not self.models:
            return UNDETERMINED, 0.0, None, 0, not has_letter
        lang = list(self.models)[bits.argmin()]
        min_bits = bits.min()
        mean_entropy, tolerance = self.limits.get(lang, (math.inf, 0.0))
        threshold = mean_entropy + tolerance * math.sqrt(
            1 / length + 1 / _STABLE_TEXT_LENGTH
        )
        entropy = float(min_bits / length)
        return (
            lang,
            1 / np.exp2(min_bits - bits).sum(),
            entropy,
            length,
            entropy > threshold,
        )


def train_language_models(
    examples: DataFrame,
    order: int = 4,
    broadcast_grams: int = 1_000_000,
    max_false_rejection: float = 0.002,
) -> LanguageModels:
    """Train models on the `text` and `lang` columns of `examples`, ignoring rows missing either.

    N-grams are never pruned. Models with up to `broadcast_grams` n-grams in total are held in memory
    at 32 bytes per n-gram; larger ones are kept on shared storage until the application ends.

    Calibration models are trained with a fifth of the texts held out. By Cantelli's inequality, at
    most a `max_false_rejection` fraction of held-out texts exceed the rejection threshold.
    Rejection is disabled for languages with fewer than five held-out texts.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    texts = examples.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    texts = repartition_if_small(texts).withColumn("set_aside", is_holdout)
    counts = map_batches(texts, lambda batches: _count_ngrams(batches, order), _COUNTS)
    grams = materialize(_apply_kneser_ney_smoothing(counts, order))
    build_models = (
        _build_in_memory_models
        if grams.count() <= broadcast_grams
        else _build_sharded_models
    )
    models = build_models(grams, order)

    def select_models(is_final: bool) -> dict[str, CharacterModel]:
        return {
            lang: models[final, lang]
            for final, lang in sorted(models)
            if final == is_final
        }

    holdout_predictions = identify_languages(
        texts.filter("set_aside"), LanguageModels(order, select_models(False))
    )
    return LanguageModels(
        order,
        select_models(True),
        _calibrate_rejection_limits(holdout_predictions, max_false_rejection),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, its posterior `score`, `cross_entropy` in bits, `n_scored` and `rejected`.

    Null texts and texts without letters are labeled `und` with score 0 and rejected. If there are
    no models, other texts are also `und` but not rejected. Ties go to the language that sorts first.
    """
    spark = docs.sparkSession
    broadcast_models = share(spark, models)
    identify_udf = make_batch_udf(
        spark, lambda texts: broadcast_models.value.identify(texts), _RESULT
    )
    return with_struct_fields(repartition_if_small(docs), identify_udf(sanitize_text()))


def _build_in_memory_models(
    grams: DataFrame, order: int
) -> dict[tuple[bool, str], CharacterModel]:
    table, models = grams.toArrow(), {}
    for is_final, lang in set(
        zip(table["is_final"].to_pylist(), table["lang"].to_pylist())
    ):
        model_rows = table.filter(
            (pc.field("is_final") == is_final) & (pc.field("lang") == lang)
        )
        probs = model_rows["share"].to_numpy()
        models[is_final, lang] = CharacterModel.of(
            model_rows["gram"].to_pylist(), probs, order
        )
    return models


def _build_sharded_models(
    grams: DataFrame, order: int
) -> dict[tuple[bool, str], CharacterModel]:
    """Store each model as consecutive n-gram shards followed by the same number of context shards."""
    layout, first_shard = [], 0
    for is_final, lang, gram_count in (
        grams.groupBy("is_final", "lang").count().collect()
    ):
        layout.append(
            (
                is_final,
                lang,
                first_shard,
                n_shards := math.ceil(gram_count / hash_arrays.SHARD_KEYS),
            )
        )
        first_shard += 2 * n_shards

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            first_shard = batch["first"].to_numpy()
            n_shards = batch["n"].to_numpy()
            for start, keys in zip(
                (first_shard, first_shard + n_shards),
                _hash_ngrams_and_contexts(batch["gram"].to_pylist(), order),
            ):
                yield [
                    start + hash_arrays.get_range_index(keys, n_shards),
                    keys.view(np.int64),
                    batch["share"],
                ]

    layout_schema = "is_final boolean, lang string, first long, n long"
    layout_df = F.broadcast(grams.sparkSession.createDataFrame(layout, layout_schema))
    shard_rows = map_batches(
        grams.join(layout_df, ["is_final", "lang"]),
        assign_shards,
        hash_arrays.SHARD_ROW_SCHEMA,
    )
    folder = hash_arrays.store_shards(shard_rows)
    return {
        (is_final, lang): CharacterModel(
            ShardedHashArray(folder, first_shard, n_shards),
            ShardedHashArray(folder, first_shard + n_shards, n_shards),
        )
        for is_final, lang, first_shard, n_shards in layout
    }


def _hash_ngrams_and_contexts(
    grams: list[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of n-grams of up to `order` characters and the hashes of their contexts."""
    codes = np.array([gram.rjust(order, "\0") for gram in grams]).view(np.uint32)
    columns = codes.reshape(-1, order).T
    return _hash_ngrams(columns), _hash_ngrams(columns[:-1])


class _NGrams:
    """Dictionary-encoded n-grams: `distinct` holds rows of code points, and `places` indexes into it.

    Each text is left-padded with spaces, and `starts` holds its offset into `places`.
    `is_real` is false for n-grams that end inside the padding.
    """

    def __init__(self, texts: list[str], order: int):
        padding = " " * (order - 1)
        joined = "".join(f"{padding}{text} " for text in texts) + padding
        codes = _normalize_code_points(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
        offsets = counts_to_offsets([len(text) + order for text in texts])
        keep_mask = (codes != _SPACE) | np.roll(codes != _SPACE, 1)
        keep_mask[offsets[:, None] + np.arange(order - 1)] = True
        sizes = np.add.reduceat(keep_mask, offsets, dtype=np.int64)[:-1]
        windows = np.lib.stride_tricks.sliding_window_view(codes[keep_mask], order)
        encoded = pa.array(_hash_ngrams(windows.T)).dictionary_encode()
        self.places = encoded.indices.to_numpy().astype(np.intp)
        distinct_idx = np.empty(len(encoded.dictionary), np.intp)
        distinct_idx[self.places] = np.arange(len(windows))
        self.distinct = windows[distinct_idx]
        self.is_real = (self.distinct[:, -2:] != _SPACE).any(axis=1)
        self.starts = counts_to_offsets(sizes)[:-1]
        self.lengths = sizes - len(padding)


def _hash_ngrams(columns: np.ndarray) -> np.ndarray:
    """Hash n-grams in columnar layout, where `columns[i]` holds code point `i` of every n-gram."""
    hashes = np.zeros(columns.shape[1], np.uint64)
    for codes in columns:
        hashes += codes
        hashes *= MULTIPLIER
    return hashes


@cache
def _normalize_code_point(code: int) -> int:
    return (
        ord(chr(code).lower()[0])
        if unicodedata.category(chr(code))[0] in "LM"
        else _SPACE
    )


def _normalize_code_points(codes: np.ndarray) -> np.ndarray:
    lookup = np.zeros(codes.max() + 1, np.uint32)
    lookup[codes] = 1
    unique_codes = np.flatnonzero(lookup)
    lookup[unique_codes] = list(map(_normalize_code_point, unique_codes.tolist()))
    return lookup[codes]


def _iter_text_chunks(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Yield (text indices, chunks) at each successive chunk offset, skipping exhausted texts."""
    for start in range(0, max(map(len, texts)), SLICE_BYTES):
        text_indices = [i for i, text in enumerate(texts) if len(text) > start]
        yield text_indices, [
            texts[i][start : start + SLICE_BYTES] for i in text_indices
        ]


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[list]:
    for batch in batches:
        for lang, is_holdout in set(
            zip(batch["lang"].to_pylist(), batch["set_aside"].to_pylist())
        ):
            in_group = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["set_aside"], is_holdout)
            )
            texts = batch["text"].filter(in_group)
            for row_slice in iter_slices(texts, max_bytes=2 * SLICE_BYTES):
                for _, chunks in _iter_text_chunks(texts[row_slice].to_pylist()):
                    grams = _NGrams(chunks, order)
                    gram_strings = (
                        grams.distinct[grams.is_real].reshape(-1).view(f"U{order}")
                    )
                    key_columns = (
                        pa.repeat(value, len(gram_strings))
                        for value in (lang, is_holdout)
                    )
                    yield [
                        *key_columns,
                        gram_strings,
                        np.bincount(grams.places)[grams.is_real],
                    ]


def _apply_kneser_ney_smoothing(counts: DataFrame, order: int) -> DataFrame:
    """Compute the discounted probability (`share`) of every n-gram of length 1 to `order`.

    Lower-order n-grams use continuation counts: the number of distinct preceding characters. The
    discount is estimated per model and length from the number of n-grams with counts of one and two.
    """
    model_keys = ["is_final", "lang"]
    totals = counts.groupBy("lang", "gram").agg(
        F.expr(
            "map(true, sum(n), false, sum(n) FILTER (WHERE NOT set_aside)) AS by_model"
        )
    )
    highest_order = totals.select(
        "*", F.explode("by_model").alias("is_final", "n")
    ).dropna(subset="n")
    highest_order = materialize(highest_order.select(*model_keys, "gram", "n"))
    suffixes = F.array(
        *(F.substring("gram", -length, length) for length in range(2, order + 1))
    )
    distinct_suffixes = highest_order.select(
        *model_keys, F.explode(suffixes).alias("gram")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        *model_keys, F.substring("gram", 2, order)
    ).count()
    grams = with_group_totals(
        highest_order.union(continuation_counts).withColumn("length", F.length("gram")),
        [*model_keys, "length"],
        ones=F.count_if(F.col("n") == 1) + 1,
        twos=F.count_if(F.col("n") == 2) + 1,
    )
    context_total = F.sum("n").over(
        Window.partitionBy(*model_keys, F.expr("left(gram, length - 1)"))
    )
    discounted_prob = F.expr("n - ones / (ones + 2 * twos)") / context_total
    return grams.select(*model_keys, "gram", discounted_prob.alias("share"))


def _calibrate_rejection_limits(
    predictions: DataFrame, max_false_rejection: float
) -> dict[str, tuple[float, float]]:
    """Return each language's mean cross-entropy and tolerance, a multiple of the standard deviation."""
    entropy = F.col("cross_entropy")
    weight = 1 / (1 / F.col("n_scored") + 1 / _STABLE_TEXT_LENGTH)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    variance = (weighted_mean(entropy * entropy) - weighted_mean(entropy) ** 2) * F.avg(
        weight
    )
    moments = (
        predictions.filter("lang = lang_pred AND n_scored > 0")
        .select("lang", "cross_entropy", "n_scored")
        .distinct()
        .groupBy("lang")
        .agg(F.count("*").alias("n_texts"), weighted_mean(entropy), variance)
        .filter(F.col("n_texts") >= _MIN_CALIBRATION_TEXTS)
    )
    n_stddevs = math.sqrt(1 / max_false_rejection - 1)
    return {
        lang: (mean_entropy, n_stddevs * math.sqrt(max(variance, _MIN_DEVIATION**2)))
        for lang, _, mean_entropy, variance in moments.collect()
    }
