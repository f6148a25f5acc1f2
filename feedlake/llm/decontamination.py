"""Detect documents that contain verbatim or paraphrased benchmark items.

Documents and items are split into overlapping passages. A word-order index generates every passage
pair that could be a leak, regardless of how common their shared words are. A candidate is confirmed
only if enough of the item's words occur in order, with a lower threshold if its answer is present.

Candidates are ranked by cosine similarity in a latent space: a distributed randomised SVD of TF-IDF
vectors, fitted on every passage of the corpus. Similarity is never used as a filter, since even an
exact copy scores low if its words are common.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm import corpus, tasks
from feedlake.llm.annotations import annotate
from feedlake.llm.svd import Sparse, randomized_svd
from feedlake.llm.word_order import WordOrderIndex
from feedlake.llm.words import Words
from feedlake.operators.joins import union_all
from feedlake.runtime.workspace import materialize

#: Number of hash buckets for words. One extra term ID is reserved for padding.
_N_TERMS = 2**20
#: Larger vocabularies share the columns of the latent basis, which caps its size at 16 MB.
_MAX_COLUMNS = 2**15
_PAIRS_PER_STEP = 2**13
_TRAILING_WORDS = 5

_LEAK = pa.struct(
    {
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "cosine": pa.float64(),
        "has_answer": pa.bool_(),
        "word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and memory limits for leak detection.

    An item passage has leaked if a `min_overlap` fraction of its words occur in order within a
    window twice its length. If the answer is nearby, `overlap_with_answer` applies instead. At
    least `min_words` words must match, or all of them if the passage is shorter.

    The benchmark is processed in blocks of about `block_bytes`. Each takes three full corpus scans:
    two to fit the block's latent space, on its own passages and those of all distinct texts, and
    one to search.
    """

    passage_words: int = 48
    rank: int = 128
    min_overlap: float = 0.5
    overlap_with_answer: float = 0.35
    min_words: int = 8
    block_bytes: int = 2**21

    def words_needed(self, n_words: int, has_answer: bool) -> int:
        threshold = self.overlap_with_answer if has_answer else self.min_overlap
        return min(max(math.ceil(threshold * n_words), self.min_words), n_words)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add `leaks`: the `benchmark(item_id, text)` items found in each text, sorted by `item_id`.

    Each entry has the best `overlap`, that passage's `cosine`, `has_answer`, and the `word` offset
    of the match. An item's answer is its `answer` column, falling back to its last few words.
    Case and punctuation are ignored. Texts and items without words never match, duplicate items
    count once, and an empty benchmark yields empty lists. Whether an item is found in a text is
    independent of the other texts, no matter how many of them contain it.
    """
    spark = docs.sparkSession
    answer = (
        corpus.sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        corpus.sanitize_text().alias("text"),
        answer.alias("answer"),
    ).distinct()
    docs = corpus.repartition_if_small(docs)
    texts = docs.select(corpus.sanitize_text().alias("text"))
    idf_weights = _compute_idf_weights(texts, config.passage_words)
    counted_texts = _with_duplicate_counts(texts)

    benchmark_bytes = items.agg(
        F.sum(F.octet_length(F.concat("text", "answer")))
    ).first()[0]
    n_blocks = (benchmark_bytes or 0) // config.block_bytes + 1

    def find_block_leaks(block_id: int) -> tuple[Column, Broadcast]:
        block = items.filter(f"pmod(xxhash64(*), {n_blocks}) = {block_id}")
        index = tasks.share(
            spark, _BenchmarkIndex(block, counted_texts, idf_weights, config)
        )
        leaks_udf = tasks.make_batch_udf(
            spark, lambda batch: index.value.leaks(batch), pa.list_(_LEAK)
        )
        return leaks_udf(corpus.sanitize_text()), index

    # Hold one block in memory at a time. All but the last materialize their results, which are small.
    digest = corpus.content_digest(corpus.sanitize_text())
    block_results = []
    for block_id in range(1, n_blocks):
        leaks, index = find_block_leaks(block_id)
        block_results.append(
            materialize(texts.select(digest, F.explode(leaks)).toDF("digest", "leak"))
        )
        index.destroy()
    leaks, _ = find_block_leaks(0)
    if block_results:
        leaks_by_digest = materialize(
            union_all(block_results).groupBy("digest").agg(F.collect_set("leak"))
        )
        docs = annotate(docs, "leaks", digest, leaks_by_digest)
        leaks = F.concat(leaks, F.coalesce("leaks", F.array()))
    return docs.withColumn("leaks", F.sort_array(leaks))


class _Passages:
    """Sliding windows of `width` words with 50% overlap. The last is aligned to the end of its text.

    Passage `i` belongs to `text[i]` and spans `words[start[i]:end[i]]`. Its row in `terms` holds
    its deduplicated term IDs, with `_N_TERMS` as padding in the remaining slots.
    """

    def __init__(self, texts: pa.Array, width: int):
        tokens = Words.plain(texts)
        self.words = tokens.hashes()
        self.offsets = tokens.offsets
        stride = max(width // 2, 1)
        max_start = np.maximum(tokens.counts - width, 0)
        self.text, window_idx = tasks.expand_groups(
            np.where(tokens.counts, -(-max_start // stride) + 1, 0)
        )
        self.start = self.offsets[self.text] + np.minimum(
            window_idx * stride, max_start[self.text]
        )
        self.end = np.minimum(self.start + width, self.offsets[self.text + 1])
        padded = np.pad(_to_term_ids(self.words), (0, width))
        terms = np.lib.stride_tricks.sliding_window_view(padded, width)[self.start]
        terms[np.arange(width) >= (self.end - self.start)[:, None]] = _N_TERMS
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _N_TERMS
        self.terms = terms

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def _to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & (_N_TERMS - 1)).astype(np.int32)


def _compute_idf_weights(texts: DataFrame, width: int) -> np.ndarray:
    """Compute each term's inverse document frequency, treating each passage as a document."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for row_slice in tasks.iter_slices(batch["text"]):
            terms = _Passages(batch["text"][row_slice], width).terms
            np.add.at(acc, terms.reshape(-1), 1.0)
            acc[-1] += len(terms)

    totals = tasks.sum_over_batches(texts, accumulate, (_N_TERMS + 2,))
    n_passages = totals[-1]
    idf_weights = np.log((n_passages + 2) / (totals[:_N_TERMS] + 1))
    return np.append(idf_weights, 0).astype(np.float32)


def _with_duplicate_counts(texts: DataFrame) -> DataFrame:
    """Return each row's `text` with `n_copies`, the number of rows that have the same text."""
    digest = corpus.content_digest(F.col("text"))
    duplicate_counts = materialize(
        texts.groupBy(digest.alias("digest")).count().filter("count > 1")
    )
    counted_texts = annotate(texts, "n_copies", digest, duplicate_counts)
    return counted_texts.select(
        "text", F.coalesce("n_copies", F.lit(1)).alias("n_copies")
    )


@dataclass(frozen=True)
class _TfidfVectorizer:
    """Builds L2-normalized TF-IDF rows with binary term frequency, then drops unmapped terms."""

    weights: np.ndarray
    column_of: np.ndarray

    def rows(self, terms: np.ndarray) -> Sparse:
        weights = self.weights.take(terms)
        columns = self.column_of.take(terms)
        norms = np.sqrt(np.einsum("pt,pt->p", weights, weights))
        in_vocab = np.flatnonzero(columns >= 0)
        rows = in_vocab // terms.shape[1]
        return Sparse(
            rows,
            columns.take(in_vocab),
            weights.take(in_vocab) / norms[rows],
            len(terms),
        )


class _BenchmarkIndex:
    """Search index for one benchmark block: its latent space and the data to verify candidates."""

    def __init__(
        self,
        block: DataFrame,
        texts: DataFrame,
        idf_weights: np.ndarray,
        config: LeakSearchConfig,
    ):
        items = block.toArrow().sort_by([(name, "ascending") for name in block.columns])
        self._search = config
        self._item_ids = items["item_id"].to_pylist()
        self._passages = _Passages(items["text"].combine_chunks(), config.passage_words)
        self._answers = _answers(items["answer"].combine_chunks(), self._passages)
        terms = self._passages.terms
        vocabulary = tasks.distinct(terms[terms != _N_TERMS])
        term_to_column = np.full(_N_TERMS + 1, -1, np.int16)
        term_to_column[vocabulary] = np.arange(len(vocabulary)) % _MAX_COLUMNS
        self._vectorizer = _TfidfVectorizer(idf_weights, term_to_column)
        if len(vocabulary):
            training_texts = texts.union(block.select("text", F.lit(1)))
            n_columns = min(len(vocabulary), _MAX_COLUMNS)
            self._basis = _compute_latent_basis(
                training_texts, self._vectorizer, n_columns, config
            )
            # Scale so that an exact copy of the passage scores 1, regardless of projection loss.
            latent = self._vectorizer.rows(terms).times(self._basis)
            self._queries = latent / np.maximum(
                (latent**2).sum(axis=1, keepdims=True), 1e-12
            )
            self._index_order(idf_weights)

    def _index_order(self, idf_weights: np.ndarray) -> None:
        passages = self._passages
        words_needed = self._search.words_needed
        patterns = [
            _to_term_ids(passages.words[start:end])
            for start, end in zip(passages.start, passages.end)
        ]
        self._alone = WordOrderIndex(
            patterns, [words_needed(len(p), False) for p in patterns], idf_weights
        )
        self._answered = WordOrderIndex(
            patterns, [words_needed(len(p), True) for p in patterns], idf_weights
        )
        prefixes = [
            _to_term_ids(answer[: self._search.passage_words])
            for answer in self._answers
        ]
        self._answer_openings = WordOrderIndex(
            prefixes, list(map(len, prefixes)), idf_weights
        )
        self._before = 2 * (passages.end - passages.start)
        self._after = (
            self._before + np.array(list(map(len, self._answers)))[passages.text]
        )

    def _hits(self, passages: _Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word positions and the item passages that may match there, with or without an answer."""
        terms = _to_term_ids(passages.words)
        may_have_answer = np.zeros(len(passages.offsets) - 1, bool)
        for position, _ in self._answer_openings.search(terms):
            may_have_answer[passages.text_at(position)] = True
        yield from self._alone.search(terms)
        positions = np.flatnonzero(
            np.repeat(may_have_answer, np.diff(passages.offsets))
        )
        yield from (
            (positions[hit_idx], query_idx)
            for hit_idx, query_idx in self._answered.search(terms[positions])
        )

    def _in_order(self, passages: _Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (text passage, item passage) pairs, a superset of the true matches."""
        pairs = [np.zeros(0, np.int64)]
        for position, query_idx in self._hits(passages):
            text_idx = passages.text_at(position)
            low = np.maximum(
                position - self._after[query_idx], passages.offsets[text_idx]
            )
            high = np.minimum(
                position + self._before[query_idx], passages.offsets[text_idx + 1] - 1
            )
            first_passage = np.searchsorted(passages.end, low, "right")
            hit_idx, offset = tasks.expand_groups(
                np.searchsorted(passages.start, high, "right") - first_passage
            )
            pairs.append(
                tasks.distinct(
                    (first_passage[hit_idx] + offset) * len(self._queries)
                    + query_idx[hit_idx]
                )
            )
        return np.divmod(tasks.distinct(np.concatenate(pairs)), len(self._queries))

    def candidates(self, passages: _Passages) -> Iterator[tuple[float, int, int]]:
        """Yield (cosine, text passage index, item passage index) for each candidate pair."""
        if not len(self._passages.terms):
            return
        pairs = self._in_order(passages)
        for start in range(0, len(pairs[0]), _PAIRS_PER_STEP):
            passage_idx, query_idx = (
                indices[start : start + _PAIRS_PER_STEP] for indices in pairs
            )
            latent = self._vectorizer.rows(passages.terms[passage_idx]).times(
                self._basis
            )
            cosines = np.einsum("pk,pk->p", latent, self._queries[query_idx])
            yield from zip(cosines.tolist(), passage_idx, query_idx)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the confirmed match with the highest overlap for each text and item."""
        config = self._search
        best_matches = [{} for _ in range(len(texts))]
        passages = _Passages(texts, config.passage_words)
        for cosine, passage_idx, query_idx in sorted(
            self.candidates(passages), reverse=True
        ):
            text_idx = passages.text[passage_idx]
            item_idx = self._passages.text[query_idx]
            best_overlap = (
                best_matches[text_idx][item_idx][1]
                if item_idx in best_matches[text_idx]
                else 0
            )
            if best_overlap == 1:
                continue
            pattern = self._passages.words[
                self._passages.start[query_idx] : self._passages.end[query_idx]
            ]
            text_start, text_end = passages.offsets[text_idx : text_idx + 2]
            start = max(
                passages.start[passage_idx] - self._before[query_idx], text_start
            )
            end = min(passages.end[passage_idx] + self._after[query_idx], text_end)
            context = passages.words[start:end]
            has_answer = self._answers[item_idx].tobytes() in context.tobytes()
            min_length = config.words_needed(len(pattern), has_answer)
            length, position = find_best_lcs_window(
                pattern.tolist(), context.tolist(), min_length
            )
            if (overlap := length / len(pattern)) > best_overlap:
                word_offset = start + position - text_start
                best_matches[text_idx][item_idx] = (
                    self._item_ids[item_idx],
                    overlap,
                    min(cosine, 1),
                    has_answer,
                    word_offset,
                )
        return pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(_LEAK)
        )


def _answers(answers: pa.Array, items: _Passages) -> list[np.ndarray]:
    tokens = Words.plain(answers)
    answer_words = np.split(tokens.hashes(), tokens.offsets[1:-1])
    texts = np.split(items.words, items.offsets[1:-1])
    return [
        words if len(words) else text[-_TRAILING_WORDS:]
        for words, text in zip(answer_words, texts)
    ]


def _compute_latent_basis(
    texts: DataFrame,
    vectorizer: _TfidfVectorizer,
    n_columns: int,
    config: LeakSearchConfig,
) -> np.ndarray:
    """Compute the top singular vectors of all passages, weighting duplicate texts to count once."""
    broadcast_vectorizer = tasks.share(texts.sparkSession, vectorizer)

    def vectorize(batch: pa.RecordBatch) -> Iterator[Sparse]:
        for row_slice in tasks.iter_slices(batch["text"]):
            passages = _Passages(batch["text"][row_slice], config.passage_words)
            tfidf = broadcast_vectorizer.value.rows(passages.terms)
            scales = batch["n_copies"][row_slice].to_numpy().astype(np.float32) ** -0.5
            yield tfidf._replace(
                values=tfidf.values * scales[passages.text][tfidf.rows]
            )

    _, basis = randomized_svd(texts, n_columns, config.rank, rows_of=vectorize)
    broadcast_vectorizer.unpersist()
    return basis


def find_best_lcs_window(
    pattern: Sequence[int], words: Sequence[int], needed: int
) -> tuple[int, int]:
    """Find the longest common subsequence of `pattern` and any window of `words` twice as long.

    Returns its length and the start of the first such window, or (0, 0) if shorter than `needed`.
    """
    mask_by_word: dict[int, int] = {}
    for position, word in enumerate(pattern):
        mask_by_word[word] = mask_by_word.get(word, 0) | 1 << position
    masks = [mask_by_word.get(word, 0) for word in words]
    upper_bound = _lcs_length(masks, len(pattern))
    best = (0, 0)
    for start in range(len(masks) - needed + 1) if upper_bound >= needed else ():
        if masks[start] and best[0] < upper_bound:
            length = _lcs_length(masks[start : start + 2 * len(pattern)], len(pattern))
            if length >= max(needed, best[0] + 1):
                best = length, start
    return best


def _lcs_length(masks: list[int], pattern_length: int) -> int:
    """Compute the longest common subsequence length with the bit-vector method (Hyyrö, 2004)."""
    unmatched = full_mask = (1 << pattern_length) - 1
    for mask in filter(None, masks):
        matched = unmatched & mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return pattern_length - unmatched.bit_count()
