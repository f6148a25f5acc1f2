"""Toxicity scoring with weak supervision.

1. Labeling functions (lexicons and regex rules) vote on every document. Any known labels are used
   to mine extra lexicons of terms significantly associated with toxic documents, in any language.
2. A generative label model estimates the accuracies and correlations of the labeling functions from
   their votes on the whole corpus, and assigns each document a posterior label.
3. A logistic regression is trained on those soft labels over the whole corpus. It also learns
   co-occurring terms, so it generalises to texts on which no labeling function fires.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm import tasks
from feedlake.llm.annotations import annotate
from feedlake.llm.corpus import repartition_if_small, sanitize_text
from feedlake.llm.label_model import LabelModel, fit_label_model
from feedlake.llm.near_duplicates import find_near_duplicate_groups
from feedlake.llm.voters import (
    LABELING_FUNCTIONS,
    Lexicon,
    Terms,
    LabelingFunction,
    get_lexicon_terms,
    apply_labeling_functions,
)
from feedlake.operators.joins import join_lookup, with_group_totals
from feedlake.runtime.workspace import materialize

#: Vote combinations are collected to the driver, so this limit bounds the size of that table.
MAX_LABELING_FUNCTIONS = 20

#: Mined terms are split round-robin into this many lexicons, which can corroborate each other.
_MINED_LEXICON_COUNT = 6
_MINED_MIN_SHARE = 0.0005
#: Minimum G statistic and minimum fraction of occurrences in toxic texts for a discriminative term.
_MIN_SIGNIFICANCE = 12.0
_MIN_PRECISION = 0.8
#: Cap on a term's count within one text; further occurrences add no evidence.
_MAX_TERM_COUNT = 3
#: If labels exist, the total weight of unlabelled documents is capped at this fraction of the
#: labelled weight. The cap is never lower than `_MIN_UNLABELLED_WEIGHT`.
_UNLABELLED_SHARE = 0.25
_MIN_UNLABELLED_WEIGHT = 500
#: A text's density is the maximum number of discriminative words in any window of this many words.
_PASSAGE_WORDS = 256
_MAX_ITERATIONS = 60

_TERM_COUNT_SCHEMA = pa.schema(
    {"term": pa.int64(), "n_toxic": pa.float32(), "n": pa.float32()}
)
_VOTE_SCHEMA = pa.schema(
    {"fired": pa.list_(pa.bool_()), "known": pa.float64(), "weight": pa.float64()}
)
_EXAMPLE_SCHEMA = pa.schema(
    {
        "tokens": pa.list_(pa.int32()),
        "density": pa.int32(),
        "length": pa.int32(),
        "toxic": pa.float64(),
        "weight": pa.float64(),
    }
)

#: Assigns each text in a slice a soft label in [0, 1], given its terms and its known label or NaN.
Labeller = Callable[[Terms, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Features:
    """Classifier feature extractor. The first `n_telling` `vocabulary` terms are discriminative."""

    vocabulary: np.ndarray
    n_telling: int

    def of(self, terms: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each counted term's text and vocabulary index, and each text's density and length.

        Density and length are on a log2 scale. Density pools all discriminative terms, so a rare
        term with an uncertain weight benefits from the evidence for the others.
        """
        text_indices, word_indices, tokens = terms.find(self.vocabulary)
        hits = tasks.distinct(
            ((text_indices << 32) + word_indices)[tokens < self.n_telling]
        )
        window_hits = np.searchsorted(hits, hits + _PASSAGE_WORDS) - np.arange(
            len(hits)
        )
        max_hits = np.zeros(len(terms.n_words), np.int64)
        np.maximum.at(max_hits, hits >> 32, window_hits)
        return (
            *_cap_term_counts(text_indices, tokens),
            np.frexp(max_hits)[1],
            np.frexp(terms.n_words)[1],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier and the labeling functions that supervised it.

    `weights` holds one coefficient per term, followed by those for density and length.
    """

    features: Features
    weights: np.ndarray
    intercept: float
    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> pa.Array:
        text_indices, tokens, density, length = self.features.of(Terms(texts))
        term_scores = np.bincount(
            text_indices, self.weights[tokens], minlength=len(texts)
        )
        log_odds = self.intercept + term_scores + self.weights[-2:] @ [density, length]
        return pa.array(np.where(length, np.exp(-np.logaddexp(0, -log_odds)), 0))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` in [0, 1] based only on the text. Nulls and texts without words score 0."""
    spark = docs.sparkSession
    broadcast_model = tasks.share(spark, model)
    score_udf = tasks.make_batch_udf(
        spark, lambda texts: broadcast_model.value.scores(texts), pa.float64()
    )
    return repartition_if_small(docs).withColumn("score", score_udf(sanitize_text()))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lfs: tuple[LabelingFunction, ...] = LABELING_FUNCTIONS,
    max_terms: int = 4096,
    l2_penalty: float = 0.2,
) -> ToxicityModel:
    """Train on all `docs` and on `labels(doc_id, toxic)`, which may cover few or none of them.

    `max_terms` limits both the mined lexicons and the terms selected for the classifier.
    `l2_penalty` is the regularisation strength relative to the summed loss. Null labels are
    ignored, and a document with conflicting labels counts as toxic. Exact and near duplicates with
    the same label share the weight of one example. If `docs` is empty, the model scores every
    text 0.
    """
    if len(lfs) + _MINED_LEXICON_COUNT > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"at most {MAX_LABELING_FUNCTIONS - _MINED_LEXICON_COUNT} voters can be given"
        )
    examples = _build_training_examples(docs, labels)
    mined_terms = _select_discriminative_terms(
        examples.filter("known IS NOT NULL"),
        lambda _, known_labels: known_labels,
        max_terms,
    )
    mined_terms = mined_terms[~np.isin(mined_terms, get_lexicon_terms(lfs))]
    lfs += tuple(
        Lexicon(
            f"mined_{i}",
            mined_terms[i::_MINED_LEXICON_COUNT],
            min_share=_MINED_MIN_SHARE,
        )
        for i in range(_MINED_LEXICON_COUNT)
    )
    label_model = _train_label_model(examples, lfs)

    def get_soft_labels(terms: Terms, known_labels: np.ndarray) -> np.ndarray:
        return np.where(
            np.isnan(known_labels),
            label_model.posterior(apply_labeling_functions(terms, lfs)),
            known_labels,
        )

    selected_terms = _select_discriminative_terms(examples, get_soft_labels, max_terms)
    vocabulary = np.append(
        selected_terms, np.setdiff1d(get_lexicon_terms(lfs), selected_terms)
    )
    features = Features(vocabulary, len(selected_terms))
    weights, intercept = _train_classifier(
        examples, get_soft_labels, features, l2_penalty
    )
    return ToxicityModel(features, weights, intercept, lfs, label_model)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `text`, `known` label and sample `weight` of every document.

    Confirmed near duplicates with the same label, or no label, share a total weight of 1. Otherwise
    a toxic text with a thousand duplicates would make all its words look toxic.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    row_hash = F.xxhash64("doc_id", "text").alias("row")
    # IDs may be null or non-unique, so they cannot identify a duplicate group on their own.
    groups = find_near_duplicate_groups(
        texts.withColumn("doc_id", F.struct(row_hash, "doc_id"))
    )
    members = materialize(groups.selectExpr("doc_id.*", "component_id.row AS family"))
    known_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic") == 1).cast("double").alias("known")
    )
    members = join_lookup(members, known_labels, ["doc_id"], "left")
    labelled_or_duplicated = materialize(
        with_group_totals(members, ["family", "known"], size=F.count("*"))
        .filter("known IS NOT NULL OR size > 1")
        .select("row", F.struct("known", "size").alias("example"))
        .distinct()
    )
    annotated = annotate(
        repartition_if_small(texts), "example", row_hash, labelled_or_duplicated
    )
    return annotated.selectExpr(
        "text", "example.known", "1 / coalesce(example.size, 1) AS weight"
    )


def _map_term_batches(
    examples: DataFrame,
    func: Callable[[Terms, np.ndarray, np.ndarray], tuple],
    schema: pa.Schema,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in tasks.iter_slices(batch["text"])
        ):
            known_labels = rows["known"].to_numpy(zero_copy_only=False)
            yield func(Terms(rows["text"]), known_labels, rows["weight"].to_numpy())

    return tasks.map_batches(examples, map_partition, schema)


def _select_discriminative_terms(
    examples: DataFrame, labeller: Labeller, max_terms: int
) -> np.ndarray:
    """Return the terms most associated with toxicity (G-test) that occur in at least two texts."""

    def count_terms(
        terms: Terms, known_labels: np.ndarray, weight: np.ndarray
    ) -> tuple:
        encoded = pa.array(terms.hashes).dictionary_encode()
        text_indices, term_indices = _cap_term_counts(
            terms.owners, encoded.indices.to_numpy()
        )
        n_toxic = np.bincount(
            term_indices, (weight * labeller(terms, known_labels))[text_indices]
        )
        return (
            encoded.dictionary,
            n_toxic,
            np.bincount(term_indices, weight[text_indices]),
        )

    sums = (
        F.sum("n_toxic").cast("float").alias("n_toxic"),
        F.sum("n").cast("float").alias("n"),
    )
    counts = (
        _map_term_batches(examples, count_terms, _TERM_COUNT_SCHEMA)
        .groupBy("term")
        .agg(*sums)
    )
    # Allow for rounding error: the weights of one duplicate group can sum to slightly more than 1.
    counts = materialize(counts.filter(F.col("n") > _MAX_TERM_COUNT + 1e-5))
    base_rate = counts.agg(F.try_divide(F.sum("n_toxic"), F.sum("n"))).first()[0] or 0.0

    def g_test_component(observed: Column, expected_rate: float) -> Column:
        return F.coalesce(
            observed * F.log(F.try_divide(observed, F.col("n") * expected_rate)),
            F.lit(0.0),
        )

    toxic_count = F.col("n_toxic")
    clean_count = F.expr("n - n_toxic")
    g_statistic = 2 * (
        g_test_component(toxic_count, base_rate)
        + g_test_component(clean_count, 1 - base_rate)
    )
    candidates = counts.filter(
        toxic_count >= max(_MIN_PRECISION, base_rate) * F.col("n")
    )
    ranked = candidates.filter(g_statistic >= _MIN_SIGNIFICANCE).orderBy(
        g_statistic.desc(), "term"
    )
    return ranked.limit(max_terms).toArrow()["term"].to_numpy()


def _train_label_model(
    examples: DataFrame, lfs: tuple[LabelingFunction, ...]
) -> LabelModel:
    def compute_votes(
        terms: Terms, known_labels: np.ndarray, weight: np.ndarray
    ) -> tuple:
        fired = tasks.as_lists(
            apply_labeling_functions(terms, lfs).reshape(-1),
            [len(lfs)] * len(known_labels),
        )
        return fired, known_labels, weight

    votes = _map_term_batches(examples, compute_votes, _VOTE_SCHEMA)
    vote_counts = (
        votes.groupBy("fired", "known").agg(F.sum("weight").alias("count")).toArrow()
    )
    fired = np.array(vote_counts["fired"].to_pylist(), bool).reshape(-1, len(lfs))
    polarities = np.array([lf.polarity for lf in lfs])
    counts = vote_counts["count"].to_numpy().astype(float)
    known_labels = vote_counts["known"].to_numpy()
    # Downweight unlabelled rows: the label model is never exact, so too many of them would bias it
    # away from the known labels (Nigam et al., "Text classification from labeled and unlabeled
    # documents", 2000).
    is_unlabelled = np.isnan(known_labels)
    weight_cap = max(
        _UNLABELLED_SHARE * counts[~is_unlabelled].sum(), _MIN_UNLABELLED_WEIGHT
    )
    if not is_unlabelled.all():
        counts[is_unlabelled] *= min(
            weight_cap / max(counts[is_unlabelled].sum(), 1), 1
        )
    return fit_label_model(fired, counts, polarities, known_labels)


def _cap_term_counts(
    text_indices: np.ndarray, term_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text, term) occurrences, keeping at most `_MAX_TERM_COUNT` of each pair."""
    keys = np.sort((text_indices << 32) + term_indices)
    keep = np.ones(len(keys), bool)
    keep[_MAX_TERM_COUNT:] = keys[_MAX_TERM_COUNT:] != keys[:-_MAX_TERM_COUNT]
    return keys[keep] >> 32, keys[keep] & (2**32 - 1)


def _train_classifier(
    examples: DataFrame, labeller: Labeller, features: Features, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its coefficients and intercept.

    Each soft label is expanded into one row per class, weighted by the class probability.
    """

    def extract_features(
        terms: Terms, known_labels: np.ndarray, weight: np.ndarray
    ) -> tuple:
        text_indices, tokens, density, length = features.of(terms)
        token_lists = tasks.as_lists(
            tokens.astype(np.int32),
            np.bincount(text_indices, minlength=len(known_labels)),
        )
        return (
            token_lists,
            density,
            length,
            weight * labeller(terms, known_labels),
            weight,
        )

    numeric_cols = ["density", "length"]
    n_terms = len(features.vocabulary)
    weighted = materialize(
        _map_term_batches(examples, extract_features, _EXAMPLE_SCHEMA)
        .groupBy("tokens", *numeric_cols)
        .agg(F.expr("map(1, sum(toxic), 0, sum(weight - toxic)) AS by_label"))
        .selectExpr(
            "tokens::array<string>",
            *numeric_cols,
            "explode(by_label) AS (label, weight)",
        )
    )
    if not (n_examples := weighted.agg(F.sum("weight")).first()[0]):
        return np.zeros(n_terms + len(numeric_cols)), -np.inf
    vocabulary = [str(i) for i in range(max(n_terms, 1))]
    vectorized = CountVectorizerModel.from_vocabulary(
        vocabulary, "tokens", "counts"
    ).transform(weighted)
    training_data = VectorAssembler(
        inputCols=["counts", *numeric_cols], outputCol="features"
    ).transform(vectorized)
    model = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / n_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(training_data)
    return model.coefficients.toArray(), model.intercept
