"""Deterministic, unsupervised topic modelling in a fixed number of passes.

The leading factors of the document-term matrix are computed by subspace iteration: each term has a
low-dimensional vector that Spark repeatedly multiplies by the Gram matrix. After a varimax rotation
(Rohe and Zeng, "Vintage factor analysis with varimax", 2020), the factors give each document an
initial topic. Term weights are then estimated from the term counts in each topic.

Every step uses the full vocabulary. The amount of data collected to the driver depends only on the
number of topics.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.models.text_blocks import TextBlock, TextBlocks
from feedlake.operators.ranking import score_desc, top_per_group
from feedlake.runtime.shipping import ship_package
from feedlake.runtime.workspace import materialize
from feedlake.storage.tables import ParquetTable, empty_dataframe

#: Smoothing pseudo-counts added to each topic, distributed by corpus term frequency.
_PRIOR_TERMS = 2000
_VARIMAX_ITERATIONS = 100
#: Extra vector dimensions beyond the number of topics, to speed up convergence.
_OVERSAMPLING_FACTORS = 8
_POWER_ITERATIONS = 8


class TopicModel:
    """A topic model stored as a table of `term`, corpus `share` and per-topic `weights`.

    Documents are passed as `occurrences`: distinct pairs of document `id` and `term`.
    """

    def __init__(self, spark: SparkSession, path: str, n_topics: int = 8):
        self._table = ParquetTable(
            spark, path, "term string, share double, weights array<double>"
        )
        self._topics = range(n_topics)

    def train(self, occurrences: DataFrame) -> None:
        """Fit the model and save the term weights."""
        if occurrences.isEmpty():
            self._table.create(
                empty_dataframe(occurrences.sparkSession, self._table.schema)
            )
            return
        blocks = TextBlocks.of(occurrences)
        assignments = self._best_topic(
            blocks, _factor_scores(blocks, len(self._topics))
        )
        counts_per_topic = self._for_each_topic("count_if(topic = {topic})")
        term_counts = materialize(
            occurrences.join(assignments, "id")
            .groupBy("term")
            .agg(F.count("*").alias("n"), counts_per_topic.alias("counts"))
        )
        topic_sizes = term_counts.agg(
            self._for_each_topic("sum(counts[{topic}])")
        ).first()[0]
        share = F.col("n") / sum(topic_sizes)

        def smooth_weight(count: Column, size: Column) -> Column:
            return F.when(
                size > 0, (count + _PRIOR_TERMS * share) / (size + _PRIOR_TERMS)
            )

        weights = F.zip_with("counts", F.lit(topic_sizes), smooth_weight)
        self._table.create(
            term_counts.select("term", share.alias("share"), weights.alias("weights"))
        )

    def assign(self, occurrences: DataFrame) -> DataFrame:
        """Return each document's `id` and maximum-likelihood `topic`."""
        log_weights = F.transform("weights", lambda weight: F.ln(weight)).alias(
            "scores"
        )
        term_scores = self._table.read().select("term", log_weights)
        return self._best_topic(TextBlocks.of(occurrences), term_scores)

    def describe(self, n_terms: int = 10) -> DataFrame:
        """Return each `topic` with its top `topic_terms` by frequency and distinctiveness."""
        scored = (
            self._table.read()
            .select("term", "share", F.posexplode("weights").alias("topic", "weight"))
            .filter(F.col("weight").isNotNull())
            .withColumn("score", F.expr("1000 * weight * ln(weight / share)"))
        )
        terms_by_rank = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
        top_terms = top_per_group(scored, ["topic"], [score_desc(), "term"], n_terms)
        return top_terms.groupBy("topic").agg(terms_by_rank.alias("topic_terms"))

    def _best_topic(self, blocks: TextBlocks, term_scores: DataFrame) -> DataFrame:
        """Assign each document the topic with the highest sum of term `scores`."""
        n_topics = len(self._topics)

        def assign_block(block: TextBlock) -> pa.Table:
            sums = block.sums_of_texts(_as_matrix(block.terms["scores"], n_topics))
            # A topic with no documents has null scores.
            rounded = np.where(np.isnan(sums), -np.inf, np.floor(sums * 1e6 + 0.5))
            best_topics = rounded.argmax(axis=1).astype(np.int32)
            return pa.table({"id": block.texts["id"], "topic": best_topics})

        schema = blocks.texts.select("id", F.lit(0).alias("topic")).schema
        return blocks.apply(assign_block, term_scores, schema)

    def _for_each_topic(self, template: str) -> Column:
        return F.array(
            *(F.expr(template.format(topic=topic)) for topic in self._topics)
        )


def _factor_scores(blocks: TextBlocks, n_topics: int) -> DataFrame:
    """Return each `term` with its per-topic `scores`: IDF-weighted, rotated factor loadings."""
    n_dims = n_topics + _OVERSAMPLING_FACTORS
    idf = F.ln((blocks.texts.count() + 1) / F.sum("count")).alias("idf")
    initial_vector = F.expr(
        f"transform(sequence(1, {n_dims}), n -> xxhash64(term, n) / 9e18)"
    )
    terms = (
        blocks.vocabularies.groupBy("term")
        .agg(idf)
        .withColumn("vector", initial_vector)
    )
    terms = materialize(terms)
    whitening = np.eye(n_dims)
    for _ in range(_POWER_ITERATIONS):
        terms = materialize(
            _multiply_by_gram_matrix(
                blocks, _transform_vectors(terms, whitening), n_dims
            )
        )
        eigenvalues, eigenvectors = np.linalg.eigh(_compute_moments(terms, n_dims, 2))
        # Re-orthonormalize, largest eigenvalue first. Rank-deficient directions are zeroed out.
        norms = np.sqrt(
            np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, np.inf)
        )
        whitening = (eigenvectors / norms)[:, ::-1]
    factors = _transform_vectors(terms, whitening[:, :n_topics])
    rotation = _varimax(
        *(_compute_moments(factors, n_topics, order) for order in (3, 4)), terms.count()
    )
    scores = F.transform("vector", lambda loading: loading * F.col("idf")).alias(
        "scores"
    )
    return _transform_vectors(factors, rotation).select("term", scores)


def _multiply_by_gram_matrix(
    blocks: TextBlocks, terms: DataFrame, n_dims: int
) -> DataFrame:
    """Multiply the term vectors by `A.T @ A`, where `A` is the document-term matrix.

    Rows of `A` are IDF-weighted and L2-normalized. Documents with a null id are excluded.
    """

    def multiply(block: TextBlock) -> pa.Table:
        idf = block.terms["idf"].to_numpy()[:, None]
        doc_vectors = block.sums_of_texts(
            idf * _as_matrix(block.terms["vector"], n_dims)
        )
        term_vectors = idf * block.sums_of_terms(
            doc_vectors / block.sums_of_texts(idf**2)
        )
        return block.terms.select(["term", "idf"]).append_column(
            "vector", _as_list_array(term_vectors)
        )

    valid_blocks = blocks._replace(
        texts=blocks.texts.filter("id IS NOT NULL").drop("id")
    )
    sums = F.array(*(F.sum(F.col("vector")[i]) for i in range(n_dims))).alias("vector")
    return (
        valid_blocks.apply(multiply, terms, terms.schema)
        .groupBy("term", "idf")
        .agg(sums)
    )


def _as_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, n_dims)


def _as_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _transform_vectors(terms: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Multiply each vector in `terms` by a small matrix."""
    ship_package(terms.sparkSession)

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return _as_list_array(_as_matrix(vectors, len(matrix)) @ matrix)

    return terms.withColumn("vector", multiply("vector"))


def _compute_moments(terms: DataFrame, n_dims: int, order: int) -> np.ndarray:
    """Compute the moment tensor: the sum of each term vector's `order`-fold outer product."""
    axes = "abcd"[:order]
    subscripts = ",".join(f"t{axis}" for axis in axes) + f"->{axes}"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, n_dims)
            sums = np.einsum(subscripts, *[vectors] * order).ravel()
            yield pa.record_batch({"place": np.arange(len(sums)), "total": sums})

    sums = terms.select("vector").mapInArrow(
        sum_partition, "place bigint, total double"
    )
    totals = (
        sums.groupBy("place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("place")
    )
    return totals["total"].to_numpy().reshape([n_dims] * order)


def _varimax(
    third_moments: np.ndarray, fourth_moments: np.ndarray, n_terms: int
) -> np.ndarray:
    """Compute the varimax rotation that makes orthonormal factors sparse and mostly positive."""
    rotation = np.eye(len(third_moments))
    for _ in range(_VARIMAX_ITERATIONS):
        cubic_term = np.einsum(
            "abcd,bk,ck,dk->ak", fourth_moments, *[rotation] * 3, optimize=True
        )
        u, _, vh = np.linalg.svd(cubic_term - rotation / (n_terms + 1))
        rotation = u @ vh
    return rotation * np.where(
        np.einsum("abc,ak,bk,ck->k", third_moments, *[rotation] * 3) < 0, -1, 1
    )
