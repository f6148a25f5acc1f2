"""Partition texts into bounded blocks for iterative vector aggregation between terms and texts.

A join would shuffle one vector per term occurrence. Instead, each block receives the vector of each
of its terms once, and an occurrence is stored as just an integer term ID.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.operators.joins import broadcast_if_small
from feedlake.runtime.shipping import ship_package
from feedlake.runtime.sizes import default_parallelism
from feedlake.runtime.workspace import materialize

#: Approximate maximum number of term occurrences per block. A task holds one block at a time.
_BLOCK_OCCURRENCES = 2**21


class TextBlock:
    """One block's `texts` and the rows of the `terms` table that they reference."""

    def __init__(self, texts: pa.Table, terms: pa.Table):
        self.texts, self.terms = texts, terms
        term_ids = texts["numbers"].combine_chunks()
        term_idx = pc.index_in(term_ids.flatten(), terms["number"].combine_chunks())
        self._text = (
            term_ids.value_parent_indices().filter(term_idx.is_valid()).to_numpy()
        )
        self._term = term_idx.drop_null().to_numpy().astype(np.int64)

    def sums_of_texts(self, vectors: np.ndarray) -> np.ndarray:
        """For each text, sum the `vectors` of its terms."""
        return _scatter_add(vectors, self._term, self._text, len(self.texts))

    def sums_of_terms(self, vectors: np.ndarray) -> np.ndarray:
        """For each term, sum the `vectors` of the texts that contain it."""
        return _scatter_add(vectors, self._text, self._term, len(self.terms))


def _scatter_add(
    vectors: np.ndarray, source: np.ndarray, target: np.ndarray, n: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(target, column[source], n) for column in vectors.T.copy()]
    )


class TextBlocks(NamedTuple):
    """Texts (`id`, `numbers`) and vocabularies (`term`, `number`, `count`), keyed by `block`."""

    texts: DataFrame
    vocabularies: DataFrame

    @classmethod
    def of(cls, occurrences: DataFrame) -> "TextBlocks":
        """Materialize blocks from distinct (`id`, `term`) pairs, keeping each text in one block."""
        n_blocks = max(
            math.ceil(occurrences.count() / _BLOCK_OCCURRENCES),
            default_parallelism(occurrences),
        )
        bucketed_df = occurrences.withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))
        )
        term_id = F.dense_rank().over(Window.partitionBy("block").orderBy("term"))
        term_ids = F.collect_list("number").alias("numbers")
        return cls(
            materialize(
                bucketed_df.withColumn("number", term_id)
                .groupBy("block", "id")
                .agg(term_ids)
            ),
            materialize(
                bucketed_df.groupBy("block", "term")
                .count()
                .withColumn("number", term_id)
            ),
        )

    def apply(
        self,
        func: Callable[[TextBlock], pa.Table],
        terms: DataFrame,
        schema: StructType,
    ) -> DataFrame:
        """Apply `func` to each block. `terms` must have at most one row per `term`."""
        ship_package(terms.sparkSession)
        # Each term has only one row per block regardless of its frequency, which limits join skew.
        block_terms = self.vocabularies.drop("count").join(
            broadcast_if_small(terms), "term"
        )
        cogrouped = self.texts.groupBy("block").cogroup(block_terms.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda texts, vocabulary: func(TextBlock(texts, vocabulary)), schema
        )
