"""Randomised SVD of sparse matrices whose rows come from DataFrames."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.llm.tasks import run_starts, share, sum_over_batches

#: Schema of a DataFrame that holds one sparse matrix row per record.
SPARSE_ROW_SCHEMA = pa.schema(
    {"columns": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)

_OVERSAMPLING = 10
_ENTRIES_PER_STEP = 2**13
_EPSILON = 1e-6


class Sparse(NamedTuple):
    """A sparse matrix with `n_rows` rows in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch) -> "Sparse":
        rows = np.repeat(np.arange(len(batch)), batch["columns"].value_lengths())
        entries = (batch[name].flatten().to_numpy() for name in SPARSE_ROW_SCHEMA.names)
        return cls(rows, *entries, len(batch))

    def transposed(self, n_columns: int) -> "Sparse":
        order = np.argsort(self.columns, kind="stable")
        return Sparse(
            self.columns[order], self.rows[order], self.values[order], n_columns
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        product = np.zeros((self.n_rows, dense.shape[1]), dense.dtype)
        row_starts = run_starts(self.rows)
        row_nnz = np.diff(row_starts, append=len(self.rows))
        for nnz in np.flatnonzero(np.bincount(row_nnz)):
            group_starts = row_starts[row_nnz == nnz]
            step = _ENTRIES_PER_STEP // nnz + 1
            for starts in np.split(group_starts, range(step, len(group_starts), step)):
                indices = starts[:, None] + np.arange(nnz)
                dense_rows = dense.take(self.columns[indices], axis=0)
                product[self.rows[starts]] = (
                    self.values[indices][:, None] @ dense_rows
                )[:, 0]
        return product


#: Converts a DataFrame batch into the corresponding matrix rows, yielded in chunks.
RowReader = Callable[[pa.RecordBatch], Iterator[Sparse]]


def _read_sparse_rows(batch: pa.RecordBatch) -> Iterator[Sparse]:
    yield Sparse.of_batch(batch)


def randomized_svd(
    matrix: DataFrame,
    n_columns: int,
    rank: int,
    power_iterations: int = 1,
    seed: int = 0,
    rows_of: RowReader = _read_sparse_rows,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `rank` top singular values and their right singular vectors as columns.

    Power iteration with A^T A aligns a random basis with the leading singular vectors, and the
    problem is then solved exactly in that subspace (Halko, Martinsson and Tropp, "Finding structure
    with randomness", 2011). Each pass is a Spark job whose result does not grow with the row count.

    With `rows_of`, every pass recomputes the rows, so a large matrix need not be materialised.
    """

    def sum_products(
        multiply: Callable, dense: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        broadcast_dense = share(matrix.sparkSession, dense)

        def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for rows in rows_of(batch):
                total += multiply(rows, broadcast_dense.value)

        result = sum_over_batches(matrix, accumulate, shape)
        broadcast_dense.unpersist()
        return result

    width = min(rank + _OVERSAMPLING, n_columns)
    basis = np.random.default_rng(seed).standard_normal((n_columns, width), np.float32)
    for _ in range(power_iterations):
        basis = np.linalg.qr(
            sum_products(_multiply_gram, basis, basis.shape).astype(np.float32)
        )[0]
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum_products(_project_gram, basis, (width, width))
    )
    top_indices = np.flatnonzero(eigenvalues > _EPSILON * max(eigenvalues[-1], 0))[
        ::-1
    ][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[
        :, top_indices
    ].astype(np.float32)


def _multiply_gram(rows: Sparse, dense: np.ndarray) -> np.ndarray:
    return rows.transposed(len(dense)).times(rows.times(dense))


def _project_gram(rows: Sparse, basis: np.ndarray) -> np.ndarray:
    projected = rows.times(basis)
    return projected.T @ projected
