"""Helpers for running NumPy code on Arrow batches inside Spark tasks, in slices of bounded size."""

import math
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from feedlake.runtime.shipping import ship_package

#: Batches are sliced to this size because intermediate arrays are many times larger than the text.
SLICE_BYTES = 2**20

_BLOCK_VALUES = 2**15
_TASKS_PER_SUBTOTAL = 256
_BLOCK_SCHEMA = pa.schema(
    [("block", pa.int32()), ("team", pa.int32()), ("values", pa.binary())]
)


def iter_slices(*columns: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield non-empty row slices holding about `max_bytes` text bytes or list items each."""
    ends = np.cumsum(sum(_get_row_sizes(column) for column in columns) + 1)
    start = 0
    while start < len(ends):
        limit = max_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def _get_row_sizes(column: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy().astype(np.int64)


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of its text or list arguments.

    It is marked non-deterministic only so that a filter on its result does not evaluate it again.
    """
    ship_package(spark)

    def apply_in_slices(*columns):
        parts = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(*columns)
        ]
        return pa.concat_arrays(
            [pa.array([], return_type), *(part.cast(return_type) for part in parts)]
        )

    return F.arrow_udf(
        apply_in_slices, from_arrow_type(return_type)
    ).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator],
    schema: pa.Schema,
) -> DataFrame:
    """Transform each partition with `func`, which yields lists of columns in `schema` order."""
    ship_package(df.sparkSession)

    def map_partition(batches):
        for columns in func(batches):
            arrays = [
                pa.array(column, field.type) for column, field in zip(columns, schema)
            ]
            yield pa.record_batch(arrays, schema=schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is bounded by its parameters."""
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def sum_over_batches(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate `df` into an array of `shape`, updated in place by `accumulate(total, batch)`.

    Partition sums are combined block by block in a two-level tree aggregation, so only the final
    sum is collected to the driver.
    """

    def sum_partition(batches):
        total = np.zeros(shape)
        group_id = TaskContext.get().partitionId() // _TASKS_PER_SUBTOTAL
        for batch in batches:
            accumulate(total, batch)
        for start in range(0, total.size, _BLOCK_VALUES):
            if (values := total.reshape(-1)[start : start + _BLOCK_VALUES]).any():
                yield [start], [group_id], [values.tobytes()]

    blocks = map_batches(df, sum_partition, _BLOCK_SCHEMA)
    for group_keys in (["block", "team"], ["block"]):
        blocks = blocks.groupBy(*group_keys).applyInArrow(_sum_blocks, blocks.schema)
    total = np.zeros(math.prod(shape))
    for start, _, values in blocks.collect():
        total[start : start + _BLOCK_VALUES] = np.frombuffer(values)
    return total.reshape(shape)


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += sum(np.frombuffer(values.as_py()) for values in batch["values"])
    yield batch[:1].set_column(2, "values", pa.array([total.tobytes()]))


def expand_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given contiguous group sizes, return each element's group index and position in its group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def as_lists(
    values: np.ndarray | pa.Array, counts: np.ndarray | list[int]
) -> pa.ListArray:
    """Split `values` into lists of the given sizes."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is much faster than the hash-based `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null string or binary values."""
    _, offsets_buffer, data_buffer = (
        binary := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, binary.offset + len(binary) + 1)[
        binary.offset :
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow file system and a path within it."""
    scheme = urlsplit(path).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri("s3" + path[3:] if scheme == "s3a" else path)
