"""Join operator results back to their documents without shuffling the text.

Operator results grow with the corpus and quickly become too large to broadcast, at which point a
join would shuffle every document. Instead, each Parquet row is identified by its address (file path
and row index), and only keys and addresses are joined. The results are written to shared storage,
partitioned by address block, so each task reads only the results for the blocks it scans.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedlake.llm.corpus import with_lookup_column
from feedlake.llm.tasks import open_storage, run_starts
from feedlake.operators.joins import join_lookup
from feedlake.runtime import files
from feedlake.runtime.shipping import ship_package
from feedlake.runtime.sizes import fits_broadcast
from feedlake.runtime.workspace import materialize, scratch_folder

#: Consecutive rows of a file per block. A task holds one block's lookup values at a time.
BLOCK_ROWS = 2**18

#: Logical plan nodes whose output rows each still map to exactly one source file row.
_ROW_WISE_PLAN_NODES = {"Filter", "Project", "Repartition"}


def annotate(df: DataFrame, name: str, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Add column `name` by looking up `key` in the two-column `lookup_df`; null if unmatched.

    The column is added last and replaces any existing column of that name. `lookup_df` must have
    one row per key, and null keys never match. Small lookup tables are broadcast. Rows not read
    directly from Parquet have no address and fall back to a regular join.
    """
    if fits_broadcast(lookup_df) or not _supports_row_addresses(df):
        return with_lookup_column(df, name, key, lookup_df)
    spark = df.sparkSession
    metadata = df.metadataColumn("_metadata")
    row_index = metadata["row_index"]
    block = F.concat_ws(
        "-", F.xxhash64(metadata["file_path"]), F.floor(row_index / BLOCK_ROWS)
    )
    addresses_df = materialize(
        df.select(block, row_index, key).toDF("block", "number", "key")
    )
    matched_df = join_lookup(
        addresses_df, lookup_df.toDF("key", "value"), ["key"]
    ).drop("key")
    folder = files.qualify_path(spark, scratch_folder(spark))
    writer = matched_df.repartition("block").write.options(**files.NO_CHECKSUM_OPTIONS)
    writer.parquet(folder, mode="append", partitionBy="block")

    value_type = matched_df.schema.toNullable()["value"].dataType
    ship_package(spark)

    @F.arrow_udf(value_type)
    def lookup_values(blocks, row_indices):
        return _lookup_by_address(
            folder, blocks, row_indices, to_arrow_type(value_type)
        )

    # Marked nondeterministic only so that a filter on the new column does not repeat the lookup.
    return df.drop(name).withColumn(
        name, lookup_values.asNondeterministic()(block, row_index)
    )


def _supports_row_addresses(df: DataFrame) -> bool:
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in _ROW_WISE_PLAN_NODES:
        node = node.child()
    return (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )


def _lookup_by_address(
    folder: str, blocks: pa.Array, row_indices: pa.Array, kind: pa.DataType
) -> pa.Array:
    """Return the stored value for each row address.

    Addresses usually arrive grouped by block, but this is not guaranteed.
    """
    block_codes = blocks.dictionary_encode().indices.to_numpy()
    order = np.argsort(block_codes, kind="stable")
    chunks = [pa.array([], kind)]
    for positions in np.split(order, run_starts(block_codes[order]))[1:]:
        stored_indices, values = _answers(folder, blocks[positions[0]].as_py(), kind)
        chunks.append(
            values.take(pc.index_in(row_indices.take(positions), stored_indices))
        )
    return pa.concat_arrays(chunks).take(np.argsort(order))


@lru_cache(maxsize=1)
def _answers(folder: str, block: str, kind: pa.DataType) -> tuple[pa.Array, pa.Array]:
    """Read a block's partition and return the matched row indices and their values."""
    filesystem, base_path = open_storage(folder)
    if filesystem.get_file_info(base_path).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"{folder} is not shared with this executor")
    schema = pa.schema({"number": pa.int64(), "value": kind})
    tables = [schema.empty_table()]
    selector = fs.FileSelector(f"{base_path}/block={block}", allow_not_found=True)
    for file_info in filesystem.get_file_info(selector):
        if file_info.extension == "parquet":
            with filesystem.open_input_file(file_info.path) as file:
                tables.append(pq.ParquetFile(file).read(use_threads=False).cast(schema))
    block_table = pa.concat_tables(tables)
    return block_table["number"].combine_chunks(), block_table["value"].combine_chunks()
