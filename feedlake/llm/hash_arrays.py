"""Numeric lookup tables keyed by 64-bit hash, held in memory or sharded on shared storage."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tasks import open_storage, run_starts
from feedlake.runtime import files
from feedlake.runtime.workspace import scratch_folder

SHARD_ROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "key": pa.int64(), "value": pa.float64()}
)
#: Approximate maximum number of keys per shard (1 MB of data).
SHARD_KEYS = 2**16
_CACHED_SHARDS = 256


@dataclass(frozen=True)
class HashArray:
    """A map from 64-bit keys to numbers, stored as two parallel arrays sorted by key."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(inverse, values))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the values for `keys`, returning zero for missing keys."""
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0.0)


@dataclass(frozen=True)
class ShardedHashArray:
    """A map in `folder`, partitioned into `n_shards` equal key ranges numbered from `first`."""

    folder: str
    first: int
    n_shards: int

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the values for `keys`, returning zero for missing keys."""
        shard_ids = self.first + get_range_index(keys, self.n_shards)
        values = np.zeros(len(keys))
        order = np.argsort(shard_ids, kind="stable")
        for indices in np.split(order, run_starts(shard_ids[order]))[1:]:
            shard = _load_shard(self.folder, int(shard_ids[indices[0]]))
            values[indices] = shard.get(keys[indices].view(np.int64))
        return values


def get_range_index(keys: np.ndarray, n_ranges: int | np.ndarray) -> np.ndarray:
    """Map each unsigned key to the index of one of `n_ranges` equal-width ranges."""
    return (keys >> 32).astype(np.int64) * n_ranges >> 32


def store_shards(df: DataFrame) -> str:
    """Sum `SHARD_ROW_SCHEMA` rows by shard and key into a folder kept until the application ends."""
    folder = files.qualify_path(df.sparkSession, scratch_folder(df.sparkSession))
    sums = df.groupBy("shard", "key").agg(F.sum("value").alias("value"))
    writer = sums.repartition("shard").write.options(**files.NO_CHECKSUM_OPTIONS)
    writer.parquet(folder, mode="append", partitionBy="shard")
    return folder


@lru_cache(maxsize=_CACHED_SHARDS)
def _load_shard(folder: str, number: int) -> HashArray:
    filesystem, path = open_storage(folder)
    if filesystem.get_file_info(path).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"{folder} is not shared with this executor")
    schema = SHARD_ROW_SCHEMA.remove(0)
    parts = [schema.empty_table()]
    selector = fs.FileSelector(f"{path}/shard={number}", allow_not_found=True)
    for entry in filesystem.get_file_info(selector):
        if entry.extension == "parquet":
            with filesystem.open_input_file(entry.path) as file:
                parts.append(pq.ParquetFile(file).read(use_threads=False).cast(schema))
    table = pa.concat_tables(parts)
    return HashArray.of_sums(table["key"].to_numpy(), table["value"].to_numpy())
