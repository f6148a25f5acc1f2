"""Row-level stream enrichment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.enrichment import Transform, enrich
from feedlake.runtime.sizes import repartition_if_small
from feedlake.sources.arrivals import Source, as_stream
from feedlake.storage.tables import VERSION, VersionedTable, empty_dataframe
from feedlake.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions, run_batches


class EnrichedTable:
    """Applies `transforms` to a stream and appends each row to a table exactly once."""

    def __init__(
        self,
        source: Source,
        root: str,
        transforms: Sequence[Transform],
        row_id: str = "seq",
    ):
        stream_df = as_stream(source)
        spark = stream_df.sparkSession
        schema = enrich(empty_dataframe(spark, stream_df.schema), transforms).schema
        self._table = VersionedTable(spark, f"{root}/rows", schema)
        self._checkpoint = f"{root}/checkpoint"
        self._stream = stream_df
        self._transforms = transforms
        self._row_id = row_id

    def start(self, options: StreamOptions = DEFAULT_STREAM_OPTIONS) -> StreamingQuery:
        return run_batches(
            self._stream, self._append, self._checkpoint, self._table, options
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(VERSION)

    def _append(self, batch_df: DataFrame, version: int) -> None:
        enriched_df = enrich(
            repartition_if_small(batch_df, self._row_id), self._transforms
        )
        self._table.append(enriched_df, version, key=[self._row_id])
