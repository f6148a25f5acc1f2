"""Streaming jobs for papers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.feeds import ARXIV
from feedlake.models.categories import TextClassifier
from feedlake.sources.arrivals import Source
from feedlake.storage.tables import VERSION, VersionedTable
from feedlake.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_deduplicated_batches,
)


class CategorySuggestions:
    """Appends the top `k` predicted categories for each new paper to a table."""

    _SCHEMA = "id string, category string, suggestions array<string>"

    def __init__(self, spark: SparkSession, root: str, k: int = 3):
        self._checkpoint = f"{root}/checkpoint"
        self._table = VersionedTable(spark, f"{root}/suggestions", self._SCHEMA)
        self._k = k

    def start(
        self,
        papers: Source,
        classifier: TextClassifier,
        condition: Column,
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ) -> StreamingQuery:
        """Score the papers whose first occurrence satisfies `condition`."""

        def append_suggestions(batch_df: DataFrame, version: int) -> None:
            top_categories = F.slice("ranking.label", 1, self._k).alias("suggestions")
            suggestions_df = classifier.rank(batch_df.filter(condition)).select(
                "id", "category", top_categories
            )
            self._table.append(suggestions_df, version, key=["id"])

        source = papers.select("seq", "id", "category", "ts", *ARXIV.text_fields)
        return run_deduplicated_batches(
            source, ["id"], append_suggestions, self._checkpoint, self._table, options
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(VERSION)
