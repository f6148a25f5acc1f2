"""Write, read and reconcile a feed's hot and cold storage tiers."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.feeds import HOT_RETENTION, Feed
from feedlake.functions.times import utc_day
from feedlake.operators.dedupe import dedupe_keep_first
from feedlake.operators.joins import join_null_safe, union_all
from feedlake.runtime.parallel import run_in_parallel
from feedlake.runtime.retry import RetryPolicy
from feedlake.runtime.workspace import materialize
from feedlake.storage.cold import ColdTable
from feedlake.storage.hot import HotTable
from feedlake.storage.tables import VERSION, to_struct_type


@dataclass(frozen=True)
class Tiers:
    """The hot and cold tables of one feed."""

    hot: HotTable
    cold: ColdTable
    retry: RetryPolicy = RetryPolicy()

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        feed: Feed,
        *,
        schema: StructType | str | None = None,
        time_column: str = "timestamp",
        retention: timedelta = HOT_RETENTION,
        hot_root: str | None = None,
        database: str | None = None,
    ) -> "Tiers":
        """Open the feed's tables under `root`, with the hot table under `hot_root` if given.

        `schema` overrides the feed's schema, for example when an enrichment adds columns. The hot
        table is registered in `database`. Without a database, its name is suffixed with a hash
        of its path so that multiple roots can share a catalog.
        """
        hot_schema = (
            to_struct_type(schema)
            if schema
            else to_struct_type(feed.schema, feed.hot_details)
        )
        hot_only_columns = to_struct_type(StructType(), feed.hot_details).names
        cold_schema = StructType(
            [field for field in hot_schema if field.name not in hot_only_columns]
        )
        hot_path = f"{hot_root or root}/{feed.hot_table}"
        if database:
            table_name = f"{database}.{feed.hot_table}"
        else:
            table_name = (
                f"{feed.hot_table}_{hashlib.sha256(hot_path.encode()).hexdigest()[:12]}"
            )
        return cls(
            HotTable(spark, table_name, hot_path, hot_schema, time_column, retention),
            ColdTable(
                spark, f"{root}/{feed.cold_table}", feed, cold_schema, time_column
            ),
        )

    def write(
        self,
        df: DataFrame,
        version: int,
        as_of: datetime | None = None,
        key: Sequence[str] | None = None,
    ) -> None:
        """Write a batch to both tiers, excluding rows expired by `as_of` from the hot tier.

        The write is not atomic across the two tables, but it is idempotent: each table skips
        committed versions, so retrying after any failure completes the batch without duplicates.
        See `VersionedTable.append` for `key`.
        """
        cold_df, hot_df = df.select(*self.cold.schema.names), df
        if as_of is not None:
            hot_df = df.filter(F.col(self.hot.time_column) >= self.hot.cutoff(as_of))
        run_in_parallel(
            df.sparkSession,
            lambda: self.retry.run(lambda: self.cold.append(cold_df, version, key)),
            lambda: self.retry.run(lambda: self.hot.append(hot_df, version, key)),
        )

    def read(
        self,
        start: datetime,
        end: datetime,
        as_of: datetime,
        order: str | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a time range, using the hot tier within retention and the cold tier for older rows.

        Returns the key, `columns` (by default all columns common to both tiers) and `served_by`.
        If the tables may contain duplicates, pass an `order` column to keep only the first row
        per key.
        """
        output_columns = (
            [*self.cold.feed.key, *columns] if columns else self.cold.schema.names
        )
        cutoff = self.hot.cutoff(as_of)
        dfs_by_tier = {
            "hot": self.hot.between(max(start, cutoff), end),
            "cold": self.cold.between(start, min(end, cutoff)),
        }
        combined_df = _union_tiers(dfs_by_tier, output_columns, "served_by")
        return (
            dedupe_keep_first(combined_df, self.cold.feed.key, order)
            if order
            else combined_df
        )

    def archive(self, as_of: datetime, order: str = VERSION) -> DataFrame:
        """Insert expired hot records missing from the cold table and return the inserted rows."""
        version = self.cold.next_version()
        self.cold.insert_missing(self.hot.expired(as_of), version, order)
        return self.cold.read(F.col(VERSION) == version)

    def repair(self, as_of: datetime, order: str = VERSION) -> DataFrame:
        """Reconcile the tiers by backfilling unexpired records that exist in only one of them.

        Returns the backfilled rows with their target tier in `written_to`. Hot-only columns
        cannot be restored from the cold tier and are set to null.
        """
        key = self.cold.feed.key
        version = max(self.cold.next_version(), self.hot.files.next_version())
        hot_df = self.hot.read(as_of)
        cold_df = self.cold.between(self.hot.cutoff(as_of), None)
        tier = F.col("stored_in")
        unmatched_keys_df = materialize(
            _union_tiers({"hot": hot_df, "cold": cold_df}, key, "stored_in")
            .groupBy(*key)
            .agg(
                (F.bool_or(tier == "hot") & F.bool_or(tier == "cold")).alias("in_both")
            )
            .filter("NOT in_both")
        )

        def get_unmatched_rows(df: DataFrame) -> DataFrame:
            return dedupe_keep_first(
                join_null_safe(df, unmatched_keys_df, key, "left_semi"), key, order
            )

        run_in_parallel(
            self.cold.spark,
            lambda: self.cold.append(
                get_unmatched_rows(hot_df).to(self.cold.schema), version, key
            ),
            lambda: self.hot.append(
                get_unmatched_rows(cold_df).to(self.hot.files.schema), version, key
            ),
        )
        backfilled_df = self._all_rows().filter(F.col(VERSION) == version)
        return backfilled_df.withColumnRenamed("stored_in", "written_to").drop(VERSION)

    def inventory(self, column: str) -> DataFrame:
        """Return `n_rows` and the min and max of `column` per tier (`stored_in`), `version` and `day`."""
        return (
            self._all_rows()
            .groupBy("stored_in", VERSION, utc_day(self.cold.time_column).alias("day"))
            .agg(
                F.count("*").alias("n_rows"),
                F.min(column).alias(f"min_{column}"),
                F.max(column).alias(f"max_{column}"),
            )
        )

    def _all_rows(self) -> DataFrame:
        dfs_by_tier = {
            "hot": self.cold.spark.table(self.hot.name),
            "cold": self.cold.read(),
        }
        return _union_tiers(
            dfs_by_tier, [*self.cold.schema.names, VERSION], "stored_in"
        )


def _union_tiers(
    dfs_by_tier: Mapping[str, DataFrame], columns: Sequence[str], tier_column: str
) -> DataFrame:
    labeled_dfs = (
        df.select(*columns, F.lit(tier).alias(tier_column))
        for tier, df in dfs_by_tier.items()
    )
    return union_all(labeled_dfs)
