"""Time series, rates, dashboard panels and alerts for the feed pipeline's service metrics."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from feedlake.functions.times import DAY, HOUR, MINUTE, to_utc_date
from feedlake.operators import alerts
from feedlake.plans.inputs import AS_OF
from feedlake.runtime.sizes import repartition_if_small
from feedlake.runtime.workspace import unique_folder_path
from feedlake.sources.tables import read_table, stream_table
from feedlake.storage.tables import KeyedTable, ParquetTable, partition_by_day
from feedlake.streaming.metrics import AlertLog, CounterRates
from feedlake.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions

SAMPLES = "metric_samples"

SELECTORS = {}

_METRIC_SERIES = ("metric", "labels")


def _group_label_value(label_name: str) -> Column:
    """Extract the value from a single-label `labels` grouping key; null if the label is absent."""
    value = F.substr("labels", F.lit(len(label_name) + 2))
    return F.when(F.col("labels") != "", value).alias(label_name)
