"""Streaming jobs for metric samples."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.times import EPOCH, HOUR, MINUTE, from_micros
from feedlake.operators import alerts, series
from feedlake.operators.series import LOOKBACK, SERIES_KEY, Selector
from feedlake.runtime.parallel import run_in_parallel
from feedlake.storage.tables import (
    VERSION,
    KeyedTable,
    VersionedTable,
    partition_by_day,
)
from feedlake.streaming.incremental import (
    StreamHistory,
    KeyedTimeRanges,
    epoch_hours_to_dates,
)
from feedlake.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    VERSION_STRIDE,
    StreamOptions,
    cached,
    run_batches,
)

_SAMPLE_SCHEMA = (
    "selector string, labels string, series string, ts timestamp, value double"
)
_ZERO_DURATION = timedelta(0)


class CounterRates:
    """Maintains a table of `series.counter_rates`, recomputing ticks affected by late samples."""

    _RATES = "selector string, series string, tick timestamp, rate double, n_resets int"

    def __init__(self, spark: SparkSession, root: str, step: timedelta = MINUTE):
        key = ["selector", "series", "tick"]
        self._checkpoint = f"{root}/checkpoint"
        self._samples = StreamHistory(spark, f"{root}/samples", _SAMPLE_SCHEMA)
        self._rates = KeyedTable(
            spark, f"{root}/rates", self._RATES, key, partition_by_day("tick")
        )
        self._step = step

    def start(
        self,
        samples_df: DataFrame,
        counters: Mapping[str, Selector],
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, version: int) -> None:
            selected_df = series.select_series(
                series.spread_by_tick(batch_df, self._step), counters
            )
            with cached(selected_df) as new_df:
                run_in_parallel(
                    new_df.sparkSession,
                    lambda: self._samples.append(new_df, version),
                    lambda: self._revise(new_df, version),
                )

        counters_df = samples_df.filter(
            F.col("metric").isin([c.metric for c in counters.values()])
        )
        return run_batches(
            counters_df, process_batch, self._checkpoint, self._samples.table, options
        )

    def read(self) -> DataFrame:
        return self._rates.read()

    def _revise(self, new_df: DataFrame, version: int) -> None:
        """Upsert the rates for ticks whose lookback window contains a sample from `new_df`."""
        margin = LOOKBACK + KeyedTimeRanges.CELL
        history_df = KeyedTimeRanges(
            new_df, version, SERIES_KEY, margin, margin
        ).recall(self._samples)
        rates_df = series.counter_rates(new_df.unionByName(history_df), step=self._step)
        changed_df = KeyedTimeRanges(
            new_df, version, SERIES_KEY, _ZERO_DURATION, LOOKBACK
        ).keep(rates_df, "tick")
        self._rates.upsert(changed_df.drop("labels", "n_samples"), version)


class AlertLog:
    """Evaluates alert rules as samples arrive and logs each state change once.

    The clock is the maximum event time across all metrics. If a late sample invalidates a logged
    change, the change is retracted, so the log always matches a full evaluation of all samples.
    """

    _CHANGES = "rule string, labels string, tick timestamp, state string"
    _CHANGE_ID = ["rule", "labels", "tick"]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Mapping[str, alerts.AlertRule],
        step: timedelta = alerts.EVALUATION_STEP,
    ):
        self._checkpoint = f"{root}/checkpoint"
        self._clock = VersionedTable(spark, f"{root}/clock", "ts timestamp")
        self._samples = StreamHistory(spark, f"{root}/samples", _SAMPLE_SCHEMA)
        self._log = KeyedTable(
            spark,
            f"{root}/log",
            self._CHANGES,
            self._CHANGE_ID,
            partition_by_day("tick"),
        )
        self._rules = rules
        self._step = step
        #: Maximum lookback needed to compute a state change, regardless of the alert's duration.
        self._reach = LOOKBACK + max(rule.wait for rule in rules.values()) + 2 * step

    def start(
        self, samples_df: DataFrame, options: StreamOptions = DEFAULT_STREAM_OPTIONS
    ) -> StreamingQuery:
        return run_batches(
            samples_df, self._update, self._checkpoint, self._clock, options
        )

    def read(self) -> DataFrame:
        return self._log.read()

    def _update(self, batch_df: DataFrame, version: int) -> None:
        previous_time, current_time = self._read_clock(batch_df, version)
        if current_time is None:
            return
        selected_df = alerts.select_rule_samples(
            series.spread_by_tick(batch_df, self._step), self._rules
        )
        clock_df = batch_df.sparkSession.range(1, numPartitions=1).select(
            F.lit(current_time).alias("ts")
        )
        with cached(selected_df) as new_df:
            pending_df = (
                new_df
                if previous_time is None
                else new_df.unionByName(self._pending(previous_time, version))
            )
            run_in_parallel(
                new_df.sparkSession,
                lambda: self._clock.append(clock_df, version),
                lambda: self._samples.append(new_df, version),
                lambda: self._revise(new_df, pending_df, F.lit(current_time), version),
            )

    def _read_clock(self, batch_df: DataFrame, version: int) -> list[datetime | None]:
        """Return the maximum event time before and after this batch, each None if no samples."""
        previous_clock_df = self._clock.read(under=[version - VERSION_STRIDE])
        timestamps_df = previous_clock_df.unionByName(
            batch_df.select("ts"), allowMissingColumns=True
        )
        ts_micros = F.unix_micros("ts")
        max_times = timestamps_df.agg(
            F.max(F.when(F.isnotnull(VERSION), ts_micros)), F.max(ts_micros)
        ).first()
        return [None if micros is None else from_micros(micros) for micros in max_times]

    def _pending(self, previous_time: datetime, version: int) -> DataFrame:
        """Read the stored samples that can affect ticks after `previous_time`."""
        start_time = previous_time - self._reach
        hours = range((start_time - EPOCH) // HOUR, (previous_time - EPOCH) // HOUR + 1)
        return self._samples.read(hours, before=version).filter(
            F.col("ts") >= start_time
        )

    def _revise(
        self,
        new_df: DataFrame,
        pending_df: DataFrame,
        current_time: Column,
        version: int,
    ) -> None:
        """Evaluate the ticks affected by `pending_df` and apply any differences to the log."""
        margin = self._reach + KeyedTimeRanges.CELL
        input_ranges = KeyedTimeRanges(
            pending_df, version, ["selector", "labels"], margin, margin
        )
        rule_samples_df = pending_df.withColumnRenamed("selector", "rule")
        affected_ranges = KeyedTimeRanges(
            rule_samples_df, version, ["rule", "labels"], _ZERO_DURATION, self._reach
        )
        samples_df = new_df.unionByName(input_ranges.recall(self._samples))
        episodes_df = alerts.find_alert_episodes(
            samples_df, self._rules, current_time, self._step
        )
        logged_df = affected_ranges.keep(
            self._log.read(epoch_hours_to_dates(input_ranges.hours), before=version),
            "tick",
        )
        with cached(
            affected_ranges.keep(
                alerts.state_changes(episodes_df, current_time, self._step), "tick"
            )
        ) as changes_df:
            self._log.upsert(
                changes_df.join(logged_df, changes_df.columns, "left_anti"),
                version,
                withdrawn=logged_df.join(changes_df, self._CHANGE_ID, "left_anti"),
            )
