"""Alerts that fire once a condition has been continuously true for a minimum duration."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import translate
from feedlake.functions.times import to_micros, shift_timestamp
from feedlake.operators import series
from feedlake.operators.series import Selector

#: How often rules are evaluated.
EVALUATION_STEP = timedelta(seconds=15)


@dataclass(frozen=True)
class AlertRule:
    """A condition on each series, or on the mean of each group if the selector has `by`."""

    selector: Selector
    holds: Callable[[Column], Column]
    wait: timedelta
    severity: str


def select_rule_samples(
    samples: DataFrame, rules: Mapping[str, AlertRule]
) -> DataFrame:
    """Select the samples matching each rule's selector, with the rule name in `selector`."""
    return series.select_series(
        samples, {name: rule.selector for name, rule in rules.items()}
    )


def find_alert_episodes(
    rule_samples: DataFrame,
    rules: Mapping[str, AlertRule],
    until: Column,
    step: timedelta = EVALUATION_STEP,
) -> DataFrame:
    """Find episodes of consecutive ticks, up to `until`, at which a rule's condition is true.

    Takes the output of `select_rule_samples`. Returns `rule`, `labels`, `severity`, `started_at`,
    `last_at` and `fired_at`, which is null if the episode was shorter than the rule's `wait`.
    A tick without a value ends an episode.
    """

    def case_by_rule(get_value: Callable[[AlertRule], object]) -> Column:
        return translate(
            F.col("rule"), {name: get_value(rule) for name, rule in rules.items()}
        )

    condition_met = case_by_rule(lambda rule: rule.holds(F.col("value")))
    active_ticks = (
        series.latest_values(rule_samples, step=step)
        .withColumnRenamed("selector", "rule")
        .filter(
            (F.col("tick") <= until)
            & (case_by_rule(lambda r: r.selector.by is not None) | condition_met)
        )
        .groupBy("rule", "labels", "tick")
        .agg(F.avg("value").alias("value"))
        .filter(condition_met)
    )
    # Emit +1 at each active tick and -1 one step later. These cancel out within an episode, so
    # the window below sorts only episode boundaries, not every tick of a long outage.
    deltas = F.array(
        F.struct(F.col("tick").alias("at"), F.lit(1).alias("change")),
        F.struct(shift_timestamp("tick", step).alias("at"), F.lit(-1).alias("change")),
    )
    closed_at = F.lead("at").over(Window.partitionBy("rule", "labels").orderBy("at"))
    wait_in_ticks = case_by_rule(lambda rule: -(-rule.wait // step))
    fires_at = F.timestamp_micros(
        F.unix_micros("at") + wait_in_ticks.cast("bigint") * to_micros(step)
    )
    return (
        active_ticks.select("rule", "labels", F.inline(deltas))
        .groupBy("rule", "labels", "at")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .withColumn("last_at", shift_timestamp(closed_at, -step))
        .filter("change > 0")
        .select(
            "rule",
            "labels",
            case_by_rule(lambda rule: rule.severity).alias("severity"),
            F.col("at").alias("started_at"),
            "last_at",
            F.when(fires_at <= F.col("last_at"), fires_at).alias("fired_at"),
        )
    )


def alert_history(
    samples: DataFrame,
    rules: Mapping[str, AlertRule],
    step: timedelta = EVALUATION_STEP,
) -> DataFrame:
    """Find alert episodes in raw samples, up to the latest timestamp across all metrics."""
    latest_ts = samples.agg(F.max("ts")).scalar()
    rule_samples = select_rule_samples(series.spread_by_tick(samples, step), rules)
    return find_alert_episodes(rule_samples, rules, latest_ts, step)


def state_changes(
    episodes: DataFrame, until: Column, step: timedelta = EVALUATION_STEP
) -> DataFrame:
    """Convert episodes to `pending`, `firing` and `resolved` transitions, each with its `tick`.

    An episode is resolved only if it fired and the tick after it has been evaluated.
    """
    started_at = F.col("started_at")
    fired_at = F.col("fired_at")
    next_tick = shift_timestamp("last_at", step)
    ticks = {
        "pending": F.when(~started_at.eqNullSafe(fired_at), started_at),
        "firing": fired_at,
        "resolved": F.when(fired_at.isNotNull() & (next_tick <= until), next_tick),
    }
    changes = episodes.withColumns(ticks).unpivot(
        ["rule", "labels"], list(ticks), "state", "tick"
    )
    return changes.filter(F.col("tick").isNotNull()).select(
        "rule", "labels", "tick", "state"
    )
