"""Detect DNS clients whose behavior deviates from their historical baseline.

Each signal follows a two-level normal model with between-client and within-client (day-to-day)
variance. A client with a long history is compared with its own mean, a new client with the
population mean, and those in between with a weighted average (empirical Bayes shrinkage).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.network import canonical_domain, response_code
from feedlake.functions.times import utc_day
from feedlake.operators.ranking import score_desc, with_global_rank
from feedlake.storage.tables import ParquetTable

COMMON_TYPES = ("A", "AAAA")

#: Maps each signal to its daily count column.
SIGNALS = {
    "volume": "n_queries",
    "names": "n_domains",
    "types": "n_uncommon_types",
    "failures": "n_failures",
}

#: Variance floor that prevents infinite scores when a historically constant signal changes.
_MIN_VARIANCE = 0.05


def aggregate_daily_client_counts(messages: DataFrame) -> DataFrame:
    """Aggregate the `SIGNALS` counts per `client` and UTC `day`."""
    is_query = ~F.col("is_response")
    return (
        messages.filter(F.col("client").isNotNull())
        .groupBy("client", utc_day("ts").alias("day"))
        .agg(
            F.count_if(is_query).alias("n_queries"),
            F.count_distinct(F.when(is_query, canonical_domain("domain"))).alias(
                "n_domains"
            ),
            F.count_if(is_query & ~F.col("record_type").isin(*COMMON_TYPES)).alias(
                "n_uncommon_types"
            ),
            F.count_if(~is_query & (response_code(F.col("flags")) != 0)).alias(
                "n_failures"
            ),
        )
    )


def _unpivot_log_counts(daily_counts: DataFrame) -> DataFrame:
    """Unpivot to one row per `signal`, with `log1p` of its count as `level`."""
    log_counts = (
        F.struct(F.lit(signal).alias("signal"), F.log1p(count_col).alias("level"))
        for signal, count_col in SIGNALS.items()
    )
    return daily_counts.select("*", F.inline(F.array(*log_counts)))


class ClientBaselineModel:
    """Per-client and population baselines, stored as two tables under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._clients = ParquetTable(
            spark,
            f"{path}/clients",
            "client string, signal string, n_days bigint, own_mean double, own_variance double",
        )
        self._population = ParquetTable(
            spark,
            f"{path}/population",
            "signal string, mean double, within double, among double",
        )

    def train(self, history: DataFrame) -> None:
        """Fit the baselines on the output of `aggregate_daily_client_counts` and save them."""
        self._clients.create(
            _unpivot_log_counts(history)
            .groupBy("client", "signal")
            .agg(
                F.count("*").alias("n_days"),
                F.avg("level").alias("own_mean"),
                F.var_pop("level").alias("own_variance"),
            )
        )
        pooled_var = F.try_divide(
            F.sum(F.expr("n_days * own_variance")), F.sum(F.col("n_days") - 1)
        )
        within_var = F.greatest(pooled_var, F.lit(_MIN_VARIANCE))
        # Subtract the sampling noise that short histories add to the variance of client means.
        between_var = F.var_pop("own_mean") - within_var * F.avg(1 / F.col("n_days"))
        self._population.create(
            self._clients.read()
            .groupBy("signal")
            .agg(
                F.avg("own_mean").alias("mean"),
                within_var.alias("within"),
                F.greatest(between_var, F.lit(0.0)).alias("among"),
            )
        )

    def outliers(self, recent_counts: DataFrame) -> DataFrame:
        """Rank every client in `recent_counts` by its most anomalous day.

        `recent_counts` comes from `aggregate_daily_client_counts`. `score` is that day's distance
        from the expected log counts, in standard deviations, and `main_signal` is the signal that
        contributes most to it.
        """
        client_weight = F.coalesce(
            F.expr("n_days * among / (n_days * among + within)"), F.lit(0.0)
        )
        expected = F.col("mean") + client_weight * (
            F.coalesce("own_mean", "mean") - F.col("mean")
        )
        variance = F.col("within") + (1 - client_weight) * F.col("among")
        daily_scores = (
            _unpivot_log_counts(recent_counts)
            .join(self._clients.read(), ["client", "signal"], "left")
            # Broadcast the population table, which has only one row per signal.
            .join(F.broadcast(self._population.read()), "signal")
            .withColumn("surprise", F.pow(F.col("level") - expected, 2) / variance)
            .groupBy(*recent_counts.columns)
            .agg(
                F.sqrt(F.sum("surprise")).alias("score"),
                F.max_by("signal", F.struct("surprise", "signal")).alias("main_signal"),
            )
        )
        details = F.struct("day", "score", "main_signal", *SIGNALS.values())
        worst_day = F.max_by(details, F.struct(F.round("score", 6), "day")).alias(
            "worst"
        )
        clients = (
            daily_scores.groupBy("client").agg(worst_day).select("client", "worst.*")
        )
        return with_global_rank(clients, [score_desc(), "client"]).select(
            "rank", *clients.columns
        )
