"""Join helpers that handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.runtime.sizes import fits_broadcast, num_shuffle_partitions
from feedlake.runtime.workspace import materialize

#: Number of most frequent keys to salt. Any other key has less than 1/10,000 of the rows.
HOT_KEYS = 10_000

_SALTS_PER_TASK = 16
_MAX_PROBES = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, in which null keys match each other."""
    right_aliases = {name: f"right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough.

    Otherwise, adaptive query execution handles skewed keys on the other side of the join.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` that has one row per key, without materializing `df`.

    A lookup known to be small is broadcast. Otherwise, key frequencies are counted from the key
    columns of `df`, and the `HOT_KEYS` most frequent keys are salted in proportion to their counts.
    If the lookup was aggregated from `df`, pass its count column as `frequency` to reuse those
    counts. It is then materialized first, since it may be small enough to broadcast.
    """
    on = list(on)
    if frequency and not fits_broadcast(lookup):
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    key_counts = lookup if frequency else df.groupBy(*on).count()
    salt_counts = F.broadcast(
        _hot_key_salt_counts(key_counts, on, frequency or "count")
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_df = join_null_safe(df, salt_counts, on, "left").withColumn(
        "_salt", F.pmod(_row_hash(df), n_salts)
    )
    salted_lookup = lookup.join(salt_counts, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined = salted_df.drop("_n_salts").join(
        salted_lookup.drop("_n_salts"), [*on, "_salt"], how
    )
    return joined.drop("_salt")


def _hot_key_salt_counts(
    key_counts: DataFrame, on: list[str], count_column: str
) -> DataFrame:
    hot_keys = (
        key_counts.orderBy(F.desc(count_column), *on)
        .limit(HOT_KEYS)
        .select(*on, count_column)
    )
    summary = hot_keys.agg(
        F.collect_list(F.struct("*")).alias("hot"), F.sum(count_column).alias("_total")
    )
    salt_budget = _SALTS_PER_TASK * num_shuffle_partitions(key_counts)
    n_salts = F.greatest(
        F.ceil(F.try_divide(count_column, "_total") * salt_budget), F.lit(1)
    )
    return summary.select(F.inline("hot"), "_total").select(
        *on, n_salts.alias("_n_salts")
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash each row's hashable columns. The result is deterministic across task retries."""
    hashable = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*(f"`{name}`" for name in hashable))


def with_group_totals(
    input_df: DataFrame, group_columns: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would put each group in one task."""
    input_df = materialize(input_df).withColumn("group", F.struct(*group_columns))
    aggregates = (total.alias(name) for name, total in totals.items())
    lookup = input_df.groupBy("group").agg(
        F.count("*").alias("group_rows"), *aggregates
    )
    return join_lookup(input_df, lookup, ["group"], frequency="group_rows").drop(
        "group", "group_rows"
    )


def with_best_match(
    df: DataFrame, column: str, candidate_keys: Sequence[Column], lookup: DataFrame
) -> DataFrame:
    """Add the minimum `match` found in `lookup` across each row's candidate keys.

    `candidate_keys` must depend only on `column`. `lookup` must have a unique `key` and a `match`
    struct that sorts best first. This turns suffix and range lookups into equi-joins.

    A small lookup is broadcast once and probed per candidate key, which avoids shuffling `df`.
    Otherwise, each distinct value is resolved once and the results are joined back.
    """
    if len(candidate_keys) <= _MAX_PROBES and fits_broadcast(lookup):
        match_columns = [f"match_{i}" for i in range(len(candidate_keys))]
        for name, key in zip(match_columns, candidate_keys):
            broadcast_df = F.broadcast(
                lookup.selectExpr("key AS probed_key", f"match AS {name}")
            )
            df = df.join(broadcast_df, key == F.col("probed_key"), "left").drop(
                "probed_key"
            )
        return df.withColumn("match", F.array_min(F.array(*match_columns))).drop(
            *match_columns
        )
    distinct_values = df.select(column).distinct()
    keys = distinct_values.withColumn(
        "key", F.explode(F.array_distinct(F.array(*candidate_keys)))
    )
    resolved = (
        join_lookup(keys, lookup, ["key"])
        .groupBy(column)
        .agg(F.min("match").alias("match"))
    )
    return join_lookup(df, resolved, [column], "left")
