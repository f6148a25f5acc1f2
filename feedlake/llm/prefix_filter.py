"""Candidate generation for an exact set similarity join, using prefix and positional filters.

With tokens sorted by ascending frequency, two similar sets must share a token in their prefixes
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Tokens from widely
quoted passages sort last, so they generate no candidate pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.joins import join_lookup
from feedlake.runtime.workspace import materialize


def passes_size_filter(size_a: Column, size_b: Column, threshold_pct: int) -> Column:
    """Check whether sets of these sizes can reach the Jaccard similarity threshold."""
    return 100 * F.least(size_a, size_b) >= threshold_pct * F.greatest(size_a, size_b)


def find_cross_component_pairs(token_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidate pairs `a` and `b`, each a struct of `digest` and `component`.

    `token_sets` has `digest`, `component` and `tokens` columns. The result includes every
    cross-component pair with a Jaccard similarity of at least `threshold_pct` percent. For each
    token, members of its most frequent component are never joined with each other.
    """

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (100 + threshold_pct) * overlap >= threshold_pct * (size_a + size_b)

    prefixes = _build_prefixes(materialize(token_sets), threshold_pct)
    shared_tokens = materialize(
        prefixes.groupBy("token", "party")
        .agg(F.min("size").alias("size"), F.count("*").alias("n"))
        .groupBy("token")
        .agg(
            F.min("size").alias("least_size"),
            F.max(F.struct("n", "party"))["party"].alias("majority"),
            F.sum("n").alias("n"),
            _has_multiple_parties(),
        )
        .filter("several_parties")
    )
    candidates = join_lookup(prefixes, shared_tokens, ["token"], frequency="n").filter(
        meets_threshold(F.col("remaining"), F.col("size"), F.col("least_size"))
    )
    minority_rows = candidates.filter("party != majority").alias("a")
    all_rows = candidates.alias("b")
    max_overlap = F.least("a.remaining", "b.remaining")
    return (
        minority_rows.join(all_rows, "token")
        .filter("b.party = b.majority OR a.party < b.party")
        .filter(meets_threshold(max_overlap, F.col("a.size"), F.col("b.size")))
        .select(
            *(
                F.struct(f"{side}.digest", f"{side}.component").alias(side)
                for side in "ab"
            )
        )
        .distinct()
    )


def _has_multiple_parties() -> Column:
    return (F.min("party") != F.max("party")).alias("several_parties")


def _build_prefixes(token_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix tokens. `remaining` counts shared tokens from that position onward.

    Tokens unique to one component cannot contribute to cross-component overlap, so they are dropped
    first. `party` is a numeric hash of the component, which is much faster to aggregate.
    """
    tokens = token_sets.selectExpr(
        "digest",
        "component",
        "xxhash64(component) AS party",
        "bigint(size(tokens)) AS size",
        "tokens",
    )
    tokens = tokens.withColumn("token", F.explode("tokens")).drop("tokens")
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("n"), _has_multiple_parties()
    )
    shared_tokens = token_counts.filter("several_parties").select("token", "n")
    frequency_window = Window.partitionBy("digest").orderBy(
        F.desc("n"), F.desc("token")
    )
    return materialize(
        join_lookup(tokens, shared_tokens, ["token"], frequency="n")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * F.col("remaining") >= threshold_pct * F.col("size"))
        .drop("n")
    )
