"""Quality filters with a bounded false rejection rate, built from DataFrame functions only.

Labeled documents are split into tuning and holdout sets. The tuning set produces a few candidate
cutoff sets per stratum, from conservative to aggressive. The holdout set gives each candidate an
exact binomial upper bound on its false rejection rate, corrected for multiple testing across
candidates and strata (Angelopoulos et al., "Learn then test", 2021). The best-scoring candidate
whose bound is within the limit is applied.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import evaluate_once, translate
from feedlake.llm.corpus import repartition_if_small, sanitize_text
from feedlake.operators.joins import join_lookup
from feedlake.runtime.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

#: (numerator, denominator) for each calibrated rule. High ratios indicate low-quality text.
SIGNALS = {
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("word_chars - n_letters", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

_WORD = r"[^\x20\x09-\x0D]+"
#: Number of quantization steps per signal during tuning, which bounds the histogram size.
_STEPS = 200
#: Maps each false rejection cost to a cutoff multiplier; each entry yields one candidate. The cost
#: is the number of bad documents that must be rejected to offset rejecting one good document.
#: Conservative candidates raise their cutoffs because small samples underestimate the tail of the
#: good documents' distribution.
_SLACK_BY_COST = {1: 1.0, 4: 1.25, 32: 1.75}
_TUNING_FOLDS = 3
_BISECTION_STEPS = 40


@dataclass(frozen=True)
class RiskLimit:
    """Maximum false rejection rate per stratum, and the confidence that it holds in all strata."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return the `compute_quality_metrics` columns plus `failed_rules`, `risk_bound` and `kept`.

    A row is kept unless it fails the base rules or reaches a cutoff for its stratum. A stratum with
    too few labels to validate any cutoffs has none, and its bound is null. Null stratum values form
    their own stratum.
    """
    metrics = materialize(compute_quality_metrics(docs, stratum))
    cutoffs = materialize(select_cutoffs(metrics, labels, limit))
    joined = join_lookup(
        _with_join_key(metrics),
        _with_join_key(cutoffs).drop("stratum"),
        ["key"],
        "left",
    )
    return joined.select(
        *metrics.columns,
        _failed_rules().alias("failed_rules"),
        "risk_bound",
        (~F.col("base_failed") & (F.size(_failed_rules()) == 0)).alias("kept"),
    )


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, `text_hash`, the counts used by `SIGNALS`, and `base_failed`.

    Text is split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words covered by a repeated 8-gram. Text fails the
    base rules if it is too short (including null or empty) or too repetitive.
    """
    text = F.col("text")
    joined_words = F.col("joined")

    def count_chars(character_class: str) -> Column:
        return F.length(F.regexp_replace(joined_words, f"[^{character_class}]+", ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(joined_words),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    texts = docs.select(
        "doc_id", F.col(stratum).alias("stratum"), sanitize_text().alias("text")
    )
    return (
        repartition_if_small(texts)
        .withColumn("words", evaluate_once(F.regexp_extract_all(text, F.lit(_WORD), 0)))
        .withColumn("joined", F.array_join("words", ""))
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        )
        .select(
            "doc_id",
            "stratum",
            F.xxhash64(text).alias("text_hash"),
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by a repeated n-gram. Hashes only serve to skip texts with no repeats."""
    n_ngrams = F.size(words) - WINDOW_WORDS + 1
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + offset) for offset in range(WINDOW_WORDS))
        )

    def build_ngram(start: Column) -> Column:
        text = F.array_join(F.slice(words, start + 1, WINDOW_WORDS), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                *(F.get(ngrams, index + step)["text"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        def span_length(start: Column, index: Column) -> Column:
            return F.least(F.get(positions, index + 1) - start, F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(positions, span_length), F.lit(0), lambda acc, n: acc + n
        )

    # Wrap the value in a single-element array so it is evaluated once instead of once per use.
    sorted_ngrams = F.array(F.sort_array(F.transform(starts, build_ngram)))
    n_repeated = F.transform(
        F.transform(sorted_ngrams, find_repeat_starts), count_covered_words
    )[0]
    all_distinct = F.size(F.array_distinct(F.transform(starts, hash_ngram))) == n_ngrams
    return F.when(n_ngrams < 2, 0).when(all_distinct, 0).otherwise(n_repeated)


def select_cutoffs(
    metrics: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return the best per-rule `cutoffs` and their `risk_bound` for each `stratum`.

    Strata with no candidate within the risk limit are omitted. `labels` has `doc_id` and `quality`
    (1 for good, 0 for bad). Null labels are ignored, and conflicting labels resolve to good.
    Duplicate texts count once because the bound assumes independent samples. The bound applies only
    to documents that pass the base rules.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("quality") == 1).alias("is_good"))
        .dropna()
    )
    group_cols = [name for name in metrics.columns if name != "doc_id"]
    labeled = join_lookup(metrics.filter("NOT base_failed"), doc_labels, ["doc_id"])
    examples = materialize(
        _with_join_key(
            labeled.groupBy(*group_cols).agg(F.max("is_good").alias("is_good"))
        )
    )
    in_tuning_set = F.pmod("text_hash", F.lit(_TUNING_FOLDS)) == 0
    candidates = materialize(_propose_cutoffs(examples.filter(in_tuning_set)))

    is_good = F.col("is_good")
    is_rejected = F.size(_failed_rules()) > 0
    holdout_stats = materialize(
        join_lookup(examples.filter(~in_tuning_set), candidates, ["key"])
        .select("*", F.inline("proposals"))
        .groupBy("stratum", "cutoffs")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("n_lost"),
            F.count_if(~is_good & is_rejected).alias("n_caught"),
        )
        # Tarone correction: exclude holdouts too small to pass even with zero false rejections.
        .filter(F.pow(1 - limit.max_false_rejection, "n_good") <= 1 - limit.confidence)
    )
    alpha_per_test = (1 - limit.confidence) / max(holdout_stats.count(), 1)
    bound = binomial_upper_bound(F.col("n_lost"), F.col("n_good"), alpha_per_test)
    score = F.struct(
        F.col("n_caught") - F.col("n_lost"), -F.col("n_lost"), "cutoffs", "risk_bound"
    )
    return (
        holdout_stats.withColumn("risk_bound", evaluate_once(bound))
        .filter(F.col("risk_bound") <= limit.max_false_rejection)
        .groupBy("stratum")
        .agg(F.max(score).alias("best"))
        .select("stratum", "best.cutoffs", "best.risk_bound")
    )


def binomial_upper_bound(failures: Column, trials: Column, error: float) -> Column:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= `failures`) = `error`."""

    def log_cdf(rate: Column) -> Column:
        def add_term(acc: Column, k: Column) -> Column:
            term = (
                acc["term"] + F.log((trials - k + 1) / k) + F.log(rate) - F.log1p(-rate)
            )
            total = F.greatest(term, acc["total"]) + F.log1p(
                F.exp(-F.abs(term - acc["total"]))
            )
            return F.struct(term.alias("term"), total.alias("total"))

        log_prob_zero = trials * F.log1p(-rate)
        initial = F.struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
        failure_counts = F.array_remove(F.sequence(F.lit(0), failures), 0)
        return F.aggregate(failure_counts, initial, add_term)["total"]

    def bisect(interval: Column, _: Column) -> Column:
        midpoint = (interval[0] + interval[1]) / 2
        lower = F.array(interval[0], midpoint)
        upper = F.array(midpoint, interval[1])
        return F.when(log_cdf(midpoint) > F.log(F.lit(error)), upper).otherwise(lower)

    unit_interval = F.array(F.lit(0.0), F.lit(1.0))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), unit_interval, bisect
    )[1]


def _with_join_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join `key` by wrapping `stratum` in a struct."""
    return df.withColumn("key", F.struct("stratum"))


def _signal_ratio(rule: str) -> Column:
    return F.coalesce(F.try_divide(*map(F.expr, SIGNALS[rule])), F.lit(0.0))


def _failed_rules() -> Column:
    violations = (
        F.when(_signal_ratio(rule) >= F.col("cutoffs")[rule], rule) for rule in SIGNALS
    )
    return F.array_compact(F.array(*violations))


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Return the distinct candidate `cutoffs` for each `key` as a `proposals` array.

    A rule with no positive gain gets a null cutoff. Before the slack multiplier is applied, a
    cutoff is the midpoint between the lowest rejected value and the highest accepted value. Ties on
    gain go to the most lenient cutoff.
    """
    bins = (
        item
        for rule in SIGNALS
        for item in (F.lit(rule), F.floor(_signal_ratio(rule) * _STEPS))
    )
    histogram = (
        examples.select(
            "key", "is_good", F.explode(F.create_map(*bins)).alias("rule", "step")
        )
        .groupBy("key", "rule", "step")
        .agg(
            F.count_if("is_good").alias("n_good"),
            F.count_if(~F.col("is_good")).alias("n_bad"),
        )
    )
    step_window = Window.partitionBy("key", "rule", "cost").orderBy(F.desc("step"))
    gain = F.sum(F.col("n_bad") - F.col("cost") * F.col("n_good")).over(step_window)
    cutoff = (F.col("step") + F.lead("step").over(step_window) + 1) / (2 * _STEPS)

    def best_cutoff(rule: str) -> Column:
        return F.max(F.when(F.col("rule") == rule, F.struct("gain", "cutoff")))[
            "cutoff"
        ]

    return (
        histogram.withColumn("cost", F.explode(F.lit(list(_SLACK_BY_COST))))
        .withColumns(
            {"gain": gain, "cutoff": cutoff * translate(F.col("cost"), _SLACK_BY_COST)}
        )
        .filter("gain > 0 AND cutoff IS NOT NULL")
        .groupBy("key", "cost")
        .agg(
            F.struct(*(best_cutoff(rule).alias(rule) for rule in SIGNALS)).alias(
                "cutoffs"
            )
        )
        .groupBy("key")
        .agg(F.collect_set(F.struct("cutoffs")).alias("proposals"))
    )
