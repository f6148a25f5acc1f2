"""Credential detection in text, using only built-in DataFrame functions.

Some matches are conclusive on their own. Others, such as usernames, endpoints and random-looking
strings, are so common that they are reported only when a complementary match is nearby. Nearby
matches are found with an interval join within a scope (a paragraph or configuration section).
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import evaluate_once
from feedlake.llm import corpus
from feedlake.runtime.workspace import materialize

#: Maximum gap between two linked matches, in code points.
MAX_GAP = 200

#: Matches a blank line or the start of a `[section]` header.
_SCOPE_BREAK = r"\n[ \t\r]*+(?=[\n\[])"
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class CredentialRule:
    """Detection rule for one kind of credential candidate.

    `pattern` must match within a single line and end with capture group 1, the value. A match is
    accepted if its value also matches `accept`. `marks` is a substring prefilter: text containing
    none of them cannot match and is skipped. Unless the rule is `conclusive`, a match needs a nearby
    complementary match, meaning that either rule lists the other's kind in `completes`.
    """

    kind: str
    pattern: str
    conclusive: bool = False
    accept: str = ""
    marks: tuple[str, ...] = ("",)
    completes: tuple[str, ...] = ()


BASE_RULES = (
    CredentialRule(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        conclusive=True,
        accept="^.{8}",
        marks=(":", "="),
    ),
    CredentialRule("access", "(AKIA[A-Z0-9]{12,})", conclusive=True, marks=("AKIA",)),
    CredentialRule("hex", "([0-9a-f]{32,})", conclusive=True),
)
RULES = (
    *BASE_RULES,
    CredentialRule(
        "userinfo", r"://([^\s/:@]++:[^\s/@]++@)", conclusive=True, marks=("://",)
    ),
    CredentialRule(
        "account",
        r"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|app|key)_?id|account(?:_?s?id)?)"
        rf"{_ASSIGNMENT_PATTERN}([\w.@-]{{2,}})",
        marks=(":", "="),
        completes=("assign", "hex", "password", "opaque"),
    ),
    CredentialRule(
        "password",
        rf"""(?i)(?<![a-z])(?:password|passwd|pwd|pass|secret){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
        marks=(":", "="),
        completes=("access",),
    ),
    CredentialRule(
        "opaque",
        "(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{20,}+={0,2})",
        accept="^(?=.*?[0-9])(?=.*?[a-z])(?=.*?[A-Z])",
        completes=("access",),
    ),
    CredentialRule(
        "endpoint",
        rf"(?i)(?<![a-z])(?:(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}|[a-z]{{2,12}}+://)"
        r"([a-z0-9][\w.:/@-]*)",
        marks=(":", "="),
        completes=("assign", "access", "password"),
    ),
)


def find_credentials(
    docs_df: DataFrame, rules: Sequence[CredentialRule] = RULES, max_gap: int = MAX_GAP
) -> DataFrame:
    """Add a `credentials` column of reportable matches, sorted by `start` and then by rule order.

    Each entry has a `kind`, the `start` and `end` of the full match, `value_start` (all offsets in
    code points), and whether it is `linked` to another match. Matches of the same kind are leftmost
    and non-overlapping. An inconclusive match with the same span as a conclusive one is dropped.
    Null or empty text yields an empty list. Identical texts are deduplicated before linking, which
    shuffles only the spans.
    """
    span = F.struct("kind", "start", "end", "value_start", "linked").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rank", span)))[
        "span"
    ].alias("spans")
    spans_df = materialize(
        _find_reportable_matches(docs_df, rules, max_gap)
        .groupBy("digest")
        .agg(sorted_spans)
    )
    annotated_df = corpus.with_lookup_column(
        docs_df, "credentials", _text_digest(), spans_df
    )
    return annotated_df.withColumn("credentials", F.coalesce("credentials", F.array()))


def redact_credentials(
    docs_df: DataFrame,
    replacement: str = "[REDACTED]",
    rules: Sequence[CredentialRule] = RULES,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Replace each detected credential value in `text`, merging overlapping values first.

    Texts without credentials, including nulls, are unchanged.
    """
    values_df = _find_reportable_matches(docs_df, rules, max_gap).selectExpr(
        "digest", "value_start AS start", "end"
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans_df = materialize(
        corpus.merge_spans(values_df, ["digest"]).groupBy("digest").agg(sorted_spans)
    )
    spans_col = corpus.get_unused_column_name(docs_df)
    # UTF-32 uses four bytes per code point, so segments can be sliced by offset without scanning.
    segments = corpus.split_around_spans(
        F.encode(corpus.sanitize_text(), "UTF-32"), F.col(spans_col), unit=4
    )
    bom = F.lit(codecs.BOM_UTF32_BE)
    decoded_segments = F.transform(
        segments, lambda segment: F.decode(F.concat(bom, segment), "UTF-32")
    )
    redacted = F.when(F.isnull(spans_col), F.col("text")).otherwise(
        F.array_join(decoded_segments, replacement)
    )
    annotated_df = corpus.with_lookup_column(
        docs_df, spans_col, _text_digest(), spans_df
    )
    return annotated_df.withColumn("text", redacted).drop(spans_col)


def _text_digest() -> Column:
    return corpus.content_digest(corpus.sanitize_text())


def _find_reportable_matches(
    docs_df: DataFrame, rules: Sequence[CredentialRule], max_gap: int
) -> DataFrame:
    candidates_df = materialize(_find_candidates(docs_df, rules))
    linked_df = _find_linked_candidates(candidates_df, rules, max_gap).withColumn(
        "linked", F.lit(True)
    )
    is_conclusive = F.col("kind").isin([rule.kind for rule in rules if rule.conclusive])
    span_window = Window.partitionBy("digest", "start", "end")
    return (
        candidates_df.join(linked_df, ["digest", "kind", "start"], "left")
        .fillna({"linked": False})
        .withColumn("is_known", F.max(is_conclusive).over(span_window))
        .filter(is_conclusive | (F.col("linked") & ~F.col("is_known")))
    )


def _extract_matches(text: Column, rule: CredentialRule, rank: int) -> Column:
    """Return a struct per match with its length and the preceding gap's length and scope breaks."""
    pattern = F.lit(rule.pattern)

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = F.regexp_extract(match, rule.pattern, 1)
        return F.struct(
            F.lit(rule.kind).alias("kind"),
            F.lit(rank).alias("rank"),
            F.length(gap).alias("gap"),
            F.regexp_count(gap, F.lit(_SCOPE_BREAK)).alias("breaks"),
            F.length(match).alias("length"),
            F.length(value).alias("value_length"),
            value.rlike(rule.accept).alias("accepted"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        )
        return F.zip_with(matches, gaps.otherwise(matches), build_match_struct)

    passes_prefilter = reduce(
        or_, (text.contains(substring) for substring in rule.marks)
    )
    matches = F.when(
        passes_prefilter, F.regexp_extract_all(text, pattern, 0)
    ).otherwise(F.array())
    return F.transform(F.array(matches), zip_with_gaps)[0]


def _find_candidates(docs_df: DataFrame, rules: Sequence[CredentialRule]) -> DataFrame:
    """Return accepted matches per distinct text, deriving offsets and scopes from running sums."""
    texts_df = corpus.repartition_if_small(
        docs_df.select(corpus.sanitize_text().alias("text"))
    )
    matches = F.concat(
        *(
            _extract_matches(F.col("text"), rule, rank)
            for rank, rule in enumerate(rules)
        )
    )
    running_window = Window.partitionBy("digest", "rank").orderBy("place")
    return (
        texts_df.select("text", evaluate_once(matches).alias("matches"))
        .filter(F.size("matches") > 0)
        .select(corpus.content_digest(F.col("text")).alias("digest"), "matches")
        .distinct()
        .select("digest", F.posexplode("matches").alias("place", "match"))
        .select("digest", "place", "match.*")
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.col("length")).over(running_window).cast("int"),
        )
        .withColumn("scope", F.sum("breaks").over(running_window))
        .filter("accepted")
        .selectExpr(
            "digest",
            "scope",
            "kind",
            "rank",
            "end - length AS start",
            "end - value_length AS value_start",
            "end",
        )
    )


def _find_linked_candidates(
    candidates_df: DataFrame, rules: Sequence[CredentialRule], max_gap: int
) -> DataFrame:
    """Return the candidates that have a complementary match nearby.

    Uses a range join from the end of one match to the start of another, in bins of `max_gap + 1`
    code points. Matches of the same kind do not overlap, so each bin holds only a few, regardless
    of how many the text contains.
    """
    kind_pairs = [
        (rule.kind, other_kind) for rule in rules for other_kind in rule.completes
    ]
    complementary_pairs = [
        f"{a} {b}" for pair in kind_pairs for a, b in (pair, pair[::-1])
    ]
    end_bin = F.floor(F.col("end") / (max_gap + 1))
    earlier_df = candidates_df.withColumn(
        "cell", F.explode(F.array(end_bin, end_bin + 1))
    )
    later_df = candidates_df.withColumn("cell", F.floor(F.col("start") / (max_gap + 1)))
    return (
        earlier_df.alias("a")
        .join(later_df.alias("b"), ["digest", "scope", "cell"])
        .filter((F.col("b.start") - F.col("a.end")).between(0, max_gap))
        .filter(F.concat_ws(" ", "a.kind", "b.kind").isin(complementary_pairs))
        .selectExpr(
            "digest", "inline(array(struct(a.kind, a.start), struct(b.kind, b.start)))"
        )
        .distinct()
    )
