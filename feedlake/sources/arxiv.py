"""Parses arXiv papers from raw Atom responses (RFC 4287)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import evaluate_once
from feedlake.functions.text import null_if_empty
from feedlake.functions.times import date_parts, parse_provider_time
from feedlake.sources.responses import (
    explode_entries,
    validate_entries,
    filter_successful_responses,
)

_FEED_SCHEMA = """
    entry array<struct<
        id: string,
        published: string,
        title: string,
        summary: string,
        author: array<struct<name: string>>,
        primary_category: struct<_term: string>
    >>,
    _corrupt_record string
"""

_PREFIX = r"[\w.-]+"
_CDATA = r"<!\[CDATA\[.*?\]\]>"
_BYTE_ORDER_MARK = "﻿"

# Spark's XML reader neither checks the name of the root element nor reads past its end.
_OUTSIDE_ROOT = r"(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)*+"
_FEED_START_PATTERN = rf"(?s)\A{_OUTSIDE_ROOT}<(?:({_PREFIX}):)?feed[\s/>]"
_FEED_END_PATTERN = rf"(?s)(?:</feed\s*>|<feed\b[^>]*/>){_OUTSIDE_ROOT}\z"


def _strip_namespace_prefixes(xml: Column) -> Column:
    """Strip namespace prefixes from the parsed elements, since Spark matches on prefixed names.

    This covers the root element's prefix and any other prefix bound to the same namespace.
    """

    def extract_matches(template: str, literal: Column) -> Column:
        escaped = F.regexp_replace(literal, r"\p{Punct}", r"\\$0")
        return F.regexp_extract_all(xml, F.format_string(template, escaped), 1)

    root_prefix = F.regexp_extract(xml, _FEED_START_PATTERN, 1)
    namespace = F.get(
        extract_matches(r"""\sxmlns:?%s\s*=\s*["']([^"']*)""", root_prefix), 0
    )
    bound_prefixes = F.when(
        namespace != "",
        extract_matches(rf"""xmlns:({_PREFIX})\s*=\s*["']%s["']""", namespace),
    )
    pattern_template = (
        rf"(?s)({_CDATA})|(</?)(?:(?:\Q%s\E):|{_PREFIX}:(?=primary_category))"
    )
    prefixes = F.concat_ws(r"\E|\Q", root_prefix, F.array_distinct(bound_prefixes))
    return F.regexp_replace(
        xml, F.format_string(pattern_template, prefixes), F.lit("$1$2")
    )


def paper_id(url: Column) -> Column:
    """Extract the unversioned paper ID, e.g. `2401.00001` from `http://host/abs/2401.00001v2`."""
    return null_if_empty(
        F.regexp_replace(F.substring_index(url, "/abs/", -1), r"v\d+\z", "")
    )


def parse_papers(responses: DataFrame) -> DataFrame:
    """Parse and validate one entry per paper. Text is unescaped, trimmed and null if empty."""
    xml = F.col("xml")
    feeds = (
        filter_successful_responses(responses, "arxiv")
        .withColumn(
            "xml",
            evaluate_once(
                _strip_namespace_prefixes(F.ltrim("body", F.lit(_BYTE_ORDER_MARK)))
            ),
        )
        .withColumn("atom", evaluate_once(F.from_xml(xml, _FEED_SCHEMA)))
    )
    is_well_formed = (
        F.col("atom._corrupt_record").isNull()
        & xml.rlike(_FEED_START_PATTERN)
        & xml.rlike(_FEED_END_PATTERN)
    )
    entries = explode_entries(
        feeds, F.when(is_well_formed, F.coalesce("atom.entry", F.array()))
    )
    entry = F.col("entry")
    entries = entries.withColumns(
        {
            "text": F.to_json(entry),
            "id": paper_id(entry["id"]),
            "timestamp": parse_provider_time(entry["published"]),
        }
    )
    reject_conditions = {
        "null_id": F.col("id").isNull(),
        "bad_time": F.col("timestamp").isNull(),
    }
    author_names = F.filter(entry["author"]["name"], lambda name: name != "")
    record_fields = {
        "id": F.col("id"),
        "title": null_if_empty(entry["title"]),
        "abstract": null_if_empty(entry["summary"]),
        "authors": F.coalesce(author_names, F.array()),
        "category": null_if_empty(entry["primary_category"]["_term"]),
        "timestamp": F.col("timestamp"),
        **date_parts("timestamp"),
    }
    return validate_entries(entries, reject_conditions, record_fields)
