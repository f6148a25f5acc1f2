"""Shared helpers for parsing raw HTTP responses.

Every parser returns one row per entry with these columns:

- `origin`: the entry's source location, as `[response_id, position]`; also used as a sort key;
- `reason`: the rejection reason, or null if the entry is valid;
- `raw`: the entry as text, kept only for rejected entries so they can be repaired and replayed;
- `record`: the normalized record.

A body that cannot be split into entries produces one rejected row at position -1.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json_values as J
from feedlake.functions.columns import evaluate_once
from feedlake.runtime.sizes import repartition_if_small

WHOLE_BODY_POSITION = -1


def filter_successful_responses(responses: DataFrame, provider: str) -> DataFrame:
    """Return a provider's successful responses, repartitioned if small to parallelize parsing."""
    successful_responses = responses.filter(
        (F.col("feed") == provider) & (F.col("status") < 400)
    )
    return repartition_if_small(successful_responses, "response_id")


def explode_entries(responses: DataFrame, entries: Column) -> DataFrame:
    """Explode `entries` into the `entry` column. A null array yields one row for the whole body."""
    return (
        responses.select(
            "response_id", "request", "body", evaluate_once(entries).alias("entries")
        )
        .withColumn("body", F.when(F.col("entries").isNull(), F.col("body")))
        .filter(F.col("entries").isNull() | (F.array_size("entries") > 0))
        .select("*", F.posexplode_outer("entries").alias("position", "entry"))
        .fillna({"position": WHOLE_BODY_POSITION})
        .drop("entries")
    )


def parse_json_entries(responses: DataFrame, array_key: str | None = None) -> DataFrame:
    """Explode JSON bodies into `entry` variants, with their `protected` form (if any) and `text`.

    Entries are read from the array at `array_key`, or from the top-level array if it is None.
    """

    def extract_array(col_name: str) -> Column:
        path = "$" if array_key is None else f"$.{array_key}"
        return F.try_variant_get(col_name, path, "array<variant>")

    protected = F.coalesce(extract_array("protected"), F.array()).alias("protected")
    pairs = F.arrays_zip(extract_array("entry").alias("value"), protected)
    return (
        explode_entries(_parse_json(responses, "body"), pairs)
        .withColumns(
            {"protected": F.col("entry.protected"), "entry": F.col("entry.value")}
        )
        .withColumn("text", J.json_text(F.coalesce("protected", "entry")))
        .fillna({"text": "null"})
    )


def parse_rejected_entries(rejects: DataFrame) -> DataFrame:
    """Parse rejected rows (`origin`, `request`, `raw`) into the `parse_json_entries` format."""
    entries = rejects.selectExpr(
        "origin[0] AS response_id",
        "origin[1] AS position",
        "request",
        "raw AS body",
        "raw AS text",
    )
    return _parse_json(entries, "text")


def _parse_json(df: DataFrame, json_col: str) -> DataFrame:
    df = J.with_json(df, "entry", json_col)
    return J.with_json(df, "protected", J.protect_numbers(F.col(json_col)))


def validate_entries(
    entries: DataFrame,
    reject_conditions: Mapping[str, Column],
    record_fields: Mapping[str, Column],
) -> DataFrame:
    """Build each entry's `record` and set `reason` to the first matching reject condition."""
    is_unparsed_body = F.col("position") == WHOLE_BODY_POSITION
    reason = F.when(
        is_unparsed_body,
        F.when(J.is_too_deep(F.col("body")), "too_deep").otherwise("bad_body"),
    )
    for name, condition in reject_conditions.items():
        reason = reason.when(condition, name)
    raw = F.when(is_unparsed_body, F.col("body")).when(
        F.col("reason").isNotNull(), F.col("text")
    )
    return entries.withColumn("reason", reason).select(
        F.array("response_id", F.col("position").cast("bigint")).alias("origin"),
        "reason",
        raw.alias("raw"),
        F.struct(*(value.alias(name) for name, value in record_fields.items())).alias(
            "record"
        ),
    )
