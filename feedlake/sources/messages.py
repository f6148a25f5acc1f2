"""Serialization of records to and from JSON messages."""

from collections.abc import Callable, Container

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.feeds import ARXIV, DATE_PARTS, DNS, GITHUB, NEWS, Feed
from feedlake.functions import json_values as J
from feedlake.functions.columns import evaluate_once
from feedlake.functions.network import canonical_domain
from feedlake.functions.times import parse_message_time

#: The only record field that holds JSON text. It is serialized as a nested value, not a string.
PAYLOAD_FIELD = "payload"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
}


def encode(record: Column, schema: StructType) -> Column:
    """Serialize a struct to JSON. Null fields are included, since consumers check for the keys."""
    non_payload_cols = [
        record[name].alias(name) for name in schema.names if name != PAYLOAD_FIELD
    ]
    message = F.to_json(F.struct(*non_payload_cols), _JSON_OPTIONS)
    if PAYLOAD_FIELD not in schema.names:
        return message
    payload = F.coalesce(record[PAYLOAD_FIELD], F.lit("null"))
    return F.concat(
        F.lit(f'{{"{PAYLOAD_FIELD}":'), payload, F.lit(","), F.substr(message, F.lit(2))
    )


def decode_trusted(messages: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize messages known to match `schema`, without validation. Inverse of `encode`."""
    fields = {name: F.col("record")[name] for name in schema.names}
    if PAYLOAD_FIELD in fields:
        messages, fields[PAYLOAD_FIELD] = (
            _parse_messages(messages, fields),
            _payload_json(),
        )
        schema = StructType([field for field in schema if field.name != PAYLOAD_FIELD])
    records = messages.withColumn(
        "record", evaluate_once(F.from_json("message", schema, _JSON_OPTIONS))
    )
    return records.select(*(value.alias(name) for name, value in fields.items()))


def _parse_messages(messages: DataFrame, fields: Container[str]) -> DataFrame:
    parsed = J.with_json(messages, "document", "message")
    if PAYLOAD_FIELD not in fields:
        return parsed
    return J.with_json(parsed, "protected", J.protect_numbers(F.col("message")))


def _payload_json() -> Column:
    return J.get_member_json("document", "protected", PAYLOAD_FIELD)


def _texts(*names: str) -> dict[str, Column]:
    return {name: J.text_at("document", name) for name in names}


def _paper_fields() -> dict[str, Column]:
    single_author = J.text_at("document", "authors")
    authors = F.coalesce(
        J.get_array_at("document", "authors", "string"),
        F.when(single_author.isNotNull(), F.array(single_author)),
    )
    return {**_texts("id", "title", "abstract", "category"), "authors": authors}


def _event_fields() -> dict[str, Column]:
    return {
        **_texts("event_id", "event_type", "repository", "user"),
        PAYLOAD_FIELD: _payload_json(),
    }


def _article_fields() -> dict[str, Column]:
    return _texts(
        "article_id", "title", "content", "source", "author", "category", "url"
    )


def _dns_fields() -> dict[str, Column]:
    """Return the DNS arrays and the flattened columns that replace them in the cold tier."""
    questions = J.get_array_at(
        "document", "questions", "struct<name:string,type:string,class:string>"
    )
    answers = J.get_array_at(
        "document", "answers", "struct<name:string,type:string,ttl:bigint,data:string>"
    )
    # `array_max` and `array_join` skip nulls. `array_compact` would re-parse the answers per use.
    answer_data = answers["data"]
    response = F.when(
        F.array_max(answer_data).isNotNull(), F.array_join(answer_data, ",")
    )
    return {
        **_texts("query_id"),
        "domain": canonical_domain(J.text_at("document", "questions[0].name")),
        "record_type": J.text_at("document", "questions[0].type"),
        "response": response,
        "questions": questions,
        "answers": answers,
    }


_FIELD_EXTRACTORS: dict[Feed, Callable[[], dict[str, Column]]] = {
    ARXIV: _paper_fields,
    GITHUB: _event_fields,
    NEWS: _article_fields,
    DNS: _dns_fields,
}
_OPTIONAL_KEYS = {"domain", "record_type", "response", "questions", "answers"}


def decode(messages: DataFrame, feed: Feed) -> DataFrame:
    """Validate and deserialize untrusted messages. Invalid messages never fail the job.

    Returns `arrival`, the `reason` and `raw` text of an invalid message (null for a valid one),
    and the feed's record columns. Supports both batch and streaming DataFrames.
    """
    fields = {
        **_FIELD_EXTRACTORS[feed](),
        "timestamp": parse_message_time(J.text_at("document", "timestamp")),
        **{
            part: J.as_integer(J.get_value_at("document", part)).try_cast("int")
            for part in DATE_PARTS
        },
    }
    required_keys = [name for name in fields if name not in _OPTIONAL_KEYS]
    parse_error = F.when(J.is_too_deep(F.col("message")), "too_deep").otherwise(
        "bad_json"
    )
    reason = (
        F.when(F.col("document").isNull(), parse_error)
        .when(~J.is_object("document"), "not_object")
        .when(~J.has_keys("document", required_keys), "missing_key")
        .when(F.col(feed.key[0]).isNull(), "null_id")
        .when(F.col("timestamp").isNull(), "bad_time")
    )
    raw = F.when(F.col("reason").isNotNull(), F.col("message"))
    return (
        _parse_messages(messages.select("arrival", "message"), fields)
        .withColumns(fields)
        .withColumn("reason", reason)
        .select("arrival", "reason", raw.alias("raw"), *fields)
    )
