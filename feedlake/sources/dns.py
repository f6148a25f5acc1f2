"""Parses DNS records from captured UDP and TCP payloads."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from feedlake.functions import network
from feedlake.functions.columns import evaluate_once
from feedlake.functions.times import date_parts, iso_text
from feedlake.runtime.sizes import repartition_if_small
from feedlake.sources import dns_wire

#: Size of the UDP receive buffer.
UDP_MESSAGE_BYTES = 4096

_QUESTION = [("name", pa.string()), ("type", pa.int32()), ("class", pa.int32())]
_RECORD = [
    ("name", pa.string()),
    ("type", pa.int32()),
    ("ttl", pa.int64()),
    ("data", pa.string()),
]
_SECTIONS = pa.struct(
    [
        ("error", pa.string()),
        ("questions", pa.list_(pa.struct(_QUESTION))),
        ("answers", pa.list_(pa.struct(_RECORD))),
    ]
)

# Serialize the parser with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(dns_wire)


def uint16(data: Column, offset: int) -> Column:
    """Read a big-endian unsigned 16-bit integer at a byte offset, or null if out of bounds."""
    value = F.conv(F.hex(F.substring(data, offset + 1, 2)), 16, 10).try_cast("int")
    return F.when(F.length(data) >= offset + 2, value)


def deframe(transport: Column, payload: Column) -> Column:
    """Extract the DNS message from a payload, using the UDP buffer size or TCP length prefix."""
    return F.when(transport == "udp", F.substring(payload, 1, UDP_MESSAGE_BYTES)).when(
        transport == "tcp", F.substring(payload, 3, uint16(payload, 0))
    )


def is_response_capture() -> Column:
    """Return whether a capture is a DNS response, decoding only the header flags."""
    return network.is_response(uint16(deframe(F.col("transport"), F.col("payload")), 2))


def _parse_sections(message: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_SECTIONS))
    def read_sections(messages: pa.Array) -> pa.Array:
        return pa.array(map(dns_wire.read_sections, messages.to_pylist()), _SECTIONS)

    return read_sections(message)


def _format_question(question: Column) -> Column:
    return F.struct(
        question["name"].alias("name"),
        network.record_type_name(question["type"]).alias("type"),
        network.record_class_name(question["class"]).alias("class"),
    )


def _format_answer(record: Column) -> Column:
    return F.struct(
        record["name"].alias("name"),
        network.record_type_name(record["type"]).alias("type"),
        record["ttl"].alias("ttl"),
        record["data"].alias("data"),
    )


def parse_packets(packets: DataFrame) -> DataFrame:
    """Parse and validate one entry per capture, using the schema in `sources.responses`.

    Duplicate captures are dropped. `query_id` is a deterministic hash of the capture, so
    replayed captures get the same IDs and can be deduplicated.
    """
    message = F.col("message")
    is_response = network.is_response(F.col("flags"))
    captures = packets.select(
        "capture_id", "captured_at", "transport", "payload"
    ).distinct()
    decoded = (
        repartition_if_small(captures, "capture_id")
        .withColumn("message", deframe(F.col("transport"), F.col("payload")))
        .withColumns(
            {"sections": _parse_sections(message), "flags": uint16(message, 2)}
        )
        .withColumn("sections", evaluate_once(F.col("sections")))
        .withColumn(
            "answers",
            F.when(is_response, F.col("sections.answers")).otherwise(F.array()),
        )
        .withColumns(
            {"timestamp": iso_text("captured_at"), **date_parts("captured_at")}
        )
    )
    record = F.struct(
        "capture_id",
        F.sha2(F.concat_ws(" ", "capture_id", "timestamp", F.hex(message)), 256).alias(
            "query_id"
        ),
        "timestamp",
        "year",
        "month",
        "day",
        is_response.alias("is_response"),
        uint16(message, 0).alias("message_id"),
        "flags",
        F.transform("sections.questions", _format_question).alias("questions"),
        F.transform("answers", _format_answer).alias("answers"),
    )
    reason = F.col("sections.error")
    return decoded.select(
        F.array("capture_id").alias("origin"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.lower(F.hex("payload"))).alias("raw"),
        record.alias("record"),
    )
