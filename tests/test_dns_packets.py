"""Tests for DNS wire-format decoding, using synthetic valid and corrupt messages."""

import ipaddress
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.plans.ingestion import queries as ingestion
from feedlake.sources.dns_wire import read_sections
from tests.support import (
    at,
    write_input_file,
    sample_data_dir,
    sample_table,
    collect_sorted_tuples,
)

A = 1
NS = 2
CNAME = 5
SOA = 6
MX = 15
TXT = 16
AAAA = 28
SRV = 33
OPT = 41
FIRST_NAME_POINTER = b"\xc0\x0c"
RESPONSE_FLAGS = 0x8180

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=300
)


def name(*labels: bytes) -> bytes:
    return b"".join(bytes([len(label)]) + label for label in labels) + b"\0"


def question(owner=name(b"Ex", b"test"), record_type=A, record_class=1) -> bytes:
    return owner + struct.pack("!HH", record_type, record_class)


def record(record_type, rdata, ttl=300, owner=FIRST_NAME_POINTER) -> bytes:
    return owner + struct.pack("!HHIH", record_type, 1, ttl, len(rdata)) + rdata


def message(
    *answers, questions=(question(),), additional=(), flags=RESPONSE_FLAGS
) -> bytes:
    header = struct.pack(
        "!6H", 0x1234, flags, len(questions), len(answers), 0, len(additional)
    )
    return header + b"".join([*questions, *answers, *additional])


@pytest.mark.parametrize(
    "kind, data, text",
    [
        (A, bytes([192, 0, 2, 1]), "192.0.2.1"),
        (
            AAAA,
            ipaddress.ip_address("2001:db8:0:0:1:0:0:1").packed,
            "2001:db8::1:0:0:1",
        ),
        (CNAME, b"\3www" + FIRST_NAME_POINTER, "www.Ex.test."),
        (NS, b"\0", "."),
        (MX, b"\0\x0a" + FIRST_NAME_POINTER, "10 Ex.test."),
        (SRV, struct.pack("!3H", 1, 2, 443) + FIRST_NAME_POINTER, "1 2 443 Ex.test."),
        (
            SOA,
            FIRST_NAME_POINTER + b"\0" + struct.pack("!5I", 1, 2, 3, 4, 5),
            "Ex.test. . 1 2 3 4 5",
        ),
        (TXT, b'\5a "\\\xff\0', r'"a \"\\\255" ""'),
        (99, b"\xab\xcd", r"\# 2 abcd"),
        (99, b"", r"\# 0"),
    ],
)
def test_rdata_is_rendered_in_master_file_format(kind, data, text):
    assert read_sections(message(record(kind, data)))[2] == [
        ("Ex.test.", kind, 300, text)
    ]


@pytest.mark.parametrize(
    "broken, reason",
    [
        (message()[:4], "truncated"),
        (message() + b"\0", "trailing_bytes"),
        (message(questions=[question(FIRST_NAME_POINTER)]), "bad_pointer"),
        (message(questions=[question(b"\xc0\x20")]), "bad_pointer"),
        (message(questions=[question(b"\1a" + FIRST_NAME_POINTER)]), "long_name"),
        (message(questions=[question(name(*[b"a" * 63] * 4))]), "long_name"),
        (message(questions=[question(b"\x80a\0")]), "bad_label"),
        (message(record(A, bytes(5))), "bad_record_data"),
        (message(record(TXT, b"")), "bad_record_data"),
        (message(additional=[record(MX, b"\0\1\0\0")]), "bad_record_data"),
    ],
)
def test_malformed_message_returns_error_reason(broken, reason):
    assert read_sections(broken) == (reason, None, None)


def test_rrset_uses_first_owner_name_and_minimum_ttl():
    uppercase_name = name(b"EX", b"TEST")
    answers = [
        record(CNAME, name(b"x"), ttl=60),
        record(TXT, b"\1a"),
        record(CNAME, name(b"X"), ttl=30, owner=uppercase_name),
        record(TXT, b"\1A"),
        record(CNAME, name(b"y"), owner=uppercase_name),
    ]
    assert read_sections(message(*answers))[2] == [
        ("Ex.test.", CNAME, 30, "x."),
        ("Ex.test.", CNAME, 30, "y."),
        ("Ex.test.", TXT, 300, '"a"'),
        ("Ex.test.", TXT, 300, '"A"'),
    ]


def parse_labels(text: str) -> list[bytes]:
    labels, remaining = [b""], text
    while remaining:
        if remaining[0] == ".":
            labels.append(b"")
            consumed = 1
        elif remaining[0] == "\\" and remaining[1].isdigit():
            labels[-1] += bytes([int(remaining[1:4])])
            consumed = 4
        else:
            consumed = 2 if remaining[0] == "\\" else 1
            labels[-1] += remaining[consumed - 1].encode("ascii")
        remaining = remaining[consumed:]
    return labels[:-1]


@deterministic_settings
@given(st.lists(st.binary(min_size=1, max_size=40), min_size=1, max_size=5))
def test_arbitrary_label_bytes_round_trip_through_text(labels):
    packet = message(
        record(CNAME, FIRST_NAME_POINTER), questions=[question(name(*labels))]
    )
    _, [(qname, _, _)], [(owner, _, _, target)] = read_sections(packet)
    assert qname == owner == target
    assert parse_labels(qname) == labels


@deterministic_settings
@given(
    st.dictionaries(st.integers(0, 70), st.integers(0, 255), max_size=6),
    st.integers(0, 90),
)
def test_decoder_does_not_raise_or_hang_on_corrupt_input(mutations, length):
    valid_packet = message(
        record(MX, b"\0\1\2mx" + FIRST_NAME_POINTER),
        record(TXT, b"\2ab"),
        record(A, bytes(4)),
    )
    corrupt_packet = bytes(
        mutations.get(offset, byte) for offset, byte in enumerate(valid_packet)
    )
    error, questions, _ = read_sections(corrupt_packet[:length])
    assert (error is None) == (questions is not None)


def test_captures_are_deframed_deduplicated_and_published(spark, tmp_path):
    a_record = record(A, bytes([192, 0, 2, 1]))
    response = message(a_record, a_record, additional=[record(OPT, b"", owner=b"\0")])
    query = message(
        a_record, questions=[question(), question(b"\0", 255, 254)], flags=0x0100
    )
    framed_query = struct.pack("!H", len(query)) + query
    max_size_datagram = message(record(99, bytes(4096 - len(message(record(99, b""))))))
    captures = {
        1: ("udp", response),
        2: ("tcp", framed_query + b"next message"),
        3: ("udp", max_size_datagram + b"beyond the datagram"),
        4: ("tcp", framed_query[:-1]),
        5: ("tcp", b"\0"),
        6: ("quic", response),
    }
    rows = [
        {
            "capture_id": capture_id,
            "captured_at": at(0.5),
            "transport": transport,
            "payload": payload,
        }
        for capture_id, (transport, payload) in captures.items()
    ]
    write_input_file(tmp_path, "dns_packets", rows + rows[:1])

    published = ingestion.dns_collect(spark, str(tmp_path)).toArrow()
    assert collect_sorted_tuples(
        published, "capture_id", "is_response", "n_questions", "n_answers"
    ) == [
        (1, True, 1, 1),
        (2, False, 2, 0),
        (3, True, 1, 1),
    ]
    header = collect_sorted_tuples(
        published, "capture_id", "message_id", "flags", "timestamp"
    )[0]
    assert header == (1, 0x1234, RESPONSE_FLAGS, "2024-01-25T00:00:00.500000")
    assert collect_sorted_tuples(
        ingestion.dns_collect(spark, str(tmp_path))
    ) == collect_sorted_tuples(published)
    assert collect_sorted_tuples(ingestion.dns_questions(spark, str(tmp_path)))[
        1:3
    ] == [
        (2, 0, "Ex.test.", "A", "IN"),
        (2, 1, ".", "TYPE255", "CLASS254"),
    ]
    answers = collect_sorted_tuples(ingestion.dns_answers(spark, str(tmp_path)))
    assert answers[0] == (1, 0, "Ex.test.", "A", 300, "192.0.2.1")
    assert collect_sorted_tuples(
        ingestion.dns_rejects(spark, str(tmp_path)), "capture_id", "reason"
    ) == [
        (4, "truncated"),
        (5, "no_message"),
        (6, "no_message"),
    ]


def test_every_capture_is_published_with_unique_id_or_rejected(spark):
    published = ingestion.dns_collect(spark, sample_data_dir("sf0.01")).toArrow()
    rejected = ingestion.dns_rejects(spark, sample_data_dir("sf0.01")).toArrow()
    capture_ids = set(sample_table("sf0.01", "dns_packets")["capture_id"].to_pylist())
    processed_ids = (
        published["capture_id"].to_pylist() + rejected["capture_id"].to_pylist()
    )
    assert sorted(processed_ids) == sorted(capture_ids)
    assert (
        len(set(published["query_id"].to_pylist()))
        == len(published)
        > 10 * len(rejected)
        > 0
    )
