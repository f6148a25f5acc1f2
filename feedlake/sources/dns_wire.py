"""Parses the sections of a DNS message in wire format (RFC 1035, section 4).

Name compression uses pointers to earlier offsets, which Spark expressions cannot follow. This
parser is the only part of DNS ingestion that runs in Python.
"""

import ipaddress
import struct

MAX_NAME_BYTES = 255

# RDATA fields by type code. Each field is "name" or a `struct` format string.
_RDATA_LAYOUTS = {
    2: ("name",),
    5: ("name",),
    6: ("name", "name", "!5I"),
    12: ("name",),
    15: ("!H", "name"),
    33: ("!3H", "name"),
}
_A, _TXT, _AAAA = 1, 16, 28


def _build_escape_table(min_printable: int, special_chars: str) -> dict[int, str]:
    decimal_escapes = {
        code: f"\\{code:03d}" for code in range(256) if not min_printable <= code <= 126
    }
    return decimal_escapes | {ord(char): "\\" + char for char in special_chars}


_LABEL_ESCAPES = _build_escape_table(33, '".;\\()@$')
_TEXT_ESCAPES = _build_escape_table(32, '"\\')


class MalformedMessage(Exception):
    """Raised when a message violates the wire format. The argument is the rejection reason."""


class _Cursor:
    def __init__(self, message: bytes):
        self.message = message
        self.at = 0
        # Cache of (name, wire length) by pointer target, so each chain is resolved only once.
        self.names: dict[int, tuple[str, int]] = {}

    def take(self, n_bytes: int) -> bytes:
        self.at += n_bytes
        if self.at > len(self.message):
            raise MalformedMessage("truncated")
        return self.message[self.at - n_bytes : self.at]

    def numbers(self, fmt: str) -> tuple[int, ...]:
        return struct.unpack(fmt, self.take(struct.calcsize(fmt)))

    def name(self) -> str:
        text = ""
        size = 1
        resume_offset = None
        targets = []
        while size <= MAX_NAME_BYTES and (length := self.take(1)[0]):
            if length < 0x40:
                text += (
                    self.take(length).decode("latin-1").translate(_LABEL_ESCAPES) + "."
                )
                size += length + 1
                continue
            if length < 0xC0:
                raise MalformedMessage("bad_label")
            target = (length & 0x3F) << 8 | self.take(1)[0]
            if target >= self.at - 2:
                raise MalformedMessage("bad_pointer")
            resume_offset = resume_offset or self.at
            if target in self.names:
                suffix, suffix_size = self.names[target]
                text, size = text + suffix, size + suffix_size
                break
            targets.append((target, len(text), size))
            self.at = target
        if size > MAX_NAME_BYTES:
            raise MalformedMessage("long_name")
        for target, text_offset, prefix_size in targets:
            self.names[target] = (text[text_offset:], size - prefix_size)
        self.at = resume_offset or self.at
        return text or "."

    def record(self) -> tuple[str, int, int, int, str]:
        name = self.name()
        type_code, class_code, ttl, length = self.numbers("!HHIH")
        end = self.at + length
        data = self.record_data(type_code, end)
        if self.at != end or not data:
            raise MalformedMessage("bad_record_data")
        return name, type_code, class_code, ttl, data

    def record_data(self, type_code: int, end: int) -> str:
        """Read RDATA as master-file text, using the RFC 3597 generic format for unknown types."""
        if type_code == _A:
            return ".".join(map(str, self.take(4)))
        if type_code == _AAAA:
            address = ipaddress.IPv6Address(self.take(16))
            return (
                f"::ffff:{address.ipv4_mapped}" if address.ipv4_mapped else str(address)
            )
        fields: list[object] = []
        if type_code == _TXT:
            while self.at < end:
                string = self.take(self.take(1)[0]).decode("latin-1")
                fields.append(f'"{string.translate(_TEXT_ESCAPES)}"')
        elif type_code in _RDATA_LAYOUTS:
            for fmt in _RDATA_LAYOUTS[type_code]:
                fields += [self.name()] if fmt == "name" else self.numbers(fmt)
        else:
            data = self.take(end - self.at)
            return f"\\# {len(data)} {data.hex()}".rstrip()
        return " ".join(map(str, fields))


def _group_into_record_sets(records: list[tuple]) -> list[tuple[str, int, int, str]]:
    """Return deduplicated `(name, type, ttl, data)` tuples grouped by RRset (RFC 2181, section 5).

    Records with the same name, class and type form an RRset. They all use the first record's name
    casing and the minimum TTL. Only TXT data is case-sensitive.
    """
    rrsets: dict[tuple, tuple[str, list[int], dict[str, str]]] = {}
    for name, type_code, class_code, ttl, data in records:
        _, ttls, members = rrsets.setdefault(
            (type_code, class_code, name.lower()), (name, [], {})
        )
        ttls.append(ttl)
        members.setdefault(data if type_code == _TXT else data.lower(), data)
    answers = []
    for (type_code, _, _), (name, ttls, members) in rrsets.items():
        ttl = min(ttls)
        answers += [(name, type_code, ttl, data) for data in members.values()]
    return answers


def read_sections(message: bytes | None) -> tuple[str | None, list | None, list | None]:
    """Parse and validate the entire message, returning `(error, questions, answers)`."""
    if message is None:
        return "no_message", None, None
    cursor = _Cursor(message)
    try:
        _, _, n_questions, n_answers, n_authorities, n_additional = cursor.numbers(
            "!6H"
        )
        questions = [
            (cursor.name(), *cursor.numbers("!HH")) for _ in range(n_questions)
        ]
        records = [
            cursor.record() for _ in range(n_answers + n_authorities + n_additional)
        ]
    except MalformedMessage as error:
        return str(error), None, None
    if cursor.at != len(message):
        return "trailing_bytes", None, None
    return None, questions, _group_into_record_sets(records[:n_answers])
