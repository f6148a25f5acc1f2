"""Column expressions for domain names, DNS header fields and IPv4 addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.columns import translate

# Mnemonics of the DNS record types and classes, from RFC 1035, RFC 2782 and RFC 3596.
RECORD_TYPES = {
    1: "A",
    2: "NS",
    5: "CNAME",
    6: "SOA",
    12: "PTR",
    15: "MX",
    16: "TXT",
    28: "AAAA",
    33: "SRV",
}
RECORD_CLASSES = {1: "IN", 3: "CH", 4: "HS"}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def canonical_domain(name: Column | str) -> Column:
    """Normalize a domain name for comparison: lowercase it and strip the trailing dot."""
    lowered = F.lower(name)
    return F.when(
        lowered.endswith("."), F.left(lowered, F.length(lowered) - 1)
    ).otherwise(lowered)


def last_labels(domain: Column | str, count: int) -> Column:
    """Return the last `count` labels of a canonical domain, or the whole domain if it has fewer."""
    return F.substring_index(domain, ".", -count)


def label_count(domain: Column | str) -> Column:
    return F.array_size(F.split(domain, r"\."))


def zone(domain: Column | str) -> Column:
    return last_labels(domain, 2)


def record_type_name(code: Column) -> Column:
    return translate(code, RECORD_TYPES, F.concat(F.lit("TYPE"), code.cast("string")))


def record_class_name(code: Column) -> Column:
    return translate(
        code, RECORD_CLASSES, F.concat(F.lit("CLASS"), code.cast("string"))
    )


def is_response(flags: Column) -> Column:
    return flags.bitwiseAND(0x8000) != 0


def response_code(flags: Column) -> Column:
    """Extract the DNS RCODE, such as 0 (NOERROR), 2 (SERVFAIL) or 3 (NXDOMAIN)."""
    return flags.bitwiseAND(0x000F)


def is_ipv4(address: Column) -> Column:
    return address.rlike(_IPV4)


def ipv4_number(address: Column) -> Column:
    """Convert a dotted-quad address to an unsigned 32-bit integer, or null if it is invalid."""
    octets = (
        F.split_part(address, F.lit("."), F.lit(position)) for position in (1, 2, 3, 4)
    )
    a, b, c, d = (octet.try_cast("bigint") for octet in octets)
    return F.when(is_ipv4(address), ((a * 256 + b) * 256 + c) * 256 + d)
