"""Write, index and read web archives (WARC 1.1).

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
`normalize_archives` decompresses such a file once, rewrites each record as a separate gzip member
and lists the members in a sidecar index, giving every task random access to the records.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.annotations import annotate
from feedlake.llm.corpus import content_digest, repartition_if_small, sanitize_text
from feedlake.llm.tasks import SLICE_BYTES, map_batches, open_storage
from feedlake.operators.joins import join_lookup
from feedlake.runtime import files
from feedlake.runtime.sizes import num_shuffle_partitions
from feedlake.runtime.workspace import materialize

#: Smaller payloads are not deduplicated, since a revisit record would save almost no space.
MIN_REVISIT_BYTES = 1000
#: WARC extension field that holds the page ID.
PAGE_ID_FIELD = "Page-ID"

_LINE_END = "\r\n"
_RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SUFFIX = ".index.jsonl"
_MAX_HEADER_BYTES = 2**24
_READ_RANGE_BYTES = 2**22
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CORRUPT_ARCHIVE_ERRORS = (EOFError, ValueError, gzip.BadGzipFile, zlib.error)

_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string, url string"
_SUMMARY_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row of `pages(page_id, url, html)` to a new directory.

    Each file is a single gzip stream. The payload is the UTF-8 HTML, or empty if null. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID becomes
    a response record and the rest become revisit records. Rows tied for the highest ID are all
    responses, and null IDs sort lowest. A missing URL is written as `about:blank`; line breaks in
    URLs are percent-encoded.
    """
    url = F.coalesce(F.nullif(sanitize_text("url"), F.lit("")), F.lit("about:blank"))
    for character in _LINE_END:
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    pages = pages.select(
        "page_id", url.alias("url"), sanitize_text("html").alias("html")
    )
    pages = repartition_if_small(pages).withColumn(
        "digest", content_digest(F.col("html"))
    )
    originals = materialize(
        pages.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
        )
        .filter("n > 1")
        .drop("n")
    )
    annotated_pages = annotate(pages, "original", F.col("digest"), originals)
    options = {"zlib.compress.level": "BEST_SPEED", **files.NO_CHECKSUM_OPTIONS}
    annotated_pages.select(_record(captured_at)).write.options(**options).text(
        output_dir, compression="gzip", lineSep=_RECORD_END.decode()
    )


def _record(captured_at: datetime) -> Column:
    """Build a page's WARC record as text, without the two trailing line breaks."""
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    page = F.struct("page_id", "url")
    original = F.col("original")
    html = F.col("html")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(html),
    }
    block = F.concat(
        _format_header("HTTP/1.1 200 OK", http_headers),
        F.when(is_revisit, "").otherwise(html),
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1(html)),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original, date)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    return F.concat(_format_header("WARC/1.1", fields), block)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with one line per non-null field, terminated by a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def _record_id(page: Column, date: Column) -> Column:
    """Derive a deterministic UUID from the record's content, so task retries write the same ID."""
    name = F.concat_ws(
        " ", date, F.hex("digest"), page["page_id"].cast("string"), page["url"]
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def normalize_archives(
    spark: SparkSession, source: str, target: str, compression_level: int = 3
) -> DataFrame:
    """Rewrite each archive in `source` to the new directory `target`, with a sidecar index.

    Inputs may be single-member gzip, multi-member gzip or uncompressed. Record bytes and order are
    preserved, and a task buffers only one compressed record at a time. Returns one row per file
    with `source`, `archive`, `n_records` and `error`. If a file is corrupt, the complete records
    before the corruption are kept.
    """
    if files.exists(spark, target):
        raise FileExistsError(f"{target} is in use")
    source_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    files.make_folder(spark, target)
    output_dir = files.qualify_path(spark, target)

    def rewrite_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield [
                    [value]
                    for value in _rewrite_archive(path, output_dir, compression_level)
                ]

    return materialize(
        map_batches(source_files.select("path"), rewrite_partition, _SUMMARY_SCHEMA)
    )


def _rewrite_archive(
    source: str, output_dir: str, level: int
) -> tuple[str, str, int, str | None]:
    stem = source.rpartition("/")[2].partition(".")[0]
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    archive = f"{output_dir}/{name}"
    n_records = 0
    offset = 0
    error = None
    with _open_atomic_output(archive + _INDEX_SUFFIX) as index, _open_atomic_output(
        archive
    ) as output:
        try:
            for fields, member in _iter_gzip_members(source, level):
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                output.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                n_records, offset = n_records + 1, offset + len(member)
        except _CORRUPT_ARCHIVE_ERRORS as exc:
            error = str(exc)
    return source, archive, n_records, error


@contextmanager
def _open_atomic_output(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file and rename on success, so readers never see a partial file."""
    storage, location = open_storage(path)
    temp_path = f"{location.rpartition('/')[0]}/.attempt-{uuid.uuid4().hex}"
    with storage.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        yield stream
    storage.move(temp_path, location)


def _iter_gzip_members(path: str, level: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and the record compressed as a gzip member."""
    storage, location = open_storage(path)
    with io.BufferedReader(storage.open_input_file(location), SLICE_BYTES) as raw:
        is_compressed = raw.peek(2).startswith(b"\x1f\x8b")
        stream = gzip.GzipFile(fileobj=raw, mode="rb") if is_compressed else raw
        while header := _read_header(stream):
            fields = _fields(header)
            if not (length := fields.get("content-length", "")).isdecimal():
                raise ValueError("a record has no valid Content-Length")
            compressor, remaining_bytes = zlib.compressobj(
                level, wbits=_GZIP_FORMAT
            ), int(length)
            chunks = [compressor.compress(header)]
            while remaining_bytes:
                if not (block := stream.read(min(remaining_bytes, SLICE_BYTES))):
                    raise EOFError("the archive ends inside a record")
                chunks.append(compressor.compress(block))
                remaining_bytes -= len(block)
            yield fields, b"".join(
                [*chunks, compressor.compress(_RECORD_END), compressor.flush()]
            )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with the WARC version")
    header = bytearray(line)
    while line.rstrip(b"\r\n"):
        header += (line := stream.readline(_MAX_HEADER_BYTES))
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise EOFError("the header of a record does not end")
    return bytes(header)


def _fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding continuation lines."""
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    pairs = (line.partition(":") for line in lines if line)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read sidecar indexes: `archive`, `offset`, `length`, `record_id`, `record_type` and `url`."""
    entries = (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{_INDEX_SUFFIX}")
        .json(archive_dir)
    )
    prefix = F.lit(f"{files.qualify_path(spark, archive_dir)}/")
    return entries.withColumn("archive", F.concat(prefix, "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Read `archive`, `offset`, `fields` and `payload` for each record in a full or filtered index.

    The payload of an HTTP message is its body. Reads are partitioned by byte ranges of a few
    megabytes rather than by file.
    """
    entries = index.select("archive", "offset", "length")
    range_id = F.floor(F.col("offset") / _READ_RANGE_BYTES)
    ranges = entries.repartition(num_shuffle_partitions(index), "archive", range_id)
    return map_batches(
        ranges.sortWithinPartitions("archive", "offset"), _fetch_records, _RECORD_SCHEMA
    )


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    records, n_bytes = [], 0
    for archive, members in groupby(entries, itemgetter(0)):
        storage, location = open_storage(archive)
        with storage.open_input_file(location) as file:
            for _, offset, length in members:
                record = io.BytesIO(
                    zlib.decompress(file.read_at(length, offset), _GZIP_FORMAT)
                )
                fields = _fields(_read_header(record))
                payload = record.read(int(fields["content-length"]))
                if fields.get("content-type", "").startswith("application/http"):
                    payload = payload.partition(_RECORD_END)[2]
                records.append((archive, offset, fields, payload))
                if (n_bytes := n_bytes + record.tell()) > _READ_RANGE_BYTES:
                    yield list(zip(*records))
                    records, n_bytes = [], 0
    if records:
        yield list(zip(*records))


def list_captures(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `record_type` and payload metadata for each response or revisit.

    `payload_bytes` and the SHA-1 `payload_digest` are computed from the stored bytes. A revisit
    inherits them from the response it references, whose page ID is returned as `refers_to`. They
    are null if that response is missing.
    """
    fields = F.col("fields")
    captures = materialize(
        records.select(
            fields[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "stored_as"
            ),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    is_response = F.col("record_type") == "response"
    payload = F.struct(
        "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to")
    )
    payload_lookup = captures.groupBy("stored_as").agg(
        F.max(F.when(is_response, payload)).alias("stored"), F.count("*").alias("n")
    )
    revisits = captures.filter("record_type = 'revisit'")
    resolved_revisits = join_lookup(
        revisits, payload_lookup.filter("n > 1"), ["stored_as"], "left", "n"
    )
    return resolved_revisits.select(
        "page_id", "url", "record_type", "stored.*"
    ).unionByName(
        captures.filter(is_response).drop("stored_as"), allowMissingColumns=True
    )
