import gzip
import hashlib
import json
import zlib

import pytest

from feedlake.llm import warc
from tests.llm.corpora import generate_text
from tests.support import START, collect_dicts, create_df, collect_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(record_id: int, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
        f"Note: folded\r\n over two lines\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.0\r\n\x1f\x8b\xff",
    generate_text(0, 400_000).encode(),
    b"last",
]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def run_normalization(spark, base_dir, **archives: bytes):
    (base_dir / "in put").mkdir()
    for name, content in archives.items():
        (base_dir / "in put" / f"{name}.warc.gz").write_bytes(content)
    summary_df = warc.normalize_archives(
        spark, str(base_dir / "in put"), str(base_dir / "out put")
    )
    return sorted(collect_dicts(summary_df), key=lambda row: row["source"])


def test_normalization_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    uncompressed = b"".join(RECORDS)
    two_members = gzip.compress(uncompressed[:150], 1) + gzip.compress(
        uncompressed[150:], 1
    )
    summary = run_normalization(
        spark,
        tmp_path,
        one=gzip.compress(uncompressed, 1),
        plain=uncompressed,
        two=two_members,
    )
    assert [(row["n_records"], row["error"]) for row in summary] == [(4, None)] * 3
    for archive in (tmp_path / "out put").glob("*.warc.gz"):
        data, index_path = archive.read_bytes(), archive.with_suffix(".gz.index.jsonl")
        entries = map(json.loads, index_path.read_text().splitlines())
        members = [data[entry["offset"] :][: entry["length"]] for entry in entries]
        assert [zlib.decompress(member, 31) for member in members] == RECORDS
        assert b"".join(members) == data

    index_df = warc.read_index(spark, str(tmp_path / "out put")).filter(
        "record_id = '<urn:x:1>'"
    )
    records_df = warc.read_records(index_df).selectExpr("fields['note']", "payload")
    assert (
        collect_sorted_tuples(records_df) == [("folded over two lines", BLOCKS[1])] * 3
    )
    with pytest.raises(FileExistsError):
        warc.normalize_archives(
            spark, str(tmp_path / "in put"), str(tmp_path / "out put")
        )


def test_normalization_reports_corrupt_archives_and_keeps_complete_records(
    spark, tmp_path
):
    # These archives are intentionally corrupted.
    truncated = gzip.compress(b"".join(RECORDS), 1)[:50_000]
    malformed = RECORDS[0] + b"no record"
    summary = run_normalization(
        spark, tmp_path, cut=truncated, garbled=malformed, short=RECORDS[3][:-6]
    )
    assert [row["n_records"] for row in summary] == [2, 1, 0]
    assert all(row["error"] for row in summary)
    assert (
        warc.read_records(warc.read_index(spark, str(tmp_path / "out put"))).count()
        == 3
    )


def test_pages_round_trip_with_large_duplicates_as_revisits_of_highest_id(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    tied_html = "\r\n\r\n" * 300
    expected = [
        ((None, "u", large_html), "revisit", 4),
        ((1, "http://a.example/\r\nContent-Length: 0", large_html), "revisit", 4),
        ((2, None, small_html), "response", None),
        ((3, "", small_html), "response", None),
        ((4, "u", large_html), "response", None),
        ((5, "u", None), "response", None),
        ((6, "u", tied_html), "revisit", 7),
        ((7, "u", tied_html), "response", None),
        ((7, "u", tied_html), "response", None),
    ]
    pages_df = create_df(spark, PAGE_SCHEMA, [page for page, _, _ in expected])
    warc.write_archives(pages_df, str(tmp_path / "streams"), START)
    warc.normalize_archives(
        spark, str(tmp_path / "streams"), str(tmp_path / "seekable")
    )
    records_df = warc.read_records(warc.read_index(spark, str(tmp_path / "seekable")))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert collect_sorted_tuples(warc.list_captures(records_df), *columns) == [
        (
            page_id,
            len(payload := (html or "").encode()),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
        )
        for (page_id, _, html), record_type, refers_to in expected
    ]
    revisits_df = records_df.filter("fields['warc-type'] = 'revisit'")
    assert collect_sorted_tuples(revisits_df, "payload") == [(b"",)] * 3
