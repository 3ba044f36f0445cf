"""Tests for WARC reading and writing, using synthetic archives, some of them deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PySparkException

from ebbline.llm import jobs, jobs_sql, warc_records
from ebbline.llm.warc import archived_pages, read_warc, write_warc
from ebbline.llm.warc_records import read_records
from ebbline.session import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    run_corpus_sql,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def make_third_party_record(payload, **overrides):
    """Build a gzipped record as other tools write it: WARC 1.0, Base32 SHA-1 digests and a folded header."""
    block = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n" + payload
    digests = [
        f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"
        for data in (block, payload)
    ]
    fields = {
        "length": len(block),
        "block": digests[0],
        "body": digests[1],
        "version": "WARC/1.0",
    } | overrides
    header_template = (
        "{version}\r\nWARC-Type: response\r\ncontent-type: application/http;\r\n\tmsgtype=response\r\n"
        "WARC-Block-Digest: {block}\r\nWARC-Payload-Digest: {body}\r\nContent-Length: {length}\r\n\r\n"
    )
    return gzip.compress(
        header_template.format(**fields).encode() + block + b"\r\n\r\n", mtime=0
    )


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize("read_bytes", [5, 2**20])
def test_reader_reports_corrupt_records_and_continues(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    payload = random.Random(0).randbytes(40_000) + RECORD_LIKE_PAYLOAD.encode()
    valid_record = make_third_party_record(payload)
    small_record = make_third_party_record(b"x")
    invalid_records = {
        "bad_gzip": small_record[:-8] + bytes(8),
        "bad_header": make_third_party_record(b"x", version="HTTP/1.1"),
        "bad_length": make_third_party_record(b"x", length=7),
        "bad_block_digest": make_third_party_record(b"x", block="sha256:" + "0" * 64),
        "bad_payload_digest": make_third_party_record(b"x", body="sha1:?"),
        "too_large": make_third_party_record(bytes(200_000)),
    }
    members = [
        member
        for invalid in invalid_records.values()
        for member in (invalid, valid_record)
    ] + [small_record[:-3]]
    records = list(read_records(io.BytesIO(b"".join(members)), 100_000))

    assert [record.error for record in records[::2]] == [*invalid_records, "truncated"]
    assert {(r.error, r.payload, r.http_headers["server"]) for r in records[1::2]} == {
        (None, payload, "test")
    }
    assert [record.stored_bytes for record in records] == list(map(len, members))
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(len(members))
    ]


def test_edge_case_pages_round_trip(spark, tmp_path, without_broadcasts):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nWARC-Type: x y", RECORD_LIKE_PAYLOAD),
        (4, "u", LONG_TEXT),
    ]
    rows += [
        (5, "u", "x" * 99),
        (6, "u", "x" * 99),
        (-7, "u", "é" * 50),
        (-7, "u", "é" * 50),
        (None, "u", "é" * 50),
    ]
    rows += [(n, "u", "é" * 50) for n in range(10, 60)]
    folder = tmp_path / "an archive"
    archives = write_warc(make_pages_df(spark, rows), str(folder)).collect()
    assert sum(archive.records for archive in archives) == len(rows)

    records = read_warc(spark, str(folder))
    encoded = [
        (page_id, (html or "").encode(), page_id is None or page_id >= 10)
        for page_id, _, html in rows
    ]
    expected = [
        (
            n,
            len(data),
            hashlib.sha256(data).hexdigest(),
            *(("revisit", -7) if is_revisit else ("response", None)),
        )
        for n, data, is_revisit in encoded
    ]
    assert collect_sorted_rows(archived_pages(records).drop("url")) == sorted(
        expected, key=repr
    )
    stored = records.collect()
    assert sorted(row.payload for row in stored) == sorted(
        b"" if is_revisit else data for _, data, is_revisit in encoded
    )
    assert {"http://a/%0D%0AWARC-Type:%20x%20y", "urn:ebbline:page:1"} < {
        row.url for row in stored
    }
    for row in stored:
        member = (folder / row.archive.rpartition("/")[2]).read_bytes()[
            row.offset : row.offset + row.stored_bytes
        ]
        assert gzip.decompress(member).endswith(row.payload + b"\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, rows), str(folder))


def test_archived_pages_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "cut.warc.gz").write_bytes(
        make_third_party_record(b"one") + b"junk" + make_third_party_record(b"two")[:-1]
    )
    records = read_warc(spark, str(tmp_path))
    assert [row.error for row in records.orderBy("offset").collect()] == [
        None,
        "bad_gzip",
        "truncated",
    ]
    with pytest.raises(PySparkException, match="bad_gzip"):
        archived_pages(records).collect()


def test_empty_input_writes_empty_directory(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path / "none")).isEmpty()
    assert (
        collect_sorted_rows(archived_pages(read_warc(spark, str(tmp_path / "none"))))
        == []
    )


def test_archive_pages_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        jobs.archive_pages(spark, data_dir).toArrow(),
        run_corpus_sql(data_dir, jobs_sql.ARCHIVED_PAGES),
    )
