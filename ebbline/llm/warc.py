"""A source and sink for web archive (WARC) files.

Tasks stream archives through PyArrow, so they can be stored on a shared mount, HDFS, S3 or any other filesystem
that both Spark and PyArrow can access. Each task reads or writes one archive at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    length,
    raise_error,
    regexp_extract,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.llm.frames import broadcast_if_small, text_or_empty
from ebbline.llm.text import map_chunks
from ebbline.llm.warc_records import Record, digest_as_hex, encode_record, read_records
from ebbline.sources.paths import HadoopPath
from ebbline.sources.scratch import materialise

RECORD_SCHEMA = """
    archive string, offset long, stored_bytes long, record_type string, record_id string, url string,
    headers map<string, string>, http_headers map<string, string>, payload binary, payload_bytes long,
    payload_digest string, error string
"""
ARCHIVE_SCHEMA = "archive string, records long, bytes long"
PAGE_URN = "urn:ebbline:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
MIN_REVISIT_BYTES = 100
BATCH_BYTES = 4 * 2**20
MAX_RECORD_BYTES = 2**30


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Recursively read the ``*.warc.gz`` files at ``path``, returning one row per record; see ``RECORD_SCHEMA``.

    Lengths, gzip checksums and the declared block and payload digests are verified. A record that fails validation,
    or decompresses to more than ``max_record_bytes``, is still returned, with its location and an ``error``.
    ``payload`` is the block without any HTTP headers; with ``payloads=False`` it is verified but left null.
    ``payload_digest`` is the declared digest in hexadecimal. An empty file or directory yields no rows.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("path")
    return files_df.mapInArrow(
        partial(_read_archives, to_arrow_schema(schema), payloads, max_record_bytes),
        schema,
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows as WARC files in a new directory, and return each ``archive`` and its size.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the lowest id is stored as a
    response and the others as revisits of it. Null html is treated as empty, and pages are never truncated. A null
    URL is replaced by the record id, and whitespace and control characters in URLs are percent-encoded. Duplicate
    rows are all written under the same record id, and a page with a null id is never the target of a revisit.
    Other columns are ignored.

    Each archive is written to a temporary file and renamed when complete, so a retried task overwrites it.
    ``_SUCCESS`` marks the whole write as complete.
    """
    output_path = HadoopPath(pages.sparkSession, output_dir)
    if output_path.exists():
        raise FileExistsError(f"{output_dir} exists already")
    html = text_or_empty("html")
    payloads_df = pages.select(
        "page_id",
        "url",
        html.cast("binary").alias("payload"),
        sha2(html, 256).alias("digest"),
    )
    digest_groups = payloads_df.where(length("payload") >= revisit_bytes).groupBy(
        "digest"
    )
    originals_df = (
        digest_groups.agg(F.min("page_id").alias("original"), count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )
    joined_df = payloads_df.join(
        broadcast_if_small(materialise(originals_df)), "digest", "left"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, output_path.uri(), date, level)
    archives_df = materialise(
        map_chunks(joined_df, "payload", write_partition, ARCHIVE_SCHEMA, BATCH_BYTES)
    )
    (output_path / "_SUCCESS").write_json({"archives": archives_df.count()})
    return archives_df


def archived_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from records written by ``write_warc``. A corrupt record fails the job.

    Size and digest describe the full payload, even for a revisit, whose ``refers_to`` is the page that stores it.
    """

    def parse_page_id(record_id: Column) -> Column:
        return regexp_extract(record_id, f"<{PAGE_URN}(.*)>", 1).try_cast("long")

    corruption_error = raise_error(
        format_string("%s at byte %d of %s", "error", "offset", "archive")
    )
    declared_size = col("http_headers")["content-length"].cast("long")
    full_size = when(col("record_type") == "revisit", declared_size).otherwise(
        col("payload_bytes")
    )
    return records.where(
        when(col("error").isNull(), True).otherwise(corruption_error)
    ).select(
        parse_page_id(col("record_id")).alias("page_id"),
        full_size.alias("payload_bytes"),
        "payload_digest",
        "record_type",
        parse_page_id(col("headers")["warc-refers-to"]).alias("refers_to"),
        "url",
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@"))


def _read_archives(
    schema: pa.Schema,
    payloads: bool,
    max_record_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for archive in (uri for batch in batches for uri in batch["path"].to_pylist()):
        fs, path = _resolve_filesystem(archive)
        rows, buffered_bytes = [], 0
        with fs.open_input_file(path) as stream:
            for record in read_records(stream, max_record_bytes):
                rows.append(_record_to_row(archive, record, payloads))
                buffered_bytes += record.stored_bytes + len(record.payload or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(archive: str, record: Record, payloads: bool) -> dict:
    return record._asdict() | {
        "archive": archive,
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "url": record.headers.get("warc-target-uri"),
        "payload": record.payload if payloads else None,
        "payload_bytes": None if record.payload is None else len(record.payload),
        "payload_digest": digest_as_hex(record.headers.get("warc-payload-digest", ""))[
            1
        ],
    }


def _write_archive(
    output_dir: str, date: str, level: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        _encode_page_record(page, date, level)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    if (first_member := next(members, None)) is None:
        return
    task_context = TaskContext.get()
    filename = f"pages-{task_context.partitionId():06d}.warc.gz"
    fs, path = _resolve_filesystem(output_dir)
    fs.create_dir(path)
    temp_path = f"{path}/.{filename}.{task_context.taskAttemptId()}"
    n_records = 0
    n_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as stream:
        for member in chain([first_member], members):
            stream.write(member)
            n_records, n_bytes = n_records + 1, n_bytes + len(member)
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {
            "archive": [f"{output_dir}/{filename}"],
            "records": [n_records],
            "bytes": [n_bytes],
        }
    )


def _encode_page_record(page: dict, date: str, level: int) -> bytes:
    urn = f"{PAGE_URN}{page['page_id']}"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), page["url"] or urn
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header_bytes = HTTP_HEADER_TEMPLATE % len(page["payload"])
    if page["original"] in (None, page["page_id"]):
        return encode_record(headers, http_header_bytes + page["payload"], level)
    original_id = f"<{PAGE_URN}{page['original']}>"
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
    }
    return encode_record(headers | revisit_headers, http_header_bytes, level)
