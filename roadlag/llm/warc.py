"""Write web pages as WARC 1.1 archives with deduplicated payloads, and read them back.

Records are sorted by page id, each is its own gzip member, and all headers, ids and digests are
derived from the rows. The same input therefore produces byte-identical files.
"""

import base64
import gzip
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from roadlag.functions import exprs
from roadlag.llm.arrays import SLICE_BYTES, slice_batches
from roadlag.llm.shards import (
    FILE_BYTES,
    SHARD_BYTES,
    Frame,
    partition_by_key_range,
    read_shards,
    write_shards,
)
from roadlag.llm.tables import KEY_COLUMNS, build_key_exprs, settle
from roadlag.operators.skew import lookup

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)

# The WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Approximate header overhead per record.
HEADER_BYTES = 400

UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write one record per (page_id, url, html) row to files of about `file_bytes` after compression.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest page_id gets the response record,
    and the duplicates get revisit records that refer to it.

    A null html is written as an empty payload. The header for a null url or page_id is omitted, and null ids
    sort last. Whitespace and control characters in a url are percent-encoded. A duplicate row gets its own
    revisit record referring to the first occurrence. Pages are never split across files.
    Other columns are ignored, and empty input produces a manifest with no files.
    """
    records = pages.selectExpr(
        *build_key_exprs("page_id", "url, url IS NULL, html"),
        "bigint(page_id) AS page_id",
        "url",
        "binary(coalesce(html, '')) AS payload",
    )
    payload_index = records.selectExpr(
        *KEY_COLUMNS,
        "page_id",
        "url",
        f"length(payload) + {HEADER_BYTES}L AS n_bytes",
        "unhex(sha2(payload, 256)) AS digest",
    )
    payload_index = settle(payload_index, "payloads")
    originals = (
        payload_index.where(f"n_bytes >= {min_revisit_bytes + HEADER_BYTES}")
        .groupBy("digest")
        .agg(
            *exprs(
                f"min(struct({', '.join(KEY_COLUMNS)}, page_id, url)) AS original",
                "count(*) AS copies",
            )
        )
        .where("copies > 1")
    )
    # Union in marker rows that sort just before their page; a join would shuffle the payloads a second time.
    duplicate_markers = lookup(payload_index, originals, ["digest"]).select(
        *KEY_COLUMNS, "original"
    )
    shards = partition_by_key_range(
        records.unionByName(duplicate_markers, allowMissingColumns=True),
        payload_index,
        shard_bytes,
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_shards(
        shards.sortWithinPartitions(*exprs(*KEY_COLUMNS, "original IS NULL")),
        folder,
        ".warc.gz",
        partial(_encode_page_records, date=date),
        file_bytes,
        partial(_encode_warcinfo_record, date=date),
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records written by `write_warc` as `RECORD_SCHEMA` rows. A corrupt file fails the job.

    A revisit record has a null payload, but reports the payload size and digest of the record it refers to.
    """
    return read_shards(
        spark, folder, _read_pages, from_arrow_schema(RECORD_SCHEMA).toDDL()
    )


def _encode_page_records(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[Frame]:
    rows = itertools.chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    for _, group in itertools.groupby(rows, itemgetter(*KEY_COLUMNS)):
        original = None
        occurrence_counter = itertools.count()
        for row in group:
            if row["original"]:
                original = row["original"]
            else:
                yield Frame(
                    _encode_page_record(row, next(occurrence_counter), original, date),
                    1,
                )


def _encode_page_record(
    page: dict, occurrence: int, original: dict | None, date: str
) -> bytes:
    payload = page["payload"]
    record_id = _page_record_id(page, occurrence)
    http_headers = HTTP_HEADER_TEMPLATE % len(payload)
    headers = {
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": _digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original is None or _page_record_id(original) == record_id:
        return _encode_record("response", headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _page_record_id(original),
        "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _encode_record("revisit", headers | revisit_headers, http_headers)


def _encode_warcinfo_record(stem: str, date: str) -> bytes:
    headers = {
        "WARC-Record-ID": _urn(f"{date}/{stem}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        "warcinfo", headers, b"software: roadlag\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_record(record_type: str, headers: dict, block: bytes) -> bytes:
    headers = {
        "WARC-Type": record_type,
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block),
        wbits=16 + zlib.MAX_WBITS,
    )


def _page_record_id(page: dict, occurrence: int = 0) -> str:
    return _urn(f"{page['doc_key']}/{page['text_key']}/{occurrence}")


def _urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _escape_header_url(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _read_pages(stream: BinaryIO, entry: dict) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for headers, block in _parse_records(gzip.GzipFile(fileobj=stream, mode="rb")):
        if headers["WARC-Type"] in ("response", "revisit"):
            rows.append({**_record_to_row(headers, block), "file": entry["name"]})
            n_bytes += len(block) + HEADER_BYTES
        if n_bytes >= 8 * SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != b"\r\n\r\n"
            or _digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(
                f"the record {headers['WARC-Record-ID']} does not match its length or digest"
            )
        yield headers, block


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_response = headers["WARC-Type"] == "response"
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload)
            if is_response
            else int(re.search(rb"Content-Length: (\d+)", http_headers)[1])
        ),
        "payload_digest": (
            _digest(payload) if is_response else headers["WARC-Payload-Digest"]
        ).removeprefix("sha1:"),
    }
