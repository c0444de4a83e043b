"""Tests for WARC archives: round trips, on-disk format, and the output of interrupted or rerun jobs."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest

from roadlag.llm.queries import archived_pages
from roadlag.llm.warc import read_warc, write_warc
from roadlag.storage.paths import SharedPath
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpus import PAGE_SCHEMA, generate_text, read_parquet_rows, table

SMALL_FILE_OPTIONS = {"file_bytes": 4000, "shard_bytes": 30_000}
SAMPLE_PAGES = [
    (page_id, f"https://example.org/{page_id}", generate_text(100, page_id % 70))
    for page_id in range(100)
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_archives(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    long_text = generate_text(300_000, 1)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n"
    pages = [
        (5, "u5", warc_like_text),
        (2, "u2", warc_like_text),
        (2, "u2", warc_like_text),
        (None, "no id", warc_like_text),
        (7, None, None),
        (8, "", ""),
        (-1, "u\r\nWARC-Type: revisit", long_text),
    ]
    folder = str(tmp_path / "with space")
    write_warc(table(spark, pages, PAGE_SCHEMA), folder)
    records_df = read_warc(spark, folder)
    assert_same_rows(
        records_df.select(
            "page_id",
            "url",
            "record_type",
            "refers_to",
            "payload",
            "payload_bytes",
            "payload_digest",
        ),
        [
            (
                -1,
                "u%0D%0AWARC-Type:%20revisit",
                "response",
                None,
                long_text.encode(),
                len(long_text.encode()),
                digest(long_text),
            ),
            (
                2,
                "u2",
                "response",
                None,
                warc_like_text.encode(),
                16,
                digest(warc_like_text),
            ),
            (2, "u2", "revisit", 2, None, 16, digest(warc_like_text)),
            (5, "u5", "revisit", 2, None, 16, digest(warc_like_text)),
            (7, None, "response", None, b"", 0, digest("")),
            (8, "", "revisit", 7, None, 0, digest("")),
            (None, "no%20id", "revisit", 2, None, 16, digest(warc_like_text)),
        ],
    )
    assert len(set(collect_sorted(records_df, "record_id"))) == len(pages)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")],
        PAGE_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=4)
    assert collect_sorted(read_warc(spark, str(tmp_path)), "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_files_are_sorted_rolled_by_size_and_deterministic(spark, tmp_path):
    write_warc(
        table(spark, SAMPLE_PAGES, PAGE_SCHEMA),
        str(tmp_path / "a"),
        **SMALL_FILE_OPTIONS,
    )
    write_warc(
        table(spark, SAMPLE_PAGES[::-1], PAGE_SCHEMA).repartition(7),
        str(tmp_path / "b"),
        **SMALL_FILE_OPTIONS,
    )
    files = read_archives(tmp_path / "a")
    assert files == read_archives(tmp_path / "b")
    assert len(files) > len({name[:10] for name in files}) > 2
    assert max(map(len, files.values())) < SMALL_FILE_OPTIONS["file_bytes"] + 1000
    texts = [gzip.decompress(data).decode() for data in files.values()]
    assert all(text.startswith("WARC/1.1\r\nWARC-Type: warcinfo\r\n") for text in texts)
    full_text = "".join(texts)
    assert re.findall(r"\nPage-ID: (\d+)", full_text) == [
        str(page_id) for page_id in range(100)
    ]
    assert set(re.findall("WARC-Refers-To: (.*)", full_text)) < set(
        re.findall("WARC-Record-ID: (.*)", full_text)
    )


def test_interrupted_job_commits_nothing_and_committed_output_is_not_overwritten(
    spark, tmp_path, monkeypatch
):
    def fail_move(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(SharedPath, "move_to", fail_move)
        write_warc(table(spark, SAMPLE_PAGES[:50], PAGE_SCHEMA), str(tmp_path))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_warc(spark, str(tmp_path))
    write_warc(table(spark, SAMPLE_PAGES, PAGE_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == len(SAMPLE_PAGES)
    with pytest.raises(FileExistsError):
        write_warc(table(spark, SAMPLE_PAGES, PAGE_SCHEMA), str(tmp_path))


def test_corrupt_archive_fails_crc_check_on_read(spark, tmp_path):
    write_warc(table(spark, SAMPLE_PAGES, PAGE_SCHEMA), str(tmp_path))
    ((name, data),) = read_archives(tmp_path).items()
    # Deliberately corrupt the file by flipping one bit.
    (tmp_path / name).write_bytes(data[:-6] + bytes([data[-6] ^ 1]) + data[-5:])
    with pytest.raises(Exception, match="CRC check failed"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_archived_pages_query_matches_reference(spark, tiny_data):
    pages = sorted(read_parquet_rows(tiny_data, "pages", PAGE_SCHEMA))
    first_id_by_html = {}
    expected = []
    for page_id, _, html in pages:
        record_fields = (
            ("revisit", first_id_by_html[html])
            if html in first_id_by_html
            else ("response", None)
        )
        expected.append((page_id, len(html.encode()), digest(html), *record_fields))
        first_id_by_html.setdefault(html, page_id)
    assert_same_rows(archived_pages(spark, tiny_data), expected)
