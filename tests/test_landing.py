"""Tests for how the landing source assigns files to micro-batches, using synthetic, mostly empty files."""

import json
import os

import pytest

from roadlag.sources.landing import LandingReader


@pytest.fixture
def land(tmp_path):
    default_mtimes = iter(range(1000, 9000))

    def create_files(*paths: str, mtime: int | None = None) -> None:
        for path in paths:
            (tmp_path / path).parent.mkdir(exist_ok=True)
            (tmp_path / path).touch()
            os.utime(
                tmp_path / path, (timestamp := mtime or next(default_mtimes), timestamp)
            )

    return create_files


def _make_reader(landing_dir, **options: str) -> LandingReader:
    return LandingReader(
        {"folder": landing_dir.as_uri(), "files_per_batch": "100", **options}
    )


def _next_batch_paths(reader: LandingReader) -> list[str]:
    return [path for path, _ in reader.latestOffset()["files"]]


def test_backlog_is_read_in_poll_order_and_restart_resumes_from_offset(tmp_path, land):
    land(
        "a/20171213T170010.json",
        "b/20171213T170005.json",
        "a/20171213T170000.json",
        "a/_draft.json",
        "a/notes.txt",
    )
    reader = _make_reader(tmp_path, files_per_batch="2")
    offset = reader.latestOffset()
    assert [path for path, _ in offset["files"]] == [
        "a/20171213T170000.json",
        "b/20171213T170005.json",
    ]
    (partition,) = reader.partitions(reader.initialOffset(), offset)
    assert [batch.to_pylist()[0]["content"] for batch in reader.read(partition)] == [
        b"",
        b"",
    ]

    resumed_reader = _make_reader(tmp_path, resume=json.dumps(offset))
    assert _next_batch_paths(resumed_reader) == ["a/20171213T170010.json"]
    assert resumed_reader.latestOffset() == resumed_reader.latestOffset()


def test_late_files_are_read_incrementally_and_backdated_file_replays_its_day(
    tmp_path, land
):
    land("a/20171212T170000.json", "a/20171213T170000.json", "a/20171213T170020.json")
    reader = _make_reader(tmp_path)
    assert len(_next_batch_paths(reader)) == 3
    land("a/20171213T170010.json", "a/latest.json")
    assert _next_batch_paths(reader) == ["a/20171213T170010.json", "a/latest.json"]
    land("a/20171213T170005.json", mtime=5)
    assert _next_batch_paths(reader) == [
        f"a/20171213T1700{second:02d}.json" for second in (0, 5, 10, 20)
    ]


def test_offset_size_does_not_grow_with_processed_files(tmp_path, land):
    land(
        *(
            f"a/20171213T17{minute:02d}{second:02d}.json"
            for minute in range(8)
            for second in range(0, 60, 5)
        )
    )
    reader = _make_reader(tmp_path)
    list_once_reader = _make_reader(tmp_path, list_once="true")
    assert _next_batch_paths(reader) == _next_batch_paths(list_once_reader)
    land("a/20171213T180000.json")
    assert (
        len(json.dumps(reader.latestOffset())) < 150
        and len(_next_batch_paths(list_once_reader)) == 96
    )
