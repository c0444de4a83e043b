"""Streaming source for raw snapshot files in a poller's landing folder, using file names as offsets.

Spark's built-in file source skips zero-byte files and tracks every path it has seen. Here an offset lists the
files in its batch and summarises each earlier feed-day by its greatest path, a file count and a checksum. Planning
uses only file listings; tasks read the contents.
"""

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FILES_PER_TASK = 200

# Modification times in microseconds for one feed-day's files, keyed by path relative to the landing folder.
Listing = Mapping[str, int]


class LandingSource(DataSource):
    """Stream non-hidden `*.json` files under the `folder` URI in file name order, `files_per_batch` at a time.

    `resume` is the JSON offset at which an earlier query stopped. With `list_once`, files that arrive after the
    initial listing are ignored.
    """

    @classmethod
    def name(cls) -> str:
        return "roadlag_landing"

    def schema(self) -> str:
        return "folder_name string, file_name string, written_micros bigint, content binary"

    def streamReader(self, schema) -> "LandingReader":
        return LandingReader(self.options)


class LandingReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        self._folder = options["folder"]
        self._files_per_batch = int(options["files_per_batch"])
        self._list_once = options.get("list_once") == "true"
        self._listings = None
        self._offset = (
            json.loads(options.get("resume") or "null") or self.initialOffset()
        )

    def __getstate__(self) -> dict:
        return {**vars(self), "_listings": None}

    def initialOffset(self) -> dict:
        return {"files": [], "days": {}}

    def latestOffset(self) -> dict:
        if self._listings is None or not self._list_once:
            self._listings = self._list()
        summaries = self._offset["days"]
        processed = {
            day: get_processed_files(listing, summaries.get(day))
            for day, listing in self._listings.items()
        }
        pending = [
            (path, day)
            for day, listing in self._listings.items()
            for path in listing.keys() - processed[day]
        ]
        if batch := sorted(pending, key=lambda file: file[0].rpartition("/")[::-1])[
            : self._files_per_batch
        ]:
            for path, day in batch:
                processed[day].add(path)
            self._offset = {
                "files": [[path, self._listings[day][path]] for path, day in batch],
                "days": {
                    day: summarize_paths(paths)
                    for day, paths in processed.items()
                    if paths
                },
            }
        return self._offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(files) for files in batched(end["files"], FILES_PER_TASK)
        ] or [InputPartition(())]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(self._folder)
        for path, mtime_micros in partition.value:
            *_, folder, name = f"{root}/{path}".split("/")
            with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
                row = {
                    "folder_name": folder,
                    "file_name": name,
                    "written_micros": mtime_micros,
                    "content": stream.read(),
                }
            yield pa.RecordBatch.from_pylist([row])

    def _list(self) -> dict[str, Listing]:
        fs, root = FileSystem.from_uri(self._folder)
        listings = defaultdict(dict)
        for entry in fs.get_file_info(FileSelector(root, recursive=True)):
            path = entry.path.removeprefix(f"{root}/")
            if (
                entry.is_file
                and path.endswith(".json")
                and not re.search("(^|/)[._]", path)
            ):
                day = re.match(r"(.*/)?(\d{8}(?=T))?", path)[0]
                listings[day][path] = entry.mtime_ns // 1000
        return listings


def summarize_paths(paths: set[str]) -> list:
    return [max(paths), len(paths), sum(zlib.crc32(path.encode()) for path in paths)]


def get_processed_files(listing: Listing, summary: Sequence | None) -> set[str]:
    """Reconstruct the set of processed files from a feed-day's offset summary.

    Among paths up to the summary's last path, late arrivals are assumed to be the most recently modified.
    On a checksum mismatch (e.g. files were deleted or copied in with old timestamps), no file counts as processed.
    The day is then replayed, which is safe because every job ignores duplicate snapshots.
    """
    if not summary:
        return set()
    last_path, count, _ = summary
    paths = set(
        sorted((path for path in listing if path <= last_path), key=listing.get)[:count]
    )
    return paths if paths and summarize_paths(paths) == list(summary) else set()
