"""Warehouse of named tables that jobs read and write."""

import threading
import uuid
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadlag.functions.clock import TimeWindow
from roadlag.operators.skew import semi_join, anti_join
from roadlag.schemas import TABLES, Columns
from roadlag.storage.layout import (
    Layout,
    partition_by_day,
    partition_by_hash,
    partition_by_hour,
)
from roadlag.storage.paths import SharedPath, allocate_scratch_folder
from roadlag.storage.table import IdempotencyKey, Seed, Table

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Fields may contain line breaks, so files are not splittable. Cap the rows per file to bound each read task.
_CSV_FILE_SIZE = {"maxRecordsPerFile": 100_000}

# Nulls are written as empty fields and empty strings as "". Spark only distinguishes them on read
# when nullValue is non-empty, so the reader uses a sentinel that never appears in the data.
CSV = Layout(
    "csv",
    {
        **_CSV_DIALECT,
        **_CSV_FILE_SIZE,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    {
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)
JSON_LINES = Layout("json")
TEXT_LINES = Layout("text")
BY_BUNDLE = partition_by_hash("bundle_id")

# These tables hold nearly all schedule data. The other nine have only a few rows per route or service.
_LARGE_SCHEDULE_TABLES = ("shapes", "stop_times", "stops", "trips")

_LAYOUTS = {
    "bus_position": partition_by_hour("datetime"),
    "bus_position_match": partition_by_day("datetime"),
    "trip_run_vehicle": partition_by_day("trip_start_time"),
    **{
        f"{prefix}_{name}": BY_BUNDLE
        for prefix in ("schedule", "consistent")
        for name in _LARGE_SCHEDULE_TABLES
    },
}


def csv_partitioned_by(column: str) -> Layout:
    """Return a CSV layout partitioned by `column`."""
    return replace(CSV, partition=f"of_{column}", expression=column)


def upsert(
    table: Table,
    rows: DataFrame,
    keys: list[str],
    outdated: DataFrame | None = None,
    only: Collection | None = None,
    once: IdempotencyKey | None = None,
) -> None:
    """Delete existing rows whose keys appear in `outdated` (default: `rows`), then insert `rows`.

    `only` limits the scan and rewrite to the given partitions. If no existing row matches, this is a plain append.
    """
    outdated, only = rows if outdated is None else outdated, (
        only if table.layout.partition else None
    )
    if table.exists():
        existing = table.read(only)
        existing = (
            existing
            if only is None
            else existing.filter(
                table.layout.value().isin([str(value) for value in only])
            )
        )
        if not semi_join(existing, outdated, keys).isEmpty():
            retained = anti_join(existing, outdated, keys)
            table.replace(
                retained.unionByName(rows, allowMissingColumns=True), once, only
            )
            return
    table.append(table.layout.packed(rows), once, within=())


class Warehouse:
    """A collection of tables in `folder`, with base tables optionally seeded from `source`.

    The source is a folder of `<name>.parquet` datasets or another warehouse. It is read-only and
    never copied: appended rows are overlaid on it.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, source: str | None = None
    ):
        self.spark = spark
        self._folder = folder
        self._folder_lock = threading.Lock()
        if source is None and self._source_note.exists():
            source = self._source_note.read_text()
        self.source = Warehouse(spark, source) if source else None
        if folder:
            self.remember_source()

    @classmethod
    def scratch(cls, spark: SparkSession, source: str) -> "Warehouse":
        """Create a temporary warehouse over `source`. Only writes use scratch space, freed on application exit."""
        return cls(spark, None, source)

    @property
    def folder(self) -> SharedPath:
        with self._folder_lock:
            self._folder = self._folder or str(
                allocate_scratch_folder(self.spark, "warehouse")
            )
        return SharedPath(self.spark, self._folder)

    def remember_source(self) -> None:
        """Persist the source path so the warehouse can be reopened without specifying it."""
        if self.source is None:
            return
        source = self.source.folder.absolute()
        if source == self.folder.absolute():
            raise ValueError("a warehouse cannot be its own source")
        if not self._source_note.exists():
            self._source_note.create_text(source)
        elif (saved_source := self._source_note.read_text()) != source:
            raise ValueError(f"{self.folder} already starts from {saved_source}")

    def table(
        self, name: str, layout: Layout | None = None, columns: Columns | None = None
    ) -> Table:
        """Return the table `name`. Base tables defined in `roadlag.schemas` have a default layout and schema."""
        seed = self._seed(name) if name in TABLES else None
        return Table(
            self.folder / name,
            layout or _LAYOUTS.get(name, Layout()),
            columns or TABLES.get(name),
            seed,
        )

    def view(self, name: str) -> Table:
        """Return the table `name` for reading only, without allocating a scratch folder."""
        return (self if self._folder else self.source).table(name)

    def read(self, name: str, window: TimeWindow | None = None) -> DataFrame:
        """Read a table, optionally filtered to rows whose `datetime` falls within `window`."""
        table = self.view(name)
        if window is None:
            return table.read()
        partitions = (
            window.hours() if table.layout.partition == "hour" else window.days()
        )
        return table.read(partitions).filter(window.contains())

    def state_of(self, *input_tables: str) -> IdempotencyKey:
        """Return an idempotency key so that a derived table is rewritten only when its input tables change."""
        return "inputs", " ".join(
            self.view(name).fingerprint() for name in input_tables
        )

    def _seed(self, name: str) -> Seed | Table | None:
        if (seed_path := self.folder / f"{name}.parquet").exists():
            return Seed(seed_path, TABLES[name])
        return (
            table
            if self.source and (table := self.source.table(name)).exists()
            else None
        )

    @property
    def _source_note(self) -> SharedPath:
        return self.folder / "_source"
