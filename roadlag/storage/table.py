"""Partitioned file-based tables with atomic commits and idempotent writes.

Spark's `overwrite` deletes the old files before the new ones exist, and its `append` can fail partway through. Each
write therefore gets a number, stored as an extra partition column, and is visible only once a commit marker includes
it. Readers apply the marker as a partition filter. Files are never modified in place or deleted. Concurrent writers
to the same table are not supported.
"""

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roadlag.schemas import Columns, to_ddl
from roadlag.session import create_empty_dataframe
from roadlag.storage.layout import Layout
from roadlag.storage.paths import SharedPath

# A (writer name, batch ID) pair. A write that repeats the writer's last committed key is skipped.
IdempotencyKey = tuple[str, str]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Seed:
    """A read-only external Parquet dataset that provides a table's initial rows. It may be partitioned by `day`."""

    path: SharedPath
    columns: Columns

    def read(self, only: Collection | None = None) -> DataFrame:
        df = self.path.spark.read.schema(to_ddl(self.columns)).parquet(str(self.path))
        if only is not None and "day" in df.columns:
            df = df.filter(
                df.day.cast("string").isin([str(value)[:10] for value in only])
            )
        return df.drop("day")

    def paths(self) -> list[str]:
        return [self.path.absolute()]

    def fingerprint(self) -> str:
        return f"{self.path.absolute()}@{self.path.modified_at()}"


@dataclass(frozen=True)
class _CommitMarker:
    """Metadata for one table version.

    Writes in `folder` up to and including `write` are visible, except for aborted writes (`stopped`) and
    those that precede a partition's last overwrite (`restart`).
    """

    number: int = 0
    columns: Columns | None = None
    partition: str | None = None
    folder: str | None = None
    write: int = -1
    stopped: Sequence[int] = ()
    restart: Mapping[str, int] = field(default_factory=dict)
    keeps_seed: bool = True
    receipts: Mapping[str, list] = field(default_factory=dict)

    def condition(self) -> str:
        min_write = ", ".join(
            f"'{value}', {write_num}" for value, write_num in self.restart.items()
        )
        min_write = (
            f"coalesce(try_element_at(map({min_write}), {self.partition}), 0)"
            if min_write
            else 0
        )
        return f"write_num >= {min_write} AND write_num <= {self.write} AND write_num NOT IN {(-2, -1, *self.stopped)}"


class Table:
    """A versioned table in `folder`. An optional `seed` provides its initial rows without being copied.

    If `columns` is given, rows are cast to that schema on write. Columns missing from the input or files are null.
    """

    def __init__(
        self,
        folder: SharedPath,
        layout: Layout,
        columns: Columns | None = None,
        seed: "Seed | Table | None" = None,
    ):
        self.folder, self.layout = folder, layout
        self._columns = columns
        self._seed = seed
        self._last_seen = _CommitMarker()

    def exists(self) -> bool:
        """Return whether the table has a seed or at least one commit."""
        return bool(self._seed or self._marker().number)

    def seed(self) -> "Seed | Table | None":
        """Return the seed, or None once the table has been fully overwritten."""
        return self._seed if self._marker().keeps_seed else None

    def read(self, only: Collection | None = None) -> DataFrame:
        """Read the current rows, or just the partitions in `only`. A differently partitioned seed is read in full."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.folder}")
        return self.read_or_empty(only)

    def read_or_empty(self, only: Collection | None = None) -> DataFrame:
        """Like `read`, but return an empty DataFrame with the declared schema if the table does not exist."""
        marker = self._marker()
        seed_df = self._seed.read(only) if self._seed and marker.keeps_seed else None
        if seed_df and not marker.number:
            return seed_df
        committed_df = self._scan(marker, only).drop(marker.partition or "")
        if seed_df and marker.restart:
            seed_df = seed_df.filter(~self.layout.value().isin(list(marker.restart)))
        return committed_df.unionByName(seed_df) if seed_df else committed_df

    def scan(self, only: Collection | None = None) -> DataFrame:
        """Read the committed rows with their partition column, so that filters and joins on it can prune partitions."""
        return self._scan(self._marker(), only)

    def append(
        self,
        df: DataFrame,
        once: IdempotencyKey | None = None,
        within: Collection | None = None,
    ) -> DataFrame:
        """Append `df` and return its rows as stored. Passing its partitions as `within` avoids a directory listing."""
        return self._write(self._marker(), df, once, within=within)

    def replace(
        self,
        df: DataFrame,
        once: IdempotencyKey | None = None,
        only: Collection | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table, or the partitions in `only`, with `df`, which may derive from this table.

        Returns the replacement rows as stored.
        """
        marker = self._marker()
        df = self.layout.packed(df) if self.layout.partition else df
        if only is None:
            marker = replace(
                marker, folder=None, write=-1, stopped=(), restart={}, keeps_seed=False
            )
        return self._write(marker, df, once, only or (), only)

    def holds(self, idempotency_key: IdempotencyKey) -> bool:
        """Return whether the key matches the writer's last committed batch."""
        return (
            self._marker().receipts.get(idempotency_key[0], [None])[0]
            == idempotency_key[1]
        )

    def confirm(self, idempotency_key: IdempotencyKey) -> None:
        """Record the batch as committed in the table's current state, without writing any data."""
        marker, (writer, batch_id) = self._marker(), idempotency_key
        self._publish(
            replace(
                marker,
                receipts={
                    **marker.receipts,
                    writer: [batch_id, marker.folder, marker.write],
                },
            )
        )

    def partitions(self) -> list[str]:
        """List the values of all partitions written to in the current data folder."""
        marker = self._marker()
        names = (
            (self.folder / marker.folder).names(f"{marker.partition}=*")
            if marker.partition
            else []
        )
        return [name.partition("=")[2] for name in names]

    def paths(self) -> list[str]:
        """List the folders and files that contain the current rows, for external readers."""
        return [
            *(seed.paths() if (seed := self.seed()) else ()),
            *self._write_folders(current=True),
        ]

    def unused_paths(self) -> list[str]:
        """List the folders that the current version does not reference, for cleanup by an external retention policy."""
        stale = [
            str(self.folder / name)
            for name in self.folder.names("rows-*")
            if name != self._marker().folder
        ]
        return stale + self._write_folders(current=False)

    def fingerprint(self) -> str:
        """Return a string that changes whenever the table's files change."""
        marker, seed = self._marker(), self.seed()
        return (seed.fingerprint() if seed else "") + (
            f"+{marker.folder}/{marker.write}" if marker.number else ""
        )

    def _marker(self) -> _CommitMarker:
        # Versions are consecutive, so an exponential search finds the latest marker without a directory listing.
        latest, step = self._last_seen.number, 1
        while step:
            latest, step = (
                (latest + step, 2 * step)
                if self._path(latest + step).exists()
                else (latest, step // 2)
            )
        if latest > self._last_seen.number:
            self._last_seen = _CommitMarker(
                **json.loads(self._path(latest).read_text())
            )
        return self._last_seen

    def _path(self, number: int) -> SharedPath:
        return self.folder / "_versions" / f"{number:09d}.json"

    def _publish(self, marker: _CommitMarker) -> None:
        marker = replace(marker, number=marker.number + 1)
        self._path(marker.number).create_text(json.dumps(asdict(marker)))
        self._last_seen = marker
        _log.info("published version %d of %s", marker.number, self.folder)

    def _write_folders(self, current: bool) -> list[str]:
        marker, paths = self._marker(), []
        for value in self.partitions() if marker.partition else [None]:
            parent = self.folder / (
                f"{marker.folder}/{marker.partition}={value}"
                if value
                else str(marker.folder)
            )
            for name in parent.names("write_num=*"):
                write_num = int(name.partition("=")[2])
                if (
                    marker.restart.get(value, 0) <= write_num <= marker.write
                    and write_num not in marker.stopped
                ) == current:
                    paths.append(str(parent / name))
        return paths

    def _scan(
        self,
        marker: _CommitMarker,
        only: Collection | None,
        write_num: int | None = None,
    ) -> DataFrame:
        spark = self.folder.spark
        columns = marker.columns or self._columns
        base_path = self.folder / str(marker.folder)
        columns = (
            {**columns, marker.partition: "string"} if marker.partition else columns
        )
        # Narrow the glob so that Spark does not list folders that the filter would prune anyway.
        partition_glob = "*" if only is None else f"{{{','.join(map(str, only))}}}"
        segments = [f"{marker.partition}={partition_glob}"] if marker.partition else []
        segments += [] if write_num is None else [f"write_num={write_num}"]
        pattern = base_path / ("/".join(segments) or "write_num=*")
        if not marker.folder or not pattern.matches_any():
            return create_empty_dataframe(spark, columns)
        path = base_path if write_num is None and only is None else pattern
        options = {"basePath": str(base_path), **self.layout.read_options}
        df = spark.read.load(
            str(path),
            self.layout.format,
            to_ddl({**columns, "write_num": "int"}),
            **options,
        )
        return (df.filter(marker.condition()) if write_num is None else df).drop(
            "write_num"
        )

    def _write(
        self,
        marker: _CommitMarker,
        df: DataFrame,
        once: IdempotencyKey | None,
        overwritten: Collection = (),
        within=None,
    ) -> DataFrame:
        if once and self.holds(once):
            _log.info("%s already has the rows of %s %s", self.folder, *once)
            _, folder, write_num = marker.receipts[once[0]]
            return self._scan(replace(marker, folder=folder), within, write_num).drop(
                marker.partition or ""
            )
        if self._columns:
            quoted = {name: f"`{name}`" for name in df.columns}
            casts = (
                f"CAST({quoted.get(name, 'NULL')} AS {dtype}) AS `{name}`"
                for name, dtype in self._columns.items()
            )
            df = df.selectExpr(*casts)
        folder = marker.folder or f"rows-{marker.number + 1:09d}-{uuid.uuid4().hex[:8]}"
        write_num = marker.write + 1
        if marker.folder:
            while (
                start_marker := self.folder
                / "_versions"
                / f"{folder}-{write_num}.begun"
            ).exists():
                write_num += 1
            start_marker.make_folder()
        self._save(df, self.folder / folder, write_num)
        marker = replace(
            marker,
            columns=dict(df.dtypes),
            partition=self.layout.partition,
            folder=folder,
            write=write_num,
            stopped=[*marker.stopped, *range(marker.write + 1, write_num)],
            restart={
                **marker.restart,
                **dict.fromkeys(map(str, overwritten), write_num),
            },
            receipts=(
                {**marker.receipts, once[0]: [once[1], folder, write_num]}
                if once
                else marker.receipts
            ),
        )
        self._publish(marker)
        return self._scan(marker, within, write_num).drop(marker.partition or "")

    def _save(self, df: DataFrame, folder: SharedPath, write_num: int) -> None:
        layout = self.layout
        partition_cols = [self.layout.partition, "write_num"]
        if layout.partition:
            df = df.withColumns(
                {layout.partition: layout.value(), "write_num": lit(write_num)}
            )
            df = df.sortWithinPartitions(*partition_cols, *layout.order)
            df.write.save(
                str(folder),
                layout.format,
                "append",
                partition_cols,
                **layout.write_options,
            )
        else:
            df.write.save(
                str(target := folder / f"write_num={write_num}"),
                layout.format,
                **layout.write_options,
            )
            if layout.file_name:
                (part_file,) = target.names("part-*")
                (target / part_file).move_to(target / layout.file_name)
