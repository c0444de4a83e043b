"""Snapshot sources for streaming jobs: a poller's landing folder or a replayed archive."""

import math
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadlag.functions.clock import floor_time
from roadlag.operators.skew import filter_new_rows
from roadlag.schemas import FEED_SNAPSHOTS, POLL_KEY
from roadlag.session import cached, create_empty_dataframe
from roadlag.sources.feed import (
    deduplicate_snapshots,
    read_landing_stream,
    read_snapshot_stream,
)
from roadlag.storage.paths import SharedPath, scratch_scope
from roadlag.storage.table import IdempotencyKey, Table
from roadlag.storage.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Batch:
    """The cached rows of one micro-batch and the idempotency key for its writes."""

    rows: DataFrame
    number: int
    receipt: IdempotencyKey

    def append_to(
        self, table: Table, df: DataFrame, partitions: Sequence[str]
    ) -> DataFrame:
        """Idempotently append `df` with the batch ID and return the written rows. All must fall in `partitions`."""
        if not partitions and table.exists():
            return table.scan(partitions).drop(table.layout.partition)
        with_batch_id = df.selectExpr("*", f"{self.number}L AS batch")
        return table.append(
            table.layout.packed(with_batch_id), self.receipt, partitions
        )

    def append_new(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        enrich: Transform | None = None,
    ) -> DataFrame:
        """Append rows whose keys are not yet in their target partitions of `table`, and return the written rows."""
        partitions = table.layout.partitions_of(df)
        new_rows = (
            filter_new_rows(df, table.read(partitions), keys) if table.exists() else df
        )
        return self.append_to(
            table, enrich(new_rows) if enrich else new_rows, partitions
        )

    def revise(
        self, table: Table, partitions: Sequence[str], transform: Transform
    ) -> None:
        """Apply `transform` to the given partitions of a live table and overwrite them idempotently."""
        table.replace(
            transform(table.read_or_empty(partitions)), self.receipt, partitions
        )


@dataclass(frozen=True)
class Consumer:
    """A named streaming query: streaming transformations (`prepare`) followed by a micro-batch handler."""

    warehouse: Warehouse
    name: str
    handle: Callable[[Batch], object]
    prepare: Transform = lambda snapshots: snapshots
    _batch_ended: threading.Event = field(
        default_factory=threading.Event, init=False, repr=False
    )

    @property
    def folder(self) -> SharedPath:
        """The job's working folder. It is inside the warehouse because the tables reference the job's batch IDs."""
        return self.warehouse.folder / "streams" / self.name

    def consume(self, feed: "Feed", *other_consumers: "Consumer") -> None:
        """Run concurrently with `other_consumers` until the feed ends. Tables are created even for an empty feed."""
        feed.deliver([self, *other_consumers])
        spark = self.warehouse.spark
        for consumer in (self, *other_consumers):
            if consumer.last_offset() is None:
                columns = dict(
                    consumer.prepare(
                        create_empty_dataframe(spark, FEED_SNAPSHOTS)
                    ).dtypes
                )
                consumer._run_batch(create_empty_dataframe(spark, columns), -1)

    def last_offset(self) -> str | None:
        """Return the source offset of the last started batch, read from the final line of its offset log file."""
        offsets_dir = self.folder / "checkpoint/offsets"
        batch_ids = [int(name) for name in offsets_dir.names("[0-9]*")]
        return (
            (offsets_dir / str(max(batch_ids))).read_text().splitlines()[-1]
            if batch_ids
            else None
        )

    def start(self, snapshots: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return (
            self.prepare(snapshots)
            .writeStream.outputMode("update")
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def stop(self, query: StreamingQuery) -> None:
        """Stop the query gracefully, waiting for the in-flight batch instead of cancelling its jobs."""
        self._batch_ended.clear()
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and query.status["isDataAvailable"]
        ):
            if self._batch_ended.wait(timeout=0.5):
                break
        query.stop()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The union rebinds the batch to the warehouse's session, because AQE is disabled in the streaming session.
        batch_df = create_empty_dataframe(
            self.warehouse.spark, dict(batch_df.dtypes)
        ).union(batch_df)
        # Spark only commits state for a fully consumed batch, so read all of it even when a write is skipped.
        with scratch_scope(), cached(batch_df):
            if batch_id <= 0 or not batch_df.isEmpty():
                self.handle(Batch(batch_df, batch_id, (self.name, str(batch_id))))
        self._batch_ended.set()


class Feed(Protocol):
    """A source of snapshots."""

    def deliver(self, consumers: Sequence[Consumer]) -> None:
        """Run the consumers concurrently on this feed's snapshots, blocking until the feed ends."""


@dataclass(frozen=True)
class LiveFeed:
    """A feed that polls `folder` for new snapshots at a fixed interval for a given duration.

    `file_format` is 'raw' (see `read_landing_stream`) or a Spark file format. Files that have landed by the deadline
    are still processed, so a duration of 0 only drains the backlog. The backlog is processed oldest first,
    `files_per_batch` files at a time.
    """

    folder: str
    file_format: str = "raw"
    interval_seconds: float = 5
    duration_minutes: float = 60
    files_per_batch: int = 20_000

    def deliver(self, consumers: Sequence[Consumer]) -> None:
        if self.duration_minutes > 0:
            deadline = time.monotonic() + 60 * self.duration_minutes
            streams = self._streams(consumers, False)
            with _run_consumers(
                consumers, streams, processingTime=f"{self.interval_seconds} seconds"
            ) as queries:
                while (remaining_seconds := deadline - time.monotonic()) > 0:
                    if any(
                        query.awaitTermination(min(remaining_seconds + 0.01, 1))
                        for query in queries
                    ):
                        break
        # Python data sources have no self-terminating trigger, so list the folder once and drain the stream.
        trigger = (
            {"processingTime": "0 seconds"}
            if self.file_format == "raw"
            else {"availableNow": True}
        )
        with _run_consumers(
            consumers, self._streams(consumers, True), **trigger
        ) as queries:
            for query in queries:
                (
                    query.processAllAvailable()
                    if self.file_format == "raw"
                    else query.awaitTermination()
                )

    def _streams(
        self, consumers: Sequence[Consumer], list_once: bool
    ) -> Iterator[DataFrame]:
        for consumer in consumers:
            spark = consumer.warehouse.spark
            max_files = self.files_per_batch
            if self.file_format == "raw":
                yield read_landing_stream(
                    spark, self.folder, max_files, consumer.last_offset(), list_once
                )
            else:
                yield read_snapshot_stream(
                    spark, self.folder, self.file_format, max_files
                )


@dataclass(frozen=True)
class Replay:
    """A feed that replays an archive's deduplicated snapshots in poll order, about `step_minutes` per micro-batch.

    Each step is checkpointed. Replaying an archive again only produces duplicate snapshots, which
    every job ignores.
    """

    archive: DataFrame
    step_minutes: int = 15

    def deliver(self, consumers: Sequence[Consumer]) -> None:
        staging_dir = consumers[0].folder / f"waiting-{uuid.uuid4().hex}"
        landing_dir = consumers[0].folder / "landed"
        step_expr = f"translate(string({floor_time('poll_ts', 60 * self.step_minutes)}), ' :-', '') AS step"
        snapshots = deduplicate_snapshots(
            self.archive.repartitionByRange(*POLL_KEY[::-1])
        )
        snapshots.selectExpr("*", step_expr).write.partitionBy("step").parquet(
            str(staging_dir)
        )
        steps = staging_dir.names("step=*")
        files = [
            staging_dir / step / name
            for step in steps
            for name in (staging_dir / step).names("part-*")
        ]

        # Spark's file source processes files in order of modification time.
        landing_dir.make_folder()
        for mtime_ms, file in enumerate(files, time.time_ns() // 10**6):
            file.set_modified_at(mtime_ms)
            file.move_to(landing_dir / f"{mtime_ms}.parquet")
        max_files = math.ceil(len(files) / len(steps)) if steps else 1
        streams = (
            read_snapshot_stream(
                landing_dir.spark, str(landing_dir), "parquet", max_files
            )
            for _ in consumers
        )
        with _run_consumers(consumers, streams, availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()


@contextmanager
def _run_consumers(
    consumers: Sequence[Consumer], streams: Iterator[DataFrame], **trigger: object
) -> Iterator[list[StreamingQuery]]:
    """Start each consumer on its stream and stop all queries on exit, including on error."""
    with ExitStack() as stack:
        queries = []
        for consumer, snapshots in zip(consumers, streams):
            queries.append(consumer.start(snapshots, **trigger))
            stack.callback(consumer.stop, queries[-1])
        yield queries
