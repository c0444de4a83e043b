"""Streaming jobs that ingest the feed into the position history and log per-poll statistics."""

from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, to_date

from roadlag.functions.geometry import point
from roadlag.operators.polls import with_rejection_reason
from roadlag.operators.runs import (
    assign_run_ids,
    latest_positions,
    extract_runs,
    with_run_ids,
)
from roadlag.operators.skew import filter_new_rows
from roadlag.schemas import POLL_KEY, REPORT, REPORT_KEY, RUN_KEY
from roadlag.session import cached, run_concurrently
from roadlag.sources.feed import parse_snapshots
from roadlag.storage.layout import (
    partition_by_day,
    partition_by_hash,
    partition_by_hour,
)
from roadlag.storage.paths import materialize
from roadlag.storage.warehouse import Warehouse
from roadlag.streaming.feeds import Batch, Consumer, Feed
from roadlag.streaming.state import SIGHTING_HASH, compared_polls, deduplicate_stream

_ENTRY_KEY = [*POLL_KEY, "entry_num"]
_BOOTSTRAP_IDEMPOTENCY_KEY = ("ingest", "first start")


def stream_poll_stats(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Append each poll's pulled, new and stale counts to `poll_stats`, and return that table."""
    _build_poll_monitor(warehouse, "poll_stats", _read_history_runs(warehouse)).consume(
        feed
    )
    return warehouse.read("poll_stats").drop("batch")


def ingest_position_feed(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Append each new report to `bus_position` exactly once, and return all rows ingested so far.

    New runs are written to `trip_run_vehicle`, malformed bodies and entries with incomplete keys to
    `ingest_quarantine`, and per-poll counts to `ingest_log`.
    """
    quarantine = warehouse.table("ingest_quarantine", partition_by_hour("poll_ts"))
    runs = _read_history_runs(warehouse)
    # The initial bootstrap derives three tables from the historical runs. On restart, those tables already exist.
    if not warehouse.table("unregistered_runs").holds(_BOOTSTRAP_IDEMPOTENCY_KEY):
        runs = materialize(runs, "history-runs")
    monitor, history_writer = run_concurrently(
        warehouse.spark,
        lambda: _build_poll_monitor(warehouse, "ingest_log", runs),
        lambda: _HistoryWriter(warehouse, runs),
    )

    def prepare_entries(snapshots: DataFrame) -> DataFrame:
        faulty_at_expr = f"if(reason IN ('bad_body', 'missing_key'), struct({', '.join(_ENTRY_KEY)}), NULL) AS faulty_at"
        return deduplicate_stream(
            with_rejection_reason(parse_snapshots(snapshots)).selectExpr(
                "*", faulty_at_expr
            ),
            [*REPORT_KEY, "faulty_at"],
        )

    def process_batch(batch: Batch) -> None:
        rejected = batch.rows.filter("faulty_at IS NOT NULL").select(
            *_ENTRY_KEY, *REPORT, "reason", "content"
        )
        run_concurrently(
            warehouse.spark,
            lambda: history_writer.store(
                batch.rows.filter("faulty_at IS NULL").select(*REPORT, "poll_ts"), batch
            ),
            lambda: batch.append_new(quarantine, rejected, _ENTRY_KEY),
        )

    Consumer(warehouse, "ingest", process_batch, prepare_entries).consume(feed, monitor)
    return warehouse.read("bus_position").filter("poll_ts IS NOT NULL")


class RunRegistry:
    """Maintains the tables used to look up runs by key and detect run ID collisions.

    `trip_run_vehicle` is partitioned by start date and `run_ids` is hash-partitioned by ID. A batch reads only
    the partitions for its runs' start dates and its candidate IDs.
    """

    def __init__(self, warehouse: Warehouse, history_runs: DataFrame | None = None):
        self._warehouse = warehouse
        self._runs = warehouse.table("trip_run_vehicle")
        self._ids = warehouse.table("run_ids", partition_by_hash("id"))
        self._unregistered = warehouse.table(
            "unregistered_runs", partition_by_day("trip_start_time")
        )
        history_run_ids = (history_runs or _read_history_runs(warehouse)).selectExpr(
            "run_id AS id", *RUN_KEY
        )
        registered = self._runs.read_or_empty()
        unregistered = history_run_ids.join(registered, ["id", *RUN_KEY], "left_anti")
        are_ids_current = self._ids.holds(warehouse.state_of("trip_run_vehicle"))
        run_concurrently(
            warehouse.spark,
            lambda: self._runs.seed() and self._runs.replace(registered),
            lambda: self._unregistered.replace(
                unregistered, once=_BOOTSTRAP_IDEMPOTENCY_KEY
            ),
            lambda: are_ids_current
            or self._ids.replace(registered.unionByName(unregistered)),
        )
        self._ids.confirm(warehouse.state_of("trip_run_vehicle"))

    def register(self, reports: DataFrame) -> DataFrame:
        """Register new runs in `reports`, reusing any historical IDs, and return all runs for their start dates."""
        days = self._runs.layout.partitions_of(reports)
        existing_runs = self._runs.read_or_empty(days)
        new_keys = (
            reports.select(*RUN_KEY)
            .join(existing_runs, RUN_KEY, "left_anti")
            .distinct()
        )
        new_runs = assign_run_ids(
            new_keys.join(self._unregistered.read(days), RUN_KEY, "left"),
            self.possible_holders,
        )
        if not new_runs.isEmpty():
            run_concurrently(
                reports.sparkSession,
                *(
                    partial(table.append, table.layout.packed(new_runs), within=())
                    for table in (self._runs, self._ids)
                ),
            )
            # If the job stops before this point, the idempotency key is stale and `run_ids` is rebuilt on restart.
            self._ids.confirm(self._warehouse.state_of("trip_run_vehicle"))
        return existing_runs.unionByName(new_runs)

    def possible_holders(self, candidate_ids: DataFrame) -> DataFrame:
        """Return the runs in the same hash partitions as `candidate_ids`."""
        return self._ids.read(self._ids.layout.partitions_of(candidate_ids))


class _HistoryWriter:
    """Appends new reports to the position history with their run IDs."""

    def __init__(self, warehouse: Warehouse, history_runs: DataFrame):
        self._history = warehouse.table("bus_position")
        self._registry = RunRegistry(warehouse, history_runs)
        self._seed_keys: dict[str, DataFrame] = {}

    def store(self, reports: DataFrame, batch: Batch) -> None:
        """Append new reports, registering their runs first to preserve referential integrity."""
        hours = self._history.layout.partitions_of(reports)
        with ExitStack() as stack:
            new_reports, runs = run_concurrently(
                reports.sparkSession,
                lambda: stack.enter_context(
                    cached(
                        filter_new_rows(reports, self._stored_keys(hours), REPORT_KEY)
                    )
                ),
                lambda: self._registry.register(reports),
            )
            enriched = with_run_ids(new_reports, runs).selectExpr(
                "*", f"{point('lon', 'lat')} AS the_geom"
            )
            batch.append_to(self._history, enriched, hours)

    def _stored_keys(self, hours: list[str]) -> DataFrame:
        """Return the existing report keys for these hours, plus the seed's keys for the same days.

        The seed may not be partitioned by time, so each day's keys are read on first use and cached.
        """
        keys = self._history.scan(hours).select(*REPORT_KEY)
        days = {hour.partition("T")[0] for hour in hours}
        if not (seed := self._history.seed()):
            return keys
        if new_days := sorted(days - set(self._seed_keys)):
            seed_df = seed.read(
                [f"{day}T{hour:02d}" for day in new_days for hour in range(24)]
            )
            seed_df = seed_df.filter(
                to_date("datetime").isin([lit(day).cast("date") for day in new_days])
            )
            seed_df = materialize(
                seed_df.select(*REPORT_KEY), "stored-keys", outlives_scope=True
            )
            self._seed_keys |= dict.fromkeys(new_days, seed_df)
        return reduce(
            DataFrame.unionByName, {self._seed_keys[day] for day in days}, keys
        )


def _read_history_runs(warehouse: Warehouse) -> DataFrame:
    return extract_runs(warehouse.table("bus_position").read_or_empty())


def _build_poll_monitor(
    warehouse: Warehouse, name: str, history_runs: DataFrame
) -> Consumer:
    """Build a consumer that logs one row of statistics per poll.

    A snapshot with no known predecessor is compared with the latest positions in the history.
    """
    stats_table = warehouse.table(name, partition_by_hour("poll_ts"))
    latest = latest_positions(history_runs)
    seed = warehouse.table(f"{name}_seed").replace(
        latest.selectExpr(f"{SIGHTING_HASH} AS sighting"), (name, "first start")
    )

    def process_batch(batch: Batch) -> None:
        uncompared = batch.rows.selectExpr(*POLL_KEY, "explode(uncompared) AS sighting")
        seed_matches = (
            uncompared.limit(0)
            if uncompared.isEmpty()
            else uncompared.join(seed, "sighting", "left_semi")
        )

        def adjust_counts(polls: DataFrame) -> DataFrame:
            return (
                polls.join(seed_matches.groupBy(*POLL_KEY).count(), POLL_KEY, "left")
                .withColumn("n_new", expr("n_new - coalesce(count, 0)"))
                .selectExpr(
                    *POLL_KEY,
                    "is_usable",
                    "n_pulled",
                    "n_new",
                    "n_pulled - n_new AS n_stale",
                    "is_late",
                )
            )

        batch.append_new(stats_table, batch.rows, POLL_KEY, adjust_counts)

    return Consumer(warehouse, name, process_batch, compared_polls)
