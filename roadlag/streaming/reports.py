"""Streaming jobs that maintain tables of deduplicated reports, edge matches and the latest report per trip."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame

from roadlag.operators.activity import trip_assignments
from roadlag.operators.live import update_timeline
from roadlag.operators.runs import latest_positions
from roadlag.operators.skew import lookup
from roadlag.operators.snapping import (
    partition_edges_by_shape,
    index_edges,
    snap_to_edges,
)
from roadlag.schemas import REPORT, REPORT_KEY
from roadlag.session import cached
from roadlag.storage.layout import Layout, partition_by_hash, partition_by_hour
from roadlag.storage.table import Table
from roadlag.storage.warehouse import Warehouse
from roadlag.streaming.feeds import Batch, Consumer, Feed, Transform
from roadlag.streaming.state import arriving_reports

# Closed validity periods are partitioned by end date. Open periods use a partition value that sorts after all dates.
_OPEN_PARTITION = "open"
_BY_END_DATE = Layout(
    partition="ended",
    expression=f"coalesce(string(date(valid_to)), '{_OPEN_PARTITION}')",
)
_VALIDITY_COLUMNS = {
    "version": "int",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}


def stream_new_reports(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Append the first occurrence of each report to `live_reports`, and return that table."""
    return _log_reports(warehouse, feed, "new_reports", "live_reports")


def stream_snap_positions(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Append each new report to `live_matches` with the nearest edge of its trip's shape, and return that table."""
    with snapper(warehouse) as snap_reports:
        return _log_reports(
            warehouse, feed, "snap_positions", "live_matches", snap_reports
        )


def stream_latest_positions(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Upsert the latest report for each scheduled trip into `live_positions`, seeded from the position history.

    A duplicate that arrives after state eviction cannot supersede the existing row, so this job needs no report log.
    """
    positions_table = warehouse.table(
        "live_positions",
        partition_by_hash("scheduled_trip_id"),
        {**REPORT, "source": "string"},
    )
    positions_table.replace(
        _read_latest_positions(warehouse).selectExpr("*", "'history' AS source"),
        ("history", "first start"),
    )

    def process_batch(batch: Batch) -> None:
        updates = batch.rows.selectExpr(*REPORT, "'feed' AS source", "true AS is_new")
        batch.revise(
            positions_table,
            positions_table.layout.partitions_of(updates),
            lambda existing: latest_positions(
                existing.selectExpr("*", "false AS is_new").unionByName(updates),
                ["is_new"],
            ),
        )

    Consumer(warehouse, "latest_positions", process_batch, arriving_reports).consume(
        feed
    )
    return positions_table.read()


def stream_fleet_timeline(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Maintain `fleet_timeline`, an SCD Type 2 history of each trip's current report; see `fleet_as_of`.

    The table is seeded with the latest historical positions, which have no `valid_from`. Each batch adds closed
    periods and replaces open ones in a single write, so readers always see exactly one open period per trip.
    """
    timeline = _get_timeline_table(warehouse)
    initial_periods = _read_latest_positions(warehouse).selectExpr(
        "*", "1 AS version", "CAST(NULL AS timestamp_ntz) AS valid_to"
    )
    timeline.replace(initial_periods, ("history", "first start"))

    def process_batch(batch: Batch) -> None:
        batch.revise(
            timeline,
            [_OPEN_PARTITION],
            lambda open_periods: update_timeline(open_periods, batch.rows),
        )

    Consumer(warehouse, "fleet_timeline", process_batch, arriving_reports).consume(feed)
    return timeline.read()


def fleet_as_of(warehouse: Warehouse, moment: datetime | None = None) -> DataFrame:
    """Return each trip's report as of `moment` (default: now). Safe to call while the `fleet_timeline` job runs."""
    timeline = _get_timeline_table(warehouse)
    as_of = f"TIMESTAMP_NTZ '{moment}'"
    if moment is None or not timeline.exists():
        return timeline.read([_OPEN_PARTITION])
    periods = timeline.scan().filter(f"ended >= '{moment.date()}'").drop("ended")
    return periods.filter(
        f"(valid_from IS NULL OR valid_from <= {as_of}) AND (valid_to IS NULL OR {as_of} < valid_to)"
    )


@contextmanager
def snapper(warehouse: Warehouse) -> Iterator[Transform]:
    """Cache the trip assignments and edge index, and yield a transform that snaps reports to edges.

    Each batch filters the index to the shapes its trips use, so only those edges are shuffled.
    """
    with (
        cached(trip_assignments(warehouse.read("trips"))) as assignments,
        cached(
            index_edges(partition_edges_by_shape(warehouse.read("matched_ways")))
        ) as edge_index,
    ):

        def snap_reports(reports: DataFrame) -> DataFrame:
            positions = reports.selectExpr(*REPORT_KEY, "deviation", "lon", "lat")
            with_shapes = lookup(positions, assignments, ["scheduled_trip_id"], "left")
            return snap_to_edges(
                with_shapes,
                edge_index.join(
                    with_shapes.select("shape_id").distinct(), "shape_id", "left_semi"
                ),
            )

        yield snap_reports


def _log_reports(
    warehouse: Warehouse,
    feed: Feed,
    job_name: str,
    table_name: str,
    enrich: Transform | None = None,
) -> DataFrame:
    report_log = warehouse.table(table_name, partition_by_hour("datetime"))

    def process_batch(batch: Batch) -> None:
        batch.append_new(report_log, batch.rows, REPORT_KEY, enrich)

    Consumer(warehouse, job_name, process_batch, arriving_reports).consume(feed)
    return report_log.read().drop("batch")


def _read_latest_positions(warehouse: Warehouse) -> DataFrame:
    return latest_positions(
        warehouse.table("bus_position").read_or_empty().select(*REPORT)
    )


def _get_timeline_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "fleet_timeline", _BY_END_DATE, {**REPORT, **_VALIDITY_COLUMNS}
    )
