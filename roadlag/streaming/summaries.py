"""Streaming jobs that incrementally maintain summary tables. Late reports update the affected aggregates.

Each micro-batch rewrites the affected partitions, so the tables can be queried directly at any time.
"""

from pyspark.sql import DataFrame

from roadlag.operators import live
from roadlag.operators.polls import IS_TIMELY
from roadlag.operators.skew import semi_join, anti_join
from roadlag.schemas import EDGE_KEY, REPORT_KEY
from roadlag.storage.layout import (
    partition_by_day,
    partition_by_hash,
    partition_by_hour,
)
from roadlag.storage.warehouse import Warehouse
from roadlag.streaming.feeds import Batch, Consumer, Feed
from roadlag.streaming.reports import snapper
from roadlag.streaming.state import arriving_reports

_EDGE_STATS_SCHEMA = {
    "shape_id": "string",
    "edge_seq_num": "int",
    "n_runs": "bigint",
    "avg_deviation_change": "double",
    "max_deviation_change": "double",
    "tally": "array<struct<deviation_change:double,n_runs:bigint>>",
}
_WINDOW_SCHEMA = {
    "route_short_name": "string",
    "window_start": "timestamp_ntz",
    "n_reports": "bigint",
    "n_vehicles": "bigint",
    "avg_deviation": "double",
    "max_deviation": "double",
}
_SESSION_SCHEMA = {
    "vehicle_id": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "n_reports": "bigint",
    "trips": "array<bigint>",
}


def stream_edge_delays(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Maintain the run count and the mean and maximum deviation change per edge in `live_edge_delays`.

    Each row stores a histogram of the edge's deviation changes so that superseded values can be retracted.
    """
    report_log = warehouse.table(
        "live_edge_delays_reports", partition_by_hour("trip_start_time")
    )
    stats_table = warehouse.table(
        "live_edge_delays", partition_by_hash("shape_id"), _EDGE_STATS_SCHEMA
    )

    def process_batch(batch: Batch) -> None:
        new_reports = batch.append_new(
            report_log, batch.rows, REPORT_KEY, snap_reports
        ).filter("shape_id IS NOT NULL")
        visits = report_log.read(report_log.layout.partitions_of(new_reports)).join(
            new_reports, live.VISIT_KEY, "left_semi"
        )
        deltas = live.compute_histogram_deltas(visits, is_new=f"batch = {batch.number}")

        def apply_deltas(existing: DataFrame) -> DataFrame:
            histograms = existing.selectExpr(*EDGE_KEY, "inline(tally)")
            return live.compute_edge_stats(
                live.merge_histograms(histograms.unionByName(deltas))
            )

        batch.revise(
            stats_table, stats_table.layout.partitions_of(new_reports), apply_deltas
        )

    with snapper(warehouse) as snap_reports:
        Consumer(warehouse, "edge_delays", process_batch, arriving_reports).consume(
            feed
        )
    return stats_table.read().drop("tally")


def stream_route_delay_windows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Maintain delay statistics per route and five-minute event-time window in `live_route_windows`.

    Only reports first seen within an hour of their event time are included.
    """
    report_log = warehouse.table(
        "live_route_windows_reports", partition_by_hour("datetime")
    )
    windows_table = warehouse.table(
        "live_route_windows", partition_by_hour("window_start"), _WINDOW_SCHEMA
    )

    def process_batch(batch: Batch) -> None:
        new_reports = batch.append_new(
            report_log, batch.rows, REPORT_KEY, live.with_window_start
        ).filter(IS_TIMELY)
        hours = report_log.layout.partitions_of(new_reports)
        updates = live.aggregate_route_delay_windows(
            semi_join(
                report_log.read(hours).filter(IS_TIMELY), new_reports, live.WINDOW_KEY
            )
        )
        batch.revise(
            windows_table,
            hours,
            lambda existing: anti_join(
                existing, new_reports, live.WINDOW_KEY
            ).unionByName(updates),
        )

    Consumer(warehouse, "route_delay_windows", process_batch, arriving_reports).consume(
        feed
    )
    return windows_table.read()


def stream_vehicle_sessions(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Sessionize each vehicle's reports by inactivity gap and maintain the result in `live_vehicle_sessions`.

    Only reports first seen within an hour of their event time are included. The table also contains
    open sessions, and a late report may start, extend or merge sessions.
    """
    report_log = warehouse.table(
        "live_vehicle_sessions_reports", partition_by_hour("datetime")
    )
    sessions_table = warehouse.table(
        "live_vehicle_sessions", partition_by_day("ended_at"), _SESSION_SCHEMA
    )

    def process_batch(batch: Batch) -> None:
        new_reports = batch.append_new(report_log, batch.rows, REPORT_KEY).filter(
            IS_TIMELY
        )
        min_end_date = new_reports.selectExpr(
            f"string(date(min(datetime) - INTERVAL {live.SESSION_GAP_SECONDS} SECONDS))"
        ).first()[0]
        days = [
            day
            for day in sessions_table.partitions()
            if min_end_date and day >= min_end_date
        ]
        batch.revise(
            sessions_table,
            days,
            lambda existing: live.merge_sessions(
                existing.unionByName(live.build_partial_sessions(new_reports))
            ),
        )

    Consumer(warehouse, "vehicle_sessions", process_batch, arriving_reports).consume(
        feed
    )
    return sessions_table.read().selectExpr(
        "* EXCEPT (trips)", "bigint(size(trips)) AS n_trips"
    )
