"""Queries over the position feed. Streaming queries replay the archived feed and return their final output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadlag.operators import polls
from roadlag.operators.runs import latest_positions, extract_runs
from roadlag.plans import feed
from roadlag.schemas import EDGE_KEY, POLL_KEY, REPORT_KEY
from roadlag.sources.feed import (
    deduplicate_snapshots,
    parse_snapshots,
    parse_distinct_snapshots,
)
from roadlag.storage.paths import materialize
from roadlag.storage.warehouse import Warehouse
from roadlag.streaming import ingest, reports, summaries
from roadlag.streaming.feeds import Feed, Replay


def parse_position_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all distinct fleet snapshots into typed entries."""
    return parse_distinct_snapshots(
        Warehouse.scratch(spark, data_dir).read("feed_snapshots")
    )


def new_reports_by_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that were not in the previous snapshot of the same feed."""
    read = Warehouse.scratch(spark, data_dir).read
    entry_cols = [
        *POLL_KEY,
        "entry_num",
        *polls.REPORT_DEDUP_KEY,
        "deviation",
        "lat",
        "lon",
    ]
    entries = parse_snapshots(deduplicate_snapshots(read("feed_snapshots"))).selectExpr(
        *entry_cols, "is_usable"
    )
    initial_positions = latest_positions(extract_runs(read("bus_position")))
    return polls.find_new_entries(
        materialize(entries, "entries"), initial_positions
    ).selectExpr(*entry_cols)


def quarantine_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid snapshots and entries, and return them with the rejection reason."""
    warehouse = Warehouse.scratch(spark, data_dir)
    quarantined = feed.quarantine_feed_entries(
        warehouse, warehouse.read("feed_snapshots")
    )
    return quarantined.selectExpr(*POLL_KEY, "entry_num", "vehicle_id", "reason")


def register_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's runs into the run registry and return the updated registry."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return feed.register_runs(warehouse, warehouse.read("feed_snapshots"))


def ingest_position_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that streaming ingestion appends to the position history."""
    return _replay_feed(ingest.ingest_position_feed, spark, data_dir).selectExpr(
        "* EXCEPT (run_id, the_geom)", "run_id"
    )


def stream_poll_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of fetched, new and stale entries per poll."""
    return _replay_feed(ingest.stream_poll_stats, spark, data_dir).drop("is_late")


def stream_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's reports, keeping the first occurrence of each."""
    return _replay_feed(reports.stream_new_reports, spark, data_dir)


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position of each scheduled trip across the history and the feed."""
    return _replay_feed(reports.stream_latest_positions, spark, data_dir).selectExpr(
        *REPORT_KEY, "deviation", "lat", "lon", "route_short_name", "source"
    )


def stream_fleet_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled trip's report history, with a validity interval for each version."""
    trip_col, *report_cols = [
        *REPORT_KEY,
        "deviation",
        "lat",
        "lon",
        "route_short_name",
    ]
    timeline = _replay_feed(reports.stream_fleet_timeline, spark, data_dir)
    return timeline.select(trip_col, "version", "valid_from", "valid_to", *report_cols)


def stream_snap_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each feed report to the nearest stored edge of its route."""
    return _replay_feed(reports.stream_snap_positions, spark, data_dir).selectExpr(
        *REPORT_KEY, "deviation", "route_id", *EDGE_KEY, "way_id", "dist_meters"
    )


def stream_edge_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay change per edge, computed from the feed."""
    return _replay_feed(summaries.stream_edge_delays, spark, data_dir)


def stream_route_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay per route over five-minute windows."""
    return _replay_feed(summaries.stream_route_delay_windows, spark, data_dir)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's sessions of continuous reporting."""
    return _replay_feed(summaries.stream_vehicle_sessions, spark, data_dir)


def _replay_feed(
    job: Callable[[Warehouse, Feed], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, data_dir)
    return job(warehouse, Replay(warehouse.read("feed_snapshots")))
