"""Run one job on a warehouse: `python -m roadlag --warehouse FOLDER JOB [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from roadlag.functions.clock import TimeWindow
from roadlag.operators import map_matching, models, roads, shapes, simplify, tiles
from roadlag.plans import (
    exports,
    feed,
    indexing,
    learning,
    loading,
    matching,
    network,
    publishing,
    reports,
    upkeep,
)
from roadlag.queries.catalogue import QUERIES
from roadlag.session import build_session
from roadlag.sources.responses import read_response_files
from roadlag.sources.schedule import read_bundle_files
from roadlag.sources.shapefile import read_extract_files
from roadlag.storage.table import Table
from roadlag.storage.warehouse import Warehouse
from roadlag.streaming import ingest, summaries
from roadlag.streaming import reports as live_reports
from roadlag.streaming.feeds import LiveFeed, Replay

# An ArgumentSpec adds options to a job's parser and returns a resolver that builds the job's argument from them.
ArgumentResolver = Callable[[Warehouse, argparse.Namespace], object]
ArgumentSpec = Callable[[argparse.ArgumentParser], ArgumentResolver]


def _option(flag: str, **kwargs: object) -> ArgumentSpec:
    def register(parser: argparse.ArgumentParser) -> ArgumentResolver:
        name = parser.add_argument(flag, **kwargs).dest
        return lambda _, args: getattr(args, name)

    return register


def _float_option(flag: str, default: float, help_text: str) -> ArgumentSpec:
    return _option(
        flag, type=float, default=default, help=f"{help_text} (default {default})"
    )


def _raw_files_argument(
    table: str,
    read_folder: Callable[[SparkSession, str], DataFrame],
    needed: bool = True,
) -> ArgumentSpec:
    read_table = Table.read if needed else Table.read_or_empty

    def register(parser: argparse.ArgumentParser) -> ArgumentResolver:
        parser.add_argument(
            "--folder",
            help=f"read the files of this folder instead of the table {table}",
        )
        return lambda warehouse, args: (
            read_folder(warehouse.spark, args.folder)
            if args.folder
            else read_table(warehouse.table(table))
        )

    return register


def _add_snapshots_argument(_: argparse.ArgumentParser) -> ArgumentResolver:
    return lambda warehouse, _: warehouse.read("feed_snapshots")


def _add_window_arguments(parser: argparse.ArgumentParser) -> ArgumentResolver:
    for flag in ("--start", "--end"):
        parser.add_argument(
            flag,
            type=datetime.fromisoformat,
            required=True,
            help="local time, inclusive",
        )
    return lambda _, args: TimeWindow(args.start, args.end)


def _add_feed_arguments(parser: argparse.ArgumentParser) -> ArgumentResolver:
    parser.add_argument(
        "--folder",
        help="watch this landing folder instead of replaying the table feed_snapshots",
    )
    parser.add_argument(
        "--format", default=LiveFeed.file_format, help="raw (default), parquet or json"
    )
    parser.add_argument(
        "--interval",
        type=float,
        default=LiveFeed.interval_seconds,
        help="seconds (default 5)",
    )
    parser.add_argument(
        "--duration",
        type=float,
        default=LiveFeed.duration_minutes,
        help="minutes (default 60)",
    )
    return lambda warehouse, args: (
        LiveFeed(args.folder, args.format, args.interval, args.duration)
        if args.folder
        else Replay(warehouse.read("feed_snapshots"))
    )


def _run_query(warehouse: Warehouse, name: str, day: date | None) -> DataFrame:
    """Run a predefined query on the warehouse and write the result to the table `query_<name>`."""
    query = QUERIES[name]
    data_dir = str(warehouse.folder)
    if day and "day" not in inspect.signature(query).parameters:
        raise SystemExit(f"{name} covers all days and takes no --day")
    result_df = (
        query(warehouse.spark, data_dir, day)
        if day
        else query(warehouse.spark, data_dir)
    )
    return warehouse.table(f"query_{name}").replace(result_df)


def _print_paths(warehouse: Warehouse, name: str, unused: bool) -> None:
    """Print the current data paths of a table or export."""
    table = warehouse.table(name)
    for path in table.unused_paths() if unused else table.paths():
        print(path)


_BUNDLES = _raw_files_argument("gtfs_files", read_bundle_files)
_EXTRACTS = _raw_files_argument("road_files", read_extract_files)
_RESPONSES = _raw_files_argument("match_responses", read_response_files)
_OPTIONAL_RESPONSES = _raw_files_argument(
    "match_responses", read_response_files, needed=False
)
_DAY = _option("--day", type=date.fromisoformat, required=True)
_ROUTE = _option("--route", help="only this route_id")
_WAY = _option("--way", type=int, help="only this way_id")
_LAYER = _option("layer", choices=list(tiles.LAYERS))
_RADIUS = _float_option(
    "--radius", roads.SEARCH_METRES, "metres within which a report finds its edge"
)
_LINE_DISTANCES = (
    _float_option(
        "--stop-distance",
        shapes.STOP_METRES,
        "metres around a stop within which shape points are dropped",
    ),
    _float_option(
        "--tolerance",
        simplify.TOLERANCE_METRES,
        "metres that a simplified line may stray",
    ),
)

JOBS: dict[str, tuple[Callable, *tuple[ArgumentSpec, ...]]] = {
    "load-schedule": (loading.load_schedule_bundles, _BUNDLES),
    "activate-schedule": (loading.activate_schedule_bundle, _option("bundle_id")),
    "enforce-keys": (
        loading.enforce_schedule_keys,
        _option("--bundle", help="only this bundle_id"),
    ),
    "expand-timetable": (reports.expand_timetable,),
    "load-roads": (loading.load_road_extracts, _EXTRACTS),
    "merge-roads": (loading.merge_road_extracts, _EXTRACTS),
    "update-roads": (upkeep.apply_road_update, _EXTRACTS),
    "load-responses": (loading.load_match_responses, _RESPONSES),
    "refresh-edges": (loading.refresh_matched_edges, _RESPONSES),
    "build-index": (indexing.build_spatial_index,),
    "in-box": (
        indexing.look_up_box,
        _LAYER,
        _option("box", type=float, nargs=4, help="west, south, east, north"),
    ),
    "near": (
        indexing.look_up_radius,
        _LAYER,
        _option("centre", type=float, nargs=2, help="lon, lat"),
        _float_option("--radius", roads.SEARCH_METRES, "metres"),
    ),
    "prepare-lines": (network.prepare_shape_lines, *_LINE_DISTANCES),
    "request-matches": (
        network.request_shape_matches,
        _add_window_arguments,
        _option("--quota", type=int),
    ),
    "match-shapes": (network.match_shapes_to_roads,),
    "label-edges": (network.label_edge_ranges,),
    "prepare-network": (network.prepare_route_network, _OPTIONAL_RESPONSES),
    "ingest": (ingest.ingest_position_feed, _add_feed_arguments),
    "register-runs": (feed.register_runs, _add_snapshots_argument),
    "quarantine": (feed.quarantine_feed_entries, _add_snapshots_argument),
    "match-positions": (
        matching.match_positions,
        _add_window_arguments,
        _ROUTE,
        _RADIUS,
    ),
    "rematch-late": (matching.rematch_late_reports, _RADIUS),
    "calibrate": (
        upkeep.calibrate_regions,
        _add_window_arguments,
        *_LINE_DISTANCES,
        _RADIUS,
    ),
    "backfill-ranges": (matching.backfill_way_ranges,),
    "match-runs": (
        matching.match_runs_to_roads,
        _add_window_arguments,
        _float_option(
            "--min-detour",
            map_matching.MIN_DETOUR_REPORTS,
            "stray reports in a row that make a detour",
        ),
    ),
    "detour-hotspots": (reports.publish_detour_hotspots, _add_window_arguments),
    "headways": (reports.publish_daily_headways, _DAY),
    "stop-arrivals": (reports.publish_stop_arrivals,),
    "journey-times": (reports.publish_journey_times,),
    "way-hotspots": (reports.publish_way_hotspots, _add_window_arguments),
    "edge-hotspots": (reports.publish_edge_hotspots,),
    "trip-way-delay": (reports.publish_trip_way_delay,),
    "match-segments": (reports.publish_match_segments,),
    "daily-report": (
        reports.daily_delay_report,
        _OPTIONAL_RESPONSES,
        _DAY,
        _add_window_arguments,
    ),
    "publish-tables": (
        publishing.publish_result_tables,
        _option("database"),
        _option("folder", help="where the tables' files and the catalog script go"),
        _add_window_arguments,
        _option(
            "--days", type=date.fromisoformat, nargs="+", help="replace only these days"
        ),
    ),
    "export-positions": (
        exports.export_position_slice,
        _add_window_arguments,
        _option("--mode", choices=["append", "replace"], default="replace"),
    ),
    "export-steps": (exports.export_match_steps, _RESPONSES),
    "export-bus-streets": (exports.export_bus_streets,),
    "export-central-streets": (
        exports.export_central_streets,
        _option(
            "--centre",
            type=float,
            nargs=2,
            metavar=("LON", "LAT"),
            default=exports.CITY_CENTRE,
        ),
        _option("--count", type=int, default=exports.LAYER_STREET_LIMIT),
    ),
    "export-routes": (exports.export_route_layers, _ROUTE),
    "export-punctuality": (exports.export_punctuality_layer,),
    "export-trajectories": (
        exports.export_road_trajectories,
        _add_window_arguments,
        _WAY,
    ),
    "export-animation": (
        exports.export_road_animation,
        _add_window_arguments,
        _WAY,
        _option("--street", help="only this name"),
    ),
    "fit-edge-model": (learning.fit_edge_delay_model,),
    "train-forecast": (
        learning.train_run_forecast,
        _DAY,
        _float_option(
            "--max-change",
            models.MAX_RUN_CHANGE,
            "minutes that a run can plausibly gain or lose",
        ),
        _float_option(
            "--max-minutes",
            models.MAX_TRIP_MINUTES,
            "minutes that a trip can plausibly take",
        ),
    ),
    "forecast": (learning.publish_run_forecasts, _DAY),
    "cluster-ways": (learning.cluster_way_delay_profiles,),
    "stream-polls": (ingest.stream_poll_stats, _add_feed_arguments),
    "stream-reports": (live_reports.stream_new_reports, _add_feed_arguments),
    "stream-latest": (live_reports.stream_latest_positions, _add_feed_arguments),
    "stream-timeline": (live_reports.stream_fleet_timeline, _add_feed_arguments),
    "fleet": (
        live_reports.fleet_as_of,
        _option("--at", type=datetime.fromisoformat, help="local time (default now)"),
    ),
    "stream-snap": (live_reports.stream_snap_positions, _add_feed_arguments),
    "stream-edge-delays": (summaries.stream_edge_delays, _add_feed_arguments),
    "stream-route-windows": (summaries.stream_route_delay_windows, _add_feed_arguments),
    "stream-sessions": (summaries.stream_vehicle_sessions, _add_feed_arguments),
    "query": (
        _run_query,
        _option(
            "name",
            choices=sorted(QUERIES),
            metavar="NAME",
            help="one of the questions below",
        ),
        _option(
            "--day",
            type=date.fromisoformat,
            help="for the questions about one service day",
        ),
    ),
    "repack-history": (upkeep.repack_history, _add_window_arguments),
    "paths": (
        _print_paths,
        _option("table"),
        _option("--unused", action="store_true", help="list old files instead"),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="roadlag", description="Find the stretches of road where buses lose time."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that jobs keep their tables in"
    )
    parser.add_argument(
        "--source",
        help="a read-only folder of <table>.parquet, or another warehouse, to start from",
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit or Spark's settings",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="rows of the result to print (default 10)",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, (job, *arg_specs) in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.formatter_class = argparse.RawDescriptionHelpFormatter
        job_parser.set_defaults(
            job=job, readers=[arg_spec(job_parser) for arg_spec in arg_specs]
        )
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roadlag").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(args.master), args.warehouse, args.source)
    result = args.job(
        warehouse, *(resolve(warehouse, args) for resolve in args.readers)
    )
    if result is not None and args.show:
        result.show(args.show)
