"""Jobs that map-match position reports to roads and maintain the match table."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from roadlag.functions import real
from roadlag.functions.clock import TimeWindow
from roadlag.operators import map_matching
from roadlag.operators.activity import late_reports, pending_runs
from roadlag.operators.edges import with_way_ranges
from roadlag.operators.roads import SEARCH_METRES
from roadlag.operators.runs import compute_run_spans
from roadlag.operators.shapes import compute_shape_lengths
from roadlag.operators.snapping import RunNetwork, match_reports, build_run_network
from roadlag.plans.indexing import get_or_build_index
from roadlag.plans.network import get_current_ranges, with_scale
from roadlag.session import run_concurrently
from roadlag.storage.paths import materialize
from roadlag.storage.warehouse import Warehouse, upsert


def find_pending_runs(
    warehouse: Warehouse, window: TimeWindow, route_id: str | None = None
) -> DataFrame:
    """Return the runs that have reports in `window` but no matches yet.

    Runs are checked against `matched_runs`. The match table is read only to rebuild that index when it is stale.
    """
    matched_runs = warehouse.table("matched_runs")
    source_state = warehouse.state_of("bus_position_match")
    if not matched_runs.holds(source_state):
        matched_runs.replace(
            compute_run_spans(warehouse.table("bus_position_match").read_or_empty()),
            source_state,
        )
    runs = pending_runs(
        warehouse.read("bus_position", window),
        matched_runs.read(),
        warehouse.read("trips"),
        route_id,
    )
    return materialize(runs, "pending-runs")


def load_run_network(warehouse: Warehouse, runs: DataFrame) -> RunNetwork:
    """Load the network needed to match these runs, restricted to the shapes they use."""
    shape_ids = runs.select("shape_id").distinct()
    return build_run_network(
        runs,
        with_scale(
            warehouse,
            warehouse.read("matched_ways").join(shape_ids, "shape_id", "left_semi"),
        ),
        get_current_ranges(warehouse, shape_ids),
        compute_shape_lengths(
            warehouse.table("shapes")
            .read_or_empty()
            .join(shape_ids, "shape_id", "left_semi")
        ),
    )


def match_runs(
    warehouse: Warehouse,
    reports: DataFrame,
    runs: DataFrame | RunNetwork,
    radius_metres: float | list[float],
) -> DataFrame:
    """Return the matches for these runs. Given a list of radii, return matches for each, with its index as `trial`."""
    network = (
        runs if isinstance(runs, RunNetwork) else load_run_network(warehouse, runs)
    )
    if isinstance(radius_metres, list):
        return match_reports(
            reports, network, [f"{real(metres)} * mrad" for metres in radius_metres]
        )
    return match_reports(reports, network, f"{real(radius_metres)} * mrad")


def match_positions(
    warehouse: Warehouse,
    window: TimeWindow,
    route_id: str | None = None,
    radius_metres: float = SEARCH_METRES,
    pending: RunNetwork | None = None,
) -> DataFrame:
    """Match the reports in `window` for unmatched runs, then append and return the new matches.

    All runs are committed atomically, so a failure leaves none partially matched and reruns are idempotent. Only
    their shapes are indexed. Pass `pending` to reuse a `load_run_network` result built from `find_pending_runs`.
    """
    match_table = warehouse.table("bus_position_match")
    matched_runs = warehouse.table("matched_runs")
    pending = pending or load_run_network(
        warehouse, find_pending_runs(warehouse, window, route_id)
    )
    was_current = matched_runs.holds(warehouse.state_of("bus_position_match"))
    new_matches = match_table.append(
        match_runs(
            warehouse, warehouse.read("bus_position", window), pending, radius_metres
        )
    )
    if was_current:
        # Every pending run now has matches. For a single-day window its span is known without reading them back.
        day, *later_days = window.days()
        run_dates = pending.runs.filter("run_id IS NOT NULL").selectExpr(
            "run_id", f"DATE '{day}' AS datetime"
        )
        matched_runs.append(
            compute_run_spans(new_matches if later_days else run_dates),
            warehouse.state_of("bus_position_match"),
        )
    return new_matches


def get_run_dates(warehouse: Warehouse, first: date, last: date) -> list[date]:
    """Return all dates with matches for runs whose span overlaps the range `first` to `last`, inclusive.

    `matched_runs` indexes the run spans. It is appended to one day at a time, so Spark can use file statistics for
    data skipping. It is rebuilt from the match table only if a job has left it stale.
    """
    matched_runs = warehouse.table("matched_runs")
    source_state = warehouse.state_of("bus_position_match")
    if not matched_runs.holds(source_state):
        matched_runs.replace(
            compute_run_spans(
                warehouse.read("bus_position_match")
            ).sortWithinPartitions("first_day"),
            source_state,
        )
    overlapping_runs = matched_runs.read().filter(
        f"first_day <= DATE '{last}' AND last_day >= DATE '{first}'"
    )
    return sorted(
        overlapping_runs.selectExpr("explode(days) AS day")
        .selectExpr("collect_set(day)")
        .first()[0]
    )


@contextmanager
def keeping_spans(
    warehouse: Warehouse, rematched: DataFrame | None = None
) -> Iterator[None]:
    """Keep `matched_runs` in sync across a block that changes match timestamps only for runs in `rematched`."""
    matched_runs = warehouse.table("matched_runs")
    was_current = matched_runs.holds(warehouse.state_of("bus_position_match"))
    yield
    if was_current and rematched:
        upsert(
            matched_runs,
            compute_run_spans(rematched),
            ["run_id"],
            once=warehouse.state_of("bus_position_match"),
        )
    elif was_current:
        matched_runs.confirm(warehouse.state_of("bus_position_match"))


def rematch_late_reports(
    warehouse: Warehouse, radius_metres: float = SEARCH_METRES
) -> DataFrame:
    """Recompute and replace the matches of runs with late-arriving reports; return the late reports' matches.

    Only the affected date partitions are rewritten. Way ranges and progress are populated where the
    warehouse has the corresponding roads and shapes.
    """
    match_table = warehouse.table("bus_position_match")
    existing_matches = match_table.read()
    reports = warehouse.read("bus_position")
    late_records = materialize(
        late_reports(reports, existing_matches, warehouse.read("trips")), "late-reports"
    )
    affected_runs = late_records.drop("datetime").distinct()
    new_matches = materialize(
        match_runs(warehouse, reports, affected_runs, radius_metres), "matches"
    )
    if not late_records.isEmpty():
        timestamps = (
            existing_matches.join(affected_runs, "run_id", "left_semi")
            .select("datetime")
            .unionByName(new_matches.select("datetime"))
        )
        with keeping_spans(warehouse, new_matches):
            upsert(
                match_table,
                new_matches,
                ["run_id"],
                outdated=late_records,
                only=match_table.layout.partitions_of(timestamps),
            )
    return new_matches.join(late_records, ["run_id", "datetime"], "left_semi")


def backfill_way_ranges(warehouse: Warehouse) -> DataFrame:
    """Rewrite `bus_position_match` with the current way range of every row's edge, and return it."""
    match_table = warehouse.table("bus_position_match")
    with keeping_spans(warehouse):
        return match_table.replace(
            with_way_ranges(match_table.read(), get_current_ranges(warehouse))
        )


def match_runs_to_roads(
    warehouse: Warehouse,
    window: TimeWindow | None = None,
    min_detour_reports: int = map_matching.MIN_DETOUR_REPORTS,
) -> DataFrame:
    """Map-match detours, and runs without a matched shape, directly to the road network; overwrite `run_paths`.

    Returns one row per edge of each track. entered_at is the time of the first report on or after the edge.
    Fewer than `min_detour_reports` consecutive off-route GPS fixes count as noise, as does a run with a single fix.
    These fixes are logged to `unmatched_strays`. Only the `road_index` partitions covering the tracks are read.
    """
    track_key = map_matching.TRACK_KEY
    reports = warehouse.read("bus_position", window)
    edges = warehouse.table("matched_ways").read_or_empty()
    tracks = map_matching.find_unmatched_tracks(
        reports, warehouse.read("trips"), edges, min_detour_reports
    )
    tracks, road_index = run_concurrently(
        warehouse.spark,
        lambda: materialize(tracks, "tracks"),
        lambda: get_or_build_index(warehouse, "road"),
    )
    points = tracks.filter("NOT is_noise")
    noise = tracks.filter("is_noise AND is_stray")
    warehouse.table("unmatched_strays").replace(
        noise.select("run_id", "datetime", "lon", "lat", "reason")
    )
    transitions = map_matching.match_traces(
        points, road_index.drop("name", "type"), track_key, map_matching.TRACK_SETTINGS
    )
    paths = map_matching.with_entry_times(
        map_matching.build_path_edges(transitions, track_key), points, track_key
    )
    return warehouse.table("run_paths").replace(paths)
