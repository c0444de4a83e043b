"""Jobs that publish reports on delays and on planned and operated service."""

from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from roadlag.functions.clock import TimeWindow
from roadlag.functions.geometry import point
from roadlag.operators import arrivals, delay, hotspots, strays, timetable
from roadlag.operators.headways import with_headways
from roadlag.operators.layers import to_line_features
from roadlag.operators.roads import road_segments
from roadlag.plans.loading import load_match_responses
from roadlag.plans.matching import keeping_spans, match_positions, match_runs_to_roads
from roadlag.plans.network import get_current_ranges, store_ranges
from roadlag.schemas import RANGE_KEY
from roadlag.storage.paths import materialize
from roadlag.storage.warehouse import TEXT_LINES, Warehouse, upsert

EVENING_RUSH = (time(17, 0), time(19, 0))


def publish_way_hotspots(warehouse: Warehouse, window: TimeWindow) -> DataFrame:
    """Overwrite `way_delay_changes` and `way_hotspots` (largest average delay first) from the matches in `window`."""
    changes = delay.way_delay_changes(
        warehouse.read("bus_position_match", window), get_current_ranges(warehouse)
    )
    hotspots_df = hotspots.way_hotspots(
        warehouse.table("way_delay_changes").replace(changes), warehouse.read("roads")
    )
    return warehouse.table("way_hotspots").replace(
        hotspots_df.orderBy(desc("avg_deviation_change"), *RANGE_KEY)
    )


def publish_edge_hotspots(warehouse: Warehouse) -> DataFrame:
    """Overwrite `edge_delay_changes` and `edge_hotspots` from all stored matches."""
    changes = delay.edge_delay_changes(warehouse.read("bus_position_match"))
    stored_changes = warehouse.table("edge_delay_changes").replace(changes)
    return warehouse.table("edge_hotspots").replace(
        hotspots.find_edge_hotspots(stored_changes, warehouse.read("matched_ways"))
    )


def publish_trip_way_delay(warehouse: Warehouse) -> DataFrame:
    """Overwrite `trip_way_delay` with the delay change per scheduled trip, way and day."""
    input_dfs = (
        warehouse.read(name)
        for name in ("bus_position_match", "trip_run_vehicle", "matched_ways")
    )
    return warehouse.table("trip_way_delay").replace(delay.trip_way_delay(*input_dfs))


def publish_match_segments(warehouse: Warehouse) -> DataFrame:
    """Overwrite `match_segments` with one row per match and road segment in its way range, for map rendering."""
    line_expr = f"if(next_point_num IS NULL, NULL, array({point('lon', 'lat')}, {point('next_lon', 'next_lat')}))"
    segments = road_segments(warehouse.read("roads")).selectExpr(
        "way_id", "line_num", "point_num", f"{line_expr} AS the_geom"
    )
    match_segments = delay.expand_to_segments(
        warehouse.read("bus_position_match"), get_current_ranges(warehouse), segments
    )
    return warehouse.table("match_segments").replace(match_segments)


def publish_daily_headways(warehouse: Warehouse, day: date) -> DataFrame:
    """Add the headway to the preceding bus to each match on `day`, then upsert and return the updated rows."""
    matches = warehouse.read("bus_position_match", TimeWindow.of_day(day))
    updated_matches = materialize(
        with_headways(matches, warehouse.read("matched_ways")), "headways"
    )
    with keeping_spans(warehouse):
        upsert(
            warehouse.table("bus_position_match"),
            updated_matches,
            ["run_id", "datetime"],
            only=[day],
        )
    return updated_matches


def publish_stop_arrivals(warehouse: Warehouse) -> DataFrame:
    """Overwrite `stop_arrivals` with each run's arrival time and delay at each stop along its shape."""
    segments = materialize(
        arrivals.measured_segments(warehouse.read("matched_ways")), "segments"
    )
    served_stops = arrivals.served_stops(warehouse.read("stops"), segments)
    arrivals_df = arrivals.stop_arrivals(
        *map(warehouse.read, ("bus_position_match", "bus_position")),
        segments,
        served_stops,
    )
    return warehouse.table("stop_arrivals").replace(arrivals_df)


def publish_journey_times(warehouse: Warehouse) -> DataFrame:
    """Overwrite `stop_arrivals`, then `journey_times` with the typical and high-end travel time per pair of stops."""
    return warehouse.table("journey_times").replace(
        arrivals.journey_times(publish_stop_arrivals(warehouse))
    )


def publish_detour_hotspots(
    warehouse: Warehouse, window: TimeWindow | None = None
) -> DataFrame:
    """Map-match off-route traces and overwrite `detour_hotspots` with the roads most used by detours."""
    input_dfs = map(warehouse.read, ("trips", "matched_ways", "roads"))
    paths = match_runs_to_roads(warehouse, window)
    reports = warehouse.read("bus_position", window)
    return warehouse.table("detour_hotspots").replace(
        strays.rank_detour_hotspots(paths, reports, *input_dfs)
    )


def expand_timetable(warehouse: Warehouse) -> DataFrame:
    """Overwrite `departures` with all loaded schedules expanded by date, and return totals per route and day."""
    trips, stop_times, frequencies, *calendars = (
        warehouse.read(f"schedule_{name}")
        for name in ("trips", "stop_times", "frequencies", "calendar", "calendar_dates")
    )
    departures = timetable.expand_departures_by_date(
        trips,
        timetable.build_trip_departures(stop_times, frequencies),
        timetable.expand_service_dates(*calendars),
    )
    return timetable.summarise_planned_service(
        warehouse.table("departures").replace(departures)
    )


def daily_delay_report(
    warehouse: Warehouse, responses: DataFrame, day: date, window: TimeWindow
) -> DataFrame:
    """Load new edges, match the day's pending runs, and publish the hotspots in `window` as a table and as GeoJSON."""
    load_match_responses(warehouse, responses)
    store_ranges(warehouse)
    match_positions(warehouse, TimeWindow.of_day(day))
    hotspots_df = publish_way_hotspots(warehouse, window)
    warehouse.table("way_hotspots_geojson", TEXT_LINES).replace(
        to_line_features(hotspots_df)
    )
    return hotspots_df
