"""Jobs that export CSV and GeoJSON for analysis and mapping. Use `Table.paths` to locate the current files."""

from typing import Literal

from pyspark.sql import DataFrame

from roadlag.functions.clock import TimeWindow
from roadlag.operators import layers
from roadlag.operators.punctuality import compute_segment_punctuality
from roadlag.operators.roads import filter_bus_streets
from roadlag.operators.shapes import build_shape_lines
from roadlag.plans.matching import get_run_dates
from roadlag.plans.network import get_current_ranges
from roadlag.schemas import REPORT
from roadlag.sources.responses import parse_match_steps
from roadlag.storage.layout import Layout
from roadlag.storage.table import Table
from roadlag.storage.warehouse import CSV, TEXT_LINES, Warehouse, csv_partitioned_by

# Default map centre (lon, lat) and the maximum number of surrounding streets in a map layer.
CITY_CENTRE = (-77.036432, 38.907279)
LAYER_STREET_LIMIT = 9000


def export_position_slice(
    warehouse: Warehouse,
    window: TimeWindow,
    mode: Literal["append", "replace"] = "replace",
) -> DataFrame:
    """Write the reports in `window` to `position_slice` and `position_slice_csv`; return the rows read back from CSV."""
    write = {"append": Table.append, "replace": Table.replace}[mode]
    reports = warehouse.read("bus_position", window).selectExpr("run_id", *REPORT)
    stored = write(warehouse.table("position_slice"), reports)
    return write(warehouse.table("position_slice_csv", CSV), stored)


def export_match_steps(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Write the responses' steps to `match_steps_csv`, partitioned by shape; return the rows read back from CSV."""
    return warehouse.table("match_steps_csv", csv_partitioned_by("shape_id")).replace(
        parse_match_steps(responses)
    )


def export_bus_streets(warehouse: Warehouse) -> DataFrame:
    """Write every road that buses use to `bus_layer`, and to `bus_layer_geojson` as newline-delimited GeoJSON."""
    streets = _publish_bus_streets(warehouse)
    warehouse.table("bus_layer_geojson", TEXT_LINES).replace(
        streets.selectExpr(f"{layers.ROAD_FEATURE} AS value")
    )
    return streets


def export_central_streets(
    warehouse: Warehouse,
    centre: tuple[float, float] = CITY_CENTRE,
    count: int = LAYER_STREET_LIMIT,
) -> DataFrame:
    """Write the `count` bus streets nearest `centre` to `central_streets` and to a single FeatureCollection file."""
    nearest_streets = layers.find_nearest_roads(
        _publish_bus_streets(warehouse), *centre, count
    )
    stored = warehouse.table("central_streets").replace(nearest_streets)
    collection = layers.to_feature_collection(stored, layers.ROAD_FEATURE)
    warehouse.table(
        "central_streets_geojson", Layout("text", file_name="streets.geojson")
    ).replace(collection)
    return stored


def export_route_layers(warehouse: Warehouse, route_id: str | None = None) -> DataFrame:
    """Write planned, matched and reported route lines to `route_layers` and GeoJSON, optionally for one route."""
    trips = warehouse.read("trips")
    route_lines = layers.build_route_layers(
        trips if route_id is None else trips.filter(trips.route_id == route_id),
        build_shape_lines(warehouse.read("shapes")),
        warehouse.read("matched_ways"),
        warehouse.read("bus_position"),
    )
    stored = warehouse.table("route_layers").replace(route_lines)
    warehouse.table("route_layers_geojson", TEXT_LINES).replace(
        layers.to_route_features(stored)
    )
    return stored


def export_punctuality_layer(warehouse: Warehouse) -> DataFrame:
    """Write on-time performance per directed way range to `segment_punctuality` and GeoJSON."""
    punctuality = compute_segment_punctuality(
        warehouse.read("bus_position_match"),
        get_current_ranges(warehouse),
        warehouse.read("roads"),
    )
    stored = warehouse.table("segment_punctuality").replace(punctuality)
    warehouse.table("segment_punctuality_geojson", TEXT_LINES).replace(
        layers.to_line_features(stored)
    )
    return stored


def export_road_animation(
    warehouse: Warehouse,
    window: TimeWindow,
    way_id: int | None = None,
    street: str | None = None,
) -> DataFrame:
    """Write bus positions at five-second intervals to `road_animation` and GeoJSON, optionally for one road.

    Reads only the partitions for the dates of runs that overlap the window.
    """
    days = get_run_dates(warehouse, window.start.date(), window.end.date())
    hours = [hour for day in days for hour in TimeWindow.of_day(day).hours()]
    matches = warehouse.table("bus_position_match").read(days)
    reports = warehouse.table("bus_position").read(hours)
    frames = layers.build_animation_frames(
        matches, reports, warehouse.read("roads"), window
    )
    for column, filter_value in (("way_id", way_id), ("name", street)):
        frames = (
            frames
            if filter_value is None
            else frames.filter(frames[column] == filter_value)
        )
    stored = warehouse.table("road_animation").replace(frames)
    warehouse.table("road_animation_geojson", TEXT_LINES).replace(
        layers.to_point_features(stored)
    )
    return stored


def export_road_trajectories(
    warehouse: Warehouse, window: TimeWindow, way_id: int | None = None
) -> DataFrame:
    """Write each run's trajectory in `window` to `road_trajectories` and GeoJSON, optionally for one road."""
    matches = warehouse.read("bus_position_match", window)
    trajectories = layers.build_road_trajectories(
        matches if way_id is None else matches.filter(matches.way_id == way_id),
        warehouse.read("bus_position", window),
    )
    stored = warehouse.table("road_trajectories").replace(trajectories)
    warehouse.table("road_trajectories_geojson", TEXT_LINES).replace(
        layers.to_line_features(stored)
    )
    return stored


def _publish_bus_streets(warehouse: Warehouse) -> DataFrame:
    streets = filter_bus_streets(
        warehouse.read("roads"), warehouse.read("matched_ways")
    )
    return warehouse.table("bus_layer").replace(streets)
