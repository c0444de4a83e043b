"""Queries over raw files: GTFS schedule bundles, road extracts and saved map-matching responses."""

from pyspark.sql import DataFrame, SparkSession

from roadlag.functions.text import format_line, format_lines, format_point
from roadlag.plans import exports, loading, upkeep
from roadlag.schemas import EDGE_KEY
from roadlag.sources import responses, schedule
from roadlag.storage.warehouse import Warehouse

_POINT = f"{format_point('the_geom')} AS point"
_LINE = f"{format_line('the_geom')} AS line"
_GEOMETRY = f"{format_lines('the_geom')} AS geometry"


def load_schedule_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all schedule files into typed tables and return each file's status: loaded, rejected or skipped."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return loading.load_schedule_bundles(warehouse, warehouse.read("gtfs_files")).drop(
        "reason"
    )


def enforce_schedule_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all schedules, enforce primary and foreign keys, and count the valid and quarantined records."""
    warehouse = Warehouse.scratch(spark, data_dir)
    loading.load_schedule_bundles(warehouse, warehouse.read("gtfs_files"))
    return loading.enforce_schedule_keys(warehouse)


def read_schedule_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stops from all valid stop files, with their point geometry."""
    columns = [
        "stop_id",
        "stop_code",
        "stop_name",
        "stop_desc",
        "stop_lat",
        "stop_lon",
        "zone_id",
    ]
    return _read_schedule_table(
        spark, data_dir, "stops", *columns, "wheelchair_boarding", _POINT
    )


def read_schedule_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points from all valid shape files."""
    columns = [
        "shape_id",
        "shape_pt_sequence",
        "shape_pt_lat",
        "shape_pt_lon",
        "shape_dist_traveled",
    ]
    return _read_schedule_table(spark, data_dir, "shapes", *columns, _POINT)


def read_schedule_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips from all valid trip files, with `scheduled_trip_id`, the join key for position reports."""
    id_cols = ["trip_id", "route_id", "service_id", "scheduled_trip_id"]
    return _read_schedule_table(
        spark,
        data_dir,
        "trips",
        *id_cols,
        "trip_headsign",
        "direction_id",
        "block_id",
        "shape_id",
    )


def read_schedule_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid stop-time files. Times are kept as strings because they can exceed 24:00:00."""
    time_cols = ["arrival_time", "arrival_time_seconds", "departure_time"]
    return _read_schedule_table(
        spark,
        data_dir,
        "stop_times",
        "trip_id",
        "stop_sequence",
        "stop_id",
        *time_cols,
        "pickup_type",
    )


def load_road_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the road shapefiles, skipping corrupt ones, and return their records."""
    warehouse = Warehouse.scratch(spark, data_dir)
    records = loading.load_road_extracts(warehouse, warehouse.read("road_files"))
    return records.selectExpr(
        "* EXCEPT (the_geom)", "coalesce(array_size(the_geom), 0) AS n_lines", _GEOMETRY
    )


def merge_road_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extracts into the road table and return each way with its merge action and affected shape count."""
    warehouse = Warehouse.scratch(spark, data_dir)
    merged = loading.merge_road_extracts(warehouse, warehouse.read("road_files"))
    return merged.selectExpr(
        "way_id", "action", "name", "type", "z_order", _GEOMETRY, "n_affected_shapes"
    )


def apply_road_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the road extracts to edge ranges and matches, and return the edges on the updated ways."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return upkeep.apply_road_update(warehouse, warehouse.read("road_files"))


def load_match_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses for shapes without edges, and return the appended edges with their line geometry."""
    warehouse = Warehouse.scratch(spark, data_dir)
    edges = loading.load_match_responses(warehouse, warehouse.read("match_responses"))
    return edges.selectExpr("* EXCEPT (the_geom)", _LINE)


def refresh_matched_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the edges of each shape that has a newer response, and return the updated edge table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    merged = loading.refresh_matched_edges(warehouse, warehouse.read("match_responses"))
    return merged.selectExpr(
        *EDGE_KEY, "action", "names", "way_id", "id", "speed", "length", _LINE
    )


def parse_match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location that the map-matching service assigned to each submitted shape point."""
    return responses.extract_matched_points(_read_edge_responses(spark, data_dir))


def decode_match_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the matched polyline in each response into vertices."""
    return responses.decode_vertices(_read_edge_responses(spark, data_dir))


def audit_match_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and validation errors for each saved 'edges' response, to identify shapes to resubmit."""
    return _read_edge_responses(spark, data_dir).selectExpr(
        "shape_id",
        "problem",
        "n_edges",
        "coalesce(n_vertices, 0) AS n_vertices",
        "coalesce(array_size(points), 0) AS n_points",
    )


def export_match_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the steps of all 'steps' responses as CSV, and read them back."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return exports.export_match_steps(warehouse, warehouse.read("match_responses"))


def _read_schedule_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    files = Warehouse.scratch(spark, data_dir).read("gtfs_files")
    return schedule.load_schedule_table(files, table).selectExpr("bundle_id", *columns)


def _read_edge_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_edge_responses(
        Warehouse.scratch(spark, data_dir).read("match_responses")
    )
