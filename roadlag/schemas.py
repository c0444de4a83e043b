"""Schemas of the stored tables, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

POINT = "struct<lon:double,lat:double>"
LINE = f"array<{POINT}>"
MULTI_LINE = f"array<{LINE}>"
COORDINATE = "decimal(10,6)"

RUN_KEY = ["scheduled_trip_id", "trip_start_time", "vehicle_id"]
REPORT_KEY = [*RUN_KEY, "datetime"]
POLL_KEY = ["feed_id", "poll_ts"]
EDGE_KEY = ["shape_id", "edge_seq_num"]
RANGE_KEY = ["way_id", "start_point_num", "end_point_num"]

REPORT = {
    "scheduled_trip_id": "bigint",
    "trip_start_time": "timestamp_ntz",
    "vehicle_id": "string",
    "datetime": "timestamp_ntz",
    "deviation": "double",
    "lat": "double",
    "lon": "double",
    "route_short_name": "string",
    "direction_num": "int",
    "direction_text": "string",
    "trip_end_time": "timestamp_ntz",
    "trip_headsign": "string",
}

BUS_POSITION = {
    "run_id": "bigint",
    **REPORT,
    "poll_ts": "timestamp_ntz",
    "the_geom": POINT,
}

TRIP_RUN_VEHICLE = {"id": "bigint", **{name: REPORT[name] for name in RUN_KEY}}

BUS_POSITION_MATCH = {
    "run_id": "bigint",
    "datetime": "timestamp_ntz",
    "deviation": "double",
    "route_id": "string",
    "shape_id": "string",
    "edge_seq_num": "int",
    "way_id": "bigint",
    "start_point_num": "int",
    "end_point_num": "int",
    "begin_heading": "double",
    "end_heading": "double",
    "weighted_grade": "double",
    "speed": "double",
    "road_class": "string",
    "length": "double",
    "dist_meters": "double",
    "interp": "int",
    "trip_dist_pct": "double",
    "headway": "bigint",
}

MATCHED_WAYS = {
    "shape_id": "string",
    "edge_seq_num": "bigint",
    "names": "string",
    "way_id": "bigint",
    "id": "bigint",
    "begin_shape_index": "bigint",
    "end_shape_index": "bigint",
    "begin_heading": "double",
    "end_heading": "double",
    "weighted_grade": "double",
    "speed": "int",
    "road_class": "string",
    "length": "double",
    "the_geom": LINE,
}

MATCHED_SHAPE = {
    "shape_id": "string",
    "shape_seq_num": "bigint",
    "lon": "double",
    "lat": "double",
}

MATCHED_POINT = {
    "shape_id": "string",
    "shape_pt_sequence": "int",
    "lon": "double",
    "lat": "double",
    "type": "string",
    "edge_index": "bigint",
    "distance_along_edge": "double",
    "distance_from_trace_point": "double",
}

ROADS = {
    "way_id": "bigint",
    "name": "string",
    "type": "string",
    "z_order": "int",
    "the_geom": MULTI_LINE,
}

SHAPES = {
    "shape_id": "string",
    "shape_pt_lat": COORDINATE,
    "shape_pt_lon": COORDINATE,
    "shape_pt_sequence": "int",
    "shape_dist_traveled": "string",
}

STOPS = {
    "stop_id": "string",
    "stop_code": "string",
    "stop_name": "string",
    "stop_desc": "string",
    "stop_lat": COORDINATE,
    "stop_lon": COORDINATE,
    "zone_id": "string",
    "stop_url": "string",
    "location_type": "string",
    "parent_station": "string",
    "stop_timezone": "string",
    "wheelchair_boarding": "int",
}

TRIPS = {
    "trip_id": "string",
    "route_id": "string",
    "service_id": "string",
    "scheduled_trip_id": "bigint",
    "trip_headsign": "string",
    "trip_short_name": "string",
    "direction_id": "int",
    "block_id": "string",
    "shape_id": "string",
    "wheelchair_accessible": "int",
    "bikes_allowed": "int",
}

SHAPE_SCALES = {
    "shape_id": "string",
    "region_lon": "int",
    "region_lat": "int",
    "mrad": "double",
}

FEED_SNAPSHOTS = {"feed_id": "string", "poll_ts": "timestamp_ntz", "body": "string"}
GTFS_FILES = {"bundle_id": "string", "file_name": "string", "body": "string"}
ROAD_FILES = {"extract_id": "string", "shp": "binary", "shx": "binary", "dbf": "binary"}
MATCH_RESPONSES = {
    "shape_id": "string",
    "kind": "string",
    "chunk_num": "int",
    "body": "string",
}

TABLES: Mapping[str, Columns] = {
    "feed_snapshots": FEED_SNAPSHOTS,
    "gtfs_files": GTFS_FILES,
    "road_files": ROAD_FILES,
    "match_responses": MATCH_RESPONSES,
    "roads": ROADS,
    "shapes": SHAPES,
    "shape_scales": SHAPE_SCALES,
    "stops": STOPS,
    "trips": TRIPS,
    "matched_ways": MATCHED_WAYS,
    "matched_shape": MATCHED_SHAPE,
    "matched_point": MATCHED_POINT,
    "trip_run_vehicle": TRIP_RUN_VEHICLE,
    "bus_position": BUS_POSITION,
    "bus_position_match": BUS_POSITION_MATCH,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
