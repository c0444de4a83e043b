"""Build line geometries, lengths and map-matching requests from planned shape points."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, to_json

from roadlag.functions import not_null, real
from roadlag.functions.geodesy import with_geodesic_metres
from roadlag.functions.geometry import (
    NOMINAL_DEGREES_PER_METRE,
    Pair,
    collect_line,
    microdegrees,
)
from roadlag.functions.text import format_line
from roadlag.operators import spatial
from roadlag.operators.simplify import TOLERANCE, simplify_to_indices
from roadlag.operators.skew import with_neighbour, with_rank

STOP_METRES = 10
STOP_RADIUS = STOP_METRES * NOMINAL_DEGREES_PER_METRE
CHUNK_POINTS = 90
REGION = ["region_lon", "region_lat"]

# Default map-matching request options: travel mode, matching method and response fields.
REQUEST_OPTIONS = {
    "costing": "auto",
    "shape_match": "walk_or_snap",
    "filters": {
        "action": "include",
        "attributes": [
            "shape",
            "edge.names",
            "edge.id",
            "edge.way_id",
            "edge.weighted_grade",
            "edge.speed",
            "edge.length",
            "edge.road_class",
            "edge.begin_heading",
            "edge.end_heading",
            "edge.begin_shape_index",
            "edge.end_shape_index",
            "matched.edge_index",
            "matched.distance_along_edge",
            "matched.point",
            "matched.distance_from_trace_point",
            "matched.type",
        ],
    },
}

_SEQUENCE_NUMBERS_PER_TASK = 100_000


def filter_valid_points(shapes: DataFrame) -> DataFrame:
    """Keep points with a non-null shape id, sequence number and coordinates, adding lon and lat as doubles."""
    required_cols = ["shape_id", "shape_pt_sequence", "shape_pt_lon", "shape_pt_lat"]
    return shapes.filter(not_null(*required_cols)).selectExpr(
        *required_cols, "double(shape_pt_lon) AS lon", "double(shape_pt_lat) AS lat"
    )


def find_changed_shapes(old_shapes: DataFrame, new_shapes: DataFrame) -> DataFrame:
    """Return the ids of shapes in `old_shapes` whose points were changed or removed in `new_shapes`."""
    return (
        filter_valid_points(old_shapes)
        .selectExpr("*", "true AS is_old")
        .unionByName(filter_valid_points(new_shapes).selectExpr("*", "false AS is_old"))
        .groupBy("shape_id", "shape_pt_sequence", "lon", "lat")
        .agg(
            expr("max(is_old) AS is_old"), expr("min(is_old) = max(is_old) AS differs")
        )
        .groupBy("shape_id")
        .agg(expr("any(is_old) AND any(differs) AS is_redrawn"))
        .filter("is_redrawn")
        .select("shape_id")
    )


def drop_points_near_stops(
    shapes: DataFrame, stops: DataFrame, radius: float | str = STOP_RADIUS
) -> DataFrame:
    """Remove the shape points within `radius` planar degrees of any stop.

    Shapes veer towards the kerb at stops, which would cause false matches to side streets. The radius may
    be a SQL expression over the points' columns.
    """
    max_radius = (
        shapes.selectExpr(f"max({radius})").first()[0]
        if isinstance(radius, str)
        else radius
    )
    radius_microdegrees = max((max_radius or 0) * 1e6, 1)
    cell_size = 8 * radius_microdegrees
    x = microdegrees("shape_pt_lon")
    y = microdegrees("shape_pt_lat")
    stop_locations = stops.selectExpr(
        f"{microdegrees('stop_lon')} AS x", f"{microdegrees('stop_lat')} AS y"
    ).distinct()
    stop_cells = spatial.explode_nearby_cells(
        stop_locations, cell_size, radius_microdegrees, at=("x", "y")
    ).selectExpr("cell_x AS stop_cell_x", "cell_y AS stop_cell_y", "x", "y")
    join_condition = f"cell_x = stop_cell_x AND cell_y = stop_cell_y AND hypot({x} - x, {y} - y) <= {real(radius)} * 1e6"
    points = spatial.with_cell(shapes, cell_size, at=(x, y))
    return points.join(stop_cells, expr(join_condition), "left_anti").drop(
        *spatial.CELL
    )


def build_shape_lines(shapes: DataFrame) -> DataFrame:
    """Return one row per shape, with its points collected into the_geom in sequence order."""
    return (
        filter_valid_points(shapes)
        .groupBy("shape_id")
        .agg(expr(f"{collect_line('shape_pt_sequence')} AS the_geom"))
    )


def with_line_length(lines: DataFrame) -> DataFrame:
    """Add the geodesic length_km to the output of `build_shape_lines`."""
    segments = spatial.explode_segments(
        lines.select("shape_id", "the_geom"), "the_geom"
    )
    return lines.join(
        _sum_length_km(segments, spatial.SEGMENT_START, spatial.SEGMENT_END), "shape_id"
    )


def compute_shape_lengths(shapes: DataFrame) -> DataFrame:
    """Compute length_km per shape_id directly from the points, so no task has to hold a whole line."""
    segments = with_neighbour(
        filter_valid_points(shapes).drop("shape_pt_lon", "shape_pt_lat").distinct(),
        ["shape_id"],
        item="struct(shape_pt_sequence, lon, lat)",
        bucket=f"shape_pt_sequence div {_SEQUENCE_NUMBERS_PER_TASK}",
        name="previous",
    )
    return _sum_length_km(
        segments, ("previous.lon", "previous.lat"), spatial.POINT_COORDS
    )


def simplify_lines(lines: DataFrame, tolerance: float | str = TOLERANCE) -> DataFrame:
    """Add the_geom_simple, the line simplified to within `tolerance` planar degrees."""
    return lines.withColumn(
        "kept", simplify_to_indices("the_geom", tolerance)
    ).selectExpr(
        "* EXCEPT (kept)", "transform(kept, n -> the_geom[n]) AS the_geom_simple"
    )


def chunk_traces(lines: DataFrame, chunk_size: int = CHUNK_POINTS) -> DataFrame:
    """Split simplified lines into coordinate lists of up to `chunk_size` points.

    Each chunk after the first is also prefixed with the last point of the previous chunk.
    """
    start_expr = f"greatest(n * {chunk_size} - 1, 0)"
    chunks_expr = (
        f"transform(sequence(0, int((size(the_geom_simple) - 1) div {chunk_size})),"
        f" n -> slice(the_geom_simple, {start_expr} + 1, (n + 1) * {chunk_size} - {start_expr}))"
    )
    return lines.selectExpr(
        "shape_id", f"posexplode({chunks_expr}) AS (chunk_num, chunk)"
    ).selectExpr(
        "shape_id",
        "chunk_num",
        "size(chunk) AS n_points",
        f"{format_line('chunk')} AS coords",
    )


def build_match_requests(
    lines: DataFrame, activity: DataFrame, edges: DataFrame, options: dict | None = None
) -> DataFrame:
    """Build a request body for each shape with activity but no matched edges. Priority 1 is the busiest."""
    unmatched_shapes = lines.join(activity, "shape_id").join(
        edges.select("shape_id").distinct(), "shape_id", "left_anti"
    )
    json_prefix = json.dumps(
        options or REQUEST_OPTIONS, separators=(",", ":")
    ).removesuffix("}")
    body = concat(lit(f'{json_prefix},"shape":'), to_json("the_geom"), lit("}"))
    requests = unmatched_shapes.withColumn("request", body).selectExpr(
        "shape_id", "ntrips", "ngps", "size(the_geom) AS n_points", "request"
    )
    return with_rank(requests, ["-ntrips", "-ngps", "shape_id"], "priority").selectExpr(
        "shape_id", "priority", "ntrips", "ngps", "n_points", "request"
    )


def get_shape_origins(shapes: DataFrame) -> DataFrame:
    """Return the first point of each shape: shape_id, lon, lat."""
    return (
        filter_valid_points(shapes)
        .groupBy("shape_id")
        .agg(expr("min(struct(shape_pt_sequence, lon, lat)) AS origin"))
        .selectExpr("shape_id", "origin.lon", "origin.lat")
    )


def with_degree_scale(origins: DataFrame) -> DataFrame:
    """Add conversion factors between degrees and metres at each (lon, lat), for choosing search radii.

    m2lon and m2lat are the distances in metres to the points one degree east and north, and lon2m and
    lat2m are their inverses. mrad is the length in planar degrees of an offset of one metre east and
    one metre north.
    """
    lon_scales = with_geodesic_metres(
        origins, ("lon", "lat"), ("lon + 1", "lat"), "m2lon"
    )
    scales = with_geodesic_metres(
        lon_scales, ("lon", "lat"), ("lon", "lat + 1"), "m2lat"
    )
    return scales.selectExpr(
        "*",
        "try_divide(1, m2lon) AS lon2m",
        "try_divide(1, m2lat) AS lat2m",
        "hypot(lon2m, lat2m) AS mrad",
    )


def assign_shape_regions(shapes: DataFrame) -> DataFrame:
    """Assign each shape to the one-degree grid cell of its first point: shape_id, region_lon, region_lat."""
    region_exprs = (
        f"int(floor({axis})) AS {name}"
        for axis, name in zip(spatial.POINT_COORDS, REGION)
    )
    return get_shape_origins(shapes).selectExpr("shape_id", *region_exprs)


def region_scales(regions: DataFrame) -> DataFrame:
    """Apply `with_degree_scale` at the centre of each distinct region, rounding mrad to nine decimal places."""
    centres = (
        regions.select(*REGION)
        .distinct()
        .selectExpr("*", "region_lon + 0.5D AS lon", "region_lat + 0.5D AS lat")
    )
    return with_degree_scale(centres).withColumn("mrad", F.round("mrad", 9))


def _sum_length_km(segments: DataFrame, start: Pair, end: Pair) -> DataFrame:
    segment_lengths = with_geodesic_metres(segments, start, end, "metres")
    return segment_lengths.groupBy("shape_id").agg(
        expr("coalesce(sum(metres), 0) / 1000 AS length_km")
    )
