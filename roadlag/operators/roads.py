"""Road map operators: vertex and segment extraction, proximity search, and upserts from new extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import not_null
from roadlag.functions.geometry import NOMINAL_DEGREES_PER_METRE, sub_line
from roadlag.operators import spatial
from roadlag.operators.skew import lookup

SEARCH_METRES = 50
SEARCH_RADIUS = SEARCH_METRES * NOMINAL_DEGREES_PER_METRE


def deduplicate_roads(roads: DataFrame) -> DataFrame:
    """Return one row per way. Rows with the same way_id are assumed to be identical."""
    return roads.dropDuplicates(["way_id"])


def filter_bus_streets(roads: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct roads used by at least one matched shape."""
    return deduplicate_roads(roads).join(
        edges.select("way_id").distinct(), "way_id", "left_semi"
    )


def explode_road_lines(roads: DataFrame) -> DataFrame:
    """Return one row per line of each way: way_id, line_num (zero-based), line."""
    return deduplicate_roads(roads).selectExpr(
        "way_id", "posexplode(the_geom) AS (line_num, line)"
    )


def road_points(roads: DataFrame) -> DataFrame:
    """Return one row per vertex: way_id, line_num, point_num (zero-based within the line), lon, lat."""
    return (
        explode_road_lines(roads)
        .selectExpr("way_id", "line_num", "posexplode(line) AS (point_num, vertex)")
        .selectExpr("way_id", "line_num", "point_num", "vertex.lon", "vertex.lat")
    )


def road_segments(roads: DataFrame) -> DataFrame:
    """Pair each vertex with the next one in its line. The last vertex is kept, with null next_* columns."""
    return spatial.explode_vertices(explode_road_lines(roads), "line").selectExpr(
        "* EXCEPT (next_lon, next_lat)",
        "if(next_lon IS NULL, NULL, point_num + 1) AS next_point_num",
        "next_lon",
        "next_lat",
    )


def with_range_line(ranges: DataFrame, roads: DataFrame) -> DataFrame:
    """Add `the_geom`: each way range's vertices in travel order, from the first line that contains them."""
    line_expr = "get(filter(_lines, line -> size(line) > greatest(start_point_num, end_point_num)), 0)"
    return (
        lookup(
            ranges,
            deduplicate_roads(roads).selectExpr("way_id", "the_geom AS _lines"),
            ["way_id"],
        )
        .selectExpr("* EXCEPT (_lines)", f"{line_expr} AS _line")
        .selectExpr(
            "* EXCEPT (_line)",
            f"{sub_line('_line', 'start_point_num', 'end_point_num')} AS the_geom",
        )
    )


def find_nearby_roads(
    points: DataFrame, roads: DataFrame, radius: float = SEARCH_RADIUS
) -> DataFrame:
    """Join distinct points (lon, lat and any identifying columns) to every way within `radius` degrees.

    Adds way_id, dist_meters and candidate_rank, where rank 1 is the nearest way to each point.
    """
    point_cols = points.columns
    segments = spatial.index_lines(
        explode_road_lines(roads).drop("line_num"), "line", radius
    )
    window = f"PARTITION BY {', '.join(point_cols)} ORDER BY dist_meters, way_id"
    return (
        spatial.join_nearby_segments(points, segments, radius)
        .repartition(*point_cols)
        .groupBy(*point_cols, "way_id")
        .agg(expr(f"{spatial.LINE_DISTANCE} AS dist_meters"))
        .filter("dist_meters IS NOT NULL")
        .selectExpr("*", f"row_number() OVER ({window}) AS candidate_rank")
    )


def get_latest_ways(records: DataFrame) -> DataFrame:
    """Return each way's latest record with non-null geometry, by highest extract_id, then record_num."""
    latest_expr = "max_by(struct(name, type, z_order, the_geom), struct(extract_id, record_num)) AS road"
    valid_records = records.filter(not_null("way_id", "the_geom"))
    return (
        valid_records.groupBy("way_id")
        .agg(expr(latest_expr))
        .selectExpr("way_id", "road.*")
    )


def upsert_ways(roads: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the deduplicated roads by way_id."""
    return (
        deduplicate_roads(roads)
        .join(updates, "way_id", "left_anti")
        .unionByName(updates)
    )


def summarise_road_changes(
    updates: DataFrame, roads: DataFrame, edges: DataFrame
) -> DataFrame:
    """Label each way in `updates` as 'updated' or 'inserted', and count the matched shapes that use it."""
    existing_ways = roads.selectExpr("way_id", "'updated' AS action").distinct()
    shape_counts = (
        edges.select("way_id", "shape_id").distinct().groupBy("way_id").count()
    )
    return (
        updates.select("way_id")
        .join(existing_ways, "way_id", "left")
        .join(shape_counts, "way_id", "left")
        .selectExpr(
            "way_id",
            "coalesce(action, 'inserted') AS action",
            "coalesce(count, 0) AS n_affected_shapes",
        )
    )
