"""Matched edges: the numbered pieces of road along a shape, and the road vertices they run between."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import exprs, not_null
from roadlag.functions.geometry import microdegrees
from roadlag.operators import spatial
from roadlag.operators.activity import shape_routes
from roadlag.operators.roads import filter_bus_streets, road_points
from roadlag.operators.skew import lookup
from roadlag.schemas import EDGE_KEY, RANGE_KEY

# An edge's end belongs to a road vertex if both coordinate gaps are under this many microdegrees.
VERTEX_TOLERANCE = 100

HAS_WAY_RANGE = not_null("start_point_num", "end_point_num")


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """One row per edge. Rows with one shape_id and edge_seq_num are copies."""
    return edges.dropDuplicates(EDGE_KEY)


def with_edge_offsets(edges: DataFrame) -> DataFrame:
    """Add to distinct edges their `place` in the shape, from 1 and without holes, and `start_km`."""
    along = "PARTITION BY shape_id ORDER BY edge_seq_num"
    before = (
        f"sum(length) OVER ({along} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return edges.selectExpr(
        "*",
        f"row_number() OVER ({along}) AS place",
        f"coalesce({before}, 0) AS start_km",
    )


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """The first and last vertex of each edge."""
    return edges.selectExpr(
        *EDGE_KEY,
        "way_id",
        "get(the_geom, 0).lon AS start_lon",
        "get(the_geom, 0).lat AS start_lat",
        "try_element_at(the_geom, -1).lon AS end_lon",
        "try_element_at(the_geom, -1).lat AS end_lat",
    )


def edge_ranges(edges: DataFrame, roads: DataFrame) -> DataFrame:
    """Label both ends of each distinct edge with the nearest vertex of its way, or with nulls if none is close.

    Edge numbers are private to a shape, but this way range is the same for every route on the street.
    Nearest means the least sum of the two coordinate gaps; ties go to the lowest line, then point.
    The join is on way and grid cell, so a long, busy way does not pair every edge with every vertex.
    """
    endpoints = edge_endpoints(edges)
    sides = ("start", "end")
    cell = 20 * VERTEX_TOLERANCE
    both_ends = ", ".join(
        f"'{side}', {microdegrees(f'{side}_lon')}, {microdegrees(f'{side}_lat')}"
        for side in sides
    )
    ends = endpoints.selectExpr("*", f"stack(2, {both_ends}) AS (side, x, y)")
    vertices = road_points(filter_bus_streets(roads, edges)).selectExpr(
        "way_id",
        "line_num",
        "point_num",
        f"{microdegrees('lon')} AS road_x",
        f"{microdegrees('lat')} AS road_y",
    )
    # One number that orders by gap, line and point keeps the choice in a hash aggregate.
    rank = "shiftleft(abs(x - road_x) + abs(y - road_y), 54) + shiftleft(bigint(line_num), 27) + point_num"
    is_close = f"greatest(abs(x - road_x), abs(y - road_y)) < {VERTEX_TOLERANCE}"
    nearest = (
        f"min_by({number}, if(side = '{side}', rank, NULL)) AS {side}_{number}"
        for side in sides
        for number in ("line_num", "point_num")
    )
    return (
        spatial.explode_nearby_cells(ends, cell, VERTEX_TOLERANCE, at=("x", "y"))
        .join(
            spatial.with_cell(vertices, cell, at=("road_x", "road_y")),
            ["way_id", *spatial.CELL],
            "left",
        )
        .selectExpr("*", f"if({is_close}, {rank}, NULL) AS rank")
        .groupBy(*endpoints.columns)
        .agg(*exprs(*nearest))
    )


def with_way_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Set start_point_num and end_point_num from the range with the row's shape, edge and way."""
    keys = [*EDGE_KEY, "way_id"]
    numbers = ["start_point_num", "end_point_num"]
    return lookup(rows.drop(*numbers), ranges.selectExpr(*keys, *numbers), keys, "left")


def range_changes(before: DataFrame, after: DataFrame, matches: DataFrame) -> DataFrame:
    """Each range of `after` beside its old numbers: 'same', 'renumbered' or 'unranged', and its match rows."""
    keys = [*EDGE_KEY, "way_id"]
    numbers = ["start_point_num", "end_point_num"]
    old = before.selectExpr(*EDGE_KEY, *(f"{name} AS old_{name}" for name in numbers))
    usage = (
        lookup(matches.select(*keys, "run_id", "datetime"), after, keys, "left_semi")
        .distinct()
        .groupBy(*keys)
    )
    is_same = " AND ".join(f"{name} = old_{name}" for name in numbers)
    return (
        after.join(old, EDGE_KEY)
        .join(usage.count(), keys, "left")
        .selectExpr(
            *keys,
            *(f"old_{name}" for name in numbers),
            *numbers,
            f"if({HAS_WAY_RANGE}, if({is_same}, 'same', 'renumbered'), 'unranged') AS status",
            "coalesce(count, 0) AS n_matches",
        )
    )


def summarise_shape_readiness(
    shapes: DataFrame,
    lines: DataFrame,
    edges: DataFrame,
    ranges: DataFrame,
    loaded: DataFrame,
) -> DataFrame:
    """How far each planned shape has come: the points of its line, and its edges and their source.

    `loaded` holds the shape_ids whose edges came from saved responses.
    """
    figures = (
        deduplicate_edges(edges)
        .selectExpr(*EDGE_KEY, "length")
        .join(ranges, EDGE_KEY)
        .groupBy("shape_id")
        .agg(
            *exprs(
                "count(*) AS n_edges",
                f"count_if({HAS_WAY_RANGE}) AS n_ranged",
                "count(DISTINCT way_id) AS n_ways",
                "sum(length) AS matched_km",
            )
        )
    )
    return (
        shapes.select("shape_id")
        .filter("shape_id IS NOT NULL")
        .distinct()
        .join(
            lines.selectExpr("shape_id", "size(the_geom) AS n_points"),
            "shape_id",
            "left",
        )
        .join(figures, "shape_id", "left")
        .join(
            loaded.selectExpr("shape_id", "'response' AS source").distinct(),
            "shape_id",
            "left",
        )
        .selectExpr(
            "shape_id",
            "coalesce(n_points, 0) AS n_points",
            "if(n_edges IS NULL, 'none', coalesce(source, 'stored')) AS source",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("n_edges", "n_ranged", "n_ways", "matched_km")
            ),
        )
    )


def find_shared_way_ranges(ranges: DataFrame, trips: DataFrame) -> DataFrame:
    """The directed way ranges that two or more shapes use, with the routes and trips that pass there."""
    shapes = ranges.filter(HAS_WAY_RANGE).selectExpr(*RANGE_KEY, "shape_id").distinct()
    traffic = shape_routes(trips).unionByName(
        _build_trip_groups(trips), allowMissingColumns=True
    )
    passing = lookup(shapes, traffic, ["shape_id"]).drop("shape_id")
    return (
        shapes.unionByName(passing.distinct(), allowMissingColumns=True)
        .groupBy(*RANGE_KEY)
        .agg(
            *exprs(
                "count(shape_id) AS n_shapes",
                "count(route_id) AS n_routes",
                "coalesce(sum(n_trips), 0) AS n_trips",
                "if(count(route_id) > 0, array_join(sort_array(collect_list(route_id)), ','), NULL) AS routes",
            )
        )
        .filter("n_shapes >= 2")
    )


def _build_trip_groups(trips: DataFrame) -> DataFrame:
    """Disjoint sets of trips with their size, once for each shape that they run on.

    The trips that belong to one shape alone form one bundle, so a busy shape's trips are counted once
    rather than repeated for each of its edges. A trip with several shapes is a bundle of its own.
    """
    links = (
        trips.select("scheduled_trip_id", "shape_id")
        .filter(not_null("scheduled_trip_id", "shape_id"))
        .distinct()
    )
    several = links.groupBy("scheduled_trip_id").count().filter("count > 1")
    bundle = "if(count IS NULL, concat('shape ', shape_id), concat('trip ', scheduled_trip_id)) AS bundle"
    return (
        lookup(links, several, ["scheduled_trip_id"], "left")
        .groupBy("shape_id", expr(bundle))
        .agg(expr("count(*) AS n_trips"))
    )
