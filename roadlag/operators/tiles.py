"""Build and query a persistent spatial index of segments and points, replicated to every tile they intersect.

A tile is a closed square of 10,000 microdegrees, and a sheet is 50 by 50 tiles. The index is partitioned by sheet
and sorted by tile, so lookups get partition pruning across sheets and data skipping within them. Geometry is
planar and exact on integer microdegrees. A point is a zero-length segment.
"""

from collections.abc import Callable, Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from roadlag.functions import not_null, real
from roadlag.functions.geometry import microdegrees, point
from roadlag.operators import spatial
from roadlag.operators.edges import deduplicate_edges
from roadlag.operators.roads import deduplicate_roads
from roadlag.operators.skew import spread
from roadlag.schemas import EDGE_KEY

TILE = ["tile_x", "tile_y"]
TILE_MICRODEGREES = 10_000
SHEET_TILES = 50

# An item's endpoints, (x1, y1) and (x2, y2), in microdegrees.
ENDPOINT_EXPRS = [
    f"{microdegrees(degrees)} AS {name}"
    for name, degrees in zip(
        ("x1", "y1", "x2", "y2"), (*spatial.SEGMENT_START, *spatial.SEGMENT_END)
    )
]


def sheet_name_expr(tile_x: str = "tile_x", tile_y: str = "tile_y") -> str:
    """Return SQL for a tile's sheet name. Out-of-range coordinates are clamped, so there are at most 260,281 names."""
    sheet_x, sheet_y = (
        f"least(greatest(floor({tile} / {SHEET_TILES}), -{bound}), {bound})"
        for tile, bound in ((tile_x, 360), (tile_y, 180))
    )
    return f"concat('e', {sheet_x}, 'n', {sheet_y})"


def road_items(roads: DataFrame) -> DataFrame:
    """Return the tiled segments of the deduplicated roads, with way_id, name, type, line_num and point_num."""
    lines = deduplicate_roads(spread(roads, "way_id")).selectExpr(
        "way_id", "name", "type", "posexplode(the_geom) AS (line_num, line)"
    )
    return with_tiles(spatial.explode_segments(lines, "line"))


def edge_items(edges: DataFrame) -> DataFrame:
    """Return the tiled segments of the deduplicated edges, with the edge key, way_id and point_num."""
    lines = deduplicate_edges(edges).select(*EDGE_KEY, "way_id", "the_geom")
    return with_tiles(spatial.explode_segments(lines, "the_geom"))


def build_point_items(df: DataFrame, lon_col: str, lat_col: str) -> DataFrame:
    """Drop rows with a null coordinate, deduplicate the rest and assign them to tiles."""
    endpoint_cols = zip(
        (lon_col, lat_col, lon_col, lat_col),
        (*spatial.SEGMENT_START, *spatial.SEGMENT_END),
    )
    points = df.filter(not_null(lon_col, lat_col)).distinct()
    return with_tiles(
        points.selectExpr(
            "*", *(f"double({axis}) AS {name}" for axis, name in endpoint_cols)
        )
    )


class Layer(NamedTuple):
    """An index layer: its source table, feature ID column, update keys, and the function that builds its items."""

    source: str
    feature: str
    keys: list[str]
    items: Callable[[DataFrame], DataFrame]


LAYERS: Mapping[str, Layer] = {
    "road": Layer("roads", "way_id", ["way_id"], road_items),
    "edge": Layer("matched_ways", "shape_id", ["shape_id"], edge_items),
    "stop": Layer(
        "stops",
        "stop_id",
        ["stop_id"],
        lambda df: build_point_items(df, "stop_lon", "stop_lat"),
    ),
    "shape": Layer(
        "shapes",
        "shape_id",
        ["shape_id"],
        lambda df: build_point_items(df, "shape_pt_lon", "shape_pt_lat"),
    ),
    "report": Layer(
        "bus_position",
        "run_id",
        ["run_id", "datetime"],
        lambda df: build_point_items(
            df.select("run_id", "datetime", *spatial.POINT_COORDS),
            *spatial.POINT_COORDS,
        ).drop(*spatial.POINT_COORDS),
    ),
}


def with_tiles(segments: DataFrame) -> DataFrame:
    """Replicate each segment to every tile it intersects, and add tile_x, tile_y and sheet.

    The entry and exit latitudes in each tile column are exact fractions: integer numerators with denominator `run`.
    """

    def explode_tile_range(start: str, end: str, size: str) -> str:
        low = f"(least({start}, {end}) - 1)"
        high = f"greatest({start}, {end})"
        return f"explode(sequence({', '.join(f'int(({n} - pmod({n}, {size})) div {size})' for n in (low, high))}))"

    def interpolate_latitude(tile_x: str, if_vertical: str) -> str:
        x = f"least(greatest(({tile_x}) * {TILE_MICRODEGREES}L, least(x1, x2)), greatest(x1, x2))"
        return f"if(x1 = x2, {if_vertical}, y1 * run + abs({x} - x1) * (y2 - y1))"

    return (
        segments.selectExpr("*", *ENDPOINT_EXPRS)
        .selectExpr(
            "*", f"{explode_tile_range('x1', 'x2', TILE_MICRODEGREES)} AS tile_x"
        )
        .selectExpr("*", "greatest(abs(x2 - x1), 1) AS run")
        .selectExpr(
            "*",
            f"{interpolate_latitude('tile_x', 'y1')} AS enters",
            f"{interpolate_latitude('tile_x + 1', 'y2')} AS leaves",
        )
        .selectExpr(
            "*",
            f"{explode_tile_range('enters', 'leaves', f'(run * {TILE_MICRODEGREES})')} AS tile_y",
        )
        .selectExpr(*segments.columns, *TILE, f"{sheet_name_expr()} AS sheet")
    )


def find_items_near_legs(index: DataFrame, legs: DataFrame, metres: float) -> DataFrame:
    """Return the items of all sheets within `metres` of any segment in `legs`, one row per item and tile.

    The set of sheets is small enough to broadcast, and Spark reuses that broadcast for dynamic partition pruning.
    """
    return _filter_sheets_near_legs(index, legs, metres).drop(*TILE)


def find_items_by_group(
    index: DataFrame, legs: DataFrame, group_col: str, metres: float
) -> DataFrame:
    """For each `group_col` value, return the items of all tiles within `metres` of its legs, once per tile."""
    cells = spatial.cover_segments(legs, TILE_MICRODEGREES / 1e6, metres)
    group_tiles = (
        cells.select(group_col, *spatial.CELL).toDF(group_col, *TILE).distinct()
    )
    return (
        _filter_sheets_near_legs(index, legs, metres)
        .join(group_tiles, TILE)
        .drop(*TILE)
    )


def points_to_legs(points: DataFrame) -> DataFrame:
    """Convert points (lon, lat) to zero-length segments."""
    return points.selectExpr(
        "lon AS from_lon", "lat AS from_lat", "lon AS to_lon", "lat AS to_lat"
    )


def items_to_lines(items: DataFrame) -> DataFrame:
    """Add `the_geom`, each item's segment as a two-vertex line."""
    return items.selectExpr(
        "*",
        f"array({point(*spatial.SEGMENT_START)}, {point(*spatial.SEGMENT_END)}) AS the_geom",
    )


def find_items_in_bbox(
    index: DataFrame, west: float, south: float, east: float, north: float
) -> DataFrame:
    """Return the distinct items that intersect a bounding box, including its boundary."""
    west, south, east, north = (
        round(degrees * 1e6) for degrees in (west, south, east, north)
    )
    cross_products = ", ".join(
        f"(x2 - x1) * ({y} - y1) - (y2 - y1) * ({x} - x1)"
        for x in (west, east)
        for y in (south, north)
    )
    return _filter_items(
        _filter_tiles_by_bbox(index, west, south, east, north),
        f"""greatest(x1, x2) >= {west} AND least(x1, x2) <= {east} AND greatest(y1, y2) >= {south}
            AND least(y1, y2) <= {north} AND least({cross_products}) <= 0 AND greatest({cross_products}) >= 0""",
    )


def find_items_in_radius(
    index: DataFrame, lon: float, lat: float, radius: float
) -> DataFrame:
    """Return the distinct items within `radius` planar degrees of a point, inclusive."""
    x = round(lon * 1e6)
    y = round(lat * 1e6)
    buffer = round(radius * 1e6) + 1
    candidates = _filter_tiles_by_bbox(
        index, x - buffer, y - buffer, x + buffer, y + buffer
    )
    return _filter_items(candidates, is_within(f"({x}L)", f"({y}L)", radius))


def is_within(x: str, y: str, radius: float) -> str:
    """Return an exact predicate: (x, y), in microdegrees, is within `radius` degrees of the `ENDPOINT_EXPRS` segment."""
    radius_sq = (Fraction(f"{radius:.12f}") * 10**6) ** 2
    dot = f"(({x} - x1) * (x2 - x1) + ({y} - y1) * (y2 - y1))"
    cross = f"(({y} - y1) * (x2 - x1) - ({x} - x1) * (y2 - y1))"

    def squared_norm(dx: str, dy: str) -> str:
        return f"(({dx}) * ({dx}) + ({dy}) * ({dy}))"

    length_sq = squared_norm("x2 - x1", "y2 - y1")
    excess = f"(pow({cross}, 2) / {length_sq} - {real(float(radius_sq))})"
    return f"""CASE
        WHEN {dot} <= 0 THEN {squared_norm(f"{x} - x1", f"{y} - y1")} <= {int(radius_sq)}L
        WHEN {dot} >= {length_sq} THEN {squared_norm(f"{x} - x2", f"{y} - y2")} <= {int(radius_sq)}L
        WHEN abs({excess}) > {real(float(radius_sq) * 1e-12)} THEN {excess} < 0
        ELSE {radius_sq.denominator}BD * {cross} * {cross} <= {radius_sq.numerator}BD * {length_sq}
    END"""


def _filter_sheets_near_legs(
    index: DataFrame, legs: DataFrame, metres: float
) -> DataFrame:
    cells = spatial.cover_segments(legs, SHEET_TILES * TILE_MICRODEGREES / 1e6, metres)
    sheet_expr = sheet_name_expr(*(f"{cell} * {SHEET_TILES}" for cell in spatial.CELL))
    # Dynamic partition pruning only applies if this side of the join has a filter.
    sheets = cells.groupBy(expr(f"{sheet_expr} AS sheet")).count().filter("count > 0")
    return index.join(broadcast(sheets), "sheet", "left_semi").drop("sheet")


def _filter_tiles_by_bbox(
    index: DataFrame, west: int, south: int, east: int, north: int
) -> DataFrame:
    left, bottom, right, top = (
        bound // TILE_MICRODEGREES for bound in (west, south, east, north)
    )
    x_range, y_range = (
        f"sequence({low - low % SHEET_TILES}, {max(high, low)}, {SHEET_TILES})"
        for low, high in ((left, right), (bottom, top))
    )
    sheets = f"flatten(transform({x_range}, x -> transform({y_range}, y -> {sheet_name_expr('x', 'y')})))"
    return index.filter(f"array_contains({sheets}, sheet)").filter(
        f"tile_x >= {left} AND tile_x <= {right} AND tile_y >= {bottom} AND tile_y <= {top}"
    )


def _filter_items(index: DataFrame, condition: str) -> DataFrame:
    return (
        index.selectExpr("*", *ENDPOINT_EXPRS)
        .filter(condition)
        .select(*index.columns)
        .drop(*TILE, "sheet")
        .distinct()
    )
