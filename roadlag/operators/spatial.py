"""Explode lines into rows and index them on a grid that turns distance searches into equi-joins.

Each point is assigned to the cell that contains it. The other side is replicated to every cell within the
search distance. Joining on `CELL` then produces each candidate pair exactly once, and an exact
distance check filters the candidates. Poles and the antimeridian are not handled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import real
from roadlag.functions.geodesy import (
    MAX_METRES_PER_DEGREE,
    buffer_degrees,
    metres_per_degree,
)
from roadlag.functions.geometry import Pair, segment_distance

CELL = ["cell_x", "cell_y"]

POINT_COORDS = ("lon", "lat")
SEGMENT_START = ("from_lon", "from_lat")
SEGMENT_END = ("to_lon", "to_lat")
LOCAL_SCALE = ("metres_east", "metres_north")

# Distance from a point (with its local scale) to a segment.
PLANAR_DISTANCE = segment_distance(POINT_COORDS, SEGMENT_START, SEGMENT_END)
METRIC_DISTANCE = segment_distance(
    POINT_COORDS, SEGMENT_START, SEGMENT_END, LOCAL_SCALE
)

_RADII_PER_CELL = 3


def ceil_metres(metres: str) -> str:
    """Round up to whole metres. Rounding to six decimals first keeps floating-point error from turning 0 into 1."""
    return f"ceil(rint({metres} * 1e6) / 1e6)"


# Aggregates one line's `join_nearby_segments` rows to its distance in whole metres, or null outside the radius.
LINE_DISTANCE = f"if(bool_or(in_radius), {ceil_metres('min(metres)')}, NULL)"


def explode_vertices(df: DataFrame, line_col: str) -> DataFrame:
    """Explode `line_col` into one row per vertex: point_num, lon, lat, and next_lon and next_lat if any."""
    return (
        df.selectExpr("*", f"slice({line_col}, 2, size({line_col})) AS _rest")
        .selectExpr(
            f"* EXCEPT ({line_col}, _rest)",
            f"posexplode(arrays_zip({line_col}, _rest)) AS (point_num, _pair)",
        )
        .selectExpr(
            "* EXCEPT (_pair)",
            f"_pair.{line_col}.lon AS lon",
            f"_pair.{line_col}.lat AS lat",
            "_pair._rest.lon AS next_lon",
            "_pair._rest.lat AS next_lat",
        )
    )


def explode_segments(df: DataFrame, line_col: str) -> DataFrame:
    """Explode `line_col` into one row per segment. A single-vertex line yields a zero-length segment."""
    return (
        explode_vertices(df, line_col)
        .filter("next_lon IS NOT NULL OR point_num = 0")
        .selectExpr(
            "* EXCEPT (lon, lat, next_lon, next_lat)",
            "lon AS from_lon",
            "lat AS from_lat",
            "coalesce(next_lon, lon) AS to_lon",
            "coalesce(next_lat, lat) AS to_lat",
        )
    )


def with_cell(points: DataFrame, size: float, at: Pair = POINT_COORDS) -> DataFrame:
    """Add the grid cell that contains each point, for square cells with side length `size`."""
    return points.selectExpr(
        "*", *(f"floor({axis} / {real(size)}) AS {key}" for axis, key in zip(at, CELL))
    )


def with_local_scale(points: DataFrame) -> DataFrame:
    """Add the metres per degree at each point, as required by `METRIC_DISTANCE`."""
    scales = zip(metres_per_degree("lat"), LOCAL_SCALE)
    return points.selectExpr("*", *(f"{scale} AS {name}" for scale, name in scales))


def explode_nearby_cells(
    points: DataFrame, size: float, buffer: float, at: Pair = POINT_COORDS
) -> DataFrame:
    """Replicate each point to every cell within `buffer` of it along both axes."""
    for axis, key in zip(at, CELL):
        points = points.selectExpr(
            "*", f"{_explode_cell_range(axis, axis, real(buffer), size)} AS {key}"
        )
    return points


def cover_segments(segments: DataFrame, size: float, metres: float | str) -> DataFrame:
    """Replicate each segment to every cell (`size` degrees wide) within `metres` of it.

    Cells are generated per grid column, so their count grows with the segment's length rather than
    the area of its bounding box. This keeps a single outlier vertex from blowing up the join.
    """
    lon_buffer, lat_buffer = buffer_degrees(
        metres, "greatest(abs(from_lat), abs(to_lat))"
    )
    west = "least(from_lon, to_lon)"
    east = "greatest(from_lon, to_lon)"

    def interpolate_latitude(lon: str, if_vertical: str) -> str:
        fraction = f"try_divide(least(greatest({lon}, {west}), {east}) - from_lon, to_lon - from_lon)"
        return f"coalesce(from_lat + {fraction} * (to_lat - from_lat), {if_vertical})"

    return (
        segments.selectExpr("*", f"{lon_buffer} AS _reach")
        .selectExpr("*", f"{_explode_cell_range(west, east, '_reach', size)} AS cell_x")
        .selectExpr(
            "*",
            f"{interpolate_latitude(f'cell_x * {real(size)} - _reach', 'from_lat')} AS _enter",
            f"{interpolate_latitude(f'(cell_x + 1) * {real(size)} + _reach', 'to_lat')} AS _leave",
        )
        .selectExpr(
            "* EXCEPT (_reach, _enter, _leave)",
            f"{_explode_cell_range('least(_enter, _leave)', 'greatest(_enter, _leave)', lat_buffer, size)} AS cell_y",
        )
    )


def index_lines(df: DataFrame, line_col: str, radius: float) -> DataFrame:
    """Build a grid index of the segments of `line_col`, for `join_nearby_segments` with the same radius.

    Lines are filtered in planar degrees but measured in metres, and the nearest segment may differ between
    the two. Segments are therefore buffered by the largest distance in metres that the radius can represent.
    """
    segments = explode_segments(df, line_col).drop("point_num")
    return cover_segments(
        segments, radius * _RADII_PER_CELL, radius * MAX_METRES_PER_DEGREE
    )


def join_nearby_segments(
    points: DataFrame,
    index: DataFrame,
    radius: float,
    keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join points to the `index_lines` segments that are within the index's buffer and match on `keys`.

    Adds the distance to the segment as `metres` and an `in_radius` flag. Group the result by point and line and
    aggregate with `LINE_DISTANCE`.
    """
    in_buffer = f"{METRIC_DISTANCE} <= {real(radius * MAX_METRES_PER_DEGREE)}"
    attribute_cols = [
        name
        for name in index.columns
        if name not in (*keys, *CELL, *SEGMENT_START, *SEGMENT_END)
    ]
    return _join_on_grid(
        with_local_scale(points), index, radius, keys, in_buffer, how
    ).selectExpr(
        *points.columns,
        *attribute_cols,
        f"{METRIC_DISTANCE} AS metres",
        f"{PLANAR_DISTANCE} <= {real(radius)} AS in_radius",
    )


def filter_far_from_lines(
    points: DataFrame, index: DataFrame, radius: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the points that have no `index_lines` line with matching `keys` within `radius` degrees."""
    return _join_on_grid(
        points, index, radius, keys, f"{PLANAR_DISTANCE} <= {real(radius)}", "left_anti"
    ).drop(*CELL)


def _join_on_grid(
    points: DataFrame,
    index: DataFrame,
    radius: float,
    keys: Sequence[str],
    distance_predicate: str,
    how: str,
) -> DataFrame:
    """Sort-merge join on cell and `keys`. Avoids a broadcast, as Spark estimates the index's size before the explode."""
    key_aliases = {key: f"_line_{key}" for key in (*keys, *CELL)}
    condition = " AND ".join(
        [
            *(f"{key} = {alias}" for key, alias in key_aliases.items()),
            distance_predicate,
        ]
    )
    segments = index.withColumnsRenamed(key_aliases).hint("merge")
    return with_cell(points, radius * _RADII_PER_CELL).join(
        segments, expr(condition), how
    )


def _explode_cell_range(low: str, high: str, buffer: str, size: float) -> str:
    first = f"floor(({low} - {buffer}) / {real(size)})"
    last = f"floor(({high} + {buffer}) / {real(size)})"
    return f"explode(sequence({first}, {last}))"
