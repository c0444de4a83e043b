"""Planar geometry expressions for points, lines and distances.

A point is a struct of `lon` and `lat` in degrees, a line is an array of points, and a road is an
array of lines.
"""

from roadlag.functions import not_null, real

Pair = tuple[str, str]

# Planar degrees per nominal metre: `mrad` from `with_degree_scale` at the centre of the service area.
# Search radii are circles in degree space, so they extend slightly beyond their nominal size.
NOMINAL_DEGREES_PER_METRE = 1.4629226e-5


def point(lon: str, lat: str) -> str:
    """Build a point struct; null if either coordinate is null."""
    return f"if({not_null(lon, lat)}, struct(double({lon}) AS lon, double({lat}) AS lat), NULL)"


def has_fix(lon: str = "lon", lat: str = "lat") -> str:
    """Check whether a report has a position. Trackers without a GPS fix send nulls or (0, 0)."""
    return f"({not_null(lon, lat)} AND ({lon} != 0 OR {lat} != 0))"


def microdegrees(degrees: str) -> str:
    """Round a coordinate to integer microdegrees for exact comparisons."""
    return f"floor(double({degrees}) * 1e6 + 0.5D)"


def collect_line(order_by: str, lon: str = "lon", lat: str = "lat") -> str:
    """Aggregate a group's points into a line, sorted by `order_by`, then `lon`, then `lat`."""
    vertex = f"struct({order_by} AS place, double({lon}) AS lon, double({lat}) AS lat)"
    return f"transform(sort_array(collect_list({vertex})), v -> struct(v.lon AS lon, v.lat AS lat))"


def segment_fraction(
    query_point: Pair, start: Pair, end: Pair, scale: Pair | None = None
) -> str:
    """Project `query_point` onto the segment and return its fractional position, clamped to [0, 1]."""
    (dx, dy), (ox, oy) = _segment_vector(start, end, scale), _segment_vector(
        start, query_point, scale
    )
    fraction = f"try_divide({ox} * {dx} + {oy} * {dy}, {dx} * {dx} + {dy} * {dy})"
    return f"least(greatest({fraction}, 0D), 1D)"


def segment_distance(
    query_point: Pair, start: Pair, end: Pair, scale: Pair | None = None
) -> str:
    """Return the point-to-segment distance in degrees, or in scaled units if a per-axis `scale` is given."""
    (dx, dy), (ox, oy) = _segment_vector(start, end, scale), _segment_vector(
        start, query_point, scale
    )
    fraction = segment_fraction(query_point, start, end, scale)
    return f"sqrt(pow({ox} - {fraction} * {dx}, 2) + pow({oy} - {fraction} * {dy}, 2))"


def distance_to_lines(lon: float, lat: float, lines: str) -> str:
    """Return the minimum planar distance in degrees from a fixed point to `lines`; null if there are no lines."""
    next_vertex = "coalesce(get(line, i + 1), v)"
    distance = segment_distance(
        (real(lon), real(lat)),
        ("v.lon", "v.lat"),
        (f"{next_vertex}.lon", f"{next_vertex}.lat"),
    )
    return f"array_min(transform({lines}, line -> array_min(transform(line, (v, i) -> {distance}))))"


def sub_line(line: str, start: str, end: str) -> str:
    """Slice a line from vertex `start` to `end` (zero-based, inclusive), in reverse order if `start` > `end`."""
    vertices = f"slice({line}, least({start}, {end}) + 1, abs({end} - {start}) + 1)"
    return f"if({start} <= {end}, {vertices}, reverse({vertices}))"


def _segment_vector(start: Pair, end: Pair, scale: Pair | None) -> Pair:
    dx = f"({end[0]} - {start[0]})"
    dy = f"({end[1]} - {start[1]})"
    return (f"({dx} * {scale[0]})", f"({dy} * {scale[1]})") if scale else (dx, dy)
