"""Pure Python reference implementations of the geometry functions, used to verify the distributed operators."""

import math
from itertools import pairwise

from tests.builders import LonLat


def local_scale(lat: float) -> tuple[float, float]:
    """Return the metres per degree of longitude and latitude at `lat`."""
    k, e2 = 6378137 * math.pi / 180, 0.00669437999014
    w = 1 - e2 * math.sin(math.radians(lat)) ** 2
    return k * math.cos(math.radians(lat)) / w**0.5, k * (1 - e2) / w**1.5


def metres_between(a: LonLat, b: LonLat) -> float:
    lon_scale, lat_scale = local_scale((a[1] + b[1]) / 2)
    return math.hypot((a[0] - b[0]) * lon_scale, (a[1] - b[1]) * lat_scale)


def line_metres(places: list[LonLat]) -> float:
    return sum(metres_between(a, b) for a, b in pairwise(places))


def distance_to_line(
    point: LonLat, places: list[LonLat], scale: tuple[float, float] = (1, 1)
) -> float:
    vertices = [
        complex((lon - point[0]) * scale[0], (lat - point[1]) * scale[1])
        for lon, lat in places
    ]
    projections = [
        a + (b - a) * min(max((a / (a - b)).real, 0), 1)
        for a, b in pairwise(vertices)
        if a != b
    ]
    return min(map(abs, vertices + projections))


def metres_to_line(point: LonLat, places: list[LonLat]) -> float:
    return distance_to_line(point, places, local_scale(point[1]))


def to_coordinates(line: list[dict] | str) -> list[LonLat]:
    """Convert a list of vertices or a serialized line to (lon, lat) pairs."""
    if isinstance(line, str):
        return [tuple(map(float, vertex.split(","))) for vertex in line.split(";")]
    return [(vertex["lon"], vertex["lat"]) for vertex in line]


def text_of(lines: list[list[LonLat]]) -> str | None:
    return (
        "|".join(
            ";".join(f"{lon:.6f},{lat:.6f}" for lon, lat in points) for points in lines
        )
        or None
    )
