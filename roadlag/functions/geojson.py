"""Serialize lines and features as GeoJSON (RFC 7946). Positions are written longitude first."""

from collections.abc import Sequence


def line_coordinates(line: str) -> str:
    """Convert a line to an array of `[lon, lat]` pairs. A single vertex is duplicated, as a LineString needs two."""
    padded_line = f"if(size({line}) = 1, concat({line}, {line}), {line})"
    return f"transform({padded_line}, vertex -> array(vertex.lon, vertex.lat))"


def geometry(geometry_type: str, coordinates: str) -> str:
    """Serialize a geometry object; null if its coordinates are null."""
    return f"""concat('{{"type":"{geometry_type}","coordinates":', to_json({coordinates}), '}}')"""


def line_string(line: str) -> str:
    """Serialize a line as a LineString."""
    return geometry("LineString", line_coordinates(line))


def multi_line_string(lines: str) -> str:
    """Serialize an array of lines as a MultiLineString."""
    return geometry(
        "MultiLineString", f"transform({lines}, part -> {line_coordinates('part')})"
    )


def feature(geometry_json: str, properties: Sequence[str]) -> str:
    """Serialize a Feature as single-line JSON. Null properties and a null geometry are written as `null`."""
    properties_json = (
        f"to_json(struct({', '.join(properties)}), map('ignoreNullFields', 'false'))"
    )
    return (
        f"""concat('{{"type":"Feature","geometry":', coalesce({geometry_json}, 'null'),"""
        f""" ',"properties":', {properties_json}, '}}')"""
    )
