"""Distances and headings on the WGS84 ellipsoid."""

import math

from pyspark.sql import DataFrame

from roadlag.functions import prevent_filter_pushdown, real
from roadlag.functions.geometry import Pair

# The WGS84 ellipsoid: equatorial radius in metres, flattening, and squared eccentricity.
EQUATORIAL_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563
ECCENTRICITY_SQUARED = 0.00669437999014

EQUATOR_METRES_PER_DEGREE = EQUATORIAL_RADIUS * math.pi / 180
MIN_METRES_PER_DEGREE_LAT = EQUATOR_METRES_PER_DEGREE * (1 - ECCENTRICITY_SQUARED)
MAX_METRES_PER_DEGREE = EQUATOR_METRES_PER_DEGREE / (1 - FLATTENING)

# Each iteration reduces the error about 300-fold, and the initial estimate is already accurate at city scale.
_VINCENTY_ITERATIONS = 3
_ARC_SINE = "sqrt(pow(_cos2 * sin(_lon), 2) + pow(_cos1 * _sin2 - _sin1 * _cos2 * cos(_lon), 2))"
_ARC_TERMS = (
    f"{_ARC_SINE} AS _sin",
    "_sin1 * _sin2 + _cos1 * _cos2 * cos(_lon) AS _cos",
    f"coalesce(try_divide(_cos1 * _cos2 * sin(_lon), {_ARC_SINE}), 0D) AS _azimuth",
)


def metres_per_degree(lat: str) -> Pair:
    """Return the metres per degree of longitude and of latitude at `lat`."""
    w = f"(1 - {real(ECCENTRICITY_SQUARED)} * pow(sin(radians({lat})), 2))"
    return (
        f"({real(EQUATOR_METRES_PER_DEGREE)} * cos(radians({lat})) / sqrt({w}))",
        f"({real(MIN_METRES_PER_DEGREE_LAT)} / pow({w}, 1.5D))",
    )


def buffer_degrees(metres: float | str, lat: str) -> Pair:
    """Return (lon, lat) buffers in degrees guaranteed to cover `metres` (a number or expression) at `lat`."""
    lat_buffer = f"({real(metres)} / {real(MIN_METRES_PER_DEGREE_LAT)})"
    return (
        f"({lat_buffer} / cos(radians(least(abs({lat}) + {lat_buffer}, 89D))))",
        lat_buffer,
    )


def heading(start: Pair, end: Pair) -> str:
    """Return the compass heading of a short segment in whole degrees, from 0 (north) to 359."""
    lon_scale, lat_scale = metres_per_degree(start[1])
    angle = f"degrees(atan2(({end[0]} - {start[0]}) * {lon_scale}, ({end[1]} - {start[1]}) * {lat_scale}))"
    return f"((rint({angle}) + 360) % 360)"


def with_geodesic_metres(
    df: DataFrame, start: Pair, end: Pair, output_col: str
) -> DataFrame:
    """Add the geodesic distance in metres between two (lon, lat) points; null if any coordinate is null.

    Uses Vincenty's inverse method (1975) with a fixed number of iterations. Each iteration is a few
    projections, so the whole computation stays in generated code. Not intended for antipodal points.
    """
    f, input_cols = real(FLATTENING), df.columns

    # Map both points onto the auxiliary sphere.
    sphere_terms = {"_span": f"radians({end[0]} - {start[0]})"}
    for n, lat in ((1, start[1]), (2, end[1])):
        tan_u = f"((1 - {f}) * tan(radians({lat})))"
        sphere_terms[f"_cos{n}"] = f"1 / sqrt(1 + pow({tan_u}, 2))"
        sphere_terms[f"_sin{n}"] = f"{tan_u} / sqrt(1 + pow({tan_u}, 2))"
    df = df.selectExpr(
        "*", *(f"{value} AS {term}" for term, value in sphere_terms.items())
    )

    # Iteratively refine the angular distance and longitude difference on the auxiliary sphere.
    sigma = "atan2(_sin, _cos)"
    cos_sq_alpha = "(1 - _azimuth * _azimuth)"
    cos_2sigma_m = f"coalesce(_cos - try_divide(2 * _sin1 * _sin2, {cos_sq_alpha}), 0D)"
    second_order_term = f"_cos * (2 * pow({cos_2sigma_m}, 2) - 1)"
    c = f"({f} / 16 * {cos_sq_alpha} * (4 + {f} * (4 - 3 * {cos_sq_alpha})))"
    initial_lambda = f"_span / sqrt(1 - {real(ECCENTRICITY_SQUARED)} * _cos1 * _cos2)"
    next_lambda = f"_span + (1 - {c}) * {f} * _azimuth * ({sigma} + {c} * _sin * ({cos_2sigma_m} + {c} * {second_order_term}))"
    for n in range(_VINCENTY_ITERATIONS):
        df = df.selectExpr(
            "* EXCEPT (_sin, _cos, _azimuth)" if n else "*",
            f"{next_lambda if n else initial_lambda} AS _lon",
        )
        df = df.selectExpr("* EXCEPT (_lon)", *_ARC_TERMS)

    # Convert the angular distance to a distance on the ellipsoid.
    df = df.selectExpr(
        "*",
        f"1 - 2 / (1 + sqrt(1 + {cos_sq_alpha} * {real(1 / (1 - FLATTENING) ** 2 - 1)})) AS _k",
    )
    a = "((1 + _k * _k / 4) / (1 - _k))"
    b = "(_k * (1 - 3 * _k * _k / 8))"
    third_order_term = f"{b} / 6 * {cos_2sigma_m} * (4 * _sin * _sin - 3) * (4 * pow({cos_2sigma_m}, 2) - 3)"
    delta_sigma = f"{b} * _sin * ({cos_2sigma_m} + {b} / 4 * ({second_order_term} - {third_order_term}))"
    metres = f"{real(EQUATORIAL_RADIUS * (1 - FLATTENING))} * {a} * ({sigma} - {delta_sigma})"
    return df.selectExpr(
        *input_cols, f"{prevent_filter_pushdown(metres)} AS {output_col}"
    )
