"""Estimate stop arrival times for each run.

Stops and reports are projected onto the shape's edges, and each arrival is interpolated between the
reports before and after the stop. Geometry is planar in integer microdegrees, and positions are integer
micrometres, so that ties and boundary comparisons are exact.
"""

from pyspark.sql import DataFrame

from roadlag.functions import prevent_filter_pushdown, exprs, not_null, real
from roadlag.functions.clock import floor_time, peak_period, whole_seconds_between
from roadlag.functions.geodesy import MAX_METRES_PER_DEGREE
from roadlag.functions.geometry import NOMINAL_DEGREES_PER_METRE, microdegrees
from roadlag.operators import spatial
from roadlag.operators.edges import deduplicate_edges, with_edge_offsets
from roadlag.operators.skew import lookup, spread
from roadlag.schemas import EDGE_KEY

KERB_RADIUS = 15 * NOMINAL_DEGREES_PER_METRE

_UNITS_PER_KM = 10**9
_STRETCH = _UNITS_PER_KM // 2

# Project the point (x, y) onto the segment `part`. The cross product is negative for points to its right.
_DOT_PRODUCT = "((x - part.x) * part.dx + (y - part.y) * part.dy)"
_CROSS_PRODUCT = "((y - part.y) * part.dx - (x - part.x) * part.dy)"
_SQUARED_DISTANCE = f"""CASE
    WHEN {_DOT_PRODUCT} <= 0 THEN pow(x - part.x, 2) + pow(y - part.y, 2)
    WHEN {_DOT_PRODUCT} >= part.squared THEN pow(x - part.x - part.dx, 2) + pow(y - part.y - part.dy, 2)
    ELSE pow({_CROSS_PRODUCT}, 2) / part.squared
END"""
_KM_ALONG_SHAPE = f"part.start_km + part.km * least(greatest(try_divide({_DOT_PRODUCT}, part.squared), 0), 1)"
_SEGMENT_PROJECTION = f"""struct({_SQUARED_DISTANCE} AS away, part.edge_seq_num AS edge, part.point_num AS segment,
    {_CROSS_PRODUCT} < 0 AS is_right, floor(({_KM_ALONG_SHAPE}) * {_UNITS_PER_KM} + 0.5D) AS position)"""


def measured_segments(edges: DataFrame) -> DataFrame:
    """Explode deduplicated edges into segments, each with a `part` struct locating it along its shape."""
    edge_window = f"PARTITION BY {', '.join(EDGE_KEY)}"
    lines = with_edge_offsets(deduplicate_edges(edges)).select(
        *EDGE_KEY, "start_km", "length", "the_geom"
    )
    x, y, to_x, to_y = map(microdegrees, (*spatial.SEGMENT_START, *spatial.SEGMENT_END))
    return (
        spatial.explode_segments(lines, "the_geom")
        .selectExpr(
            "*", f"{x} AS x", f"{y} AS y", f"{to_x} - {x} AS dx", f"{to_y} - {y} AS dy"
        )
        .selectExpr(
            "*",
            f"coalesce(length * try_divide(hypot(dx, dy), sum(hypot(dx, dy)) OVER ({edge_window})), 0) AS km",
        )
        .selectExpr(
            "*",
            f"start_km + sum(km) OVER ({edge_window} ORDER BY point_num) - km AS from_km",
        )
        .selectExpr(
            *EDGE_KEY,
            *spatial.SEGMENT_START,
            *spatial.SEGMENT_END,
            "struct(edge_seq_num, point_num, x, y, dx, dy, dx * dx + dy * dy AS squared, from_km AS start_km, km)"
            " AS part",
        )
    )


def served_stops(
    stops: DataFrame, segments: DataFrame, radius: float = KERB_RADIUS
) -> DataFrame:
    """Return the stops served by each shape, with their first stop_position.

    A stop is served if it lies to the right of the shape's nearest segment and within `radius` degrees of it.
    """
    stop_locations = stops.filter(
        not_null("stop_id", "stop_lon", "stop_lat")
    ).selectExpr("stop_id", "double(stop_lon) AS lon", "double(stop_lat) AS lat")
    cell_size = 8 * radius
    return (
        spatial.with_cell(_with_microdegrees(stop_locations.distinct()), cell_size)
        .join(
            spatial.cover_segments(segments, cell_size, radius * MAX_METRES_PER_DEGREE),
            spatial.CELL,
        )
        .groupBy("shape_id", "stop_id", "x", "y")
        .agg(*exprs(f"min({_SEGMENT_PROJECTION}) AS spot"))
        .filter(f"spot.is_right AND spot.away <= {real((radius * 1e6) ** 2)}")
        .groupBy("shape_id", "stop_id")
        .agg(*exprs("min(spot.position) AS stop_position"))
    )


def stop_arrivals(
    matches: DataFrame, reports: DataFrame, segments: DataFrame, shape_stops: DataFrame
) -> DataFrame:
    """Interpolate each run's first arrival at each of its `served_stops`.

    Each arrival includes stop_km, arrived_at, gap_seconds and deviation.
    """
    observed = (
        matches.filter("interp = 0")
        .select("run_id", "datetime", "route_id", *EDGE_KEY, "deviation")
        .distinct()
    )
    gps_points = _with_microdegrees(reports.filter(not_null("lon", "lat"))).select(
        "run_id", "datetime", "x", "y"
    )
    edges = segments.groupBy(*EDGE_KEY).agg(*exprs("collect_list(part) AS parts"))
    position = prevent_filter_pushdown(
        f"array_min(transform(parts, part -> {_SEGMENT_PROJECTION})).position"
    )
    next_row = "lead(struct(datetime, position, deviation)) OVER (PARTITION BY run_id ORDER BY datetime, edge_seq_num)"
    dist_to_stop = "(stop_position - position)"
    dist_to_next = "(next.position - position)"
    offset_micros = f"CAST(next.datetime - datetime AS decimal(18,6)) * 1000000 * {dist_to_stop} div {dist_to_next}"
    arrival = f"""struct(
        route_id,
        shape_id,
        stop_position / {_UNITS_PER_KM} AS stop_km,
        {floor_time("half_later", 1)} AS arrived_at,
        {whole_seconds_between("datetime", "next.datetime")} AS gap_seconds,
        deviation + (next.deviation - deviation) * ({dist_to_stop} / {dist_to_next}) AS deviation)"""
    bucketed_stops = shape_stops.selectExpr(
        "*", f"floor(stop_position / {_STRETCH}) AS stretch"
    )
    return (
        lookup(observed.join(gps_points, ["run_id", "datetime"]), edges, EDGE_KEY)
        .selectExpr(
            "run_id",
            "datetime",
            "route_id",
            *EDGE_KEY,
            "deviation",
            f"{position} AS position",
        )
        .selectExpr("*", f"{next_row} AS next")
        .filter("position < next.position")
        .selectExpr(
            "*",
            f"explode(sequence(floor(position / {_STRETCH}), floor(next.position / {_STRETCH}))) stretch",
        )
        .join(bucketed_stops, ["shape_id", "stretch"])
        .filter("position < stop_position AND stop_position <= next.position")
        .selectExpr(
            "*",
            f"datetime + ({offset_micros} + 500000) * INTERVAL 1 MICROSECOND AS half_later",
        )
        .groupBy("run_id", "stop_id")
        .agg(*exprs(f"min_by({arrival}, datetime) AS arrival"))
        .select("run_id", "stop_id", "arrival.*")
    )


def journey_times(arrivals: DataFrame) -> DataFrame:
    """Aggregate journey times by from_stop_id, to_stop_id and peak period at boarding.

    Returns journey, route and day counts, and the mean, median and 95th percentile duration in seconds.

    A journey is a pair of `stop_arrivals` from one run, the second later and farther along the shape. A run arrives
    once per stop, so the shape's stop count bounds the number of pairs. Exact percentiles are computed from counts
    per whole second, pre-aggregated before the shuffle, which avoids sorting every journey of a busy stop pair.
    """
    group_keys = ["from_stop_id", "to_stop_id", "peak"]
    stop_event = f"struct(stop_km, arrived_at, stop_id, route_id, coalesce({peak_period('arrived_at')}, 'off') AS peak)"
    window = f"PARTITION BY {', '.join(group_keys)}"
    return (
        spread(arrivals, "run_id")
        .groupBy("run_id")
        .agg(*exprs(f"collect_list({stop_event}) AS calls"))
        .selectExpr("calls", "explode(calls) AS boarding")
        .selectExpr("boarding", "inline(calls)")
        .filter("stop_km > boarding.stop_km AND arrived_at > boarding.arrived_at")
        .groupBy(
            *exprs(
                "boarding.stop_id AS from_stop_id",
                "stop_id AS to_stop_id",
                "boarding.peak AS peak",
                "boarding.route_id AS route_id",
                "date(boarding.arrived_at) AS day",
                f"{whole_seconds_between('boarding.arrived_at', 'arrived_at')} AS seconds",
            )
        )
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({window} ORDER BY seconds) AS so_far",
            f"sum(count) OVER ({window}) AS n",
        )
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "sum(count) AS n_journeys",
                "bigint(size(collect_set(route_id))) AS n_routes",
                "bigint(size(collect_set(day))) AS n_days",
                "sum(seconds * count) / sum(count) AS avg_seconds",
                "min(seconds) FILTER (WHERE 100 * so_far >= 50 * n) AS median_seconds",
                "min(seconds) FILTER (WHERE 100 * so_far >= 95 * n) AS p95_seconds",
            )
        )
    )


def _with_microdegrees(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "*", f"{microdegrees('lon')} AS x", f"{microdegrees('lat')} AS y"
    )
