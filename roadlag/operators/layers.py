"""Map layer geometry and GeoJSON output for bus streets, routes and GPS tracks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import exprs, geojson, not_null
from roadlag.functions.clock import TimeWindow, seconds_between, whole_seconds_between
from roadlag.functions.geometry import collect_line, distance_to_lines
from roadlag.operators.activity import shape_routes
from roadlag.operators.edges import deduplicate_edges
from roadlag.operators.roads import deduplicate_roads
from roadlag.operators.skew import lookup, get_top_n

FRAME_INTERVAL_SECONDS = 5
ROAD_FEATURE = geojson.feature(
    geojson.multi_line_string("the_geom"), ["way_id", "name", "type", "z_order"]
)


def find_nearest_roads(
    roads: DataFrame, lon: float, lat: float, count: int
) -> DataFrame:
    """Return the `count` roads nearest to a point, with their `distance` in planar degrees and rank (`place`)."""
    with_distance = roads.selectExpr(
        "*", f"{distance_to_lines(lon, lat, 'the_geom')} AS distance"
    )
    return get_top_n(
        with_distance, ["distance IS NULL", "round(distance, 9)", "way_id"], count
    )


def to_line_features(df: DataFrame) -> DataFrame:
    """Convert each row to a LineString Feature from the_geom, with all other columns as properties."""
    properties = [name for name in df.columns if name != "the_geom"]
    return df.selectExpr(
        f"{geojson.feature(geojson.line_string('the_geom'), properties)} AS value"
    )


def to_point_features(df: DataFrame) -> DataFrame:
    """Convert each row to a Point Feature at lon and lat, with all columns as properties."""
    return df.selectExpr(
        f"{geojson.feature(geojson.geometry('Point', 'array(lon, lat)'), df.columns)} AS value"
    )


def to_feature_collection(ranked_df: DataFrame, feature_expr: str) -> DataFrame:
    """Serialize top-N rows, ranked by `place` starting at 1, as the text lines of one FeatureCollection file.

    A single file is written by a single task, so use one Feature per line for layers of unbounded size.
    """
    header_footer = ranked_df.sparkSession.sql(
        """VALUES (0, 0, '{"type":"FeatureCollection","features":['), (2, 0, ']}') AS t(section, place, value)"""
    )
    features = ranked_df.selectExpr(
        "1 AS section",
        "place",
        f"concat(if(place > 1, ',', ''), {feature_expr}) AS value",
    )
    return (
        features.unionByName(header_footer)
        .repartition(1)
        .sortWithinPartitions("section", "place")
        .select("value")
    )


def build_route_layers(
    trips: DataFrame, shape_lines: DataFrame, edges: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return each route's 'planned' shapes, 'matched' edges and 'gps' tracks as route_id, layer, feature_id, lines."""
    planned = shape_lines.selectExpr(
        "shape_id", "array(the_geom) AS lines", "'planned' AS layer"
    )
    matched = (
        deduplicate_edges(edges)
        .groupBy("shape_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(edge_seq_num, the_geom))).the_geom AS lines"
            )
        )
        .selectExpr("*", "'matched' AS layer")
    )
    tracks = (
        reports.filter(not_null("lon", "lat"))
        .groupBy("run_id", "scheduled_trip_id")
        .agg(expr(f"array({collect_line('datetime')}) AS lines"))
    )
    trip_routes = (
        trips.filter("route_id IS NOT NULL")
        .select("scheduled_trip_id", "route_id")
        .distinct()
    )
    shape_layers = lookup(
        planned.unionByName(matched), shape_routes(trips), ["shape_id"]
    )
    gps_layer = lookup(tracks, trip_routes, ["scheduled_trip_id"])
    return shape_layers.selectExpr(
        "route_id", "layer", "shape_id AS feature_id", "lines"
    ).unionByName(
        gps_layer.selectExpr(
            "route_id", "'gps' AS layer", "string(run_id) AS feature_id", "lines"
        )
    )


def to_route_features(layers: DataFrame) -> DataFrame:
    """Convert `build_route_layers` rows to Features: a MultiLineString for matched edges, otherwise a LineString."""
    geometry = f"if(layer = 'matched', {geojson.multi_line_string('lines')}, {geojson.line_string('lines[0]')})"
    return layers.selectExpr(
        f"{geojson.feature(geometry, ['route_id', 'layer', 'feature_id'])} AS value"
    )


def build_road_trajectories(matches: DataFrame, reports: DataFrame) -> DataFrame:
    """Build the reported trajectory (the_geom) per run and way, with each point's offset in seconds from first_seen."""
    way_matches = (
        matches.filter("interp = 0 AND way_id IS NOT NULL")
        .select("run_id", "datetime", "way_id")
        .distinct()
    )
    return (
        way_matches.join(reports.filter(not_null("lon", "lat")), ["run_id", "datetime"])
        .groupBy("way_id", "run_id")
        .agg(expr("sort_array(collect_list(struct(datetime, lon, lat))) AS track"))
        .selectExpr(
            "way_id",
            "run_id",
            "size(track) AS n_points",
            "track[0].datetime AS first_seen",
            "element_at(track, -1).datetime AS last_seen",
            "transform(track, fix -> struct(fix.lon AS lon, fix.lat AS lat)) AS the_geom",
            f"transform(track, fix -> {whole_seconds_between('track[0].datetime', 'fix.datetime')}) AS offsets",
        )
    )


def build_animation_frames(
    matches: DataFrame,
    reports: DataFrame,
    roads: DataFrame,
    window: TimeWindow,
    interval: int = FRAME_INTERVAL_SECONDS,
) -> DataFrame:
    """Resample each run's position and deviation every `interval` seconds of the window, with the bus count on its way.

    Uses reports that have a way and coordinates, and interpolates linearly when two such reports are consecutive.
    """
    start = f"TIMESTAMP_NTZ '{window.start}'"
    last_frame = int((window.end - window.start).total_seconds() // interval)
    observed = matches.filter("interp = 0").select(
        *"run_id datetime edge_seq_num way_id route_id deviation".split()
    )
    overlaps = f"max(datetime) >= {start} AND min(datetime) <= TIMESTAMP_NTZ '{window.end}' AS overlaps"
    active_runs = observed.groupBy("run_id").agg(*exprs(overlaps)).filter("overlaps")
    positions = reports.filter(not_null("lon", "lat")).select(
        "run_id", "datetime", "lon", "lat"
    )
    elapsed = seconds_between(start, "datetime")
    fix = f"if({not_null('way_id', 'lon')}, struct({elapsed} AS clock, way_id, route_id, lon, lat, deviation), NULL)"
    interpolated_cols = (
        f"if(share = 0, fix.{name}, fix.{name} + (next.{name} - fix.{name}) * share) AS {name}"
        for name in ("lon", "lat", "deviation")
    )
    return (
        observed.join(active_runs, "run_id", "left_semi")
        .distinct()
        .join(
            positions.join(active_runs, "run_id", "left_semi"),
            ["run_id", "datetime"],
            "left",
        )
        .selectExpr("*", f"{fix} AS fix")
        .selectExpr(
            "*",
            "lead(fix) OVER (PARTITION BY run_id ORDER BY datetime, edge_seq_num NULLS LAST) AS next",
        )
        .filter("fix IS NOT NULL")
        .selectExpr(
            "*",
            f"greatest(ceil(fix.clock / {interval}), 0) AS first",
            f"least(coalesce(ceil(next.clock / {interval}) - 1, floor(fix.clock / {interval})), {last_frame}) AS last",
        )
        .filter("first <= last")
        .selectExpr("*", "explode(sequence(first, last)) AS frame")
        .selectExpr(
            "*",
            f"coalesce((frame * {interval} - fix.clock) / (next.clock - fix.clock), 0) AS share",
        )
        .selectExpr(
            "run_id",
            f"{start} + frame * INTERVAL {interval} SECONDS AS frame_ts",
            *(
                f"if(share <= 0.5, fix, next).{name} AS {name}"
                for name in ("way_id", "route_id")
            ),
            *interpolated_cols,
        )
        .transform(
            lookup,
            deduplicate_roads(roads.select("way_id", "name")),
            ["way_id"],
            "left",
        )
        .selectExpr(
            *"run_id frame_ts way_id name route_id lon lat deviation".split(),
            "count(*) OVER (PARTITION BY way_id, frame_ts) AS n_buses",
        )
    )
