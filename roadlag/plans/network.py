"""Jobs that prepare the route network: shape lines, matched edges and edge way ranges."""

from pyspark.sql import DataFrame

from roadlag.functions import real
from roadlag.functions.clock import TimeWindow
from roadlag.functions.geometry import NOMINAL_DEGREES_PER_METRE
from roadlag.operators import map_matching, shapes
from roadlag.operators.activity import shape_activity
from roadlag.operators.edges import edge_ranges, summarise_shape_readiness
from roadlag.operators.roads import road_points, road_segments
from roadlag.operators.simplify import TOLERANCE_METRES
from roadlag.operators.skew import lookup, anti_join
from roadlag.plans.indexing import get_or_build_index
from roadlag.plans.loading import load_match_responses
from roadlag.session import run_concurrently
from roadlag.storage.paths import materialize
from roadlag.storage.warehouse import JSON_LINES, Warehouse, upsert

_RANGE_INPUTS = ("matched_ways", "roads")


def with_scale(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add `mrad` (planar degrees per metre) from each shape's regional scale, or the nominal scale if uncalibrated."""
    scales = warehouse.view("shape_scales")
    if not scales.exists():
        return df.selectExpr("*", f"{real(NOMINAL_DEGREES_PER_METRE)} AS mrad")
    return lookup(
        df, scales.read().select("shape_id", "mrad"), ["shape_id"], "left"
    ).fillna({"mrad": NOMINAL_DEGREES_PER_METRE})


def filter_points_away_from_stops(
    warehouse: Warehouse, points: DataFrame, stop_metres: float = shapes.STOP_METRES
) -> DataFrame:
    """Return the shape points that are more than `stop_metres` from every stop."""
    stops = warehouse.read("stops")
    if not warehouse.view("shape_scales").exists():
        return shapes.drop_points_near_stops(
            points, stops, stop_metres * NOMINAL_DEGREES_PER_METRE
        )
    scaled_points = with_scale(warehouse, points)
    return shapes.drop_points_near_stops(
        scaled_points, stops, f"{real(stop_metres)} * mrad"
    ).drop("mrad")


def build_lines_for_matching(warehouse: Warehouse) -> DataFrame:
    """Build a line for each shape from the current tables, excluding points near stops."""
    return shapes.build_shape_lines(
        filter_points_away_from_stops(warehouse, warehouse.read("shapes"))
    )


def get_current_ranges(
    warehouse: Warehouse, shape_ids: DataFrame | None = None
) -> DataFrame:
    """Return each edge's way range, optionally filtered to `shape_ids`. Reuses `edge_ranges` if it is up to date."""
    stored_ranges = warehouse.view("edge_ranges")
    is_current = stored_ranges.holds(warehouse.state_of(*_RANGE_INPUTS))
    df = stored_ranges.read() if is_current else warehouse.read("matched_ways")
    if shape_ids is not None:
        df = df.join(shape_ids, "shape_id", "left_semi")
    return (
        df if is_current else edge_ranges(df, warehouse.view("roads").read_or_empty())
    )


def store_ranges(warehouse: Warehouse, ranges: DataFrame | None = None) -> DataFrame:
    """Refresh and return `edge_ranges`, using the precomputed `ranges` if provided."""
    ranges = get_current_ranges(warehouse) if ranges is None else ranges
    return warehouse.table("edge_ranges").replace(
        ranges, warehouse.state_of(*_RANGE_INPUTS)
    )


def prepare_shape_lines(
    warehouse: Warehouse,
    stop_metres: float = shapes.STOP_METRES,
    tolerance_metres: float = TOLERANCE_METRES,
) -> DataFrame:
    """Overwrite `shape_points_off_stops`, then `matching_lines` with each shape's full and simplified line."""
    writer_id, input_state = warehouse.state_of("shapes", "stops", "shape_scales")
    idempotency_key = writer_id, f"{input_state} {stop_metres:g} {tolerance_metres:g}"
    filtered_points = filter_points_away_from_stops(
        warehouse, warehouse.read("shapes"), stop_metres
    )
    lines = with_scale(
        warehouse,
        shapes.build_shape_lines(
            warehouse.table("shape_points_off_stops").replace(
                filtered_points, idempotency_key
            )
        ),
    )
    simplified = shapes.simplify_lines(lines, f"{real(tolerance_metres)} * mrad")
    return warehouse.table("matching_lines").replace(
        simplified.drop("mrad"), idempotency_key
    )


def request_shape_matches(
    warehouse: Warehouse, window: TimeWindow, quota: int | None = None
) -> DataFrame:
    """Write a request body for each unmatched shape with reports in `window` to `match_requests`, as JSON Lines.

    If `quota` is set, limit the requests to that many of the most active shapes.
    """
    activity = shape_activity(
        warehouse.read("bus_position", window), warehouse.read("trips")
    )
    edges = warehouse.table("matched_ways").read_or_empty()
    requests = shapes.build_match_requests(
        build_lines_for_matching(warehouse), activity, edges
    )
    if quota is not None:
        requests = requests.filter(f"priority <= {quota:d}")
    return warehouse.table("match_requests", JSON_LINES).replace(requests)


def label_edge_ranges(
    warehouse: Warehouse, ranges: DataFrame | None = None
) -> DataFrame:
    """Refresh `road_points`, `road_segments` and `edge_ranges`, and return the ranges."""
    roads = warehouse.read("roads")
    idempotency_key = warehouse.state_of("roads")
    *_, stored_ranges = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("road_points").replace(
            road_points(roads), idempotency_key
        ),
        lambda: warehouse.table("road_segments").replace(
            road_segments(roads), idempotency_key
        ),
        lambda: store_ranges(warehouse, ranges),
    )
    return stored_ranges


def match_shapes_to_roads(warehouse: Warehouse) -> DataFrame:
    """Map-match the shapes that have neither edges nor a saved response, and return their paths.

    Appends to `matched_ways` and upserts into `matched_shape` and `matched_point`. Processed shapes, including those
    with no match, are recorded in `map_matched_shapes` and skipped on reruns. Road segments pruned for making a path
    too long are written to `surplus_segments`. Only the `road_index` tiles covering the shapes are read.
    """
    key_cols = ["shape_id"]
    edges_table = warehouse.table("matched_ways")
    processed_table = warehouse.table(
        "map_matched_shapes", columns={"shape_id": "string"}
    )
    processed_ids = processed_table.read_or_empty()
    for table in (edges_table, warehouse.table("match_responses")):
        processed_ids = processed_ids.unionByName(
            table.read_or_empty().select(*key_cols)
        )
    pending_shapes = anti_join(warehouse.read("shapes"), processed_ids, key_cols)
    lines = shapes.build_shape_lines(
        filter_points_away_from_stops(warehouse, pending_shapes)
    )
    vertices = lines.filter("size(the_geom) > 1").selectExpr(
        *key_cols, "posexplode(the_geom) AS (seq, vertex)"
    )
    points, road_index = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            vertices.selectExpr(*key_cols, "seq", "vertex.*"), "shape-points"
        ),
        lambda: get_or_build_index(warehouse, "road"),
    )

    moves = map_matching.match_traces(
        points, road_index, key_cols, map_matching.SHAPE_SETTINGS
    )
    if points.isEmpty():
        return map_matching.build_shape_edges(moves).limit(0)
    moves = materialize(moves, "moves")
    matched_points = map_matching.build_matched_points(
        points, moves, key_cols
    ).withColumnRenamed("seq", "shape_pt_sequence")
    paths, *_ = run_concurrently(
        warehouse.spark,
        lambda: materialize(map_matching.build_shape_edges(moves), "paths"),
        lambda: upsert(
            warehouse.table("matched_point"), matched_points, key_cols, points
        ),
        lambda: upsert(
            warehouse.table("surplus_segments"),
            map_matching.get_pruned_moves(moves, key_cols),
            key_cols,
            points,
        ),
    )
    upsert(
        warehouse.table("matched_shape"),
        map_matching.extract_matched_vertices(paths),
        key_cols,
        points,
    )
    edges_table.append(paths)
    processed_table.append(points.select(*key_cols).distinct())
    return paths


def prepare_route_network(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Build labelled edges from shape points and saved responses, and return a readiness summary per shape.

    Stages whose inputs are unchanged since their last successful run are skipped.
    """

    def load_and_label_edges() -> DataFrame:
        load_match_responses(warehouse, responses)
        return label_edge_ranges(warehouse)

    lines, ranges = run_concurrently(
        warehouse.spark, lambda: prepare_shape_lines(warehouse), load_and_label_edges
    )
    loaded_responses = warehouse.read("loaded_responses").filter("n_edges > 0")
    return summarise_shape_readiness(
        warehouse.read("shapes"),
        lines,
        warehouse.read("matched_ways"),
        ranges,
        loaded_responses,
    )
