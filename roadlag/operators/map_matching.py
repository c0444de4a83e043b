"""Map matching of traces (planned shapes or reported tracks) to the road network.

Spark reads only the road index partitions that cover the traces. It splits the traces into overlapping pieces, uses
grid joins to find each point's candidate segments and the roads around each batch of neighbouring pieces, and merges
the chosen segments into edges. Only path selection within one piece's corridor runs in Python (see `path_choice`).
Adjacent pieces are joined only where both chose the same road; a trace with conflicts is retried with longer pieces.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from roadlag.functions import exprs, real
from roadlag.functions.geodesy import (
    MAX_METRES_PER_DEGREE,
    heading,
    metres_per_degree,
    with_geodesic_metres,
)
from roadlag.functions.geometry import has_fix, segment_fraction
from roadlag.operators import spatial, tiles
from roadlag.operators.activity import trip_assignments
from roadlag.operators.edges import deduplicate_edges
from roadlag.operators.path_choice import Candidate, Link, Move, choose_path
from roadlag.operators.roads import SEARCH_RADIUS
from roadlag.operators.routing import (
    build_adjacency_list,
    find_junctions,
    encode_node_id,
    segments_to_links,
)
from roadlag.operators.skew import lookup, spread, with_lookup_column
from roadlag.schemas import to_ddl
from roadlag.storage.paths import materialize

TRACK_KEY = ["run_id", "started_at", "reason"]
MIN_DETOUR_REPORTS = 3

_CELL_DEGREES = 0.0015
_SEGMENT_KEY = ["way_id", "line_num", "point_num"]
_NODES = ["from_node", "to_node"]

# Candidate search cells are much wider than the search radius, so most segments cover only one or two.
_SEARCH_CELL_DEGREES = 0.005

# Traces are grouped by the grid cell of their centroid (`district`) and matched in batches of about _BATCH_POINTS.
_BATCH_CELL_DEGREES = 0.05
_BATCH_POINTS = 5000

# Upper bound on the ratio of a segment's geodesic length to its planar length.
_PLANAR_MARGIN_FACTOR = 1.002


@dataclass(frozen=True)
class MatchSettings:
    """Map matching parameters. Distances are in metres; piece and overlap sizes are in points.

    If set, `longest_path` is (factor, slack in metres) and limits path length to factor * trace length + slack.
    """

    noise: float = 4.0
    search_radius: float = 50.0
    corridor_margin: float = 50.0
    piece_points: int = 1000
    overlap_points: int = 30
    longest_path: tuple[float, float] | None = None


SHAPE_SETTINGS = MatchSettings(longest_path=(1.1, 400.0))
TRACK_SETTINGS = MatchSettings(noise=8.0, corridor_margin=100.0)


def match_traces(
    points: DataFrame,
    index: DataFrame,
    trace_key: Sequence[str],
    settings: MatchSettings,
) -> DataFrame:
    """Match points (the `trace_key` columns, zero-based seq, lon, lat) to the roads in a `tiles.road_items` index.

    Returns the moves of every trace with their edge_seq_num, for `build_path_edges` and `build_matched_points`.
    An edge ends where the path leaves its line, reverses, or meets another way. Points with no nearby
    road are skipped, and the path connects the remaining points regardless of distance. Moves that
    would exceed the path length limit have a null edge_seq_num; see `get_pruned_moves`.
    """
    valid_legs = tiles.points_to_legs(points.filter("abs(lat) <= 90"))
    nearby_segments = tiles.find_items_near_legs(
        index, valid_legs, 1.01 * settings.search_radius
    )
    pending = materialize(
        _find_road_candidates(points, nearby_segments, trace_key, settings),
        "candidates",
    )
    results = []
    while True:
        moves = materialize(_match_pieces(pending, index, trace_key, settings), "moves")
        trimmed_moves = moves.filter(f"step div {settings.piece_points} = piece")
        conflicts = _find_seam_conflicts(moves, trace_key, settings)
        if moves.filter("piece > 0").isEmpty() or conflicts.isEmpty():
            results.append(trimmed_moves)
            break
        results.append(trimmed_moves.join(conflicts, list(trace_key), "left_anti"))
        pending = pending.join(conflicts, list(trace_key), "left_semi")
        settings = replace(
            settings,
            piece_points=4 * settings.piece_points,
            overlap_points=settings.piece_points,
        )
    moves = _with_edge_numbers(
        reduce(DataFrame.unionByName, results).drop("step"), index, trace_key
    )
    return (
        _prune_to_max_length(moves, points, trace_key, *settings.longest_path)
        if settings.longest_path
        else moves
    )


def build_path_edges(moves: DataFrame, trace_key: Sequence[str]) -> DataFrame:
    """Aggregate moves into one row per path edge, with its way range, length in km, first point (seq) and geometry."""
    traversals = moves.filter("along IS NULL AND edge_seq_num IS NOT NULL")
    return (
        with_geodesic_metres(
            traversals, spatial.SEGMENT_START, spatial.SEGMENT_END, "exact"
        )
        .groupBy(*trace_key, "edge_seq_num", "way_id", "line_num")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(piece, move, start, end))) AS steps",
                "sum(exact) / 1000 AS length",
                "min(seq) AS seq",
            )
        )
        .selectExpr(
            *trace_key,
            "edge_seq_num",
            "way_id",
            "line_num",
            "steps[0].start.number AS start_point_num",
            "element_at(steps, -1).end.number AS end_point_num",
            "length",
            "seq",
            "array_prepend(steps.end.vertex, steps[0].start.vertex) AS the_geom",
        )
    )


def with_entry_times(
    edges: DataFrame, points: DataFrame, trace_key: Sequence[str]
) -> DataFrame:
    """Replace seq in `build_path_edges` output with entered_at, that point's datetime. Point numbers must have no gaps.

    The edges are already partitioned by trace, so joining to one timestamp array per trace avoids reshuffling them.
    """
    points_by_trace = spread(
        points.select(*trace_key, "seq", "datetime"), *trace_key
    ).groupBy(*trace_key)
    trace_times = points_by_trace.agg(
        *exprs("sort_array(collect_list(struct(seq, datetime))).datetime AS times")
    )
    return edges.join(trace_times, list(trace_key)).selectExpr(
        "* EXCEPT (seq, times)", "times[seq] AS entered_at"
    )


def get_pruned_moves(moves: DataFrame, trace_key: Sequence[str]) -> DataFrame:
    """Return the road segments pruned from each path to meet the length limit, with their length in metres."""
    return moves.filter("along IS NULL AND edge_seq_num IS NULL").select(
        *trace_key, *_SEGMENT_KEY, "metres"
    )


def build_shape_edges(moves: DataFrame) -> DataFrame:
    """Run `build_path_edges` for shapes, adding names, road class, headings and vertex indices in the matched line."""
    paths = build_path_edges(moves, ["shape_id", "name", "type"])
    window = "OVER (PARTITION BY shape_id ORDER BY edge_seq_num)"

    def vertex_coords(position: int) -> tuple[str, str]:
        return (
            f"element_at(the_geom, {position}).lon",
            f"element_at(the_geom, {position}).lat",
        )

    return (
        paths.withColumnsRenamed({"name": "names", "type": "road_class"})
        .selectExpr(
            "*", f"lag(element_at(the_geom, -1)) {window} <=> the_geom[0] AS is_joined"
        )
        .selectExpr(
            "*", f"sum(size(the_geom) - int(is_joined)) {window} - 1 AS end_shape_index"
        )
        .selectExpr(
            "*",
            "end_shape_index - size(the_geom) + 1 AS begin_shape_index",
            f"{heading(vertex_coords(1), vertex_coords(2))} AS begin_heading",
            f"{heading(vertex_coords(-2), vertex_coords(-1))} AS end_heading",
        )
    )


def extract_matched_vertices(edges: DataFrame) -> DataFrame:
    """Explode each shape's edges into the numbered vertices of its matched line."""
    return (
        edges.selectExpr(
            "shape_id", "begin_shape_index", "posexplode(the_geom) AS (place, vertex)"
        )
        .selectExpr(
            "shape_id", "begin_shape_index + place AS shape_seq_num", "vertex.*"
        )
        .distinct()
    )


def build_matched_points(
    points: DataFrame, moves: DataFrame, trace_key: Sequence[str]
) -> DataFrame:
    """Return each point's snapped position, edge, fraction along that edge and offset in metres, or 'unmatched'."""
    edge_partition = f"PARTITION BY {', '.join(trace_key)}, edge_seq_num"
    traversed_metres = "if(along IS NULL, metres, 0)"
    snapped_points = (
        moves.selectExpr(
            "*",
            f"sum({traversed_metres}) OVER ({edge_partition} ORDER BY piece, move) AS passed",
            f"sum({traversed_metres}) OVER ({edge_partition}) AS whole",
        )
        .filter("along IS NOT NULL AND edge_seq_num IS NOT NULL")
        .selectExpr(
            *trace_key,
            "seq",
            "edge_seq_num AS edge_index",
            "least((passed - metres + along) / whole, 1) AS distance_along_edge",
            *(
                f"start.vertex.{axis} + (end.vertex.{axis} - start.vertex.{axis}) * along / metres AS road_{axis}"
                for axis in spatial.POINT_COORDS
            ),
        )
    )
    return points.join(snapped_points, [*trace_key, "seq"], "left").selectExpr(
        *trace_key,
        "seq",
        "round(coalesce(road_lon, lon), 6) AS lon",
        "round(coalesce(road_lat, lat), 6) AS lat",
        "if(edge_index IS NULL, 'unmatched', 'matched') AS type",
        "edge_index",
        "distance_along_edge",
        f"{_planar_distance_metres(spatial.POINT_COORDS, ('road_lon', 'road_lat'))} AS distance_from_trace_point",
    )


def find_unmatched_tracks(
    reports: DataFrame,
    trips: DataFrame,
    edges: DataFrame,
    min_reports: int = MIN_DETOUR_REPORTS,
) -> DataFrame:
    """Return the points of tracks that do not match the stored edges, keyed by `TRACK_KEY`, with their datetime.

    The reason is 'no_shape' for the whole track of a run whose trip has no matched shape, and 'detour' for
    consecutive GPS fixes with no nearby edge, plus the fixes just before and after. A track is flagged is_noise
    if it is a detour of fewer than `min_reports` fixes or a run with a single fix.
    """
    edges = deduplicate_edges(edges)
    trip_shapes = lookup(
        trip_assignments(trips), edges.select("shape_id").distinct(), ["shape_id"]
    ).drop("route_id")
    fixes = reports.filter(has_fix()).select(
        "run_id", "datetime", "scheduled_trip_id", "lon", "lat"
    )
    fixes_with_shape = lookup(fixes, trip_shapes, ["scheduled_trip_id"], "left")
    index = spatial.index_lines(
        edges.select("shape_id", "the_geom"), "the_geom", SEARCH_RADIUS
    )
    unmatched_fixes = spatial.filter_far_from_lines(
        fixes_with_shape, index, SEARCH_RADIUS, ["shape_id"]
    ).selectExpr(
        "run_id", "datetime", "if(shape_id IS NULL, 'no_shape', 'detour') AS cause"
    )
    run_window = "OVER (PARTITION BY run_id ORDER BY datetime)"
    track_partition = "PARTITION BY run_id, spell"
    is_unmatched_or_adjacent = (
        f"is_stray OR lag(is_stray) {run_window} OR lead(is_stray) {run_window}"
    )
    return (
        with_lookup_column(
            fixes.drop("scheduled_trip_id"),
            unmatched_fixes,
            ["run_id"],
            ["datetime"],
            "cause",
        )
        .selectExpr("*", "cause IS NOT NULL AS is_stray")
        .selectExpr(
            "*",
            f"count_if(NOT is_stray) {run_window} AS placed",
            f"{is_unmatched_or_adjacent} AS is_needed",
        )
        .filter("is_needed")
        # A matched fix ends one unmatched track and starts the next.
        .selectExpr(
            "*",
            "explode(if(is_stray, array(placed), array(placed - 1, placed))) AS spell",
        )
        .selectExpr(
            "*",
            f"count_if(is_stray) OVER ({track_partition}) AS n_stray",
            f"max(cause) OVER ({track_partition}) AS reason",
            f"min(datetime) OVER ({track_partition} ORDER BY datetime) AS started_at",
            f"row_number() OVER ({track_partition} ORDER BY datetime) - 1 AS seq",
        )
        .filter("n_stray > 0")
        .selectExpr(
            "*", f"n_stray < if(reason = 'detour', {min_reports}, 2) AS is_noise"
        )
        .select(*TRACK_KEY, "seq", "datetime", "lon", "lat", "is_stray", "is_noise")
    )


def _build_links(segments: DataFrame) -> DataFrame:
    links = segments_to_links(segments)
    return links.selectExpr(
        "*",
        f"{_planar_distance_metres(spatial.SEGMENT_START, spatial.SEGMENT_END)} AS metres",
    )


def _build_legs(points: DataFrame, *carry: str) -> DataFrame:
    return points.selectExpr(
        *carry,
        "previous.lon AS from_lon",
        "previous.lat AS from_lat",
        "lon AS to_lon",
        "lat AS to_lat",
    )


def _planar_distance_metres(start: tuple[str, str], end: tuple[str, str]) -> str:
    lon_scale, lat_scale = metres_per_degree(start[1])
    return f"sqrt(pow(({end[0]} - {start[0]}) * {lon_scale}, 2) + pow(({end[1]} - {start[1]}) * {lat_scale}, 2))"


def _find_road_candidates(
    points: DataFrame,
    segments: DataFrame,
    trace_key: Sequence[str],
    settings: MatchSettings,
) -> DataFrame:
    """Return the points with roads within the search radius, numbered by `step`, with the leg from the previous point.

    `options` holds the candidate positions on those roads and their distance penalties. Each trace has one `district`.
    """
    fraction = segment_fraction(
        spatial.POINT_COORDS,
        spatial.SEGMENT_START,
        spatial.SEGMENT_END,
        spatial.LOCAL_SCALE,
    )
    candidate = f"struct({', '.join(_SEGMENT_KEY)}, along, away * away / {real(settings.noise)} AS penalty)"
    ordered_window = f"OVER (PARTITION BY {', '.join(trace_key)} ORDER BY seq)"
    trace_window = f"OVER (PARTITION BY {', '.join(trace_key)})"
    centroid_cell = ", ".join(
        f"floor(avg({axis}) {trace_window} / {real(_BATCH_CELL_DEGREES)})"
        for axis in spatial.POINT_COORDS
    )
    segment_cells = spatial.cover_segments(
        segments, _SEARCH_CELL_DEGREES, settings.search_radius
    )
    return (
        spatial.with_cell(
            spatial.with_local_scale(
                points.select(*trace_key, "seq", *spatial.POINT_COORDS)
            ),
            _SEARCH_CELL_DEGREES,
        )
        .join(segment_cells.hint("merge"), spatial.CELL)
        .transform(_build_links)
        .selectExpr(
            "*", f"{fraction} * metres AS along", f"{spatial.METRIC_DISTANCE} AS away"
        )
        .filter(f"away <= {real(settings.search_radius)}")
        .selectExpr(*trace_key, "seq", *spatial.POINT_COORDS, f"{candidate} AS option")
        .transform(spread, *trace_key)
        .groupBy(*trace_key, "seq", *spatial.POINT_COORDS)
        .agg(*exprs("collect_set(option) AS options"))
        .selectExpr(
            "*",
            f"row_number() {ordered_window} - 1 AS step",
            f"coalesce(lag(struct(lon, lat)) {ordered_window}, struct(lon, lat)) AS previous",
            f"xxhash64({centroid_cell}) AS district",
        )
        .selectExpr(
            "*",
            f"{_planar_distance_metres(spatial.POINT_COORDS, ('previous.lon', 'previous.lat'))} AS gap",
        )
    )


def _match_pieces(
    points: DataFrame,
    index: DataFrame,
    trace_key: Sequence[str],
    settings: MatchSettings,
) -> DataFrame:
    """Match each piece and return its moves, including those in its overlaps.

    A piece's path is restricted to its corridor: the links in the cells around its legs. Only the IDs of these cells
    are shuffled with the piece. Roads are shuffled once per batch, regardless of how many pieces use them.
    """
    first_piece = (
        f"greatest(step - {settings.overlap_points}, 0) div {settings.piece_points}"
    )
    last_piece = f"(step + {settings.overlap_points}) div {settings.piece_points}"
    piece_key = [*trace_key, "piece"]
    width = settings.search_radius + settings.corridor_margin
    pieces = _with_batch_id(
        points.selectExpr(
            "*", f"explode(sequence({first_piece}, {last_piece})) AS piece"
        ),
        trace_key,
    )
    candidates = pieces.selectExpr(
        "batch", *piece_key, "step", "seq", "gap", "inline(options)"
    )
    cells = spatial.cover_segments(
        _build_legs(pieces, "batch", *piece_key), _CELL_DEGREES, width
    )
    requests = candidates.unionByName(
        cells.select("batch", *piece_key, *spatial.CELL).distinct(),
        allowMissingColumns=True,
    )

    # Pad the lookup radius because a corridor consists of whole cells.
    lookup_radius = width + 1.1 * _CELL_DEGREES * MAX_METRES_PER_DEGREE
    segments = tiles.find_items_by_group(
        index, _build_legs(pieces, "batch AS for_batch"), "for_batch", lookup_radius
    )
    links = spatial.cover_segments(
        _build_links(spread(segments, "for_batch")), _CELL_DEGREES, 1
    )
    column_types = dict(
        pieces.select(*piece_key).dtypes
        + links.drop("for_batch", *spatial.CELL, *_NODES).dtypes
    )
    schema = f"{to_ddl(column_types)}, move int, is_forward boolean, step int, seq int, along double"
    batches = (
        spread(requests, "batch").groupBy("batch").cogroup(links.groupBy("for_batch"))
    )
    return batches.applyInArrow(
        lambda batch_requests, roads: _match_batch(batch_requests, roads, piece_key),
        schema,
    )


def _with_batch_id(pieces: DataFrame, trace_key: Sequence[str]) -> DataFrame:
    """Hash each district's pieces into batches based on point count. There are few enough districts to broadcast."""
    batch_counts = pieces.groupBy("district", "piece").agg(
        *exprs(f"count(*) div {_BATCH_POINTS} + 1 AS shares")
    )
    batch_id = f"xxhash64(district, piece, pmod(xxhash64({', '.join(trace_key)}), shares)) AS batch"
    return pieces.join(broadcast(batch_counts), ["district", "piece"]).selectExpr(
        "*", batch_id
    )


def _find_seam_conflicts(
    moves: DataFrame, trace_key: Sequence[str], settings: MatchSettings
) -> DataFrame:
    """Return the traces in which adjacent pieces match the points at their shared boundary differently."""
    size = settings.piece_points
    point_match = f"struct(step, {', '.join(_SEGMENT_KEY)}, is_forward)"
    return (
        moves.filter("along IS NOT NULL")
        .selectExpr(
            "*", f"explode(array(piece * {size}, (piece + 1) * {size})) AS seam"
        )
        .groupBy(*trace_key, "seam", "piece")
        .agg(
            *exprs(
                f"array(max(if(step < seam, {point_match}, NULL)), min(if(step < seam, NULL, {point_match}))) AS crossing"
            )
        )
        .groupBy(*trace_key, "seam")
        .agg(
            *exprs(
                "min(crossing) != max(crossing) AND count(crossing[1]) > 0 AS is_torn"
            )
        )
        .filter("is_torn")
        .select(*trace_key)
    )


def _match_batch(requests: pa.Table, roads: pa.Table, piece_key: list[str]) -> pa.Table:
    """Match each piece within its own corridor. A request row is a candidate, or a corridor cell if step is null."""
    rows_by_cell = defaultdict(list)
    first_row_by_segment = {}
    for row, (cell, key) in enumerate(
        zip(_iter_rows(roads, *spatial.CELL), _iter_rows(roads, *_SEGMENT_KEY))
    ):
        rows_by_cell[cell].append(first_row_by_segment.setdefault(key, row))
    requests = requests.combine_chunks()
    links = roads.drop_columns(["for_batch", *spatial.CELL]).combine_chunks()
    indexed_requests = requests.select(piece_key).append_column(
        "row", pa.array(np.arange(len(requests)))
    )
    pieces = indexed_requests.group_by(piece_key, use_threads=False).aggregate(
        [("row", "list")]
    )
    paths = []
    for row_indices in pieces["row_list"]:
        piece = requests.take(row_indices.values)
        corridor = {
            row
            for cell in _iter_rows(
                piece.select(spatial.CELL).drop_null(), *spatial.CELL
            )
            for row in rows_by_cell[cell]
        }
        paths.append(
            _match_piece(
                piece.filter(piece["step"].is_valid()), links.take(list(corridor))
            )
        )
    keys = pieces.select(piece_key).take(
        np.repeat(np.arange(len(paths)), [len(path) for path in paths])
    )
    moves = pa.concat_tables(paths).drop_columns(_NODES).combine_chunks()
    return pa.table(
        keys.columns + moves.columns, keys.column_names + moves.column_names
    )


def _iter_rows(table: pa.Table, *names: str) -> Iterator[tuple]:
    return zip(*(table[name].to_numpy().tolist() for name in names))


def _match_piece(candidates: pa.Table, corridor: pa.Table) -> pa.Table:
    # Sort so that tie-breaking is deterministic across task retries.
    corridor = corridor.sort_by([(name, "ascending") for name in _SEGMENT_KEY])
    segment_indices = {
        key: i for i, key in enumerate(_iter_rows(corridor, *_SEGMENT_KEY))
    }
    sorted_candidates = sorted(
        Candidate(step, gap, segment_indices[tuple(key)], along, penalty)
        for step, gap, along, penalty, *key in _iter_rows(
            candidates, "step", "gap", "along", "penalty", *_SEGMENT_KEY
        )
    )
    links = [Link(*link) for link in _iter_rows(corridor, *Link._fields)]
    path = list(choose_path(sorted_candidates, links, build_adjacency_list(corridor)))
    seq_by_step = dict(_iter_rows(candidates, "step", "seq"))
    columns = Move(*zip(*path)) if path else Move((), (), (), ())
    return (
        corridor.take(pa.array(columns.segment, pa.int32()))
        .append_column("move", pa.array(range(len(path)), pa.int32()))
        .append_column("is_forward", pa.array(columns.is_forward, pa.bool_()))
        .append_column("step", pa.array(columns.seq, pa.int32()))
        .append_column(
            "seq", pa.array([seq_by_step[step] for step in columns.seq], pa.int32())
        )
        .append_column("along", pa.array(columns.along, pa.float64()))
    )


def _with_edge_numbers(
    moves: DataFrame, index: DataFrame, trace_key: Sequence[str]
) -> DataFrame:
    from_vertex = "struct(point_num AS number, struct(from_lon AS lon, from_lat AS lat) AS vertex)"
    to_vertex = "struct(point_num + 1 AS number, struct(to_lon AS lon, to_lat AS lat) AS vertex)"
    window = f"OVER (PARTITION BY {', '.join(trace_key)} ORDER BY piece, move)"
    move_end = (
        "if(along IS NULL, struct(way_id, line_num, is_forward, end.number), NULL)"
    )
    is_contiguous = f"lag({move_end}) IGNORE NULLS {window} <=> struct(way_id, line_num, is_forward, start.number)"
    node = f"if(is_forward, {encode_node_id(*spatial.SEGMENT_START)}, {encode_node_id(*spatial.SEGMENT_END)}) AS node"
    start_nodes = moves.filter("along IS NULL").selectExpr(
        *trace_key, "piece", "move", node
    )
    junction_moves = lookup(
        start_nodes,
        find_junctions(tiles.find_items_near_legs(index, moves, 1)),
        ["node"],
    )
    return (
        with_lookup_column(
            moves, junction_moves, trace_key, ["piece", "move"], "is_junction"
        )
        .selectExpr(
            "*",
            f"if(is_forward, {from_vertex}, {to_vertex}) AS start",
            f"if(is_forward, {to_vertex}, {from_vertex}) AS end",
        )
        .selectExpr(
            "*",
            f"along IS NULL AND (is_junction IS NOT NULL OR NOT {is_contiguous}) AS opens_edge",
        )
        .selectExpr("*", f"count_if(opens_edge) {window} - 1 AS edge_seq_num")
        .filter("edge_seq_num >= 0")
        .drop("is_junction", "opens_edge")
    )


def _prune_to_max_length(
    moves: DataFrame,
    points: DataFrame,
    trace_key: Sequence[str],
    factor: float,
    slack: float,
) -> DataFrame:
    """Null out edge_seq_num on the edges with the most metres per point in each overlong path, and renumber the rest.

    Edges run from vertex to vertex, so a short trace on a long segment would otherwise match the entire segment.
    """
    trace_partition = f"PARTITION BY {', '.join(trace_key)}"
    legs = points.selectExpr(
        "*", f"lag(struct(lon, lat)) OVER ({trace_partition} ORDER BY seq) AS previous"
    )
    length_limits = (
        with_geodesic_metres(
            legs, ("previous.lon", "previous.lat"), spatial.POINT_COORDS, "leg"
        )
        .groupBy(*trace_key)
        .agg(
            *exprs(
                f"{real(factor)} * coalesce(sum(leg), 0) + {real(slack)} AS allowance"
            )
        )
    )
    edge_window = f"OVER ({trace_partition}, edge_seq_num)"
    traversed_metres = "if(along IS NULL, metres, 0)"
    return (
        moves.join(length_limits, list(trace_key))
        .selectExpr(
            "*",
            f"sum({traversed_metres}) {edge_window} / (count(along) {edge_window} + 1) AS stretch",
        )
        .selectExpr(
            "*",
            f"sum({traversed_metres}) OVER ({trace_partition} ORDER BY stretch, edge_seq_num) AS so_far",
        )
        .selectExpr("*", f"so_far * {real(_PLANAR_MARGIN_FACTOR)} <= allowance AS fits")
        .selectExpr(
            "*",
            f"bigint(dense_rank() OVER ({trace_partition} ORDER BY NOT fits, edge_seq_num)) - 1 AS number",
        )
        .selectExpr(
            "* EXCEPT (edge_seq_num, allowance, stretch, so_far, fits, number)",
            "if(fits, number, NULL) AS edge_seq_num",
        )
    )
