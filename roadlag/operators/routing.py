"""Road graph construction and shortest-path search."""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import real
from roadlag.functions.geodesy import with_geodesic_metres
from roadlag.functions.geometry import microdegrees
from roadlag.operators import spatial
from roadlag.operators.edges import edge_endpoints
from roadlag.operators.roads import explode_road_lines
from roadlag.operators.skew import cogroup, lookup

MAX_BRIDGE_METRES = 2000.0

_TILE_DEGREES = 0.03
_SEARCHES_PER_TASK = 2000

# Maps each node to its outgoing links: (neighbour node, metres, segment index).
AdjacencyList = Mapping[int, list[tuple[int, float, int]]]


def encode_node_id(lon: str, lat: str) -> str:
    """Return a SQL expression that packs a vertex's coordinates into a single integer node id."""
    return f"(shiftleft({microdegrees(lon)}, 32) + {microdegrees(lat)})"


def build_road_links(roads: DataFrame) -> DataFrame:
    """Return road segments as bidirectional links with from_node and to_node, excluding self-loops."""
    return segments_to_links(
        spatial.explode_segments(explode_road_lines(roads), "line")
    )


def segments_to_links(segments: DataFrame) -> DataFrame:
    """Build links like `build_road_links`, from roads that are already split into segments."""
    node_exprs = (
        f"{encode_node_id(*spatial.SEGMENT_START)} AS from_node",
        f"{encode_node_id(*spatial.SEGMENT_END)} AS to_node",
    )
    return segments.selectExpr("*", *node_exprs).filter("from_node != to_node")


def find_junctions(segments: DataFrame) -> DataFrame:
    """Return the nodes that are segment endpoints of more than one way."""
    endpoints_expr = f"stack(2, {encode_node_id(*spatial.SEGMENT_START)}, {encode_node_id(*spatial.SEGMENT_END)}) AS node"
    ways_by_node = segments.selectExpr("way_id", endpoints_expr).groupBy("node")
    return ways_by_node.agg(expr("min(way_id) < max(way_id) AS is_junction")).filter(
        "is_junction"
    )


def bridge_edge_gaps(
    edges: DataFrame, roads: DataFrame, limit: float = MAX_BRIDGE_METRES
) -> DataFrame:
    """Compute the straight-line and road distance in metres for each gap between consecutive edges."""
    next_edge_expr = "lead(struct(edge_seq_num, start_lon, start_lat)) OVER (PARTITION BY shape_id ORDER BY edge_seq_num)"
    start = ("end_lon", "end_lat")
    end = ("later.start_lon", "later.start_lat")
    edge_pairs = (
        edge_endpoints(edges).distinct().selectExpr("*", f"{next_edge_expr} AS later")
    )
    edge_pairs = edge_pairs.filter(
        "end_lon != later.start_lon OR end_lat != later.start_lat"
    )
    gaps = with_geodesic_metres(edge_pairs, start, end, "straight_meters").selectExpr(
        "shape_id",
        "edge_seq_num AS from_edge",
        "later.edge_seq_num AS to_edge",
        "straight_meters",
        f"{encode_node_id(*start)} AS source",
        f"{encode_node_id(*end)} AS target",
        "(end_lon + later.start_lon) / 2 AS lon",
        "(end_lat + later.start_lat) / 2 AS lat",
    )
    node_pairs = (
        gaps.filter(f"straight_meters <= {real(limit)}")
        .select("source", "target", "lon", "lat")
        .distinct()
    )
    return lookup(
        gaps,
        compute_road_distances(node_pairs, roads, limit),
        ["source", "target"],
        "left",
    ).selectExpr("shape_id", "from_edge", "to_edge", "straight_meters", "road_meters")


def compute_road_distances(
    node_pairs: DataFrame, roads: DataFrame, limit: float
) -> DataFrame:
    """Compute road_meters, up to `limit`, for distinct node pairs (source, target, and midpoint lon, lat).

    Any path within the limit stays within half the limit of the midpoint. Pairs are therefore grouped
    by the map tile of their midpoint and cogrouped with the roads in that tile plus that buffer, so the
    number of roads per group depends on road density rather than map size. Hot tiles are salted.
    """
    group_cols = [*spatial.CELL, "share"]
    tiled_pairs = spatial.with_cell(node_pairs, _TILE_DEGREES)
    salt_counts = tiled_pairs.groupBy(*spatial.CELL).agg(
        expr(f"count(*) div {_SEARCHES_PER_TASK} + 1 AS shares")
    )
    salted_pairs = lookup(tiled_pairs, salt_counts, spatial.CELL).selectExpr(
        *spatial.CELL,
        "pmod(xxhash64(source, target), shares) AS share",
        "source",
        "target",
    )
    nearby_links = lookup(
        spatial.cover_segments(build_road_links(roads), _TILE_DEGREES, 0.51 * limit),
        salt_counts,
        spatial.CELL,
    )
    replicated_links = with_geodesic_metres(
        nearby_links, spatial.SEGMENT_START, spatial.SEGMENT_END, "metres"
    ).selectExpr(
        *spatial.CELL,
        "explode(sequence(0L, shares - 1)) AS share",
        "from_node",
        "to_node",
        "metres",
    )

    def compute_tile_distances(pairs: pa.Table, tile_links: pa.Table) -> pa.Table:
        adjacency = build_adjacency_list(tile_links)
        paths = (
            find_shortest_paths(adjacency, [(0.0, source, None)], {target}, limit).get(
                target
            )
            for source, target in zip(
                pairs["source"].to_pylist(), pairs["target"].to_pylist()
            )
        )
        distances = pa.array(
            [path[0] if path else None for path in paths], pa.float64()
        )
        return pairs.select(["source", "target"]).append_column(
            "road_meters", distances
        )

    return cogroup(salted_pairs, replicated_links, group_cols).applyInArrow(
        compute_tile_distances, "source bigint, target bigint, road_meters double"
    )


def build_adjacency_list(links: pa.Table) -> AdjacencyList:
    """Index one task's links (from_node, to_node, metres) by node. Segments are identified by row index."""
    adjacency = defaultdict(list)
    columns = (
        links[name].to_numpy().tolist() for name in ("from_node", "to_node", "metres")
    )
    for segment, (from_node, to_node, metres) in enumerate(zip(*columns)):
        adjacency[from_node].append((to_node, metres, segment))
        adjacency[to_node].append((from_node, metres, segment))
    return adjacency


def find_shortest_paths(
    adjacency: AdjacencyList,
    starts: Iterable[tuple[float, int, object]],
    targets: set[int],
    limit: float,
) -> dict:
    """Run multi-source Dijkstra from `starts` (cost, node, origin) until all targets or the limit are reached.

    Returns a dict mapping each reached node to (cost, origin, trail). The trail is a linked list of
    backpointers: None at a start node, otherwise (previous trail, previous node, segment traversed).
    """
    best_paths = {}
    queue = []
    remaining_targets = set(targets)
    for cost, node, origin in starts:
        if cost <= limit and cost < best_paths.get(node, (math.inf,))[0]:
            best_paths[node] = (cost, origin, None)
            heapq.heappush(queue, (cost, node))
    while queue and remaining_targets:
        cost, node = heapq.heappop(queue)
        best_cost, origin, trail = best_paths[node]
        if cost > best_cost:
            continue
        remaining_targets.discard(node)
        for neighbour, metres, segment in adjacency.get(node, ()):
            new_cost = cost + metres
            if new_cost <= limit and (
                neighbour not in best_paths or new_cost < best_paths[neighbour][0]
            ):
                best_paths[neighbour] = (new_cost, origin, (trail, node, segment))
                heapq.heappush(queue, (new_cost, neighbour))
    return best_paths
