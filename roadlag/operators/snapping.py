"""Snap position reports to the edges of their assigned shape.

Each shape is map-matched to the road network once. A report is then compared only with the few nearby
edges of its shape, which lets matching scale to billions of reports.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import prevent_filter_pushdown, real
from roadlag.functions.geodesy import MAX_METRES_PER_DEGREE
from roadlag.functions.geometry import segment_distance
from roadlag.operators import spatial
from roadlag.operators.edges import deduplicate_edges, with_edge_offsets
from roadlag.operators.roads import SEARCH_RADIUS
from roadlag.operators.skew import lookup, spread, get_parallelism
from roadlag.schemas import EDGE_KEY
from roadlag.session import run_concurrently
from roadlag.storage.paths import materialize

EDGE_ATTRIBUTES = [
    "way_id",
    "begin_heading",
    "end_heading",
    "weighted_grade",
    "speed",
    "road_class",
    "length",
]

# A shape with more runs than this is salted into several buckets (the `share` column) for matching.
RUNS_PER_SHARE = 2000

_CELL_DEGREES = 2 * SEARCH_RADIUS
_CUMULATIVE_RUN_WINDOW = (
    "OVER (PARTITION BY run_id ORDER BY datetime RANGE UNBOUNDED PRECEDING)"
)


@dataclass(frozen=True)
class RunNetwork:
    """Radius-independent inputs for matching: salted runs, their shapes' numbered edges, and edge details."""

    runs: DataFrame
    edges: DataFrame
    details: DataFrame


def partition_edges_by_shape(edges: DataFrame) -> DataFrame:
    """Repartition edges by shape across all cores and deduplicate them, so indexing needs no further shuffle."""
    return deduplicate_edges(spread(edges, "shape_id"))


def index_edges(
    edges: DataFrame,
    radius: float | str = SEARCH_RADIUS,
    carry: Sequence[str] = ("way_id",),
) -> DataFrame:
    """Build a grid index: one row per shape and cell, with the `edges` within `radius` and their nearby segments.

    The edges must be distinct. The radius is in planar degrees, and may be a SQL expression over their columns.
    Edges are filtered in degrees but measured in metres, so segments are buffered by the largest distance
    in metres that the radius can represent.
    """
    lines = edges.selectExpr(
        "shape_id", "int(edge_seq_num)", *carry, f"{real(radius)} AS radius", "the_geom"
    )
    segment_fields = ", ".join([*spatial.SEGMENT_START, *spatial.SEGMENT_END])
    edge_cols = ["edge_seq_num", *carry]
    return (
        spatial.explode_segments(lines, "the_geom")
        .transform(
            spatial.cover_segments,
            _CELL_DEGREES,
            f"radius * {real(MAX_METRES_PER_DEGREE)}",
        )
        .groupBy("shape_id", *spatial.CELL, *edge_cols, "radius")
        .agg(expr(f"collect_list(struct({segment_fields})) AS segments"))
        .groupBy("shape_id", *spatial.CELL)
        .agg(
            expr(
                f"collect_list(struct(struct({', '.join(edge_cols)}) AS edge, radius, segments)) AS edges"
            )
        )
    )


def get_run_reports(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the reports of `runs` (run_id, shape_id, route_id), with the columns needed for matching."""
    return spread(
        reports.selectExpr("run_id", "datetime", "deviation", "lon", "lat"), "run_id"
    ).join(runs.selectExpr("run_id", "shape_id", "route_id"), "run_id")


def snap_to_edges(reports: DataFrame, edge_index: DataFrame) -> DataFrame:
    """Snap each report (with shape_id, lon and lat) to the nearest edge of its shape in an `index_edges` index.

    Replaces lon and lat with edge_seq_num, the index's `carry` columns and dist_meters; ties go to the lowest
    edge_seq_num. A report with no edge within the radius is kept, with those columns and shape_id null. Each report
    joins to one index row and selects the edge from its array, so candidate pairs are never shuffled.
    """
    # Salt reports with null coordinates across out-of-range latitude cells to avoid skew on the null join key.
    salted_lat = "if(lon + lat IS NULL, 1000 + pmod(hash(datetime), 4096), lat)"
    cells = spatial.with_cell(reports, _CELL_DEGREES, at=("lon", salted_lat))
    snapped = _with_nearest_edge(
        lookup(cells, edge_index, ["shape_id", *spatial.CELL], "left")
    )
    return snapped.withColumn(
        "shape_id", expr("if(edge_seq_num IS NULL, NULL, shape_id)")
    )


def snap_to_all_shapes(reports: DataFrame, edge_index: DataFrame) -> DataFrame:
    """Like `snap_to_edges`, for reports without a shape: return one row per shape with an edge within the radius."""
    cells = spatial.with_cell(reports, _CELL_DEGREES)
    return _with_nearest_edge(lookup(cells, edge_index, spatial.CELL)).filter(
        "edge_seq_num IS NOT NULL"
    )


def build_run_network(
    runs: DataFrame, edges: DataFrame, point_ranges: DataFrame, shape_lengths: DataFrame
) -> RunNetwork:
    """Prepare `runs` (run_id, shape_id, route_id) and their shapes' edges for reuse across `match_reports` calls."""
    n_measured_expr = "count(length) OVER (PARTITION BY shape_id ORDER BY place) - int(length IS NOT NULL) AS n_measured"
    numbered_edges = with_edge_offsets(partition_edges_by_shape(edges)).selectExpr(
        "*", n_measured_expr
    )
    range_cols = ["start_point_num", "end_point_num"]
    details = numbered_edges.join(
        point_ranges.select(*EDGE_KEY, *range_cols), EDGE_KEY, "left"
    ).selectExpr(
        "shape_id",
        "place AS own_place",
        f"struct(edge_seq_num, {', '.join(EDGE_ATTRIBUTES + range_cols)}) AS detail",
    )
    salt_counts = runs.groupBy("shape_id").agg(
        expr(f"count(*) div {RUNS_PER_SHARE} + 1 AS n_shares")
    )
    salted_runs = (
        lookup(runs, salt_counts, ["shape_id"])
        .transform(lookup, shape_lengths, ["shape_id"], "left")
        .selectExpr(
            "run_id",
            "shape_id",
            "route_id",
            "length_km",
            "pmod(xxhash64(run_id), n_shares) AS share",
        )
    )
    # Materialize both concurrently. Writing them also gives Spark accurate size statistics.
    details, salted_runs = run_concurrently(
        runs.sparkSession,
        lambda: materialize(details, "edges"),
        lambda: materialize(salted_runs, "runs"),
    )
    return RunNetwork(salted_runs, numbered_edges, details)


def match_reports(
    reports: DataFrame,
    network: RunNetwork,
    radius: float | str | list[float | str] = SEARCH_RADIUS,
) -> DataFrame:
    """Match the reports of complete runs in `network` to edges, returning match rows with edge details.

    Each report is snapped (interp 0). Where consecutive reports skip edges, each skipped edge gets a
    row with the earlier report's time and deviation (interp 1). trip_dist_pct is the cumulative length
    of the run's rows divided by the length of its shape.

    A list of radii produces rows for each radius, with its list index as `trial`. The reports are still read,
    shuffled and measured only once, against an index for the largest radius.

    Edges are identified by their position in the shape (`place`) until the final select: edge_seq_num may have gaps,
    whereas the positions between two reports are exactly the edges to fill. Their total length is derived from
    their start offsets, so a single pass over the run both fills gaps and computes the running total.

    After the join to its run, a report is shuffled only once more, by shape and salt (`share`), with that shape's cells
    and edges. Joins on cell and on position would each add a shuffle, whereas windows in that partitioning only sort.
    """
    edges = network.edges
    carry_cols = ["place", "start_km", "n_measured", "length"]
    radii = []
    if isinstance(radius, list):
        edges = edges.selectExpr("*", f"array({', '.join(map(real, radius))}) AS radii")
        radii = [f"it.near.edge.radii[{i}]" for i in range(len(radius))]
        radius, carry_cols = "array_max(radii)", [*carry_cols, "radii"]
    edge_index = materialize(index_edges(edges, radius, carry_cols), "edge-index")
    lookup_rows = edge_index.unionByName(network.details, allowMissingColumns=True)
    lookup_rows = lookup_rows.join(
        network.runs.select("shape_id", "share").distinct(), "shape_id"
    )
    fixes = spatial.with_cell(
        reports.select("run_id", "datetime", "deviation", *spatial.POINT_COORDS),
        _CELL_DEGREES,
    )

    # Rows are replicated per radius, so scale the partition count by the number of radii.
    trial_cols = ["trial"] if radii else []
    n_partitions = get_parallelism(reports.sparkSession) * max(len(radii), 1)
    cell_window = f"PARTITION BY shape_id, share, {', '.join(spatial.CELL)}"
    partition_clause = f"PARTITION BY {', '.join(['shape_id', 'share', *trial_cols])}"
    run_window = f"{partition_clause}, run_id ORDER BY datetime"
    driven_km = "if(next.n_measured > n_measured, next.start_km - start_km, length)"
    return (
        fixes.join(network.runs, "run_id")
        .unionByName(lookup_rows, allowMissingColumns=True)
        .repartition(n_partitions, "shape_id", "share")
        .withColumn("edges", expr(f"first(edges, true) OVER ({cell_window})"))
        .filter("run_id IS NOT NULL OR own_place IS NOT NULL")
        .transform(_with_nearest_edge, radii)
        .selectExpr(
            "*",
            f"lead(struct(place, start_km, n_measured)) OVER ({run_window}) AS next",
        )
        .selectExpr(
            "*",
            f"try_divide(sum({driven_km}) OVER ({run_window}), length_km) AS trip_dist_pct",
        )
        .selectExpr(
            "*",
            "explode_outer(sequence(place, greatest(place, next.place - 1))) AS passed",
        )
        .withColumn(
            "detail",
            expr(
                f"first(detail, true) OVER ({partition_clause}, coalesce(own_place, passed))"
            ),
        )
        .filter("run_id IS NOT NULL")
        .selectExpr(
            *"run_id datetime deviation route_id trip_dist_pct detail.*".split(),
            "if(place IS NULL, NULL, shape_id) AS shape_id",
            "if(passed > place, NULL, dist_meters) AS dist_meters",
            "if(passed > place, 1, 0) AS interp",
            *trial_cols,
        )
    )


def compute_trip_progress(matches: DataFrame, shape_lengths: DataFrame) -> DataFrame:
    """Compute a run's cumulative distance at each distinct match row, as a fraction of its shape's length.

    trip_dist_pct counts an edge again for every row on it, so it may exceed 1. distinct_dist_pct
    counts each edge once. Rows with the same datetime get the same value.
    """
    run_shapes = matches.select("run_id", "shape_id").distinct().groupBy("run_id")
    run_lengths = lookup(
        run_shapes.agg(expr("min(shape_id) AS shape_id")), shape_lengths, ["shape_id"]
    )
    first_arrival = "min(datetime) OVER (PARTITION BY run_id, shape_id, edge_seq_num)"
    return (
        matches.selectExpr("run_id", "datetime", *EDGE_KEY, "length")
        .distinct()
        .repartition("run_id")
        .join(run_lengths.drop("shape_id"), "run_id", "left")
        .selectExpr("*", f"if(datetime = {first_arrival}, length, NULL) AS new_length")
        .selectExpr(
            "run_id",
            "datetime",
            "edge_seq_num",
            f"try_divide(sum(length) {_CUMULATIVE_RUN_WINDOW}, length_km) AS trip_dist_pct",
            f"try_divide(sum(new_length) {_CUMULATIVE_RUN_WINDOW}, length_km) AS distinct_dist_pct",
        )
    )


def _with_nearest_edge(reports: DataFrame, radii: Sequence[str] = ()) -> DataFrame:
    """Replace each report's coordinates, cell and `edges` with the nearest edge that is within its radius.

    Given `radii`, SQL expressions over the candidate edge `it.near`, emit one row per radius, indexed by `trial`.
    """
    start, end = (
        tuple(f"part.{name}" for name in pair)
        for pair in (spatial.SEGMENT_START, spatial.SEGMENT_END)
    )
    distances = f"transform(near.segments, part -> {segment_distance(spatial.POINT_COORDS, start, end, spatial.LOCAL_SCALE)})"
    edge_distances = f"transform(edges, near -> struct(array_min({distances}) AS metres, near AS near))"
    match_struct = f"struct({spatial.ceil_metres('it.metres')} AS dist_meters, it.near.edge AS edge)"

    def nearest_edge_expr(candidates: str, radius: str) -> str:
        # For most edges, the distance in metres short-circuits the exact planar radius check.
        in_radius = f"""it.metres < {radius} * least({", ".join(spatial.LOCAL_SCALE)})
            OR it.metres <= {radius} * {real(MAX_METRES_PER_DEGREE)}
            AND exists(it.near.segments, part -> {segment_distance(spatial.POINT_COORDS, start, end)} <= {radius})"""
        return f"array_min(transform(filter({candidates}, it -> {in_radius}), it -> {match_struct}))"

    other_cols = [
        name
        for name in reports.columns
        if name not in (*spatial.POINT_COORDS, *spatial.CELL, "edges")
    ]
    scaled = spatial.with_local_scale(reports)
    if radii:
        trials_expr = f"posexplode(array({', '.join(nearest_edge_expr('measured', radius) for radius in radii)})) AS (trial, nearest)"
        snapped = scaled.selectExpr("*", f"{edge_distances} AS measured").selectExpr(
            *other_cols, trials_expr
        )
    else:
        snapped = scaled.selectExpr(
            *other_cols,
            f"{prevent_filter_pushdown(nearest_edge_expr(edge_distances, 'it.near.radius'))} AS nearest",
        )
    return snapped.selectExpr(
        "* EXCEPT (nearest)", "nearest.edge.*", "nearest.dist_meters"
    )
