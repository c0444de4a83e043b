"""Douglas-Peucker line simplification (1973), exact on integer microdegrees.

The algorithm is recursive, which Spark's array functions cannot express. It runs on Arrow batches of
lines, vectorized over all unresolved spans in a batch, one recursion level per pass. For a line that is too long
for one task, the first levels run as Spark jobs that distribute the search of each span across many tasks.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, explode, expr, get

from roadlag.functions import exprs, real
from roadlag.functions.geometry import NOMINAL_DEGREES_PER_METRE
from roadlag.operators.skew import lookup
from roadlag.storage.paths import materialize

TOLERANCE_METRES = 15
TOLERANCE = TOLERANCE_METRES * NOMINAL_DEGREES_PER_METRE

POINTS_PER_TASK = 200_000

# A span still oversized at this depth is shrinking by only a few vertices per level, so a single task finishes it.
MAX_SPLIT_LEVELS = 40

# Products of coordinate differences fit in int64 as long as coordinates are below this many microdegrees.
_SAFE_MICRODEGREES = 2**29


def simplify_to_indices(line_col: str, tolerance: float | str = TOLERANCE) -> Column:
    """Return the zero-based indices of the vertices kept when `line_col` is simplified to `tolerance` degrees.

    Both endpoints are kept. Between two kept vertices, the one farthest from the segment that joins them (the
    first on ties) is kept if its distance exceeds the tolerance. The tolerance may be a SQL expression.
    """

    @arrow_udf("array<int>")
    def simplify(lons: pa.Array, lats: pa.Array, tolerances: pa.Array) -> pa.Array:
        sizes = lons.value_lengths().fill_null(0).to_numpy()
        tolerances = tolerances.to_numpy()
        x, y = (
            np.rint(axis.flatten().to_numpy() * 1e6).astype(np.int64)
            for axis in (lons, lats)
        )
        keep_mask = np.zeros(len(x), bool)
        for degrees in np.unique(tolerances):
            line_mask = tolerances == degrees
            threshold = Fraction(f"{degrees:.15g}") * 10**6
            vertex_mask = np.repeat(line_mask, sizes)
            keep_mask[vertex_mask] = compute_keep_mask(
                x[vertex_mask],
                y[vertex_mask],
                np.append(0, np.cumsum(sizes[line_mask])),
                threshold,
            )
        bounds = np.append(0, np.cumsum(sizes))
        kept_indices = np.flatnonzero(keep_mask)
        offsets = np.searchsorted(kept_indices, bounds)
        local_indices = kept_indices - np.repeat(bounds[:-1], np.diff(offsets))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), local_indices.astype(np.int32)
        )

    return simplify(f"{line_col}.lon", f"{line_col}.lat", expr(real(tolerance)))


def split_long_tracks(
    points: DataFrame, track: str, tolerance: float, points_per_task: int
) -> DataFrame:
    """Split tracks at their top-level Douglas-Peucker vertices until pieces have at most `points_per_task` points.

    Rows must have a `track` column and distinct values of `fix`, a struct with lon and lat that sorts in track order.
    Adds `piece`: the piece's starting fix, or null for the first piece. A split vertex belongs to both adjacent pieces.
    """
    fix_type = dict(points.dtypes)["fix"]
    span_key = [track, "span"]
    points = points.selectExpr(
        track, "fix", f"struct(CAST(NULL AS {fix_type}) AS piece) AS span"
    )
    finished_dfs = []

    def select_farthest_fixes(candidates: DataFrame, *salt_cols: str) -> DataFrame:
        lines = candidates.groupBy(*span_key, "head", "tail", *salt_cols).agg(
            expr(
                "concat(array(head), sort_array(collect_list(fix)), array(tail)) AS line"
            )
        )
        split_fixes = array_compact(
            array(get("line", _find_split_vertex("line", tolerance)))
        )
        return lines.select(
            *span_key, "head", "tail", explode(split_fixes).alias("fix")
        )

    for _ in range(MAX_SPLIT_LEVELS):
        spans = points.groupBy(*span_key).agg(
            *exprs("count(*) AS size", "min(fix) AS head", "max(fix) AS tail")
        )
        spans = materialize(spans.filter(f"size > {max(points_per_task, 2)}"), "spans")
        if spans.isEmpty():
            break
        finished_dfs.append(points.join(spans, span_key, "left_anti"))
        salt_expr = f"pmod(xxhash64(fix), size div {points_per_task} + 1) AS share"
        salted_points = lookup(points, spans, span_key).selectExpr("*", salt_expr)
        split_points = select_farthest_fixes(
            select_farthest_fixes(salted_points, "share")
        ).selectExpr(*span_key, "fix AS cut")
        next_span = "struct(cut AS piece)"
        points = (
            lookup(salted_points, split_points, span_key, "left")
            .filter("cut IS NOT NULL OR fix = head OR fix = tail")
            .selectExpr(
                "*",
                f"if(fix = cut, array(span, {next_span}), array(if(fix > cut, {next_span}, span))) AS spans",
            )
            .selectExpr(track, "fix", "explode(spans) AS span")
            .transform(materialize, "pieces")
        )
    return reduce(DataFrame.unionByName, finished_dfs, points).select(
        track, "fix", "span.piece"
    )


def _find_split_vertex(line_col: str, tolerance: float) -> Column:
    """Return the index of the interior vertex where `line_col` is first split, or null if all are within tolerance."""
    threshold = Fraction(f"{tolerance:.15g}") * 10**6

    @arrow_udf("int")
    def find_split_index(lons: pa.Array, lats: pa.Array) -> pa.Array:
        bounds = np.append(0, np.cumsum(lons.value_lengths().to_numpy()))
        x, y = (
            np.rint(axis.flatten().to_numpy() * 1e6).astype(np.int64)
            for axis in (lons, lats)
        )
        vertex, exceeds_threshold = _find_farthest_vertices(
            *_upcast_if_needed(x, y), bounds[:-1], bounds[1:] - 1, threshold
        )
        return pa.array(vertex - bounds[:-1], pa.int32(), mask=~exceeds_threshold)

    return find_split_index(f"{line_col}.lon", f"{line_col}.lat")


def compute_keep_mask(
    x: np.ndarray, y: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean mask of the vertices to keep in concatenated lines; line n is `bounds[n]:bounds[n + 1]`."""
    x, y = _upcast_if_needed(x, y)
    non_empty = np.diff(bounds) > 0
    first = bounds[:-1][non_empty]
    last = bounds[1:][non_empty] - 1
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        vertex, exceeds_threshold = _find_farthest_vertices(
            x, y, first, last, threshold
        )
        vertex = vertex[exceeds_threshold]
        keep_mask[vertex] = True
        first = np.concatenate([first[exceeds_threshold], vertex])
        last = np.concatenate([vertex, last[exceeds_threshold]])
    return keep_mask


def _upcast_if_needed(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_safe = (
        max(np.abs(x).max(initial=0), np.abs(y).max(initial=0)) < _SAFE_MICRODEGREES
    )
    return (x, y) if is_safe else (x.astype(object), y.astype(object))


def _find_farthest_vertices(
    x, y, first, last, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's farthest interior vertex and whether its distance exceeds the threshold.

    Vertices that project onto the segment are ranked by cross product, and those past an endpoint by squared
    distance to it. Only each span's two resulting maxima are compared using arbitrary-precision integers.
    """
    sizes = last - first - 1
    starts = np.cumsum(sizes) - sizes
    span_ids = np.repeat(np.arange(len(sizes)), sizes)
    interior = np.arange(len(span_ids)) + (first + 1 - starts)[span_ids]
    chord_x = x[last] - x[first]
    chord_y = y[last] - y[first]
    chord_sq = np.maximum(chord_x * chord_x + chord_y * chord_y, 1)
    dx, dy = chord_x[span_ids], chord_y[span_ids]
    ox = x[interior] - x[first][span_ids]
    oy = y[interior] - y[first][span_ids]
    dot = ox * dx + oy * dy
    projects_inside = (dot > 0) & (dot < chord_sq[span_ids])
    end_dist_sq = np.where(dot <= 0, ox * ox + oy * oy, (ox - dx) ** 2 + (oy - dy) ** 2)

    def find_span_maxima(scores):
        max_scores = np.maximum.reduceat(scores, starts)
        argmax = np.minimum.reduceat(
            np.where(scores == max_scores[span_ids], interior, len(x)), starts
        )
        return max_scores.astype(object), argmax

    max_cross, side_vertex = find_span_maxima(
        np.where(projects_inside, np.abs(ox * dy - oy * dx), 0)
    )
    max_end_dist_sq, end_vertex = find_span_maxima(
        np.where(projects_inside, 0, end_dist_sq)
    )
    chord_sq = chord_sq.astype(object)
    side_score = max_cross * max_cross
    end_score = max_end_dist_sq * chord_sq
    use_side_vertex = (side_score > end_score) | (
        (side_score == end_score) & (side_vertex < end_vertex)
    )
    exceeds_threshold = (
        np.maximum(side_score, end_score) * threshold.denominator**2
        > chord_sq * threshold.numerator**2
    )
    return np.where(use_side_vertex, side_vertex, end_vertex), exceeds_threshold
