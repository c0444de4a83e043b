"""Find unmapped sites from several buses' off-road reports, using grid-based DBSCAN (Gunawan, 2013).

Cells are small enough that all points in a cell are neighbours. Only the outermost points of each microdegree row or
column can be nearest to a point in another cell, so each cell is represented by four boundary sets of bounded size.
This avoids a pairwise join on hotspots, such as a depot that holds a third of all reports.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, collect_set, expr

from roadlag.functions import exprs
from roadlag.functions.geodesy import MAX_METRES_PER_DEGREE
from roadlag.functions.geometry import NOMINAL_DEGREES_PER_METRE, has_fix, microdegrees
from roadlag.operators import spatial, tiles
from roadlag.operators.components import component_labels
from roadlag.operators.roads import SEARCH_RADIUS, explode_road_lines
from roadlag.operators.skew import lookup
from roadlag.storage.paths import materialize

NEIGHBOUR_RADIUS = 15 * NOMINAL_DEGREES_PER_METRE
MIN_SITE_RUNS = 3

_COORD_COLUMNS = ["x", "y"]
_NEIGHBOUR_OFFSETS = ", ".join(
    f"struct({dx} AS dx, {dy} AS dy)"
    for dx in range(-2, 3)
    for dy in range(-2, 3)
    if dx or dy
)
# Cell sides are encoded as 1 (east), -1 (west), 2 (north) and -2 (south).
_NEIGHBOUR_SIDE = "int(if(dx = 0, 2 * sign(dy), sign(dx)))"


def find_off_road_reports(
    reports: DataFrame, roads: DataFrame, radius: float = SEARCH_RADIUS
) -> DataFrame:
    """The run_id, datetime, lon and lat of the reports with a fix that are over `radius` degrees from every road."""
    cell_size = 3 * radius
    output_columns = ["run_id", "datetime", *spatial.POINT_COORDS]
    segments = spatial.explode_segments(explode_road_lines(roads), "line")
    segment_cells = spatial.cover_segments(
        segments, cell_size, (radius + 1e-6) * MAX_METRES_PER_DEGREE
    )
    segment_cells = segment_cells.selectExpr(
        "cell_x AS road_x", "cell_y AS road_y", *tiles.ENDPOINT_EXPRS
    ).hint("merge")
    is_near = f"cell_x = road_x AND cell_y = road_y AND {tiles.is_within(*_COORD_COLUMNS, radius)}"
    points = spatial.with_cell(
        _with_microdegree_coords(reports.filter(has_fix()).select(*output_columns)),
        cell_size,
    )
    return points.join(segment_cells, expr(is_near), "left_anti").select(
        *output_columns
    )


def cluster_unmapped_sites(
    off_road_reports: DataFrame,
    radius: float = NEIGHBOUR_RADIUS,
    min_runs: int = MIN_SITE_RUNS,
) -> DataFrame:
    """Cluster the output of `find_off_road_reports` into sites.

    A report is a core point if the reports within `radius` degrees, including itself, come from at least `min_runs`
    runs. A site is a connected component of neighbouring core points.

    Adds site_run_id and site_datetime (the site's minimum report key), n_reports and n_runs. All four columns are
    null for non-core points.
    """
    radius_squared = math.floor(round((radius * 1e6) ** 2, 6))
    cell_size = math.isqrt(radius_squared // 2) + 1
    points = _with_microdegree_coords(off_road_reports).selectExpr(
        "*", f"shiftleft(floor(x / {cell_size}), 32) + floor(y / {cell_size}) AS cell"
    )
    points = materialize(points, "strays")
    core_points = materialize(
        _find_core_points(points, radius_squared, min_runs), "dense-places"
    )

    boundaries = _get_cell_boundary_points(
        core_points.selectExpr("*", "0L AS run_id"), 1
    )
    connected_cells = (
        boundaries.selectExpr(
            "cell AS node",
            "side AS own_side",
            "front AS own",
            f"inline(array({_NEIGHBOUR_OFFSETS}))",
        )
        .filter(f"own_side = {_NEIGHBOUR_SIDE} AND own_side > 0")
        .selectExpr(
            "node",
            "own",
            "node + shiftleft(bigint(dx), 32) + dy AS cell",
            "-own_side AS side",
        )
        .join(boundaries, ["cell", "side"])
        .filter(
            f"exists(own, a -> exists(front, b -> pow(a.x - b.x, 2) + pow(a.y - b.y, 2) <= {radius_squared}))"
        )
    )
    labels = component_labels(
        connected_cells.selectExpr("node", "cell AS neighbour")
    ).selectExpr("node AS cell", "label")
    sites = core_points.join(labels, "cell", "left").selectExpr(
        *_COORD_COLUMNS, "coalesce(label, cell) AS site"
    )
    labelled_points = lookup(points, sites, _COORD_COLUMNS, "left")
    site_stats = (
        labelled_points.filter("site IS NOT NULL")
        .groupBy("site")
        .agg(
            *exprs(
                "min(struct(run_id, datetime)) AS least",
                "count(*) AS n_reports",
                "count(DISTINCT run_id) n_runs",
            )
        )
    )
    return lookup(labelled_points, site_stats, ["site"], "left").selectExpr(
        *off_road_reports.columns,
        "least.run_id AS site_run_id",
        "least.datetime AS site_datetime",
        "n_reports",
        "n_runs",
    )


def _with_microdegree_coords(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "*", f"{microdegrees('lon')} AS x", f"{microdegrees('lat')} AS y"
    )


def _find_core_points(
    points: DataFrame, radius_squared: int, min_runs: int
) -> DataFrame:
    """Return the cell, x and y of each core point. Only cells with fewer than `min_runs` runs need a neighbour search."""
    cell_runs = points.select("cell", "run_id").distinct()
    capped_runs = cell_runs.selectExpr(
        "*", "row_number() OVER (PARTITION BY cell ORDER BY run_id) AS n"
    ).filter(f"n <= {min_runs}")
    locations = points.select("cell", *_COORD_COLUMNS).distinct()
    locations = locations.join(
        capped_runs.groupBy("cell").agg(collect_list("run_id").alias("runs")), "cell"
    )
    nearby_runs_expr = f"filter(front, it -> pow(it.x - x, 2) + pow(it.y - y, 2) <= {radius_squared}).run_id"
    neighbourhood_runs = (
        locations.filter(f"size(runs) < {min_runs}")
        .selectExpr(
            "cell AS home",
            *_COORD_COLUMNS,
            "runs",
            f"inline(array({_NEIGHBOUR_OFFSETS}))",
        )
        .selectExpr(
            "*",
            "home + shiftleft(bigint(dx), 32) + dy AS cell",
            f"-{_NEIGHBOUR_SIDE} AS side",
        )
        .join(_get_cell_boundary_points(points, min_runs), ["cell", "side"])
        .selectExpr(
            "home AS cell",
            *_COORD_COLUMNS,
            f"explode(slice(array_union(runs, {nearby_runs_expr}), 1, {min_runs})) AS run_id",
        )
        .groupBy("cell", *_COORD_COLUMNS)
        .agg(collect_set("run_id").alias("runs"))
    )
    return (
        locations.unionByName(neighbourhood_runs)
        .filter(f"size(runs) >= {min_runs}")
        .drop("runs")
    )


def _get_cell_boundary_points(points: DataFrame, n_runs: int) -> DataFrame:
    """For each cell side, collect the outermost point of each of the `n_runs` closest runs per row or column."""
    return (
        points.selectExpr(
            "*",
            "stack(4, 1, y, x, -1, y, -x, 2, x, y, -2, x, -y) AS (side, line, lead)",
        )
        .groupBy("cell", "side", "line", "run_id")
        .agg(expr("max(struct(lead, x, y)) AS first"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY cell, side, line ORDER BY first.lead DESC, run_id) AS n",
        )
        .filter(f"n <= {n_runs}")
        .groupBy("cell", "side")
        .agg(expr("collect_list(struct(first.x, first.y, run_id)) AS front"))
    )
