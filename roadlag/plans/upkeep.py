"""Maintenance jobs: regional scale calibration, road network updates and file compaction."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from roadlag.functions import exprs
from roadlag.functions.clock import TimeWindow
from roadlag.operators import shapes
from roadlag.operators.edges import edge_ranges, range_changes, with_way_ranges
from roadlag.operators.roads import SEARCH_METRES, get_latest_ways
from roadlag.operators.simplify import TOLERANCE_METRES
from roadlag.operators.skew import lookup
from roadlag.plans.loading import read_extract_records, upsert_stored_ways
from roadlag.plans.matching import (
    keeping_spans,
    match_positions,
    match_runs,
    load_run_network,
    find_pending_runs,
)
from roadlag.plans.network import (
    get_current_ranges,
    label_edge_ranges,
    prepare_shape_lines,
    store_ranges,
)
from roadlag.session import run_concurrently
from roadlag.storage.paths import materialize
from roadlag.storage.warehouse import Warehouse, upsert

TRIAL_RADII = (25, 50, 100)


def calibrate_regions(
    warehouse: Warehouse,
    window: TimeWindow,
    stop_metres: float = shapes.STOP_METRES,
    tolerance_metres: float = TOLERANCE_METRES,
    radius_metres: float = SEARCH_METRES,
    trial_radii: Sequence[int] = TRIAL_RADII,
) -> DataFrame:
    """Compute each region's degree scale, then use it to prepare shape lines and match the pending runs in `window`.

    Writes `region_scales` and `shape_scales`, which downstream jobs use to convert metres to degrees. Only the
    matches for `radius_metres` are stored. Returns match statistics per shape for each radius in `trial_radii`.
    """
    regions = materialize(
        shapes.assign_shape_regions(warehouse.read("shapes")), "regions"
    )
    region_scales = warehouse.table("region_scales").replace(
        shapes.region_scales(regions)
    )
    shape_scales, runs, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("shape_scales").replace(
            lookup(regions, region_scales, shapes.REGION)
        ),
        lambda: find_pending_runs(warehouse, window),
        lambda: store_ranges(warehouse),
    )
    run_network = load_run_network(warehouse, runs)
    lines, new_matches = run_concurrently(
        warehouse.spark,
        lambda: prepare_shape_lines(warehouse, stop_metres, tolerance_metres),
        lambda: match_positions(
            warehouse, window, radius_metres=radius_metres, pending=run_network
        ),
    )

    # Reuse the stored matches for `radius_metres`, and evaluate all other radii in one extra pass over the reports.
    stats_cols = ["run_id", "interp", "dist_meters"]
    match_dfs = []
    if radius_metres in trial_radii:
        match_dfs.append(
            new_matches.selectExpr(
                *stats_cols, f"{int(radius_metres)} AS radius_meters"
            )
        )
    if other_radii := sorted(set(trial_radii) - {radius_metres}):
        trial_matches = match_runs(
            warehouse, warehouse.read("bus_position", window), run_network, other_radii
        )
        match_dfs.append(
            trial_matches.selectExpr(
                *stats_cols, f"{_to_array_literal(other_radii)}[trial] AS radius_meters"
            )
        )
    match_stats = _count_matches_by_shape(
        reduce(DataFrame.unionByName, match_dfs), runs
    )
    point_counts = lines.selectExpr(
        "shape_id", "size(the_geom) AS n_points", "size(the_geom_simple) AS n_simple"
    )
    count_cols = ["n_points", "n_simple", "n_reports", "n_snapped", "n_filled"]
    return (
        shape_scales.join(point_counts, "shape_id", "left")
        .selectExpr("*", f"explode({_to_array_literal(trial_radii)}) AS radius_meters")
        .join(match_stats, ["shape_id", "radius_meters"], "left")
        .fillna(0, count_cols)
        .select(
            "shape_id",
            "radius_meters",
            *shapes.REGION,
            "mrad",
            *count_cols,
            "max_dist_meters",
        )
    )


def apply_road_update(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Upsert newer road extracts, recompute the ranges of affected edges, and correct the stored matches.

    Returns each affected edge with its old and new range. Only day partitions with stale matches are
    rewritten. Each stage derives from the previous one, so a rerun completes an interrupted update.
    """
    updated_ways = materialize(
        get_latest_ways(read_extract_records(warehouse, extracts)), "newer-ways"
    )
    old_ranges = get_current_ranges(warehouse)
    affected_edges = warehouse.read("matched_ways").join(
        updated_ways, "way_id", "left_semi"
    )
    new_ranges = materialize(edge_ranges(affected_edges, updated_ways), "ranges")
    upsert_stored_ways(warehouse, updated_ways)
    ranges = label_edge_ranges(
        warehouse,
        new_ranges.unionByName(old_ranges.join(updated_ways, "way_id", "left_anti")),
    )

    matches_table = warehouse.table("bus_position_match")
    key_cols = ["run_id", "datetime"]
    stored_matches = matches_table.read_or_empty()
    range_expr = "struct(start_point_num, end_point_num)"
    stale_matches = with_way_ranges(
        stored_matches.selectExpr("*", f"{range_expr} AS stored"), ranges
    ).filter(f"stored != {range_expr}")
    stale_matches = materialize(
        stale_matches.select(*key_cols).distinct(), "wrong-matches"
    )
    if days := matches_table.layout.partitions_of(stale_matches):
        corrected_matches = with_way_ranges(
            matches_table.read(days).join(stale_matches, key_cols, "left_semi"), ranges
        )
        with keeping_spans(warehouse):
            upsert(
                matches_table,
                corrected_matches,
                key_cols,
                outdated=stale_matches,
                only=days,
            )
    return range_changes(old_ranges, new_ranges, stored_matches)


def repack_history(warehouse: Warehouse, window: TimeWindow) -> DataFrame:
    """Compact the hourly `bus_position` partitions that overlap `window`. Run this between ingestion sessions."""
    history = warehouse.table("bus_position")
    hours = window.hours()
    return history.replace(
        history.read(hours).filter(history.layout.value().isin(hours)), only=hours
    )


def _count_matches_by_shape(matches: DataFrame, runs: DataFrame) -> DataFrame:
    """Count matches per shape and `radius_meters`, pre-aggregating by run to reduce the join input."""
    count_exprs = {
        "n_reports": "count_if(interp = 0)",
        "n_snapped": "count(dist_meters)",
        "n_filled": "count_if(interp = 1)",
    }
    return (
        matches.groupBy("run_id", "radius_meters")
        .agg(
            *exprs(
                *(f"{expr} AS {name}" for name, expr in count_exprs.items()),
                "max(dist_meters) AS farthest",
            )
        )
        .join(runs.select("run_id", "shape_id"), "run_id")
        .groupBy("shape_id", "radius_meters")
        .agg(
            *exprs(
                *(f"sum({name}) AS {name}" for name in count_exprs),
                "max(farthest) AS max_dist_meters",
            )
        )
    )


def _to_array_literal(radii: Sequence[int]) -> str:
    return f"array({', '.join(f'{radius:d}' for radius in radii)})"
