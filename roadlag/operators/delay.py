"""Compute a run's delay change on a road section: its schedule deviation at exit minus that at entry.

A positive change means the delay increased. Null deviations are not skipped; they propagate to the change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadlag.functions import exprs
from roadlag.functions.clock import peak_period, seconds_between
from roadlag.operators.edges import (
    deduplicate_edges,
    with_edge_offsets,
    with_way_ranges,
)
from roadlag.operators.skew import lookup
from roadlag.schemas import EDGE_KEY, RANGE_KEY

PEAK_KEY = ["service_date", "peak"]

# Sort order for match rows within a run.
RUN_ORDER_BY = "ORDER BY datetime, edge_seq_num NULLS LAST"
RUN_WINDOW_SPEC = f"PARTITION BY run_id {RUN_ORDER_BY}"


def observed_rows(matches: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct non-interpolated match rows, selecting their key and `columns`."""
    return (
        matches.filter("interp = 0")
        .selectExpr("run_id", "datetime", "edge_seq_num", *columns)
        .distinct()
    )


def edge_delay_changes(matches: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Compute the delay change between each run's first and last row on each edge.

    The change is null if there is only one row. way_id and the `carried` columns come from the first row.
    """
    first_value_exprs = (
        f"min_by({name}, datetime) AS {name}" for name in ("way_id", *carried)
    )
    return _get_first_and_last_rows(
        matches, ["run_id", *EDGE_KEY], *first_value_exprs
    ).selectExpr(
        "run_id",
        *EDGE_KEY,
        "way_id",
        "entered_at",
        "start_deviation",
        "if(left_at > entered_at, last_deviation, NULL) AS end_deviation",
        "end_deviation - start_deviation AS deviation_change",
        *carried,
    )


def way_delay_changes(
    matches: DataFrame, ranges: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the delay change per run and directed way range, partitioned by the `within` columns.

    The first and last rows of each range are its boundary rows. The change is measured from the first row to the
    next boundary row of the same run and way, so a single-row range ends where the next range on its way begins.
    """
    partition_cols = [*within, "run_id", "way_id"]
    way_partition = f"PARTITION BY {', '.join(partition_cols)}"
    over_range = (
        f"OVER ({way_partition}, start_point_num, end_point_num {RUN_ORDER_BY})"
    )
    first_row = "struct(entered_at AS datetime, start_deviation AS deviation)"
    last_row = "struct(left_at AS datetime, last_deviation AS deviation)"
    return (
        with_way_ranges(
            _get_first_and_last_rows(matches, [*partition_cols, *EDGE_KEY]), ranges
        )
        .repartition(*partition_cols)
        .selectExpr(
            "*",
            f"inline(if(left_at > entered_at, array({first_row}, {last_row}), array({first_row})))",
        )
        .selectExpr(
            "*",
            f"row_number() {over_range} = 1 AS opens",
            f"lead(datetime) {over_range} IS NULL AS closes",
        )
        .filter("opens OR closes")
        .selectExpr(
            "*",
            f"lead(deviation) OVER ({way_partition} {RUN_ORDER_BY}) AS end_deviation",
        )
        .filter("opens")
        .selectExpr(
            *within,
            "run_id",
            *RANGE_KEY,
            *EDGE_KEY,
            "datetime AS entered_at",
            "deviation AS start_deviation",
            "end_deviation",
            "end_deviation - deviation AS deviation_change",
        )
    )


def peak_delay_changes(matches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute `way_delay_changes` per day and peak period. Changes never span periods."""
    with_peaks = matches.selectExpr(
        "*", "date(datetime) AS service_date", f"{peak_period('datetime')} AS peak"
    )
    return way_delay_changes(
        with_peaks.filter("peak IS NOT NULL"), ranges, within=PEAK_KEY
    )


def cumulative_delay(way_changes: DataFrame) -> DataFrame:
    """Compute the running total of each run's delay changes along its shape. Null changes count as 0."""
    running_window = "OVER (PARTITION BY run_id ORDER BY edge_seq_num NULLS LAST, entered_at ROWS UNBOUNDED PRECEDING)"
    return way_changes.selectExpr(
        "run_id",
        "edge_seq_num",
        "entered_at",
        "way_id",
        "deviation_change",
        f"sum(coalesce(deviation_change, 0)) {running_window} AS cumulative_change",
    )


def trip_way_delay(
    matches: DataFrame, run_registry: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute the delay change per scheduled trip, day and way, with the distinct geometries of its edges.

    Vehicles on the same trip are aggregated into one row, and a single match row gives a change of 0.
    way_geom is sorted, and its elements use the same format as the_geom in `edges`.
    """
    dated_matches = matches.selectExpr("*", "date(datetime) AS trip_date")
    traversals = _get_first_and_last_rows(
        dated_matches, ["run_id", "trip_date", "way_id", *EDGE_KEY]
    ).join(run_registry.selectExpr("id AS run_id", "scheduled_trip_id"), "run_id")
    tiebreakers = "edge_seq_num IS NULL, edge_seq_num, run_id"
    return (
        lookup(
            traversals,
            deduplicate_edges(edges).selectExpr(*EDGE_KEY, "the_geom"),
            EDGE_KEY,
            "left",
        )
        .groupBy("scheduled_trip_id", "trip_date", "way_id")
        .agg(
            *exprs(
                f"min_by(start_deviation, struct(entered_at, {tiebreakers})) AS way_start_deviation",
                f"max_by(last_deviation, struct(left_at, {tiebreakers})) AS way_end_deviation",
                "sort_array(collect_set(the_geom)) AS lines",
            )
        )
        .selectExpr(
            "* EXCEPT (lines)",
            "way_end_deviation - way_start_deviation AS deviation_change",
            "if(size(lines) > 0, lines, NULL) AS way_geom",
        )
    )


def expand_to_segments(
    matches: DataFrame, ranges: DataFrame, segments: DataFrame
) -> DataFrame:
    """Expand each distinct match row to one row per road vertex in its way range, across all lines of the way.

    `segments` contains way_id, point_num and any columns needed for rendering. Ranges are joined to
    segments once per edge, before the join with the much larger matches table.
    """
    join_keys = [*EDGE_KEY, "way_id"]
    vertices = ranges.selectExpr(
        *join_keys, "explode(sequence(start_point_num, end_point_num)) AS point_num"
    )
    distinct_matches = matches.selectExpr(
        "run_id", "datetime", *join_keys, "deviation"
    ).distinct()
    return lookup(
        distinct_matches, vertices.join(segments, ["way_id", "point_num"]), join_keys
    )


def edge_entries(matches: DataFrame, edges: DataFrame) -> DataFrame:
    """Estimate the elapsed time and added delay as a run enters each edge between two consecutive reports.

    Each report is assumed to be at its edge's midpoint, and time and deviation are interpolated linearly by
    distance. Interpolation fractions are computed once per distinct edge pair rather than once per report.
    """
    pair_keys = ["shape_id", "from_edge", "to_edge"]
    report_pairs = (
        observed_rows(matches, "shape_id", "deviation")
        .selectExpr(
            "*",
            f"lead(struct(datetime, deviation, shape_id, edge_seq_num)) OVER ({RUN_WINDOW_SPEC}) AS later",
        )
        .filter("shape_id = later.shape_id AND edge_seq_num < later.edge_seq_num")
        .selectExpr(
            "run_id",
            "datetime",
            "shape_id",
            "edge_seq_num AS from_edge",
            "later.edge_seq_num AS to_edge",
            f"{seconds_between('datetime', 'later.datetime')} AS seconds",
            "later.deviation - deviation AS gain",
        )
    )
    edge_offsets = with_edge_offsets(
        edges.selectExpr(*EDGE_KEY, "coalesce(length, 0) AS length").distinct()
    )

    def get_edge_midpoints(side: str) -> DataFrame:
        return edge_offsets.selectExpr(
            "shape_id",
            f"edge_seq_num AS {side}_edge",
            f"place AS {side}_place",
            f"start_km + length / 2 AS {side}_km",
        )

    fractions = (
        report_pairs.selectExpr(*pair_keys)
        .distinct()
        .join(get_edge_midpoints("from"), ["shape_id", "from_edge"])
        .join(get_edge_midpoints("to"), ["shape_id", "to_edge"])
        .selectExpr("*", "explode(sequence(from_place + 1, to_place)) AS place")
        .join(edge_offsets, ["shape_id", "place"])
        .selectExpr(
            *pair_keys,
            "edge_seq_num",
            "coalesce(try_divide(start_km - from_km, to_km - from_km), 0) AS share",
        )
    )
    return lookup(report_pairs, fractions, pair_keys).selectExpr(
        "run_id",
        "datetime",
        "shape_id",
        "int(edge_seq_num)",
        "share * seconds AS seconds_after",
        "share * gain AS deviation_gain",
    )


def _get_first_and_last_rows(
    matches: DataFrame, group_keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Return the first and last timestamp and deviation per group. Each group must cover one edge of one run.

    Timestamps are unique within such a group, except for duplicate rows, which do not affect the min or max.
    """
    return (
        matches.filter("way_id IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "min(datetime) AS entered_at",
                "max(datetime) AS left_at",
                "min_by(deviation, datetime) AS start_deviation",
                "max_by(deviation, datetime) AS last_deviation",
                *extra_aggs,
            )
        )
    )
