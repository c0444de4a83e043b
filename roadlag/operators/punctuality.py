"""Bus punctuality and speed metrics by route, road segment and stop."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import exprs, not_null, real
from roadlag.functions.clock import peak_period, seconds_between
from roadlag.functions.geometry import microdegrees
from roadlag.operators import spatial
from roadlag.operators.delay import observed_rows
from roadlag.operators.edges import HAS_WAY_RANGE, with_way_ranges
from roadlag.operators.roads import SEARCH_RADIUS, with_range_line
from roadlag.operators.skew import with_running_total
from roadlag.schemas import EDGE_KEY, RANGE_KEY

# A bus is on time from two minutes early to seven minutes late.
EARLIEST_ON_TIME = -2
LATEST_ON_TIME = 7

# Quantile sketches have a rank error of at most 0.1%; distinct counts have a relative error of about 0.8%.
_QUANTILE_ACCURACY = 1000
_DISTINCT_SKETCH_BITS = 14


def compute_route_peak_punctuality(reports: DataFrame) -> DataFrame:
    """Compute counts and the mean, exact median and exact p90 deviation per route, day and peak period.

    Percentiles come from a histogram of distinct deviations to avoid sorting a route's reports in one task.
    """
    peak_expr = f"coalesce({peak_period('datetime')}, 'off')"
    # Wrap the key in a struct so that joins are null-safe for reports without a route.
    deviations = reports.filter("deviation IS NOT NULL").selectExpr(
        f"struct(route_short_name, date(datetime) AS service_date, {peak_expr} AS peak) AS period",
        "run_id",
        "deviation",
    )
    histogram = deviations.groupBy("period", "deviation").count()
    metrics = (
        with_running_total(
            histogram,
            ["period"],
            ["deviation"],
            bucket="rint(deviation * 4)",
            value="count",
        )
        .groupBy("period")
        .agg(
            *exprs(
                "sum(count) AS n_reports",
                f"sum(if(deviation < {EARLIEST_ON_TIME}, count, 0)) AS n_early",
                f"sum(if(deviation > {LATEST_ON_TIME}, count, 0)) AS n_late",
                "sum(deviation * count) / sum(count) AS avg_deviation",
                "min(deviation) FILTER (WHERE 2 * running_total >= total) AS median_deviation",
                "min(deviation) FILTER (WHERE 10 * running_total >= 9 * total) AS p90_deviation",
            )
        )
    )
    run_counts = deviations.groupBy("period").agg(
        expr("count(DISTINCT run_id) AS n_runs")
    )
    return metrics.join(run_counts, "period").selectExpr(
        "period.*", "n_reports", "n_runs", "* EXCEPT (period, n_reports, n_runs)"
    )


def compute_segment_punctuality(
    matches: DataFrame, ranges: DataFrame, roads: DataFrame
) -> DataFrame:
    """Compute the mean deviation and share of on-time reports per directed way range, with its geometry."""
    is_on_time = f"deviation >= {EARLIEST_ON_TIME} AND deviation <= {LATEST_ON_TIME}"
    metrics = (
        with_way_ranges(
            observed_rows(matches, "shape_id", "way_id", "deviation"), ranges
        )
        .filter(f"deviation IS NOT NULL AND {HAS_WAY_RANGE}")
        .groupBy(*RANGE_KEY)
        .agg(
            *exprs(
                "count(*) AS n_reports",
                "count(DISTINCT run_id) AS n_runs",
                "avg(deviation) AS avg_deviation",
                f"count_if({is_on_time}) / count(*) AS on_time_share",
            )
        )
    )
    return with_range_line(metrics, roads)


def stop_area_delay(
    reports: DataFrame, stops: DataFrame, radius: float = SEARCH_RADIUS
) -> DataFrame:
    """Assign each report to the nearest stop within `radius` degrees, then aggregate per stop.

    Distances are compared exactly using integer microdegrees. Ties are broken by the lowest stop_id.
    """
    radius_microdegrees = radius * 1e6
    cell_size = 2 * radius_microdegrees
    stop_locations = (
        stops.filter("stop_id IS NOT NULL")
        .groupBy(
            *exprs(
                f"{microdegrees('stop_lon')} AS stop_x",
                f"{microdegrees('stop_lat')} AS stop_y",
            )
        )
        .agg(expr("min(stop_id) AS stop_id"))
    )
    report_cols = ["run_id", "datetime", "route_short_name", "deviation"]
    points = reports.selectExpr(
        *report_cols, f"{microdegrees('lon')} AS x", f"{microdegrees('lat')} AS y"
    )
    return (
        spatial.with_cell(points, cell_size, at=("x", "y"))
        .join(
            spatial.explode_nearby_cells(
                stop_locations, cell_size, radius_microdegrees, at=("stop_x", "stop_y")
            ),
            spatial.CELL,
        )
        .selectExpr(
            *report_cols,
            "stop_id",
            "(x - stop_x) * (x - stop_x) + (y - stop_y) * (y - stop_y) AS squared",
        )
        .filter(f"squared <= {real(radius_microdegrees * radius_microdegrees)}")
        .groupBy(*report_cols)
        .agg(expr("min(struct(squared, stop_id)).stop_id AS stop_id"))
        .groupBy("stop_id")
        .agg(
            *exprs(
                "count(*) AS n_reports",
                "count(DISTINCT run_id) AS n_runs",
                "count(DISTINCT route_short_name) AS n_routes",
                "avg(deviation) AS avg_deviation",
            )
        )
    )


def compute_way_travel_speeds(matches: DataFrame) -> DataFrame:
    """Compute the observed bus speed and the nominal speed for each way.

    A passage lasts from a run's first report on an edge to its first report on the next consecutive edge.
    """
    window = "OVER (PARTITION BY run_id, shape_id ORDER BY edge_seq_num)"
    first_value_exprs = (
        f"min_by({name}, datetime) AS {name}" for name in ("way_id", "length", "speed")
    )
    return (
        matches.filter(f"interp = 0 AND {not_null(*EDGE_KEY)}")
        .groupBy("run_id", *EDGE_KEY)
        .agg(*exprs("min(datetime) AS arrived_at", *first_value_exprs))
        .selectExpr(
            "*",
            f"lead(edge_seq_num) {window} AS next_edge",
            f"lead(arrived_at) {window} AS left_at",
        )
        .filter(
            "next_edge - 1 = edge_seq_num AND left_at > arrived_at AND way_id IS NOT NULL AND length > 0"
        )
        .groupBy("way_id")
        .agg(
            *exprs(
                "count(*) AS n_passages",
                f"sum(length) / (sum({seconds_between('arrived_at', 'left_at')}) / 3600) AS observed_kmh",
                "avg(speed) AS nominal_kmh",
            )
        )
    )


def approx_way_deviation_quantiles(matches: DataFrame) -> DataFrame:
    """Estimate the median, p90 and p99 deviation for each way using mergeable sketches."""
    quantiles_expr = (
        f"percentile_approx(deviation, array(0.5D, 0.9D, 0.99D), {_QUANTILE_ACCURACY})"
    )
    return (
        observed_rows(matches, "way_id", "deviation")
        .filter(not_null("way_id", "deviation"))
        .groupBy("way_id")
        .agg(*exprs("count(*) AS n_reports", f"{quantiles_expr} AS marks"))
        .selectExpr(
            "way_id",
            "n_reports",
            "marks[0] AS p50",
            "marks[1] AS p90",
            "marks[2] AS p99",
        )
    )


def approx_route_activity(reports: DataFrame) -> DataFrame:
    """Count reports and estimate distinct trips and vehicles per route and day, per route, per day and overall.

    A single scan builds HyperLogLog sketches per route and day, which are then merged for the totals.
    """
    daily_sketches = (
        reports.filter("route_short_name IS NOT NULL")
        .groupBy("route_short_name", expr("date(datetime) AS service_date"))
        .agg(
            *exprs(
                "count(*) AS n_reports",
                f"hll_sketch_agg(scheduled_trip_id, {_DISTINCT_SKETCH_BITS}) AS trips",
                f"hll_sketch_agg(xxhash64(vehicle_id), {_DISTINCT_SKETCH_BITS}) AS vehicles",
            )
        )
    )
    return (
        daily_sketches.cube("route_short_name", "service_date")
        .agg(
            *exprs(
                "array('route_day', 'route', 'day', 'all')[int(grouping_id())] AS level",
                "sum(n_reports) AS n_reports",
                "hll_sketch_estimate(hll_union_agg(trips)) AS approx_trips",
                "hll_sketch_estimate(hll_union_agg(vehicles)) AS approx_vehicles",
            )
        )
        .selectExpr("level", "* EXCEPT (level)")
    )
