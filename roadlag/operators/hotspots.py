"""Find delay hotspots: way ranges, edges, corridors and streets with a positive mean delay change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import exprs, not_null
from roadlag.operators.components import component_labels
from roadlag.operators.delay import PEAK_KEY
from roadlag.operators.edges import deduplicate_edges
from roadlag.operators.roads import with_range_line
from roadlag.operators.skew import lookup, get_top_n
from roadlag.schemas import EDGE_KEY, RANGE_KEY
from roadlag.storage.paths import materialize

# Minimum number of runs for a way range, or an edge of one shape, to qualify as a hotspot.
MIN_WAY_RUNS = 2
MIN_EDGE_RUNS = 11
RANKING_SIZE = 25


def way_hotspots(
    way_changes: DataFrame,
    roads: DataFrame,
    min_runs: int = MIN_WAY_RUNS,
    forward_only: bool = False,
) -> DataFrame:
    """Return directed way ranges with a positive mean delay change across all routes, including their geometry.

    `forward_only` excludes ranges travelled against their way's vertex order.
    """
    if forward_only:
        way_changes = way_changes.filter("start_point_num <= end_point_num")
    return with_range_line(_aggregate_hotspots(way_changes, RANGE_KEY, min_runs), roads)


def find_edge_hotspots(
    edge_changes: DataFrame, edges: DataFrame, min_runs: int = MIN_EDGE_RUNS
) -> DataFrame:
    """Return stored edges with a positive mean delay change, including their geometry.

    A street used by two shapes appears twice.
    """
    geometries = deduplicate_edges(edges).selectExpr(*EDGE_KEY, "the_geom")
    return _aggregate_hotspots(edge_changes, EDGE_KEY, min_runs).join(
        geometries, EDGE_KEY
    )


def peak_hotspots(peak_changes: DataFrame, min_runs: int = MIN_WAY_RUNS) -> DataFrame:
    """Return way ranges with a positive mean delay change, per day and peak period."""
    return _aggregate_hotspots(peak_changes, [*PEAK_KEY, *RANGE_KEY], min_runs)


def find_recurring_hotspots(peak_hotspots: DataFrame, min_days: int = 2) -> DataFrame:
    """Return ranges from `peak_hotspots` that occur in the same peak period on at least `min_days` days."""
    return (
        peak_hotspots.groupBy("peak", *RANGE_KEY)
        .agg(
            *exprs(
                "count(*) AS n_days",
                "min(service_date) AS first_date",
                "max(service_date) AS last_date",
                "sum(n_runs) AS n_runs",
                "max(avg_deviation_change) AS worst_change",
                "min_by(service_date, struct(-avg_deviation_change, service_date)) AS worst_date",
            )
        )
        .filter(f"n_days >= {min_days}")
    )


def build_hotspot_corridors(hotspots: DataFrame) -> DataFrame:
    """Group hotspots from `way_hotspots` into corridors, each identified by its minimum range key.

    Hotspots are connected if one ends where another starts. All hotspots at such a vertex are linked to
    one representative rather than pairwise.
    """
    hotspots_with_ids = hotspots.selectExpr(
        "monotonically_increasing_id() AS node",
        *RANGE_KEY,
        "avg_deviation_change",
        "array(element_at(the_geom, 1), element_at(the_geom, -1)) AS ends",
    )
    nodes = materialize(hotspots_with_ids, "hotspots")
    endpoints = nodes.selectExpr(
        "node", "posexplode(ends) AS (side, vertex)"
    ).selectExpr("node", "side", "vertex.*")
    junctions = (
        endpoints.groupBy("lon", "lat")
        .agg(*exprs("min(node) AS neighbour", "min(side) < max(side) AS is_passage"))
        .filter("is_passage")
    )
    labels = component_labels(lookup(endpoints, junctions, ["lon", "lat"]))
    labelled_nodes = nodes.join(labels, "node", "left").withColumn(
        "label", expr("coalesce(label, node)")
    )
    corridors = labelled_nodes.groupBy("label").agg(
        *exprs(
            f"min(struct({', '.join(RANGE_KEY)})) AS least",
            "count(*) AS n_hotspots",
            "round(sum(avg_deviation_change), 2) AS corridor_change",
        )
    )
    return lookup(labelled_nodes, corridors, ["label"]).selectExpr(
        *RANGE_KEY,
        "least.way_id AS corridor_way_id",
        "least.start_point_num AS corridor_start",
        "least.end_point_num AS corridor_end",
        "n_hotspots",
        "corridor_change",
    )


def rank_streets_by_delay(
    way_changes: DataFrame, edges: DataFrame, count: int = RANKING_SIZE
) -> DataFrame:
    """Rank the top `count` street names by descending mean delay change, requiring at least two changes each."""
    streets = (
        lookup(
            way_changes.filter("deviation_change IS NOT NULL"),
            _get_edge_names(edges),
            EDGE_KEY,
        )
        .groupBy("names")
        .agg(
            *exprs(
                "avg(deviation_change) AS avg_deviation_change",
                "count(*) AS n_changes",
                "count(DISTINCT run_id) AS n_runs",
            )
        )
        .filter("n_changes >= 2")
    )
    return get_top_n(
        streets, ["-avg_deviation_change", "-n_changes", "names"], count
    ).selectExpr("names", "place", "avg_deviation_change", "n_changes", "n_runs")


def street_ranking(edges: DataFrame, count: int = RANKING_SIZE) -> DataFrame:
    """Return the top `count` street names by edge count, with a bar chart order that puts the highest last."""
    streets = _get_edge_names(edges).groupBy("names").agg(expr("count(*) AS value"))
    return get_top_n(streets, ["-value", "names"], count).selectExpr(
        "names", "value", "row_number() OVER (ORDER BY place DESC) AS chart_order"
    )


def _get_edge_names(edges: DataFrame) -> DataFrame:
    return edges.filter("names IS NOT NULL").selectExpr(*EDGE_KEY, "names").distinct()


def _aggregate_hotspots(
    changes: DataFrame, group_keys: Sequence[str], min_runs: int
) -> DataFrame:
    return (
        changes.filter(not_null(*group_keys, "deviation_change"))
        .groupBy(*group_keys)
        .agg(*exprs("avg(deviation_change) AS mean_change", "count(*) AS n_runs"))
        .filter(f"n_runs >= {min_runs} AND mean_change > 0")
        .selectExpr(
            *group_keys, "round(mean_change, 2) AS avg_deviation_change", "n_runs"
        )
    )
