"""Queries on the road network, planned shapes and the matched edges that link them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadlag.functions.clock import TimeWindow
from roadlag.functions.text import format_line
from roadlag.operators import (
    activity,
    audits,
    components,
    edges,
    hotspots,
    roads,
    routing,
    shapes,
    unmapped,
)
from roadlag.plans import indexing, network
from roadlag.queries import STUDY_DATE
from roadlag.schemas import EDGE_KEY
from roadlag.storage.warehouse import Warehouse


def road_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered vertices of every road."""
    return roads.road_points(Warehouse.scratch(spark, data_dir).read("roads"))


def road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each road vertex with the next vertex on the same line."""
    return roads.road_segments(Warehouse.scratch(spark, data_dir).read("roads"))


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each way's connected component. Map matching cannot reach isolated components."""
    return components.road_components(Warehouse.scratch(spark, data_dir).read("roads"))


def find_unmapped_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and cluster reports far from any road. A cluster spanning several runs may indicate an unmapped street."""
    read = Warehouse.scratch(spark, data_dir).read
    return unmapped.cluster_unmapped_sites(
        unmapped.find_off_road_reports(read("bus_position"), read("roads"))
    )


def build_spatial_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index roads, edges, stops, shape points and reports, and return the contents of each map tile."""
    return indexing.build_spatial_index(Warehouse.scratch(spark, data_dir))


def shape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned shape's line geometry and length."""
    lines = shapes.with_line_length(
        shapes.build_shape_lines(Warehouse.scratch(spark, data_dir).read("shapes"))
    )
    return lines.selectExpr(
        "shape_id",
        "size(the_geom) AS n_points",
        "length_km",
        f"{format_line('the_geom')} AS line",
    )


def shape_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that use each shape."""
    return activity.shape_routes(Warehouse.scratch(spark, data_dir).read("trips"))


def degree_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion between degrees and metres at the start of each shape."""
    return shapes.with_degree_scale(
        shapes.get_shape_origins(Warehouse.scratch(spark, data_dir).read("shapes"))
    )


def drop_points_near_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape points that are not near a stop."""
    read = Warehouse.scratch(spark, data_dir).read
    return shapes.drop_points_near_stops(read("shapes"), read("stops")).selectExpr(
        "shape_id",
        "shape_pt_sequence",
        "shape_pt_lat",
        "shape_pt_lon",
        "shape_dist_traveled",
    )


def prepare_shape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shape's full and simplified lines, excluding points near stops."""
    return network.prepare_shape_lines(Warehouse.scratch(spark, data_dir)).selectExpr(
        "shape_id",
        "size(the_geom) AS n_points",
        f"{format_line('the_geom')} AS line",
        "size(the_geom_simple) AS n_simple",
        f"{format_line('the_geom_simple')} AS simple_line",
    )


def chunk_shape_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the simplified lines into overlapping chunks sized for a map-matching service."""
    return shapes.chunk_traces(
        shapes.simplify_lines(
            network.build_lines_for_matching(Warehouse.scratch(spark, data_dir))
        )
    )


def request_shape_matches(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Build a request body for each shape that was active on the given day and has no edges, busiest first."""
    return network.request_shape_matches(
        Warehouse.scratch(spark, data_dir), TimeWindow.of_day(day)
    )


def shape_road_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all candidate roads near each shape point, nearest first."""
    read = Warehouse.scratch(spark, data_dir).read
    return roads.find_nearby_roads(
        shapes.filter_valid_points(read("shapes")).distinct(), read("roads")
    ).drop("lon", "lat")


def match_shapes_to_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match each shape that has neither edges nor a saved response, and return its path."""
    return network.match_shapes_to_roads(Warehouse.scratch(spark, data_dir)).selectExpr(
        *EDGE_KEY, "way_id", "line_num", "start_point_num", "end_point_num", "length"
    )


def label_edge_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each edge with its start and end road vertices."""
    return network.label_edge_ranges(Warehouse.scratch(spark, data_dir))


def prepare_route_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full network preparation pipeline and return each shape's readiness."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return network.prepare_route_network(warehouse, warehouse.read("match_responses"))


def shared_way_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find way ranges shared by several shapes, where one improvement would benefit many routes."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return edges.find_shared_way_ranges(
        network.get_current_ranges(warehouse), warehouse.read("trips")
    )


def street_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 street names by edge count."""
    return hotspots.street_ranking(
        Warehouse.scratch(spark, data_dir).read("matched_ways")
    )


def bridge_edge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest road path across each gap in a matched shape."""
    read = Warehouse.scratch(spark, data_dir).read
    return routing.bridge_edge_gaps(read("matched_ways"), read("roads"))


def audit_edge_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each matched shape for gaps, discontinuities and unknown roads."""
    warehouse = Warehouse.scratch(spark, data_dir)
    read = warehouse.read
    return audits.edge_network_problems(
        read("matched_ways"),
        network.get_current_ranges(warehouse),
        read("roads"),
        shapes.compute_shape_lengths(read("shapes")),
    )


def audit_schedule_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations between reports, trips and shapes."""
    read = Warehouse.scratch(spark, data_dir).read
    return audits.schedule_link_problems(
        read("bus_position"), read("trips"), read("shapes")
    )
