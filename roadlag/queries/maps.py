"""Queries that produce data for map visualisations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadlag.functions.clock import PEAK_PERIODS, TimeWindow
from roadlag.functions.text import format_line, format_lines
from roadlag.operators import layers, runs
from roadlag.plans import exports, reports
from roadlag.queries import STUDY_DATE
from roadlag.storage.warehouse import Warehouse

_LINE = format_line("the_geom")
_GEOMETRY = f"{format_lines('the_geom')} AS geometry"


def bus_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every road used by a matched shape."""
    return exports.export_bus_streets(Warehouse.scratch(spark, data_dir)).selectExpr(
        "* EXCEPT (the_geom)", _GEOMETRY
    )


def export_bus_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 9,000 bus streets nearest the city centre as one map layer."""
    streets = exports.export_central_streets(Warehouse.scratch(spark, data_dir))
    return streets.selectExpr(
        "way_id", "place", "name", "type", "z_order", "distance", _GEOMETRY
    )


def route_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every route's planned, matched and reported geometry."""
    return exports.export_route_layers(Warehouse.scratch(spark, data_dir)).selectExpr(
        "* EXCEPT (lines)",
        "size(flatten(lines)) AS n_points",
        f"{format_lines('lines')} AS geometry",
    )


def segment_punctuality_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each directed way range with its on-time performance."""
    way_ranges = exports.export_punctuality_layer(Warehouse.scratch(spark, data_dir))
    return way_ranges.selectExpr("* EXCEPT (the_geom)", f"{_LINE} AS line")


def expand_matches_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each stored match into one row per road segment in its way range."""
    return reports.publish_match_segments(
        Warehouse.scratch(spark, data_dir)
    ).selectExpr(
        "run_id",
        "datetime",
        "edge_seq_num",
        "way_id",
        "line_num",
        "point_num",
        "deviation",
        f"{_LINE} AS segment",
    )


def road_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus's trajectory on each road, with time offsets for animation."""
    read = Warehouse.scratch(spark, data_dir).read
    return layers.build_road_trajectories(
        read("bus_position_match"), read("bus_position")
    ).selectExpr(
        "* EXCEPT (the_geom, offsets)",
        f"{_LINE} AS line",
        "array_join(CAST(offsets AS array<string>), ';') AS offsets",
    )


def export_road_animation(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Export each bus's position and delay at five-second intervals during the evening peak on `day`."""
    return exports.export_road_animation(
        Warehouse.scratch(spark, data_dir), TimeWindow.of_day(day, *PEAK_PERIODS["pm"])
    )


def simplify_run_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each run's trace, keeping only the reports needed to draw it."""
    return runs.simplify_run_traces(
        Warehouse.scratch(spark, data_dir).read("bus_position")
    )
