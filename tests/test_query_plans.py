"""Tests for column pruning and join strategies in the physical plans of expensive queries."""

import re

import pytest

from roadlag.queries.catalogue import QUERIES


def _explain_query(spark, data: str, name: str, capsys) -> str:
    QUERIES[name](spark, data).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        (
            "way_delay_changes",
            "bus_position_match",
            "run_id datetime deviation shape_id edge_seq_num way_id",
        ),
        (
            "headways",
            "bus_position_match",
            "run_id datetime route_id shape_id edge_seq_num",
        ),
        (
            "snap_positions",
            "bus_position",
            "run_id scheduled_trip_id datetime deviation lat lon",
        ),
        ("snap_positions", "bus_position_match", "run_id"),
        ("shape_activity", "bus_position", "scheduled_trip_id datetime"),
        ("street_ranking", "matched_ways", "shape_id edge_seq_num names"),
    ],
)
def test_scans_read_only_required_columns(spark, data, capsys, name, table, columns):
    schemas = re.findall(
        rf"/{table}\.parquet].*?ReadSchema: struct<(.*?)>\n",
        _explain_query(spark, data, name, capsys),
        re.S,
    )
    assert {
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    } == set(columns.split())


@pytest.mark.parametrize(
    "name",
    [
        "snap_positions",
        "drop_points_near_stops",
        "shape_road_candidates",
        "stop_area_delay",
    ],
)
def test_distance_searches_use_equi_joins_without_python_udfs(
    spark, data, capsys, name
):
    plan = _explain_query(spark, data, name, capsys)
    assert re.search(r"Left keys.*cell_x.*cell_y", plan)
    assert not re.search("NestedLoop|Cartesian|Python|Arrow|Pandas", plan)


def test_snapshot_json_is_parsed_once_when_filtered(spark, data, capsys):
    QUERIES["parse_position_snapshots"](spark, data).where(
        "is_valid AND lat > 0"
    ).explain("formatted")
    assert capsys.readouterr().out.count("from_json(StructField(BusPositions") == 1
