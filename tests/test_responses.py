"""Tests for map-matching service requests and saved responses. The malformed response bodies are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import concat, expr, lit

from roadlag.functions.clock import TimeWindow
from roadlag.functions.text import format_line
from roadlag.plans.exports import export_match_steps
from roadlag.plans.loading import load_match_responses, refresh_matched_edges
from roadlag.plans.network import request_shape_matches
from roadlag.queries import files, network, sql
from roadlag.sources import responses
from tests.brute_force import to_coordinates, text_of
from tests.builders import (
    BASE_TIME,
    make_edge_response_body,
    edge,
    make_dataframe,
    encode_polyline,
    make_report,
    response,
    shape,
    make_trip,
)
from tests.compare import assert_same_rows, collect_sorted
from tests.main_street import VERTICES


def _parse_responses(spark, **bodies: object):
    return responses.parse_edge_responses(
        make_dataframe(
            spark, "match_responses", [response(*item) for item in bodies.items()]
        )
    )


@pytest.mark.parametrize("precision", [5, 6])
def test_polylines_round_trip_across_full_coordinate_range(spark, precision):
    assert encode_polyline(*VERTICES[:2]) == "_qgeiA~vc}qC?_|B"
    rng = random.Random(2)
    points = [
        (
            round(rng.uniform(-180, 180), precision),
            round(rng.uniform(-90, 90), precision),
        )
        for _ in range(300)
    ]
    points += [(-180.0, -90.0), (180.0, 90.0), (0.0, 0.0), (0.0, 0.0)]
    parsed = _parse_responses(
        spark,
        S={"edges": [], "shape": encode_polyline(*points, precision=precision)},
        T=make_edge_response_body([]),
    )
    assert collect_sorted(responses.decode_vertices(parsed, precision)) == [
        ("S", n, *point) for n, point in enumerate(points)
    ]


def test_invalid_responses_are_flagged_and_yield_no_matched_points(spark):
    valid_body = make_edge_response_body(VERTICES, (1, 0, 1)) | {
        "matched_points": [{"type": "unmatched"}, None]
    }
    parsed = _parse_responses(
        spark,
        cut=json.dumps(valid_body)[:-1],
        trailing=json.dumps(valid_body) + "x",
        continued=json.dumps(valid_body) + ',"x":1',
        listed=[valid_body],
        edgeless={**valid_body, "edges": {}},
        shapeless={**valid_body, "shape": 5},
        pointless=make_edge_response_body(VERTICES, (1, 0, 1)),
        good=valid_body,
    )
    assert collect_sorted(parsed, "shape_id", "problem", "n_edges") == [
        ("continued", "not JSON", 0),
        ("cut", "not JSON", 0),
        ("edgeless", "no edges", 0),
        ("good", None, 1),
        ("listed", "no edges", 0),
        ("pointless", "no matched points", 1),
        ("shapeless", "no shape", 0),
        ("trailing", "not JSON", 0),
    ]
    assert collect_sorted(
        responses.extract_matched_points(parsed),
        "shape_id",
        "shape_pt_sequence",
        "type",
    ) == [
        ("good", 0, "unmatched"),
        ("good", 1, None),
    ]


def test_parsing_is_unaffected_by_duplicate_keys_or_body_size(spark):
    json_members = json.dumps(
        make_edge_response_body(VERTICES, (1, 0, 1), ("2", 1.0, 4), ("x", 0, 0))
    )[1:]
    padding = f"""repeat('"{'x' * 1021}",', int(id) * 138000)"""
    body = concat(
        expr(f"""'{{"note": 1, "note": [' || {padding} || '0], '"""), lit(json_members)
    )
    raw_responses = spark.range(2).selectExpr(
        "string(id) AS shape_id", "'edges' AS kind", "0 AS chunk_num", "id"
    )
    parsed = responses.parse_edge_responses(raw_responses.withColumn("body", body))
    assert (
        collect_sorted(parsed, "n_edges", "edges.way_id", "edges.begin_shape_index")
        == [(3, [1, 2, None], [0, 1, 0])] * 2
    )


def test_empty_response_file_is_flagged_as_invalid_json(spark, tmp_path):
    (tmp_path / "edges").mkdir()
    (tmp_path / "edges" / "lost.json").touch()
    parsed = responses.parse_edge_responses(
        responses.read_response_files(spark, str(tmp_path))
    )
    assert collect_sorted(parsed, "shape_id", "problem") == [("lost", "not JSON")]


def test_clips_edge_lines_and_drops_empty_edges_without_renumbering(warehouse_of):
    body = make_edge_response_body(
        VERTICES,
        (1, -5, 1),
        (2, None, 2),
        (3, 3, 2),
        (4, 5, 9),
        (5, 2, 2),
        (6, 3, 10**18),
        (7, -3, -1),
    )
    for item, names in zip(body["edges"], [["A", "B"], [], [], [], [], ["C"]]):
        item["names"] = names
    warehouse = warehouse_of(match_responses=[response("S", body)])
    loaded = load_match_responses(warehouse, warehouse.read("match_responses"))
    assert collect_sorted(loaded, "edge_seq_num", "names", format_line("the_geom")) == [
        (0, "A / B", text_of([VERTICES[:2]])),
        (4, None, text_of([VERTICES[2:3]])),
        (5, "C", text_of([VERTICES[3:]])),
    ]


def test_restarted_file_load_does_not_duplicate_shapes(
    spark, warehouse_of, stopped_before, tmp_path
):
    (tmp_path / "edges").mkdir()
    for shape_id in ("old", "new_1"):
        body = make_edge_response_body(VERTICES, (1, 0, 2), (2, 2, 4)) | {
            "matched_points": [{}]
        }
        (tmp_path / "edges" / f"{shape_id}.json").write_text(json.dumps(body))
    raw_responses = responses.read_response_files(spark, str(tmp_path))
    warehouse = warehouse_of(matched_ways=[edge("old", 0, 9, *VERTICES)])
    with stopped_before("matched_ways"):
        load_match_responses(warehouse, raw_responses)
    assert [
        load_match_responses(warehouse, raw_responses).count() for _ in range(2)
    ] == [2, 0]
    assert collect_sorted(warehouse.read("matched_ways"), "shape_id", "way_id") == [
        ("new_1", 1),
        ("new_1", 2),
        ("old", 9),
    ]
    assert (
        warehouse.read("matched_shape").count(),
        warehouse.read("matched_point").count(),
    ) == (5, 1)


def test_refresh_upserts_shapes_atomically(warehouse_of, stopped_before):
    warehouse = warehouse_of(
        matched_ways=[
            edge(shape_id, n, 9, *VERTICES) for shape_id in "AB" for n in (0, 1, 1)
        ],
        match_responses=[
            response(shape_id, make_edge_response_body(VERTICES, (1, begin_index, 9)))
            for shape_id, begin_index in (("A", 0), ("B", 7), ("C", 0))
        ],
    )
    with stopped_before("matched_ways"):
        refresh_matched_edges(warehouse, warehouse.read("match_responses"))
    assert collect_sorted(warehouse.read("matched_ways"), "way_id") == [(9,)] * 6
    merged = refresh_matched_edges(warehouse, warehouse.read("match_responses"))
    assert collect_sorted(merged, "shape_id", "edge_seq_num", "way_id", "action") == [
        ("A", 0, 1, "replaced"),
        ("B", 0, 9, "kept"),
        ("B", 1, 9, "kept"),
        ("C", 0, 1, "added"),
    ]
    rerun_result = refresh_matched_edges(warehouse, warehouse.read("match_responses"))
    assert_same_rows(rerun_result.drop("action"), merged.drop("action"))


def test_steps_exported_to_csv_match_python_json_parsing(spark, data, duck):
    expected, coordinates = [], {}
    for shape_id, _, chunk_num, body in duck.sql(
        "FROM match_responses WHERE kind = 'steps' AND json_valid(body)"
    ).fetchall():
        legs = [
            leg
            for matching in json.loads(body).get("matchings", [])[:1]
            for leg in matching.get("legs", [])
        ]
        for n, step in enumerate(step for leg in legs for step in leg.get("steps", [])):
            points = coordinates[shape_id, chunk_num, n] = step.get("geometry", {}).get(
                "coordinates", []
            )
            values = map(step.get, ("name", "distance", "duration", "mode"))
            expected.append(
                (
                    shape_id,
                    chunk_num,
                    n,
                    *values,
                    step.get("maneuver", {}).get("type"),
                    text_of([points]),
                )
            )
    actual = collect_sorted(files.export_match_steps(spark, data))
    assert expected
    assert_same_rows([row[:-1] for row in actual], expected)
    for row in actual:
        assert json.loads(row[-1]) == {
            "type": "Feature",
            "geometry": {"type": "LineString", "coordinates": coordinates[row[:3]]},
            "properties": dict(zip(("shape_id", "chunk_num", "step_num"), row)),
        }


def test_step_export_uses_first_matching_and_partitions_by_shape(
    spark, warehouse_of, tmp_path
):
    legs = [
        {"steps": [{"name": ""}, {"name": 'a,"b"\n'}]},
        {},
        {"steps": []},
        {"steps": [{}]},
    ]
    (tmp_path / "steps").mkdir()
    for name in ("007_2", "a_b_0"):
        (tmp_path / "steps" / f"{name}.json").write_text(
            json.dumps({"matchings": [{"legs": legs}] * 2})
        )
    steps = export_match_steps(
        warehouse_of(), responses.read_response_files(spark, str(tmp_path))
    )
    assert collect_sorted(
        steps, "shape_id", "chunk_num", "step_num", "name", "line"
    ) == [
        (*key, n, name, None)
        for key in (("007", 2), ("a_b", 0))
        for n, name in enumerate(["", 'a,"b"\n', None])
    ]
    assert {path.parents[1].name for path in tmp_path.rglob("*.csv")} == {
        "of_shape_id=007",
        "of_shape_id=a_b",
    }


def test_requests_contain_full_line_of_each_unmatched_shape_ranked_by_activity(
    spark, data, duck
):
    expected = duck.sql(f"""
        SELECT shape_id, row_number() OVER (ORDER BY ntrips DESC, ngps DESC, shape_id), ntrips, ngps, n_points, line
        FROM ({sql.load_sql("prepare_shape_lines")})
        JOIN ({sql.load_sql("shape_activity")}) USING (shape_id)
        ANTI JOIN matched_ways USING (shape_id)
    """).fetchall()
    actual = [
        (*row[:-1], json.loads(row[-1]))
        for row in collect_sorted(network.request_shape_matches(spark, data))
    ]
    assert expected
    assert_same_rows(
        [(*row, text_of([to_coordinates(body["shape"])])) for *row, body in actual],
        expected,
    )
    for *_, body in actual:
        assert (body["costing"], body["shape_match"], body["filters"]["action"]) == (
            "auto",
            "walk_or_snap",
            "include",
        )
        assert {"shape", "edge.way_id", "matched.point"} <= set(
            body["filters"]["attributes"]
        )


def test_quota_limits_requests_to_most_active_shapes(warehouse_of):
    warehouse = warehouse_of(
        shapes=[row for shape_id in "ABC" for row in shape(shape_id, *VERTICES)],
        trips=[make_trip(1, "A"), make_trip(2, "B"), make_trip(3, "C")],
        bus_position=[
            make_report(run_id, seconds, None, None)
            for run_id, seconds in ((1, 0), (2, 0), (3, 0), (3, 5))
        ],
    )
    requests = request_shape_matches(
        warehouse, TimeWindow.of_day(BASE_TIME.date()), quota=2
    )
    assert collect_sorted(requests, "priority", "shape_id") == [(1, "C"), (2, "A")]
