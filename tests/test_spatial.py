"""Tests that grid-based spatial joins match a brute-force comparison of all pairs."""

import math
import random

import pytest

from roadlag.operators import spatial
from roadlag.operators.punctuality import stop_area_delay
from roadlag.operators.roads import SEARCH_RADIUS, find_nearby_roads
from roadlag.operators.shapes import drop_points_near_stops
from tests.brute_force import distance_to_line, metres_to_line
from tests.builders import make_dataframe, make_report, make_road, shape
from tests.compare import assert_same_rows, collect_sorted


@pytest.mark.parametrize(
    "centre", [(0.0, 0.0), (-77.0, 38.9), (18.9, 69.6), (151.2, -33.9)]
)
def test_find_nearby_roads_matches_brute_force(spark, centre):
    rng = random.Random(1)

    def make_random_point() -> tuple[float, float]:
        return tuple(round(value + rng.uniform(-0.01, 0.01), 6) for value in centre)

    lines = {
        way: [make_random_point() for _ in range(rng.randint(1, 4))]
        for way in range(40)
    }
    lines[40] = [(centre[0], centre[1] - 0.02), (centre[0], centre[1] + 0.02)]
    lines[41] = [centre, centre]
    points = [(n, *make_random_point()) for n in range(400)] + [(400, *centre)]
    result = find_nearby_roads(
        make_dataframe(spark, "n int, lon double, lat double", points),
        make_dataframe(
            spark,
            "roads",
            [make_road(way, vertices) for way, vertices in lines.items()] * 2
            + [make_road(99)],
        ),
    )
    expected = [
        (n, way, math.ceil(round(metres_to_line((lon, lat), vertices), 6)))
        for n, lon, lat in points
        for way, vertices in lines.items()
        if distance_to_line((lon, lat), vertices) <= SEARCH_RADIUS
    ]
    assert len(expected) > 400
    assert_same_rows(result.select("n", "way_id", "dist_meters"), expected)


def test_nearby_roads_are_filtered_in_degrees_but_measured_in_metres(spark):
    # The northern segment is within the radius at 78 m. The eastern one is outside it, but only 70 m away.
    corner_road = make_road(
        1, [(-77.001, 38.9007), (-76.9992, 38.9007), (-76.9992, 38.899)]
    )
    result = find_nearby_roads(
        make_dataframe(spark, "lon double, lat double", [(-77.0, 38.9)]),
        make_dataframe(spark, "roads", [corner_road]),
    )
    assert collect_sorted(result, "dist_meters") == [(70,)]


def test_cell_count_for_outlier_vertex_scales_with_length_not_area(spark):
    outlier_segment = make_dataframe(
        spark,
        "from_lon double, from_lat double, to_lon double, to_lat double",
        [(-77.0, 38.9, 0.0, 0.0)],
    )
    cells = spatial.cover_segments(outlier_segment, size=0.01, metres=50)
    assert 7700 < cells.count() == cells.distinct().count() < 3 * 7700


def test_stop_radius_is_exact_and_null_coordinates_never_match(spark):
    points = shape(
        "S",
        (0.000146, 0.0),
        (0.000147, 0.0),
        (-0.000103, -0.000103),
        (-0.000104, 0.000104),
        (None, 0.0),
    )
    stops = [{"stop_lon": 0.0, "stop_lat": 0.0}] * 2 + [
        {"stop_lon": 0.000147, "stop_lat": None}
    ]
    result = drop_points_near_stops(
        make_dataframe(spark, "shapes", points + points[1:2]),
        make_dataframe(spark, "stops", stops),
    )
    assert collect_sorted(result, "shape_pt_sequence") == [(1,), (1,), (3,), (4,)]


def test_report_is_counted_once_for_nearest_stop(spark):
    stop_longitudes = [("9", -77.0003), ("10", -76.9997), ("10", -76.9), (None, -77.0)]
    stops = [
        {"stop_id": stop_id, "stop_lon": lon, "stop_lat": 38.9}
        for stop_id, lon in stop_longitudes
    ]
    reports = [
        make_report(1, 0, -77.0, 38.9, 4),
        make_report(1, 9, -76.900731, 38.9, None),
        make_report(2, 0, -76.900732, 38.9, 1),
        make_report(3, 0, -77.000001, 38.9, None, route_short_name="R"),
    ]
    result = stop_area_delay(
        make_dataframe(spark, "bus_position", reports),
        make_dataframe(spark, "stops", stops * 2),
    )
    assert collect_sorted(result) == [("10", 2, 1, 0, 4.0), ("9", 1, 1, 1, None)]
