"""Synthetic test data: an eastbound street with two ways, four edges and two runs with hand-computed results."""

from tests.builders import edge, make_report, make_road, shape, make_trip

VERTICES = [
    (-77.040, 38.9),
    (-77.038, 38.9),
    (-77.036, 38.9),
    (-77.034, 38.9),
    (-77.032, 38.9),
]

ROADS = [
    make_road(100, VERTICES[:3], name="West Main", type="primary"),
    make_road(200, VERTICES[2:], name="East Main"),
]
EDGES = [
    edge(
        "S",
        n,
        way_id,
        *VERTICES[n : n + 2],
        length=0.173,
        speed=40,
        begin_heading=90,
        weighted_grade=1.5
    )
    for n, way_id in enumerate([100, 100, 200, 200])
]
REPORTS = [
    make_report(1, 0, -77.0395, 38.9001, 0),
    make_report(1, 30, -77.0385, 38.9001, 2),
    make_report(1, 60, -77.0335, 38.9001, 3),
    make_report(1, 90, -77.0325, 38.9007, 2),
    make_report(1, 120, -77.0325, 38.9008, 9),
    make_report(2, 600, -77.0395, 38.9001, -5),
    make_report(2, 630, -77.0385, 38.9001, 2),
    make_report(2, 660, -77.0350, 38.9001, 2),
    make_report(2, 690, -77.0330, 38.9001, 5),
]

TABLES = {
    "roads": ROADS,
    "matched_ways": EDGES,
    "shapes": shape("S", *VERTICES),
    "trips": [make_trip(1, "S"), make_trip(2, "S")],
    "bus_position": REPORTS,
}
