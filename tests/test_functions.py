"""Tests for distance, heading, local time and text formatting functions."""

import json
from datetime import date, datetime

import pytest

from roadlag.functions import clock, geojson, geometry, text
from roadlag.functions.geodesy import heading, with_geodesic_metres
from roadlag.operators.shapes import with_degree_scale
from roadlag.schemas import LINE, MULTI_LINE
from tests.builders import make_dataframe, make_line
from tests.compare import collect_sorted


def test_geodesic_distances_match_published_values(spark):
    cases = [
        (0.0, 0.0, 1.0, 0.0, 111319.491),
        (0.0, 0.0, 0.0, 45.0, 4984944.378),
        (-73.8, 40.6, -0.5, 51.6, 5551759.400),
        (144.424867889, -37.951033417, 143.926495528, -37.652821139, 54972.271),
        (-77.04, 38.9, -77.04, 38.9, 0.0),
        (-77.04, None, -77.04, 38.9, None),
    ]
    df = make_dataframe(
        spark, "a double, b double, c double, d double, known double", cases
    )
    for row in with_geodesic_metres(df, ("a", "b"), ("c", "d"), "metres").collect():
        assert row.metres == (row.known and pytest.approx(row.known, rel=2e-8))


def test_nominal_degrees_per_metre_matches_scale_at_city_centre(spark):
    scale = with_degree_scale(
        make_dataframe(spark, "lon double, lat double", [(-77.0436967, 38.8996135)])
    ).first()
    assert (scale.m2lon, scale.m2lat) == pytest.approx((86748.24, 111023.12), abs=0.01)
    assert scale.mrad == pytest.approx(geometry.NOMINAL_DEGREES_PER_METRE, rel=1e-7)


def test_headings_are_compass_degrees_corrected_for_latitude(spark):
    cases = [
        (0, 0.0, 0.001),
        (45, 0.002, 0.001),
        (90, 0.001, 0.0),
        (180, 0.0, -0.001),
        (270, -0.001, 0.0),
    ]
    df = make_dataframe(spark, "known int, east double, north double", cases)
    for expected, actual in collect_sorted(
        df, "known", heading(("10D", "60D"), ("10 + east", "60 + north"))
    ):
        assert actual == expected


def test_distance_to_lines_handles_segments_and_single_vertex_lines(spark):
    roads = [
        (1, [make_line((-1, 3), (1, 3))]),
        (2, [make_line((9, 9), (8, 8)), make_line((3, 4))]),
        (3, None),
    ]
    df = make_dataframe(spark, f"id int, lines {MULTI_LINE}", roads)
    assert collect_sorted(df, "id", geometry.distance_to_lines(0, 0, "lines")) == [
        (1, 3.0),
        (2, 5.0),
        (3, None),
    ]


def test_local_times_ignore_session_time_zone_dst(spark):
    # 02:37 does not exist on this date in the session time zone.
    df = make_dataframe(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2017, 3, 12, 1), datetime(2017, 3, 12, 2, 37, 5, 500000))],
    )
    assert collect_sorted(
        df,
        clock.seconds_between("a", "b"),
        clock.whole_seconds_between("a", "b"),
        clock.floor_time("b", 300),
    ) == [(5825.5, 5825, datetime(2017, 3, 12, 2, 35))]


def test_peak_periods_and_time_windows_have_inclusive_bounds(spark):
    expected_periods = {
        "06:29:59": None,
        "06:30:00": "am",
        "10:00:00": "am",
        "10:00:00.5": None,
        "15:30:00": "pm",
        "19:30:01": None,
    }
    df = make_dataframe(
        spark,
        "text string, datetime timestamp_ntz",
        [(t, datetime.fromisoformat(f"2017-12-13 {t}")) for t in expected_periods],
    )
    assert (
        dict(collect_sorted(df, "text", clock.peak_period("datetime")))
        == expected_periods
    )
    am_peak_window = clock.TimeWindow.of_day(
        date(2017, 12, 13), *clock.PEAK_PERIODS["am"]
    )
    assert collect_sorted(df.filter(am_peak_window.contains()), "text") == [
        ("06:30:00",),
        ("10:00:00",),
    ]


def test_time_window_lists_days_and_rejects_end_before_start():
    overnight_window = clock.TimeWindow(
        datetime(2017, 12, 31, 23), datetime(2018, 1, 1, 1)
    )
    assert overnight_window.days() == [date(2017, 12, 31), date(2018, 1, 1)]
    with pytest.raises(ValueError, match="before its start"):
        clock.TimeWindow(overnight_window.end, overnight_window.start)


def test_format_lines_uses_six_decimals_without_scientific_notation(spark):
    df = make_dataframe(
        spark,
        f"lines {MULTI_LINE}",
        [
            ([make_line((-77.04, 0.0), (0.000001, -0.0)), make_line((179.5, -1e-6))],),
            (None,),
        ],
    )
    assert collect_sorted(df, text.format_lines("lines")) == [
        ("-77.040000,0.000000;0.000001,0.000000|179.500000,-0.000001",),
        (None,),
    ]


def test_geojson_features_preserve_nulls_and_pad_single_vertex_lines(spark):
    df = make_dataframe(
        spark,
        f"id int, name string, line {LINE}",
        [(1, 'a "b"\n', make_line((1.5, 2))), (2, None, None)],
    )
    actual = [
        json.loads(value)
        for _, value in collect_sorted(
            df, "id", geojson.feature(geojson.line_string("line"), ["name"])
        )
    ]
    assert actual == [
        {
            "type": "Feature",
            "geometry": {"type": "LineString", "coordinates": [[1.5, 2]] * 2},
            "properties": {"name": 'a "b"\n'},
        },
        {"type": "Feature", "geometry": None, "properties": {"name": None}},
    ]
