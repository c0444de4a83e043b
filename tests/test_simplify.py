"""Tests for line simplification, using recursive Douglas-Peucker with exact fractions as the reference."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlag.operators import runs
from roadlag.operators.runs import simplify_run_traces
from roadlag.operators.shapes import chunk_traces, simplify_lines
from roadlag.operators.simplify import compute_keep_mask
from roadlag.schemas import LINE
from tests.brute_force import to_coordinates
from tests.builders import make_dataframe, make_line, make_report
from tests.compare import collect_sorted


def _reference_douglas_peucker(
    points: list[tuple[int, int]], start: int, end: int, tolerance: Fraction
) -> set[int]:
    def squared_distance(n: int) -> Fraction:
        (ax, ay), (bx, by), (x, y) = points[start], points[end], points[n]
        t = Fraction(
            (x - ax) * (bx - ax) + (y - ay) * (by - ay),
            (bx - ax) ** 2 + (by - ay) ** 2 or 1,
        )
        t = min(max(t, 0), 1)
        return (ax + t * (bx - ax) - x) ** 2 + (ay + t * (by - ay) - y) ** 2

    farthest = max(range(start + 1, end), key=squared_distance, default=None)
    if farthest is None or squared_distance(farthest) <= tolerance**2:
        return {start, end}
    return _reference_douglas_peucker(
        points, start, farthest, tolerance
    ) | _reference_douglas_peucker(points, farthest, end, tolerance)


@settings(max_examples=300, deadline=None, database=None)
@given(
    lines=st.lists(
        st.lists(st.tuples(st.integers(-4, 4), st.integers(-4, 4)), max_size=12),
        min_size=1,
        max_size=4,
    ),
    stretch=st.sampled_from([1, 45_000_001, 10**12 + 1]),
    limit=st.integers(0, 3),
)
def test_batched_keep_mask_matches_recursive_reference(lines, stretch, limit):
    lines = [[(x * stretch, y * stretch) for x, y in points] for points in lines]
    x, y = (
        np.array([point for points in lines for point in points], dtype=np.int64)
        .reshape(-1, 2)
        .T
    )
    mask = compute_keep_mask(
        x, y, np.cumsum([0, *map(len, lines)]), Fraction(limit * stretch)
    )
    expected_indices = [
        _reference_douglas_peucker(
            points, 0, len(points) - 1, Fraction(limit * stretch)
        )
        for points in lines
    ]
    assert mask.tolist() == [
        n in indices
        for points, indices in zip(lines, expected_indices)
        for n in range(len(points))
    ]


def test_splitting_long_run_across_tasks_retains_same_vertices(spark, monkeypatch):
    random_walk = (
        np.cumsum(np.random.default_rng(3).integers(-2, 3, (400, 2)), axis=0) / 1e4 + 1
    )
    tracks = {
        1: random_walk.tolist(),
        2: [(1 + n / 1e4, 1) for n in range(300)],
        3: random_walk[:40].tolist(),
    }
    rows = [
        make_report(run, n, *point)
        for run, points in tracks.items()
        for n, point in enumerate(points)
    ]
    reports = make_dataframe(spark, "bus_position", rows)
    split_results = []
    original_split = runs.split_long_tracks
    monkeypatch.setattr(
        runs,
        "split_long_tracks",
        lambda *args: split_results.append(original_split(*args)) or split_results[0],
    )
    assert collect_sorted(
        simplify_run_traces(reports, points_per_task=150)
    ) == collect_sorted(simplify_run_traces(reports))
    sizes = [
        size
        for (size,) in collect_sorted(
            split_results[0].groupBy("run_id", "piece").count(), "count"
        )
    ]
    assert len(sizes) > 3 and (min(sizes), max(sizes) <= 150) == (2, True)


def test_retains_vertex_only_beyond_nominal_15_metre_tolerance(spark):
    lines = [
        (n, make_line((0, 0), (0.005, n / 1e6), (0.01, 0))) for n in (219, 220)
    ] + [(1, make_line((3, 4)))]
    simplified = simplify_lines(make_dataframe(spark, f"n int, the_geom {LINE}", lines))
    assert collect_sorted(simplified, "n", "size(the_geom_simple)") == [
        (1, 1),
        (219, 2),
        (220, 3),
    ]


@pytest.mark.parametrize(
    ("count", "sizes"), [(1, [1]), (90, [90]), (91, [90, 2]), (181, [90, 91, 2])]
)
def test_chunks_overlap_by_one_point_and_reconstruct_line(spark, count, sizes):
    points = [(n / 1000, 1.0) for n in range(count)]
    lines = make_dataframe(
        spark, f"shape_id string, the_geom_simple {LINE}", [("S", make_line(*points))]
    )
    chunks = collect_sorted(chunk_traces(lines), "chunk_num", "n_points", "coords")
    assert [size for _, size, _ in chunks] == sizes
    assert [
        point for n, _, coords in chunks for point in to_coordinates(coords)[bool(n) :]
    ] == points
