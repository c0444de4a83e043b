"""Tests for approximation error bounds and for model accuracy against exact fits and held-out runs."""

import numpy as np
import pytest

from roadlag.functions.clock import TimeWindow
from roadlag.operators import models, punctuality
from roadlag.plans.learning import (
    cluster_way_delay_profiles,
    forecast_runs,
    train_run_forecast,
)
from roadlag.queries import STUDY_DATE, delay, service, sql
from tests.builders import at, make_dataframe, make_report
from tests.compare import assert_same_rows, collect_sorted

CLAMPED_CHANGES_SQL = f"""
    SELECT *, least(greatest(deviation_change, -5), 5) AS change
    FROM ({sql.load_sql("edge_delay_changes")}) WHERE deviation_change IS NOT NULL
"""
RELATIVE_MAE_EXPR = "avg(abs(predicted_deviation - final_deviation)) / avg(abs(deviation - final_deviation))"


def _assert_quantiles(quantiles_df, values_by_way: dict[int, list[float]]) -> None:
    rows = collect_sorted(quantiles_df)
    assert [row[:2] for row in rows] == sorted(
        (way_id, len(values)) for way_id, values in values_by_way.items()
    )
    for way_id, count, *estimates in rows:
        values = np.sort(values_by_way[way_id])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                np.abs(np.flatnonzero(values == estimate) + 1 - quantile * count).min()
                <= 0.01 * count + 1
            )


def test_deviation_quantiles_are_within_one_percent_rank_error(spark, data, duck):
    exact_sql = (
        f"SELECT way_id, list(deviation) FROM ({sql.load_sql('parts/observed')})"
    )
    exact_sql += " WHERE way_id IS NOT NULL AND deviation IS NOT NULL GROUP BY ALL"
    _assert_quantiles(
        service.approx_way_deviation_quantiles(spark, data),
        dict(duck.sql(exact_sql).fetchall()),
    )

    high_volume_matches = spark.range(200_000).selectExpr(
        "id AS run_id",
        "0 AS datetime",
        "0 AS edge_seq_num",
        "0 AS interp",
        "1 AS way_id",
        "sqrt(id * 7919 % 200000) AS deviation",
    )
    _assert_quantiles(
        punctuality.approx_way_deviation_quantiles(high_volume_matches),
        {1: np.sqrt(np.arange(200_000))},
    )


def test_route_activity_is_estimated_at_all_four_cube_levels(spark, data, duck):
    expected = duck.sql("""
        SELECT ['route_day', 'route', 'day', 'all'][1 + grouping(route_short_name, day)], route_short_name, day,
            count(*), count(DISTINCT scheduled_trip_id), count(DISTINCT vehicle_id)
        FROM (SELECT *, datetime::DATE AS day FROM bus_position WHERE route_short_name IS NOT NULL)
        GROUP BY CUBE (route_short_name, day)
    """).fetchall()
    actual = collect_sorted(service.approx_route_activity(spark, data))
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    exact_counts = {row[:4]: row[4:] for row in expected}
    assert all(
        row[4:] == pytest.approx(exact_counts[row[:4]], rel=0.05, abs=1)
        for row in actual
    )


def test_high_cardinality_trip_counts_merge_without_double_counting(spark):
    reports = spark.range(600_000).selectExpr(
        "string(id % 2) AS route_short_name",
        "TIMESTAMP_NTZ '2017-12-11' + make_dt_interval(int(id div 200000)) AS datetime",
        "id % 200000 AS scheduled_trip_id",
        "if(id % 5 = 0, '', string(id % 5)) AS vehicle_id",
    )
    grand_total = (
        punctuality.approx_route_activity(reports).filter("level = 'all'").first()
    )
    assert (grand_total.approx_trips, grand_total.approx_vehicles) == (
        pytest.approx(200_000, rel=0.03),
        5,
    )


def test_edge_delay_model_matches_least_squares_fit(spark, data, duck):
    examples = np.array(duck.sql(f"""
            SELECT 1, length, weighted_grade, speed, (hour(entered_at) >= 12)::INT, change
            FROM ({CLAMPED_CHANGES_SQL}) c
            JOIN (SELECT DISTINCT * FROM bus_position_match) m USING (run_id, edge_seq_num)
            WHERE datetime = entered_at AND length + weighted_grade + speed IS NOT NULL
        """).fetchall())
    weights, rss, *_ = np.linalg.lstsq(examples[:, :-1], examples[:, -1])
    terms = zip(
        ["intercept", "length", "weighted_grade", "speed", "afternoon"], weights
    )
    expected = [
        (term, weight, len(examples), (rss[0] / len(examples)) ** 0.5)
        for term, weight in terms
    ]
    assert_same_rows(delay.fit_edge_delay_model(spark, data), expected)


def test_linear_model_handles_constant_features_collinearity_and_empty_input(spark):
    examples = spark.range(50).selectExpr(
        "id / 7 AS a", "id / 3 AS b", "0.1D AS c", "2 + id AS y"
    )
    model = {
        row.term: row
        for row in models.fit_linear_model(examples, ["a", "b", "c"], "y").collect()
    }
    assert model["a"].coefficient / 7 + model["b"].coefficient / 3 == pytest.approx(1)
    assert (
        model["intercept"].coefficient,
        model["c"].coefficient,
        model["c"].rmse,
    ) == pytest.approx((2, 0, 0), abs=1e-6)
    assert models.fit_linear_model(examples.limit(0), ["a"], "y").count() == 0


def test_forecast_beats_persistence_baseline_on_held_out_days(spark, large_data):
    assert (
        collect_sorted(
            delay.forecast_run_deviation(spark, large_data), RELATIVE_MAE_EXPR
        )[0][0]
        <= 0.9
    )


def test_forecast_covers_non_final_reports_and_handles_small_training_sets(
    spark, data, duck, tiny_data
):
    expected = duck.sql("""
        SELECT run_id, datetime, deviation, arg_max(deviation, datetime) OVER (PARTITION BY run_id)
        FROM bus_position WHERE deviation IS NOT NULL AND trip_start_time >= '2017-12-13'
        QUALIFY datetime < max(datetime) OVER (PARTITION BY run_id)
    """).fetchall()
    forecast = delay.forecast_run_deviation(spark, data)
    assert_same_rows(
        forecast.filter("abs(predicted_deviation) < 1e6").drop("predicted_deviation"),
        expected,
    )
    for result in (forecast, delay.forecast_run_deviation(spark, tiny_data)):
        assert collect_sorted(result, RELATIVE_MAE_EXPR)[0][0] <= 1.25


def test_predictions_depend_on_limits_but_not_on_future_reports(warehouse_of):
    def make_run_reports(run_id: int, start: float, route: str | None) -> list[dict]:
        trip_fields = {
            "trip_start_time": at(start),
            "trip_end_time": at(start + 600),
            "route_short_name": route,
        }
        return [
            make_report(
                run_id, start + 60 * n, None, None, n * run_id / 10, **trip_fields
            )
            for n in range(10)
        ]

    history = [
        row for run_id in range(1, 6) for row in make_run_reports(run_id, -86_400, "R")
    ]
    warehouse = warehouse_of(
        bus_position=history
        + make_run_reports(6, 0, "R")
        + make_run_reports(7, 0, "unseen")
        + make_run_reports(8, 0, None)
    )

    def train_and_predict(**limits: float) -> list[tuple]:
        train_run_forecast(warehouse, STUDY_DATE, **limits)
        return collect_sorted(
            forecast_runs(warehouse, STUDY_DATE)
            .filter("minute(datetime) < 4")
            .drop("final_deviation")
        )

    full_run_predictions = train_and_predict()
    warehouse.table("bus_position").replace(
        warehouse.read("bus_position", TimeWindow(at(-86_400), at(240)))
    )
    assert len(full_run_predictions) == 12
    assert_same_rows(train_and_predict(), full_run_predictions)

    def sum_predictions(rows: list[tuple]) -> float:
        return round(sum(row[-1] for row in rows), 3)

    assert (
        len(
            {
                sum_predictions(full_run_predictions),
                sum_predictions(train_and_predict(max_change=1)),
                sum_predictions(train_and_predict(max_minutes=5)),
            }
        )
        == 3
    )


def test_way_delay_profiles_form_four_compact_clusters(data, duck, warehouse_of):
    warehouse = warehouse_of(data)
    rows = collect_sorted(cluster_way_delay_profiles(warehouse))
    profiles_sql = f"SELECT way_id, avg(change), avg(abs(change)), avg((change > 0)::INT) FROM ({CLAMPED_CHANGES_SQL})"
    assert_same_rows(
        [row[:-1] for row in rows],
        duck.sql(f"{profiles_sql} GROUP BY ALL HAVING count(*) >= 5").fetchall(),
    )

    points = np.array([row[1:-1] for row in rows])
    labels = np.array([row[-1] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert np.allclose(
        [row[1:-1] for row in collect_sorted(warehouse.read("way_delay_clusters"))],
        centroids,
    )


def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    rows = [(way_id, way_id % 3 / 2, 1.0, 0.5) for way_id in range(9)]
    profiles = make_dataframe(
        spark,
        "way_id bigint, mean_change double, mean_abs_change double, losing_share double",
        rows,
    )
    assert set(
        collect_sorted(models.cluster_profiles(profiles), "way_id % 3", "cluster_id")
    ) == {(0, 0), (1, 1), (2, 2)}
