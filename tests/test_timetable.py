"""Test departure expansion by service date and planned service aggregates on synthetic schedules."""

import random
from datetime import date, timedelta

import pytest

from roadlag.operators import timetable
from tests.builders import make_dataframe
from tests.compare import collect_sorted

DAYS = [date(2017, 12, 1) + timedelta(n) for n in range(60)]


def test_expansion_distributes_skewed_trip_and_deduplicates_overlapping_services(spark):
    trips = [
        ("b", "t", "R", service_id) for service_id in ("early", "late", "late", None)
    ]
    departures = [("b", "t", 60 * n, 600) for n in range(200)] * 2
    service_dates = [("b", "early", day) for day in DAYS[:40]] + [
        ("b", "late", day) for day in DAYS[20:]
    ]
    expanded_df = timetable.expand_departures_by_date(
        make_dataframe(
            spark,
            "bundle_id string, trip_id string, route_id string, service_id string",
            trips,
        ),
        make_dataframe(
            spark,
            "bundle_id string, trip_id string, departure bigint, duration bigint",
            departures,
        ),
        make_dataframe(
            spark,
            "bundle_id string, service_id string, service_date date",
            service_dates,
        ),
    )
    assert sorted(collect_sorted(expanded_df)) == [
        ("b", "R", day, "t", 60 * n, 600) for day in DAYS for n in range(200)
    ]
    partition_counts_df = (
        expanded_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert (
        max(row["count"] for row in partition_counts_df.collect()) < 200 * len(DAYS) / 2
    )


@pytest.mark.parametrize("most_listed", [0, 30, timetable.MAX_LIST_SIZE])
def test_planned_service_summary_is_independent_of_max_list_size(spark, most_listed):
    rng, rows, expected = random.Random(3), [], []
    for departure_count, day in enumerate(DAYS, 1):
        intervals = [
            (rng.randrange(20), rng.randrange(1, 5)) for _ in range(departure_count)
        ]
        starts, durations = zip(*intervals)
        peak_concurrency = max(
            sum(start <= timestamp < start + duration for start, duration in intervals)
            for timestamp in starts
        )
        rows += [("b", "R", day, *interval) for interval in intervals]
        expected.append(
            (
                "b",
                "R",
                day,
                departure_count,
                sum(durations),
                min(starts),
                max(starts),
                peak_concurrency,
            )
        )
    rng.shuffle(rows)
    schema = "bundle_id string, route_id string, service_date date, departure bigint, duration bigint"
    assert (
        sorted(
            collect_sorted(
                timetable.summarise_planned_service(
                    make_dataframe(spark, schema, rows), most_listed
                )
            )
        )
        == expected
    )
