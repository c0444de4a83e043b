"""Tests that published tables can be queried through the catalog without this library, even after republishing."""

from datetime import date
from pathlib import Path

import pytest

from roadlag.functions.clock import TimeWindow
from roadlag.operators.hotspots import street_ranking
from roadlag.plans.publishing import publish_result_tables, summarise_results
from roadlag.plans.reports import publish_way_hotspots
from roadlag.storage.catalog import register
from tests import main_street
from tests.builders import BASE_TIME, make_match
from tests.compare import assert_same_rows, collect_sorted

SECONDS_PER_DAY = 86_400
DAY_WINDOW = TimeWindow.of_day(BASE_TIME.date())

HOTSPOTS_SQL = """
    SELECT way_id, start_point_num, end_point_num, round(avg(deviation_change), 2), count(deviation_change) AS n
    FROM results.way_deviation_change GROUP BY ALL HAVING n > 1 AND avg(deviation_change) > 0
"""


def test_republish_overwrites_day_partitions_and_ddl_script_restores_catalog(
    spark, warehouse_of, tmp_path, stopped_before
):
    start_by_run = {1: -SECONDS_PER_DAY, 2: 0, 3: 600, 4: SECONDS_PER_DAY}
    matches = [
        make_match(run_id, start + 30 * n, 0, 100, run_id * n)
        for run_id, start in start_by_run.items()
        for n in (0, 1)
    ]
    edges = [row | {"names": "Main"} for row in main_street.EDGES]
    warehouse = warehouse_of(
        roads=main_street.ROADS, matched_ways=edges * 2, bus_position_match=matches
    )
    output_dir = str(tmp_path / "the results")

    def sum_deviation_by_day() -> list[tuple]:
        query = (
            "SELECT day(day), sum(deviation) FROM results.bus_position_match GROUP BY 1"
        )
        return collect_sorted(spark.newSession().sql(query))

    publish_result_tables(warehouse, "results", output_dir, DAY_WINDOW)
    assert sum_deviation_by_day() == [(12, 1), (13, 5), (14, 4)]
    assert (
        collect_sorted(spark.sql(HOTSPOTS_SQL))
        == collect_sorted(publish_way_hotspots(warehouse, DAY_WINDOW).drop("the_geom"))
        != []
    )
    assert collect_sorted(street_ranking(spark.table("results.matched_ways"))) == [
        ("Main", 4, 1)
    ]

    match_table = warehouse.table("bus_position_match")
    days = [date(2017, 12, 13), date(2017, 12, 14)]
    match_table.replace(
        match_table.read()
        .filter("run_id < 4")
        .selectExpr("* EXCEPT (deviation)", "10 * deviation AS deviation")
    )
    with stopped_before("peak_hotspots"):
        publish_result_tables(warehouse, "results", output_dir, DAY_WINDOW, days)
    assert sum_deviation_by_day() == [(12, 1), (13, 5), (14, 4)]
    summary = collect_sorted(
        publish_result_tables(warehouse, "results", output_dir, DAY_WINDOW, days)
    )
    assert sum_deviation_by_day() == [(12, 1), (13, 50)]

    spark.sql("DROP DATABASE results CASCADE")
    new_session = spark.newSession()
    for statement in (
        max(Path(output_dir, "catalog").glob("*.sql")).read_text().splitlines()
    ):
        new_session.sql(statement)
    assert_same_rows(summarise_results(new_session, "results"), summary)
    spark.sql("DROP DATABASE results CASCADE")


def test_register_refuses_to_replace_managed_table(spark, warehouse_of, tmp_path):
    warehouse = warehouse_of()
    spark.sql(f"CREATE DATABASE owned LOCATION '{tmp_path}/owned'")
    spark.sql("CREATE TABLE owned.roads (n int) USING parquet")
    with pytest.raises(ValueError, match="not an external table"):
        register("owned", warehouse.folder, {"roads": warehouse.table("roads")})
    spark.sql("DROP DATABASE owned CASCADE")
