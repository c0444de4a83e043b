"""Streams give the result of their SQL statement across batches, repeats, stops and restarts."""

import json
import os
import random
import time
from collections import Counter
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from roadlag.queries import feed, sql
from roadlag.schemas import REPORT_KEY, RUN_KEY
from roadlag.streaming import ingest, reports, state, summaries
from roadlag.streaming.feeds import Batch, Consumer, LiveFeed, Replay
from tests import main_street
from tests.builders import (
    BASE_TIME,
    at,
    entry,
    make_dataframe,
    make_report,
    snapshot,
    make_trip,
    write_tables,
)
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted
from tests.shuffles import count_input_rows

SECONDS_TO_MIDNIGHT = 7 * 3600
HOURLY_STEP_MINUTES = 60

LIVE_KEYS = {
    "live_positions": ["scheduled_trip_id"],
    "poll_stats": ["feed_id", "poll_ts"],
    "fleet_timeline": ["scheduled_trip_id", "valid_to"],
    "live_edge_delays": ["shape_id", "edge_seq_num"],
    "live_route_windows": ["route_short_name", "window_start"],
    "live_vehicle_sessions": ["vehicle_id", "started_at"],
}

NEW_REPORTS_SQL = f"""
    SELECT * EXCLUDE (feed_id) FROM ({sql.load_sql("stream_new_reports")})
    ANTI JOIN bus_position USING ({", ".join(REPORT_KEY)})
"""


@pytest.fixture(scope="module")
def night_feed(spark, tmp_path_factory) -> str:
    """A made-up feed over three clock hours around midnight, whose reports come early, late, twice and changed."""
    chance = random.Random(3)
    moments = [
        SECONDS_TO_MIDNIGHT
        + chance.choice([-90_000, -3600, 0, 0, 0, 3600])
        + 40 * chance.randint(-12, 12)
        for _ in range(40)
    ]

    def entries() -> list[dict]:
        return [
            entry(
                chance.randint(1, 4),
                chance.choice(moments),
                lon=chance.choice([None, -77.0395, -77.0395, -77.0375, -77.0335]),
                deviation=chance.choice([None, *range(9)]),
                VehicleID=chance.choice([None, "v1", "v1", "v2", "v2", "v2"]),
                RouteID=chance.choice([None, "R", "r"]),
            )
            for _ in range(25)
        ]

    snapshots = []
    for feed_id in ("east", "west"):
        fleet = entries()
        for seconds in (-200, -100, -5, 0, 300, 3595, 3600, 3700):
            fleet = fleet[-10:] + entries()
            snapshots.append(
                snapshot(SECONDS_TO_MIDNIGHT + seconds, *fleet, feed_id=feed_id)
            )
    snapshots += [
        snapshot(SECONDS_TO_MIDNIGHT - 1),
        snapshot(SECONDS_TO_MIDNIGHT + 3599) | {"body": None},
        snapshots[3],
    ]
    history = [
        make_report(run, seconds, 1, 2, 99)
        for run in (1, 2)
        for seconds in set(moments[:20])
    ]
    return write_tables(
        tmp_path_factory.mktemp("night"),
        feed_snapshots=snapshots,
        bus_position=history,
        trip_run_vehicle=[(1, 1, BASE_TIME, "v1")],
        trips=[
            make_trip(1, "S"),
            make_trip(2, "S"),
            make_trip(2, "T"),
            make_trip(3, "S", "Q"),
        ],
        matched_ways=main_street.EDGES,
    )


def _assert_consistent_run_ids(history) -> None:
    run = f"struct({', '.join(RUN_KEY)})"
    assert (
        len(
            set(
                history.selectExpr(
                    *(
                        f"count(DISTINCT {key})"
                        for key in ("run_id", run, f"run_id, {run}")
                    )
                ).first()
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (reports.stream_new_reports, "live_reports"),
        (reports.stream_snap_positions, "live_matches"),
        (reports.stream_latest_positions, "live_positions"),
        (ingest.stream_poll_stats, "poll_stats"),
        (reports.stream_fleet_timeline, "fleet_timeline"),
        (summaries.stream_edge_delays, "live_edge_delays"),
        (summaries.stream_route_delay_windows, "live_route_windows"),
        (summaries.stream_vehicle_sessions, "live_vehicle_sessions"),
    ],
)
def test_a_stream_has_one_row_per_key_between_batches_and_resumes_to_the_same_result(
    night_feed, warehouse_of, stopped_before, monkeypatch, job, last_table
):
    warehouse = warehouse_of(night_feed)
    run_batch = Consumer._run_batch
    most_per_key = set()

    def run_and_read(consumer: Consumer, rows, number: int) -> None:
        run_batch(consumer, rows, number)
        keys = Counter(
            collect_sorted(
                warehouse.read(last_table), *LIVE_KEYS.get(last_table, REPORT_KEY)
            )
        )
        most_per_key.add(max(keys.values(), default=1))

    monkeypatch.setattr(Consumer, "_run_batch", run_and_read)
    archive = Replay(warehouse.read("feed_snapshots"), HOURLY_STEP_MINUTES)
    with stopped_before(last_table, write=2):
        job(warehouse, archive)
    result = job(warehouse, archive)
    with connect_duckdb(night_feed) as duck:
        expected = duck.sql(sql.load_sql(job.__name__))
        assert_same_rows(result.select(*expected.columns), expected.fetchall())
    assert result.count() > 2 and most_per_key == {1}


@pytest.mark.parametrize("table", ["bus_position", "ingest_log"])
def test_ingestion_stores_each_report_once_across_a_stop(
    night_feed, warehouse_of, stopped_before, table
):
    warehouse = warehouse_of(night_feed)
    archive = Replay(warehouse.read("feed_snapshots"), HOURLY_STEP_MINUTES)
    before = collect_sorted(warehouse.read("bus_position"))
    with stopped_before(table, write=2):
        ingest.ingest_position_feed(warehouse, archive)
    added = ingest.ingest_position_feed(warehouse, archive)

    with connect_duckdb(night_feed) as duck:
        assert_same_rows(
            added.drop("run_id", "the_geom"), duck.sql(NEW_REPORTS_SQL).fetchall()
        )
        assert_same_rows(
            warehouse.read("ingest_log").drop("batch", "is_late"),
            duck.sql(sql.load_sql("stream_poll_stats")).fetchall(),
        )
        unstorable = duck.sql(sql.load_sql("quarantine_feed_entries")).filter(
            "reason IN ('bad_body', 'missing_key')"
        )
        assert_same_rows(
            warehouse.read("ingest_quarantine").select(*unstorable.columns),
            unstorable.fetchall(),
        )
    history = warehouse.read("bus_position")
    assert collect_sorted(history.filter("poll_ts IS NULL")) == before
    assert collect_sorted(added, "every(the_geom.lon <=> lon)") == [(True,)]
    _assert_consistent_run_ids(history)


def test_ingestion_appends_what_the_history_lacks_under_the_registered_ids(
    spark, data, duck, warehouse_of
):
    added = feed.ingest_position_feed(spark, data)
    warehouse = warehouse_of(data)
    assert_same_rows(added.drop("run_id"), duck.sql(NEW_REPORTS_SQL).fetchall())
    registered = warehouse.read("trip_run_vehicle").withColumnRenamed("id", "run_id")
    _assert_consistent_run_ids(added.select(*registered.columns).union(registered))


def test_the_first_start_reads_the_history_once_and_a_later_one_not_at_all(
    spark, warehouse_of, monkeypatch
):
    history = [make_report(1, n, None, None) for n in range(3000)]
    warehouse = warehouse_of(bus_position=history, feed_snapshots=[])
    monkeypatch.setattr(Consumer, "consume", lambda *arguments: None)
    archive = Replay(warehouse.read("feed_snapshots"))

    def start() -> None:
        ingest.ingest_position_feed(warehouse, archive)
        warehouse.read("run_ids").collect()

    assert [count_input_rows(spark, start) // len(history) for _ in range(2)] == [1, 0]
    assert (
        collect_sorted(warehouse.read("unregistered_runs"), "id")
        == collect_sorted(warehouse.read("run_ids"), "id")
        == [(1,)]
    )


def test_a_history_with_repeated_and_timeless_rows_still_gives_its_run_id(
    spark, warehouse_of
):
    stored = [make_report(1, 0, None, None), make_report(1, -3600, None, None)] * 2 + [
        make_report(1, 5, 0, 0) | {"datetime": None}
    ]
    warehouse = warehouse_of(bus_position=stored)
    writer = ingest._HistoryWriter(warehouse, ingest._read_history_runs(warehouse))
    arrived = make_dataframe(
        spark, "bus_position", [make_report(1, n, None, None) for n in (-3600, 0, 5)]
    ).drop("run_id", "the_geom")
    batch = Batch(arrived.withColumn("poll_ts", arrived.datetime), 0, ("ingest", "0"))
    writer.store(batch.rows, batch)
    assert collect_sorted(
        warehouse.read("bus_position").filter("poll_ts IS NOT NULL"),
        "run_id",
        "datetime",
    ) == [(1, at(5))]


def test_a_live_feed_takes_up_files_that_land_between_sessions(warehouse_of, tmp_path):
    def land(poll: dict) -> None:
        path = Path(
            tmp_path,
            "landing",
            poll["feed_id"],
            f"{poll['poll_ts']:%Y%m%dT%H%M%S}.json",
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(json.loads(poll["body"]), indent=2))

    warehouse = warehouse_of()
    folder = str(tmp_path / "landing")
    land(snapshot(5, entry(1, 0)))
    reports.stream_new_reports(
        warehouse, LiveFeed(folder, interval_seconds=0.5, duration_minutes=0.01)
    )
    land(
        snapshot(10, entry(1, 0, deviation=5), entry(1, 7, deviation=1), feed_id="west")
    )
    unnamed = Path(folder, "west", "latest.json")
    unnamed.write_text(snapshot(0, entry(2, 0, deviation=2))["body"])
    os.utime(unnamed, (written := int(time.time()), written))
    found = reports.stream_new_reports(warehouse, LiveFeed(folder, duration_minutes=0))
    zone = ZoneInfo(warehouse.spark.conf.get("spark.sql.session.timeZone"))
    assert collect_sorted(found, "feed_id", "poll_ts", "deviation") == [
        ("east", datetime(2017, 12, 13, 17, 0, 5), 0.0),
        ("west", datetime(2017, 12, 13, 17, 0, 10), 1.0),
        ("west", datetime.fromtimestamp(written, zone).replace(tzinfo=None), 2.0),
    ]


def test_a_snapshot_that_lands_again_is_logged_once(warehouse_of, tmp_path):
    first, second = (
        json.dumps(snapshot(n, entry(1, 0), entry(2, n)), default=datetime.isoformat)
        for n in (0, 5)
    )
    warehouse = warehouse_of()
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, polls in (("a.json", [first, first]), ("b.json", [second, first])):
        (landing / name).write_text("\n".join(polls))
        stats = ingest.stream_poll_stats(
            warehouse, LiveFeed(str(landing), "json", duration_minutes=0)
        )
    assert collect_sorted(stats, "second(poll_ts)", "n_pulled", "n_new", "n_stale") == [
        (0, 2, 2, 0),
        (5, 2, 1, 1),
    ]


def test_an_empty_file_is_logged_and_set_aside_once_and_a_late_one_is_flagged(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of()
    folder = tmp_path / "landing" / "east"
    folder.mkdir(parents=True)
    (folder / "20171213T170010.json").touch()
    for seconds in (15, 5):
        (folder / f"20171213T1700{seconds:02d}.json").write_text(
            snapshot(seconds, entry(1, seconds))["body"]
        )
        ingest.ingest_position_feed(
            warehouse, LiveFeed(str(folder.parent), duration_minutes=0)
        )
    assert collect_sorted(
        warehouse.read("ingest_log"),
        "second(poll_ts)",
        "is_usable",
        "n_pulled",
        "is_late",
    ) == [
        (5, True, 1, True),
        (10, False, 0, False),
        (15, True, 1, False),
    ]
    assert collect_sorted(
        warehouse.read("ingest_quarantine"), "second(poll_ts)", "reason"
    ) == [(10, "bad_body")]


def test_a_replay_is_one_query_with_a_batch_per_step_in_poll_order(
    night_feed, warehouse_of, monkeypatch
):
    warehouse = warehouse_of(night_feed)
    hours = []
    starts = []
    start = Consumer.start
    monkeypatch.setattr(
        Consumer,
        "start",
        lambda *args, **trigger: starts.append(trigger) or start(*args, **trigger),
    )
    consumer = Consumer(
        warehouse,
        "hours",
        lambda batch: hours.append(set(collect_sorted(batch.rows, "hour(poll_ts)"))),
    )
    consumer.consume(Replay(warehouse.read("feed_snapshots"), HOURLY_STEP_MINUTES))
    assert (len(starts), hours) == (1, [{(23,)}, {(0,)}, {(1,)}])


def test_a_batch_rewrites_only_the_buckets_that_it_changes(warehouse_of):
    polls = [
        snapshot(0, *(entry(run, 0) for run in range(1, 9))),
        snapshot(3600, entry(2, 3590)),
    ]
    warehouse = warehouse_of(feed_snapshots=polls)
    positions = reports.stream_latest_positions(
        warehouse, Replay(warehouse.read("feed_snapshots"), HOURLY_STEP_MINUTES)
    )
    assert collect_sorted(positions, "scheduled_trip_id", "minute(datetime)") == [
        (n, 59 * (n == 2)) for n in range(1, 9)
    ]
    writes = Counter(
        path.rpartition("=")[2] for path in warehouse.table("live_positions").paths()
    )
    assert writes["2"] == 1 < writes["1"]


@pytest.mark.parametrize(
    ("memory", "n_checked", "n_kept"),
    [("1000 days", [1, 1, 1, 1], 4), ("1 millisecond", [1, 2, 2, 2], 2)],
)
def test_the_state_spares_lookups_and_forgets_but_the_first_copy_always_wins(
    warehouse_of, monkeypatch, memory, n_checked, n_kept
):
    polls = [
        snapshot(
            3600 * n, entry(1, -90_000, deviation=n), entry(1, n - 90_000, deviation=9)
        )
        for n in range(4)
    ]
    warehouse = warehouse_of(feed_snapshots=polls)
    checked = []
    queries = []
    start = Consumer.start
    append_new = Batch.append_new
    monkeypatch.setattr(state, "MEMORY", memory)
    monkeypatch.setattr(
        Consumer,
        "start",
        lambda *args, **more: queries.append(start(*args, **more)) or queries[-1],
    )
    monkeypatch.setattr(
        Batch,
        "append_new",
        lambda *args: checked.append(args[2].count()) or append_new(*args),
    )
    found = reports.stream_new_reports(
        warehouse, Replay(warehouse.read("feed_snapshots"), HOURLY_STEP_MINUTES)
    )
    assert collect_sorted(found, "second(datetime)", "deviation") == [
        (0, 0),
        (1, 9),
        (2, 9),
        (3, 9),
    ]
    assert (checked, queries[0].lastProgress.stateOperators[0].numRowsTotal) == (
        n_checked,
        n_kept,
    )


def test_one_new_run_reads_one_bucket_of_the_registry_and_avoids_a_taken_id(
    spark, warehouse_of, monkeypatch
):
    new = make_dataframe(spark, "bus_position", [make_report(999, 0, 1, 2)])
    (drawn,) = new.selectExpr(
        f"shiftrightunsigned(xxhash64({', '.join(RUN_KEY)}, 0), 1)"
    ).first()
    warehouse = warehouse_of(
        trip_run_vehicle=[
            (n or drawn, n, at(-86_400 * (n % 3)), "v") for n in range(200)
        ]
    )
    registry = ingest.RunRegistry(warehouse)
    read = []
    holders = ingest.RunRegistry.possible_holders
    monkeypatch.setattr(
        ingest.RunRegistry,
        "possible_holders",
        lambda *args: read.append(holders(*args)) or read[-1],
    )
    runs = registry.register(new)
    assert [len(frame.inputFiles()) for frame in read] == [1, 1] and all(
        frame.count() < 30 for frame in read
    )
    assert runs.count() == 68 and collect_sorted(
        warehouse.read("run_ids"), "count(DISTINCT id)"
    ) == [(201,)]
    assert registry.register(new).count() == 68 and read[2].inputFiles() == []


def test_the_fleet_at_any_time_also_where_one_poll_time_spans_two_batches(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of(bus_position=[make_report(1, 0, 1, 2, 7)])
    landing = tmp_path / "landing"
    landing.mkdir()
    first = [
        snapshot(10, entry(1, 0, deviation=1), entry(2, 5, deviation=2)),
        snapshot(20, entry(1, 15, deviation=3)),
    ]
    second = [
        snapshot(20, entry(1, 18, deviation=4), feed_id="west"),
        snapshot(90_000, entry(2, 6, deviation=5)),
    ]
    for name, polls in (("a.json", first), ("b.json", second)):
        (landing / name).write_text(
            "\n".join(json.dumps(poll, default=datetime.isoformat) for poll in polls)
        )
        timeline = reports.stream_fleet_timeline(
            warehouse, LiveFeed(str(landing), "json", duration_minutes=0)
        )
    assert collect_sorted(
        timeline, "scheduled_trip_id", "version", "valid_from", "valid_to", "deviation"
    ) == [
        (1, 1, None, at(20), 7),
        (1, 2, at(20), None, 4),
        (2, 1, at(10), at(90_000), 2),
        (2, 2, at(90_000), None, 5),
    ]
    fleets = [
        collect_sorted(reports.fleet_as_of(warehouse, moment), "deviation")
        for moment in (at(9), at(10), at(20), None)
    ]
    assert fleets == [[(7,)], [(2,), (7,)], [(2,), (4,)], [(4,), (5,)]]
