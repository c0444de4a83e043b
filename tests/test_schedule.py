"""Tests for GTFS schedule bundle loading, using Python's csv module as the reference."""

import csv
import io
import random
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from roadlag.plans.loading import (
    activate_schedule_bundle,
    enforce_schedule_keys,
    load_schedule_bundles,
)
from roadlag.plans.network import match_shapes_to_roads
from roadlag.queries.catalogue import QUERIES
from roadlag.sources import schedule
from tests.builders import make_dataframe
from tests.compare import assert_same_rows, collect_sorted
from tests.main_street import ROADS, VERTICES


def _parse_value(text: str, dtype: str) -> object:
    if not text or dtype == "string":
        return text or None
    return (
        Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        if dtype.startswith("decimal")
        else int(text)
    )


def _parse_records(file_name: str, body: str) -> list[dict] | None:
    """Parse a file into typed records, or return None if it should be skipped or rejected."""
    try:
        schema = schedule.SCHEDULE_TABLES[file_name.removesuffix(".txt")]
        header, *records = filter(
            None, csv.reader(io.StringIO(body.removeprefix("\ufeff"), newline=""))
        )
        if len(set(header) & set(schema)) < len(header):
            return None
        return [
            {
                name: _parse_value(text, schema[name])
                for name, text in zip(header, row, strict=True)
            }
            for row in records
        ]
    except (KeyError, ValueError, ArithmeticError):
        return None


@pytest.fixture(scope="module")
def files(duck) -> list[tuple[str, str, list[dict] | None]]:
    return [
        (bundle, name, _parse_records(name, body))
        for bundle, name, body in duck.sql("FROM gtfs_files").fetchall()
    ]


def test_reports_every_file_and_loads_every_table(data, warehouse_of, files):
    warehouse = warehouse_of(data)
    report = load_schedule_bundles(warehouse, warehouse.read("gtfs_files"))
    expected = [
        (
            (
                bundle,
                name,
                "loaded",
                len(rows),
                sum(value is not None for row in rows for value in row.values()),
            )
            if rows is not None
            else (
                bundle,
                name,
                "skipped" if name in ("too_fast.txt", "route_xref.txt") else "rejected",
                0,
                0,
            )
        )
        for bundle, name, rows in files
    ]
    assert {row[2] for row in expected} == {"loaded", "rejected", "skipped"}
    assert_same_rows(report.drop("reason"), expected)
    for table, columns in schedule.SCHEDULE_TABLES.items():
        expected_rows = [
            (b, *map(row.get, columns))
            for b, name, rows in files
            if name == f"{table}.txt"
            for row in rows or []
        ]
        assert_same_rows(
            warehouse.read(f"schedule_{table}").select("bundle_id", *columns),
            expected_rows,
        )


@pytest.mark.parametrize("table", ["stops", "shapes", "trips", "stop_times"])
def test_single_table_read_matches_csv_module(spark, data, files, table):
    result = QUERIES[f"read_schedule_{table}"](spark, data)
    expected = []
    for bundle, name, rows in files:
        for row in rows if rows and name == f"{table}.txt" else []:
            lon, lat = (
                row.get(f"stop_{axis}", row.get(f"shape_pt_{axis}"))
                for axis in ("lon", "lat")
            )
            values = {
                **row,
                "bundle_id": bundle,
                "point": None if None in (lon, lat) else f"{lon},{lat}",
            }
            expected.append(tuple(map(values.get, result.columns)))
    assert expected
    assert_same_rows(result, expected)


def test_handles_quoting_line_endings_and_column_order(spark):
    body = '\ufeff\r\n"stop_lon",stop_name,stop_id,stop_lat\r\n'
    body += '-1.0000005,"a,""b""\r\n\r\nc",007,2\r\n\n,12" pipe , ,\n"","",x,3'
    stops = schedule.load_schedule_table(
        make_dataframe(spark, "gtfs_files", [("b", "stops.txt", body)]), "stops"
    )
    assert collect_sorted(
        stops, "stop_id", "stop_name", "stop_lon", "the_geom.lat", "zone_id"
    ) == [
        (" ", '12" pipe ', None, None, None),
        ("007", 'a,"b"\r\n\r\nc', Decimal("-1.000001"), 2.0, None),
        ("x", None, None, None, None),
    ]


def test_validation_error_rejects_whole_file_with_reason(spark):
    bodies = {
        "no header": "\n\n",
        "unknown column colour": "trip_id,colour\n",
        "repeated column": "trip_id,trip_id\n1,2\n",
        "wrong number of fields": "trip_id,route_id\n1,2\n1,2\n1,2\n3\n",
        "bad number in direction_id": "direction_id\n1\n1\n2147483648\n",
        "bad number in scheduled_trip_id": "scheduled_trip_id\n1.5\n",
    }
    rows = [(reason, "trips.txt", body) for reason, body in bodies.items()] + [
        ("unknown file", "notes.txt", "a\n1\n")
    ]
    chunks = schedule.split_into_chunks(
        make_dataframe(spark, "gtfs_files", rows), size=2
    )
    report = schedule.validate_files(chunks)
    assert_same_rows(
        report, [(reason, name, "rejected", 0, 0, reason) for reason, name, _ in rows]
    )
    assert schedule.parse_table_rows(chunks, report, "trips").count() == 0


def test_header_only_file_loads_zero_rows(spark):
    files = make_dataframe(
        spark, "gtfs_files", [("b", "trips.txt", "trip_id,direction_id")]
    )
    assert collect_sorted(
        schedule.validate_files(schedule.split_into_chunks(files)), "status", "n_rows"
    ) == [("loaded", 0)]
    assert schedule.load_schedule_table(files, "trips").count() == 0


def test_large_file_is_chunked_without_data_loss(spark):
    body = (
        "stop_id,stop_desc\n"
        + f'long,"{"a\n\"\"" * 100_000}"\n'
        + "".join(f'{n},"x\ny"\n' for n in range(2500))
    )
    files = make_dataframe(spark, "gtfs_files", [("b", "stops.txt", body)])
    assert schedule.split_into_chunks(files).count() == 3
    assert collect_sorted(
        schedule.load_schedule_table(files, "stops"),
        "count(*)",
        "max(length(stop_desc))",
    ) == [(2501, 300_000)]


def _write_stops(folder, bodies: dict[str, str]) -> None:
    for bundle, body in bodies.items():
        (folder / bundle).mkdir()
        (folder / bundle / "stops.txt").write_bytes(body.encode())


@pytest.mark.parametrize(
    ("block_bytes", "lines"), [(10**8, 10**6), (9001, 7), (30_000, 1)]
)
def test_directory_load_is_independent_of_partition_and_chunk_size(
    spark, tmp_path, block_bytes, lines
):
    rng = random.Random(4)
    fields = [
        '5" curb',
        '"line\r\n\r\n""x""\nend"',
        '"\n"',
        '",\n,"',
        '"a"b"',
        '""',
        "plain",
    ]
    records = "".join(
        f"{n},{rng.choice(fields)},{rng.choice(fields)}\r\n" + "\n" * (n % 2)
        for n in range(2500)
    )
    bodies = {
        "big city+": f"\ufeff\r\n\n\nstop_id,stop_name,stop_desc\r\n{records}",
        "village": '\ufeff"stop_id"\n1',
        "blank": "\n\n",
        "empty": "",
    }
    _write_stops(tmp_path, bodies)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    splits = schedule.read_bundle_files(session, str(tmp_path), lines)
    whole_files = make_dataframe(
        spark,
        "gtfs_files",
        [(bundle, "stops.txt", body) for bundle, body in bodies.items()],
    )
    assert collect_sorted(
        schedule.validate_files(schedule.split_into_chunks(splits)),
        "bundle_id",
        "n_rows",
        "reason",
    ) == [
        ("big city+", 2500, None),
        ("blank", 0, "no header"),
        ("empty", 0, "no header"),
        ("village", 1, None),
    ]
    assert_same_rows(
        schedule.load_schedule_table(splits, "stops"),
        schedule.load_schedule_table(whole_files, "stops"),
    )
    assert (
        max(len(body) for (body,) in collect_sorted(splits, "body")) < 100 + 30 * lines
    )


def test_unclosed_quote_rejects_file_without_reassembling_it(spark, tmp_path):
    records = "".join(f"{n},plain\n" for n in range(500))
    _write_stops(
        tmp_path,
        {
            name: f'stop_id,stop_name\n0,"x\n{records}{end}'
            for name, end in (("a", ""), ("b", '"'))
        },
    )
    splits = schedule.read_bundle_files(spark, str(tmp_path), lines=7)
    assert collect_sorted(splits.filter("bundle_id = 'a'"), "body") == [(None,)]
    report = schedule.validate_files(schedule.split_into_chunks(splits))
    assert collect_sorted(report, "bundle_id", "n_rows", "reason") == [
        ("a", 0, "unclosed quote"),
        ("b", 1, None),
    ]


def _reference_status_counts(tables: dict[str, list[dict]]) -> Counter:
    """Count one bundle's records by table and integrity status, checking each record in turn."""
    primary_keys = {
        "agency": ["agency_id"],
        "calendar": ["service_id"],
        "stops": ["stop_id"],
        "routes": ["route_id"],
    }
    primary_keys |= {"trips": ["trip_id"], "stop_times": ["trip_id", "stop_sequence"]}
    parents = {
        "routes": ["agency"],
        "trips": ["routes", "calendar"],
        "stop_times": ["trips", "stops"],
    }
    known_keys = {
        ("calendar", row.get("service_id")) for row in tables.get("calendar_dates", [])
    }
    valid_keys, counts = set(known_keys), Counter()
    for table, key_columns in primary_keys.items():
        records = Counter(frozenset(row.items()) for row in tables.get(table, []))
        key_counts = Counter(
            tuple(map(dict(record).get, key_columns)) for record in records
        )
        for record, occurrences in records.items():
            key = tuple(map(dict(record).get, key_columns))
            foreign_keys = {
                (name, dict(record).get(primary_keys[name][0]))
                for name in parents.get(table, [])
            } - {("agency", None)}
            violations = {
                "missing_key": None in (*key, *dict(foreign_keys).values()),
                "key_clash": key_counts[key] > 1,
                "orphan": not foreign_keys <= known_keys,
                "parent_dropped": not foreign_keys <= valid_keys,
            }
            status = next(filter(violations.get, violations), "kept")
            counts.update({(table, status): 1, (table, "repeat"): occurrences - 1})
            known_keys.add((table, *key))
            valid_keys |= {(table, *key)} if status == "kept" else set()
    return +counts


def test_primary_and_foreign_key_enforcement_matches_reference(spark, data, files):
    bundles = defaultdict(dict)
    for bundle, name, rows in files:
        bundles[bundle][name.removesuffix(".txt")] = rows or []
    expected = [
        (bundle, *key, n)
        for bundle, tables in bundles.items()
        for key, n in _reference_status_counts(tables).items()
    ]
    assert_same_rows(QUERIES["enforce_schedule_keys"](spark, data), expected)


def test_rejection_cascades_to_child_records_and_rerun_is_idempotent(
    spark, warehouse_of
):
    bodies = {
        "agency": "agency_id,agency_name\nA,one\nA,other\nB,sound",
        "calendar_dates": "service_id\nS",
        "routes": "route_id,agency_id\nclashed,A\nsound,B\nsound,B\nown,\nlost,C",
        "trips": "trip_id,route_id,service_id\n1,clashed,S\n2,sound,S\n3,own,S\n3,own,\n4,clashed,T",
        "stops": "stop_id\nx",
        "stop_times": "trip_id,stop_sequence,stop_id\n1,1,x\n2,1,x\n2,01,x\n2,2,X\n2,,x",
    }
    warehouse = warehouse_of()
    files = [
        (bundle, f"{name}.txt", body)
        for bundle in "ab"
        for name, body in bodies.items()
    ]
    load_schedule_bundles(warehouse, make_dataframe(spark, "gtfs_files", files))
    enforce_schedule_keys(warehouse)
    expected = _reference_status_counts(
        {name: _parse_records(f"{name}.txt", body) for name, body in bodies.items()}
    )
    assert_same_rows(
        enforce_schedule_keys(warehouse, "a"),
        [("a", *key, n) for key, n in expected.items()],
    )
    assert len({status for _, status in expected}) == 6
    assert collect_sorted(
        warehouse.read("consistent_trips"), "bundle_id", "trip_id"
    ) == [("a", "2"), ("b", "2")]
    quarantined = warehouse.read("schedule_quarantine").filter(
        "bundle_id = 'a' AND table_name = 'routes'"
    )
    assert collect_sorted(
        quarantined, "status", "get_json_object(content, '$.route_id')"
    ) == [
        ("orphan", "lost"),
        ("parent_dropped", "clashed"),
        ("repeat", "sound"),
    ]


def test_reload_overwrites_only_its_own_bundle(spark, warehouse_of):
    warehouse = warehouse_of()
    initial_files = [
        ("a", "trips.txt", "trip_id\n1\n"),
        ("a", "stops.txt", "stop_id\n1\n"),
        ("b", "trips.txt", "trip_id\n2\n"),
    ]
    load_schedule_bundles(warehouse, make_dataframe(spark, "gtfs_files", initial_files))
    paths_before = set(warehouse.table("schedule_trips").paths())
    load_schedule_bundles(
        warehouse,
        make_dataframe(spark, "gtfs_files", [("a", "trips.txt", "trip_id\n3\n3\n")]),
    )
    (unchanged_path,) = paths_before & set(warehouse.table("schedule_trips").paths())
    assert collect_sorted(spark.read.parquet(unchanged_path), "bundle_id") == [("b",)]
    assert collect_sorted(warehouse.read("schedule_trips"), "bundle_id", "trip_id") == [
        ("a", "3"),
        ("a", "3"),
        ("b", "2"),
    ]
    assert warehouse.read("schedule_stops").count() == 0
    with pytest.raises(ValueError, match="lacks a loaded file"):
        activate_schedule_bundle(warehouse, "a")


def test_reused_shape_id_with_changed_points_is_rematched(spark, warehouse_of):
    def activate_and_match(bundle: str, **shapes: list) -> list[tuple]:
        points = (
            f"{name},{n},{lon},{lat}"
            for name, coords in shapes.items()
            for n, (lon, lat) in enumerate(coords)
        )
        body = "\n".join(
            ["shape_id,shape_pt_sequence,shape_pt_lon,shape_pt_lat", *points]
        )
        files = [
            (bundle, "shapes.txt", body),
            (bundle, "stops.txt", "stop_id"),
            (bundle, "trips.txt", "trip_id"),
        ]
        load_schedule_bundles(warehouse, make_dataframe(spark, "gtfs_files", files))
        activate_schedule_bundle(warehouse, bundle)
        return collect_sorted(match_shapes_to_roads(warehouse), "shape_id", "way_id")

    warehouse = warehouse_of(roads=ROADS)
    west = VERTICES[:3]
    east = VERTICES[2:]
    assert activate_and_match("spring", kept=west, moved=west) == [
        ("kept", 100),
        ("moved", 100),
    ]
    assert activate_and_match("autumn: 50%/é", kept=west, moved=east) == [
        ("moved", 200)
    ]
    assert collect_sorted(warehouse.read("matched_ways"), "shape_id", "way_id") == [
        ("kept", 100),
        ("moved", 200),
    ]


def _reference_departures(tables: dict[str, list[dict]]) -> set[tuple]:
    """Return (route, service date, trip, departure time, duration) for every scheduled departure in one bundle."""

    def parse_date(text: str | None) -> date | None:
        with suppress(ValueError):
            return (
                date.fromisoformat(text) if re.fullmatch(r"\d{8}", text or "") else None
            )

    def parse_seconds(*texts: str | None) -> list[int]:
        matches = filter(
            None,
            (re.fullmatch(r"(\d+):([0-5]\d):([0-5]\d)", text or "") for text in texts),
        )
        return [
            3600 * int(match[1]) + 60 * int(match[2]) + int(match[3])
            for match in matches
        ]

    service_dates = defaultdict(set)
    stop_times = defaultdict(list)
    headway_departures = defaultdict(list)
    for row in tables["calendar"]:
        start_date, end_date = parse_date(row.get("start_date")), parse_date(
            row.get("end_date")
        )
        date_range = (
            start_date + timedelta(n)
            for n in range(
                (end_date - start_date).days + 1 if start_date and end_date else 0
            )
        )
        service_dates[row.get("service_id"), 1] |= {
            day for day in date_range if row.get(f"{day:%A}".lower()) == 1
        }
    for row in tables["calendar_dates"]:
        service_dates[row.get("service_id"), row.get("exception_type")].add(
            parse_date(row.get("date"))
        )
    for row in tables["stop_times"]:
        stop_times[row.get("trip_id")].append(row)
    for row in tables["frequencies"]:
        bounds = parse_seconds(row.get("start_time"), row.get("end_time"))
        headway = row.get("headway_secs") or ""
        if len(bounds) == 2 and headway.isdigit() and int(headway):
            headway_departures[row.get("trip_id")] += range(*bounds, int(headway))

    scheduled = set()
    for route, service, trip in (
        map(row.get, ("route_id", "service_id", "trip_id")) for row in tables["trips"]
    ):
        departures, arrivals = (
            parse_seconds(*(row.get(f"{event}_time") for row in stop_times[trip]))
            for event in ("departure", "arrival")
        )
        if (
            route
            and service
            and trip
            and departures
            and arrivals
            and (duration := max(arrivals) - min(departures)) > 0
        ):
            dates = service_dates[service, 1] - service_dates[service, 2] - {None}
            scheduled |= {
                (route, day, trip, time, duration)
                for day in dates
                for time in headway_departures.get(trip, [min(departures)])
            }
    return scheduled


def test_expand_timetable_matches_reference_departures(spark, data, files):
    bundles = defaultdict(lambda: defaultdict(list))
    trip_intervals = defaultdict(list)
    for bundle, name, rows in files:
        bundles[bundle][name.removesuffix(".txt")] = rows or []
    for bundle, tables in bundles.items():
        for route, day, _, time, duration in _reference_departures(tables):
            trip_intervals[bundle, route, day].append(range(time, time + duration))
    expected = []
    for key, trips in trip_intervals.items():
        starts = [trip.start for trip in trips]
        peak = max(sum(start in trip for trip in trips) for start in starts)
        expected.append(
            (*key, len(trips), sum(map(len, trips)), min(starts), max(starts), peak)
        )
    assert expected
    assert_same_rows(QUERIES["expand_timetable"](spark, data), expected)
